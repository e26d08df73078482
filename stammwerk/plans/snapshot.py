"""The snapshot export: chosen source tables copied type-cleaned, with manifests.

Layout of a snapshot folder::

    data/<schema>.<table>/<attempt>/   the copied rows of one table (Parquet)
    commits/tables/<attempt>/          one record per finished table copy
    manifest/<run>/_tables, _columns, _relationships, _failures
    commits/runs/<run>/                one record per finished export run

A run copies each chosen table into a new attempt folder and writes the table's
commit record only after the copy succeeded; the manifests follow, and the run
record comes last. The current snapshot is the one named by the latest run
record. A stopped run therefore never shows as complete, and a rerun reuses
every table copy whose record matches the same source files and projection,
copies the rest, and writes fresh manifests: it ends with what one
uninterrupted export writes. Nothing is deleted; superseded attempts are left
for the folder's retention policy.

Table rows never pass through the Spark driver: the driver holds only table
names, column layouts and counts.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stammwerk.operators.graph import materialize
from stammwerk.plans.selection import choose_tables, relationships
from stammwerk.session import work_dir
from stammwerk.sources.catalog import database_tables, declared_edges, table_statistics
from stammwerk.sources.commits import read_records, write_record
from stammwerk.sources.sinks import bloom_filters
from stammwerk.sources.tables import (
    BUSINESS_SCHEMA,
    BUSINESS_TABLES,
    CATALOG_TABLES,
    SOURCE_NAMES,
    TENANT_DATABASE,
    SourceTables,
)

# Source types whose values are not copied: binary, row versions, spatial and tree types.
BLANKED_TYPES = {"image", "binary", "varbinary", "timestamp", "rowversion", "geography", "geometry", "hierarchyid"}
# Source types copied as unbounded text.
TEXT_TYPES = {"text", "ntext", "xml", "sql_variant"}
# Tables that one export copies side by side.
COPIES_AT_ONCE = 4

TABLE_RECORD = (
    "schema_name string, table_name string, data_path string, rows bigint, fingerprint string, committed_at string"
)
RUN_RECORD = "run_id string, manifest string, committed_at string, source_state string"


class CopyFailed(RuntimeError):
    """A chosen table could not be copied."""


def clean_column(name: str, source_type: str) -> Column:
    """The snapshot form of one column, by its source type name."""
    t = source_type.lower()
    c = F.col(f"`{name}`")
    if t in BLANKED_TYPES:
        return F.lit(None).cast("int").alias(name)
    if t in TEXT_TYPES:
        return c.cast("string").alias(name)
    if t == "bit":
        return F.when(c.cast("boolean"), F.lit(1)).otherwise(F.lit(0)).cast("int").alias(name)
    return c.alias(name)


def clean_projection(df: DataFrame, layout: list[tuple[int, str, str]]) -> DataFrame:
    """Project ``df`` into snapshot form, columns in source order.

    ``layout`` lists ``(column_id, column_name, data_type)`` from the source
    catalog. A blanked column is a NULL literal, so Catalyst drops it from the
    scan and its bytes are never read.
    """
    missing = [n for _, n, _ in layout if n not in df.columns]
    if missing:
        raise CopyFailed(f"source lacks columns {missing}")
    return df.select(*[clean_column(n, t) for _, n, t in sorted(layout)])


def table_layouts(t: SourceTables, chosen: DataFrame) -> dict[tuple[str, str], list[tuple[int, str, str]]]:
    """Column layouts of the chosen tables (catalog metadata, collected)."""
    rows = chosen.join(t.src_columns, "object_id").select(
        "schema_name", "table_name", "column_id", "column_name", "data_type"
    ).collect()
    out: dict[tuple[str, str], list[tuple[int, str, str]]] = {}
    for r in rows:
        out.setdefault((r.schema_name, r.table_name), []).append((r.column_id, r.column_name, r.data_type))
    return out


def type_clean_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article table in snapshot form, typed by its source catalog layout."""
    t = SourceTables(spark, source_dir)
    tables = database_tables(t.src_tables, TENANT_DATABASE).where(
        (F.col("schema_name") == BUSINESS_SCHEMA) & (F.col("table_name") == "KHKArtikel")
    )
    layout = table_layouts(t, tables)[(BUSINESS_SCHEMA, "KHKArtikel")]
    return clean_projection(t.articles, layout)


def endpoints(rel: DataFrame) -> DataFrame:
    """Distinct relationship endpoints ``schema_name, table_name, column_name``."""
    p = rel.select(
        F.col("parent_schema").alias("schema_name"),
        F.col("parent_table").alias("table_name"),
        F.col("parent_column").alias("column_name"),
    )
    r = rel.select(
        F.col("ref_schema").alias("schema_name"),
        F.col("ref_table").alias("table_name"),
        F.col("ref_column").alias("column_name"),
    )
    return p.unionByName(r).distinct()


def source_dataset(t: SourceTables, schema: str, table: str) -> DataFrame:
    """The rows of a source table, or :class:`CopyFailed` when the source holds none."""
    name = SOURCE_NAMES.get(table) if schema == BUSINESS_SCHEMA else None
    if name is None:
        raise CopyFailed("no readable rows in the source")
    return t.read(name)


@dataclass
class ExportResult:
    root: str
    run_id: str
    tables: DataFrame
    columns: DataFrame
    relationships: DataFrame
    failures: list[tuple[str, str, str]] = field(default_factory=list)
    reused: list[str] = field(default_factory=list)
    source_state: str | None = None

    def copied(self) -> DataFrame:
        return self.tables.select("schema_name", "table_name")


def files_state(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, lengths and change times of all files below ``paths``.

    Their content is not read, and only the digest leaves the cluster.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return ":".join(str(v) for v in files.agg(F.count(F.lit(1)), F.sum(mark)).first())


def _fingerprint(state: str, layout, keys) -> str:
    payload = json.dumps([state, sorted(layout), list(keys)], default=str)
    return hashlib.sha1(payload.encode()).hexdigest()


def source_state(t: SourceTables) -> str:
    """The state of all files that an export reads: the business tables and the catalog."""
    return files_state(t.spark, [t.path(name) for name in (*BUSINESS_TABLES, *CATALOG_TABLES)])


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).isoformat()


def _copy_one(
    spark: SparkSession, df: DataFrame, root: str, schema: str, table: str, keys: list[str], fingerprint: str
) -> tuple[str, int]:
    """Write one table to a new attempt folder, laid out by its key columns, then commit it."""
    attempt = uuid.uuid4().hex
    path = f"{root}/data/{schema}.{table}/{attempt}"
    out = df
    if keys:
        # Range layout on the join keys: lookups by key read few files and row groups.
        out = out.repartitionByRange(*[F.col(f"`{k}`") for k in keys]).sortWithinPartitions(
            *[F.col(f"`{k}`") for k in keys]
        )
    obs = Observation()
    # Observed after the range sampling, so each row is counted once.
    writer = out.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
    writer.options(**bloom_filters(keys)).parquet(path)
    rows = int(obs.get["rows"])
    write_record(
        spark,
        f"{root}/commits/tables/{attempt}",
        {
            "schema_name": schema, "table_name": table, "data_path": path, "rows": rows,
            "fingerprint": fingerprint, "committed_at": _now(),
        },
        TABLE_RECORD,
    )
    return path, rows


def export_snapshot_to(
    spark: SparkSession,
    t: SourceTables,
    root: str,
    mode: str = "entities",
    infer: bool = True,
    on_table_done: Callable[[str, str], None] | None = None,
    copies_at_once: int = COPIES_AT_ONCE,
) -> ExportResult:
    """Copy the tables chosen under ``mode`` into the snapshot folder ``root``.

    Up to ``copies_at_once`` tables are copied side by side. Failed tables are
    listed and skipped; the others still copy. Finished copies from earlier runs
    with the same fingerprint are reused. ``on_table_done`` is called after each
    table (copied, reused or failed), in the order in which they end.
    """
    state = source_state(t)  # taken first, so that a change during the export is noticed later
    tables = database_tables(t.src_tables, TENANT_DATABASE)
    chosen = materialize(choose_tables(tables, t.src_foreign_keys, mode))
    rel = materialize(relationships(tables, chosen, t.src_columns, t.src_foreign_keys, infer))
    layouts = table_layouts(t, chosen)
    names = sorted((r.schema_name, r.table_name) for r in chosen.select("schema_name", "table_name").collect())
    key_cols: dict[tuple[str, str], set[str]] = {}
    for r in endpoints(rel).join(chosen, ["schema_name", "table_name"], "left_semi").collect():
        key_cols.setdefault((r.schema_name, r.table_name), set()).add(r.column_name)

    run_id = uuid.uuid4().hex
    # A start marker keeps the record folder present, so reading it never fails.
    write_record(spark, f"{root}/commits/tables/start-{run_id}", {"committed_at": _now()}, TABLE_RECORD)
    done = {}
    for rec in read_records(spark, f"{root}/commits/tables", TABLE_RECORD):
        if rec.fingerprint is None:
            continue
        k = (rec.schema_name, rec.table_name, rec.fingerprint)
        if k not in done or rec.committed_at > done[k].committed_at:
            done[k] = rec

    copied: list[tuple[str, str, int, str]] = []
    failures: list[tuple[str, str, str]] = []
    reused: list[str] = []

    def copy(schema: str, table: str) -> tuple[str, int, bool]:
        """The folder and rows of a table's copy, and whether an earlier run made it."""
        layout = layouts.get((schema, table), [])
        if not layout:
            raise CopyFailed("no column layout in the source catalog")
        cleaned = clean_projection(source_dataset(t, schema, table), layout)
        order = {n: i for i, n, _ in layout}
        keys = sorted(key_cols.get((schema, table), set()) & set(order), key=order.get)
        fp = _fingerprint(files_state(spark, [t.path(SOURCE_NAMES[table])]), layout, keys)
        prior = done.get((schema, table, fp))
        if prior is not None:
            return prior.data_path, prior.rows, True
        return *_copy_one(spark, cleaned, root, schema, table, keys, fp), False

    # Spark runs the jobs of several threads side by side, so small tables don't wait for large ones.
    pool = ThreadPoolExecutor(copies_at_once)
    try:
        running = {pool.submit(copy, *name): name for name in names}
        for finished in as_completed(running):
            schema, table = running[finished]
            try:
                path, rows, was_there = finished.result()
            except Exception as exc:  # a failed table is listed; the others continue
                failures.append((schema, table, f"{type(exc).__name__}: {exc}"))
            else:
                copied.append((schema, table, rows, path))
                if was_there:
                    reused.append(f"{schema}.{table}")
            if on_table_done is not None:
                on_table_done(schema, table)
    finally:
        pool.shutdown(cancel_futures=True)
    for outcome in (copied, failures, reused):
        outcome.sort()

    manifest = f"{root}/manifest/{run_id}"
    tables_df = spark.createDataFrame(
        copied, "schema_name string, table_name string, rows bigint, data_path string"
    )
    tables_df.coalesce(1).write.mode("errorifexists").parquet(f"{manifest}/_tables")
    spark.createDataFrame(failures, "schema_name string, table_name string, reason string").coalesce(1).write.mode(
        "errorifexists"
    ).parquet(f"{manifest}/_failures")
    copied_names = spark.read.parquet(f"{manifest}/_tables").select("schema_name", "table_name")
    columns = (
        chosen.join(copied_names, ["schema_name", "table_name"], "left_semi")
        .join(t.src_columns, "object_id")
        .select("schema_name", "table_name", "column_id", "column_name", "data_type", "max_length", "is_nullable")
    )
    columns.write.mode("errorifexists").parquet(f"{manifest}/_columns")
    rel.write.mode("errorifexists").parquet(f"{manifest}/_relationships")
    write_record(
        spark, f"{root}/commits/runs/{run_id}",
        {"run_id": run_id, "manifest": manifest, "committed_at": _now(), "source_state": state}, RUN_RECORD,
    )
    return open_snapshot(spark, root, failures=failures, reused=reused)


def open_snapshot(spark: SparkSession, root: str, failures=None, reused=None) -> ExportResult:
    """The current snapshot in ``root``: the one named by the latest run record."""
    runs = read_records(spark, f"{root}/commits/runs", RUN_RECORD)
    if not runs:
        raise FileNotFoundError(f"no finished export in {root}")
    last = max(runs, key=lambda r: r.committed_at)
    m = last.manifest
    if failures is None:
        failures = [tuple(r) for r in spark.read.parquet(f"{m}/_failures").collect()]
    return ExportResult(
        root=root,
        run_id=last.run_id,
        tables=spark.read.parquet(f"{m}/_tables"),
        columns=spark.read.parquet(f"{m}/_columns"),
        relationships=spark.read.parquet(f"{m}/_relationships"),
        failures=list(failures),
        reused=list(reused or []),
        source_state=last.source_state,
    )


def read_snapshot_table(spark: SparkSession, result: ExportResult, schema: str, table: str) -> DataFrame:
    row = result.tables.where((F.col("schema_name") == schema) & (F.col("table_name") == table)).first()
    if row is None:
        raise KeyError(f"{schema}.{table} is not in the snapshot")
    return spark.read.parquet(row.data_path)


def snapshot_root(spark: SparkSession, source_dir: str) -> str:
    """The stable snapshot folder for a source, under the shared folder."""
    key = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:16]
    return work_dir(spark, "snapshots", key)


def run_export(spark: SparkSession, source_dir: str) -> ExportResult:
    """Export (or resume exporting) the source into its snapshot folder."""
    return export_snapshot_to(spark, SourceTables(spark, source_dir), snapshot_root(spark, source_dir))


def current_export(spark: SparkSession, source_dir: str) -> ExportResult:
    """The source's current snapshot; exports first if there is none or the source has changed."""
    try:
        last = open_snapshot(spark, snapshot_root(spark, source_dir))
    except FileNotFoundError:
        return run_export(spark, source_dir)
    unchanged = last.source_state == source_state(SourceTables(spark, source_dir))
    return last if unchanged else run_export(spark, source_dir)


def export_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the entities-mode tables; returns the ``_tables`` manifest."""
    return run_export(spark, source_dir).tables.select("schema_name", "table_name", "rows")


def rerun_snapshot_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export again into the same snapshot folder, reusing finished table copies.

    Whatever a stopped run left is either reused (a committed copy) or ignored
    (an uncommitted attempt), so the result equals a clean run's.
    """
    return run_export(spark, source_dir).tables.select("schema_name", "table_name", "rows")


def key_endpoints(result: ExportResult) -> DataFrame:
    """Relationship endpoints whose table was copied: the layout key columns."""
    return endpoints(result.relationships).join(result.copied(), ["schema_name", "table_name"], "left_semi")


def join_key_endpoints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct relationship endpoint columns of the copied tables."""
    return key_endpoints(current_export(spark, source_dir))


def snapshot_column_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``_columns`` manifest: source layouts of the copied tables."""
    return current_export(spark, source_dir).columns


def summary(spark: SparkSession, result: ExportResult) -> DataFrame:
    """One row: tables copied, relationships by kind, key columns, failures."""
    kinds = {r["kind"]: r["count"] for r in result.relationships.groupBy("kind").count().collect()}
    row = (
        result.tables.count(),
        kinds.get("declared", 0),
        kinds.get("inferred", 0),
        key_endpoints(result).count(),
        len(result.failures),
        sorted(f"{s}.{t}" for s, t, _ in result.failures),
    )
    return spark.createDataFrame(
        [row],
        "tables_exported bigint, declared bigint, inferred bigint, key_columns bigint, failed bigint, "
        "failed_tables array<string>",
    )


def export_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary of the snapshot export."""
    return summary(spark, current_export(spark, source_dir))


def snapshot_vs_statistics_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact snapshot row counts next to the source catalog's statistic counts."""
    t = SourceTables(spark, source_dir)
    result = current_export(spark, source_dir)
    ids = database_tables(t.src_tables, TENANT_DATABASE)
    stats = table_statistics(t.src_partitions).select("object_id", F.col("row_count").alias("stat_rows"))
    out = result.tables.join(ids, ["schema_name", "table_name"], "left").join(stats, "object_id", "left")
    return out.select(
        "schema_name", "table_name", F.col("rows").alias("exact_rows"), "stat_rows",
        (F.col("rows") - F.col("stat_rows")).alias("diff"),
    )


def composite_constraints(src_foreign_keys: DataFrame, tables: DataFrame) -> DataFrame:
    """Declared FK pairs grouped into constraints with ordered column lists."""
    named = declared_edges(src_foreign_keys, tables)
    pair = F.struct(F.col("constraint_column_id").alias("o"), F.col("parent_column").alias("p"), F.col("ref_column").alias("r"))
    g = named.groupBy("fk_name").agg(
        F.min("parent_schema").alias("parent_schema"),
        F.min("parent_table").alias("parent_table"),
        F.min("ref_schema").alias("ref_schema"),
        F.min("ref_table").alias("ref_table"),
        F.sort_array(F.collect_list(pair)).alias("_pairs"),
    )
    return g.select(
        "fk_name", "parent_schema", "parent_table", "ref_schema", "ref_table",
        F.transform("_pairs", lambda x: x["p"]).alias("parent_columns"),
        F.transform("_pairs", lambda x: x["r"]).alias("ref_columns"),
    )


def _key_entries(df: DataFrame, keys: list[tuple[str, bool, list[str]]]) -> DataFrame:
    """Every row's key for each check, from one scan: ``check, referencing, key``.

    ``keys`` are (check, whether the table is the referencing one, columns). Values are
    compared as text; a key with a NULL part is NULL.
    """
    entries = []
    for check, referencing, columns in keys:
        parts = [F.col(f"`{c}`") for c in columns]
        whole = reduce(lambda x, y: x & y, (p.isNotNull() for p in parts))
        key = F.when(whole, F.array(*(p.cast("string") for p in parts)))
        entries.append(F.struct(F.lit(check).alias("check"), F.lit(referencing).alias("referencing"), key.alias("key")))
    return df.select(F.explode(F.array(*entries)).alias("entry")).select("entry.*")


def orphan_counts(spark: SparkSession, result: ExportResult, rows_spec: list[tuple]) -> DataFrame:
    """Rows and orphans per check; each check is (name, parent schema and table, pcols, ref schema and table, rcols).

    An orphan is a referencing row whose key parts are all non-NULL and whose key equals
    no referenced row's key. Each table is scanned once for all of its checks. Rows are
    counted per key value before the shuffle, so a value that many rows share costs a
    row for each task. A check whose tables are both empty is left out.
    """
    sides: dict[tuple[str, str], list] = {}
    for check, ps, pt, pcols, rs, rt, rcols in rows_spec:
        sides.setdefault((ps, pt), []).append((check, True, pcols))
        sides.setdefault((rs, rt), []).append((check, False, rcols))
    if not sides:
        return spark.createDataFrame([], "check string, rows bigint, non_null bigint, orphans bigint")
    entries = [_key_entries(read_snapshot_table(spark, result, *table), keys) for table, keys in sides.items()]
    per_key = reduce(DataFrame.unionByName, entries).groupBy("check", "key").agg(
        F.count_if("referencing").alias("n"), F.max(~F.col("referencing")).alias("known")
    )
    n, present = F.col("n"), F.col("key").isNotNull()
    return per_key.groupBy("check").agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(present, n).otherwise(0)).alias("non_null"),
        F.sum(F.when(present & ~F.col("known"), n).otherwise(0)).alias("orphans"),
    )


def kept_constraints(t: SourceTables, result: ExportResult) -> DataFrame:
    """The declared composite constraints whose tables were both copied."""
    tables = database_tables(t.src_tables, TENANT_DATABASE)
    cons = composite_constraints(t.src_foreign_keys, tables)
    copied = result.copied()
    return cons.join(
        copied.select(F.col("schema_name").alias("parent_schema"), F.col("table_name").alias("parent_table")),
        ["parent_schema", "parent_table"], "left_semi",
    ).join(
        copied.select(F.col("schema_name").alias("ref_schema"), F.col("table_name").alias("ref_table")),
        ["ref_schema", "ref_table"], "left_semi",
    )


def foreign_key_checks(spark: SparkSession, t: SourceTables, result: ExportResult) -> DataFrame:
    """Composite constraints with both ends copied, and the rows breaking each."""
    kept = materialize(kept_constraints(t, result))
    spec = [
        (r.fk_name, r.parent_schema, r.parent_table, list(r.parent_columns), r.ref_schema, r.ref_table,
         list(r.ref_columns))
        for r in kept.collect()
    ]
    counts = orphan_counts(spark, result, spec).withColumnRenamed("check", "fk_name")
    return kept.join(counts, "fk_name", "left").select(
        "fk_name", "parent_table", "ref_table", "parent_columns", "ref_columns",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("orphans", F.lit(0)).cast("bigint").alias("orphans"),
    )


def foreign_key_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row of totals over the constraints that :func:`attach_foreign_keys` keeps.

    Tables of one name in two schemas count apart.
    """
    kept = kept_constraints(SourceTables(spark, source_dir), current_export(spark, source_dir))
    return kept.agg(
        F.count(F.lit(1)).alias("constraints"),
        F.count_distinct("parent_schema", "parent_table").alias("referencing_tables"),
        F.count_distinct("ref_schema", "ref_table").alias("referenced_tables"),
        F.coalesce(F.sum(F.size("parent_columns")), F.lit(0)).cast("bigint").alias("column_pairs"),
    )


def attach_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared composite FKs between copied tables, with their orphan counts."""
    t = SourceTables(spark, source_dir)
    return foreign_key_checks(spark, t, current_export(spark, source_dir))


def inferred_orphans(spark: SparkSession, result: ExportResult) -> DataFrame:
    """Rows, non-NULL values and orphans of each inferred edge between copied tables."""
    copied = result.copied()
    rel = (
        result.relationships.where(F.col("kind") == "inferred")
        .join(
            copied.select(F.col("schema_name").alias("parent_schema"), F.col("table_name").alias("parent_table")),
            ["parent_schema", "parent_table"], "left_semi",
        )
        .join(
            copied.select(F.col("schema_name").alias("ref_schema"), F.col("table_name").alias("ref_table")),
            ["ref_schema", "ref_table"], "left_semi",
        )
    )
    names = ["parent_schema", "parent_table", "parent_column", "ref_schema", "ref_table", "ref_column"]
    spec, keys = [], {}
    for r in rel.select(*names).distinct().collect():
        key = json.dumps([r[c] for c in names])
        keys[key] = r
        spec.append((key, r.parent_schema, r.parent_table, [r.parent_column], r.ref_schema, r.ref_table, [r.ref_column]))
    counts = orphan_counts(spark, result, spec)
    label = spark.createDataFrame(
        [(k, *[r[c] for c in names]) for k, r in keys.items()],
        "check string, " + ", ".join(f"{c} string" for c in names),
    )
    found = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "non_null", "orphans")]
    return label.join(counts, "check", "left").select(*names, *found)


def query_snapshot(spark: SparkSession, result: ExportResult, sql: str, args: dict | None = None) -> DataFrame:
    """Run an SQL query over the snapshot's tables under their source names.

    ``args`` are the values of named parameters (``:name``). They are never read as SQL.
    An unknown table or a missing parameter is an error. Where two schemas have a table of
    one name, it means that of the business schema. The tables are visible to this query only.
    """
    session = spark.newSession()
    for setting in ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions"):
        session.conf.set(setting, spark.conf.get(setting))
    tables = result.tables.select("schema_name", "table_name", "data_path").collect()
    for table in sorted(tables, key=lambda t: (t.schema_name == BUSINESS_SCHEMA, t.schema_name)):
        session.read.parquet(table.data_path).createOrReplaceTempView(f"`{table.table_name}`")
    return session.sql(sql, args=args or {})


SUPPLIER_DEPENDENCE = """
SELECT a.Mandant, a.Artikelgruppe, count(*) AS articles, count(s.Artikelnummer) AS supplied
FROM (SELECT DISTINCT Mandant, Artikelgruppe, Artikelnummer FROM KHKArtikel) a
LEFT JOIN (SELECT DISTINCT Mandant, Artikelnummer FROM KHKArtikelLieferant WHERE Lieferant = :lieferant) s
  ON s.Mandant = a.Mandant AND s.Artikelnummer = a.Artikelnummer
GROUP BY a.Mandant, a.Artikelgruppe
"""


def snapshot_sql(
    spark: SparkSession, source_dir: str, sql: str = SUPPLIER_DEPENDENCE, args: dict | None = None
) -> DataFrame:
    """Answer an SQL question over the source's snapshot.

    By default: of how many articles in each product group the wholesaler is a supplier.
    """
    return query_snapshot(spark, current_export(spark, source_dir), sql, {"lieferant": "70000010"} if args is None else args)


def inferred_relationship_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan counts of the inferred relationships between copied tables."""
    return inferred_orphans(spark, current_export(spark, source_dir))


def copy_size_capped(spark: SparkSession, t: SourceTables, plan: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Copy, largest first, every planned table marked ``copied``, whole and unchanged.

    Each copy goes to ``out_dir/<schema>.<table>`` in a new extract folder;
    a failure is reported and the rest continue. The source is only read.
    Returns ``schema_name, table_name, size_mb, status, detail``.
    """
    out_dir = out_dir or work_dir(spark, "extracts")
    report = []
    for r in plan.orderBy(F.desc("size_mb"), "schema_name", "table_name").collect():
        if not r.copied:
            report.append((r.schema_name, r.table_name, r.size_mb, "skipped", f"{r.size_mb} MB over the cap"))
            continue
        try:
            df = source_dataset(t, r.schema_name, r.table_name)
            df.write.mode("errorifexists").parquet(f"{out_dir}/{r.schema_name}.{r.table_name}")
            report.append((r.schema_name, r.table_name, r.size_mb, "copied", ""))
        except Exception as exc:  # reported, the rest continue
            report.append((r.schema_name, r.table_name, r.size_mb, "failed", f"{type(exc).__name__}: {exc}"))
    return spark.createDataFrame(
        report, "schema_name string, table_name string, size_mb decimal(12,1), status string, detail string"
    )


SNAPSHOT_SQL_SQL = """
SELECT a.Mandant, a.Artikelgruppe, count(*) AS articles, count(s.Artikelnummer) AS supplied
FROM (SELECT DISTINCT Mandant, Artikelgruppe, Artikelnummer FROM articles) a
LEFT JOIN (SELECT DISTINCT Mandant, Artikelnummer FROM article_suppliers WHERE Lieferant = '70000010') s
  ON s.Mandant = a.Mandant AND s.Artikelnummer = a.Artikelnummer
GROUP BY a.Mandant, a.Artikelgruppe
"""
