"""Column profiles of the business tables: NULLs, blanks, distinct values, widths, keys.

Each profile is one aggregation per table with one set of aggregates per
column, so a table is scanned once; the one-row result is turned into one row
per column with ``inline`` (no cross join, nothing collected).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, FloatType, StringType

from stammwerk.functions.expressions import is_blank
from stammwerk.sources.catalog import database_tables
from stammwerk.sources.tables import BUSINESS_SCHEMA, BUSINESS_TABLES, SOURCE_NAMES, TENANT_DATABASE, SourceTables

DATASET_TO_SOURCE = {v: k for k, v in SOURCE_NAMES.items()}


def _stack(row: DataFrame, table: str, fields: list[str], metrics: list[str], types: dict[str, str]) -> DataFrame:
    rows = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(c).alias("column_name"),
            *[F.col(f"{m}_{i}").cast(types[m]).alias(m) for m in metrics],
        )
        for i, c in enumerate(fields)
    ]
    return row.select(F.inline(F.array(*rows)))


def _exact_key(c: F.Column, dtype) -> F.Column:
    """An exact, type-preserving text form of a value for counting distinct values."""
    if isinstance(dtype, BinaryType):
        return F.hex(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.when(c == 0, F.lit(0.0)).otherwise(c).cast("string")
    return c.cast("string")


def null_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column: table rows, NULLs, blank strings and exact distinct non-NULL values.

    Rows are unpivoted to ``(column, value)`` inside the scan task and grouped
    on that pair (partially on each task, so a value repeated on most rows
    shrinks early); a second, small grouping per column then counts.
    """
    fields = df.schema.fields
    cells = F.array(
        *[
            F.struct(F.lit(i).alias("i"), _exact_key(F.col(f"`{f.name}`"), f.dataType).alias("v"))
            for i, f in enumerate(fields)
        ]
    )
    strings = [i for i, f in enumerate(fields) if isinstance(f.dataType, StringType)]
    values = df.select(F.inline(cells)).groupBy("i", "v").agg(F.count(F.lit(1)).alias("n"))
    blank = F.col("i").isin(strings) & is_blank("v") if strings else F.lit(False)
    per_col = values.groupBy("i").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("blanks"),
        F.count("v").alias("distinct_values"),
    )
    labels = df.sparkSession.createDataFrame(
        [(i, table, f.name) for i, f in enumerate(fields)], "i int, table_name string, column_name string"
    )
    # Every row gives one cell per column, so a column's cell count is the row count.
    out = labels.join(per_col, "i", "left")
    return out.select(
        "table_name",
        "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "nulls", "blanks", "distinct_values")],
    )


def approx_cardinality(df: DataFrame, table: str, rsd: float = 0.005) -> DataFrame:
    """Per column: a HyperLogLog++ estimate of distinct non-NULL values, one pass.

    Each non-NULL value is hashed to 64 bits and the row is unpivoted to
    ``(column, hash)`` inside the scan task; one sketch per column then
    aggregates partially on each task. With ``rsd`` = 0.005 the standard error
    is 0.5 %, so a 5 % bound is ten standard errors; small counts are near exact in
    the sketch's linear-counting range. Hash collisions among 64-bit values are
    negligible next to that error.
    """
    names = df.columns
    cells = F.array(
        *[
            F.struct(
                F.lit(i).alias("i"),
                F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(F.col(f"`{c}`"))).alias("h"),
            )
            for i, c in enumerate(names)
        ]
    )
    per_col = (
        df.select(F.inline(cells))
        .groupBy("i")
        .agg(F.approx_count_distinct("h", rsd).cast("bigint").alias("approx_distinct"))
    )
    labels = df.sparkSession.createDataFrame(
        [(i, table, c) for i, c in enumerate(names)], "i int, table_name string, column_name string"
    )
    return labels.join(per_col, "i", "left").select(
        "table_name", "column_name", F.coalesce(F.col("approx_distinct"), F.lit(0)).cast("bigint").alias("approx_distinct")
    )


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs, blanks and distinct values of every column of the six business tables."""
    t = SourceTables(spark, source_dir)
    parts = [null_profile(t.read(name), name) for name in BUSINESS_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_column_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct values of every column of the six business tables."""
    t = SourceTables(spark, source_dir)
    parts = [approx_cardinality(t.read(name), name) for name in BUSINESS_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def display_widths(df: DataFrame) -> DataFrame:
    """Per non-binary column: longest value as text and the report column width.

    width = min(max(len(name) + 2, longest + 1), 48), where longest is the
    longest value (0 when all are NULL, 10 when the table is empty).
    """
    fields = [f for f in df.schema.fields if not isinstance(f.dataType, BinaryType)]
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.max(F.length(F.col(f"`{f.name}`").cast("string"))).alias(f"max_len_{i}") for i, f in enumerate(fields)
    ]
    row = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        longest = F.when(F.col("_rows") == 0, F.lit(10)).otherwise(F.coalesce(F.col(f"max_len_{i}"), F.lit(0)))
        width = F.least(F.greatest(F.lit(len(f.name) + 2), longest + 1), F.lit(48))
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"max_len_{i}").cast("int").alias("max_len"),
                width.cast("int").alias("width"),
            )
        )
    return row.select(F.inline(F.array(*rows)))


def column_display_widths(spark: SparkSession, source_dir: str, table: str = "articles") -> DataFrame:
    """Longest value and display width of each column of one business table."""
    if table not in BUSINESS_TABLES:
        raise ValueError(f"{table!r} is not a business table")
    return display_widths(SourceTables(spark, source_dir).read(table))


def key_violations(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """NULL key parts and repeated key tuples, from one grouping on the key."""
    if not keys:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"),
            F.array().cast("array<string>").alias("key_columns"),
            F.col("rows").cast("bigint").alias("rows"),
            *[F.lit(0).cast("bigint").alias(c) for c in ("null_key_rows", "duplicate_keys", "excess_rows")],
        )
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).withColumn("_null", any_null)
    dup = ~F.col("_null") & (F.col("_n") > 1)
    return per_key.agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col("_null"), F.col("_n")).otherwise(0)).alias("null_key_rows"),
        F.count_if(dup).alias("duplicate_keys"),
        F.sum(F.when(dup, F.col("_n") - 1).otherwise(0)).alias("excess_rows"),
    ).select(
        F.lit(table).alias("table_name"),
        F.array(*[F.lit(k) for k in keys]).alias("key_columns"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "null_key_rows", "duplicate_keys", "excess_rows")],
    )


def declared_key_columns(t: SourceTables) -> dict[str, list[str]]:
    """Primary-key columns per business source table, in column order (catalog metadata)."""
    tables = database_tables(t.src_tables, TENANT_DATABASE).where(F.col("schema_name") == BUSINESS_SCHEMA)
    tables = tables.where(F.col("table_name").isin(list(SOURCE_NAMES)))
    cols = (
        t.src_columns.where(F.col("in_primary_key"))
        .join(tables, "object_id")
        .select("table_name", "column_id", "column_name")
        .collect()
    )
    keys: dict[str, list[tuple[int, str]]] = {name: [] for name in SOURCE_NAMES}
    for r in cols:
        keys[r["table_name"]].append((r["column_id"], r["column_name"]))
    return {k: [c for _, c in sorted(v)] for k, v in keys.items()}


def declared_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each business table checked against its declared primary key."""
    t = SourceTables(spark, source_dir)
    keys = declared_key_columns(t)
    parts = [key_violations(t.read(SOURCE_NAMES[src]), src, cols) for src, cols in keys.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the profile of one table is generated per column.

def _duck_profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    from stammwerk.plans.sqltext import strip_sql

    parts = []
    for name, dtype in columns:
        q = f'"{name}"'
        blank = f"count(*) FILTER (WHERE {strip_sql(q)} = '')" if dtype == "string" else "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(*) FILTER (WHERE {q} IS NULL) AS BIGINT) AS nulls, CAST({blank} AS BIGINT) AS blanks, "
            f"CAST(count(DISTINCT {q}) AS BIGINT) AS distinct_values FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


def column_null_profile_sql(schemas: dict[str, list[tuple[str, str]]]) -> str:
    """DuckDB SQL for :func:`column_null_profile` given each table's (column, type) list."""
    return "\nUNION ALL\n".join(_duck_profile_sql(t, cols) for t, cols in schemas.items())
