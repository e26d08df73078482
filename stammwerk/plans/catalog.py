"""Source inventory: databases, tables with statistic counts, sizes, layouts, ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stammwerk.functions.expressions import name_contains_any
from stammwerk.session import work_dir
from stammwerk.sources.catalog import base_partitions, database_tables, table_statistics
from stammwerk.sources.tables import TENANT_DATABASE, SourceTables

# Substrings that mark a table as relevant to the article master during discovery.
DISCOVERY_KEYWORDS = ["artikel", "stueck", "stück", "warengr", "preis", "nummer", "lager"]

# Expected table names whose layouts are listed even when no keyword matches.
HINTED_TABLES = [
    "KHKArtikel", "KHKArtikelLagerbestand", "KHKArtikelKurztexte", "KHKArtikelLieferanten",
    "KHKVKPreise", "KHKEKPreise", "KHKStueckliste", "KHKStuecklistePosition", "KHKWarengruppen",
]

LAYOUT_COLUMNS = ["column_id", "column_name", "data_type", "max_length", "is_nullable"]


def inventory(src_tables: DataFrame, src_partitions: DataFrame, keywords=DISCOVERY_KEYWORDS) -> DataFrame:
    """Every table with partition rows: statistic row count and a relevance mark."""
    has_parts = src_tables.join(src_partitions.select("object_id").distinct(), "object_id", "left_semi")
    stats = base_partitions(src_partitions).groupBy("object_id").agg(F.sum("row_count").alias("row_count"))
    out = has_parts.join(stats, "object_id", "left")
    return out.select(
        "db_name", "schema_name", "table_name",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        name_contains_any("table_name", keywords).alias("relevant"),
    )


def discovery_report(t: SourceTables, keywords=DISCOVERY_KEYWORDS, hints=HINTED_TABLES) -> dict[str, DataFrame]:
    """The schema report as named frames: databases, inventory, relevant tables, layouts."""
    inv = inventory(t.src_tables, t.src_partitions, keywords)
    databases = t.src_tables.select("db_name").distinct().orderBy("db_name")
    listed = t.src_tables.where(
        name_contains_any("table_name", keywords) | F.col("table_name").isin(list(hints))
    )
    layouts = listed.join(t.src_columns, "object_id").select(
        "db_name", "schema_name", "table_name", *LAYOUT_COLUMNS
    )
    return {
        "databases": databases,
        "inventory": inv.orderBy(F.desc("row_count"), "db_name", "schema_name", "table_name"),
        "relevant": inv.where("relevant").orderBy(F.desc("row_count"), "db_name", "schema_name", "table_name"),
        "layouts": layouts.orderBy("db_name", "schema_name", "table_name", "column_id"),
    }


def discover_source_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the schema report to a new folder under the shared folder.

    Returns its inventory: the tables of every database, with statistic counts and
    relevance.
    """
    out_dir = work_dir(spark, "reports/source_schema")
    write_discovery_report(spark, source_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/inventory")


def write_discovery_report(spark: SparkSession, source_dir: str, out_dir: str) -> list[str]:
    """Write the schema report bundle; one layout dataset holds every listed table."""
    from stammwerk.sources.sinks import write_bundle

    return write_bundle(discovery_report(SourceTables(spark, source_dir)), out_dir)


def table_sizes(src_tables: DataFrame, src_partitions: DataFrame, db_name: str = TENANT_DATABASE) -> DataFrame:
    """Per table of ``db_name`` with data partitions: statistic rows and size in MB."""
    stats = table_statistics(src_partitions)
    return database_tables(src_tables, db_name).join(stats, "object_id")


def table_sizes_top40(spark: SparkSession, source_dir: str, k: int = 40) -> DataFrame:
    """The k largest tenant-database tables by reserved size, ranked."""
    t = SourceTables(spark, source_dir)
    order = [F.desc("size_mb"), F.asc("schema_name"), F.asc("table_name")]
    top = table_sizes(t.src_tables, t.src_partitions).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "schema_name", "table_name", "row_count", "size_mb",
    )


def size_plan(t: SourceTables, cap_mb: float = 1000) -> DataFrame:
    """Per tenant-database table: size in MB and whether it fits under the cap."""
    sizes = table_sizes(t.src_tables, t.src_partitions)
    return sizes.select(
        "object_id", "schema_name", "table_name", "size_mb",
        (F.col("size_mb") <= F.lit(cap_mb)).alias("copied"),
    )


def size_capped_extract(spark: SparkSession, source_dir: str, cap_mb: float = 1000) -> DataFrame:
    """Copy every tenant-database table of at most ``cap_mb`` MB, largest first.

    The copy goes to a new folder under the shared folder, with the report of
    skipped and failed tables beside it in ``_report``.
    Returns one row per table with its size and whether it was copied.
    """
    from stammwerk.plans.snapshot import copy_size_capped

    t = SourceTables(spark, source_dir)
    plan = size_plan(t, cap_mb)
    out_dir = work_dir(spark, "extracts")
    copy_size_capped(spark, t, plan, out_dir).coalesce(1).write.parquet(f"{out_dir}/_report")
    return plan.select("schema_name", "table_name", "size_mb", "copied")


def number_range_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number ranges with remaining numbers and the used share of each range."""
    n = SourceTables(spark, source_dir).number_ranges
    span = F.col("Endnummer") - F.col("Startnummer")
    return n.select(
        "Mandant", "Nummernkreis", "Bezeichnung", "Praefix", "Startnummer", "LetzteNummer", "Endnummer", "Format",
        (F.col("Endnummer") - F.col("LetzteNummer")).alias("remaining"),
        F.when(span != 0, (F.col("LetzteNummer") - F.col("Startnummer")).cast("double") / span.cast("double")).alias(
            "used_share"
        ),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

DISCOVER_SOURCE_SCHEMA_SQL = f"""
SELECT t.db_name, t.schema_name, t.table_name,
  CAST(coalesce((SELECT sum(row_count) FROM src_partitions p WHERE p.object_id = t.object_id AND p.index_id IN (0, 1)), 0) AS BIGINT) AS row_count,
  ({' OR '.join(f"contains(lower(t.table_name), '{k}')" for k in DISCOVERY_KEYWORDS)}) AS relevant
FROM src_tables t WHERE EXISTS (SELECT 1 FROM src_partitions p WHERE p.object_id = t.object_id)
"""

_SIZES_SQL = """
sz AS (SELECT t.schema_name, t.table_name, CAST(sum(p.row_count) AS BIGINT) AS row_count,
         CAST(round(CAST(sum(p.reserved_page_count) AS DECIMAL(38,0)) * 8 / 1024, 1) AS DECIMAL(12,1)) AS size_mb
       FROM src_tables t JOIN src_partitions p ON p.object_id = t.object_id
       WHERE t.db_name = 'FIRMA01' AND p.index_id IN (0, 1) GROUP BY t.object_id, t.schema_name, t.table_name)
"""

TABLE_SIZES_TOP40_SQL = (
    "WITH " + _SIZES_SQL
    + """SELECT CAST(row_number() OVER (ORDER BY size_mb DESC, schema_name, table_name) AS INTEGER) AS rank,
  schema_name, table_name, row_count, size_mb FROM sz ORDER BY size_mb DESC, schema_name, table_name LIMIT 40"""
)

SIZE_CAPPED_EXTRACT_SQL = "WITH " + _SIZES_SQL + "SELECT schema_name, table_name, size_mb, size_mb <= 1000 AS copied FROM sz"

NUMBER_RANGE_LISTING_SQL = """
SELECT Mandant, Nummernkreis, Bezeichnung, Praefix, Startnummer, LetzteNummer, Endnummer, Format,
  Endnummer - LetzteNummer AS remaining,
  CASE WHEN Endnummer - Startnummer <> 0 THEN CAST(LetzteNummer - Startnummer AS DOUBLE) / CAST(Endnummer - Startnummer AS DOUBLE) END AS used_share
FROM number_ranges
"""
