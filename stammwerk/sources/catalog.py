"""The source database's catalog as DataFrames.

The catalog tables describe the source database: its tables, their columns with
source type names and key membership, partition statistics (row counts and 8 KB
pages) and declared foreign keys, one row per column pair. They are small and
fixed in size, but every function here is still a plain DataFrame
transformation, so the same code runs on a catalog read over JDBC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stammwerk.functions.expressions import pages_to_mb


def database_tables(src_tables: DataFrame, db_name: str) -> DataFrame:
    """The tables of one database: ``object_id, schema_name, table_name``."""
    return src_tables.where(F.col("db_name") == db_name).select("object_id", "schema_name", "table_name")


def base_partitions(src_partitions: DataFrame) -> DataFrame:
    """Partition rows of the heap or clustered index (index_id 0 or 1): the table's data."""
    return src_partitions.where(F.col("index_id").isin(0, 1))


def table_statistics(src_partitions: DataFrame) -> DataFrame:
    """Per object: statistic row count and size in MB of its data partitions."""
    return base_partitions(src_partitions).groupBy("object_id").agg(
        F.sum("row_count").cast("bigint").alias("row_count"),
        pages_to_mb(F.sum("reserved_page_count")).alias("size_mb"),
    )


def qualified_name(schema: str = "schema_name", table: str = "table_name") -> F.Column:
    return F.concat_ws(".", F.col(schema), F.col(table))


def declared_edges(src_foreign_keys: DataFrame, tables: DataFrame) -> DataFrame:
    """Declared FK column pairs with both ends named, for tables in ``tables``."""
    p = tables.select(
        F.col("object_id").alias("parent_object_id"),
        F.col("schema_name").alias("parent_schema"),
        F.col("table_name").alias("parent_table"),
    )
    r = tables.select(
        F.col("object_id").alias("ref_object_id"),
        F.col("schema_name").alias("ref_schema"),
        F.col("table_name").alias("ref_table"),
    )
    return src_foreign_keys.join(p, "parent_object_id").join(r, "ref_object_id")
