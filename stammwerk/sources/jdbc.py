"""Reading a live source database over JDBC, in parallel slices.

Spark's JDBC source splits a read into ``numPartitions`` ranges of a numeric
column; the first and last ranges are open-ended and NULLs fall into the first,
so every row is read exactly once. The bounds come from a MIN/MAX query that
runs inside the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, query: str, properties: dict | None = None) -> DataFrame:
    """The result of a SQL query run by the source database."""
    return spark.read.format("jdbc").option("url", url).option("query", query).options(**(properties or {})).load()


def read_table_parallel(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_partitions: int,
    properties: dict | None = None,
    fetch_size: int = 50_000,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` slices of the numeric ``column``."""
    props = dict(properties or {})
    bounds = read_query(spark, url, f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}", props).first()
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    reader = reader.options(**props)
    if bounds is None or bounds["lo"] is None:
        return reader.load()
    return (
        reader.option("partitionColumn", column)
        .option("lowerBound", int(bounds["lo"]))
        .option("upperBound", int(bounds["hi"]) + 1)
        .option("numPartitions", num_partitions)
        .load()
    )


def read_catalog_columns(spark: SparkSession, url: str, properties: dict | None = None) -> DataFrame:
    """Column layouts from the standard INFORMATION_SCHEMA views."""
    return read_query(
        spark,
        url,
        "SELECT TABLE_SCHEMA AS schema_name, TABLE_NAME AS table_name, ORDINAL_POSITION AS column_id, "
        "COLUMN_NAME AS column_name, DATA_TYPE AS data_type, CHARACTER_MAXIMUM_LENGTH AS max_length, "
        "IS_NULLABLE AS is_nullable FROM INFORMATION_SCHEMA.COLUMNS",
        properties,
    )
