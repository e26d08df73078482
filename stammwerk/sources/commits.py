"""Commit records: small JSON datasets that mark finished work in the shared folder.

A table copy or an export run counts as finished only when its commit record
exists, and a record is written only after the work it names succeeded. Work
left half done by a stopped run has no record, so no reader ever treats it as
complete, and a rerun can reuse every finished piece. Records are written and
read with Spark's JSON source, so they work on any file system Spark can use,
including object stores.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession


def write_record(spark: SparkSession, path: str, record: dict, schema: str) -> None:
    """Write one record as a new dataset at ``path`` (which must not exist)."""
    spark.createDataFrame([record], schema).coalesce(1).write.mode("errorifexists").json(path)


def read_records(spark: SparkSession, folder: str, schema: str) -> list[Row]:
    """All records under ``folder`` (each a dataset in a subfolder); none if it is absent."""
    try:
        return spark.read.schema(schema).json(f"{folder.rstrip('/')}/*").collect()
    except AnalysisException:
        return []
