"""Streaming maintenance of the current article table and the supplier counts.

Both read a table as a file stream, with their progress checkpointed in the shared
folder, and merge each micro-batch into a versioned table. That table is the
running result, so no second copy of it is kept in a state store. Each version
carries the number of its micro-batch, and a replayed micro-batch that the table
already holds is not merged again: after a stop, restarting from the checkpoint
neither loses nor double-applies rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stammwerk.functions.expressions import latest_version_order
from stammwerk.plans.articles import ARTICLE_KEY
from stammwerk.plans.current import merge_latest
from stammwerk.session import work_dir
from stammwerk.sources.commits import read_records, write_record
from stammwerk.sources.tables import table_path
from stammwerk.sources.versioned import VersionedTable

#: Bytes of files that one micro-batch reads. Every batch reads and writes stored rows again, so many small
#: files go into one.
BATCH_BYTES = 1 << 30
RUN_RECORD = "root string, files string, started_at string"


def progress_folder(spark: SparkSession, purpose: str, source_path: str) -> str:
    """The folder of the last run's progress, or a new one if a file it could read has changed.

    A file counts as changed when its length or its time of change differs. New files
    leave the progress valid.
    """
    jobs = work_dir(spark, purpose, hashlib.sha1(os.path.abspath(source_path).encode()).hexdigest()[:16])
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source_path)
    files = files.select("path", "length", "modificationTime")
    last = max(read_records(spark, f"{jobs}/runs", RUN_RECORD), key=lambda run: run.started_at, default=None)
    run = uuid.uuid4().hex
    root = f"{jobs}/{run}"
    if last and spark.read.parquet(last.files).join(files, files.columns, "left_anti").isEmpty():
        root = last.root
    listed = f"{jobs}/files/{run}"
    files.write.parquet(listed)
    record = {"root": root, "files": listed, "started_at": dt.datetime.now(dt.timezone.utc).isoformat()}
    write_record(spark, f"{jobs}/runs/{run}", record, RUN_RECORD)
    return root


def _stream(spark: SparkSession, path: str, batch_bytes: int) -> DataFrame:
    schema = spark.read.parquet(path).schema
    # A pattern lets the file source watch a single file as well as a folder; this one fits the exact name only.
    exact = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(exact)


def _merge_stream(rows: DataFrame, sink: VersionedTable, combine: Callable[[DataFrame, DataFrame], DataFrame], root: str) -> DataFrame:
    """Merge the stream's new rows into ``sink`` and return the table once the stream has caught up."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        sink.merge(batch, combine, batch_id)

    q = (
        rows.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return sink.current()


def run_article_changes(spark: SparkSession, source_path: str, root: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream article change rows into the current article table at ``root``.

    The table keeps, per key, the greatest (change time, row version, row); late
    rows lose against what it holds, and no row is dropped for lateness. Returns
    the current table after the stream has caught up.
    """
    changes = _stream(spark, source_path, batch_bytes)
    sink = VersionedTable(spark, f"{root}/table", changes.schema, ARTICLE_KEY)
    return _merge_stream(changes, sink, merge_latest, root)


def run_supplier_counts(spark: SparkSession, source_path: str, root: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream supplier rows into per-article row counts at ``root``.

    Each new row adds one to the count that the table holds for its key.
    """
    rows = _stream(spark, source_path, batch_bytes).select(*ARTICLE_KEY, F.lit(1).cast("bigint").alias("AnzahlLieferanten"))
    schema = "Mandant smallint, Artikelnummer string, AnzahlLieferanten bigint"
    sink = VersionedTable(spark, f"{root}/table", schema, ARTICLE_KEY)

    def add(stored: DataFrame, new: DataFrame) -> DataFrame:
        return stored.unionByName(new).groupBy(*ARTICLE_KEY).agg(F.sum("AnzahlLieferanten").alias("AnzahlLieferanten"))

    return _merge_stream(rows, sink, add, root)


def stream_article_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current article table, maintained from the article extract read as a stream."""
    path = table_path(source_dir, "articles")
    return run_article_changes(spark, path, progress_folder(spark, "streams/current_articles", path))


def stream_supplier_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplier rows per article key, maintained from the supplier table read as a stream."""
    path = table_path(source_dir, "article_suppliers")
    return run_supplier_counts(spark, path, progress_folder(spark, "streams/article_supplier_counts", path))


STREAM_SUPPLIER_COUNTS_SQL = """
SELECT Mandant, Artikelnummer, CAST(count(*) AS BIGINT) AS AnzahlLieferanten FROM article_suppliers
GROUP BY Mandant, Artikelnummer
"""

STREAM_ARTICLE_CHANGES_SQL = """
SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY Mandant, Artikelnummer
    ORDER BY GeaendertAm DESC NULLS LAST, "Timestamp" DESC) AS _rn FROM articles) WHERE _rn = 1
"""
