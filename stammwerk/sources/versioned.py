"""A stored table that takes changes by key and rewrites only what they touch.

Rows lie in buckets by a hash of their key. Merging changes writes the buckets in
which a changed key lies to a new folder, and then a record that names the folder
of every bucket; all other buckets keep their files. Earlier folders are never
touched, so a merge stopped half way is never read, and readers of the version
before are not disturbed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stammwerk.operators.graph import materialize
from stammwerk.sources.commits import read_records, write_record

VERSION_RECORD = "seq bigint, buckets int, parts array<struct<bucket: int, path: string>>, committed_at string"
#: Buckets of a new table. A merge rewrites at least one of them, so large tables want more.
BUCKETS = 32


class VersionedTable:
    """The table at ``root`` with the given columns, in buckets by ``keys``.

    A table keeps the number of buckets that it was first written with.
    """

    def __init__(self, spark: SparkSession, root: str, schema, keys: Sequence[str], buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.buckets = buckets

    def _latest(self):
        records = [r for r in read_records(self.spark, f"{self.root}/commits", VERSION_RECORD) if r.parts]
        return max(records, key=lambda r: (r.seq, r.committed_at), default=None)

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema).where("false")  # the planner sees that it is empty
        return self.spark.read.schema(self.schema).parquet(*paths)

    def current(self) -> DataFrame:
        """The latest committed version, or an empty table with the schema."""
        last = self._latest()
        return self._read([part.path for part in last.parts] if last else [])

    def merge(self, changes: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame], seq: int | None = None) -> DataFrame:
        """Put ``changes`` into the table and return its new version.

        ``combine(stored, changes)`` gets the stored rows of all touched buckets and
        returns what they hold from now on. It must keep every changed key. ``seq``
        orders the versions; by default the new one follows the latest. Changes with a
        ``seq`` that the table has reached are in it already and are not merged again.
        """
        last = self._latest()
        if last and seq is not None and seq <= last.seq:
            return self.current()
        parts = {part.bucket: part.path for part in last.parts} if last else {}
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(last.buckets if last else self.buckets)).cast("int")
        stored = []
        if parts:  # the first changes touch no stored rows and are written only once
            changes = materialize(changes)
            stored = [parts[row[0]] for row in changes.select(bucket).distinct().collect() if row[0] in parts]
        merged = combine(self._read(stored), changes)
        path = f"{self.root}/versions/{uuid.uuid4().hex}"
        # Rebalancing gives a small bucket one file and splits a large one over several tasks.
        merged.withColumn("_bucket", bucket).hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(path)
        written = self.spark.read.schema("_bucket int").parquet(path).distinct().collect()  # at most one row a bucket
        if not written:
            return self.current()
        parts |= {row[0]: f"{path}/_bucket={row[0]}" for row in written}
        record = {
            "seq": seq if seq is not None else last.seq + 1 if last else 0,
            "buckets": last.buckets if last else self.buckets,
            "parts": sorted(parts.items()),
            "committed_at": dt.datetime.now(dt.timezone.utc).isoformat(),
        }
        write_record(self.spark, f"{self.root}/commits/{uuid.uuid4().hex}", record, VERSION_RECORD)
        return self._read(list(parts.values()))
