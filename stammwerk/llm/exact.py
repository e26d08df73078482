"""Exact deduplication with an extendible-hash index.

Every distinct text is one entry of the index: a 64-bit key, the digest of its
bytes, the id that stays and the number of rows. Entries are made by grouping on
key and text. The grouping compares the texts' bytes, so texts whose keys collide
stay separate entries in one chain, and copies are combined in the tasks that read
them, before anything is shuffled.

A directory maps the leading bits of a key to a bucket. It doubles while a bucket
holds more entries than it may; only overfull buckets are split. The index is
written to the cluster's shared folder in key order, so that each file, and the
task that made it, owns a range of buckets. Rows find their entry by key and
digest. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stammwerk.operators.graph import materialize
from stammwerk.session import work_dir

#: Entries that a bucket may hold before it is split.
BUCKET_ENTRIES = 100_000
#: Bits of a key, and so the deepest directory.
KEY_BITS = 64


def _slot(key: Column, depth: int) -> Column:
    """The directory slot of a key: its leading ``depth`` bits."""
    return F.shiftrightunsigned(key, KEY_BITS - depth) if depth else F.lit(0).cast("long")


def directory(entries: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> tuple[DataFrame, list[int]]:
    """Split buckets until none holds more than ``bucket_entries`` distinct keys.

    Returns the buckets (``depth, slot, keys``: a bucket owns the keys whose leading
    ``depth`` bits are ``slot``) and the depths that occur. There are about as many
    buckets as the index has multiples of ``bucket_entries``.
    """
    keys = entries.select("key").distinct()
    # As many doublings as the number of keys asks for in any case.
    depth = min(max(0, (keys.count() // bucket_entries).bit_length() - 1), KEY_BITS)
    level = keys.groupBy(_slot(F.col("key"), depth).alias("slot")).agg(F.count(F.lit(1)).alias("keys"))
    done, depths = None, []
    while True:
        level = materialize(level.select(F.lit(depth).alias("depth"), "slot", "keys"))
        overfull = level.where((F.col("keys") > bucket_entries) & F.lit(depth < KEY_BITS))
        fitting = level.join(overfull.select("slot"), "slot", "left_anti").select("depth", "slot", "keys")
        done = fitting if done is None else done.unionByName(fitting)
        depths.append(depth)
        if overfull.isEmpty():
            return done, depths
        split = keys.join(overfull.select("slot"), _slot(F.col("key"), depth) == F.col("slot"), "left_semi")
        depth += 1
        level = split.groupBy(_slot(F.col("key"), depth).alias("slot")).agg(F.count(F.lit(1)).alias("keys"))


def build_index(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_entries: int = BUCKET_ENTRIES
) -> DataFrame:
    """Index the distinct texts of ``docs``; a null text counts as an empty one.

    Returns the index as read from its files: ``depth, slot`` (the bucket), ``key``,
    ``digest`` (SHA-256 of the UTF-8 bytes, lowercase hex), ``keep_id`` (the largest
    id with that text) and ``group_size`` (the rows with it).
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    chained = texts.groupBy(F.xxhash64("text").alias("key"), "text").agg(
        F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    entries = materialize(chained.select("key", F.sha2("text", 256).alias("digest"), "keep_id", "group_size"))
    buckets, depths = directory(entries, bucket_entries)
    # A key has one slot at each depth, and exactly one of them is a bucket.
    slots = F.array(*(F.struct(F.lit(d).alias("depth"), _slot(F.col("key"), d).alias("slot")) for d in depths))
    placed = entries.select("*", F.inline(slots)).join(buckets.select("depth", "slot"), ["depth", "slot"])
    path = work_dir(docs.sparkSession, "exact-index")
    placed.repartitionByRange("key", "digest").sortWithinPartitions("key", "digest").write.parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_entries: int = BUCKET_ENTRIES
) -> DataFrame:
    """Find for each row the row that stays among those with the same text.

    Texts are equal when all their bytes are; null counts as empty. Of equal texts
    the row with the largest id stays. Returns one row for each row of ``docs``:
    ``id_col, keep_id, group_size, kept, text_sha256``. Rows that repeat both id and
    text are all kept or all dropped; a row without an id is never kept, and
    ``keep_id`` is null if no row of its text has one.
    """
    index = build_index(docs, id_col, text_col, bucket_entries).select("key", "digest", "keep_id", "group_size")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("key"), F.sha2(text, 256).alias("digest"))
    return rows.join(index, ["key", "digest"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.coalesce(F.col("id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
