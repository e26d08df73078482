"""Byte-level BPE: texts to token ids and back, long texts in parallel.

A text is cut into chunks that overlap. Each chunk is split into pre-tokens on
its own, wherever its row happens to be. A chunk's first pre-tokens may be wrong,
because the cut can lie inside one, but its boundaries soon agree with those of
the chunk before: from the first boundary that both have in their overlap, both
splits are the same. The text is stitched there, and the pieces between
stitches are encoded independently. If two chunks never agree (one pre-token
fills the overlap), the rest of that text is encoded as one piece.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stammwerk.llm.text_bytes import bound_batches

#: Characters of a text that one task splits, and of the next chunk that it also reads.
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10


@lru_cache(maxsize=2)
def encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content and a split pattern."""
    lines = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=merges, special_tokens={})


def _chunks(text: str) -> Iterator[tuple[int, str]]:
    for number, start in enumerate(range(0, max(len(text), 1), CHUNK_CHARS)):
        yield number, text[start : start + CHUNK_CHARS + OVERLAP_CHARS]


def _boundaries(chunk: str, number: int, pattern: str) -> tuple[list[int], list[int]]:
    """Pre-token boundaries in the overlaps with the chunk before and the one after.

    A boundary at the chunk's end is not one of the text. One that follows white
    space is left out, since a piece that ends there would be split otherwise.
    """
    base = number * CHUNK_CHARS
    ends = (m.end() for m in regex.finditer(pattern, chunk))
    found = [e for e in ends if e < len(chunk) and not chunk[e - 1].isspace()]
    head = [base + e for e in found if e <= OVERLAP_CHARS] if number else []
    return head, [base + e for e in found if e >= CHUNK_CHARS]


def _pieces(long_texts: DataFrame, pattern: str) -> DataFrame:
    """Cut texts longer than a chunk where their chunks' pre-tokens agree."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"], strict=True):
                for number, chunk in _chunks(text):
                    yield pd.DataFrame({"row": [row], "number": [number], "chunk": [chunk]})

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_boundaries(c, n, pattern) for c, n in zip(batch["chunk"], batch["number"], strict=True)]
            yield batch.assign(head=[h for h, _ in found], tail=[t for _, t in found])

    chunks = long_texts.mapInPandas(cut, "row string, number int, chunk string").repartition("row", "number")
    marked = chunks.mapInPandas(split, "row string, number int, chunk string, head array<long>, tail array<long>")
    text = Window.partitionBy("row").orderBy("number")
    agreed = F.array_min(F.array_intersect("head", F.lag("tail").over(text)))
    stitched = marked.withColumn("start", F.when(F.col("number") == 0, 0).otherwise(agreed))
    # Past a chunk that does not agree with the one before, nothing is known to be right.
    broken = F.max(F.col("start").isNull()).over(text)
    stitched = stitched.withColumn("broken", broken)
    piece = F.max(F.when(~F.col("broken"), F.col("number"))).over(text)
    following = F.lead(F.when(~F.col("broken"), F.col("start"))).over(text)
    base = F.col("number") * F.lit(CHUNK_CHARS)
    begin = F.when(F.col("broken"), base).otherwise(F.col("start")) - base
    last = F.lead("number").over(text).isNull()
    end = F.when(last, F.length("chunk")).otherwise(F.coalesce(following - base, F.lit(CHUNK_CHARS)))
    parts = stitched.select("row", "number", piece.alias("piece"), F.expr("chunk").alias("chunk"), begin.alias("begin"), end.alias("end"))
    parts = parts.select(
        "row", "piece", "number", F.expr("substring(chunk, int(begin) + 1, int(greatest(end - begin, 0)))").alias("part")
    )
    whole = parts.groupBy("row", "piece").agg(F.array_sort(F.collect_list(F.struct("number", "part"))).alias("parts"))
    return whole.select("row", "piece", F.concat_ws("", F.col("parts.part")).alias("text"))


def encode(docs: DataFrame, ranks: bytes, pattern: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, without special tokens.

    Returns one row for each row of ``docs``: ``id_col, n_tokens, ids``, where
    ``ids`` holds the token ids as little-endian unsigned 32-bit integers. A
    null or empty text has no tokens. ``ranks`` is the content of a rank file
    (``base64 rank`` lines) and ``pattern`` the split pattern that belongs to it.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = encoding(shared.value, pattern)
        for batch in batches:
            ids = [np.array(tokenizer.encode_ordinary(t), dtype="<u4").tobytes() for t in batch["text"]]
            yield batch.drop(columns="text").assign(ids=ids)

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    is_long = F.length("text") > CHUNK_CHARS
    short = texts.where(~is_long).mapInPandas(tokens, f"id {id_type}, ids binary")
    # A long text's row is known by its id and content, so repeated ids stay apart.
    long = texts.where(is_long).withColumn("row", F.concat_ws(" ", F.col("id").cast("string"), F.sha2("text", 256)))
    pieces = _pieces(long.select("row", "text").dropDuplicates(["row"]), pattern).repartition("row", "piece")
    encoded = pieces.mapInPandas(tokens, "row string, piece int, ids binary")
    whole = encoded.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("piece", "ids"))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    long_ids = long.select("id", "row").join(whole.select("row", joined.alias("ids")), "row").select("id", "ids")
    return short.unionByName(long_ids).select(
        F.col("id").alias(id_col), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids"
    )


def decode(encoded: DataFrame, ranks: bytes, pattern: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the ids in ``ids_col`` stand for, one after the other.

    They are UTF-8 when the ids are those of a whole text; ids cut elsewhere may
    end inside a character, which is why they are bytes and not text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def raw(ids: pd.Series) -> pd.Series:
        tokenizer = encoding(shared.value, pattern)
        return ids.map(lambda b: None if b is None else tokenizer.decode_bytes(np.frombuffer(b, dtype="<u4").tolist()))

    return encoded.withColumn("decoded", raw(ids_col))
