"""Finding stretches of a text that repeat the same words with a fixed period.

A run is a stretch of words that are equal at a distance ``q``, its period, over at
least four periods. Long periods are found by minimizers at several scales: of the
grams of ``w`` words, the smallest of each ``w / 2`` neighbours is kept. Inside a run
with a period above ``w / 2`` and up to ``w``, two windows one period apart hold the same
grams and keep the same one, so a kept gram returns exactly one period later. Every such
pair seeds a run, which is extended word by word. Periods too short for that are found by
comparing all words with those one, two, ... places further on.

All texts of a batch are searched at once: the codes of their words differ from text to
text, so that no run crosses from one to the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stammwerk.llm.text_bytes import FACTORS, bound_batches, joined, mixed, small_batches

#: Shortest run in words, and in periods.
MIN_WORDS, MIN_PERIODS = 6, 4
#: Periods up to this one are found by direct comparison (a power of two).
DIRECT = 8


def _first_difference(codes: np.ndarray, at: int, period: int, step: int) -> int:
    """The nearest place from ``at`` on, to the right or left, that differs from the one a period later."""
    size = 32
    while True:
        if step > 0:
            stop = min(at + size, len(codes) - period)
            differs = codes[at:stop] != codes[at + period : stop + period]
            hit = int(differs.argmax()) if differs.any() else -1
            if hit >= 0 or stop == len(codes) - period:
                return at + hit if hit >= 0 else stop
            at = stop
        else:
            start = max(at + 1 - size, 0)
            differs = codes[start : at + 1] != codes[start + period : at + 1 + period]
            hit = int(differs[::-1].argmax()) if differs.any() else -1
            if hit >= 0 or start == 0:
                return at - hit if hit >= 0 else -1
            at = start - 1
        size *= 4


def _seeds(codes: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and distances of equal minimizers, scale by scale."""
    places, grams = np.arange(len(codes)), codes
    scale, level = 1, 0
    while True:
        if scale > DIRECT:
            span, width = scale // 2, 1
            order = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
            while width < span:  # the least of ever more neighbours; ties go to the left
                order = np.minimum(order[:-width], order[width:])
                width *= 2
            kept = np.unique(order & np.uint64(0xFFFFFFFF)).astype(np.int64)
            kept = kept[np.argsort(grams[kept], kind="stable")]
            distance = np.diff(places[kept])
            pair = (grams[kept[1:]] == grams[kept[:-1]]) & (distance > span) & (distance <= scale)
            yield places[kept[:-1]][pair], distance[pair]
        # A text needs room for a run of the next scale's shortest period.
        room = lengths >= MIN_PERIODS * (max(scale, DIRECT) + 1)
        if not room.any():
            return
        if not room.all():
            stays = np.repeat(room, lengths)
            places, grams, lengths = places[stays], grams[stays], lengths[room]
        # Past the end stand zeros: what seems equal there is not extended.
        following = np.zeros_like(grams)
        following[: max(len(grams) - scale, 0)] = grams[scale:]
        grams = mixed(joined(grams, following, level % 8))
        scale, level = scale * 2, level + 1


def find_runs(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All runs in texts given as codes of their words, one after the other.

    Equal codes must mean equal words of one text, and ``lengths`` are the texts' numbers
    of words. Returns rows of start, length and period, by start and then period.
    """
    found: dict[tuple[int, int], int] = {}

    def add(start: int, stop: int, period: int) -> None:
        length = stop - start + period
        if length >= max(MIN_WORDS, MIN_PERIODS * period):
            # A multiple of the period spans the same words; the smallest one counts.
            found[start, length] = min(period, found.get((start, length), period))

    for period in range(1, min(DIRECT, len(codes) - 1) + 1):
        equal = np.flatnonzero(codes[:-period] == codes[period:])
        if len(equal):
            edges = np.flatnonzero(np.diff(equal) > 1)
            for start, last in zip(equal[np.append(0, edges + 1)], equal[np.append(edges, len(equal) - 1)], strict=True):
                add(int(start), int(last) + 1, period)
    for places, distances in _seeds(codes, lengths):
        reached, before = 0, 0
        for k in np.lexsort((places, distances)):
            place, period = int(places[k]), int(distances[k])
            if period == before and place < reached:
                continue
            reached, before = _first_difference(codes, place, period, 1), period
            add(_first_difference(codes, place, period, -1) + 1, reached, period)
    rows = sorted((start, period, length) for (start, length), period in found.items())
    return np.array([(start, length, period) for start, period, length in rows], np.int64).reshape(-1, 3)


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that stay, joined by one space."""
    if len(runs):
        gone = np.zeros(len(words), bool)
        for start, length, period in runs:
            gone[start + period : start + length] = True
        words = [words[k] for k in np.flatnonzero(~gone)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the periodic runs of every text, and the text without their repetitions.

    Words are what stands between the white space characters of ASCII. A run has at least
    ``MIN_WORDS`` words and ``MIN_PERIODS`` periods, its period is its smallest one, and
    neither neighbour continues it. Returns one row for each row of ``docs``: ``id_col,
    runs`` (an array of ``start, length, period`` in words, by start and then period) and
    ``collapsed``: the words joined by single spaces, without those that any run holds
    after its first period. A null text counts as empty and has no run.
    """
    bound_batches(docs.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            texts = [text.split() if text else [] for text in batch.column(1).cast(pa.binary()).to_pylist()]
            lengths = np.array([len(words) for words in texts], np.int64)
            codes = np.fromiter((hash(w) for words in texts for w in words), np.int64, lengths.sum()).view(np.uint64)
            row = np.repeat(np.arange(len(texts), dtype=np.uint64), lengths)
            runs = find_runs(mixed(codes + row * FACTORS[9]), lengths)
            starts = np.append(0, np.cumsum(lengths))
            bounds = np.searchsorted(runs[:, 0], starts)
            offsets = pa.array(bounds, pa.int32())
            runs[:, 0] -= np.repeat(starts[:-1], np.diff(bounds))
            fields = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in range(3)], names=["start", "length", "period"])
            left = [_collapsed(words, runs[a:b]) for words, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True)]
            columns = [batch.column(0), pa.ListArray.from_arrays(offsets, fields), pa.array(left, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "runs", "collapsed"])

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    run = "struct<start: bigint, length: bigint, period: bigint>"
    return texts.mapInArrow(search, f"id {id_type}, runs array<{run}>, collapsed string").withColumnRenamed("id", id_col)


def summarize(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row for each text with its most repetitive run, and digests of the long results.

    The most repetitive run has the most periods, counted exactly; of equals, the one
    that starts first, then the one with the smallest period. ``runs_sha256`` covers a line
    ``start,length,period`` for each run, ``collapsed_sha256`` the collapsed text.
    """
    before = """(a, b) -> case
        when a.length * b.period <> b.length * a.period then int(sign(b.length * a.period - a.length * b.period))
        when a.start <> b.start then int(sign(a.start - b.start))
        else int(sign(a.period - b.period)) end"""
    lines = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')"
    return found.withColumn("top", F.expr(f"get(array_sort(runs, {before}), 0)")).select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.expr(lines), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
