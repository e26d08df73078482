"""Removing passages that repeat earlier text, with a sparse suffix array.

A string of ``WINDOW`` bytes is a repeat when it also starts earlier in the corpus.
Comparing all suffixes would move a hundred times the corpus, so the array holds
only sampled ones: each window elects, by the smallest hash of its ``GRAM``-byte
grams, one suffix that starts inside it. Equal windows elect the same one, wherever
they stand, and neighbouring windows mostly agree.

1. Elected suffixes are ordered by their leading tokens: first the gram itself,
   then all the text that its windows cover, then the place in the corpus. Sampled
   splitters deal ranges of this order to tasks, and each task sorts its range by
   these keys. Neighbours with equal text are repeats of the first one.
2. Suffixes that share only the gram are compared window by window in the same
   order, with the text around them.
3. A range can begin or end inside a run of equal suffixes, so whatever touches its
   boundaries also goes to the second step. Suffixes that share a gram meet in one
   task there, unless they are more than a task should hold. Such a group is dealt in
   parts, whose windows are compared across their boundaries by taking the first
   place of each. A passage found in a third of all documents is therefore spread
   over many tasks like any other text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stammwerk.llm.text_bytes import FACTORS, bound_batches, doubled_grams, flat_text, joined, mixed, slices, small_batches
from stammwerk.operators.graph import materialize

#: Bytes of a string that counts as a repeat.
WINDOW = 100
#: Bytes by which a suffix is elected and first compared.
GRAM = 36
#: Suffixes sharing a gram that one task compares; larger groups are dealt in parts.
PART_SUFFIXES = 50_000
#: Kinds of marks: windows that repeat earlier text; windows that do unless they are
#: listed as first; and windows that no earlier place has.
REPEAT, UNLESS_FIRST, FIRST = 0, 1, 2


def _window_hashes(grams: dict[int, np.ndarray], count: int) -> np.ndarray:
    """Hashes of all ``WINDOW``-byte strings, from two 64-byte grams that cover them."""
    return mixed(joined(grams[64][:count], grams[64][WINDOW - 64 :][:count], 9))


def _elected(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Elected suffixes: gram hash, hash of the covered text, first window and their number."""
    count = len(data) - WINDOW + 1
    grams = doubled_grams(data, 64)
    lead = mixed(joined(grams[32][: len(data) - GRAM + 1], grams[4][32:], 7))
    # The upper half orders grams, the lower half is the place: ties go to the left.
    order = (lead & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(lead), dtype=np.uint64)
    width, span = 1, WINDOW - GRAM + 1
    while 2 * width <= span:
        order = np.minimum(order[:-width], order[width:])
        width *= 2
    least = np.minimum(order[:count], order[span - width :][:count])
    suffix = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    change = np.ones(count, bool)
    change[1:] = suffix[1:] != suffix[:-1]
    # Windows must lie inside one row: runs also end where the first crossing one starts.
    change[ends[:-1][ends[:-1] < count]] = True
    crossing = ends - WINDOW + 1
    change[crossing[(crossing > 0) & (crossing < count)]] = True
    begin = np.flatnonzero(change)
    number = np.diff(np.append(begin, count))
    inside = begin + WINDOW <= ends[np.searchsorted(ends, begin, side="right")]
    begin, number = begin[inside], number[inside]
    windows = _window_hashes(grams, count)
    text = joined(windows[begin], windows[begin + number - 1], 10) + number.astype(np.uint64) * FACTORS[11]
    return lead[suffix[begin]], mixed(text), begin, number


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        starts, data = flat_text(batch.column(1))
        for part in slices(starts, data, overlap=WINDOW - 1):
            if len(part.data) < WINDOW:
                continue
            lead, text, begin, number = _elected(part.data, part.starts[1:])
            row = np.searchsorted(part.starts, begin, side="right") - 1
            at = begin - part.starts[row] + part.skipped
            columns = [lead.view(np.int64), text.view(np.int64), ids[part.first + row], at, number.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["lead", "text", "id", "at", "n"])


def _changes(*keys: np.ndarray) -> np.ndarray:
    """Where any key differs from that of the row before; true for the first row."""
    out = np.ones(len(keys[0]), bool)
    out[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return out


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell repeats from suffixes that only share the gram with another one.

    The latter are returned with ``lead``, to be compared window by window, and so
    are the first row and the heads of the last runs, which may continue elsewhere.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        lead, text, ids, at, n = (c.to_numpy() for c in batch.columns)
        new_lead, new_text = _changes(lead), _changes(lead, text)
        head = np.flatnonzero(new_text)[np.cumsum(new_text) - 1]
        repeat = (ids != ids[head]) | (at != at[head])
        run = np.cumsum(new_lead) - 1
        partly = new_text & (np.bincount(run, weights=new_text) > 1)[run]
        partly[0] = True
        partly[head[-1]] = partly[np.flatnonzero(new_lead)[-1]] = True
        kept = repeat | partly
        columns = [pa.array(lead, mask=repeat), batch.column(2), batch.column(3), batch.column(4)]
        yield pa.RecordBatch.from_arrays(columns, names=["lead", "id", "at", "n"]).filter(pa.array(kept))


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the text that the windows of partly shared suffixes cover."""
    for batch in small_batches(batches, 1):
        ids = batch.column(0)
        starts, data = flat_text(batch.column(1))
        marks = batch.column(2)
        flat = marks.flatten()
        lead, part, at, n = (flat.field(k).to_numpy() for k in range(4))
        row = np.repeat(np.arange(batch.num_rows), np.diff(marks.offsets.to_numpy()))
        lengths = n.astype(np.int64) + WINDOW - 1
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        covered = data[np.arange(offsets[-1]) + np.repeat(starts[row] + at - offsets[:-1], lengths)]
        around = pa.Array.from_buffers(
            pa.binary(), len(row), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(covered)]
        )
        yield pa.RecordBatch.from_arrays(
            [pa.array(lead), pa.array(part), ids.take(pa.array(row)), pa.array(at), around],
            names=["lead", "part", "id", "at", "around"],
        )


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted batches anew, so that none ends inside a group of ``lead`` and ``part``."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        lead, part = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        new = _changes(lead, part)
        if waiting:
            last = waiting[-1].slice(waiting[-1].num_rows - 1)
            new[0] = last.column(0)[0].as_py() != lead[0] or last.column(1)[0].as_py() != part[0]
        begins = np.flatnonzero(new)
        if len(begins):
            waiting.append(batch.slice(0, begins[-1]))
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
            waiting = []
            batch = batch.slice(begins[-1])
        waiting.append(batch)
    if waiting:
        yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()


def _compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark windows that an earlier suffix of the same gram also has.

    For a group dealt in parts (``part`` is not 0), the windows not repeated in this
    part are returned with their hash, to be compared across parts.
    """
    for batch in _whole_groups(batches):
        if not batch.num_rows:
            continue
        lead, part_of, ids, at = (batch.column(k).to_numpy() for k in range(4))
        around = batch.column(4)
        ends = np.frombuffer(around.buffers()[1], np.int32)[around.offset :][: len(around) + 1].astype(np.int64)
        data = np.frombuffer(around.buffers()[2], np.uint8)
        hashes, rows, places = [], [], []
        for part in slices(ends, data):
            count = len(part.data) - WINDOW + 1
            row = np.searchsorted(part.starts, np.arange(count), side="right") - 1
            inside = np.arange(count) + WINDOW <= part.starts[row + 1]
            hashes.append(_window_hashes(doubled_grams(part.data, 64), count)[inside])
            rows.append(row[inside] + part.first)
            places.append((np.arange(count) - part.starts[row])[inside])
        window, row, place = (np.concatenate(x) for x in (hashes, rows, places))
        place = place + at[row]
        order = np.lexsort((place, ids[row], window, part_of[row], lead[row]))
        window, row, place = window[order], row[order], place[order]
        new = _changes(lead[row], part_of[row], window)
        head = np.flatnonzero(new)[np.cumsum(new) - 1]
        repeat = (ids[row] != ids[row[head]]) | (place != place[head])
        edge = ~repeat & (part_of[row] > 0)
        kept = np.flatnonzero(repeat | edge)
        # Neighbouring repeats of a document become one mark.
        kept = kept[np.lexsort((place[kept], ids[row[kept]], edge[kept]))]
        new = _changes(edge[kept], ids[row[kept]], place[kept] - np.arange(len(kept))) | edge[kept]
        begin = np.flatnonzero(new)
        number = np.diff(np.append(begin, len(kept))).astype(np.int32)
        first = kept[begin]
        columns = [
            pa.array(lead[row[first]], mask=~edge[first]),
            pa.array(window[first].view(np.int64), mask=~edge[first]),
            pa.array(ids[row[first]]),
            pa.array(place[first]),
            pa.array(number),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["lead", "window", "id", "at", "n"])


def removed_spans(length: int, kinds: np.ndarray, at: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the bytes that marked windows cover, as maximal runs."""
    starts = np.zeros(length + 1, np.int64)
    doubtful = kinds == UNLESS_FIRST
    repeated = np.zeros(length + 1, bool)
    repeated[at[doubtful]] = True
    repeated[at[kinds == FIRST]] = False
    certain = kinds == REPEAT
    np.add.at(starts, at[certain], 1)
    np.add.at(starts, at[certain] + n[certain], -1)
    repeated |= np.cumsum(starts) > 0
    windows = np.flatnonzero(repeated)
    if not len(windows):
        return windows, windows
    gap = np.diff(windows) > WINDOW
    return windows[np.append(True, gap)], windows[np.append(gap, True)] + WINDOW


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 1):
        starts, data = flat_text(batch.column(1))
        marks = batch.column(2)
        offsets = marks.offsets.to_numpy()
        flat = marks.flatten()
        kinds, at, n = (flat.field(k).to_numpy(zero_copy_only=False) for k in range(3))
        base = offsets[0]
        kept, spans = [], []
        for k in range(batch.num_rows):
            text = data[starts[k] : starts[k + 1]]
            own = slice(offsets[k] - base, offsets[k + 1] - base)
            begins, ends = removed_spans(len(text), kinds[own], at[own], n[own])
            stay = zip(np.append(0, ends), np.append(begins, len(text)), strict=True)
            kept.append(b"".join(text[a:b].tobytes() for a, b in stay))
            spans.append([{"start": int(a), "end": int(b)} for a, b in zip(begins, ends, strict=True)])
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        columns = [batch.column(0), pa.array(np.diff(starts)), pa.array(kept, pa.binary()), pa.array(spans, span)]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "n_bytes", "kept_bytes", "removed"])


def as_text(kept_bytes: Column) -> Column:
    """Bytes left by a cut as text, without the parts of characters that it split."""

    @F.pandas_udf("string")
    def decoded(column: pd.Series) -> pd.Series:
        return column.map(lambda b: bytes(b).decode("utf-8", "ignore"))

    return decoded(kept_bytes)


def _mark(places: DataFrame, kind: int) -> DataFrame:
    return places.select("id", F.lit(kind).cast("byte").alias("kind"), "at", "n")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte that lies in a ``WINDOW``-byte string which also starts earlier.

    Earlier means in a document with a smaller id, or further left in the same
    one. Strings lie inside one document and are judged on the texts as given, so a
    passage always stays in full where it comes first. Returns one row for each row
    of ``docs`` that has an id (an integer): ``id_col, n_bytes, kept_bytes`` (the
    UTF-8 bytes that stay; a cut may fall inside a character) and ``removed`` (the
    maximal runs cut, as ``start, end`` in bytes). Null counts as empty, and texts
    shorter than a window stay as they are. Rows that repeat an id must repeat its
    text; they count as one document and get the same result.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.where("id is not null")
    suffixes = texts.mapInArrow(_suffixes, "lead long, text long, id long, at long, n int")
    keys = ["lead", "text", "id", "at"]
    ordered = suffixes.repartitionByRange(*keys).sortWithinPartitions(*keys)
    marks = materialize(ordered.mapInArrow(_compare_neighbours, "lead long, id long, at long, n int"))
    partly = marks.where("lead is not null")
    large = partly.groupBy("lead").agg(F.ceil(F.count(F.lit(1)) / PART_SUFFIXES).alias("parts")).where("parts > 1")
    part = F.coalesce(F.expr("int(pmod(xxhash64(id), parts)) + 1"), F.lit(0)).alias("part")
    dealt = partly.join(large, "lead", "left").select("id", F.struct("lead", part, "at", "n").alias("mark"))
    by_text = dealt.groupBy("id").agg(F.collect_list("mark").alias("marks"))
    around = texts.join(by_text, "id").mapInArrow(_surroundings, "lead long, part int, id long, at long, around binary")
    compared = around.repartitionByRange("lead", "part").sortWithinPartitions("lead", "part")
    compared = compared.mapInArrow(_compare_windows, "lead long, window long, id long, at long, n int")
    edges = compared.where("window is not null")
    first = edges.groupBy("lead", "window").agg(F.min(F.struct("id", "at")).alias("place"))
    found = (
        _mark(marks.where("lead is null"), REPEAT)
        .unionByName(_mark(compared.where("window is null"), REPEAT))
        .unionByName(_mark(edges, UNLESS_FIRST))
        .unionByName(_mark(first.select("place.id", "place.at", F.lit(1).alias("n")), FIRST))
    )
    by_text = found.groupBy("id").agg(F.collect_list(F.struct("kind", "at", "n")).alias("marks"))
    none = F.expr("cast(array() as array<struct<kind: tinyint, at: bigint, n: int>>)")
    marked = texts.join(by_text, "id", "left").select("id", "text", F.coalesce("marks", none).alias("marks"))
    span = "array<struct<start: bigint, end: bigint>>"
    cut = marked.mapInArrow(_cut, f"id long, n_bytes long, kept_bytes binary, removed {span}")
    return cut.withColumnRenamed("id", id_col)
