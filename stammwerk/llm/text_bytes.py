"""Arrow text columns as flat byte arrays, and rolling hashes over them.

Inside a task a batch of texts is one buffer of UTF-8 bytes with row offsets.
The helpers here cut it into slices that fit the CPU cache, so memory stays
small however long a text is, and hash every n-gram of a slice with a few array
operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Bytes hashed at a time; arrays of eight bytes for each then stay in the cache.
SLICE_BYTES = 1 << 16
#: Bytes of text that a task works on at a time, apart from longer single texts.
BATCH_BYTES = 1 << 21
_ARROW_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _spread(start: int, count: int) -> np.ndarray:
    """``count`` well spread 64-bit values, made by the splitmix64 rule."""
    x = (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(start)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random-looking code for each byte value, and odd factors for joining hashes.
BYTE_CODES = _spread(0, 256)
FACTORS = _spread(1000, 16) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """``x`` with its bits scrambled, so that any of them can order or bucket."""
    x = (x ^ (x >> np.uint64(32))) * FACTORS[14]
    x ^= x >> np.uint64(29)
    x *= FACTORS[15]
    x ^= x >> np.uint64(32)
    return x


def joined(left: np.ndarray, right: np.ndarray, level: int) -> np.ndarray:
    """Hashes of neighbouring pieces, from the hashes of the left and right piece."""
    out = left * FACTORS[level]
    out ^= out >> np.uint64(29)
    out += right
    return out


def doubled_grams(data: np.ndarray, longest: int) -> dict[int, np.ndarray]:
    """Hashes of all 1-, 2-, 4-, ... ``longest``-grams of ``data``, by length."""
    grams = {1: BYTE_CODES[data]}
    size, level = 1, 0
    while size < longest and len(data) >= 2 * size:
        h = grams[size]
        grams[size * 2] = joined(h[:-size], h[size:], level)
        size, level = size * 2, level + 1
    return grams


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets and bytes of a text column; a null is an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return starts, np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)


def bound_batches(spark: SparkSession) -> None:
    """Have Spark send texts to Python tasks in batches of ``BATCH_BYTES``.

    By default only rows are counted, and ten thousand long texts can fill an executor
    on either side. The session keeps this setting; one that it has already stays.
    """
    if spark.conf.get(_ARROW_BYTES, None) is None:
        spark.conf.set(_ARROW_BYTES, str(BATCH_BYTES))


def small_batches(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``BATCH_BYTES`` of text in ``column``, or of one row.

    A session may have its own, larger limit for what Spark sends, and the arrays made
    of a batch take many times its memory.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()
        starts = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        row = 0
        while row < batch.num_rows:
            last = int(np.searchsorted(starts, starts[row] + BATCH_BYTES, side="right")) - 1
            last = min(max(last, row + 1), batch.num_rows)
            yield batch.slice(row, last - row)
            row = last


class Slice(NamedTuple):
    """Whole rows ``first`` to ``last - 1``, or a part of one long row from byte ``skipped``."""

    first: int
    last: int
    skipped: int
    data: np.ndarray
    starts: np.ndarray  # of the rows in data, and its end


def slices(starts: np.ndarray, data: np.ndarray, overlap: int = 0) -> Iterator[Slice]:
    """Cut a batch into slices of about ``SLICE_BYTES``.

    Rows longer than that come in parts, each with ``overlap`` bytes of the next.
    """
    row, rows = 0, len(starts) - 1
    while row < rows:
        begin = starts[row]
        last = int(np.searchsorted(starts, begin + SLICE_BYTES, side="right")) - 1
        if last > row:
            last = min(last, rows)
            yield Slice(row, last, 0, data[begin : starts[last]], starts[row : last + 1] - begin)
            row = last
            continue
        end = starts[row + 1]
        for at in range(begin, end, SLICE_BYTES):
            stop = min(at + SLICE_BYTES + overlap, end)
            yield Slice(row, row + 1, int(at - begin), data[at:stop], np.array([0, stop - at]))
            if stop == end:
                break
        row += 1


#: The white space characters of ASCII, which separate words.
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
_IN_WORD = np.ones(256, bool)
_IN_WORD[list(SPACES)] = False
#: Codes of bytes with A-Z read as a-z.
_LOWER_CODES = BYTE_CODES.copy()
_LOWER_CODES[65:91] = BYTE_CODES[97:123]
_BASE = FACTORS[12]
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, 2 * SLICE_BYTES), _powers(_BASE_INVERSE, 2 * SLICE_BYTES)


def _cut_at_spaces(starts: np.ndarray, data: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """First row, end row, first byte and end byte of slices that cut no word."""
    row, rows = 0, len(starts) - 1
    while row < rows:
        begin, end = starts[row], starts[row + 1]
        last = min(int(np.searchsorted(starts, begin + SLICE_BYTES, side="right")) - 1, rows)
        if last > row:
            yield row, last, begin, starts[last]
            row = last
            continue
        while begin < end:
            stop = min(begin + SLICE_BYTES, end)
            while stop < end and _IN_WORD[data[stop]]:
                gaps = np.flatnonzero(~_IN_WORD[data[stop : stop + SLICE_BYTES]])
                stop = min(stop + int(gaps[0]) if len(gaps) else stop + SLICE_BYTES, end)
            yield row, row + 1, begin, stop
            begin = stop
        row += 1


def word_hashes(starts: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a batch in order, A-Z lower-cased, and each row's number of words."""
    counts = np.zeros(len(starts) - 1, np.int64)
    found = []
    for first, last, begin, stop in _cut_at_spaces(starts, data):
        part = data[begin:stop]
        if not len(part):
            continue
        edges = np.clip(starts[first : last + 1], begin, stop) - begin
        word = _IN_WORD[part]
        opens, closes = word.copy(), word.copy()
        opens[1:] &= ~word[:-1]
        closes[:-1] &= ~word[1:]
        inner = edges[(edges > 0) & (edges < len(part))]  # words also end where a row does
        opens[inner] = word[inner]
        closes[inner - 1] = word[inner - 1]
        at, to = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        up, down = (_UP, _DOWN) if len(part) <= len(_UP) else (_powers(_BASE, len(part)), _powers(_BASE_INVERSE, len(part)))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_LOWER_CODES[part] * up[: len(part)], out=sums[1:])
        found.append(mixed((sums[to] - sums[at]) * down[at] + (to - at).astype(np.uint64)))
        counts[first:last] += np.diff(np.searchsorted(at, edges))
    return np.concatenate(found) if found else np.zeros(0, np.uint64), counts
