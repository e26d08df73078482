"""Quality grades by ordinal regression on hashed words.

A grade is an ordered rating from 0 to K - 1. One weight for each hashed word gives
a text its place on a common scale, and K - 1 ordered thresholds cut the scale:
P(grade >= k) = sigmoid(place - threshold k). All grades share the weights, so few
ratings of one grade are enough to place its threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stammwerk.llm.text_bytes import flat_text, small_batches, word_hashes

#: Buckets for hashed words, and so the number of weights.
BUCKETS = 1 << 18
#: Rated rows that a model is fitted on at most, chosen by a hash of their id.
MAX_RATED = 20_000
#: Strength of the pull of all weights to zero, and the passes over the ratings.
RIDGE, PASSES = 2e-4, 300


class GradeModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray


def _word_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of each text, flat, and where each text's begin."""
    hashes, counts = word_hashes(*flat_text(column))
    owner = np.repeat(np.arange(len(counts)), counts)
    both = np.unique(owner * BUCKETS + (hashes >> np.uint64(40)).astype(np.int64) % BUCKETS)
    return both % BUCKETS, np.searchsorted(both, np.arange(len(counts) + 1) * BUCKETS)


def _sums(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    running = np.concatenate([[0.0], np.cumsum(values)])
    return running[begins[1:]] - running[begins[:-1]]


def _tails(places: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """P(grade >= k) for k = 0 to K, one column each."""
    inner = 1 / (1 + np.exp(-np.clip(places[:, None] - thresholds, -30, 30)))
    return np.hstack([np.ones((len(places), 1)), inner, np.zeros((len(places), 1))])


def fit(buckets: np.ndarray, begins: np.ndarray, grades: np.ndarray, ridge: float = RIDGE, passes: int = PASSES) -> GradeModel:
    """Maximise the likelihood of the grades with Adam steps on all of them."""
    top, rows = int(grades.max(initial=0)), len(grades)
    weights = np.zeros(BUCKETS)
    # The first threshold, then the logarithms of the gaps: so they stay in order.
    cuts = np.zeros(top)
    state = [np.zeros_like(x) for x in (weights, weights, cuts, cuts)]
    owner = np.repeat(np.arange(rows), np.diff(begins))
    for step in range(1, passes + 1 if rows and top else 1):
        thresholds = np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:])]))
        tails = _tails(_sums(weights[buckets], begins), thresholds)
        at = np.arange(rows)
        upper, lower = tails[at, grades], tails[at, grades + 1]
        share = np.maximum(upper - lower, 1e-12)
        slope_upper, slope_lower = upper * (1 - upper) / share, lower * (1 - lower) / share
        by_place = -(slope_upper - slope_lower) / rows
        by_cut = np.zeros(top + 2)
        np.add.at(by_cut, grades, slope_upper / rows)
        np.add.at(by_cut, grades + 1, -slope_lower / rows)
        after = np.cumsum(by_cut[1 : top + 1][::-1])[::-1]
        slopes = (
            np.bincount(buckets, by_place[owner], BUCKETS) + ridge * weights,
            after * np.concatenate([[1.0], np.exp(cuts[1:])]),
        )
        for k, (values, slope) in enumerate(zip((weights, cuts), slopes, strict=True)):
            mean, square = state[2 * k], state[2 * k + 1]
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            values -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return GradeModel(weights, np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:])])))


def train(
    docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_rated: int = MAX_RATED
) -> GradeModel:
    """Fit a model on the texts that ``ratings`` (``id_col, grade``) grades.

    Rows without a grade or text are left out. At most ``max_rated`` ratings are
    used, spread evenly by a hash of the id, so their words fit in the driver's
    memory. With no rating, or one grade only, every text gets the lowest grade.
    """
    rated = ratings.select(F.col(id_col).alias("id"), F.col("grade").cast("int").alias("grade"))
    rated = rated.where("id is not null and grade >= 0").orderBy(F.xxhash64("id"), "id", "grade").limit(max_rated)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 0):
            buckets, begins = _word_buckets(batch.column(0))
            lists = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(buckets, pa.int32()))
            yield pa.RecordBatch.from_arrays([lists, batch.column(1)], names=["buckets", "grade"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    # The ratings have max_rated rows at most.
    rows = texts.join(F.broadcast(rated), "id").select("text", "grade").mapInArrow(features, "buckets array<int>, grade int")
    found = rows.toArrow()
    lists = found["buckets"].combine_chunks()
    begins = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    return fit(lists.flatten().to_numpy(), begins, found["grade"].to_numpy())


def grade(
    docs: DataFrame,
    model: GradeModel,
    wanted: int,
    least: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Grade every whole text, and select those that probably reach grade ``wanted``.

    Returns one row for each row of ``docs``: ``id_col, expected_grade`` (a mean, so
    between grades), ``tail_probability`` (of a grade of at least ``wanted``) and
    ``kept`` (whether that is at least ``least``). A null text, or one without a
    word, has grade 0 and probability 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, thresholds = shared.value
        for batch in small_batches(batches, 1):
            buckets, begins = _word_buckets(batch.column(1))
            tails = _tails(_sums(weights[buckets], begins), thresholds)
            tails[np.diff(begins) == 0, 1:] = 0
            tail = tails[:, min(wanted, tails.shape[1] - 1)]
            columns = [batch.column(0), pa.array(tails[:, 1:].sum(axis=1)), pa.array(tail), pa.array(tail >= least)]
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, "expected_grade", "tail_probability", "kept"])

    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, expected_grade double, tail_probability double, kept boolean"
    return docs.select(id_col, text_col).mapInArrow(score, schema)
