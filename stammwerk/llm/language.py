"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased, everything but letters becomes one blank between words,
and all grams of one to four bytes of the rest are hashed into a fixed number of
buckets. Training sums the buckets per language in the cluster; only the finished
table of languages by buckets reaches the Spark driver. Scoring broadcasts its
logarithms and adds up, for a batch of texts, the rows of the buckets that occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stammwerk.llm.text_bytes import bound_batches, doubled_grams, flat_text, joined, mixed, slices, small_batches

#: Buckets for hashed grams. With L languages the model has L times as many numbers.
BUCKETS = 1 << 16
#: Added to each count, so that a gram unseen in a language does not rule it out.
SMOOTHING = 0.5
#: What a text without a letter is given.
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    """``log_probs`` has a row for each bucket and a column for each language."""

    languages: list[str]
    log_probs: np.ndarray
    log_priors: np.ndarray


def _letters(column: pa.Array) -> pa.Array:
    lowered = pc.utf8_lower(pc.fill_null(column, ""))
    return pc.replace_substring_regex(lowered, r"[^\pL\pM]+", " ")


def _buckets(data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each gram length the buckets of all grams, and where each row's grams end.

    A gram that would run into the next row is counted for neither.
    """
    grams = doubled_grams(data, 4)
    if 2 in grams and len(data) > 2:
        grams[3] = joined(grams[2][:-1], grams[1][2:], 8)
    for size, hashes in grams.items():
        bucket = (mixed(hashes) >> np.uint64(48)).astype(np.int64) % BUCKETS
        keep = np.ones(len(bucket), bool)
        for back in range(1, size):
            crossing = ends[:-1] - back
            keep[crossing[(crossing >= 0) & (crossing < len(keep))]] = False
        yield bucket[keep], np.concatenate([[0], np.cumsum(keep)])[np.minimum(ends, len(keep))]


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from every row that has a language and a letter in its text.

    Languages are equally likely beforehand, so the mix of the training rows
    does not decide about short texts. Without any usable row the model knows no
    language, and predicts ``und`` only.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in small_batches(batches, 0):
            langs = batch.column(1).to_numpy(zero_copy_only=False)
            starts, data = flat_text(_letters(batch.column(0)))
            for part in slices(starts, data, overlap=3):
                ends = part.starts[1:]
                owner = langs[part.first : part.last]
                for bucket, stops in _buckets(part.data, ends):
                    begins = np.concatenate([[0], stops[:-1]])
                    for lang in set(owner):
                        mine = [bucket[a:b] for a, b, o in zip(begins, stops, owner, strict=True) if o == lang]
                        total = sums.setdefault(lang, np.zeros(BUCKETS, np.int64))
                        total += np.bincount(np.concatenate(mine), minlength=BUCKETS)
        for lang, total in sums.items():
            used = np.flatnonzero(total)
            columns = [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "bucket", "n"])

    bound_batches(docs.sparkSession)
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    labelled = labelled.where("lang is not null and text is not null")
    counts = labelled.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    # At most BUCKETS rows for each language.
    rows = counts.toPandas()
    languages = sorted(rows["lang"].unique())
    table = np.full((BUCKETS, len(languages)), SMOOTHING)
    if languages:
        table[rows["bucket"], np.searchsorted(languages, rows["lang"].to_numpy(dtype=str))] += rows["n"].to_numpy(dtype=float)
    log_probs = np.log(table / table.sum(axis=0)) if languages else table
    return LanguageModel(languages, log_probs.astype(np.float32), np.zeros(len(languages)))


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Name the most likely language of every whole text.

    Returns one row for each row of ``docs``: ``id_col, lang_pred, score``. The
    score is the language's share of the probability, from 0 to 1, with the
    evidence taken as that of its square root in grams, because neighbouring
    grams overlap and are not independent. A text that is null, empty or has no
    letter is ``und`` with score 0.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, log_probs, log_priors = shared.value
        for batch in small_batches(batches, 1):
            letters = _letters(batch.column(1))
            starts, data = flat_text(letters)
            sums, grams = np.zeros((batch.num_rows, len(languages))), np.zeros(batch.num_rows)
            for part in slices(starts, data, overlap=3):
                rows = slice(part.first, part.last)
                for bucket, stops in _buckets(part.data, part.starts[1:]):
                    begins = np.concatenate([[0], stops[:-1]])
                    for k in range(len(languages)):
                        running = np.concatenate([[0.0], np.cumsum(log_probs[bucket, k], dtype=np.float64)])
                        sums[rows, k] += running[stops] - running[begins]
                    grams[rows] += stops - begins
            known = pc.match_substring_regex(letters, r"\pL").to_numpy(zero_copy_only=False) & bool(languages)
            names, best = np.full(batch.num_rows, UNDETERMINED, object), np.zeros(batch.num_rows)
            if known.any():
                logits = (log_priors + sums[known]) / np.sqrt(np.maximum(grams[known], 1))[:, None]
                shares = np.exp(logits - logits.max(axis=1, keepdims=True))
                top = logits.argmax(axis=1)
                names[known] = np.array(languages, object)[top]
                best[known] = 1 / shares.sum(axis=1)
            columns = [batch.column(0), pa.array(names, pa.string()), pa.array(best)]
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, "lang_pred", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(score, f"`{id_col}` {id_type}, lang_pred string, score double")
