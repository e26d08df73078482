"""The stages of the corpus pipeline on documents made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, n_chars long"


def words(seed: int, count: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 9))) for _ in range(count))


def texts(frame) -> list[str]:
    return sorted(row.text for row in frame.collect())


def frame(spark, rows):
    return spark.createDataFrame([(doc_id, text, "en", len(text or "")) for doc_id, text in rows], SCHEMA)


def test_texts_that_share_an_id_or_have_none_are_kept(spark):
    rows = [(1, words(1)), (1, words(2)), (1, words(2)), (None, words(3)), (None, words(4)), (2, words(5)), (3, "12 34"), (4, None)]
    named = corpus_pipeline.identify_language(spark, frame(spark, rows), "").cache()
    ids = {row.text: row.doc_id for row in named.collect()}
    assert named.columns == ["doc_id", "text", "lang", "n_chars"] and named.count() == 6
    assert len(set(ids.values())) == 5 and ids[words(5)] == 2 and 1 in (ids[words(1)], ids[words(2)])
    kept = named
    for _, stage in corpus_pipeline.STAGES[1:4]:
        kept = stage(spark, kept, "")
        assert texts(kept) == sorted(words(k) for k in range(1, 6))


def test_each_stage_drops_what_it_should(spark):
    one, two = words(1, 200), words(2, 200)
    changed = one.replace(one.split()[100], "changed")
    docs = frame(spark, [(1, one), (2, one), (3, two), (4, changed)])
    docs = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert texts(docs) == sorted([one, two, changed])
    docs = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert docs.count() == 2 and two in texts(docs)
    passage = words(7, 80)
    shared = frame(spark, [(1, f"{words(8)} {passage} {words(9)}"), (2, f"{words(10)} {passage} {words(11)}")])
    first, second = corpus_pipeline.cut_repeated_passages(spark, shared, "").orderBy("doc_id").collect()
    assert passage in first.text and second.text.startswith(words(10)) and second.text.endswith(words(11))
    assert passage[:50] not in second.text and second.n_chars == len(second.text)


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="no tokenizer files")
def test_all_tokens_reach_a_sequence(spark, tmp_path):
    frame(spark, [(k, words(k, 50 + k)) for k in range(20)]).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {row.doc_id for row in packed.select("doc_id").collect()} == set(range(20))
