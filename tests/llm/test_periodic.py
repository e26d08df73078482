"""Periodic runs against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from stammwerk.llm import periodic

SCHEMA = "doc_id long, text string, id string, runs string, start string, collapsed string"


def brute_runs(words):
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            if end > start and length >= max(6, 4 * q) and (start, length) not in found:
                found[start, length] = q
            start = end + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def brute_collapsed(words, runs):
    gone = {i for s, length, q in runs for i in range(s + q, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def some_texts(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        words = [rng.choice("abcd") if rng.random() < 0.5 else str(rng.randint(0, 99)) for _ in range(rng.randint(0, 300))]
        for _ in range(rng.randint(0, 3)):
            period = rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 33, 64, 65, 100])
            part = [str(rng.randint(0, 9)) for _ in range(period)]
            size = rng.randint(3 * period, 6 * period + 2)
            at = rng.randint(0, len(words))
            words[at:at] = [part[k % period] for k in range(size)]
        yield words


@pytest.fixture(scope="module")
def texts():
    rows = [" ".join(words) for words in some_texts(1, 120)]
    rows += [None, "", " \n\t", "one", "a a a a a", "a a a a a a", "a\ta\na  a\x0ba a", "A a A a A a A a", "a b " * 3000]
    rows += [" ".join(str(k % 1777) for k in range(9000)), " x " * 9]
    return rows


def test_runs_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(k, t, "x", "x", "x", "x") for k, t in enumerate(texts)], SCHEMA)
    rows = {r.doc_id: r for r in periodic.periodic_runs(docs).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        if len(words) < 5000:
            expected = brute_runs(words)
        else:
            expected = [(0, len(words), 2 if words[0] == "a" else 1777)]
        assert [tuple(r) for r in rows[k].runs] == expected, text
        assert rows[k].collapsed == brute_collapsed(words, expected)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "x " * 8), (1, "x " * 8), (None, "y " * 8)], "doc_id long, text string")
    rows = periodic.summarize(periodic.periodic_runs(docs)).collect()
    assert sorted((r.doc_id or 0, r.start, r.length, r.period, r.exponent_milli) for r in rows) == [
        (0, 0, 8, 1, 8000),
        (1, 0, 8, 1, 8000),
        (1, 0, 8, 1, 8000),
    ]
    assert periodic.periodic_runs(docs.limit(0)).count() == 0


def test_most_repetitive_run_is_compared_exactly(spark):
    # 9 words of period 2 are 4.5 periods, 5 words too few for a run, and 13 of period 3 only 4.33.
    text = "a b a b a b a b a . x y z x y z x y z x y z x . c d c d c d c d c"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = periodic.summarize(periodic.periodic_runs(docs)).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 0, 9, 2, 4500)
