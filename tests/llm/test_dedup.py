"""Exact copies, near copies and repeated passages against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from stammwerk.llm import exact, near, repeats

SCHEMA = "doc_id long, text string, id string, key string, kept string, marks string"


def documents(spark, texts):
    """Documents with ids from 1, and columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, "x", "x", "x", "x") for k, t in enumerate(texts, 1)], SCHEMA)


def sentences(seed, count):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefghijklmnoprstuvwz") for _ in range(rng.randint(2, 9))) for _ in range(900)]
    return [" ".join(rng.choice(words) for _ in range(rng.randint(30, 90))) for _ in range(count)]


def edited(text, changes, seed):
    rng = random.Random(seed)
    words = text.split(" ")
    for at in rng.sample(range(len(words)), changes):
        words[at] = "changed" + str(rng.randint(0, 99))
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Plain texts, exact and near copies, shared passages, and odd rows."""
    plain = sentences(1, 40)
    shared = "Alle Rechte vorbehalten; jede Nutzung ausserhalb der engen Grenzen des Gesetzes ist ohne Zustimmung unzulässig. é"
    rows = [*plain, *plain[:6], *(edited(t, k % 5 + 1, k) for k, t in enumerate(plain[:25]))]
    rows += [edited(plain[0], k % 4 + 1, 100 + k) for k in range(40)]
    rows += [f"{t[:150]} {shared} {t[150:]}" for t in sentences(2, 12)]
    rows += [None, "", "", " \t\n", "one", "ONE", "two words", "a b c", "A b C", "ä ö ü", "aaaa" * 90, "ab" * 200, shared * 3]
    rows += [" ".join(sentences(3, 400)) + plain[3]]
    random.Random(5).shuffle(rows)
    return rows


def brute_repeats(texts):
    seen, out = set(), {}
    for k, text in enumerate(texts, 1):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            if window in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        out[k] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), kept)
    return out


def cut_rows(df):
    rows = df.collect()
    return {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.kept_bytes)) for r in rows}


def test_repeated_passages_equal_brute_force(spark, texts):
    assert cut_rows(repeats.remove_repeats(documents(spark, texts))) == brute_repeats(texts)


def test_passages_are_compared_across_batches(spark, texts):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert cut_rows(repeats.remove_repeats(documents(spark, texts))) == brute_repeats(texts)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_passages_of_many_documents_are_compared_in_parts(spark, texts, monkeypatch):
    monkeypatch.setattr(repeats, "PART_SUFFIXES", 2)
    assert cut_rows(repeats.remove_repeats(documents(spark, texts))) == brute_repeats(texts)


def test_repeated_rows_are_one_document(spark, texts):
    docs = documents(spark, texts[:30])
    twice = repeats.remove_repeats(docs.unionByName(docs))
    assert twice.count() == 60 and cut_rows(twice) == brute_repeats(texts[:30])


def brute_groups(texts, words, similarity):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common and common >= similarity * len(a | sets[j]) - 1e-9:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {k + 1: (len(s), group[k] + 1) for k, s in enumerate(sets)}


@pytest.mark.parametrize("words", [4, 5])
def test_near_copies_equal_brute_force(spark, texts, words):
    rows = near.near_duplicates(documents(spark, texts), words=words).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_groups(texts, words, 0.8)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_families_of_many_blocks_lose_no_link(spark, texts, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_DOCS", 9)
    rows = near.near_duplicates(documents(spark, texts), words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_groups(texts, 4, 0.8)


def cut_and_extended(shingles, count):
    """Texts of so many five-word shingles, each with a copy that lacks its last 15 to 20 %."""
    rng = random.Random(shingles)
    for k in range(count):
        words = [str(rng.randrange(10**6)) for _ in range(shingles + 4)]
        left = -(-shingles * (80 + k % 6) // 100)
        yield from rng.sample([" ".join(words), " ".join(words[: left + 4])], 2)


def test_cut_and_extended_copies_equal_brute_force(spark):
    # Of the short texts one has a whole set for a sketch, and its copy has not.
    texts = [*cut_and_extended(500, 400), *cut_and_extended(80, 60), *cut_and_extended(78, 60)]
    rows = near.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_groups(texts, 5, 0.8)


@pytest.mark.parametrize("bucket_entries", [3, 100_000])
def test_exact_copies_equal_brute_force(spark, texts, bucket_entries):
    rows = exact.exact_duplicates(documents(spark, texts), bucket_entries=bucket_entries).collect()
    ids = {}
    for k, text in enumerate(texts, 1):
        ids.setdefault(text or "", []).append(k)
    wanted = {
        k: (max(same), len(same), k == max(same), hashlib.sha256(text.encode()).hexdigest()) for text, same in ids.items() for k in same
    }
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == wanted


def test_buckets_are_split_until_they_fit(spark, texts):
    index = exact.build_index(documents(spark, texts), bucket_entries=5)
    sizes = [r["count"] for r in index.groupBy("depth", "slot").count().collect()]
    assert max(sizes) <= 5 and sum(sizes) == len({t or "" for t in texts})


def test_empty_tables(spark):
    docs = documents(spark, ["x"]).limit(0)
    assert exact.exact_duplicates(docs).count() == 0
    assert near.near_duplicates(docs).count() == 0
    assert repeats.remove_repeats(docs).count() == 0


def test_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, "same text"), (1, "same text"), (None, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.kept) for r in exact.exact_duplicates(docs).collect()) == [
        (0, 0, False),
        (0, 1, False),
        (1, 1, True),
    ]
    assert [r.doc_id for r in near.near_duplicates(docs).collect()] == [1]
    assert [r.doc_id for r in repeats.remove_repeats(docs).collect()] == [1]


def test_texts_of_common_sentences_form_no_families(spark):
    """Texts that share sentences but are no near copies are not compared on their full sets."""
    rng = random.Random(9)
    common = [s + "." for s in sentences(8, 40)]
    parts = [" ".join(s.split(" ")[:12]) for s in common]
    texts = [" ".join(rng.sample(parts, 12)) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    classes = near._sketches(docs, 5).select("id", "n_shingles", "sketch")
    assert near._families(classes, 0.8).count() < 40
    assert {r.kept for r in near.near_duplicates(docs, id_col="id").collect()} == {True}


@pytest.mark.parametrize("length", [70, 200, 1000])
def test_copies_at_the_threshold_are_found(spark, length):
    """Copies with words added or cut off until 80 to 83 % of the shingles are shared."""
    rng = random.Random(length)
    texts = []
    for _ in range(150):
        words = [str(rng.randint(0, 10**9)) for _ in range(length + 4)]
        shingles = int(length * rng.uniform(0.8, 0.83)) + 1
        texts += [" ".join(words), " ".join(words[: shingles + 4])]
    found = near.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=5).collect()
    assert sum(not r.kept for r in found) >= 149
