"""The metric join against brute force over all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from stammwerk.llm import metric_join

SCHEMA = "doc_id long, text string, id string, code string, family string, part string"


def shingles(text, words):
    found = [w.decode().translate({k: k + 32 for k in range(65, 91)}) for w in (text or "").encode().split()]
    if not found:
        return frozenset()
    return frozenset(tuple(found[k : k + words]) for k in range(max(len(found) - words + 1, 1)))


def brute_components(texts, words, percent):
    sets = [shingles(t, words) for t in texts]
    group = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            common = len(one & sets[j])
            if one and sets[j] and 100 * common >= percent * (len(one) + len(sets[j]) - common) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [len(s) for s in sets], group


def some_texts(seed):
    """Unrelated texts, texts of common sentences, and copies with words changed, added or cut off."""
    rng = random.Random(seed)
    lexicon = ["".join(rng.choice("abcdefghiklmnoprstuvwz") for _ in range(rng.randint(2, 8))) for _ in range(500)]
    sentence = [" ".join(rng.choices(lexicon, k=rng.randint(6, 14))) for _ in range(60)]
    plain = [" ".join(rng.choices(lexicon, k=rng.choice([5, 9, 20, 60, 150, 400]))) for _ in range(50)]
    common = [". ".join(rng.sample(sentence, rng.randint(5, 12))) for _ in range(60)]
    rows = [*plain, *common]
    for text in [*plain[:30], *common[:20], *[plain[3]] * 60]:
        words = text.split()
        kind, share = rng.random(), rng.uniform(0.0, 0.2)
        count = int(len(words) * share)
        if kind < 0.3:
            words += rng.choices(lexicon, k=count)
        elif kind < 0.6:
            words = words[count:]
        else:
            for at in rng.sample(range(len(words)), int(count / 4)):
                words[at] = rng.choice(lexicon)
        rows.append(" ".join(words))
    rows += [None, "", " \t", "one", "ONE", "a b c", "A B\nc", "a b c d", "a b c d e", *[plain[1]] * 5]
    rng.shuffle(rows)
    return rows


def joined(spark, texts, **settings):
    docs = spark.createDataFrame([(k, t, "x", "x", "x", "x") for k, t in enumerate(texts)], SCHEMA)
    rows = {r.doc_id: r for r in metric_join.similar_documents(docs, **settings).collect()}
    assert len(rows) == len(texts)
    return [rows[k].n_shingles for k in range(len(texts))], [rows[k].component_id for k in range(len(texts))]


@pytest.mark.parametrize(("words", "percent", "seed"), [(4, 85, 1), (5, 80, 2)])
def test_equals_brute_force(spark, words, percent, seed):
    texts = some_texts(seed)
    assert joined(spark, texts, words=words, similarity=percent / 100) == brute_components(texts, words, percent)


def test_large_families_are_joined_by_regions(spark, monkeypatch):
    """Slices so small that most links lie between them."""
    monkeypatch.setattr(metric_join, "SLICE_SETS", 6)
    monkeypatch.setattr(metric_join, "PIVOTS", 2)
    texts = some_texts(3)
    assert joined(spark, texts, words=4, similarity=0.85) == brute_components(texts, 4, 85)


def test_long_lists_are_taken_as_families(spark, monkeypatch):
    monkeypatch.setattr(metric_join, "LIST_SETS", 3)
    texts = some_texts(4)
    assert joined(spark, texts, words=4, similarity=0.85) == brute_components(texts, 4, 85)


def test_similar_sets_share_a_part():
    """Sets at the very threshold, where as many elements differ as may."""
    rng = np.random.default_rng(5)
    for _ in range(400):
        size = int(rng.integers(1, 600))
        pool = rng.integers(0, 1 << 63, 2 * size + 9, dtype=np.uint64)
        added = int(rng.integers(0, size + 1))
        gone = int(rng.integers(0, size // 4 + 1))
        one, other = np.unique(pool[:size]), np.unique(pool[gone : size + added])
        common = size - gone
        if not gone + added or 100 * common < 85 * (size + added):
            continue
        keys = [metric_join.part_keys(s, np.array([0, len(s)]), 0.85)[0] for s in (one, other)]
        assert len(np.intersect1d(*keys)), (size, gone, added)


def test_empty_table(spark):
    assert joined(spark, []) == ([], [])


def test_repeated_rows(spark):
    """An id may come again with the same text or another one; each row counts with its own."""
    texts = some_texts(6)[:40]
    rows = [(1, texts[0] + " a b c d e f g h i j k l m n o p q r s t"), (1, "x"), (2, texts[0] + " a b c d e f g h i j k l m n o p q r s t u"), (2, "y z")]
    docs = spark.createDataFrame([*rows, *rows, (None, "x")], "doc_id long, text string")
    found = sorted((r.doc_id, r.n_shingles, r.component_id) for r in metric_join.similar_documents(docs, words=1).collect())
    assert len(found) == 8 and {c for _, _, c in found} == {1, 2}
    assert all(c == 1 for _, n, c in found if n > 2)


def test_keys_travel_packed_and_meet_again():
    rng = np.random.default_rng(4)
    keys = np.append(rng.integers(0, 1 << 63, 20_000, np.uint64), np.repeat(np.uint64(77 << 40), 50))
    codes = rng.integers(-(1 << 63), 1 << 63 - 1, len(keys), np.int64)
    keys[1], keys[2] = keys[0], keys[3]
    packed = metric_join.pack_keys(keys, codes, 8)
    assert packed.num_rows <= 8 and packed.nbytes < 11 * len(keys)
    (rows,) = metric_join.unpack_keys([packed])
    rows = rows.sort_by([("key", "ascending"), ("brief", "ascending")])
    brief = codes >> 16 << 16
    for longest in (100, 10):
        # In small batches, a list goes on from one to the next.
        parts = [rows.slice(at, 7) for at in range(0, rows.num_rows, 7)]
        found = [r for batch in metric_join.shared_lists(parts, longest) for r in batch.to_pylist()]
        lists = {}
        for row in found:
            lists.setdefault(row["head"], set()).add(row["brief"])
            assert row["long"] == (longest == 10 and row["head"] == min(brief[20_000:]))
        assert sorted(map(sorted, lists.values())) == sorted(map(sorted, ({*brief[:2]}, {*brief[2:4]}, {*brief[20_000:]})))


def test_histograms_tell_large_sets_apart():
    rng = np.random.default_rng(5)
    whole = rng.integers(0, 1 << 63, 60_000, np.uint64)
    sets = [whole[:20_000], np.append(whole[1_000:20_000], whole[50_000:51_500]), whole[20_000:40_000], whole[40_000:41_000]]
    begins = np.append(0, np.cumsum([len(s) for s in sets]))
    rows = metric_join.histograms(np.concatenate(sets), begins)
    links = metric_join.possible_links(np.arange(3), np.diff(begins)[:3], metric_join.aligned(rows[:3]), 0.85)
    assert links == [(0, 1)]
    # Distances between sets of any size are at most those of the sets.
    counts = metric_join.aligned(rows)
    assert counts.sum(axis=1).tolist() == np.diff(begins).tolist()
    assert np.abs(counts[0] - counts[1]).sum() <= 2_500
