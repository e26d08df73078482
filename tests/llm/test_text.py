"""Tokens, languages, packing, URL verdicts, grades, fingerprints and page texts.

All texts, pages and urls are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stammwerk.llm import bpe, html_text, language, packing, quality, queries, urls, winnow

ODD = [None, "", " ", "\n\n  \n", "word", "it's we'll 12345 x!?'s", "äöü 漢字かな 🙂🙂", "a\x00b\x1c c", "  lead", "trail  "]


def documents(spark, texts):
    """Documents with ids from 1, and columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, "x", "x", 0) for k, t in enumerate(texts, 1)], "doc_id long, text string, id string, row string, n int")


def test_tokens_equal_the_tokenizer_and_decode_to_the_text(spark, monkeypatch):
    monkeypatch.setattr(bpe, "CHUNK_CHARS", 50)
    monkeypatch.setattr(bpe, "OVERLAP_CHARS", 12)
    rng = random.Random(1)
    alphabet = ["a", "b", " ", "  ", "\n", "'s", "'ll", "1", "é", "漢", "!", "word", "🙂", "\t"]
    texts = ODD + ["".join(rng.choice(alphabet) for _ in range(rng.randint(40, 400))) for _ in range(60)]
    texts += ["x" * 500, " " * 300 + "x", "word " * 80 + "y" * 200 + " word" * 80, texts[20], texts[20]]
    ranks = queries.read_ranks()
    encoded = bpe.encode(documents(spark, texts), ranks, queries.SPLIT_PATTERN)
    rows = {r.doc_id: r for r in bpe.decode(encoded, ranks, queries.SPLIT_PATTERN).collect()}
    tokenizer = bpe.encoding(ranks, queries.SPLIT_PATTERN)
    assert len(rows) == len(texts)
    for k, text in enumerate(texts, 1):
        wanted = tokenizer.encode_ordinary(text or "")
        assert np.frombuffer(rows[k].ids, "<u4").tolist() == wanted, text
        assert (rows[k].n_tokens, bytes(rows[k].decoded).decode()) == (len(wanted), text or "")


def test_languages_of_unseen_documents(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang")
    found = queries.document_language(spark, sf_mid).join(docs, "doc_id").where("held_out")
    right, total = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 200 and right > 0.97


def test_language_of_odd_texts(spark):
    docs = documents(spark, ["the cat and the dog", "der Hund und die Katze", "12 %", *ODD]).withColumn(
        "lang", F.when(F.col("doc_id") == 1, "en").when(F.col("doc_id") == 2, "de")
    )
    rows = {r.doc_id: r for r in language.predict(docs, language.train(docs)).collect()}
    assert [rows[k].lang_pred for k in (1, 2, 3, 4, 5)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in rows.values())
    nothing = language.train(docs.limit(0))
    assert {r.lang_pred for r in language.predict(docs, nothing).collect()} == {"und"}


def test_documents_without_any_label_are_kept(spark):
    docs = spark.createDataFrame([(1, "Ein Satz.", None), (2, "12 + 3", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in corpus_pipeline.identify_language(spark, docs, "").collect()] == [(1, "Ein Satz.", "und")]


def test_every_token_is_packed_once_and_none_overlap(spark):
    rng = random.Random(3)
    sizes = [rng.choice([1, 5, 60, 300, 511, 700, 1500, 4095, 4096, 4097, 9000, rng.randint(1, 5000)]) for _ in range(600)]
    docs = spark.createDataFrame([*enumerate(sizes), (9000, None), (9001, 0)], "doc_id long, n_tokens long")
    rows = packing.pack(docs).collect()
    for k, size in enumerate(sizes):
        pieces = sorted((r.start, r.length) for r in rows if r.doc_id == k)
        assert [a for a, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) == size
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault((r.sequence, r.capacity), []).append((r.position, r.length))
    used = 0
    for (_, capacity), parts in by_sequence.items():
        parts.sort()
        assert capacity in packing.LENGTHS and all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:], strict=False))
        end = parts[0][0] + sum(n for _, n in parts)
        assert parts[0][0] == 0 and end <= capacity == min(c for c in packing.LENGTHS if c >= end)
        used += end
    assert used / sum(capacity for _, capacity in by_sequence) > 0.97
    assert packing.pack(docs.limit(0)).count() == 0


def judged(spark, pages, rules, redirects=None):
    frame = spark.createDataFrame([(k, *p) for k, p in enumerate(pages)], "page_id long, url string, html string")
    rules = spark.createDataFrame(rules, "action string, host string, path string")
    return [(r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(frame, rules, redirects).orderBy("page_id").collect()]


def test_the_longest_rule_decides(spark):
    pages = [
        ("http://A.Example.org/es/5?x=/en/1", None), ("https://example.org/en/17#a", None), ("http://example.org/en/2", None),
        ("http://x.com/de/1", None), ("http://xcom/de/1", None), ("http://x.com", None), ("no url", None), (None, None), ("http://org/?q", ""),
    ]
    assert judged(spark, pages, queries.URL_RULES) == [
        ("a.example.org", "/es/5", "example.org/es/", "block"),
        ("example.org", "/en/17", "example.org/en/1", "block"),
        ("example.org", "/en/2", "org/", "allow"),
        ("x.com", "/de/1", "com/de/", "block"),
        ("xcom", "/de/1", None, "allow"),
        ("x.com", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("org", "/", "org/", "allow"),
    ]


def test_blocks_reach_aliases_unless_one_is_allowed(spark):
    canonical = '<head><link href="http://bad.net/1" rel="canonical"></head>'
    refresh = '<meta http-equiv=refresh content="0; url=/2">'
    pages = [
        ("http://mirror.net/1", canonical), ("https://www.mirror.net/1/?utm_source=a#b", None), ("http://third.net/0", refresh),
        ("http://good.net/1", canonical.replace("/1", "/9")), ("http://other.net/9", canonical.replace("/1", "/9")),
    ]
    rules = [("block", "bad.net", "/"), ("allow", "good.net", "/")]
    redirects = spark.createDataFrame([("http://third.net/2", "http://mirror.net/1")], "url string, target string")
    assert [v for *_, v in judged(spark, pages, rules, redirects)] == ["block", "block", "block", "allow", "allow"]


def test_grades_keep_their_order(spark):
    rng = random.Random(4)
    marks = {0: "awful", 1: "dull", 2: "fine"}
    rows = [(k, " ".join(rng.choice("abcdefgh") * 3 for _ in range(30)) + " " + marks[k % 3], k % 3) for k in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, 1), (901, "", None)], "doc_id long, text string, grade int")
    found = {r.doc_id: r for r in quality.grade(docs, quality.train(docs, docs), wanted=2).collect()}
    assert np.mean([found[k].kept == (g == 2) for k, _, g in rows]) > 0.97
    mean = [np.mean([found[k].expected_grade for k, _, g in rows if g == wanted]) for wanted in (0, 1, 2)]
    assert mean[0] < 0.5 < mean[1] < 1.5 < mean[2] and not found[900].kept and not found[901].kept
    assert quality.grade(docs, quality.train(docs, docs.limit(0)), wanted=1).where("kept").count() == 0


def test_toxic_and_poor_documents_are_found(spark, sf_mid):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    found = queries.document_quality(spark, sf_mid).join(labels, "doc_id")
    assert found.agg(F.avg((F.col("kept") == good).cast("int"))).first()[0] > 0.95


def test_fingerprints_keep_the_rightmost_least_hash_of_each_window(spark):
    texts = [*ODD, "a b " * 30, " ".join(str(k * k % 97) for k in range(200))]
    docs = documents(spark, texts)
    rows = winnow.with_fingerprint(docs, "text", "marks").withColumn("shown", winnow.as_text(F.col("marks"))).collect()
    low = 0x7FFFFFFF
    for row in rows:
        words = [w for w in (row.text or "").replace("\n", " ").split(" ") if w]
        at = [low - (m & low) for m in row.marks]
        assert at == sorted(set(at)) and (not words) == (not at) == (row.shown == "")
        assert all(any(p <= k < p + winnow.SPREAD for k in at) for p in range(len(words) - winnow.SPREAD + 1))
    periodic = next([low - (m & low) for m in r.marks] for r in rows if r.doc_id == len(ODD) + 1)
    assert periodic[0] in (winnow.SPREAD - 1, winnow.SPREAD - 2)


def test_edited_copies_stay_close_and_next_documents_do_not(spark, sf_mid):
    texts = [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{sf_mid}/documents.parquet").orderBy("doc_id").collect()]
    found = {r.doc_id: r for r in queries.fingerprint_likeness(spark, sf_mid).collect()}
    assert len(found) == len(texts)
    for k, (doc_id, text) in enumerate(texts):
        after, tail = texts[(k + 1) % len(texts)][1], len(text) // 4
        edited = text[: len(text) - tail] + after[:tail]
        assert found[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert np.mean([r.near_edited for r in found.values()]) > 0.5 > 10 * np.median([r.near_next for r in found.values()])


def test_text_of_pages_with_all_kinds_of_frames(spark, sf_mid):
    pages = spark.read.parquet(f"{sf_mid}/pages.parquet")
    model = html_text.train(pages)
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><p>Site name.</p></header>
      <nav><ul><li><a href=/>Home</a><li><a href=/b>B</a></ul></nav><div class="cookie-notice">We use cookies.</div>
      <article><h1>Title &amp; more</h1><p>First   <b>bold</b> text<br>goes&nbsp;on.<p>Second &lt;one&gt;.
      <script>var x = "<p>no</p>";</script><ul><li>Item one<li>Item two</ul><form><p>Your name</p></form>
      <div id="comments"><p>A reader says something quite long here.</p></div></article>
      <aside><p>Read this as well.</p></aside><footer>(c)</footer></body></html>"""
    wanted = "Title & more\nFirst bold text goes on.\nSecond <one>.\nItem one\nItem two"
    assert html_text.main_text(page, model) == wanted
    scripted = page.replace("</style>", "</style><script>write('<p>No text of the page.</p>')</script>")
    for without in ("</head>", "</head><body>", "<head>"):
        assert html_text.main_text(scripted.replace(without, ""), model) == wanted
    frame = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", "<p")], "page_id long, url string, html string")
    rows = {r.page_id: r.text for r in html_text.extract(frame, model).collect()}
    assert rows[1] == wanted and rows[2] == rows[3] == ""
    inside = page.replace("<script>", "{}<script>")
    for kept in ('<div class="share-price"><p>The share price rose by a third.</p></div>', "<div class='wide formGuide'>It won three races.</div>"):
        assert html_text.main_text(inside.replace("{}", kept), model).count("\n") == wanted.count("\n") + 1
    for left_out in ('<div class="share-buttons"><a href=/x>Share</a></div>', "<div class='search-box left'>Find a story</div>"):
        assert html_text.main_text(inside.replace("{}", left_out), model) == wanted
    untrained = html_text.train(frame.limit(0))
    assert html_text.extract(frame.limit(0), untrained).count() == 0 and html_text.main_text(page, untrained)


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="no tokenizer files")
def test_all_documents_encode_like_the_tokenizer(spark, sf_mid):
    tokenizer = bpe.encoding(queries.read_ranks(), queries.SPLIT_PATTERN)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_mid}/documents.parquet").collect()}
    for row in queries.bpe_round_trip(spark, sf_mid).collect():
        ids = np.array(tokenizer.encode_ordinary(texts[row.doc_id]), "<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_fingerprints_of_repeated_ids_and_of_text_without_blanks(spark, scratch_dir):
    """Texts made up of random Han characters, and rows that share an id."""
    rng = random.Random(4)
    chinese = ["".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(400)) for _ in range(2)]
    rows = [(1, chinese[0]), (2, chinese[1]), (2, chinese[1]), (3, "one two\tthree four"), (3, "a b c d e"), (4, None), (None, "lost")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = sorted(queries.fingerprint_likeness(spark, scratch_dir).collect(), key=lambda r: (r.doc_id, r.n_chars))
    assert [(r.doc_id, r.n_chars) for r in found] == [(1, 400), (2, 400), (2, 400), (3, 9), (3, 18), (4, 0)]
    assert found[0].near_edited > 0.5 and found[0].near_next == 0 and found[1] == found[2]
    # The edited copies end with the beginning of the next document.
    edited = [chinese[0][:300] + chinese[1][:100], chinese[1][:300] + "a b c d e"]
    assert [r.edited_sha256 for r in found[:2]] == [hashlib.sha256(text.encode()).hexdigest() for text in edited]


def test_long_broken_markup_takes_linear_time():
    """Markup made up of tags and quotes that nothing closes."""
    for piece in ("<a title='x\" ", "<a \"", "<head ", "<head>", "<!x ", "<script ", "<title ", "<p class=\"a' "):
        start = time.monotonic()
        html_text.parse("<p>Text</p>" + piece * (1_000_000 // len(piece)))
        assert time.monotonic() - start < 20
    assert html_text.parse("<p title='a > b' class=x\">Text")[1] == [(1, "Text")]
