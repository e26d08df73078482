"""Token alignment against a plain version that works byte by byte. Texts are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from stammwerk.llm import alignment, queries

TEXTS = [
    "The quick brown fox jumps over the lazy dog.",
    "Übergrößen für 12,5 € – naïve café…",
    "  leading and trailing  ",
    "two  spaces\nand lines\n\n  indented\tand tabs ",
    "日本語のテキスト、絵文字 👩‍👩‍👧 und 𝄞",
    "special <|endoftext|> <s> </s> strings",
    "a mark ▁ that stands for a space",
    "ends with the mark▁",
    " no-break   spaces \x1c\x85",
    "é combining, ﬁ ligature, \x00 and \x7f",
    "The quick brown fox jumps over the lazy dog.",
    None,
    "",
    " ",
    "\n",
    "don't we'll it's",
    "supercalifragilistic " * 40,
]


def tokenizer_files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_alignment(text, first, second, to_byte):
    """Tokens with their byte ranges, and all overlapping pairs."""
    if not text:
        return [], [], [], []
    a = [(t, bytes(to_byte[c] for c in first.id_to_token(t))) for t in first.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for t in second.encode(text):
        piece = second.id_to_piece(t)
        b.append((t, bytes([int(piece[3:5], 16)]) if second.is_byte(t) else piece.replace("▁", " ").encode()))
    data = (" " + text).encode()
    if b"".join(x for _, x in a) != data or b"".join(x for _, x in b) != data:
        return [], [], [], []

    def ranges(tokens):
        at = 0
        for number, raw in tokens:
            yield number, at, at + len(raw)
            at += len(raw)

    a, b = list(ranges(a)), list(ranges(b))
    links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
    cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
    groups = [
        ([x for x, _, e in a if low < e <= high], [y for y, _, e in b if low < e <= high])
        for low, high in zip([0, *cuts], cuts, strict=False)
    ]
    return a, b, links, groups


@pytest.fixture(scope="module")
def expected():
    first = tokenizers.Tokenizer.from_file(tokenizer_files()[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer_files()[1])
    to_byte = alignment._byte_of_unicode()
    found = [plain_alignment(text, first, second, to_byte) for text in TEXTS]
    return found, Counter(link for _, _, links, _ in found for link in links)


def test_alignment_and_scores(spark, expected):
    found, counts = expected
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    docs = spark.createDataFrame([(k, t, "x", "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, id string, n string")
    rows = {r.doc_id: r for r in queries.token_alignment(docs.repartition(3)).collect()}
    whole = {r.doc_id: r.groups for r in alignment.align(docs, *queries.read_tokenizers()).collect()}
    assert len(rows) == len(TEXTS)
    for k, (a, b, links, groups) in enumerate(found):
        row = rows[k]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(groups), len(links)), TEXTS[k]
        assert whole[k] == ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        assert row.count_sum == sum(counts[link] for link in links)
        assert row.n_best == sum(counts[link] == highest[link[1]] for link in links)
        assert (row.groups_sha256 == "") == (not groups)


def test_counts_in_parts_give_the_same_scores(spark, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    at_once = sorted(map(tuple, queries.token_alignment(docs).collect()))
    monkeypatch.setattr(alignment, "TABLE_ROWS", 40)
    assert sorted(map(tuple, queries.token_alignment(docs).collect())) == at_once


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert queries.token_alignment(docs).count() == 0
