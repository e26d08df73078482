"""Aligning the tokens of two tokenizers, and scoring how well their ids correspond.

A byte-level BPE tokenizer and a sentencepiece model split the same text at different
places. Where tokens of both end at the same byte, the text is cut into groups; inside
a group, two tokens are linked when they share a byte.

Both libraries tell which characters a token covers. Those offsets give the cuts
wherever a token ends between two characters. Tokens that end inside a character, and
single bytes that a model falls back to, are refined by the length of the bytes that
their ids decode to. The decoded bytes of a text must also equal the text itself.

Neither tokenizer joins anything across a single space between two words. A text is
therefore aligned word by word, and each task aligns every distinct word only once.

Linked ids are counted over the whole corpus in a second pass over the stored links.
A third pass scores each text by those counts, with as many of them at a time as fit.
"""

from __future__ import annotations

import gc
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stammwerk.llm.text_bytes import bound_batches, small_batches
from stammwerk.operators.graph import materialize

#: Words whose alignment a task remembers.
KNOWN_WORDS = 200_000
#: Counted pairs of ids that are sent to the tasks at a time.
TABLE_ROWS = 4_000_000
#: A space between two words, written so that the search can skip to the next space.
_BETWEEN_WORDS = re.compile(r" (?=\S)(?<=\S )")
_SPACE_MARK = "▁"


#: What a word, with the space before it, adds to the result of its text: the tokens of
#: both, groups, the groups' ids as text and the linked ids as bytes.
Aligned = tuple[int, int, int, str, bytes]


def _byte_of_unicode() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible characters of Latin-1 stand for themselves. All other bytes follow from
    U+0100 on, in ascending order.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(others)}


def token_ends(spans: np.ndarray, sizes: np.ndarray, char_starts: np.ndarray) -> np.ndarray:
    """Where each token ends, in bytes.

    ``spans`` holds each token's first and end character, ``sizes`` the bytes that it
    decodes to, and ``char_starts`` where each character of the text starts, and its end.
    A token that covers no character, or shares its last one with the next token, ends
    inside a character: as many bytes after the last certain end as were decoded since.
    """
    certain = spans[:, 1] > spans[:, 0]
    certain[:-1] &= spans[1:, 0] >= spans[:-1, 1]
    ends = char_starts[spans[:, 1]]
    decoded = np.cumsum(sizes)
    last = np.maximum.accumulate(np.where(certain, np.arange(len(ends)), -1))
    base = np.where(last >= 0, ends[last] - decoded[last], 0)
    return np.where(certain, ends, base + decoded)


def _spans(offsets: list[tuple[int, int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(offsets), np.int64, 2 * len(offsets)).reshape(-1, 2)


class Aligner:
    """Two tokenizers and the words aligned so far."""

    def __init__(self, first_json: str, second_model: bytes):
        self.first = tokenizers.Tokenizer.from_str(first_json)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=second_model)
        self.width = self.second.get_piece_size()
        of_char = _byte_of_unicode()
        vocabulary = sorted(self.first.get_vocab().items(), key=lambda item: item[1])
        self.first_bytes = [b""] * (vocabulary[-1][1] + 1)
        for token, number in vocabulary:
            self.first_bytes[number] = bytes(of_char[c] for c in token) if all(c in of_char for c in token) else token.encode()
        pieces = [self.second.id_to_piece(k) for k in range(self.width)]
        self.second_bytes = [
            bytes([int(p[3:5], 16)]) if self.second.is_byte(k) else p.replace(_SPACE_MARK, " ").encode() for k, p in enumerate(pieces)
        ]
        self.sizes = [np.array([len(b) for b in table]) for table in (self.first_bytes, self.second_bytes)]
        self.pair_type = pair_type(len(self.first_bytes), self.width)
        # A model whose pieces go on after a space needs its texts whole.
        self.by_word = not any(_SPACE_MARK in p.lstrip(_SPACE_MARK) for p in pieces)
        top = max(len(self.first_bytes), self.width)
        self.written = [f"{k}{mark}" for mark in ",|;" for k in range(top)]
        self.written_sizes = np.array([len(w) for w in self.written])
        self.known: dict[str, Aligned | None] = {}
        self.before: dict[str, Aligned | None] = {}

    def words(self, text: str) -> list[str]:
        """The parts of a text that are aligned each on its own, without the space before them."""
        return _BETWEEN_WORDS.split(text) if self.by_word else [text]

    def learn(self, words: Iterable[str]) -> None:
        """Align ``words`` and remember them."""
        if len(self.known) > KNOWN_WORDS:
            self.before, self.known = self.known, {}
        new = []
        for word in dict.fromkeys(words):
            if word not in self.known:
                if word in self.before:  # a frequent word outlives the others
                    self.known[word] = self.before[word]
                else:
                    new.append(word)
        # White space at the end would join the next word's, and the mark reads as white space.
        alone = [w for w in new if not w or w[-1].isspace() or _SPACE_MARK in w or not self.by_word]
        apart = set(alone)
        together = [w for w in new if w not in apart]
        if together and not self._align(together):
            alone += together
        for word in alone:
            if not self._align([word]):
                self.known[word] = None

    def _align(self, words: list[str]) -> bool:
        """Align a text made of ``words``; false if the tokens don't decode to it."""
        text = " ".join(words)
        data = (" " + text).encode()
        found = self.first.encode(" " + text, add_special_tokens=False)
        first = np.array(found.ids, np.int64)
        pieces = self.second.encode(text, return_type="offset_mapping")
        second = np.array(pieces["ids"], np.int64)
        for ids, table in ((first, self.first_bytes), (second, self.second_bytes)):
            if b"".join(map(table.__getitem__, ids.tolist())) != data:
                return False
        starts = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        starts = np.append(starts, len(data))
        first_end = token_ends(_spans(found.offsets), self.sizes[0][first], starts)
        # The model puts a space before the text, which its offsets don't count.
        spans = _spans(pieces["offsets"]) + 1
        spans[0, 0] -= 1
        second_end = token_ends(spans, self.sizes[1][second], starts)
        both = np.sort(np.concatenate([first_end, second_end]), kind="stable")
        again = np.append(False, both[1:] == both[:-1])
        cuts = both[again]
        word_ends = np.cumsum([len(w.encode()) + 1 for w in words])
        if len(np.setdiff1d(word_ends, cuts, assume_unique=True)):
            return False
        # Between two neighbouring ends of either kind lies what one pair of tokens shares.
        ends = both[~again]
        links = first[np.searchsorted(first_end, ends)] * self.width + second[np.searchsorted(second_end, ends)]
        links = links.astype(self.pair_type)
        place = np.concatenate([2 * np.searchsorted(cuts, first_end), 2 * np.searchsorted(cuts, second_end) + 1])
        order = np.argsort(place, kind="stable")
        place = np.append(place[order], -1)
        mark = np.where(place[1:] == place[:-1], 0, np.where(place[:-1] % 2 == 0, 1, 2))
        written = np.concatenate([first, second])[order] + mark * (len(self.written) // 3)
        groups = "".join(map(self.written.__getitem__, written.tolist()))
        characters = np.append(0, np.cumsum(self.written_sizes[written]))
        a, b, c, d = (np.append(0, np.searchsorted(e, word_ends, "right")) for e in (first_end, second_end, cuts, ends))
        at, place = characters[a + b].tolist(), (d * links.itemsize).tolist()
        pairs = links.tobytes()
        # The mark after a word's last group is left out.
        texts = [groups[start : stop - 1] for start, stop in zip(at[:-1], at[1:], strict=True)]
        parts = [pairs[start:stop] for start, stop in zip(place[:-1], place[1:], strict=True)]
        self.known.update(zip(words, zip(*(np.diff(x).tolist() for x in (a, b, c)), texts, parts, strict=True), strict=True))
        return True

    def texts(self, texts: list[str | None]) -> list[Aligned]:
        """Align whole texts."""
        gc.disable()  # there are many small objects and no cycles, and looking for some takes long
        try:
            words = [self.words(text) if text else [] for text in texts]
            self.learn(chain.from_iterable(words))
            return [self._joined([self.known[w] for w in own]) for own in words]
        finally:
            gc.enable()

    @staticmethod
    def _joined(found: list[Aligned | None]) -> Aligned:
        if not found or None in found:
            return 0, 0, 0, "", b""
        first, second, groups, written, links = zip(*found, strict=True)
        return sum(first), sum(second), sum(groups), ";".join(written), b"".join(links)


def pair_type(first_size: int, second_size: int) -> str:
    """The number type that holds any pair of ids."""
    return "<u4" if first_size * second_size <= 1 << 32 else "<u8"


@lru_cache(maxsize=1)
def _aligner(first_json: str, second_model: bytes) -> Aligner:
    return Aligner(first_json, second_model)


def vocabulary_sizes(first_json: str, second_model: bytes) -> tuple[int, int]:
    """How many ids each of the two tokenizers has."""
    first = tokenizers.Tokenizer.from_str(first_json).get_vocab()
    return max(first.values()) + 1, sentencepiece.SentencePieceProcessor(model_proto=second_model).get_piece_size()


def align(docs: DataFrame, first_json: str, second_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align both tokenizers' tokens of every text, each with a space before it.

    ``first_json`` is the content of a byte-level BPE tokenizer's file, ``second_model``
    that of a sentencepiece model. Strings of special tokens are plain text. Returns one
    row for each row of ``docs``: ``id_col, n_a, n_b`` (tokens), ``n_groups, groups``
    (ids like ``a1,a2|b1;a3|b2,b3``) and ``links`` (linked ids in order, each pair as one
    little-endian number ``a * size of b's vocabulary + b``). A text that is null or
    empty, or that either tokenizer doesn't give back byte by byte, has no tokens.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((first_json, second_model))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        aligner = _aligner(*shared.value)
        for batch in small_batches(batches, 1):
            found = zip(*aligner.texts(batch.column(1).to_pylist()), strict=True)
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            columns = [pa.array(values, kind) for values, kind in zip(found, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "n_a", "n_b", "n_groups", "groups", "links"])

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    aligned = texts.mapInArrow(rows, f"id {id_type}, n_a long, n_b long, n_groups long, groups string, links binary")
    return aligned.withColumnRenamed("id", id_col)


def _flat(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of a binary column one after the other, and where each row's begin."""
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]] if data else np.zeros(0, np.uint8)
    return data.view(kind), (starts - starts[0]) // np.dtype(kind).itemsize


def pair_counts(aligned: DataFrame, kind: str, second_size: int) -> DataFrame:
    """How often each pair of ids is linked in all texts: ``pair, n, best``.

    ``best`` tells whether no other id of the first tokenizer is linked more often with
    the pair's second id.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = np.unique(_flat(batch.column(0), kind)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n)], names=["pair", "n"])

    counts = aligned.select("links").mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = materialize(counts.withColumn("second", F.col("pair") % second_size))
    highest = counts.groupBy("second").agg(F.max("n").alias("highest"))
    return counts.join(highest, "second").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def score(aligned: DataFrame, first_size: int, second_size: int) -> DataFrame:
    """Replace ``links`` by ``n_links``, ``n_best`` and ``count_sum``.

    ``n_best`` counts the links whose pair is the best of its second id in the whole
    corpus, and ``count_sum`` adds up how often each link's pair occurs there. The sizes
    are those of the vocabularies. The counts are sent to the tasks in parts of about
    ``TABLE_ROWS`` pairs, so they may outgrow a task's memory.
    """
    spark, kind = aligned.sparkSession, pair_type(first_size, second_size)
    numbered = materialize(aligned.withColumn("row", F.monotonically_increasing_id()))
    table, size = materialize(pair_counts(numbered, kind, second_size), counted=True)
    parts = max(1, -(-size // TABLE_ROWS))

    def scored(part: int) -> DataFrame:
        rows = table.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part).toArrow().sort_by("pair")
        pairs, n, best = (rows[name].to_numpy() for name in ("pair", "n", "best"))
        shared = spark.sparkContext.broadcast((pairs, n, best))

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pairs, n, best = shared.value
            for batch in batches:
                links, starts = _flat(batch.column(1), kind)
                links = links.astype(np.int64)
                at = np.minimum(np.searchsorted(pairs, links), max(len(pairs) - 1, 0))
                here = pairs[at] == links if len(pairs) else np.zeros(len(links), bool)
                sums = []
                for values in (n, best):
                    own = np.where(here, values[at], 0) if len(pairs) else np.zeros(len(links), np.int64)
                    sums.append(np.diff(np.append(0, np.cumsum(own, dtype=np.int64))[starts]))
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums)], names=["row", "count_sum", "n_best"])

        return numbered.select("row", "links").mapInArrow(add_up, "row long, count_sum long, n_best long")

    sums = reduce(DataFrame.unionByName, map(scored, range(parts)))
    sums = sums.groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    n_links = F.expr(f"octet_length(links) div {np.dtype(kind).itemsize}").alias("n_links")
    return numbered.select("*", n_links).drop("links").join(sums, "row").drop("row")
