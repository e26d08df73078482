"""Near-duplicate documents by bottom-k sketches and exact Jaccard similarity.

1. Every document becomes the set of its hashed word shingles. One hash function
   orders them all, and the smallest values are the document's sketch. Documents
   with equal sets are one class from here on.
2. Inverted lists of retained values tell which classes overlap. Each class is listed
   under a part of its sketch, rare values first, which suffices to meet all similar ones.
   In a list, the union of two sketches estimates their similarity, as far up as both know
   all values. Classes that may be similar, directly or through others, form a family.
3. Only families are compared on their full sets, in blocks of bounded size. Pairs that
   the sketches don't rule out are confirmed there.
4. Confirmed links are joined to connected components.

A family never meets in one task as a whole: each pair of its blocks is a group of
its own, which returns at most one link for each class in it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stammwerk.llm.components import connected_components
from stammwerk.llm.members import likely_members
from stammwerk.llm.text_bytes import FACTORS, bound_batches, flat_text, joined, mixed, small_batches, word_hashes
from stammwerk.operators.graph import materialize

#: Values retained of each set.
SKETCH = 64
#: Standard deviations by which a sketch's estimate may miss the true similarity.
SLACK = 4.5
#: Values with no more holders than this are not counted as common, and so many of the
#: others are sent to the tasks at most.
FEW_HOLDERS, COMMON_VALUES = 32, 2_000_000
#: Classes of a list that one task compares. All classes of a longer list are one family.
LIST_CLASSES = 50_000
#: Shingles, and documents, that one block of a family holds on average.
BLOCK_SHINGLES, BLOCK_DOCS = 500_000, 1_000


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, flat, and where each set begins.

    Words are what stands between the white space characters of ASCII, with A-Z
    lower-cased. A text with fewer than ``words`` words has one shingle of all its
    words; one without any word has an empty set.
    """
    hashes, counts = word_hashes(*flat_text(column))
    ends = np.cumsum(counts)
    owner = np.repeat(np.arange(len(counts)), counts)
    grams = hashes
    for k in range(1, words):
        grams = joined(grams[:-1], hashes[k:], k) if len(grams) > 1 else grams[:0]
    inside = np.arange(len(grams)) + words <= ends[owner[: len(grams)]]
    values, owner = mixed(grams[inside]), owner[: len(grams)][inside]
    short = np.flatnonzero((counts > 0) & (counts < words))
    wholes = np.zeros(len(short), np.uint64)
    for k in range(words - 1):
        on = counts[short] > k
        wholes[on] = joined(wholes[on], hashes[(ends - counts)[short[on]] + k], k + 1)
    owner, values = np.concatenate([owner, short]), np.concatenate([values, mixed(wholes + FACTORS[13])])
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])
    return values[fresh], np.searchsorted(owner[fresh], np.arange(len(counts) + 1))


def _sketches(texts: DataFrame, words: int) -> DataFrame:
    """``id, n_shingles, set_a, set_b`` (which tell equal sets) and ``sketch`` of each text."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            values, begins = shingle_sets(batch.column(1), words)
            sizes = np.diff(begins)
            sums = []
            for factor in FACTORS[10:12]:
                running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(values * factor))])
                sums.append(pa.array((running[begins[1:]] - running[begins[:-1]]).view(np.int64)))
            kept = np.minimum(sizes, SKETCH)
            offsets = np.concatenate([[0], np.cumsum(kept)])
            at = np.arange(offsets[-1]) + np.repeat(begins[:-1] - offsets[:-1], kept)
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values[at].view(np.int64)))
            columns = [batch.column(0), pa.array(sizes), *sums, lists]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_shingles", "set_a", "set_b", "sketch"])

    return texts.mapInArrow(sketch, "id long, n_shingles long, set_a long, set_b long, sketch array<long>")


def _common_values(classes: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Retained values that many classes share, ascending, and by how many.

    There are at most ``COMMON_VALUES``, however large the collection is.
    """
    total = classes.agg(F.sum(F.size("sketch"))).first()[0] or 0
    most = max(FEW_HOLDERS, -(-total // COMMON_VALUES))
    counts = classes.select(F.explode("sketch").alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("holders"))
    found = counts.where(F.col("holders") > most).toArrow().sort_by("value")
    return found["value"].to_numpy(), found["holders"].to_numpy()


def _lists(classes: DataFrame, similarity: float) -> DataFrame:
    """``value, id``: the retained values under which each class is listed.

    Any order of the values that all classes share will do: of two sets with the wanted
    similarity, few retained values are not common, so the first common one is among the
    first values of either. That is certain if all sets as similar as that fit into a
    sketch, and otherwise fails only beyond ``SLACK`` standard deviations. Common values come
    last, so that passages of many texts bring no lists of unrelated ones.
    """
    likely = int(SKETCH * (1 - similarity) + SLACK * math.sqrt(SKETCH * similarity * (1 - similarity))) + 1
    shared = classes.sparkSession.sparkContext.broadcast(_common_values(classes))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, holders = shared.value
        for batch in batches:
            lists = batch.column(2)
            kept = np.diff(lists.offsets.to_numpy())
            values, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(kept)), kept)
            sizes = batch.column(1).to_numpy()
            exact = kept - np.ceil(kept * similarity - 1e-9).astype(np.int64) + 1
            # A larger set may be similar to one whose sketch leaves out values that both have.
            needed = np.where(sizes <= SKETCH * similarity, exact, likely)
            frequency = np.zeros(len(values), np.int64)
            if len(common):
                at = np.minimum(np.searchsorted(common, values), len(common) - 1)
                frequency = np.where(common[at] == values, holders[at], 0)
            order = np.lexsort((values, frequency, owner))
            rank = np.arange(len(values)) - np.repeat(np.cumsum(kept) - kept, kept)
            chosen = order[rank < needed[owner]]
            yield pa.RecordBatch.from_arrays([pa.array(values[chosen]), batch.column(0).take(pa.array(owner[chosen]))], names=["value", "id"])

    return classes.select("id", "n_shingles", "sketch").mapInArrow(emit, "value long, id long")


def possible_links(ids: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Links that connect all classes of a list whose sketches allow them to be similar.

    ``sketches`` holds a row of ascending values for each class, filled up with the largest
    number. The similarity of two sets is estimated by the union of their sketches, as far
    up as both know all values.
    """
    top = np.iinfo(sketches.dtype).max
    whole, kept = sizes <= SKETCH, np.minimum(sizes, SKETCH)
    known = np.where(whole, top, sketches[:, -1])
    group, links = np.arange(len(ids)), []
    for one in range(len(ids) - 1):
        rest = np.arange(one + 1, len(ids))
        rest = rest[group[rest] != group[one]]
        rest = rest[np.minimum(sizes[one], sizes[rest]) >= similarity * np.maximum(sizes[one], sizes[rest]) - 1e-9]
        if not len(rest):
            continue
        own, others, limit = sketches[one, : kept[one]], sketches[rest], np.minimum(known[one], known[rest])
        inside = np.arange(SKETCH) < kept[rest][:, None]
        overlap = (np.isin(others, own) & inside).sum(axis=1)
        union = np.searchsorted(own, limit, "right") + ((others <= limit[:, None]) & inside).sum(axis=1) - overlap
        slack = np.where(whole[one] & whole[rest], 1e-9, SLACK * np.sqrt(similarity * (1 - similarity) / union))
        for other in rest[overlap / union >= similarity - slack]:
            if group[one] != group[other]:
                links.append((int(ids[one]), int(ids[other])))
                group[group == group[other]] = group[one]
    return links


def _families(classes: DataFrame, similarity: float) -> DataFrame:
    """Connect classes (``id, n_shingles, sketch``) that meet in a list and may be similar.

    Returns ``id, family`` for every class that may be similar to another one.
    """
    value = Window.partitionBy("value")
    members = F.sum(F.xxhash64("id").cast("decimal(38,0)")).over(value).cast("string")
    met = _lists(classes, similarity).select(
        "id", F.min("id").over(value).alias("head"), F.max("id").over(value).alias("last"),
        (F.count(F.lit(1)).over(value) > LIST_CLASSES).alias("long"), members.alias("members"),
    )
    # Lists of the same classes are compared once.
    met = materialize(met.where("head < last").drop("last").distinct())
    long = met.where("long and id <> head").select(F.col("id").alias("src"), F.col("head").alias("dst"))

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        lists = group["sketch"].combine_chunks()
        kept = np.diff(lists.offsets.to_numpy())
        # Half of each value tells equal ones apart well enough for an estimate.
        sketches = np.full((len(kept), SKETCH), np.iinfo(np.uint32).max, np.uint32)
        sketches[np.arange(SKETCH) < kept[:, None]] = lists.flatten().to_numpy().view(np.uint32)
        links = possible_links(group["id"].to_numpy(), group["n_shingles"].to_numpy(), sketches, similarity)
        return pa.table({"src": pa.array([a for a, _ in links], pa.int64()), "dst": pa.array([b for _, b in links], pa.int64())})

    halves = F.expr("transform(sketch, value -> int(shiftright(value, 32)))").alias("sketch")
    short = met.where("not long").select("members", "id").join(classes.select("id", "n_shingles", halves), "id")
    found = connected_components(short.groupBy("members").applyInArrow(compare, "src long, dst long").unionByName(long))
    heads = found.select(F.col("component").alias("id")).distinct().withColumn("family", F.col("id"))
    return found.select(F.col("node").alias("id"), F.col("component").alias("family")).unionByName(heads)


def linked_pairs(
    ids: np.ndarray, blocks: np.ndarray, values: np.ndarray, begins: np.ndarray, similarity: float
) -> list[tuple[int, int]]:
    """Links that connect all similar sets of two blocks, or of one.

    A pair that earlier links already connect is not compared again. With two
    blocks only pairs across them are compared; each block is also a group itself.
    """
    codes = np.unique(values, return_inverse=True)[1]
    sizes = np.diff(begins)
    kept = np.minimum(sizes, SKETCH)
    stops = np.cumsum(kept)
    sketch = codes[np.arange(stops[-1]) + np.repeat(begins[:-1] - (stops - kept), kept)]
    # A sketch knows its set up to the largest value retained, or all of it. Above that
    # a value may be common although only one of the sketches has it.
    whole, span = sizes <= SKETCH, len(values) + 1
    known = np.where(whole, len(values), sketch[stops - 1])
    rows = span * np.arange(len(ids))
    placed = sketch + np.repeat(rows, kept)
    group = np.arange(len(ids))
    across = len(np.unique(blocks)) > 1
    links = []
    held, retained = np.zeros(len(values), bool), np.zeros(len(values), bool)
    for i in range(len(ids) - 1):
        own = codes[begins[i] : begins[i + 1]]
        retained[own[: kept[i]]] = True
        running = np.concatenate([[0], np.cumsum(retained[sketch[stops[i] :]])])
        retained[own[: kept[i]]] = False
        ends = stops[i + 1 :] - stops[i]
        overlap = running[ends] - running[ends - kept[i + 1 :]]
        union = np.searchsorted(own[: kept[i]], known[i + 1 :], "right") - overlap
        union += np.searchsorted(placed, rows[i + 1 :] + known[i], "right") - (stops - kept)[i + 1 :]
        # Whole sets are compared exactly, so only true sketches need the slack.
        slack = np.where(whole[i] & whole[i + 1 :], 1e-9, SLACK * np.sqrt(similarity * (1 - similarity) / union))
        possible = overlap / union >= similarity - slack
        possible &= np.minimum(sizes[i], sizes[i + 1 :]) >= similarity * np.maximum(sizes[i], sizes[i + 1 :]) - 1e-9
        if across:
            possible &= blocks[i + 1 :] != blocks[i]
        candidates = np.flatnonzero(possible) + i + 1
        if not len(candidates):
            continue
        held[own] = True
        for j in candidates:
            if group[i] == group[j]:
                continue
            common = int(np.count_nonzero(held[codes[begins[j] : begins[j + 1]]]))
            if common >= similarity * (sizes[i] + sizes[j] - common) - 1e-9:
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
        held[own] = False
    return links


def _links(texts: DataFrame, families: DataFrame, sizes: DataFrame, words: int, similarity: float) -> DataFrame:
    """Compare the classes of each family on their full sets, block by block."""
    members = materialize(families.join(sizes, "id"))
    weight = F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count(F.lit(1)) / BLOCK_DOCS)
    blocks = members.groupBy("family").agg(F.ceil(weight).cast("int").alias("blocks"))
    placed = members.join(blocks, "family").select("id", "family", "blocks", F.expr("int(pmod(xxhash64(id), blocks))").alias("block"))
    rows = texts.join(placed, "id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "text")

    def compare(group: pa.Table) -> pa.Table:
        values, begins = shingle_sets(group["text"].combine_chunks(), words)
        links = linked_pairs(group["id"].to_numpy(), group["block"].to_numpy(), values, begins, similarity)
        return pa.table({"src": pa.array([a for a, _ in links], pa.int64()), "dst": pa.array([b for _, b in links], pa.int64())})

    return rows.groupBy("family", "low", "high").applyInArrow(compare, "src long, dst long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Group documents whose word shingles are similar, directly or through others.

    Two documents are linked when the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``similarity``. Returns one row for each
    row of ``docs`` that has an id (an integer): ``id_col, n_shingles, component_id``
    (the smallest id that links lead to, its own included) and ``kept`` (whether that
    is its own). Documents that are null, empty or without a word have no shingle
    and are linked with nothing. Rows that repeat an id and text repeat the result.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    sketches = materialize(_sketches(texts, words))
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = materialize(sketches.where("n_shingles > 0").groupBy(*same_set).agg(F.min("id").alias("first_id")))
    first = sketches.join(classes.select(F.col("first_id").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    families = materialize(_families(materialize(first.select("id", "n_shingles", "sketch")), similarity))
    sizes = classes.select(F.col("first_id").alias("id"), "n_shingles")
    components = connected_components(_links(likely_members(texts, families), families, sizes, words, similarity))
    named = classes.join(components, F.col("first_id") == F.col("node"), "left").select(
        *same_set, F.coalesce("component", "first_id").alias("component_id")
    )
    result = sketches.select("id", *same_set).join(named, same_set, "left")
    component = F.coalesce("component_id", "id")
    return result.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept")
    )
