"""Exact Jaccard similarity join of word n-grams in metric space.

One minus the Jaccard similarity of two sets is a metric, so pivots can divide the
documents: each belongs to the Voronoi region of its nearest pivot, and a document
within ``r`` of it lies in the same region or not far beyond its border.

Most texts have nothing in common. They are all equally far from each other and from any
pivot, so no pivot can part them. They are parted first, without losing a pair:

1. A set is cut by its hashes into one more part than two similar sets may have elements
   that differ. Similar sets then have at least one whole part in common and meet in its
   list. Histograms of the hashes, whose distances are never larger than those of the sets,
   tell which of them can be similar. What stays connected is a family.
2. A family joins by pivots. All documents near a pivot are linked to it. A document
   outside can only be similar to one near the pivot if the triangle inequality allows it,
   and only then they are compared. The documents outside join by further pivots.
3. A family too large for one task is dealt in slices, each with the family's pivots. The
   documents that are then not yet connected with the others go to every Voronoi region
   within reach of them, and are compared with its documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stammwerk.llm.components import connected_components
from stammwerk.llm.members import likely_members
from stammwerk.llm.near import shingle_sets
from stammwerk.llm.text_bytes import FACTORS, bound_batches, mixed, small_batches
from stammwerk.operators.graph import materialize

#: Each class of set sizes reaches up to this multiple of its smallest size.
CLASS_WIDTH = 1.6
#: Counters of a histogram, and shingles for each. Larger sets have 2, 4, 8 ... times as many counters.
COUNTERS, PER_COUNTER = 128, 12
#: Sets of a list that one task compares. All sets of a longer list become one family.
LIST_SETS = 50_000
#: Shingles whose lists one task finds on average, and keys that a task packs at a time.
LIST_SHINGLES, PACKED_KEYS = 2_000_000, 1 << 20
#: Bytes of a set's code by which lists name it. Two different sets share them once in 10^14 pairs.
CODE_BYTES = 6
#: Shingles, and sets, that one slice of a family holds on average.
SLICE_SHINGLES, SLICE_SETS = 500_000, 1_000
#: Pivots of a family that is dealt in slices.
PIVOTS = 8


def most_different(total: float, similarity: float) -> int:
    """Elements that only one of two similar sets may have, if both together have ``total``."""
    return int(total * (1 - similarity) / (1 + similarity) + 1e-9)


def _size_classes(similarity: float, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest set size of each class, and into how many parts its sets are cut.

    A few more parts than needed allow for parts that stay empty. A class in which only
    equal sets are similar has none.
    """
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(int(bounds[-1] * CLASS_WIDTH) + 1)
    bounds.append(int(bounds[-1] * CLASS_WIDTH) + 1)
    most = [most_different(2 * (top - 1), similarity) for top in bounds[1:]]
    return np.array(bounds), np.array([int(1.01 * d) + 2 if d else 0 for d in most], np.uint64)


def part_keys(values: np.ndarray, begins: np.ndarray, similarity: float, attempt: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the parts of sorted sets, and the set that each belongs to.

    Two different sets as similar as ``similarity`` have a key in common: of the parts
    that are not empty, fewer differ than there are. If so many parts of a set are empty
    that this is uncertain, it is cut once more in another way. The same then holds for
    any partner with which it would share no key.
    """
    sizes = np.diff(begins)
    if not len(values):
        return values, np.zeros(0, np.int64)
    bounds, parts = _size_classes(similarity, int(sizes.max()))
    own = np.searchsorted(bounds, sizes, "right") - 1
    running = np.append(np.uint64(0), np.cumsum(mixed(values * FACTORS[8])))
    keys, owners, uncertain = [], [], np.zeros(len(sizes), bool)
    for above in (0, 1):
        # A set near the upper bound also meets the smallest sets of the next class.
        level = own + above
        count = parts[level]
        joins = (count > 0) & (sizes > 0)
        if above:
            joins &= sizes >= bounds[level] * similarity - 1e-9
        at = np.flatnonzero(np.repeat(joins, sizes))
        if not len(at):
            continue
        owner = np.repeat(np.arange(len(sizes)), sizes)[at]
        part = ((values[at] >> np.uint64(32)) * count[owner]) >> np.uint64(32)
        first = np.ones(len(at), bool)
        first[1:] = (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])
        head = np.flatnonzero(first)
        stop = at[np.append(head[1:], len(at)) - 1] + 1
        content = running[stop] - running[at[head]]
        salt = np.uint64(attempt) * FACTORS[5] + level[owner[head]].astype(np.uint64) * FACTORS[7]
        keys.append(mixed(content + part[head] * FACTORS[6] + salt))
        owners.append(owner[head])
        filled = np.bincount(owner[head], minlength=len(sizes))
        different = (sizes + np.minimum(sizes / similarity, bounds[level + 1])) * (1 - similarity) / (1 + similarity)
        uncertain |= joins & (filled <= different + 1e-9)
    if uncertain.any():
        again = np.flatnonzero(uncertain)
        owner = np.repeat(np.arange(len(again)), sizes[again])
        other = mixed(values[np.repeat(uncertain, sizes)] * FACTORS[4])
        more, of = part_keys(other[np.lexsort((other, owner))], np.append(0, np.cumsum(sizes[again])), similarity, attempt + 1)
        keys.append(more)
        owners.append(again[of])
    return (np.concatenate(keys), np.concatenate(owners)) if keys else (values[:0], np.zeros(0, np.int64))


def _codes(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One number for each set that tells it from all others."""
    running = np.append(np.uint64(0), np.cumsum(mixed(values * FACTORS[10])))
    return mixed(running[begins[1:]] - running[begins[:-1]] + np.diff(begins).astype(np.uint64)).view(np.int64)


def histograms(values: np.ndarray, begins: np.ndarray) -> list[bytes]:
    """How many elements of each set fall to each of its counters.

    With a fixed number of counters, all large sets would look alike.
    """
    sizes = np.diff(begins)
    width = COUNTERS << np.ceil(np.log2(np.maximum(sizes / (COUNTERS * PER_COUNTER), 1))).astype(np.int64)
    starts = np.append(0, np.cumsum(width))
    slot = np.repeat(starts[:-1], sizes) + (values % np.repeat(width, sizes).astype(np.uint64)).astype(np.int64)
    counts = np.minimum(np.bincount(slot, minlength=starts[-1]), 255).astype(np.uint8)
    return [counts[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)]


def aligned(rows: list[bytes]) -> np.ndarray:
    """Histograms with as many counters as the smallest of them has."""
    width = min(map(len, rows))
    if sum(map(len, rows)) == width * len(rows):
        return np.frombuffer(b"".join(rows), np.uint8).reshape(-1, width).astype(np.int32)
    return np.stack([np.frombuffer(row, np.uint8).reshape(-1, width).sum(axis=0, dtype=np.int32) for row in rows])


def _sets(texts: DataFrame, words: int) -> DataFrame:
    """``id, n_shingles, code`` and ``histogram`` of each text's set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            values, begins = shingle_sets(batch.column(1), words)
            sizes = np.diff(begins)
            columns = [batch.column(0), pa.array(sizes), pa.array(_codes(values, begins)), pa.array(histograms(values, begins), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n_shingles", "code", "histogram"])

    return texts.mapInArrow(describe, "id long, n_shingles long, code long, histogram binary")


def _binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rows of the bytes of ``values``, cut at ``offsets``."""
    data = np.ascontiguousarray(values)
    width = data.nbytes // len(data)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer((offsets * width).astype(np.int32)), pa.py_buffer(data)])


def pack_keys(keys: np.ndarray, codes: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row for each bucket of keys: four bytes of each key and the highest ``CODE_BYTES`` of its set's code."""
    bucket = (((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    named, begins = np.unique(bucket[order], return_index=True)
    offsets = np.append(begins, len(keys))
    brief = codes[order].view(np.uint8).reshape(-1, 8)[:, 8 - CODE_BYTES :]
    columns = [pa.array(named), _binary(keys[order].astype(np.uint32), offsets), _binary(brief, offsets)]
    return pa.RecordBatch.from_arrays(columns, names=["bucket", "keys", "codes"])


def unpack_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, brief`` of each packed key; ``brief`` is a code whose lowest bytes are 0."""
    for batch in batches:
        low = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).astype(np.int64)
        counts = pc.binary_length(batch.column(1)).to_numpy() // 4
        brief = np.zeros((len(low), 8), np.uint8)
        brief[:, 8 - CODE_BYTES :] = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(-1, CODE_BYTES)
        keys = (np.repeat(batch.column(0).to_numpy(), counts) << 32) | low
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(brief.view(np.int64).ravel())], names=["key", "brief"])


def shared_lists(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[pa.RecordBatch]:
    """Lists of two or more sets, from rows of ``key, brief`` in order.

    Returns ``members, brief, head, long``: a number that lists of the same sets share, and
    the first set of the list. Of a list of more than ``longest`` sets only a part is held at a time.
    """
    keys, codes, unfinished = np.zeros(0, np.int64), np.zeros(0, np.int64), -1
    for batch in chain(batches, [None]):
        if batch is not None:
            keys, codes = np.append(keys, batch.column(0).to_numpy()), np.append(codes, batch.column(1).to_numpy())
            new = np.ones(len(keys), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (codes[1:] != codes[:-1])
            keys, codes = keys[new], codes[new]
        if not len(keys):
            continue
        end = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1]))
        partial = len(keys) - end > longest
        if partial:
            end = len(keys)
        if not end:
            continue
        begins = np.flatnonzero(np.append(True, keys[1:end] != keys[: end - 1]))
        counts = np.diff(np.append(begins, end))
        long = (counts > longest) | (keys[begins] == unfinished)
        members = np.where(long, np.uint64(0), np.add.reduceat(mixed(codes[:end].view(np.uint64)), begins)).view(np.int64)
        met = np.repeat(counts > 1, counts)
        columns = [np.repeat(members, counts)[met], codes[:end][met], np.repeat(codes[begins], counts)[met], np.repeat(long, counts)[met]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["members", "brief", "head", "long"])
        if partial:
            unfinished = keys[-1]
            keys, codes = keys[[begins[-1], -1]], codes[[begins[-1], -1]]
        else:
            keys, codes = keys[end:], codes[end:]


def _lists(texts: DataFrame, words: int, similarity: float, tasks: int) -> DataFrame:
    """The lists in which two or more different sets meet (see :func:`shared_lists`).

    Almost every key belongs to one set only, so keys travel packed, many to a row.
    """
    buckets, longest = 4 * tasks, LIST_SETS

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in chain(small_batches(batches, 0), [None]):
            if batch is not None:
                values, begins = shingle_sets(batch.column(0), words)
                keys, owners = part_keys(values, begins, similarity)
                held.append((keys, _codes(values, begins)[owners]))
                count += len(keys)
            if count >= PACKED_KEYS or (batch is None and count):
                yield pack_keys(np.concatenate([k for k, _ in held]), np.concatenate([c for _, c in held]), buckets)
                held, count = [], 0

    packed = texts.select("text").mapInArrow(emit, "bucket long, keys binary, codes binary").repartition(tasks, "bucket")
    keys = packed.mapInArrow(unpack_keys, "key long, brief long").sortWithinPartitions("key", "brief")
    return keys.mapInArrow(lambda batches: shared_lists(batches, longest), "members long, brief long, head long, long boolean")


def possible_links(codes: np.ndarray, sizes: np.ndarray, histograms: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Links that connect all sets of a list whose histograms allow them to be similar."""
    reach = most_different(2 * sizes.max(), similarity)
    # Lists of one group have many sets in common, and so mostly the same first pivot.
    rest, links = np.argsort(codes), []
    group = np.arange(len(codes))
    while len(rest) > 1:
        pivot, rest = rest[0], rest[1:]
        distance = np.abs(histograms[rest] - histograms[pivot]).sum(axis=1)
        near = distance <= reach
        # What is similar to a set near the pivot is at most this far from the pivot.
        border = reach + (distance[near].max() if near.any() else 0)
        for other in rest[distance <= border]:
            if group[other] != group[pivot]:
                links.append((int(codes[pivot]), int(codes[other])))
                group[group == group[other]] = group[pivot]
        rest = rest[~near]
    return links


def _families(lists: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``code, family`` of all sets that may be similar to another one."""
    # Lists of the same sets are compared once.
    met = materialize(lists.distinct())
    brief = F.col("code").bitwiseAND(F.lit(-1 << 8 * (8 - CODE_BYTES)).cast("long")).alias("brief")
    long = met.where("long").join(sets.select("code", brief).distinct(), "brief").select(F.col("code").alias("src"), F.col("head").alias("dst"))

    def compare(group: pa.Table) -> pa.Table:
        counts = aligned(group["histogram"].to_pylist())
        links = possible_links(group["code"].to_numpy(), group["n_shingles"].to_numpy(), counts, similarity)
        return _as_links(links)

    known = sets.select("code", brief, "n_shingles", "histogram").dropDuplicates(["code"])
    short = met.where("not long").select("members", "brief").join(known, "brief").drop("brief")
    links = short.groupBy("members").applyInArrow(compare, "src long, dst long").unionByName(long)
    found = connected_components(links)
    heads = found.select(F.col("component").alias("code")).distinct().withColumn("family", F.col("code"))
    return found.select(F.col("node").alias("code"), F.col("component").alias("family")).unionByName(heads)


def _as_links(links: list[tuple[int, int]]) -> pa.Table:
    return pa.table({"src": pa.array([a for a, _ in links], pa.int64()), "dst": pa.array([b for _, b in links], pa.int64())})


class Region:
    """Sets that one task compares, with what already connects them."""

    def __init__(self, values: np.ndarray, begins: np.ndarray, groups: np.ndarray, similarity: float):
        self.elements = np.unique(values, return_inverse=True)[1]
        self.begins, self.sizes, self.groups, self.similarity = begins, np.diff(begins), groups.copy(), similarity
        self.links: list[tuple[int, int]] = []

    def similarities(self, one: int, others: np.ndarray) -> np.ndarray:
        """The Jaccard similarity of a set to each of ``others``."""
        held = np.zeros(len(self.elements) + 1, bool)
        held[self.elements[self.begins[one] : self.begins[one + 1]]] = True
        sizes = self.sizes[others]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.begins[others] - (ends - sizes), sizes)
        common = np.add.reduceat(held[self.elements[at]].astype(np.int64), ends - sizes)
        return common / (self.sizes[one] + sizes - common)

    def link(self, one: int, others: np.ndarray) -> None:
        for other in others:
            if self.groups[one] != self.groups[other]:
                self.links.append((one, int(other)))
                self.groups[self.groups == self.groups[other]] = self.groups[one]

    def join(self) -> None:
        """Connect all similar sets, by pivots and the regions around them."""
        least, radius = self.similarity - 1e-12, 1 - self.similarity
        rest = np.argsort(-self.sizes, kind="stable")
        while len(rest) > 1:
            pivot, rest = rest[0], rest[1:]
            found = self.similarities(pivot, rest)
            near = found >= least
            self.link(pivot, rest[near])
            inside, depth = rest[near], 1 - found[near]
            for other, distance in zip(rest[~near], 1 - found[~near], strict=True):
                if distance > 2 * radius + 1e-9 or self.groups[other] == self.groups[pivot]:
                    continue
                reachable = inside[np.abs(depth - distance) <= radius + 1e-9]
                if len(reachable):
                    self.link(other, reachable[self.similarities(other, reachable) >= least])
            rest = rest[~near]

    def compare(self, one: int, others: np.ndarray) -> None:
        """Connect a set with those of ``others`` that are similar and not yet connected with it."""
        others = others[self.groups[others] != self.groups[one]]
        if len(others):
            self.link(one, others[self.similarities(one, others) >= self.similarity - 1e-12])


def _tasks() -> Column:
    """How many tasks share the sets of a group."""
    return F.ceil(F.greatest(F.sum("n_shingles") / SLICE_SHINGLES, F.count(F.lit(1)) / SLICE_SETS)).cast("int")


def _dealt(count: str) -> Column:
    return F.pmod(F.xxhash64("code"), F.col(count)).cast("int")


def _each(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _region(group: pa.Table, words: int, similarity: float, connected: str) -> tuple[Region, pa.Table]:
    """The sets of a group of rows, without rows that repeat an id but have another text."""
    values, begins = shingle_sets(group["text"].combine_chunks(), words)
    own = _codes(values, begins) == group["code"].to_numpy()
    if not own.all():
        group, values = group.filter(pa.array(own)), values[np.repeat(own, np.diff(begins))]
        begins = np.append(0, np.cumsum(np.diff(begins)[own]))
    return Region(values, begins, group[connected].to_numpy(), similarity), group


def _slice_links(texts: DataFrame, members: DataFrame, words: int, similarity: float) -> DataFrame:
    """Join each family, or each slice of a large one together with its pivots.

    Returns ``src, dst, distance``: links, whose distance is null, and the distance of each
    set of a large family to each of its pivots.
    """
    dealt = members.join(members.groupBy("family").agg(_tasks().alias("slices")), "family")
    large = dealt.where("slices > 1")
    slot = F.pmod(F.xxhash64("code"), F.lit(PIVOTS))
    pivots = large.groupBy("family", "slices", slot.alias("slot")).agg(F.min(F.struct("code", "first_id")).alias("pivot"))
    columns = ["family", "slice", "code", "first_id", "is_pivot"]
    rows = dealt.select("family", _dealt("slices").alias("slice"), "code", "first_id", F.lit(False).alias("is_pivot")).unionByName(
        pivots.select("family", _each("slices").alias("slice"), "pivot.*", F.lit(True).alias("is_pivot")).select(columns)
    )
    rows = rows.join(texts, F.col("first_id") == F.col("id")).select("family", "slice", "code", "is_pivot", "text")

    def join(group: pa.Table) -> pa.Table:
        region, group = _region(group, words, similarity, "code")
        codes, is_pivot = group["code"].to_numpy(), group["is_pivot"].to_numpy()
        region.join()
        src, dst = [codes[a] for a, _ in region.links], [codes[b] for _, b in region.links]
        distance = [None] * len(src)
        own = np.flatnonzero(~is_pivot)
        for pivot in np.flatnonzero(is_pivot) if len(own) else ():
            src += codes[own].tolist()
            dst += [codes[pivot]] * len(own)
            distance += (1 - region.similarities(pivot, own)).tolist()
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64()), "distance": pa.array(distance, pa.float64())})

    return rows.groupBy("family", "slice").applyInArrow(join, "src long, dst long, distance double")


def _region_links(
    texts: DataFrame, members: DataFrame, links: DataFrame, distances: DataFrame, words: int, similarity: float
) -> DataFrame:
    """Compare what the slices of large families left unconnected, region by region."""
    nearest = distances.groupBy(F.col("src").alias("code")).agg(F.min(F.struct("distance", "dst")).alias("nearest"))
    large = materialize(members.join(nearest, "code"))
    components = connected_components(links.join(large.select(F.col("code").alias("src")), "src", "left_semi"))
    named = large.join(components, F.col("code") == F.col("node"), "left").withColumn("part", F.coalesce("component", "code"))
    named = materialize(named.select("family", "code", "first_id", "n_shingles", "nearest", "part"))
    main = named.groupBy("family", "part").agg(F.count(F.lit(1)).alias("n")).groupBy("family").agg(F.max_by("part", "n").alias("main"))
    apart = named.join(main, "family").where("part <> main")
    # Of two similar sets, each is at most twice their distance nearer to its own pivot.
    reach = F.col("nearest.distance") + 2 * (1 - similarity) + 1e-9
    columns = ["region", "code", "first_id", "n_shingles", "part"]
    guests = apart.join(distances.withColumnsRenamed({"src": "code", "dst": "region"}), "code").where(F.col("distance") <= reach)
    guests = materialize(guests.select(columns))
    own = named.withColumn("region", F.col("nearest.dst")).select(columns)
    size = own.groupBy("region").agg(_tasks().alias("slices"))
    size = size.join(guests.groupBy("region").agg(_tasks().alias("blocks")), "region")
    rows = own.join(size, "region").select("*", _dealt("slices").alias("slice"), _each("blocks").alias("block"), F.lit(False).alias("guest"))
    visits = guests.join(size, "region").select("*", _each("slices").alias("slice"), _dealt("blocks").alias("block"), F.lit(True).alias("guest"))
    rows = rows.unionByName(visits).join(texts, F.col("first_id") == F.col("id"))

    def compare(group: pa.Table) -> pa.Table:
        region, group = _region(group, words, similarity, "part")
        codes, guest = group["code"].to_numpy(), group["guest"].to_numpy()
        for one in np.flatnonzero(guest):
            region.compare(one, np.flatnonzero(~guest))
        return _as_links([(int(codes[a]), int(codes[b])) for a, b in region.links])

    rows = rows.select("region", "slice", "block", "code", "part", "guest", "text")
    return rows.groupBy("region", "slice", "block").applyInArrow(compare, "src long, dst long")


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Join documents whose sets of ``words``-word shingles are similar, and name the groups.

    Two documents are linked when the Jaccard similarity of their sets is at least
    ``similarity``; none of these links is lost. Returns one row for each row of ``docs``
    that has an id (an integer): ``id_col, n_shingles`` and ``component_id``, the smallest id
    that links lead to, its own included. A text with fewer words has one shingle of all
    of them. Null texts and those without a word have none and are linked with nothing.
    Rows that repeat an id and text repeat the result.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    sets = materialize(_sets(texts, words))
    first = sets.where("n_shingles > 0").groupBy("code", "n_shingles").agg(F.min("id").alias("first_id"))
    tasks = 1 + (sets.agg(F.sum("n_shingles")).first()[0] or 0) // LIST_SHINGLES
    families = _families(_lists(texts, words, similarity, tasks), sets, similarity)
    members = materialize(families.join(first, "code"))
    texts = likely_members(texts, members.select(F.col("first_id").alias("id")))
    found = materialize(_slice_links(texts, members, words, similarity))
    links, distances = found.where("distance is null").select("src", "dst"), found.where("distance is not null")
    if not distances.isEmpty():
        links = links.unionByName(_region_links(texts, members, links, distances, words, similarity))
    components = connected_components(links)
    named = first.join(components, F.col("code") == F.col("node"), "left").select(
        "code", "first_id", F.coalesce("component", "code").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    result = sets.select("id", "n_shingles", "code").join(named.join(smallest, "component"), "code", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return result.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))
