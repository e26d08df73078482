"""Document fingerprints by winnowing.

A text is read as a row of words. Every ``GRAM`` neighbouring words have a rolling
hash, and of each ``SPREAD`` neighbouring hashes the smallest is kept, the rightmost
one of equals, with its position. Two texts that share a stretch of
``GRAM + SPREAD - 1`` words therefore share a kept hash for certain, and the
positions tell where. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stammwerk.operators.graph import materialize

#: Words in a gram, and grams of which at least one is kept (a power of two).
GRAM, SPREAD = 3, 8
#: Hashes and positions have 31 bits each.
_LOW = 0x7FFFFFFF
#: Thai to Lao, Burmese, Khmer, Japanese syllables, and Han characters: written without blanks between words.
UNSPACED = r"[\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]"


def with_fingerprint(texts: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add column ``name``: the kept grams of a text in the order of their position.

    Each is one number, with the hash in its upper half and the distance of the
    position from the largest one in its lower half. The least number of a window is
    so its smallest hash, and the rightmost one of equals. Windows and grams at the
    end of a text are shorter, so that a short text has a fingerprint too. That of
    an empty or null text is empty. White space separates words; in scripts without
    blanks, each character is a word.
    """
    text = F.col(text_col)
    texts = texts.withColumn(name, F.when(text.rlike(UNSPACED), F.regexp_replace(text, UNSPACED, " $0 ")).otherwise(text))
    words = rf"transform(filter(split({name}, '[ \\t-\\r]'), word -> word <> ''), word -> xxhash64(word))"
    following = ", ".join(f"get({name}, at + {k})" for k in range(1, GRAM))
    rolled = f"transform({name}, (word, at) -> shiftleft(hash(word, {following}) & {_LOW}L, 32) + {_LOW}L - at)"
    # A column for each step, as the next one reads it several times.
    texts = texts.withColumn(name, F.expr(f"coalesce({words}, cast(array() as array<bigint>))")).withColumn(name, F.expr(rolled))
    reach = 1
    while reach < SPREAD:  # the least of ever more neighbours
        texts = texts.withColumn(name, F.expr(f"transform({name}, (gram, at) -> least(gram, get({name}, at + {reach})))"))
        reach *= 2
    return texts.withColumn(name, F.array_distinct(name))


def hashes(fingerprint: Column) -> Column:
    """The distinct hashes of a fingerprint, without their positions."""
    return F.array_distinct(F.transform(fingerprint, lambda mark: F.shiftright(mark, 32).cast("int")))


def likeness(left: Column, right: Column) -> Column:
    """Jaccard similarity of two arrays of hashes: 1 if both are empty, 0 if one is."""
    common = F.size(F.array_intersect(left, right))
    union = F.size(left) + F.size(right) - common
    return F.when(union == 0, 1.0).otherwise(common / union)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as ``hash@position`` items, with hashes in hex and positions in words."""
    return F.array_join(
        F.transform(
            fingerprint,
            lambda mark: F.concat(F.hex(F.shiftright(mark, 32)), F.lit("@"), F.lit(_LOW) - mark.bitwiseAND(_LOW)),
        ),
        " ",
    )


def followers(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The next id of each id in ascending order; the first one follows the last.

    Returns ``id, next_id``. Ranges of ids are ordered in a task each. Only the
    first id of every range is looked at by all.
    """
    ids = docs.select(F.col(id_col).alias("id")).where("id is not null").distinct()
    ranges = materialize(ids.repartitionByRange("id").select("id", F.spark_partition_id().alias("part")))
    heads = ranges.groupBy("part").agg(F.min("id").alias("head"))
    everywhere = Window.orderBy("head")
    first = F.min("head").over(Window.partitionBy())
    heads = heads.select("part", F.coalesce(F.lead("head").over(everywhere), first).alias("after"))
    inside = Window.partitionBy("part").orderBy("id")
    return ranges.join(heads, "part").select("id", F.coalesce(F.lead("id").over(inside), "after").alias("next_id"))
