"""Texts that are one character apart, found without comparing pairs.

Two texts of equal length differ in one character when they agree after both lose the
character at the same place. One text has a character more than another when it loses
that character and then equals the other. Every text is therefore listed under what is
left of it without each of its characters, and meets exactly those that are one character
apart. A list without the character at a given place holds at most one text for each
letter of the alphabet, so no list grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks a character of a mask that must not differ.
FIXED = "#"


def one_character_apart(values: DataFrame, part: Sequence[str] = ()) -> DataFrame:
    """Link texts that differ by one inserted, deleted or replaced character.

    ``values`` has ``part..., value`` and may have ``mask``, a text of the same length with
    ``FIXED`` wherever the character must agree. Returns distinct links ``part..., src, dst``
    that connect all such texts of a part and touch every one of them. Nulls are ignored.
    """
    keys = list(part)
    mask = "mask" if "mask" in values.columns else "value"
    known = values.select(*keys, "value", F.col(mask).alias("mask")).where("value is not null").distinct()
    shorter = known.select(*keys, "value", "mask", F.explode(F.expr("sequence(1, greatest(length(value), 1))")).alias("place"))
    shorter = shorter.where(F.expr(f"value <> '' and substring(mask, place, 1) <> '{FIXED}'")).select(
        *keys, "value", "place", F.expr("concat(substring(value, 1, place - 1), substring(value, place + 1))").alias("rest")
    )
    replaced = shorter.groupBy(*keys, "place", "rest").agg(F.array_sort(F.collect_set("value")).alias("alike")).where("size(alike) > 1")
    replaced = replaced.select(*keys, F.explode(F.expr("slice(alike, 2, size(alike))")).alias("src"), F.expr("alike[0]").alias("dst"))
    whole = known.select(*keys, F.col("value").alias("rest"))
    inserted = shorter.join(whole, [*keys, "rest"]).select(*keys, F.col("value").alias("src"), F.col("rest").alias("dst"))
    return replaced.unionByName(inserted).distinct()
