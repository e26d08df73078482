"""Lookups that never multiply rows, child counts, existence flags and latest versions.

Each lookup aggregates its right side to one row per key *before* the join, so a
repeated key on the lookup side can neither fan out the fact rows nor become a
hot join key: Spark runs the aggregation partially on the map side, and a hot key
arrives at the join as one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    right_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Equi-join on named keys; the right side's key columns are dropped.

    With ``null_safe`` a NULL key matches a NULL key, as in a pandas merge.
    Null-safe equality still plans as a hash or sort-merge equi-join.
    """
    right_keys = list(right_keys or keys)
    tmp = [f"__rk{i}" for i in range(len(keys))]
    r = right
    for rk, t in zip(right_keys, tmp):
        r = r.withColumnRenamed(rk, t)
    cond: Column | None = None
    for lk, t in zip(keys, tmp):
        part = left[lk].eqNullSafe(r[t]) if null_safe else left[lk] == r[t]
        cond = part if cond is None else cond & part
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*tmp)


def lookup_min(
    fact: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    values: dict[str, str],
    null_safe: bool = False,
    lookup_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Attach lookup values, taking the smallest non-NULL value when a key repeats.

    ``values`` maps lookup column -> output name. The fact keeps its row count.
    """
    lookup_keys = list(lookup_keys or keys)
    agg = lookup.groupBy(*lookup_keys).agg(
        *[F.min(src).alias(dst) for src, dst in values.items()]
    )
    return join_on(fact, agg, keys, "left", null_safe, lookup_keys)


def attach_count(
    parent: DataFrame,
    child: DataFrame,
    keys: Sequence[str],
    name: str,
    child_keys: Sequence[str] | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Attach the number of child rows per key, 0 when there are none."""
    child_keys = list(child_keys or keys)
    counts = child.groupBy(*child_keys).agg(F.count(F.lit(1)).alias(name))
    out = join_on(parent, counts, keys, "left", null_safe, child_keys)
    return out.withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint"))


def attach_exists(
    parent: DataFrame,
    child: DataFrame,
    keys: Sequence[str],
    name: str,
    child_keys: Sequence[str] | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Attach a boolean: does any child row carry the parent's key."""
    child_keys = list(child_keys or keys)
    marker = child.select(*child_keys).distinct().withColumn(name, F.lit(True))
    out = join_on(parent, marker, keys, "left", null_safe, child_keys)
    return out.withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def latest_version(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """Keep one row per key: the one with the greatest ``order``.

    Written as an aggregation of ``max(struct(order, row))`` rather than a
    ranking window, so partial aggregation collapses a hot key on each map task
    before the shuffle. Ties on ``order`` fall to the whole row, which keeps the
    result deterministic.
    """
    cols = df.columns
    packed = F.struct(order.alias("_o"), F.struct(*[F.col(c) for c in cols]).alias("_r"))
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(f"_best._r.{c}").alias(c) for c in cols])
