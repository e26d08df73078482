"""Connected components of a distributed edge list.

Alternates two joins per round until nothing changes: every node first hands
its smallest neighbour to its larger neighbours, then to its smaller ones. The
edges shrink to stars around the smallest node of each component in a number of
rounds that grows with the logarithm of the graph's diameter, not with the
diameter. A hub never gathers its neighbours: minima are combined before each
shuffle, and the joins that return them can be split by the adaptive planner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stammwerk.operators.graph import materialize


def _smallest(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("src").agg(F.min("dst").alias("low"))
    return edges.join(low, "src")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (``src``, ``dst``: long) with its component's smallest node.

    Returns ``node, component``, one row for each node that is not the smallest
    of its component. Nulls, loops and repeated edges are ignored.
    """
    edges = materialize(
        edges.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    )
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        outward = (
            _smallest(both).where("dst > src").select(F.col("dst").alias("src"), F.least("src", "low").alias("dst")).distinct()
        )
        inward = _smallest(outward)
        edges = materialize(
            inward.select("src", F.col("low").alias("dst"))
            .unionByName(inward.where("dst <> low").select(F.col("dst").alias("src"), F.col("low").alias("dst")))
            .distinct()
        )
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))
