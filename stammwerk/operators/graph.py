"""Graph algorithms as loops of DataFrame joins.

Catalyst has no fixpoint operator, and Spark's recursive CTEs reject ``UNION``
and cap depth and rows, so each algorithm here is a short driver loop: every
round is one or two joins and an aggregation over the current frontier, and the
loop ends when a round adds nothing. Only counts reach the driver.

Each round's frame is written as a Parquet table in the shared folder and read
back (:func:`materialize`), its row count observed during the write. That cuts
the lineage, so a lost executor costs at most one round of recomputation, and
the plan of a late round stays as small as that of the first.

Nodes are identified by a partition key (for example the tenant) plus one
string column. All functions take edge frames with columns ``part... , src, dst``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stammwerk.session import shared_dir

#: Rounds whose results stay in tables of their own before they are written as one.
FOLD = 16
#: Rounds in which :func:`shortest_reach` extends pairs before it compares them with all earlier ones.
REVIEW = 4
#: Partial paths in each partition of the last step of :func:`explode_paths`, which makes about ten times as many rows.
ROOT_ROWS = 100_000


def materialize(df: DataFrame, counted: bool = False, where: str = "true"):
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint and survives the loss of
    an executor, but computes the plan once (an eager ``checkpoint()``
    computes it twice: once to count, once to write). The written files also
    give the adaptive planner real sizes for the next join. With ``counted``
    the number of rows that meet ``where`` is observed during the write and
    returned too, without a second job.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/stammwerk/rounds/{uuid.uuid4().hex}"
    if counted:
        obs = Observation()
        df.observe(obs, F.count_if(F.expr(where)).alias("rows")).write.mode("errorifexists").parquet(path)
        return spark.read.schema(df.schema).parquet(path), int(obs.get["rows"])
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Rounds:
    """Keeps the frames of one loop, each written to the shared folder."""

    def __init__(self):
        self.found: list[DataFrame] = []

    def keep(self, df: DataFrame, where: str = "true") -> tuple[DataFrame, int]:
        """Write ``df`` and return it with the number of its rows that meet ``where``."""
        return materialize(df, counted=True, where=where)

    def add(self, df: DataFrame) -> None:
        """Add a written frame to the loop's results. They are written as one table only once in ``FOLD`` rounds."""
        self.found.append(df)
        if len(self.found) == FOLD:
            self.found = [materialize(self.added())]

    def added(self) -> DataFrame:
        """All results added so far."""
        return reduce(DataFrame.unionByName, self.found)

    def finish(self, df: DataFrame) -> DataFrame:
        """Write the loop's result."""
        return materialize(df)


def _keys(part: Sequence[str], col: str) -> list:
    return [*part, col]


def undirected(edges: DataFrame, part: Sequence[str]) -> DataFrame:
    """Both directions of every edge, each once."""
    p = list(part)
    fwd = edges.select(*p, "src", "dst")
    back = edges.select(*p, F.col("dst").alias("src"), F.col("src").alias("dst"))
    return fwd.unionByName(back).distinct()


def bfs_depth(
    seeds: DataFrame,
    edges: DataFrame,
    part: Sequence[str] = (),
) -> DataFrame:
    """Fewest edges from any seed to every reachable node.

    ``seeds`` has ``part..., node``; ``edges`` is directed (pass
    :func:`undirected` edges for either-way reach). Returns ``part..., node,
    depth`` with depth 0 for seeds. Cycles and self-loops end because a node
    enters the visited set once.
    """
    p = list(part)
    r = Rounds()
    adj, _ = r.keep(edges.select(*p, "src", "dst").distinct())
    visited, _ = r.keep(seeds.select(*p, "node").distinct().withColumn("depth", F.lit(0)))
    frontier = visited
    for depth in count(1):
        step = (
            frontier.select(*p, F.col("node").alias("src"))
            .join(adj, on=_keys(p, "src"))
            .select(*p, F.col("dst").alias("node"))
            .distinct()
            .join(visited.select(*p, "node"), on=_keys(p, "node"), how="left_anti")
            .withColumn("depth", F.lit(depth))
        )
        step, n = r.keep(step)
        if n == 0:
            return r.finish(visited)
        visited, _ = r.keep(visited.unionByName(step))
        frontier = step


def shortest_reach(edges: DataFrame, part: Sequence[str] = (), starts: DataFrame | None = None) -> DataFrame:
    """Every pair of nodes that one or more edges connect, with their least number.

    Returns ``part..., start, node, depth``, with ``starts`` (``part..., node``) only pairs
    that start at one of these nodes. A node on a cycle reaches itself.

    Each round extends the pairs of the round before. Most pairs so found are new, so
    they are compared with all earlier ones only once in ``REVIEW`` rounds, and only new
    ones are kept and go on. Nodes travel as numbers, and
    get their names back at the end.
    """
    p = list(part)
    r = Rounds()
    adj = edges.select(*p, "src", "dst").dropna().distinct()
    nodes = adj.select(*p, F.col("src").alias("name")).union(adj.select(*p, "dst")).distinct()
    nodes = materialize(nodes.withColumn("id", F.monotonically_increasing_id()))
    first, last = nodes.toDF(*p, "src", "start"), nodes.toDF(*p, "dst", "node")
    links = materialize(adj.join(first, _keys(p, "src")).join(last, _keys(p, "dst")).select("start", "node"))
    step = links
    if starts is not None:
        step = links.join(first.join(starts.select(*p, F.col("node").alias("src")), _keys(p, "src"), "left_semi"), "start", "left_semi")
    step, left = r.keep(step.withColumn("depth", F.lit(1)))
    r.add(step)
    onward = links.toDF("node", "next")
    depth = 1
    while left:
        walked = []
        while left and len(walked) < REVIEW:
            depth += 1
            further = step.join(onward, "node").select("start", F.col("next").alias("node")).distinct()
            step, left = r.keep(further.withColumn("depth", F.lit(depth)))
            walked.append(step)
        nearest = reduce(DataFrame.unionByName, walked).groupBy("start", "node").agg(F.min("depth").alias("depth"))
        new, left = r.keep(nearest.join(r.added(), ["start", "node"], "left_anti"), f"depth = {depth}")
        r.add(new)
        step = new.where(F.col("depth") == depth)
    named = r.added().join(nodes.toDF(*p, "from", "start"), "start").join(nodes.select("id", F.col("name").alias("to")), F.col("node") == F.col("id"))
    return named.select(*p, F.col("from").alias("start"), F.col("to").alias("node"), "depth")


def _nearest_marks(r: "Rounds", edges: DataFrame, p: list[str]) -> DataFrame:
    """The smallest node that reaches each node (``up``) and that it reaches (``down``), itself included.

    In each round a node takes the marks of its neighbours, and of the nodes that it is
    marked with, so marks travel over ever longer distances.
    """
    links = edges.select(*p, F.col("src").alias("near"), F.col("dst").alias("node"), F.lit(True).alias("along"))
    links = links.unionByName(edges.select(*p, F.col("dst").alias("near"), F.col("src").alias("node"), F.lit(False).alias("along")))
    marks = links.select(*p, "node", F.col("node").alias("up"), F.col("node").alias("down")).distinct()
    moved = 1
    while moved:
        marks = marks.select(*p, "node", "up", "down")
        offers = links.join(marks.withColumnRenamed("node", "near"), _keys(p, "near")).groupBy(*p, "node").agg(
            F.min(F.when(F.col("along"), F.col("up"))).alias("above"), F.min(F.when(~F.col("along"), F.col("down"))).alias("below")
        )
        higher = marks.select(*p, F.col("node").alias("up"), F.col("up").alias("top"))
        lower = marks.select(*p, F.col("node").alias("down"), F.col("down").alias("bottom"))
        marks = marks.join(offers, _keys(p, "node")).join(higher, _keys(p, "up")).join(lower, _keys(p, "down")).select(
            *p, "node", F.least("up", "above", "top").alias("up"), F.least("down", "below", "bottom").alias("down"),
            (F.least("up", "above", "top") < F.col("up")).alias("rises"), (F.least("down", "below", "bottom") < F.col("down")).alias("falls"),
        )
        marks, moved = r.keep(marks, "rises or falls")
    return marks


def connected_components(nodes: DataFrame, edges: DataFrame, part: Sequence[str] = ()) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    Each round, every node first hands its smallest neighbour to its larger ones and then
    to its smaller ones. Labels so jump over ever longer distances: the edges shrink to
    stars around the smallest nodes in a number of rounds that grows with the logarithm
    of the longest path. Returns ``part..., node, component``.
    """
    p = list(part)
    links = materialize(
        edges.where("src <> dst").select(*p, F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    )
    before = None
    while (now := _fingerprint(links, p)) != before:
        before = now
        outward = _with_smallest(undirected(links, p), p).where("dst > src")
        outward = outward.select(*p, F.col("dst").alias("src"), F.least("src", "low").alias("dst")).distinct()
        inward = _with_smallest(outward, p)
        links = materialize(
            inward.select(*p, "src", F.col("low").alias("dst"))
            .unionByName(inward.where("dst <> low").select(*p, F.col("dst").alias("src"), F.col("low").alias("dst")))
            .distinct()
        )
    named = links.withColumnsRenamed({"src": "node", "dst": "component"})
    return nodes.select(*p, "node").distinct().join(named, _keys(p, "node"), "left").select(
        *p, "node", F.coalesce("component", "node").alias("component")
    )


def _with_smallest(edges: DataFrame, p: list[str]) -> DataFrame:
    return edges.join(edges.groupBy(*_keys(p, "src")).agg(F.min("dst").alias("low")), _keys(p, "src"))


def _fingerprint(edges: DataFrame, p: list[str]) -> tuple:
    """Number of edges and a sum of their hashes, which change whenever the edges do."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*p, "src", "dst").cast("decimal(38,0)"))).first())


def trim_acyclic(edges: DataFrame, part: Sequence[str] = ()) -> DataFrame:
    """Drop, round by round, edges touching a node without an in- or out-edge.

    What is left is the cyclic core: every node on a cycle survives, together
    with the few nodes that lie between cycles. Every node outside the core is
    on no cycle. Each round peels both ends of every chain, so rounds are about
    half the longest path. Returns the core's distinct edges.
    """
    p = list(part)
    r = Rounds()
    e, size = r.keep(edges.select(*p, "src", "dst").distinct())
    while True:
        ends = (
            e.select(*p, F.col("src").alias("node"), F.lit(1).alias("_out"), F.lit(0).alias("_in"))
            .unionByName(e.select(*p, F.col("dst").alias("node"), F.lit(0).alias("_out"), F.lit(1).alias("_in")))
            .groupBy(*p, "node")
            .agg(F.max("_out").alias("_out"), F.max("_in").alias("_in"))
        )
        both = ends.where((F.col("_out") == 1) & (F.col("_in") == 1)).select(*p, "node")
        kept = e.join(both.withColumnRenamed("node", "src"), on=_keys(p, "src"), how="left_semi").join(
            both.withColumnRenamed("node", "dst"), on=_keys(p, "dst"), how="left_semi"
        )
        kept, kept_size = r.keep(kept)
        if kept_size == size:
            return r.finish(kept)
        e, size = kept, kept_size


def strongly_connected(edges: DataFrame, part: Sequence[str] = ()) -> DataFrame:
    """Nodes on a cycle, with their strongly connected component.

    Returns ``part..., node, scc, scc_size`` for every node that reaches itself
    along one or more edges: members of components with two or more nodes, and
    nodes with an edge to themselves. ``scc`` is the component's smallest node.

    The acyclic bulk is trimmed first. In the small core, each node is marked with the
    smallest node that reaches it and the smallest that it reaches. If both are the
    same, that node and this one lie on a cycle. Nodes of one component have equal
    marks, so only edges between equal marks remain for the next round.
    """
    p = list(part)
    r = Rounds()
    core = trim_acyclic(edges, p)
    self_loops = core.where(F.col("src") == F.col("dst")).select(*p, F.col("src").alias("node")).distinct()
    live, left = r.keep(core.where(F.col("src") != F.col("dst")))
    r.add(live.select(*p, F.col("src").alias("node"), F.col("src").alias("scc")).where("false"))
    while left:
        marks = _nearest_marks(r, live, p)
        r.add(marks.where("up = down").select(*p, "node", F.col("up").alias("scc")))
        open_marks = marks.where("up <> down").select(*p, "node", "up", "down")
        between = live.join(open_marks.withColumnRenamed("node", "src"), _keys(p, "src"))
        live, left = r.keep(between.join(open_marks.withColumnRenamed("node", "dst"), [*p, "dst", "up", "down"]).select(*p, "src", "dst"))
    found = r.added()
    sizes = found.groupBy(*p, "scc").agg(F.count(F.lit(1)).alias("scc_size"))
    sized = found.join(sizes, on=[*p, "scc"])
    multi = sized.where(F.col("scc_size") > 1)
    lone = (
        self_loops.join(multi.select(*p, "node"), on=_keys(p, "node"), how="left_anti")
        .withColumn("scc", F.col("node"))
        .withColumn("scc_size", F.lit(1).cast("bigint"))
    )
    out = multi.select(*p, "node", "scc", F.col("scc_size").cast("bigint")).unionByName(
        lone.select(*p, "node", "scc", "scc_size")
    )
    return r.finish(out)


def longest_path_levels(edges: DataFrame, part: Sequence[str] = ()) -> DataFrame:
    """Longest-path depth of every node from the nodes without an in-edge.

    Kahn-style peeling: a node gets its level once every parent has one, as
    1 + the largest parent level. Nodes on a cycle or below one never qualify
    and get NULL. Each round joins only the edges leaving the nodes levelled in
    the previous round, and rounds are bounded by the longest path.
    Returns ``part..., node, level``.
    """
    p = list(part)
    r = Rounds()
    e, _ = r.keep(edges.select(*p, "src", "dst").distinct())
    nodes = e.select(*p, F.col("src").alias("node")).unionByName(e.select(*p, F.col("dst").alias("node"))).distinct()
    # Per node: number of parents still without a level, and the best parent level so far.
    pending, _ = r.keep(
        e.groupBy(*p, F.col("dst").alias("node")).agg(
            F.count(F.lit(1)).alias("_open"), F.lit(None).cast("int").alias("_top")
        )
    )
    fresh, n = r.keep(
        nodes.join(pending, on=_keys(p, "node"), how="left_anti").withColumn("level", F.lit(0))
    )
    r.add(fresh)
    while n:
        arrivals = (
            e.join(fresh.withColumnRenamed("node", "src"), on=_keys(p, "src"))
            .groupBy(*p, F.col("dst").alias("node"))
            .agg(F.count(F.lit(1)).alias("_got"), F.max("level").alias("_lv"))
        )
        pending, _ = r.keep(
            pending.join(arrivals, on=_keys(p, "node"), how="left").select(
                *p,
                "node",
                (F.col("_open") - F.coalesce(F.col("_got"), F.lit(0))).alias("_open"),
                F.greatest(F.col("_top"), F.col("_lv")).alias("_top"),
            )
        )
        fresh, n = r.keep(
            pending.join(arrivals.select(*p, "node"), on=_keys(p, "node"), how="left_semi")
            .where(F.col("_open") == 0)
            .select(*p, "node", (F.col("_top") + 1).alias("level"))
        )
        r.add(fresh)
    out = nodes.join(r.added(), on=_keys(p, "node"), how="left").select(*p, "node", F.col("level").cast("int"))
    return r.finish(out)


def follow_pointers(
    pointers: DataFrame,
    starts: DataFrame,
    part: Sequence[str] = (),
) -> DataFrame:
    """Walk ``next`` pointers from each start until the chain ends.

    ``pointers`` has ``part..., id, next`` with one row per id; ``starts`` has
    ``part..., id`` (ids present in ``pointers``). Returns ``part..., start,
    chain, status, last`` where ``chain`` lists the ids visited in order
    (start first) and ``status`` is

    - ``end``: the last id's ``next`` is NULL; ``last`` is that id,
    - ``missing``: the last id's ``next`` is no id; ``last`` is that number,
    - ``cycle``: the next id is already in the chain; ``last`` is NULL.

    Each round moves every unfinished chain one step, so rounds are bounded by
    the longest chain.
    """
    p = list(part)
    r = Rounds()
    ids = pointers.select(*p, F.col("id").alias("next")).withColumn("_next_known", F.lit(True))
    ptr, _ = r.keep(
        pointers.select(*p, "id", "next").join(ids, on=_keys(p, "next"), how="left").withColumnRenamed("id", "cur")
    )
    state, n = r.keep(
        starts.select(*p, F.col("id").alias("start"))
        .withColumn("cur", F.col("start"))
        .withColumn("chain", F.array(F.col("start")))
    )
    while n:
        status = (
            F.when(F.col("next").isNull(), F.lit("end"))
            .when(F.array_contains("chain", F.col("next")), F.lit("cycle"))
            .when(F.col("_next_known").isNull(), F.lit("missing"))
        )
        stepped, _ = r.keep(state.join(ptr, on=_keys(p, "cur")).withColumn("status", status))
        finished = stepped.where(F.col("status").isNotNull()).select(
            *p,
            "start",
            "chain",
            "status",
            F.when(F.col("status") == "end", F.col("cur"))
            .when(F.col("status") == "missing", F.col("next"))
            .alias("last"),
        )
        r.add(finished)
        state, n = r.keep(
            stepped.where(F.col("status").isNull()).select(
                *p, "start", F.col("next").alias("cur"), F.concat("chain", F.array("next")).alias("chain")
            )
        )
    if not r.found:
        return r.finish(state.select(*p, "start", "chain", F.lit(None).cast("string").alias("status"), F.col("cur").alias("last")))
    return r.finish(r.added())


def explode_paths(
    edges: DataFrame,
    roots: DataFrame,
    part: Sequence[str] = (),
) -> DataFrame:
    """Every simple path from each root, aggregated by (root, node, level).

    ``edges`` has ``part..., src, dst, weight`` (weight may be NULL; repeated
    edges each count); ``roots`` has ``part..., node``. A path never visits a
    node twice: an edge that would revisit one is not followed. Returns
    ``part..., root, node, level, paths, weight`` where ``weight`` is the sum
    over the paths of the product of edge weights, a path with a NULL weight
    adding nothing (NULL when every path has one).

    Paths are not listed one by one. A path that leaves a strongly connected
    component never comes back to it, so the ways through a component are the same
    for every root (see :func:`_ways_inside`). They are found once and joined to the
    edges that lead into it. What is left has no cycles, and partial paths with
    equal root, end node and length are merged before the next step. Nodes without
    an edge of their own, most of the result, are added in the last step only, which
    keeps all rows of a root in one partition. Nodes travel as numbers, and get their
    names back at the end.
    """
    p = list(part)
    r = Rounds()
    named = edges.dropna(subset=[*p, "src", "dst"])
    nodes = named.select(*p, F.col("src").alias("name")).union(named.select(*p, "dst")).distinct()
    nodes = materialize(nodes.withColumn("id", F.monotonically_increasing_id()))
    lines = named.groupBy(*p, "src", "dst").agg(F.count(F.lit(1)).alias("paths"), F.sum(F.col("weight").cast("double")).alias("weight"))
    lines = lines.join(nodes.toDF(*p, "src", "node"), _keys(p, "src")).join(nodes.toDF(*p, "dst", "next"), _keys(p, "dst"))
    lines = materialize(lines.select("node", "next", F.lit(1).alias("length"), "paths", "weight"))

    circles = strongly_connected(lines.select(F.col("node").alias("src"), F.col("next").alias("dst"))).where("scc_size > 1")
    home, target = circles.select("node", F.col("scc").alias("home")), circles.select(F.col("node").alias("next"), F.col("scc").alias("target"))
    inner = lines.select("node").distinct()
    placed = lines.where("node <> next").join(home, "node", "left").join(target, "next", "left")
    placed = materialize(placed.join(inner.select(F.col("node").alias("next"), F.lit(True).alias("inner")), "next", "left"))
    ways = _ways_inside(placed.where("home = target").select(*lines.columns), circles.select("node"))
    across = placed.where("home IS NULL OR target IS NULL OR home <> target")
    entering = across.where("target IS NOT NULL").select(F.col("node").alias("root"), F.col("next").alias("node"), "length", "paths", "weight")
    steps = across.where("inner AND target IS NULL").select(*lines.columns).unionByName(
        _extend(entering, ways).select(F.col("root").alias("node"), F.col("node").alias("next"), "length", "paths", "weight")
    )
    steps = materialize(steps)

    empty = {"length": F.lit(0), "paths": F.lit(1).cast("bigint"), "weight": F.lit(1.0)}
    start = roots.select(*p, F.col("node").alias("name")).distinct().join(nodes, _keys(p, "name"))
    start = start.select(F.col("id").alias("root"), F.col("id").alias("node")).withColumns(empty)
    state, left = r.keep(
        start.join(circles, "node", "left_anti").unionByName(_extend(start.join(circles, "node", "left_semi"), ways))
    )
    r.add(state)
    walked = 0
    while left:
        walked += left
        state, left = r.keep(_extend(state, steps))
        r.add(state)
    # From every inner node, the last step leads to the nodes without edges, and to itself.
    last = across.where("inner IS NULL").select(*lines.columns)
    last = materialize(last.unionByName(inner.withColumn("next", F.col("node")).withColumns(empty)))
    partitions = max(nodes.sparkSession.sparkContext.defaultParallelism, walked // ROOT_ROWS)
    found = _extend(_merged(r.added().repartition(partitions, "root")), last).where("length > 0")
    found = found.join(nodes.select(*p, F.col("name").alias("from"), F.col("id").alias("root")), "root")
    found = found.join(nodes.select("name", F.col("id").alias("node")), "node")
    return found.select(*p, F.col("from").alias("root"), F.col("name").alias("node"), F.col("length").alias("level"), "paths", "weight")


def _merged(paths: DataFrame) -> DataFrame:
    """Paths with equal root, end node and length as one row."""
    return paths.groupBy("root", "node", "length").agg(F.sum("paths").alias("paths"), F.sum("weight").alias("weight"))


def _extend(paths: DataFrame, steps: DataFrame) -> DataFrame:
    """``paths`` (``root, node, length, paths, weight``) with each of the ``steps`` (``node, next, ...``) from their end."""
    further = steps.select("node", "next", F.col("length").alias("more"), F.col("paths").alias("ways"), F.col("weight").alias("factor"))
    return _merged(
        paths.join(further, "node").select(
            "root",
            F.col("next").alias("node"),
            (F.col("length") + F.col("more")).alias("length"),
            (F.col("paths") * F.col("ways")).alias("paths"),
            (F.col("weight") * F.col("factor")).alias("weight"),
        )
    )


def _ways_inside(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """All simple paths along ``edges`` from each of the ``nodes``, with the empty ones, by both ends and length.

    In each round, paths with equal ends and the same nodes passed are merged.
    """
    r = Rounds()
    onward = edges.select(F.col("node").alias("next"), F.col("next").alias("dst"), F.col("paths").alias("ways"), F.col("weight").alias("factor"))
    state = nodes.select("node", F.col("node").alias("next"), F.array("node").alias("seen")).withColumns(
        {"paths": F.lit(1).cast("bigint"), "weight": F.lit(1.0)}
    )
    for length in count():
        state, left = r.keep(state)
        ends = state.groupBy("node", "next").agg(F.sum("paths").alias("paths"), F.sum("weight").alias("weight"))
        r.add(ends.withColumn("length", F.lit(length)))
        if not left:
            return r.finish(r.added())
        further = state.join(onward, "next").where(~F.array_contains("seen", F.col("dst"))).select(
            "node",
            F.col("dst").alias("next"),
            F.array_sort(F.array_append("seen", F.col("dst"))).alias("seen"),
            (F.col("paths") * F.col("ways")).alias("paths"),
            (F.col("weight") * F.col("factor")).alias("weight"),
        )
        state = further.groupBy("node", "next", "seen").agg(F.sum("paths").alias("paths"), F.sum("weight").alias("weight"))
