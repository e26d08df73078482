"""Graph loops against brute-force versions on small made-up graphs."""

import itertools
import random

from stammwerk.operators import graph


def _edges(spark, pairs, weights=None):
    rows = [("1", a, b, (weights or {}).get((a, b), 1.0)) for a, b in pairs]
    return spark.createDataFrame(rows, "part string, src string, dst string, weight double")


def _reach(pairs, start):
    adj = {}
    for a, b in pairs:
        adj.setdefault(a, set()).add(b)
    seen, todo = set(), [start]
    while todo:
        for n in adj.get(todo.pop(), ()):
            if n not in seen:
                seen.add(n)
                todo.append(n)
    return seen


def _random_graph(seed, n=12, m=18):
    rnd = random.Random(seed)
    nodes = [f"n{i:02d}" for i in range(n)]
    return [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(m)]


def test_strong_components_match_brute_force(spark):
    for seed in range(3):
        pairs = _random_graph(seed) + [("x", "x")]
        got = {r.node: (r.scc, r.scc_size) for r in graph.strongly_connected(_edges(spark, pairs), ["part"]).collect()}
        nodes = {a for p in pairs for a in p}
        want = {}
        for v in nodes:
            if v in _reach(pairs, v):
                comp = {u for u in nodes if u in _reach(pairs, v) and v in _reach(pairs, u)}
                want[v] = (min(comp), len(comp))
        assert got == want


def test_levels_match_brute_force(spark):
    pairs = [("a", "b"), ("b", "c"), ("a", "c"), ("c", "d"), ("e", "d"), ("f", "g"), ("g", "f"), ("g", "h")]
    got = {r.node: r.level for r in graph.longest_path_levels(_edges(spark, pairs), ["part"]).collect()}
    assert got == {"a": 0, "b": 1, "c": 2, "d": 3, "e": 0, "f": None, "g": None, "h": None}


def test_explosion_matches_path_enumeration(spark, monkeypatch):
    monkeypatch.setattr(graph, "FOLD", 3)
    pairs = [("r", "a"), ("r", "b"), ("a", "c"), ("b", "c"), ("c", "d"), ("d", "c"), ("c", "e"), ("r", "a")]
    # Two linked cycles, a node with a line to itself, and a way round between them.
    pairs += [("e", "f"), ("f", "g"), ("g", "e"), ("e", "g"), ("g", "h"), ("h", "h"), ("d", "g"), ("h", "i")]
    weights = {pair: 1.0 + k / 4 for k, pair in enumerate(pairs)}
    roots = spark.createDataFrame([("1", "r")], "part string, node string")
    got = {
        (r.node, r.level): (r.paths, r.weight)
        for r in graph.explode_paths(_edges(spark, pairs, weights), roots, ["part"]).collect()
    }
    want = {}

    def walk(node, seen, level, w):
        for a, b in pairs:
            if a == node and b not in seen:
                p, q = want.get((b, level + 1), (0, 0.0))
                want[(b, level + 1)] = (p + 1, q + w * weights[(a, b)])
                walk(b, seen | {b}, level + 1, w * weights[(a, b)])

    walk("r", {"r"}, 0, 1.0)
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-9


def test_ways_through_a_circle_are_found_once_for_all_roots(spark, monkeypatch):
    rows = []

    def write(df, *args, **kwargs):
        out = materialize(df, *args, **kwargs)
        if "seen" in df.columns:
            rows.append(out[1])
        return out

    materialize = graph.materialize
    monkeypatch.setattr(graph, "materialize", write)
    circle = list(itertools.permutations("abcd", 2))
    written = []
    for names in (["r0"], ["r0", "r1", "r2", "r3"]):
        rows.clear()
        roots = spark.createDataFrame([("1", name) for name in names], "part string, node string")
        pairs = [*circle, *((name, "a") for name in names), ("d", "e")]
        got = {(r.root, r.node, r.level): r.paths for r in graph.explode_paths(_edges(spark, pairs), roots, ["part"]).collect()}
        # From a to d lead one direct way, two by one other node and two by both.
        assert [got[name, "e", level] for name in names for level in (3, 4, 5)] == [1, 2, 2] * len(names)
        written.append(sum(rows))
    assert written[0] == written[1] > 0


def test_reach_and_components(spark):
    pairs = _random_graph(7, n=15, m=12)
    e = _edges(spark, pairs).select("src", "dst")
    und = [(a, b) for a, b in pairs] + [(b, a) for a, b in pairs]
    seeds = spark.createDataFrame([("n00",)], "node string")
    got = {r.node: r.depth for r in graph.bfs_depth(seeds, graph.undirected(e, []), []).collect()}
    assert set(got) == _reach(und, "n00") | {"n00"}
    assert got["n00"] == 0
    nodes = e.selectExpr("src as node").union(e.selectExpr("dst as node"))
    comp = {r.node: r.component for r in graph.connected_components(nodes, e).collect()}
    for a, b in itertools.combinations(sorted(comp), 2):
        assert (comp[a] == comp[b]) == (b in _reach(und, a))


def test_pointer_walk_statuses(spark):
    ptr = spark.createDataFrame(
        [("1", "A", "B"), ("1", "B", "C"), ("1", "C", None), ("1", "D", "X"), ("1", "E", "E"), ("1", "F", "G"), ("1", "G", "F")],
        "part string, id string, next string",
    )
    starts = ptr.select("part", "id")
    got = {r.start: (r.status, r.last, list(r.chain)) for r in graph.follow_pointers(ptr, starts, ["part"]).collect()}
    assert got["A"] == ("end", "C", ["A", "B", "C"])
    assert got["D"] == ("missing", "X", ["D"])
    assert got["E"][0] == "cycle" and got["F"][0] == "cycle"


def test_shortest_reach_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(graph, "FOLD", 3)
    pairs = [*_random_graph(5, n=14, m=20), ("n01", "x"), ("x", "x"), ("a", "b"), ("b", "c"), ("c", "d"), ("d", "e"), ("a", "b"), ("e", None)]
    got = sorted((r.start, r.node, r.depth) for r in graph.shortest_reach(_edges(spark, pairs), ["part"]).collect())
    want = []
    for start in {a for a, _ in pairs}:
        depth, front, seen = 1, {b for a, b in pairs if a == start and b}, set()
        while front:
            want += [(start, node, depth) for node in front]
            seen |= front
            front = {b for a, b in pairs if a in front and b} - seen
            depth += 1
    assert got == sorted(want)


def test_shortest_reach_reads_earlier_pairs_only_now_and_then(spark, monkeypatch):
    read = []

    def write(df, *args, **kwargs):
        read.append(len({file.rsplit("/", 1)[0] for file in df.inputFiles()}))
        return materialize(df, *args, **kwargs)

    materialize = graph.materialize
    monkeypatch.setattr(graph, "materialize", write)
    chain = [(f"n{i:02d}", f"n{i + 1:02d}") for i in range(12)]
    assert graph.shortest_reach(_edges(spark, chain), ["part"]).count() == 12 * 13 // 2
    # A round reads the pairs of the last one and the edges; every fifth reads all pairs.
    assert sum(folders > 2 for folders in read) <= len(read) // 4
