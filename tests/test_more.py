"""Jobs without reference SQL: suggestions, near duplicates, profiles, plans."""

import math

from pyspark.sql import functions as F

from stammwerk.plans import articles, groups, profiling, suppliers
from stammwerk.sources.tables import SourceTables


def _held_out(spark, data):
    held = F.abs(F.xxhash64("Artikelnummer")) % 5 == 0
    train, test = data.where(~held), data.where(held)
    pred = groups.suggest_groups(train, test.drop("group")).join(test, ["Mandant", "Artikelnummer"])
    hits = pred.where(F.col("suggested_group") == F.col("group")).count()
    largest = train.groupBy("group").count().orderBy(F.desc("count"), "group").first()["group"]
    return hits, test.where(F.col("group") == largest).count(), test.count()


def _best_group(train, name):
    """The naive Bayes choice over all groups, worked out one by one."""
    words = {g: [w for _, n, h in train if h == g for w in set(n.split())] for g in {g for *_, g in train}}
    vocabulary = len({w for ws in words.values() for w in ws})
    scores = []
    for group, own in words.items():
        score = math.log(sum(g == group for *_, g in train) / len(train))
        score += sum(math.log((own.count(w) + 1) / (len(own) + vocabulary)) for w in set(name.split()))
        scores.append((score, group))
    return max(scores)


def test_every_group_can_be_suggested(spark):
    # Made-up articles: the groups of long names are the largest, so that short ones win without a shared word.
    train = [(f"L{g}{i}", f"w{i} x{i} y{i} z{i} v{i} u{i} t{i}", f"large{g}") for g in range(4) for i in range(9)]
    train += [(f"S{i}", "k", "small") for i in range(8)]
    targets = [("T1", "unknown words only here"), ("T2", "k"), ("T3", "w1 x1 other"), ("T4", "q")]
    schema = "Mandant smallint, Artikelnummer string, Bezeichnung1 string, Hersteller string"
    rows = groups.suggest_groups(
        spark.createDataFrame([(1, k, n, None, g) for k, n, g in train], schema + ", group string"),
        spark.createDataFrame([(1, k, n, None) for k, n in targets], schema),
    ).collect()
    found = {r.Artikelnummer: r for r in rows}
    for key, name in targets:
        score, group = _best_group(train, name)
        assert abs(found[key].score - score) < 1e-9 and found[key].suggested_group == group
    assert found["T1"].suggested_group == "small" and found["T1"].matched_tokens == 0


def test_group_suggestion_learns_name_signal(spark):
    # Made-up articles whose names reveal their group, plus a dominant noisy group.
    rows = []
    for i in range(600):
        g = ["G1", "G2", "G3"][i % 3] if i % 2 else "G0"
        word = {"G0": "teil", "G1": "ventil", "G2": "filter", "G3": "schlauch"}[g]
        noise = ["rot", "blau", "gruen"][i % 7 % 3]
        rows.append((1, f"A{i:04d}", f"{word} {noise} {i % 11}", None, g))
    data = spark.createDataFrame(rows, "Mandant smallint, Artikelnummer string, Bezeichnung1 string, Hersteller string, group string")
    hits, majority, n = _held_out(spark, data)
    assert hits > majority and hits >= 0.9 * n


def test_near_duplicates_are_alike_but_not_equal(spark, odd_dir):
    rows = articles.near_duplicate_articles(spark, odd_dir).collect()
    groups_ = {}
    for r in rows:
        groups_.setdefault((r.Mandant, r.match_kind, r.folded), set()).add(r.value)
    assert all(len(v) >= 2 for v in groups_.values())


def test_display_widths_rule(spark):
    df = spark.createDataFrame([("abc", None), ("x" * 80, None)], "Bezeichnung1 string, Leer string")
    got = {r.column_name: (r.max_len, r.width) for r in profiling.display_widths(df).collect()}
    assert got == {"Bezeichnung1": (80, 48), "Leer": (None, 6)}
    empty = {r.column_name: r.width for r in profiling.display_widths(df.limit(0)).collect()}
    assert empty == {"Bezeichnung1": 14, "Leer": 11}


def test_key_violations_on_made_up_rows(spark):
    df = spark.createDataFrame([(1, "A"), (1, "A"), (1, "A"), (1, None), (2, "B")], "Mandant smallint, Artikelnummer string")
    r = profiling.key_violations(df, "T", ["Mandant", "Artikelnummer"]).collect()[0]
    assert (r.rows, r.null_key_rows, r.duplicate_keys, r.excess_rows) == (5, 1, 1, 2)


def test_quarantine_partitions_rows(spark, odd_dir):
    t = SourceTables(spark, odd_dir)
    ok, bad = suppliers.split_supplier_rows(t.article_suppliers, t.articles)
    assert ok.count() + bad.count() == t.article_suppliers.count()


def test_plans_have_no_python_udf_or_cartesian(spark, sf_small):
    for job in (articles.article_quality_kpis, suppliers.preferred_supplier, groups.group_tree_counts):
        plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan and "ArrowEvalPython" not in plan


def test_group_suggestion_shuffles_articles_not_their_pairs_with_groups(spark):
    names = [f"word{i}" for i in range(30)]
    train = spark.createDataFrame(
        [(1, f"A{g}-{i}", " ".join(names), None, f"g{g}") for g in range(20) for i in range(2)],
        "Mandant int, Artikelnummer string, Bezeichnung1 string, Hersteller string, group string",
    )
    found = groups.suggest_groups(train, train.drop("group"))
    assert found.count() == 40
    plan = found._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("group#" in line for line in exchanges)
