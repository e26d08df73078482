"""Product-group reports: flat counts, per-tenant counts, the group tree, suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stammwerk.operators.enrich import join_on, lookup_min
from stammwerk.operators.graph import follow_pointers, materialize
from stammwerk.plans.articles import ARTICLE_KEY, latest_articles
from stammwerk.sources.tables import SourceTables

GROUP_COLUMNS = ["Artikelgruppe", "Bezeichnung", "VaterArtikelgruppe", "Gruppenebene", "HatUntergruppen"]


def group_counts(groups: DataFrame, articles: DataFrame, by_tenant: bool) -> DataFrame:
    """Every group row with the number of article rows carrying its exact code.

    Without the tenant the counts of both tenants are summed per code and
    shown on each of the code's rows, as the flat review sheet does. A NULL
    code matches nothing and shows 0.
    """
    keys = ["Mandant", "Artikelgruppe"] if by_tenant else ["Artikelgruppe"]
    counts = articles.where(F.col("Artikelgruppe").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("AnzahlArtikel")
    )
    cols = (["Mandant"] if by_tenant else []) + GROUP_COLUMNS
    out = join_on(groups.select(*cols), counts, keys, "left")
    return out.withColumn("AnzahlArtikel", F.coalesce(F.col("AnzahlArtikel"), F.lit(0)).cast("bigint"))


def product_group_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group rows with article counts across tenants, largest first."""
    t = SourceTables(spark, source_dir)
    return group_counts(t.article_groups, t.articles, by_tenant=False).orderBy(
        F.desc("AnzahlArtikel"), F.asc_nulls_last("Artikelgruppe"), F.asc_nulls_last("Bezeichnung")
    )


def product_group_counts_by_tenant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group rows with article counts within their own tenant."""
    t = SourceTables(spark, source_dir)
    return group_counts(t.article_groups, t.articles, by_tenant=True).orderBy(
        F.asc("Mandant"), F.desc("AnzahlArtikel"), F.asc_nulls_last("Artikelgruppe"), F.asc_nulls_last("Bezeichnung")
    )


def group_tree(groups: DataFrame, articles: DataFrame) -> DataFrame:
    """The group hierarchy per tenant with path, level and cumulative counts.

    A repeated code is one node with the smallest name and parent. Walking
    parent pointers from every node gives its chain of ancestors; a chain that
    ends at a root yields level and path, one that meets itself marks a node
    on or below a parent cycle (NULL level and path). Each node's article
    count is then added to every node of its chain, which yields totals over
    all descendants without a recursive join.
    """
    nodes = groups.where(F.col("Artikelgruppe").isNotNull()).groupBy("Mandant", "Artikelgruppe").agg(
        F.min("Bezeichnung").alias("Bezeichnung"), F.min("VaterArtikelgruppe").alias("parent")
    )
    pointers = nodes.select("Mandant", F.col("Artikelgruppe").alias("id"), F.col("parent").alias("next"))
    chains = follow_pointers(pointers, pointers.select("Mandant", "id"), ["Mandant"])
    direct = articles.where(F.col("Artikelgruppe").isNotNull()).groupBy("Mandant", "Artikelgruppe").agg(
        F.count(F.lit(1)).alias("direct")
    )
    with_direct = join_on(
        chains, direct, ["Mandant", "start"], "left", right_keys=["Mandant", "Artikelgruppe"]
    ).withColumn("direct", F.coalesce(F.col("direct"), F.lit(0)))
    totals = (
        with_direct.select("Mandant", F.explode("chain").alias("Artikelgruppe"), "direct")
        .groupBy("Mandant", "Artikelgruppe")
        .agg(F.sum("direct").alias("total"))
    )
    rooted = F.col("status") != "cycle"
    shape = with_direct.select(
        "Mandant",
        F.col("start").alias("Artikelgruppe"),
        F.when(rooted, F.size("chain")).cast("int").alias("level"),
        F.when(rooted, F.array_join(F.reverse("chain"), " > ")).alias("path"),
        F.col("direct").cast("bigint").alias("direct"),
    )
    out = nodes.join(shape, on=["Mandant", "Artikelgruppe"]).join(totals, on=["Mandant", "Artikelgruppe"])
    return out.select(
        "Mandant", "Artikelgruppe", "Bezeichnung", "parent", "level", "path", "direct",
        F.col("total").cast("bigint").alias("total"),
    )


def group_tree_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per tenant, every product group with its path, level, direct and total counts."""
    t = SourceTables(spark, source_dir)
    return group_tree(t.article_groups, t.articles)


#: Articles for which one task compares groups. Each meets hundreds of groups, whose sums have to fit in memory.
ARTICLES_PER_TASK = 1_000


def _token_list(df: DataFrame) -> DataFrame:
    """Distinct name words and the maker of each row, as ``Mandant, Artikelnummer, tokens``."""
    words = F.split(F.lower(F.coalesce(F.col("Bezeichnung1"), F.lit(""))), r"[^\p{L}\p{N}]+")
    maker = F.when(F.trim("Hersteller") != "", F.concat(F.lit("maker:"), F.lower(F.trim("Hersteller"))))
    return df.select(*ARTICLE_KEY, F.array_distinct(F.filter(F.concat(words, F.array(maker)), lambda t: F.length(t) >= 1)).alias("tokens"))


def suggest_groups(train: DataFrame, targets: DataFrame, group_names: DataFrame | None = None) -> DataFrame:
    """Suggest a group for each target article with a naive Bayes model.

    ``train`` has ``Mandant, Artikelnummer, Bezeichnung1, Hersteller, group``;
    ``targets`` the same without ``group``; ``group_names`` (optional) has
    ``Mandant, group, name`` and adds each group's own name words as evidence.
    Per tenant, the score of group g for an article with token set A is
    log P(g) + sum over A of log((n(t, g) + 1) / (T(g) + V)), with n the token
    counts of g, T their sum and V the tenant's vocabulary. All groups compete: those
    sharing a token with the article are scored one by one, and of the others only
    the best can win. It depends on nothing but the tenant and the number of tokens,
    so it is worked out once for each. ``matched_tokens`` is 0 where it wins.

    Pairs of article and group are many, so an article's pairs stay in one task: only
    articles are shuffled. The token counts are written first, which tells Spark their
    size; it can then send them to every task.
    """
    train_tokens = _token_list(train).select(*ARTICLE_KEY, F.explode("tokens").alias("token")).distinct()
    tt = join_on(train_tokens, train.select(*ARTICLE_KEY, "group"), ARTICLE_KEY, "inner").select(
        "Mandant", "group", "token"
    )
    if group_names is not None:
        words = group_names.select(
            "Mandant", "group",
            F.explode(F.split(F.lower(F.coalesce(F.col("name"), F.lit(""))), r"[^\p{L}\p{N}]+")).alias("token"),
        ).where(F.length("token") >= 1)
        tt = tt.unionByName(words.join(train.select("Mandant", "group").distinct(), ["Mandant", "group"], "left_semi"))
    n_tg = materialize(tt.groupBy("Mandant", "group", "token").agg(F.count(F.lit(1)).alias("n_tg")))
    per_group = n_tg.groupBy("Mandant", "group").agg(F.sum("n_tg").alias("T_g"))
    docs = train.groupBy("Mandant", "group").agg(F.count(F.lit(1)).alias("N_g"))
    tenant = train.groupBy("Mandant").agg(F.count(F.lit(1)).alias("N"))
    vocab = n_tg.select("Mandant", "token").distinct().groupBy("Mandant").agg(F.count(F.lit(1)).alias("V"))
    model = materialize(
        per_group.join(docs, on=["Mandant", "group"])
        .join(tenant, on="Mandant")
        .join(vocab, on="Mandant")
        .select(
            "Mandant", "group", "N_g",
            (F.log(F.col("N_g") / F.col("N"))).alias("prior"),
            F.log(F.col("T_g") + F.col("V")).alias("denom"),
        )
    )
    wanted, rows = materialize(_token_list(targets.dropna(subset=ARTICLE_KEY)), counted=True)
    articles = (
        wanted.repartition(rows // ARTICLES_PER_TASK + 1, *ARTICLE_KEY)
        .groupBy(*ARTICLE_KEY)
        .agg(F.array_distinct(F.flatten(F.collect_list("tokens"))).alias("tokens"))
        .withColumn("n_tokens", F.size("tokens"))
    )
    score = F.col("prior") + F.col("evidence") - F.col("n_tokens") * F.col("denom")
    hits = (
        articles.select(*ARTICLE_KEY, "n_tokens", F.explode("tokens").alias("token"))
        .join(n_tg, on=["Mandant", "token"])
        .groupBy(*ARTICLE_KEY, "n_tokens", "group")
        .agg(F.sum(F.log(F.col("n_tg") + 1)).alias("evidence"), F.count(F.lit(1)).alias("matched"))
        .join(model, on=["Mandant", "group"])
        .groupBy(*ARTICLE_KEY)
        .agg(F.max(F.struct(score.alias("score"), "matched", "group")).alias("_hit"))
    )
    # A group that shares a token scores higher than without it, so the best group by
    # the number of tokens alone stands for all groups that share none.
    plain = F.struct(
        (F.col("prior") - F.col("n_tokens") * F.col("denom")).alias("score"), F.lit(0).cast("bigint").alias("matched"), "group"
    )
    best_plain = (
        articles.select("Mandant", "n_tokens").distinct().join(model, "Mandant").groupBy("Mandant", "n_tokens").agg(F.max(plain).alias("_plain"))
    )
    best = (
        articles.select(*ARTICLE_KEY, "n_tokens")
        .join(best_plain, ["Mandant", "n_tokens"])
        .join(hits, ARTICLE_KEY, "left")
        .select(*ARTICLE_KEY, F.greatest("_hit", "_plain").alias("_b"))
    )
    return best.select(
        *ARTICLE_KEY,
        F.col("_b.group").alias("suggested_group"),
        F.col("_b.score").alias("score"),
        F.col("_b.matched").cast("bigint").alias("matched_tokens"),
    )


def group_suggestion_for_ungrouped(spark: SparkSession, source_dir: str) -> DataFrame:
    """A product-group suggestion for each article key without a named group.

    Learned from the latest versions of articles whose code names a group row
    with a name. Each suggestion comes with its score; one with no matched token
    rests on the sizes of the groups only.
    """
    t = SourceTables(spark, source_dir)
    latest = latest_articles(t.articles, ["Bezeichnung1", "Hersteller", "Artikelgruppe"])
    named = lookup_min(
        latest, t.article_groups, ["Mandant", "Artikelgruppe"], {"Bezeichnung": "Warengruppe"}, null_safe=True
    )
    grouped = F.col("Warengruppe").isNotNull() & F.col("Artikelgruppe").isNotNull()
    train = named.where(grouped).withColumnRenamed("Artikelgruppe", "group")
    targets = named.where(~grouped)
    names_in = t.article_groups.groupBy("Mandant", F.col("Artikelgruppe").alias("group")).agg(
        F.min("Bezeichnung").alias("name")
    )
    suggestions = suggest_groups(train, targets, names_in)
    names = t.article_groups.groupBy("Mandant", F.col("Artikelgruppe").alias("suggested_group")).agg(
        F.min("Bezeichnung").alias("suggested_name")
    )
    out = join_on(targets.select(*ARTICLE_KEY, "Bezeichnung1", "Artikelgruppe"), suggestions, ARTICLE_KEY, "left")
    out = join_on(out, names, ["Mandant", "suggested_group"], "left")
    return out.select(
        *ARTICLE_KEY, "Bezeichnung1", "Artikelgruppe", "suggested_group", "suggested_name", "score", "matched_tokens"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

PRODUCT_GROUP_COUNTS_SQL = """
SELECT g.Artikelgruppe, g.Bezeichnung, g.VaterArtikelgruppe, g.Gruppenebene, g.HatUntergruppen,
  CAST(coalesce(c.n, 0) AS BIGINT) AS AnzahlArtikel
FROM article_groups g LEFT JOIN (SELECT Artikelgruppe, count(*) AS n FROM articles GROUP BY Artikelgruppe) c
  ON c.Artikelgruppe = g.Artikelgruppe
"""

PRODUCT_GROUP_COUNTS_BY_TENANT_SQL = """
SELECT g.Mandant, g.Artikelgruppe, g.Bezeichnung, g.VaterArtikelgruppe, g.Gruppenebene, g.HatUntergruppen,
  CAST(coalesce(c.n, 0) AS BIGINT) AS AnzahlArtikel
FROM article_groups g LEFT JOIN (SELECT Mandant, Artikelgruppe, count(*) AS n FROM articles GROUP BY ALL) c
  ON c.Mandant = g.Mandant AND c.Artikelgruppe = g.Artikelgruppe
"""

GROUP_TREE_COUNTS_SQL = """
WITH RECURSIVE nodes AS (
  SELECT Mandant, Artikelgruppe AS code, min(Bezeichnung) AS name, min(VaterArtikelgruppe) AS parent
  FROM article_groups WHERE Artikelgruppe IS NOT NULL GROUP BY Mandant, Artikelgruppe),
walk(Mandant, start, cur, chain, status) AS (
  SELECT Mandant, code, code, [code], CAST(NULL AS VARCHAR) FROM nodes
  UNION ALL
  SELECT w.Mandant, w.start,
    CASE WHEN p.code IS NULL OR list_contains(w.chain, p.code) THEN w.cur ELSE p.code END,
    CASE WHEN p.code IS NULL OR list_contains(w.chain, p.code) THEN w.chain ELSE list_append(w.chain, p.code) END,
    CASE WHEN p.code IS NULL THEN 'root' WHEN list_contains(w.chain, p.code) THEN 'cycle' END
  FROM walk w JOIN nodes n ON n.Mandant = w.Mandant AND n.code = w.cur
  LEFT JOIN nodes p ON p.Mandant = n.Mandant AND p.code = n.parent
  WHERE w.status IS NULL),
fin AS (SELECT * FROM walk WHERE status IS NOT NULL),
direct AS (SELECT Mandant, Artikelgruppe AS code, count(*) AS d FROM articles GROUP BY ALL)
SELECT n.Mandant, n.code AS Artikelgruppe, n.name AS Bezeichnung, n.parent,
  CASE WHEN f.status = 'root' THEN CAST(len(f.chain) AS INTEGER) END AS level,
  CASE WHEN f.status = 'root' THEN array_to_string(list_reverse(f.chain), ' > ') END AS path,
  CAST(coalesce(d.d, 0) AS BIGINT) AS direct,
  CAST((SELECT coalesce(sum(coalesce(d2.d, 0)), 0) FROM fin f2 LEFT JOIN direct d2
        ON d2.Mandant = f2.Mandant AND d2.code = f2.start
        WHERE f2.Mandant = n.Mandant AND list_contains(f2.chain, n.code)) AS BIGINT) AS total
FROM nodes n JOIN fin f ON f.Mandant = n.Mandant AND f.start = n.code
LEFT JOIN direct d ON d.Mandant = n.Mandant AND d.code = n.code
"""
