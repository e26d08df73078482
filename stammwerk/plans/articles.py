"""The article master report and the article-level quality checks.

The enriched article frame is the centre: one row per article row, with the
product-group name, the number of supplier rows and a bill-of-materials flag.
The workbook labels it for review, the quality key figures count over it, and
the check lists filter it. All joins are on the tenant plus a key, because
tenant 2 reuses tenant 1's article numbers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stammwerk.functions.expressions import (
    blank_or_null,
    flag_label,
    latest_version_order,
    truthy,
    ustrip,
)
from stammwerk.functions.names import name_words
from stammwerk.operators.enrich import (
    attach_count,
    attach_exists,
    join_on,
    latest_version,
    lookup_min,
)
from stammwerk.operators.graph import connected_components, materialize
from stammwerk.operators.similarity import FIXED, one_character_apart
from stammwerk.plans.sqltext import strip_sql
from stammwerk.session import work_dir
from stammwerk.sources.tables import SourceTables

ARTICLE_KEY = ["Mandant", "Artikelnummer"]

# The curated, readable article columns of the review report, in report order.
CURATED_COLUMNS = [
    "Artikelnummer", "Bezeichnung1", "Bezeichnung2", "Matchcode",
    "Artikelgruppe", "Artikelart", "Stuecklistentyp",
    "IstVerkaufsartikel", "IstBestellartikel", "IstErsatzteil", "IstVerschleissteil",
    "IstFertigungsartikel", "IstUnterbaugruppe", "IstEinmalartikel",
    "Ersatzartikelnummer", "Hersteller", "HArtikelnummer", "Zeichnungsnummer",
    "Basismengeneinheit", "Verkaufsmengeneinheit", "Lagermengeneinheit",
    "Lagerfuehrung", "Chargenpflicht", "Aktiv", "Warennummer", "Ursprungsland",
]

# Flag columns labelled Ja / Nein / '' in the report.
FLAG_COLUMNS = [
    "IstVerkaufsartikel", "IstBestellartikel", "IstErsatzteil", "IstVerschleissteil",
    "IstFertigungsartikel", "IstUnterbaugruppe", "IstEinmalartikel",
    "Lagerfuehrung", "Chargenpflicht", "Aktiv",
]

# Labels of the 18 quality key figures, in report order.
KPI_LABELS = [
    "Gesamtzahl Artikel",
    "davon Verkaufsartikel",
    "davon Bestellartikel",
    "Verkauf UND Einkauf",
    "weder Verkauf noch Einkauf",
    "als Ersatzteil markiert",
    "als Verschleissteil markiert",
    "Fertigungsartikel",
    "Unterbaugruppen",
    "mit Stueckliste (Vater)",
    "mit mindestens 1 Lieferant",
    "inaktiv (Aktiv = Nein)",
    "ohne Bezeichnung1",
    "ohne zugeordnete Warengruppe",
    "Artikelnummer beginnt mit '999'",
    "Anzahl Warengruppen",
    "Anzahl Lieferanten-Zuordnungen",
    "Anzahl Stuecklisten-Positionen",
]


def enrich_articles(
    articles: DataFrame,
    groups: DataFrame,
    suppliers: DataFrame,
    bom: DataFrame,
) -> DataFrame:
    """One row per article row with Warengruppe, AnzahlLieferanten, HatStueckliste.

    Only curated columns present in the input are kept. The group name is the
    smallest non-NULL name of the group rows with the same tenant and code, a
    NULL code matching a NULL code. The group table is small and fixed, so
    Spark broadcasts it by its size statistics; the two article-key joins share
    one hash partitioning of the articles.
    """
    present = [c for c in CURATED_COLUMNS if c in articles.columns]
    art = articles.select("Mandant", *present)
    art = lookup_min(
        art, groups, ["Mandant", "Artikelgruppe"], {"Bezeichnung": "Warengruppe"}, null_safe=True
    )
    art = attach_count(art, suppliers, ARTICLE_KEY, "AnzahlLieferanten")
    art = attach_exists(
        art, bom, ARTICLE_KEY, "HatStueckliste", child_keys=["Mandant", "Stueckliste"]
    )
    return art


def label_articles(enriched: DataFrame) -> DataFrame:
    """The review form of the enriched frame: flags labelled, no tenant column."""
    dtypes = {f.name: f.dataType for f in enriched.schema.fields}
    out = []
    for c in CURATED_COLUMNS:
        if c not in dtypes:
            continue
        if c in FLAG_COLUMNS:
            out.append(flag_label(c, dtypes[c]).alias(c))
        else:
            out.append(F.col(c))
    out += [
        F.col("Warengruppe"),
        F.col("AnzahlLieferanten"),
        F.when(F.col("HatStueckliste"), F.lit("Ja")).otherwise(F.lit("Nein")).alias("HatStueckliste"),
    ]
    return enriched.select(*out)


def quality_kpis(
    enriched: DataFrame, groups: DataFrame, suppliers: DataFrame, bom: DataFrame
) -> DataFrame:
    """The 18 key figures as (ordinal, Kennzahl, Wert), in their fixed order.

    Figures 1 to 15 are counted in one pass over the enriched frame; 16 to 18
    are three global counts. The four one-row results are stacked by a union,
    not combined by a cross join.
    """
    cols = {f.name: f.dataType for f in enriched.schema.fields}

    def t(c: str):
        return truthy(c, cols[c]) if c in cols else truthy(None)

    sell, buy = t("IstVerkaufsartikel"), t("IstBestellartikel")
    inactive = (F.coalesce(F.col("Aktiv") == 0, F.lit(False))) if "Aktiv" in cols else F.lit(False)
    predicates = [
        F.lit(True),
        sell,
        buy,
        sell & buy,
        ~sell & ~buy,
        t("IstErsatzteil"),
        t("IstVerschleissteil"),
        t("IstFertigungsartikel"),
        t("IstUnterbaugruppe"),
        F.col("HatStueckliste"),
        F.col("AnzahlLieferanten") > 0,
        inactive,
        blank_or_null("Bezeichnung1"),
        F.col("Warengruppe").isNull(),
        F.coalesce(ustrip("Artikelnummer").startswith("999"), F.lit(False)),
    ]
    counts = enriched.agg(
        *[F.count_if(p).alias(f"k{i}") for i, p in enumerate(predicates, start=1)]
    )

    def stacked(frame: DataFrame, ordinals: list[int]) -> DataFrame:
        rows = [
            F.struct(
                F.lit(i).cast("int").alias("ordinal"),
                F.lit(KPI_LABELS[i - 1]).alias("Kennzahl"),
                F.col(f"k{i}").cast("bigint").alias("Wert"),
            )
            for i in ordinals
        ]
        return frame.select(F.inline(F.array(*rows)))

    parts = [
        stacked(counts, list(range(1, 16))),
        stacked(
            groups.select("Mandant", "Artikelgruppe").distinct().agg(F.count(F.lit(1)).alias("k16")),
            [16],
        ),
        stacked(suppliers.agg(F.count(F.lit(1)).alias("k17")), [17]),
        stacked(bom.agg(F.count(F.lit(1)).alias("k18")), [18]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("ordinal")


def _enriched(t: SourceTables) -> DataFrame:
    return enrich_articles(t.articles, t.article_groups, t.article_suppliers, t.bom_lines)


def article_workbook(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the article review bundle to a new folder under the shared folder.

    Returns its article master: one labelled row per article row, 29 columns.
    """
    out_dir = work_dir(spark, "reports/article_workbook")
    write_article_workbook(spark, source_dir, out_dir, dt.datetime.now())
    return spark.read.parquet(f"{out_dir}/article_master")


def article_quality_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 18 data-quality key figures of the article master."""
    t = SourceTables(spark, source_dir)
    return quality_kpis(_enriched(t), t.article_groups, t.article_suppliers, t.bom_lines)


def kpi_header(spark: SparkSession, source_label: str, created_at) -> DataFrame:
    """The three note lines above the key figures: source, creation time, blank line.

    ``created_at`` is passed in, so a rerun can reproduce the sheet exactly.
    """
    base = spark.createDataFrame([(source_label, created_at)], "label string, ts timestamp_ntz")
    lines = F.array(
        F.struct(F.lit(1).alias("line"), F.concat(F.lit("Quelle: "), F.col("label")).alias("text")),
        F.struct(
            F.lit(2).alias("line"),
            F.concat(F.lit("Erstellt: "), F.date_format("ts", "dd.MM.yyyy HH:mm")).alias("text"),
        ),
        F.struct(F.lit(3).alias("line"), F.lit("").alias("text")),
    )
    return base.select(F.inline(lines))


def write_article_workbook(
    spark: SparkSession, source_dir: str, out_dir: str, created_at, source_label: str | None = None
) -> list[str]:
    """Write the article review bundle: article master, key figures with their
    header lines, product groups with counts, and the single-level BOM."""
    from stammwerk.plans.bom import bom_single_level
    from stammwerk.plans.groups import product_group_counts
    from stammwerk.sources.sinks import write_bundle

    t = SourceTables(spark, source_dir)
    enriched = _enriched(t)
    reports = {
        "article_master": label_articles(enriched),
        "quality_header": kpi_header(spark, source_label or source_dir, created_at),
        "quality_kpis": quality_kpis(enriched, t.article_groups, t.article_suppliers, t.bom_lines),
        "product_groups": product_group_counts(spark, source_dir),
        "bom_single_level": bom_single_level(spark, source_dir),
    }
    return write_bundle(reports, out_dir)


def articles_without_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Article rows whose Bezeichnung1 is NULL or only whitespace."""
    a = SourceTables(spark, source_dir).articles
    return a.where(blank_or_null("Bezeichnung1")).select(
        "Mandant", "Artikelnummer", "Bezeichnung1", "Bezeichnung2", "Matchcode", "GeaendertAm"
    )


def articles_without_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Article rows with no named product group, and why."""
    t = SourceTables(spark, source_dir)
    look = t.article_groups.groupBy("Mandant", "Artikelgruppe").agg(
        F.min("Bezeichnung").alias("_name"), F.lit(True).alias("_known")
    )
    a = t.articles.select("Mandant", "Artikelnummer", "Artikelgruppe")
    j = join_on(a, look, ["Mandant", "Artikelgruppe"], "left", null_safe=True)
    reason = (
        F.when(F.col("_known").isNull() & F.col("Artikelgruppe").isNull(), F.lit("kein Code"))
        .when(F.col("_known").isNull(), F.lit("unbekannter Code"))
        .otherwise(F.lit("Gruppe ohne Bezeichnung"))
    )
    return j.where(F.col("_name").isNull()).select(
        "Mandant", "Artikelnummer", "Artikelgruppe", reason.alias("reason")
    )


def catch_all_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Article rows numbered 999..., with their supplier rows and BOM uses.

    The counts are taken only over rows whose key is a catch-all number: a
    semi join with the (small) catch-all keys runs before the aggregation.
    """
    t = SourceTables(spark, source_dir)
    catch = t.articles.where(ustrip("Artikelnummer").startswith("999")).select(
        "Mandant", "Artikelnummer", "Bezeichnung1"
    )
    keys = catch.select(*ARTICLE_KEY).distinct()
    sup = join_on(t.article_suppliers.select(*ARTICLE_KEY), keys, ARTICLE_KEY, "left_semi")
    uses = join_on(
        t.bom_lines.select("Mandant", "Element"),
        keys,
        ["Mandant", "Element"],
        "left_semi",
        right_keys=ARTICLE_KEY,
    )
    out = attach_count(catch, sup, ARTICLE_KEY, "suppliers")
    out = attach_count(out, uses, ARTICLE_KEY, "bom_uses", child_keys=["Mandant", "Element"])
    return out


def tenant_shared_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Article numbers used by both tenants, in one aggregation by number."""
    a = SourceTables(spark, source_dir).articles
    g = a.groupBy("Artikelnummer").agg(
        F.count_if(F.col("Mandant") == 1).alias("rows_t1"),
        F.count_if(F.col("Mandant") == 2).alias("rows_t2"),
        F.min(F.when(F.col("Mandant") == 1, F.col("Bezeichnung1"))).alias("_n1"),
        F.min(F.when(F.col("Mandant") == 2, F.col("Bezeichnung1"))).alias("_n2"),
    )
    return g.where((F.col("rows_t1") > 0) & (F.col("rows_t2") > 0)).select(
        "Artikelnummer",
        F.col("rows_t1").cast("bigint").alias("rows_t1"),
        F.col("rows_t2").cast("bigint").alias("rows_t2"),
        (F.col("_n1") == F.col("_n2")).alias("same_name"),
    )


def article_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys delivered more than once: exact repeats versus differing versions.

    First collapse identical rows (a grouping on every column, combined on the
    map side, so a key repeated many times shrinks before the shuffle), then
    count per key.
    """
    a = SourceTables(spark, source_dir).articles
    distinct_rows = a.groupBy(*a.columns).agg(F.count(F.lit(1)).alias("_n"))
    g = distinct_rows.groupBy(*ARTICLE_KEY).agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.count_distinct("Timestamp").alias("versions"),
        F.min("GeaendertAm").alias("first_changed"),
        F.max("GeaendertAm").alias("last_changed"),
    )
    return g.where(F.col("rows") > 1).select(
        "Mandant",
        "Artikelnummer",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("versions").cast("bigint").alias("versions"),
        (F.col("rows") - F.col("_distinct")).cast("bigint").alias("exact_repeats"),
        "first_changed",
        "last_changed",
    )


def duplicate_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Articles sharing a trimmed Matchcode or HArtikelnummer within a tenant.

    Group sizes come from an aggregation joined back to the members, so the
    output has one row per member; no pairs are formed.
    """
    a = SourceTables(spark, source_dir).articles
    parts = []
    for kind in ("Matchcode", "HArtikelnummer"):
        parts.append(
            a.select(
                "Mandant",
                F.lit(kind).alias("match_kind"),
                ustrip(kind).alias("match_value"),
                "Artikelnummer",
            ).where(F.col("match_value").isNotNull() & (F.col("match_value") != ""))
        )
    members = parts[0].unionByName(parts[1]).distinct()
    group_key = ["Mandant", "match_kind", "match_value"]
    sizes = members.groupBy(*group_key).agg(F.count(F.lit(1)).alias("group_size"))
    sizes = sizes.where(F.col("group_size") >= 2)
    return join_on(members, sizes, group_key, "inner").select(
        *group_key, "Artikelnummer", F.col("group_size").cast("bigint").alias("group_size")
    )


def near_duplicate_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Articles of one tenant whose names or maker numbers are alike but not equal.

    Names are alike when they have the same words in any order, whatever their case,
    accents and punctuation ('Rückschlagventil DN50' ~ 'DN50 Rueckschlagventil'), or when
    a word of five letters or more has one letter more, less or changed. A differing digit
    or short word names another size or make, so such articles stay apart. Maker numbers
    are alike when their letters and digits are the same ('AB-123' ~ 'ab 123').

    ``folded`` is the smallest comparable form in a group. A group has two or more article
    numbers and spellings, and each member is listed with its own. Exact duplicates are
    left to duplicate_candidates.
    """
    a = SourceTables(spark, source_dir).articles
    kept = ["Mandant", "Artikelnummer"]
    words = name_words("Bezeichnung1")
    mask = F.array_join(F.transform(words, lambda w: F.when(w.rlike(r"^\p{L}{5,}$"), w).otherwise(F.repeat(F.lit(FIXED), F.length(w)))), FIXED)
    names = materialize(
        a.select(*kept, F.col("Bezeichnung1").alias("value"), F.array_join(words, " ").alias("form"), mask.alias("mask"))
        .where("form <> ''")
        .distinct()
    )
    links = one_character_apart(names.select("Mandant", F.col("form").alias("value"), "mask"), ["Mandant"])
    groups = connected_components(names.select("Mandant", F.col("form").alias("node")), links, ["Mandant"])
    names = join_on(names, groups, ["Mandant", "form"], "inner", right_keys=["Mandant", "node"])
    numbers = a.select(*kept, F.col("HArtikelnummer").alias("value"))
    numbers = numbers.withColumn("component", F.regexp_replace(F.lower("value"), r"[^\p{L}\p{N}]", "")).where("component <> ''")
    members = names.select(*kept, "value", "component", F.lit("Bezeichnung1").alias("match_kind")).unionByName(
        numbers.withColumn("match_kind", F.lit("HArtikelnummer")).distinct()
    )
    members = members.withColumnRenamed("component", "folded")
    group_key = ["Mandant", "match_kind", "folded"]
    stats = members.groupBy(*group_key).agg(
        F.count_distinct("Artikelnummer").alias("group_size"),
        F.count_distinct("value").alias("spellings"),
    ).where((F.col("group_size") >= 2) & (F.col("spellings") >= 2))
    return join_on(members, stats, group_key, "inner").select(
        *group_key,
        "Artikelnummer",
        "value",
        F.col("group_size").cast("bigint").alias("group_size"),
        F.col("spellings").cast("bigint").alias("spellings"),
    )


def latest_articles(articles: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The latest version of each article key (see :func:`latest_version_order`).

    With ``columns`` only these are read, besides the key and what orders versions.
    """
    if columns is None:
        return latest_version(articles, ARTICLE_KEY, latest_version_order())
    wanted = list(dict.fromkeys([*ARTICLE_KEY, *columns]))
    read = list(dict.fromkeys([*wanted, "GeaendertAm", "Timestamp"]))
    return latest_version(articles.select(*read), ARTICLE_KEY, latest_version_order()).select(*wanted)


def migration_scope(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per article key: migrate or not, with the reasons and context counts."""
    t = SourceTables(spark, source_dir)
    a = latest_articles(t.articles, ["Bezeichnung1", "Artikelgruppe", "Aktiv", "IstEinmalartikel"])
    a = attach_count(a, t.article_suppliers, ARTICLE_KEY, "AnzahlLieferanten")
    a = attach_exists(a, t.sales_prices, ARTICLE_KEY, "HatPreis")
    a = attach_exists(a, t.bom_lines, ARTICLE_KEY, "HatStueckliste", child_keys=["Mandant", "Stueckliste"])
    reasons = [
        F.when(F.col("Aktiv") == 0, F.lit("inaktiv")),
        F.when(ustrip("Artikelnummer").startswith("999"), F.lit("999")),
        F.when(blank_or_null("Bezeichnung1"), F.lit("ohne Bezeichnung")),
        F.when(truthy("IstEinmalartikel"), F.lit("Einmalartikel")),
    ]
    grund = F.concat_ws(", ", *reasons)
    return a.select(
        "Mandant", "Artikelnummer", "Bezeichnung1", "Artikelgruppe", "Aktiv",
        "AnzahlLieferanten", "HatPreis", "HatStueckliste",
        F.when(grund == "", F.lit("Ja")).otherwise(F.lit("Nein")).alias("Migrieren"),
        grund.alias("Grund"),
    )


def migration_scope_overrides(spark: SparkSession, source_dir: str) -> DataFrame:
    """The migration flags after the reviewers' manual decisions, with both flags shown.

    An entry decides when it reads ja or nein, whatever its case and blanks; of an
    article's deciding entries the one with the greatest number applies. The
    computed reasons stay as they are.
    """
    entries = SourceTables(spark, source_dir).read("migration_overrides")
    decision = F.lower(ustrip("Entscheidung"))
    entry = F.struct("ID", F.initcap(decision).alias("decision"), "Begruendung")
    manual = entries.where(decision.isin("ja", "nein")).groupBy(*ARTICLE_KEY).agg(F.max(entry).alias("manual"))
    scope = migration_scope(spark, source_dir).select(*ARTICLE_KEY, F.col("Migrieren").alias("computed"), "Grund")
    return scope.join(manual, ARTICLE_KEY, "left").select(
        *ARTICLE_KEY,
        F.coalesce("manual.decision", "computed").alias("Migrieren"),
        "computed",
        "Grund",
        F.col("manual").isNotNull().alias("overridden"),
        "manual.Begruendung",
    )


def replacement_target_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replacement numbers that name no article of the same tenant."""
    a = SourceTables(spark, source_dir).articles
    refs = a.where(F.col("Ersatzartikelnummer").isNotNull()).select(
        "Mandant", "Artikelnummer", "Ersatzartikelnummer"
    ).distinct()
    known = a.select(*ARTICLE_KEY)
    return join_on(
        refs, known, ["Mandant", "Ersatzartikelnummer"], "left_anti", right_keys=ARTICLE_KEY
    )


def unit_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit codes written in several ways that differ only in case or blanks."""
    t = SourceTables(spark, source_dir)
    a = t.articles
    values = (
        a.select(
            F.explode(
                F.array("Basismengeneinheit", "Verkaufsmengeneinheit", "Lagermengeneinheit")
            ).alias("value")
        )
        .unionByName(t.article_suppliers.select(F.col("Einkaufsmengeneinheit").alias("value")))
        .unionByName(t.bom_lines.select(F.col("Mengeneinheit").alias("value")))
        .where(F.col("value").isNotNull())
    )
    uses = values.groupBy("value").agg(F.count(F.lit(1)).alias("uses"))
    uses = uses.withColumn("norm", F.lower(ustrip("value")))
    spread = uses.groupBy("norm").agg(F.count(F.lit(1)).alias("_spellings")).where(
        F.col("_spellings") >= 2
    )
    return join_on(uses, spread, ["norm"], "left_semi").select(
        "norm", "value", F.col("uses").cast("bigint").alias("uses")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above, over views named like the tables.

_ENRICHED_SQL = """
WITH g AS (SELECT Mandant, Artikelgruppe, min(Bezeichnung) AS Warengruppe
           FROM article_groups GROUP BY Mandant, Artikelgruppe),
s AS (SELECT Mandant, Artikelnummer, count(*) AS n FROM article_suppliers
      GROUP BY Mandant, Artikelnummer),
b AS (SELECT DISTINCT Mandant, Stueckliste FROM bom_lines),
e AS (SELECT a.*, g.Warengruppe, coalesce(s.n, 0) AS AnzahlLieferanten,
             b.Stueckliste IS NOT NULL AS HatStueckliste
      FROM articles a
      LEFT JOIN g ON a.Mandant = g.Mandant AND a.Artikelgruppe IS NOT DISTINCT FROM g.Artikelgruppe
      LEFT JOIN s ON a.Mandant = s.Mandant AND a.Artikelnummer = s.Artikelnummer
      LEFT JOIN b ON a.Mandant = b.Mandant AND a.Artikelnummer = b.Stueckliste)
"""


def _lab(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN '' WHEN {c} <> 0 THEN 'Ja' ELSE 'Nein' END AS {c}"


ARTICLE_WORKBOOK_SQL = _ENRICHED_SQL + "SELECT " + ", ".join(
    (_lab(c) if c in FLAG_COLUMNS else c) for c in CURATED_COLUMNS
) + """, Warengruppe, CAST(AnzahlLieferanten AS BIGINT) AS AnzahlLieferanten,
CASE WHEN HatStueckliste THEN 'Ja' ELSE 'Nein' END AS HatStueckliste FROM e
"""

_T = "coalesce({c}, 0) <> 0"
_KPI_PREDICATES = [
    "TRUE",
    _T.format(c="IstVerkaufsartikel"),
    _T.format(c="IstBestellartikel"),
    _T.format(c="IstVerkaufsartikel") + " AND " + _T.format(c="IstBestellartikel"),
    "NOT (" + _T.format(c="IstVerkaufsartikel") + ") AND NOT (" + _T.format(c="IstBestellartikel") + ")",
    _T.format(c="IstErsatzteil"),
    _T.format(c="IstVerschleissteil"),
    _T.format(c="IstFertigungsartikel"),
    _T.format(c="IstUnterbaugruppe"),
    "HatStueckliste",
    "AnzahlLieferanten > 0",
    "Aktiv = 0",
    f"Bezeichnung1 IS NULL OR {strip_sql('Bezeichnung1')} = ''",
    "Warengruppe IS NULL",
    f"starts_with({strip_sql('Artikelnummer')}, '999')",
]

ARTICLE_QUALITY_KPIS_SQL = _ENRICHED_SQL + "\nUNION ALL\n".join(
    [
        f"SELECT {i} AS ordinal, '{KPI_LABELS[i - 1].replace(chr(39), chr(39) * 2)}' AS Kennzahl, "
        f"CAST(count(*) FILTER (WHERE {p}) AS BIGINT) AS Wert FROM e"
        for i, p in enumerate(_KPI_PREDICATES, start=1)
    ]
    + [
        "SELECT 16, 'Anzahl Warengruppen', CAST(count(*) AS BIGINT) FROM "
        "(SELECT DISTINCT Mandant, Artikelgruppe FROM article_groups)",
        "SELECT 17, 'Anzahl Lieferanten-Zuordnungen', CAST(count(*) AS BIGINT) FROM article_suppliers",
        "SELECT 18, 'Anzahl Stuecklisten-Positionen', CAST(count(*) AS BIGINT) FROM bom_lines",
    ]
)

ARTICLES_WITHOUT_NAME_SQL = f"""
SELECT Mandant, Artikelnummer, Bezeichnung1, Bezeichnung2, Matchcode, GeaendertAm
FROM articles WHERE Bezeichnung1 IS NULL OR {strip_sql('Bezeichnung1')} = ''
"""

ARTICLES_WITHOUT_GROUP_SQL = """
WITH g AS (SELECT Mandant, Artikelgruppe, min(Bezeichnung) AS name
           FROM article_groups GROUP BY Mandant, Artikelgruppe)
SELECT a.Mandant, a.Artikelnummer, a.Artikelgruppe,
       CASE WHEN g.Mandant IS NULL AND a.Artikelgruppe IS NULL THEN 'kein Code'
            WHEN g.Mandant IS NULL THEN 'unbekannter Code'
            ELSE 'Gruppe ohne Bezeichnung' END AS reason
FROM articles a LEFT JOIN g
  ON a.Mandant = g.Mandant AND a.Artikelgruppe IS NOT DISTINCT FROM g.Artikelgruppe
WHERE g.name IS NULL
"""

CATCH_ALL_ARTICLES_SQL = f"""
SELECT a.Mandant, a.Artikelnummer, a.Bezeichnung1,
  CAST((SELECT count(*) FROM article_suppliers s
        WHERE s.Mandant = a.Mandant AND s.Artikelnummer = a.Artikelnummer) AS BIGINT) AS suppliers,
  CAST((SELECT count(*) FROM bom_lines b
        WHERE b.Mandant = a.Mandant AND b.Element = a.Artikelnummer) AS BIGINT) AS bom_uses
FROM articles a WHERE starts_with({strip_sql('a.Artikelnummer')}, '999')
"""

TENANT_SHARED_NUMBERS_SQL = """
SELECT Artikelnummer,
  CAST(count(*) FILTER (WHERE Mandant = 1) AS BIGINT) AS rows_t1,
  CAST(count(*) FILTER (WHERE Mandant = 2) AS BIGINT) AS rows_t2,
  min(Bezeichnung1) FILTER (WHERE Mandant = 1) = min(Bezeichnung1) FILTER (WHERE Mandant = 2) AS same_name
FROM articles GROUP BY Artikelnummer
HAVING count(*) FILTER (WHERE Mandant = 1) > 0 AND count(*) FILTER (WHERE Mandant = 2) > 0
"""

ARTICLE_KEY_CONFLICTS_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM articles GROUP BY ALL)
SELECT Mandant, Artikelnummer, CAST(sum(n) AS BIGINT) AS rows,
  CAST(count(DISTINCT "Timestamp") AS BIGINT) AS versions,
  CAST(sum(n) - count(*) AS BIGINT) AS exact_repeats,
  min(GeaendertAm) AS first_changed, max(GeaendertAm) AS last_changed
FROM d GROUP BY Mandant, Artikelnummer HAVING sum(n) > 1
"""

DUPLICATE_CANDIDATES_SQL = f"""
WITH m AS (
  SELECT DISTINCT Mandant, 'Matchcode' AS match_kind, {strip_sql('Matchcode')} AS match_value, Artikelnummer
  FROM articles WHERE Matchcode IS NOT NULL AND {strip_sql('Matchcode')} <> ''
  UNION
  SELECT DISTINCT Mandant, 'HArtikelnummer', {strip_sql('HArtikelnummer')}, Artikelnummer
  FROM articles WHERE HArtikelnummer IS NOT NULL AND {strip_sql('HArtikelnummer')} <> ''),
g AS (SELECT Mandant, match_kind, match_value, count(*) AS group_size FROM m
      GROUP BY ALL HAVING count(*) >= 2)
SELECT m.Mandant, m.match_kind, m.match_value, m.Artikelnummer, CAST(g.group_size AS BIGINT) AS group_size
FROM m JOIN g USING (Mandant, match_kind, match_value)
"""

_LATEST_SQL = """
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Mandant, Artikelnummer
    ORDER BY GeaendertAm DESC NULLS LAST, "Timestamp" DESC) AS _rn FROM articles) WHERE _rn = 1)
"""

MIGRATION_SCOPE_SQL = (
    "WITH "
    + _LATEST_SQL
    + f""",
r AS (SELECT l.Mandant, l.Artikelnummer, l.Bezeichnung1, l.Artikelgruppe, l.Aktiv,
  CAST((SELECT count(*) FROM article_suppliers s WHERE s.Mandant = l.Mandant
        AND s.Artikelnummer = l.Artikelnummer) AS BIGINT) AS AnzahlLieferanten,
  EXISTS (SELECT 1 FROM sales_prices p WHERE p.Mandant = l.Mandant
          AND p.Artikelnummer = l.Artikelnummer) AS HatPreis,
  EXISTS (SELECT 1 FROM bom_lines b WHERE b.Mandant = l.Mandant
          AND b.Stueckliste = l.Artikelnummer) AS HatStueckliste,
  concat_ws(', ',
    CASE WHEN l.Aktiv = 0 THEN 'inaktiv' END,
    CASE WHEN starts_with({strip_sql('l.Artikelnummer')}, '999') THEN '999' END,
    CASE WHEN l.Bezeichnung1 IS NULL OR {strip_sql('l.Bezeichnung1')} = '' THEN 'ohne Bezeichnung' END,
    CASE WHEN coalesce(l.IstEinmalartikel, 0) <> 0 THEN 'Einmalartikel' END) AS Grund
FROM latest l)
SELECT Mandant, Artikelnummer, Bezeichnung1, Artikelgruppe, Aktiv, AnzahlLieferanten, HatPreis,
  HatStueckliste, CASE WHEN Grund = '' THEN 'Ja' ELSE 'Nein' END AS Migrieren, Grund FROM r
"""
)

REPLACEMENT_TARGET_MISSING_SQL = """
SELECT DISTINCT a.Mandant, a.Artikelnummer, a.Ersatzartikelnummer FROM articles a
WHERE a.Ersatzartikelnummer IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM articles b WHERE b.Mandant = a.Mandant AND b.Artikelnummer = a.Ersatzartikelnummer)
"""

UNIT_SPELLING_VARIANTS_SQL = f"""
WITH v AS (
  SELECT Basismengeneinheit AS value FROM articles UNION ALL
  SELECT Verkaufsmengeneinheit FROM articles UNION ALL
  SELECT Lagermengeneinheit FROM articles UNION ALL
  SELECT Einkaufsmengeneinheit FROM article_suppliers UNION ALL
  SELECT Mengeneinheit FROM bom_lines),
u AS (SELECT value, count(*) AS uses, lower({strip_sql('value')}) AS norm
      FROM v WHERE value IS NOT NULL GROUP BY value)
SELECT norm, value, CAST(uses AS BIGINT) AS uses FROM u
WHERE norm IN (SELECT norm FROM u GROUP BY norm HAVING count(*) >= 2)
"""
