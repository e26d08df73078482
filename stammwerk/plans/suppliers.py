"""Supplier reports: assignments, prices, lead times, validation.

Supplier rows are the largest table, and one wholesaler can hold a large share
of them. Every per-supplier figure is an aggregation, which Spark computes
partially on each map task, so a hot supplier reaches the shuffle as one
partial row per task rather than as its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stammwerk.operators.enrich import join_on
from stammwerk.plans.articles import ARTICLE_KEY, latest_articles
from stammwerk.session import work_dir
from stammwerk.sources.tables import SourceTables

SUPPLIER_COLUMNS = [
    "Mandant", "Artikelnummer", "Lieferant", "Bestellnummer", "Bezeichnung1", "Einzelpreis",
    "Rabattsatz", "Mindestbestellmenge", "Wiederbeschaffungszeit", "Einkaufsmengeneinheit",
    "GeaendertAm",
]


def net_price() -> F.Column:
    """Einzelpreis less the discount rate, half up to 4 decimals, exact decimal math."""
    rate = F.coalesce(F.col("Rabattsatz"), F.lit(0).cast("decimal(5,2)"))
    gross = F.col("Einzelpreis") * (F.lit(100).cast("decimal(5,2)") - rate)
    return F.round(gross.cast("decimal(38,4)") / F.lit(100), 4).cast("decimal(20,4)")


def preferred_suppliers(suppliers: DataFrame) -> DataFrame:
    """Per article key, the priced supplier row with the lowest net price.

    Ties go to the shorter lead time (NULL last), then the smaller supplier
    number, then the smaller order number (NULL last). An aggregation of
    ``min(struct(...))``, so a popular article does not pin one task.
    """
    priced = suppliers.where(F.col("Einzelpreis").isNotNull()).withColumn("net_price", net_price())
    rank = F.struct(
        F.col("net_price").alias("a"),
        F.col("Wiederbeschaffungszeit").isNull().alias("b"),
        F.col("Wiederbeschaffungszeit").alias("c"),
        F.col("Lieferant").alias("d"),
        F.col("Bestellnummer").isNull().alias("e"),
        F.col("Bestellnummer").alias("f"),
    )
    best = priced.groupBy(*ARTICLE_KEY).agg(F.min(rank).alias("_r"))
    return best.select(
        *ARTICLE_KEY,
        F.col("_r.d").alias("Lieferant"),
        F.col("_r.f").alias("Bestellnummer"),
        F.col("_r.a").alias("net_price"),
        F.col("_r.c").alias("Wiederbeschaffungszeit"),
    )


def preferred_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cheapest net supplier row of every article key."""
    return preferred_suppliers(SourceTables(spark, source_dir).article_suppliers)


def supplier_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per supplier: articles, rows, price range and mean, rows with a minimum order."""
    s = SourceTables(spark, source_dir).article_suppliers
    return s.groupBy("Lieferant").agg(
        F.count_distinct("Mandant", "Artikelnummer").cast("bigint").alias("articles"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min("Einzelpreis").alias("min_price"),
        F.max("Einzelpreis").alias("max_price"),
        (F.sum("Einzelpreis").cast("double") / F.count("Einzelpreis")).alias("avg_price"),
        F.count_if(F.col("Mindestbestellmenge") > 0).cast("bigint").alias("with_min_order"),
    )


def supplier_price_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    """Articles priced by two or more suppliers, with the price range and ratio."""
    s = SourceTables(spark, source_dir).article_suppliers.where(F.col("Einzelpreis").isNotNull())
    g = s.groupBy(*ARTICLE_KEY).agg(
        F.count_distinct("Lieferant").cast("bigint").alias("suppliers"),
        F.min("Einzelpreis").alias("min_price"),
        F.max("Einzelpreis").alias("max_price"),
    )
    return g.where(F.col("suppliers") >= 2).withColumn(
        "ratio",
        F.when(F.col("min_price") != 0, F.col("max_price").cast("double") / F.col("min_price").cast("double")),
    )


def top_suppliers_by_assignments(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k suppliers with the most rows; the rank is numbered after the top-k cut."""
    s = SourceTables(spark, source_dir).article_suppliers
    g = s.groupBy("Lieferant").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("Mandant", "Artikelnummer").cast("bigint").alias("articles"),
    )
    top = g.orderBy(F.desc("rows"), F.asc("Lieferant")).limit(k)
    w = Window.orderBy(F.desc("rows"), F.asc("Lieferant"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "Lieferant", "rows", "articles")


def supplier_lead_time_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per supplier: lead-time statistics and the largest minimum order."""
    s = SourceTables(spark, source_dir).article_suppliers
    lt = F.col("Wiederbeschaffungszeit")
    return s.groupBy("Lieferant").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(lt).cast("bigint").alias("lead_known"),
        F.min(lt).alias("lead_min"),
        F.max(lt).alias("lead_max"),
        F.avg(lt).cast("double").alias("lead_avg"),
        F.count_if(lt > 60).cast("bigint").alias("over_60"),
        F.max("Mindestbestellmenge").alias("min_order_max"),
    )


def approx_price_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per supplier: median, 90th and 99th percentile of unit prices, in one pass.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    aggregation is partial and a hot supplier costs one sketch per task. With
    the default accuracy the rank error is at most n / 10000.
    """
    s = SourceTables(spark, source_dir).article_suppliers.where(F.col("Einzelpreis").isNotNull())
    g = s.groupBy("Lieferant").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("Einzelpreis", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return g.select(
        "Lieferant",
        "n",
        F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(18,2)").alias("p99"),
    )


def repeated_supplier_assignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Article-supplier pairs recorded more than once, with their price range."""
    s = SourceTables(spark, source_dir).article_suppliers
    d = s.groupBy(*s.columns).agg(F.count(F.lit(1)).alias("_n"))
    g = d.groupBy("Mandant", "Artikelnummer", "Lieferant").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.min("Einzelpreis").alias("min_price"),
        F.max("Einzelpreis").alias("max_price"),
    )
    return g.where(F.col("rows") > 1)


def split_supplier_rows(suppliers: DataFrame, articles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate supplier rows: (accepted rows unchanged, quarantined rows + reason).

    Rules in order, the first failing one is the reason: unknown article,
    missing or negative price, discount outside 0..100.
    """
    known = articles.select(*ARTICLE_KEY).distinct().withColumn("_known", F.lit(True))
    j = join_on(suppliers, known, ARTICLE_KEY, "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unbekannter Artikel"))
        .when(F.col("Einzelpreis").isNull() | (F.col("Einzelpreis") < 0), F.lit("kein Preis"))
        .when(
            F.col("Rabattsatz").isNotNull() & ((F.col("Rabattsatz") < 0) | (F.col("Rabattsatz") > 100)),
            F.lit("Rabatt ungueltig"),
        )
    )
    tagged = j.withColumn("reason", reason).drop("_known")
    accepted = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return accepted, quarantined


def quarantine_supplier_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write accepted and quarantined supplier rows apart; returns the latter with their reason.

    Both go to a new folder under the shared folder.
    """
    out_dir = work_dir(spark, "validated/article_suppliers")
    write_validated_suppliers(spark, source_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/quarantined")


def write_validated_suppliers(spark: SparkSession, source_dir: str, out_dir: str) -> dict[str, int]:
    """Write accepted and quarantined supplier rows as two Parquet datasets.

    The validation is computed once into the shared folder and both sides are
    written from it; returns the row count of each side.
    """
    from stammwerk.operators.graph import materialize

    t = SourceTables(spark, source_dir)
    accepted, quarantined = split_supplier_rows(t.article_suppliers, t.articles)
    tagged = materialize(accepted.withColumn("reason", F.lit(None).cast("string")).unionByName(quarantined))
    ok = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    ok.write.mode("errorifexists").parquet(f"{out_dir}/accepted")
    bad.write.mode("errorifexists").parquet(f"{out_dir}/quarantined")
    counts = tagged.groupBy(F.col("reason").isNull().alias("ok")).count().collect()
    by = {r["ok"]: r["count"] for r in counts}
    return {"accepted": by.get(True, 0), "quarantined": by.get(False, 0)}


def read_source_table_parallel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the supplier table in parallel slices, every row exactly once.

    A Parquet scan is split by Spark into file slices of at most
    ``spark.sql.files.maxPartitionBytes`` along row-group boundaries; each
    row group belongs to exactly one slice, so no row is lost or doubled
    whatever the slice size. For a database source use
    :func:`stammwerk.sources.jdbc.read_table_parallel`.
    """
    return SourceTables(spark, source_dir).article_suppliers.select(*SUPPLIER_COLUMNS)


def supplier_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplier rows with the article's name, for review, by article and supplier.

    The name comes from the latest version of the article key, so a repeated
    article key never multiplies supplier rows. Sorted by article number and
    supplier, NULLs last.
    """
    t = SourceTables(spark, source_dir)
    names = latest_articles(t.articles, ["Bezeichnung1"]).withColumnRenamed("Bezeichnung1", "Artikel-Bezeichnung")
    s = t.article_suppliers.select(
        "Artikelnummer", "Mandant", "Lieferant",
        F.col("Bestellnummer").alias("Lieferanten-Bestellnr"),
        F.col("Bezeichnung1").alias("Lief-Bezeichnung1"),
        "Einzelpreis", "Rabattsatz", "Mindestbestellmenge", "Wiederbeschaffungszeit",
        "Einkaufsmengeneinheit",
    )
    j = join_on(s, names, ARTICLE_KEY, "left", null_safe=True)
    return j.orderBy(
        F.asc_nulls_last("Artikelnummer"), F.asc_nulls_last("Lieferant"), F.asc_nulls_last("Mandant")
    ).select(
        "Artikelnummer", "Artikel-Bezeichnung", "Lieferant", "Lieferanten-Bestellnr",
        "Lief-Bezeichnung1", "Einzelpreis", "Rabattsatz", "Mindestbestellmenge",
        "Wiederbeschaffungszeit", "Einkaufsmengeneinheit",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_NET_SQL = (
    "CAST(round(CAST(Einzelpreis * (100 - coalesce(Rabattsatz, 0)) AS DECIMAL(38,6)) * 0.01, 4)"
    " AS DECIMAL(20,4))"
)

PREFERRED_SUPPLIER_SQL = f"""
SELECT Mandant, Artikelnummer, Lieferant, Bestellnummer, net_price, Wiederbeschaffungszeit FROM (
  SELECT *, {_NET_SQL} AS net_price, row_number() OVER (PARTITION BY Mandant, Artikelnummer
    ORDER BY {_NET_SQL}, Wiederbeschaffungszeit NULLS LAST, Lieferant, Bestellnummer NULLS LAST) AS rn
  FROM article_suppliers WHERE Einzelpreis IS NOT NULL) WHERE rn = 1
"""

SUPPLIER_SUMMARY_SQL = """
SELECT Lieferant, CAST(count(DISTINCT (Mandant, Artikelnummer)) AS BIGINT) AS articles,
  CAST(count(*) AS BIGINT) AS rows, min(Einzelpreis) AS min_price, max(Einzelpreis) AS max_price,
  CAST(avg(Einzelpreis) AS DOUBLE) AS avg_price,
  CAST(count(*) FILTER (WHERE Mindestbestellmenge > 0) AS BIGINT) AS with_min_order
FROM article_suppliers GROUP BY Lieferant
"""

SUPPLIER_PRICE_SPREAD_SQL = """
SELECT Mandant, Artikelnummer, CAST(count(DISTINCT Lieferant) AS BIGINT) AS suppliers,
  min(Einzelpreis) AS min_price, max(Einzelpreis) AS max_price,
  CASE WHEN min(Einzelpreis) <> 0 THEN CAST(max(Einzelpreis) AS DOUBLE) / CAST(min(Einzelpreis) AS DOUBLE) END AS ratio
FROM article_suppliers WHERE Einzelpreis IS NOT NULL GROUP BY Mandant, Artikelnummer
HAVING count(DISTINCT Lieferant) >= 2
"""

TOP_SUPPLIERS_BY_ASSIGNMENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, Lieferant) AS INTEGER) AS rank, Lieferant, rows, articles
FROM (SELECT Lieferant, CAST(count(*) AS BIGINT) AS rows,
             CAST(count(DISTINCT (Mandant, Artikelnummer)) AS BIGINT) AS articles
      FROM article_suppliers GROUP BY Lieferant)
ORDER BY rows DESC, Lieferant LIMIT 20
"""

SUPPLIER_LEAD_TIME_PROFILE_SQL = """
SELECT Lieferant, CAST(count(*) AS BIGINT) AS rows, CAST(count(Wiederbeschaffungszeit) AS BIGINT) AS lead_known,
  min(Wiederbeschaffungszeit) AS lead_min, max(Wiederbeschaffungszeit) AS lead_max,
  avg(Wiederbeschaffungszeit) AS lead_avg,
  CAST(count(*) FILTER (WHERE Wiederbeschaffungszeit > 60) AS BIGINT) AS over_60,
  max(Mindestbestellmenge) AS min_order_max
FROM article_suppliers GROUP BY Lieferant
"""

REPEATED_SUPPLIER_ASSIGNMENTS_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM article_suppliers GROUP BY ALL)
SELECT Mandant, Artikelnummer, Lieferant, CAST(sum(n) AS BIGINT) AS rows,
  CAST(count(*) AS BIGINT) AS distinct_rows, min(Einzelpreis) AS min_price, max(Einzelpreis) AS max_price
FROM d GROUP BY Mandant, Artikelnummer, Lieferant HAVING sum(n) > 1
"""

QUARANTINE_SUPPLIER_ROWS_SQL = """
SELECT * FROM (
  SELECT s.*, CASE
    WHEN NOT EXISTS (SELECT 1 FROM articles a WHERE a.Mandant = s.Mandant AND a.Artikelnummer = s.Artikelnummer)
      THEN 'unbekannter Artikel'
    WHEN s.Einzelpreis IS NULL OR s.Einzelpreis < 0 THEN 'kein Preis'
    WHEN s.Rabattsatz IS NOT NULL AND (s.Rabattsatz < 0 OR s.Rabattsatz > 100) THEN 'Rabatt ungueltig'
  END AS reason FROM article_suppliers s) WHERE reason IS NOT NULL
"""

READ_SOURCE_TABLE_PARALLEL_SQL = "SELECT " + ", ".join(SUPPLIER_COLUMNS) + " FROM article_suppliers"

SUPPLIER_REPORT_SQL = """
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Mandant, Artikelnummer
    ORDER BY GeaendertAm DESC NULLS LAST, "Timestamp" DESC) AS _rn FROM articles) WHERE _rn = 1)
SELECT s.Artikelnummer, l.Bezeichnung1 AS "Artikel-Bezeichnung", s.Lieferant,
  s.Bestellnummer AS "Lieferanten-Bestellnr", s.Bezeichnung1 AS "Lief-Bezeichnung1", s.Einzelpreis,
  s.Rabattsatz, s.Mindestbestellmenge, s.Wiederbeschaffungszeit, s.Einkaufsmengeneinheit
FROM article_suppliers s LEFT JOIN latest l ON s.Mandant = l.Mandant AND s.Artikelnummer = l.Artikelnummer
"""
