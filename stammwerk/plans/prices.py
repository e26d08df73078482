"""Sales price reports: price in force, overlapping validity, completeness, margin."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stammwerk.operators.enrich import attach_exists, join_on
from stammwerk.plans.articles import ARTICLE_KEY
from stammwerk.plans.suppliers import PREFERRED_SUPPLIER_SQL, preferred_suppliers
from stammwerk.sources.tables import SourceTables

DEFAULT_AS_OF = dt.datetime(2026, 7, 1)
PRICE_KEY = ["Mandant", "Artikelnummer", "Preisliste"]


def prices_in_force(prices: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per (tenant, article, price list), the price row valid at ``as_of``.

    Among valid rows with a price: the smallest quantity break (NULL read as
    0), then the latest start, then the greatest ID; chosen by one
    ``max(struct)`` aggregation.
    """
    # As text, since a datetime literal would be read in the process's time zone.
    ts = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    valid = prices.where(
        (F.col("GueltigAb") <= ts)
        & (F.col("GueltigBis").isNull() | (ts < F.col("GueltigBis")))
        & F.col("Einzelpreis").isNotNull()
    )
    rank = F.struct(
        (-F.coalesce(F.col("AbMenge"), F.lit(0)).cast("bigint")).alias("a"),
        F.col("GueltigAb").alias("b"),
        F.col("ID").alias("c"),
        F.col("Einzelpreis").alias("p"),
        F.col("Waehrung").alias("w"),
    )
    best = valid.groupBy(*PRICE_KEY).agg(F.max(rank).alias("_r"))
    return best.select(
        *PRICE_KEY,
        F.col("_r.c").alias("ID"),
        F.col("_r.p").alias("Einzelpreis"),
        F.col("_r.w").alias("Waehrung"),
        F.col("_r.b").alias("GueltigAb"),
    )


def current_sales_price(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each article's sales price in force at ``as_of``, per price list."""
    return prices_in_force(SourceTables(spark, source_dir).sales_prices, as_of)


def sales_price_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of price rows for one article, list and break whose validity overlaps.

    A self-join on the price key and the quantity break (NULL equal to NULL)
    with the two interval inequalities as the join's residual condition; the
    pair is emitted once, lower ID first. A row without a start date has an
    unknown period and overlaps nothing.
    """
    p = SourceTables(spark, source_dir).sales_prices.select(
        "ID", "Mandant", "Artikelnummer", "Preisliste", "AbMenge", "GueltigAb", "GueltigBis", "Einzelpreis"
    )
    a, b = p.alias("a"), p.alias("b")
    cond = (
        (F.col("a.Mandant") == F.col("b.Mandant"))
        & (F.col("a.Artikelnummer") == F.col("b.Artikelnummer"))
        & (F.col("a.Preisliste") == F.col("b.Preisliste"))
        & F.col("a.AbMenge").eqNullSafe(F.col("b.AbMenge"))
        & F.col("a.GueltigAb").isNotNull()
        & F.col("b.GueltigAb").isNotNull()
        & (F.col("a.ID") < F.col("b.ID"))
        & (F.col("b.GueltigBis").isNull() | (F.col("a.GueltigAb") < F.col("b.GueltigBis")))
        & (F.col("a.GueltigBis").isNull() | (F.col("b.GueltigAb") < F.col("a.GueltigBis")))
    )
    return a.join(b, cond, "inner").select(
        F.col("a.ID").alias("id_a"),
        F.col("b.ID").alias("id_b"),
        F.col("a.Mandant").alias("Mandant"),
        F.col("a.Artikelnummer").alias("Artikelnummer"),
        F.col("a.Preisliste").alias("Preisliste"),
        (F.col("a.Einzelpreis") == F.col("b.Einzelpreis")).alias("same_price"),
    )


def price_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per article key: has a sales price, has a purchase price, and the status."""
    t = SourceTables(spark, source_dir)
    keys = t.articles.select(*ARTICLE_KEY).distinct()
    out = attach_exists(keys, t.sales_prices.where(F.col("Einzelpreis").isNotNull()), ARTICLE_KEY, "has_sales")
    out = attach_exists(
        out, t.article_suppliers.where(F.col("Einzelpreis").isNotNull()), ARTICLE_KEY, "has_purchase"
    )
    status = (
        F.when(F.col("has_sales") & F.col("has_purchase"), F.lit("vollstaendig"))
        .when(F.col("has_sales"), F.lit("nur Verkaufspreis"))
        .when(F.col("has_purchase"), F.lit("nur Einkaufspreis"))
        .otherwise(F.lit("kein Preis"))
    )
    return out.withColumn("status", status)


def purchase_sales_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per article key: list-1 sales price in force, best net purchase price, margin."""
    t = SourceTables(spark, source_dir)
    keys = t.articles.select(*ARTICLE_KEY).distinct()
    sales = prices_in_force(t.sales_prices.where(F.col("Preisliste") == 1)).select(
        *ARTICLE_KEY, F.col("Einzelpreis").alias("sales_price")
    )
    buy = preferred_suppliers(t.article_suppliers).select(*ARTICLE_KEY, F.col("net_price").alias("purchase_price"))
    out = join_on(keys, sales, ARTICLE_KEY, "left")
    out = join_on(out, buy, ARTICLE_KEY, "left")
    margin = F.when(
        F.col("sales_price") != 0,
        (F.col("sales_price").cast("double") - F.col("purchase_price").cast("double"))
        / F.col("sales_price").cast("double"),
    )
    return out.withColumn("margin", margin)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

CURRENT_SALES_PRICE_SQL = """
SELECT Mandant, Artikelnummer, Preisliste, ID, Einzelpreis, Waehrung, GueltigAb FROM (
  SELECT *, row_number() OVER (PARTITION BY Mandant, Artikelnummer, Preisliste
    ORDER BY coalesce(AbMenge, 0), GueltigAb DESC, ID DESC) AS rn
  FROM sales_prices WHERE GueltigAb <= TIMESTAMP '2026-07-01 00:00:00'
    AND (GueltigBis IS NULL OR TIMESTAMP '2026-07-01 00:00:00' < GueltigBis) AND Einzelpreis IS NOT NULL)
WHERE rn = 1
"""

SALES_PRICE_OVERLAPS_SQL = """
SELECT a.ID AS id_a, b.ID AS id_b, a.Mandant, a.Artikelnummer, a.Preisliste, a.Einzelpreis = b.Einzelpreis AS same_price
FROM sales_prices a JOIN sales_prices b
  ON a.Mandant = b.Mandant AND a.Artikelnummer = b.Artikelnummer AND a.Preisliste = b.Preisliste
 AND a.AbMenge IS NOT DISTINCT FROM b.AbMenge AND a.ID < b.ID
 AND a.GueltigAb < coalesce(b.GueltigBis, TIMESTAMP '9999-12-31') AND b.GueltigAb < coalesce(a.GueltigBis, TIMESTAMP '9999-12-31')
"""

PRICE_COMPLETENESS_SQL = """
SELECT Mandant, Artikelnummer, has_sales, has_purchase,
  CASE WHEN has_sales AND has_purchase THEN 'vollstaendig' WHEN has_sales THEN 'nur Verkaufspreis'
       WHEN has_purchase THEN 'nur Einkaufspreis' ELSE 'kein Preis' END AS status
FROM (SELECT k.Mandant, k.Artikelnummer,
  EXISTS (SELECT 1 FROM sales_prices p WHERE p.Mandant = k.Mandant AND p.Artikelnummer = k.Artikelnummer AND p.Einzelpreis IS NOT NULL) AS has_sales,
  EXISTS (SELECT 1 FROM article_suppliers s WHERE s.Mandant = k.Mandant AND s.Artikelnummer = k.Artikelnummer AND s.Einzelpreis IS NOT NULL) AS has_purchase
  FROM (SELECT DISTINCT Mandant, Artikelnummer FROM articles) k)
"""

PURCHASE_SALES_MARGIN_SQL = (
    "WITH cur AS (" + CURRENT_SALES_PRICE_SQL + "), pref AS (" + PREFERRED_SUPPLIER_SQL + ")"
    + """
SELECT k.Mandant, k.Artikelnummer, c.Einzelpreis AS sales_price, p.net_price AS purchase_price,
  CASE WHEN c.Einzelpreis <> 0 THEN (CAST(c.Einzelpreis AS DOUBLE) - CAST(p.net_price AS DOUBLE)) / CAST(c.Einzelpreis AS DOUBLE) END AS margin
FROM (SELECT DISTINCT Mandant, Artikelnummer FROM articles) k
LEFT JOIN cur c ON c.Mandant = k.Mandant AND c.Artikelnummer = k.Artikelnummer AND c.Preisliste = 1
LEFT JOIN pref p ON p.Mandant = k.Mandant AND p.Artikelnummer = k.Artikelnummer
"""
)
