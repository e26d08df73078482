"""Replacement-number chains: retired article numbers and their final successor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stammwerk.operators.graph import follow_pointers
from stammwerk.plans.articles import latest_articles
from stammwerk.sources.tables import SourceTables


def resolve_replacements(articles: DataFrame) -> DataFrame:
    """Follow Ersatzartikelnummer within the tenant from every replaced article key.

    Uses the latest version of each key. A chain stops at an article without a
    replacement ('resolved'), at a number that is no article ('missing'), or
    when a number would repeat ('cycle'; a self-replacement is one).
    """
    latest = latest_articles(articles, ["Ersatzartikelnummer"]).select(
        "Mandant", F.col("Artikelnummer").alias("id"), F.col("Ersatzartikelnummer").alias("next")
    )
    starts = latest.where(F.col("next").isNotNull()).select("Mandant", "id")
    chains = follow_pointers(latest, starts, ["Mandant"])
    status = F.when(F.col("status") == "end", F.lit("resolved")).otherwise(F.col("status"))
    depth = (
        F.when(F.col("status") == "end", F.size("chain") - 1)
        .when(F.col("status") == "missing", F.size("chain"))
    )
    return chains.select(
        "Mandant",
        F.col("start").alias("old_number"),
        F.col("last").alias("new_number"),
        depth.cast("int").alias("depth"),
        status.alias("status"),
    )


def replacement_number_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each replaced article number mapped to its final successor, with the chain depth."""
    return resolve_replacements(SourceTables(spark, source_dir).articles)


REPLACEMENT_NUMBER_MAPPING_SQL = """
WITH RECURSIVE latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Mandant, Artikelnummer
    ORDER BY GeaendertAm DESC NULLS LAST, "Timestamp" DESC) AS _rn FROM articles) WHERE _rn = 1),
walk(Mandant, start, cur, chain, status, last) AS (
  SELECT Mandant, Artikelnummer, Artikelnummer, [Artikelnummer], CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
  FROM latest WHERE Ersatzartikelnummer IS NOT NULL
  UNION ALL
  SELECT w.Mandant, w.start, n.Ersatzartikelnummer, list_append(w.chain, n.Ersatzartikelnummer),
    CASE WHEN n.Ersatzartikelnummer IS NULL THEN 'resolved'
         WHEN list_contains(w.chain, n.Ersatzartikelnummer) THEN 'cycle'
         WHEN x.Artikelnummer IS NULL THEN 'missing' END,
    CASE WHEN n.Ersatzartikelnummer IS NULL THEN w.cur
         WHEN list_contains(w.chain, n.Ersatzartikelnummer) THEN NULL
         WHEN x.Artikelnummer IS NULL THEN n.Ersatzartikelnummer END
  FROM walk w JOIN latest n ON n.Mandant = w.Mandant AND n.Artikelnummer = w.cur
  LEFT JOIN latest x ON x.Mandant = w.Mandant AND x.Artikelnummer = n.Ersatzartikelnummer
  WHERE w.status IS NULL)
SELECT Mandant, start AS old_number, last AS new_number,
  CAST(CASE status WHEN 'resolved' THEN len(chain) - 2 WHEN 'missing' THEN len(chain) - 1 END AS INTEGER) AS depth,
  status
FROM walk WHERE status IS NOT NULL
"""
