"""Supplier accounts that belong to the same company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stammwerk.functions.names import LEGAL_FORMS, SHORTEST_ACCOUNT, bank_key, name_words
from stammwerk.operators.graph import connected_components, materialize
from stammwerk.operators.similarity import one_character_apart
from stammwerk.sources.tables import SourceTables

ACCOUNT_KEY = ["Mandant", "Lieferant"]
#: Shorter names must be equal; one character more or less would often be another company.
SHORTEST_SIMILAR = 6


def account_keys(accounts: DataFrame) -> DataFrame:
    """``Mandant, Lieferant, bank, name``: the comparable bank account and name of each account."""
    name = F.array_join(name_words("Name1", LEGAL_FORMS), " ")
    return accounts.select(*ACCOUNT_KEY, bank_key("IBAN").alias("bank"), F.when(name != "", name).alias("name"))


def _groups(keys: DataFrame, column: str) -> DataFrame:
    """``Mandant, column, head, accounts``: the first account with each value, and their number."""
    known = keys.where(F.col(column).isNotNull()).select(*ACCOUNT_KEY, column).distinct()
    return known.groupBy("Mandant", column).agg(F.min("Lieferant").alias("head"), F.count(F.lit(1)).alias("accounts"))


def merge_candidates(accounts: DataFrame) -> DataFrame:
    """Group accounts that share a bank account or have similar names, directly or through others.

    Accounts with one value are linked through the first of them, and similar names
    through the first account of each, so a bank account that thousands share costs one
    link each.
    """
    keys = materialize(account_keys(accounts))
    banks, names = _groups(keys, "bank"), materialize(_groups(keys, "name"))
    long_names = names.where(F.length("name") >= SHORTEST_SIMILAR).select("Mandant", F.col("name").alias("value"))
    alike = materialize(one_character_apart(long_names, ["Mandant"]))
    touched = alike.select("Mandant", F.explode(F.array("src", "dst")).alias("name")).distinct()
    similar = names.where("accounts > 1").select("Mandant", "name").unionByName(touched).distinct()
    tagged = (
        keys.join(banks.where("accounts > 1").select("Mandant", "bank", F.col("head").alias("bank_head")), ["Mandant", "bank"], "left")
        .join(similar.withColumn("similar_name", F.lit(True)), ["Mandant", "name"], "left")
        .join(names.select("Mandant", "name", F.col("head").alias("name_head")), ["Mandant", "name"], "left")
    )
    tagged = materialize(
        tagged.groupBy(*ACCOUNT_KEY).agg(
            F.max(F.col("bank_head").isNotNull()).alias("same_bank"),
            F.coalesce(F.max("similar_name"), F.lit(False)).alias("similar_name"),
            F.collect_set("bank_head").alias("bank_heads"),
            F.collect_set("name_head").alias("name_heads"),
        ).where("same_bank or similar_name")
    )
    heads = names.select("Mandant", "name", "head")
    links = tagged.select("Mandant", F.col("Lieferant").alias("src"), F.explode(F.concat("bank_heads", "name_heads")).alias("dst"))
    between = alike.join(heads.withColumnsRenamed({"name": "src", "head": "src_head"}), ["Mandant", "src"]).join(
        heads.withColumnsRenamed({"name": "dst", "head": "dst_head"}), ["Mandant", "dst"]
    )
    links = links.unionByName(between.select("Mandant", F.col("src_head").alias("src"), F.col("dst_head").alias("dst")))
    nodes = tagged.select("Mandant", F.col("Lieferant").alias("node"))
    grouped = connected_components(nodes, links, ["Mandant"]).select(
        "Mandant", F.col("node").alias("Lieferant"), F.col("component").alias("group_id")
    )
    sizes = grouped.groupBy("Mandant", "group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return tagged.join(grouped.join(sizes, ["Mandant", "group_id"]), ACCOUNT_KEY).select(
        *ACCOUNT_KEY, "group_id", "group_size", "same_bank", "similar_name"
    )


def supplier_merge_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts of one tenant that may be the same company, by bank account or name.

    Names count as similar when they agree without case, accents, word order and legal
    form, or but for one character. One row for each account with such a match.
    """
    return merge_candidates(SourceTables(spark, source_dir).read("supplier_accounts"))


SUPPLIER_MERGE_CANDIDATES_SQL = f"""
WITH RECURSIVE folded AS (SELECT Mandant, Lieferant, regexp_replace(upper(IBAN), '[^A-Z0-9]', '', 'g') AS bank,
    replace(strip_accents(replace(replace(replace(replace(lower(Name1), 'ä', 'ae'), 'ö', 'oe'), 'ü', 'ue'), 'ß', 'ss')), '.', '') AS name
  FROM supplier_accounts),
keys AS (SELECT DISTINCT Mandant, Lieferant, CASE WHEN length(bank) >= {SHORTEST_ACCOUNT} THEN bank END AS bank,
    nullif(array_to_string(list_sort(list_filter(regexp_split_to_array(name, '[^\\p{{L}}\\p{{N}}]+'),
      lambda w: w <> '' AND w NOT IN ({", ".join(f"'{w}'" for w in LEGAL_FORMS)}))), ' '), '') AS name
  FROM folded),
matches AS MATERIALIZED (SELECT a.Mandant, a.Lieferant AS a, b.Lieferant AS b, coalesce(a.bank = b.bank, false) AS by_bank,
    coalesce(a.name = b.name OR (length(a.name) >= {SHORTEST_SIMILAR} AND length(b.name) >= {SHORTEST_SIMILAR}
      AND abs(length(a.name) - length(b.name)) <= 1 AND levenshtein(a.name, b.name) = 1), false) AS by_name
  FROM keys a JOIN keys b ON a.Mandant = b.Mandant AND a.Lieferant <> b.Lieferant),
linked AS MATERIALIZED (SELECT * FROM matches WHERE by_bank OR by_name),
reach(Mandant, a, b) AS (SELECT Mandant, a, a FROM linked UNION SELECT r.Mandant, r.a, l.b FROM reach r JOIN linked l
  ON l.Mandant = r.Mandant AND l.a = r.b),
grouped AS (SELECT Mandant, a, min(b) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL)
SELECT g.Mandant, g.a AS Lieferant, group_id, group_size, bool_or(by_bank) AS same_bank, bool_or(by_name) AS similar_name
FROM grouped g JOIN linked l ON l.Mandant = g.Mandant AND l.a = g.a GROUP BY ALL
"""
