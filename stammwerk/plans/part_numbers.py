"""Find today's product by any number that a customer may quote."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stammwerk.operators.graph import materialize
from stammwerk.plans.articles import ARTICLE_KEY, latest_articles
from stammwerk.plans.imports import products
from stammwerk.session import work_dir
from stammwerk.sources.sinks import bloom_filters
from stammwerk.sources.tables import SourceTables


def search_key(number: str | Column) -> Column:
    """A number in upper case with letters and digits only, as it is looked up."""
    return F.regexp_replace(F.upper(number), r"[^\p{L}\p{Nd}]", "")


def numbers_of_products(records: DataFrame, articles: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Each search key with the products it leads to, and the kinds of number that give it.

    A product answers to its own number, the numbers it replaces, and the maker's,
    drawing and order numbers of all of these. ``products`` tells how many products of
    the tenant share a key.
    """
    own = records.select("Mandant", "Artikelnummer", F.col("Artikelnummer").alias("product"), F.lit("Artikelnummer").alias("source"))
    old = records.select(
        "Mandant", F.explode("old_numbers").alias("Artikelnummer"), F.col("Artikelnummer").alias("product"), F.lit("Altnummer").alias("source")
    )
    members = own.unionByName(old)
    further = latest_articles(articles, ["HArtikelnummer", "Zeichnungsnummer"]).unpivot(
        ARTICLE_KEY, ["HArtikelnummer", "Zeichnungsnummer"], "source", "number"
    )
    ordered = suppliers.select(*ARTICLE_KEY, F.lit("Bestellnummer").alias("source"), F.col("Bestellnummer").alias("number")).distinct()
    quoted = members.drop("source").join(further.unionByName(ordered), ARTICLE_KEY)
    named = members.withColumn("number", F.col("Artikelnummer")).unionByName(quoted)
    keys = named.select("Mandant", search_key("number").alias("search_key"), F.col("product").alias("Artikelnummer"), "source")
    found = keys.where("search_key <> ''").groupBy("Mandant", "search_key", "Artikelnummer")
    found = materialize(found.agg(F.array_sort(F.collect_set("source")).alias("sources")))
    # Counted apart, since a placeholder may be the number of very many products.
    shared = found.groupBy("Mandant", "search_key").agg(F.count(F.lit(1)).alias("products"))
    return found.join(shared, ["Mandant", "search_key"])


def part_number_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the lookup from any quoted number to today's product, laid out for searches by single numbers.

    Files hold ranges of keys, and a Bloom filter tells which row groups can't have one.
    """
    tables = SourceTables(spark, source_dir)
    found = numbers_of_products(materialize(products(spark, source_dir)), tables.articles, tables.article_suppliers)
    path = work_dir(spark, "import/part_numbers")
    ranges = found.repartitionByRange("search_key").sortWithinPartitions("search_key")
    ranges.write.options(**bloom_filters(["search_key"])).parquet(path)
    return spark.read.parquet(path).select("Mandant", "search_key", "Artikelnummer", "sources", "products")
