"""Records for the new system: products, bills of materials and purchase prices.

Each job writes its records, and what it sets aside, as datasets of their own in a new
folder of the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stammwerk.functions.expressions import truthy
from stammwerk.operators.enrich import join_on
from stammwerk.operators.graph import materialize, strongly_connected
from stammwerk.plans.articles import ARTICLE_KEY, latest_articles, migration_scope_overrides
from stammwerk.plans.bom import bom_edges
from stammwerk.plans.groups import group_tree_counts
from stammwerk.plans.prices import current_sales_price
from stammwerk.plans.replacements import replacement_number_mapping
from stammwerk.plans.suppliers import net_price, preferred_supplier, split_supplier_rows
from stammwerk.session import work_dir
from stammwerk.sources.sinks import write_bundle
from stammwerk.sources.tables import SourceTables


def _written(spark: SparkSession, purpose: str, reports: dict[str, DataFrame]) -> list[DataFrame]:
    """Write datasets side by side into a new folder, and read them again."""
    return [spark.read.parquet(path) for path in write_bundle(reports, work_dir(spark, f"import/{purpose}"))]


def products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each migrating article once, unless another one replaces it (see product_load)."""
    scope = migration_scope_overrides(spark, source_dir).where("Migrieren = 'Ja'").select(*ARTICLE_KEY)
    migrating = materialize(scope)
    replaced = replacement_number_mapping(spark, source_dir).where("status = 'resolved'")
    # Of the numbers that lead to a migrating article, the article itself stays.
    replaced = materialize(
        join_on(replaced.select("Mandant", "old_number", "new_number"), migrating, ["Mandant", "new_number"], "left_semi", right_keys=ARTICLE_KEY)
    )
    kept = join_on(migrating, replaced, ARTICLE_KEY, "left_anti", right_keys=["Mandant", "old_number"])
    columns = ["Bezeichnung1", "Artikelart", "Basismengeneinheit", "IstVerkaufsartikel", "IstBestellartikel", "Artikelgruppe"]
    out = kept.join(latest_articles(SourceTables(spark, source_dir).articles, columns), ARTICLE_KEY)
    path = group_tree_counts(spark, source_dir).select("Mandant", "Artikelgruppe", F.col("path").alias("category_path"))
    sales = current_sales_price(spark, source_dir).where("Preisliste = 1")
    sales = sales.select(*ARTICLE_KEY, F.col("Einzelpreis").alias("sales_price"), F.col("Waehrung").alias("currency"))
    bought = preferred_supplier(spark, source_dir)
    bought = bought.select(*ARTICLE_KEY, F.col("Lieferant").alias("supplier"), F.col("net_price").alias("purchase_price"))
    old = replaced.groupBy("Mandant", F.col("new_number").alias("Artikelnummer")).agg(
        F.array_sort(F.collect_list("old_number")).alias("old_numbers")
    )
    out = out.join(path, ["Mandant", "Artikelgruppe"], "left").join(sales, ARTICLE_KEY, "left")
    out = out.join(bought, ARTICLE_KEY, "left").join(old, ARTICLE_KEY, "left")
    return out.select(
        *ARTICLE_KEY, "Bezeichnung1", "Artikelart", "Basismengeneinheit",
        truthy("IstVerkaufsartikel").alias("sale_ok"),
        truthy("IstBestellartikel").alias("purchase_ok"),
        "category_path", "sales_price", "currency", "supplier", "purchase_price",
        F.coalesce("old_numbers", F.expr("cast(array() as array<string>)")).alias("old_numbers"),
    )


def product_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the product records: each migrating article with all that the new system asks for.

    An article that is replaced by another migrating one is no product of its own; its
    number is listed in ``old_numbers`` of its final successor, as are those of replaced
    articles that don't migrate.
    """
    return _written(spark, "products", {"products": products(spark, source_dir)})[0]


def resolved_lines(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Name the product of each bill-of-materials line's component, and why a line can't be loaded.

    ``records`` are products with their ``old_numbers``. A line on a cycle of lines between
    products is set aside, so that the others contain none.
    """
    numbers = records.select("Mandant", F.col("Artikelnummer").alias("component"), F.explode(F.concat(F.array("Artikelnummer"), "old_numbers")).alias("Element"))
    known = records.select("Mandant", F.col("Artikelnummer").alias("Stueckliste")).withColumn("known", F.lit(True))
    named = lines.select("Mandant", "Stueckliste", "Element", "Menge", "Mengeneinheit", "Sortierung")
    named = materialize(named.join(known, ["Mandant", "Stueckliste"], "left").join(numbers, ["Mandant", "Element"], "left"))
    usable = named.where("known and component is not null")
    cycles = strongly_connected(bom_edges(usable.withColumn("Element", F.col("component"))), ["Mandant"])
    parents = cycles.select("Mandant", F.col("node").alias("Stueckliste"), F.col("scc").alias("of_parent"))
    parts = cycles.select("Mandant", F.col("node").alias("component"), F.col("scc").alias("of_component"))
    placed = named.join(parents, ["Mandant", "Stueckliste"], "left").join(parts, ["Mandant", "component"], "left")
    # A component that lies on a cycle of its own shares no strong component with its parent.
    reason = (
        F.when(F.col("known").isNull(), "Vater fehlt")
        .when(F.col("component").isNull(), "Komponente fehlt")
        .when(F.col("of_parent") == F.col("of_component"), "Zyklus")
    )
    return placed.select("Mandant", "Stueckliste", "Element", "component", "Menge", "Mengeneinheit", "Sortierung", reason.alias("reason"))


def bom_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the bill-of-materials lines that can be loaded, and the others with their reason.

    Retired components are replaced by the product that succeeds them; the lines of a
    retired assembly don't pass to its successor. Returns all lines.
    """
    lines = materialize(resolved_lines(SourceTables(spark, source_dir).bom_lines, materialize(products(spark, source_dir))))
    loaded, aside = _written(
        spark, "bom_lines", {"loaded": lines.where("reason is null"), "set_aside": lines.where("reason is not null")}
    )
    return loaded.unionByName(aside)


def latest_purchase_prices(accepted: DataFrame) -> DataFrame:
    """Of the rows with one article, supplier and minimum order, the one changed last.

    Ties go to the lowest net price, then to the smallest order number, lead time and unit,
    nulls last.
    """

    def nulls_last(column: str) -> list:
        return [F.col(column).isNull().alias(f"no_{column}"), F.col(column)]

    # The time from the change to a far day is least for the latest change.
    age = F.expr("timestampdiff(microsecond, GeaendertAm, timestamp_ntz '9999-01-01 00:00:00')").alias("age")
    rank = [F.col("GeaendertAm").isNull().alias("no_change"), age, "net_price"]
    for column in ("Bestellnummer", "Wiederbeschaffungszeit", "Einkaufsmengeneinheit"):
        rank += nulls_last(column)
    key = [*ARTICLE_KEY, "Lieferant", "min_quantity"]
    rows = accepted.withColumns({"net_price": net_price(), "min_quantity": F.coalesce("Mindestbestellmenge", F.lit(0))})
    best = rows.groupBy(*key).agg(F.min(F.struct(*rank)).alias("best"))
    return best.select(*key, *(f"best.{c}" for c in ("net_price", "Bestellnummer", "Wiederbeschaffungszeit", "Einkaufsmengeneinheit")))


def purchase_price_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the purchase price records of all products, and the valid rows that name no product.

    Rows of a retired number are left out: they order the old part, not its successor.
    """
    tables = SourceTables(spark, source_dir)
    accepted = materialize(split_supplier_rows(tables.article_suppliers, tables.articles)[0])
    keys = materialize(products(spark, source_dir).select(*ARTICLE_KEY))
    reports = {
        "purchase_prices": latest_purchase_prices(accepted.join(keys, ARTICLE_KEY, "left_semi")),
        "no_product": accepted.join(keys, ARTICLE_KEY, "left_anti"),
    }
    return _written(spark, "purchase_prices", reports)[0]
