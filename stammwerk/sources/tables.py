"""The source directory: one Parquet dataset per table.

A source directory holds the six business tables of the ERP under readable names
and the source database's catalog (tables, columns, partition statistics and
declared foreign keys). :class:`SourceTables` reads them lazily; a read is a plan,
so Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

BUSINESS_TABLES = (
    "articles",
    "article_suppliers",
    "bom_lines",
    "sales_prices",
    "article_groups",
    "number_ranges",
)

CATALOG_TABLES = ("src_tables", "src_columns", "src_partitions", "src_foreign_keys")

# Source table name in the ERP database -> dataset name in the source directory.
SOURCE_NAMES = {
    "KHKArtikel": "articles",
    "KHKArtikelgruppen": "article_groups",
    "KHKArtikelLieferant": "article_suppliers",
    "KHKArtikelStueckliste": "bom_lines",
    "KHKVKPreise": "sales_prices",
    "KHKNummernkreise": "number_ranges",
}

# The database that holds the tenant data, and the schema of its business tables.
TENANT_DATABASE = "FIRMA01"
BUSINESS_SCHEMA = "dbo"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


class SourceTables:
    """Lazy access to the tables of one source directory."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.source_dir, name))

    def path(self, name: str) -> str:
        return table_path(self.source_dir, name)

    @cached_property
    def articles(self) -> DataFrame:
        return self.read("articles")

    @cached_property
    def article_suppliers(self) -> DataFrame:
        return self.read("article_suppliers")

    @cached_property
    def bom_lines(self) -> DataFrame:
        return self.read("bom_lines")

    @cached_property
    def sales_prices(self) -> DataFrame:
        return self.read("sales_prices")

    @cached_property
    def article_groups(self) -> DataFrame:
        return self.read("article_groups")

    @cached_property
    def number_ranges(self) -> DataFrame:
        return self.read("number_ranges")

    @cached_property
    def src_tables(self) -> DataFrame:
        return self.read("src_tables")

    @cached_property
    def src_columns(self) -> DataFrame:
        return self.read("src_columns")

    @cached_property
    def src_partitions(self) -> DataFrame:
        return self.read("src_partitions")

    @cached_property
    def src_foreign_keys(self) -> DataFrame:
        return self.read("src_foreign_keys")

    def business(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in BUSINESS_TABLES}
