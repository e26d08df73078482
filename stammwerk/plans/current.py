"""The current article table: the latest version of every tenant and article number.

The article extract is a change log: a key comes again with a later change
time, and some rows come twice byte for byte. Merging keeps, per key, the row
with the greatest GeaendertAm (NULL lowest), ties to the greatest row version
compared bytewise. That choice is a maximum, so merging is idempotent,
commutative and associative: any batching and order of the input gives the
same table.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from stammwerk.plans.articles import ARTICLE_KEY, latest_articles
from stammwerk.session import work_dir
from stammwerk.sources.tables import SourceTables
from stammwerk.sources.versioned import VersionedTable


def merge_latest(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge change rows into the current table: newer versions win, new keys are added."""
    return latest_articles(current.unionByName(changes))


def upsert_into(spark: SparkSession, root: str, changes: DataFrame) -> DataFrame:
    """Merge ``changes`` into the stored current table at ``root``, rewriting only the buckets they touch."""
    return VersionedTable(spark, root, changes.schema, ARTICLE_KEY).merge(changes, merge_latest)


def upsert_article_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the article change extract into the stored current article table.

    Keys that a later extract no longer has stay in the table: an extract lists changes,
    and a missing key is no deletion.
    """
    articles = SourceTables(spark, source_dir).articles
    key = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:16]
    return upsert_into(spark, work_dir(spark, "current_articles", key), articles)


UPSERT_ARTICLE_SNAPSHOT_SQL = """
SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY Mandant, Artikelnummer
    ORDER BY GeaendertAm DESC NULLS LAST, "Timestamp" DESC) AS _rn FROM articles) WHERE _rn = 1
"""
