"""Merging article versions and streaming maintenance: laws and restarts."""

import os

from pyspark.sql import functions as F

from stammwerk.plans.current import merge_latest, upsert_into
from stammwerk.streaming.changes import run_article_changes, run_supplier_counts, stream_supplier_counts
from stammwerk.sources.tables import SourceTables, table_path
from stammwerk.sources.versioned import VersionedTable
from tests.compare import rows_of_spark


def _same(a, b):
    return sorted(rows_of_spark(a)) == sorted(rows_of_spark(b))


def test_merge_laws(spark, odd_dir):
    a = SourceTables(spark, odd_dir).articles
    once = merge_latest(a.limit(0), a)
    assert _same(merge_latest(once, a), once)
    left, right = a.randomSplit([0.5, 0.5], seed=3)
    assert _same(merge_latest(merge_latest(a.limit(0), right), left), once)
    assert once.count() == a.select("Mandant", "Artikelnummer").distinct().count()


def test_upsert_into_stored_table(spark, odd_dir, scratch_dir):
    a = SourceTables(spark, odd_dir).articles
    first, second = a.randomSplit([0.6, 0.4], seed=5)
    upsert_into(spark, f"{scratch_dir}/cur", first)
    out = upsert_into(spark, f"{scratch_dir}/cur", second)
    assert _same(out, merge_latest(a.limit(0), a))
    again = upsert_into(spark, f"{scratch_dir}/cur", a)
    assert _same(again, out)


def test_streamed_counts_equal_batch_and_survive_restart(spark, sf_small, scratch_dir):
    path = table_path(sf_small, "article_suppliers")
    got = run_supplier_counts(spark, path, f"{scratch_dir}/s")
    want = spark.read.parquet(path).groupBy("Mandant", "Artikelnummer").agg(F.count(F.lit(1)).alias("AnzahlLieferanten"))
    assert _same(got, want)
    assert _same(run_supplier_counts(spark, path, f"{scratch_dir}/s"), want)


def test_streamed_article_table_equals_batch_merge(spark, sf_small, scratch_dir):
    path = table_path(sf_small, "articles")
    got = run_article_changes(spark, path, f"{scratch_dir}/a")
    a = spark.read.parquet(path)
    assert _same(got, merge_latest(a.limit(0), a))
    assert _same(run_article_changes(spark, path, f"{scratch_dir}/a"), got)


def test_untouched_buckets_keep_their_files(spark, scratch_dir):
    rows = spark.range(500).selectExpr("cast(1 as smallint) AS Mandant", "cast(id as string) AS Artikelnummer", "id AS AnzahlLieferanten")
    table = VersionedTable(spark, f"{scratch_dir}/t", rows.schema, ["Mandant", "Artikelnummer"], buckets=8)

    def replace(stored, changes):
        return stored.join(changes, ["Mandant", "Artikelnummer"], "left_anti").unionByName(changes)

    before = set(table.merge(rows, replace).inputFiles())
    change = rows.where("Artikelnummer = '7'").withColumn("AnzahlLieferanten", F.lit(-1).cast("long"))
    after = table.merge(change, replace)
    assert len(before & set(after.inputFiles())) == len(before) - 1 == 7
    assert after.count() == 500 and after.where("AnzahlLieferanten = -1").count() == 1
    assert _same(table.merge(change.limit(0), replace), after) and _same(table.current(), after)


def test_streams_start_anew_when_a_file_was_replaced(spark, scratch_dir):
    folder = f"{scratch_dir}/article_suppliers.parquet"
    rows = spark.range(100).selectExpr("cast(1 as smallint) AS Mandant", "cast(id % 5 as string) AS Artikelnummer")
    pandas = rows.toPandas()
    os.makedirs(folder)

    def total():
        return stream_supplier_counts(spark, scratch_dir).agg(F.sum("AnzahlLieferanten")).first()[0]

    pandas.to_parquet(f"{folder}/a.parquet")
    assert total() == total() == 100
    pandas.head(30).to_parquet(f"{folder}/b.parquet")
    assert total() == 130
    pandas.head(10).to_parquet(f"{folder}/a.parquet")
    assert total() == 40


def test_small_files_share_a_batch(spark, scratch_dir):
    rows = spark.range(60).selectExpr("cast(1 as smallint) AS Mandant", "cast(id % 7 as string) AS Artikelnummer")
    rows.repartition(6).write.parquet(f"{scratch_dir}/rows")

    def batches(root):
        return sum(name.isdigit() for name in os.listdir(f"{root}/checkpoint/commits"))

    together = run_supplier_counts(spark, f"{scratch_dir}/rows", f"{scratch_dir}/together")
    assert batches(f"{scratch_dir}/together") == 1
    apart = run_supplier_counts(spark, f"{scratch_dir}/rows", f"{scratch_dir}/apart", batch_bytes=1)
    assert batches(f"{scratch_dir}/apart") == 6
    assert _same(together, apart) and together.agg(F.sum("AnzahlLieferanten")).first()[0] == 60


def test_a_replayed_batch_is_not_counted_twice(spark, scratch_dir):
    rows = spark.range(60).selectExpr("cast(1 as smallint) AS Mandant", "cast(id % 7 as string) AS Artikelnummer")
    rows.repartition(3).write.parquet(f"{scratch_dir}/rows")
    root = f"{scratch_dir}/counts"
    want = run_supplier_counts(spark, f"{scratch_dir}/rows", root, batch_bytes=1).collect()
    assert sum(row.AnzahlLieferanten for row in want) == 60 and len(want) == 7
    for name in ("2", ".2.crc"):  # as after a stop between the merge of the last batch and the end of the batch
        os.remove(f"{root}/checkpoint/commits/{name}")
    again = run_supplier_counts(spark, f"{scratch_dir}/rows", root, batch_bytes=1)
    assert os.path.exists(f"{root}/checkpoint/commits/2") and sorted(again.collect()) == sorted(want)


def test_streams_keep_their_result_only_in_the_table(spark, sf_small, scratch_dir):
    for run, table in ((run_supplier_counts, "article_suppliers"), (run_article_changes, "articles")):
        run(spark, table_path(sf_small, table), f"{scratch_dir}/{table}")
        assert not os.path.exists(f"{scratch_dir}/{table}/checkpoint/state")


def test_changes_that_the_table_holds_are_not_merged_again(spark, scratch_dir):
    rows = spark.range(9).selectExpr("cast(id as string) AS Nummer", "id AS Menge")
    table = VersionedTable(spark, f"{scratch_dir}/t", rows.schema, ["Nummer"])

    def add(stored, changes):
        return stored.unionByName(changes).groupBy("Nummer").agg(F.sum("Menge").alias("Menge"))

    assert table.merge(rows.limit(0), add, 0).count() == 0
    for seq, total in ((0, 36), (0, 36), (1, 72), (0, 72), (1, 72)):
        assert table.merge(rows, add, seq).agg(F.sum("Menge")).first()[0] == total


def test_late_article_rows_lose_in_whichever_batch_they_come(spark, sf_small, scratch_dir):
    a = spark.read.parquet(table_path(sf_small, "articles"))
    a.unionByName(a).repartition(3).write.parquet(f"{scratch_dir}/rows")
    got = run_article_changes(spark, f"{scratch_dir}/rows", f"{scratch_dir}/a", batch_bytes=1)
    assert _same(got, merge_latest(a.limit(0), a))
