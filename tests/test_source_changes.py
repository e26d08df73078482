"""Jobs follow their source: changed files, neighbouring files, time zones and written reports."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from stammwerk.plans import articles, catalog, prices, selection, snapshot, suppliers
from stammwerk.session import shared_dir
from stammwerk.sources.sinks import write_bundle
from stammwerk.streaming import changes


@pytest.fixture()
def source(sf_small, scratch_dir):
    """A copy of the tables that a test may change."""
    folder = os.path.join(scratch_dir, "source")
    shutil.copytree(sf_small, folder)
    os.chmod(folder, 0o755)
    for name in os.listdir(folder):
        os.chmod(os.path.join(folder, name), 0o644)
    return folder


def test_snapshot_follows_a_table_changed_in_place(spark, source):
    def rows(df, column):
        return {r.table_name: r[column] for r in df.collect()}

    before = rows(snapshot.export_snapshot(spark, source), "rows")["KHKVKPreise"]
    path = os.path.join(source, "sales_prices.parquet")
    few = spark.read.parquet(path).limit(10).toPandas()
    time.sleep(0.01)
    few.to_parquet(path, coerce_timestamps="us")
    assert before > 10
    assert rows(snapshot.snapshot_vs_statistics_counts(spark, source), "exact_rows")["KHKVKPreise"] == 10
    assert rows(snapshot.rerun_snapshot_export(spark, source), "rows")["KHKVKPreise"] == 10


def test_streams_read_no_neighbouring_file(spark, source):
    path = os.path.join(source, "article_suppliers.parquet")
    shutil.copy(path, path + ".bak")
    total = changes.stream_supplier_counts(spark, source).agg(F.sum("AnzahlLieferanten")).first()[0]
    assert total == spark.read.parquet(path).count()


def test_price_moment_does_not_depend_on_the_time_zone(spark, monkeypatch):
    rows = [(1, 1, "A", 1, "EUR", 5, None, dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 30, 23))]
    schema = (
        "ID long, Mandant int, Artikelnummer string, Preisliste int, Waehrung string, Einzelpreis int, AbMenge int, "
        "GueltigAb timestamp_ntz, GueltigBis timestamp_ntz"
    )
    frame = spark.createDataFrame(rows, schema)
    for zone in ("Europe/Berlin", "UTC"):
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        assert prices.prices_in_force(frame).count() == 0
    monkeypatch.undo()
    time.tzset()


def newest(spark, purpose):
    folder = f"{shared_dir(spark)}/stammwerk/{purpose}".removeprefix("file:")
    return max((os.path.join(folder, name) for name in os.listdir(folder)), key=os.path.getmtime)


def test_csv_keeps_empty_text_apart_from_null(spark, scratch_dir):
    frame = spark.createDataFrame([("", 1), (None, 2)], "a string, b int").coalesce(1)
    (path,) = write_bundle({"r": frame}, scratch_dir, "csv")
    assert [r.value for r in spark.read.text(path).collect()] == ["a,b", '"",1', ",2"]


def test_reports_on_latest_versions_do_not_read_long_texts(spark, sf_small):
    for report in (articles.migration_scope, suppliers.supplier_report):
        plan = report(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        assert "Bezeichnung1" in plan and "Memo#" not in plan


def test_manual_decisions(spark, source):
    keys = [r.Artikelnummer for r in articles.migration_scope(spark, source).where("Mandant = 1").orderBy("Artikelnummer").limit(3).collect()]
    entries = [(1, 1, keys[0], " JA ", "a"), (2, 1, keys[0], "nein\t", "b"), (3, 1, keys[0], "vielleicht", "c"), (4, 1, keys[1], None, "d")]
    frame = spark.createDataFrame(entries, "ID long, Mandant smallint, Artikelnummer string, Entscheidung string, Begruendung string")
    frame.toPandas().to_parquet(os.path.join(source, "migration_overrides.parquet"))
    result = articles.migration_scope_overrides(spark, source)
    found = {r.Artikelnummer: r for r in result.where("Mandant = 1").collect()}
    assert (found[keys[0]].Migrieren, found[keys[0]].overridden, found[keys[0]].Begruendung) == ("Nein", True, "b")
    assert (found[keys[1]].Migrieren, found[keys[1]].overridden) == (found[keys[1]].computed, False)
    assert result.count() == articles.migration_scope(spark, source).count()


def test_totals_and_the_choice_of_all_tables(spark, sf_small):
    checks = snapshot.attach_foreign_keys(spark, sf_small).collect()
    totals = snapshot.foreign_key_totals(spark, sf_small).first()
    assert totals.constraints == len(checks) and totals.column_pairs == sum(len(r.parent_columns) for r in checks)
    assert totals.referencing_tables == len({r.parent_table for r in checks})
    assert totals.referenced_tables == len({r.ref_table for r in checks})
    tables = spark.read.parquet(f"{sf_small}/src_tables.parquet").where("db_name = 'FIRMA01'")
    assert selection.select_tables_all(spark, sf_small).count() == tables.count()
