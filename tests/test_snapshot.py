"""Snapshot export: round trip, failures, empty tables, reruns after a stop."""

import threading

import duckdb
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from stammwerk.plans import snapshot
from stammwerk.sources.tables import SourceTables
from tests.compare import assert_same_rows, duck


class Stop(Exception):
    pass


def _tables(result):
    return sorted((r.schema_name, r.table_name, r.rows) for r in result.tables.collect())


def test_export_round_trip_and_failures(spark, sf_small, scratch_dir):
    t = SourceTables(spark, sf_small)
    res = snapshot.export_snapshot_to(spark, t, f"{scratch_dir}/snap")
    names = {(s, n) for s, n, _ in _tables(res)}
    assert ("dbo", "KHKArtikel") in names
    assert res.failures, "tables without readable rows are listed as failures"
    assert not names & {(s, n) for s, n, _ in res.failures}
    copied = snapshot.read_snapshot_table(spark, res, "dbo", "KHKArtikel")
    assert copied.count() == t.articles.count()
    assert dict(copied.dtypes)["Timestamp"] == "int" and dict(copied.dtypes)["Gesperrt"] == "int"
    src = t.articles.select("Mandant", "Artikelnummer", "GeaendertAm").exceptAll(
        copied.select("Mandant", "Artikelnummer", "GeaendertAm")
    )
    assert src.count() == 0


def test_rerun_after_stop_equals_clean_run(spark, sf_small, scratch_dir):
    t = SourceTables(spark, sf_small)
    clean = snapshot.export_snapshot_to(spark, t, f"{scratch_dir}/clean")
    root = f"{scratch_dir}/stopped"
    seen = []

    def stop_after_two(schema, table):
        seen.append(table)
        if len([x for x in seen if x.startswith("KHK")]) >= 3:
            raise Stop()

    with pytest.raises(Stop):
        snapshot.export_snapshot_to(spark, t, root, on_table_done=stop_after_two)
    with pytest.raises(FileNotFoundError):
        snapshot.open_snapshot(spark, root)
    # A half-written attempt without a commit record, as a crash mid-table leaves it.
    t.articles.limit(3).write.parquet(f"{root}/data/dbo.KHKArtikel/crashed")
    again = snapshot.export_snapshot_to(spark, t, root)
    assert _tables(again) == _tables(clean)
    assert sorted(again.failures) == sorted(clean.failures)
    assert again.columns.exceptAll(clean.columns).count() == 0
    assert again.relationships.exceptAll(clean.relationships).count() == 0
    third = snapshot.export_snapshot_to(spark, t, root)
    assert _tables(third) == _tables(clean)
    assert sorted(third.reused) == sorted(f"{s}.{n}" for s, n, _ in _tables(clean))
    for s, n, rows in _tables(clean):
        assert snapshot.read_snapshot_table(spark, third, s, n).count() == rows


def test_tables_are_copied_side_by_side_and_fail_alone(spark, sf_small, scratch_dir, monkeypatch):
    both, copy = threading.Barrier(2, timeout=40), snapshot._copy_one

    def meet(session, df, root, schema, table, *rest):
        if table in ("KHKArtikel", "KHKArtikelLieferant"):
            both.wait()  # passed only while the other one is being copied too
        if table == "KHKArtikelLieferant":
            raise OSError("no space left")
        return copy(session, df, root, schema, table, *rest)

    t = SourceTables(spark, sf_small)
    monkeypatch.setattr(snapshot, "_copy_one", meet)
    first = snapshot.export_snapshot_to(spark, t, scratch_dir)
    assert ("dbo", "KHKArtikelLieferant", "OSError: no space left") in first.failures
    monkeypatch.undo()
    second = snapshot.export_snapshot_to(spark, t, scratch_dir)
    assert sorted(second.reused) == [f"{s}.{n}" for s, n, _ in _tables(first)] and "dbo.KHKArtikel" in second.reused
    assert {n for _, n, _ in _tables(second)} - {n for _, n, _ in _tables(first)} == {"KHKArtikelLieferant"}


def test_empty_table_keeps_its_columns(spark, scratch_dir):
    df = spark.createDataFrame([], "Mandant smallint, Artikelnummer string")
    path, rows = snapshot._copy_one(spark, df, scratch_dir, "dbo", "Leer", ["Artikelnummer"], "fp")
    back = spark.read.parquet(path)
    assert rows == 0 and back.columns == ["Mandant", "Artikelnummer"] and back.count() == 0


def test_orphans_count_exact_keys(spark, scratch_dir):
    parent = spark.createDataFrame(
        [(1, "A"), (1, "A "), (1, None), (2, "A"), (1, "Z")], "Mandant smallint, Artikelnummer string"
    )
    ref = spark.createDataFrame([(1, "A"), (2, "A")], "Mandant smallint, Artikelnummer string")
    pp, _ = snapshot._copy_one(spark, parent, scratch_dir, "dbo", "P", [], "p")
    rp, _ = snapshot._copy_one(spark, ref, scratch_dir, "dbo", "R", [], "r")
    tables = spark.createDataFrame(
        [("dbo", "P", 5, pp), ("dbo", "R", 2, rp)], "schema_name string, table_name string, rows bigint, data_path string"
    )
    res = snapshot.ExportResult(scratch_dir, "x", tables, tables, tables)
    spec = [("fk", "dbo", "P", ["Mandant", "Artikelnummer"], "dbo", "R", ["Mandant", "Artikelnummer"])]
    row = snapshot.orphan_counts(spark, res, spec).collect()[0]
    assert (row.rows, row.non_null, row.orphans) == (5, 4, 2)
    # More checks of the same tables, one of them of a table against itself, need no more scans.
    spec += [("self", "dbo", "P", ["Artikelnummer"], "dbo", "P", ["Artikelnummer"]), ("back", "dbo", "R", ["Mandant"], "dbo", "P", ["Mandant"])]
    found = snapshot.orphan_counts(spark, res, spec)
    assert sorted(map(tuple, found.collect())) == [("back", 2, 2, 0), ("fk", 5, 4, 2), ("self", 5, 4, 0)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 2


@pytest.mark.parametrize("scale", ["sf_small", "odd_dir"])
def test_questions_to_the_snapshot(spark, request, scale):
    source = request.getfixturevalue(scale)
    found = snapshot.snapshot_sql(spark, source)
    assert_same_rows(found, duck(source), snapshot.SNAPSHOT_SQL_SQL)
    groups = found.count()
    for value in ("' OR '1' = '1", "x' -- ", "nobody"):
        rows = snapshot.snapshot_sql(spark, source, args={"lieferant": value}).collect()
        assert len(rows) == groups and not any(r.supplied for r in rows)
    with pytest.raises(AnalysisException):
        snapshot.snapshot_sql(spark, source, args={}).collect()
    with pytest.raises(AnalysisException):
        snapshot.snapshot_sql(spark, source, "SELECT * FROM KHKUnbekannt")
    assert not spark.catalog.tableExists("KHKArtikel")


def test_summary_lists_failures_sorted(spark, sf_small, scratch_dir):
    res = snapshot.export_snapshot_to(spark, SourceTables(spark, sf_small), f"{scratch_dir}/s")
    row = snapshot.summary(spark, res).collect()[0]
    assert row.failed == len(res.failures) and list(row.failed_tables) == sorted(row.failed_tables)
    assert row.tables_exported == res.tables.count()
    assert row.declared > 0 and row.inferred > 0


def test_key_columns_have_bloom_filters(spark, scratch_dir):
    rows = spark.range(5000).withColumn("other", F.col("id") * 7)
    path, _ = snapshot._copy_one(spark, rows, scratch_dir, "dbo", "Prices", ["id"], "made up")
    query = "SELECT DISTINCT path_in_schema FROM parquet_metadata(?) WHERE bloom_filter_offset IS NOT NULL"
    assert duckdb.execute(query, [f"{path}/*.parquet"]).fetchall() == [("id",)]
