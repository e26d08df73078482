"""Complete assemblies and the search by part numbers. All rows are made up for the tests unless read from the tables."""

from __future__ import annotations

import os

import duckdb

from stammwerk.plans import assemblies, part_numbers
from stammwerk.session import shared_dir

LINES = "Mandant smallint, Stueckliste string, Element string, component string, reason string"


def test_gaps_are_seen_on_all_levels(spark):
    gap = "Komponente fehlt"
    rows = [
        ("top", "mid", "mid", None), ("top", "side", "side", None), ("top", "side", "side", None), ("mid", "low", "low", None),
        ("side", "low", "low", None), ("low", "x", None, gap), ("low", "bolt", "bolt", None), ("mid", "y", None, gap), ("mid", "y", None, gap),
        ("whole", "bolt", "bolt", None), ("lone", "lone", "lone", "Zyklus"), ("gone", "low", "low", "Vater fehlt"),
    ]
    judged, missing = assemblies.completeness(spark.createDataFrame([(1, *row) for row in rows], LINES))
    assert {r.Artikelnummer: (r.lines, r.missing_lines, r.incomplete_below, r.complete) for r in judged.collect()} == {
        "top": (3, 0, 2, False), "mid": (3, 2, 1, False), "side": (1, 0, 1, False), "low": (2, 1, 0, False),
        "whole": (1, 0, 0, True), "lone": (1, 1, 0, False),
    }
    assert [(r.Element, r.assemblies) for r in missing.collect()] == [("x", 4), ("y", 2), ("lone", 1)]


def test_numbers_lead_to_the_product(spark):
    records = spark.createDataFrame([(1, "A-1", ["old 1"]), (1, "B", [])], "Mandant smallint, Artikelnummer string, old_numbers array<string>")
    articles = spark.createDataFrame(
        [(1, "A-1", "M/7", None), (1, "old 1", "m 7", "straße.2"), (1, "B", "M7", "--"), (2, "B", "other", None)],
        "Mandant smallint, Artikelnummer string, HArtikelnummer string, Zeichnungsnummer string",
    ).selectExpr("*", "timestamp_ntz '2020-01-01 00:00:00' AS GeaendertAm", "cast('a' as binary) AS Timestamp")
    suppliers = spark.createDataFrame([(1, "old 1", "a1"), (1, "old 1", "a1"), (1, "C", "c")], "Mandant smallint, Artikelnummer string, Bestellnummer string")
    found = part_numbers.numbers_of_products(records, articles, suppliers).collect()
    assert {(r.search_key, r.Artikelnummer): (list(r.sources), r.products) for r in found} == {
        ("A1", "A-1"): (["Artikelnummer", "Bestellnummer"], 1),
        ("OLD1", "A-1"): (["Altnummer"], 1),
        ("M7", "A-1"): (["HArtikelnummer"], 2),
        ("M7", "B"): (["HArtikelnummer"], 2),
        ("STRASSE2", "A-1"): (["Zeichnungsnummer"], 1),
        ("B", "B"): (["Artikelnummer"], 1),
    }


def test_lookup_of_the_tables_has_bloom_filters(spark, odd_dir):
    lookup = part_numbers.part_number_lookup(spark, odd_dir)
    assert lookup.count() == lookup.select("Mandant", "search_key", "Artikelnummer").distinct().count() > 0
    folder = f"{shared_dir(spark)}/stammwerk/import/part_numbers".removeprefix("file:")
    files = os.path.join(folder, "*", "*.parquet")
    query = "SELECT count(*), count(bloom_filter_offset) FROM parquet_metadata(?) WHERE path_in_schema = 'search_key'"
    groups, filters = duckdb.execute(query, [files]).fetchone()
    assert groups == filters > 0


def test_every_assembly_below_a_complete_one_is_complete(spark, odd_dir):
    judged = assemblies.assembly_completeness(spark, odd_dir).collect()
    assert judged and all(r.complete == (r.missing_lines + r.incomplete_below == 0) for r in judged)
