"""Price timelines and the records for the new system. All rows are made up for the tests unless read from the tables."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from stammwerk.plans import imports, timeline
from stammwerk.plans.articles import migration_scope_overrides
from stammwerk.plans.suppliers import split_supplier_rows
from stammwerk.sources.tables import SourceTables
from tests.compare import assert_same_rows, duck

PRICES = "ID long, Mandant smallint, Artikelnummer string, Preisliste int, AbMenge int, GueltigAb timestamp_ntz, GueltigBis timestamp_ntz, Einzelpreis decimal(18,4), Waehrung string"


def day(text):
    return dt.datetime.fromisoformat(text) if text else None


def test_interrupted_price_comes_back(spark):
    rows = [
        (1, None, "2020-03-01", None),
        (2, 0, "2021-06-01", "2021-09-01"),
        (3, 0, "2021-07-01", "2021-08-01"),
        (4, 0, "2021-08-15", "2021-08-15"),
        (5, 0, "2024-01-01", None),
        (6, 0, "2024-01-01", "2024-02-01"),
        (7, 5, "2023-12-31", "2024-01-02"),
    ]
    prices = spark.createDataFrame([(k, 1, "A", 1, m, day(a), day(b), Decimal(k), "EUR") for k, m, a, b in rows], PRICES)
    found = sorted((r.AbMenge, str(r.valid_from.date()), r.valid_to and str(r.valid_to.date()), r.ID) for r in timeline.price_timeline(prices).collect())
    assert found == [
        (0, "2020-03-01", "2021-06-01", 1),
        (0, "2021-06-01", "2021-07-01", 2),
        (0, "2021-07-01", "2021-08-01", 3),
        (0, "2021-08-01", "2021-09-01", 2),
        (0, "2021-09-01", "2024-01-01", 1),
        (0, "2024-01-01", "2024-02-01", 6),
        (0, "2024-02-01", None, 5),
        (5, "2023-12-31", "2024-01-02", 7),
    ]
    assert timeline.price_timeline(prices.limit(0)).count() == 0


def test_one_crowded_price(spark, scratch_dir):
    rng = random.Random(2)
    rows = []
    for k in range(400):
        start = dt.datetime(2015, 1, 1) + dt.timedelta(hours=rng.randint(0, 90_000), microseconds=rng.randint(0, 2))
        end = start + dt.timedelta(hours=int(10 ** rng.uniform(0, 5))) if rng.random() < 0.9 else None
        rows.append((k, 1, "A", 1, rng.choice([None, 0]), start, end, Decimal(k), None))
    spark.createDataFrame(rows, PRICES).write.parquet(f"{scratch_dir}/all")
    prices = spark.read.parquet(f"{scratch_dir}/all")
    con = duck(scratch_dir)
    con.execute(f"CREATE VIEW sales_prices AS SELECT * FROM read_parquet('{scratch_dir}/all/*.parquet')")
    assert_same_rows(timeline.price_timeline(prices), con, timeline.SALES_PRICE_TIMELINE_SQL)


@pytest.mark.parametrize("scale", ["sf_small", "odd_dir"])
def test_timeline_matches_reference_sql(spark, request, scale):
    source = request.getfixturevalue(scale)
    assert_same_rows(timeline.sales_price_timeline(spark, source), duck(source), timeline.SALES_PRICE_TIMELINE_SQL)


@pytest.fixture(scope="module")
def products(spark, odd_dir):
    return {(r.Mandant, r.Artikelnummer): r for r in imports.product_load(spark, odd_dir).collect()}


def test_every_migrating_article_is_a_product_or_an_old_number(spark, odd_dir, products):
    old = [(m, number) for (m, _), r in products.items() for number in r.old_numbers]
    assert len(old) == len(set(old)) and not set(old) & set(products)
    migrating = {(r.Mandant, r.Artikelnummer) for r in migration_scope_overrides(spark, odd_dir).collect() if r.Migrieren == "Ja"}
    assert products.keys() <= migrating <= products.keys() | set(old)
    assert any(r.category_path for r in products.values()) and any(r.supplier for r in products.values())
    assert all(list(r.old_numbers) == sorted(r.old_numbers) for r in products.values())


def test_loaded_lines_have_no_cycle(spark, odd_dir, products):
    lines = imports.bom_load(spark, odd_dir).collect()
    assert len(lines) == SourceTables(spark, odd_dir).bom_lines.count()
    below = {}
    for r in lines:
        if r.reason is None:
            assert (r.Mandant, r.Stueckliste) in products and (r.Mandant, r.component) in products
            below.setdefault((r.Mandant, r.Stueckliste), set()).add((r.Mandant, r.component))
    while ready := [node for node, parts in below.items() if not any(part in below for part in parts)]:
        for node in ready:
            del below[node]
    assert not below


def test_lines_of_a_bill_of_materials(spark):
    records = spark.createDataFrame(
        [(1, "A", []), (1, "B", ["B0", "B1"]), (1, "C", []), (1, "D", []), (2, "X", [])],
        "Mandant smallint, Artikelnummer string, old_numbers array<string>",
    )
    pairs = [("A", "B0"), ("A", "B0"), ("B", "C"), ("C", "B1"), ("D", "D"), ("D", "A"), ("B0", "A"), ("A", "X"), ("C", "A ")]
    rows = [(1, a, b, Decimal(1), None, None) for a, b in pairs]
    lines = spark.createDataFrame(rows, "Mandant smallint, Stueckliste string, Element string, Menge decimal(18,4), Mengeneinheit string, Sortierung int")
    found = sorted((r.Stueckliste, r.Element, r.component, r.reason) for r in imports.resolved_lines(lines, records).collect())
    assert found == [
        ("A", "B0", "B", None),
        ("A", "B0", "B", None),
        ("A", "X", None, "Komponente fehlt"),
        ("B", "C", "C", "Zyklus"),
        ("B0", "A", "A", "Vater fehlt"),
        ("C", "A ", None, "Komponente fehlt"),
        ("C", "B1", "B", "Zyklus"),
        ("D", "A", "A", None),
        ("D", "D", "D", "Zyklus"),
    ]


def test_purchase_prices(spark, odd_dir, products):
    found = {(r.Mandant, r.Artikelnummer, r.Lieferant, r.min_quantity): r for r in imports.purchase_price_load(spark, odd_dir).collect()}
    tables = SourceTables(spark, odd_dir)
    accepted = [r for r in split_supplier_rows(tables.article_suppliers, tables.articles)[0].collect() if (r.Mandant, r.Artikelnummer) in products]
    groups = {}
    for r in accepted:
        groups.setdefault((r.Mandant, r.Artikelnummer, r.Lieferant, r.Mindestbestellmenge or 0), []).append(r)
    assert found.keys() == groups.keys()
    for key, rows in groups.items():
        last = max(r.GeaendertAm or dt.datetime.min for r in rows)
        newest = [r for r in rows if (r.GeaendertAm or dt.datetime.min) == last]
        chosen = found[key]
        assert any(
            (chosen.Bestellnummer, chosen.Wiederbeschaffungszeit, chosen.Einkaufsmengeneinheit)
            == (r.Bestellnummer, r.Wiederbeschaffungszeit, r.Einkaufsmengeneinheit)
            for r in newest
        )
        net = [r.Einzelpreis * (100 - (r.Rabattsatz or 0)) / 100 for r in newest]
        assert abs(chosen.net_price - min(net)) <= Decimal("0.00005")
