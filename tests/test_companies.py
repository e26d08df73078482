"""Similar names and supplier accounts of the same company. All names and accounts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from stammwerk.functions.names import LEGAL_FORMS, bank_key, name_words
from stammwerk.operators.similarity import one_character_apart
from stammwerk.plans import articles, companies
from tests.compare import assert_same_rows, duck


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def components(values, linked):
    group = {v: v for v in values}
    for a in values:
        for b in values:
            if linked(a, b) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {v: low if g == high else g for v, g in group.items()}
    return group


def test_links_equal_edit_distance_one(spark):
    rng = random.Random(1)
    values = sorted({"".join(rng.choices("abü", k=rng.randint(0, 6))) for _ in range(150)})
    rows = [(part, v) for part in (1, 2) for v in values] + [(1, None), (1, values[5])]
    found = one_character_apart(spark.createDataFrame(rows, "part int, value string"), ["part"]).collect()
    links = {(r.src, r.dst) for r in found if r.part == 1}
    assert all(distance(a, b) == 1 for a, b in links) and len(found) == 2 * len(links)
    touched = {v for link in links for v in link}
    assert touched == {a for a in values for b in values if distance(a, b) == 1}
    assert components(values, lambda a, b: (a, b) in links) == components(values, lambda a, b: distance(a, b) == 1)


def test_name_and_bank_keys(spark):
    names = ["Müller & Söhne GmbH & Co. KG", "Sohne  MÜLLER", "G.m.b.H. Café-Ångström", "Müller", "GmbH", None, "Nr. 12/b"]
    rows = spark.createDataFrame([(n,) for n in names], "n string")
    found = [r[0] for r in rows.select(name_words("n", LEGAL_FORMS)).collect()]
    assert found == [["mueller", "soehne"], ["mueller", "sohne"], ["angstroem", "cafe"], ["mueller"], [], None, ["12", "b", "nr"]]
    banks = spark.createDataFrame([("de89 3704 0044 0532 0130 00",), ("unbekannt",), (None,)], "b string").select(bank_key("b"))
    assert [r[0] for r in banks.collect()] == ["DE89370400440532013000", None, None]


def test_accounts_of_one_company(spark):
    rows = [
        (1, "a", "Meier Pumpen GmbH", None),
        (1, "b", "PUMPEN MEIER", "DE00 1111 2222 3333 44"),
        (1, "c", "Meyer Pumpen", None),
        (1, "d", "Schulz", "de001111222233 3344"),
        (1, "e", "Schulze", None),
        (1, "f", "Abel", None),
        (1, "g", "Abeh", None),
        (1, "h", None, None),
        (1, "i", "", "-"),
        (2, "a", "Meier Pumpen", None),
        (1, "a", "Meier Pumpen GmbH", None),
    ]
    accounts = spark.createDataFrame(rows, "Mandant smallint, Lieferant string, Name1 string, IBAN string")
    found = {r.Lieferant: tuple(r)[2:] for r in companies.merge_candidates(accounts).collect()}
    # Five letters are too few to tolerate another character, so f and g stay apart.
    assert found == {
        "a": ("a", 5, False, True),
        "b": ("a", 5, True, True),
        "c": ("a", 5, False, True),
        "d": ("a", 5, True, True),
        "e": ("a", 5, False, True),
    }


@pytest.mark.parametrize("scale", ["sf_small", "odd_dir"])
def test_merge_candidates_match_reference_sql(spark, request, scale):
    source = request.getfixturevalue(scale)
    assert_same_rows(companies.supplier_merge_candidates(spark, source), duck(source), companies.SUPPLIER_MERGE_CANDIDATES_SQL)


def test_near_duplicates_find_typos_and_word_order(spark, scratch_dir):
    names = {
        "1": "Rückschlagventil DN50",
        "2": "DN50 Rueckschlagventil",
        "3": "Rückschlagventil DN50 ",
        "4": "Rückschlagvenil DN50",
        "5": "Rückschlagventil DN60",
        "6": "Dichtung A",
        "7": "Dichtung B",
        "8": None,
    }
    rows = [(1, number, name, maker) for (number, name), maker in zip(names.items(), ["X-1", "x1", "X-2", None, "", "Y", "Y", "-"], strict=True)]
    spark.createDataFrame(rows, "Mandant smallint, Artikelnummer string, Bezeichnung1 string, HArtikelnummer string").write.parquet(
        f"{scratch_dir}/articles.parquet"
    )
    found = {(r.match_kind, r.Artikelnummer, r.group_size) for r in articles.near_duplicate_articles(spark, scratch_dir).collect()}
    assert found == {("Bezeichnung1", n, 4) for n in "1234"} | {("HArtikelnummer", n, 2) for n in "12"}
