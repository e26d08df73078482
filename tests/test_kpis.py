"""Quality key figures: order, labels and internal consistency."""

from stammwerk.plans import articles


def test_kpis_fixed_order_and_identity(spark, sf_small):
    rows = articles.article_quality_kpis(spark, sf_small).collect()
    assert [r.ordinal for r in rows] == list(range(1, 19))
    assert [r.Kennzahl for r in rows] == articles.KPI_LABELS
    k = {r.ordinal: r.Wert for r in rows}
    assert k[2] + k[3] - k[4] + k[5] == k[1]


def test_list_queries_agree_with_kpis(spark, odd_dir):
    k = {r.ordinal: r.Wert for r in articles.article_quality_kpis(spark, odd_dir).collect()}
    assert articles.articles_without_name(spark, odd_dir).count() == k[13]
    assert articles.articles_without_group(spark, odd_dir).count() == k[14]
    assert articles.catch_all_articles(spark, odd_dir).count() == k[15]


def test_workbook_keeps_every_article_row(spark, odd_dir):
    from stammwerk.sources.tables import SourceTables

    n = SourceTables(spark, odd_dir).articles.count()
    assert articles.article_workbook(spark, odd_dir).count() == n


def test_lookup_rules_on_made_up_rows(spark):
    a = spark.createDataFrame(
        [(1, "A1", None), (1, "A2", "G1"), (2, "A1", "G1")],
        "Mandant smallint, Artikelnummer string, Artikelgruppe string",
    )
    g = spark.createDataFrame(
        [(1, None, "ohne Code"), (1, "G1", "zwei"), (1, "G1", "eins")],
        "Mandant smallint, Artikelgruppe string, Bezeichnung string",
    )
    s = spark.createDataFrame([(1, "A1", "L1"), (1, "A1", "L1")], "Mandant smallint, Artikelnummer string, Lieferant string")
    b = spark.createDataFrame([(1, "A2", "A1")], "Mandant smallint, Stueckliste string, Element string")
    e = {(r.Mandant, r.Artikelnummer): r for r in articles.enrich_articles(a, g, s, b).collect()}
    assert e[(1, "A1")].Warengruppe == "ohne Code"
    assert e[(1, "A2")].Warengruppe == "eins"
    assert e[(2, "A1")].Warengruppe is None
    assert e[(1, "A1")].AnzahlLieferanten == 2
    assert e[(1, "A2")].HatStueckliste and not e[(1, "A1")].HatStueckliste


def test_workbook_bundle(spark, sf_small, scratch_dir):
    import datetime as dt

    paths = articles.write_article_workbook(spark, sf_small, f"{scratch_dir}/wb", dt.datetime(2026, 3, 4, 5, 6))
    header = [r.text for r in spark.read.parquet(paths[1]).orderBy("line").collect()]
    assert header[1] == "Erstellt: 04.03.2026 05:06" and header[2] == ""
    assert spark.read.parquet(paths[2]).count() == 18
    assert spark.read.parquet(paths[0]).count() == spark.read.parquet(f"{sf_small}/articles.parquet").count()
