"""Urls without a host, and rows that repeat an id. All rows are made up for the tests."""

from __future__ import annotations

from stammwerk.llm import packing, urls


def test_urls_without_a_host_connect_nothing(spark):
    """Two pages without a host name other addresses, one of them blocked; the other stays allowed."""
    link = '<link rel="canonical" href="{}">'
    pages = [
        (1, "no host", link.format("https://bad.net/x")),
        (2, "also none", link.format("https://innocent.net/y")),
        (3, "https://innocent.net/y", ""),
        (4, "https://bad.net/x", None),
        (5, None, link.format("https://bad.net/x")),
        (6, "https://alias.org/z", link.format("https://bad.net/x")),
    ]
    rules = spark.createDataFrame([("block", "bad.net", "/")], "action string, host string, path string")
    found = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules)
    assert sorted((r.page_id, r.verdict) for r in found.collect()) == [
        (1, "allow"), (2, "allow"), (3, "allow"), (4, "block"), (5, "allow"), (6, "block"),
    ]


def test_repeated_ids_share_no_tokens(spark):
    rows = packing.pack(spark.createDataFrame([(1, 9000), (1, 9000), (1, 4096), (None, 4096)], "doc_id long, n_tokens long")).collect()
    taken = [(r.sequence, k) for r in rows for k in range(r.position, r.position + r.length)]
    assert len(taken) == len(set(taken)) == 9000 + 9000 + 4096 + 4096
