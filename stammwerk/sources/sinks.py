"""Report sinks: a bundle of named reports, one dataset each.

A spreadsheet with one sheet per report does not scale past one machine; a
bundle writes each report as its own Parquet dataset (or CSV with a header for
people) under one folder. Names are kept whole, never cut to a sheet-name limit.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def bloom_filters(columns: Iterable[str]) -> dict[str, str]:
    """Parquet options that give columns Bloom filters, each as large as its values need.

    A search for one value then skips the row groups that can't have it. Where values
    repeat much, Parquet writes a dictionary instead, which serves the same purpose.
    """
    enabled = {f"parquet.bloom.filter.enabled#{column}": "true" for column in columns}
    return enabled | {"parquet.bloom.filter.adaptive.enabled": "true"} if enabled else {}


def write_bundle(reports: dict[str, DataFrame], out_dir: str, fmt: str = "parquet") -> list[str]:
    """Write each named report to ``out_dir/<name>``; returns the written paths.

    The target folders must not exist: a bundle is written into a new folder.
    CSV writes an empty string as ``""`` and NULL as nothing, and keeps blanks at
    either end.
    """
    paths = []
    for name, df in reports.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        w = df.write.mode("errorifexists")
        if fmt == "csv":
            w = (
                w.option("header", True)
                .option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False)
            )
            w.csv(path)
        else:
            w.parquet(path)
        paths.append(path)
    return paths
