"""Compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(source_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v, digits: int = 9):
    if v is None:
        return ("",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int,)):
        return ("n", f"{float(v):.{digits}g}") if abs(v) > 2**53 else ("n", f"{v:.{digits}g}")
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return ("nan",)
        return ("n", f"{f:.{digits}g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("x", bytes(v).hex())
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(canon(x, digits) for x in v))
    if hasattr(v, "asDict"):
        return ("r", tuple(canon(x, digits) for x in v))
    return ("s", str(v))


def rows_of_spark(df) -> list[tuple]:
    return [tuple(canon(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(canon(x) for x in r) for r in con.execute(sql).fetchall()]


def _close(a, b, rel: float = 1e-9) -> bool:
    if a == b:
        return True
    if a[0] == "n" and b[0] == "n":
        x, y = float(a[1]), float(b[1])
        return abs(x - y) <= rel * max(abs(x), abs(y), 1e-300)
    if a[0] == "l" and b[0] == "l" and len(a[1]) == len(b[1]):
        return all(_close(u, v, rel) for u, v in zip(a[1], b[1]))
    return False


def assert_same_rows(spark_df, con, sql: str) -> None:
    got = sorted(rows_of_spark(spark_df))
    want = sorted(rows_of_duck(con, sql))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(u, v, 1e-6) for u, v in zip(g, w)), (
            f"first difference:\n spark {g}\n duck  {w}"
        )
