"""Every job that has reference SQL beside it gives the same rows as DuckDB."""

import importlib

import pytest

from tests.compare import assert_same_rows, duck

MODULES = [
    "stammwerk.plans.articles", "stammwerk.plans.suppliers", "stammwerk.plans.prices", "stammwerk.plans.bom",
    "stammwerk.plans.groups", "stammwerk.plans.replacements", "stammwerk.plans.selection",
    "stammwerk.plans.catalog", "stammwerk.plans.current", "stammwerk.streaming.changes",
]

JOBS_WITH_SQL = []
for mod_name in MODULES:
    mod = importlib.import_module(mod_name)
    for attr in dir(mod):
        if attr.endswith("_SQL") and not attr.startswith("_"):
            job = attr[: -len("_SQL")].lower()
            if job == "supplier_report" or hasattr(mod, job):
                JOBS_WITH_SQL.append((mod_name, job, attr))


@pytest.mark.parametrize("mod_name,job,const", JOBS_WITH_SQL, ids=[j for _, j, _ in JOBS_WITH_SQL])
@pytest.mark.parametrize("scale", ["sf_small", "odd_dir"])
def test_job_matches_reference_sql(spark, request, scale, mod_name, job, const):
    source = request.getfixturevalue(scale)
    mod = importlib.import_module(mod_name)
    df = getattr(mod, job)(spark, source)
    assert_same_rows(df, duck(source), getattr(mod, const))


def test_null_profile_matches_reference_sql(spark, odd_dir):
    from stammwerk.plans import profiling
    from stammwerk.sources.tables import BUSINESS_TABLES, SourceTables

    t = SourceTables(spark, odd_dir)
    schemas = {
        n: [(f.name, "string" if f.dataType.simpleString() == "string" else "other") for f in t.read(n).schema.fields]
        for n in BUSINESS_TABLES
    }
    assert_same_rows(profiling.column_null_profile(spark, odd_dir), duck(odd_dir), profiling.column_null_profile_sql(schemas))


def test_cardinality_estimates_within_bound(spark, odd_dir):
    from stammwerk.plans import profiling

    exact = {(r.table_name, r.column_name): r.distinct_values for r in profiling.column_null_profile(spark, odd_dir).collect()}
    for r in profiling.approx_column_cardinality(spark, odd_dir).collect():
        e = exact[(r.table_name, r.column_name)]
        assert abs(r.approx_distinct - e) <= 0.05 * e, (r, e)


def test_quantiles_within_rank_error(spark, odd_dir):
    from stammwerk.plans import suppliers

    con = duck(odd_dir)
    prices = {}
    for lief, p in con.execute("SELECT Lieferant, Einzelpreis FROM article_suppliers WHERE Einzelpreis IS NOT NULL").fetchall():
        prices.setdefault(lief, []).append(float(p))
    for r in suppliers.approx_price_quantiles(spark, odd_dir).collect():
        vals = sorted(prices[r.Lieferant])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in vals if x < float(v))
            hi = sum(1 for x in vals if x <= float(v))
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (r.Lieferant, q, v)
