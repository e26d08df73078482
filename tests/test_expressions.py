"""Value conventions: flags, whitespace, bit and binary columns."""

import datetime as dt

from pyspark.sql import functions as F

from stammwerk.functions.expressions import blank_or_null, flag_label, truthy, ustrip
from stammwerk.plans.snapshot import clean_projection


def test_flags_truthy_and_labels(spark):
    df = spark.createDataFrame([(-1,), (1,), (0,), (None,)], "f smallint")
    got = df.select(truthy("f").alias("t"), flag_label("f").alias("l")).collect()
    assert [r.t for r in got] == [True, True, False, False]
    assert [r.l for r in got] == ["Ja", "Ja", "Nein", ""]


def test_boolean_flag_is_cast_before_the_test(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "f boolean")
    dtype = df.schema["f"].dataType
    got = df.select(truthy("f", dtype).alias("t"), flag_label("f", dtype).alias("l")).collect()
    assert [(r.t, r.l) for r in got] == [(True, "Ja"), (False, "Nein"), (False, "")]


def test_unicode_strip_matches_python(spark):
    samples = ["\t", " ", " x ", "　y ", "\x1cz\x1f", "", "a b", "​q"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r.v for r in df.select(ustrip("s").alias("v")).collect()]
    assert got == [s.strip() for s in samples]


def test_blank_names(spark):
    # Made-up names: a tab, a no-break space, NULL and a real one.
    df = spark.createDataFrame([("\t",), (" ",), (None,), ("Mutter",)], "s string")
    assert [r.b for r in df.select(blank_or_null("s").alias("b")).collect()] == [True, True, True, False]


def test_catch_all_number_after_tab(spark):
    df = spark.createDataFrame([("\t9991",), ("A999",)], "n string")
    got = [r.c for r in df.select(ustrip("n").startswith("999").alias("c")).collect()]
    assert got == [True, False]


def test_type_cleaning_by_source_type(spark):
    df = spark.createDataFrame(
        [(True, b"\x00\x01", dt.datetime(2020, 1, 1), "memo"), (False, None, None, None), (None, b"\xff", None, "x")],
        "Gesperrt boolean, Timestamp binary, GeaendertAm timestamp_ntz, Memo string",
    )
    layout = [(1, "Gesperrt", "bit"), (2, "Timestamp", "timestamp"), (3, "GeaendertAm", "datetime"), (4, "Memo", "ntext")]
    out = clean_projection(df, layout)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["int", "int", "timestamp_ntz", "string"]
    rows = out.collect()
    assert [r.Gesperrt for r in rows] == [1, 0, 0]
    assert all(r.Timestamp is None for r in rows)
    assert rows[0].GeaendertAm == dt.datetime(2020, 1, 1)


def test_blanked_column_is_not_read(spark, sf_small):
    from stammwerk.plans.snapshot import type_clean_projection

    plan = type_clean_projection(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "ReadSchema" in line or "FileScan" in line]
    assert scan and not any("Timestamp:binary" in line for line in scan)
