"""One sales price in force at any moment, from price rows whose periods overlap.

A sweep over each price's rows in the order of their start keeps the rows that still hold
on a stack. The newest one is in force; when it ends, the next one below that still holds
comes back. Spark sorts the rows of each partition and spills what doesn't fit; a task only
keeps the stack of the price it is at.

All periods are cut at the turn of the year first, and of the rows that hold throughout a
year only the newest is kept, which Spark does before the shuffle. A price with very many
rows is so swept by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stammwerk.sources.tables import SourceTables

PRICE_KEY = ["Mandant", "Artikelnummer", "Preisliste", "AbMenge"]


def in_force(rows: Iterable[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Periods ``start, end, id`` in which each row is in force.

    ``rows`` are ``start, end, id`` in ascending order, with ``end`` after ``start``. The
    last of the rows that hold is in force.
    """
    open_rows: list[tuple[int, int, int]] = []
    now = 0

    def until(moment: int | None) -> Iterator[tuple[int, int, int]]:
        nonlocal now
        while open_rows and (moment is None or now < moment):
            _, end, number = open_rows[-1]
            if end <= now:
                open_rows.pop()
                continue
            stop = end if moment is None else min(end, moment)
            yield now, stop, number
            now = stop

    for row in rows:
        yield from until(row[0])
        now = row[0]
        open_rows.append(row)
    yield from until(None)


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sweep sorted rows ``slot, start, end, id``, slot by slot."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    found: list[tuple] = []
    for slot, own in groupby(rows, key=lambda row: row[0]):
        for start, end, number in in_force(row[1:] for row in own):
            found.append((slot, number, start, end))
            if len(found) == 10_000:
                yield _periods(found)
                found = []
    yield _periods(found)


def _periods(found: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*found, strict=True)) or [()] * 4
    types = (pa.string(), pa.int64(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["slot", "ID", "start", "end"])


def price_timeline(prices: DataFrame) -> DataFrame:
    """Turn price rows into periods that don't overlap.

    Rows compete within a tenant, article, price list and quantity (null is 0). Of those
    that hold, the one with the latest start is in force, then the one with the greatest
    ``ID``. Rows without a price or start, or whose end isn't after it, never hold. Returns
    ``Mandant, Artikelnummer, Preisliste, AbMenge, valid_from, valid_to`` (exclusive, null if
    open), ``ID, Einzelpreis, Waehrung``: one row for each unbroken period of one price row.
    """
    usable = prices.where("Einzelpreis is not null and GueltigAb is not null and (GueltigBis is null or GueltigBis > GueltigAb)")
    usable = usable.withColumn("AbMenge", F.coalesce("AbMenge", F.lit(0)))
    # Moments as microseconds, without regard to any time zone; an open end comes after all others.
    origin, forever = "timestamp_ntz '1970-01-01 00:00:00'", (1 << 63) - 1
    periods = usable.select(
        *PRICE_KEY, "ID",
        F.expr(f"timestampdiff(microsecond, {origin}, GueltigAb)").alias("start"),
        F.expr(f"coalesce(timestampdiff(microsecond, {origin}, GueltigBis), {forever})").alias("end"),
        F.year("GueltigAb").alias("first"),
        F.year("GueltigBis").alias("last"),
    )
    # What is open goes on to the last year in which any row starts or ends, and there without end.
    horizon = int(periods.agg(F.max(F.greatest("first", "last"))).first()[0] or 0)
    yearly = periods.withColumn("year", F.explode(F.expr(f"sequence(first, coalesce(last, {horizon}))")))
    begins = f"timestampdiff(microsecond, {origin}, to_timestamp_ntz(concat(lpad(year, 4, '0'), '-01-01 00:00:00')))"
    begins_next = f"if(year = {horizon}, {forever}, {begins.replace('year,', 'year + 1,')})"
    yearly = yearly.withColumns({"from_": F.expr(begins), "to_": F.expr(begins_next)}).where("start < to_ and end > from_")
    whole = F.expr("start <= from_ and end >= to_")
    newest = F.struct("start", "ID", "end")
    cut = ["slot", F.greatest("start", "from_").alias("begin"), F.least("end", "to_").alias("end"), "start", "ID"]
    slot = F.to_json(F.struct(*PRICE_KEY, "year")).alias("slot")
    throughout = yearly.where(whole).groupBy(*PRICE_KEY, "year", "from_", "to_").agg(F.max(newest).alias("top")).select(
        slot, "from_", "to_", "top.*"
    )
    rows = yearly.where(~whole).select(slot, "from_", "to_", "start", "ID", "end").unionByName(throughout).select(*cut)
    ordered = rows.repartition("slot").sortWithinPartitions("slot", "begin", "start", "ID").select("slot", "begin", "end", "ID")
    swept = ordered.mapInArrow(_sweep, "slot string, ID long, start long, end long")
    # A period that goes on after the turn of the year is one period.
    own = Window.partitionBy("ID").orderBy("start")
    fresh = F.coalesce(F.col("start") != F.lag("end").over(own), F.lit(True)).cast("int")
    numbered = swept.withColumn("fresh", fresh).withColumn("number", F.sum("fresh").over(own))
    joined = numbered.groupBy("ID", "number").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    moment = "timestampadd(microsecond, {0}, " + origin + ")"
    return usable.join(joined, "ID").select(
        *PRICE_KEY,
        F.expr(moment.format("start")).alias("valid_from"),
        F.expr(f"if(end = {forever}, null, {moment.format('end')})").alias("valid_to"),
        "ID", "Einzelpreis", "Waehrung",
    )


def sales_price_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales prices as one timeline for each price, as the new system's price lists need."""
    return price_timeline(SourceTables(spark, source_dir).sales_prices)


SALES_PRICE_TIMELINE_SQL = """
WITH usable AS (SELECT *, coalesce(AbMenge, 0) AS menge, coalesce(GueltigBis, TIMESTAMP '9999-01-01') AS bis FROM sales_prices
  WHERE Einzelpreis IS NOT NULL AND GueltigAb IS NOT NULL AND (GueltigBis IS NULL OR GueltigBis > GueltigAb)),
moments AS (SELECT Mandant, Artikelnummer, Preisliste, menge, GueltigAb AS t FROM usable
  UNION SELECT Mandant, Artikelnummer, Preisliste, menge, bis FROM usable),
steps AS (SELECT *, lead(t) OVER (PARTITION BY Mandant, Artikelnummer, Preisliste, menge ORDER BY t) AS next FROM moments),
best AS (SELECT s.*, arg_max(u.ID, (u.GueltigAb, u.ID)) AS ID FROM steps s JOIN usable u USING (Mandant, Artikelnummer, Preisliste, menge)
  WHERE u.GueltigAb <= s.t AND s.t < u.bis GROUP BY ALL),
marked AS (SELECT *, coalesce(lag(next) OVER w <> t OR lag(ID) OVER w <> ID, true) AS fresh FROM best
  WINDOW w AS (PARTITION BY Mandant, Artikelnummer, Preisliste, menge ORDER BY t)),
numbered AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY Mandant, Artikelnummer, Preisliste, menge ORDER BY t) AS k FROM marked)
SELECT n.Mandant, n.Artikelnummer, n.Preisliste, n.menge AS AbMenge, min(t) AS valid_from,
  nullif(max(next), TIMESTAMP '9999-01-01') AS valid_to, n.ID, any_value(u.Einzelpreis) AS Einzelpreis, any_value(u.Waehrung) AS Waehrung
FROM numbered n JOIN usable u ON u.ID = n.ID GROUP BY n.Mandant, n.Artikelnummer, n.Preisliste, n.menge, n.k, n.ID
"""
