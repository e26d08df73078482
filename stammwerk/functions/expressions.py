"""Native column expressions for the ERP's value conventions.

All of these build Catalyst expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType

# The characters Python's str.strip() removes: Unicode White_Space plus the four
# ASCII separators U+001C..U+001F. Written as one regex class that both Java and
# RE2 accept, so Spark and DuckDB strip the same set.
UNICODE_SPACE_CLASS = (
    r"[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: str | Column) -> Column:
    """Remove Unicode whitespace at both ends, like Python's ``str.strip()``.

    Spark's ``trim`` removes only the ASCII space, which would keep a tab or a
    no-break space and count such a name as present.
    """
    return F.regexp_replace(
        _col(c), f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$", ""
    )


def is_blank(c: str | Column) -> Column:
    """True for a non-NULL string that is empty after :func:`ustrip`."""
    return ustrip(c) == F.lit("")


def blank_or_null(c: str | Column) -> Column:
    """True when the value is NULL or blank: a name that cannot be used."""
    col = _col(c)
    return col.isNull() | is_blank(col)


def truthy(c: str | Column | None, dtype: DataType | None = None) -> Column:
    """The ERP's flag test: any non-zero value is true, NULL and 0 are false.

    Flags are stored as -1 (sometimes 1) for yes. A missing column (``c`` is
    None) counts as false. Booleans are cast to int first because ``true <> 0``
    does not type-check in Spark.
    """
    if c is None:
        return F.lit(False)
    col = _col(c)
    if isinstance(dtype, BooleanType):
        col = col.cast("int")
    return F.coalesce(col != F.lit(0), F.lit(False))


def flag_label(c: str | Column, dtype: DataType | None = None) -> Column:
    """Label a flag for review: 'Ja' when non-zero, 'Nein' when 0, '' when NULL."""
    col = _col(c)
    if isinstance(dtype, BooleanType):
        col = col.cast("int")
    return (
        F.when(col.isNull(), F.lit(""))
        .when(col != F.lit(0), F.lit("Ja"))
        .otherwise(F.lit("Nein"))
    )


def name_contains_any(c: str | Column, keywords: Iterable[str]) -> Column:
    """Lower-cased name contains any keyword, as a plain substring."""
    low = F.lower(_col(c))
    cond = F.lit(False)
    for k in keywords:
        cond = cond | low.contains(k.lower())
    return cond


def name_starts_with_any(c: str | Column, prefixes: Iterable[str]) -> Column:
    """Lower-cased name starts with any prefix."""
    low = F.lower(_col(c))
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | low.startswith(p.lower())
    return cond


def pages_to_mb(pages: str | Column) -> Column:
    """8 KB pages to MB, rounded half away from zero to one decimal."""
    exact = _col(pages).cast("decimal(38,0)") * F.lit(8) / F.lit(1024)
    return F.round(exact, 1).cast("decimal(12,1)")


def latest_version_order(changed: str = "GeaendertAm", version: str = "Timestamp") -> Column:
    """A sortable struct ranking article versions: later change first wins.

    A NULL change time ranks lowest; ties go to the greater row version,
    compared bytewise (Spark orders binary unsigned, byte by byte).
    """
    return F.struct(
        F.col(changed).isNotNull().alias("_has_changed"),
        F.col(changed).alias("_changed"),
        F.col(version).alias("_version"),
    )
