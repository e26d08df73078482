"""Fragments for the reference SQL kept beside each job (DuckDB dialect)."""

from stammwerk.functions.expressions import UNICODE_SPACE_CLASS


def strip_sql(expr: str) -> str:
    """DuckDB expression removing Unicode whitespace at both ends of ``expr``."""
    c = UNICODE_SPACE_CLASS
    return f"regexp_replace({expr}, '^{c}+|{c}+$', '', 'g')"
