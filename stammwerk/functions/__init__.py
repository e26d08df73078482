"""Column expressions shared by the reports: flags, whitespace, name rules, sizes."""

from stammwerk.functions.expressions import (
    UNICODE_SPACE_CLASS,
    blank_or_null,
    flag_label,
    is_blank,
    latest_version_order,
    name_contains_any,
    name_starts_with_any,
    pages_to_mb,
    truthy,
    ustrip,
)

__all__ = [
    "UNICODE_SPACE_CLASS",
    "blank_or_null",
    "flag_label",
    "is_blank",
    "latest_version_order",
    "name_contains_any",
    "name_starts_with_any",
    "pages_to_mb",
    "truthy",
    "ustrip",
]
