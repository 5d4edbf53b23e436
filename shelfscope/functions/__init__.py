"""Column expressions shared by the operators: text, numbers and geography.

Every function returns a ``pyspark.sql.Column`` built from Spark's built-in functions, so the
work stays inside whole-stage code generation and never crosses into Python per row.
"""

from shelfscope.functions.geo import haversine_km
from shelfscope.functions.numeric import parse_finite_double, pct, round_half_even
from shelfscope.functions.text import (
    is_missing,
    missing_to_null,
    normalize_name,
    protect_and_split,
    strip_ws,
    title_case,
)

__all__ = [
    "haversine_km",
    "is_missing",
    "missing_to_null",
    "normalize_name",
    "parse_finite_double",
    "pct",
    "protect_and_split",
    "round_half_even",
    "strip_ws",
    "title_case",
]
