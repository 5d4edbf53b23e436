"""Numeric expressions: half-to-even rounding, percentages and strict number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, digits: int = 1) -> Column:
    """Round a double half-to-even, as spreadsheet and pandas reports do (0.25 -> 0.2)."""
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def pct(n: Column, total: Column, digits: int = 1) -> Column:
    """``100 * n / total`` rounded half-to-even; null when the total is zero or null."""
    share = F.try_divide(F.lit(100.0) * n.cast("double"), total.cast("double"))
    return round_half_even(share, digits)


_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_finite_double(c: Column) -> Column:
    """Parse text as a finite decimal number; anything else (``6.59.12``, ``-``, NaN) is null.

    Outer white space is ignored. Overflowing exponents give null, never infinity.
    """
    s = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    v = F.when(s.rlike(_NUMBER), s.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v)
