"""Numeric column helpers that must agree with decimal rounding of the exact binary value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round1(x: Column) -> Column:
    """Round a double to one decimal, half to even on its exact binary value.

    ``round`` and ``bround`` first scale by ten in floating point, which can
    land exactly on a tie that the exact value does not have (or miss one it
    has). ``y = x * 10`` is computed once; ``e`` is the exact rounding error of
    that product (``x * 8`` and ``x * 2`` are exact, and their difference with
    ``y`` is exact in this range). A ``.5`` in ``y`` is a true tie only when
    ``e`` is zero; otherwise ``e``'s sign says which way the exact value lies.
    """
    y = x * F.lit(10.0)
    e = (x * F.lit(8.0) - y) + x * F.lit(2.0)
    fl = F.floor(y).cast("double")
    frac_is_half = (y - fl) == F.lit(0.5)
    adjusted = F.when(frac_is_half & (e > 0), fl + F.lit(1.0)).when(frac_is_half & (e < 0), fl)
    return F.coalesce(adjusted, F.rint(y)) / F.lit(10.0)


def pct(a: Column, b: Column) -> Column:
    """``a / b * 100`` rounded by :func:`round1`; null when ``b`` is zero or null."""
    ratio = F.try_divide(a.cast("double"), b.cast("double"))
    return round1(ratio * F.lit(100.0))


def pct_or_zero(a: Column, b: Column) -> Column:
    """:func:`pct`, but 0.0 when the denominator is zero or null."""
    return F.coalesce(pct(a, b), F.lit(0.0))


def thousands(x: Column) -> Column:
    """Whole number with thousands separators (``1,234,567``), half to even."""
    return F.format_number(x.cast("double"), 0)
