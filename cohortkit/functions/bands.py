"""Parsers for banded values written as 'lo-hi' (ages, sizes, node counts)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.scalar import ColumnOrName, col_, strip

_INTEGER = r"^\+?[0-9]{1,18}$"


def _part(parts: Column, i: int) -> Column:
    """The i-th part (1-based) trimmed, as a bigint, or NULL when it is not an integer."""
    p = strip(F.try_element_at(parts, F.lit(i)))
    return F.when(p.rlike(_INTEGER), p.cast("bigint"))


def band_bounds(c: ColumnOrName) -> tuple[Column, Column, Column]:
    """``(parsed, lo, hi)`` of a band split on the ASCII hyphen.

    ``parsed`` is true only when there are exactly two parts and both are
    integers after trimming; other dashes make the band malformed.
    """
    parts = F.split(col_(c), "-", -1)
    lo, hi = _part(parts, 1), _part(parts, 2)
    parsed = F.coalesce(F.size(parts) == 2, F.lit(False)) & lo.isNotNull() & hi.isNotNull()
    return parsed, lo, hi


def range_midpoint_int(c: ColumnOrName, default: int = 50) -> Column:
    """'40-49' -> floor((40 + 49) / 2) = 44; malformed, NULL or beyond an int -> ``default``."""
    parsed, lo, hi = band_bounds(c)
    return F.coalesce(F.when(parsed, F.floor((lo + hi) / F.lit(2)).try_cast("int")), F.lit(default))


def range_midpoint_scaled(c: ColumnOrName, divisor: int = 10, default: float = 2.5) -> Column:
    """Midpoint divided by ``divisor`` to one decimal: '30-34' (mm) -> 3.2 (cm).

    The midpoint (lo + hi) / 2 is exact in binary, so rounding it to an integer
    half-to-even before dividing gives the one-decimal value without drift.
    """
    parsed, lo, hi = band_bounds(c)
    tenths = F.rint((lo + hi).cast("double") * F.lit(10.0 / (2 * divisor)))
    return F.when(parsed, tenths / F.lit(10.0)).otherwise(F.lit(float(default)))


def range_lower_flag(c: ColumnOrName, yes: str = "Yes", no: str = "No") -> Column:
    """``yes`` when the band has exactly two parts and the first is an integer above 0."""
    parts = F.split(col_(c), "-", -1)
    lo = _part(parts, 1)
    two = F.coalesce(F.size(parts) == 2, F.lit(False))
    return F.when(two & (lo > 0), F.lit(yes)).otherwise(F.lit(no))
