"""Scalar column expressions: trimming, tokens, clipping, recoding, rounding, buckets.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never ship rows to Python.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# White space in the Unicode sense: ASCII space and controls \t \n \v \f \r, the separators
# U+001C..U+001F, U+0085, no-break space U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029,
# U+202F, U+205F and the ideographic space U+3000.
WHITE_SPACE = (" \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000")


def col_(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: ColumnOrName) -> Column:
    """Remove surrounding white space, tabs included (plain ``trim`` only removes spaces)."""
    return F.btrim(col_(c), F.lit(WHITE_SPACE))


def let(value: Column, body) -> Column:
    """``body(v)`` with ``v`` bound to ``value`` evaluated once.

    Written as a one-element ``transform``: the optimizer may copy the whole
    expression when it pushes a filter through projections, but never copies
    ``value`` into each place ``body`` uses it.
    """
    return F.transform(F.array(value), body).getItem(0)


def nan_to_null(c: ColumnOrName) -> Column:
    """Turn a floating NaN into NULL; Spark orders NaN above every number."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def clip(c: ColumnOrName, lo, hi) -> Column:
    """Clamp into [lo, hi]; a NULL stays NULL (``greatest``/``least`` would skip it)."""
    c = col_(c)
    return F.when(c < F.lit(lo), F.lit(lo)).when(c > F.lit(hi), F.lit(hi)).otherwise(c)


def token_flag(
    c: ColumnOrName,
    tokens: Sequence[str],
    *,
    fold_case: bool = False,
    yes: str = "Yes",
    no: str = "No",
) -> Column:
    """``yes`` when the trimmed (optionally lower-cased) value is one of ``tokens``."""
    v = strip(c)
    if fold_case:
        v = F.lower(v)
    return F.when(v.isin(list(tokens)), F.lit(yes)).otherwise(F.lit(no))


def recode(c: ColumnOrName, mapping: Mapping[str, object], default) -> Column:
    """Dictionary lookup on the trimmed, case-sensitive value, else ``default``."""
    v = strip(c)
    branches = [(v == F.lit(k), F.lit(val)) for k, val in mapping.items()]
    expr = reduce(lambda acc, b: acc.when(*b), branches[1:], F.when(*branches[0]))
    return expr.otherwise(F.lit(default))


def threshold_band(c: ColumnOrName, cuts: Sequence[tuple[float, object]], default) -> Column:
    """Strict ``>`` ladder: the first ``(threshold, label)`` with value > threshold wins.

    NULL and NaN take ``default``.
    """
    v = nan_to_null(c)
    expr = None
    for threshold, label in cuts:
        cond = v > F.lit(threshold)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def round_half_even(c: ColumnOrName, digits: int) -> Column:
    """Round half to even on the scaled value, as NumPy does (31.25 -> 31.2)."""
    scale = float(10**digits)
    return F.rint(col_(c) * F.lit(scale)) / F.lit(scale)


def format_decimal(c: ColumnOrName, digits: int) -> Column:
    """Text of a double correctly rounded to ``digits`` places, exact ties to even."""
    return F.regexp_replace(F.format_number(col_(c), digits), ",", "")


def bucket_right_closed(c: ColumnOrName, edges: Sequence[int]) -> Column:
    """Right-closed buckets (e, e_next] labelled 'e-(e_next-1)'; outside gives NULL."""
    v = col_(c)
    expr = None
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = (v > F.lit(lo)) & (v <= F.lit(hi))
        label = F.lit(f"{lo}-{hi - 1}")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def bucket_labels(edges: Sequence[int]) -> list[str]:
    return [f"{lo}-{hi - 1}" for lo, hi in zip(edges[:-1], edges[1:])]


def binary_label(c: ColumnOrName, positive: str = "Yes") -> Column:
    """1 only when the value is exactly ``positive`` (untrimmed, case-sensitive), else 0."""
    return col_(c).eqNullSafe(F.lit(positive)).cast("int")


def ordered_position(c: ColumnOrName, order: Sequence[str]) -> Column:
    """1-based position of the value in ``order``; values not listed come after, NULL last."""
    return F.coalesce(F.array_position(F.array(*[F.lit(x) for x in order]), col_(c)), F.lit(0))


def family_rank(c: ColumnOrName, order: Sequence[str]) -> Column:
    """Rank of a model family name: listed families first in order, the rest after."""
    pos = F.array_position(F.array(*[F.lit(x) for x in order]), col_(c))
    return F.when(pos > 0, pos).otherwise(F.lit(len(order) + 1))
