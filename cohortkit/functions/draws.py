"""Keyed random draws.

Every draw is a pure function of ``(seed, draw name, row key)``, hashed with
Spark's built-in ``xxhash64``.  Unlike ``rand(seed)``, the value does not depend
on partitioning, row order or reruns, and repeated rows with the same key get
the same value.  The uniform is never exactly 0 or 1, so logarithms are safe.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.scalar import ColumnOrName, clip, col_, round_half_even

_TWO_53 = float(2**53)


def keyed_uniform(seed: int, name: str, *keys: ColumnOrName) -> Column:
    """Uniform double in (0, 1) from the top 53 bits of xxhash64(seed, name, keys)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(name), *[col_(k) for k in keys])
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


class Draws:
    """Factory of keyed draws for one seed and one row key.

    ``prefix`` separates the draws of different tables or sources so that two
    sources sharing key values do not share random values.
    """

    def __init__(self, seed: int, *keys: ColumnOrName, prefix: str = ""):
        self.seed = seed
        self.keys = keys
        self.prefix = prefix

    def u(self, name: str) -> Column:
        return keyed_uniform(self.seed, f"{self.prefix}{name}", *self.keys)

    def categorical(self, name: str, values: Sequence, weights: Sequence[float] | None = None) -> Column:
        """One of ``values`` with the given weights (equal when omitted)."""
        if weights is None:
            weights = [1.0] * len(values)
        total = float(sum(weights))
        u = self.u(name)
        expr = None
        acc = 0.0
        for value, w in zip(values[:-1], weights[:-1]):
            acc += w / total
            cond = u < F.lit(acc)
            expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
        last = F.lit(values[-1])
        return last if expr is None else expr.otherwise(last)

    def bernoulli(self, name: str, p: float, yes: str = "Yes", no: str = "No") -> Column:
        return F.when(self.u(name) < F.lit(float(p)), F.lit(yes)).otherwise(F.lit(no))

    def bernoulli_col(self, name: str, p: Column, yes: str = "Yes", no: str = "No") -> Column:
        """Bernoulli draw whose probability is itself a column."""
        return F.when(self.u(name) < p, F.lit(yes)).otherwise(F.lit(no))

    def integer(self, name: str, lo: int, hi: int) -> Column:
        """Uniform integer in [lo, hi)."""
        return (F.lit(lo) + F.floor(self.u(name) * F.lit(float(hi - lo)))).cast("int")

    def standard_normal(self, name: str) -> Column:
        """Box-Muller transform of two keyed uniforms."""
        u1, u2 = self.u(f"{name}#1"), self.u(f"{name}#2")
        return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)

    def normal(self, name: str, mean: float, sd: float) -> Column:
        return F.lit(float(mean)) + F.lit(float(sd)) * self.standard_normal(name)

    def gamma(self, name: str, shape: float, scale: float) -> Column:
        """Gamma draw for whole or half-integer shapes.

        The whole part is a sum of exponentials; a half adds Z^2 / 2, which is
        Gamma(1/2, 1) for a standard normal Z.
        """
        whole = int(math.floor(shape))
        half = shape - whole
        if half not in (0.0, 0.5) or shape <= 0:
            raise ValueError("gamma draws support shapes k or k + 1/2 with k >= 0")
        total = F.lit(0.0)
        for i in range(whole):
            total = total - F.log(self.u(f"{name}#e{i}"))
        if half:
            z = self.standard_normal(f"{name}#h")
            total = total + z * z / F.lit(2.0)
        return total * F.lit(float(scale))


def finish(c: Column, *, lo=None, hi=None, digits: int | None = None, truncate: bool = False) -> Column:
    """Optional clip, then round half-even or truncate toward zero."""
    if lo is not None or hi is not None:
        c = clip(c, lo if lo is not None else float("-inf"), hi if hi is not None else float("inf"))
    if digits is not None:
        c = round_half_even(c, digits)
    if truncate:
        c = c.cast("int")
    return c
