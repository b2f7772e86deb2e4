"""Rounding to two decimals, half away from zero, judged on decimal text.

Spark's ``round`` on a double already rounds the shortest decimal text of the
value (1.005 gives 1.01), so a single value needs nothing more. A floating
point *mean* is different: its last bits depend on summation order, which
varies with partitioning. Means are therefore summed as decimals, whole and
fractional parts apart, so that neither many rows nor many decimals cost a
digit, and the answer is the same on any cluster layout. Fractions are kept to
20 decimals. NaN, infinities and magnitudes from 1e28 have no such form; their
groups get the floating-point mean, so a NaN still yields NaN.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# From here on a double has no fractional part.
_NO_FRACTION = 1e16

# Below this, a double times 10,000 has at most 15 digits, which stand for one double only.
_SHORT = 1e11


def round2(c: Column) -> Column:
    """Round a double to 2 places, half away from zero on its decimal text."""
    return F.round(c, 2)


def _whole(v: Column) -> Column:
    """The integer nearest to a double; null for NaN, infinities and magnitudes from 1e28."""
    short = F.when(F.abs(v) < _SHORT, F.rint(v)).cast("long")
    return F.coalesce(short.cast("decimal(28,0)"), F.rint(v).try_cast("decimal(28,0)"))


def _fraction(v: Column) -> Column:
    """What the value adds to its nearest integer, by its decimal text.

    Most values have at most four decimals; these are counted as integers, since
    writing a double as text and reading that takes many times as long.
    """
    small = F.when(F.abs(v) < _NO_FRACTION, v)
    by_text = (small.try_cast("decimal(36,20)") - F.rint(small).try_cast("decimal(17,0)")).cast("decimal(28,20)")
    scaled = F.rint(v * 10_000.0)
    short = F.when((F.abs(v) < _SHORT) & (scaled / 10_000.0 == v), scaled - F.rint(v) * 10_000.0).cast("int")
    return F.coalesce((short.cast("decimal(5,0)") * F.lit("0.0001").cast("decimal(4,4)")).cast("decimal(28,20)"), by_text)


def _div(num: Column, den: Column) -> Column:
    """Integral division, SQL ``num div den``; exact on decimals."""
    return F.call_function("div", num, den)


def _carried(whole: Column, fraction: Column) -> tuple[Column, Column]:
    """The same sum with a fraction between -1 and 1."""
    one = F.lit(1).cast("decimal(1,0)")
    fraction = F.coalesce(fraction, F.lit(0).cast("decimal(38,20)"))
    return F.try_add(whole, _div(fraction, one).cast("decimal(19,0)")), (fraction % one).cast("decimal(20,20)")


@dataclass(frozen=True)
class MeanParts:
    """The mergeable partial sums behind one exact mean, in columns whose names start with ``name``."""

    name: str

    @property
    def types(self) -> dict[str, T.DataType]:
        """Columns of the parts and their types: both sums, all values, those with an exact form, and the floating-point sum."""
        kinds = {"whole": T.DecimalType(38, 0), "fraction": T.DecimalType(38, 20), "n": T.LongType(), "exact_n": T.LongType(), "float": T.DoubleType()}
        return {f"{self.name}_{part}": kind for part, kind in kinds.items()}

    def _named(self, values: list[Column]) -> list[Column]:
        return [v.cast(kind).alias(name) for v, (name, kind) in zip(values, self.types.items(), strict=True)]

    def partial(self, c: Column) -> list[Column]:
        """Aggregate expressions computing the parts from raw values."""
        v = c.cast("double")
        return self._named([F.try_sum(_whole(v)), F.try_sum(_fraction(v)), F.count(v), F.count(_whole(v)), F.sum(v)])

    def merge(self) -> list[Column]:
        """Aggregate expressions combining parts computed on disjoint rows."""
        whole, fraction, *others = self.types
        return self._named([F.try_sum(whole), F.try_sum(fraction), *map(F.sum, others)])

    def weighted(self, weight: Column) -> list[Column]:
        """The parts multiplied by a row count ``weight`` (as if the rows were repeated)."""
        whole, fraction, *others = map(F.col, self.types)
        whole, fraction = _carried(whole, fraction)
        return self._named([F.try_multiply(whole, weight.cast("decimal(19,0)")), fraction * weight.cast("decimal(17,0)"), *(c * weight for c in others)])

    def finish(self) -> Column:
        """The rounded mean from merged parts."""
        return rounded_mean(*map(F.col, self.types))


def rounded_mean(whole: Column, fraction: Column, n: Column, exact_n: Column, float_sum: Column) -> Column:
    """Mean rounded half away from zero to 2 places.

    ``whole`` and ``fraction`` sum the ``exact_n`` values that have an exact
    form, ``n`` counts all non-null values and ``float_sum`` is their
    floating-point sum. With ``|S| = a + f`` (``a`` whole, ``f`` between -1 and
    1) the hundredths are ``floor(100 * |S| / n + 1/2)``, which is
    ``100 * (a div n) + floor((200 * (a mod n) + floor(200 * f) + n) / (2 * n))``.
    """
    whole, fraction = _carried(whole, fraction)
    some = F.nullif(n.cast("long"), F.lit(0).cast("long"))
    count = some.cast("decimal(19,0)")
    sign = F.when(whole != 0, F.signum(whole)).otherwise(F.signum(fraction)).cast("int")
    a = F.abs(whole)
    rest = (a % count).cast("decimal(19,0)")
    two_hundredths = F.floor(fraction * sign.cast("decimal(1,0)") * F.lit(200).cast("decimal(3,0)"))
    # 200 * n more keeps the dividend positive, where div rounds down; the 100 it adds is taken off again.
    part = _div(rest * 200 + two_hundredths + count * 201, count * 2) - 100
    hundredths = ((a - rest) / count).cast("decimal(32,0)") * 100 + part
    exact = (hundredths.cast("decimal(35,0)") * F.lit("0.01").cast("decimal(2,2)")).cast("double") * sign
    fallback = F.round(float_sum / some.cast("double"), 2)
    return F.when(whole.isNotNull() & (exact_n == n), exact).otherwise(fallback)


def exact_mean(c: Column) -> Column:
    """One-stage aggregate: rounded exact mean of ``c`` (skips nulls)."""
    v = c.cast("double")
    return rounded_mean(F.try_sum(_whole(v)), F.try_sum(_fraction(v)), F.count(v), F.count(_whole(v)), F.sum(v))
