"""Two kinds of rounding, both as JVM-side Column expressions.

Row-level derivations (temperature range, midpoint, risk index) round the way
Python's ``round`` does: on the exact binary value of the double, ties to even.
So 2.675, stored as 2.67499999..., gives 2.67 where Spark's ``round`` gives 2.68.

Report figures round half away from zero on exact decimal arithmetic over the
stored values: each double is read as its shortest decimal form, sums are exact
decimals, and a mean is rounded from the exact quotient ``sum / count`` using
integer arithmetic, so a mean that lies exactly halfway is never lost to
floating-point error however many rows the group holds.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact decimal form of a stored measure: its shortest decimal representation,
# kept to six places, which covers every value the pipeline writes.
MEASURE_DECIMAL = T.DecimalType(26, 6)
WIDE_DECIMAL = T.DecimalType(38, 6)

# 2**27 + 1: Veltkamp's splitting constant for IEEE doubles.
_SPLITTER = 134217729.0


def _floor_double(p: Column) -> Column:
    """floor() that stays a double (Spark's floor returns a long and can overflow)."""
    r = F.rint(p)
    return F.when(r > p, r - F.lit(1.0)).otherwise(r)


def python_round(x: Column, places: int) -> Column:
    """Round a double to ``places`` decimals exactly as Python's ``round`` does.

    ``p = x * 10**places`` is itself rounded, so the error ``e = x*k - p`` is
    recovered exactly (Dekker's product). Only when ``p`` lands on a half does
    the sign of ``e`` decide; true halves go to even, as in Python.
    """
    k = float(10**places)
    p = x * F.lit(k)
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    lo = x - hi
    e = (hi * F.lit(k) - p) + lo * F.lit(k)
    fl = _floor_double(p)
    on_half = (p - fl) == F.lit(0.5)
    rounded = (
        F.when(on_half & (e > 0), fl + F.lit(1.0))
        .when(on_half & (e < 0), fl)
        .otherwise(F.rint(p))
    )
    return rounded / F.lit(k)


def exact(x: Column) -> Column:
    """The stored double as an exact decimal (null for NaN or infinities)."""
    return x.try_cast(MEASURE_DECIMAL)


def div_round_half_away(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places``, as a double.

    ``num`` and ``den`` must be exact (integers or decimals). The quotient is
    formed with decimal remainder arithmetic, so no binary or scale rounding
    happens before the final rounding step. A zero or null ``den`` gives null.
    """
    n = num.cast(WIDE_DECIMAL)
    d = den.cast(WIDE_DECIMAL)
    scale = F.lit(Decimal(10) ** places)
    a = F.abs(n) * F.lit(Decimal(2)) * scale + d
    b = d * F.lit(Decimal(2))
    q = (a - F.pmod(a, b)) / b
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d > 0, signed.cast(T.DoubleType()) / F.lit(float(10**places)))


def quotient_order(num: Column, den: Column) -> Column:
    """A key that sorts and compares as ``num / den`` does, exactly; null for a zero ``den``.

    A decimal quotient would be rounded and make close means equal. Long
    division gives the whole part and 30 decimals, enough to tell apart the
    means of any two groups of up to 10**12 rows.
    """
    million, digits = F.lit(Decimal(10**6)), F.lit(Decimal(10**15))
    d = (den.cast(T.DecimalType(14, 0)) * million).cast(T.DecimalType(20, 0))
    rest = (num * million).cast(T.DecimalType(38, 0))
    parts = []
    for _ in range(3):
        after = F.pmod(rest, d).cast(T.DecimalType(20, 0))
        parts.append(((rest - after) / d).cast(T.DecimalType(38, 0)))
        rest = (after * digits).cast(T.DecimalType(38, 0))
    return F.when(den > 0, F.struct(*[p.alias(f"part{i}") for i, p in enumerate(parts)]))


def round_half_away(x: Column, places: int) -> Column:
    """Round an exact decimal (e.g. an exact sum) half away from zero, as a double."""
    return F.round(x.cast(WIDE_DECIMAL), places).cast(T.DoubleType())


def mean_parts(x: Column, name: str) -> list[Column]:
    """Aggregate columns holding the exact sum and count of ``x`` under ``name``.

    Use with :func:`mean_from_parts` after the aggregation. Both parts merge
    partially on the map side, so the mean is skew-safe.
    """
    return [
        F.sum(exact(x)).alias(f"{name}__sum"),
        F.count(exact(x)).alias(f"{name}__n"),
    ]


def mean_from_parts(name: str, places: int) -> Column:
    """The exact mean of :func:`mean_parts`, rounded half away from zero."""
    return div_round_half_away(F.col(f"{name}__sum"), F.col(f"{name}__n"), places)


def part_columns(*names: str) -> list[str]:
    """Names of the helper columns :func:`mean_parts` adds, to drop afterwards."""
    return [f"{n}__{suffix}" for n in names for suffix in ("sum", "n")]


def sum_half_away(x: Column, places: int) -> Column:
    """Exact sum of a measure, rounded half away from zero; null when all null."""
    return round_half_away(F.sum(exact(x)), places)


def pct_half_away(part: Column, total: Column, places: int) -> Column:
    """``100 * part / total`` rounded half away from zero from exact counts."""
    return div_round_half_away(part.cast(T.LongType()) * F.lit(100), total, places)
