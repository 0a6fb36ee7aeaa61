"""Ratio, rounding and interval helpers shared by every KPI.

All helpers are Column expressions (no Python UDFs), so Catalyst folds the
constants and the generated code computes each interval in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-sided 95% normal quantile used for every interval.
Z_95 = 1.959964

WORSE = "worse than national"
BETTER = "better than national"
SAME = "not distinguishable"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double(c: Column | str) -> Column:
    return _col(c).cast("double")


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double; NULL when den is 0 or NULL (never an error)."""
    return F.try_divide(as_double(num), as_double(den))


def pct(num: Column | str, den: Column | str, digits: int | None = 2) -> Column:
    """100 * num / den, rounded half away from zero when digits is given."""
    value = F.try_divide(F.lit(100.0) * as_double(num), as_double(den))
    return value if digits is None else F.round(value, digits)


def round_half(c: Column | str, digits: int) -> Column:
    """Round half away from zero, returning a double."""
    return F.round(as_double(c), digits)


def money_sum(c: Column | str, precision: int = 22) -> Column:
    """Sum of money; a sum of sums keeps the same type."""
    return F.sum(c).cast(f"decimal({precision},2)")


def mean_money(total: Column | str, n: Column | str) -> Column:
    """Mean of n amounts from their exact sum, rounded half away from zero to whole cents; NULL for none.

    It divides whole numbers, so neither the order of adding nor a binary fraction can move a half cent.
    """
    cents, count = (_col(total) * 100).cast("decimal(30,0)"), _col(n).cast("decimal(18,0)")
    doubled = F.call_function("div", F.abs(cents) * F.lit(2).cast("decimal(1,0)") + count, count * F.lit(2).cast("decimal(1,0)"))
    return F.when(count > 0, F.signum(cents).cast("double") * doubled / 100)


def wilson_bounds(successes: Column | str, trials: Column | str, z: float = Z_95) -> tuple[Column, Column]:
    """Wilson score interval in percent, clamped to [0, 100]; NULL for 0 trials."""
    k = as_double(successes)
    n = F.when(as_double(trials) > 0, as_double(trials))
    p = k / n
    z2 = F.lit(z * z)
    denom = F.lit(1.0) + z2 / n
    centre = (p + z2 / (F.lit(2.0) * n)) / denom
    half = F.lit(z) / denom * F.sqrt(p * (F.lit(1.0) - p) / n + z2 / (F.lit(4.0) * n * n))
    # greatest/least skip NULLs, so keep the case without trials or successes NULL explicitly.
    known = n.isNotNull() & k.isNotNull()
    lower = F.when(known, F.greatest(F.lit(0.0), F.lit(100.0) * (centre - half)))
    upper = F.when(known, F.least(F.lit(100.0), F.lit(100.0) * (centre + half)))
    return lower, upper


def verdict(lower: Column | str, upper: Column | str, benchmark: Column | str) -> Column:
    """Compare an interval with a benchmark rate (all in percent)."""
    lower, upper, benchmark = _col(lower), _col(upper), _col(benchmark)
    return (
        F.when(lower > benchmark, F.lit(WORSE))
        .when(upper < benchmark, F.lit(BETTER))
        .otherwise(F.lit(SAME))
    )
