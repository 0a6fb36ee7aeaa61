"""Wilson interval, verdict and rounding helpers against hand-checked values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from grainmart.functions.stats import BETTER, SAME, WORSE, pct, round_half, verdict, wilson_bounds


@pytest.mark.parametrize("k,n,lo,hi", [
    (5, 40, 5.46, 26.11),
    (41, 346, 8.86, 15.68),
    (3, 290, 0.35, 3.0),
    (0, 2, 0.0, 65.76),
])
def test_wilson_bounds(spark, k, n, lo, hi):
    df = spark.createDataFrame([(k, n)], "k long, n long")
    low, up = wilson_bounds("k", "n")
    row = df.select(round_half(low, 2).alias("lo"), round_half(up, 2).alias("hi")).first()
    assert (row.lo, row.hi) == (lo, hi)


def test_wilson_properties(spark):
    rows = [(k, n) for n in (1, 7, 40, 346) for k in range(0, n + 1, max(1, n // 7))]
    df = spark.createDataFrame(rows, "k long, n long")
    low, up = wilson_bounds("k", "n")
    out = df.select("k", "n", low.alias("lo"), up.alias("hi"), pct("k", "n", None).alias("rate")).collect()
    for r in out:
        assert 0.0 <= r.lo <= r.rate + 1e-9 and r.rate <= r.hi + 1e-9 and r.hi <= 100.0
    widths = {r.n: r.hi - r.lo for r in out if r.k == 0}
    assert widths[1] >= widths[7] >= widths[40] >= widths[346]


def test_wilson_null_for_no_trials(spark):
    df = spark.createDataFrame([(0, 0)], "k long, n long")
    low, up = wilson_bounds("k", "n")
    assert df.select(low, up).first() == (None, None)


def test_verdict_and_zero_guard(spark):
    df = spark.createDataFrame([(12.0, 15.0, 10.0), (5.0, 9.0, 10.0), (8.0, 12.0, 10.0)], "lo double, hi double, b double")
    assert [r[0] for r in df.select(verdict("lo", "hi", "b")).collect()] == [WORSE, BETTER, SAME]
    z = spark.createDataFrame([(3, 0)], "a long, b long")
    assert z.select(pct("a", "b")).first()[0] is None
    assert z.select(round_half(F.lit(2.5), 0)).first()[0] == 3.0
