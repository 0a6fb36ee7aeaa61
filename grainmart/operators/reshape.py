"""Reshaping operators: fold minor series into 'other', complete a month grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_top_n(df: DataFrame, row: str, col: str, value: str, n: int = 2, other: str = "other",
                series: str = "series") -> DataFrame:
    """Long-format pivot keeping the n largest ``col`` values by total ``value``.

    Every other ``col`` value, and a NULL one, is folded into ``other``
    (absent when there are at most n values and no NULL). Each ``row`` gets one output row per series, 0 when the
    series has nothing in that row. The ranking is a distributed top-k over
    the per-series totals (ties by name); only the n + 1 leading names reach
    the driver, to lay out the grid and label the series.
    """
    totals = df.groupBy(col).agg(F.sum(value).alias("_total"))
    top = [r[0] for r in totals.where(F.col(col).isNotNull())
           .orderBy(F.col("_total").desc_nulls_last(), F.col(col)).limit(n + 1).select(col).collect()]
    kept = top[:n]
    has_null = df.where(F.col(col).isNull()).limit(1).count() > 0
    names = kept + ([other] if len(top) > n or has_null else [])
    # A NULL series value is never named: isin gives NULL for it, so it folds into ``other``.
    label = F.when(F.col(col).isin(*kept), F.col(col)).otherwise(F.lit(other))
    sums = df.groupBy(row, label.alias(series)).agg(F.sum(value).alias("_v"))
    grid = df.select(row).distinct().select(row, F.explode(F.array(*[F.lit(s) for s in names])).alias(series))
    return (grid.join(sums, [row, series], "left")
            .select(row, series, F.coalesce(F.col("_v"), F.lit(0)).cast("bigint").alias(value)))
