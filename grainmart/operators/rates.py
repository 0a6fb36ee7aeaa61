"""Rates with Wilson intervals, benchmark verdicts and repeat-within-window cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grainmart.operators.joins import attach_scalars

from grainmart.functions.stats import Z_95, pct, round_half, verdict, wilson_bounds


def national_rate(df: DataFrame, flag: str) -> DataFrame:
    """One row: ``benchmark`` = 100 * rows with ``flag`` / rows (unrounded)."""
    return df.agg(F.try_divide(100.0 * F.count_if(F.coalesce(F.col(flag), F.lit(False))).cast("double"),
                               F.count(F.lit(1)).cast("double")).alias("benchmark"))


def rate_with_ci(counts: DataFrame, benchmark: DataFrame, key: str, successes: str = "n_late_orders",
                 trials: str = "n_orders", rate_name: str = "late_rate_pct", z: float = Z_95,
                 round_bounds_first: bool = True) -> DataFrame:
    """Rate per group with a Wilson interval and a verdict against a one-row benchmark.

    ``round_bounds_first`` compares the benchmark with the bounds rounded to
    two places (and takes the width from the rounded bounds); otherwise the
    unrounded bounds decide and the width is rounded after subtraction.
    """
    lower, upper = wilson_bounds(successes, trials, z)
    with_bounds = attach_scalars(counts, benchmark).select(
        "*", lower.alias("_lo"), upper.alias("_hi"))
    lo_r, hi_r = round_half("_lo", 2), round_half("_hi", 2)
    if round_bounds_first:
        width = round_half(hi_r - lo_r, 2)
        decided = verdict(lo_r, hi_r, "benchmark")
    else:
        width = round_half(F.col("_hi") - F.col("_lo"), 2)
        decided = verdict("_lo", "_hi", "benchmark")
    return with_bounds.select(
        key, trials, successes, pct(successes, trials).alias(rate_name),
        lo_r.alias("ci_lower_pct"), hi_r.alias("ci_upper_pct"), width.alias("ci_width_pp"),
        round_half("benchmark", 2).alias("national_rate_pct"), decided.alias("verdict"))


def first_two(events: DataFrame, person: str, ts: str) -> DataFrame:
    """Per person, the two earliest distinct instants: ``first_at`` and ``second_at``. NULL persons form one person.

    Spark keeps only the rows of these instants in every partition before it shuffles
    them, so it doesn't matter how many events a person has.
    """
    place = F.dense_rank().over(Window.partitionBy(person).orderBy(F.col(ts).asc_nulls_last()))
    early = events.select(person, ts).withColumn("place", place).where(F.col("place") <= 2)
    return early.groupBy(person).agg(F.min(ts).alias("first_at"), F.max(F.when(F.col("place") == 2, F.col(ts))).alias("second_at"))


def cohort_repeat_within(events: DataFrame, person: str, ts: str, days: int = 90,
                         z: float = Z_95) -> DataFrame:
    """New people per first-purchase month and how many bought again within ``days``, with Wilson bounds.

    A repeat is an event strictly after the person's first instant and at most
    ``days`` later. A month is complete if the events reach ``days`` past its end.
    """
    again = F.col("second_at") <= F.col("first_at") + F.expr(f"INTERVAL {int(days)} DAYS")
    cohorts = first_two(events, person, ts).groupBy(F.trunc(F.to_date("first_at"), "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("n_new_customers"), F.count_if(again).alias("n_repeated_within_90d"))
    lower, upper = wilson_bounds("n_repeated_within_90d", "n_new_customers", z)
    complete_at = F.date_add(F.add_months("cohort_month", 1), int(days)).cast("timestamp_ntz")
    return attach_scalars(cohorts, events.agg(F.max(ts).alias("_last"))).select(
        "cohort_month", "n_new_customers", "n_repeated_within_90d",
        pct("n_repeated_within_90d", "n_new_customers").alias("repeat_rate_90d_pct"),
        round_half(lower, 2).alias("ci_lower_pct"), round_half(upper, 2).alias("ci_upper_pct"),
        (complete_at <= F.col("_last")).alias("is_complete"))
