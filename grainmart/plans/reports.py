"""Report aggregates built on the facts and on the KPI results.

These are the figures a monthly delivery report quotes: distributions,
monthly series, top-k work lists, verdict counts and one-row comparisons.
Inputs are small KPI results or filtered facts; every global ordering
(rank, top-k) runs only after aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainmart.operators.joins import attach_scalars

from grainmart.functions.stats import money_sum, pct, ratio, round_half
from grainmart.plans.kpis import count_if, measured, sale_window
from grainmart.operators.reshape import pivot_top_n

# Months in which deliveries were unusually slow (first day of each month).
SPIKE_MONTHS = ("2017-11-01", "2018-02-01", "2018-03-01")


def _median(c: str) -> Column:
    return F.median(F.col(c)).cast("double")


# -- aggregates exported beside the KPI results ------------------------------

def delay_distribution(fct: DataFrame, lo: int = -40, hi: int = 40) -> DataFrame:
    return (measured(fct).where(F.col("delay_days").between(lo, hi))
            .groupBy("delay_days").agg(F.count(F.lit(1)).alias("n_orders")))


def late_rate_monthly(fct: DataFrame) -> DataFrame:
    return measured(fct).groupBy("purchase_month").agg(
        F.count(F.lit(1)).alias("n_orders"),
        count_if(F.col("is_late")).alias("n_late_orders"),
        _median("delay_days").alias("median_delay_days"),
        round_half(F.avg(F.col("review_score").cast("double")), 3).alias("mean_review_score"),
        count_if(F.col("has_review")).alias("n_reviewed_orders"),
    ).select("purchase_month", "n_orders", "n_late_orders", pct("n_late_orders", "n_orders").alias("late_rate_pct"),
             "median_delay_days", "mean_review_score", "n_reviewed_orders")


def payment_mix_monthly(fct: DataFrame) -> DataFrame:
    return (sale_window(fct).where(F.col("dominant_payment_type").isNotNull())
            .groupBy("purchase_month", "dominant_payment_type").agg(
                F.count(F.lit(1)).alias("n_orders"),
                money_sum("items_value").alias("items_value"),
                round_half(F.avg(F.col("max_installments").cast("double")), 2).alias("avg_max_installments")))


def delay_by_seller_state(fci: DataFrame, min_orders: int = 100) -> DataFrame:
    per_order = (measured(fci).where(F.col("seller_state").isNotNull())
                 .groupBy("seller_state", "order_id").agg(
                     F.count(F.lit(1)).alias("n_lines"),
                     F.max(F.col("is_late").cast("int")).alias("late"),
                     F.first("delay_days", ignorenulls=True).alias("delay_days"),
                     money_sum("item_price").alias("items_value")))
    return (per_order.groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("late").cast("bigint").alias("n_late_orders"),
        F.percentile("delay_days", 0.5, F.col("n_lines")).cast("double").alias("median_delay_days"),
        money_sum("items_value").alias("items_value"))
        .where(F.col("n_orders") >= min_orders)
        .select("seller_state", "n_orders", "n_late_orders", pct("n_late_orders", "n_orders").alias("late_rate_pct"),
                "median_delay_days", "items_value"))


def late_rate_state_monthly(fct: DataFrame, min_orders: int = 30) -> DataFrame:
    return (measured(fct).groupBy("customer_state", "purchase_month").agg(
        F.count(F.lit(1)).alias("n_orders"), count_if(F.col("is_late")).alias("n_late_orders"))
        .where(F.col("n_orders") >= min_orders)
        .select("customer_state", "purchase_month", "n_orders", "n_late_orders",
                pct("n_late_orders", "n_orders").alias("late_rate_pct")))


# -- dashboard figures -------------------------------------------------------

def headline_tiles(fct: DataFrame, sales: DataFrame, punctuality: DataFrame, coverage: DataFrame,
                   cohorts: DataFrame) -> DataFrame:
    s = sales.agg(F.sum("items_value").cast("decimal(32,2)").alias("items_value"),
                  F.sum("n_orders").alias("n_sale_orders"))
    m = measured(fct).agg(F.count(F.lit(1)).alias("n_measured_orders"),
                          count_if(F.col("is_late")).alias("n_late_orders"),
                          F.median("delay_days").cast("double").alias("median_delay_days"))
    p = punctuality.agg(round_half(F.try_divide(F.sum(F.col("mean_review_score") * F.col("n_orders")),
                                                F.sum("n_orders").cast("double")), 2).alias("mean_review_score"))
    c = coverage.agg(pct(F.sum("n_reviewed"), F.sum("n_sale_eligible_orders")).alias("review_coverage_pct"))
    r = cohorts.where(F.col("is_complete")).agg(
        F.coalesce(F.sum("n_new_customers"), F.lit(0)).cast("bigint").alias("n_repeat_base"),
        F.coalesce(F.sum("n_repeated_within_90d"), F.lit(0)).cast("bigint").alias("n_repeated"))
    one = attach_scalars(attach_scalars(attach_scalars(attach_scalars(s, m), p), c), r)
    return one.select(
        "items_value", "n_sale_orders", "n_measured_orders", "n_late_orders",
        pct("n_late_orders", "n_measured_orders").alias("late_rate_pct"), "median_delay_days",
        "mean_review_score", "review_coverage_pct", "n_repeat_base", "n_repeated",
        pct("n_repeated", "n_repeat_base").alias("repeat_rate_90d_pct"))


def orders_per_person_buckets(customer_orders: DataFrame) -> DataFrame:
    n = F.col("orders_per_customer")
    bucket = F.when(n <= 3, n.cast("string")).otherwise(F.lit("4+"))
    return customer_orders.groupBy(bucket.alias("bucket")).agg(
        F.sum("n_customers").alias("n_customers"),
        F.sum("pct_of_customers").alias("pct_of_customers"),
        F.sum("pct_of_orders").alias("pct_of_orders"),
        F.sum("pct_of_items_value").alias("pct_of_items_value"))


def payment_mix_top2(payment_mix: DataFrame, n: int = 2, other: str = "other methods") -> DataFrame:
    return pivot_top_n(payment_mix, "purchase_month", "dominant_payment_type", "n_orders", n, other,
                       series="series")


def late_rate_ci_series(state_ci: DataFrame, state_monthly: DataFrame) -> DataFrame:
    months = state_monthly.groupBy("customer_state").agg(
        F.sort_array(F.collect_list(F.struct(
            "purchase_month", "late_rate_pct", "n_orders", "n_late_orders"))).alias("months"))
    joined = state_ci.alias("c").join(
        months.alias("m"), F.col("c.customer_state").eqNullSafe(F.col("m.customer_state")), "left")
    empty = F.array().cast("array<struct<purchase_month:date,late_rate_pct:double,n_orders:bigint,"
                           "n_late_orders:bigint>>")
    return joined.select(
        F.col("c.customer_state").alias("customer_state"), "late_rate_pct", "c.n_orders", "c.n_late_orders",
        "ci_lower_pct", "ci_upper_pct", "verdict",
        (F.col("ci_upper_pct") - F.col("late_rate_pct")).alias("arm_up"),
        (F.col("late_rate_pct") - F.col("ci_lower_pct")).alias("arm_down"),
        F.coalesce(F.col("m.months"), empty).alias("months"))


def window_vs_boundary_months(fct: DataFrame) -> DataFrame:
    window = F.when(F.col("in_analysis_window"), F.lit("inside 2017-01..2018-08")).otherwise(F.lit("boundary months"))
    return fct.where(F.col("is_sale_eligible")).groupBy(window.alias("window")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.min("purchase_month").alias("first_month"),
        F.max("purchase_month").alias("last_month"))


FIRST_LAST_METRICS = [("orders", "n_orders"), ("items_value", "items_value"), ("aov", "aov"),
                      ("avg_item_price", "avg_item_price"), ("freight_pct_of_items", "freight_pct_of_items")]


def first_vs_last_month(sales: DataFrame) -> DataFrame:
    cols = [c for _, c in FIRST_LAST_METRICS]
    ends = sales.where(F.col("purchase_month").isNotNull()).agg(
        F.min_by(F.struct(*cols), "purchase_month").alias("f"), F.min("purchase_month").alias("first_month"),
        F.max_by(F.struct(*cols), "purchase_month").alias("l"), F.max("purchase_month").alias("last_month"))
    rows = F.array(*[F.struct(F.lit(label).alias("metric"), F.col(f"f.{c}").cast("double").alias("first_value"),
                              F.col(f"l.{c}").cast("double").alias("last_value"))
                     for label, c in FIRST_LAST_METRICS])
    return (ends.where(F.col("first_month").isNotNull())
            .select("first_month", "last_month", F.inline(rows))
            .select("metric", "first_month", "first_value", "last_month", "last_value"))


def measurability_funnel(fct: DataFrame) -> DataFrame:
    delivered = F.col("order_status") == "delivered"
    return fct.agg(
        F.count(F.lit(1)).alias("all_orders"),
        count_if(F.col("is_sale_eligible")).alias("sale_eligible"),
        count_if(delivered).alias("delivered"),
        count_if(F.col("has_delivery_measurement")).alias("measurable"),
        count_if(delivered & ~F.col("has_delivery_measurement")).alias("delivered_but_unmeasurable"))


def delay_summary(fct: DataFrame) -> DataFrame:
    return measured(fct).agg(
        F.count(F.lit(1)).alias("n_measurable"),
        count_if(F.col("is_late")).alias("n_late"),
        F.median("delay_days").cast("double").alias("median_delay_days"),
        F.percentile("delay_days", 0.9).alias("p90_delay_days"),
        F.percentile("delay_days", 0.99).alias("p99_delay_days"),
        F.max("delay_days").alias("max_delay_days"),
        F.median("delivery_days").cast("double").alias("median_delivery_days"),
    ).select("n_measurable", "n_late", pct("n_late", "n_measurable").alias("late_rate_pct"),
             "median_delay_days", "p90_delay_days", "p99_delay_days", "max_delay_days", "median_delivery_days")


def top_k(df: DataFrame, k: int, order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """The first k rows under ``order`` with a 1-based ``rank``; the input is an aggregate."""
    w = Window.orderBy(*order)
    return (df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(F.col("rank").cast("int").alias("rank"), *columns))


def top_categories_by_volume(category_priority: DataFrame, k: int = 10) -> DataFrame:
    return top_k(category_priority, k, [F.col("n_orders").desc(), F.col("category").asc_nulls_last()],
                 ["category", "n_orders", "n_late_orders", "late_rate_pct", "rate_gap_pp", "excess_late_orders"])


def top_states_by_excess(state_priority: DataFrame, k: int = 8) -> DataFrame:
    return top_k(state_priority, k,
                 [F.col("excess_late_orders").desc_nulls_last(), F.col("customer_state").asc_nulls_last()],
                 ["customer_state", "n_orders", "late_rate_pct", "rate_gap_pp", "excess_late_orders",
                  "n_reviewed_orders", "mean_review_score"])


def top_states_by_late_rate(state_priority: DataFrame, k: int = 8) -> DataFrame:
    return top_k(state_priority, k,
                 [F.col("late_rate_pct").desc_nulls_last(), F.col("customer_state").asc_nulls_last()],
                 ["customer_state", "n_orders", "late_rate_pct", "excess_late_orders"])


def state_speed_bands(state_priority: DataFrame, cut: float = 12.0) -> DataFrame:
    cut_label = f"{cut:g}"
    band = F.when(F.col("late_rate_pct") >= cut, F.lit(f"states at or above {cut_label}%")) \
        .otherwise(F.lit(f"states below {cut_label}%"))
    return state_priority.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("n_states"), F.sum("n_orders").alias("n_orders"),
        round_half(F.avg("median_handover_days"), 2).alias("avg_median_handover_days"),
        round_half(F.avg("median_delivery_days"), 2).alias("avg_median_delivery_days"),
        round_half(F.avg("median_promised_days"), 2).alias("avg_median_promised_days"))


def multi_seller_comparison(fct: DataFrame) -> DataFrame:
    kind = F.when(F.col("is_multi_seller"), F.lit("multi-seller")).otherwise(F.lit("single-seller"))
    return measured(fct).groupBy(kind.alias("order_type")).agg(
        F.count(F.lit(1)).alias("n_orders"), count_if(F.col("has_review")).alias("n_reviewed"),
        round_half(F.avg(F.col("review_score").cast("double")), 3).alias("mean_review_score"),
        count_if(F.col("is_late")).alias("_late"),
    ).select("order_type", "n_orders", "n_reviewed", "mean_review_score", pct("_late", "n_orders").alias("late_rate_pct"))


def _in_spike(months: Sequence[str]) -> Column:
    return F.coalesce(F.col("purchase_month").isin(*[F.lit(m).cast("date") for m in months]), F.lit(False))


def spike_months_comparison(fct: DataFrame, months: Sequence[str] = SPIKE_MONTHS) -> DataFrame:
    spike, late = _in_spike(months), F.coalesce(F.col("is_late"), F.lit(False))
    return measured(fct).agg(
        F.count_if(spike).alias("spike_orders"), F.count_if(spike & late).alias("spike_late"),
        F.count_if(~spike).alias("other_orders"), F.count_if(~spike & late).alias("other_late"),
    ).select("spike_orders", "spike_late", "other_orders", "other_late",
             pct("spike_late", "spike_orders").alias("spike_late_rate_pct"),
             pct("other_late", "other_orders").alias("other_late_rate_pct"),
             pct(F.col("spike_late"), F.col("spike_late") + F.col("other_late"), 1).alias("spike_share_of_late_pct"))


def spike_months_lead_times(fct: DataFrame, months: Sequence[str] = SPIKE_MONTHS) -> DataFrame:
    period = F.when(_in_spike(months), F.lit("spike")).otherwise(F.lit("rest"))
    return measured(fct).groupBy(period.alias("period")).agg(
        F.count(F.lit(1)).alias("n_orders"), _median("delivery_days").alias("median_delivery_days"),
        _median("handover_days").alias("median_handover_days"),
        _median("promised_days").alias("median_promised_days"))


def volume_late_rate_correlation(fct: DataFrame) -> DataFrame:
    monthly = measured(fct).groupBy("purchase_month").agg(
        F.count(F.lit(1)).cast("double").alias("volume"),
        ratio(100.0 * count_if(F.col("is_late")), F.count(F.lit(1))).alias("rate"))
    return monthly.agg(F.count(F.lit(1)).alias("n_months"),
                       F.when(F.count(F.lit(1)) >= 2, F.corr("volume", "rate")).alias("r")) \
        .select("n_months", F.when(F.isnan("r"), None).otherwise(F.col("r")).alias("r"))


def category_spread_at_volume(category_priority: DataFrame, min_orders: int = 1000) -> DataFrame:
    return category_priority.where(F.col("n_orders") >= min_orders).agg(
        F.count(F.lit(1)).alias("n_categories"), F.min("rate_gap_pp").alias("min_gap_pp"),
        F.max("rate_gap_pp").alias("max_gap_pp"), F.min("late_rate_pct").alias("min_late_rate_pct"),
        F.max("late_rate_pct").alias("max_late_rate_pct"))


def late_share_of_low_scores(fct: DataFrame) -> DataFrame:
    low = F.coalesce(F.col("review_score") <= 2, F.lit(False))
    return measured(fct).agg(F.count_if(low).alias("n_low"),
                             F.count_if(low & F.coalesce(F.col("is_late"), F.lit(False))).alias("n_low_late")) \
        .select("n_low", "n_low_late", pct("n_low_late", "n_low", 1).alias("pct_low_on_late"))


def top5_state_concentration(state_priority: DataFrame, k: int = 5) -> DataFrame:
    w = Window.orderBy(F.col("excess_late_orders").desc_nulls_last(), F.col("customer_state").asc_nulls_last())
    ranked = state_priority.withColumn("_rank", F.row_number().over(w))
    top = F.col("_rank") <= k
    return ranked.agg(
        F.sum(F.when(top, F.col("n_orders")).otherwise(0)).cast("bigint").alias("top_orders"),
        F.sum(F.when(top, F.col("n_late_orders")).otherwise(0)).cast("bigint").alias("top_late"),
        F.coalesce(F.sum("n_orders"), F.lit(0)).cast("bigint").alias("all_orders"),
        F.coalesce(F.sum("n_late_orders"), F.lit(0)).cast("bigint").alias("all_late"),
    ).select("top_orders", "top_late", "all_orders", "all_late",
             pct("top_orders", "all_orders", 1).alias("pct_orders_top"),
             pct("top_late", "all_late", 1).alias("pct_late_top"))


def late_order_value(fct: DataFrame) -> DataFrame:
    return measured(fct).agg(
        money_sum(F.when(F.col("is_late"), F.col("items_value"))).alias("items_value_late"),
        money_sum("items_value").alias("items_value_all"),
    ).select("items_value_late", "items_value_all", pct("items_value_late", "items_value_all").alias("pct_value_late"))


def verdict_counts(ci: DataFrame, count_name: str) -> DataFrame:
    return ci.groupBy("verdict").agg(F.count(F.lit(1)).alias(count_name),
                                     F.sum("n_orders").alias("n_orders"),
                                     F.sum("n_late_orders").cast("bigint").alias("n_late_orders"))


def censored_cohorts(cohorts: DataFrame) -> DataFrame:
    return cohorts.where(~F.col("is_complete")).select(
        "cohort_month", "n_new_customers", "n_repeated_within_90d", "repeat_rate_90d_pct")


def report_chart_data(result: Callable[[str], DataFrame], min_cohort: int = 100) -> DataFrame:
    """Points of all report figures, each with the size of its group.

    ``result`` gives a finished KPI result by name. Cohorts under ``min_cohort``
    people are left out, as their rates say little.
    """
    month = F.date_format("purchase_month", "yyyy-MM")
    bucket = F.regexp_replace("delay_bucket", r"^\d+\. ", "")

    def points(figure: str, source: DataFrame, label: Column, value: str, n: str = "n_orders", series: Column | None = None,
               bounds: bool = False) -> DataFrame:
        edges = [(F.col(f"ci_{x}_pct") if bounds else F.lit(None)).cast("double").alias(x) for x in ("lower", "upper")]
        return source.select(F.lit(figure).alias("figure"), (F.lit(value) if series is None else series).alias("series"),
                             label.cast("string").alias("label"), F.col(value).cast("double").alias("value"), *edges,
                             F.col(n).cast("bigint").alias("n"))

    sales, categories = result("kpi_sales_monthly"), result("kpi_category_priority")
    cohorts = result("kpi_cohort_retention_90d").where((F.col("n_new_customers") >= min_cohort) & F.col("cohort_month").isNotNull())
    complete = F.when(F.col("is_complete"), "complete").otherwise("censored")
    return reduce(DataFrame.unionByName, [
        points("sales", sales, month, "items_value"),
        points("order_value", sales, month, "aov"),
        points("order_value", sales, month, "avg_item_price"),
        points("states", result("kpi_state_priority"), F.col("customer_state"), "late_rate_pct"),
        points("delays", result("delay_distribution"), F.col("delay_days"), "n_orders"),
        points("reviews", result("kpi_reviews_by_delay_bucket"), bucket, "pct_1_2_star"),
        points("categories", categories, F.col("category"), "late_rate_pct"),
        points("categories", categories, F.col("category"), "items_value"),
        points("late_months", result("late_rate_monthly"), month, "late_rate_pct"),
        points("state_intervals", result("kpi_state_late_rate_ci"), F.col("customer_state"), "late_rate_pct", bounds=True),
        points("cohorts", cohorts, F.date_format("cohort_month", "yyyy-MM"), "repeat_rate_90d_pct", "n_new_customers", complete, True),
    ])
