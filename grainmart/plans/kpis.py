"""KPI results over the order and item-line facts.

Every result states its group size in an ``n_*`` column; ``DEFINITIONS`` states
filters and denominators. Rates are computed from counts, never
averaged; percentiles are exact unless a function says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainmart.functions.stats import mean_money, money_sum, pct, round_half
from grainmart.operators.joins import attach_scalars
from grainmart.operators.rates import cohort_repeat_within, national_rate, rate_with_ci
from grainmart.plans.orders import in_window


def measured(fct: DataFrame) -> DataFrame:
    """Orders whose delay can be measured, purchased inside the analysis window."""
    return fct.where(F.col("has_delivery_measurement") & in_window())


def sale_window(fct: DataFrame) -> DataFrame:
    """Sale-eligible orders purchased inside the analysis window."""
    return fct.where(F.col("is_sale_eligible") & in_window())


def count_if(c: Column) -> Column:
    return F.count_if(F.coalesce(c, F.lit(False)))


def _mean(c: str, digits: int) -> Column:
    return round_half(F.avg(F.col(c).cast("double")), digits)


def _median(c: str) -> Column:
    return F.median(F.col(c)).cast("double")


IN_SALES = "is_sale_eligible AND in_analysis_window"
IN_DELIVERIES = "has_delivery_measurement AND in_analysis_window"
REVIEWED = "has_review AND in_analysis_window"
#: What each KPI means: name, definition, formula, filter over ``fct_orders``, denominator, and caveat.
#: A caveat can quote a count of the audits, named in braces.
DEFINITIONS = [
    ("items_value", "Price of all lines sold", "sum(items_value)", IN_SALES, "none: a total", "Freight is not part of it."),
    ("freight_value", "Freight charged for all lines sold", "sum(freight_value)", IN_SALES, "none: a total", "It is what buyers paid, not what carriers charged."),
    ("payments_value", "Everything that buyers paid", "sum(payments_value)", IN_SALES, "none: a total",
     "Interest and vouchers keep it apart from items plus freight."),
    ("active_customers", "People who bought", "count(DISTINCT customer_unique_id)", IN_SALES, "none: a count",
     "People are told apart by customer_unique_id; {repeat customers} people have several buyer records."),
    ("review_coverage", "Share of orders with a review score", "100 * count_if(has_review) / count(*)", IN_SALES, "all orders of the filter",
     "Only an order's latest review counts."),
    ("aov", "Average item value of an order", "sum(items_value) / count(*)", f"{IN_SALES} AND items_value IS NOT NULL", "orders with a priced line",
     "{orders without any item} orders have no line and are left out."),
    ("late_rate", "Share of deliveries after the promised day", "100 * count_if(is_late) / count(*)", IN_DELIVERIES, "orders whose delay can be measured",
     "{delivered orders missing a delivery date} delivered orders have no delivery date and are left out."),
    ("delay_days", "Days from the promised to the actual delivery day", "median(delay_days)", IN_DELIVERIES, "orders whose delay can be measured",
     "Early deliveries count as negative days."),
    ("mean_review_score", "Mean review score from 1 to 5", "avg(review_score)", REVIEWED, "orders with a review score",
     "{orders carrying more than one review} orders have several reviews, of which the latest counts."),
    ("pct_low_score", "Share of reviewed orders with one or two stars", "100 * count_if(review_score <= 2) / count(*)", REVIEWED, "orders with a review score",
     "A low score can be about the product, the seller or the delivery."),
]


def kpi_definitions(references: DataFrame, rules: DataFrame) -> DataFrame:
    """What every KPI means. ``references`` and ``rules`` are the audits whose counts the caveats quote."""
    counts = references.select(F.col("relationship").alias("audited"), F.col("n_orphans").alias("n")).unionByName(
        rules.select(F.col("rule").alias("audited"), F.col("n_rows").alias("n")))
    columns = "kpi string, definition string, formula string, filter_applied string, denominator string, caveat string"
    known = rules.sparkSession.createDataFrame(DEFINITIONS, columns).withColumn("audited", F.nullif(F.regexp_extract("caveat", r"\{(.+)\}", 1), F.lit("")))
    caveat = F.coalesce(F.replace("caveat", F.concat(F.lit("{"), "audited", F.lit("}")), F.col("n").cast("string")), "caveat")
    return known.join(counts, "audited", "left").select("kpi", "definition", "formula", "filter_applied", "denominator", caveat.alias("caveat"))


def kpi_sales_monthly(fct: DataFrame) -> DataFrame:
    """Monthly orders, buyers and money."""
    with_items = F.col("items_value").isNotNull()
    agg = sale_window(fct).groupBy("purchase_month").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_distinct("customer_unique_id").alias("n_customers"),
        F.count_if(~with_items).alias("n_orders_without_items"),
        F.count_if(with_items).alias("_n_with_items"),
        money_sum("items_value").alias("items_value"),
        money_sum("freight_value").alias("freight_value"),
        money_sum("items_plus_freight", 23).alias("items_plus_freight"),
        money_sum("payments_value").alias("payments_value"),
        F.sum("n_items").alias("n_item_lines"),
    )
    return agg.select(
        "purchase_month", "n_orders", "n_customers", "n_orders_without_items", "items_value", "freight_value",
        "items_plus_freight", "payments_value", "n_item_lines",
        round_half(F.try_divide(F.col("items_value").cast("double"), F.col("_n_with_items").cast("double")), 2)
        .alias("aov"),
        round_half(F.try_divide(F.col("items_value").cast("double"), F.col("n_item_lines").cast("double")), 2)
        .alias("avg_item_price"),
        pct("freight_value", "items_value").alias("freight_pct_of_items"),
    )


def kpi_delay_by_state(fct: DataFrame) -> DataFrame:
    """Delivery delay and lead times by customer state."""
    return measured(fct).groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("n_orders"),
        count_if(F.col("is_late")).alias("n_late_orders"),
        _median("delay_days").alias("median_delay_days"),
        round_half(F.percentile("delay_days", 0.9), 1).alias("p90_delay_days"),
        _median("delivery_days").alias("median_delivery_days"),
        _median("promised_days").alias("median_promised_days"),
        _median("handover_days").alias("median_handover_days"),
        money_sum("items_value").alias("items_value"),
        _mean("review_score", 3).alias("mean_review_score"),
        count_if(F.col("has_review")).alias("n_reviewed_orders"),
    ).select(
        "customer_state", "n_orders", "n_late_orders", pct("n_late_orders", "n_orders").alias("late_rate_pct"),
        "median_delay_days", "p90_delay_days", "median_delivery_days", "median_promised_days",
        "median_handover_days", "items_value", "mean_review_score", "n_reviewed_orders",
    )


def _orders_per_group(fci: DataFrame, group: str, where: Column | None = None) -> DataFrame:
    """Collapse measured lines to one row per (group, order), keeping line counts and sums.

    The late flag and the delay are constant within an order, so distinct
    order counts become plain counts and per-line percentiles become
    percentiles weighted by the number of lines.
    """
    lines = measured(fci)
    if where is not None:
        lines = lines.where(where)
    return lines.groupBy(group, "order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max(F.col("is_late").cast("int")).alias("late"),
        F.first("delay_days", ignorenulls=True).alias("delay_days"),
        F.first("delivery_days", ignorenulls=True).alias("delivery_days"),
        money_sum("item_price").alias("items_value"),
        F.count("item_price").alias("n_priced_lines"),
        count_if(F.col("is_interstate")).alias("n_interstate"),
    )


def kpi_delay_by_category(fci: DataFrame, min_orders: int = 100) -> DataFrame:
    """Delivery delay by product category."""
    per_order = _orders_per_group(fci, "category")
    agg = per_order.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("late").alias("n_late_orders"),
        F.percentile("delay_days", 0.5, F.col("n_lines")).alias("median_delay_days"),
        round_half(F.percentile("delay_days", 0.9, F.col("n_lines")), 1).alias("p90_delay_days"),
        F.percentile("delivery_days", 0.5, F.col("n_lines")).alias("median_delivery_days"),
        money_sum("items_value").alias("items_value"),
        money_sum(F.when(F.col("late") == 1, F.col("items_value"))).alias("items_value_late_orders"),
        F.sum("n_priced_lines").alias("_n_priced"),
        F.sum("n_lines").alias("_n_lines"),
        F.sum("n_interstate").alias("_n_interstate"),
    ).where(F.col("n_orders") >= min_orders)
    return agg.select(
        "category", "n_orders", F.col("n_late_orders").cast("bigint").alias("n_late_orders"),
        pct("n_late_orders", "n_orders").alias("late_rate_pct"),
        F.col("median_delay_days").cast("double").alias("median_delay_days"), "p90_delay_days",
        F.col("median_delivery_days").cast("double").alias("median_delivery_days"),
        "items_value", "items_value_late_orders",
        round_half(F.try_divide(F.col("items_value").cast("double"), F.col("_n_priced").cast("double")), 2)
        .alias("avg_item_price"),
        pct("_n_interstate", "_n_lines", 1).alias("interstate_pct"),
    )


def kpi_review_coverage(fct: DataFrame) -> DataFrame:
    """Monthly share of orders with a review."""
    return sale_window(fct).groupBy("purchase_month").agg(
        F.count(F.lit(1)).alias("n_sale_eligible_orders"),
        count_if(F.col("has_review")).alias("n_reviewed"),
        _mean("review_score", 3).alias("mean_review_score"),
    ).select("purchase_month", "n_sale_eligible_orders", "n_reviewed",
             pct("n_reviewed", "n_sale_eligible_orders").alias("review_coverage_pct"), "mean_review_score")


def kpi_reviews_by_punctuality(fct: DataFrame) -> DataFrame:
    """Review scores of late and punctual orders."""
    score = F.col("review_score")
    return (measured(fct).where(F.col("has_review"))
            .groupBy(F.when(F.col("is_late"), F.lit("late")).otherwise(F.lit("on time")).alias("delivery_outcome"))
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 _mean("review_score", 3).alias("mean_review_score"),
                 _median("review_score").alias("median_review_score"),
                 count_if(score <= 2).alias("n_low_scores"),
                 count_if(score == 5).alias("n_five_star"),
                 count_if(F.col("review_has_comment")).alias("_n_comment"))
            .select("delivery_outcome", "n_orders", "mean_review_score", "median_review_score", "n_low_scores",
                    pct("n_low_scores", "n_orders").alias("pct_1_2_star"), "n_five_star",
                    pct("n_five_star", "n_orders").alias("pct_5_star"),
                    pct("_n_comment", "n_orders").alias("pct_with_comment")))


# Seven delay buckets: (label, inclusive upper bound of delay_days); the last catches the rest.
DELAY_BUCKETS = [
    ("1. early by 8+ days", -8),
    ("2. early by 1-7 days", -1),
    ("3. on the promised day", 0),
    ("4. late 1-3 days", 3),
    ("5. late 4-7 days", 7),
    ("6. late 8-15 days", 15),
    ("7. late 16+ days", None),
]


def delay_bucket(c: str = "delay_days") -> Column:
    expr = None
    for label, upper in DELAY_BUCKETS:
        if upper is None:
            return expr.otherwise(F.lit(label))
        cond = F.col(c) <= upper
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def kpi_reviews_by_delay_bucket(fct: DataFrame) -> DataFrame:
    """Review scores by days early or late."""
    rows = measured(fct).where(F.col("has_review"))
    agg = rows.groupBy(delay_bucket().alias("delay_bucket")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        _mean("review_score", 3).alias("mean_review_score"),
        count_if(F.col("review_score") <= 2).alias("n_low_scores"),
        count_if(F.col("review_has_comment")).alias("_n_comment"),
    )
    # The total is one row; the bucket result has at most seven rows.
    total = agg.agg(F.sum("n_orders").alias("_total"))
    return attach_scalars(agg, total).select(
        "delay_bucket", "n_orders", pct("n_orders", "_total").alias("pct_of_reviewed_orders"),
        "mean_review_score", "n_low_scores", pct("n_low_scores", "n_orders").alias("pct_1_2_star"),
        pct("_n_comment", "n_orders").alias("pct_with_comment"))


def _with_benchmark(df: DataFrame, fct: DataFrame) -> DataFrame:
    return attach_scalars(df, national_rate(measured(fct), "is_late").select("benchmark"))


def kpi_category_priority(by_category: DataFrame, fct: DataFrame) -> DataFrame:
    """Product categories by late orders beyond the national rate."""
    b = F.col("benchmark")
    return _with_benchmark(by_category, fct).select(
        "category", "n_orders", "n_late_orders", "late_rate_pct",
        round_half(b, 2).alias("benchmark_late_rate_pct"),
        round_half(F.col("late_rate_pct") - b, 2).alias("rate_gap_pp"),
        round_half(F.col("n_late_orders") - F.col("n_orders") * b / 100.0, 0).alias("excess_late_orders"),
        "median_delay_days", "p90_delay_days", "items_value", "items_value_late_orders",
        pct("items_value_late_orders", "items_value").alias("pct_items_value_in_late_orders"),
        "interstate_pct",
    )


def kpi_state_priority(by_state: DataFrame, fct: DataFrame) -> DataFrame:
    """Customer states by late orders beyond the national rate."""
    b = F.col("benchmark")
    return _with_benchmark(by_state, fct).select(
        "customer_state", "n_orders", "n_late_orders", "late_rate_pct",
        round_half(F.col("late_rate_pct") - b, 2).alias("rate_gap_pp"),
        round_half(F.col("n_late_orders") - F.col("n_orders") * b / 100.0, 0).alias("excess_late_orders"),
        "median_delivery_days", "median_promised_days", "median_handover_days", "mean_review_score",
        "n_reviewed_orders", "items_value",
    )


def kpi_state_late_rate_ci(fct: DataFrame) -> DataFrame:
    """Late rate by customer state, with its uncertainty."""
    m = measured(fct)
    counts = m.groupBy("customer_state").agg(F.count(F.lit(1)).alias("n_orders"),
                                              count_if(F.col("is_late")).alias("n_late_orders"))
    return rate_with_ci(counts, national_rate(m, "is_late"), key="customer_state", round_bounds_first=True)


def kpi_category_late_rate_ci(by_category: DataFrame, fct: DataFrame) -> DataFrame:
    """Late rate by product category, with its uncertainty."""
    return rate_with_ci(by_category.select("category", "n_orders", "n_late_orders"), national_rate(measured(fct), "is_late"),
                        key="category", round_bounds_first=False)


def kpi_customer_orders(fct: DataFrame) -> DataFrame:
    """People by how often they bought."""
    per_person = fct.where(F.col("is_sale_eligible")).groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("items_value").alias("lifetime"))
    hist = per_person.groupBy(F.col("n").alias("orders_per_customer")).agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum("n").alias("n_orders"),
        F.sum("lifetime").alias("items_value"),
        F.count("lifetime").alias("_n_valued"),
    )
    totals = hist.agg(F.sum("n_customers").alias("_people"), F.sum("n_orders").alias("_orders"),
                      F.sum("items_value").alias("_value"))
    return attach_scalars(hist, totals).select(
        "orders_per_customer", "n_customers", pct("n_customers", "_people", 3).alias("pct_of_customers"),
        "n_orders", pct("n_orders", "_orders").alias("pct_of_orders"),
        F.col("items_value").cast("decimal(22,2)").alias("items_value"),
        pct("items_value", "_value").alias("pct_of_items_value"),
        mean_money("items_value", "_n_valued").alias("avg_lifetime_items_value"),
    )


def kpi_cohort_retention_90d(fct: DataFrame, days: int = 90) -> DataFrame:
    """New customers who buy again within 90 days."""
    eligible = fct.where(F.col("is_sale_eligible")).select("customer_unique_id", "purchased_at")
    return cohort_repeat_within(eligible, "customer_unique_id", "purchased_at", days)
