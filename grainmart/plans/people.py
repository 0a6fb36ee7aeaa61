"""What people buy, pay and write, order by order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainmart.functions.stats import money_sum, pct
from grainmart.operators.joins import attach_scalars
from grainmart.plans.delivery import medians_with_null_key, with_medians
from grainmart.plans.kpis import measured, sale_window


def person_lifetime_value(fct: DataFrame) -> DataFrame:
    """Every person with their eligible orders, item value, and first and last purchase."""
    return fct.where(F.col("is_sale_eligible")).groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("n_orders"), money_sum("items_value").alias("lifetime_items_value"),
        F.min("purchased_at").alias("first_purchase_at"), F.max("purchased_at").alias("last_purchase_at"))


def payment_approval_lag(fct: DataFrame) -> DataFrame:
    """Hours from purchase to approval by the order's dominant payment type; early approvals keep their negative lag."""
    seconds = F.timestamp_diff("SECOND", F.col("purchased_at"), F.col("approved_at"))
    orders = sale_window(fct).select("dominant_payment_type", "approved_at", (seconds / 3600).alias("lag"))
    counts = orders.groupBy("dominant_payment_type").agg(
        F.count(F.lit(1)).alias("n_orders"), F.count("approved_at").alias("n_approved"),
        F.count_if(F.col("lag") < 0).alias("n_approved_before_purchase"))
    for name, q in (("median_lag_hours", 0.5), ("p90_lag_hours", 0.9)):
        lags = medians_with_null_key(orders, "dominant_payment_type", ["lag"], q, step=0.1)
        counts = with_medians(counts, lags.withColumnRenamed("lag", name), "dominant_payment_type")
    return counts


def low_score_comment_terms(fct: DataFrame, reviews: DataFrame, low: int = 2) -> DataFrame:
    """Words in comments on punctual orders: how many badly and otherwise rated orders have each.

    A word is a run of letters in lower case. All reviews of an order are read, and a word counts once per order.
    """
    orders = measured(fct).where(F.col("has_review") & ~F.col("is_late")).select("order_id", (F.col("review_score") <= low).alias("low"))
    words = F.regexp_extract_all(F.lower("review_comment_message"), F.lit(r"\p{L}+"), F.lit(0))
    used = (reviews.select("order_id", F.explode(F.array_distinct(words)).alias("term")).distinct().join(orders, "order_id"))

    def split(n: str) -> list:
        return [F.count_if(F.col("low")).alias(f"n_low_{n}"), F.count_if(~F.col("low")).alias(f"n_other_{n}")]

    totals = used.select("order_id", "low").distinct().agg(*split("all"))
    return attach_scalars(used.groupBy("term").agg(*split("orders")), totals).select(
        "term", "n_low_orders", "n_other_orders", pct("n_low_orders", "n_low_all", None).alias("pct_of_low"),
        pct("n_other_orders", "n_other_all", None).alias("pct_of_other"))
