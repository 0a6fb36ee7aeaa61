"""Order-grain collapses and the two facts.

Item, payment and review lines are collapsed to one row per order *before*
any join, so joining them to orders can never multiply money. The facts keep
every order (nothing is filtered, only flagged) and keep NULL flags NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainmart.operators.collapse import first_row

# Months with enough orders to analyse: purchases in [start, end).
ANALYSIS_WINDOW = ("2017-01-01 00:00:00", "2018-09-01 00:00:00")
SALE_EXCLUDED_STATUSES = ("canceled", "unavailable")


def in_window() -> Column:
    """Rows of a fact inside the analysis window; the months let Spark skip the folders of all others."""
    first, end = (F.to_date(F.lit(t)) for t in ANALYSIS_WINDOW)
    return F.col("in_analysis_window") & (F.col("purchase_month") >= first) & (F.col("purchase_month") < end)


def items_by_order(items: DataFrame) -> DataFrame:
    """Item totals of each order. Lines are shuffled once; ``count_distinct`` over two columns would copy and shuffle each of them thrice."""
    def n_distinct(column: str) -> Column:
        return F.size(F.collect_set(column)).cast("bigint")

    return items.repartition("order_id").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        n_distinct("product_id").alias("n_distinct_products"),
        n_distinct("seller_id").alias("n_sellers"),
        F.sum("item_price").alias("items_value"),
        F.sum("freight_value").alias("freight_value"),
        F.min("item_price").alias("min_item_price"),
        F.max("item_price").alias("max_item_price"),
        F.max("shipping_limit_at").alias("last_shipping_limit_at"),
    ).select(
        "order_id", "n_items", "n_distinct_products", "n_sellers", "items_value", "freight_value",
        (F.col("items_value") + F.col("freight_value")).alias("items_plus_freight"),
        "min_item_price", "max_item_price", "last_shipping_limit_at",
    )


def payments_by_order(payments: DataFrame) -> DataFrame:
    """Payment totals of each order, and the type that paid most of it.

    Lines are shuffled once by order, and summed by type first. A type without any value ranks last; ties
    go to the smaller name, and lines without a type after all others.
    """
    kind, paid = F.col("payment_type"), F.col("_paid")
    by_type = payments.repartition("order_id").groupBy("order_id", "payment_type").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("payment_value").alias("_paid"),
        F.max("payment_installments").alias("_installments"))
    return by_type.groupBy("order_id").agg(
        F.sum("_lines").alias("n_payment_lines"), F.count("payment_type").alias("n_payment_types"),
        F.sum("_paid").cast("decimal(22,2)").alias("payments_value"), F.max("_installments").alias("max_installments"),
        F.min_by(kind, F.struct(paid.isNull(), F.negative(paid), kind.isNull(), kind)).alias("dominant_payment_type"))


REVIEW_ORDER = [("review_created_at", True), ("review_answered_at", True), ("review_id", False)]
REVIEW_KEEP = ["review_id", "review_score", "review_created_at", "review_answered_at", "has_comment"]


def reviews_by_order(reviews: DataFrame) -> DataFrame:
    """One aggregate pass: the latest review's columns plus counts over all reviews.

    Few orders have several reviews, so the reviews themselves are shuffled: they are smaller than partial results.
    """
    collapsed = reviews.repartition("order_id").groupBy("order_id").agg(
        first_row(reviews, REVIEW_ORDER, REVIEW_KEEP).alias("_latest"),
        F.count(F.lit(1)).alias("n_reviews"),
        (F.max("review_score").cast("int") - F.min("review_score").cast("int")).alias("score_spread"),
        F.avg(F.col("review_score").cast("double")).alias("mean_score_all_reviews"),
    ).select("order_id", "_latest.*", "n_reviews", "score_spread", "mean_score_all_reviews")
    return collapsed.select(
        "order_id", *REVIEW_KEEP,
        "n_reviews", "score_spread", "mean_score_all_reviews",
        F.datediff(F.to_date("review_answered_at"), F.to_date("review_created_at")).alias("answer_lag_days"),
    )


def _days(start: str, end: str):
    return F.datediff(F.to_date(end), F.to_date(start))


def fct_orders(orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame,
               reviews: DataFrame, geolocation: DataFrame, window=ANALYSIS_WINDOW) -> DataFrame:
    """The order fact: one row per staged order, left-matched to its collapsed facts.

    ``items``, ``payments`` and ``reviews`` are the order-grain collapses;
    ``geolocation`` is the gazetteer with one row per prefix.
    """
    lo, hi = (F.lit(t).cast("timestamp_ntz") for t in window)
    status = F.col("order_status")
    geo = geolocation.select(F.col("zip_prefix").alias("customer_zip_prefix"),
                             F.col("lat").alias("customer_lat"), F.col("lng").alias("customer_lng"))
    # Order-grain sides first: all join on the order id, so orders are shuffled once for them.
    joined = (orders.join(items, "order_id", "left")
              .join(payments, "order_id", "left")
              .join(reviews.withColumnRenamed("n_reviews", "n_reviews_collapsed")
                    .withColumnRenamed("score_spread", "review_score_spread")
                    .withColumnRenamed("has_comment", "review_has_comment")
                    .withColumnRenamed("answer_lag_days", "review_answer_lag_days"), "order_id", "left"))
    # Buyers get their coordinates before they meet the orders, whose rows are much longer.
    joined = joined.join(customers.join(geo, "customer_zip_prefix", "left"), "customer_id", "left")
    measurable = ((status == "delivered") & F.col("delivered_customer_at").isNotNull()
                  & F.col("estimated_delivery_at").isNotNull())
    delay = _days("estimated_delivery_at", "delivered_customer_at")
    return joined.select(
        "order_id", "customer_id", "customer_unique_id", "customer_state", "customer_city",
        "customer_zip_prefix", "customer_lat", "customer_lng", "order_status", "purchased_at",
        F.trunc(F.to_date("purchased_at"), "month").alias("purchase_month"),
        F.to_date("purchased_at").alias("purchase_date"),
        "approved_at", "delivered_carrier_at", "delivered_customer_at", "estimated_delivery_at",
        "n_items", "n_distinct_products", "n_sellers", "items_value", "freight_value", "items_plus_freight",
        "payments_value", "n_payment_lines", "dominant_payment_type", "max_installments",
        "review_score", "review_created_at", "n_reviews_collapsed", "review_score_spread",
        "review_has_comment", "review_answer_lag_days",
        _days("purchased_at", "delivered_customer_at").alias("delivery_days"),
        _days("purchased_at", "estimated_delivery_at").alias("promised_days"),
        _days("purchased_at", "delivered_carrier_at").alias("handover_days"),
        delay.alias("delay_days"),
        (~status.isin(*SALE_EXCLUDED_STATUSES)).alias("is_sale_eligible"),
        measurable.alias("has_delivery_measurement"),
        (measurable & (delay > 0)).alias("is_late"),
        F.col("review_score").isNotNull().alias("has_review"),
        (F.col("n_sellers") > 1).alias("is_multi_seller"),
        (F.col("delivered_customer_at") < F.col("delivered_carrier_at")).alias("has_date_anomaly"),
        ((F.col("purchased_at") >= lo) & (F.col("purchased_at") < hi)).alias("in_analysis_window"),
    )


ORDER_COLUMNS_ON_LINES = [
    "purchase_month", "customer_state", "order_status", "is_sale_eligible", "has_delivery_measurement",
    "is_late", "delay_days", "delivery_days", "review_score", "has_review", "is_multi_seller",
    "in_analysis_window",
]


def fct_order_items(items: DataFrame, fct: DataFrame, products: DataFrame, translation: DataFrame,
                    sellers: DataFrame) -> DataFrame:
    """The item-line fact: lines of known orders with category, product, seller and order flags."""
    lines = items.join(fct.select("order_id", *ORDER_COLUMNS_ON_LINES), "order_id", "inner")
    lines = (lines.join(products.select("product_id", "category_pt", "weight_g", "photos_qty"), "product_id", "left")
             .join(translation.select("category_pt", "category_en"), "category_pt", "left")
             .join(sellers.select("seller_id", "seller_state", "seller_city"), "seller_id", "left"))
    return lines.select(
        "order_id", "order_item_id", "product_id", "seller_id", "item_price", "freight_value",
        F.coalesce("category_en", "category_pt", F.lit("unknown")).alias("category"),
        F.col("category_pt").isNull().alias("category_missing"),
        (F.col("category_pt").isNotNull() & F.col("category_en").isNull()).alias("category_untranslated"),
        "weight_g", "photos_qty", "seller_state", "seller_city",
        *ORDER_COLUMNS_ON_LINES,
        (F.col("seller_state").isNotNull() & F.col("customer_state").isNotNull()
         & (F.col("seller_state") != F.col("customer_state"))).alias("is_interstate"),
    )
