"""Staging layer: type and clean each raw source, one row per raw row.

Only the geolocation gazetteer changes grain here: its points collapse to one
row per zip prefix so that the customer join cannot multiply orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainmart.functions.parse import (
    clean_lower, clean_upper, has_text, parse_double, parse_int, parse_money, parse_time, zip_prefix,
)
from grainmart.operators.collapse import exact_median_by_key, approx_median_by_key, modal_value


def stg_orders(raw: DataFrame) -> DataFrame:
    return raw.select(
        "order_id", "customer_id", "order_status",
        parse_time("order_purchase_timestamp").alias("purchased_at"),
        parse_time("order_approved_at").alias("approved_at"),
        parse_time("order_delivered_carrier_date").alias("delivered_carrier_at"),
        parse_time("order_delivered_customer_date").alias("delivered_customer_at"),
        parse_time("order_estimated_delivery_date").alias("estimated_delivery_at"),
    )


def stg_order_items(raw: DataFrame) -> DataFrame:
    return raw.select(
        "order_id",
        parse_int("order_item_id").alias("order_item_id"),
        "product_id", "seller_id",
        parse_time("shipping_limit_date").alias("shipping_limit_at"),
        parse_money("price").alias("item_price"),
        parse_money("freight_value").alias("freight_value"),
    )


def stg_order_payments(raw: DataFrame) -> DataFrame:
    return raw.select(
        "order_id",
        parse_int("payment_sequential").alias("payment_sequential"),
        "payment_type",
        parse_int("payment_installments").alias("payment_installments"),
        parse_money("payment_value").alias("payment_value"),
    )


def stg_order_reviews(raw: DataFrame) -> DataFrame:
    return raw.select(
        "review_id", "order_id",
        parse_int("review_score", "smallint").alias("review_score"),
        "review_comment_title", "review_comment_message",
        parse_time("review_creation_date").alias("review_created_at"),
        parse_time("review_answer_timestamp").alias("review_answered_at"),
        has_text("review_comment_message").alias("has_comment"),
    )


def stg_customers(raw: DataFrame) -> DataFrame:
    return raw.select(
        "customer_id", "customer_unique_id",
        zip_prefix("customer_zip_code_prefix").alias("customer_zip_prefix"),
        clean_lower("customer_city").alias("customer_city"),
        clean_upper("customer_state").alias("customer_state"),
    )


def stg_sellers(raw: DataFrame) -> DataFrame:
    return raw.select(
        "seller_id",
        zip_prefix("seller_zip_code_prefix").alias("seller_zip_prefix"),
        clean_lower("seller_city").alias("seller_city"),
        clean_upper("seller_state").alias("seller_state"),
    )


def stg_products(raw: DataFrame) -> DataFrame:
    return raw.select(
        "product_id",
        F.col("product_category_name").alias("category_pt"),
        parse_int("product_name_lenght").alias("name_length"),
        parse_int("product_description_lenght").alias("description_length"),
        parse_int("product_photos_qty").alias("photos_qty"),
        parse_int("product_weight_g").alias("weight_g"),
        parse_int("product_length_cm").alias("length_cm"),
        parse_int("product_height_cm").alias("height_cm"),
        parse_int("product_width_cm").alias("width_cm"),
    )


def stg_category_translation(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("product_category_name").alias("category_pt"),
        F.col("product_category_name_english").alias("category_en"),
    )


def geolocation_points(raw: DataFrame) -> DataFrame:
    """Typed points with a known prefix (points with a NULL prefix are dropped)."""
    return raw.select(
        zip_prefix("geolocation_zip_code_prefix").alias("zip_prefix"),
        parse_double("geolocation_lat").alias("lat"),
        parse_double("geolocation_lng").alias("lng"),
        clean_lower("geolocation_city").alias("city"),
        clean_upper("geolocation_state").alias("state"),
    ).where(F.col("zip_prefix").isNotNull())


def stg_geolocation(raw: DataFrame, exact: bool = True, relative_error: float = 0.001) -> DataFrame:
    """One row per zip prefix: median coordinates, modal (city, state), point count.

    Every aggregate is split so a hot prefix never lands whole in one task.
    """
    points = geolocation_points(raw)
    place = modal_value(points, "zip_prefix", ["city", "state"], total="source_points")
    if exact:
        coords = exact_median_by_key(points, "zip_prefix", ["lat", "lng"])
    else:
        coords = approx_median_by_key(points, "zip_prefix", ["lat", "lng"], relative_error)
    return (place.join(coords, "zip_prefix", "left")
            .select("zip_prefix", "lat", "lng", "city", "state", "source_points"))
