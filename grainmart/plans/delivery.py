"""Delivery analyses by route, seller and distance, over measured orders in the analysis window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainmart.functions.stats import money_sum, pct, round_half, wilson_bounds
from grainmart.operators.collapse import exact_quantile_by_key
from grainmart.operators.joins import attach_scalars
from grainmart.plans.kpis import count_if, measured

EARTH_RADIUS_KM = 6371.0


def distance_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance between two points in degrees."""
    a, b = F.radians(lat1), F.radians(lat2)
    h = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lng2 - lng1) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def medians_with_null_key(df: DataFrame, key: str, values: list[str], q: float = 0.5, step: float = 0.001) -> DataFrame:
    """Exact quantiles per key, where NULL is a key of its own; columns ``_key`` and the values."""
    marked = df.withColumn("_key", F.struct(F.col(key).alias("k")))
    return exact_quantile_by_key(marked.select(F.to_json("_key").alias("_key"), *values), "_key", values, q, step)


def with_medians(counts: DataFrame, medians: DataFrame, key: str) -> DataFrame:
    return counts.withColumn("_key", F.to_json(F.struct(F.col(key).alias("k")))).join(medians, "_key", "left").drop("_key")


def final_leg_by_state(fct: DataFrame, lines: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """How far parcels of one seller travel, and how long after handover, by customer state."""
    orders = measured(fct).where(~F.col("is_multi_seller"))
    seller_of = lines.groupBy("order_id").agg(F.min("seller_id").alias("seller_id"))
    places = (sellers.select("seller_id", F.col("seller_zip_prefix").alias("zip_prefix"))
              .join(geolocation.select("zip_prefix", F.col("lat").alias("seller_lat"), F.col("lng").alias("seller_lng")), "zip_prefix"))
    legs = (orders.join(seller_of, "order_id", "left").join(places, "seller_id", "left")
            .select("customer_state",
                    distance_km(F.col("seller_lat"), F.col("seller_lng"), F.col("customer_lat"), F.col("customer_lng")).alias("km"),
                    F.datediff(F.to_date("delivered_customer_at"), F.to_date("delivered_carrier_at")).alias("days")))
    counts = legs.groupBy("customer_state").agg(F.count(F.lit(1)).alias("n_orders"), F.count("km").alias("n_located_orders"),
                                                F.median("days").alias("median_transit_days"))
    return with_medians(counts, medians_with_null_key(legs, "customer_state", ["km"], step=0.1), "customer_state").select(
        "customer_state", "n_orders", "n_located_orders", F.col("km").alias("median_distance_km"), "median_transit_days")


def route_promise_plan(fct: DataFrame, lines: DataFrame) -> DataFrame:
    """Shortest promise in days that keeps a route's late share at or below the national one.

    A route is a pair of seller and customer state. Only a promise of 0 days, or
    of as many as some delivery took, can be the shortest.
    """
    orders = measured(fct)
    nation = orders.agg(F.count(F.lit(1)).alias("all_orders"), count_if(F.col("is_late")).alias("all_late"))
    on_route = (lines.select("order_id", "seller_state").distinct()
                .join(orders.select("order_id", "customer_state", "is_late", "promised_days", "delivery_days"), "order_id"))
    route = ["seller_state", "customer_state"]
    by_days = on_route.groupBy(*route, F.greatest("delivery_days", F.lit(0)).alias("days")).agg(F.count(F.lit(1)).alias("n"))
    of_route = Window.partitionBy(*route)
    longer = of_route.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, -1)
    options = by_days.select(*route, "days", F.coalesce(F.sum("n").over(longer), F.lit(0)).alias("over"),
                             F.sum("n").over(of_route).alias("n_orders"))
    none_at_zero = options.groupBy(*route, "n_orders").agg(
        F.min("days").alias("least"), F.max("over").alias("most")).where("least > 0").select(
        *route, F.lit(0).alias("days"), F.col("n_orders").alias("over"), "n_orders")
    exact = "decimal(38,0)"
    allowed = (F.col("over").cast("decimal(19,0)") * F.col("all_orders").cast("decimal(18,0)")).cast(exact) <= (
        F.col("all_late").cast("decimal(19,0)") * F.col("n_orders").cast("decimal(18,0)")).cast(exact)
    plans = attach_scalars(options.unionByName(none_at_zero), nation).where(allowed).groupBy(*route).agg(
        F.min(F.struct("days", "over")).alias("plan"))
    facts = on_route.groupBy(*route).agg(F.count(F.lit(1)).alias("n_orders"), count_if(F.col("is_late")).alias("n_late_orders"),
                                         F.median("promised_days").alias("median_promised_days"))
    same = [F.col(f"f.{c}").eqNullSafe(F.col(f"p.{c}")) for c in route]
    return facts.alias("f").join(plans.alias("p"), same[0] & same[1], "left").select(
        "f.seller_state", "f.customer_state", "n_orders", "n_late_orders", "median_promised_days",
        F.col("plan.days").cast("int").alias("plan_days"), F.col("plan.over").alias("n_late_under_plan"))


def seller_scorecard(fct: DataFrame, lines: DataFrame) -> DataFrame:
    """Volume, lateness with its uncertainty, dispatch time and reviews of every seller.

    An order counts once for each of its sellers; its review counts only if it has a single seller.
    """
    own_review = F.when(~F.col("is_multi_seller"), F.col("review_score"))
    orders = (measured(lines).groupBy("seller_id", "order_id").agg(
        F.max("seller_state").alias("seller_state"), F.max("is_late").alias("is_late"), F.max(own_review).alias("score"),
        money_sum("item_price").alias("items_value")).join(fct.select("order_id", "handover_days"), "order_id"))
    sellers = orders.groupBy("seller_id").agg(
        F.max("seller_state").alias("seller_state"), F.count(F.lit(1)).alias("n_orders"),
        count_if(F.col("is_late")).alias("n_late_orders"), money_sum("items_value").alias("items_value"),
        F.median("handover_days").alias("median_handover_days"), F.count("score").alias("n_scored_orders"),
        round_half(F.avg("score"), 3).alias("mean_review_score"))
    lower, upper = wilson_bounds("n_late_orders", "n_orders")
    return sellers.select(
        "seller_id", "seller_state", "n_orders", "n_late_orders", pct("n_late_orders", "n_orders").alias("late_rate_pct"),
        round_half(lower, 2).alias("ci_lower_pct"), round_half(upper, 2).alias("ci_upper_pct"), "items_value",
        "median_handover_days", "n_scored_orders", "mean_review_score")
