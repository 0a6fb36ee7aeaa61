"""How likely an order is to arrive late, from what is known when it is placed."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainmart.functions.stats import ratio
from grainmart.operators.joins import attach_scalars, lookup
from grainmart.plans.kpis import measured
from grainmart.sources.store import checkpointed

#: Groups whose late rate among the learning orders is a feature.
GROUPS = {"of_customer_state": ["customer_state"], "of_seller_state": ["seller_state"], "of_route": ["seller_state", "customer_state"],
          "of_category": ["category"], "of_promise": ["promised_weeks"]}
#: A group's rate is mixed with the overall one as if the group had so many more orders of average lateness.
PRIOR_ORDERS = 30
NUMBERS = ["promised_days", "log_items_value", "log_freight_value", "n_items", "weekday", "hour"]


def known_at_purchase(fct: DataFrame, lines: DataFrame) -> DataFrame:
    """Measured orders with their outcome and the features that exist at purchase; of several sellers or categories, the first by name."""
    places = lines.groupBy("order_id").agg(F.min("seller_state").alias("seller_state"), F.min("category").alias("category"))
    return measured(fct).join(places, "order_id", "left").select(
        "order_id", "purchase_month", "purchased_at", "delivered_customer_at", "is_late", "customer_state", "seller_state", "category",
        F.floor(F.col("promised_days") / 7).alias("promised_weeks"), F.col("promised_days").cast("double"),
        F.log1p(F.greatest(F.col("items_value").cast("double"), F.lit(0))).alias("log_items_value"),
        F.log1p(F.greatest(F.col("freight_value").cast("double"), F.lit(0))).alias("log_freight_value"),
        F.col("n_items").cast("double"), F.dayofweek("purchased_at").cast("double").alias("weekday"), F.hour("purchased_at").cast("double").alias("hour"))


def late_risk_at_purchase(fct: DataFrame, lines: DataFrame, since: str = "2018-06-01") -> DataFrame:
    """Probability of lateness for every order placed from a day on, learned from orders delivered before it.

    A logistic regression over the late rates of the order's month, state, route,
    category and promise, and over plain figures. A new order's month counts as a
    typical one (the median), since a few months are far worse than all others. A
    missing figure counts as the average, a new group as an average one. If nothing
    could be learned, all get the same probability.
    """
    start = F.lit(since).cast("timestamp_ntz")
    orders = checkpointed(known_at_purchase(fct, lines))  # read for each group of rates, and by the model
    past = orders.where((F.col("purchased_at") < start) & (F.col("delivered_customer_at") < start))
    late = F.count_if("is_late")
    overall = lookup(past.agg(F.coalesce(ratio(late + 1, F.count(F.lit(1)) + 2), F.lit(0.5)).alias("late_share"), *[F.avg(c).alias(f"mean_{c}") for c in NUMBERS]))

    months = lookup(attach_scalars(past.groupBy("purchase_month").agg(late.alias("_late"), F.count(F.lit(1)).alias("_n")), overall).select(
        "purchase_month", ((F.col("_late") + PRIOR_ORDERS * F.col("late_share")) / (F.col("_n") + PRIOR_ORDERS)).alias("month_rate")))
    typical = months.agg(F.median("month_rate").alias("typical_rate"))
    counts = {name: lookup(past.groupBy(*[F.coalesce(F.col(k).cast("string"), F.lit("")).alias(f"_{k}") for k in keys]).agg(
        late.alias("_late"), F.count(F.lit(1)).alias("_n"))) for name, keys in GROUPS.items()}

    def described(rows: DataFrame) -> DataFrame:
        rows = attach_scalars(attach_scalars(rows, overall), typical).join(months, "purchase_month", "left")
        month = F.coalesce("month_rate", "typical_rate", "late_share")
        rows = rows.withColumn("of_month", F.log(month / (1 - month)))
        for name, keys in GROUPS.items():
            rate = (F.coalesce("_late", F.lit(0)) + PRIOR_ORDERS * F.col("late_share")) / (F.coalesce("_n", F.lit(0)) + PRIOR_ORDERS)
            rows = (rows.withColumns({f"_{k}": F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys}).join(counts[name], [f"_{k}" for k in keys], "left")
                    .withColumn(name, F.log(rate / (1 - rate))).drop("_late", "_n", *[f"_{k}" for k in keys]))
        return rows.withColumns({c: F.coalesce(c, f"mean_{c}", F.lit(0.0)) for c in NUMBERS})

    columns = ["of_month", *GROUPS, *NUMBERS]
    new = described(orders.where(F.col("purchased_at") >= start))
    if past.select("is_late").distinct().count() < 2:
        return new.select("order_id", F.col("late_share").alias("late_probability"), "is_late")
    learning = VectorAssembler(inputCols=columns, outputCol="features").transform(described(past).withColumn("label", F.col("is_late").cast("double")))
    model = LogisticRegression(regParam=0.02, maxIter=50).fit(learning)
    log_odds = reduce(Column.__add__, [F.col(c) * float(weight) for c, weight in zip(columns, model.coefficients, strict=True)], F.lit(float(model.intercept)))
    # Sums of fractions depend on the order of adding in their last digits.
    return new.select("order_id", F.round(1 / (1 + F.exp(-log_odds)), 6).alias("late_probability"), "is_late")
