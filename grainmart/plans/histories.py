"""Orders over time: what is under way on each day, and where people had their parcels sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def delivery_backlog_daily(fct: DataFrame, first: str = "2017-01-01", last: str = "2018-08-31") -> DataFrame:
    """Orders bought, delivered, under way and overdue, by customer state and day.

    Each order adds one to the day on which it becomes open or overdue and takes one
    off on the day of its delivery. The sums per state and day are small; running
    totals over them give the backlog. Orders bought before the first day are open from then on.
    """
    start, end = F.lit(first).cast("date"), F.lit(last).cast("date")
    bought, delivered, promised = (F.to_date(c) for c in ("purchased_at", "delivered_customer_at", "estimated_delivery_at"))
    overdue = F.greatest(bought, promised)

    def change(day, **counts):
        names = ("n_purchased", "n_delivered", "n_open", "n_overdue")
        return F.struct(F.greatest(day, start).alias("day"), *[counts.get(n, F.lit(False)).cast("long").alias(n) for n in names])

    opens, lapses = delivered > bought, delivered > overdue
    changes = F.array(change(bought, n_purchased=bought >= start, n_open=opens), change(overdue, n_overdue=lapses),
                      change(delivered, n_delivered=delivered >= start, n_open=-opens.cast("int"), n_overdue=-lapses.cast("int")))
    orders = fct.where(F.col("has_delivery_measurement") & F.col("purchased_at").isNotNull())
    names = ["n_purchased", "n_delivered", "n_open", "n_overdue"]
    found = orders.select("customer_state", F.inline(changes)).groupBy("customer_state", "day").agg(*[F.sum(n).alias(n) for n in names])
    calendar = found.select("customer_state").distinct().select(
        "customer_state", F.explode(F.sequence(start, end)).alias("day"), *[F.lit(0).cast("long").alias(n) for n in names])
    daily = found.unionByName(calendar).where(F.col("day") <= end).groupBy("customer_state", "day").agg(*[F.sum(n).alias(n) for n in names])
    so_far = Window.partitionBy("customer_state").orderBy("day")
    return daily.select("customer_state", "day", "n_purchased", "n_delivered", F.sum("n_open").over(so_far).alias("n_open"),
                        F.sum("n_overdue").over(so_far).alias("n_overdue"))


def person_address_history(fct: DataFrame) -> DataFrame:
    """Periods in which a person's orders went to the same zip prefix, numbered, with their first instant and the next one's.

    Orders are first joined to runs within each day of a person. Only one row per day,
    with its first and last prefix, is needed to see which runs go on from the day
    before and how to number them, so a person with very many orders is split over many tasks.
    """
    person = "customer_unique_id"
    orders = fct.where(" AND ".join(f"{c} IS NOT NULL" for c in (person, "purchased_at", "customer_zip_prefix"))).select(
        person, "order_id", "purchased_at", "customer_zip_prefix", F.to_date("purchased_at").alias("day"))
    of_day = Window.partitionBy(person, "day").orderBy("purchased_at", "order_id")
    moved = F.col("customer_zip_prefix") != F.lag("customer_zip_prefix").over(of_day)
    runs = (orders.withColumn("moved", F.coalesce(moved, F.lit(True)).cast("long")).withColumn("run", F.sum("moved").over(of_day))
            .groupBy(person, "day", "run").agg(F.first("customer_zip_prefix").alias("customer_zip_prefix"), F.min("purchased_at").alias("valid_from"),
                                               F.count(F.lit(1)).alias("n_orders")))
    days = runs.groupBy(person, "day").agg(
        F.max("run").alias("n_runs"), F.min_by("customer_zip_prefix", "run").alias("first"), F.max_by("customer_zip_prefix", "run").alias("last"))
    of_person = Window.partitionBy(person).orderBy("day")
    goes_on = F.coalesce(F.col("first") == F.lag("last").over(of_person), F.lit(False)).cast("long")
    new_runs = F.col("n_runs") - F.col("goes_on")
    days = days.withColumn("goes_on", goes_on).select(person, "day", (F.sum(new_runs).over(of_person) - F.col("n_runs")).alias("before"))
    periods = (runs.join(days, [person, "day"]).groupBy(person, (F.col("before") + F.col("run")).alias("period_no"))
               .agg(F.first("customer_zip_prefix").alias("customer_zip_prefix"), F.min("valid_from").alias("valid_from"), F.sum("n_orders").alias("n_orders")))
    following = periods.select(person, (F.col("period_no") - 1).alias("period_no"), F.col("valid_from").alias("valid_to"))
    return periods.join(following, [person, "period_no"], "left").select(
        person, "period_no", "customer_zip_prefix", "valid_from", "valid_to", "n_orders")
