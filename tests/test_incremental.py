"""Upserted and streamed tables equal the batch build over the same rows, replays included."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from grainmart.plans import kpis, reports, staging
from grainmart.plans import orders as order_plans
from grainmart.sources.raw import SOURCES
from grainmart.streaming import upsert
from grainmart.streaming.tables import order_fact_table, review_collapse_table, run_stream
from tests.test_fixture_pipeline import ROWS

ORDER_LEVEL = ("market_orders", "customers", "order_items", "order_payments", "order_reviews")


def frames(spark):
    return {n: spark.createDataFrame(ROWS[n], SOURCES[n].schema) for n in ROWS}


def batch_fact(spark, raw):
    return order_plans.fct_orders(
        staging.stg_orders(raw["market_orders"]), staging.stg_customers(raw["customers"]),
        order_plans.items_by_order(staging.stg_order_items(raw["order_items"])),
        order_plans.payments_by_order(staging.stg_order_payments(raw["order_payments"])),
        order_plans.reviews_by_order(staging.stg_order_reviews(raw["order_reviews"])),
        staging.stg_geolocation(raw["geolocation"]))


def same_rows(a, b):
    a = a.select(*b.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_matches_rebuild_and_replay_is_a_no_op(spark):
    raw = frames(spark)
    geo = staging.stg_geolocation(raw["geolocation"])
    table = order_fact_table(spark, tempfile.mkdtemp(prefix="grainmart-upsert-"), geo)
    late = F.col("order_id").isin("o2", "o5")
    # The earlier version of o2 was not yet delivered; the batch carries its replacement row.
    orders = raw["market_orders"]
    earlier_o2 = orders.where(F.col("order_id") == "o2").withColumn("order_status", F.lit("shipped")) \
        .withColumn("order_delivered_customer_date", F.lit(None).cast("string"))
    earlier = {"market_orders": orders.where(F.col("order_id") != "o2").unionByName(earlier_o2),
               "customers": raw["customers"]}
    batch = {"market_orders": orders.where(F.col("order_id") == "o2")}
    for name in ("order_items", "order_payments", "order_reviews"):
        earlier[name] = raw[name].where(~late)
        batch[name] = raw[name].where(late)
    table.apply(0, earlier)
    expected = batch_fact(spark, raw)
    assert same_rows(table.apply(1, batch), expected)
    assert same_rows(table.apply(1, batch), expected)


def test_review_stream_resumes_without_loss_or_repeats(spark):
    root = tempfile.mkdtemp(prefix="grainmart-stream-")
    source = os.path.join(root, "order_reviews")
    reviews = spark.createDataFrame(ROWS["order_reviews"], SOURCES["order_reviews"].schema)
    table = review_collapse_table(spark, os.path.join(root, "table"))
    checkpoint = os.path.join(root, "checkpoint")
    # The newer review of o2 arrives first, the older one after a restart.
    older = (F.col("review_id") == "v2") & (F.col("order_id") == "o2")
    reviews.where(~older).coalesce(1).write.mode("append").parquet(source)
    run_stream(spark, table, {"order_reviews": source}, checkpoint).awaitTermination()
    reviews.where(older).coalesce(1).write.mode("append").parquet(source)
    run_stream(spark, table, {"order_reviews": source}, checkpoint).awaitTermination()
    run_stream(spark, table, {"order_reviews": source}, checkpoint).awaitTermination()
    expected = order_plans.reviews_by_order(staging.stg_order_reviews(reviews))
    assert same_rows(table.current(), expected)
    assert {r.order_id: r.review_id for r in table.current().collect()}["o2"] == "v3"


def test_aggregates_of_the_streamed_fact_equal_the_batch_results(spark):
    raw = frames(spark)
    root = tempfile.mkdtemp(prefix="grainmart-fact-stream-")
    names = ("order_reviews", "order_items", "customers", "order_payments", "market_orders")
    table = order_fact_table(spark, f"{root}/table", staging.stg_geolocation(raw["geolocation"]))
    folders = {n: f"{root}/{n}" for n in names}
    # Orders come last and in two runs, so that all other rows are late, and the stream restarts in between.
    for run in range(2):
        for name in names:
            part = F.pmod(F.xxhash64(raw[name].columns[0]), F.lit(2)) == run if name == "market_orders" else F.lit(run == 0)
            raw[name].where(part).write.mode("append").parquet(folders[name])
        run_stream(spark, table, folders, f"{root}/checkpoint").awaitTermination()
    expected = batch_fact(spark, raw)
    assert same_rows(table.current(), expected)
    assert same_rows(reports.late_rate_monthly(table.current()), reports.late_rate_monthly(expected))
    assert same_rows(kpis.kpi_cohort_retention_90d(table.current()), kpis.kpi_cohort_retention_90d(expected))


def test_batch_rewrites_only_the_months_it_touches(spark):
    source = upsert.Source("events", ("k", "month"), "k", lambda batch, rows: batch.select("k"))

    def compute(rows, keys):
        latest = F.max_by(F.col("month").cast("int"), upsert.BATCH_COLUMN).alias("month")
        return rows("events", keys).groupBy("k").agg(F.count(F.lit(1)).alias("n"), latest)

    root = tempfile.mkdtemp(prefix="grainmart-parts-")
    table = upsert.UpsertTable(spark, root, "k", [source], compute, lambda rows: F.col("month"))

    def events(*rows):
        return {"events": spark.createDataFrame(rows, "k string, month string")}

    def months():
        return {p.name: sorted(f.name for f in p.glob("*.parquet")) for p in Path(root, "table").glob("_month=*")}

    table.apply(0, events(*[(f"key{i}", str(i % 5)) for i in range(20)], ("alone", "7"), (None, "1")))
    before = months()
    # key1 stays in month 1; "alone" leaves month 7, in which nothing else is, for month 2.
    batch = events(("key1", "1"), ("alone", "2"), ("new", "9"))
    for _ in range(2):  # applied again, it changes nothing
        got = {r.k: (r.n, r.month) for r in table.apply(1, batch).collect()}
        assert len(got) == 23 and (got["key1"], got["alone"], got["new"], got[None], got["key7"]) == ((2, 1), (2, 2), (1, 9), (1, 1), (1, 2))
    assert {m for m, files in months().items() if files != before.get(m)} == {"_month=1", "_month=2", "_month=7", "_month=9"}


def test_a_batch_is_stored_without_a_shuffle(spark, tmp_path):
    for batch in (1, 2, 2):
        rows = spark.range(0, 4, 1, 4).withColumn("batch", F.lit(batch))
        upsert.overwrite_partitions(rows, str(tmp_path), "batch")
    assert [len(list(Path(tmp_path, f"batch={batch}").glob("*.parquet"))) for batch in (1, 2)] == [4, 4]
    assert spark.read.parquet(str(tmp_path)).count() == 8
