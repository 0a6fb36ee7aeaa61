"""Published results: names in SQL, rebuilds, and functions for SQL users."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from grainmart import jobs
from grainmart.functions.sql import register
from grainmart.functions.stats import mean_money, wilson_bounds
from grainmart.plans import build, kpis, orders
from grainmart.plans.pipeline import COLLAPSES, Pipeline
from tests.test_fixture_pipeline import ROWS, folder

__all__ = ["folder"]  # the marketplace fixture, shared with these tests


def test_results_have_names_and_outlive_a_rebuild(spark, folder, monkeypatch):
    before = jobs.kpi_sales_monthly(spark, folder)  # taken before the first build is published
    rows = {r.result_name: (r.n_rows, r.n_columns, r.n_rows_earlier) for r in jobs.sql_result_catalog(spark, folder).collect()}
    assert len(rows) == 15 and rows["fct_orders"] == (len(ROWS["market_orders"]), 43, len(ROWS["market_orders"]))
    assert all(now == earlier for now, _, earlier in rows.values())
    held = spark.sql("SELECT purchase_month, n_orders FROM kpi_sales_monthly")
    n = held.count()

    def fail(*_):
        raise RuntimeError("made to fail for this test")

    monkeypatch.setattr(kpis, "kpi_customer_orders", fail)
    with pytest.raises(build.BuildStepError, match="kpi_customer_orders"):
        jobs.layered_build(spark, folder)
    assert spark.table("kpi_customer_orders").count() > 0 and spark.table("kpi_sales_monthly").count() == n == 5
    monkeypatch.undo()
    jobs.layered_build(spark, folder)
    assert held.count() == n
    with pytest.raises(Exception):
        before.count()  # two builds later, its tables are gone


def test_a_kpi_reads_only_the_months_of_the_window(spark, folder):
    plan = jobs.kpi_sales_monthly(spark, folder)._jdf.queryExecution().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "purchase_month" in filters and "2017-01-01" in filters


def test_order_rows_are_not_shuffled_for_coordinates(spark, folder):
    """As with large tables: buyers, whose rows are short, travel to the gazetteer."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = Pipeline(spark, folder)
        fact = orders.fct_orders(*[p.rows(name) for name in ("stg_orders", "stg_customers", *COLLAPSES)], p.stg("stg_geolocation"))
        plan = fact._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    joins = [line.split("SortMergeJoin [")[1].split("#")[0] for line in plan.splitlines() if "SortMergeJoin [" in line]
    assert joins.index("customer_id") < joins.index("customer_zip_prefix")  # the plan begins with its last join


def test_results_on_categories_share_one_table(spark, folder):
    p = Pipeline(spark, folder)
    results = dict(build.kpi_builders(p))
    for name in ("kpi_category_priority", "kpi_category_late_rate_ci"):
        plan = results[name]()._jdf.queryExecution().optimizedPlan().toString()
        assert "order_item_id" not in plan and "n_late_orders" in plan and "kpi_delay_by_category" in p.built


def test_wilson_functions_equal_the_column_helpers(spark):
    register(spark)
    df = spark.createDataFrame([(0, 0), (0, 5), (5, 5), (5, 40), (41, 346), (None, 3), (1, None)], "k int, n int")
    got = df.select(*wilson_bounds("k", "n"), F.expr("wilson_lower(k, n, 1.959964)"), F.expr("wilson_upper(k, n, 1.959964)")).collect()
    for low, high, sql_low, sql_high in got:
        assert (low is None, high is None) == (sql_low is None, sql_high is None)
        assert low is None or (sql_low, sql_high) == pytest.approx((low, high), abs=1e-12)
    assert [round(x, 2) for x in got[3][2:]] == [5.46, 26.11]


def test_a_mean_of_half_a_cent_is_rounded_away_from_zero(spark):
    # 335.545 exactly. As a sum of binary fractions it comes out on either side, depending on the order of adding.
    amounts = ["33.07", "611.11", "12.90", "685.10"]
    for parts in (1, 2, 4):
        df = spark.createDataFrame([(a,) for a in amounts], "a string").select(F.col("a").cast("decimal(12,2)").alias("a")).repartition(parts)
        row = df.agg(F.sum("a").alias("s"), F.count("a").alias("n")).select(
            mean_money("s", "n"), mean_money(-F.col("s"), "n"), mean_money("s", F.lit(0)), mean_money(F.lit(None).cast("decimal(12,2)"), "n")).first()
        assert tuple(row) == (335.55, -335.55, None, None)
