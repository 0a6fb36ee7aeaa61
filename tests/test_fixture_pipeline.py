"""The pipeline on a small hand-made marketplace with every defect shape it must handle.

All ids, names, places and amounts below are made up for this test.
"""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest

from grainmart import jobs
from grainmart.plans import build, quality
from grainmart.plans.pipeline import Pipeline, pipeline_for
from grainmart.sources.export import ReconciliationError
from grainmart.sources.raw import SOURCES, MissingSourcesError, check_sources

D = Decimal

ROWS = {
    "market_orders": [
        # two sellers; delivered at 18:00 on the promised day -> delay 0, on time
        ("o1", "c1", "delivered", "2017-03-10 10:00:00", "2017-03-10 11:00:00", "2017-03-12 09:00:00",
         "2017-03-20 18:00:00", "2017-03-20 00:00:00"),
        # late by five days; two reviews with different scores
        ("o2", "c2", "delivered", "2017-04-01 08:00:00", "2017-04-01 09:00:00", "2017-04-03 09:00:00",
         "2017-04-25 10:00:00", "2017-04-20 00:00:00"),
        # canceled, never had a line
        ("o3", "c3", "canceled", "2017-05-02 10:00:00", None, None, None, "2017-05-30 00:00:00"),
        # delivered without a delivery time; payment split over two types
        ("o4", "c4", "delivered", "2017-06-02 10:00:00", "2017-06-02 10:30:00", "2017-06-04 10:00:00",
         None, "2017-06-30 00:00:00"),
        # early by ten days
        ("o5", "c5", "delivered", "2018-01-05 12:00:00", "2018-01-05 13:00:00", "2018-01-07 12:00:00",
         "2018-01-10 12:00:00", "2018-01-20 00:00:00"),
        ("o6", "c6", "shipped", "2018-02-05 12:00:00", "2018-02-05 13:00:00", "2018-02-07 12:00:00", None,
         "2018-03-01 00:00:00"),
        # edge spaces around a valid time; boundary month; a zero-price line
        ("o7", "c7", "delivered", " 2016-10-01 10:00:00 ", "n/a", "2016-10-03 10:00:00", "2016-10-02 10:00:00",
         "2016-10-30"),
        # impossible calendar date
        ("o8", "c8", "Delivered", "2017-02-30 10:00:00", "2017", "31/12/2017 08:00", "0000-00-00 00:00:00", ""),
    ],
    "customers": [
        ("c1", "p1", "1037", " Pedra Azúl ", "qa"), ("c2", "p1", "01037", "pedra azul", "QA"),
        ("c3", "p2", "20000", "LAGOA", " qb "), ("c4", "p3", None, "x", "qc"), ("c5", "p4", "20000", "lagoa", "QB"),
        ("c6", "p5", "30000", "vila", "QC"), ("c7", "p6", "30000", "vila", "QC"), ("c8", "p7", "1037", "qa", "QA"),
    ],
    "order_items": [
        ("o1", "1", "pr1", "s1", "2017-03-11 00:00:00", "100.00", "10.00"),
        ("o1", "2", "pr2", "s2", "2017-03-11 00:00:00", "50.00", "5.00"),
        ("o2", "1", "pr3", "s1", "2017-04-02 00:00:00", "200.00", "0.00"),
        ("o5", "1", "pr1", "s1", "2018-01-06 00:00:00", "12,50", "7.00"),
        ("o7", "1.0", "pr1", "s1", "2016-10-02 00:00:00", "0.00", "3.00"),
        ("o_missing", "1", "pr9", "s9", "2017-01-01 00:00:00", "1.00", "1.00"),
    ],
    "order_payments": [
        ("o1", "1", "credit_card", "3", "165.00"), ("o2", "1", "bank_slip", "1", "200.00"),
        ("o4", "1", "credit_card", "2.0", "30.00"), ("o4", "2", "voucher", "1", "20.00"),
        ("o5", "1", "credit_card", "1", "7.00"), ("o7", "1", "voucher", "1", "3.00"),
    ],
    "order_reviews": [
        ("v1", "o1", "4", "good", "arrived in one piece", "2017-03-21 00:00:00", "2017-03-23 08:00:00"),
        # written on one day: the review with the later answer is the latest
        ("v2", "o2", "3", None, None, "2017-04-27 00:00:00", "2017-04-28 09:00:00"),
        ("v3", "o2", "2.0", None, "   ", "2017-04-27 00:00:00", "2017-04-29 07:00:00"),
        # an id that another order has, too, and a score that isn't a number
        ("v2", "o5", "5", None, "line 1\r\nline 2", "2018-01-11 00:00:00", "2018-01-12 00:00:00"),
        ("v6", "o6", "five", None, None, "2018-02-20 00:00:00", None),
    ],
    "products": [
        ("pr1", "brinquedo_de_pau", "40", "300", "1", "500", "10", "10", "10"),
        ("pr2", None, None, None, None, "12.0", None, None, None),
        ("pr3", "slug_sem_traducao", "40", "300", "2", "800", "20", "10", "10"),
    ],
    "sellers": [("s1", "1037", "pedra azul", "QA"), ("s2", "20000", "lagoa", "qb")],
    "geolocation": [
        ("1037", "-23.5", "-46.6", "pedra azul", "QA"), ("1037", "-23.6", "-46.7", "pedra azúl", "QA"),
        ("1037", "-23.5", "-46.6", "pedra azul", "QA"), ("20000", "-22.9", "-43.2", "lagoa", "QB"),
        ("20000", "-23,5", "-43.4", "Lagoa", "qb"), (None, "1.0", "1.0", "nowhere", "XX"),
    ],
    "category_translation": [("brinquedo_de_pau", "wooden_toys"), ("unused_slug", "unused")],
}


@pytest.fixture(scope="module")
def folder(spark):
    root = tempfile.mkdtemp(prefix="grainmart-fixture-")
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, SOURCES[name].schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def by_id(df, key="order_id"):
    return {r[key]: r for r in df.collect()}


def test_missing_sources_are_all_named_before_reading(spark):
    empty = tempfile.mkdtemp(prefix="grainmart-empty-")
    with pytest.raises(MissingSourcesError) as err:
        check_sources(spark, empty)
    assert err.value.missing == list(SOURCES)


def test_staging_rules(spark, folder):
    orders = by_id(jobs.stg_orders(spark, folder))
    assert str(orders["o7"].purchased_at) == "2016-10-01 10:00:00"
    assert str(orders["o7"].estimated_delivery_at) == "2016-10-30 00:00:00"
    o8 = orders["o8"]
    assert (o8.purchased_at, o8.approved_at, o8.delivered_carrier_at, o8.delivered_customer_at,
            o8.estimated_delivery_at) == (None,) * 5
    assert o8.order_status == "Delivered"
    items = jobs.stg_order_items(spark, folder).collect()
    assert {r.item_price for r in items if r.order_id == "o5"} == {None}
    assert {r.order_item_id for r in items if r.order_id == "o7"} == {1}
    reviews = {r.review_id + r.order_id: r for r in jobs.stg_order_reviews(spark, folder).collect()}
    assert reviews["v3o2"].review_score == 2 and reviews["v3o2"].has_comment is False
    assert reviews["v2o5"].has_comment is True and reviews["v6o6"].review_score is None
    customers = by_id(jobs.stg_customers(spark, folder), "customer_id")
    assert customers["c1"].customer_zip_prefix == "01037"
    assert customers["c1"].customer_city == "pedra azúl" and customers["c3"].customer_state == "QB"
    products = by_id(jobs.stg_products(spark, folder), "product_id")
    assert products["pr2"].weight_g == 12


def test_geolocation_collapse(spark, folder):
    geo = by_id(jobs.stg_geolocation(spark, folder), "zip_prefix")
    assert set(geo) == {"01037", "20000"}
    assert (geo["01037"].lat, geo["01037"].lng, geo["01037"].city, geo["01037"].source_points) == (
        -23.5, -46.6, "pedra azul", 3)
    # '-23,5' is not a number: one latitude left; the (lagoa, QB) spelling wins the tie on city order.
    assert (geo["20000"].lat, geo["20000"].city, geo["20000"].state) == (-22.9, "lagoa", "QB")
    assert geo["20000"].lng == pytest.approx(-43.3)


def test_order_fact_flags_and_grain(spark, folder):
    fct = by_id(jobs.fct_orders(spark, folder))
    assert len(fct) == 8
    o1, o2, o3, o4 = fct["o1"], fct["o2"], fct["o3"], fct["o4"]
    assert (o1.is_multi_seller, o1.n_sellers, o1.delay_days, o1.is_late) == (True, 2, 0, False)
    assert (o2.is_late, o2.delay_days, o2.review_score, o2.n_reviews_collapsed, o2.review_score_spread) == (
        True, 5, 2, 2, 1)
    assert (o3.items_value, o3.is_sale_eligible, o3.is_multi_seller) == (None, False, None)
    assert (o4.payments_value, o4.n_payment_lines, o4.dominant_payment_type, o4.max_installments) == (
        D("50.00"), 2, "credit_card", 2)
    assert o4.has_delivery_measurement is False
    assert fct["o5"].has_review and fct["o6"].review_score is None and fct["o6"].n_reviews_collapsed == 1
    assert fct["o7"].in_analysis_window is False and fct["o8"].in_analysis_window is None
    assert fct["o8"].has_delivery_measurement is False
    assert o1.customer_zip_prefix == "01037" and o1.customer_lat == -23.5


def test_item_fact_categories(spark, folder):
    lines = {(r.order_id, r.order_item_id): r for r in jobs.fct_order_items(spark, folder).collect()}
    assert ("o_missing", 1) not in lines and len(lines) == 5
    assert lines[("o1", 2)].category == "unknown" and lines[("o1", 2)].category_missing
    assert lines[("o2", 1)].category == "slug_sem_traducao" and lines[("o2", 1)].category_untranslated
    assert lines[("o1", 1)].category == "wooden_toys"
    assert lines[("o1", 2)].is_interstate is True and lines[("o1", 1)].is_interstate is False


def test_audits(spark, folder):
    rules = {r.rule: r.n_rows for r in jobs.business_checks(spark, folder).collect()}
    assert rules["item price <= 0"] == 1
    assert rules["repeat customers"] == 1
    assert rules["review_id reused across different orders"] == 1
    assert rules["orders carrying more than one review"] == 1
    assert rules["orders fulfilled by more than one seller"] == 1
    assert rules["delivered orders missing a delivery date"] == 1
    refs = {r.relationship: r.n_orphans for r in jobs.referential_checks(spark, folder).collect()}
    assert refs["items pointing to a missing order"] == 1
    assert refs["categories without translation"] == 1
    assert refs["products without category"] == 1
    casts = {r.column_checked: (r.failed_casts, r.blank_source) for r in jobs.cast_audit(spark, folder).collect()}
    assert casts["market_orders.order_purchase_timestamp"] == (1, 0)
    assert casts["market_orders.order_estimated_delivery_date"] == (0, 1)
    assert casts["order_items.price"] == (1, 0)
    keys = {r.declared_key: r.duplicate_rows for r in jobs.key_checks(spark, folder).collect()}
    assert keys["stg_customers / customer_unique_id"] == 1
    assert len(jobs.quality_report(spark, folder).collect()) == 45


def test_money_is_conserved(spark, folder):
    totals = {(r.measure, r.layer): r.total for r in jobs.money_conservation(spark, folder).collect()}
    assert totals[("items", "stg")] == D("351.00") == totals[("items", "int")]
    assert totals[("items", "fct_orders")] == D("350.00") == totals[("items", "fct_order_items")]
    assert totals[("payments", "stg")] == D("425.00") == totals[("payments", "fct_orders")]


def test_cohort_repeat_and_censoring(spark, folder):
    cohorts = by_id(jobs.kpi_cohort_retention_90d(spark, folder), "cohort_month")
    march = [v for k, v in cohorts.items() if k is not None and str(k) == "2017-03-01"][0]
    assert (march.n_new_customers, march.n_repeated_within_90d) == (1, 1)
    for row in cohorts.values():
        assert row.n_repeated_within_90d <= row.n_new_customers


def test_export_refuses_an_all_null_check_sum(spark, folder):
    # No category reaches 100 orders here, so the category result is empty and its check sum is NULL.
    with pytest.raises(ReconciliationError, match="kpi_delay_by_category"):
        jobs.export_reconciled_aggregates(spark, folder)
    assert jobs.reconcile_export(spark, folder).first().matches is True


def test_export_manifest(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    manifest = {r.file_name: r for r in jobs.export_reconciled_aggregates(spark, folder).collect()}
    assert len(manifest) == 18
    assert manifest["kpi_sales_monthly"].reconciled_on == "items_value"
    assert manifest["delay_distribution"].reconciled_on == "row count"


def test_layered_build_reports_layers_in_order(spark, folder):
    rows = jobs.layered_build(spark, folder).collect()
    layers = [r.layer for r in rows]
    order = ["raw", "stg", "qa", "int", "mart", "kpi"]
    assert [l for i, l in enumerate(layers) if i == 0 or layers[i - 1] != l] == order
    counts = {r.table_name: r.n_rows for r in rows}
    assert counts["market_orders"] == len(ROWS["market_orders"])
    assert counts["fct_orders"] == counts["stg_orders"] == len(ROWS["market_orders"])
    assert counts["fct_order_items"] <= counts["stg_order_items"]
    assert counts["kpi_definitions"] == 10


def files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names}


def test_selective_rebuild_leaves_other_layers(spark, folder):
    jobs.layered_build(spark, folder).collect()
    root = pipeline_for(spark, folder).store.root.removeprefix("file:")
    before = files(root)
    rebuilt = jobs.selective_layer_rebuild(spark, folder).collect()
    assert [r.layer for r in rebuilt] == ["stg"] * 9 + ["int"] * 3
    after = files(root)
    assert {f.split(root)[1].split("/")[1] for f in after.keys() - before.keys()} == {"stg", "int"}
    assert all(before[f] == at for f, at in after.items() if f in before)
    with pytest.raises(ValueError, match="no layer matches"):
        build.rebuild_layers(spark, folder, ["staging"])


def test_reruns_see_changed_sources_and_keep_one_former_build(spark):
    root = tempfile.mkdtemp(prefix="grainmart-changing-")

    def put(name, rows):
        spark.createDataFrame(rows, SOURCES[name].schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")

    for name, rows in ROWS.items():
        put(name, rows)
    assert jobs.stg_sellers(spark, root).count() == 2
    assert {r.source_table: r.n_rows for r in jobs.ingest_raw_sources(spark, root).collect()}["sellers"] == 2
    put("sellers", [*ROWS["sellers"], ("s3", "1", "x", "QA")])
    assert jobs.stg_sellers(spark, root).count() == 3
    assert {r.source_table: r.n_rows for r in jobs.ingest_raw_sources(spark, root).collect()}["sellers"] == 3
    built = {r.table_name: r.n_rows for r in jobs.layered_build(spark, root).collect()}
    assert built["sellers"] == built["stg_sellers"] == 3
    jobs.layered_build(spark, root)
    store = pipeline_for(spark, root).store.root.removeprefix("file:")
    before = len(files(store))
    jobs.layered_build(spark, root).collect()
    assert len(files(store)) == before


def test_two_builds_agree(spark, folder):
    rows = jobs.rebuild_reproducibility(spark, folder).collect()
    assert len(rows) == 20 and all(r.identical and r.n_rows_first == r.n_rows_second for r in rows)
    assert {r.result_name: r.n_rows_first for r in rows}["fct_orders"] == len(ROWS["market_orders"])


def test_facts_are_built_without_writing_the_tables_before_them(spark, folder):
    direct, layered = Pipeline(spark, folder), Pipeline(spark, folder)
    build.build_layers(layered, build.LAYERS[:-1])
    for name in ("fct_orders", "fct_order_items"):
        assert quality.compare_rows(name, getattr(direct, name)(), getattr(layered, name)()).first().identical
    assert set(direct.built) == {"stg_geolocation", "fct_orders", "fct_order_items"}


def test_definitions_write_only_the_audits_that_they_quote(spark, folder):
    p = Pipeline(spark, folder)
    assert dict(build.kpi_builders(p))["kpi_definitions"]().count() == 10
    assert set(p.built) == {"referential_checks", "business_checks"}


def test_source_rows_are_dealt_out_anew_without_a_shuffle(spark, folder, monkeypatch):
    p = Pipeline(spark, folder, source_partitions=3)
    plans, write = [], p.store.write

    def noted(layer, name, df, partition_by=None):
        plans.append(df._jdf.queryExecution().toString())
        return write(layer, name, df, partition_by)

    monkeypatch.setattr(p.store, "write", noted)
    p.ingest_source("market_orders")
    rows = p.raw("market_orders")
    assert "Exchange" not in plans[0] and "Repartition" not in plans[0]
    assert len(rows.inputFiles()) >= 3 and sorted(map(tuple, rows.collect()), key=repr) == sorted(ROWS["market_orders"], key=repr)


def test_compared_rows_travel_as_digests_and_differ_by_any_value(spark):
    def rows(*values):
        return spark.createDataFrame(values, "a string, b string, x double")

    first = rows(("1", None, 0.5), (None, "1", 0.5), ("", None, 0.5), ("a", "1:b", None), ("a", "a", 0.1), ("a", "a", 0.1))
    second = rows((None, "1", 0.5), ("1", None, 0.5), (None, "", 0.5), ("a1:", "b", None), ("a", "a", 0.1), ("a ", "a", 0.1))
    compared = quality.compare_rows("made", first, second)
    assert tuple(compared.first()) == ("made", 6, 6, 6, False)
    assert tuple(quality.compare_rows("made", first, first.repartition(3)).first()) == ("made", 6, 6, 0, True)
    shuffles = [line for line in compared._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and all("digest" in line for line in shuffles)
