"""Stated values of results that no reference SQL covers, on the hand-made marketplace."""

from __future__ import annotations

import datetime as dt

import pytest

from grainmart import jobs
from tests.test_fixture_pipeline import ROWS, folder

__all__ = ["folder"]  # the marketplace fixture, shared with these tests


def test_manifest(spark, folder):
    got = {r.source_table: (r.n_rows, r.n_columns) for r in jobs.ingest_raw_sources(spark, folder).collect()}
    assert got == {name: (len(rows), len(rows[0])) for name, rows in ROWS.items()}


def test_headline_and_months(spark, folder):
    tiles = jobs.headline_tiles(spark, folder).first()
    # o1, o2 and o5 are measured; only o2 is late. o1, o2, o4, o5 and o6 are sales in the window.
    assert (tiles.n_measured_orders, tiles.n_late_orders, tiles.late_rate_pct, tiles.n_sale_orders) == (3, 1, 33.33, 5)
    assert float(tiles.items_value) == 350.0 and tiles.median_delay_days == 0.0
    months = {r.metric: r for r in jobs.first_vs_last_month(spark, folder).collect()}
    assert (months["orders"].first_month, months["orders"].last_month) == (dt.date(2017, 3, 1), dt.date(2018, 2, 1))
    assert (months["items_value"].first_value, months["items_value"].last_value) == (150.0, None)


def test_checks_pass(spark, folder):
    assert {r.check_name: (r.parts_total, r.population, r.equal) for r in jobs.partition_checks(spark, folder).collect()} == {
        "kpi_delay_by_state": (3, 3, True), "kpi_reviews_by_delay_bucket": (3, 3, True), "kpi_reviews_by_punctuality": (3, 3, True)}
    checks = jobs.schema_contract_check(spark, folder).collect()
    assert len(checks) == 13 and all(r.passes for r in checks)


def test_state_series(spark, folder):
    rows = {r.customer_state: r for r in jobs.late_rate_ci_series(spark, folder).collect()}
    sp = rows["QA"]
    assert (sp.n_orders, sp.n_late_orders, sp.late_rate_pct, sp.months) == (2, 1, 50.0, [])
    assert sp.arm_up == pytest.approx(sp.ci_upper_pct - 50) and sp.arm_down == pytest.approx(50 - sp.ci_lower_pct)


def test_approximate_results(spark, folder):
    exact = {r.zip_prefix: r for r in jobs.stg_geolocation(spark, folder).collect()}
    for r in jobs.stg_geolocation_approx(spark, folder).collect():
        assert (r.city, r.state, r.source_points) == (exact[r.zip_prefix].city, exact[r.zip_prefix].state, exact[r.zip_prefix].source_points)
        assert abs(r.lat - exact[r.zip_prefix].lat) <= 0.1
    quantiles = {r.customer_state: tuple(r)[1:] for r in jobs.approx_delay_quantiles_by_state(spark, folder).collect()}
    assert quantiles == {"QA": (2, 0, 5), "QB": (1, -10, -10)}
    people = {str(r.purchase_month)[:7]: (r.n_orders, r.approx_customers) for r in jobs.approx_active_customers_monthly(spark, folder).collect()}
    assert people == {m: (1, 1) for m in ("2017-03", "2017-04", "2017-06", "2018-01", "2018-02")}


def test_chart_points(spark, folder):
    points = {(r.figure, r.series, r.label): (r.value, r.n) for r in jobs.report_chart_data(spark, folder).collect()}
    assert points["sales", "items_value", "2017-03"] == (150.0, 1)
    assert points["delays", "n_orders", "5"] == (1.0, 1)
    assert points["reviews", "pct_1_2_star", "late 4-7 days"] == (100.0, 1)
    assert points["states", "late_rate_pct", "QA"] == (50.0, 2)
    assert not [p for p in points if p[0] == "cohorts"]  # none has 100 people


def test_quality_report_holds_every_audit(spark, folder):
    report = {(r.section, r.item): r.count_1 for r in jobs.quality_report(spark, folder).collect()}
    assert report["cast", "order_items.price"] == 1
    assert report["keys", "stg_customers / customer_unique_id"] == 1
    assert report["references", "items pointing to a missing order"] == 1
    assert report["rules", "item price <= 0"] == 1
