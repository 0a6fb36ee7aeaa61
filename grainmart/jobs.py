"""Runnable jobs: each takes a Spark session and the folder holding the raw sources.

Jobs share one ``Pipeline`` per (application, folder): a fact, or any other table
that a job asks for, is built and written once, and every later job reads the
written table. When a source file has changed, they are built again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainmart.plans import build, delivery, histories, kpis, late_risk, people, products, quality, rejects, reports, staging
from grainmart.plans.pipeline import Pipeline, pipeline_for
from grainmart.sources.export import export, export_and_reconcile, reconciliation_frame


def _p(spark: SparkSession, source_dir: str) -> Pipeline:
    return pipeline_for(spark, source_dir)


# -- ingest and build ------------------------------------------------------------

def ingest_raw_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return build.ingest(pipeline_for(spark, source_dir, fresh=True))


def layered_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return build.layered_build(spark, source_dir)


def selective_layer_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged and order-grain tables built again, all others left alone."""
    return build.rebuild_layers(spark, source_dir, ("stg", "int"))


def sql_result_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return build.sql_result_catalog(spark, source_dir)


def rebuild_reproducibility(spark: SparkSession, source_dir: str) -> DataFrame:
    return build.rebuild_reproducibility(spark, source_dir)


# -- staging -----------------------------------------------------------------------

def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir).stg("stg_orders")


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir).stg("stg_order_items")


def stg_order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir).stg("stg_order_payments")


def stg_order_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir).stg("stg_order_reviews")


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir).stg("stg_customers")


def stg_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir).stg("stg_sellers")


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir).stg("stg_products")


def stg_category_translation(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir).stg("stg_category_translation")


def stg_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir).stg("stg_geolocation")


def stg_geolocation_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return p.table("stg", "stg_geolocation_approx",
                   lambda: staging.stg_geolocation(p.raw("geolocation"), exact=False))


# -- audits ------------------------------------------------------------------------

def _audit(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return build.audit(_p(spark, source_dir), name)


def cast_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return _audit(spark, source_dir, "cast_audit").orderBy("entry_order").drop("entry_order")


def key_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return _audit(spark, source_dir, "key_checks").orderBy("entry_order").drop("entry_order")


def referential_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return _audit(spark, source_dir, "referential_checks").orderBy("entry_order").drop("entry_order")


def business_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return _audit(spark, source_dir, "business_checks").orderBy("entry_order").drop("entry_order")


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    audits = ("cast_audit", "key_checks", "referential_checks", "business_checks")
    built = _p(spark, source_dir).together(*[lambda n=n: _audit(spark, source_dir, n) for n in audits])
    return quality.quality_report(*built).orderBy("section_order", "entry_order")


def _any_table(p: Pipeline, name: str) -> DataFrame:
    if name.startswith("stg_"):
        return p.stg(name)
    return getattr(p, name)()


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    names = [name for name, _, _ in quality.TABLE_SPECS]
    tables = dict(zip(names, p.together(*[lambda n=n: _any_table(p, n) for n in names])))
    return quality.column_profile(tables.__getitem__)


def grain_check(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return quality.grain_check([
        ("items_by_order", p.items_by_order(), "order_id"),
        ("payments_by_order", p.payments_by_order(), "order_id"),
        ("reviews_by_order", p.reviews_by_order(), "order_id"),
        ("stg_geolocation", p.stg("stg_geolocation"), "zip_prefix"),
        ("fct_orders", p.fct_orders(), "order_id"),
    ])


def money_conservation(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    fct, fci = p.fct_orders(), p.fct_order_items()
    items, ibo = p.stg("stg_order_items"), p.items_by_order()
    return quality.money_conservation([
        ("items", "stg", items, "item_price"), ("items", "int", ibo, "items_value"),
        ("items", "fct_orders", fct, "items_value"), ("items", "fct_order_items", fci, "item_price"),
        ("freight", "stg", items, "freight_value"), ("freight", "int", ibo, "freight_value"),
        ("freight", "fct_orders", fct, "freight_value"), ("freight", "fct_order_items", fci, "freight_value"),
        ("payments", "stg", p.stg("stg_order_payments"), "payment_value"),
        ("payments", "int", p.payments_by_order(), "payments_value"),
        ("payments", "fct_orders", fct, "payments_value"),
    ])


def order_money_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.order_money_balance(_p(spark, source_dir).fct_orders())


def late_flag_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_flag_consistency(_p(spark, source_dir).fct_orders())


def partition_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    fct = _p(spark, source_dir).fct_orders()
    return quality.partition_checks(fct, kpis.kpi_delay_by_state(fct), kpis.kpi_reviews_by_delay_bucket(fct),
                                    kpis.kpi_reviews_by_punctuality(fct))


def schema_contract_check(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    results = {name: make() for name, make in build.kpi_builders(p)}
    definitions = results.pop("kpi_definitions")
    return quality.schema_contract_check(spark, list(results.items()), definitions)


def lost_line_check(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return quality.lost_line_check({
        "order_items": (p.stg("stg_order_items"), "item_price"), "campaign_items": (p.campaign_items(), "item_price"),
        "order_payments": (p.stg("stg_order_payments"), "payment_value")}, p.fct_orders(), p.fct_order_items())


def rejected_source_values(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return p.table("qa", "rejected_source_values", lambda: rejects.rejected_values(p.raw))


# -- order grain and facts -----------------------------------------------------------

def items_by_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir).items_by_order()


def payments_by_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir).payments_by_order()


def reviews_by_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir).reviews_by_order()


def fct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir).fct_orders()


def fct_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir).fct_order_items()


# -- KPI results ---------------------------------------------------------------------

def _fct(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir).fct_orders()


def _fci(spark: SparkSession, source_dir: str) -> DataFrame:
    return _p(spark, source_dir).fct_order_items()


def kpi_sales_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.kpi_sales_monthly(_fct(spark, source_dir))


def kpi_delay_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.kpi_delay_by_state(_fct(spark, source_dir))


def kpi_delay_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.kpi_delay_by_category(_fci(spark, source_dir))


def kpi_review_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.kpi_review_coverage(_fct(spark, source_dir))


def kpi_reviews_by_punctuality(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.kpi_reviews_by_punctuality(_fct(spark, source_dir))


def kpi_reviews_by_delay_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.kpi_reviews_by_delay_bucket(_fct(spark, source_dir))


def kpi_category_priority(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.kpi_category_priority(kpi_delay_by_category(spark, source_dir), _fct(spark, source_dir))


def kpi_state_priority(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.kpi_state_priority(kpi_delay_by_state(spark, source_dir), _fct(spark, source_dir))


def kpi_state_late_rate_ci(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.kpi_state_late_rate_ci(_fct(spark, source_dir))


def kpi_category_late_rate_ci(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.kpi_category_late_rate_ci(kpi_delay_by_category(spark, source_dir), _fct(spark, source_dir))


def kpi_customer_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.kpi_customer_orders(_fct(spark, source_dir))


def kpi_cohort_retention_90d(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.kpi_cohort_retention_90d(_fct(spark, source_dir))


def kpi_definitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return dict(build.kpi_builders(_p(spark, source_dir)))["kpi_definitions"]()


# -- exported aggregates ----------------------------------------------------------------

def delay_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.delay_distribution(_fct(spark, source_dir))


def late_rate_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.late_rate_monthly(_fct(spark, source_dir))


def payment_mix_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.payment_mix_monthly(_fct(spark, source_dir))


def delay_by_seller_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.delay_by_seller_state(_fci(spark, source_dir))


def late_rate_state_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.late_rate_state_monthly(_fct(spark, source_dir))


# Check column per exported result (None reconciles by row count).
EXPORT_CHECKS = {
    "kpi_sales_monthly": "items_value", "kpi_delay_by_state": "n_orders", "kpi_delay_by_category": "n_orders",
    "kpi_customer_orders": "n_customers", "kpi_cohort_retention_90d": "n_new_customers",
}


def export_reconciled_aggregates(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    results = [(name, make(), EXPORT_CHECKS.get(name)) for name, make in build.exported_results(p)]
    return export_and_reconcile(spark, p.store.new_folder("exports", "all"), results)


def reconcile_export(spark: SparkSession, source_dir: str) -> DataFrame:
    path = _p(spark, source_dir).store.new_folder("exports", "kpi_sales_monthly")
    return reconciliation_frame(spark, export(spark, path, kpi_sales_monthly(spark, source_dir), "items_value")[0])


# -- report figures --------------------------------------------------------------------

def headline_tiles(spark: SparkSession, source_dir: str) -> DataFrame:
    fct = _fct(spark, source_dir)
    return reports.headline_tiles(fct, kpis.kpi_sales_monthly(fct), kpis.kpi_reviews_by_punctuality(fct),
                                  kpis.kpi_review_coverage(fct), kpis.kpi_cohort_retention_90d(fct))


def orders_per_person_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.orders_per_person_buckets(kpi_customer_orders(spark, source_dir)).orderBy("bucket")


def payment_mix_top2(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.payment_mix_top2(payment_mix_monthly(spark, source_dir))


def late_rate_ci_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.late_rate_ci_series(kpi_state_late_rate_ci(spark, source_dir),
                                       late_rate_state_monthly(spark, source_dir))


def window_vs_boundary_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.window_vs_boundary_months(_fct(spark, source_dir))


def first_vs_last_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.first_vs_last_month(kpi_sales_monthly(spark, source_dir))


def measurability_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.measurability_funnel(_fct(spark, source_dir))


def delay_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.delay_summary(_fct(spark, source_dir))


def top_categories_by_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_categories_by_volume(kpi_category_priority(spark, source_dir))


def top_states_by_excess(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_states_by_excess(kpi_state_priority(spark, source_dir))


def top_states_by_late_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_states_by_late_rate(kpi_state_priority(spark, source_dir))


def state_speed_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.state_speed_bands(kpi_state_priority(spark, source_dir))


def multi_seller_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.multi_seller_comparison(_fct(spark, source_dir))


def spike_months_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.spike_months_comparison(_fct(spark, source_dir))


def spike_months_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.spike_months_lead_times(_fct(spark, source_dir))


def volume_late_rate_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.volume_late_rate_correlation(_fct(spark, source_dir))


def category_spread_at_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_spread_at_volume(kpi_category_priority(spark, source_dir))


def late_share_of_low_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.late_share_of_low_scores(_fct(spark, source_dir))


def top5_state_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top5_state_concentration(kpi_state_priority(spark, source_dir))


def late_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.late_order_value(_fct(spark, source_dir))


def state_verdict_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.verdict_counts(kpi_state_late_rate_ci(spark, source_dir), "n_states")


def category_verdict_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.verdict_counts(kpi_category_late_rate_ci(spark, source_dir), "n_categories")


def censored_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.censored_cohorts(kpi_cohort_retention_90d(spark, source_dir))


def report_chart_data(spark: SparkSession, source_dir: str) -> DataFrame:
    results = dict(build.exported_results(_p(spark, source_dir)))
    return reports.report_chart_data(lambda name: results[name]())


# -- deliveries and people ---------------------------------------------------------------

def delay_by_category_exact_skew(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery delay by category for campaign lines, most of which can be of one category."""
    return kpis.kpi_delay_by_category(_p(spark, source_dir).campaign_lines())


def final_leg_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _p(spark, source_dir)
    return delivery.final_leg_by_state(p.fct_orders(), p.fct_order_items(), p.stg("stg_sellers"), p.stg("stg_geolocation"))


def route_promise_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.route_promise_plan(_fct(spark, source_dir), _fci(spark, source_dir))


def seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.seller_scorecard(_fct(spark, source_dir), _fci(spark, source_dir))


def person_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return people.person_lifetime_value(_fct(spark, source_dir))


def payment_approval_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return people.payment_approval_lag(_fct(spark, source_dir))


def low_score_comment_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    return people.low_score_comment_terms(_fct(spark, source_dir), _p(spark, source_dir).stg("stg_order_reviews"))


def delivery_backlog_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return histories.delivery_backlog_daily(_fct(spark, source_dir))


def person_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return histories.person_address_history(_fct(spark, source_dir))


def late_risk_at_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_risk.late_risk_at_purchase(_fct(spark, source_dir), _fci(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs over shop and campaign lines."""
    p = _p(spark, source_dir)
    return products.products_bought_together(p.fct_orders(), p.stg("stg_order_items"), p.campaign_items())


def product_low_score_ci(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.product_low_score_ci(_fct(spark, source_dir), _fci(spark, source_dir))


# -- approximate variants for very large volumes -------------------------------------------

def approx_delay_quantiles_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    m = kpis.measured(_fct(spark, source_dir))
    q = F.percentile_approx("delay_days", [0.5, 0.9], 10000)
    return m.groupBy("customer_state").agg(F.count(F.lit(1)).alias("n_orders"), q.alias("_q")).select(
        "customer_state", "n_orders", F.col("_q")[0].cast("int").alias("approx_median_delay_days"),
        F.col("_q")[1].cast("int").alias("approx_p90_delay_days"))


def approx_active_customers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = kpis.sale_window(_fct(spark, source_dir))
    return rows.groupBy("purchase_month").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.approx_count_distinct("customer_unique_id", 0.01).alias("_approx")).select(
        "purchase_month", "n_orders", F.least(F.col("_approx"), F.col("n_orders")).alias("approx_customers"))
