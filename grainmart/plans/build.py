"""Ingest and the ordered layered build.

``ingest`` checks that all nine sources exist before reading any of them,
then writes each one as an all-text raw table. ``layered_build`` runs every
layer strictly in dependency order, each step reading only tables written by
earlier steps, and stops at the first failure naming the step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainmart.functions.sql import register
from grainmart.operators.joins import attach_scalars
from grainmart.plans import kpis, quality, reports
from grainmart.plans.pipeline import STAGING, Pipeline, pipeline_for
from grainmart.sources.raw import SOURCES
from grainmart.sources.store import TableStore


class BuildStepError(RuntimeError):
    def __init__(self, step: str, cause: BaseException):
        self.step = step
        super().__init__(f"build failed at step {step}: {cause}")


def ingest(pipeline: Pipeline) -> DataFrame:
    """Write the nine raw sources as text tables; manifest of rows and columns per source.

    Give it a fresh pipeline to read the sources again.
    """
    pipeline.check_sources()
    names = list(SOURCES)
    rows = list(zip(names, pipeline.together(*[lambda n=n: pipeline.ingest_source(n) for n in names])))
    parts = [t.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("source_table"), "n_rows", F.lit(len(t.columns)).alias("n_columns"))
        for name, t in rows]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def kpi_builders(p: Pipeline) -> list[tuple[str, Callable[[], DataFrame]]]:
    def delays() -> DataFrame:
        return kpis.kpi_delay_by_category(p.fct_order_items())

    def by_category() -> DataFrame:
        """Written once for the other results on categories, as it takes a shuffle of all lines."""
        return p.table("kpi", "kpi_delay_by_category", delays)

    return [
        ("kpi_definitions", lambda: kpis.kpi_definitions(audit(p, "referential_checks"), audit(p, "business_checks"))),
        ("kpi_sales_monthly", lambda: kpis.kpi_sales_monthly(p.fct_orders())),
        ("kpi_delay_by_category", delays),
        ("kpi_delay_by_state", lambda: kpis.kpi_delay_by_state(p.fct_orders())),
        ("kpi_reviews_by_punctuality", lambda: kpis.kpi_reviews_by_punctuality(p.fct_orders())),
        ("kpi_reviews_by_delay_bucket", lambda: kpis.kpi_reviews_by_delay_bucket(p.fct_orders())),
        ("kpi_review_coverage", lambda: kpis.kpi_review_coverage(p.fct_orders())),
        ("kpi_category_priority", lambda: kpis.kpi_category_priority(by_category(), p.fct_orders())),
        ("kpi_state_priority", lambda: kpis.kpi_state_priority(kpis.kpi_delay_by_state(p.fct_orders()),
                                                               p.fct_orders())),
        ("kpi_state_late_rate_ci", lambda: kpis.kpi_state_late_rate_ci(p.fct_orders())),
        ("kpi_category_late_rate_ci", lambda: kpis.kpi_category_late_rate_ci(by_category(), p.fct_orders())),
        ("kpi_customer_orders", lambda: kpis.kpi_customer_orders(p.fct_orders())),
        ("kpi_cohort_retention_90d", lambda: kpis.kpi_cohort_retention_90d(p.fct_orders())),
    ]


LAYERS = ("raw", "stg", "qa", "int", "mart", "kpi")
Step = tuple[str, Callable[[], DataFrame]]


def audit_builders(p: Pipeline) -> list[Step]:
    return [("cast_audit", lambda: quality.cast_audit(p.raw)), ("key_checks", lambda: quality.key_checks(p.rows)),
            ("referential_checks", lambda: quality.referential_checks(p.rows)),
            ("business_checks", lambda: quality.business_checks(p.rows))]


def audit(p: Pipeline, name: str) -> DataFrame:
    return p.table("qa", name, dict(audit_builders(p))[name])


def steps(p: Pipeline, layer: str) -> list[Step]:
    """The tables of one layer in report order, with what builds and writes them."""
    if layer == "raw":
        return [(name, lambda n=name: p.ingest_source(n)) for name in SOURCES]
    if layer == "stg":
        return [(name, lambda n=name: p.stg(n)) for name in STAGING]
    if layer == "int":
        return [(name, getattr(p, name)) for name in ("items_by_order", "payments_by_order", "reviews_by_order")]
    if layer == "mart":
        return [("fct_orders", p.fct_orders), ("fct_order_items", p.fct_order_items)]
    builders = audit_builders(p) if layer == "qa" else kpi_builders(p)
    return [(name, lambda n=name, b=build: p.table(layer, n, b)) for name, build in builders]


def build_layers(p: Pipeline, layers: Iterable[str]) -> DataFrame:
    """Build the layers' tables that aren't built yet; one row per table with its row count.

    Layers run in order, each reading only tables written by earlier ones; the
    tables of one layer are built together. The first failing step (in report
    order) stops the build and is named.
    """
    def attempt(run: Callable[[], DataFrame]) -> tuple[DataFrame | None, Exception | None]:
        try:
            return run(), None
        except Exception as error:
            return None, error

    report = []
    for layer in [x for x in LAYERS if x in set(layers)]:
        named = steps(p, layer)
        results = p.together(*[lambda r=run: attempt(r) for _, run in named])
        for (name, _), (table, error) in zip(named, results):
            if error is not None:
                raise BuildStepError(name, error) from error
            report.append(table.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "n_rows"))
    return reduce(DataFrame.unionByName, report)


def layered_build(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Rebuild every table from the sources (see ``build_layers``), then publish the results.

    SQL users read both facts and every KPI by name, as in ``SELECT * FROM
    kpi_sales_monthly``. The names give the former build until this one is
    complete, and results taken from the former build stay readable until the
    next one is.
    """
    p = pipeline_for(spark, source_dir, fmt, fresh=True)
    p.check_sources()
    report = build_layers(p, LAYERS)
    publish(p)
    return report


_PUBLISHED: dict[TableStore, set[str]] = {}


def published_names(p: Pipeline) -> list[str]:
    return [name for layer in ("mart", "kpi") for name, _ in steps(p, layer)]


def publish(p: Pipeline) -> None:
    """Let the names in SQL stand for this build, and delete the tables of builds before the former one."""
    register(p.spark)
    for name in published_names(p):
        p.built[name].createOrReplaceTempView(name)
    own = set(p.folders.values())
    former = _PUBLISHED.get(p.store, set()) | set(p.former.folders.values() if p.former else ())
    p.store.keep_only(own | former)
    p.former, _PUBLISHED[p.store] = None, own


def sql_result_catalog(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Publish all results, build them again, and count the rows behind every name, and those of the results taken before."""
    layered_build(spark, source_dir, fmt)
    names = published_names(pipeline_for(spark, source_dir, fmt))
    earlier = {name: spark.table(name) for name in names}
    layered_build(spark, source_dir, fmt)
    rows = []
    for name in names:
        now = spark.sql(f"SELECT * FROM {name}")
        counts = attach_scalars(now.agg(F.count(F.lit(1)).alias("n_rows")), earlier[name].agg(F.count(F.lit(1)).alias("n_rows_earlier")))
        rows.append(counts.select(F.lit(name).alias("result_name"), "n_rows", F.lit(len(now.columns)).alias("n_columns"), "n_rows_earlier"))
    return reduce(DataFrame.unionByName, rows)


def rebuild_layers(spark: SparkSession, source_dir: str, layers: Iterable[str], fmt: str = "parquet") -> DataFrame:
    """Build only the chosen layers again, from the stored tables before them; others stay as they are.

    Tables that were never built are built first. Fails without a change if no layer has one of the names.
    """
    chosen = [layer for layer in LAYERS[1:] if layer in set(layers)]
    if not chosen:
        raise ValueError(f"no layer matches {sorted(set(layers))}; there are {', '.join(LAYERS[1:])}")
    p = pipeline_for(spark, source_dir, fmt)
    p.check_sources()
    build_layers(p, LAYERS)
    for layer in chosen:
        p.forget(name for name, _ in steps(p, layer))
    report = build_layers(p, chosen)
    publish(p)
    return report


def exported_results(p: Pipeline) -> list[Step]:
    """All KPI results, and the aggregates that are exported beside them."""
    return [*kpi_builders(p),
            ("delay_distribution", lambda: reports.delay_distribution(p.fct_orders())),
            ("late_rate_monthly", lambda: reports.late_rate_monthly(p.fct_orders())),
            ("payment_mix_monthly", lambda: reports.payment_mix_monthly(p.fct_orders())),
            ("delay_by_seller_state", lambda: reports.delay_by_seller_state(p.fct_order_items())),
            ("late_rate_state_monthly", lambda: reports.late_rate_state_monthly(p.fct_orders()))]


def rebuild_reproducibility(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Build everything twice, in two separate places, and count the rows in which the results differ.

    The second build deals the source rows out anew, to other files and partitions.
    """
    builds = [Pipeline(spark, source_dir, fmt), Pipeline(spark, source_dir, fmt, source_partitions=7)]
    for p in builds:
        p.check_sources()
        build_layers(p, LAYERS[:-1])
    results = [dict([*exported_results(p), ("fct_orders", p.fct_orders), ("fct_order_items", p.fct_order_items)]) for p in builds]
    return reduce(DataFrame.unionByName, [quality.compare_rows(name, results[0][name](), results[1][name]()) for name in results[0]])
