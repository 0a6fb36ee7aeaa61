"""The layered build: raw -> staging -> order-grain collapses -> facts.

A ``Pipeline`` is bound to one source folder. Each layer table is built the
first time it is asked for, written once to the run's table store and then
read back by every later step, so KPI results read the written facts rather
than recomputing the joins. Staged and collapsed tables that nobody has asked
for yet aren't written only to build another table: it reads their sources.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainmart.plans import orders as order_plans
from grainmart.plans import staging
from grainmart.sources.raw import CAMPAIGN_ITEMS, SOURCES, check_sources, read_source, source_state
from grainmart.sources.store import TableStore

# Staging job name -> (raw source, typing function).
STAGING = {
    "stg_orders": ("market_orders", staging.stg_orders),
    "stg_order_items": ("order_items", staging.stg_order_items),
    "stg_order_payments": ("order_payments", staging.stg_order_payments),
    "stg_order_reviews": ("order_reviews", staging.stg_order_reviews),
    "stg_customers": ("customers", staging.stg_customers),
    "stg_sellers": ("sellers", staging.stg_sellers),
    "stg_products": ("products", staging.stg_products),
    "stg_category_translation": ("category_translation", staging.stg_category_translation),
    "stg_geolocation": ("geolocation", staging.stg_geolocation),
}
# Order-grain table -> (staged table, collapse to one row per order).
COLLAPSES = {
    "items_by_order": ("stg_order_items", order_plans.items_by_order),
    "payments_by_order": ("stg_order_payments", order_plans.payments_by_order),
    "reviews_by_order": ("stg_order_reviews", order_plans.reviews_by_order),
}
CAMPAIGN = "stg_campaign_items"
MONTH = "purchase_month"  # facts are partitioned by it
PART = "source_part"  # raw tables are partitioned by it if their rows are dealt out anew


class Pipeline:
    """With ``source_partitions``, raw tables are written in so many parts, each with some rows of every file of the source."""

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet",
                 store: TableStore | None = None, source_partitions: int | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt
        self.source_partitions = source_partitions
        self.store = store or TableStore(spark)
        self.built: dict[str, DataFrame] = {}
        self.folders: dict[str, str] = {}
        self.former: Pipeline | None = None
        self._lock = threading.Lock()
        self._table_locks: dict[str, threading.RLock] = {}

    # -- raw -------------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        """The raw text table: the written copy once ingested, else the source as read."""
        if f"raw_{name}" in self.built:
            return self.built[f"raw_{name}"].drop(PART)
        return read_source(self.spark, self.source_dir, name, self.fmt)

    def ingest_source(self, name: str) -> DataFrame:
        """Write one source as an all-text raw table; later layers read this copy."""
        if not self.source_partitions:
            return self.table("raw", f"raw_{name}", lambda: self.raw(name))
        part = F.monotonically_increasing_id() % self.source_partitions
        return self.table("raw", f"raw_{name}", lambda: self.raw(name).withColumn(PART, part), PART)

    def check_sources(self) -> None:
        check_sources(self.spark, self.source_dir, SOURCES, self.fmt)

    # -- generic materialisation ------------------------------------------
    def table(self, layer: str, name: str, build, partition_by: str | None = None) -> DataFrame:
        """Build and write a table once; concurrent callers of the same name wait for it."""
        with self._lock:
            lock = self._table_locks.setdefault(name, threading.RLock())
        with lock:
            if name not in self.built:
                folder, written = self.store.write(layer, name, build(), partition_by)
                with self._lock:
                    self.folders[name], self.built[name] = folder, written
            return self.built[name]

    def forget(self, names: Iterable[str]) -> None:
        """Build these tables anew when they are next asked for."""
        with self._lock:
            for name in names:
                self.built.pop(name, None)

    def together(self, *builds: Callable[[], DataFrame]) -> list[DataFrame]:
        """Build independent tables at the same time, as concurrent Spark jobs.

        Small stages leave most executor slots idle; submitting independent
        writes together keeps the cluster busy. Results come back in order.
        """
        with ThreadPoolExecutor(max_workers=len(builds)) as pool:
            return [f.result() for f in [pool.submit(b) for b in builds]]

    def rows(self, name: str) -> DataFrame:
        """A staged or order-grain table to build others from: the written one, or else its rows as computed from the source.

        Rows collapsed by order stay with the task of their order, so a join on it shuffles them no more.
        """
        if name in self.built:
            return self.built[name]
        if name in COLLAPSES:
            staged, collapse = COLLAPSES[name]
            return collapse(self.rows(staged))
        source, fn = STAGING[name]
        return fn(self.raw(source))

    def stg(self, name: str) -> DataFrame:
        return self.table("stg", name, lambda: self.rows(name))

    # -- order grain -------------------------------------------------------
    def items_by_order(self) -> DataFrame:
        return self.table("int", "items_by_order", lambda: self.rows("items_by_order"))

    def payments_by_order(self) -> DataFrame:
        return self.table("int", "payments_by_order", lambda: self.rows("payments_by_order"))

    def reviews_by_order(self) -> DataFrame:
        return self.table("int", "reviews_by_order", lambda: self.rows("reviews_by_order"))

    def fct_orders(self) -> DataFrame:
        # The gazetteer is written first: once its size is known, Spark can send it to the orders.
        return self.table("mart", "fct_orders", lambda: order_plans.fct_orders(
            *[self.rows(name) for name in ("stg_orders", "stg_customers", *COLLAPSES)], self.stg("stg_geolocation")), MONTH)

    def _lines(self, items: DataFrame) -> DataFrame:
        return order_plans.fct_order_items(
            items, self.fct_orders(), *[self.rows(name) for name in ("stg_products", "stg_category_translation", "stg_sellers")])

    def fct_order_items(self) -> DataFrame:
        return self.table("mart", "fct_order_items", lambda: self._lines(self.rows("stg_order_items")), MONTH)

    # -- campaign sales: not part of the layered build, as their export is optional ----
    def campaign_items(self) -> DataFrame:
        return self.table("stg", CAMPAIGN, lambda: staging.stg_order_items(
            read_source(self.spark, self.source_dir, CAMPAIGN_ITEMS.name, self.fmt)))

    def campaign_lines(self) -> DataFrame:
        """Campaign lines with category, seller and order columns, as in ``fct_order_items``."""
        return self.table("mart", "fct_campaign_items", lambda: self._lines(self.campaign_items()), MONTH)


_PIPELINES: dict[tuple[str, str, str], tuple[list[tuple[int, ...]], Pipeline]] = {}
_GUARD = threading.Lock()


def pipeline_for(spark: SparkSession, source_dir: str, fmt: str = "parquet", fresh: bool = False) -> Pipeline:
    """The pipeline of a source folder in this application; its tables are built once.

    If a source file has changed since, or with ``fresh``, all tables count as
    not built. Results taken from the earlier ones can still be read.
    """
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), fmt)
    state = source_state(spark, source_dir, [*SOURCES, CAMPAIGN_ITEMS.name], fmt)
    with _GUARD:
        known = _PIPELINES.get(key)
        if fresh or known is None or known[0] != state:
            pipeline = Pipeline(spark, source_dir, fmt, known[1].store if known else None)
            pipeline.former = known[1] if known else None
            _PIPELINES[key] = (state, pipeline)
        return _PIPELINES[key][1]
