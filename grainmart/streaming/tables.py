"""Incrementally maintained order tables and the streams that feed them.

Each table's rows are computed by the batch functions (staging, collapses, fact),
restricted to the keys a batch touches, so after all input the table equals the
batch result. Late rows are simply stored: an item that arrives before its order
joins as soon as the order arrives, because that touches the order's key.

Monthly late rates and cohorts are aggregates of the maintained order fact: run
``reports.late_rate_monthly`` or ``kpis.kpi_cohort_retention_90d`` on its current version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grainmart.operators.collapse import collapse_latest
from grainmart.plans import orders as order_plans
from grainmart.plans import staging
from grainmart.sources.raw import SOURCES
from grainmart.streaming.upsert import BATCH_COLUMN, Rows, Source, UpsertTable, semi_join


def _latest(df: DataFrame, key: str) -> DataFrame:
    """The last version of each row. Of several in one batch, the first in order of their values."""
    keep = [c for c in df.columns if c != key]
    return collapse_latest(df, key, [(BATCH_COLUMN, True), *[(c, False) for c in keep if c != BATCH_COLUMN]], keep)


def _source(name: str, key: str, touched=None) -> Source:
    return Source(name, SOURCES[name].columns, key, touched or (lambda batch, rows: batch.select(key)))


def month_number(at: str) -> Column:
    """Table partition: month as yyyymm, 0 without a time. Updates come mostly for recent months."""
    return F.coalesce(F.date_format(at, "yyyyMM").cast("int"), F.lit(0))


def order_fact_table(spark: SparkSession, root: str, geolocation: DataFrame | None = None,
                     customers: DataFrame | None = None) -> UpsertTable:
    """The order fact, upserted per touched order and partitioned by purchase month.

    ``geolocation`` is the staged gazetteer; ``customers`` optionally gives raw
    customer records held as a table (streamed customer rows override them).
    Sources that never arrive leave their columns empty.
    """
    if geolocation is None:
        geolocation = staging.stg_geolocation(spark.createDataFrame([], SOURCES["geolocation"].schema))

    def customers_touched(batch: DataFrame, rows: Rows) -> DataFrame:
        # A customer record belongs to one order, which is found by two columns of the stored orders.
        return semi_join(rows("market_orders").select("order_id", "customer_id"), batch, "customer_id").select("order_id")

    def compute(rows: Rows, keys: DataFrame) -> DataFrame:
        orders = _latest(rows("market_orders", keys), "order_id")
        buyers = orders.select("customer_id").distinct()
        records = rows("customers", buyers)
        if customers is not None:
            held = customers.select(*SOURCES["customers"].columns, F.lit(-1).cast("bigint").alias(BATCH_COLUMN))
            records = semi_join(held, buyers, "customer_id").unionByName(records)
        return order_plans.fct_orders(
            staging.stg_orders(orders), staging.stg_customers(_latest(records, "customer_id")),
            order_plans.items_by_order(staging.stg_order_items(rows("order_items", keys))),
            order_plans.payments_by_order(staging.stg_order_payments(rows("order_payments", keys))),
            order_plans.reviews_by_order(staging.stg_order_reviews(rows("order_reviews", keys))), geolocation)

    lines = [_source(name, "order_id") for name in ("market_orders", "order_items", "order_payments", "order_reviews")]
    return UpsertTable(spark, root, "order_id", [*lines, _source("customers", "customer_id", customers_touched)],
                       compute, lambda fct: month_number("purchased_at"))


def review_collapse_table(spark: SparkSession, root: str) -> UpsertTable:
    """The latest review of each order, partitioned by the month it was written."""
    return UpsertTable(
        spark, root, "order_id", [_source("order_reviews", "order_id")],
        lambda rows, keys: order_plans.reviews_by_order(staging.stg_order_reviews(rows("order_reviews", keys))),
        lambda reviews: month_number("review_created_at"))


# -- streams ---------------------------------------------------------------------------------

def source_stream(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """A file stream of one raw source, wrapped as (source, JSON payload) so streams can be unioned."""
    cols = SOURCES[name].columns
    return (spark.readStream.schema(SOURCES[name].schema).parquet(folder)
            .select(F.lit(name).alias("source"), F.to_json(F.struct(*cols)).alias("payload")))


def _unwrap(batch: DataFrame, name: str) -> DataFrame:
    return (batch.where(F.col("source") == name)
            .select(F.from_json("payload", SOURCES[name].schema).alias("r")).select("r.*"))


def run_stream(spark: SparkSession, table: UpsertTable, folders: dict[str, str],
               checkpoint: str) -> StreamingQuery:
    """Process every file present in the source folders, then stop (restartable).

    Each micro-batch is applied to ``table`` under its epoch id. The stream's
    checkpoint keeps the source offsets, and a replayed epoch changes nothing, so a
    restart neither loses nor repeats rows.
    """
    streams = [source_stream(spark, name, folder) for name, folder in folders.items()]
    merged = streams[0]
    for s in streams[1:]:
        merged = merged.unionByName(s)

    def apply(batch: DataFrame, epoch: int) -> None:
        batch.persist()  # Every source takes its rows from it; the files are read once.
        present = {r[0] for r in batch.select("source").distinct().collect()}
        if present:
            table.apply(epoch, {name: _unwrap(batch, name) for name in folders if name in present})
        batch.unpersist()

    return (merged.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
