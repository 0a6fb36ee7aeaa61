"""Audit layer: cast losses, declared keys, orphans, business rules, and checks on the facts.

Audits never change data; they count what the staging and fact layers
flagged or kept, so every exclusion a KPI makes can be traced to a number.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainmart.functions.parse import is_blank, parse_double, parse_int, parse_money, parse_time
from grainmart.operators.audit import key_presence, key_profile, keys_without, profile_columns, rows_from_one, rows_without, short_keys
from grainmart.operators.joins import attach_scalars

# -- cast audit ----------------------------------------------------------------

# Audited raw columns in report order: (source, column, typing rule).
CAST_COLUMNS: list[tuple[str, str, Callable[[str], Column]]] = [
    ("market_orders", "order_purchase_timestamp", parse_time),
    ("market_orders", "order_delivered_customer_date", parse_time),
    ("market_orders", "order_estimated_delivery_date", parse_time),
    ("market_orders", "order_approved_at", parse_time),
    ("market_orders", "order_delivered_carrier_date", parse_time),
    ("order_items", "price", parse_money),
    ("order_items", "freight_value", parse_money),
    ("order_payments", "payment_value", parse_money),
    ("order_reviews", "review_score", lambda c: parse_int(c, "smallint")),
    ("geolocation", "geolocation_lat", parse_double),
]


def cast_audit(raw: Callable[[str], DataFrame]) -> DataFrame:
    """Per audited column: values lost by typing and values blank at the source.

    Each source is scanned once with all its columns' counts together.
    """
    parts = []
    for source in dict.fromkeys(s for s, _, _ in CAST_COLUMNS):
        entries = [(i, col, rule) for i, (s, col, rule) in enumerate(CAST_COLUMNS) if s == source]
        one = raw(source).agg(*[
            agg for i, col, rule in entries for agg in (
                F.count_if(~is_blank(col) & rule(col).isNull()).alias(f"f{i}"),
                F.count_if(is_blank(col)).alias(f"b{i}"))])
        parts.append(one.select(F.inline(F.array(*[
            F.struct(F.lit(i + 1).alias("entry_order"), F.lit(f"{source}.{col}").alias("column_checked"),
                     F.col(f"f{i}").alias("failed_casts"), F.col(f"b{i}").alias("blank_source"))
            for i, col, _ in entries]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- key checks ----------------------------------------------------------------

# Declared keys in report order: (table, key columns, expected unique).
DECLARED_KEYS = [
    ("stg_orders", ("order_id",), True),
    ("stg_customers", ("customer_id",), True),
    ("stg_customers", ("customer_unique_id",), False),
    ("stg_order_items", ("order_id", "order_item_id"), True),
    ("stg_order_items", ("order_id",), False),
    ("stg_order_payments", ("order_id", "payment_sequential"), True),
    ("stg_order_payments", ("order_id",), False),
    ("stg_order_reviews", ("review_id",), False),
    ("stg_order_reviews", ("order_id",), False),
    ("stg_products", ("product_id",), True),
    ("stg_sellers", ("seller_id",), True),
    ("stg_geolocation", ("zip_prefix",), True),
]


def _key_label(table: str, key: tuple[str, ...]) -> str:
    return f"{table} / {key[0]}" if len(key) == 1 else f"{table} / ({', '.join(key)})"


def key_checks(stg: Callable[[str], DataFrame]) -> DataFrame:
    """Rows, distinct keys and surplus rows for every declared key; one job per table."""
    parts = []
    for table in dict.fromkeys(t for t, _, _ in DECLARED_KEYS):
        entries = [(i, key, unique) for i, (t, key, unique) in enumerate(DECLARED_KEYS) if t == table]
        one = key_profile(stg(table), [key for _, key, _ in entries])
        parts.append(one.select(F.inline(F.array(*[
            F.struct(F.lit(i + 1).alias("entry_order"), F.lit(_key_label(table, key)).alias("declared_key"),
                     F.col("rows").alias("rows"), F.col(f"k{j}").alias("distinct_keys"),
                     (F.col("rows") - F.col(f"k{j}")).alias("duplicate_rows"),
                     F.lit("unique" if unique else "not unique").alias("expectation"))
            for j, (i, key, unique) in enumerate(entries)]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- referential checks ----------------------------------------------------------

def referential_checks(stg: Callable[[str], DataFrame]) -> DataFrame:
    """Rows or keys of a table that another one lacks.

    Each kind of key is grouped once over all tables that hold it, so the five
    checks on order ids need no join, and hot keys are combined before the shuffle.
    Only the prefixes of the gazetteer are needed: distinct ones let Spark leave out its medians.
    """
    products, customers = stg("stg_products"), stg("stg_customers")
    orders, items = stg("stg_orders"), stg("stg_order_items")
    order_ids = key_presence([(orders, "order_id"), (items, "order_id"), (stg("stg_order_payments"), "order_id"), (stg("stg_order_reviews"), "order_id")])
    # Entry number, relationship, number of orphans, what becomes of them.
    checks: list[tuple[DataFrame, list[tuple[int, str, Column, str]]]] = [
        (order_ids, [
            (1, "orders without any item", rows_without(0, 1), "canceled or unavailable orders may never have had lines"),
            (2, "orders without any payment", rows_without(0, 2), "payments value stays NULL for these orders"),
            (3, "orders without any review", rows_without(0, 3), "has_review is false for these orders"),
            (4, "items pointing to a missing order", rows_without(1, 0), "dropped from the item-line fact"),
            (8, "reviews pointing to a missing order", rows_without(3, 0), "never reach the order fact")]),
        (key_presence([(items, "product_id"), (products, "product_id")]),
         [(5, "items pointing to a missing product", rows_without(0, 1), "category becomes 'unknown'")]),
        (key_presence([(items, "seller_id"), (stg("stg_sellers"), "seller_id")]),
         [(6, "items pointing to a missing seller", rows_without(0, 1), "seller state stays NULL")]),
        (key_presence([(orders, "customer_id"), (customers, "customer_id")]),
         [(7, "orders pointing to a missing customer", rows_without(0, 1), "customer attributes stay NULL")]),
        (key_presence([(products, "category_pt"), (stg("stg_category_translation").where("category_en IS NOT NULL"), "category_pt")]),
         [(9, "categories without translation", keys_without(0, 1), "source-language name kept and flagged"),
          (10, "products without category", F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n0"))), F.lit(0)), "category becomes 'unknown'")]),
        (key_presence([(customers, "customer_zip_prefix"), (stg("stg_geolocation").select("zip_prefix").distinct(), "zip_prefix")]),
         [(11, "customer zip prefixes absent from geolocation", keys_without(0, 1), "customer coordinates stay NULL")]),
    ]
    parts = [keys.agg(*[n.cast("bigint").alias(f"c{i}") for i, _, n, _ in entries]).select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("entry_order"), F.lit(label).alias("relationship"), F.col(f"c{i}").alias("n_orphans"), F.lit(note).alias("note"))
        for i, label, _, note in entries]))) for keys, entries in checks]
    return reduce(DataFrame.unionByName, parts)


# -- business rules --------------------------------------------------------------

WINDOW_START, WINDOW_END = "2017-01-01 00:00:00", "2018-09-01 00:00:00"


def _ts(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def business_checks(stg: Callable[[str], DataFrame]) -> DataFrame:
    """Twelve rule counts; each source table is scanned once for its row rules.

    A key has several values if its smallest and largest differ. That takes one shuffle, and distinct counts two.
    """
    def with_several(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
        return (short_keys(df, [key, value]).repartition(key).groupBy(key).agg((F.min(value) < F.max(value)).alias("several"))
                .agg(F.count_if("several").alias(name)))

    o = stg("stg_orders")
    orders = o.agg(
        F.count_if((F.col("order_status") == "delivered") & F.col("delivered_customer_at").isNull()).alias("r1"),
        F.count_if(F.col("delivered_customer_at") < F.col("delivered_carrier_at")).alias("r2"),
        F.count_if(F.col("delivered_customer_at") < F.col("purchased_at")).alias("r3"),
        F.count_if(F.col("approved_at") < F.col("purchased_at")).alias("r4"),
        F.count_if((F.col("purchased_at") < _ts(WINDOW_START)) | (F.col("purchased_at") >= _ts(WINDOW_END)))
        .alias("r12"))
    items = stg("stg_order_items")
    item_rules = items.agg(F.count_if(F.col("item_price") <= 0).alias("r5"),
                           F.count_if(F.col("freight_value") < 0).alias("r6"))
    multi_seller = with_several(items, "order_id", "seller_id", "r10")
    payments = stg("stg_order_payments").agg(F.count_if(F.col("payment_value") <= 0).alias("r7"))
    reviews = stg("stg_order_reviews")
    reused = with_several(reviews, "review_id", "order_id", "r8")
    multi_review = (short_keys(reviews, ["order_id"]).groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
                    .agg(F.count_if(F.col("n") >= 2).alias("r9")))
    repeat = (short_keys(stg("stg_customers"), ["customer_unique_id"]).groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("n"))
              .agg(F.count_if(F.col("n") >= 2).alias("r11")))
    one = orders
    for part in (item_rules, multi_seller, payments, reused, multi_review, repeat):
        one = attach_scalars(one, part)
    rules = [
        ("r1", "delivered orders missing a delivery date", "FAIL", "not measurable; left out of delay KPIs"),
        ("r2", "delivered before handed to carrier", "FAIL", "flagged as has_date_anomaly; kept in lead times"),
        ("r3", "delivered before purchase", "FAIL", "kept; visible as negative delivery days"),
        ("r4", "approved before purchase", "FAIL", "kept; approval time is not used by KPIs"),
        ("r5", "item price <= 0", "FAIL", "kept in sums; reported here"),
        ("r6", "freight value < 0", "FAIL", "kept in sums; reported here"),
        ("r7", "payment value <= 0", "INFO", "zero-value vouchers are legitimate"),
        ("r8", "review_id reused across different orders", "INFO", "reviews keyed by (review_id, order_id)"),
        ("r9", "orders carrying more than one review", "INFO", "latest review kept; count and spread recorded"),
        ("r10", "orders fulfilled by more than one seller", "INFO", "flagged as is_multi_seller"),
        ("r11", "repeat customers", "INFO", "people are counted by customer_unique_id"),
        ("r12", "orders in sparse boundary months", "INFO", "outside the analysis window; kept and flagged"),
    ]
    return rows_from_one(one, [(label, [("n_rows", F.col(c)), ("status", F.lit(status)),
                                        ("handling", F.lit(handling))])
                               for c, label, status, handling in rules]).withColumnRenamed("label", "rule")


def quality_report(cast: DataFrame, keys: DataFrame, refs: DataFrame, rules: DataFrame) -> DataFrame:
    null_long, null_text = F.lit(None).cast("bigint"), F.lit(None).cast("string")
    sections = [
        cast.select(F.lit(1).alias("section_order"), F.lit("cast").alias("section"), "entry_order",
                    F.col("column_checked").alias("item"), F.col("failed_casts").alias("count_1"),
                    F.col("blank_source").alias("count_2"), null_text.alias("status"),
                    F.lit("values lost by typing; blank at source").alias("note")),
        keys.select(F.lit(2).alias("section_order"), F.lit("keys").alias("section"), "entry_order",
                    F.col("declared_key").alias("item"), F.col("duplicate_rows").alias("count_1"),
                    F.col("rows").alias("count_2"), null_text.alias("status"), F.col("expectation").alias("note")),
        refs.select(F.lit(3).alias("section_order"), F.lit("references").alias("section"), "entry_order",
                    F.col("relationship").alias("item"), F.col("n_orphans").alias("count_1"),
                    null_long.alias("count_2"), null_text.alias("status"), "note"),
        rules.select(F.lit(4).alias("section_order"), F.lit("rules").alias("section"), "entry_order",
                     F.col("rule").alias("item"), F.col("n_rows").alias("count_1"), null_long.alias("count_2"),
                     "status", F.col("handling").alias("note")),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out.select(F.col("section_order").cast("int"), "section", F.col("entry_order").cast("int"), "item",
                      F.col("count_1").cast("bigint"), F.col("count_2").cast("bigint"), "status", "note")


# -- checks on the collapsed tables and facts -------------------------------------

def grain_check(tables: list[tuple[str, DataFrame, str]]) -> DataFrame:
    out = None
    for name, df, key in tables:
        part = df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(key).alias("n_distinct_keys")).select(
            F.lit(name).alias("table_name"), "n_rows", "n_distinct_keys",
            (F.col("n_rows") - F.col("n_distinct_keys")).alias("n_duplicate_keys"))
        out = part if out is None else out.unionByName(part)
    return out


def money_conservation(layers: list[tuple[str, str, DataFrame, str]]) -> DataFrame:
    out = None
    for measure, layer, df, column in layers:
        part = df.agg(F.sum(column).cast("decimal(22,2)").alias("total")).select(
            F.lit(measure).alias("measure"), F.lit(layer).alias("layer"), "total")
        out = part if out is None else out.unionByName(part)
    return out


def order_money_balance(fct: DataFrame) -> DataFrame:
    return fct.agg(F.sum("items_value").cast("decimal(22,2)").alias("items_value"),
                   F.sum("freight_value").cast("decimal(22,2)").alias("freight_value"),
                   F.sum("payments_value").cast("decimal(22,2)").alias("payments_value")).select(
        "items_value", "freight_value", "payments_value",
        (F.col("payments_value") - (F.col("items_value") + F.col("freight_value"))).cast("decimal(23,2)")
        .alias("payments_minus_items_freight"))


def late_flag_consistency(fct: DataFrame) -> DataFrame:
    m = fct.where(F.col("has_delivery_measurement"))
    contradiction = ((F.col("is_late") & (F.col("delay_days") <= 0)) | (~F.col("is_late") & (F.col("delay_days") > 0))
                     | F.col("is_late").isNull())
    return m.agg(F.count(F.lit(1)).alias("n_measurable"),
                 F.count_if(F.coalesce(contradiction, F.lit(False))).alias("n_contradictions"))


def partition_checks(fct: DataFrame, by_state: DataFrame, by_bucket: DataFrame, by_punctuality: DataFrame) -> DataFrame:
    m = fct.where(F.col("has_delivery_measurement") & F.col("in_analysis_window"))
    pops = m.agg(F.count(F.lit(1)).alias("p_all"), F.count_if(F.coalesce(F.col("has_review"), F.lit(False)))
                 .alias("p_reviewed"))
    parts = (by_state.agg(F.sum("n_orders").alias("s1")), by_bucket.agg(F.sum("n_orders").alias("s2")),
             by_punctuality.agg(F.sum("n_orders").alias("s3")))
    one = pops
    for p in parts:
        one = attach_scalars(one, p)
    rows = [("kpi_delay_by_state", "s1", "p_all"), ("kpi_reviews_by_delay_bucket", "s2", "p_reviewed"),
            ("kpi_reviews_by_punctuality", "s3", "p_reviewed")]
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias("parts_total"),
                 F.col(p).cast("bigint").alias("population"),
                 (F.coalesce(F.col(s), F.lit(0)) == F.col(p)).alias("equal"))
        for name, s, p in rows])))


def schema_contract_check(spark: SparkSession, results: list[tuple[str, DataFrame]],
                          definitions: DataFrame) -> DataFrame:
    """Every result names its group size in an ``n_*`` column; every definition states its terms.

    Column names come from the schemas (no data is read for them); the
    definitions check is one aggregate over the definitions table.
    """
    rows = []
    for name, df in results:
        cols = ",".join(sorted(c for c in df.columns if c.startswith("n_")))
        rows.append((name, cols))
    listed = spark.createDataFrame(rows, "result_name string, count_columns string")
    filled = definitions.agg(F.min(
        (F.coalesce(F.length(F.trim("filter_applied")), F.lit(0)) > 0)
        & (F.coalesce(F.length(F.trim("denominator")), F.lit(0)) > 0)
        & (F.coalesce(F.length(F.trim("caveat")), F.lit(0)) > 0)).alias("_ok"))
    def_cols = ",".join(sorted(c for c in definitions.columns if c.startswith("n_")))
    defs = attach_scalars(spark.createDataFrame([("kpi_definitions", def_cols)],
                                                "result_name string, count_columns string"), filled)
    return (listed.select("result_name", "count_columns", (F.col("count_columns") != "").alias("passes"))
            .unionByName(defs.select("result_name", "count_columns",
                                     F.coalesce(F.col("_ok"), F.lit(False)).alias("passes"))))


# Grain and key of every profiled table.
TABLE_SPECS = [
    ("stg_orders", "one row per order", "order_id"),
    ("stg_order_items", "one row per order line", "none"),
    ("stg_order_payments", "one row per payment line", "none"),
    ("stg_order_reviews", "one row per review record", "none"),
    ("stg_customers", "one row per order's buyer record", "customer_id"),
    ("stg_sellers", "one row per seller", "seller_id"),
    ("stg_products", "one row per product", "product_id"),
    ("stg_category_translation", "one row per source category", "category_pt"),
    ("stg_geolocation", "one row per zip prefix", "zip_prefix"),
    ("fct_orders", "one row per order", "order_id"),
    ("fct_order_items", "one row per matched order line", "none"),
]


def column_profile(table: Callable[[str], DataFrame]) -> DataFrame:
    out = None
    for name, grain, key in TABLE_SPECS:
        part = profile_columns(table(name), name, grain, key)
        out = part if out is None else out.unionByName(part)
    return out


def lost_line_check(lines: dict[str, tuple[DataFrame, str]], fct: DataFrame, fct_items: DataFrame) -> DataFrame:
    """Lines of each source that never reach the facts, and the money they carry.

    ``lines`` maps a source to its staged lines and their money column. Lines of
    ``order_items`` are looked up by order and line number, others by order.
    """
    out = None
    for source, (df, money) in lines.items():
        if source == "order_items":
            found = fct_items.select(F.col("order_id").alias("_order"), F.col("order_item_id").alias("_line")).distinct()
            match = (df["order_id"] == F.col("_order")) & df["order_item_id"].eqNullSafe(F.col("_line"))
        else:
            found = fct.select(F.col("order_id").alias("_order")).distinct()
            match = df["order_id"] == F.col("_order")
        found = found.withColumn("_found", F.lit(True))
        marked = df.join(found, match, "left").withColumn("_lost", F.col("_found").isNull())
        part = marked.agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_if("_lost").alias("n_lost"),
            F.count_distinct(F.when(F.col("_lost"), F.col("order_id"))).alias("n_lost_orders"),
            F.coalesce(F.sum(F.when(F.col("_lost"), F.col(money))), F.lit(0)).cast("decimal(22,2)").alias("lost_value"),
        ).select(F.lit(source).alias("source_table"), "n_rows", "n_lost", "n_lost_orders", "lost_value")
        out = part if out is None else out.unionByName(part)
    return out


def compare_rows(name: str, first: DataFrame, second: DataFrame) -> DataFrame:
    """One row: sizes of two results, and how many rows one holds more often than the other.

    Rows are matched by the SHA-256 of all their values, so that only this travels. Each value has its length
    before it, and NULL has none: no two different rows give the same text. Columns hold plain values, not lists or structs.
    """
    texts = [F.col(f"`{c}`").cast("string") for c in first.columns]
    row = F.concat(F.lit(""), *[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])
    digest = F.unhex(F.sha2(row.cast("binary"), 256)).alias("digest")
    both = first.select(digest, F.lit(1).alias("_first")).unionByName(second.select(digest, F.lit(0).alias("_first")))
    counts = both.groupBy("digest").agg(F.sum("_first").alias("a"), F.sum(1 - F.col("_first")).alias("b"))
    total = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(n) for c, n in (
        (F.col("a"), "n_rows_first"), (F.col("b"), "n_rows_second"), (F.abs(F.col("a") - F.col("b")), "n_differing"))])
    return total.select(F.lit(name).alias("result_name"), "*", (F.col("n_differing") == 0).alias("identical"))


def loaded_rows(name: str, source: DataFrame, loaded: DataFrame) -> DataFrame:
    """One row: how many rows a source has after loading, how many hold a line break, and how many differ from the source."""
    breaks = reduce(Column.__or__, [F.coalesce(F.col(c).rlike(r"[\r\n]"), F.lit(False)) for c in loaded.columns])
    return attach_scalars(compare_rows(name, source, loaded), loaded.agg(F.count_if(breaks).alias("n_multiline_rows"))).select(
        F.col("result_name").alias("source_table"), F.col("n_rows_second").alias("n_rows"), "n_multiline_rows", "n_differing")
