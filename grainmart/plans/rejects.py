"""Raw values that the staging layer can't type, listed so that they can be repaired at the source."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainmart.functions.parse import is_blank, parse_double, parse_int, parse_money, parse_time
from grainmart.sources.raw import SOURCES


def _score(c: str) -> Column:
    return parse_int(c, "smallint")


#: Typing rule of every typed column, by source, as the staging layer applies them.
TYPED: dict[str, dict[str, Callable[[str], Column]]] = {
    "market_orders": dict.fromkeys(["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
                                    "order_delivered_customer_date", "order_estimated_delivery_date"], parse_time),
    "order_items": {"order_item_id": parse_int, "shipping_limit_date": parse_time, "price": parse_money, "freight_value": parse_money},
    "order_payments": {"payment_sequential": parse_int, "payment_installments": parse_int, "payment_value": parse_money},
    "order_reviews": {"review_score": _score, "review_creation_date": parse_time, "review_answer_timestamp": parse_time},
    "products": dict.fromkeys(SOURCES["products"].columns[2:], parse_int),
    "geolocation": {"geolocation_lat": parse_double, "geolocation_lng": parse_double},
}


def rejected_values(raw: Callable[[str], DataFrame]) -> DataFrame:
    """Each text that typing turns into NULL, with its column, the first column of its row, and how many rows have it.

    Every source is read once for all its columns. Texts are given as they are, blank ones included.
    """
    parts = []
    for source, rules in TYPED.items():
        cells = [F.when(F.col(c).isNotNull() & rule(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
                 for c, rule in rules.items()]
        rejected = raw(source).select(F.col(SOURCES[source].columns[0]).alias("row_key"), F.explode(F.array_compact(F.array(*cells))).alias("cell"))
        parts.append(rejected.groupBy("row_key", "cell.column_name", "cell.raw_value").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(source).alias("source_table"), "row_key", "column_name", "raw_value", is_blank("raw_value").alias("is_blank"), "n_rows"))
    return reduce(DataFrame.unionByName, parts)
