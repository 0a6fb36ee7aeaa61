"""Raw marketplace sources: registry, completeness gate and all-text readers.

Every source column is read as text under its own header name. Types are
never guessed at read time; the staging layer types them with explicit rules
so that a malformed value becomes NULL (and is counted) instead of failing
the read or silently changing a column's type.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from grainmart.sources import csv_records

#: Quotes are doubled inside quoted values. Text is empty where the file has two quotes, and NULL where it has nothing.
#: The value that stands for NULL is one that no file can hold; nothing at all is NULL anyway.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
CSV_READ = CSV_FORMAT | {"multiLine": True, "emptyValue": "", "nullValue": "\0"}
CSV_WRITE = CSV_FORMAT | {"emptyValue": '""', "nullValue": ""}


@dataclass(frozen=True)
class Source:
    name: str
    columns: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c, StringType(), True) for c in self.columns])


# The nine raw sources and their header names, as the marketplace exports them
# (two product size headers keep the exporter's spelling).
SOURCES: dict[str, Source] = {
    s.name: s
    for s in [
        Source("market_orders", ("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                                 "order_approved_at", "order_delivered_carrier_date",
                                 "order_delivered_customer_date", "order_estimated_delivery_date")),
        Source("customers", ("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                             "customer_city", "customer_state")),
        Source("order_items", ("order_id", "order_item_id", "product_id", "seller_id",
                               "shipping_limit_date", "price", "freight_value")),
        Source("order_payments", ("order_id", "payment_sequential", "payment_type",
                                  "payment_installments", "payment_value")),
        Source("order_reviews", ("review_id", "order_id", "review_score", "review_comment_title",
                                 "review_comment_message", "review_creation_date", "review_answer_timestamp")),
        Source("products", ("product_id", "product_category_name", "product_name_lenght",
                            "product_description_lenght", "product_photos_qty", "product_weight_g",
                            "product_length_cm", "product_height_cm", "product_width_cm")),
        Source("sellers", ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")),
        Source("geolocation", ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
                               "geolocation_city", "geolocation_state")),
        Source("category_translation", ("product_category_name", "product_category_name_english")),
    ]
}


#: Lines sold through campaigns: a separate, optional export with the columns of ``order_items``.
CAMPAIGN_ITEMS = Source("campaign_items", SOURCES["order_items"].columns)


class MissingSourcesError(FileNotFoundError):
    """Raised before any read when one or more sources are absent."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__("missing sources: " + ", ".join(missing))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through the Hadoop file system of the session (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def source_path(source_dir: str, name: str, fmt: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def source_state(spark: SparkSession, source_dir: str, names: Iterable[str], fmt: str = "parquet") -> list[tuple[int, ...]]:
    """Time, size and number of files of each source; differs when a source has changed."""
    found = []
    for name in names:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source_path(source_dir, name, fmt))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path):
            total = fs.getContentSummary(path)
            found.append((fs.getFileStatus(path).getModificationTime(), total.getLength(), total.getFileCount()))
        else:
            found.append(())
    return found


def check_sources(spark: SparkSession, source_dir: str, names: Iterable[str] = SOURCES, fmt: str = "parquet") -> None:
    """Fail before reading anything, naming every missing source at once."""
    missing = [n for n in names if not path_exists(spark, source_path(source_dir, n, fmt))]
    if missing:
        raise MissingSourcesError(missing)


def read_source(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one source with every column as text, in header order.

    CSV is read with an explicit all-text schema (no inference pass), large files
    by many tasks. A quoted value keeps its line breaks, and a quoted empty value
    stays empty while an absent one is NULL.
    """
    src = CAMPAIGN_ITEMS if name == CAMPAIGN_ITEMS.name else SOURCES[name]
    path = source_path(source_dir, name, fmt)
    if fmt == "csv":
        df = csv_records.read(spark, path, src.schema, CSV_READ)
    else:
        df = spark.read.parquet(path)
    return df.select([F.col(c).cast("string").alias(c) for c in src.columns])
