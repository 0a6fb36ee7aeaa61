"""CSV files with line breaks inside quoted values, read by many tasks; tables as a build writes them."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from grainmart.plans.rejects import rejected_values
from grainmart.sources.raw import SOURCES, read_source
from grainmart.sources.store import TableStore
from tests.test_fixture_pipeline import ROWS


@pytest.fixture
def small_splits(spark):
    names = {"spark.sql.files.maxPartitionBytes": "64", "spark.sql.files.openCostInBytes": "1", "spark.sql.files.minPartitionNum": "1"}
    before = {name: spark.conf.get(name, None) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_across_splits(spark, tmp_path, small_splits, end):
    """With splits of 64 bytes, many begin inside a quoted value, and some values reach over several splits."""
    rng = random.Random(4)
    texts = [None, "", "  ", 'say "x"', "a\nb", "a\r\nb\n", "\n\n", "\\", '"', ",", "é\n" * 60, "x" * 200, '""\n"']
    rows = [tuple(rng.choice(texts) for _ in range(3)) + (f"s{i}",) for i in range(60)]

    def line(row):
        return ",".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in row)

    header = ",".join(SOURCES["sellers"].columns)
    (tmp_path / "sellers.csv").mkdir()
    for part, some in enumerate([rows[:45], rows[45:], []]):
        text = end.join([header, *map(line, some)]) + (end if part else "")  # the first file lacks its last line break
        (tmp_path / "sellers.csv" / f"{part}.csv").write_text(text, newline="")
    loaded = read_source(spark, str(tmp_path), "sellers", "csv")
    assert sorted(map(tuple, loaded.collect()), key=repr) == sorted(rows, key=repr)
    assert loaded.rdd.getNumPartitions() > 20


def test_rejected_values(spark):
    frames = {name: spark.createDataFrame(rows + rows[-1:], SOURCES[name].schema) for name, rows in ROWS.items()}
    got = {tuple(r) for r in rejected_values(frames.__getitem__).collect()}
    assert {r for r in got if r[0] == "market_orders"} == {
        ("market_orders", "o7", "order_approved_at", "n/a", False, 1),
        ("market_orders", "o8", "order_purchase_timestamp", "2017-02-30 10:00:00", False, 2),
        ("market_orders", "o8", "order_approved_at", "2017", False, 2),
        ("market_orders", "o8", "order_delivered_carrier_date", "31/12/2017 08:00", False, 2),
        ("market_orders", "o8", "order_delivered_customer_date", "0000-00-00 00:00:00", False, 2),
        ("market_orders", "o8", "order_estimated_delivery_date", "", True, 2)}
    assert {r[1:] for r in got if r[0] != "market_orders"} == {
        ("o5", "price", "12,50", False, 1), ("v6", "review_score", "five", False, 2), ("20000", "geolocation_lat", "-23,5", False, 1)}


def test_every_task_writes_its_part_of_a_month(spark, tmp_path):
    """Rows go to the folder of their month without a shuffle, and are well compressed."""
    rows = spark.range(0, 4, 1, 4).select("id", F.lit("2017-03-01").cast("date").alias("month"))
    folder, written = TableStore(spark, str(tmp_path)).write("mart", "sales", rows, "month")
    assert len(list(Path(folder, "month=2017-03-01").glob("*.zstd.parquet"))) == 4
    assert sorted(r.id for r in written.collect()) == [0, 1, 2, 3]
