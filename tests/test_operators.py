"""Generic operators against brute-force Python on small made-up inputs with ties, NULLs and a hot key."""

from __future__ import annotations

import random
import statistics

from grainmart.operators.collapse import collapse_latest, exact_quantile_by_key, modal_value
from grainmart.functions.parse import parse_int, parse_money, parse_time
from grainmart.operators.reshape import pivot_top_n
from grainmart.plans.orders import items_by_order, payments_by_order
from grainmart.sources.export import read_back, write_csv


def _median_rows():
    rng = random.Random(7)
    rows = []
    for key, size in [("hot", 3000), ("a", 1), ("b", 2), ("c", 7), ("d", 40)]:
        for _ in range(size):
            v = None if rng.random() < 0.05 else round(rng.uniform(-50, 50), rng.choice([0, 1, 3]))
            rows.append((key, v, rng.choice([1.0, 2.0, None])))
    rows.append(("empty", None, None))
    return rows


def _check_medians(spark, **options):
    rows = _median_rows()
    df = spark.createDataFrame(rows, "k string, v double, w double")
    got = {r.k: (r.v, r.w) for r in exact_quantile_by_key(df, "k", ["v", "w"], 0.5, **options).collect()}
    for key in {r[0] for r in rows}:
        for idx, col in ((1, "v"), (2, "w")):
            vals = [r[idx] for r in rows if r[0] == key and r[idx] is not None]
            value = got.get(key, (None, None))[idx - 1]
            if not vals:
                assert value is None
            else:
                assert abs(value - statistics.median(vals)) < 1e-9, (key, col)


def test_exact_median_matches_brute_force(spark):
    _check_medians(spark)


def test_step_does_not_change_a_median(spark):
    df = spark.createDataFrame([("a", 0.1), ("a", 0.7), ("b", 0.1), ("b", 0.2), ("b", 1e9)], "k string, v double")
    for step in (1e-6, 0.01, 0.5, 1e12):
        got = {r.k: r.v for r in exact_quantile_by_key(df, "k", ["v"], step=step).collect()}
        assert got == {"a": (0.1 + 0.7) / 2, "b": 0.2}
        _check_medians(spark, step=step)


def test_median_of_a_split_key(spark):
    for step in (1e-6, 0.01, 0.5, 1e12):
        _check_medians(spark, step=step, large=20)


def _shuffled_rows(df) -> int:
    """Rows that all shuffles of a result have written."""
    df.collect()

    def written(node) -> int:
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return written(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return written(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        below = node.children()
        return (metric.get().value() if metric.isDefined() else 0) + sum(written(below.apply(i)) for i in range(below.size()))
    return written(df._jdf.queryExecution().executedPlan())


def test_median_shuffles_every_row_once(spark):
    df = spark.range(20000).selectExpr("id % 100 AS k", "id * 0.5 AS v", "id * 0.25 AS w")
    keys_per_task = 100 * df.rdd.getNumPartitions()
    assert 20000 <= _shuffled_rows(exact_quantile_by_key(df, "k", ["v", "w"])) <= 20000 + 2 * keys_per_task


def test_exact_p90_interpolates(spark):
    df = spark.createDataFrame([("k", float(x)) for x in [1, 2, 3, 4, 10]], "k string, v double")
    # position 0.9 * 4 = 3.6 -> 4 + 0.6 * (10 - 4)
    assert abs(exact_quantile_by_key(df, "k", ["v"], 0.9).first().v - 7.6) < 1e-9
    assert abs(exact_quantile_by_key(df, "k", ["v"], 0.9, step=100.0).first().v - 7.6) < 1e-9
    assert abs(exact_quantile_by_key(df, "k", ["v"], 0.9, step=100.0, large=1).first().v - 7.6) < 1e-9


def test_payments_by_order_ties_and_nulls(spark):
    rows = [("o1", "voucher", 10.0, 1), ("o1", "card", 10.0, 3),      # tie -> alphabetical
            ("o2", "card", None, None), ("o2", "slip", 1.0, 1),       # no value ranks last
            ("o3", None, 5.0, 1), ("o3", "card", 5.0, 1),             # no type after named ones
            ("o4", None, 9.0, 1), ("o4", "card", 1.0, 1),             # but a larger sum still wins
            ("o5", "card", 2.0, 1), ("o5", "card", 2.0, 2), ("o5", "slip", 3.0, 1)]
    df = spark.createDataFrame(rows, "order_id string, payment_type string, payment_value double, payment_installments int")
    got = {r.order_id: r for r in payments_by_order(df).collect()}
    assert {o: r.dominant_payment_type for o, r in got.items()} == {"o1": "card", "o2": "slip", "o3": "card", "o4": None, "o5": "card"}
    assert (got["o5"].n_payment_lines, got["o5"].n_payment_types, float(got["o5"].payments_value), got["o5"].max_installments) == (3, 2, 7.0, 2)
    assert (got["o2"].n_payment_lines, got["o3"].n_payment_types) == (2, 1)


def test_modal_value_ties(spark):
    rows = [("z", "b", "X"), ("z", "a", "Y"), ("z", "a", "X"), ("z", "b", "X"), ("z", "a", "X"), ("y", None, "Q")]
    df = spark.createDataFrame(rows, "z string, city string, state string")
    got = {r.z: (r.city, r.state) for r in modal_value(df, "z", ["city", "state"]).collect()}
    assert got == {"z": ("a", "X"), "y": (None, "Q")}


def test_collapse_latest_orders_nulls_last(spark):
    import datetime as dt
    t = dt.datetime
    rows = [("o1", t(2017, 1, 2), None, "r2"), ("o1", t(2017, 1, 2), t(2017, 1, 3), "r3"),
            ("o1", None, t(2017, 1, 9), "r1"), ("o2", None, None, "rb"), ("o2", None, None, "ra")]
    df = spark.createDataFrame(rows, "o string, created timestamp_ntz, answered timestamp_ntz, rid string")
    got = {r.o: r.rid for r in collapse_latest(df, "o", [("created", True), ("answered", True), ("rid", False)],
                                                ["rid"]).collect()}
    assert got == {"o1": "r3", "o2": "ra"}


def test_latest_row_is_the_same_in_every_time_zone(spark):
    import datetime as dt
    # In Sao Paulo, clocks went from 00:00 to 01:00 on this day.
    rows = [("o1", dt.datetime(2017, 10, 15, 0, 30), "older"), ("o1", dt.datetime(2017, 10, 15, 1, 10), "newer")]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/Sao_Paulo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            df = spark.createDataFrame(rows, "o string, at timestamp_ntz, r string")
            assert collapse_latest(df, "o", [("at", True)], ["r"]).first().r == "newer"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_number_and_time_texts(spark):
    texts = ["12\n", "2.49999999999", "2.5", "-2.5", "1.00499999999", "1.005", "2017-01-02\n", " 7 ", "1e3"]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, x string")
    got = df.orderBy("i").select(parse_int("x"), parse_money("x"), parse_time("x")).collect()
    assert [r[0] for r in got] == [None, 2, 3, -3, 1, 1, None, 7, None]
    assert [r[1] and str(r[1]) for r in got] == [None, "2.50", "2.50", "-2.50", "1.00", "1.01", None, "7.00", None]
    assert {r[2] for r in got} == {None}


def test_csv_keeps_empty_apart_from_null(spark, tmp_path):
    rows = [("a", "", None), (None, 'said "x",\r\nthen left', "  s "), ("", "\n", "\\"), ("b", '\\"', "é")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    write_csv(df, str(tmp_path / "out"))
    assert sorted(map(tuple, read_back(spark, str(tmp_path / "out"), df).collect()), key=repr) == sorted(rows, key=repr)


def test_pivot_top_n_folds_the_rest(spark):
    rows = [("m1", "card", 5), ("m1", "slip", 3), ("m1", "voucher", 1), ("m2", "card", 2), ("m2", "debit", 4),
            ("m2", "voucher", 1)]
    df = spark.createDataFrame(rows, "m string, t string, n long")
    got = {(r.m, r.series): r.n for r in pivot_top_n(df, "m", "t", "n", 2, "other").collect()}
    assert got == {("m1", "card"): 5, ("m1", "debit"): 0, ("m1", "other"): 4,
                   ("m2", "card"): 2, ("m2", "debit"): 4, ("m2", "other"): 1}


def test_pivot_top_n_ties_and_null_series(spark):
    # card and debit tie on total 6: the tie goes to the name first in order; a NULL type folds into "other".
    rows = [("m1", "card", 6), ("m1", None, 9), ("m2", "debit", 6), ("m2", "slip", 1), ("m3", "voucher", 2)]
    df = spark.createDataFrame(rows, "m string, t string, n long")
    got = {(r.m, r.series): r.n for r in pivot_top_n(df.where("t IS NOT NULL"), "m", "t", "n", 1, "other").collect()}
    assert got == {("m1", "card"): 6, ("m1", "other"): 0, ("m2", "card"): 0, ("m2", "other"): 7,
                   ("m3", "card"): 0, ("m3", "other"): 2}
    with_null = {(r.m, r.series): r.n for r in pivot_top_n(df, "m", "t", "n", 2, "other").collect()}
    assert with_null == {("m1", "card"): 6, ("m1", "debit"): 0, ("m1", "other"): 9,
                         ("m2", "card"): 0, ("m2", "debit"): 6, ("m2", "other"): 1,
                         ("m3", "card"): 0, ("m3", "debit"): 0, ("m3", "other"): 2}


def test_lines_are_shuffled_once_to_become_orders(spark):
    items = spark.createDataFrame([], "order_id string, product_id string, seller_id string, item_price decimal(12,2), "
                                      "freight_value decimal(12,2), shipping_limit_at timestamp_ntz")
    payments = spark.createDataFrame([], "order_id string, payment_type string, payment_value decimal(12,2), payment_installments int")
    for orders in (items_by_order(items), payments_by_order(payments)):
        assert orders._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
