"""Backlogs, address periods, baskets and low scores against brute force on made-up orders."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F
from grainmart.operators.rates import first_two
from grainmart.plans import histories, products
from grainmart.plans.late_risk import late_risk_at_purchase

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def orders():
    """Made-up orders: one person has a third of them, some of these at the same instant."""
    rng = random.Random(9)
    rows = []
    for i in range(400):
        bought = dt.datetime(2016, 12, 20) + DAY * rng.randint(0, 40) + dt.timedelta(hours=rng.choice([0, 9, 23]))
        rows.append({"order_id": f"o{i:03}", "customer_unique_id": rng.choice(["hot", f"p{i % 50}", f"p{i % 7}"]), "purchased_at": bought,
                     "delivered_customer_at": bought + DAY * rng.randint(-2, 30), "estimated_delivery_at": bought + DAY * rng.randint(-1, 20),
                     "customer_state": rng.choice(["A", "B", None]), "customer_zip_prefix": rng.choice(["1", "1", "2", None]), "has_delivery_measurement": i % 11 > 0})
    return [*rows, rows[0] | {"order_id": "x1", "purchased_at": None}, rows[0] | {"order_id": "x2", "customer_unique_id": None}]


@pytest.fixture(scope="module")
def fct(spark, orders):
    kinds = {"purchased_at": "timestamp_ntz", "delivered_customer_at": "timestamp_ntz", "estimated_delivery_at": "timestamp_ntz", "has_delivery_measurement": "boolean"}
    return spark.createDataFrame([tuple(r.values()) for r in orders], ", ".join(f"{c} {kinds.get(c, 'string')}" for c in orders[0])).repartition(4)


def test_backlog(fct, orders):
    first, last = dt.date(2017, 1, 1), dt.date(2017, 1, 25)
    got = {(r.customer_state, r.day): tuple(r)[2:] for r in histories.delivery_backlog_daily(fct, str(first), str(last)).collect()}
    known = [[r["customer_state"], *(r[c].date() for c in ("purchased_at", "delivered_customer_at", "estimated_delivery_at"))]
             for r in orders if r["has_delivery_measurement"] and r["purchased_at"]]
    assert len(got) == 3 * 25
    for (state, day), counts in got.items():
        own = [r[1:] for r in known if r[0] == state]
        still = [e for p, d, e in own if p <= day < d]
        assert counts == (sum(p == day for p, _, _ in own), sum(d == day for _, d, _ in own), len(still), sum(e <= day for e in still))


def test_address_periods(fct, orders):
    rows = sorted((r["customer_unique_id"], r["purchased_at"], r["order_id"], r["customer_zip_prefix"]) for r in orders
                  if r["customer_unique_id"] and r["purchased_at"] and r["customer_zip_prefix"])
    expected = set()
    for person, own in groupby(rows, key=lambda r: r[0]):
        periods = [list(run) for _, run in groupby(own, key=lambda r: r[3])]
        for i, run in enumerate(periods):
            expected.add((person, i + 1, run[0][3], run[0][1], periods[i + 1][0][1] if i + 1 < len(periods) else None, len(run)))
    assert {tuple(r) for r in histories.person_address_history(fct).collect()} == expected


def test_two_earliest_instants(fct, orders):
    got = {r[0]: tuple(r)[1:] for r in first_two(fct, "customer_unique_id", "purchased_at").collect()}
    for person in {r["customer_unique_id"] for r in orders}:
        times = sorted({r["purchased_at"] for r in orders if r["customer_unique_id"] == person and r["purchased_at"]})
        assert got[person] == tuple([*times[:2], None][:2])


def test_baskets(spark):
    rng = random.Random(3)
    lines = [(f"o{i % 60}", rng.choice(["hot", "hot", *"abcdefgh"])) for i in range(200)] + [("none", "a"), ("late", "a"), ("o1", None)]
    fct = spark.createDataFrame([(f"o{i}", True, True, dt.date(2017, 5, 1)) for i in range(60)] + [("late", True, False, dt.date(2018, 10, 1))],
                                "order_id string, is_sale_eligible boolean, in_analysis_window boolean, purchase_month date")
    rows = spark.createDataFrame(lines, "order_id string, product_id string")
    baskets = [{p for o, p in lines if o == f"o{i}" and p} for i in range(60)]
    own, pairs = Counter(p for b in baskets for p in b), Counter(x for b in baskets for x in combinations(sorted(b), 2))
    got = {(r[0], r[1]): tuple(r)[2:] for r in products.products_bought_together(fct, rows.limit(100), rows.exceptAll(rows.limit(100))).collect()}
    assert got == {(a, b): (n, own[a], own[b], pytest.approx(n * len(baskets) / (own[a] * own[b]))) for (a, b), n in pairs.items()}


def test_low_scores(spark):
    # Product a: 9 of 10 low; b: 1 of 90; mixed, late and unrated orders don't count.
    scores = [("a", 1)] * 9 + [("a", 5)] + [("b", 2)] + [("b", 4)] * 89
    rows = [(f"o{i}", True, True, dt.date(2017, 5, 1), True, False, 1, s) for i, (_, s) in enumerate(scores)]
    rows += [("m", True, True, dt.date(2017, 5, 1), True, False, 2, 1), ("l", True, True, dt.date(2017, 5, 1), True, True, 1, 1), ("n", True, True, dt.date(2017, 5, 1), False, False, 1, None)]
    fct = spark.createDataFrame(rows, "order_id string, has_delivery_measurement boolean, in_analysis_window boolean, purchase_month date, has_review boolean, "
                                      "is_late boolean, n_distinct_products int, review_score int")
    sold = [(f"o{i}", p, "toys") for i, (p, _) in enumerate(scores)] * 2 + [(o, "c", "toys") for o in "mln"]
    got = {r.product_id: tuple(r)[2:] for r in products.product_low_score_ci(fct, spark.createDataFrame(sold, "order_id string, product_id string, category string")).collect()}
    assert got == {"a": (10, 9, 90.0, 59.58, 98.21, "worse than overall"), "b": (90, 1, 1.11, 0.2, 6.03, "better than overall")}


def test_late_risk(spark):
    """Made-up orders in which one state is late half the time and the other never; later events tell nothing to the prediction."""
    rng = random.Random(8)
    rows, lines = [], []
    for i in range(600):
        bought, state = dt.datetime(2018, 1, 1) + DAY * (i % 200), rng.choice("FN")
        late = state == "F" and rng.random() < 0.5
        rows.append((f"o{i}", True, True, bought.date().replace(day=1), bought, bought + DAY * (12 if late else 5), late, state, 10, None if i % 9 else 20.0, 3.0, 1))
        lines.append((f"o{i}", "S", "toys"))
    fct = spark.createDataFrame(rows, "order_id string, has_delivery_measurement boolean, in_analysis_window boolean, purchase_month date, purchased_at timestamp_ntz, "
                                      "delivered_customer_at timestamp_ntz, is_late boolean, customer_state string, promised_days int, items_value double, freight_value double, n_items int")
    sold = spark.createDataFrame(lines, "order_id string, seller_state string, category string")
    got = {r.order_id: r.late_probability for r in late_risk_at_purchase(fct, sold).collect()}
    new = {r[0]: r[7] for r in rows if r[4] >= dt.datetime(2018, 6, 1)}
    assert got.keys() == new.keys() and min(p for o, p in got.items() if new[o] == "F") > 2 * max(p for o, p in got.items() if new[o] == "N")
    untaught = late_risk_at_purchase(fct.where(F.col("purchased_at") >= "2018-06-01"), sold).select("late_probability").distinct().collect()
    assert [r[0] for r in untaught] == [0.5]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:  # as with large tables: orders stay where they are when they get the late rates of their groups
        assert "SortMergeJoin" not in late_risk_at_purchase(fct, sold)._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
