"""Customer jobs against SQL and plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck, rows, sql_rows
from tiffin.operators import baskets
from tiffin.operators.baskets import common_pairs
from tiffin.operators.visits import visits
from tiffin.plans import customers as C
from tiffin.plans.reports import order_dayparts

T = dt.datetime(2024, 6, 3, 12)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_ad_order_attribution(spark, request, which):
    tables = request.getfixturevalue(which)
    con = duck(tables, ["ad_click_lines", "blocked_users"])
    first_orders = C.first_orders(spark, tables).select("order_id", "user_id", "restaurant_id", "arrival_ts").toPandas()
    first_orders["arrival_ts"] = first_orders["arrival_ts"].dt.tz_localize("UTC")
    con.register("orders_frame", first_orders)
    con.execute("CREATE VIEW first_orders AS SELECT * REPLACE (CAST(arrival_ts AS TIMESTAMP) AS arrival_ts) FROM orders_frame")
    assert rows(C.ad_order_attribution(spark, tables)) == sql_rows(con, C.AD_ORDER_ATTRIBUTION_SQL)


def test_a_pause_of_exactly_the_gap_ends_no_visit(spark):
    times = [0, 300, 600, 900.000001, 1200]
    table = spark.createDataFrame([("u", T + dt.timedelta(seconds=s)) for s in times] + [("u", None)], "u string, at timestamp")
    got = visits(table, "u", "at", 300, [("n", F.count("*"), F.sum("n"))]).orderBy("visit_start").collect()
    assert [r.n for r in got] == [3, 2]


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_customer_retention(spark, request, which):
    tables = request.getfixturevalue(which)
    months = defaultdict(set)
    for r in order_dayparts(spark, tables).where("time is not null and user_id <> 0").collect():
        months[r.user_id].add(12 * int(r.order_time[:4]) + int(r.order_time[5:7]) - 1)
    found, sizes = defaultdict(int), defaultdict(int)
    for active in months.values():
        sizes[min(active)] += 1
        for month in active:
            found[min(active), month - min(active)] += 1
    expected = [(f"{c // 12}-{c % 12 + 1:02}", later, n, n / sizes[c]) for (c, later), n in found.items()]
    assert rows(C.customer_retention(spark, tables)) == sorted(expected, key=repr)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_restaurants_sharing_customers(spark, request, which):
    tables = request.getfixturevalue(which)
    expected = sql_rows(duck(tables, ["history_orders"]), C.SHARING_CUSTOMERS_SQL)
    assert rows(C.restaurants_sharing_customers(spark, tables)) == expected


def test_common_pairs_of_large_baskets(spark):
    """Baskets of more items than one part holds."""
    rng = random.Random(3)
    baskets = {b: rng.sample(range(400), size) for b, size in enumerate([300, 250, 200, 70, 64, 5, 1, 0])}
    table = spark.createDataFrame([(b, i) for b, items in baskets.items() for i in [*items, *items[:3]]] + [(None, 1), (1, None)],
                                  "basket int, item int")
    shared = defaultdict(int)
    for items in baskets.values():
        for a in items:
            for b in items:
                if a < b:
                    shared[a, b] += 1
    got = {(r.a, r.b): r.shared for r in common_pairs(table, "basket", "item", 3).collect()}
    assert got == {pair: n for pair, n in shared.items() if n >= 3}


def test_large_baskets_are_hardly_paired(spark, monkeypatch):
    """Ten made-up baskets hold every item; each item also has small baskets, some shared with the next one."""
    rows = [(b, i) for b in range(10) for i in range(60)] + [(100 + i, j) for i in range(0, 60, 2) for j in (i, i + 1)] + [
        (1000 + 10 * i + n, i) for i in range(60) for n in range(10)]
    paired = []
    pairs = baskets._pairs
    monkeypatch.setattr(baskets, "_pairs", lambda heads: paired.append(pairs(heads).count()) or pairs(heads))
    got = common_pairs(spark.createDataFrame(rows, "basket int, item int"), "basket", "item", 11).collect()
    assert {(r.a, r.b, r.shared) for r in got} == {(i, i + 1, 11) for i in range(0, 60, 2)}
    assert paired[0] < 6000 < 10 * 60 * 59 / 2
