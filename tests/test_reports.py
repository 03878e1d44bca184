"""History reports against plain SQL and hand-checked edge rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import duck, rows, sql_rows
from tiffin.functions.times import DAWN, EVENING, MIDDAY, MORNING
from tiffin.plans import reports as R
from tiffin.sources.sinks import read_table_version

CASES = [
    (R.top_cities, R.TOP_CITIES_SQL),
    (R.top_categories, R.TOP_CATEGORIES_SQL),
    (R.top_restaurants, R.TOP_RESTAURANTS_SQL),
    (R.top_rated_restaurants, R.TOP_RATED_RESTAURANTS_SQL),
    (R.top_rated_restaurants_per_order, R.TOP_RATED_RESTAURANTS_PER_ORDER_SQL),
    (R.top_categories_per_city, R.TOP_CATEGORIES_PER_CITY_SQL),
    (R.daypart_totals, R.DAYPART_TOTALS_SQL),
    (R.platform_daypart_orders, R.PLATFORM_DAYPART_ORDERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    con = duck(tables, ["history_orders"])
    assert rows(job(spark, tables)) == sql_rows(con, sql)


def _history(spark, tmp_path, data):
    from tiffin.schemas import HISTORY_SCHEMA
    folder = tmp_path / "tables"
    spark.createDataFrame(data, HISTORY_SCHEMA).write.parquet(str(folder / "history_orders.parquet"))
    return str(folder)


T0 = dt.datetime(2024, 5, 1, 12, 0, 0)
# Made-up history rows: ties, boundary hours, padded and prefixed IDs, nulls.
EDGE = [
    ("1", "A", "南宁", "10", "火锅", "101", 11.0, "2022-03-01 00:00:00", T0),
    ("1", "B", "南宁", "10", "火锅", "102", 7.0, "2022-03-01 05:59:59", T0),
    ("2", "A", "柳州", "20", "烧烤", "103", 9.0, "2022-03-01 06:00:00", T0),
    ("3", "C", "南宁", " 30", "快餐", "104", 3.0, "2022-03-01 11:59:59", T0),
    ("2", "A", "桂林", "30 ", "快餐", "105", 4.0, "2022-03-01 12:00:00", T0),
    ("4", "A", "柳州", "9", "火锅", "106", 8.0, "2022-03-01 17:59:59", T0),
    ("4", "B", "北海", "9", "粉面", "107", 1.0, "2022-03-01 18:00:00", T0),
    ("5", "A", "柳州", "20", "烧烤", "103", 9.0, "2022-03-01 23:59:59", T0),
    ("3", "B", "玉林", "40", "汤类", "108", 10.0, "2022-02-30 08:30:00", T0),
    ("5", "A", "百色", "30", "快餐", "109", 2.0, "2022-03-02 25:15:00", T0),
    ("用户ID_6", "A", None, "餐厅ID_50", None, "110", 0.0, None, None),
]


def test_edge_rows(spark, tmp_path):
    d = _history(spark, tmp_path, EDGE)
    assert rows(R.top_restaurants(spark, d)) == sorted([(30, 3), (9, 2), (10, 2)], key=repr)
    assert rows(R.top_cities(spark, d)) == sorted(
        [("南宁", 3), ("柳州", 3), ("北海", 1), ("桂林", 1), ("玉林", 1)], key=repr)
    rated = {r[0]: (r[1], r[2]) for r in R.top_rated_restaurants(spark, d).collect()}
    assert rated == {40: (10.0, 1), 10: (9.0, 2), 20: (9.0, 2), 9: (4.5, 3), 30: (3.0, 4)}
    assert R.top_rated_restaurants_per_order(spark, d).count() == 10
    totals = dict(R.daypart_totals(spark, d).collect())
    assert totals == {DAWN: 2, MORNING: 2, MIDDAY: 2, EVENING: 2}


def test_batch_leaderboards_agree_with_single_boards(spark, sf, tmp_path):
    out = str(tmp_path / "out")
    boards = R.batch_leaderboards(spark, sf, out)
    got = {b: sorted((r.item, r.metric, r.rank) for r in boards.where(f"board = '{b}'").collect())
           for b in ["cities", "categories", "restaurants", "rated_restaurants"]}
    assert got["cities"] == sorted(
        (r.city_name, float(r["count"]), i + 1)
        for i, r in enumerate(R.top_cities(spark, sf).orderBy("count", ascending=False).collect()))
    assert [x[0] for x in got["restaurants"]] == sorted(
        str(r.restaurant_id) for r in R.top_restaurants(spark, sf).collect())
    assert {x[0] for x in got["rated_restaurants"]} == {
        str(r.restaurant_id) for r in R.top_rated_restaurants(spark, sf).collect()}
    stored = read_table_version(spark, out, "Batch_Rating_Restaurant_Top10")
    assert stored.count() == R.top_rated_restaurants_per_order(spark, sf).count()


def test_daypart_top_orders(spark, sf):
    con = duck(sf, ["history_orders"])
    assert rows(R.daypart_top_orders(spark, sf)) == sql_rows(con, R.DAYPART_TOP_ORDERS_SQL)


def test_user_profiles(spark, odd):
    orders = R.read_history_orders(spark, odd).toPandas()
    orders = orders[orders["user_id"].notna()]
    got = {r.user_id: r for r in R.user_profiles(spark, odd).collect()}
    assert set(got) == set(orders["user_id"])
    for user, mine in orders.groupby("user_id"):
        assert got[user].orders == len(mine) and got[user].avg_score == pytest.approx(mine["score"].mean())
        modes = mine["food_category"].mode()
        assert got[user].favourite_category == (modes.min() if len(modes) else None)


def test_first_rows_of_the_rating_report(spark, sf):
    report = sorted(R.top_rated_restaurants(spark, sf).collect(), key=lambda r: (r["rank"], r.restaurant_id))
    assert R.top_rated_restaurants_first_10(spark, sf).collect() == report[:10]
