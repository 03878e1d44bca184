"""Ad-click jobs against plain SQL, plus edge lines."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import duck, rows, sql_rows
from tiffin.plans import ads as A
from tiffin.schemas import RECORD_SCHEMA


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_daily_counts_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    con = duck(d, ["ad_click_lines", "blocked_users"])
    assert rows(A.daily_user_ad_clicks(spark, d)) == sql_rows(con, A.DAILY_USER_AD_CLICKS_SQL)


def test_decode_and_rejects_partition_records(spark, odd):
    accepted = {(r.partition_id, r.msg_offset) for r in A.decode_ad_clicks(spark, odd).collect()}
    rejected = {(r.partition_id, r.msg_offset) for r in A.ad_click_rejects(spark, odd).collect()}
    every = {(r.partition_id, r.msg_offset) for r in A.click_records(spark, odd).collect()}
    assert accepted.isdisjoint(rejected) and accepted | rejected == every
    kept = A.drop_blocked_clicks(spark, odd).count()
    blocked = A.decode_ad_clicks(spark, odd).join(
        spark.read.parquet(f"{odd}/blocked_users.parquet").withColumnRenamed("userid", "user")
        .distinct(), "user", "left_semi").count()
    assert kept + blocked == len(accepted)


T = dt.datetime(2024, 6, 3, 12, 0, 0)
# Made-up click lines: short, long, doubled and trailing spaces, bad ts.
LINES = [
    (0, 1, T, "1717416000226 砂锅 100022 7 20"),
    (0, 2, T, "1717416000226 砂锅 100022 7"),
    (0, 3, T, "1717416000226 砂锅 100022 7 20 android"),
    (0, 4, T, "1717416000226  砂锅 100022 7 20"),
    (0, 5, T, "1717416000226 砂锅 100022 7 20 "),
    (0, 6, T, "null 砂锅 100022 7 20"),
    (0, 7, T, ""),
    (0, 8, T, None),
]


def test_edge_lines(spark, tmp_path):
    d = tmp_path / "t"
    spark.createDataFrame(LINES, RECORD_SCHEMA).write.parquet(str(d / "ad_click_lines.parquet"))
    got = {r.msg_offset: r for r in A.decode_ad_clicks(spark, str(d)).collect()}
    assert sorted(got) == [1, 3, 4, 5, 6]
    assert (got[3].user, got[3].ad, got[3].day) == ("7", "20", "2024-06-03")
    assert (got[4].delicacies, got[4].restaurant, got[4].user, got[4].ad) == ("", "砂锅", "100022", "7")
    assert got[5].ad == "20" and got[6].day is None
    assert sorted(r.msg_offset for r in A.ad_click_rejects(spark, str(d)).collect()) == [2, 7, 8]


def test_area_counts_add_up(spark, sf):
    per_user = A.daily_user_ad_clicks(spark, sf)
    places = spark.read.parquet(f"{sf}/user_places.parquet")
    placed_total = per_user.join(places, "user").agg({"count": "sum"}).first()[0]
    area_total = sum(int(r["count"]) for r in A.daily_area_city_ad_clicks(spark, sf).collect())
    assert placed_total == area_total


def test_blocklist_threshold(spark, sf):
    heavy = {r.userid for r in A.add_to_blocklist(spark, sf, threshold=20).collect()}
    counts = A.daily_user_ad_clicks(spark, sf).where("count >= 20").select("user").distinct()
    assert heavy == {r.user for r in counts.collect()}


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_area_counts_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    con = duck(d, ["ad_click_lines", "blocked_users", "user_places"])
    assert rows(A.daily_area_city_ad_clicks(spark, d)) == sql_rows(con, A.DAILY_AREA_CITY_AD_CLICKS_SQL)
