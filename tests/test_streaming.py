"""Streaming services: closed results equal the batch computation; restarts add nothing."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import rows
from tiffin.plans import ads as A
from tiffin.plans import topic as P
from tiffin.schemas import RECORD_SCHEMA
from tiffin.session import table_path
from tiffin.sources import orders as order_io
from tiffin.sources.sinks import read_table_version, replace_table
from tiffin.sources.topics import file_topic_stream
from tiffin.streaming import adclicks as live_ads
from tiffin.streaming import live_counts as LC


def _batch_windows(spark, d, seconds):
    w = F.window("arrival_ts", f"{seconds} seconds")
    return P.decode_order_messages(spark, d).withColumn("window_start", w.start).withColumn(
        "window_end", w.end)


def test_live_counts_equal_batch(spark, odd):
    got = LC.stream_top_categories(spark, odd)
    counts = _batch_windows(spark, odd, 5).groupBy("window_start", "window_end", "food_category") \
        .agg(F.count(F.lit(1)).alias("number"))
    w = Window.partitionBy("window_start").orderBy(F.desc("number"), F.asc_nulls_last("food_category"))
    expected = counts.withColumn("p", F.row_number().over(w)).where("p <= 10").drop("p")
    assert rows(got) == rows(expected)
    per_window = LC.stream_orders_per_window(spark, odd)
    assert per_window.agg(F.sum("orders")).first()[0] == P.decode_order_messages(spark, odd).count()


@pytest.mark.parametrize("stream,column,k", [(LC.stream_top_cities, "city_name", 10), (LC.stream_top_restaurants, "restaurant_id", 5)])
def test_boards_of_cities_and_restaurants_equal_batch(spark, odd, stream, column, k):
    counts = _batch_windows(spark, odd, 5).groupBy("window_start", "window_end", column).agg(F.count("*").alias("number"))
    w = Window.partitionBy("window_start").orderBy(F.desc("number"), F.asc_nulls_last(column))
    expected = counts.withColumn("p", F.row_number().over(w)).where(F.col("p") <= k).drop("p")
    assert rows(stream(spark, odd)) == rows(expected)


def test_restart_adds_nothing(spark, odd, tmp_path):
    root = str(tmp_path / "live")
    stream = file_topic_stream(spark, table_path(odd, "order_messages"))
    service = LC.run_live_counts(spark, stream, root)
    before = rows(service.boards())
    again = LC.run_live_counts(spark, file_topic_stream(spark, table_path(odd, "order_messages")), root)
    assert rows(again.boards()) == before


def test_ad_click_streams_equal_batch(spark, sf):
    assert rows(live_ads.stream_daily_user_ad_clicks(spark, sf)) == rows(A.daily_user_ad_clicks(spark, sf))
    assert rows(live_ads.stream_area_city_ad_clicks(spark, sf)) == rows(
        A.daily_area_city_ad_clicks(spark, sf))
    assert rows(live_ads.stream_blocklist_update(spark, sf, threshold=20)) == rows(
        A.add_to_blocklist(spark, sf, threshold=20))


def _order(k: int, category: str | None, **fields) -> str:
    """One made-up order message."""
    return json.dumps({"user_id": k, "app_name": None if k % 5 == 0 else "app", "city_name": "c", "restaurant_id": 1 + k % 7,
                       "food_category": category, "order_id": k, "score": 1 + k % 9,
                       "order_time": "2024-05-01 10:00:00", "ts": "Jun 3, 2024 12:00:00 PM", **fields})


@pytest.fixture
def lagging_topic(spark, tmp_path):
    """Four files of one topic; partition 1 is an hour behind and the last file is the oldest."""
    start, path, at = dt.datetime(2024, 6, 3, 12), tmp_path / "lagging", 0
    for file, minute in enumerate([60, 80, 100, 20]):
        rows_ = []
        for k in range(40):
            at += 1
            behind = dt.timedelta(hours=k % 2)
            rows_.append((k % 2, at, start + dt.timedelta(minutes=minute, seconds=k // 4) - behind,
                          _order(at, [None, "a", "b"][k % 3]) if k % 13 else "{broken"))
        rows_ += rows_[:3]
        spark.createDataFrame(rows_, RECORD_SCHEMA).coalesce(1).write.parquet(str(path / f"{file}"))
        for part in (path / f"{file}").glob("*.parquet"):
            part.rename(path / f"{file}.parquet")
            os.utime(path / f"{file}.parquet", (1000 + file, 1000 + file))
    files = spark.read.schema(RECORD_SCHEMA).parquet(*[str(path / f"{k}.parquet") for k in range(4)])
    return file_topic_stream(spark, str(path), 1), order_io.valid_orders(files)


def test_boards_of_a_lagging_topic(spark, lagging_topic, tmp_path):
    stream, valid = lagging_topic
    service = LC.run_live_counts(spark, stream, str(tmp_path / "counts"))
    got = service.boards().where("board = 'categories'").select("window_start", "item", "number")
    start = F.window("arrival_ts", "5 seconds").start
    assert rows(got) == rows(valid.groupBy(start.alias("w"), "food_category").count())
    # The last micro-batch holds the oldest windows; the snapshot stays at the newest.
    snapshot = read_table_version(spark, service.root, "RTA_categoryTop10")
    newest = valid.agg(F.max(start)).first()[0]
    assert rows(snapshot) == rows(got.where(F.col("window_start") == newest).select("item", "number", "window_start"))


def test_replaced_tables(spark, tmp_path):
    root = str(tmp_path)
    replace_table(spark.range(3), root, "t", version=5)
    replace_table(spark.range(9), root, "t", version=4)
    assert read_table_version(spark, root, "t").count() == 3
    spark.range(7).write.parquet(f"{root}/t/data/{9:020d}-unpublished")
    assert read_table_version(spark, root, "t").count() == 3
    replace_table(spark.range(0), root, "t", version=6)
    assert read_table_version(spark, root, "t").count() == 0


def test_blocked_users_stay_blocked_after_a_replay(spark, tmp_path):
    def clicks(offset, users):
        return spark.createDataFrame(
            [(0, offset + k, dt.datetime(2024, 6, 3, 12), f"1717416000226 x 1 {user} 4") for k, user in enumerate(users)]
            + [(0, offset + 99, dt.datetime(2024, 6, 3, 12), "too short")], RECORD_SCHEMA)

    places = spark.createDataFrame([("7", "north", "c"), ("8", "north", "c")], "user string, area string, city string")
    service = live_ads.AdClickService(spark, str(tmp_path), spark.createDataFrame([("9",)], "userid string"), places, 3)
    service.process(clicks(0, ["7", "7", "8", "9"]), 0)
    for _ in range(2):
        service.process(clicks(100, ["7", "8", "9", "9", "9"]), 1)
        assert rows(service.added_users()) == [("7",)]
    service.process(clicks(200, ["7", "7"]), 2)
    assert rows(service.user_counts().select("user", "count")) == [("7", 3), ("8", 2)]
    assert rows(service.place_counts().select("area", "count")) == [("north", "5")]
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == 3
