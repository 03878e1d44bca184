"""Batch jobs over the ad-click topic, the blocklist and user places."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators import adclicks as ads
from tiffin.session import scratch_dir, table_path
from tiffin.sources.sinks import path_exists
from tiffin.sources.tables import read_table
from tiffin.sources.topics import file_topic_batch


def click_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_topic_batch(spark, table_path(tables_dir, "ad_click_lines"))


def decode_ad_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted click records, each distinct record once, split into fields."""
    return ads.decode_clicks(click_records(spark, tables_dir)).dropDuplicates(
        ["partition_id", "msg_offset"])


def ad_click_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct click records that cannot be split into five fields."""
    return ads.click_rejects(click_records(spark, tables_dir)).dropDuplicates(
        ["partition_id", "msg_offset"])


def drop_blocked_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted clicks of users not on the blocklist."""
    return ads.drop_blocked(decode_ad_clicks(spark, tables_dir),
                            read_table(spark, tables_dir, "blocked_users"))


def daily_user_ad_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per day, user and ad, blocked users excluded."""
    return ads.daily_user_ad_counts(drop_blocked_clicks(spark, tables_dir))


def daily_area_city_ad_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per day, area, city and ad, placing each click where its user lives."""
    return ads.daily_area_city_counts(daily_user_ad_clicks(spark, tables_dir),
                                      read_table(spark, tables_dir, "user_places"))


def add_to_blocklist(spark: SparkSession, tables_dir: str, threshold: int,
                     out_dir: str | None = None) -> DataFrame:
    """Block users with at least ``threshold`` clicks on one ad in one day.

    New users are appended, each once, to the ``blocked_users`` table under
    ``out_dir``, which extends the given blocklist; returns the users appended.
    """
    added = f"{out_dir or scratch_dir(spark, 'blocklist')}/blocked_users"
    heavy = ads.heavy_clickers(daily_user_ad_clicks(spark, tables_dir), threshold)
    if path_exists(spark, added):
        heavy = heavy.join(spark.read.schema("userid string").parquet(added), "userid", "left_anti")
    run = f"{added}/run={uuid.uuid4().hex}"
    heavy.write.parquet(run)
    return spark.read.schema("userid string").parquet(run)


DAILY_USER_AD_CLICKS_SQL = """
WITH r AS (SELECT DISTINCT ON (partition_id, msg_offset) * FROM ad_click_lines),
p AS (SELECT string_split(regexp_replace(value, ' +$', ''), ' ') AS s FROM r WHERE value IS NOT NULL),
c AS (SELECT s[1] AS ts, s[4] AS "user", s[5] AS ad FROM p WHERE len(s) >= 5),
d AS (SELECT CAST(CAST(to_timestamp(CAST(ts AS BIGINT) / 1000) AS DATE) AS VARCHAR) AS day, "user", ad
      FROM c WHERE regexp_full_match(ts, '[+-]?[0-9]+'))
SELECT day, "user", ad, CAST(count(*) AS INTEGER) AS "count" FROM d
WHERE "user" NOT IN (SELECT userid FROM blocked_users)
GROUP BY ALL"""

DAILY_AREA_CITY_AD_CLICKS_SQL = f"""
WITH u AS ({DAILY_USER_AD_CLICKS_SQL})
SELECT day, area, city, ad, CAST(sum(u."count") AS VARCHAR) AS "count"
FROM u JOIN user_places p ON p."user" = u."user" GROUP BY day, area, city, ad"""
