"""Batch jobs about customers: which ads they follow, their visits, whether they return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.operators.asof import last_before
from tiffin.operators.baskets import common_pairs
from tiffin.operators.dayparts import with_daypart
from tiffin.operators.dedup import first_per_key
from tiffin.operators.visits import visits
from tiffin.plans.ads import drop_blocked_clicks
from tiffin.plans.reports import read_history_orders
from tiffin.plans.topic import ARRIVAL_ORDER, order_records
from tiffin.sources import orders as order_io

# Customers that two restaurants must share to count as competitors.
SHARED_CUSTOMERS = 30


def first_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first arrival of every order ID of the topic."""
    return first_per_key(order_io.decode_orders(order_records(spark, tables_dir)), "order_id",
                         [F.col(c) for c in ARRIVAL_ORDER])


def ad_order_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per ad, and orders credited to it.

    An order is credited to the ad that its user last clicked for that restaurant before
    ordering, however long ago; a click may bring several orders.
    """
    clicks = drop_blocked_clicks(spark, tables_dir)
    orders = first_orders(spark, tables_dir).select(
        "arrival_ts", F.col("user_id").cast("string").alias("user"), F.col("restaurant_id").cast("string").alias("restaurant"))
    last = last_before(orders, clicks.select("user", "restaurant", *ARRIVAL_ORDER, "ad"), ["user", "restaurant"],
                       "arrival_ts", ties=["partition_id", "msg_offset"])
    credited = last.where(F.col("match").isNotNull()).groupBy("match.ad").agg(F.count("*").alias("orders"))
    return (clicks.groupBy("ad").agg(F.count("*").alias("clicks")).join(credited, "ad", "left")
            .select("ad", "clicks", F.coalesce("orders", F.lit(0)).alias("orders")))


def customer_visits(spark: SparkSession, tables_dir: str, gap_seconds: float = 300) -> DataFrame:
    """Visits of each customer: ad clicks and orders without a pause longer than the gap."""
    clicks = drop_blocked_clicks(spark, tables_dir).select("user", "arrival_ts", F.lit(0).alias("ordered"))
    orders = first_orders(spark, tables_dir).select(
        F.col("user_id").cast("string").alias("user"), "arrival_ts", F.lit(1).alias("ordered"))
    order_time = F.when(F.col("ordered") == 1, F.col("arrival_ts"))
    return visits(clicks.unionByName(orders), "user", "arrival_ts", gap_seconds, [
        ("clicks", F.sum(1 - F.col("ordered")), F.sum("clicks")), ("orders", F.sum("ordered"), F.sum("orders")),
        ("first_order", F.min(order_time), F.min("first_order"))])


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the customers who first ordered in one month, how many ordered in each later one.

    Months are those of the business time.  Rows without a real time or a known user are left out.
    """
    orders = with_daypart(read_history_orders(spark, tables_dir)).where("time is not null and user_id <> 0")
    months = orders.select("user_id", F.substring("order_time", 1, 7).alias("month")).distinct()
    users = months.groupBy("user_id").agg(F.min("month").alias("cohort"), F.collect_list("month").alias("months"))

    def number(month: str):
        return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")

    active = (users.withColumn("month", F.explode("months"))
              .groupBy("cohort", (number("month") - number("cohort")).alias("months_later")).agg(F.count("*").alias("customers")))
    sizes = users.groupBy("cohort").agg(F.count("*").alias("size"))
    return active.join(sizes, "cohort").select(
        "cohort", "months_later", "customers", (F.col("customers") / F.col("size")).alias("share"))


def restaurants_sharing_customers(spark: SparkSession, tables_dir: str, least: int = SHARED_CUSTOMERS) -> DataFrame:
    """Pairs of restaurants with at least ``least`` customers in common, and their overlap."""
    orders = read_history_orders(spark, tables_dir).where("user_id <> 0 and restaurant_id <> 0")
    pairs = common_pairs(orders, "user_id", "restaurant_id", least)
    either = F.col("count_a") + F.col("count_b") - F.col("shared")
    return pairs.select(F.col("a").alias("restaurant_a"), F.col("b").alias("restaurant_b"), "shared",
                        F.col("count_a").alias("customers_a"), F.col("count_b").alias("customers_b"),
                        (F.col("shared") / either).alias("similarity"))


AD_ORDER_ATTRIBUTION_SQL = """
WITH r AS (SELECT DISTINCT ON (partition_id, msg_offset) * FROM ad_click_lines WHERE value IS NOT NULL),
p AS (SELECT *, string_split(regexp_replace(value, ' +$', ''), ' ') AS s FROM r),
c AS (SELECT arrival_ts, partition_id, msg_offset, s[3] AS restaurant, s[4] AS "user", s[5] AS ad FROM p
      WHERE len(s) >= 5 AND s[4] NOT IN (SELECT userid FROM blocked_users)),
m AS (SELECT o.order_id, arg_max(c.ad, (c.arrival_ts, c.partition_id, c.msg_offset)) AS ad
      FROM first_orders o JOIN c ON c."user" = CAST(o.user_id AS VARCHAR)
       AND c.restaurant = CAST(o.restaurant_id AS VARCHAR) AND c.arrival_ts <= o.arrival_ts GROUP BY o.order_id),
k AS (SELECT ad, count(*) AS clicks FROM c GROUP BY ad)
SELECT k.ad, clicks, (SELECT count(*) FROM m WHERE m.ad = k.ad) AS orders FROM k"""

SHARING_CUSTOMERS_SQL = """
WITH h AS (SELECT TRY_CAST(regexp_extract(user_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS u,
                  TRY_CAST(regexp_extract(restaurant_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS r FROM history_orders),
v AS (SELECT DISTINCT u, r FROM h WHERE u <> 0 AND r <> 0),
n AS (SELECT r, count(*) AS customers FROM v GROUP BY r),
s AS (SELECT a.r AS a, b.r AS b, count(*) AS shared FROM v a JOIN v b ON a.u = b.u AND a.r < b.r
      GROUP BY a.r, b.r HAVING count(*) >= 30)
SELECT a AS restaurant_a, b AS restaurant_b, shared, x.customers AS customers_a, y.customers AS customers_b,
       shared / (x.customers + y.customers - shared) AS similarity
FROM s JOIN n x ON x.r = a JOIN n y ON y.r = b"""
