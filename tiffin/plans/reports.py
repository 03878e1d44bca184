"""Batch reports over the stored order history.

Each public job takes ``(spark, tables_dir)`` and returns a DataFrame; the
stored history is ``history_orders`` in that folder.  The SQL constants
state the same results in plain SQL over the raw table and are used by the
tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.operators.dayparts import (daypart_top_orders as _daypart_top_orders,
                                       daypart_totals as _daypart_totals,
                                       orders_per_platform_daypart, with_daypart)
from tiffin.operators.rankings import dense_rank_top, mean_by, top_by_count, top_counted
from tiffin.operators.replicate import repeat_rows
from tiffin.session import scratch_dir
from tiffin.sources import orders as order_io
from tiffin.sources.sinks import replace_table
from tiffin.sources.tables import read_table

# Leaderboard sizes as deployed: 5 cities, 3 categories, 3 busy restaurants,
# and restaurants within the 10 highest distinct mean scores.
TOP_CITIES, TOP_CATEGORIES, TOP_RESTAURANTS, TOP_RATED = 5, 3, 3, 10


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history, raw."""
    return read_table(spark, tables_dir, "history_orders")


def read_history_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history in the typed order schema; unreadable IDs become null."""
    return order_io.history_to_orders(history(spark, tables_dir))


def history_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows with unreadable IDs, naming the failing ID columns."""
    return order_io.history_rejects(history(spark, tables_dir))


# --- count leaderboards -----------------------------------------------------

def top_cities(spark: SparkSession, tables_dir: str, k: int = TOP_CITIES) -> DataFrame:
    """The k cities with the most stored orders (exact text, null a group)."""
    return top_by_count(read_history_orders(spark, tables_dir), "city_name", k, "count")


def top_categories(spark: SparkSession, tables_dir: str, k: int = TOP_CATEGORIES) -> DataFrame:
    """The k food categories with the most stored orders."""
    return top_by_count(read_history_orders(spark, tables_dir), "food_category", k, "hot")


def top_restaurants(spark: SparkSession, tables_dir: str, k: int = TOP_RESTAURANTS) -> DataFrame:
    """The k restaurants with the most stored orders, ties to the smaller ID."""
    orders = read_history_orders(spark, tables_dir).where(F.col("restaurant_id").isNotNull())
    return top_by_count(orders, "restaurant_id", k, "hot")


def top_categories_per_city(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """For every city, its k categories with the most stored orders."""
    return top_by_count(read_history_orders(spark, tables_dir), "food_category", k, "hot",
                        by=["city_name"], position="position")


# --- rating leaderboard -------------------------------------------------------

def _rated(orders: DataFrame, k: int) -> DataFrame:
    means = mean_by(orders.where(F.col("restaurant_id").isNotNull()), "restaurant_id", "score")
    return dense_rank_top(means, k)


def top_rated_restaurants(spark: SparkSession, tables_dir: str, k: int = TOP_RATED) -> DataFrame:
    """Restaurants among the k highest distinct mean scores, with their dense rank."""
    return _rated(read_history_orders(spark, tables_dir), k)


def top_rated_restaurants_per_order(spark: SparkSession, tables_dir: str,
                                    k: int = TOP_RATED) -> DataFrame:
    """The stored form of the rating board: one copy per order of a ranked restaurant.

    The ranking already knows each restaurant's order count, so the copies
    are generated from it instead of joining the history back (which would
    put a busy restaurant's orders into one join task).
    """
    orders = read_history_orders(spark, tables_dir).where(F.col("restaurant_id").isNotNull())
    stats = orders.groupBy("restaurant_id").agg(
        F.avg("score").alias("avg_score"), F.count(F.lit(1)).alias("_n"))
    ranked = dense_rank_top(stats, k)
    return repeat_rows(ranked, "_n").select("restaurant_id", "avg_score", "rank")


# --- the nightly job ------------------------------------------------------------

def leaderboard_aggregates(orders: DataFrame) -> DataFrame:
    """Counts per city, per category and per restaurant (with score sums) in one pass."""
    return orders.groupingSets(
        [["city_name"], ["food_category"], ["restaurant_id"]],
        "city_name", "food_category", "restaurant_id",
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("score_sum"),
          F.count("score").alias("score_n"), F.grouping_id().alias("gid"))


def batch_leaderboards(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the four leaderboard tables from one read of the history.

    One scan and one shuffle produce all per-key counts (grouping sets); the
    small aggregate is checkpointed to the shared folder and every board,
    including the per-order form of the rating board, is derived from it.
    Tables are replaced under ``out_dir`` (a fresh shared folder by default).
    Returns one row per board entry: board, item, metric, rank.
    """
    out_dir = out_dir or scratch_dir(spark, "batch_leaderboards")
    agg = leaderboard_aggregates(read_history_orders(spark, tables_dir)).checkpoint()
    # grouping_id: bit set for each grouping column left out (city, category, restaurant).
    cities = agg.where(F.col("gid") == 3).select("city_name", F.col("n").alias("count"))
    categories = agg.where(F.col("gid") == 5).select("food_category", F.col("n").alias("hot"))
    restaurants = agg.where((F.col("gid") == 6) & F.col("restaurant_id").isNotNull())

    top_c = top_counted(cities, "city_name", TOP_CITIES, "count", position="rank")
    top_f = top_counted(categories, "food_category", TOP_CATEGORIES, "hot", position="rank")
    busy = top_counted(restaurants.select("restaurant_id", F.col("n").alias("hot")),
                       "restaurant_id", TOP_RESTAURANTS, "hot", position="rank")
    rated = dense_rank_top(restaurants.select(
        "restaurant_id", (F.col("score_sum") / F.col("score_n")).alias("avg_score"),
        F.col("n").alias("_n")), TOP_RATED)

    replace_table(top_c.drop("rank"), out_dir, "Batch_Hot_City_Top10")
    replace_table(top_f.drop("rank"), out_dir, "Batch_Hot_Food_Top3")
    replace_table(busy.drop("rank"), out_dir, "Batch_Hot_Canteen_Top10")
    replace_table(repeat_rows(rated, "_n").select("restaurant_id", "avg_score", "rank"),
                  out_dir, "Batch_Rating_Restaurant_Top10")

    def board(df: DataFrame, name: str, item: str, metric: str) -> DataFrame:
        return df.select(F.lit(name).alias("board"), F.col(item).cast("string").alias("item"),
                         F.col(metric).cast("double").alias("metric"),
                         F.col("rank").cast("int").alias("rank"))

    return (board(top_c, "cities", "city_name", "count")
            .unionByName(board(top_f, "categories", "food_category", "hot"))
            .unionByName(board(busy, "restaurants", "restaurant_id", "hot"))
            .unionByName(board(rated, "rated_restaurants", "restaurant_id", "avg_score")))


# --- dayparts -------------------------------------------------------------------

def top_rated_restaurants_first_10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The printed excerpt of the rating report: its first 10 rows by rank, then ID."""
    first = top_rated_restaurants(spark, tables_dir).orderBy("rank", "restaurant_id").limit(10)
    first.show(10, truncate=False)
    return first


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user of the history: orders, mean score, favourites and last order.

    A favourite is the most frequent value, ties to the smaller one; missing values
    are never favourites.
    """
    orders = with_daypart(read_history_orders(spark, tables_dir).where("user_id is not null"))
    favourites = {"restaurant": "restaurant_id", "category": "food_category", "platform": "app_name", "daypart": "time"}
    return orders.groupBy("user_id").agg(
        F.count("*").alias("orders"), F.avg("score").alias("avg_score"),
        *(F.mode(column, True).alias(f"favourite_{name}") for name, column in favourites.items()),
        F.max(F.when(F.col("time").isNotNull(), F.col("order_time"))).alias("last_order_time"))


def order_dayparts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored order with its daypart label (``time``)."""
    return with_daypart(read_history_orders(spark, tables_dir))


def daypart_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored orders in each of the four dayparts, zeros included."""
    return _daypart_totals(order_dayparts(spark, tables_dir))


def daypart_top_orders(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Per daypart, the first k orders by platform, business time, restaurant (descending)."""
    return _daypart_top_orders(order_dayparts(spark, tables_dir), k)


def platform_daypart_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored orders per platform and daypart."""
    return orders_per_platform_daypart(order_dayparts(spark, tables_dir))


# --- SQL statements of the same results, over the raw history table ----------------

# A stored ID read as a number: trimmed of spaces, then a decimal integer.
_ID_SQL = ("TRY_CAST(CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+') "
           "THEN trim({c}, ' ') END AS BIGINT)")
TYPED_HISTORY_SQL = f"""
SELECT {_ID_SQL.format(c='user_id')} AS user_id, app_name, city_name,
       {_ID_SQL.format(c='restaurant_id')} AS restaurant_id, food_category,
       {_ID_SQL.format(c='order_id')} AS order_id, CAST(score AS INTEGER) AS score,
       order_time, ts
FROM history_orders"""

TOP_CITIES_SQL = """
SELECT city_name, count(*) AS "count" FROM history_orders
GROUP BY city_name ORDER BY 2 DESC, city_name ASC NULLS LAST LIMIT 5"""

TOP_CATEGORIES_SQL = """
SELECT food_category, count(*) AS hot FROM history_orders
GROUP BY food_category ORDER BY 2 DESC, food_category ASC NULLS LAST LIMIT 3"""

TOP_RESTAURANTS_SQL = f"""
WITH h AS ({TYPED_HISTORY_SQL})
SELECT restaurant_id, count(*) AS hot FROM h WHERE restaurant_id IS NOT NULL
GROUP BY restaurant_id ORDER BY 2 DESC, 1 ASC LIMIT 3"""

_RATED_CTES = """m AS (SELECT restaurant_id, avg(score) AS avg_score FROM h
      WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id),
r AS (SELECT *, CAST(dense_rank() OVER (ORDER BY avg_score DESC) AS INTEGER) AS rank FROM m)"""

TOP_RATED_RESTAURANTS_SQL = f"""
WITH h AS ({TYPED_HISTORY_SQL}), {_RATED_CTES}
SELECT restaurant_id, avg_score, rank FROM r WHERE rank <= 10"""

TOP_RATED_RESTAURANTS_PER_ORDER_SQL = f"""
WITH h AS ({TYPED_HISTORY_SQL}), {_RATED_CTES}
SELECT r.restaurant_id, r.avg_score, r.rank FROM h JOIN r USING (restaurant_id) WHERE r.rank <= 10"""

TOP_CATEGORIES_PER_CITY_SQL = """
WITH c AS (SELECT city_name, food_category, count(*) AS hot FROM history_orders
           GROUP BY city_name, food_category),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY city_name
        ORDER BY hot DESC, food_category ASC NULLS LAST) AS INTEGER) AS position FROM c)
SELECT city_name, food_category, hot, position FROM r WHERE position <= 3"""

# Daypart of the business time; only an exact, real 'yyyy-MM-dd HH:mm:ss' counts.
_DAYPART_SQL = """CASE WHEN regexp_full_match(order_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       AND try_strptime(order_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN
  CASE WHEN CAST(substr(order_time, 12, 2) AS INTEGER) <= 5 THEN '清晨'
       WHEN CAST(substr(order_time, 12, 2) AS INTEGER) <= 11 THEN '早上'
       WHEN CAST(substr(order_time, 12, 2) AS INTEGER) <= 17 THEN '中午'
       ELSE '晚上' END END"""

DAYPART_TOTALS_SQL = f"""
WITH d AS (SELECT {_DAYPART_SQL} AS time FROM history_orders),
labels(time) AS (VALUES ('清晨'), ('早上'), ('中午'), ('晚上'))
SELECT labels.time, count(d.time) AS "count" FROM labels LEFT JOIN d USING (time)
GROUP BY labels.time"""

PLATFORM_DAYPART_ORDERS_SQL = f"""
SELECT app_name, {_DAYPART_SQL} AS time, count(*) AS orders FROM history_orders
GROUP BY ALL"""

DAYPART_TOP_ORDERS_SQL = f"""
WITH h AS ({TYPED_HISTORY_SQL}),
d AS (SELECT {_DAYPART_SQL} AS time, app_name, order_time, restaurant_id FROM h),
r AS (SELECT *, row_number() OVER (PARTITION BY time ORDER BY app_name DESC NULLS LAST,
        order_time DESC NULLS LAST, restaurant_id DESC NULLS LAST) AS rn
      FROM d WHERE time IS NOT NULL)
SELECT time, app_name, order_time, restaurant_id FROM r WHERE rn <= 20"""

HISTORY_DUPLICATE_ORDERS_SQL = f"""
WITH h AS ({TYPED_HISTORY_SQL}),
v AS (SELECT order_id, user_id, app_name, city_name, restaurant_id, food_category, score,
             order_time, ts, count(*) AS n
      FROM h WHERE order_id IS NOT NULL GROUP BY ALL)
SELECT order_id, sum(n) AS "rows", count(*) AS distinct_rows FROM v
GROUP BY order_id HAVING sum(n) > 1"""
