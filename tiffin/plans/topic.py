"""Batch jobs over the order topic: decoding, data-quality findings, merges.

Each public job takes ``(spark, tables_dir)``; the topic is the
``order_messages`` table of that folder (or any table of topic records).
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.numbers import trimmed_integer
from tiffin.functions.ratings import monotonic_rating, score_rating
from tiffin.operators.dedup import first_per_key, replayed_values, versions_per_key
from tiffin.operators.sketches import approx_distinct_by, approx_quantiles_by, heavy_hitters
from tiffin.operators.training import hash_split
from tiffin.schemas import HISTORY_SCHEMA, ORDER_FIELDS
from tiffin.session import scratch_dir, table_path
from tiffin.sources import orders as order_io
from tiffin.sources.sinks import path_exists, replace_table
from tiffin.sources.tables import read_table
from tiffin.sources.topics import file_topic_batch

log = logging.getLogger(__name__)

ARRIVAL_ORDER = ["arrival_ts", "partition_id", "msg_offset"]


def order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order topic's records."""
    return file_topic_batch(spark, table_path(tables_dir, "order_messages"))


def decode_order_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed orders, one per valid distinct record, with the topic columns."""
    return order_io.valid_orders(order_records(spark, tables_dir))


def order_message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records that cannot become an order, with the first problem found."""
    return order_io.distinct_records(order_io.order_rejects(order_records(spark, tables_dir)))


# --- data-quality findings -------------------------------------------------------

def conflicting_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order IDs arriving with more than one content (ts and topic columns ignored)."""
    content = ["user_id", "app_name", "city_name", "restaurant_id", "food_category",
               "score", "order_time"]
    found = versions_per_key(decode_order_messages(spark, tables_dir), "order_id", content,
                             "records", "versions")
    return found.where(F.col("versions") > 1)


def replayed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values re-sent at a new offset, with copies and first and last arrival."""
    return replayed_values(order_records(spark, tables_dir))


def history_duplicate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order IDs stored more than once, with the number of distinct copies."""
    typed = order_io.history_to_orders(read_table(spark, tables_dir, "history_orders"))
    others = [c for c in ORDER_FIELDS if c != "order_id"]
    return versions_per_key(typed, "order_id", others, "rows", "distinct_rows")


def compact_history_rows(history: DataFrame) -> DataFrame:
    """One stored row per readable order ID: earliest ts first (nulls last), then
    the remaining stored columns in table order, ascending, nulls last."""
    keyed = history.withColumn("_oid", trimmed_integer(F.col("order_id")))
    order = [F.col("ts").isNull(), F.col("ts")]
    for c in [c for c in history.columns if c != "ts"]:
        order += [F.col(c).isNull(), F.col(c)]
    return first_per_key(keyed, "_oid", order).drop("_oid")


def compact_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the history with one row per order ID, the earliest write winning.

    The compacted table is written as a new version under ``out_dir`` (it
    becomes current only when the write commits); rows whose order_id cannot
    be read are left out and their number is logged.
    """
    out_dir = out_dir or scratch_dir(spark, "compact_history")
    history = read_table(spark, tables_dir, "history_orders")
    compacted = compact_history_rows(history)
    path = replace_table(compacted, out_dir, "history_orders")
    left_out = history.where(trimmed_integer(F.col("order_id")).isNull()).count()
    log.info("compacted history written to %s; %d rows without a readable order_id left out",
             path, left_out)
    return spark.read.parquet(path)


def order_topic_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: records, repeats, gaps in the offsets, rejects and arrival delay."""
    parsed = order_io.parse_order_values(order_records(spark, tables_dir), keep=["partition_id", "msg_offset", "arrival_ts"])
    delay = F.when(F.col("reason").isNull(), F.floor((F.unix_micros("arrival_ts") - F.unix_micros("ts")) / 1000))
    records = parsed.groupBy("partition_id", "msg_offset").agg(
        F.count("*").alias("copies"), F.min("arrival_ts").alias("arrival_ts"), F.max(delay).alias("delay"),
        F.max(F.col("reason").isNotNull().cast("int")).alias("rejected"))
    return records.groupBy("partition_id").agg(
        F.count("*").alias("records"), F.sum(F.col("copies") - 1).alias("repeats"),
        (F.max("msg_offset") - F.min("msg_offset") + 1 - F.count("*")).alias("missing_offsets"),
        F.sum("rejected").alias("rejects"), F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"), F.max("delay").alias("max_delay_ms"))


# --- merging the topic into the history ---------------------------------------------

def new_orders_first_write(valid: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """The first valid record of each order ID not yet stored, in history layout."""
    first = first_per_key(valid, "order_id", [F.col(c) for c in ARRIVAL_ORDER])
    fresh = first.join(stored_ids, "order_id", "left_anti")
    return order_io.orders_to_history(fresh)


def ingest_orders_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the topic into the history so each order_id is stored once, first write wins.

    The stored history is the given ``history_orders`` table plus everything
    this job appended before under ``out_dir`` (created when absent).
    Returns the rows appended by this run; a second run over the same topic
    appends nothing.  Invalid records replace the ``rejects`` table there, and the
    order IDs of valid records that were skipped the ``skipped_orders`` table, with
    the number of such records.
    """
    out_dir = out_dir or scratch_dir(spark, "history")
    appended_dir = f"{out_dir}/appended"
    stored = read_table(spark, tables_dir, "history_orders").select("order_id")
    if path_exists(spark, appended_dir):
        stored = stored.unionByName(spark.read.schema(HISTORY_SCHEMA).parquet(appended_dir).select("order_id"))
    stored_ids = stored.select(trimmed_integer(F.col("order_id")).alias("order_id")).where(
        F.col("order_id").isNotNull())
    parsed = order_io.parse_order_values(order_io.distinct_records(order_records(spark, tables_dir)))
    valid = F.col("reason").isNull()
    parsed = parsed.withColumn("value", F.when(~valid, F.col("value"))).checkpoint()
    rejects = parsed.where(~valid).select("partition_id", "msg_offset", "arrival_ts", "value", "reason")
    replace_table(rejects, out_dir, "rejects")
    run = f"{appended_dir}/run={uuid.uuid4().hex}"
    new_orders_first_write(parsed.where(valid).drop("value", "reason"), stored_ids).write.parquet(run)
    appended = spark.read.schema(HISTORY_SCHEMA).parquet(run)
    added = appended.select(F.col("order_id").cast("bigint"), F.lit(1).alias("added"))
    records = parsed.where(valid).groupBy("order_id").agg(F.count("*").alias("records"))
    skipped = records.join(added, "order_id", "left").select(
        "order_id", (F.col("records") - F.coalesce("added", F.lit(0))).alias("records")).where("records > 0")
    log.info("appended new orders to %s; skipped the order IDs in %s as already stored or repeated",
             run, replace_table(skipped, out_dir, "skipped_orders"))
    return appended


# --- sketches ------------------------------------------------------------------

def approx_distinct_users_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct ordering users per city (copies cannot change a distinct count)."""
    decoded = order_io.decode_orders(order_records(spark, tables_dir))
    return approx_distinct_by(decoded, "city_name", "user_id", "users")


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, approximate median and 90th-percentile score per food category."""
    q = approx_quantiles_by(decode_order_messages(spark, tables_dir), "food_category", "score",
                            {"p50": 0.5, "p90": 0.9})
    return q.select("food_category", "n", F.col("p50").cast("int"), F.col("p90").cast("int"))


def approx_heavy_restaurants(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Restaurants taking at least ``share`` of all orders, with their order counts."""
    return heavy_hitters(decode_order_messages(spark, tables_dir).select("restaurant_id"),
                         "restaurant_id", share, "orders")


# --- ratings -------------------------------------------------------------------

def order_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One explicit rating per order record, with the production score mapping."""
    return decode_order_messages(spark, tables_dir).select(
        "partition_id", "msg_offset", "user_id", "restaurant_id",
        score_rating(F.col("score")).alias("rating"))


def order_ratings_monotonic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`order_ratings` with a rating that rises with the score."""
    return decode_order_messages(spark, tables_dir).select(
        "partition_id", "msg_offset", "user_id", "restaurant_id",
        monotonic_rating(F.col("score")).alias("rating"))


def split_ratings(spark: SparkSession, tables_dir: str, seed: int = 11,
                  test_fraction: float = 0.2) -> DataFrame:
    """Ratings tagged 'train' or 'test', repeatably, whatever the partitioning."""
    ratings = order_ratings(spark, tables_dir)
    return hash_split(ratings, ["partition_id", "msg_offset"], test_fraction, seed)


# --- exports ---------------------------------------------------------------------

def _valid_nine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_order_messages(spark, tables_dir).select(*ORDER_FIELDS)


def export_orders_json_lines(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Write valid orders as JSON-lines text files; returns the written lines."""
    path = f"{out_dir or scratch_dir(spark, 'orders_json')}/orders"
    order_io.write_order_json_lines(_valid_nine(spark, tables_dir), path)
    return spark.read.text(path)


def publish_orders_to_topic(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            bootstrap_servers: str | None = None, topic: str = "orders") -> DataFrame:
    """Publish valid orders as unkeyed JSON messages; returns the message values.

    With ``bootstrap_servers`` the messages go to Kafka.  Without, they are
    written as a file topic under ``out_dir``, with the partition, offset and
    arrival time that the topic readers expect.
    """
    orders = _valid_nine(spark, tables_dir)
    if bootstrap_servers:
        order_io.publish_orders(orders, bootstrap_servers, topic)
        return order_io.order_json_lines(orders)
    path = f"{out_dir or scratch_dir(spark, 'topic')}/{topic}"
    # The number has the partition in its upper and the row in its lower 33 bits.
    number = F.monotonically_increasing_id()
    messages = order_io.order_json_lines(orders).select(
        F.shiftright(number, 33).cast("int").alias("partition_id"),
        number.bitwiseAND(F.lit((1 << 33) - 1)).alias("msg_offset"),
        F.current_timestamp().alias("arrival_ts"), F.lit(None).cast("string").alias("key"), "value")
    messages.write.parquet(path)
    return spark.read.parquet(path).select("value")
