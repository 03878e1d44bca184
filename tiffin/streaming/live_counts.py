"""Live leaderboards: every 5 s arrival window, the top categories, cities and
restaurants by number of orders.

Each micro-batch adds its partial counts per (board, window, item) to a
counts log; a window's count is the sum of its partials, so a window split
across micro-batches is still counted exactly.  After each micro-batch the
snapshot tables are replaced with the newest window's boards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.operators.rankings import top_counted
from tiffin.session import scratch_dir, table_path
from tiffin.sources import orders as order_io
from tiffin.sources.sinks import (append_batch, append_windows, publish_view, read_appended,
                                  read_table_version, read_window, replace_table)
from tiffin.sources.topics import file_topic_stream
from tiffin.streaming.runner import distinct_record_stream, run

WINDOW = "5 seconds"


@dataclass(frozen=True)
class Board:
    name: str          # board label in the combined output
    column: str        # order column counted
    k: int             # entries kept per window
    table: str         # snapshot table of the newest window
    item_name: str     # item column name in the per-board output
    numeric: bool      # ranked by number (IDs) rather than text


# Category top 10, city top 10 and restaurant top 5 per window.
BOARDS = [
    Board("categories", "food_category", 10, "RTA_categoryTop10", "categoryID", False),
    Board("cities", "city_name", 10, "RTA_citiesTop10", "citiesID", False),
    Board("restaurants", "restaurant_id", 5, "RTA_restaurantsTop5", "restaurant_ID", True),
]


def partial_counts(valid: DataFrame) -> DataFrame:
    """Per (board, window, item) counts of one batch, plus an 'orders' total."""
    w = F.window("arrival_ts", WINDOW)
    base = valid.select(w.alias("w"), *[b.column for b in BOARDS])
    parts = []
    for b in BOARDS:
        parts.append(base.groupBy("w", b.column).agg(F.count(F.lit(1)).alias("number")).select(
            F.lit(b.name).alias("board"), F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"), F.col(b.column).cast("string").alias("item"),
            F.col(b.column).cast("bigint").alias("item_num") if b.numeric
            else F.lit(None).cast("bigint").alias("item_num"), "number"))
    parts.append(base.groupBy("w").agg(F.count(F.lit(1)).alias("number")).select(
        F.lit("orders").alias("board"), F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"), F.lit(None).cast("string").alias("item"),
        F.lit(None).cast("bigint").alias("item_num"), "number"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def window_totals(counts_log: DataFrame) -> DataFrame:
    """Exact counts per (board, window, item) from the partial counts."""
    return counts_log.groupBy("board", "window_start", "window_end", "item", "item_num").agg(
        F.sum("number").alias("number"))


def rank_boards(totals: DataFrame) -> DataFrame:
    """Top k per board and window, with the 1-based position."""
    ranked = []
    for b in BOARDS:
        rows = totals.where(F.col("board") == b.name)
        key = "item_num" if b.numeric else "item"
        ranked.append(top_counted(rows, key, b.k, "number", by=["board", "window_start"],
                                  position="position"))
    out = ranked[0]
    for r in ranked[1:]:
        out = out.unionByName(r)
    return out.select("board", "window_start", "window_end", "item", "item_num", "number",
                      F.col("position").cast("int").alias("position"))


class LiveCounts:
    """The live leaderboard service writing under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = order_io.parse_order_values(batch).persist()
        try:
            if parsed.isEmpty():
                return
            rejects = parsed.where(F.col("reason").isNotNull()).select(
                "partition_id", "msg_offset", "arrival_ts", "value", "reason")
            append_batch(rejects, self.root, "rejects", batch_id)
            valid = parsed.where(F.col("reason").isNull())
            partial = partial_counts(valid).persist()
            append_windows(partial, self.root, "window_counts", batch_id)
            newest = partial.agg(F.max("window_start")).first()[0]
            partial.unpersist()
            if newest is not None:
                self._replace_snapshots(newest)
        finally:
            parsed.unpersist()

    def _replace_snapshots(self, newest) -> None:
        """Publish the batch's newest window; its time is the version, so a window
        that arrives late never replaces a newer one."""
        log = read_window(self.spark, self.root, "window_counts", newest)
        boards = rank_boards(window_totals(log)).persist()
        for b in BOARDS:
            rows = boards.where(F.col("board") == b.name).select(
                F.col("item_num" if b.numeric else "item").alias(b.item_name), "number")
            rows = rows.withColumn("window_start", F.lit(newest))
            replace_table(rows, self.root, b.table, version=int(newest.timestamp()))
            publish_view(read_table_version(self.spark, self.root, b.table), b.table)
        boards.unpersist()

    def boards(self) -> DataFrame:
        """Every window's boards over everything processed so far."""
        return rank_boards(window_totals(read_appended(self.spark, self.root, "window_counts")))


def run_live_counts(spark: SparkSession, records_stream: DataFrame, root: str,
                    checkpoint: str | None = None, interval: str | None = None) -> LiveCounts:
    """Run the service over what is available, or every ``interval`` until it is stopped."""
    service = LiveCounts(spark, root)
    run(distinct_record_stream(records_stream), service.process,
        checkpoint or f"{root}/_checkpoint", interval)
    return service


def _run(spark: SparkSession, tables_dir: str) -> LiveCounts:
    root = scratch_dir(spark, "live_counts")
    stream = file_topic_stream(spark, table_path(tables_dir, "order_messages"))
    return run_live_counts(spark, stream, root)


def live_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All boards of every 5 s window: board, window, item, number, position."""
    return _run(spark, tables_dir).boards().where(F.col("board") != "orders").select(
        "board", "window_start", "window_end", "item", "number", "position")


def _one_board(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    b = next(b for b in BOARDS if b.name == name)
    boards = _run(spark, tables_dir).boards().where(F.col("board") == name)
    return boards.select("window_start", "window_end",
                         F.col("item_num" if b.numeric else "item").alias(b.item_name), "number")


def stream_top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 5 s window, the 10 categories with most orders."""
    return _one_board(spark, tables_dir, "categories")


def stream_top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 5 s window, the 10 cities with most orders."""
    return _one_board(spark, tables_dir, "cities")


def stream_top_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 5 s window, the 5 restaurants with most orders."""
    return _one_board(spark, tables_dir, "restaurants")


def stream_orders_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid orders per 5 s window (windows with none are absent)."""
    totals = window_totals(read_appended(spark, _run(spark, tables_dir).root, "window_counts"))
    return totals.where(F.col("board") == "orders").select(
        "window_start", "window_end", F.col("number").alias("orders"))


def latest_window_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category snapshot table at the end of the stream: the newest window only."""
    service = _run(spark, tables_dir)
    snapshot = read_table_version(spark, service.root, "RTA_categoryTop10")
    return snapshot.select("window_start",
                           (F.col("window_start") + F.expr("INTERVAL 5 SECONDS")).alias("window_end"),
                           "categoryID", "number")
