"""Live alerts for cities whose orders suddenly rise far above the minute before.

Every micro-batch logs its orders per city and 5 s window.  A window is judged once all
partitions of the topic have been read past its end, since arrival times only rise within
a partition.  What was judged is stored per micro-batch, so a replayed micro-batch judges
the same windows again and replaces its own alerts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.session import scratch_dir, table_path
from tiffin.sources import orders as order_io
from tiffin.sources.sinks import append_batch, append_windows, read_appended, read_table_version, read_windows_since, replace_table
from tiffin.sources.topics import file_topic_batch, file_topic_stream
from tiffin.streaming.runner import distinct_record_stream, run

SECONDS = 5
BEFORE, LEAST, DEVIATIONS = 12, 10, 3
_COUNTS = "window_start timestamp, city_name string, number bigint"
_ALERTS = "window_start timestamp, window_end timestamp, city_name string, number bigint, baseline double"
_PROGRESS = "partition_id int, newest timestamp, first_window timestamp, judged timestamp, batch_id bigint"


def city_spikes(counts: DataFrame, first_window, before: int = BEFORE, least: int = LEAST, deviations: int = DEVIATIONS) -> DataFrame:
    """Windows in which a city's ``number`` exceeds the mean of the ``before`` windows before it
    by more than ``deviations`` population standard deviations, and is at least ``least``.

    Windows without a row count as 0.  Windows with fewer than ``before`` windows since
    ``first_window`` are not tested.  All sums are whole numbers, so rounding decides nothing.
    """
    number = F.col("number")
    place = (F.unix_seconds("window_start") / SECONDS).cast("bigint")
    earlier = Window.partitionBy("city_name").orderBy("_place").rangeBetween(-before, -1)
    tested = counts.withColumn("_place", place).select(
        "*", F.coalesce(F.sum(number).over(earlier), F.lit(0)).alias("_sum"),
        F.coalesce(F.sum(number * number).over(earlier), F.lit(0)).alias("_squares"))
    above = before * number - F.col("_sum")
    spread = before * F.col("_squares") - F.col("_sum") * F.col("_sum")
    full = F.col("window_start") >= F.lit(first_window) + F.expr(f"INTERVAL {before * SECONDS} SECONDS")
    return tested.where(full & (number >= least) & (above > 0) & (above * above > deviations ** 2 * spread)).select(
        "window_start", (F.col("window_start") + F.expr(f"INTERVAL {SECONDS} SECONDS")).alias("window_end"),
        "city_name", "number", (F.col("_sum") / before).alias("baseline"))


class CitySpikes:
    """The alert service writing under ``root``.

    ``partitions`` is the topic's number of partitions.  Windows that not all of them
    have passed wait for later micro-batches, or for ``finish`` when the topic has ended.
    """

    def __init__(self, spark: SparkSession, root: str, partitions: int):
        self.spark, self.root, self.partitions = spark, root, partitions

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            window = F.window("arrival_ts", f"{SECONDS} seconds").start.alias("window_start")
            counts = order_io.decode_orders(batch).groupBy(window, "city_name").agg(F.count("*").alias("number"))
            append_windows(counts, self.root, "city_counts", batch_id)
            newest = {r[0]: r[1] for r in batch.groupBy("partition_id").agg(F.max("arrival_ts")).collect()}
            first = counts.agg(F.min("window_start")).first()[0]
        finally:
            batch.unpersist()
        judged = None
        for r in read_table_version(self.spark, self.root, "progress", batch_id, _PROGRESS).collect():
            judged = r.judged
            newest[r.partition_id] = max(filter(None, [r.newest, newest.get(r.partition_id)]), default=None)
            first = min(filter(None, [r.first_window, first]), default=None)
        passed = min(newest.values()) if len(newest) >= self.partitions else None
        self._judge(newest, first, judged, passed, batch_id, "alerts")

    def finish(self) -> None:
        """Judge the windows that are left when the topic has ended."""
        rows = read_table_version(self.spark, self.root, "progress", schema=_PROGRESS).collect()
        if rows:
            newest = {r.partition_id: r.newest for r in rows}
            end = max(newest.values()) + dt.timedelta(seconds=SECONDS)
            self._judge(newest, rows[0].first_window, rows[0].judged, end, rows[0].batch_id, "last_alerts")

    def _judge(self, newest: dict, first, judged, passed, batch_id: int, name: str) -> None:
        """Append alerts of windows that ended by ``passed`` and not by ``judged``."""
        start = judged or first
        if first and passed and passed > start:
            memory = start - dt.timedelta(seconds=SECONDS * (BEFORE + 1))
            counts = (read_windows_since(self.spark, self.root, "city_counts", memory, _COUNTS)
                      .groupBy("window_start", "city_name").agg(F.sum("number").alias("number")))
            new = (F.col("window_end") > F.lit(start)) & (F.col("window_end") <= F.lit(passed))
            append_batch(city_spikes(counts, first).where(new), self.root, name, batch_id)
            judged = passed
        rows = [(partition, at, first, judged, batch_id) for partition, at in newest.items()]
        replace_table(self.spark.createDataFrame(rows, _PROGRESS).coalesce(1), self.root, "progress", batch_id)

    def alerts(self) -> DataFrame:
        """All alerts so far, each once."""
        judged, at_end = (read_appended(self.spark, self.root, name, _ALERTS).drop("batch_id") for name in ("alerts", "last_alerts"))
        return judged.unionByName(at_end)


def run_city_spikes(spark: SparkSession, records_stream: DataFrame, root: str, partitions: int,
                    checkpoint: str | None = None, interval: str | None = None) -> CitySpikes:
    """Run the service to the end of what is available, or every ``interval`` until it is stopped."""
    service = CitySpikes(spark, root, partitions)
    run(distinct_record_stream(records_stream), service.process, checkpoint or f"{root}/_checkpoint", interval)
    if interval is None:
        service.finish()
    return service


def live_city_order_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts over the whole order topic: city, window, number of orders and the mean before it."""
    topic = table_path(tables_dir, "order_messages")
    partitions = file_topic_batch(spark, topic).select("partition_id").distinct().count()
    return run_city_spikes(spark, file_topic_stream(spark, topic), scratch_dir(spark, "city_spikes"), partitions).alerts()
