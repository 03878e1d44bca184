"""Live ad-click service: drop blocked users, block heavy clickers, keep daily counts.

Every micro-batch adds its clicks to running totals per day, user and ad, and per day,
place and ad.  Users whose total reaches the threshold join the blocklist, and later
micro-batches drop them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.operators import adclicks as ads
from tiffin.session import scratch_dir, table_path
from tiffin.sources.sinks import append_batch, read_appended
from tiffin.sources.tables import read_table
from tiffin.sources.topics import file_topic_stream
from tiffin.streaming.daily_totals import DailyTotals
from tiffin.streaming.runner import distinct_record_stream, run


class AdClickService:
    """Counts clicks of users not blocked; blocks users reaching ``threshold`` (None: nobody)."""

    def __init__(self, spark: SparkSession, root: str, blocklist: DataFrame, places: DataFrame,
                 threshold: int | None):
        self.spark, self.root, self.threshold = spark, root, threshold
        self.initial_blocklist = blocklist.select("userid").distinct().checkpoint()
        self.places = places
        self.user_totals = DailyTotals(spark, f"{root}/user_ad_counts", ["user", "ad"])
        self.place_totals = DailyTotals(spark, f"{root}/place_ad_counts", ["area", "city", "ad"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            append_batch(ads.click_rejects(batch), self.root, "rejects", batch_id)
            blocked = self.initial_blocklist.union(self._added(before=batch_id))
            clicks = ads.drop_blocked(ads.decode_clicks(batch), blocked)
            counts = ads.daily_user_ad_counts(clicks).persist()
            try:
                totals = self.user_totals.add(counts, batch_id)
                self.place_totals.add(ads.daily_area_city_counts(counts, self.places), batch_id)
            finally:
                counts.unpersist()
            if self.threshold is not None:
                self._block(totals, blocked, batch_id)
        finally:
            batch.unpersist()

    def _block(self, totals: DataFrame, blocked: DataFrame, batch_id: int) -> None:
        """Append users that this micro-batch's clicks brought to the threshold."""
        new = ads.heavy_clickers(totals, self.threshold).join(blocked, "userid", "left_anti")
        if not new.isEmpty():
            append_batch(new, self.root, "blocklist_added", batch_id)

    def _added(self, before: int | None = None) -> DataFrame:
        added = read_appended(self.spark, self.root, "blocklist_added", "userid string, batch_id int")
        return (added if before is None else added.where(F.col("batch_id") < before)).select("userid")

    def run(self, records_stream: DataFrame, interval: str | None = None) -> None:
        """Process what is available, or go on every ``interval`` until stopped."""
        run(distinct_record_stream(records_stream), self.process, f"{self.root}/_checkpoint", interval)

    # --- current tables -----------------------------------------------------------

    def user_counts(self) -> DataFrame:
        """Clicks per day, user and ad so far."""
        return self.user_totals.current().withColumn("count", F.col("count").cast("int"))

    def place_counts(self) -> DataFrame:
        """Clicks per day, area, city and ad so far."""
        return self.place_totals.current().withColumn("count", F.col("count").cast("string"))

    def added_users(self) -> DataFrame:
        """Users that the service has blocked."""
        return self._added()


def _service(spark: SparkSession, tables_dir: str, threshold: int | None) -> AdClickService:
    service = AdClickService(spark, scratch_dir(spark, "ad_clicks"),
                             read_table(spark, tables_dir, "blocked_users"),
                             read_table(spark, tables_dir, "user_places"), threshold)
    service.run(file_topic_stream(spark, table_path(tables_dir, "ad_click_lines")))
    return service


def stream_daily_user_ad_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running clicks per day, user and ad, blocklist fixed for the run."""
    return _service(spark, tables_dir, None).user_counts()


def stream_area_city_ad_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running clicks per day, area, city and ad."""
    return _service(spark, tables_dir, None).place_counts()


def stream_blocklist_update(spark: SparkSession, tables_dir: str, threshold: int) -> DataFrame:
    """Users added to the blocklist over the stream, each once."""
    return _service(spark, tables_dir, threshold).added_users()


def ad_click_counts(spark: SparkSession, tables_dir: str, threshold: int) -> DataFrame:
    """The per-user daily table at the end, for users never blocked during the run."""
    service = _service(spark, tables_dir, threshold)
    return service.user_counts().join(
        service.added_users().select(F.col("userid").alias("user")), "user", "left_anti").select(
        "day", "user", "ad", "count")
