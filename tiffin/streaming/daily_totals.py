"""Counts per day that grow with every micro-batch of a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.sources.sinks import delete_folder, matching_folders

# Versions of a day that stay readable after newer ones; a minute's worth at one micro-batch every 5 s.
KEPT_VERSIONS = 12


class DailyTotals:
    """Running counts per ``day`` and text columns ``keys``, stored under ``folder``.

    A micro-batch reads and rewrites only the days it has counts for, so its work does
    not depend on how long the stream has run.  Each day is stored whole in a folder
    named for the micro-batch.  A replayed micro-batch starts from the totals before it
    and replaces its own folders, so it adds nothing twice.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: list[str]):
        self.spark, self.folder, self.keys = spark, folder, ["day", *keys]
        self._written: dict[str, list[int]] = {}

    def add(self, counts: DataFrame, batch_id: int) -> DataFrame:
        """Add one micro-batch's ``count`` per key; returns the new totals of the days it touches."""
        days = [row.day for row in counts.select("day").distinct().collect()]
        before = self._read(days, range(batch_id))
        totals = (before.unionByName(counts.select(*self.keys, F.col("count").cast("bigint")))
                  .groupBy(*self.keys).agg(F.sum("count").alias("count")))
        (totals.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(self.folder))
        self._forget_old_versions(days, batch_id)
        return self._read(days, range(batch_id + 1))

    def current(self) -> DataFrame:
        """Totals of all days so far."""
        return self._read(["*"])

    def _read(self, days: list[str], batches: range | None = None) -> DataFrame:
        """The newest version of each day, of those that ``batches`` wrote."""
        newest: dict[str, int] = {}
        for day in days:
            for path in matching_folders(self.spark, f"{self.folder}/day={day}/batch_id=*"):
                day_folder, version = path.rsplit("/batch_id=", 1)
                if batches is None or int(version) in batches:
                    newest[day_folder] = max(int(version), newest.get(day_folder, -1))
        schema = ", ".join(f"`{key}` string" for key in self.keys) + ", count bigint"
        if not newest:
            return self.spark.createDataFrame([], schema)
        paths = [f"{day_folder}/batch_id={version}" for day_folder, version in newest.items()]
        return (self.spark.read.schema(f"{schema}, batch_id bigint").option("basePath", self.folder)
                .parquet(*paths).select(*self.keys, "count"))

    def _forget_old_versions(self, days: list[str], batch_id: int) -> None:
        """Delete versions that this object wrote and that enough newer ones replace."""
        for day in days:
            written = self._written.setdefault(day, [])
            if batch_id not in written:
                written.append(batch_id)
            while len(written) > KEPT_VERSIONS:
                delete_folder(self.spark, f"{self.folder}/day={day}/batch_id={written.pop(0)}")
