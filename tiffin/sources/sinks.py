"""Result sinks: replaced snapshots, idempotent appends, views and console.

Results are stored as parquet folders under a root.  A replaced table is
written as a new folder and becomes current when a marker file names it, so a
reader never sees half a table and a failed write leaves the previous version
in place.  Appends from streams are
written per micro-batch ID, so a replayed micro-batch overwrites its own
folder instead of adding rows twice.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, whatever storage it names."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``; storage errors are raised."""
    files, where = _hadoop_path(spark, path)
    return files.exists(where)


def matching_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern; none if nothing is stored there."""
    files, where = _hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in files.globStatus(where) or []]


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote itself."""
    files, where = _hadoop_path(spark, path)
    files.delete(where, True)


def replace_table(df: DataFrame, root: str, name: str, version: int | None = None) -> str:
    """Replace table ``name`` under ``root`` with ``df``; returns the data folder.

    The rows go to a new folder.  Only when it is complete does an empty marker file
    name it, so readers see the old table or the new one.  The highest ``version``
    (default: the time in milliseconds) is current, and of equal ones the last
    written; publishing an older version leaves the current one in place.
    """
    now = time.time_ns()
    version = now // 1_000_000 if version is None else version
    label = f"{version:020d}-{now:020d}-{uuid.uuid4().hex[:8]}"
    path = f"{root}/{name}/data/{label}"
    df.write.parquet(path)
    files, marker = _hadoop_path(df.sparkSession, f"{root}/{name}/published/{label}")
    files.create(marker, False).close()
    return path


def read_table_version(spark: SparkSession, root: str, name: str, before: int | None = None, schema=None) -> DataFrame:
    """The current version of a replaced table, which may be empty.

    ``before`` leaves out that version and later ones.  With a ``schema``, a table
    without such a version is an empty one.
    """
    files, folder = _hadoop_path(spark, f"{root}/{name}/published")
    labels = [status.getPath().getName() for status in files.listStatus(folder)] if schema is None or files.exists(folder) else []
    labels = [label for label in labels if before is None or int(label.split("-")[0]) < before]
    if not labels and schema is not None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{root}/{name}/data/{max(labels)}")


def append_batch(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    """Append one micro-batch's rows; re-running the same batch replaces them."""
    df.write.mode("overwrite").parquet(f"{root}/{name}/batch_id={batch_id}")


def append_windows(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    """Append rows with a ``window_start``, kept apart by hour and micro-batch.

    A reader of one window then lists one hour's folder, however long the log is.
    """
    hour = F.floor(F.unix_timestamp("window_start") / 3600)
    (df.withColumn("hour", hour).withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("hour", "batch_id").parquet(f"{root}/{name}"))


def read_window(spark: SparkSession, root: str, name: str, window_start) -> DataFrame:
    """All rows of one window from a log of ``append_windows``."""
    hour = int(window_start.timestamp() // 3600)
    return (spark.read.option("basePath", f"{root}/{name}").parquet(f"{root}/{name}/hour={hour}")
            .where(F.col("window_start") == F.lit(window_start)).drop("hour", "batch_id"))


def read_windows_since(spark: SparkSession, root: str, name: str, start, schema: str) -> DataFrame:
    """Rows of a log of ``append_windows`` from the hour of ``start`` on."""
    hour = int(start.timestamp() // 3600)
    log = spark.read.schema(f"{schema}, hour bigint").option("basePath", f"{root}/{name}").parquet(f"{root}/{name}")
    return log.where(F.col("hour") >= hour).drop("hour")


def read_appended(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """All rows appended to ``name``, with their ``batch_id``.

    With a ``schema``, a log that nothing was written to is an empty table.
    """
    reader = spark.read
    if schema is not None:
        if not path_exists(spark, f"{root}/{name}"):
            return spark.createDataFrame([], schema)
        reader = reader.schema(schema)
    return reader.option("basePath", f"{root}/{name}").parquet(f"{root}/{name}").drop("hour")


def publish_view(df: DataFrame, name: str) -> None:
    """Latest result as a global temporary view (visible across sessions)."""
    df.createOrReplaceGlobalTempView(name)


def replace_jdbc_table(df: DataFrame, url: str, table: str,
                       properties: dict[str, str] | None = None,
                       column_types: str | None = None) -> None:
    """Replace a database table (batches of 1,000 rows)."""
    writer = (df.write.format("jdbc").mode("overwrite").option("url", url)
              .option("dbtable", table).option("batchsize", "1000").option("truncate", "true"))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def append_jdbc_table(df: DataFrame, url: str, table: str,
                      properties: dict[str, str] | None = None,
                      column_types: str | None = None) -> None:
    """Append to a database table (batches of 1,000 rows)."""
    writer = (df.write.format("jdbc").mode("append").option("url", url)
              .option("dbtable", table).option("batchsize", "1000"))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
