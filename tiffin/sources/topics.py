"""Topic records as batch or streaming DataFrames.

Every job sees a topic as rows of ``(partition_id, msg_offset, arrival_ts,
value)``.  In production the rows come from Kafka; a folder or file of
parquet records with the same columns can stand in for a topic (replays,
back-fills, tests).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.schemas import RECORD_SCHEMA


def _kafka_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").cast("int").alias("partition_id"),
        F.col("offset").cast("bigint").alias("msg_offset"),
        F.col("timestamp").cast("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("value"))


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                       options: dict[str, str] | None = None) -> DataFrame:
    """A Kafka topic as a stream, from the earliest offset on first start.

    The stream fails if offsets it has not read are gone from the topic.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return _kafka_columns(reader.load())


def kafka_topic_batch(spark: SparkSession, bootstrap_servers: str, topic: str,
                      options: dict[str, str] | None = None) -> DataFrame:
    """All retained records of a Kafka topic as a batch DataFrame."""
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("endingOffsets", "latest"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return _kafka_columns(reader.load())


def file_topic_batch(spark: SparkSession, path: str) -> DataFrame:
    """Parquet topic records (a file or a folder) as a batch DataFrame."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def file_topic_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet topic records as a stream.

    A folder is watched for new files.  A table named ``*.parquet`` (file or
    folder) is read through a glob so that the file source also accepts a
    single file; a single file arrives as one micro-batch.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    clean = path.rstrip("/")
    if clean.endswith(".parquet"):
        return reader.option("basePath", os.path.dirname(clean)).parquet(clean + "*")
    return reader.parquet(clean)
