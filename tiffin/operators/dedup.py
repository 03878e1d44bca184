"""Duplicate detection and first-write-wins selection.

All of these find a small set of duplicated keys among many unique ones.
They first count on a narrow key (or a 64-bit hash of a wide one), which
shuffles little, and only then look at whole rows for the keys that repeat.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """One row per non-null key: the first in ``order`` (an aggregate, not a sort).

    ``min_by`` over a struct of the ordering columns is combined map-side, so
    a key with many rows costs one partial row per task before the shuffle.
    """
    payload = F.struct(*[F.col(c) for c in df.columns])
    picked = (df.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.min_by(payload, F.struct(*order)).alias("_row")))
    return picked.select("_row.*")


def repeated_keys(df: DataFrame, key: Sequence[str | Column], count_name: str = "_n") -> DataFrame:
    """Keys carried by more than one row, with their row count."""
    cols = [F.col(k) if isinstance(k, str) else k for k in key]
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def versions_per_key(df: DataFrame, key: str, content: Sequence[str],
                     rows_name: str, versions_name: str) -> DataFrame:
    """For keys with more than one row: rows, and distinct contents among them.

    Nulls compare equal to nulls (grouping semantics).  The candidate keys
    are found on the key column alone; only their rows are grouped by the
    full content.
    """
    keyed = df.where(F.col(key).isNotNull())
    candidates = repeated_keys(keyed.select(key), [key]).select(key)
    rows = keyed.join(candidates, key, "left_semi")
    per_version = rows.groupBy(key, *content).agg(F.count(F.lit(1)).alias("_n"))
    return per_version.groupBy(key).agg(
        F.sum("_n").alias(rows_name), F.count(F.lit(1)).alias(versions_name))


def replayed_values(records: DataFrame) -> DataFrame:
    """Values sent in more than one distinct record, with copies and arrival range.

    Records are first de-duplicated and counted on a 64-bit hash of the value,
    so the wide value text is shuffled only for hashes that repeat; the exact
    grouping on the text afterwards removes any hash collisions.
    """
    nonempty = (records.where(F.col("value").isNotNull() & (F.col("value") != ""))
                .withColumn("_h", F.xxhash64("value")))
    per_record = nonempty.select("partition_id", "msg_offset", "_h").dropDuplicates(
        ["partition_id", "msg_offset"])
    repeated = repeated_keys(per_record, ["_h"]).select("_h")
    candidates = (nonempty.join(repeated, "_h", "left_semi")
                  .dropDuplicates(["partition_id", "msg_offset"]))
    return (candidates.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"), F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival")).where(F.col("copies") > 1))
