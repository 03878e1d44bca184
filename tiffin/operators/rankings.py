"""Leaderboards: top-k by count and dense rank by mean score.

Every function takes optional grouping columns (``by``), so the same code
ranks the whole history (no grouping) and each time window of a stream
(grouping by window).  Aggregation happens before any ranking, so only one
row per key reaches the window operator, and a rank filter lets Spark insert
a per-partition group limit before the ranking shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def count_by(df: DataFrame, key: str, count_name: str = "count",
             by: Sequence[str] = ()) -> DataFrame:
    """Rows per key (and grouping columns); nulls form their own group."""
    return df.groupBy(*by, key).agg(F.count(F.lit(1)).alias(count_name))


def top_by_count(df: DataFrame, key: str, k: int, count_name: str = "count",
                 by: Sequence[str] = (), position: str | None = None) -> DataFrame:
    """The k keys with most rows, ties to the smaller key (nulls last).

    Without grouping this plans as a partial-then-final top-k
    (TakeOrderedAndProject); with grouping, as a per-group row_number limit.
    """
    counts = count_by(df, key, count_name, by)
    return top_counted(counts, key, k, count_name, by, position)


def top_counted(counts: DataFrame, key: str, k: int, count_name: str = "count",
                by: Sequence[str] = (), position: str | None = None) -> DataFrame:
    """Top k of an already counted table (see :func:`top_by_count`)."""
    order = [F.col(count_name).desc(), F.col(key).asc_nulls_last()]
    if not by:
        top = counts.orderBy(*order).limit(k)
        if position:
            top = top.withColumn(position, F.row_number().over(Window.orderBy(*order)))
        return top
    pos = position or "_position"
    w = Window.partitionBy(*by).orderBy(*order)
    top = counts.withColumn(pos, F.row_number().over(w)).where(F.col(pos) <= k)
    return top if position else top.drop(pos)


def mean_by(df: DataFrame, key: str, value: str, mean_name: str = "avg_score",
            by: Sequence[str] = ()) -> DataFrame:
    """Mean of ``value`` per key, with no minimum number of rows."""
    return df.groupBy(*by, key).agg(F.avg(value).alias(mean_name))


def dense_rank_top(means: DataFrame, k: int, mean_name: str = "avg_score",
                   rank_name: str = "rank", by: Sequence[str] = ()) -> DataFrame:
    """Rows whose mean is among the k highest distinct means, with the dense rank.

    Without groups, the k means are found first and joined back, so that rows tied
    within them stay where they are instead of meeting in one task.
    """
    if not by:
        best = means.select(F.col(mean_name).alias("_mean")).distinct().orderBy(F.desc("_mean")).limit(k)
        ranks = best.withColumn(rank_name, F.row_number().over(Window.orderBy(F.desc("_mean"))))
        return means.join(F.broadcast(ranks), F.col(mean_name).eqNullSafe(F.col("_mean"))).drop("_mean")
    w = Window.partitionBy(*by).orderBy(F.col(mean_name).desc())
    return (means.withColumn(rank_name, F.dense_rank().over(w))
            .where(F.col(rank_name) <= k))


def top_rows(df: DataFrame, k: int, order: Sequence[Column], by: Sequence[str | Column] = (),
             position: str | None = None) -> DataFrame:
    """The first k rows of each group in the given order (duplicates kept)."""
    pos = position or "_position"
    w = Window.partitionBy(*_as_cols(by)).orderBy(*order)
    top = df.withColumn(pos, F.row_number().over(w)).where(F.col(pos) <= k)
    return top if position else top.drop(pos)
