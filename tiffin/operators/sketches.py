"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

These run as ordinary aggregations whose per-group state is a fixed-size
sketch, merged map-side, so a city or category holding a third of all
orders costs the same as a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation; 1% keeps estimates well within 5%.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by(df: DataFrame, key: str, value: str, name: str,
                       rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct ``value`` count per key (HyperLogLog++)."""
    return df.groupBy(key).agg(F.approx_count_distinct(value, rsd).alias(name))


def approx_quantiles_by(df: DataFrame, key: str, value: str,
                        probabilities: dict[str, float],
                        accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Row count and approximate quantiles per key; each quantile is a data value."""
    names = list(probabilities)
    q = F.percentile_approx(value, [probabilities[n] for n in names], accuracy)
    agg = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(key, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, share: float, count_name: str) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their row counts.

    Both counts are combined on every executor before they are sent.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    total = counts.agg(F.sum(count_name)).scalar()
    return counts.where(F.col(count_name) >= F.lit(share) * total)
