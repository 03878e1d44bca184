"""Connected components of a link table, computed with joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.stages import Stages


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v")))


def connected_components(links: DataFrame, stages: Stages, name: str) -> DataFrame:
    """Smallest reachable id of every linked node other than that smallest id.

    ``links`` has long columns ``a`` and ``b``; the result has ``id`` and
    ``component``.  Large-star and small-star steps alternate until every link
    points at the smallest id of its component, which takes a number of rounds
    that grows with the logarithm of the number of nodes.  Nothing is collected
    but one count per round.
    """
    current = stages.keep(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        f"{name}-0")
    seen, step = None, 0
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            return current.select(F.col("u").alias("id"), F.col("v").alias("component"))
        seen, step = mark, step + 1
        current = stages.keep(_small_star(_large_star(current)).distinct(), f"{name}-{step}")
        stages.drop(f"{name}-{step - 1}")
