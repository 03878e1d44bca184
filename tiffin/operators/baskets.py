"""Pairs of items that many baskets have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.session import shared_dir

# Items of a basket that are paired in one row.
PART = 64


def common_pairs(rows: DataFrame, basket: str, item: str, least: int) -> DataFrame:
    """Pairs ``a < b`` of items found together in at least ``least`` baskets.

    Columns: ``a``, ``b``, ``shared``, and ``count_a`` and ``count_b``, the numbers of
    baskets with each.  Repeated rows count once; null baskets and items are left out.

    Items in too few baskets are dropped before anything is paired.  Of each item's baskets,
    the largest are set aside, fewer than ``least``, so that two items with enough baskets in
    common still meet in some of the others.  Only pairs that meet often enough there are
    looked up in the baskets set aside.  Thus large baskets, whose pairs grow with the square
    of their size, are hardly ever paired.
    """
    shared_dir(rows.sparkSession)
    aside = 2 * least // 3
    distinct = rows.select(F.col(basket).alias("basket"), F.col(item).alias("item")).dropna().distinct()
    counts = distinct.groupBy("item").agg(F.count("*").alias("n")).where(F.col("n") >= least).checkpoint()
    held = distinct.join(counts.select("item"), "item").withColumn(
        "size", F.struct(F.count("*").over(Window.partitionBy("basket")).alias("n"), "basket")).checkpoint()
    largest = Window.partitionBy("item").orderBy(F.desc("size"))
    tails = (held.withColumn("place", F.row_number().over(largest)).where(F.col("place") <= aside)
             .groupBy("item").agg(F.min("size").alias("bound"), F.collect_list("basket").alias("tail")).checkpoint())
    heads = held.join(tails.select("item", "bound"), "item", "left").where("bound is null or size < bound")
    met = _pairs(heads).groupBy("a", "b").agg(F.count("*").alias("met")).where(F.col("met") >= least - aside)

    # Baskets in common that were not paired were all set aside for the item with the smaller bound.
    def of(name: str) -> DataFrame:
        return tails.select(F.col("item").alias(name), F.struct("bound", "tail").alias(f"of_{name}"))

    a_first = F.col("of_a.bound") <= F.col("of_b.bound")
    looked_up = met.join(of("a"), "a", "left").join(of("b"), "b", "left").select(
        "a", "b", "met", F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("item"),
        F.explode_outer(F.when(a_first, F.col("of_a.tail")).otherwise(F.col("of_b.tail"))).alias("basket"))
    shared = (looked_up.join(held.select("item", "basket", F.lit(1).alias("found")), ["item", "basket"], "left")
              .groupBy("a", "b").agg((F.first("met") + F.count("found")).alias("shared")).where(F.col("shared") >= least))
    return (shared.join(counts.select(F.col("item").alias("a"), F.col("n").alias("count_a")), "a")
            .join(counts.select(F.col("item").alias("b"), F.col("n").alias("count_b")), "b")
            .select("a", "b", "shared", "count_a", "count_b"))


def _pairs(rows: DataFrame) -> DataFrame:
    """A row ``a < b`` for every two items of every basket.

    A large basket is cut into parts, and each two parts meet in a row of their own, so no
    task has to pair all items of a basket.
    """
    sized = rows.select("basket", "item").withColumn(
        "_parts", F.ceil(F.count("*").over(Window.partitionBy("basket")) / PART).cast("int"))
    part = F.pmod(F.xxhash64("item"), "_parts").cast("int")
    meetings = (sized.withColumn("_part", part).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
                .groupBy("basket", F.least("_part", "_other").alias("_low"), F.greatest("_part", "_other").alias("_high"))
                .agg(F.collect_list(F.struct(F.col("_part").alias("part"), "item")).alias("_items")))
    return (meetings.withColumn("_a", F.explode("_items")).where(F.col("_a.part") == F.col("_low"))
            .withColumn("_b", F.explode("_items")).where(F.col("_b.part") == F.col("_high"))
            .where((F.col("_low") != F.col("_high")) | (F.col("_a.item") < F.col("_b.item")))
            .select(F.least("_a.item", "_b.item").alias("a"), F.greatest("_a.item", "_b.item").alias("b")))
