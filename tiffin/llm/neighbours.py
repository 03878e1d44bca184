"""Approximate nearest neighbours by an adaptive scan of dimensions.

Vectors are dealt to lists around centroids, and a query scans the lists nearest to it.
Within a list all vectors are rotated, so that the distance over the first dimensions
estimates the whole.  After each block of dimensions a hypothesis test abandons the
candidates that are too far to be among the nearest; only the rest reads on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.llm.stages import Stages
from tiffin.llm.vectors import lengths_of, matrix, part_of, rotation, unit, usable_vectors
from tiffin.sources.tables import read_table

# Centroids and the number of lists to scan are fitted on at most this many vectors.
SAMPLE_ROWS = 20_000
MOST_LISTS = 1024
# Share of the sample's true neighbours that the scanned lists must hold.
COVERAGE = 0.97
DIMENSIONS = 16
# Width of the hypothesis test: larger abandons later and misses fewer.
CAUTION = 2.1
VECTORS_PER_BLOCK = 2048
QUERIES_PER_BLOCK = 512


@dataclass
class Lists:
    """Centroids of the inverted lists and how many of them a query scans."""

    centroids: np.ndarray
    probes: int

    def nearest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        return np.argsort(-(unit(vectors) @ self.centroids.T), axis=1, kind="stable")[:, :count]

    def scanned(self, vectors: np.ndarray, sizes: np.ndarray, least: int) -> list[np.ndarray]:
        """The lists that each query scans: ``probes``, and more until they hold ``least`` vectors."""
        order = self.nearest(vectors, len(self.centroids))
        needed = (np.cumsum(sizes[order], axis=1) < least).sum(1) + 1
        return [row[:max(self.probes, n)] for row, n in zip(order, needed)]


def fit_lists(sample: np.ndarray, total: int, k: int) -> Lists:
    """Spherical k-means, then the number of lists that holds enough true neighbours."""
    rows = unit(sample)
    count = int(max(1, min(MOST_LISTS, np.sqrt(total), len(rows) / 8)))
    centroids = rows[np.random.default_rng(1).permutation(len(rows))[:count]]
    for _ in range(8):
        place = (rows @ centroids.T).argmax(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, place, rows)
        filled = np.abs(sums).sum(1) > 0
        centroids[filled] = unit(sums[filled])
    place = (rows @ centroids.T).argmax(1)
    tested = rows[:512]
    near = np.argsort(-(tested @ rows.T), axis=1)[:, 1:k + 1]
    rank = np.argsort(np.argsort(-(tested @ centroids.T), axis=1), axis=1)
    needed = np.sort(np.take_along_axis(rank, place[near], 1).ravel())
    probes = needed[int(COVERAGE * (len(needed) - 1))] + 1 if len(needed) else count
    return Lists(centroids, int(probes))


def scan_block(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """Nearest ``k`` of ``vectors`` for each query: query rows, vector rows and cosines."""
    turn = rotation(vectors.shape[1])
    units_q, units_v = unit(queries), unit(vectors)
    q, v = units_q @ turn, units_v @ turn
    size, k = v.shape[1], min(k, len(v))
    head = min(DIMENSIONS, size)
    part = (q[:, :head] ** 2).sum(1)[:, None] + (v[:, :head] ** 2).sum(1) - 2 * q[:, :head] @ v[:, :head].T
    likely = np.argpartition(part, k - 1, axis=1)[:, :k]
    bound = ((q[:, None] - v[likely]) ** 2).sum(2).max(1) + 1e-12
    row, col = np.nonzero(part * (size / head) <= bound[:, None] * (1 + CAUTION / np.sqrt(head)) ** 2)
    spent = part[row, col]
    while head < size:
        more = min(head + DIMENSIONS, size)
        spent = spent + ((q[row, head:more] - v[col, head:more]) ** 2).sum(1)
        head = more
        slack = (1 + CAUTION / np.sqrt(head)) ** 2 if head < size else 1 + 1e-9
        stay = spent * (size / head) <= bound[row] * slack
        row, col, spent = row[stay], col[stay], spent[stay]
    cosine = (units_q[row] * units_v[col]).sum(1)
    order = np.lexsort((ids[col], -cosine, row))
    row, col, cosine = row[order], col[order], cosine[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], col[first], cosine[first]


def _scan(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for queries, vectors in zip(batch.column("queries"), batch.column("vectors")):
            queries, vectors = queries.values, vectors.values
            names, ids = (x.field("id").to_numpy() for x in (queries, vectors))
            row, col, cosine = scan_block(matrix(queries), matrix(vectors), ids, k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[row]), pa.array(ids[col]), pa.array(cosine)], ["query", "id", "score"])


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest other vectors by cosine for every row that ``is_query`` selects.

    ``vectors`` needs unique long ``vec_id`` and ``embedding``.  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id, and fewer
    rows return where there are fewer candidates.  Null, zero and non-finite vectors
    take no part.  Vectors of each length are searched on their own.
    """
    good = usable_vectors(vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                                         F.col("embedding").cast("array<double>").alias("embedding")))
    found = [_nearest_of_one_length(good.where(F.size("embedding") == n), is_query, k) for n in lengths_of(good)]
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.unionByName, found) if found else empty


def _nearest_of_one_length(good: DataFrame, is_query: Column, k: int) -> DataFrame:
    """Search usable vectors of one length.

    Equal vectors are searched as one, with their ``k + 1`` smallest ids, which is all
    that a result can show of them.  Large lists are cut into blocks.
    """
    spark = good.sparkSession
    stages = Stages(spark, "neighbours")
    first = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    classes = stages.keep(good.withColumn("n", first).where(F.col("n") <= k + 1).groupBy("embedding")
                          .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                          .withColumn("id", F.col("ids")[0]), "classes")
    total = classes.count()
    sample = classes.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("embedding").toPandas()["embedding"]
    lists = spark.sparkContext.broadcast(fit_lists(np.stack(sample.to_numpy()), total, k))

    def rows_of(vectors: pa.Array) -> np.ndarray:
        return vectors.flatten().to_numpy().reshape(len(vectors), -1)

    @F.arrow_udf("int")
    def home(vectors: pa.Array) -> pa.Array:
        return pa.array(lists.value.nearest(rows_of(vectors), 1)[:, 0].astype(np.int32))

    def blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
        counts = rows.groupBy("list").agg(F.count("*").alias("n"))
        return (rows.join(counts, "list").groupBy("list", part_of("id", F.col("n"), size).alias("part"))
                .agg(F.collect_list(F.struct("id", "embedding")).alias(name)).drop("part"))

    placed = stages.keep(classes.select("id", "embedding", home("embedding").alias("list")), "lists")
    sizes = np.zeros(len(lists.value.centroids), np.int64)
    for row in placed.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]

    @F.arrow_udf("array<int>")
    def scanned(vectors: pa.Array) -> pa.Array:
        found = lists.value.scanned(rows_of(vectors), sizes, k + 1)
        return pa.array([row.astype(np.int32) for row in found], pa.list_(pa.int32()))

    asked = stages.keep(good.where(is_query).select(F.col("vec_id").alias("query_id"), "embedding")
                        .join(classes.select("id", "embedding"), "embedding").select("query_id", "id"), "asked")
    queries = stages.keep(classes.join(asked.select("id").distinct(), "id")
                          .select("id", "embedding", F.explode(scanned("embedding")).alias("list")), "queries")
    found = (blocks(queries, QUERIES_PER_BLOCK, "queries").join(blocks(placed, VECTORS_PER_BLOCK, "vectors"), "list")
             .select("queries", "vectors").mapInArrow(lambda b: _scan(b, k + 1), "query long, id long, score double"))
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    near = (found.withColumn("n", best).where(F.col("n") <= k + 1).join(classes.select("id", "ids"), "id")
            .select(F.col("query").alias("id"), "score", F.explode("ids").alias("vec_id")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (asked.join(near, "id").where("vec_id <> query_id").withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest neighbours of every fiftieth vector of the embeddings table."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
