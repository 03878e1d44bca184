"""Serving saved recommender factors: model versions, top-k lists, predictions.

A saved model is two factor tables, ``user_factors (model_version, user_id,
features)`` and ``restaurant_factors (model_version, restaurant_id,
features)``.  The predicted rating of a user and a restaurant is the dot
product of their feature arrays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.session import shared_dir

# Candidates and queries that meet in one row, which bounds the memory of a task.
CANDIDATES_PER_BLOCK = 131_072
QUERIES_PER_GROUP = 8192
# Candidates and queries that are multiplied at once, so that the products fit the
# processor's cache, and the number of parts in which products are looked through.
CANDIDATES_AT_ONCE = 4096
QUERIES_AT_ONCE = 256
LANES = 64
# Ratings of one restaurant are joined with its factors in this many parts.
RATING_PARTS = 16


class NoCompleteModel(RuntimeError):
    """Raised when no saved version has both user and restaurant factors."""


def model_versions(user_factors: DataFrame, restaurant_factors: DataFrame) -> DataFrame:
    """Complete versions: model_version, rank, users, restaurants.

    A version is complete when both tables hold factors for it; a save that
    stopped after the user factors never qualifies.
    """
    users = user_factors.groupBy("model_version").agg(
        F.max(F.size("features")).cast("int").alias("rank"),
        F.count(F.lit(1)).alias("users"))
    restaurants = restaurant_factors.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("restaurants"))
    return users.join(restaurants, "model_version", "inner")


def newest_complete_version(user_factors: DataFrame, restaurant_factors: DataFrame) -> DataFrame:
    """The complete version with the largest model_version (no row when none)."""
    return model_versions(user_factors, restaurant_factors).orderBy(
        F.col("model_version").desc()).limit(1)


def choose_version(user_factors: DataFrame, restaurant_factors: DataFrame,
                   version: int | None = None) -> int:
    """The named version if complete, else the newest complete one."""
    versions = model_versions(user_factors, restaurant_factors)
    if version is not None:
        versions = versions.where(F.col("model_version") == F.lit(version))
    row = versions.agg(F.max("model_version")).first()
    if row is None or row[0] is None:
        raise NoCompleteModel(
            "no saved recommender model has both user and restaurant factors"
            + ("" if version is None else f" for version {version}"))
    return int(row[0])


def factors_of(factors: DataFrame, version: int, id_col: str) -> DataFrame:
    """(id, features) of one version."""
    return factors.where(F.col("model_version") == F.lit(version)).select(id_col, "features")


def dot(a, b):
    """Dot product of two float arrays as a JVM expression (no Python UDF)."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def _groups(factors: DataFrame, n: int, name: str, rows: str) -> DataFrame:
    """Factors (id, features) dealt into ``n`` groups: ``name``, the group's number, and ``rows``."""
    return factors.groupBy(F.pmod(F.hash("id"), F.lit(n)).alias(name)).agg(
        F.collect_list(F.struct("id", "features")).alias(rows))


def _numbers(n: int):
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def _id_and_features(group: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    ids = group.values.field("id").to_numpy()
    return ids, group.values.field("features").flatten().to_numpy().reshape(len(ids), -1)


def _best(queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query number, candidate ID and dot product of each query's ``k`` best candidates, best first.

    Products in single precision, which are off by ``slack`` at most, only tell which
    candidates cannot be among the best.  All others are compared in double precision.
    """
    longest, lengths = (np.sqrt(np.square(x, dtype=np.float64).sum(axis=1)) for x in (candidates, queries))
    slack = (candidates.shape[1] + 2) * 2.0 ** -23 * np.nanmax(longest) * lengths
    least = np.full(len(queries), -np.inf)
    width = LANES * math.ceil(max(CANDIDATES_AT_ONCE, k) / LANES)
    rough = np.full((width, len(queries)), -np.inf, np.float32)
    who, which, scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    unsorted = 0
    for start in range(0, len(ids), width):
        block = candidates[start:start + width]
        np.matmul(block, queries.T, out=rough[:len(block)])
        rough[len(block):] = -np.inf
        # Lane i holds candidates i, i + LANES, ...; few lanes have one that is good enough.
        lanes = rough.reshape(-1, LANES, len(queries))
        top = lanes.reshape(len(lanes), -1).max(axis=0).reshape(LANES, -1)
        if start == 0 and k <= LANES:
            least = np.sort(top, axis=0)[-k] - slack
        lane, query = np.nonzero(top >= least - slack)
        step, found = np.nonzero(lanes[:, lane, query] >= (least - slack)[query])
        new, place = query[found], step * LANES + lane[found]
        new, place = new[place < len(block)], place[place < len(block)]
        exact = np.einsum("ij,ij->i", queries[new], block[place], dtype=np.float64)
        who, which, scores = (np.concatenate(x) for x in ((who, new), (which, start + place), (scores, exact)))
        unsorted += len(new)
        if unsorted >= k * len(queries) or start + width >= len(ids):
            order = np.lexsort((ids[which], -scores, who))
            rank = np.arange(len(who)) - np.searchsorted(who[order], who[order])
            least[who[order[rank == k - 1]]] = scores[order[rank == k - 1]]
            who, which, scores = (x[order[rank < k]] for x in (who, which, scores))
            unsorted = 0
    return who, ids[which], scores


def _score_meetings(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """For each meeting of queries and candidates, a row per query with its ``k`` best as (loss, id)."""
    for batch in batches:
        for asked, offered in zip(batch["queries"], batch["candidates"]):
            (query_ids, queries), (ids, candidates) = _id_and_features(asked), _id_and_features(offered)
            for start in range(0, len(queries), QUERIES_AT_ONCE):
                some = slice(start, start + QUERIES_AT_ONCE)
                who, best, scores = _best(queries[some], ids, candidates, k)
                ends = np.searchsorted(who, np.arange(len(query_ids[some]) + 1)).astype(np.int32)
                entries = pa.StructArray.from_arrays([pa.array(-scores), pa.array(best)], ["loss", "id"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[some]), pa.ListArray.from_arrays(pa.array(ends), entries)], ["query", "entries"])


class CandidateIndex:
    """Candidate factors in blocks of rows, for many top-k queries.

    The blocks are a distributed table of about ``block_size`` candidates a row.  It
    is checkpointed once per model version, so a stream scores every micro-batch
    without reading the model again.
    """

    def __init__(self, spark: SparkSession, candidates: DataFrame, cand_id: str,
                 block_size: int = CANDIDATES_PER_BLOCK):
        shared_dir(spark)
        self.cand_id = cand_id
        self.n_blocks = max(1, math.ceil(candidates.count() / block_size))
        self.blocks = _groups(candidates.select(F.col(cand_id).cast("int").alias("id"), "features"),
                              self.n_blocks, "block", "candidates").checkpoint()

    def meetings(self, queries: DataFrame, group_size: int = QUERIES_PER_GROUP) -> DataFrame:
        """Each group of queries (id, features) beside each block of candidates: (queries, candidates).

        Several groups get at least as many partitions as meetings.  With a fixed number, a
        task would sort more meetings the larger the model is, in proportion to queries
        times candidates.
        """
        n_groups = max(1, math.ceil(queries.count() / group_size))
        keys, n = ["group", "block"], n_groups * self.n_blocks
        groups = _groups(queries, n_groups, "group", "queries").withColumn("block", _numbers(self.n_blocks))
        blocks = self.blocks.withColumn("group", _numbers(n_groups))
        if n_groups > 1:
            groups, blocks = groups.repartition(n, *keys), blocks.repartition(n, *keys)
        # Never a broadcast join: the driver would have to hold all copies of one side.
        return groups.join(blocks.hint("merge"), keys).select("queries", "candidates")

    def top_k(self, queries: DataFrame, k: int, query_id: str,
              out: str = "recommendations", group_size: int = QUERIES_PER_GROUP) -> DataFrame:
        """For every query row (query_id, features), the k best candidates.

        Exact: every candidate is scored, highest first, ties to the smaller
        candidate ID.  Each group of queries meets each block of candidates in a row of
        its own, so the memory of a task does not grow with the model, and a meeting
        passes on only the best k per query, never all pairs.
        Output: query_id and ``out`` as array<struct<cand_id int, rating float>>.
        """
        queries = queries.select(F.col(query_id).cast("int").alias("id"), "features").checkpoint()
        scored = self.meetings(queries, group_size).mapInArrow(
            lambda batches: _score_meetings(batches, k), "query int, entries array<struct<loss double, id int>>")
        best = F.slice(F.sort_array(F.flatten(F.collect_list("entries"))), 1, k)
        return scored.groupBy(F.col("query").alias(query_id)).agg(F.transform(best, lambda e: F.struct(
            e["id"].alias(self.cand_id), (F.lit(0.0) - e["loss"]).cast("float").alias("rating"))).alias(out))


def top_k_by_dot(spark: SparkSession, queries: DataFrame, candidates: DataFrame, k: int,
                 query_id: str, cand_id: str, out: str = "recommendations",
                 block_size: int = CANDIDATES_PER_BLOCK) -> DataFrame:
    """For every query row, the k candidates with the highest dot product (exact)."""
    return CandidateIndex(spark, candidates, cand_id, block_size).top_k(queries, k, query_id, out)


def join_restaurants(ratings: DataFrame, restaurants: DataFrame, key: list[str]) -> DataFrame:
    """Ratings with the columns of their restaurant; no task gets all ratings of a popular one."""
    parts = F.explode(F.sequence(F.lit(0), F.lit(RATING_PARTS - 1)))
    return (ratings.withColumn("_part", F.pmod(F.hash("user_id"), F.lit(RATING_PARTS)))
            .join(restaurants.withColumn("_part", parts), [*key, "_part"]).drop("_part"))


def predict(ratings: DataFrame, users: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Ratings whose user and restaurant both have factors, with ``prediction``.

    Unknown users or restaurants drop out (cold start) instead of getting a
    null or NaN prediction.
    """
    u = users.select(F.col("user_id").cast("int").alias("user_id"),
                     F.col("features").alias("_uf"))
    r = restaurants.select(F.col("restaurant_id").cast("int").alias("restaurant_id"),
                           F.col("features").alias("_rf"))
    joined = (ratings.withColumn("user_id", F.col("user_id").try_cast("int"))
              .withColumn("restaurant_id", F.col("restaurant_id").try_cast("int"))
              .join(u, "user_id"))
    joined = join_restaurants(joined, r, ["restaurant_id"])
    return joined.withColumn("prediction", dot(F.col("_uf"), F.col("_rf")).cast("float")).drop(
        "_uf", "_rf")
