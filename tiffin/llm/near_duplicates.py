"""Near-duplicate documents by an inverted join on MinHash coordinates.

Every document gets a signature of ``COORDINATES`` minimum hashes over its
distinct word shingles.  Documents are posted under their coordinate values and
pairs that agree in at least ``MATCHES`` coordinates become candidates.  Such a
pair must share one of a document's ``n - MATCHES + 1`` rarest repeated values,
so only these short posting lists are merged and the long ones are skipped; the
remaining agreements are counted on the two signatures.  Candidates are confirmed
on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.components import connected_components
from tiffin.llm.stages import Stages
from tiffin.llm.words import distinct_per_document, mix, shingle_hashes, split_words, text_slices
from tiffin.sources.tables import read_table

COORDINATES = 32
# A pair with a similarity of 0.85 agrees in 27 of 32 coordinates on average and
# in fewer than 17 about 4 times in a million; at 0.8 it is 1.4 in ten thousand.
MATCHES = 17
# Words of 64 bits in the parity sketch of a shingle set.
SKETCH_WORDS = 16

_random = np.random.default_rng(7)
_MULTIPLIERS = _random.integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SALTS = _random.integers(1, 1 << 63, COORDINATES, dtype=np.uint64)


def _signatures(batches: Iterator[pa.RecordBatch], shingle_size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(1)):
            hashes, first = distinct_per_document(
                *shingle_hashes(split_words(data, offsets), shingle_size))
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            keys = np.zeros((2, len(sizes)), np.uint64)
            minima = np.zeros((len(sizes), COORDINATES), np.uint64)
            if len(full):
                at = first[:-1][full]
                keys[0, full] = np.add.reduceat(mix(hashes), at)
                keys[1, full] = np.add.reduceat(mix(hashes ^ _SALTS[0]), at)
                for k in range(COORDINATES):
                    lowest = np.minimum.reduceat(hashes * _MULTIPLIERS[k], at)
                    minima[full, k] = mix(lowest ^ _SALTS[k])
            values = pa.array(minima.view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, end - row), pa.array(sizes),
                 pa.array(keys[0].view(np.int64)), pa.array(keys[1].view(np.int64)),
                 pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * COORDINATES, values)],
                ["doc_id", "n_shingles", "k1", "k2", "signature"])


def _shingle_sets(batches: Iterator[pa.RecordBatch], shingle_size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(1)):
            hashes, first = distinct_per_document(
                *shingle_hashes(split_words(data, offsets), shingle_size))
            packed = [hashes[a:b].tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
            bits = (mix(hashes ^ _SALTS[1]) % np.uint64(64 * SKETCH_WORDS)).astype(np.int64)
            sketches = np.zeros((len(packed), 64 * SKETCH_WORDS), bool)
            for k in range(len(packed)):
                sketches[k] = np.bincount(bits[first[k]:first[k + 1]], minlength=64 * SKETCH_WORDS) % 2
            words = pa.array(np.packbits(sketches, axis=1).view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, end - row), pa.array(packed, pa.binary()),
                 pa.ListArray.from_arrays(np.arange(len(packed) + 1, dtype=np.int32) * SKETCH_WORDS, words)],
                ["id", "shingles", "sketch"])


def _similar(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = np.zeros(len(batch), bool)
        for k, (one, two) in enumerate(zip(batch.column(2), batch.column(3))):
            one, two = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, two))
            both = np.sort(np.concatenate([one, two]), kind="stable")
            shared = np.count_nonzero(both[1:] == both[:-1])
            keep[k] = 100 * shared >= percent * (len(both) - shared)
        yield pa.RecordBatch.from_arrays([c.filter(pa.array(keep)) for c in batch.columns[:2]], ["a", "b"])


def _set_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for id_, shingles in zip(batch.column(0), batch.column(1)):
            hashes = np.frombuffer(shingles.as_buffer(), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(hashes), id_.as_py())), pa.array(hashes)], ["id", "shingle"])


def _plausible(percent: int) -> Column:
    """Whether rows with ids, sizes, shared sizes, sketches and signatures of a and b can be similar.

    ``s`` counts the shingles that a set shares with any other candidate, so the
    smaller ``s`` bounds the intersection.  A sketch holds the parity of the number of
    shingles that hash to each bit.  Common shingles cancel out, so two sketches never
    differ in more bits than the sets differ in shingles.  Signature values carry
    their coordinate, so common values are coordinates that agree.
    """
    most, total = F.least("sa", "sb"), F.col("na") + F.col("nb")
    apart = reduce(add, (F.bit_count(F.col("sketcha")[k].bitwiseXOR(F.col("sketchb")[k])) for k in range(SKETCH_WORDS)))
    return ((100 * most >= percent * (total - most)) & ((100 + percent) * apart <= (100 - percent) * total)
            & (F.size(F.array_intersect("siga", "sigb")) >= MATCHES))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("one")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("two")), "b")
            .select("a", "b", "one", "two")
            .mapInArrow(lambda batches: _similar(batches, percent), "a long, b long"))


def near_duplicates(documents: DataFrame, shingle_size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` or more.

    ``documents`` needs unique long ``doc_id`` and ``text``; other columns are
    ignored.  Returns one row per document: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest document reachable over links) and ``kept`` (the
    document is that smallest one).  Null and blank texts have no shingles and
    link with nothing, nor do rows without an id; a text of fewer than ``shingle_size`` words is one shingle.

    Documents with equal shingle sets are first merged into one representative, so
    any number of exact copies costs one row.  Shingles that no other candidate has
    bound how similar a document can be to any other; documents beyond that bound
    leave.  Links are then found in two rounds.  First each member of a posting list
    is compared only with the member that has the fewest shingles of its own.  Then
    members of a list that are still in different components are compared with each
    other, so no link between components is lost and a large group of near copies is
    not expanded into all its pairs.
    """
    spark = documents.sparkSession
    stages = Stages(spark, "near-duplicates")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    features = stages.keep(texts.mapInArrow(
        lambda batches: _signatures(batches, shingle_size),
        "doc_id long, n_shingles long, k1 long, k2 long, signature array<long>"), "signatures")

    classes = stages.keep(
        features.where("n_shingles > 0 and doc_id is not null").groupBy("k1", "k2")
        .agg(F.min(F.struct("doc_id", "signature")).alias("least"))
        .select("k1", "k2", F.col("least.doc_id").alias("id"), F.col("least.signature").alias("signature")), "classes")
    postings = classes.select("id", F.explode("signature").alias("value"))
    repeated = postings.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    # Values that occur once agree with nothing: a document needs MATCHES repeated ones.
    lists = (postings.join(repeated, "value").groupBy("id")
             .agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("values"))
             .where(F.size("values") >= MATCHES))
    rarest = F.slice("values", F.lit(1), F.size("values") - (MATCHES - 1))
    members = stages.keep(
        lists.select("id", F.explode(rarest).alias("v")).select("id", F.col("v.value").alias("value")), "members")
    signed = stages.keep(members.select("id").distinct().join(classes, "id").select("id", "signature"), "signed")
    sets = stages.keep(
        texts.join(signed.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
        .mapInArrow(lambda batches: _shingle_sets(batches, shingle_size), "id long, shingles binary, sketch array<long>"), "sets")
    own = (sets.select("id", "shingles").mapInArrow(_set_members, "id long, shingle long")
           .groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("id")).where("n = 1")
           .groupBy("id").agg(F.count("*").alias("own")))
    size = (F.octet_length("shingles") / 8).cast("long")
    candidates = stages.keep(
        signed.join(sets.select("id", size.alias("n"), "sketch"), "id").join(own, "id", "left")
        .withColumn("s", F.col("n") - F.coalesce("own", F.lit(0))).where(100 * F.col("s") >= percent * F.col("n"))
        .select("id", "n", "s", "sketch", "signature"), "candidates")

    one, two = (candidates.select(F.col("id").alias(x), F.col("n").alias(f"n{x}"), F.col("s").alias(f"s{x}"),
                                  F.col("sketch").alias(f"sketch{x}"), F.col("signature").alias(f"sig{x}")) for x in "ab")
    members = members.join(candidates.select("id", (1 - F.col("s") / F.col("n")).alias("apart")), "id")
    heads = (members.groupBy("value").agg(F.min(F.struct("apart", "id")).alias("head"), F.count("*").alias("n"))
             .where("n > 1").select("value", F.col("head.id").alias("a")))
    stars = (members.join(heads, "value").where("id <> a").select("a", F.col("id").alias("b")).distinct()
             .join(one, "a").join(two, "b").where(_plausible(percent)).select("a", "b"))
    links = stages.keep(_confirmed(stars, sets, percent), "star-links")
    grouped = connected_components(links, stages, "stars")

    placed = stages.keep(
        members.join(grouped, "id", "left").select("id", "value", F.coalesce("component", "id").alias("component")),
        "placed")
    split = (placed.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("value"))
    lists = members.groupBy("id").agg(F.collect_list("value").alias("lists"))
    mixed = stages.keep(placed.join(split, "value").join(candidates, "id").join(lists, "id"), "mixed")
    left, right = (mixed.select(F.col("value").alias(f"v{x}"), F.col("id").alias(x), F.col("component").alias(f"c{x}"),
                                F.col("n").alias(f"n{x}"), F.col("s").alias(f"s{x}"), F.col("sketch").alias(f"sketch{x}"),
                                F.col("signature").alias(f"sig{x}"), F.col("lists").alias(f"lists{x}")) for x in "ab")
    # Two documents may share several lists; the smallest common one compares them.
    once = F.array_min(F.array_intersect("listsa", "listsb")) == F.col("va")
    across = (left.join(right, (F.col("va") == F.col("vb")) & (F.col("ca") < F.col("cb")) & _plausible(percent) & once)
              .select("a", "b"))
    late = stages.keep(_confirmed(across, sets, percent), "late-links")
    merged = connected_components(links.union(late), stages, "all")

    found = (classes.join(merged, "id", "left")
             .select("k1", "k2", F.coalesce("component", "id").alias("component_id")))
    linked = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("component_id"))
    return (features.drop("signature").join(found, ["k1", "k2"], "left")
            .select("doc_id", "n_shingles", F.coalesce(linked, "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of the documents table at 85 percent of shared three-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_size=3, percent=85)
