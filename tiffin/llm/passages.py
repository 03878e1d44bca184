"""Passages that repeat across documents, found by compact windows.

Every run of words of at least ``min_words`` belongs to one compact window per hash
function, and equal runs in two documents belong to windows with equal minimum
hashes.  Windows are joined on that hash.  Two documents become candidates where
windows of at least ``ENOUGH`` functions overlap by a whole passage; their texts are
then compared.

The shortest document with a hash need not hold the passage around it.  So places in shared
windows are also looked up by what they say: by digests of long runs, whose holders have
nearly the whole passage, and of the short runs that an edited copy keeps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.stages import Stages
from tiffin.llm.windows import compact_windows
from tiffin.llm.words import distinct_per_document, mix, shingle_hashes, split_words, text_slices
from tiffin.sources.tables import read_table

SHINGLE = 5
FUNCTIONS = 3
ENOUGH = 2
# Bits of the hash that orders documents of the same size.
TIE_BITS = 36
# Of this many places in a row, digests are taken at the one with the smallest hash.
THINNED = 6


def _windows(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(1)):
            hashes, first = shingle_hashes(split_words(data, offsets), SHINGLE)
            sizes = batch.column(0).slice(row, end - row).to_numpy(zero_copy_only=False)
            for salt in range(FUNCTIONS):
                values, places, low, high = compact_windows(hashes, first, salt, span)
                # Where the minimum itself recurs, its first window holds all others that end there.
                order = np.lexsort((places, high, values))
                again = (np.diff(values[order]) == 0) & (np.diff(high[order]) == 0)
                order = order[np.append(True, ~again)[:len(order)]]
                values, places, low, high = (part[order] for part in (values, places, low, high))
                doc = np.searchsorted(first, places, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values.view(np.int64)), pa.array(sizes[doc]), pa.array(np.full(len(doc), salt, np.int32)),
                     pa.array((low - first[doc]).astype(np.int32)), pa.array((high - first[doc]).astype(np.int32))],
                    ["value", "doc", "salt", "low", "high"])


def _overlapping(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    """Keep document pairs where windows of ENOUGH functions hold one common passage."""
    for batch in batches:
        keep = np.zeros(len(batch), bool)
        for k, windows in enumerate(batch.column(2)):
            salt, low, high = (windows.values.field(i).to_numpy() for i in range(3))
            # A window holds the passages that start in low .. high - span + 1.
            at = np.concatenate([low, high - span + 2])
            change = np.repeat([1, -1], len(low))
            order = np.lexsort((change, at))
            open_ = sum((np.cumsum(np.where(np.tile(salt, 2)[order] == f, change[order], 0)) > 0).astype(int)
                        for f in range(FUNCTIONS))
            keep[k] = open_.max() >= ENOUGH
        yield pa.RecordBatch.from_arrays([c.filter(pa.array(keep)) for c in batch.columns[:2]], ["doc", "other"])


def run_digests(hashes: np.ndarray, size: int) -> np.ndarray:
    """A digest of every ``size`` hashes in a row, in their order."""
    width = 1
    while width < size:
        step = min(width, size - width)
        hashes = mix(hashes[:-step] * np.uint64(0x9FB21C651E98DF25) + hashes[step:])
        width += step
    return hashes


def kept_run(span: int, percent: int) -> int:
    """Shingles in a row that a passage of ``span`` shares with a copy that has words replaced."""
    agree = -(-span * percent // 100)
    return max(1, agree // ((span - agree) // SHINGLE + 1))


def smallest_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """Marks the place with the smallest hash of every ``width`` places in a row."""
    marked = np.zeros(len(hashes), bool)
    if len(hashes) >= width:
        rows = np.lib.stride_tricks.sliding_window_view(mix(hashes + np.uint64(1)), width)
        marked[np.arange(len(rows)) + rows.argmin(1)] = True
    return marked


def _runs(batches: Iterator[pa.RecordBatch], span: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Digests of runs in the passages that lie in shared windows of ENOUGH functions.

    There are long runs, nearly whole passages, and short ones that edited copies keep.
    Both are a little shorter than what two documents share, so that among the places
    where such a run can start there is always one that both documents choose.
    """
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(1)):
            hashes, first = shingle_hashes(split_words(data, offsets), SHINGLE)
            windows = batch.column(2).slice(row, end - row)
            begin = np.repeat(first[:-1], windows.value_lengths().to_numpy())
            salt, low, high = (windows.flatten().field(i).to_numpy() for i in range(3))
            # A window holds the passages that start in low .. high - span + 1.
            change = np.zeros((FUNCTIONS, len(hashes) + 2), np.int64)
            np.add.at(change, (salt, begin + low), 1)
            np.add.at(change, (salt, begin + high - span + 2), -1)
            passages = np.flatnonzero((np.cumsum(change, 1) > 0).sum(0) >= ENOUGH)
            docs = batch.column(0).slice(row, end - row).to_numpy(zero_copy_only=False)
            for shared in (span, kept_run(span, percent)):
                width = min(THINNED, shared // 2 + 1)
                size = shared - width + 1
                reach = np.zeros(len(hashes) + 2, np.int64)
                np.add.at(reach, passages, 1)
                np.add.at(reach, passages + span - size + 1, -1)
                places = np.flatnonzero((np.cumsum(reach)[:len(hashes)] > 0) & smallest_places(hashes, width))
                values, ends = distinct_per_document(run_digests(hashes, size)[places], np.searchsorted(places, first))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values.view(np.int64)), pa.array(np.repeat(docs, np.diff(ends)))], ["value", "doc"])


def _owners(rows: DataFrame) -> DataFrame:
    """The shortest document of every ``value`` that several documents have."""
    return (rows.groupBy("value").agg(F.min("doc").alias("other"), F.max("doc").alias("most"))
            .where("other < most").select("value", "other"))


def shared_runs(found: np.ndarray, span: int, percent: int) -> list[tuple[int, int]]:
    """Runs of places where at least ``percent`` of every ``span`` in a row are found.

    Returns first and last place of the runs that are ``span`` places long or more;
    both are found places themselves.
    """
    if len(found) < span:
        return []
    ahead = np.concatenate([[0], np.cumsum(found)])
    good = np.flatnonzero(100 * (ahead[span:] - ahead[:-span]) >= percent * span)
    if not len(good):
        return []
    cuts = np.flatnonzero(np.diff(good) > span)
    hits = np.flatnonzero(found)
    runs = []
    for start, stop in zip(good[np.append(0, cuts + 1)], good[np.append(cuts, len(good) - 1)] + span):
        inside = hits[np.searchsorted(hits, start):np.searchsorted(hits, stop)]
        if inside[-1] - inside[0] + 1 >= span:
            runs.append((int(inside[0]), int(inside[-1])))
    return runs


def _compare(batches: Iterator[pa.RecordBatch], span: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Find the passages of column 2 that column 3 has as well; positions count characters."""
    for batch in batches:
        rows = []
        for row, end, data, offsets in text_slices(batch.column(2)):
            words = split_words(data, offsets)
            hashes, first = shingle_hashes(words, SHINGLE)
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            for k in range(row, end):
                _, _, data2, offsets2 = next(text_slices(batch.column(3).slice(k, 1)))
                other = np.sort(shingle_hashes(split_words(data2, offsets2), SHINGLE)[0])
                own = hashes[first[k - row]:first[k - row + 1]]
                if not len(other):
                    continue
                found = other[np.minimum(np.searchsorted(other, own), len(other) - 1)] == own
                base, word = chars[offsets[k - row]], words.first[k - row]
                for low, high in shared_runs(found, span, percent):
                    last = word + high + SHINGLE - 1
                    rows.append((k, chars[words.starts[word + low]] - base, chars[words.ends[last]] - base,
                                 high - low + SHINGLE))
        taken, *numbers = np.array(rows, np.int64).reshape(-1, 4).T
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(taken)), batch.column(1).take(pa.array(taken)), *map(pa.array, numbers)],
            ["doc_id", "other_doc_id", "start", "end", "n_words"])


def repeated_passages(documents: DataFrame, min_words: int = 50, percent: int = 80) -> DataFrame:
    """Passages of at least ``min_words`` words that a shorter document has as well.

    Two passages are the same when at least ``percent`` of their five-word shingles
    agree, everywhere along the passage.  Returns one row per passage: ``doc_id``,
    ``other_doc_id`` (a document that also holds it), ``start`` and ``end`` in
    characters and ``n_words``.  Of the documents that share a passage the one with
    the fewest words (ties by a hash of the id) has no row for it, so cutting all
    returned passages leaves one copy.  Documents with null, empty or shorter texts
    have no passages.  Repeats inside one document don't count.

    Each repeated window hash or digest is linked to the shortest document that has it and
    not to all others, so a passage that many documents share costs one row for each.
    A passage that agrees word for word is missed only if a still shorter document has
    nearly all of its words in a row and no more; edited ones are nearly always found.
    """
    spark = documents.sparkSession
    stages = Stages(spark, "passages")
    span = min_words - SHINGLE + 1
    size = F.least(F.octet_length("text"), F.lit((1 << (62 - TIE_BITS)) - 1)).cast("long")
    texts = (documents.where("doc_id is not null")
             .select(F.col("doc_id").cast("long").alias("doc_id"),
                              F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
             .withColumn("doc", F.shiftleft(size, TIE_BITS).bitwiseOR(
                 F.xxhash64("doc_id").bitwiseAND(F.lit((1 << TIE_BITS) - 1)))))
    windows = (texts.select("doc", "text")
               .mapInArrow(lambda b: _windows(b, span), "value long, doc long, salt int, low int, high int"))
    shared = stages.keep(windows.join(_owners(windows), "value").select("doc", "other", "salt", "low", "high"), "shared")
    places = F.collect_list(F.struct("salt", "low", "high")).alias("windows")
    runs = stages.keep(
        texts.join(shared.groupBy("doc").agg(places), "doc").select("doc", "text", "windows")
        .mapInArrow(lambda b: _runs(b, span, percent), "value long, doc long"), "runs")
    pairs = stages.keep(
        shared.where("doc <> other").groupBy("doc", "other").agg(places)
        .mapInArrow(lambda b: _overlapping(b, span), "doc long, other long")
        .union(runs.join(_owners(runs), "value").where("doc <> other").select("doc", "other")).distinct(), "pairs")
    stages.drop("shared", "runs")
    others = texts.select(F.col("doc").alias("other"), F.col("doc_id").alias("other_doc_id"), F.col("text").alias("other_text"))
    return (pairs.join(others, "other").join(texts, "doc").select("doc_id", "other_doc_id", "text", "other_text")
            .mapInArrow(lambda b: _compare(b, span, percent),
                        "doc_id long, other_doc_id long, start long, end long, n_words long"))


def cut_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """``documents`` without the character ranges ``start``..``end`` of ``passages``.

    All columns stay; ``n_chars``, if there is one, is counted again for cut texts.
    Ranges of one document may overlap.  Documents without passages are unchanged; one
    that consists of repeated passages keeps an empty text.
    """

    @F.arrow_udf("string")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts.to_pylist(), ranges.to_pylist()):
            if text is not None and spans:
                parts, at = [], 0
                for span in sorted(spans, key=lambda s: (s["start"], s["end"])):
                    parts.append(text[at:max(at, span["start"])])
                    at = max(at, span["end"])
                text = "".join([*parts, text[at:]])
            out.append(text)
        return pa.array(out, pa.string())

    ranges = passages.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    joined = (documents.select("doc_id", F.struct("*").alias("row")).join(ranges, "doc_id", "left")
              .select("row", F.col("ranges").isNotNull().alias("changed"), cut("row.text", "ranges").alias("text")))
    new = {"text": F.col("text")}
    if "n_chars" in documents.columns:
        n_chars = F.when(F.col("changed"), F.char_length("text")).otherwise(F.col("row.n_chars"))
        new["n_chars"] = n_chars.cast(documents.schema["n_chars"].dataType)
    return joined.select(*(new.get(c, F.col("row")[c]).alias(c) for c in documents.columns))


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that repeat across the documents table."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
