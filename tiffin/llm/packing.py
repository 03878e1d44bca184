"""Packing of tokenised documents into training sequences of a fixed length.

Documents become pieces of at most ``LENGTH`` tokens.  Which pieces share a sequence
is planned on the histogram of piece lengths alone, by best fit from long to short, so
the plan has a bounded size for any number of documents.  A piece then takes the slot
that the plan has for its rank among the pieces of its length.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tiffin.llm.stages import Stages
from tiffin.sources.tables import read_table

LENGTH = 4096
END_OF_DOCUMENT = 1
KEPT_WORDS = 1_000_000
# Pieces of one length are ranked in this many independent groups.
GROUPS = 64


class WordTokenizer:
    """Token ids of texts, encoding each distinct word once.

    Works for tokenizers that ignore case and treat words between spaces, and within
    them runs of letters and of symbols, independently; a run's last token, and no
    other, is marked as a word end.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {"": b""}
        self.word_end = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.word_end[[k for token, k in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def _learn(self, words: set[str]) -> None:
        """Encode new words; letters and the symbols after them are separate runs."""
        parts, runs, mixed = {}, set(), []
        for word in words:
            letters = word.rstrip(punctuation)
            if letters.isascii():
                one_run = letters.isalpha() or not letters
                letters = letters.lower()
            else:
                one_run = letters.lower().isalpha() and is_normalized("NFC", letters)
            if one_run:
                parts[word] = pair = (letters, word[len(letters):])
                runs.update(pair)
            else:
                mixed.append(word)
        new = list(runs.difference(self.known))
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(new)], add_special_tokens=False)[0].ids, "<u4")
        ends = 4 * (np.flatnonzero(self.word_end[ids]) + 1)
        if len(ends) == len(new):
            data = ids.tobytes()
            self.known.update(zip(new, map(data.__getitem__, map(slice, [0, *ends[:-1].tolist()], ends.tolist()))))
        else:
            mixed += new
        for word, found in zip(mixed, self.tokenizer.encode_batch_fast(mixed, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()
        for word, (letters, symbols) in parts.items():
            self.known[word] = self.known[letters] + self.known[symbols]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        out = []
        for k in range(0, len(texts), 256):
            split = [(text or "").replace("\n", " ").split(" ") for text in texts[k:k + 256]]
            if len(self.known) > KEPT_WORDS:
                self.known = {"": b""}
            self._learn(set().union(*split).difference(self.known))
            out += [b"".join(map(self.known.__getitem__, words)) for words in split]
        return out


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once per Python process."""
    return WordTokenizer(path)


def document_pieces(documents: DataFrame, tokenizer_path: str | None = None, length: int = LENGTH) -> DataFrame:
    """Tokenise documents and cut those of more than ``length`` tokens.

    Every document ends with the token ``END_OF_DOCUMENT``; a null text is empty and
    gives one piece with that token only.  Returns ``doc_id``, ``piece`` (from 0),
    ``start`` (tokens of the document before it), ``length`` and ``ids`` (binary,
    little-endian unsigned 32-bit integers).
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    last = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in batches:
            for k in range(0, len(batch), 512):
                part = batch.slice(k, 512)
                ids, rows, numbers = [], [], []
                for row, whole in enumerate(word_tokenizer(path).encode(part.column(1).to_pylist())):
                    whole += last
                    for piece, start in enumerate(range(0, len(whole) // 4, length)):
                        ids.append(whole[4 * start:4 * (start + length)])
                        rows.append(row)
                        numbers.append((piece, start, len(ids[-1]) // 4))
                piece, start, size = np.array(numbers, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows)), pa.array(piece.astype(np.int32)), pa.array(start),
                     pa.array(size), pa.array(ids, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary"))


def plan_sequences(counts: dict[int, int], length: int = LENGTH) -> np.ndarray:
    """Best-fit decreasing over a histogram of piece lengths.

    Returns rows (piece length, first rank, first sequence, offset): the piece of that
    length and rank r goes to sequence ``first sequence + r - first rank``, at
    ``offset``, until the next row of the same length takes over.
    """
    room: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    plan, sequences = [], 0

    def put(free: int, first: int, count: int) -> None:
        if free:
            if free not in room:
                insort(sizes, free)
                room[free] = []
            room[free].append((first, count))

    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]
        while left:
            at = bisect_left(sizes, size)
            if at == len(sizes):
                # Whole new sequences are filled with this length before others follow.
                each = length // size
                new = max(1, left // each)
                put(length, sequences, new)
                sequences += new
                continue
            free = sizes[at]
            first, count = room[free].pop()
            if not room[free]:
                del room[free], sizes[at]
            used = min(count, left)
            plan.append((size, rank, first, length - free))
            put(free, first + used, count - used) if count > used else None
            put(free - size, first, used)
            rank, left = rank + used, left - used
    return np.array(plan, np.int64).reshape(-1, 4)


def pack_pieces(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``length``.

    Needs ``doc_id`` and ``piece`` as a unique key; all columns stay.  Only the number
    of pieces per length and group, at most ``length * GROUPS`` numbers, reaches the
    driver.  The pieces are written to shared storage once, so a lost executor cannot
    change the ranks.
    """
    stages = Stages(pieces.sparkSession, "packing")
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(GROUPS)).cast("int")
    kept = stages.keep(pieces.withColumn("_group", group), "pieces")
    found = kept.groupBy("length", "_group").count().toPandas().astype("int64").sort_values(["length", "_group"])
    plan = plan_sequences(found.groupby("length")["count"].sum().to_dict(), length)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    before = np.zeros((length + 1, GROUPS), np.int64)
    before[found["length"], found["_group"]] = found.groupby("length")["count"].cumsum() - found["count"]
    starts = (plan[:, 0] << 48) + plan[:, 1]
    sent = pieces.sparkSession.sparkContext.broadcast((before, starts, plan))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def slot(size: pa.Array, group: pa.Array, rank: pa.Array) -> pa.Array:
        before, starts, plan = sent.value
        size, rank = size.to_numpy(), rank.to_numpy() + before[size.to_numpy(), group.to_numpy()]
        row = plan[np.searchsorted(starts, (size << 48) + rank, "right") - 1]
        return pa.StructArray.from_arrays(
            [pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])], ["sequence_id", "offset"])

    rank = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece")) - 1
    return (kept.withColumn("_rank", rank.cast("long"))
            .withColumn("_slot", slot("length", "_group", "_rank"))
            .select(*pieces.columns, "_slot.sequence_id", "_slot.offset"))


def packed_documents(documents: DataFrame) -> DataFrame:
    """Where every piece of every document stands, with a checksum of its token ids."""
    pieces = document_pieces(documents)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the whole documents table."""
    return packed_documents(read_table(spark, tables_dir, "documents"))
