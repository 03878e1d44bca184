"""Byte-level byte-pair encoding and decoding of text columns.

Texts are cut into pieces by a pattern and every distinct piece is merged once.
Pieces of similar length stand as rows of one padded matrix of token ids.  In each
round every row merges its leftmost pair of lowest rank, found in a hash table of
pairs, and the matrix loses one column; rows without a pair to merge leave it.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.sources.tables import read_table

PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PAD = 0xFFFF
NONE = np.int32(2**31 - 1)
TABLE_BITS = 21
# Rounds over a row take time with the square of its length; longer pieces use a heap.
LONGEST_ROW = 1024
KEPT_PIECES = 400_000


def _below_65536(pattern: str) -> str:
    """The characters below U+10000 that match ``pattern``, written as ranges of a character class."""
    codes = [ord(c) for c in regex.findall(pattern, "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)])))]
    starts = [c for c, before in zip(codes, [-1, *codes]) if c != before + 1]
    ends = [c for c, after in zip(codes, [*codes[1:], -1]) if c != after - 1]
    return "".join(f"\\u{a:04x}-\\u{b:04x}" for a, b in zip(starts, ends))


class Splitter:
    """Cuts texts into pieces by ``PIECES``.

    ``re`` takes less than half the time of ``regex`` but doesn't know \\p{L} and \\p{N}.
    It gets them as character classes, which are only fast without characters from
    U+10000 on; texts with such characters are left to ``regex``.
    """

    def __init__(self):
        letter, number, space = map(_below_65536, (r"\p{L}", r"\p{N}", r"\s"))
        short = (PIECES.replace(r"[^\s\p{L}\p{N}]", f"[^{space}{letter}{number}]").replace(r"\p{L}", f"[{letter}]")
                 .replace(r"\p{N}", f"[{number}]").replace(r"\S", f"[^{space}]").replace(r"\s", f"[{space}]"))
        self.short, self.full = re.compile(short).findall, regex.compile(PIECES).findall

    def __call__(self, text: str) -> list[str]:
        # Characters from U+10000 on take two units of UTF-16.
        is_short = text.isascii() or len(text.encode("utf-16-le", "surrogatepass")) == 2 * len(text)
        return (self.short if is_short else self.full)(text)


class PairTable:
    """Open-addressing hash table from a pair of token ids to the id of their merge."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        self.keys = np.full(1 << TABLE_BITS, 0xFFFFFFFF, np.uint32)
        self.values = np.full(1 << TABLE_BITS, NONE, np.int32)
        slots = self._slot(pairs)
        while len(pairs):
            free = np.flatnonzero(self.keys[slots] == 0xFFFFFFFF)
            _, one = np.unique(slots[free], return_index=True)
            placed = free[one]
            self.keys[slots[placed]], self.values[slots[placed]] = pairs[placed], merged[placed]
            rest = np.ones(len(pairs), bool)
            rest[placed] = False
            pairs, merged, slots = pairs[rest], merged[rest], (slots[rest] + 1) & ((1 << TABLE_BITS) - 1)

    @staticmethod
    def _slot(pairs: np.ndarray) -> np.ndarray:
        return ((pairs * np.uint32(2654435769)) >> np.uint32(32 - TABLE_BITS)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = (left.astype(np.uint32) << np.uint32(16)) | right.astype(np.uint32)
        slots = self._slot(pairs)
        keys = self.keys[slots]
        out = np.where(keys == pairs, self.values[slots], NONE)
        open_ = np.nonzero((keys != pairs) & (keys != 0xFFFFFFFF))
        while len(open_[0]):
            slots[open_] = (slots[open_] + 1) & ((1 << TABLE_BITS) - 1)
            keys = self.keys[slots[open_]]
            hit = keys == pairs[open_]
            out[open_] = np.where(hit, self.values[slots[open_]], NONE)
            more = ~hit & (keys != 0xFFFFFFFF)
            open_ = tuple(axis[more] for axis in open_)
        return out


class BytePairs:
    """Encoder and decoder for one file of ranks (at most 65,535 tokens)."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, file)}
        self.tokens = np.empty(max(self.ranks.values()) + 1, object)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.uint16)
        pairs, merged = [], []
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append(left << 16 | right)
                    merged.append(rank)
        self.pairs = PairTable(np.array(pairs, np.uint32), np.array(merged, np.int32))
        self.split = Splitter()
        self.known: dict[str, bytes] = {}

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Encode pieces of at most ``width`` bytes as rows of one matrix."""
        sizes = np.array([len(p) for p in pieces])
        ids = np.full((len(pieces), width), PAD, np.uint16)
        ids[np.arange(width) < sizes[:, None]] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self.pairs.find(ids[:, :-1], ids[:, 1:])
        out: list[bytes] = [b""] * len(pieces)
        place = np.arange(len(pieces))
        while len(place):
            best = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(place), int)
            low = ranks[np.arange(len(place)), best] if ranks.shape[1] else np.full(len(place), NONE)
            going = low != NONE
            merged = ids[~going]
            joined = merged[merged != PAD].astype("<u4").tobytes()
            ends = (4 * (merged != PAD).sum(1).cumsum()).tolist()
            for k, start, end in zip(place[~going].tolist(), [0, *ends], ends):
                out[k] = joined[start:end]
            ids, ranks, place, best, low = ids[going], ranks[going], place[going], best[going], low[going]
            rows = np.arange(len(place))
            ids[rows, best] = low
            stays = np.ones(ids.shape, bool)
            stays[rows, best + 1] = False
            ids = ids[stays].reshape(len(place), ids.shape[1] - 1)
            stays = np.ones(ranks.shape, bool)
            stays[rows, best] = False
            ranks = ranks[stays].reshape(len(place), max(ranks.shape[1] - 1, 0))
            for left in (best - 1, best):
                inside = (left >= 0) & (left < ranks.shape[1])
                r, c = rows[inside], left[inside]
                ranks[r, c] = self.pairs.find(ids[r, c], ids[r, c + 1])
        return out

    def _merge_long(self, piece: bytes) -> bytes:
        """Encode one very long piece by the same rule with a heap of pairs."""
        parts: list[bytes | None] = [piece[k:k + 1] for k in range(len(piece))]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[int, int, bytes]] = []

        def offer(k: int) -> None:
            if k >= 0 and after[k] < len(parts):
                joined = parts[k] + parts[after[k]]
                if joined in self.ranks:
                    heapq.heappush(heap, (self.ranks[joined], k, joined))

        for k in range(len(parts)):
            offer(k)
        while heap:
            _, k, joined = heapq.heappop(heap)
            gone = after[k]
            if parts[k] is None or gone >= len(parts) or parts[k] + parts[gone] != joined:
                continue
            parts[k], parts[gone], after[k] = joined, None, after[gone]
            if after[k] < len(parts):
                before[after[k]] = k
            offer(before[k])
            offer(k)
        return np.array([self.ranks[p] for p in parts if p is not None], "<u4").tobytes()

    def _learn(self, pieces: list[str]) -> None:
        buckets: dict[int, list[str]] = {}
        for piece in pieces:
            raw = piece.encode()
            whole = self.ranks.get(raw)
            if whole is not None:
                self.known[piece] = whole.to_bytes(4, "little")
            elif len(raw) > LONGEST_ROW:
                self.known[piece] = self._merge_long(raw)
            else:
                buckets.setdefault(-(-len(raw) // 4) * 4 if len(raw) <= 64 else -(-len(raw) // 64) * 64, []).append(piece)
        for width, members in buckets.items():
            for k in range(0, len(members), step := max(1, (1 << 18) // width)):
                part = members[k:k + step]
                self.known.update(zip(part, self._merge_rows([p.encode() for p in part], width)))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers; null is empty."""
        out = []
        for k in range(0, len(texts), 256):
            split = [self.split(text or "") for text in texts[k:k + 256]]
            if len(self.known) > KEPT_PIECES:
                self.known.clear()
            self._learn(list(set().union(*split).difference(self.known)))
            out += [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]
        return out

    def decode(self, ids: bytes) -> bytes:
        return b"".join(self.tokens[np.frombuffer(ids, "<u4")].tolist())


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """The tokenizer of a rank file, loaded once per Python process."""
    return BytePairs(path)


def rank_file(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_text(text: Column, path: str | None = None) -> Column:
    """Binary column of token ids (little-endian unsigned 32-bit) of a string column."""
    path = path or rank_file()

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(byte_pairs(path).encode(texts.to_pylist()), pa.binary())

    return encode(text.cast("string"))


def decode_ids(ids: Column, path: str | None = None) -> Column:
    """Binary column of the bytes that the token ids of ``encode_text`` stand for."""
    path = path or rank_file()

    @F.arrow_udf("binary")
    def decode(values: pa.Array) -> pa.Array:
        return pa.array([v and byte_pairs(path).decode(v) for v in values.to_pylist()], pa.binary())

    return decode(ids)


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    encoded = read_table(spark, tables_dir, "documents").select("doc_id", encode_text(F.col("text")).alias("ids"))
    return (encoded.withColumn("decoded", decode_ids(F.col("ids")))
            .select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")))
