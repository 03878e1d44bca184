"""Token counts of whole texts from a tokenizer compiled to a finite-state transducer.

A byte-pair tokenizer of pieces normally merges pairs all over a text.  The transducer
gives the same number of tokens while it reads a text once from left to right: every
transition carries how many tokens the text so far has gained or lost by one more
character.  This works because a sequence of pieces is what the tokenizer returns
exactly if each two neighbours are what it returns for their own text.

Texts are cut into chunks that are read side by side.  What a chunk does is a map from
the state before it to the state behind it and a number of tokens, and the maps of a
text's chunks are composed by a parallel prefix scan.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.words import text_slices
from tiffin.sources.tables import read_table

SPACE = "▁"
CHUNK = 128
# A chunk's first guess at the state before it comes from reading this many characters.
WARM_UP = 12
# A transducer with more transitions than this starts anew, which bounds its memory.
KEPT_TRANSITIONS = 1 << 22
# Symbols 1 to 4 stand for characters outside the vocabulary, by their length in UTF-8.
BYTE_SYMBOLS = 5
START = 0
_HASH = np.uint64(0x9E3779B97F4A7C15)


class TokenTransducer:
    """Counts the tokens that a sentencepiece BPE model with byte fallback gives.

    States and transitions are made when a text first needs them.  A state lists the
    places where a piece that reaches past the text so far may begin: the characters
    since, the piece before that place, and how many tokens end there compared to now.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special = [model.is_control, model.is_unknown, model.is_byte, model.is_unused]
        self.scores = {model.id_to_piece(k): model.get_score(k) for k in range(len(model))
                       if not any(test(k) for test in special)}
        self.beginnings = {piece[:k] for piece in self.scores for k in range(1, len(piece) + 1)}
        self.neighbours = {piece[k:k + 2] for piece in self.scores for k in range(len(piece) - 1)}
        self.letters = sorted(p for p in self.scores if len(p) == 1)
        self.symbols = np.repeat(np.array([1, 2, 3, 4], np.int32), [0x80, 0x780, 0xF800, 0x100000])
        self.symbols[[ord(c) for c in self.letters]] = np.arange(len(self.letters)) + BYTE_SYMBOLS
        self.symbols[ord(" ")] = self.space = self.symbols[ord(SPACE)]
        self.width = len(self.letters) + BYTE_SYMBOLS
        self._forget()

    def _forget(self) -> None:
        self.apart: dict[tuple[str, str], bool] = {}
        self.states = [(("", None, 0),)]
        self.numbers = {self.states[0]: START}
        self.used = 0
        self._resize(1 << 16)

    def _resize(self, least: int) -> None:
        size = 1 << (least - 1).bit_length()
        self.keys = np.full(size, -1, np.int64)
        self.targets = np.zeros(size, np.int32)
        self.gains = np.zeros(size, np.int32)

    # --- compiling ----------------------------------------------------------------

    def _stays_apart(self, before: str | None, piece: str) -> bool:
        """Whether the tokenizer returns just these two pieces for their joint text."""
        pair = (before or "", piece)
        if pair not in self.apart:
            joint = pair[0] + piece
            self.apart[pair] = (not before or joint not in self.scores) and self._pieces(joint) == [p for p in pair if p]
        return self.apart[pair]

    def _pieces(self, text: str) -> list[str]:
        """Merge the pair with the best score, of equal ones the first, until none is left."""
        parts = list(text)
        while True:
            merges = [(self.scores[a + b], -k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not merges:
                return parts
            at = -max(merges)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _transition(self, state: int, symbol: int) -> tuple[int, int]:
        """The state after one more character, and the tokens gained by it."""
        if symbol < BYTE_SYMBOLS:
            return START, symbol
        letter = self.letters[symbol - BYTE_SYMBOLS]
        grown = []
        for part, before, tokens in self.states[state]:
            if part + letter in self.beginnings:
                if not part and before and before[-1] + letter not in self.neighbours:
                    before = None  # no piece holds both characters, so nothing can merge here
                grown.append((part + letter, before, tokens))
        last, gain = next((part, tokens + 1) for part, before, tokens in grown
                          if part in self.scores and self._stays_apart(before, part))
        after = (*((part, before, tokens - gain) for part, before, tokens in grown), ("", last, 0))
        if after not in self.numbers:
            self.numbers[after] = len(self.states)
            self.states.append(after)
        return self.numbers[after], gain

    # --- the transition table ---------------------------------------------------------

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Where each key stands in the table, or the free place where it belongs."""
        last = len(self.keys) - 1
        slots = ((keys.astype(np.uint64) * _HASH) >> np.uint64(32)).astype(np.int64) & last
        found = self.keys[slots]
        open_ = np.flatnonzero((found != keys) & (found >= 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & last
            found = self.keys[slots[open_]]
            open_ = open_[(found != keys[open_]) & (found >= 0)]
        return slots

    def _store(self, keys: np.ndarray, targets: np.ndarray, gains: np.ndarray) -> None:
        """Enter distinct new keys; of keys that find the same free place one takes it."""
        while len(keys):
            slots = self._slots(keys)
            self.keys[slots] = keys
            stored = self.keys[slots] == keys
            self.targets[slots[stored]], self.gains[slots[stored]] = targets[stored], gains[stored]
            keys, targets, gains = keys[~stored], targets[~stored], gains[~stored]

    def _learn(self, keys: np.ndarray) -> None:
        self.used += len(keys)
        if 2 * self.used > len(self.keys):
            filled = self.keys >= 0
            old = self.keys[filled], self.targets[filled], self.gains[filled]
            self._resize(4 * max(self.used, len(self.keys)))
            self._store(*old)
        made = [self._transition(*divmod(key, self.width)) for key in keys.tolist()]
        self._store(keys, *np.array(made, np.int32).T)

    def read(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, states: np.ndarray):
        """Read runs of ``symbols`` side by side; returns the end states and tokens gained."""
        order = np.argsort(-lengths, kind="stable")
        at, state, tokens = starts[order], states[order], np.zeros(len(order), np.int64)
        running = len(order) - np.searchsorted(lengths[order][::-1], np.arange(lengths.max(initial=0)), "right")
        for step, n in enumerate(running.tolist()):
            keys = state[:n] * self.width + symbols[at[:n] + step]
            slots = self._slots(keys)
            missing = self.keys[slots] < 0
            if missing.any():
                self._learn(np.unique(keys[missing]))
                slots = self._slots(keys)
            state[:n] = self.targets[slots]
            tokens[:n] += self.gains[slots]
        back = np.argsort(order)
        return state[back], tokens[back]

    # --- whole texts --------------------------------------------------------------------

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each of the texts that ``offsets`` mark out in UTF-8 ``data``."""
        if self.used > KEPT_TRANSITIONS:
            self._forget()
        codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        full = np.flatnonzero(np.diff(chars))
        # Each text that is not empty is read as if a space stood before it.
        symbols = np.insert(self.symbols[codes], chars[full], self.space)
        sizes = np.diff(chars)[full] + 1
        begins = np.cumsum(sizes) - sizes
        chunks = -(-sizes // CHUNK)
        first = np.cumsum(chunks) - chunks
        text = np.repeat(np.arange(len(full)), chunks)
        starts = begins[text] + (np.arange(len(text)) - first[text]) * CHUNK
        lengths = np.minimum(starts + CHUNK, (begins + sizes)[text]) - starts
        out = np.zeros(len(offsets) - 1, np.int64)
        out[full] = self._compose(symbols, starts, lengths, first)
        return out

    def _compose(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Tokens of every text whose chunks begin at ``first``."""
        leads = np.zeros(len(starts) + 1, bool)
        leads[first], leads[-1] = True, True
        warm = np.where(leads[:-1], 0, WARM_UP)
        guess = self.read(symbols, starts - warm, warm, np.full(len(starts), START))[0]
        # One entry of a chunk's map: (chunk and state before it) -> (state behind it, tokens).
        keys = np.arange(len(starts)) << 32 | guess
        known, after, tokens = keys[:0], keys[:0], keys[:0]
        while len(keys):
            chunk, state = keys >> 32, keys & 0xFFFFFFFF
            end, gained = self.read(symbols, starts[chunk], lengths[chunk], state)
            known, tokens = np.concatenate([known, keys]), np.concatenate([tokens, gained])
            behind = np.where(leads[chunk + 1], -1, chunk + 1 << 32 | end)
            after = np.concatenate([after, behind])
            keys = np.setdiff1d(behind[behind >= 0], known)
        order = np.argsort(known)
        known, after, tokens = known[order], after[order], np.append(tokens[order], 0)
        # The scan: every entry takes in the entries behind it, twice as many each time.
        follow = np.append(np.where(after < 0, len(known), np.searchsorted(known, after)), len(known))
        while (follow < len(known)).any():
            tokens, follow = tokens + tokens[follow], follow[follow]
        return tokens[np.searchsorted(known, first << 32 | START)]


@lru_cache(maxsize=2)
def transducer(path: str) -> TokenTransducer:
    """The transducer of a model file, compiled once per Python process."""
    return TokenTransducer(path)


def model_file(name: str = "piece_bpe_32k.model") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(text: Column, path: str | None = None) -> Column:
    """Number of tokens of a string column; null and empty texts have none.

    ``path`` names a sentencepiece BPE model with byte fallback that leaves texts as
    they are but for a space in front.  Begin and end tokens are not counted, and names
    of special tokens inside a text are ordinary text.
    """
    path = path or model_file()

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        parts = [transducer(path).count(data, offsets) for _, _, data, offsets in text_slices(texts)]
        return pa.array(np.concatenate(parts) if parts else [], pa.int64())

    return count(text.cast("string"))


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    documents = read_table(spark, tables_dir, "documents")
    return (documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                             count_tokens(F.col("text")).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
