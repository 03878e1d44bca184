"""Document quality from two classifiers that teach each other.

One view of a document is its text: shares of capitals, symbols, digits and
repetition.  The other is its metadata: language, source and length.  Each view has
a logistic regression.  In every round each classifier labels all unlabelled
documents that it is sure about for the other one to learn from.  At the end both
are calibrated on labelled documents that neither has seen and combined.

Unlabelled documents stay on the executors: a round adds up what they teach into
sums whose size depends on the number of features only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.stages import Stages
from tiffin.llm.words import distinct_per_document, shingle_hashes, split_words, text_slices
from tiffin.sources.tables import read_table

# The classifiers learn from at most this many labelled rows, and from all unlabelled ones.
TRAINING_ROWS = 12_000
ROUNDS = 8
# A view teaches the other only labels that it holds for at least this likely.
CONFIDENT = 0.97
# Each text measure becomes one indicator per interval between these shares.
SHARES = np.array([0, 0.002, 0.01, 0.03, 0.06, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9])
SOURCE_BUCKETS = 64
# Features of the text view and of the metadata view.
WIDTHS = (9 * (len(SHARES) + 1), 16 + SOURCE_BUCKETS + 24)

_KINDS = np.zeros((6, 256), bool)
_KINDS[0, ord("A"):ord("Z") + 1] = True
_KINDS[1, ord("0"):ord("9") + 1] = True
_KINDS[2, [ord(c) for c in "!?"]] = True
_KINDS[3, [ord(c) for c in "|/\\<>{}[]=_~"]] = True
_KINDS[4, [ord(c) for c in "#$%&*@^+"]] = True
_KINDS[5, [ord(c) for c in ".,;:"]] = True


def text_view(texts: pa.Array) -> np.ndarray:
    """Indicator features of whole texts; a null counts as an empty text."""
    parts = []
    for row, end, data, offsets in text_slices(texts):
        sizes = np.maximum(np.diff(offsets), 1)
        shares = []
        for kind in _KINDS:
            ahead = np.zeros(len(data) + 1, np.int64)
            np.cumsum(kind[data], out=ahead[1:])
            shares.append(np.diff(ahead[offsets]) / sizes)
        words = split_words(data, offsets)
        counts = np.maximum(words.counts(), 1)
        shares.append(counts / sizes)
        shares.append(np.diff(distinct_per_document(words.hashes, words.first)[1]) / counts)
        pairs, first = shingle_hashes(words, 2)
        shares.append(1 - np.diff(distinct_per_document(pairs, first)[1]) / np.maximum(np.diff(first), 1))
        step = np.searchsorted(SHARES, np.column_stack(shares), "right")
        parts.append((step[:, :, None] == np.arange(len(SHARES) + 1)).reshape(end - row, -1))
    return np.concatenate(parts).astype(np.float32) if parts else np.zeros((0, WIDTHS[0]), np.float32)


def metadata_view(langs: pa.Array, sources: pa.Array, sizes: pa.Array) -> np.ndarray:
    """Indicator features of language, source and length; nulls are a value of their own."""
    out = np.zeros((len(langs), WIDTHS[1]), np.float32)
    rows = np.arange(len(langs))
    for start, width, values in ((0, 16, langs), (16, SOURCE_BUCKETS, sources)):
        known = values.dictionary_encode(null_encoding="encode")
        place = np.array([crc32(repr(v).encode()) % width for v in known.dictionary.to_pylist()], np.int64)
        out[rows, start + place[known.indices.to_numpy(zero_copy_only=False)]] = 1
    length = np.maximum(np.nan_to_num(sizes.cast(pa.float64()).to_numpy(zero_copy_only=False)), 0)
    out[rows, 16 + SOURCE_BUCKETS + np.minimum(np.log2(length + 1).astype(int), 23)] = 1
    return out


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights (bias last) of a ridge logistic regression by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-3
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        w -= np.linalg.solve(curve, x.T @ (p - y) + penalty * w)
    return w


def _margin(w: np.ndarray, x: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]


def _likely(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


@dataclass
class QualityModel:
    """One weight vector and calibration per view, and the weights that combine them."""

    views: list[np.ndarray] = field(default_factory=list)
    calibrations: list[np.ndarray] = field(default_factory=list)
    combination: np.ndarray = field(default_factory=lambda: np.zeros(3))

    def calibrated(self, *views: np.ndarray) -> np.ndarray:
        """Margins of the views, one column each, on a common scale."""
        return np.column_stack([_margin(c, _margin(w, x)[:, None])
                                for w, c, x in zip(self.views, self.calibrations, views)])

    def score(self, *views: np.ndarray) -> np.ndarray:
        if not self.views:
            return np.ones(len(views[0]))
        return _likely(_margin(self.combination, self.calibrated(*views)))


def _step_sums(w: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slope of the logistic loss at ``w`` and a curvature that bounds it, summed over rows.

    A step by these never raises the loss, however wrong ``w`` is about the labels.
    """
    x = np.column_stack([x, np.ones(len(x))])
    margin = np.clip(x @ w, -30, 30)
    half = np.maximum(np.abs(margin), 1e-6) / 2
    return x.T @ (_likely(margin) - y), (x * (np.tanh(half) / (4 * half))[:, None]).T @ x


def taught_sums(model: QualityModel, rows: Iterator[list[np.ndarray]]) -> list[np.ndarray]:
    """What unlabelled rows teach each view: number of rows, slope and curvature in one array.

    A view learns the labels that the other one is sure about.
    """
    total = [np.zeros(1 + (n + 1) * (n + 2)) for n in WIDTHS]
    for views in rows:
        sure = _likely(model.calibrated(*views))
        for k in range(2):
            other = sure[:, 1 - k]
            told = np.maximum(other, 1 - other) >= CONFIDENT
            slope, curve = _step_sums(model.views[k], views[k][told], np.round(other[told]))
            total[k] += np.concatenate([[told.sum()], slope, curve.ravel()])
    return total


def co_train(views: list[np.ndarray], labels: np.ndarray,
             teach: Callable[[QualityModel], list[np.ndarray]]) -> QualityModel:
    """Train both views on labelled rows and on what ``teach`` (see ``taught_sums``) returns.

    All that a view is taught in a round weighs as much as its labelled rows, however
    many unlabelled ones there are.  A third of the labelled rows is set aside for
    calibration.  With fewer than two kinds of labels in either part nothing can be
    learned and every document scores 1.
    """
    aside = np.arange(len(labels)) % 3 == 0
    if min(len(np.unique(labels[aside])), len(np.unique(labels[~aside]))) < 2:
        return QualityModel()

    def calibrate(weights: list[np.ndarray]) -> QualityModel:
        return QualityModel(weights, [_logistic(_margin(w, x[aside])[:, None], labels[aside], 0.01)
                                      for w, x in zip(weights, views)])

    model = calibrate([_logistic(x[~aside], labels[~aside]) for x in views])
    for _ in range(ROUNDS):
        weights = []
        for w, x, sums in zip(model.views, views, teach(model)):
            slope, curve = _step_sums(w, x[~aside], labels[~aside])
            share = np.count_nonzero(~aside) / max(sums[0], 1)
            penalty = np.append(np.ones(len(w) - 1), 1e-3)
            slope += share * sums[1:len(w) + 1] + penalty * w
            curve += share * sums[len(w) + 1:].reshape(curve.shape) + np.diag(penalty)
            weights.append(w - np.linalg.solve(curve, slope))
        model = calibrate(weights)
    model.combination = _logistic(model.calibrated(*(x[aside] for x in views)), labels[aside], 0.01)
    return model


def _pack(view: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in np.packbits(view.astype(bool), axis=1)], pa.binary())


def _unpack(packed: pa.Array, width: int) -> np.ndarray:
    flat = np.frombuffer(b"".join(packed.to_pylist()), np.uint8).reshape(len(packed), -(-width // 8))
    return np.unpackbits(flat, axis=1, count=width).astype(np.float32)


def _view_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), _pack(text_view(batch.column(1))), _pack(metadata_view(*batch.columns[2:5]))],
            ["doc_id", "text_bits", "meta_bits"])


def train_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the model on ``documents`` with ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``TRAINING_ROWS`` labelled documents take part, those with the smallest
    hash of ``doc_id``, and all documents without a label.  Texts are read once and
    stored as some 30 bytes of features each; the rounds read only these.
    """
    stages = Stages(documents.sparkSession, "quality")
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("double").alias("known_quality"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    bits = _inputs(documents, "doc_id").mapInArrow(_view_bits, f"doc_id {id_type}, text_bits binary, meta_bits binary")
    rows = stages.keep(bits.join(known, "doc_id", "left"), "features")
    sample = (rows.where("known_quality is not null").orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(TRAINING_ROWS).select("known_quality", "text_bits", "meta_bits").toArrow())
    rest = rows.where("known_quality is null").select("text_bits", "meta_bits")

    def views_of(text: pa.Array, meta: pa.Array) -> list[np.ndarray]:
        return [_unpack(text, WIDTHS[0]), _unpack(meta, WIDTHS[1])]

    def teach(model: QualityModel) -> list[np.ndarray]:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            values = np.concatenate(taught_sums(model, (views_of(*batch.columns) for batch in batches)))
            places = np.flatnonzero(values)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(values[places])], ["place", "value"])

        sums = rest.mapInArrow(add_up, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
        sizes = [1 + (n + 1) * (n + 2) for n in WIDTHS]
        total = np.zeros(sum(sizes))
        total[sums["place"].to_numpy(np.int64)] = sums["value"]
        return np.split(total, sizes[:1])

    quality = sample["known_quality"].to_numpy()
    model = co_train(views_of(sample["text_bits"], sample["meta_bits"]), quality, teach)
    stages.drop("features")
    return model


def _inputs(documents: DataFrame, *more: str) -> DataFrame:
    """The columns that both views read, in their order."""
    return documents.select(*more, F.col("text").cast("string"), F.col("lang").cast("string"),
                            F.col("source").cast("string"), F.col("n_chars").cast("double"))


def quality_score(model: QualityModel) -> Column:
    """Likelihood of good quality (0 to 1) from columns text, lang, source and n_chars."""

    @F.arrow_udf("double")
    def score(text: pa.Array, lang: pa.Array, source: pa.Array, n_chars: pa.Array) -> pa.Array:
        return pa.array(model.score(text_view(text), metadata_view(lang, source, n_chars)).astype(float))

    return score(F.col("text").cast("string"), F.col("lang").cast("string"), F.col("source").cast("string"),
                 F.col("n_chars").cast("double"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to keep."""
    documents = read_table(spark, tables_dir, "documents")
    model = train_quality(documents, read_table(spark, tables_dir, "labels"))
    return (documents.select("doc_id", quality_score(model).alias("score"))
            .select("doc_id", "score", (F.col("score") >= 0.5).alias("kept")))
