"""Toxicity scores from a sparse logistic regression trained with FTRL-proximal.

Features are hashed single words, word pairs and pairs that skip one word, each
counted once per document.  Training gives every weight its own learning rate and
an L1 penalty that keeps most weights at exactly zero, so the model is a short list
of (feature, weight) pairs that is cheap to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.words import Words, distinct_per_document, mix, split_words, text_slices
from tiffin.sources.tables import read_table

FEATURE_BITS = 20
# Training reads at most this many labelled rows, those with the smallest hash of doc_id.
TRAINING_ROWS = 12_000
EPOCHS = 4
ALPHA, BETA, L1, L2 = 2.0, 1.0, 4.0, 0.0


def ngram_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the documents' words, pairs and one-word skips, grouped by document."""
    doc = np.repeat(np.arange(len(words.first) - 1), words.counts())
    h = words.hashes
    parts, docs = [h], [doc]
    for gap in (1, 2):
        if len(h) > gap:
            inside = doc[gap:] == doc[:-gap]
            parts.append(mix(h[:-gap] * np.uint64(2 * gap + 1) + h[gap:])[inside])
            docs.append(doc[gap:][inside])
    features = (np.concatenate(parts) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    return features, np.concatenate(docs)


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(1)):
            features, doc = ngram_features(split_words(data, offsets))
            order = np.argsort(doc, kind="stable")
            first = np.searchsorted(doc[order], np.arange(end - row + 1))
            distinct, first = distinct_per_document(features[order], first)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, end - row),
                 pa.ListArray.from_arrays(first.astype(np.int32), pa.array(distinct.astype(np.int32)))],
                ["label", "features"])


def _fit(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """FTRL-proximal over the rows of one task; yields the weights that are not zero."""
    batches = list(rows)
    labels = np.concatenate([b.column(0).to_numpy(zero_copy_only=False) for b in batches] or [np.zeros(0)])
    examples = [f for b in batches for f in b.column(1)]
    bias = 1 << FEATURE_BITS
    z, n = np.zeros(bias + 1), np.zeros(bias + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at == bias, 0, L1), 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for epoch in range(EPOCHS):
        for k in np.random.default_rng(epoch).permutation(len(labels)):
            at = np.append(examples[k].values.to_numpy(), bias)
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[k]
            step = (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / ALPHA
            z[at] += error - step * w
            n[at] += error * error
    w = weights(np.arange(bias + 1))
    used = np.flatnonzero(w)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(w[used])], ["feature", "weight"])


@dataclass
class ToxicityModel:
    """Weights of the features in use; ``features`` may hold the bias at 2 ** FEATURE_BITS."""

    features: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        bias = 1 << FEATURE_BITS
        if not len(self.features):
            return np.zeros(len(texts))
        table = np.zeros(bias + 1, np.float32)
        table[self.features] = self.weights
        out = np.full(len(texts), float(table[bias]))
        for row, end, data, offsets in text_slices(texts):
            features, doc = ngram_features(split_words(data, offsets))
            used = table[features] != 0
            pairs = np.unique((doc[used] << (FEATURE_BITS + 1)) | features[used])
            out[row:end] += np.bincount(pairs >> (FEATURE_BITS + 1), table[pairs & (2 * bias - 1)], end - row)
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def train_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit the classifier on rows with ``doc_id``, ``text`` and ``toxic`` (0 or 1).

    Rows without a label are ignored.  At most ``TRAINING_ROWS`` rows take part,
    chosen by a hash of ``doc_id``; the texts are turned into features on all
    executors, and one task runs the sequential updates on that bounded sample.
    Without labelled rows every score is 0.
    """
    sample = (labelled.where("toxic in (0, 1)").select("doc_id", "toxic", "text")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    model = (sample.select(F.col("toxic").cast("double").alias("label"), F.col("text").cast("string"))
             .repartition(12)
             .mapInArrow(_training_rows, "label double, features array<int>")
             .coalesce(1).mapInArrow(_fit, "feature long, weight double").toPandas())
    return ToxicityModel(model["feature"].to_numpy(np.int64), model["weight"].to_numpy())


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """Toxicity (0 to 1) of whole texts.

    A null text counts as empty and gets the score of a text without known features.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score(F.col(text).cast("string"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of the documents, never trained on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def training_labels(spark: SparkSession, documents: DataFrame, tables_dir: str, label: str) -> DataFrame:
    """Texts and one label column of the labelled documents that ``train_toxicity`` would choose.

    None is in the held-out fifth.  They are chosen by their ids alone, so no text is
    moved but those of the sample.
    """
    labels = read_table(spark, tables_dir, "labels").select("doc_id", label).where(~held_out() & F.col(label).isin(0, 1))
    chosen = (documents.select("doc_id").join(labels, "doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every row of the documents table, learned from the labels table."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_toxicity(training_labels(spark, documents, tables_dir, "toxic"))
    return (documents.select("doc_id", toxicity_score(model).alias("score"))
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
