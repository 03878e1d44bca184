"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept.  ``run`` writes every
result to shared storage before the next stage reads it, so a lost executor never
repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.near_duplicates import near_duplicates
from tiffin.llm.packing import packed_documents
from tiffin.llm.passages import cut_passages, repeated_passages
from tiffin.llm.quality import quality_score, train_quality
from tiffin.llm.stages import Stages
from tiffin.llm.toxicity import toxicity_score, train_toxicity, training_labels
from tiffin.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely of good quality than not."""
    model = train_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_score(model) >= 0.5)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are less likely toxic than not."""
    model = train_toxicity(training_labels(spark, docs.select("doc_id", "text"), sf_dir, "toxic"))
    return docs.where(toxicity_score(model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies."""
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with passages that another document has as well cut out."""
    return cut_passages(docs, repeated_passages(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents' pieces in training sequences."""
    return packed_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    stages = Stages(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stages.keep(stage(spark, docs, sf_dir), name)
    return docs
