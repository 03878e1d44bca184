"""The stages of the corpus pipeline, one after the other on documents with odd rows among them."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F
from tiffin.llm.stages import Stages


def test_every_stage_takes_effect(spark, sf):
    documents, labels = (spark.read.parquet(f"{sf}/{name}.parquet") for name in ("documents", "labels"))
    first = documents.where(F.length("text") > 1000).join(labels.where("quality = 1 and toxic = 0"), "doc_id", "left_semi").orderBy("doc_id").first()
    # Made-up rows: a copy with one more word, and texts that are null, empty or blank.
    odd = [(10**9, f"{first.text} addendum"), (10**9 + 1, None), (10**9 + 2, ""), (10**9 + 3, " \n ")]
    added = spark.createDataFrame(odd, "doc_id long, text string").select(
        *(F.col(c) if c in ("doc_id", "text") else F.lit(first[c]).cast(documents.schema[c].dataType).alias(c) for c in documents.columns))
    stages = Stages(spark, "pipeline-test")
    table, ids = stages.keep(documents.unionByName(added), "start"), {}
    for name, stage in corpus_pipeline.STAGES:
        before = table
        table = stages.keep(stage(spark, table, sf), name)
        ids[name] = {r.doc_id for r in table.select("doc_id").distinct().collect()}
        if name != "packing":
            assert table.columns == documents.columns and table.count() == len(ids[name])
        assert ids[name] <= {r.doc_id for r in before.select("doc_id").collect()}
    known = {r.doc_id: r for r in labels.collect()}

    def share(kept: set, among: list) -> float:
        return sum(k in kept for k in among) / len(among)

    assert share(ids["quality"], [k for k, r in known.items() if r.quality == 0]) < 0.1
    assert share(ids["quality"], [k for k, r in known.items() if r.quality == 1]) > 0.95
    left = [k for k in ids["quality"] if k in known]
    assert share(ids["toxicity"], [k for k in left if known[k].toxic == 1]) < 0.2
    assert share(ids["toxicity"], [k for k in left if known[k].toxic == 0]) > 0.95
    assert 10**9 in ids["toxicity"] and 10**9 not in ids["near_duplicates"]
    assert ids["packing"] == ids["repeated_passages"] == ids["near_duplicates"]
    used = table.groupBy("sequence_id").agg(F.sum("length").alias("tokens"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert used.where("tokens > 4096 or tokens <> end").count() == 0
