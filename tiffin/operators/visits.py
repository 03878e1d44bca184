"""Visits: the events of a key, cut where they pause for longer than a gap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def visits(events: DataFrame, key: str, time: str, gap_seconds: float, measures: Sequence[tuple[str, Column, Column]]) -> DataFrame:
    """One row per visit: ``key``, ``visit_start``, ``visit_end`` and the measures.

    Events no more than ``gap_seconds`` apart belong together.  A measure is a name, an
    aggregate over events, and the aggregate that merges such values of the same name.

    Events in one slot of the gap's length always share a visit.  They are merged before
    any shuffle, so a key costs one row per slot, however many events it has.
    """
    gap = round(gap_seconds * 1_000_000)
    slots = (events.where(F.col(time).isNotNull())
             .groupBy(key, F.floor(F.unix_micros(time) / gap).alias("_slot"))
             .agg(F.min(time).alias("_first"), F.max(time).alias("_last"), *(first.alias(name) for name, first, _ in measures)))
    in_time = Window.partitionBy(key).orderBy("_slot")
    pause = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(in_time))
    numbered = (slots.withColumn("_new", F.when(pause > gap, 1).otherwise(0))
                .withColumn("_visit", F.sum("_new").over(in_time)))
    return numbered.groupBy(key, "_visit").agg(
        F.min("_first").alias("visit_start"), F.max("_last").alias("visit_end"),
        *(merge.alias(name) for name, _, merge in measures)).drop("_visit")
