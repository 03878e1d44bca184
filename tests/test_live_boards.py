"""Boards on creation time and city alerts, against plain Python, whatever the micro-batches."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from tests.test_streaming import _order
from tiffin.plans.topic import decode_order_messages
from tiffin.schemas import RECORD_SCHEMA
from tiffin.streaming import city_spikes as S

T = dt.datetime(2024, 6, 3, 12)


def floor(at: dt.datetime, seconds: int) -> dt.datetime:
    return at - (at - dt.datetime(1970, 1, 1)) % dt.timedelta(seconds=seconds)


def expected_ratings(orders) -> list[tuple]:
    windows = defaultdict(lambda: defaultdict(list))
    for r in orders:
        if r.ts is not None:
            start = floor(r.ts, 10)
            if start + dt.timedelta(seconds=10) > r.arrival_ts - dt.timedelta(minutes=1):
                windows[start][r.food_category].append(r)
    out = []
    for start, categories in windows.items():
        means = {c: Fraction(sum(r.score for r in found), len(found)) for c, found in categories.items()}
        best = sorted(set(means.values()), reverse=True)[:10]
        out += [(start, start + dt.timedelta(seconds=10), c, float(means[c]), app, best.index(means[c]) + 1)
                for c, found in categories.items() if means[c] in best for app in {r.app_name for r in found}]
    return sorted(out, key=repr)


def expected_spikes(orders) -> list[tuple]:
    counts = defaultdict(int)
    for r in orders:
        counts[r.city_name, floor(r.arrival_ts, 5)] += 1
    first, out = min((w for _, w in counts), default=None), []
    for (city, start), n in counts.items():
        before = [counts.get((city, start - dt.timedelta(seconds=5 * k)), 0) for k in range(1, 13)]
        mean = Fraction(sum(before), 12)
        variance = sum((b - mean) ** 2 for b in before) / 12
        if start - dt.timedelta(minutes=1) >= first and n >= 10 and n > mean and (n - mean) ** 2 > 9 * variance:
            out.append((start, start + dt.timedelta(seconds=5), city, n, float(mean)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_city_spikes(spark, request, which):
    tables = request.getfixturevalue(which)
    assert rows(S.live_city_order_spikes(spark, tables)) == expected_spikes(decode_order_messages(spark, tables).collect())


def test_city_spikes_over_micro_batches(spark, tmp_path):
    """A made-up topic with bursts; partition 1 is read later than partition 0, and a batch is replayed."""
    rng, at, lines = random.Random(0), 0, []
    for second in range(400):
        for city in ("a", "b", None):
            for _ in range(rng.choice([0, 0, 1, 1, 2]) + (12 if rng.random() < 0.02 else 0)):
                at += 1
                lines.append((at % 2, at, T + dt.timedelta(seconds=second), _order(at, "x", city_name=city)))
    table = spark.createDataFrame(lines, RECORD_SCHEMA)
    table.write.parquet(str(tmp_path / "tables/order_messages.parquet"))
    expected = expected_spikes(decode_order_messages(spark, str(tmp_path / "tables")).collect())
    service = S.CitySpikes(spark, str(tmp_path / "out"), partitions=2)
    cuts = [(0, 250), (100, 300), (400, 320), (400, 400)]
    done = [0, 0]
    for batch_id, ends in enumerate(cuts):
        batch = [r for r in lines if done[r[0]] <= (r[2] - T).seconds < ends[r[0]]]
        for _ in range(2 if batch_id == 1 else 1):
            service.process(spark.createDataFrame(batch, RECORD_SCHEMA), batch_id)
        done = list(ends)
    early = service.alerts().count()
    service.finish()
    service.finish()
    assert 0 < early and rows(service.alerts()) == expected
