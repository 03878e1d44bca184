"""Running totals per day: sums over micro-batches, replays, and what a micro-batch reads."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.conftest import rows
from tiffin.plans import ads as A
from tiffin.session import table_path
from tiffin.sources.sinks import matching_folders
from tiffin.sources.tables import read_table
from tiffin.streaming import daily_totals
from tiffin.streaming.adclicks import AdClickService

SCHEMA = "day string, user string, ad string, count int"
# Made-up counts of four micro-batches; one has no user, one is empty.
BATCHES = [
    [("2024-06-03", "1", "4", 2), ("2024-06-03", None, "4", 1), ("2024-06-04", "1", "4", 5)],
    [("2024-06-03", "1", "4", 3), ("2024-06-03", "2", "", 1)],
    [],
    [("2024-06-03", None, "4", 1)],
]


def _summed(batches):
    total = Counter()
    for *key, count in (row for batch in batches for row in batch):
        total[tuple(key)] += count
    return sorted(((*key, count) for key, count in total.items()), key=repr)


def test_totals_grow_and_replays_add_nothing(spark, tmp_path):
    totals = daily_totals.DailyTotals(spark, str(tmp_path / "totals"), ["user", "ad"])
    assert rows(totals.current()) == []
    for batch_id, batch in enumerate(BATCHES):
        counts = spark.createDataFrame(batch, SCHEMA)
        for _ in range(2):
            touched = totals.add(counts, batch_id)
        days = {row[0] for row in batch}
        expected = _summed(BATCHES[:batch_id + 1])
        assert rows(touched) == [row for row in expected if row[0] in days]
        assert rows(totals.current()) == expected
    # A service that starts again goes on from the stored totals.
    again = daily_totals.DailyTotals(spark, str(tmp_path / "totals"), ["user", "ad"])
    again.add(spark.createDataFrame(BATCHES[1], SCHEMA), len(BATCHES))
    assert rows(again.current()) == _summed([*BATCHES, BATCHES[1]])


def test_a_day_keeps_a_bounded_number_of_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(daily_totals, "KEPT_VERSIONS", 2)
    folder = str(tmp_path / "totals")
    totals = daily_totals.DailyTotals(spark, folder, ["user", "ad"])
    for batch_id in range(5):
        totals.add(spark.createDataFrame(BATCHES[0 if batch_id == 0 else 1], SCHEMA), batch_id)
    kept = {path.split("/totals/")[1] for path in matching_folders(spark, f"{folder}/day=*/batch_id=*")}
    assert kept == {"day=2024-06-03/batch_id=3", "day=2024-06-03/batch_id=4", "day=2024-06-04/batch_id=0"}
    assert rows(totals.current()) == _summed([BATCHES[0]] + [BATCHES[1]] * 4)


@pytest.mark.parametrize("threshold", [None, 20])
def test_click_service_over_replayed_micro_batches(spark, sf, tmp_path, threshold):
    service = AdClickService(spark, str(tmp_path), read_table(spark, sf, "blocked_users"),
                             read_table(spark, sf, "user_places"), threshold)
    clicks = spark.read.parquet(table_path(sf, "ad_click_lines")).dropDuplicates(["partition_id", "msg_offset"])
    for batch_id in range(3):
        batch = clicks.where(f"msg_offset % 3 = {batch_id}")
        service.process(batch, batch_id)
        service.process(batch, batch_id)
    expected = A.daily_user_ad_clicks(spark, sf)
    if threshold is None:
        assert rows(service.user_counts()) == rows(expected)
        assert rows(service.place_counts()) == rows(A.daily_area_city_ad_clicks(spark, sf))
        return
    added = [row.userid for row in service.added_users().collect()]
    assert sorted(added) == sorted(row.userid for row in A.add_to_blocklist(spark, sf, threshold).collect())
    never_blocked = [row for row in rows(service.user_counts()) if row[1] not in added]
    assert never_blocked == [row for row in rows(expected) if row[1] not in added]
