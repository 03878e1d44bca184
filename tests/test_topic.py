"""Order-topic jobs: decoding, rejects, quality findings, sketches and splits."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.brute import decoded_records
from tests.conftest import duck, rows, sql_rows
from tiffin.functions.numbers import trimmed_integer
from tiffin.plans import topic as P
from tiffin.schemas import ORDER_FIELDS, RECORD_SCHEMA
from tiffin.sources import orders as order_io
from tiffin.sources.sinks import read_table_version
from tiffin.sources.topics import file_topic_batch


def _records(d):
    return pd.read_parquet(os.path.join(d, "order_messages.parquet"))


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_decode_matches_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    expected = decoded_records(_records(d))
    got = {(r.partition_id, r.msg_offset): (r.user_id, r.restaurant_id, r.order_id, r.score,
                                            r.city_name, r.food_category)
           for r in P.decode_order_messages(spark, d).collect()}
    assert got == expected
    rejects = {(r.partition_id, r.msg_offset) for r in P.order_message_rejects(spark, d).collect()}
    distinct = set(map(tuple, _records(d)[["partition_id", "msg_offset"]].values.tolist()))
    assert rejects.isdisjoint(got) and rejects | set(got) == distinct


T = dt.datetime(2024, 6, 3, 12, 0, 0)
# Made-up topic records covering the accepted and rejected value shapes.
EDGE = [
    (0, 1, T, '{"user_id":7,"app_name":" A\\t","city_name":null,"restaurant_id":"9","food_category":"x",'
              '"order_id":1,"score":8.0,"order_time":"2024-01-01 00:00:00","ts":"Jun 3, 2024, 1:02:03 PM"}'),
    (0, 2, T, '{"order_id":2,"score":"11","restaurant_id":3,"user_id":"5","ts":"Jun 3, 2024 1:02:03 AM",'
              '"remark":"say \\"hi\\"\\nthere"}'),
    (0, 3, T, '{"user_id":"用户ID_44","restaurant_id":3,"order_id":3,"score":5}'),
    (0, 4, T, '{"user_id":4,"restaurant_id":3,"order_id":4,"score":8.5}'),
    (0, 5, T, '{"user_id":4,"restaurant_id":3,"order_id":5}'),
    (0, 6, T, '{"user_id":4,"restaurant_id":3,"order_id":6,"score":null}'),
    (0, 7, T, '{"user_id":4,"restaurant_id":3,"ord'),
    (0, 8, T, ''),
    (0, 9, T, None),
    (0, 10, T, '{"user_id":4,"restaurant_id":3,"order_id":10,"score":99999999999}'),
    (0, 10, T, '{"user_id":4,"restaurant_id":3,"order_id":10,"score":99999999999}'),
    (0, 11, T, '{"user_id":4,"restaurant_id":3,"order_id":11,"score":3,"ts":"bad"}'),
]


def test_decode_edge_records(spark, tmp_path):
    d = tmp_path / "t"
    spark.createDataFrame(EDGE, RECORD_SCHEMA).write.parquet(str(d / "order_messages.parquet"))
    got = {r.msg_offset: r for r in P.decode_order_messages(spark, str(d)).collect()}
    assert sorted(got) == [1, 2, 11]
    assert (got[1].user_id, got[1].restaurant_id, got[1].score, got[1].app_name) == (7, 9, 8, " A\t")
    assert got[1].city_name is None and got[1].ts == dt.datetime(2024, 6, 3, 13, 2, 3)
    assert (got[2].user_id, got[2].score, got[2].ts) == (5, 11, dt.datetime(2024, 6, 3, 1, 2, 3))
    assert got[11].ts is None
    rejects = {r.msg_offset: r.reason for r in P.order_message_rejects(spark, str(d)).collect()}
    assert sorted(rejects) == [3, 4, 5, 6, 7, 8, 9, 10]


def test_conflicts_and_replays_match_brute_force(spark, odd):
    recs = _records(odd)
    decoded = decoded_records(recs)
    by_id = {}
    full = recs.drop_duplicates(["partition_id", "msg_offset"]).set_index(["partition_id", "msg_offset"])
    import json
    for key, (u, r, o, s, city, cat) in decoded.items():
        obj = json.loads(full.loc[key, "value"])
        version = (u, obj.get("app_name"), city, r, cat, s, obj.get("order_time"))
        by_id.setdefault(o, []).append(version)
    expected = sorted((o, len(v), len(set(v))) for o, v in by_id.items() if len(set(v)) > 1)
    assert sorted(tuple(r) for r in P.conflicting_order_ids(spark, odd).collect()) == expected

    distinct = recs.drop_duplicates(["partition_id", "msg_offset"])
    distinct = distinct[distinct.value.notna() & (distinct.value != "")]
    counts = Counter(distinct.value)
    expected_values = {v: n for v, n in counts.items() if n > 1}
    got = {r.value: r.copies for r in P.replayed_messages(spark, odd).collect()}
    assert got == expected_values


def test_history_duplicates_and_compaction(spark, odd):
    from tiffin.plans.reports import HISTORY_DUPLICATE_ORDERS_SQL
    con = duck(odd, ["history_orders"])
    assert rows(P.history_duplicate_orders(spark, odd)) == sql_rows(con, HISTORY_DUPLICATE_ORDERS_SQL)
    compacted = P.compact_history(spark, odd).toPandas()
    ids = compacted.order_id.str.strip().astype("int64")
    assert ids.is_unique
    raw = spark.read.parquet(os.path.join(odd, "history_orders.parquet"))
    assert P.compact_history(spark, odd).exceptAll(raw).count() == 0


def test_ingest_dedup_appends_each_order_once(spark, sf, tmp_path):
    out = str(tmp_path / "hist")
    first = P.ingest_orders_dedup(spark, sf, out).toPandas()
    assert first.order_id.is_unique
    stored = pd.read_parquet(os.path.join(sf, "history_orders.parquet")).order_id.str.strip()
    assert set(first.order_id).isdisjoint(set(stored.dropna()))
    arrived = Counter(row.order_id for row in P.decode_order_messages(spark, sf).select("order_id").collect())
    skipped = arrived - Counter(first.order_id.astype("int64"))
    assert dict(read_table_version(spark, out, "skipped_orders").collect()) == dict(skipped)
    assert P.ingest_orders_dedup(spark, sf, out).count() == 0
    assert dict(read_table_version(spark, out, "skipped_orders").collect()) == dict(arrived)


def test_sketches_within_bounds(spark, sf):
    decoded = P.decode_order_messages(spark, sf).toPandas()
    exact_users = decoded.groupby("city_name", dropna=False).user_id.nunique()
    for r in P.approx_distinct_users_per_city(spark, sf).collect():
        exact = exact_users[r.city_name] if r.city_name is not None else exact_users[float("nan")]
        assert abs(r.users - exact) <= max(0.05 * exact, 5 if exact <= 100 else 0)
    n_total = len(decoded)
    exact_r = decoded.restaurant_id.value_counts()
    got = {r.restaurant_id: r.orders for r in P.approx_heavy_restaurants(spark, sf).collect()}
    assert set(exact_r[exact_r >= 0.01 * n_total].index) <= set(got)
    assert all(exact_r[k] >= 0.009 * n_total and abs(v - exact_r[k]) <= 0.001 * n_total
               for k, v in got.items())
    for r in P.approx_score_quantiles(spark, sf).collect():
        scores = sorted(decoded[decoded.food_category == r.food_category].score)
        n = len(scores)
        for p, q in ((0.5, r.p50), (0.9, r.p90)):
            positions = [i for i, s in enumerate(scores) if s == q]
            assert positions and min(abs(i - p * n) for i in positions) <= 0.01 * n + 1


def test_split_is_repeatable_and_sized(spark, sf):
    a = P.split_ratings(spark, sf)
    b = P.split_ratings(spark, sf).repartition(7)
    assert rows(a) == rows(b)
    share = a.where("split = 'test'").count() / a.count()
    assert abs(share - 0.2) <= 0.01


def test_ratings_mappings(spark, odd):
    r = P.order_ratings(spark, odd).join(P.decode_order_messages(spark, odd),
                                         ["partition_id", "msg_offset"])
    m = P.order_ratings_monotonic(spark, odd).withColumnRenamed("rating", "mono")
    joined = r.join(m.select("partition_id", "msg_offset", "mono"), ["partition_id", "msg_offset"])
    for row in joined.select("score", "rating", "mono").distinct().collect():
        s = row.score
        assert row.rating == (3 if s >= 8 else 2 if s <= 3 else 1)
        assert row.mono == (3 if s >= 8 else 1 if s <= 3 else 2)


def test_export_round_trip(spark, odd, tmp_path):
    from tiffin.sources.orders import read_order_json_lines
    lines = P.export_orders_json_lines(spark, odd, str(tmp_path))
    back = read_order_json_lines(spark, str(tmp_path / "orders"))
    original = P.decode_order_messages(spark, odd).drop("partition_id", "msg_offset", "arrival_ts")
    assert lines.count() == original.count()
    trunc = "date_trunc('second', ts) AS ts"
    assert rows(back.selectExpr(*[c for c in back.columns if c != "ts"], trunc)) == rows(
        original.selectExpr(*[c for c in original.columns if c != "ts"], trunc))
    assert math.isclose(P.publish_orders_to_topic(spark, odd, str(tmp_path / "t")).count(),
                        original.count())


def test_only_whole_json_objects_decode(spark):
    """Made-up values around one valid order."""
    good = ('{"user_id": 7, "restaurant_id": "8", "order_id": 9.0, "score": 1e0, "ts": null}')
    values = [good, "\n " + good + " \t", good + " junk", good + good, good + "}", good + "]", good + ",{}]", "[" + good + "]",
              good.replace("9.0", '"9.0000000000000000000001"'), good.replace('"8"', '"8\\n"'), good.replace("1e0", "5e-20"),
              good.replace('"', "'"), *(good.replace("null", word) for word in ("NaN", "+Infinity", "-INF"))]
    records = spark.createDataFrame([(0, k, None, v) for k, v in enumerate(values)], RECORD_SCHEMA)
    assert [r.msg_offset for r in order_io.decode_orders(records).collect()] == [0, 1]
    assert order_io.order_rejects(records).count() == len(values) - 2


def test_decoding_is_short_enough_to_be_compiled(spark):
    """The JVM only interprets methods of more than 8000 bytes."""
    records = spark.createDataFrame(EDGE[:1], RECORD_SCHEMA)
    for orders in (order_io.decode_orders(records), order_io.decode_json_lines(records.select("value"))):
        code = spark._jvm.PythonSQLUtils.explainString(orders._jdf.queryExecution(), "codegen")
        sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
        assert sizes and max(sizes) <= 8000


def test_history_ids_with_line_breaks_are_rejected(spark):
    ids = spark.createDataFrame([(" 7 ",), ("7\n",), ("+7",)], "t string")
    assert [r[0] for r in ids.select(trimmed_integer(F.col("t"))).collect()] == [7, None, 7]


def test_published_topic_decodes_to_the_same_orders(spark, odd, tmp_path):
    P.publish_orders_to_topic(spark, odd, str(tmp_path))
    fields = [F.col(c) if c != "ts" else F.date_trunc("second", "ts") for c in ORDER_FIELDS]
    back = order_io.valid_orders(file_topic_batch(spark, str(tmp_path / "orders")))
    assert rows(back.select(*fields)) == rows(P.decode_order_messages(spark, odd).select(*fields))


def test_merge_writes_rejects_and_appends_once(spark, odd, tmp_path):
    first = P.ingest_orders_dedup(spark, odd, str(tmp_path)).count()
    assert first > 0 and P.ingest_orders_dedup(spark, odd, str(tmp_path)).count() == 0
    assert rows(read_table_version(spark, str(tmp_path), "rejects")) == rows(P.order_message_rejects(spark, odd))


def test_audit_adds_up(spark, odd):
    total = P.order_topic_audit(spark, odd).groupBy().sum("records", "repeats", "rejects").first()
    assert total[0] + total[1] == len(_records(odd))
    assert total[2] == P.order_message_rejects(spark, odd).count()
    assert total[0] - total[2] == P.decode_order_messages(spark, odd).count()


def test_reasons_with_space_around_the_value(spark):
    """Made-up messages: only space may surround an object."""
    order = '{"user_id":1,"restaurant_id":2,"order_id":3,"score":4,"ts":"Jun 3, 2024, 1:22:39 PM"}'
    values = {order: None, f" \t{order}\r\n": None, f"{order} ": None, f"{order}x": "not a JSON object", f"[{order}]": "not a JSON object",
              f"{order},{order}": "not a JSON object", " \n": "empty value", "": "empty value", None: "null value", "{}": "user_id missing or null"}
    found = order_io.parse_order_values(spark.createDataFrame([(v,) for v in values], "value string")).collect()
    assert {r.value: r.reason for r in found} == values
    assert {str(r.ts) for r in found if r.reason is None} == {"2024-06-03 13:22:39"}
