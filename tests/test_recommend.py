"""Serving saved factors against numpy brute force; training invariants."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import duck, rows, sql_rows
from tiffin.operators import recommend as rec
from tiffin.plans import recommend as RC
from tiffin.plans.topic import decode_order_messages, split_ratings
from tiffin.sources.sinks import read_table_version


def _brute_top(d, version, k, by_user=True):
    uf = pd.read_parquet(os.path.join(d, "user_factors.parquet"))
    rf = pd.read_parquet(os.path.join(d, "restaurant_factors.parquet"))
    u = uf[uf.model_version == version].sort_values("user_id")
    r = rf[rf.model_version == version].sort_values("restaurant_id")
    um = np.vstack(u.features.to_numpy()).astype(np.float64)
    rm = np.vstack(r.features.to_numpy()).astype(np.float64)
    if by_user:
        scores, qids, cids = um @ rm.T, u.user_id.to_numpy(), r.restaurant_id.to_numpy()
    else:
        scores, qids, cids = rm @ um.T, r.restaurant_id.to_numpy(), u.user_id.to_numpy()
    return {q: list(cids[np.lexsort((cids, -scores[i]))[:k]]) for i, q in enumerate(qids)}


def test_newest_complete_model_skips_unfinished_save(spark, sf):
    row = RC.newest_complete_model(spark, sf).collect()
    assert [(r.model_version, r.rank) for r in row] == [(1717300000000, 20)]


def test_top20_matches_brute_force(spark, sf):
    expected = _brute_top(sf, 1717300000000, 20)
    got = {r.user_id: [x.restaurant_id for x in r.recommendations]
           for r in RC.recommend_top20_all_users(spark, sf).collect()}
    assert got == expected


def test_scoring_in_many_blocks_matches_brute_force(spark, sf):
    model = RC.served_model(spark, sf)
    small = rec.top_k_by_dot(spark, model.restaurants, model.users, 10, "restaurant_id", "user_id",
                             block_size=50)
    expected = _brute_top(sf, 1717300000000, 10, by_user=False)
    assert {r.restaurant_id: [x.user_id for x in r.recommendations]
            for r in small.collect()} == expected


def test_tied_candidates_rank_by_id_across_blocks(spark):
    queries = spark.createDataFrame([(1, [1.0, 0.0])], "user_id int, features array<float>")
    places = spark.createDataFrame([(i, [float(i % 3), 5.0]) for i in range(40)],
                                   "restaurant_id int, features array<float>")
    for size in (3, 100):
        row = rec.top_k_by_dot(spark, queries, places, 15, "user_id", "restaurant_id", block_size=size).first()
        assert [x.restaurant_id for x in row.recommendations] == [*range(2, 40, 3), 1, 4]
    nothing = rec.top_k_by_dot(spark, queries, places.limit(0), 15, "user_id", "restaurant_id")
    assert nothing.count() == 0


def test_copies_of_queries_never_pass_through_the_driver(spark):
    """A few queries with made-up factors look small enough to broadcast, their copies for every block are not."""
    few = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(30)], "restaurant_id int, features array<float>")
    users = spark.range(500).selectExpr("int(id) user_id", "array(float(id % 7), float(id % 5)) features")
    index = rec.CandidateIndex(spark, users, "user_id", block_size=50)
    found = index.top_k(few, 3, "restaurant_id", group_size=10)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r.restaurant_id: [x.user_id for x in r.recommendations] for r in found.collect()}[29] == [34, 69, 104]


def test_tasks_get_few_meetings_however_many_there_are(spark):
    """Made-up factors, so small that all 100 meetings would fit one task."""
    users = spark.range(500).selectExpr("int(id) user_id", "array(float(id % 7), float(id % 5)) features")
    index = rec.CandidateIndex(spark, users, "user_id", block_size=50)
    meetings = index.meetings(users.where("user_id < 100").selectExpr("user_id id", "features"), group_size=10)
    tasks = Counter(r[0] for r in meetings.select(F.spark_partition_id()).collect())
    assert sum(tasks.values()) == 100 and max(tasks.values()) <= 8


def test_close_scores_are_compared_in_double_precision():
    """Made-up factors whose products differ by less than single precision can tell."""
    rng = np.random.default_rng(5)
    queries = rng.normal(size=(9, 6)).astype(np.float32)
    places = np.tile(rng.normal(size=(3, 6)), (3000, 1)) + rng.normal(size=(9000, 6)) * 1e-6
    places, ids = places.astype(np.float32), rng.permutation(9000).astype(np.int32)
    exact = queries.astype(np.float64) @ places.astype(np.float64).T
    for k in (1, 20, 100):
        who, best, _ = rec._best(queries, ids, places, k)
        assert [list(best[who == i]) for i in range(9)] == [list(ids[np.lexsort((ids, -row))[:k]]) for row in exact]


def test_customers_of_every_restaurant_in_the_history(spark, sf):
    expected = _brute_top(sf, 1717300000000, 10, by_user=False)
    ids = {r.restaurant_id for r in RC.read_history_orders(spark, sf).select("restaurant_id").distinct().collect()}
    got = {r.restaurant_id: r.recommendations for r in RC.recommend_users(spark, sf).collect()}
    assert got == {i: ",".join(f"客户ID_{u}" for u in expected[i]) for i in ids & set(expected)}


def test_reports_and_per_order_forms(spark, sf):
    report = RC.recommend_restaurants(spark, sf)
    per_order = RC.recommend_restaurants_per_order(spark, sf)
    assert sorted(map(tuple, per_order.distinct().collect())) == sorted(map(tuple, report.collect()))
    expected = _brute_top(sf, 1717300000000, 10)
    for r in report.limit(50).collect():
        assert r.recommendations == ",".join(f"餐厅ID_{i}" for i in expected[r.user_id])
    hist = RC.read_history_orders(spark, sf)
    known = {r.user_id for r in report.collect()}
    n = hist.where(hist.user_id.isin(list(known))).count()
    assert per_order.count() == n


def test_reports_leave_no_ids_to_the_driver(spark):
    """Made-up tables, small enough to broadcast."""
    orders = spark.range(90).selectExpr("id % 30 user_id")
    users = spark.range(20).selectExpr("int(id) user_id", "array(float(id)) features")
    known = RC._factors_for(users, orders, "user_id")
    per_order = RC._per_order(users.selectExpr("user_id", "'餐厅ID_1' recommendations"), orders, "user_id")
    for df, n in ((known, 20), (per_order, 60)):
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()
        assert df.count() == n


def test_model_rmse_matches_numpy(spark, sf):
    preds = RC.held_out_predictions(spark, sf).toPandas()
    m = RC.model_rmse(spark, sf).first()
    assert m.n == len(preds)
    assert m.rmse == pytest.approx(np.sqrt(((preds.rating - preds.prediction) ** 2).mean()), rel=1e-5)
    gate = {r.model_version: r.accepted for r in RC.model_gate(spark, sf).collect()}
    assert set(gate) == {1717000000000, 1717300000000}


def test_training_file_keeps_the_split_of_the_ratings(spark, sf, tmp_path):
    columns = ["user_id", "restaurant_id", "rating", "split"]
    got = RC.training_ratings(spark, sf, str(tmp_path / "orders")).select(columns)
    assert rows(got) == rows(split_ratings(spark, sf).select(columns))


def test_training_file_takes_a_fraction_of_its_text(spark, sf, tmp_path):
    RC.training_ratings(spark, sf, str(tmp_path / "orders"))
    text = sum(len(line.value.encode()) for line in spark.read.text(str(tmp_path / "orders")).select("value").collect())
    assert 0 < sum(f.stat().st_size for f in tmp_path.rglob("part-*")) < text / 4


def test_newest_model_matches_sql(spark, odd):
    con = duck(odd, ["user_factors", "restaurant_factors"])
    assert rows(RC.newest_complete_model(spark, odd)) == sql_rows(con, RC.NEWEST_COMPLETE_MODEL_SQL)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_backtest_against_plain_counts(spark, request, which):
    tables = request.getfixturevalue(which)
    orders = decode_order_messages(spark, tables).select("arrival_ts", "user_id", "restaurant_id", "score").toPandas()
    got = {r.model_version: tuple(r)[1:] for r in RC.backtest_recommendations(spark, tables).collect()}
    assert sorted(got) == [1717000000000, 1717300000000]
    for version, found in got.items():
        best = _brute_top(tables, version, 10)
        later = orders[(orders.arrival_ts > pd.Timestamp(version, unit="ms")) & orders.user_id.isin(best)]
        advised = later[[place in best[user] for user, place in zip(later.user_id, later.restaurant_id)]]
        assert found[0] == len(later) and found[1] == pytest.approx(later.score.mean())
        assert abs(found[2] - len(advised)) <= max(5, 0.01 * len(advised))
        if found[2] == len(advised) > 0:
            assert found[3] == pytest.approx(advised.score.mean())


def test_new_users_get_the_favourites_of_their_city(spark, sf):
    places = pd.read_parquet(f"{sf}/user_places.parquet")
    known = set(map(str, _brute_top(sf, 1717300000000, 1)))
    history = RC.read_history_orders(spark, sf).where("restaurant_id <> 0").toPandas()
    best = {city: sorted(found.restaurant_id.value_counts().items(), key=lambda p: (-p[1], p[0]))[:10]
            for city, found in history.groupby("city_name")}
    expected = {u: ",".join(f"餐厅ID_{int(i)}" for i, _ in best[c]) for u, c in zip(places.user, places.city)
                if u not in known and c in best}
    assert expected and {r.user: r.recommendations for r in RC.recommend_to_new_users(spark, sf).collect()} == expected


def test_refreshed_model_serves_better_restaurants(spark, sf, tmp_path):
    got = RC.retrain_and_recommend(spark, sf, str(tmp_path / "models"), str(tmp_path / "reports")).toPandas()
    ratings = split_ratings(spark, sf).toPandas()
    history = RC.read_history_orders(spark, sf)
    trained = ratings[ratings.split == "train"]
    for side, column, prefix in (("user", "user_id", "餐厅ID_"), ("restaurant", "restaurant_id", "客户ID_")):
        lists = got[got.side == side].set_index("id").recommendations.str.replace(prefix, "").str.split(",")
        stored = {r[0] for r in history.select(column).distinct().collect()}
        assert set(lists.index) == stored & set(trained[column])
        assert all(len(set(ids)) == 10 for ids in lists)
        other = "restaurant_id" if side == "user" else "user_id"
        advised = [str(o) in lists.get(k, []) for k, o in zip(ratings[column], ratings[other])]
        assert ratings[advised].rating.mean() > ratings.rating.mean()
    per_order = read_table_version(spark, str(tmp_path / "reports"), "Batch_recommendations_for_user")
    assert per_order.select("user_id").distinct().count() == (got.side == "user").sum()
