"""Recommendation jobs: serve saved factors, score them, train new models.

Saved models are the ``user_factors`` and ``restaurant_factors`` tables of
a folder (see :mod:`tiffin.operators.recommend`).  Training writes new
versions in the same layout under its own model root.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.functions.lists import CUSTOMER_PREFIX, RESTAURANT_PREFIX, prefixed_id_list
from tiffin.functions.ratings import score_rating
from tiffin.operators import recommend as rec
from tiffin.operators import training as tr
from tiffin.operators.rankings import top_by_count
from tiffin.operators.replicate import repeat_rows
from tiffin.plans.reports import read_history_orders
from tiffin.plans.topic import decode_order_messages, order_ratings
from tiffin.schemas import RECORD_KEY
from tiffin.session import scratch_dir, shared_dir
from tiffin.sources import orders as order_io
from tiffin.sources.sinks import replace_table
from tiffin.sources.tables import read_table

log = logging.getLogger(__name__)


def _factors_for(factors: DataFrame, asked: DataFrame, key: str) -> DataFrame:
    """Factors of the IDs in ``asked``, joined without a broadcast: the driver would have to hold all IDs."""
    ids = asked.select(F.col(key).try_cast("int").alias(key)).distinct()
    return factors.join(ids.hint("merge"), key, "left_semi")


class Model:
    """One complete saved version: its number and the two factor tables."""

    def __init__(self, spark: SparkSession, user_factors: DataFrame,
                 restaurant_factors: DataFrame, version: int | None = None):
        self.spark = spark
        self.version = rec.choose_version(user_factors, restaurant_factors, version)
        self.users = rec.factors_of(user_factors, self.version, "user_id")
        self.restaurants = rec.factors_of(restaurant_factors, self.version, "restaurant_id")

    def restaurants_for(self, users: DataFrame, k: int) -> DataFrame:
        """Top k restaurants for the given users (column user_id) known to the model."""
        known = _factors_for(self.users, users, "user_id")
        return rec.top_k_by_dot(self.spark, known, self.restaurants, k, "user_id", "restaurant_id")

    def users_for(self, restaurants: DataFrame, k: int) -> DataFrame:
        """Top k users for the given restaurants (column restaurant_id) known to the model."""
        known = _factors_for(self.restaurants, restaurants, "restaurant_id")
        return rec.top_k_by_dot(self.spark, known, self.users, k, "restaurant_id", "user_id")

    def restaurants_for_all(self, k: int) -> DataFrame:
        return rec.top_k_by_dot(self.spark, self.users, self.restaurants, k, "user_id",
                                "restaurant_id")

    def users_for_all(self, k: int) -> DataFrame:
        return rec.top_k_by_dot(self.spark, self.restaurants, self.users, k, "restaurant_id",
                                "user_id")


def served_model(spark: SparkSession, tables_dir: str, version: int | None = None) -> Model:
    """The named or newest complete model saved in a folder of tables."""
    return Model(spark, read_table(spark, tables_dir, "user_factors"),
                 read_table(spark, tables_dir, "restaurant_factors"), version)


def newest_complete_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest version with both user and restaurant factors, with its size."""
    return rec.newest_complete_version(read_table(spark, tables_dir, "user_factors"),
                                       read_table(spark, tables_dir, "restaurant_factors")).select(
        "model_version", "rank", "users", "restaurants")


def recommend_top20_all_users(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k best restaurants for every user of the served model."""
    return served_model(spark, tables_dir).restaurants_for_all(k)


def recommend_top10_all_restaurants(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most likely customers for every restaurant of the served model."""
    return served_model(spark, tables_dir).users_for_all(k)


# --- batch reports over the history ----------------------------------------------

def _user_report(model: Model, orders: DataFrame, k: int) -> DataFrame:
    lists = model.restaurants_for(orders.where(F.col("user_id").isNotNull()), k)
    return lists.select("user_id", prefixed_id_list(
        F.col("recommendations"), "restaurant_id", RESTAURANT_PREFIX).alias("recommendations"))


def _restaurant_report(model: Model, orders: DataFrame, k: int) -> DataFrame:
    lists = model.users_for(orders.where(F.col("restaurant_id").isNotNull()), k)
    return lists.select("restaurant_id", prefixed_id_list(
        F.col("recommendations"), "user_id", CUSTOMER_PREFIX).alias("recommendations"))


def _per_order(report: DataFrame, orders: DataFrame, key: str) -> DataFrame:
    """The report repeated once per stored order of its key.

    Orders are counted per key first (map-side), the count is attached to the
    one report row per key, and copies are generated in bounded chunks, so a
    busy restaurant does not pile its orders into one join task.  Nothing is
    broadcast, so the driver never holds the report or the counts.
    """
    counts = (orders.where(F.col(key).isNotNull())
              .select(F.col(key).try_cast("int").alias(key))
              .groupBy(key).agg(F.count(F.lit(1)).alias("_n")))
    return repeat_rows(report.join(counts.hint("merge"), key, "inner"), "_n")


def recommend_restaurants(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """10 recommended restaurants for every user in the history, as a prefixed ID list."""
    return _user_report(served_model(spark, tables_dir), read_history_orders(spark, tables_dir), k)


def recommend_users(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """10 likely customers for every restaurant in the history, as a prefixed ID list."""
    return _restaurant_report(served_model(spark, tables_dir),
                              read_history_orders(spark, tables_dir), k)


def recommend_restaurants_per_order(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The user report repeated for each of the user's stored orders."""
    orders = read_history_orders(spark, tables_dir)
    return _per_order(_user_report(served_model(spark, tables_dir), orders, k), orders, "user_id")


def recommend_users_per_order(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The restaurant report repeated for each of the restaurant's stored orders."""
    orders = read_history_orders(spark, tables_dir)
    return _per_order(_restaurant_report(served_model(spark, tables_dir), orders, k), orders,
                      "restaurant_id")


def batch_recommendations(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          version: int | None = None, k: int = 10) -> DataFrame:
    """Nightly recommendation job: both reports from one history read and one model.

    The per-order tables are replaced under ``out_dir``; returns the union of
    the two reports as (side, id, recommendations).
    """
    out_dir = out_dir or scratch_dir(spark, "batch_recommendations")
    return store_reports(served_model(spark, tables_dir, version), read_history_orders(spark, tables_dir), out_dir, k)


def store_reports(model: Model, history: DataFrame, out_dir: str, k: int = 10) -> DataFrame:
    """Build both reports with one model, replace the per-order tables and return the reports' union."""
    orders = history.select("user_id", "restaurant_id").checkpoint()
    users = _user_report(model, orders, k).checkpoint()
    restaurants = _restaurant_report(model, orders, k).checkpoint()
    replace_table(_per_order(users, orders, "user_id"), out_dir, "Batch_recommendations_for_user")
    replace_table(_per_order(restaurants, orders, "restaurant_id"), out_dir,
                  "Batch_recommendations_for_restaurant")
    return (users.select(F.lit("user").alias("side"), F.col("user_id").alias("id"),
                         "recommendations")
            .unionByName(restaurants.select(F.lit("restaurant").alias("side"),
                                            F.col("restaurant_id").alias("id"),
                                            "recommendations")))


def recommend_to_new_users(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For users the served model doesn't know, the k restaurants with the most orders in their city.

    City names must agree exactly.  Users of a city without orders get no row.
    """
    known = served_model(spark, tables_dir).users.select(F.col("user_id").cast("string").alias("user"))
    new = read_table(spark, tables_dir, "user_places").select("user", "city").join(known, "user", "left_anti")
    orders = read_history_orders(spark, tables_dir).where("restaurant_id <> 0 and city_name is not null")
    popular = top_by_count(orders, "restaurant_id", k, "orders", by=["city_name"], position="position")
    lists = popular.groupBy(F.col("city_name").alias("city")).agg(
        F.sort_array(F.collect_list(F.struct("position", "restaurant_id"))).alias("popular"))
    return new.join(lists, "city").select("user", prefixed_id_list(
        F.col("popular"), "restaurant_id", RESTAURANT_PREFIX).alias("recommendations"))


# --- scoring saved models ------------------------------------------------------------

def held_out_predictions(spark: SparkSession, tables_dir: str,
                         version: int | None = None) -> DataFrame:
    """Predicted ratings for order ratings whose user and restaurant the model knows."""
    model = served_model(spark, tables_dir, version)
    preds = rec.predict(order_ratings(spark, tables_dir), model.users, model.restaurants)
    return preds.select("partition_id", "msg_offset", "user_id", "restaurant_id", "rating",
                        "prediction")


def _error_stats(preds: DataFrame, by: list[str]) -> DataFrame:
    err = F.pow(F.col("rating") - F.col("prediction"), 2)
    return preds.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err)).alias("rmse"),
        F.avg("rating").cast("double").alias("mean_rating"),
        F.stddev_pop("rating").cast("double").alias("mean_rmse"))


def model_rmse(spark: SparkSession, tables_dir: str, version: int | None = None) -> DataFrame:
    """RMSE of a saved model on every rating it can score, beside the mean predictor's.

    The mean predictor's RMSE over the same rows is the population standard
    deviation of the ratings.
    """
    model = served_model(spark, tables_dir, version)
    preds = held_out_predictions(spark, tables_dir, model.version)
    stats = _error_stats(preds, []).checkpoint()
    if stats.first()["n"] == 0:
        raise ValueError(f"model {model.version} cannot score any order rating")
    return stats.select(F.lit(model.version).cast("bigint").alias("model_version"), "n", "rmse",
                        "mean_rating", "mean_rmse")


def model_gate(spark: SparkSession, tables_dir: str, gate: float = tr.RMSE_GATE) -> DataFrame:
    """Every complete saved model scored on the order ratings, with the gate verdict."""
    uf = read_table(spark, tables_dir, "user_factors")
    rf = read_table(spark, tables_dir, "restaurant_factors")
    complete = rec.model_versions(uf, rf).select("model_version")
    users = uf.join(complete, "model_version", "left_semi").select(
        "model_version", "user_id", F.col("features").alias("_uf"))
    restaurants = rf.join(complete, "model_version", "left_semi").select(
        "model_version", "restaurant_id", F.col("features").alias("_rf"))
    ratings = order_ratings(spark, tables_dir).select(
        F.col("user_id").try_cast("int").alias("user_id"),
        F.col("restaurant_id").try_cast("int").alias("restaurant_id"), "rating")
    preds = (rec.join_restaurants(ratings.join(users, "user_id"), restaurants, ["model_version", "restaurant_id"])
             .withColumn("prediction", rec.dot(F.col("_uf"), F.col("_rf")).cast("float")))
    stats = _error_stats(preds, ["model_version"])
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    accepted = (n > 0) & F.coalesce(F.col("rmse") <= F.lit(gate), F.lit(False))
    return complete.join(stats, "model_version", "left").select(
        "model_version", n.alias("n"), "rmse", accepted.alias("accepted"))


def _backtest(spark: SparkSession, orders: DataFrame, model: Model, k: int) -> DataFrame:
    """One row: orders placed after the model was saved, all and recommended ones, with mean scores."""
    saved = F.timestamp_millis(F.lit(model.version))
    counts = (orders.where(F.col("arrival_ts") > saved)
              .groupBy(F.col("user_id").try_cast("int").alias("user_id"), F.col("restaurant_id").try_cast("int").alias("restaurant_id"))
              .agg(F.count("*").alias("n"), F.sum("score").alias("total"))
              .join(model.users.select("user_id"), "user_id", "left_semi").checkpoint())
    advised = model.restaurants_for(counts.select("user_id"), k).select(
        "user_id", F.explode("recommendations.restaurant_id").alias("restaurant_id"), F.lit(True).alias("advised"))
    found = counts.join(advised, ["user_id", "restaurant_id"], "left")
    n, total = (F.when(F.col("advised"), F.col(c)) for c in ("n", "total"))
    return found.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("orders"), (F.sum("total") / F.sum("n")).alias("avg_score"),
        F.coalesce(F.sum(n), F.lit(0)).alias("recommended_orders"),
        (F.sum(total) / F.sum(n)).alias("recommended_avg_score")).select(
        F.lit(model.version).cast("bigint").alias("model_version"), "*")


def backtest_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Every complete saved model against the orders placed after it was saved.

    If the mean score of orders at restaurants the model recommends is above that of all
    orders by users it knows, its lists are worth following.
    """
    shared_dir(spark)
    users, restaurants = (read_table(spark, tables_dir, name) for name in ("user_factors", "restaurant_factors"))
    orders = decode_order_messages(spark, tables_dir).select("arrival_ts", "user_id", "restaurant_id", "score").checkpoint()
    versions = [row[0] for row in rec.model_versions(users, restaurants).select("model_version").orderBy("model_version").collect()]
    rows = [_backtest(spark, orders, Model(spark, users, restaurants, version), k) for version in versions]
    if not rows:
        raise rec.NoCompleteModel("no saved recommender model has both user and restaurant factors")
    return reduce(DataFrame.unionByName, rows)


# --- training ----------------------------------------------------------------------

def training_ratings(spark: SparkSession, tables_dir: str, path: str, seed: int = 11) -> DataFrame:
    """Ratings of the topic's orders, tagged 'train' or 'test' like those of ``split_ratings``.

    The orders are written under ``path`` as compressed JSON lines, the training file,
    with one folder for each side of the split, and read back from there.
    """
    orders = tr.hash_split(decode_order_messages(spark, tables_dir), RECORD_KEY, seed=seed)
    order_io.write_order_json_lines(orders, path, folders=["split"], compression="gzip")
    return order_io.read_order_json_lines(spark, path, folders=["split"]).select(
        "user_id", "restaurant_id", score_rating(F.col("score")).alias("rating"), "split")


def _fit_and_score(ratings: DataFrame, preset: tr.Preset, seed: int):
    """Fit and evaluate one preset; ``ratings`` is read several times, so it should be checkpointed."""
    tr.check_ids(ratings)
    train = ratings.where(F.col("split") == "train")
    test = ratings.where(F.col("split") == "test")
    train_stats = train.agg(F.count(F.lit(1)), F.avg("rating")).first()
    n_train, train_mean = int(train_stats[0]), float(train_stats[1] or 0.0)
    model = tr.fit_als(train, preset, seed)
    evaluation = tr.evaluate(tr.held_out_scores(model, test), train_mean)
    return model, evaluation, n_train


def train_recommender(spark: SparkSession, tables_dir: str, model_root: str | None = None,
                      preset: tr.Preset = tr.STREAM_PRESET, seed: int = 11) -> DataFrame:
    """Train on the topic's orders, score on held-out ratings, publish if it passes.

    Valid orders are exported as JSON lines and read back as the training
    file; the model is saved under ``model_root/<epoch ms>`` (and appended to
    the factor tables there) only when rmse <= 1.5 on a non-empty test set.
    """
    model_root = model_root or scratch_dir(spark, f"als_model_{preset.name}")
    ratings = training_ratings(spark, tables_dir, scratch_dir(spark, "training_input"), seed).checkpoint()
    model, ev, n_train = _fit_and_score(ratings, preset, seed)
    published = tr.passes_gate(ev)
    version = tr.save_factors(model, model_root) if published else None
    log.info("preset %s: rmse %s, mean predictor %s, %d test rows, published %s",
             preset.name, ev.rmse, ev.mean_rmse, ev.n_test, published)
    row = [(version, preset.rank, ev.rmse, ev.mean_rmse, n_train, ev.n_test, published)]
    return spark.createDataFrame(row, "model_version bigint, rank int, rmse double, "
                                      "mean_rmse double, n_train bigint, n_test bigint, "
                                      "published boolean")


def train_recommender_batch_preset(spark: SparkSession, tables_dir: str,
                                   model_root: str | None = None, seed: int = 11) -> DataFrame:
    """Train, gate and publish with the batch preset (rank 50)."""
    return train_recommender(spark, tables_dir, model_root, tr.BATCH_PRESET, seed)


def compare_recommender_presets(spark: SparkSession, tables_dir: str, seed: int = 11) -> DataFrame:
    """Both presets fitted on one split and scored on the same test rows."""
    ratings = training_ratings(spark, tables_dir, scratch_dir(spark, "compare_presets"), seed).checkpoint()
    rows = []
    for preset in (tr.STREAM_PRESET, tr.BATCH_PRESET):
        _, ev, _ = _fit_and_score(ratings, preset, seed)
        rows.append((preset.name, preset.rank, preset.max_iter, preset.reg_param, ev.rmse,
                     ev.mean_rmse, ev.n_test))
    return spark.createDataFrame(rows, "preset string, rank int, max_iter int, reg_param double, "
                                       "rmse double, mean_rmse double, n_test bigint")


def retrain_and_recommend(spark: SparkSession, tables_dir: str, model_root: str | None = None,
                          out_dir: str | None = None, seed: int = 11, k: int = 10) -> DataFrame:
    """Refresh the recommender: train, save if it passes the gate, serve both reports from the saved copy.

    A model that fails the gate ends the job before anything is saved or replaced, so
    the reports of the last good model stay.
    """
    model_root = model_root or scratch_dir(spark, "refreshed_model")
    trained = train_recommender_batch_preset(spark, tables_dir, model_root, seed).first()
    if not trained["published"]:
        raise RuntimeError(f"the new recommender failed the gate: error {trained['rmse']} on {trained['n_test']} "
                           f"held-out ratings, at most {tr.RMSE_GATE} is allowed; the stored reports were left as they are")
    model = Model(spark, spark.read.parquet(f"{model_root}/user_factors"),
                  spark.read.parquet(f"{model_root}/restaurant_factors"), trained["model_version"])
    return store_reports(model, read_history_orders(spark, tables_dir),
                         out_dir or scratch_dir(spark, "batch_recommendations"), k)


NEWEST_COMPLETE_MODEL_SQL = """
WITH u AS (SELECT model_version, CAST(max(len(features)) AS INTEGER) AS rank, count(*) AS users
           FROM user_factors GROUP BY model_version),
r AS (SELECT model_version, count(*) AS restaurants FROM restaurant_factors GROUP BY model_version)
SELECT u.model_version, rank, users, restaurants FROM u JOIN r USING (model_version)
ORDER BY u.model_version DESC LIMIT 1"""
