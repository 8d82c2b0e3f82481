"""Recommendation jobs: split, fit, store, score and recommend.

Training rows are the cleaned ratings; the test side is rebuilt from the same
hash split by any later job, so evaluation never scores training rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators import cleaning
from reelstats.plans import history
from reelstats.recommend import als, evaluation, newcomers, serving
from reelstats.session import run_dir, work_root
from reelstats.sources import csv_files, tables


def model_path_for(spark: SparkSession, base: str, job: str = "train_recommender") -> str:
    """Where ``job`` keeps its model of the tables under ``base``: the same place in every run."""
    return f"{work_root(spark)}/models/{job}-{hashlib.sha256(base.rstrip('/').encode()).hexdigest()[:16]}"


def _split(spark: SparkSession, base: str) -> DataFrame:
    return als.split_ratings(cleaning.clean_ratings(tables.ratings(spark, base)))


def _fit(spark: SparkSession, base: str) -> tuple[DataFrame, als.RatingModel]:
    split = _split(spark, base)
    return split, als.train_als(als.train_side(split))


def train_test_split(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned ratings with ``is_test`` from the seeded MD5 split (80/20)."""
    return _split(spark, base)


def train_als_model(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Fit on the train side, store the model (overwriting), return its user and item factors."""
    _, model = _fit(spark, base)
    als.save_model(model, f"{out}/model" if out else model_path_for(spark, base, "train_als_model"))
    return als.model_factors(model)


def als_model_roundtrip(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Fit, store, reload; predictions of the reloaded model for the scorable test rows."""
    out = out or run_dir(spark, "als_model_roundtrip")
    split, model = _fit(spark, base)
    als.save_model(model, f"{out}/model")
    loaded = als.load_model(f"{out}/model")
    return als.predict(loaded, als.test_side(split)).select("userId", "movieId", "prediction")


def als_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Scores for test rows whose user and movie both occur in training."""
    split, model = _fit(spark, base)
    return als.predict(model, als.test_side(split)).select("userId", "movieId", "rating", "prediction")


def als_rmse(spark: SparkSession, base: str) -> DataFrame:
    """Hold-out RMSE over the scorable test rows, and their number."""
    split, model = _fit(spark, base)
    return als.rmse(als.predict(model, als.test_side(split)))


def als_recommend_all(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Top ``k`` movies for every trained user."""
    _, model = _fit(spark, base)
    return als.recommend_all(model, k)


def als_recommend_users(spark: SparkSession, base: str, k: int = 7) -> DataFrame:
    """Top ``k`` for each user who asked; unknown users get no row."""
    _, model = _fit(spark, base)
    return als.recommend_for(model, tables.recommend_requests(spark, base), k)


def fit_and_recommend(spark: SparkSession, clean: DataFrame, out: str, k: int = 10, model_path: str | None = None) -> DataFrame:
    """Split, fit on the train side, store the model at ``model_path`` (``out/model``) and write ``k`` per user.

    Fails when the model produces no recommendation.
    """
    model = als.train_als(als.train_side(als.split_ratings(clean)))
    als.save_model(model, model_path or f"{out}/model")
    als.ranked_for_all(model, k).write.mode("overwrite").parquet(f"{out}/recommendations")
    recs = spark.read.parquet(f"{out}/recommendations")
    if recs.isEmpty():
        raise RuntimeError("the recommender produced no recommendation")
    return recs


def train_recommender(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Clean, split, fit, store the model and recommend ten movies to every trained user.

    Without ``out`` the model replaces the one that ``evaluate_recommender`` loads for these tables.
    """
    model_path = None if out else model_path_for(spark, base)
    out = out or run_dir(spark, "train_recommender")
    return fit_and_recommend(spark, cleaning.clean_ratings(tables.ratings(spark, base)), out, model_path=model_path)


def score_stored_model(spark: SparkSession, clean: DataFrame, model_path: str) -> DataFrame:
    """``test_rows, scored_rows, rmse`` of a stored model on the rebuilt test side."""
    model = als.load_model(model_path)
    return als.score_summary(model, als.test_side(als.split_ratings(clean)))


def evaluate_recommender(spark: SparkSession, base: str, model_path: str | None = None, out: str | None = None) -> DataFrame:
    """Reload the stored model, rebuild the test split, report hold-out RMSE and write
    seven recommendations per requested known user.

    Without ``model_path`` that is the model ``train_recommender`` stored last for
    these tables. A missing model is an error.
    """
    out = out or run_dir(spark, "evaluate_recommender")
    clean = cleaning.clean_ratings(tables.ratings(spark, base))
    model_path = model_path or model_path_for(spark, base)
    summary = score_stored_model(spark, clean, model_path)
    als.recommend_for(als.load_model(model_path), tables.recommend_requests(spark, base), 7).write.mode("overwrite").parquet(
        f"{out}/requested_recommendations"
    )
    return summary


def similar_movies(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` movies closest in learned taste to each trained movie."""
    _, model = _fit(spark, base)
    return serving.similar_movies(model, k)


def answer_recommend_requests(spark: SparkSession, base: str, model_path: str | None = None, k: int = 7) -> DataFrame:
    """``k`` titled movies that the user has not rated for every request, popular ones for unknown users.

    Uses the model that ``train_recommender`` stored last for these tables; a missing model is an error.
    """
    model = als.load_model(model_path or model_path_for(spark, base))
    requests, ratings = tables.recommend_requests(spark, base), tables.read_table(spark, base, "ratings", ["userId", "movieId"])
    return serving.answer_requests(model, requests, ratings, tables.movies(spark, base), als.train_side(_split(spark, base)), k)


def refresh_recommender(spark: SparkSession, base: str, model_path: str | None = None, serving_path: str | None = None) -> DataFrame:
    """Retrain with newly arrived ratings and put the new model into service unless it predicts worse.

    The old model is the one that ``train_recommender`` stored last for these tables, which stays as it
    is; a missing model is an error. The model in service is kept apart, at ``serving_path``.
    """
    old = als.load_model(model_path or model_path_for(spark, base))
    new = csv_files.parse_rating_lines(tables.rating_lines(spark, base)).where("valid").select("userId", "movieId", "rating")
    stored = cleaning.clean_ratings(tables.ratings(spark, base))
    return serving.refresh_model(old, stored, new, serving_path or model_path_for(spark, base, "serving"))


def recommend_new_users(spark: SparkSession, base: str, model_path: str | None = None, k: int = 10) -> DataFrame:
    """``k`` movies for each user of the merged history whom the stored model does not know.

    The model is the one that ``train_recommender`` stored last for these tables, which stays as it is; a
    missing model is an error.
    """
    model = als.load_model(model_path or model_path_for(spark, base))
    return newcomers.recommend_newcomers(model, history.merge_all_ratings(spark, base), k)


def tune_recommender(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Compare settings on held-out training rows, and keep a model with the best ones.

    That model is fitted on the whole train side and stored apart from the one of ``train_recommender``;
    its error on the untouched test side is written to ``test_error``.
    """
    split = _split(spark, base)
    report = evaluation.compare_settings(als.train_side(split))
    best = report.where("best").first()
    model = als.train_als(als.train_side(split), rank=best["rank"], reg=best["reg"])
    als.save_model(model, f"{out}/model" if out else model_path_for(spark, base, "tune_recommender"))
    error = als.score_summary(model, als.test_side(split))
    error.write.mode("overwrite").parquet(f"{out or run_dir(spark, 'tune_recommender')}/test_error")
    return report


def evaluate_recommendation_lists(spark: SparkSession, base: str, model_path: str | None = None, k: int = 10) -> DataFrame:
    """How often the stored model's lists hold movies that users came to like, beside lists of popular movies.

    Uses the model that ``train_recommender`` stored last for these tables; a missing model is an error.
    """
    model = als.load_model(model_path or model_path_for(spark, base))
    split = _split(spark, base)
    return evaluation.judge_lists(model, als.train_side(split), als.test_side(split), k)
