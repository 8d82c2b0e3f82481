"""Explicit-feedback ALS: a reproducible split, fitting, storage, scoring and top-k lists.

The split is a hash of ``seed:userId:movieId`` rather than ``randomSplit``:
``randomSplit`` depends on partitioning and row order, so a second job could
not rebuild the same test set. With the hash every row of a (user, movie)
pair falls on the same side in every run.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.ranking import numbered
from reelstats.recommend.matches import best_matches
from reelstats.session import stored, work_root
from reelstats.sources import versions

SPLIT_SEED = 42
TRAIN_SHARE = 0.8
RANK = 12
MAX_ITER = 10
REG_PARAM = 0.1
ALS_SEED = 42
#: Iterations between checkpoints. Each one frees the shuffle files before it, the last iteration's included.
CHECKPOINT_INTERVAL = 3


def test_side_threshold(train_share: float = TRAIN_SHARE) -> str:
    """Lowest 4-hex-digit MD5 prefix on the test side: ``ceil(train_share * 65536)`` in hex."""
    return f"{math.ceil(train_share * 65536):04x}"


def split_ratings(clean: DataFrame, seed: int = SPLIT_SEED, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Add ``is_test``: the MD5 of ``seed:userId:movieId`` starts at or above the threshold."""
    key = F.concat_ws(":", F.lit(str(seed)), F.col("userId").cast("string"), F.col("movieId").cast("string"))
    return clean.withColumn("is_test", F.substring(F.md5(key), 1, 4) >= F.lit(test_side_threshold(train_share)))


def train_side(split: DataFrame) -> DataFrame:
    return split.where(~F.col("is_test")).drop("is_test")


def test_side(split: DataFrame) -> DataFrame:
    return split.where(F.col("is_test")).drop("is_test")


@dataclass(frozen=True)
class RatingModel:
    """A fitted ALS model and the ids behind its numbers.

    ALS takes 32-bit ids only, so it sees each user and movie by its rank among the trained ones.
    """

    als: ALSModel
    users: DataFrame  # userId, user
    movies: DataFrame  # movieId, movie


def _numbered(ratings: DataFrame, column: str, number: str) -> DataFrame:
    """``column`` and ``number``, the rank (from 0) of each distinct id."""
    ids = ratings.select(column).where(F.col(column).isNotNull()).distinct()
    return numbered(ids, [column], number).withColumn(number, F.col(number).cast("int"))


def train_als(
    train: DataFrame,
    rank: int = RANK,
    max_iter: int = MAX_ITER,
    reg: float = REG_PARAM,
    seed: int = ALS_SEED,
    num_blocks: int | None = None,
) -> RatingModel:
    """Fit explicit-feedback ALS; pairs with an unseen user or movie are not scored.

    The session's checkpoint directory is made sure of first, so ALS cuts its
    lineage every few iterations, frees the shuffle files behind it, and a lost executor does
    not replay the whole fit.
    """
    work_root(train.sparkSession)
    als = ALS(
        userCol="user",
        itemCol="movie",
        ratingCol="rating",
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        seed=seed,
        coldStartStrategy="drop",
        implicitPrefs=False,
        checkpointInterval=CHECKPOINT_INTERVAL,
    )
    # A block is one task's share of the ratings, so a larger cluster gets more and smaller ones.
    num_blocks = num_blocks or max(10, train.sparkSession.sparkContext.defaultParallelism)
    als = als.setNumUserBlocks(num_blocks).setNumItemBlocks(num_blocks)
    # Both are read several times; cleaning, splitting and joining again would take longer than reading them.
    train = stored(train.select("userId", "movieId", "rating"), "train-ratings")
    users, movies = _numbered(train, "userId", "user"), _numbered(train, "movieId", "movie")
    ratings = train.join(users, "userId").join(movies, "movieId").select("user", "movie", "rating")
    return RatingModel(als.fit(stored(ratings, "numbered-ratings")), users, movies)


def save_model(model: RatingModel, path: str) -> None:
    """Store the model, replacing any model at ``path`` in one step once all of it is written."""

    def write(folder: str) -> None:
        model.als.write().save(f"{folder}/als")
        model.users.write.parquet(f"{folder}/users")
        model.movies.write.parquet(f"{folder}/movies")

    versions.publish(model.users.sparkSession, path, write)


def load_model(path: str) -> RatingModel:
    """Load the model stored last; a missing or half-written model is an error, never an empty result."""
    spark = SparkSession.active()
    folder = versions.current(spark, path)
    return RatingModel(
        ALSModel.load(f"{folder}/als"), spark.read.parquet(f"{folder}/users"), spark.read.parquet(f"{folder}/movies")
    )


def model_factors(model: RatingModel) -> DataFrame:
    """``kind, id, features``: one row per trained user ('user') and movie ('item')."""
    users = model.als.userFactors.join(model.users, F.col("id") == F.col("user"))
    items = model.als.itemFactors.join(model.movies, F.col("id") == F.col("movie"))
    return users.select(F.lit("user").alias("kind"), F.col("userId").alias("id"), "features").unionByName(
        items.select(F.lit("item").alias("kind"), F.col("movieId").alias("id"), "features")
    )


def predict(model: RatingModel, pairs: DataFrame) -> DataFrame:
    """Score ``pairs``; rows whose user or movie the model has not seen are dropped."""
    known = pairs.join(model.users, "userId").join(model.movies, "movieId")
    scored = model.als.transform(known).where(F.col("prediction").isNotNull() & ~F.isnan("prediction"))
    return scored.select(*pairs.columns, "prediction")


def predict_all(model: RatingModel, pairs: DataFrame) -> DataFrame:
    """Every row of ``pairs`` with its ``prediction``, null where the user or movie is unknown."""
    numbered = pairs.join(model.users, "userId", "left").join(model.movies, "movieId", "left")
    # The model takes no nulls; ranks start at 0, so -1 is unknown to it.
    numbered = numbered.fillna(-1, ["user", "movie"])
    scored = model.als.copy({model.als.coldStartStrategy: "nan"}).transform(numbered)
    return scored.select(*pairs.columns, F.when(~F.isnan("prediction"), F.col("prediction")).alias("prediction"))


def rmse(predictions: DataFrame) -> DataFrame:
    """``rmse, scored_rows`` over scored rows; rmse is null when nothing was scored."""
    err = F.col("prediction").cast("double") - F.col("rating").cast("double")
    return predictions.agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.count("*").alias("scored_rows"))


def score_summary(model: RatingModel, test: DataFrame) -> DataFrame:
    """``test_rows, scored_rows, rmse`` in one pass over ``test``; rows that cannot be scored count as test rows."""
    err = F.col("prediction").cast("double") - F.col("rating").cast("double")
    return predict_all(model, test).agg(
        F.count("*").alias("test_rows"), F.count(err).alias("scored_rows"), F.sqrt(F.avg(err * err)).alias("rmse")
    )


def _ranked(model: RatingModel, users: DataFrame, k: int) -> DataFrame:
    """``userId, rank, movieId, score`` (rank 1 is the best) for each of the model's ``users`` (``userId, user``)."""
    asking = model.als.userFactors.join(users, F.col("id") == F.col("user"))
    asking = asking.select(F.col("userId").alias("id"), F.col("features").alias("vector"), F.lit(None).cast("array<long>").alias("without"))
    movies = model.als.itemFactors.join(model.movies, F.col("id") == F.col("movie"))
    best = best_matches(asking, movies.select(F.col("movieId").alias("id"), F.col("features").alias("vector")), k)
    return best.select(
        F.col("id").alias("userId"), "rank", F.col("match").alias("movieId"), F.col("value").cast("float").alias("score")
    )


def ranked_for_all(model: RatingModel, k: int = 10) -> DataFrame:
    """Top ``k`` movies for every trained user: ``userId, rank, movieId, score``."""
    return _ranked(model, model.users, k)


def recommend_all(model: RatingModel, k: int = 10) -> DataFrame:
    """Top ``k`` movies for every trained user: ``userId, recommendations`` (best first)."""
    listed = F.array_sort(F.collect_list(F.struct("rank", "movieId", "score")))
    best_first = F.transform(listed, lambda x: F.struct(x["movieId"].alias("movieId"), x["score"].alias("rating")))
    return ranked_for_all(model, k).groupBy("userId").agg(best_first.alias("recommendations"))


def recommend_for(model: RatingModel, users: DataFrame, k: int = 7) -> DataFrame:
    """Top ``k`` for the distinct non-null users of ``users``; users the model never saw get no row."""
    return _ranked(model, users.select("userId").distinct().join(model.users, "userId"), k)


def taste_recovery(
    ratings: DataFrame, user_groups: DataFrame, movie_groups: DataFrame, k: int = 10, seed: int = SPLIT_SEED
) -> DataFrame:
    """Quality check on ratings with planted taste groups.

    ``ratings`` holds ``userId, movieId, rating``; ``user_groups`` and
    ``movie_groups`` map ids to a ``grp``. Returns ``test_rows, test_std,
    test_rmse, group_share``: the hold-out size and spread, the model's
    hold-out RMSE, and the share of top-``k`` recommendations whose movie is in
    the user's own group.
    """
    split = split_ratings(ratings, seed)
    model = train_als(train_side(split))
    scored = predict_all(model, test_side(split))
    err = F.col("prediction").cast("double") - F.col("rating").cast("double")
    recs = ranked_for_all(model, k)
    in_group = (
        recs.join(user_groups.withColumnRenamed("grp", "ugrp"), "userId")
        .join(movie_groups.withColumnRenamed("grp", "mgrp"), "movieId")
        .agg(F.avg((F.col("ugrp") == F.col("mgrp")).cast("double")).alias("group_share"))
    )
    return scored.agg(
        F.count("*").alias("test_rows"),
        F.stddev_pop("rating").alias("test_std"),
        F.sqrt(F.avg(err * err)).alias("test_rmse"),
    ).select("test_rows", "test_std", "test_rmse", in_group.select("group_share").scalar().alias("group_share"))
