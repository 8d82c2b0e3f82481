"""ALS: split oracle and laws, planted-taste recovery, storage round trip, cold start, list laws."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from frame_comparison import compare_with_sql
from reelstats.plans import files, recommender, reference_sql
from reelstats.recommend import als


def test_split_matches_sql(spark, duck, sf_dir):
    compare_with_sql(recommender.train_test_split(spark, sf_dir), duck, reference_sql("train_test_split"))


def test_split_threshold_and_stability(spark, sf_dir):
    assert als.test_side_threshold(0.8) == "cccd"
    split = recommender.train_test_split(spark, sf_dir)
    again = als.split_ratings(spark.read.parquet(f"{sf_dir}/ratings.parquet").repartition(7).where(
        F.col("userId").isNotNull() & F.col("movieId").isNotNull() & F.col("rating").between(0.5, 5.0)
    ).select("userId", "movieId", "rating"))
    assert split.exceptAll(again).count() == 0
    sides = split.groupBy("userId", "movieId").agg(F.countDistinct("is_test").alias("n"))
    assert sides.where(F.col("n") > 1).count() == 0


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up ratings: 200 users rate 100 movies, high within their taste group.
    rows = [(u, m, 5.0 if u % 4 == m % 4 else 2.0) for u in range(200) for m in range(100)]
    ratings = spark.createDataFrame(rows, "userId bigint, movieId bigint, rating float")
    users = spark.createDataFrame([(u, u % 4) for u in range(200)], "userId bigint, grp int")
    movies = spark.createDataFrame([(m, m % 4) for m in range(100)], "movieId bigint, grp int")
    return ratings, users, movies


def test_planted_tastes_are_recovered(planted):
    row = als.taste_recovery(*planted).first()
    assert row["test_rmse"] < 0.5
    assert row["group_share"] == 1.0
    assert row["test_std"] > 1.0


def test_roundtrip_cold_start_and_lists(spark, planted, scratch):
    ratings, _, _ = planted
    split = als.split_ratings(ratings)
    model = als.train_als(als.train_side(split))
    path = f"{scratch}/planted-model"
    als.save_model(model, path)
    als.save_model(model, path)
    loaded = als.load_model(path)
    test = als.test_side(split)
    before = als.predict(model, test).select("userId", "movieId", F.col("prediction").alias("a"))
    after = als.predict(loaded, test).select("userId", "movieId", F.col("prediction").alias("b"))
    assert before.join(after, ["userId", "movieId"]).where(F.col("a") != F.col("b")).count() == 0
    asked = spark.createDataFrame([(3,), (3,), (None,), (999999,)], "userId bigint")
    recs = als.recommend_for(loaded, asked, 7).collect()
    assert {r["userId"] for r in recs} == {3} and [r["rank"] for r in recs] == list(range(1, 8))
    scores = [r["score"] for r in recs]
    assert scores == sorted(scores, reverse=True) and len({r["movieId"] for r in recs}) == 7
    with pytest.raises(FileNotFoundError):
        als.load_model(f"{scratch}/no-such-model")


def test_rmse_law_and_scored_rows(spark, sf_dir):
    split, model = recommender._fit(spark, sf_dir)
    preds = als.predict(model, als.test_side(split))
    got = als.rmse(preds).first()
    rows = preds.select("rating", "prediction").collect()
    manual = (sum((r["prediction"] - r["rating"]) ** 2 for r in rows) / len(rows)) ** 0.5
    assert got["rmse"] == pytest.approx(manual, rel=1e-9) and got["scored_rows"] == len(rows)
    train = als.train_side(split)
    scorable = als.test_side(split).join(train.select("userId").distinct(), "userId", "left_semi").join(
        train.select("movieId").distinct(), "movieId", "left_semi"
    )
    assert scorable.count() == got["scored_rows"]


def test_recommend_all_lists(spark, sf_dir):
    recs = recommender.als_recommend_all(spark, sf_dir)
    split = recommender.train_test_split(spark, sf_dir)
    train_users = split.where(~F.col("is_test")).select("userId").distinct().count()
    assert recs.count() == train_users
    sizes = recs.select(F.size("recommendations").alias("n")).distinct().collect()
    assert [r["n"] for r in sizes] == [10]


def test_evaluate_recommender_fails_without_model(spark, sf_dir, scratch):
    with pytest.raises(FileNotFoundError):
        recommender.evaluate_recommender(spark, sf_dir, model_path=f"{scratch}/missing-model")


def test_evaluation_loads_the_model_that_training_stored_last(spark, sf_dir, scratch):
    # Another name for the same tables, so that no other run has stored their model.
    base = f"{scratch}/tables-of-their-own"
    os.symlink(sf_dir, base)
    with pytest.raises(FileNotFoundError):
        recommender.evaluate_recommender(spark, base)
    for _ in range(2):
        recommender.train_recommender(spark, base)
    stored = als.load_model(recommender.model_path_for(spark, base))
    test = als.test_side(recommender.train_test_split(spark, sf_dir))
    assert recommender.evaluate_recommender(spark, base).first() == als.score_summary(stored, test).first()


def test_train_and_evaluate_counts(spark, scratch):
    folder = f"{scratch}/arrived"
    os.makedirs(folder, exist_ok=True)
    # Made-up ratings files: a header, one bad line and planted tastes.
    lines = ["userId,movieId,rating,timestamp", "x,1,4.0,1"] + [
        f"{u},{m},{5.0 if u % 4 == m % 4 else 2.0},{u * 100 + m}" for u in range(60) for m in range(40)
    ]
    with open(f"{folder}/ratings-1.csv", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    row = files.train_and_evaluate(spark, folder, f"{scratch}/tae").first()
    assert row["clean_rows"] == 2400 and row["train_rows"] + row["test_rows"] == 2400
    assert 0 < row["scored_rows"] <= row["test_rows"] and row["rmse"] < 0.5


def test_factors_shape(spark, planted):
    ratings, _, _ = planted
    split = als.split_ratings(ratings)
    train = als.train_side(split)
    model = als.train_als(train)
    factors = als.model_factors(model)
    counts = {r["kind"]: r["n"] for r in factors.groupBy("kind").agg(F.count("*").alias("n")).collect()}
    assert counts == {"user": train.select("userId").distinct().count(), "item": train.select("movieId").distinct().count()}
    bad = factors.where((F.size("features") != 12) | F.exists("features", lambda x: F.isnan(x) | x.isNull()))
    assert bad.count() == 0


def test_recommendations_equal_brute_force(spark, planted):
    ratings, _, _ = planted
    split = als.split_ratings(ratings)
    train = als.train_side(split)
    model = als.train_als(train)
    users = spark.createDataFrame([(u,) for u in (0, 1, 2, 3, 77)], "userId bigint")
    recs = als.recommend_for(model, users, 7)
    movies = train.select("movieId").distinct()
    every_pair = users.join(movies.withColumnRenamed("movieId", "m"), how="inner", on=F.lit(True)).select(
        "userId", F.col("m").alias("movieId")
    )
    scored = als.predict(model, every_pair).select("userId", "movieId", F.col("prediction").alias("p"))
    joined = recs.join(scored, ["userId", "movieId"])
    assert joined.where(F.col("score") != F.col("p")).count() == 0 and joined.count() == recs.count()
    kth = recs.where(F.col("rank") == 7).select("userId", F.col("score").alias("kth"))
    better = scored.join(kth, "userId").join(recs.select("userId", "movieId"), ["userId", "movieId"], "left_anti")
    assert better.where(F.col("p") > F.col("kth")).count() == 0


def test_train_recommender_laws(spark, sf_dir, scratch):
    recs = recommender.train_recommender(spark, sf_dir, out=f"{scratch}/train-recommender")
    train = recommender.train_test_split(spark, sf_dir).where(~F.col("is_test"))
    n_movies = train.select("movieId").distinct().count()
    per_user = recs.groupBy("userId").agg(
        F.count("*").alias("n"), F.countDistinct("movieId").alias("d"), F.min("rank").alias("lo"), F.max("rank").alias("hi")
    )
    k = min(10, n_movies)
    assert per_user.where((F.col("n") != k) | (F.col("d") != k) | (F.col("lo") != 1) | (F.col("hi") != k)).count() == 0
    assert per_user.count() == train.select("userId").distinct().count()
    assert recs.join(train.select("movieId").distinct(), "movieId", "left_anti").count() == 0
    from pyspark.sql import Window

    prev = F.lag("score").over(Window.partitionBy("userId").orderBy("rank"))
    assert recs.withColumn("prev", prev).where(F.col("prev") < F.col("score")).count() == 0
    assert spark.read.parquet(f"{scratch}/train-recommender/recommendations").count() == recs.count()


def test_score_summary_matches_separate_counts(spark, sf_dir):
    split, model = recommender._fit(spark, sf_dir)
    test = als.test_side(split)
    one = als.score_summary(model, test).first()
    sep = als.rmse(als.predict(model, test)).first()
    assert one["test_rows"] == test.count()
    assert one["scored_rows"] == sep["scored_rows"]
    assert one["rmse"] == pytest.approx(sep["rmse"], rel=1e-12)


def test_ids_beyond_32_bits_work_like_others(spark, planted):
    # Made-up ids: every third user and every second movie has a number that 32 bits cannot hold.
    def far(name, step):
        return F.when(F.col(name) % step == 0, F.col(name) + 2**40).otherwise(F.col(name)).alias(name)

    ratings, users, movies = planted
    ratings = ratings.select(far("userId", 3), far("movieId", 2), "rating")
    row = als.taste_recovery(ratings, users.select(far("userId", 3), "grp"), movies.select(far("movieId", 2), "grp")).first()
    assert row["test_rmse"] < 0.5 and row["group_share"] == 1.0

    model = als.train_als(ratings)
    asked = spark.createDataFrame([(2**40 + 3,), (4,), (2**41,), (3,)], "userId bigint")
    recs = als.recommend_for(model, asked, 3).collect()
    assert sorted({r["userId"] for r in recs}) == [4, 2**40 + 3] and len(recs) == 6
    pairs = spark.createDataFrame(
        [(2**40 + 3, 5, 2.0), (1, 2**40 + 2, 2.0), (2**41, 5, 5.0), (3, 5, 5.0)], "userId bigint, movieId bigint, rating float"
    )
    assert sorted((r["userId"], r["movieId"]) for r in als.predict(model, pairs).collect()) == [(1, 2**40 + 2), (2**40 + 3, 5)]
    summary = als.score_summary(model, pairs).first()
    assert (summary["test_rows"], summary["scored_rows"]) == (4, 2) and summary["rmse"] < 0.5


def test_training_frees_shuffle_files_on_the_way_and_at_the_end(spark, monkeypatch):
    """Made-up ratings: only the estimator's settings are looked at."""
    used = []
    fit = als.ALS.fit
    monkeypatch.setattr(als.ALS, "fit", lambda self, *args: used.append(self) or fit(self, *args))
    rows = [(u, m, float(1 + (u + m) % 5)) for u in range(6) for m in range(5)]
    als.train_als(spark.createDataFrame(rows, "userId long, movieId long, rating float"))
    (own,) = used
    assert own.getCheckpointInterval() < own.getMaxIter() and (own.getMaxIter() - 1) % own.getCheckpointInterval() == 0


def test_training_works_out_its_rows_once(spark):
    """Made-up ratings whose users are counted whenever they are worked out."""
    worked_out = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(value):
        worked_out.add(1)
        return value

    rows = [(u, m, float(1 + (u + m) % 5)) for u in range(6) for m in range(5)]
    ratings = spark.createDataFrame(rows, "userId long, movieId long, rating float")
    als.train_als(ratings.withColumn("userId", counted("userId")), max_iter=1)
    assert worked_out.value == len(rows)
