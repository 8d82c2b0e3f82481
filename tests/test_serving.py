"""Similar movies, answered requests and the refreshed model against plain versions and laws."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from reelstats.plans import recommender
from reelstats.recommend import als


@pytest.fixture(scope="module")
def trained(spark, sf_dir, scratch):
    """The tables' stored recommender."""
    path = f"{scratch}/stored-model"
    split = recommender.train_test_split(spark, sf_dir)
    als.save_model(als.train_als(als.train_side(split)), path)
    return path


def vectors(spark, rows):
    return spark.createDataFrame(rows, "id long, vector array<double>, without array<long>")


def test_requests_are_answered(spark, sf_dir, trained):
    answers = recommender.answer_recommend_requests(spark, sf_dir, trained).toPandas()
    read = lambda name: pd.read_parquet(f"{sf_dir}/{name}.parquet")
    requests, movies = read("recommend_requests"), read("movies").set_index("movieId")["title"]
    seen = read("ratings").dropna(subset=["userId", "movieId"]).groupby("userId")["movieId"].agg(set)
    train = als.train_side(recommender.train_test_split(spark, sf_dir)).toPandas()
    counts = train["movieId"].value_counts()
    offered = [m for m in counts.index if m in movies.index]
    popular = sorted(offered, key=lambda m: (-counts[m], m))
    model = als.load_model(trained)
    factors = als.model_factors(model).toPandas()
    users, items = (factors[factors["kind"] == kind].set_index("id")["features"] for kind in ("user", "item"))
    table = np.stack(items[offered]).astype(float)
    assert set(answers["request_id"]) == set(requests["request_id"])
    assert {"model", "popular"} == set(answers["source"])
    for request, own in answers.sort_values("rank").groupby("request_id"):
        user = requests.set_index("request_id")["userId"][request]
        without = set() if pd.isna(user) else seen.get(user, set())
        assert own["rank"].tolist() == list(range(1, 8)) and own["title"].tolist() == movies[own["movieId"]].tolist()
        if user in users.index:
            scores = pd.Series(table @ np.array(users[user], float), offered).drop(list(without & set(offered)))
            assert (own["source"] == "model").all() and own["movieId"].is_unique and not without & set(own["movieId"])
            assert np.allclose(own["score"], np.sort(scores)[::-1][:7], atol=1e-5)
            assert np.allclose(own["score"], scores[own["movieId"]], atol=1e-5)
        else:
            assert (own["source"] == "popular").all() and own["score"].isna().all()
            assert own["movieId"].tolist() == [m for m in popular if m not in without][:7]


def test_a_missing_model_is_an_error(spark, sf_dir, scratch):
    for job in (recommender.answer_recommend_requests, recommender.refresh_recommender):
        with pytest.raises(FileNotFoundError):
            job(spark, sf_dir, f"{scratch}/never-trained")


def test_refresh_keeps_the_better_model(spark, sf_dir, trained, scratch):
    out = f"{scratch}/serving"
    before = als.model_factors(als.load_model(trained)).toPandas()
    row = recommender.refresh_recommender(spark, sf_dir, trained, out).first()
    assert row["compared_rows"] > 0 and row["chosen"] == ("new" if row["new_rmse"] <= row["old_rmse"] else "old")
    assert als.model_factors(als.load_model(trained)).toPandas().equals(before)
    in_service = als.load_model(out).users.count()
    assert (in_service > als.load_model(trained).users.count()) == (row["chosen"] == "new")
