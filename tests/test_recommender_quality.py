"""Settings search, judged lists and newcomers' recommendations against plain versions and laws."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from reelstats.plans import recommender
from reelstats.recommend import als

RATINGS = "userId long, movieId long, rating float"


@pytest.fixture(scope="module")
def trained(spark, small_dir, scratch):
    path = f"{scratch}/judged-model"
    als.save_model(als.train_als(als.train_side(recommender.train_test_split(spark, small_dir))), path)
    return path


def factors_of(path):
    factors = als.model_factors(als.load_model(path)).toPandas()
    return (factors[factors["kind"] == kind].set_index("id")["features"] for kind in ("user", "item"))


def test_lists_are_judged_like_a_plain_count(spark, small_dir, trained):
    found = recommender.evaluate_recommendation_lists(spark, small_dir, trained).toPandas().set_index("list")
    rows = recommender.train_test_split(spark, small_dir).toPandas()
    train, test = rows[~rows["is_test"]], rows[rows["is_test"]]
    counts, seen = train["movieId"].value_counts(), train.groupby("userId")["movieId"].agg(set)
    popular = sorted(counts.index, key=lambda movie: (-counts[movie], movie))
    liked = test[(test["rating"] >= 4) & test["movieId"].isin(counts.index) & test["userId"].isin(seen.index)]
    liked = liked.groupby("userId")["movieId"].agg(set)
    users, items = factors_of(trained)
    table = np.stack(items).astype(float)

    def scored(user):
        scores = pd.Series(table @ np.array(users[user], float), items.index)
        return scores.drop(list(seen[user])).nlargest(10).index

    lists = {"model": scored, "popular": lambda user: [movie for movie in popular if movie not in seen[user]][:10]}
    for name, list_of in lists.items():
        shown = {user: set(list_of(user)) for user in liked.index}
        shares = [len(shown[user] & liked[user]) / len(liked[user]) for user in liked.index]
        own = found.loc[name]
        assert (own["users"], own["movies"]) == (len(liked), len(set.union(*shown.values())))
        assert np.isclose(own["hit_rate"], np.mean([share > 0 for share in shares])) and np.isclose(own["recall"], np.mean(shares))


def test_a_missing_model_is_an_error(spark, small_dir, scratch):
    for job in (recommender.recommend_new_users, recommender.evaluate_recommendation_lists):
        with pytest.raises(FileNotFoundError):
            job(spark, small_dir, f"{scratch}/never-trained")
