"""Landing the stream, merging all ratings, bomb rings, means without abuse and monthly trends."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from frame_comparison import compare_with_sql, duck_for

from reelstats.operators import abuse, rings
BROKER = dt.datetime(2020, 2, 1, 12, 0, 0, 250_000)
SECONDS = int(BROKER.replace(tzinfo=dt.timezone.utc).timestamp())


def plain_rings(parts):
    """The ring of each user by a search over all users and bombs."""
    bombs = {}
    for user, bomb in parts:
        bombs.setdefault(user, set()).add(bomb)
    rings_ = {}
    for user in sorted(bombs):
        waiting = [] if user in rings_ else [user]
        while waiting:
            one = waiting.pop()
            if one not in rings_:
                rings_[one] = user
                waiting += [other for other in bombs if len(bombs[one] & bombs[other]) > 1]
    return {user: (ring, list(rings_.values()).count(ring), len(bombs[user])) for user, ring in rings_.items()}


@pytest.mark.parametrize("busy", [64, 3, 1])
def test_rings_equal_a_plain_search(spark, busy):
    pick = random.Random(6)
    parts = [(pick.randint(1, 60), pick.randint(1, 60)) for _ in range(190)] + [(99, bomb) for bomb in range(1, 30)] + [(7, 500)]
    rows = [(user, BROKER + dt.timedelta(seconds=12 * (bomb // 2)), bomb % 2) for user, bomb in parts]
    found = rings.bomb_rings(spark.createDataFrame(rows, "userId long, window_start timestamp, movieId long"), busy)
    assert {row["userId"]: tuple(row)[1:] for row in found.collect()} == plain_rings(parts)


def test_no_bombs_no_rings(spark):
    none = spark.createDataFrame([], "userId long, window_start timestamp, movieId long")
    assert rings.bomb_rings(none).count() == 0


def test_a_rating_that_meets_several_rules_counts_once(spark):
    """Made-up ratings: one meets all three rules, one a single rule, one none."""
    day, window = SECONDS // 86400, BROKER.replace(second=0, microsecond=0)
    rows = [(1, 5, 1.0, SECONDS), (2, 5, 4.0, SECONDS), (3, 6, 1.0, SECONDS), (4, 5, 1.0, None), (None, 5, float("nan"), SECONDS)]
    ratings = spark.createDataFrame(rows, "userId long, movieId long, rating float, timestamp long")
    drops = spark.createDataFrame([(5, day)], "movieId long, day int")
    bombs = spark.createDataFrame([(5, window)], "movieId long, window_start timestamp")
    floods = spark.createDataFrame([(1, window)], "userId long, window_start timestamp")
    suspects = abuse.suspect_ratings(ratings, drops, bombs, floods)
    assert {row["userId"]: row["rules"] for row in suspects.collect()} == {1: ["rating_drop", "rating_bomb", "user_flood"], 2: ["rating_drop"]}
    means = {row["movieId"]: tuple(row)[1:] for row in abuse.means_without(ratings, suspects).collect()}
    assert means == {5: (3, 2.0, 2, 1.0), 6: (1, 1.0, 0, 1.0)}
