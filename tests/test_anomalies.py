"""Rating drops, user floods and window backfills against reference SQL and exact fixtures."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from frame_comparison import compare_with_sql
from reelstats.operators import rating_drops as rd
from reelstats.operators import user_activity as ua
from reelstats.operators import windows
from reelstats.plans import drops, floods

ORACLE_JOBS = [
    (drops, "movie_daily", False),
    (drops, "movie_day_metrics", False),
    (drops, "top_rating_drops", True),
    (drops, "worst_drop", True),
    (drops, "worst_drop_timeline", True),
    (drops, "movie_timeline", True),
    (floods, "user_daily", False),
    (floods, "user_daily_stats", False),
    (floods, "user_daily_histogram", True),
    (floods, "top_user_days", True),
    (floods, "historical_rating_bombs", False),
    (floods, "historical_user_floods", False),
]


def _burst_fixture(spark):
    """Movies rated once a day on days 0..169, then a burst on day 200 (made-up ratings)."""
    plan = {1: (4.0, 30, 1.0), 2: (4.0, 29, 1.0), 3: (3.5, 30, 1.0), 4: (4.0, 30, 3.5), 99: (4.0, 30, 1.0)}
    rows = []
    for movie, (ordinary, burst, burst_rating) in plan.items():
        rows += [(movie, ordinary, day * 86400 + 10) for day in range(170)]
        rows += [(movie, burst_rating, 200 * 86400 + i) for i in range(burst)]
    ratings = spark.createDataFrame(
        [(i, m, r, t) for i, (m, r, t) in enumerate(rows)], "userId bigint, movieId bigint, rating float, timestamp bigint"
    )
    movies = spark.createDataFrame(
        [(m, f"Movie {m} (1999)", "Drama") for m in (1, 2, 3, 4)], "movieId bigint, title string, genres string"
    )
    return ratings, movies


def test_drop_fixture(spark):
    ratings, movies = _burst_fixture(spark)
    found = rd.detect_rating_drops(ratings, movies).collect()
    assert len(found) == 1
    row = found[0]
    assert row["movieId"] == 1 and row["day"] == 200 and row["cnt"] == 30
    assert row["movie_avg"] == pytest.approx(3.55)
    assert row["deviation"] == pytest.approx(2.55)
    assert row["share"] == pytest.approx(0.15)
    assert row["score"] == pytest.approx(76.5)
    timeline = rd.worst_drop_timeline(ratings, movies).collect()
    assert len(timeline) == 171 and {r["movieId"] for r in timeline} == {1}


def test_no_candidate_gives_empty_timeline(spark):
    ratings, movies = _burst_fixture(spark)
    assert rd.worst_drop_timeline(ratings, movies, min_count=1000).count() == 0


def test_day_metric_laws(spark, sf_dir):
    metrics = drops.movie_day_metrics(spark, sf_dir)
    check = metrics.groupBy("movieId").agg(
        F.sum("cnt").alias("s"),
        F.first("movie_cnt").alias("mc"),
        (F.sum(F.col("cnt") * F.col("day_avg")) / F.sum("cnt")).alias("wavg"),
        F.first("movie_avg").alias("ma"),
    )
    bad = check.where((F.col("s") != F.col("mc")) | (F.abs(F.col("wavg") - F.col("ma")) > 1e-9))
    assert bad.count() == 0


def test_user_day_fixture(spark):
    rows = [(1, 10), (2, 86399), (2, 86400), (2, 86401)] + [(3, 5 * 86400 + i) for i in range(10)]
    ratings = spark.createDataFrame(
        [(u, 1, None, t) for u, t in rows], "userId bigint, movieId bigint, rating float, timestamp bigint"
    )
    daily = ua.user_daily(ratings)
    assert sorted(r["cnt"] for r in daily.collect()) == [1, 1, 2, 10]
    stats = ua.user_daily_stats(daily).first()
    assert (stats["median"], stats["max_cnt"], stats["user_days"]) == (1.5, 10, 4)
    assert stats["p95"] == pytest.approx(8.8)
    assert stats["p99"] == pytest.approx(9.76)
    hist = {r["bin"]: r["user_days"] for r in ua.user_daily_histogram(spark, daily).collect()}
    assert len(hist) == 49 and sum(hist.values()) == 4
    assert hist[0] == 2 and hist[14] == 1 and hist[48] == 1


def test_histogram_single_bin_when_max_is_one(spark):
    ratings = spark.createDataFrame([(1, 1, 4.0, 1), (2, 1, 4.0, 1)], "userId bigint, movieId bigint, rating float, timestamp bigint")
    hist = ua.user_daily_histogram(spark, ua.user_daily(ratings)).collect()
    assert [(r["bin"], r["lo"], r["hi"], r["user_days"]) for r in hist] == [(0, 1.0, 1.0, 2)]


def test_histogram_sums_to_user_days(spark, sf_dir):
    hist = floods.user_daily_histogram(spark, sf_dir)
    assert hist.agg(F.sum("user_days")).first()[0] == floods.user_daily(spark, sf_dir).count()


def test_approx_quantiles_within_rank_error(spark, sf_dir):
    values = sorted(r["cnt"] for r in floods.user_daily(spark, sf_dir).select("cnt").collect())
    n = len(values)
    approx = floods.approx_user_daily_quantiles(spark, sf_dir).first()
    for q, name in ((0.5, "median"), (0.95, "p95"), (0.99, "p99")):
        ranks = [i + 1 for i, v in enumerate(values) if v == approx[name]]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n
    assert approx["max_cnt"] == values[-1] and approx["user_days"] == n


def test_window_edges_and_exact_one_star(spark):
    events = spark.createDataFrame(
        [
            (1, 7, 1.0, 1200), (2, 7, 1.0, 1201), (3, 7, 1.0, 1211),
            (1, 8, 1.0, 1210), (2, 8, 1.0, 1211), (3, 8, 1.0, 1212),
            (4, 9, 0.5, 1200), (5, 9, 0.5, 1200), (6, 9, 0.5, 1200),
        ],
        "userId bigint, movieId bigint, rating float, timestamp bigint",
    )
    bombs = windows.detect_rating_bombs(windows.with_event_time(events), watermark=None).collect()
    assert [(r["movieId"], r["count_1_star"]) for r in bombs] == [(7, 3)]
    assert bombs[0]["window_start"].timestamp() == 1200


def test_extreme_timestamps_do_not_fail(spark):
    # Made-up rows with timestamps no day number or timestamp can hold, next to a normal one.
    ratings = spark.createDataFrame(
        [(1, 5, 1.0, 10**17), (1, 5, 1.0, -(10**17)), (2, 5, 1.0, 9_223_372_036_854_775_000), (3, 5, 4.0, 100)],
        "userId bigint, movieId bigint, rating float, timestamp bigint",
    )
    assert [(r["day"], r["cnt"]) for r in rd.movie_daily(ratings).collect()] == [(0, 1)]
    assert [(r["userId"], r["cnt"]) for r in ua.user_daily(ratings).collect()] == [(3, 1)]
    times = [r["event_time"] for r in windows.with_event_time(ratings).collect()]
    assert times[:3] == [None, None, None] and times[3] is not None
    assert windows.detect_user_floods(windows.with_event_time(ratings), watermark=None).count() == 0


def test_backfilled_windows_are_grouped_by_their_start_alone(spark):
    # Made-up ratings: user 7 sends five within one window.
    ratings = spark.createDataFrame([(7, m, 3.0, 1_200_000 + m) for m in range(5)], "userId long, movieId long, rating float, timestamp long")
    floods_found = windows.detect_user_floods(windows.with_event_time(ratings), watermark=None)
    assert "hashpartitioning(window_start" in floods_found._jdf.queryExecution().executedPlan().toString()
    row = floods_found.select(F.unix_seconds("window_start"), F.unix_seconds("window_end"), "userId", "count_user").collect()
    assert [tuple(r) for r in row] == [(1_200_000, 1_200_012, 7, 5)]
