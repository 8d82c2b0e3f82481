"""Properties: repartitioning does not change results, brute-force agreement, roll-up laws, plan shape."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelstats.operators import rating_drops as rd
from reelstats.operators import rating_stats as rs
from reelstats.operators import user_activity as ua
from reelstats.plans import drops, floods, reports

RATING_VALUES = [None, float("nan"), 0.0, -1.0, 0.5, 1.0, 3.3, 4.25, 5.0, 5.5, 10.0]
ROW = st.tuples(
    st.one_of(st.none(), st.integers(1, 6)),
    st.one_of(st.none(), st.integers(1, 8)),
    st.sampled_from(RATING_VALUES),
    st.one_of(st.none(), st.integers(-200_000, 400_000)),
)
SCHEMA = "userId bigint, movieId bigint, rating float, timestamp bigint"
# A made-up catalogue for the generated ratings.
MOVIES = [(m, f"Movie {m} ({1915 + 10 * m})", "Drama|Comedy" if m % 2 else "(no genres listed)|War") for m in range(1, 8)]


def _sorted(df):
    return sorted((tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()), key=repr)


def _close_rows(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert u == pytest.approx(v, rel=1e-9, abs=1e-12)
            else:
                assert u == v


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=0, max_size=60))
def test_results_survive_repartitioning(spark, rows):
    # Made-up rating rows with nulls, NaN, out-of-range values and negative times.
    one = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    many = one.repartition(5)
    movies = spark.createDataFrame(MOVIES, "movieId bigint, title string, genres string")
    for op in (
        lambda r: rs.genre_ratings(r, movies),
        lambda r: rs.year_ratings(r, movies),
        lambda r: rd.movie_day_metrics(r),
        lambda r: ua.user_daily(r),
        lambda r: rs.top_movies(r),
    ):
        _close_rows(_sorted(op(one)), _sorted(op(many)))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=60))
def test_daily_views_match_brute_force(spark, rows):
    # Made-up rating rows; the expected values are computed in plain Python.
    df = spark.createDataFrame(rows, SCHEMA)
    movie_days = defaultdict(list)
    user_days = defaultdict(int)
    for user, movie, rating, ts in rows:
        if movie is not None and ts is not None and rating is not None and not math.isnan(rating):
            movie_days[(movie, ts // 86400)].append(rating)
        if user is not None and ts is not None:
            user_days[(user, ts // 86400)] += 1
    got = {(r["movieId"], r["day"]): (r["cnt"], r["day_avg"]) for r in rd.movie_daily(df).collect()}
    assert set(got) == set(movie_days)
    for key, values in movie_days.items():
        assert got[key][0] == len(values)
        assert got[key][1] == pytest.approx(sum(values) / len(values))
    users = {(r["userId"], r["day"]): r["cnt"] for r in ua.user_daily(df).collect()}
    assert users == dict(user_days)
    if user_days:
        counts = sorted(user_days.values())
        stats = ua.user_daily_stats(ua.user_daily(df)).first()

        def interp(q):
            pos = q * (len(counts) - 1)
            lo = math.floor(pos)
            hi = min(lo + 1, len(counts) - 1)
            return counts[lo] + (counts[hi] - counts[lo]) * (pos - lo)

        assert stats["median"] == pytest.approx(interp(0.5))
        assert stats["p95"] == pytest.approx(interp(0.95))
        assert stats["p99"] == pytest.approx(interp(0.99))
        hist = ua.user_daily_histogram(spark, ua.user_daily(df)).collect()
        assert sum(r["user_days"] for r in hist) == len(counts)


def test_decades_roll_up_years(spark, sf_dir):
    years = reports.year_ratings(spark, sf_dir).withColumn("decade", (F.floor(F.col("year") / 10) * 10).cast("int"))
    rolled = years.groupBy("decade").agg(
        F.sum("rcnt").alias("rcnt"), (F.sum(F.col("avg_rating") * F.col("rcnt")) / F.sum("rcnt")).alias("avg")
    )
    decades = reports.decade_ratings(spark, sf_dir)
    joined = rolled.join(decades.withColumnRenamed("rcnt", "d_rcnt"), "decade", "full")
    bad = joined.where((F.col("rcnt") != F.col("d_rcnt")) | (F.abs(F.col("avg") - F.col("avg_rating")) > 1e-9))
    assert bad.count() == 0 and joined.count() == decades.count()


def test_year_volume_is_year_ratings_count(spark, sf_dir):
    a = reports.year_volume(spark, sf_dir)
    b = reports.year_ratings(spark, sf_dir).select("year", "rcnt")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def test_aggregate_precedes_explode(spark, sf_dir):
    plan = reports.genre_ratings(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    generate_at = plan.index("Generate explode")
    first_agg_below = plan.index("HashAggregate", generate_at)
    assert "Scan parquet" in plan[first_agg_below:] or "FileScan parquet" in plan[first_agg_below:]


def test_worst_drop_timeline_reuses_the_daily_shuffle(spark, sf_dir):
    df = drops.worst_drop_timeline(spark, sf_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan


def test_histogram_reuses_the_user_day_shuffle(spark, sf_dir):
    df = floods.user_daily_histogram(spark, sf_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan or "ReusedSubquery" in plan
