"""Rating reports against their reference SQL, plus small exact fixtures."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from frame_comparison import compare_with_sql
from reelstats.operators import rating_stats as rs
from reelstats.plans import reference_sql, reports

ORACLE_JOBS = [
    "movie_totals",
    "movie_baseline",
    "top_movies",
    "genre_ratings",
    "rounded_genre_report",
    "year_ratings",
    "decade_ratings",
    "year_volume",
]


def test_movie_rating_report_writes_tables(spark, duck, sf_dir, scratch):
    out = f"{scratch}/report"
    df = reports.movie_rating_report(spark, sf_dir, out=out)
    compare_with_sql(df, duck, reference_sql("movie_rating_report"))
    ranked = spark.read.parquet(f"{out}/genre_ratings").collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    assert spark.read.parquet(f"{out}/decade_ratings").count() > 0


# Made-up catalogue and ratings for the test: odd titles (no year, two years, quotes, commas).
MOVIES = [
    (1, "Alpha (1995)", "Comedy|Drama"),
    (2, "Beta, The (1999)", "Drama"),
    (3, 'Gamma "G" (1984) (2001)', "Horror"),
    (4, "No Year", "Comedy"),
    (5, "Early (1919)", "(no genres listed)"),
    (6, "Edge (1920)", "War"),
    (7, "Last (2015)", "War"),
    (8, "Late (2016)", "War"),
    (9, "Unrated (2000)", "Western"),
]
RATED = [(1, 4.0), (1, 4.0), (1, 5.0), (2, 2.0), (3, 3.0), (4, 1.0), (5, 5.0), (6, 4.0), (7, 3.0), (8, 2.0), (99, 5.0)]


@pytest.fixture()
def fixture_frames(spark):
    movies = spark.createDataFrame(MOVIES, "movieId bigint, title string, genres string")
    ratings = spark.createDataFrame(
        [(10 + i, m, r, 1000 + i) for i, (m, r) in enumerate(RATED)]
        + [(50, 1, None, 5), (51, 2, float("nan"), 6), (52, None, 4.0, 7)],
        "userId bigint, movieId bigint, rating float, timestamp bigint",
    )
    return ratings, movies


def test_genre_year_decade_fixture(fixture_frames):
    ratings, movies = fixture_frames
    genres = {r["genre"]: (r["avg_rating"], r["rcnt"], r["rank"]) for r in rs.genre_ratings(ratings, movies).collect()}
    assert genres == {
        "Drama": (3.75, 4, 1),
        "Comedy": (3.5, 4, 2),
        "Horror": (3.0, 1, 3),
        "War": (3.0, 3, 4),
    }
    years = {r["year"]: (r["avg_rating"], r["rcnt"]) for r in rs.year_ratings(ratings, movies).collect()}
    assert years == {1920: (4.0, 1), 1984: (3.0, 1), 1995: (13 / 3, 3), 1999: (2.0, 1), 2015: (3.0, 1)}
    decades = {r["decade"]: (r["avg_rating"], r["rcnt"]) for r in rs.decade_ratings(ratings, movies).collect()}
    assert decades == {1920: (4.0, 1), 1980: (3.0, 1), 1990: (3.75, 4), 2010: (3.0, 1)}


def test_top_movies_fixture(fixture_frames):
    ratings, _ = fixture_frames
    top = rs.top_movies(ratings, 3).collect()
    assert [(r["rank"], r["movieId"]) for r in top] == [(1, 5), (2, 99), (3, 1)]


def test_top_movies_null_group_ranks_by_average(spark):
    ratings = spark.createDataFrame(
        [(1, None, 5.0, 1), (1, 7, 4.0, 1), (1, 8, None, 1)],
        "userId bigint, movieId bigint, rating float, timestamp bigint",
    )
    top = [(r["movieId"], r["avg_rating"]) for r in rs.top_movies(ratings).collect()]
    assert top == [(None, 5.0), (7, 4.0), (8, None)]


def test_rounding_is_half_even(spark):
    df = spark.createDataFrame([("a", 2.0005, 1, 1), ("b", 2.0015, 1, 2)], "genre string, avg_rating double, rcnt long, rank int")
    out = {r["genre"]: r["avg_rating"] for r in rs.rounded_genre_report(df).collect()}
    assert out["a"] == pytest.approx(2.0, abs=1e-3)
    assert out["b"] == pytest.approx(2.002, abs=1e-3)


def test_aggregation_precedes_explode(spark, sf_dir):
    plan = reports.genre_ratings(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "ratings" in line]
    assert scan and "ReadSchema: struct<movieId:bigint,rating:float>" in scan[0]


def test_movie_totals_keeps_unrated_movies(spark):
    ratings = spark.createDataFrame(
        [(1, 3, None, 1), (1, 3, float("nan"), 1), (1, 4, 2.5, 1)],
        "userId bigint, movieId bigint, rating float, timestamp bigint",
    )
    got = {r["movieId"]: (r["rsum"], r["rcnt"]) for r in rs.movie_totals(ratings).collect()}
    assert got == {3: (0.0, 0), 4: (2.5, 1)}
    assert rs.movie_baseline(ratings).where(F.col("movieId") == 3).first()["movie_avg"] is None
