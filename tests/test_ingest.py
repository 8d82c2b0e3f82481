"""Cleaning, catalogue, CSV parsing and round trips, metadata tagging and enrichment."""

from __future__ import annotations

import json
import os
import time

import pytest

from frame_comparison import compare_with_sql
from reelstats.operators import quality


# The lines below are made up for the test: deliberately malformed CSV records.
DIRTY_CSV = """userId,movieId,rating,timestamp
1,10,0.5,100
1,11,5.0,101
,12,3.0,102
2,,3.0,103
2,13,,104
2,14,0.0,105
2,15,5.5,106
3,16,3.3,107
3,17,4.0,
x,18,4.0,108
3,19,NaN,109
1,10,0.5,100
4,20,2.0
4,21,2.5,110,extra
"""


def _stub_attempts(spark):
    # Made-up service answers: 11 succeeds, 13 has no answer, 15 is a server error.
    return spark.createDataFrame(
        [
            (1, 11, 200, '{"id": 11, "genres": [{"id": 1, "name": "Drama"}]}'),
            (3, 13, None, None),
            (4, 15, 500, None),
            (5, 16, 200, '{"id": 16}'),
            (6, 17, 200, '{"id": 17}'),
        ],
        "movieId bigint, tmdbId bigint, status int, body string",
    )


def test_duplicate_ratings_fixture(spark):
    # Made-up rows: an exact copy, a re-rate, a NaN pair and a single rating.
    ratings = spark.createDataFrame(
        [(1, 10, 4.0, 100), (1, 10, 4.0, 100), (1, 11, 3.0, 100), (1, 11, 4.5, 200), (2, 10, float("nan"), None),
         (2, 10, float("nan"), None), (3, 10, 5.0, 1), (None, 10, 5.0, 1), (None, 10, 5.0, 1)],
        "userId bigint, movieId bigint, rating float, timestamp bigint",
    )
    got = {(r["userId"], r["movieId"]): (r["rows"], r["distinct_rows"], r["distinct_ratings"]) for r in quality.duplicate_ratings(ratings).collect()}
    assert got == {(1, 10): (2, 1, 1), (1, 11): (2, 2, 2), (2, 10): (2, 1, 0)}


def test_read_parquet_prunes_columns(spark, sf_dir):
    from reelstats.sources import tables

    df = tables.read_parquet(spark, f"{sf_dir}/ratings.parquet", ["movieId", "rating"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert df.columns == ["movieId", "rating"] and "ReadSchema: struct<movieId:bigint,rating:float>" in plan
