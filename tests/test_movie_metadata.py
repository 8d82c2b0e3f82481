"""The master movie table, doubtful links and open lookups against SQL and exact made-up answers."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from frame_comparison import compare_with_sql, duck_for
from pyspark.sql import functions as F

from reelstats.operators import movie_metadata
from reelstats.operators.ranking import numbered
from reelstats.schemas import LINKS, METADATA_API, MOVIES, RATINGS


# Made-up answers: each field has the right type once and a wrong one elsewhere.
ANSWERS = [
    (1, 200, '{"original_title": "", "release_date": "1999-02-29", "runtime": 90.0, "vote_average": 7, "imdb_id": "tt0000009"}'),
    (2, 200, '{"original_title": 5, "release_date": "2001-03-04", "runtime": 90, "vote_average": "7", "Runtime": 1, "imdb_id": ""}'),
    (3, 200, '{"original_title": "cut'),
    (4, 404, None),
    (5, 200, "[]"),
    (6, 500, '{"original_title": "not an answer"}'),
]


@pytest.fixture()
def frames(spark):
    movies = [(i, f"Film {i} (2000)", "Drama") for i in range(1, 9)]
    links = [(i, f"000000{i}", i if i < 7 else None) for i in range(1, 8)] + [(8, "0000008", 2)]
    ratings = [(1, 5, 4.0, 0), (1, 5, 2.0, 0), (1, 6, float("nan"), 0), (1, 3, None, 0)]
    return [spark.createDataFrame(rows, schema) for rows, schema in ((movies, MOVIES), (links, LINKS), (ANSWERS, METADATA_API), (ratings, RATINGS))]


def test_fields_count_by_their_exact_type(frames):
    rows = {row["movieId"]: row for row in movie_metadata.movie_master(*frames).collect()}
    fields = ("has_metadata", "original_title", "release_date", "runtime", "vote_average")
    assert [rows[1][name] for name in fields] == [True, "", None, None, 7.0]
    assert [rows[2][name] for name in fields] == [rows[8][name] for name in fields] == [True, None, dt.date(2001, 3, 4), 90, None]
    assert not any(rows[i]["has_metadata"] for i in range(3, 8))
    assert (rows[5]["rcnt"], rows[5]["avg_rating"], rows[6]["rcnt"], rows[6]["avg_rating"]) == (2, 3.0, 0, None)


def test_links_are_doubted_for_a_reason(frames):
    movies, links, answers, _ = frames
    found = {row["movieId"]: tuple(row)[2:] for row in movie_metadata.doubtful_links(links, movies, answers).collect()}
    assert found == {1: (False, True, False), 2: (True, False, True), 8: (True, False, True)}


def test_open_lookups(frames):
    _, links, answers, ratings = frames
    assert [tuple(row) for row in movie_metadata.open_lookups(links, answers, ratings).orderBy("rank").collect()] == [
        (1, 5, 1, 2),
        (2, 3, 1, 0),
        (3, 6, 1, 0),
    ]


def test_numbers_have_no_gaps(spark):
    rows = numbered(spark.range(1000).repartition(7), [F.desc("id")], "place").collect()
    assert len(rows) == 1000 and all(row["place"] == 999 - row["id"] for row in rows)
