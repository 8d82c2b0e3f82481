"""Cleaning of raw ratings: one narrow filter and projection, no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.columns import valid_rating


def clean_ratings(
    ratings: DataFrame, lo: float = 0.5, hi: float = 5.0, keep_timestamp: bool = False
) -> DataFrame:
    """Ratings fit for training: user, movie and rating present, ``lo <= rating <= hi``.

    NaN fails the range test; half steps are not enforced; duplicates and
    re-rated pairs are kept. The timestamp is dropped unless ``keep_timestamp``.
    """
    kept = ratings.where(
        F.col("userId").isNotNull() & F.col("movieId").isNotNull() & valid_rating("rating", lo, hi)
    )
    columns = ["userId", "movieId", "rating"] + (["timestamp"] if keep_timestamp else [])
    return kept.select(*columns)


def clean_ratings_with_time(ratings: DataFrame, lo: float = 0.5, hi: float = 5.0) -> DataFrame:
    """Cleaned ratings that keep their timestamp (null timestamps stay)."""
    return clean_ratings(ratings, lo, hi, keep_timestamp=True)
