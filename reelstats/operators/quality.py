"""Data-quality reports over raw ratings: repeated rows and unparsable CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.columns import is_counted


def duplicate_ratings(ratings: DataFrame) -> DataFrame:
    """(user, movie) pairs rated more than once: ``userId, movieId, rows, distinct_rows,
    distinct_ratings, first_timestamp, last_timestamp``.

    ``rows - distinct_rows`` is the number of exact copies (null equals null);
    ``distinct_ratings > 1`` marks a re-rate with a new value. Rows are first
    reduced per identical row, so a pair repeated thousands of times is
    partially aggregated before the shuffle by pair.
    """
    keyed = ratings.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull())
    same_rows = keyed.groupBy("userId", "movieId", "rating", "timestamp").agg(F.count("*").alias("n"))
    per_pair = same_rows.groupBy("userId", "movieId").agg(
        F.sum("n").alias("rows"),
        F.count("*").alias("distinct_rows"),
        F.count_distinct(F.when(is_counted("rating"), F.col("rating"))).alias("distinct_ratings"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return per_pair.where(F.col("rows") > 1)


def line_failure_reason(typed_lines: DataFrame) -> DataFrame:
    """Failing lines with the first rule they break: ``file_name, line_no, reason``.

    ``typed_lines`` is ``csv_files.typed_rating_lines`` output. Reasons, checked
    in this order: ``empty``, ``bad_user``, ``bad_movie``, ``bad_rating``,
    ``rating_out_of_range``.
    """
    reason = (
        F.when(F.col("text") == "", F.lit("empty"))
        .when(F.col("userId").isNull(), F.lit("bad_user"))
        .when(F.col("movieId").isNull(), F.lit("bad_movie"))
        .when(F.col("rating").isNull(), F.lit("bad_rating"))
        .otherwise(F.lit("rating_out_of_range"))
    )
    return typed_lines.where(~F.col("valid")).select("file_name", "line_no", reason.alias("reason"))


def rating_line_errors(typed_lines: DataFrame) -> DataFrame:
    """Count of failing lines per file and reason: ``file_name, reason, lines``."""
    return line_failure_reason(typed_lines).groupBy("file_name", "reason").agg(F.count("*").alias("lines"))
