"""Movies' mean ratings without the ratings that a detector suspects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.columns import epoch_day, is_bomb_rating, is_counted
from reelstats.operators.windows import BOMB_RATING, WINDOW, with_event_time


def suspect_ratings(ratings: DataFrame, drops: DataFrame, bombs: DataFrame, floods: DataFrame) -> DataFrame:
    """The counted ratings that meet a rule, each once, with ``rules``: all it meets.

    ``drops`` holds movie-days (``movieId, day``), ``bombs`` windows of one-star ratings (``movieId,
    window_start``) and ``floods`` windows of a user (``userId, window_start``). Each is joined by movie
    or user together with its time, so neither a popular movie nor a bot makes a hot key. Ratings
    without a time are never suspect.
    """
    counted = with_event_time(ratings.where(F.col("movieId").isNotNull() & is_counted("rating"))).where("event_time is not null")
    timed = counted.select(
        *ratings.columns, epoch_day("timestamp").alias("day"), F.window("event_time", WINDOW)["start"].alias("window_start")
    )

    def flagged(rows: DataFrame, keys: list[str], rule: str) -> DataFrame:
        return rows.select(*keys, F.lit(rule).alias(rule)).distinct()

    tagged = timed.join(flagged(drops, ["movieId", "day"], "rating_drop"), ["movieId", "day"], "left")
    tagged = tagged.join(flagged(bombs, ["movieId", "window_start"], "rating_bomb"), ["movieId", "window_start"], "left")
    tagged = tagged.join(flagged(floods, ["userId", "window_start"], "user_flood"), ["userId", "window_start"], "left")
    bomb = F.when(is_bomb_rating("rating", BOMB_RATING), F.col("rating_bomb"))
    rules = F.array_compact(F.array("rating_drop", bomb, "user_flood"))
    return tagged.select(*ratings.columns, rules.alias("rules")).where(F.size("rules") > 0)


def means_without(ratings: DataFrame, suspects: DataFrame) -> DataFrame:
    """``movieId, rcnt, avg_rating, suspect_cnt, clean_avg`` for every movie with a counted rating.

    Both sides are summed by movie before they meet.
    """

    def totals(rows: DataFrame, count: str, total: str) -> DataFrame:
        return rows.groupBy("movieId").agg(F.count("*").alias(count), F.sum(F.col("rating").cast("double")).alias(total))

    every = totals(ratings.where(F.col("movieId").isNotNull() & is_counted("rating")), "rcnt", "total")
    both = every.join(totals(suspects, "suspect_cnt", "suspect_total"), "movieId", "left").fillna(0, ["suspect_cnt", "suspect_total"])
    left = F.col("rcnt") - F.col("suspect_cnt")
    clean = F.when(left > 0, (F.col("total") - F.col("suspect_total")) / left)
    return both.select("movieId", "rcnt", (F.col("total") / F.col("rcnt")).alias("avg_rating"), "suspect_cnt", clean.alias("clean_avg"))
