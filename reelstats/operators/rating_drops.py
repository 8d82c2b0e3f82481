"""Rating-drop ("rating bomb") detection over the stored rating history.

A drop is a movie-day on which a well-rated movie received many ratings far
below its all-time mean. The history is reduced once to daily totals per
movie; the all-time baseline is then a window sum over each movie's days, so
the ratings are scanned and shuffled once. The window partitions hold one row
per day of a movie, so even a movie with a third of all ratings stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.columns import day_to_date, epoch_day, is_counted, is_rating_drop

DROP_DEFAULTS = {"min_count": 30, "min_movie_avg": 3.3, "min_deviation": 0.8}


def drop_base(ratings: DataFrame) -> DataFrame:
    """Rows that count toward daily movie statistics: movie, time and a counted rating.

    A timestamp so far out that its day number does not fit an INT has no day
    and is left out.
    """
    day = epoch_day("timestamp")
    return ratings.where(F.col("movieId").isNotNull() & day.isNotNull() & is_counted("rating")).select(
        "movieId", day.alias("day"), F.col("rating").cast("double").alias("rating")
    )


def movie_daily_totals(ratings: DataFrame) -> DataFrame:
    """``movieId, day, cnt, dsum``: the reusable partial totals behind every daily view."""
    return drop_base(ratings).groupBy("movieId", "day").agg(F.count("*").alias("cnt"), F.sum("rating").alias("dsum"))


def movie_daily(ratings: DataFrame) -> DataFrame:
    """``movieId, day, date, cnt, day_avg``: count and mean per movie and UTC day."""
    return daily_view(movie_daily_totals(ratings))


def daily_view(daily_totals: DataFrame) -> DataFrame:
    return daily_totals.select(
        "movieId", "day", day_to_date("day").alias("date"), "cnt", (F.col("dsum") / F.col("cnt")).alias("day_avg")
    )


def day_metrics(daily_totals: DataFrame) -> DataFrame:
    """Every movie-day with its movie's baseline and the drop metrics, before any threshold.

    ``deviation = movie_avg - day_avg``, ``share = cnt / movie_cnt``,
    ``score = cnt * deviation``; the baseline includes the day itself.
    """
    per_movie = Window.partitionBy("movieId")
    movie_cnt = F.sum("cnt").over(per_movie)
    movie_avg = F.sum("dsum").over(per_movie) / movie_cnt
    m = daily_totals.select(
        "movieId",
        "day",
        "cnt",
        (F.col("dsum") / F.col("cnt")).alias("day_avg"),
        movie_avg.alias("movie_avg"),
        movie_cnt.alias("movie_cnt"),
    )
    deviation = F.col("movie_avg") - F.col("day_avg")
    return m.select(
        "movieId",
        "day",
        "cnt",
        "day_avg",
        "movie_avg",
        "movie_cnt",
        deviation.alias("deviation"),
        (F.col("cnt") / F.col("movie_cnt")).alias("share"),
        (F.col("cnt") * deviation).alias("score"),
    )


def movie_day_metrics(ratings: DataFrame) -> DataFrame:
    return day_metrics(movie_daily_totals(ratings))


def drops_from_metrics(
    metrics: DataFrame,
    movies: DataFrame,
    min_count: int = DROP_DEFAULTS["min_count"],
    min_movie_avg: float = DROP_DEFAULTS["min_movie_avg"],
    min_deviation: float = DROP_DEFAULTS["min_deviation"],
) -> DataFrame:
    """Keep busy, well-rated, far-below-mean movie-days; attach the title (unknown movies drop)."""
    kept = metrics.where(is_rating_drop(min_count, min_movie_avg, min_deviation))
    return kept.join(movies.select("movieId", "title"), "movieId").select(
        "movieId",
        "title",
        "day",
        day_to_date("day").alias("date"),
        "cnt",
        "day_avg",
        "movie_avg",
        "deviation",
        "share",
        "score",
    )


def detect_rating_drops(
    ratings: DataFrame,
    movies: DataFrame,
    min_count: int = DROP_DEFAULTS["min_count"],
    min_movie_avg: float = DROP_DEFAULTS["min_movie_avg"],
    min_deviation: float = DROP_DEFAULTS["min_deviation"],
) -> DataFrame:
    """Rating-drop candidates: ``cnt >= min_count``, ``movie_avg >= min_movie_avg`` and
    ``deviation >= min_deviation`` (inclusive, as doubles); ``share`` is reported only."""
    return drops_from_metrics(movie_day_metrics(ratings), movies, min_count, min_movie_avg, min_deviation)


def drop_order() -> list:
    """Highest score first; ties to the lower movie id, then the earlier day."""
    return [F.desc("score"), F.asc("movieId"), F.asc("day")]


def top_rating_drops(drops: DataFrame, k: int = 12) -> DataFrame:
    """The ``k`` highest-scoring candidates with ``rank``; a movie may appear more than once."""
    top = drops.orderBy(*drop_order()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*drop_order())).alias("rank"), *drops.columns)


def worst_drop(drops: DataFrame) -> DataFrame:
    """The single highest-scoring candidate, or no row."""
    return drops.orderBy(*drop_order()).limit(1).select("movieId", "title", "day", "date", "cnt", "score")


def timeline_of(daily_totals: DataFrame, movie: DataFrame) -> DataFrame:
    """Daily history ``movieId, date, cnt, avg_rating`` of the movie(s) in ``movie``, in date order.

    ``movie`` is at most one row (a top-1 result), so broadcasting it is safe.
    An inner join (not a semi join, which Catalyst would push below the daily
    aggregate) keeps this branch on the same daily totals as the ranking, so
    Spark reuses that shuffle instead of scanning the ratings again.
    """
    chosen = F.broadcast(movie.select("movieId").distinct())
    return (
        daily_totals.join(chosen, "movieId", "inner")
        .select("movieId", day_to_date("day").alias("date"), "cnt", (F.col("dsum") / F.col("cnt")).alias("avg_rating"))
        .orderBy("date")
    )


def worst_drop_timeline(ratings: DataFrame, movies: DataFrame, **thresholds) -> DataFrame:
    """Full daily history of the top rating-drop movie; empty when there is no candidate."""
    daily = movie_daily_totals(ratings)
    worst = worst_drop(drops_from_metrics(day_metrics(daily), movies, **thresholds))
    return timeline_of(daily, worst)


def movie_timeline(ratings: DataFrame, movie_id: int = 5) -> DataFrame:
    """One movie's ``date, cnt, avg_rating`` in date order; the movie filter reaches the scan."""
    one = ratings.where(F.col("movieId") == F.lit(movie_id))
    daily = movie_daily_totals(one)
    return daily.select(
        day_to_date("day").alias("date"), "cnt", (F.col("dsum") / F.col("cnt")).alias("avg_rating")
    ).orderBy("date")

