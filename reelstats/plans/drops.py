"""Rating-drop jobs: daily movie statistics, drop candidates and the worst drop's timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators import rating_drops as rd
from reelstats.session import run_dir
from reelstats.sources import tables


def _ratings(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, "ratings", ["movieId", "rating", "timestamp"])


def movie_daily(spark: SparkSession, base: str) -> DataFrame:
    """Rating count and mean per movie and UTC day."""
    return rd.movie_daily(_ratings(spark, base))


def movie_day_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Every movie-day with its movie's all-time baseline and the drop metrics."""
    return rd.movie_day_metrics(_ratings(spark, base))


def _candidates(spark: SparkSession, base: str, **thresholds) -> DataFrame:
    return rd.detect_rating_drops(_ratings(spark, base), tables.movies(spark, base), **thresholds)


def top_rating_drops(spark: SparkSession, base: str, k: int = 12) -> DataFrame:
    """The ``k`` highest-scoring rating-drop movie-days."""
    return rd.top_rating_drops(_candidates(spark, base), k)


def worst_drop(spark: SparkSession, base: str) -> DataFrame:
    """The single highest-scoring rating-drop candidate, if any."""
    return rd.worst_drop(_candidates(spark, base))


def worst_drop_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Full daily history of the movie with the highest-scoring rating drop."""
    return rd.worst_drop_timeline(_ratings(spark, base), tables.movies(spark, base))


def movie_timeline(spark: SparkSession, base: str, movie_id: int = 5) -> DataFrame:
    """One movie's daily rating count and mean, in date order."""
    return rd.movie_timeline(_ratings(spark, base), movie_id)


def rating_drop_detection(spark: SparkSession, base: str, out: str | None = None, **thresholds) -> DataFrame:
    """Find rating-drop movie-days; write the candidates by score and the top candidate's timeline.

    The daily totals are written once and both outputs derive from them, so
    the rating history is scanned a single time.
    """
    out = out or run_dir(spark, "rating_drop_detection")
    rd.movie_daily_totals(_ratings(spark, base)).write.mode("overwrite").parquet(f"{out}/movie_daily_totals")
    daily = spark.read.parquet(f"{out}/movie_daily_totals")
    candidates = rd.drops_from_metrics(rd.day_metrics(daily), tables.movies(spark, base), **thresholds)
    candidates.orderBy(*rd.drop_order()).write.mode("overwrite").parquet(f"{out}/candidates")
    written = spark.read.parquet(f"{out}/candidates")
    rd.timeline_of(daily, rd.worst_drop(written)).coalesce(1).write.mode("overwrite").parquet(
        f"{out}/worst_drop_timeline"
    )
    return written
