"""Rating report jobs: per-movie totals, top movies, genre, release-year and decade means.

Each job reads the ratings and movies tables from ``base`` (a folder of
``<table>.parquet``). The full report writes its tables and reduces the
ratings to per-movie totals exactly once, whatever the number of reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import rating_stats as rs
from reelstats.session import run_dir
from reelstats.sources import tables


def _ratings(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, "ratings", ["movieId", "rating"])


def movie_totals(spark: SparkSession, base: str) -> DataFrame:
    """Sum and count of counted ratings per movie."""
    return rs.movie_totals(_ratings(spark, base))


def movie_baseline(spark: SparkSession, base: str) -> DataFrame:
    """All-time mean and count of counted ratings per movie."""
    return rs.movie_baseline(_ratings(spark, base))


def top_movies(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` movies with the highest mean rating, no minimum count."""
    return rs.top_movies(_ratings(spark, base), k)


def genre_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Weighted mean rating per genre, ranked best first."""
    return rs.genre_ratings(_ratings(spark, base), tables.movies(spark, base))


def rounded_genre_report(spark: SparkSession, base: str, digits: int = 3) -> DataFrame:
    """The genre report for display: means rounded half-even to ``digits`` places."""
    return rs.rounded_genre_report(genre_ratings(spark, base), digits)


def year_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Weighted mean rating per release year, 1920 to 2015."""
    return rs.year_ratings(_ratings(spark, base), tables.movies(spark, base))


def decade_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Weighted mean rating per release decade, rolled up from release years."""
    return rs.decade_ratings(_ratings(spark, base), tables.movies(spark, base))


def year_volume(spark: SparkSession, base: str) -> DataFrame:
    """Number of counted ratings per release year, 1920 to 2015."""
    return rs.year_volume(_ratings(spark, base), tables.movies(spark, base))


def write_rating_report(spark: SparkSession, ratings: DataFrame, movies: DataFrame, out: str) -> DataFrame:
    """Write the genre (ranked), year and decade tables under ``out``; return the long table.

    The per-movie totals are written first and every report is derived from
    them, so the rating history is scanned once.
    """
    rs.movie_totals(ratings).write.mode("overwrite").parquet(f"{out}/movie_totals")
    totals = spark.read.parquet(f"{out}/movie_totals")
    rs.genre_ratings_from_totals(totals, movies).orderBy("rank").coalesce(1).write.mode("overwrite").parquet(
        f"{out}/genre_ratings"
    )
    years = rs.year_totals(totals, movies)
    rs.year_ratings_from_totals(years).orderBy("year").coalesce(1).write.mode("overwrite").parquet(
        f"{out}/year_ratings"
    )
    decades = rs.decade_totals(years)
    decades.select("decade", rs.weighted_mean("rsum", "rcnt").alias("avg_rating"), "rcnt").orderBy(
        "decade"
    ).coalesce(1).write.mode("overwrite").parquet(f"{out}/decade_ratings")
    g = spark.read.parquet(f"{out}/genre_ratings")
    y = spark.read.parquet(f"{out}/year_ratings")
    d = spark.read.parquet(f"{out}/decade_ratings")
    return (
        g.select(F.lit("genre").alias("report"), F.col("genre").alias("bucket"), "avg_rating", "rcnt")
        .unionByName(y.select(F.lit("year").alias("report"), F.col("year").cast("string").alias("bucket"), "avg_rating", "rcnt"))
        .unionByName(
            d.select(F.lit("decade").alias("report"), F.col("decade").cast("string").alias("bucket"), "avg_rating", "rcnt")
        )
    )


def movie_rating_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Genre, release-year and decade report as one long table, plus the written report tables."""
    out = out or run_dir(spark, "movie_rating_report")
    return write_rating_report(spark, _ratings(spark, base), tables.movies(spark, base), out)
