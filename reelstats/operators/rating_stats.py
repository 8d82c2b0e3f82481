"""Rating statistics by movie, genre, release year and decade.

Every mean is weighted by rating count (sum of sums over sum of counts),
never a mean of means. Ratings are reduced to one row per movie *before* the
catalogue join and the genre explode, so the expensive shuffle is a partially
aggregated ``groupBy(movieId)`` -- a hot movie costs one partial row per task,
not a skewed partition -- and the join works on catalogue-sized inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.columns import counted_value, decade, display_round, genre_list, in_year_range, release_year, weighted_mean

YEAR_RANGE = (1920, 2015)


def movie_totals(ratings: DataFrame) -> DataFrame:
    """``movieId, rsum, rcnt`` over counted ratings (neither null nor NaN), per non-null movie.

    A movie whose ratings are all null or NaN keeps a row with 0 and 0.
    """
    value = counted_value("rating")
    return (
        ratings.where(F.col("movieId").isNotNull())
        .groupBy("movieId")
        .agg(F.coalesce(F.sum(value), F.lit(0.0)).alias("rsum"), F.count(value).alias("rcnt"))
    )


def movie_baseline(ratings: DataFrame) -> DataFrame:
    """``movieId, movie_avg, movie_cnt``: all-time mean and count of counted ratings per movie."""
    value = counted_value("rating")
    return (
        ratings.where(F.col("movieId").isNotNull())
        .groupBy("movieId")
        .agg(F.avg(value).alias("movie_avg"), F.count(value).alias("movie_cnt"))
    )


def movie_means(ratings: DataFrame) -> DataFrame:
    """``movieId, avg_rating, rows`` with SQL grouping: a null movieId is its own group.

    ``rows`` counts every row of the group, so summing it gives the table's
    row count from the same scan.
    """
    return ratings.groupBy("movieId").agg(
        F.avg(counted_value("rating")).alias("avg_rating"), F.count(F.lit(1)).alias("rows")
    )


def rank_top_movies(per_movie: DataFrame, k: int = 10) -> DataFrame:
    """``rank, movieId, avg_rating``: null averages last, ties to the lower movieId (null last).

    Planned as a top-k, so only ``k`` rows per task survive the sort.
    """
    order = [F.desc_nulls_last("avg_rating"), F.asc_nulls_last("movieId")]
    top = per_movie.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "movieId", "avg_rating")


def top_movies(ratings: DataFrame, k: int = 10) -> DataFrame:
    """``rank, movieId, avg_rating``: highest mean rating, no minimum count."""
    return rank_top_movies(movie_means(ratings), k)


def _rated_totals(totals: DataFrame, movies: DataFrame, extra: str) -> DataFrame:
    """Per-movie totals with one catalogue attribute; unrated and unknown movies drop out."""
    return totals.where(F.col("rcnt") > 0).join(movies.select("movieId", extra), "movieId")


def genre_totals(totals: DataFrame, movies: DataFrame) -> DataFrame:
    """``genre, rsum, rcnt`` from per-movie totals: each rating counts toward every genre of its movie."""
    per_genre = _rated_totals(totals, movies, "genres").select(
        F.explode(genre_list("genres")).alias("genre"), "rsum", "rcnt"
    )
    return per_genre.groupBy("genre").agg(F.sum("rsum").alias("rsum"), F.sum("rcnt").alias("rcnt"))


def rank_genres(genre_stats: DataFrame) -> DataFrame:
    """Add ``rank`` by mean descending, ties by genre ascending.

    The input has one row per genre, so the global ordering is a small sort.
    """
    w = Window.orderBy(F.desc_nulls_last("avg_rating"), F.asc("genre"))
    return genre_stats.withColumn("rank", F.row_number().over(w))


def genre_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``genre, avg_rating, rcnt, rank``: weighted mean rating per genre, best first."""
    return genre_ratings_from_totals(movie_totals(ratings), movies)


def genre_ratings_from_totals(totals: DataFrame, movies: DataFrame) -> DataFrame:
    g = genre_totals(totals, movies)
    stats = g.select("genre", weighted_mean("rsum", "rcnt").alias("avg_rating"), "rcnt")
    return rank_genres(stats).select("genre", "avg_rating", "rcnt", "rank")


def rounded_genre_report(genre_stats: DataFrame, digits: int = 3) -> DataFrame:
    """Display form: means rounded half-even after ranking; rank and rcnt unchanged."""
    return genre_stats.select("rank", "genre", display_round("avg_rating", digits).alias("avg_rating"), "rcnt")


def year_totals(
    totals: DataFrame, movies: DataFrame, min_year: int = YEAR_RANGE[0], max_year: int = YEAR_RANGE[1]
) -> DataFrame:
    """``year, rsum, rcnt`` by release year, within ``[min_year, max_year]``."""
    with_year = _rated_totals(totals, movies.select("movieId", release_year("title").alias("year")), "year")
    return (
        with_year.where(in_year_range("year", min_year, max_year))
        .groupBy("year")
        .agg(F.sum("rsum").alias("rsum"), F.sum("rcnt").alias("rcnt"))
    )


def year_ratings(
    ratings: DataFrame, movies: DataFrame, min_year: int = YEAR_RANGE[0], max_year: int = YEAR_RANGE[1]
) -> DataFrame:
    """``year, avg_rating, rcnt``: weighted mean rating per release year."""
    return year_ratings_from_totals(year_totals(movie_totals(ratings), movies, min_year, max_year))


def year_ratings_from_totals(years: DataFrame) -> DataFrame:
    return years.select("year", weighted_mean("rsum", "rcnt").alias("avg_rating"), "rcnt")


def decade_totals(years: DataFrame) -> DataFrame:
    """Roll release-year totals up to decades (the last decade is partial)."""
    return years.groupBy(decade("year").alias("decade")).agg(
        F.sum("rsum").alias("rsum"), F.sum("rcnt").alias("rcnt")
    )


def decade_ratings(
    ratings: DataFrame, movies: DataFrame, min_year: int = YEAR_RANGE[0], max_year: int = YEAR_RANGE[1]
) -> DataFrame:
    """``decade, avg_rating, rcnt`` rolled up from the release-year sums."""
    d = decade_totals(year_totals(movie_totals(ratings), movies, min_year, max_year))
    return d.select("decade", weighted_mean("rsum", "rcnt").alias("avg_rating"), "rcnt")


def year_volume(
    ratings: DataFrame, movies: DataFrame, min_year: int = YEAR_RANGE[0], max_year: int = YEAR_RANGE[1]
) -> DataFrame:
    """``year, rcnt``: counted ratings per release year (not a running sum)."""
    return year_totals(movie_totals(ratings), movies, min_year, max_year).select("year", "rcnt")
