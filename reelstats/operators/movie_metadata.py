"""What the metadata service has answered so far: its fields by movie, wrong links, and lookups still to make."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.columns import release_year
from reelstats.operators.ranking import numbered
from reelstats.operators.rating_stats import movie_baseline, movie_totals

NOT_FOUND = 404


def read_answers(responses: DataFrame) -> DataFrame:
    """``tmdbId, status, fields``: the fields of a 200 answer that is a JSON object, else null."""
    fields = F.try_variant_get(F.try_parse_json("body"), "$", "map<string,variant>")
    return responses.select("tmdbId", "status", F.when(F.col("status") == 200, fields).alias("fields"))


def field(name: str, kind: str, *types: str) -> Column:
    """The field ``name`` as ``kind`` if its JSON value has one of ``types``, else null. Names are case-sensitive."""
    value = F.element_at("fields", F.lit(name))
    typed = F.regexp_extract(F.schema_of_variant(value), r"^\w+", 0).isin(*types)
    return F.when(typed, F.try_variant_get(value, "$", kind))


def text_field(name: str) -> Column:
    return field(name, "string", "STRING")


def date_field(name: str) -> Column:
    """A text that is a valid date, written YYYY-MM-DD."""
    text = text_field(name)
    return F.when(text.rlike(r"\A\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def movie_master(movies: DataFrame, links: DataFrame, responses: DataFrame, ratings: DataFrame) -> DataFrame:
    """The catalogue with external ids, the service's metadata and rating totals, one row per movie.

    Ratings are summed by movie first; movies that share an external id share its metadata.
    """
    known = read_answers(responses).where("fields is not null").select(
        "tmdbId",
        F.lit(True).alias("found"),
        text_field("original_title").alias("original_title"),
        text_field("original_language").alias("original_language"),
        date_field("release_date").alias("release_date"),
        field("runtime", "bigint", "BIGINT").alias("runtime"),
        field("vote_average", "double", "BIGINT", "DECIMAL", "DOUBLE").alias("vote_average"),
    )
    joined = movies.join(links, "movieId", "left").join(known, "tmdbId", "left").join(movie_baseline(ratings), "movieId", "left")
    return joined.select(
        "movieId",
        "title",
        "genres",
        release_year("title").alias("year"),
        "imdbId",
        "tmdbId",
        F.coalesce("found", F.lit(False)).alias("has_metadata"),
        "original_title",
        "original_language",
        "release_date",
        "runtime",
        "vote_average",
        F.coalesce("movie_cnt", F.lit(0)).alias("rcnt"),
        F.col("movie_avg").alias("avg_rating"),
    )


def doubtful_links(links: DataFrame, movies: DataFrame, responses: DataFrame) -> DataFrame:
    """Links that probably lead to another movie's metadata: ``movieId, tmdbId, shared, imdb_differs, year_differs``.

    A check whose values are missing or of another type is false.
    """
    linked = links.where("tmdbId is not null")
    linked = linked.withColumn("shared", F.count("*").over(Window.partitionBy("tmdbId")) > 1)
    answers = read_answers(responses).select(
        "tmdbId", F.nullif(text_field("imdb_id"), F.lit("")).alias("imdb"), F.year(date_field("release_date")).alias("released")
    )
    years = movies.select("movieId", release_year("title").alias("year"))
    joined = linked.join(answers, "tmdbId", "left").join(years, "movieId", "left")
    differs = {"imdb_differs": F.col("imdb") != F.concat(F.lit("tt"), "imdbId"), "year_differs": F.col("year") != F.col("released")}
    checks = [F.coalesce(check, F.lit(False)).alias(name) for name, check in differs.items()]
    return joined.select("movieId", "tmdbId", "shared", *checks).where("shared or imdb_differs or year_differs")


def open_lookups(links: DataFrame, responses: DataFrame, ratings: DataFrame) -> DataFrame:
    """External ids without a final answer, those of the most rated movies first: ``rank, tmdbId, movies, rcnt``.

    Final are a readable object and the news that there is no such record.
    """
    final = read_answers(responses).where((F.col("status") == NOT_FOUND) | F.col("fields").isNotNull())
    linked = links.where("tmdbId is not null").join(final, "tmdbId", "left_anti").join(movie_totals(ratings), "movieId", "left")
    waiting = linked.groupBy("tmdbId").agg(F.count("*").alias("movies"), F.coalesce(F.sum("rcnt"), F.lit(0)).alias("rcnt"))
    ranked = numbered(waiting, [F.desc("rcnt"), "tmdbId"], "place")
    return ranked.select((F.col("place") + 1).alias("rank"), "tmdbId", "movies", "rcnt")
