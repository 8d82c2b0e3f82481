"""Declared schemas of every table the jobs read or write. Nothing is inferred."""

from pyspark.sql import types as T

RATINGS = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("rating", T.FloatType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

CLEAN_RATINGS = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("rating", T.FloatType()),
    ]
)

MOVIES = T.StructType(
    [
        T.StructField("movieId", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

LINKS = T.StructType(
    [
        T.StructField("movieId", T.LongType()),
        T.StructField("imdbId", T.StringType()),
        T.StructField("tmdbId", T.LongType()),
    ]
)

METADATA_API = T.StructType(
    [
        T.StructField("tmdbId", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

RATING_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Raw ratings CSV as text: the four fields exactly as written in the file.
RAW_RATING_FIELDS = T.StructType(
    [
        T.StructField("userId", T.StringType()),
        T.StructField("movieId", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

RATING_MESSAGES = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

RECOMMEND_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("userId", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

TABLES = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "links": LINKS,
    "metadata_api": METADATA_API,
    "rating_lines": RATING_LINES,
    "rating_messages": RATING_MESSAGES,
    "recommend_requests": RECOMMEND_REQUESTS,
}
