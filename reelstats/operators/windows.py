"""Event-time window detectors shared by the stream monitor and the batch backfill.

The same functions accept a streaming or a batch DataFrame of parsed ratings
(``userId, movieId, rating, timestamp, event_time``). Windows are tumbling,
``[start, start + size)`` aligned to the epoch. On a stream the watermark
bounds state and drops rows of windows it has passed; on a batch it is a
no-op, which is what makes the backfill equal to the stream's final answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.columns import at_least, event_time, is_bomb_rating

WINDOW = "12 seconds"
WATERMARK = "12 seconds"
BOMB_RATING = 1.0
BOMB_MIN_COUNT = 3
FLOOD_MIN_COUNT = 5


def with_event_time(ratings: DataFrame) -> DataFrame:
    """Add ``event_time`` from the Unix-seconds ``timestamp``."""
    return ratings.withColumn("event_time", event_time("timestamp"))


def windowed_count(
    events: DataFrame, key: str, count_name: str = "cnt", size: str = WINDOW, watermark: str | None = WATERMARK
) -> DataFrame:
    """Count rows per ``size`` window and ``key``: ``window_start, window_end, key, count_name``.

    Rows without a key or an event time are left out. The count is a partial
    aggregate, so a hot key costs one partial row per task before the shuffle.
    """
    keyed = events.where(F.col(key).isNotNull() & F.col("event_time").isNotNull())
    if watermark:
        keyed = keyed.withWatermark("event_time", watermark)
    if not keyed.isStreaming:
        # The start alone names a window. Grouping by it takes half the memory of grouping by start and end.
        rows = keyed.select(F.window("event_time", size)["start"].alias("window_start"), key)
        counts = rows.groupBy("window_start", key).agg(F.count("*").alias(count_name))
        return counts.select("window_start", (F.col("window_start") + F.expr(f"INTERVAL {size}")).alias("window_end"), key, count_name)
    counts = keyed.groupBy(F.window("event_time", size).alias("window"), F.col(key)).agg(
        F.count("*").alias(count_name)
    )
    return counts.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), key, count_name
    )


def detect_rating_bombs(
    events: DataFrame,
    rating: float = BOMB_RATING,
    min_count: int = BOMB_MIN_COUNT,
    size: str = WINDOW,
    watermark: str | None = WATERMARK,
) -> DataFrame:
    """Windows in which one movie gets at least ``min_count`` ratings of exactly ``rating``.

    The rating filter comes before the watermark, so only one-star ratings move
    it. Counts are of messages, not distinct users.
    """
    bombs = events.where(is_bomb_rating("rating", rating))
    counts = windowed_count(bombs, "movieId", "count_1_star", size, watermark)
    return counts.where(at_least("count_1_star", min_count))


def detect_user_floods(
    events: DataFrame, min_count: int = FLOOD_MIN_COUNT, size: str = WINDOW, watermark: str | None = WATERMARK
) -> DataFrame:
    """Windows in which one user sends at least ``min_count`` ratings of any value."""
    counts = windowed_count(events, "userId", "count_user", size, watermark)
    return counts.where(at_least("count_user", min_count))


def bomb_participants(events: DataFrame, rating: float = BOMB_RATING, min_count: int = BOMB_MIN_COUNT, size: str = WINDOW) -> DataFrame:
    """Users behind each rating-bomb window: ``window_start, window_end, movieId, userId, messages``.

    Messages are counted by window, movie and user first, so a hot movie or a bot costs one row for each
    of its windows; a window's total is then the sum over its users. Messages without a user id count
    toward the total but have no row.
    """
    stars = events.where(is_bomb_rating("rating", rating) & F.col("movieId").isNotNull())
    sent = stars.groupBy(F.window("event_time", size).alias("w"), "movieId", "userId").agg(F.count("*").alias("messages"))
    total = F.sum("messages").over(Window.partitionBy("w", "movieId"))
    bombs = sent.withColumn("total", total).where(at_least("total", min_count) & F.col("userId").isNotNull())
    return bombs.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "movieId", "userId", "messages")


def movie_window_counts(events: DataFrame, size: str = WINDOW, watermark: str | None = WATERMARK) -> DataFrame:
    """Stateful count of ratings per movie and window, without a threshold."""
    return windowed_count(events, "movieId", "cnt", size, watermark)


ALERT_KINDS = {
    "rating_bomb": ("movieId", "count_1_star", "rating bomb suspected: movie %d got %d one-star ratings in 12 s from %s"),
    "user_flood": ("userId", "count_user", "rating flood suspected: user %d sent %d ratings in 12 s from %s"),
}


def as_alerts(counts: DataFrame, kind: str) -> DataFrame:
    """Detector rows to ``kind, window_start, window_end, key_id, count``."""
    key, count_col, _ = ALERT_KINDS[kind]
    return counts.select(
        F.lit(kind).alias("kind"),
        "window_start",
        "window_end",
        F.col(key).alias("key_id"),
        F.col(count_col).alias("count"),
    )


def alert_message() -> Column:
    """Readable text of an alert row (``kind, key_id, window_start, count``)."""
    start = F.col("window_start").cast("string")
    return F.when(
        F.col("kind") == "rating_bomb", F.format_string(ALERT_KINDS["rating_bomb"][2], "key_id", "count", start)
    ).otherwise(F.format_string(ALERT_KINDS["user_flood"][2], "key_id", "count", start))


def format_alerts(alerts: DataFrame) -> DataFrame:
    """Readable alert records ``kind, key_id, window_start, count, message``."""
    return alerts.select("kind", "key_id", "window_start", "count", alert_message().alias("message"))
