"""User-flood jobs: ratings per user-day, their distribution, and window backfills.

The backfills run the stream monitor's own detectors over the stored
history, so batch and stream agree by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators import user_activity as ua
from reelstats.operators import windows
from reelstats.session import run_dir
from reelstats.sources import tables


def _daily(spark: SparkSession, base: str) -> DataFrame:
    return ua.user_daily(tables.read_table(spark, base, "ratings", ["userId", "timestamp"]))


def user_daily(spark: SparkSession, base: str) -> DataFrame:
    """Number of ratings each user gave on each UTC day."""
    return _daily(spark, base)


def user_daily_stats(spark: SparkSession, base: str) -> DataFrame:
    """Exact median, p95, p99 and maximum of ratings per active user-day."""
    return ua.user_daily_stats(_daily(spark, base))


def approx_user_daily_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quantiles of ratings per user-day, for very large histories."""
    return ua.approx_user_daily_quantiles(_daily(spark, base))


def user_daily_histogram(spark: SparkSession, base: str) -> DataFrame:
    """49-bin log-scale histogram of ratings per user-day, empty bins kept."""
    return ua.user_daily_histogram(spark, _daily(spark, base))


def top_user_days(spark: SparkSession, base: str, k: int = 12) -> DataFrame:
    """The busiest user-days."""
    return ua.top_user_days(_daily(spark, base), k)


def user_flood_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Quantiles of ratings per user-day; writes the histogram and the twelve busiest user-days.

    The user-day counts are written once; the summary, histogram and ranking
    are all computed from that table.
    """
    out = out or run_dir(spark, "user_flood_report")
    _daily(spark, base).write.mode("overwrite").parquet(f"{out}/user_daily")
    daily = spark.read.parquet(f"{out}/user_daily")
    ua.user_daily_histogram(spark, daily).coalesce(1).write.mode("overwrite").parquet(f"{out}/histogram")
    ua.top_user_days(daily).coalesce(1).write.mode("overwrite").parquet(f"{out}/top_user_days")
    return ua.user_daily_stats(daily)


def _events(spark: SparkSession, base: str) -> DataFrame:
    return windows.with_event_time(tables.ratings(spark, base))


def historical_rating_bombs(spark: SparkSession, base: str) -> DataFrame:
    """The stream's rating-bomb rule over the stored history."""
    return windows.detect_rating_bombs(_events(spark, base), watermark=None)


def historical_user_floods(spark: SparkSession, base: str) -> DataFrame:
    """The stream's user-flood rule over the stored history."""
    return windows.detect_user_floods(_events(spark, base), watermark=None)
