"""Per-user daily activity: flood detection over the stored rating history.

The history is reduced to one count per (user, day) with a partially
aggregated shuffle; a bot with thousands of ratings a day contributes one
partial row per task. Quantiles over the user-day counts are exact: Spark's
``percentile`` keeps a value-to-frequency map, whose size is the number of
*distinct* counts (bounded by the largest daily count), not the number of
user-days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions.columns import day_to_date, epoch_day, log_bin, log_edge

QUANTILES = (0.5, 0.95, 0.99)
HISTOGRAM_BINS = 49


def user_daily(ratings: DataFrame) -> DataFrame:
    """``userId, day, date, cnt``: rows per user and UTC day; any rating, duplicates counted.

    A timestamp whose day number does not fit an INT is left out.
    """
    day = epoch_day("timestamp")
    counts = (
        ratings.where(F.col("userId").isNotNull() & day.isNotNull())
        .groupBy("userId", day.alias("day"))
        .agg(F.count("*").alias("cnt"))
    )
    return counts.select("userId", "day", day_to_date("day").alias("date"), "cnt")


def user_daily_stats(daily: DataFrame) -> DataFrame:
    """``median, p95, p99, max_cnt, user_days``: exact, linearly interpolated quantiles."""
    q = F.percentile("cnt", list(QUANTILES))
    return daily.agg(q.alias("q"), F.max("cnt").alias("max_cnt"), F.count("*").alias("user_days")).select(
        F.col("q")[0].alias("median"),
        F.col("q")[1].alias("p95"),
        F.col("q")[2].alias("p99"),
        "max_cnt",
        "user_days",
    )


def approx_user_daily_quantiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (observed values, rank error at most n / accuracy) for huge histories."""
    q = F.percentile_approx("cnt", list(QUANTILES), accuracy)
    return daily.agg(q.alias("q"), F.max("cnt").alias("max_cnt"), F.count("*").alias("user_days")).select(
        F.col("q")[0].cast("bigint").alias("median"),
        F.col("q")[1].cast("bigint").alias("p95"),
        F.col("q")[2].cast("bigint").alias("p99"),
        "max_cnt",
        "user_days",
    )


def user_daily_histogram(spark: SparkSession, daily: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """``bin, lo, hi, user_days``: log-spaced bins from 1 to the largest count, empty bins kept.

    The maximum is a scalar subquery (one value), not a join; bin counts are
    a partial aggregate with at most ``bins`` groups.
    """
    mx = daily.agg(F.max("cnt")).scalar()
    counted = daily.select(log_bin("cnt", mx, bins).alias("bin")).groupBy("bin").agg(F.count("*").alias("n"))
    nbins = F.when(mx <= 1, F.lit(1)).otherwise(F.lit(bins))
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin")).where(F.col("bin") < nbins)
    return (
        frame.join(counted, "bin", "left")
        .select(
            "bin",
            log_edge("bin", mx, bins).alias("lo"),
            F.when(mx <= 1, F.lit(1.0)).otherwise(log_edge(F.col("bin") + 1, mx, bins)).alias("hi"),
            F.coalesce("n", F.lit(0)).cast("bigint").alias("user_days"),
        )
        .orderBy("bin")
    )


def user_day_order() -> list:
    """Largest count first; ties to the lower user id, then the earlier day."""
    return [F.desc("cnt"), F.asc("userId"), F.asc("day")]


def top_user_days(daily: DataFrame, k: int = 12) -> DataFrame:
    """``rank, userId, date, cnt``: the busiest user-days; a ranking, no threshold."""
    top = daily.orderBy(*user_day_order()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*user_day_order())).alias("rank"), "userId", "date", "cnt")
