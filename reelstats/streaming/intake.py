"""Paced intake and late-data accounting for the rating stream.

``paced_intake`` reads the message files a bounded number per micro-batch
(with the Kafka source the cap is ``maxOffsetsPerTrigger``, see
``messages.kafka_intake_options``), parses them and delivers every batch to a
per-batch folder with its batch id, so the pacing can be audited and the
union of all batches is the whole stream, once.

``late_drops`` compares a watermarked stream's final window counts with the
batch counts of every message: the difference is what the watermark dropped.
Spark judges a row late against the watermark of the *previous* micro-batch
(the current one only evicts state), so a row is dropped once its window
ended before the event time the stream had seen one batch earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstats.streaming import messages
from reelstats.streaming.monitor import BatchFolderSink


def start_paced_intake(
    spark: SparkSession,
    folder: str,
    out: str,
    max_files_per_trigger: int = 1,
    file_glob: str | None = None,
    trigger: str | None = None,
) -> StreamingQuery:
    """Parse the message files at most ``max_files_per_trigger`` per micro-batch into ``out/sink``.

    Without ``trigger`` the query drains what is there and stops; with one
    (``"12 seconds"``) it keeps running. Offsets live in ``out/checkpoint``,
    so a restart continues where the last run stopped.
    """
    raw = messages.read_message_files(spark, folder, file_glob, max_files_per_trigger)
    parsed = messages.parse_messages(raw)
    writer = (
        parsed.writeStream.outputMode("append")
        .option("checkpointLocation", f"{out}/checkpoint")
        .foreachBatch(BatchFolderSink(f"{out}/sink"))
    )
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    return writer.start()


def intake_rows(spark: SparkSession, out: str) -> DataFrame:
    """Every delivered message once: ``partition, offset, userId, movieId, rating, timestamp, event_time``."""
    return spark.read.parquet(f"{out}/sink").drop("batch_id")


def intake_batch_sizes(spark: SparkSession, out: str) -> DataFrame:
    """Messages per micro-batch and topic partition, to audit the pacing cap."""
    return spark.read.parquet(f"{out}/sink").groupBy("batch_id", "partition").agg(F.count("*").alias("messages"))


def late_drops(streamed: DataFrame, everything: DataFrame, key: str = "movieId", count_col: str = "cnt") -> DataFrame:
    """Windows whose streamed count fell short of the full count: ``window_start, window_end, key,
    cnt, counted, dropped``."""
    s = streamed.select("window_start", key, F.col(count_col).alias("counted"))
    joined = everything.join(s, ["window_start", key], "left")
    return joined.select(
        "window_start",
        "window_end",
        key,
        F.col(count_col).alias("cnt"),
        F.coalesce("counted", F.lit(0)).alias("counted"),
        (F.col(count_col) - F.coalesce("counted", F.lit(0))).alias("dropped"),
    ).where(F.col("dropped") > 0)


def windowless(raw: DataFrame) -> DataFrame:
    """Messages that no movie's window counts, as ``movieId, cnt, status``.

    ``status`` says why: a reason of ``messages.implausible_event_times``, for which they are kept off
    the watermark, or ``unreadable`` for one without a movie or a time.
    """
    m = F.col("m")
    lacking = F.when(m["movieId"].isNull() | m["timestamp"].isNull(), "unreadable")
    status = F.coalesce(messages.time_check(m, F.unix_seconds("timestamp")), lacking)
    reasons = messages.decoded(raw, "timestamp").select(m["movieId"].alias("movieId"), status.alias("status"))
    return reasons.where("status is not null").groupBy("movieId", "status").agg(F.count("*").alias("cnt"))


def alert_gaps(streamed: DataFrame, backfill: DataFrame) -> DataFrame:
    """Alerts the stream raised with a lower count than the backfill, or not at all.

    Both inputs are ``kind, window_start, window_end, key_id, count``. Output:
    ``kind, window_start, key_id, streamed_count, backfill_count, status`` with
    status ``missed`` (no streamed alert) or ``lower``; equal alerts are left out.
    """
    s = streamed.select("kind", "window_start", "key_id", F.col("count").alias("streamed_count"))
    b = backfill.select("kind", "window_start", "key_id", F.col("count").alias("backfill_count"))
    joined = b.join(s, ["kind", "window_start", "key_id"], "left")
    status = F.when(F.col("streamed_count").isNull(), F.lit("missed")).when(
        F.col("streamed_count") < F.col("backfill_count"), F.lit("lower")
    )
    return joined.select(
        "kind", "window_start", "key_id", "streamed_count", "backfill_count", status.alias("status")
    ).where(F.col("status").isNotNull())
