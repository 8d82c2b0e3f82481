"""Rating messages: reading the topic as a stream, decoding and publishing.

Production reads the topic through Spark's Kafka source. Offline the same
records (``key, value, topic, partition, offset, timestamp``) are read from
Parquet files with the file source, which gives the detectors an identical
input. Decoding and encoding accept batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.columns import event_time
from reelstats.functions.parsing import decode_rating_message, encode_rating_message
from reelstats.schemas import RATING_MESSAGES

TOPIC = "ratings-live"
PER_PARTITION_PER_SECOND = 100
TRIGGER_SECONDS = 12


def read_message_files(
    spark: SparkSession, path: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream message records from the Parquet files in ``path`` (those matching ``file_glob``).

    ``path`` may be a pattern; each match can be a file or a folder of files.
    """
    reader = spark.readStream.schema(RATING_MESSAGES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def kafka_intake_options(
    servers: str,
    topic: str = TOPIC,
    partitions: int | None = None,
    per_partition_per_second: int = PER_PARTITION_PER_SECOND,
    trigger_seconds: int = TRIGGER_SECONDS,
    starting_offsets: str = "latest",
) -> dict[str, str]:
    """Options for the Kafka source; with ``partitions`` the intake is capped per micro-batch.

    The cap is ``per_partition_per_second * trigger_seconds`` messages per
    partition, expressed as Kafka's total ``maxOffsetsPerTrigger``.
    """
    options = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting_offsets}
    if partitions:
        options["maxOffsetsPerTrigger"] = str(per_partition_per_second * trigger_seconds * partitions)
    return options


def read_kafka(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Subscribe to the ratings topic (needs the Kafka connector on the classpath)."""
    return spark.readStream.format("kafka").options(**options).load()


def decoded(raw: DataFrame, *columns: str | F.Column) -> DataFrame:
    """``columns`` of the raw messages and ``m``, the decoded message.

    Spark moves a filter on the fields of ``m`` below a plain projection, where it decodes the message again
    for each field it looks at. It moves none below a generator, so a message is decoded once.
    """
    return raw.select(*columns, F.explode(F.array(decode_rating_message("value"))).alias("m"))


def parse_messages(raw: DataFrame, plausible_only: bool = False) -> DataFrame:
    """``partition, offset, userId, movieId, rating, timestamp, event_time`` from raw records.

    Event time comes from the payload, not the broker; implausible values are
    kept as given, unless ``plausible_only`` leaves those messages out as ``plausible_messages`` does.
    """
    if plausible_only:
        rows = decoded(raw, "partition", "offset", F.unix_seconds("timestamp").alias("broker"))
        rows = rows.where(time_check(F.col("m"), F.col("broker")).isNull())
    else:
        rows = decoded(raw, "partition", "offset")
    return rows.select(
        "partition",
        "offset",
        F.col("m.userId").alias("userId"),
        F.col("m.movieId").alias("movieId"),
        F.col("m.rating").alias("rating"),
        F.col("m.timestamp").alias("timestamp"),
        event_time("m.timestamp").alias("event_time"),
    )


def to_messages(ratings: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Ratings rows as unkeyed JSON messages: ``key`` (null), ``value`` (UTF-8 JSON), ``topic``."""
    return ratings.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(encode_rating_message(), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
    )


def publish_ratings(ratings: DataFrame, path: str | None = None, kafka: dict[str, str] | None = None, topic: str = TOPIC) -> None:
    """Send every ratings row as an unkeyed message: to Kafka when ``kafka`` options are given,
    else as Parquet message records under ``path``."""
    messages = to_messages(ratings, topic)
    if kafka:
        messages.select("value", "topic").write.format("kafka").options(**kafka).save()
    else:
        messages.write.mode("overwrite").parquet(path)


MAX_LAG_SECONDS = 86400
MILLISECOND_FLOOR = 100_000_000_000


def time_check(m: F.Column, broker: F.Column, max_lag_seconds: int = MAX_LAG_SECONDS) -> F.Column:
    """Why the time of a decoded message is implausible, given its broker time in seconds, or null when it is fine (see below)."""
    ts = m.getField("timestamp")
    # Compared as doubles: an absurd payload time must not overflow the subtraction.
    lag = broker.cast("double") - ts.cast("double")
    readable = m.getField("userId").isNotNull() | m.getField("movieId").isNotNull() | m.getField("rating").isNotNull()
    return (
        F.when(ts.isNull() & readable, F.lit("missing_time"))
        .when(
            (ts >= MILLISECOND_FLOOR) & (F.abs(broker.cast("double") - F.floor(ts / 1000).cast("double")) <= max_lag_seconds),
            F.lit("milliseconds"),
        )
        .when(lag < -max_lag_seconds, F.lit("future"))
        .when(lag > max_lag_seconds, F.lit("past"))
    )


def plausible_messages(raw: DataFrame, max_lag_seconds: int = MAX_LAG_SECONDS) -> DataFrame:
    """Raw messages whose payload time may drive a watermark (others: ``implausible_event_times``)."""
    reason = time_check(F.col("m"), F.unix_seconds("timestamp"), max_lag_seconds)
    return decoded(raw, "*").where(reason.isNull()).drop("m")


def implausible_event_times(raw: DataFrame, max_lag_seconds: int = MAX_LAG_SECONDS) -> DataFrame:
    """Messages whose payload time should not drive a watermark.

    ``partition, offset, timestamp, broker_time, lag_seconds, reason`` with
    ``lag_seconds`` = broker time minus payload time. Reasons: ``missing_time``
    (a readable message without a time), ``milliseconds`` (a time at least
    1e11 that lands within ``max_lag_seconds`` of the broker time once divided
    by 1000), ``future`` and ``past`` (more than ``max_lag_seconds`` from the
    broker time). Works on a stream as well as on a table.
    """
    broker = F.unix_seconds("broker_time")
    reason = time_check(F.col("m"), broker, max_lag_seconds)
    return decoded(raw, "partition", "offset", F.col("timestamp").alias("broker_time")).select(
        "partition",
        "offset",
        F.col("m.timestamp").alias("timestamp"),
        "broker_time",
        F.try_subtract(broker, F.col("m.timestamp")).alias("lag_seconds"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())
