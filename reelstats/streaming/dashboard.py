"""The dashboard's numbers for each 12-second window of the rating stream, exact however late messages come.

Each micro-batch stores its counts by window and user or movie, then works out the rows of the windows it
touched from the counts of all batches. So different users are counted exactly without a state that grows
with the stream. A replayed batch overwrites its own folders.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstats.functions.columns import event_time, is_bomb_rating, valid_rating
from reelstats.functions.parsing import decode_rating_message
from reelstats.operators.windows import BOMB_MIN_COUNT, FLOOD_MIN_COUNT, WINDOW
from reelstats.streaming.landing import near_broker_time

COUNTS = "window_start timestamp, kind string, id long, messages long, alarming long, ratings long, total double"
ROWS = (
    "window_start timestamp, window_end timestamp, messages long, users long, movies long, avg_rating double, "
    "bombs long, floods long"
)


def window_counts(raw: DataFrame) -> DataFrame:
    """Counts of raw messages by window and ``kind`` (user or movie) with its ``id``.

    ``messages`` and ``ratings`` count those sent within a day of their broker time; ``alarming`` counts
    what the detectors look at, whenever it arrived: all messages of a user, one-star ratings of a movie.
    """
    sent = raw.select(F.col("timestamp").alias("broker"), decode_rating_message("value").alias("m")).select("broker", "m.*")
    near = F.coalesce(near_broker_time(F.col("broker"), F.col("timestamp")), F.lit(False))
    sides = F.array(
        F.struct(F.lit("user").alias("kind"), F.col("userId").alias("id"), F.lit(True).alias("alarming")),
        F.struct(F.lit("movie").alias("kind"), F.col("movieId").alias("id"), is_bomb_rating("rating").alias("alarming")),
    )
    rated = near & valid_rating("rating")
    rows = sent.select(F.window(event_time("timestamp"), WINDOW)["start"].alias("window_start"), near.alias("near"), rated.alias("rated"), "rating", F.explode(sides).alias("side"))
    return rows.groupBy("window_start", "side.kind", "side.id").agg(
        F.count_if("near").alias("messages"),
        F.count_if("side.alarming").alias("alarming"),
        F.count_if("rated").alias("ratings"),
        F.coalesce(F.sum(F.when(F.col("rated"), F.col("rating").cast("double"))), F.lit(0.0)).alias("total"),
    )


def window_rows(counts: DataFrame) -> DataFrame:
    """The dashboard's row for each window with a message sent within a day of its broker time."""
    sums = [F.sum(name).alias(name) for name in ("messages", "alarming", "ratings", "total")]
    own = counts.groupBy("window_start", "kind", "id").agg(*sums)
    user, movie, known = F.col("kind") == "user", F.col("kind") == "movie", F.col("id").isNotNull()
    # Each message is counted on both sides; one of them gives the totals.
    rows = own.groupBy("window_start").agg(
        F.sum(F.when(user, F.col("messages"))).alias("messages"),
        F.count_if(user & known & (F.col("messages") > 0)).alias("users"),
        F.count_if(movie & known & (F.col("messages") > 0)).alias("movies"),
        F.try_divide(F.sum(F.when(user, F.col("total"))), F.sum(F.when(user, F.col("ratings")))).alias("avg_rating"),
        F.count_if(movie & known & (F.col("alarming") >= BOMB_MIN_COUNT)).alias("bombs"),
        F.count_if(user & known & (F.col("alarming") >= FLOOD_MIN_COUNT)).alias("floods"),
    )
    end = (F.col("window_start") + F.expr(f"INTERVAL {WINDOW}")).alias("window_end")
    return rows.where("messages > 0").select("window_start", end, *rows.columns[1:])


@dataclass
class DashboardSink:
    """``foreachBatch`` target that brings the rows of a batch's windows up to date below ``out``."""

    out: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, own = batch.sparkSession, f"{self.out}/counts/batch_id={batch_id}"
        window_counts(batch).sortWithinPartitions("window_start").write.mode("overwrite").parquet(own)
        touched = spark.read.schema(COUNTS).parquet(own).select("window_start").distinct()
        first, last = touched.agg(F.min("window_start").cast("string"), F.max("window_start").cast("string")).first()
        # The range lets Parquet skip what older batches stored; the join picks the windows.
        counts = spark.read.schema(COUNTS).parquet(f"{self.out}/counts")
        counts = counts.where(F.col("window_start").between(F.lit(first).cast("timestamp"), F.lit(last).cast("timestamp")))
        rows = window_rows(counts.join(touched, "window_start", "left_semi"))
        rows.write.mode("overwrite").parquet(f"{self.out}/rows/batch_id={batch_id}")


def start_dashboard(raw: DataFrame, out: str, trigger: str | None = None) -> StreamingQuery:
    """Keep the dashboard of the message stream ``raw`` below ``out``, from where the last run stopped.

    Without ``trigger`` the query drains what is there and stops.
    """
    raw.sparkSession.createDataFrame([], ROWS).write.mode("overwrite").parquet(f"{out}/rows/batch_id=-1")
    writer = raw.writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(DashboardSink(out))
    return (writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)).start()


def dashboard_rows(spark: SparkSession, out: str) -> DataFrame:
    """The latest row of each window."""
    rows = spark.read.schema(f"{ROWS}, batch_id long").parquet(f"{out}/rows")
    latest = F.max_by(F.struct(*rows.columns[1:-1]), "batch_id").alias("latest")
    return rows.groupBy("window_start").agg(latest).select("window_start", "latest.*")
