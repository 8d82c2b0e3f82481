"""Every movie's mean rating, kept current by the live stream on top of the stored history.

A run first adds up the history and the ratings that earlier runs landed. Then each micro-batch is landed,
its ratings are added up by movie, and a new version of the table is published. Ratings that the history
holds already are left out, so loading landed ratings into the history changes no mean.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstats.functions.columns import is_counted
from reelstats.session import run_dir
from reelstats.sources import versions
from reelstats.streaming import landing

TOTALS = "movieId long, cnt long, total double"


def totals_by_movie(ratings: DataFrame, *by: str) -> DataFrame:
    """``movieId, cnt, total`` of the ratings that have a movie and a value."""
    counted = ratings.where(F.col("movieId").isNotNull() & is_counted("rating"))
    return counted.groupBy("movieId", *by).agg(F.count("*").alias("cnt"), F.sum(F.col("rating").cast("double")).alias("total"))


def not_in_history(live: DataFrame, history: DataFrame) -> DataFrame:
    """The ``live`` ratings that ``history`` has no equal row for; only its rows of the same time are compared."""
    first, last = live.agg(F.min("timestamp"), F.max("timestamp")).first()
    same_time = history.where(F.col("timestamp").between(first, last)).select(*landing.RATING).distinct()
    return live.join(same_time, landing.RATING, "left_anti")


@dataclass
class MeansSink:
    """``foreachBatch`` target that lands a batch below ``out`` and publishes the means with its ratings."""

    history: DataFrame
    out: str
    run: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        landing.LandingSink(f"{self.out}/messages")(batch, batch_id)
        live = self.landed().where(F.col("batch_id") == batch_id)
        totals_by_movie(not_in_history(live, self.history)).write.mode("overwrite").parquet(f"{self.run}/live/batch_id={batch_id}")
        self.publish()

    def landed(self) -> DataFrame:
        return landing.landed_messages(self.history.sparkSession, f"{self.out}/messages").where("outcome = 'stored'")

    def begin(self) -> None:
        """Adds up the history and, batch by batch, what has been landed before."""
        spark = self.history.sparkSession
        totals_by_movie(self.history).write.parquet(f"{self.run}/stored")
        spark.createDataFrame([], TOTALS).write.parquet(f"{self.run}/live/batch_id=-1")
        before = totals_by_movie(not_in_history(self.landed(), self.history), "batch_id")
        before.repartition("batch_id").write.mode("append").partitionBy("batch_id").parquet(f"{self.run}/live")
        self.publish()

    def publish(self) -> None:
        spark = self.history.sparkSession
        stored, live = (
            spark.read.schema(TOTALS).parquet(f"{self.run}/{side}").select("movieId", "cnt", "total", F.lit(side == "live").alias("live"))
            for side in ("stored", "live")
        )
        means = stored.unionByName(live).groupBy("movieId").agg(
            F.coalesce(F.sum(F.when(~F.col("live"), F.col("cnt"))), F.lit(0)).cast("long").alias("stored_cnt"),
            F.coalesce(F.sum(F.when(F.col("live"), F.col("cnt"))), F.lit(0)).cast("long").alias("live_cnt"),
            (F.sum("total") / F.sum("cnt")).alias("avg_rating"),
        )
        versions.publish(spark, f"{self.out}/means", means.write.parquet)


def start_means(raw: DataFrame, history: DataFrame, out: str, trigger: str | None = None) -> StreamingQuery:
    """Keep the means of ``history`` and the message stream ``raw`` current below ``out``.

    A run goes on where the last one with the same ``out`` stopped. Without ``trigger`` the query drains
    what is there and stops.
    """
    landing.prepare_landing(raw.sparkSession, out)
    sink = MeansSink(history, out, run_dir(raw.sparkSession, "movie-means"))
    sink.begin()
    writer = raw.writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(sink)
    return (writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)).start()


def current_means(spark: SparkSession, out: str) -> DataFrame:
    """``movieId, stored_cnt, live_cnt, avg_rating`` as published last."""
    return spark.read.parquet(versions.current(spark, f"{out}/means"))
