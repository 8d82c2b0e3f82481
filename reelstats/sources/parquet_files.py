"""Ratings CSV to Parquet without a catalog, and the on-disk size of both formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.sources.csv_files import read_ratings_csv


def csv_to_parquet(spark: SparkSession, src: str, dst: str, compression: str = "snappy") -> DataFrame:
    """Read the raw ratings CSV (first line of each file skipped) and write compressed Parquet.

    The target is overwritten; returns the written dataset.
    """
    read_ratings_csv(spark, src, header=True).write.mode("overwrite").option("compression", compression).parquet(dst)
    return spark.read.parquet(dst)


def dataset_bytes(spark: SparkSession, path: str, glob: str | None = None) -> F.Column:
    """Total size of the files under ``path`` (matching ``glob``), as a scalar column.

    Reads file metadata only (``binaryFile`` with the content column pruned).
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).agg(F.coalesce(F.sum("length"), F.lit(0)).cast("bigint")).scalar()


def storage_footprint(spark: SparkSession, csv_path: str, parquet_path: str) -> DataFrame:
    """``csv_bytes, parquet_bytes, csv_mb, parquet_mb, reduction_pct`` of the two datasets."""
    one = spark.range(1).select(
        dataset_bytes(spark, csv_path).alias("csv_bytes"), dataset_bytes(spark, parquet_path, "*.parquet").alias("parquet_bytes")
    )
    return one.select(
        "csv_bytes",
        "parquet_bytes",
        (F.col("csv_bytes") / F.lit(1e6)).alias("csv_mb"),
        (F.col("parquet_bytes") / F.lit(1e6)).alias("parquet_mb"),
        ((F.lit(1.0) - F.col("parquet_bytes") / F.col("csv_bytes")) * F.lit(100.0)).alias("reduction_pct"),
    )
