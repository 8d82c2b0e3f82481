"""Scans of the service's Parquet tables, one ``<name>.parquet`` per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Columnar scan of one table with its declared schema.

    Selecting ``columns`` here (or later; Catalyst prunes either way) keeps the
    Parquet read to those columns only.
    """
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def read_parquet(spark: SparkSession, path: str, columns: list[str] | None = None, schema=None) -> DataFrame:
    """Columnar scan of any Parquet dataset, reading only ``columns`` when given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    return df.select(*columns) if columns else df


def ratings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ratings")


def movies(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "movies")


def links(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "links")


def metadata_api(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "metadata_api")


def rating_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "rating_lines")


def rating_messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "rating_messages")


def recommend_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "recommend_requests")
