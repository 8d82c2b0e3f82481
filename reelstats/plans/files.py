"""Jobs over newly arrived ratings CSV files (a folder of files, possibly in subfolders)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import cleaning
from reelstats.plans.recommender import fit_and_recommend
from reelstats.recommend import als
from reelstats.sources import csv_files


def clean_rating_files(spark: SparkSession, csv_path: str, out: str) -> DataFrame:
    """Parse every line strictly (a header line fails like any bad line), keep valid rows and
    write them as headerless ``userId,movieId,rating`` CSV under ``out``; returns what was written."""
    raw = csv_files.read_ratings_csv(spark, csv_path, header=False)
    csv_files.write_clean_ratings(cleaning.clean_ratings(raw), out)
    return csv_files.read_clean_ratings(spark, out)


def train_and_evaluate(spark: SparkSession, csv_path: str, out: str) -> DataFrame:
    """Clean the files, split, fit, store the model and recommendations, reload the model and score it.

    Returns ``clean_rows, train_rows, test_rows, scored_rows, rmse``. The
    score comes from the model read back from storage, not the one in memory.
    """
    clean = clean_rating_files(spark, csv_path, f"{out}/clean")
    fit_and_recommend(spark, clean, f"{out}/trained")
    reloaded = als.load_model(f"{out}/trained/model")
    split = als.split_ratings(clean)
    scored = als.rmse(als.predict(reloaded, als.test_side(split))).select(F.struct("scored_rows", "rmse")).scalar()
    counts = split.agg(
        F.count("*").alias("clean_rows"),
        F.count_if(~F.col("is_test")).alias("train_rows"),
        F.count_if(F.col("is_test")).alias("test_rows"),
    )
    return counts.select(
        "clean_rows",
        "train_rows",
        "test_rows",
        scored.getField("scored_rows").alias("scored_rows"),
        scored.getField("rmse").alias("rmse"),
    )
