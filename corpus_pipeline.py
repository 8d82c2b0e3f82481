"""Prepares a corpus for training: from raw documents to token ids.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables beside ``documents``, and
returns what it keeps of ``docs``. All but the last return the same columns as ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.llm import bpe, decontaminate, personal_data, quality, simhash
from reelstats.session import stored
from reelstats.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return quality.without_bad_quality(docs, read_table(spark, folder, "labels"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each group whose SimHash fingerprints are at most 3 bits apart, step by step."""
    return simhash.without_near_duplicates(docs, shingle=3, distance=3)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    return decontaminate.without_benchmark(docs, read_table(spark, folder, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes personal data, and words that reveal it, out of the texts."""
    return personal_data.redact(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the texts' BPE token ids."""
    return bpe.encode_texts(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_texts),
    ("personal data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents``, each to the written result of the one before."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, folder)
