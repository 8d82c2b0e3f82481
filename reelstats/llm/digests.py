"""Compact digests of operators' results: one short row for each document, finding or vector.

Each function takes the Spark session and the folder that holds the tables, applies an operator with
its production settings to the whole table, and reduces texts, spans and ids to counts and hashes, so
that two runs or two engines can be compared without moving the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reelstats.llm import (
    bpe,
    decontaminate,
    personal_data,
    quality,
    ranked_search,
    repeated_passages,
    secret_scan,
    simhash,
    source_divergence,
    token_counts,
    token_files,
    vectors,
)
from reelstats.sources.tables import read_table


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents", ["doc_id", "text"])


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """For each document: how many of its words are in benchmark passages, and of which items."""
    found = decontaminate.find_benchmark(_documents(spark, folder), read_table(spark, folder, "benchmark"))
    items = F.array_join(F.array_sort(F.col("hit_items").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        _sha256(items).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """For each document: where its token ids start in a newly written token file, their number and checksum."""
    path = token_files.write_token_file(_documents(spark, folder))
    ids = token_files.read_token_file(spark, path)
    return ids.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """For each document: how many words repeated passages cost it, and a hash of the words that stay."""
    kept = repeated_passages.remove_repeated(_documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", _sha256(F.col("kept_text")).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For each document: its SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicates(_documents(spark, folder))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """For each document: its quality score, whether it is good, and whether it was held out from training."""
    return quality.score_quality(_documents(spark, folder), read_table(spark, folder, "labels"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """For each secret: its document, place and score."""
    return secret_scan.find_secrets(_documents(spark, folder))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """For each document: how much personal data of each kind it holds, and where."""
    found = personal_data.find_personal_data(_documents(spark, folder))
    base = F.filter("spans", lambda span: span["kind"].isin(*personal_data.FORMS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, personal_data.FORMS), _sha256(listed(base)).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """For each document: how many BPE tokens it has, and hashes of their ids and of the decoded text."""
    decoded = bpe.encode_texts(_documents(spark, folder), decode=True)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("token_ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """For each vector: how many others of its label are nearly equal, and the smallest id in its group."""
    return vectors.link_vectors(read_table(spark, folder, "embeddings"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """For each benchmark item: the 50 documents that its words rank highest, and their scores."""
    return ranked_search.rank_documents(_documents(spark, folder), read_table(spark, folder, "benchmark"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """For each source of documents: how far its words differ from other sources', and which it uses most."""
    return source_divergence.source_divergence(read_table(spark, folder, "documents", ["lang", "source", "text"]))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """For each document: its bytes, its tokens, and whether they exceed a context of 512."""
    return token_counts.count_tokens(_documents(spark, folder)).drop("text")
