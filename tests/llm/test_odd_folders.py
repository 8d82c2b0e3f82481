"""Every corpus query and the whole pipeline on tables that are empty or hold nulls, repeats and clashing columns."""

from __future__ import annotations

import pytest

import corpus_pipeline
from reelstats.llm import chat_format, digests
from reelstats.sources.tables import read_table

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, N_Words string, spans int, score string",
    "labels": "doc_id long, quality int, toxic int, text string",
    "benchmark": "item_id string, text string, n_words int",
    "embeddings": "vec_id long, embedding array<float>, label int, id string, copies string, cell int",
    "conversations": "conv_id long, turn int, role string, text string, content int",
}
#: Made-up texts: a passage that a benchmark item holds, contact data, and the same text three times.
LEAK = "one two three four five six seven eight nine ten eleven"
TEXTS = [None, "", " \n", LEAK.upper(), "write to jo@x.com or 10.0.0.1", *["a text that comes three times"] * 3, "é\U0001f600 " * 3000]
ROWS = {
    "documents": [(i, text, None, "s", "x", 1, "y") for i, text in enumerate(TEXTS)]
    + [(5, TEXTS[5], None, "s", "x", 1, "y"), (5, "another text with the same id", "en", None, None, None, None), (None, "no id", None, None, None, None, None)],
    "labels": [(i, i % 2, 0, "z") for i in range(8)] + [(1, None, None, None), (None, 1, 0, None), (2, 0, 0, "z")],
    "benchmark": [("7", LEAK, 1), ("7", LEAK, 1), (None, LEAK, 1), ("8", None, None), ("9", "", None)],
    "embeddings": [(0, [1.0, 0.0], 1, "a", "b", 1), (0, [1.0, 0.0], 1, "a", "b", 1), (1, [2.0, 0.0], 1, None, None, None), (None, [0.0, 1.0], 1, None, None, None), (3, None, None, None, None, None)],
    "conversations": [(1, 0, "user", "hi", 1), (1, 0, "user", "hi", 1), (1, None, None, None, None), (None, 1, "assistant", "", None)],
}
QUERIES = [
    digests.benchmark_hits,
    digests.token_file_contents,
    digests.repeated_words,
    digests.near_duplicate_groups,
    digests.quality_scores,
    digests.personal_data_spans,
    digests.token_round_trips,
]


@pytest.fixture(scope="module", params=["empty", "odd"])
def folder(request, spark, scratch):
    path = f"{scratch}/{request.param}-corpus"
    for name, schema in SCHEMAS.items():
        rows = ROWS[name] if request.param == "odd" else []
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_one_row_for_each_document(spark, folder, query):
    ids = sorted(str(row["doc_id"]) for row in read_table(spark, folder, "documents").collect())
    assert sorted(str(row["doc_id"]) for row in query(spark, folder).collect()) == ids


def test_secrets_vectors_and_conversations(spark, folder):
    assert digests.secrets(spark, folder).collect() == []
    vectors = read_table(spark, folder, "embeddings")
    links = [tuple(row) for row in digests.vector_links(spark, folder).collect()]
    expected = [(0, 2, 0, True), (0, 2, 0, True), (1, 2, 0, False), (3, 0, 3, True), (None, 0, None, True)]
    assert sorted(links, key=str) == (sorted(expected, key=str) if vectors.count() else [])
    turns = read_table(spark, folder, "conversations")
    formatted = chat_format.conversation_digests(turns).collect()
    assert sum(row["n_turns"] for row in formatted) == turns.count()
    assert len(formatted) == turns.select("conv_id").distinct().count()


def test_stages_keep_columns(spark, folder):
    docs = read_table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert kept.count() <= docs.count(), name
    assert corpus_pipeline.run(spark, folder).count() <= docs.count()
