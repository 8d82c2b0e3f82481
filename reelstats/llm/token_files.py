"""Token-id files: documents' ids, each compressed on its own with a shared dictionary, in document order.

A token file is a folder of three Parquet tables:

``blocks``      runs of documents in ascending ``doc_id`` order: their compressed ids one after another, and for
                each document its id, its number of tokens and where its bytes end
``parts``       how many token ids come before each part of the blocks
``dictionary``  the zstandard dictionary, with the hash that each block names

A short document is read by its block's id range and offsets, without touching the documents beside it.
"""

from __future__ import annotations

import functools
import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T
from tokenizers import Tokenizer

from reelstats.llm.byte_level import TextEncoder, alphabet, read_vocabulary, tokenizer_path
from reelstats.llm.frames import per_row
from reelstats.session import run_dir
from reelstats.session import stored

#: Documents to train the dictionary on, about, and how many bytes of each, from anywhere in its text.
DICTIONARY_DOCUMENTS = 2_000
DICTIONARY_SAMPLE = 4_096
DICTIONARY_SIZE = 32_768
DICTIONARY_SEED = 42
#: A block ends once it holds this many bytes or documents.
BLOCK_BYTES = 1 << 20
BLOCK_DOCUMENTS = 4_096

BLOCKS = (
    "part int, block int, start long, first_id long, last_id long, dictionary_hash string,"
    " doc_ids array<long>, n_tokens array<long>, ends array<long>, frames binary"
)


@functools.lru_cache(maxsize=1)
def text_encoder(vocabulary: str) -> TextEncoder:
    """One encoder for each Python worker; the tokenizers library encodes each new word."""
    model = Tokenizer.from_str(vocabulary).model
    letters = alphabet()

    def encode(words: list[str]) -> list[bytes]:
        spelt = (word.encode().decode("latin-1").translate(letters) for word in words)
        return [np.array([token.id for token in model.tokenize(word)], np.uint32).tobytes() for word in spelt]

    return TextEncoder(vocabulary, encode)


def serialized(ids: np.ndarray, end_id: int, width: int) -> bytes:
    """The ids and the end id as little-endian numbers of ``width`` bytes."""
    return np.append(ids, end_id).astype(f"<u{width}").tobytes()


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary; with too few samples to train on, the samples themselves."""
    if sum(map(len, samples)) >= 20 * DICTIONARY_SIZE:
        return zstandard.train_dictionary(DICTIONARY_SIZE, samples).as_bytes()
    return b"".join(samples)[:DICTIONARY_SIZE] or b"empty dictionary"


def pack_blocks(dictionary_hash: str):
    """A function for ``mapInArrow`` over sorted documents: their blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, start = TaskContext.get().partitionId(), 0, 0
        ids, counts, frames, size = [], [], [], 0
        schema = pa.schema(
            [("part", pa.int32()), ("block", pa.int32())]
            + [(name, pa.int64()) for name in ("start", "first_id", "last_id")]
            + [("dictionary_hash", pa.string())]
            + [(name, pa.list_(pa.int64())) for name in ("doc_ids", "n_tokens", "ends")]
            + [("frames", pa.binary())]
        )

        def packed() -> pa.RecordBatch:
            ends = np.cumsum([len(frame) for frame in frames])
            first = next((doc_id for doc_id in ids if doc_id is not None), None)
            row = [part, block, start, first, ids[-1], dictionary_hash, ids, counts, ends, b"".join(frames)]
            return pa.RecordBatch.from_arrays([pa.array([x], field.type) for x, field in zip(row, schema)], schema=schema)

        for batch in batches:
            for doc_id, n_tokens, frame in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                ids.append(doc_id)
                counts.append(n_tokens)
                frames.append(frame)
                size += len(frame)
                if size >= BLOCK_BYTES or len(ids) >= BLOCK_DOCUMENTS:
                    yield packed()
                    block, start = block + 1, start + sum(counts)
                    ids, counts, frames, size = [], [], [], 0
        if ids:
            yield packed()

    return run


def write_token_file(docs: DataFrame, path: str | None = None, tokenizer: str | None = None, end_id: int = 0) -> str:
    """Encodes every whole text, appends ``end_id`` and writes a token file; returns its path.

    Null and empty texts consist of the end id alone. Rows with the same ``doc_id`` follow one another;
    rows without one come first. ``path`` must not exist; without it, a new folder in the session's
    shared work folder is used. ``tokenizer`` is the path of a byte-level BPE file, whose ids and the end
    id are written as 16-bit numbers if they fit, else as 32-bit ones.
    """
    spark = docs.sparkSession
    path = path or run_dir(spark, "token-file")
    content = read_vocabulary(tokenizer or tokenizer_path())
    width = 2 if max(Tokenizer.from_str(content).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    vocabulary = spark.sparkContext.broadcast(content)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text"))

    def start_sample():
        encoder = text_encoder(vocabulary.value)

        def sample(text: bytes) -> tuple[bytes]:
            start = zlib.crc32(text) % max(1, len(text) - DICTIONARY_SAMPLE + 1)
            piece = text[start : start + DICTIONARY_SAMPLE].decode("utf-8", "ignore")
            return (serialized(encoder.ids(piece), end_id, width),)

        return sample

    chosen = texts.sample(min(1.0, DICTIONARY_DOCUMENTS / max(1, texts.count())), seed=DICTIONARY_SEED)
    one = T.StructType([T.StructField("ids", T.BinaryType())])
    samples = [bytes(row.ids) for row in per_row(chosen, "text", one, start_sample).select("ids").collect()]
    dictionary = train_dictionary(samples)
    dictionary_hash = hashlib.sha256(dictionary).hexdigest()

    def start():
        encoder = text_encoder(vocabulary.value)
        compress = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).compress

        def frame(text: bytes) -> tuple[int, bytes]:
            ids = encoder.ids(text.decode("utf-8", "replace"))
            return len(ids) + 1, compress(serialized(ids, end_id, width))

        return frame

    fields = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("frame", T.BinaryType())])
    # Spark sends a sample of the sort keys to its driver, so documents stay out of them. The row number
    # lets rows that are equal in all else, as many without an id may be, go to several tasks.
    frames = per_row(texts, "text", fields, start).drop("text")
    frames = frames.withColumns({"hash": F.xxhash64("frame"), "row": F.monotonically_increasing_id()})
    order = ["doc_id", "n_tokens", "hash", "row"]
    frames = stored(frames, "token-frames").repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = frames.select("doc_id", "n_tokens", "frame").mapInArrow(pack_blocks(dictionary_hash), BLOCKS)
    blocks.write.parquet(f"{path}/blocks")
    written = spark.read.parquet(f"{path}/blocks")
    sizes = written.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes.select("part", before.cast("long").alias("before")).write.parquet(f"{path}/parts")
    row = [(dictionary_hash, dictionary, width)]
    spark.createDataFrame(row, "hash string, content binary, id_bytes int").write.parquet(f"{path}/dictionary")
    return path


def read_token_file(spark: SparkSession, path: str, doc_id: int | None = None) -> DataFrame:
    """``doc_id``, ``start`` (token ids before the document), ``n_tokens`` and ``ids``, little-endian 32-bit numbers.

    With ``doc_id``, only that document is decompressed, from the blocks whose range holds it.
    """
    dictionaries = {row["hash"]: (bytes(row["content"]), row["id_bytes"]) for row in spark.read.parquet(f"{path}/dictionary").collect()}
    blocks = spark.read.parquet(f"{path}/blocks")
    if doc_id is not None:
        blocks = blocks.where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
    blocks = blocks.join(spark.read.parquet(f"{path}/parts"), "part")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {
            name: (zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content)).decompress, f"<u{width}")
            for name, (content, width) in dictionaries.items()
        }
        for batch in batches:
            for start, name, ids, counts, ends, frames in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                decompress, kind = readers[name]
                counts, ends = np.array(counts), np.array([0, *ends])
                starts = start + np.cumsum(counts) - counts
                wanted = [i for i, found in enumerate(ids) if doc_id in (None, found)]
                data = (np.frombuffer(decompress(frames[ends[i] : ends[i + 1]]), kind).astype("<u4").tobytes() for i in wanted)
                columns = [[ids[i] for i in wanted], starts[wanted], counts[wanted], list(data)]
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), ["doc_id", "start", "n_tokens", "ids"])

    start = (F.col("before") + F.col("start")).alias("start")
    rows = blocks.select(start, "dictionary_hash", "doc_ids", "n_tokens", "ends", "frames")
    return rows.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")
