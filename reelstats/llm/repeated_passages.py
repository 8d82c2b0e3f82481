"""Removes passages that repeat across or within documents, behind a count-min prefilter.

A window is ``window`` consecutive words. A first pass counts windows in one count-min sketch for each
task, and the merged sketches overestimate how often each window occurs. Neighbouring windows mostly
share an anchor, the run of slightly fewer words with the smallest hash among those in the window. Equal
windows have equal anchors, so an anchor occurs at least as often as each of its windows, and it is
anchors that the sketch counts: a third as many. A second pass groups only the windows that the sketch
calls repeated, and finds where each occurs first. All its later occurrences
go. A window that was called repeated by mistake is the first of its kind and stays, so the sketch's size
affects speed, not results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, functions as F, types as T

from reelstats.llm.frames import as_bytes, per_row, unused

#: Counters in each of the sketch's two rows are 2 to this power at most: 32 MB a row and bit.
MAX_SKETCH_BITS = 28
#: A sketch travels in so many parts a row, which are merged side by side.
SKETCH_PARTS = 64
#: Windows counted at once.
COUNT_AT_ONCE = 1 << 21
#: Odd factors that mix the two independent hashes of a window.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: An anchor has so many words less than its window.
ANCHOR_ROOM = 4
LAST_ID = (1 << 63) - 1

PART = "part int, once binary, more binary"
REMOVED = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_removed", T.LongType()),
        T.StructField("kept_text", T.StringType()),
    ]
)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(single: np.ndarray, window: int) -> list[np.ndarray]:
    """Two 64-bit hashes for each run of ``window`` words, from the words' hashes."""
    count = len(single) - window + 1
    if count < 1:
        return [np.zeros(0, np.uint64)] * 2
    hashes = []
    for factor in map(np.uint64, FACTORS):

        def joined(first: np.ndarray, size: int, rest: np.ndarray, factor=factor) -> np.ndarray:
            first = first[: len(rest) - size]
            return (first ^ (first >> np.uint64(31))) * factor + rest[size:]

        run, size, whole, covered = single, 1, None, 0
        while True:  # runs of 1, 2, 4, ... words, and of the sizes that add up to the window
            if window & size:
                whole = run if whole is None else joined(run, size, whole)
                covered += size
            if covered == window:
                break
            run, size = joined(run, size, run), 2 * size
        whole = (whole ^ (whole >> np.uint64(29))) * factor
        hashes.append((whole ^ (whole >> np.uint64(32)))[:count])
    return hashes


def window_anchors(single: np.ndarray, window: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The hashes of all runs that can be anchors, and which of them is the anchor of each window."""
    room = min(ANCHOR_ROOM, window - 1)
    runs = window_hashes(single, window - room)
    count = max(0, len(single) - window + 1)
    places, least = np.arange(count), runs[0][:count]
    for shift in range(1, room + 1):
        other = runs[0][shift : shift + count]
        places = np.where(other < least, np.arange(shift, shift + count), places)
        least = np.minimum(other, least)
    return runs, places


def count_cells(once: np.ndarray, more: np.ndarray, cells: np.ndarray) -> None:
    """Counts ``cells`` up to two, in one bit set for each count."""
    cells = np.sort(cells)
    again = np.zeros(len(cells), bool)
    again[1:] = cells[1:] == cells[:-1]
    for repeated, chosen in ((False, cells[~again]), (True, np.unique(cells[again]))):
        if len(chosen):
            places = chosen >> np.uint64(3)
            starts = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
            bits = np.bitwise_or.reduceat(np.uint8(1) << (chosen & np.uint64(7)).astype(np.uint8), starts)
            places = places[starts]
            more[places] |= bits if repeated else once[places] & bits
            once[places] |= bits


def pack_bits(bits: np.ndarray) -> bytes:
    """A sparse bit set as the gaps between its bits, which compress better than the bits do."""
    gaps = np.diff(np.flatnonzero(np.unpackbits(bits)), prepend=0).astype("<u4")
    return zstandard.compress(gaps.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpack_bits(packed: bytes, size: int) -> np.ndarray:
    """The bit set of ``size`` bytes that ``pack_bits`` was given."""
    gaps = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
    bits = np.zeros(8 * size, bool)
    bits[np.cumsum(gaps, dtype=np.int64)] = True
    return np.packbits(bits)


def sketch_task(window: int, bits: int):
    """A function for ``mapInArrow``: the sketch of a task's texts, in parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, more = np.zeros((2, 2, (1 << bits) // 8), np.uint8)
        waiting: list[list[np.ndarray]] = []

        def count() -> None:
            for row in range(2):
                cells = np.concatenate([hashes[row] for hashes in waiting]) >> np.uint64(64 - bits)
                count_cells(once[row], more[row], cells)
            waiting.clear()

        size = 0
        for batch in batches:
            for text in as_bytes(batch.column(0)):
                runs, places = window_anchors(word_hashes(text.split()), window)
                places = np.unique(places)
                waiting.append([hashes[places] for hashes in runs])
                size += len(places)
                if size >= COUNT_AT_ONCE:
                    count()
                    size = 0
        if waiting:
            count()
        for number, (a, b) in enumerate(zip(once.reshape(2 * SKETCH_PARTS, -1), more.reshape(2 * SKETCH_PARTS, -1))):
            if a.any():
                yield pa.RecordBatch.from_pydict(
                    {"part": pa.array([number], pa.int32()), "once": [pack_bits(a)], "more": [pack_bits(b)]}
                )

    return run


def merge_parts(size: int):
    """A function for ``mapInArrow`` over sketch parts sorted by number: one merged part of ``size`` bytes for each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, once, more = None, None, None

        def merged() -> pa.RecordBatch:
            data = {"part": pa.array([number], pa.int32()), "once": [b""], "more": [pack_bits(more)]}
            return pa.RecordBatch.from_pydict(data)

        for batch in batches:
            for row in range(len(batch)):
                part = batch["part"][row].as_py()
                a, b = (unpack_bits(batch[name][row].as_py(), size) for name in ("once", "more"))
                if part == number:
                    more |= b | once & a
                    once |= a
                else:
                    if number is not None:
                        yield merged()
                    number, once, more = part, a, b
        if number is not None:
            yield merged()

    return run


def repeated_cells(texts: DataFrame, window: int) -> tuple[int, np.ndarray]:
    """The sketch's size in bits and, for each row, the bit set of cells that counted two or more."""
    characters = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = min(MAX_SKETCH_BITS, max(16, math.ceil(math.log2(characters + 1))))
    parts = texts.mapInArrow(sketch_task(window, bits), PART)
    size = (1 << bits) // 8 // SKETCH_PARTS
    merged = parts.repartition("part").sortWithinPartitions("part").mapInArrow(merge_parts(size), PART)
    more = np.zeros((2 * SKETCH_PARTS, size), np.uint8)
    for part in merged.select("part", "more").toLocalIterator():
        more[part["part"]] = unpack_bits(bytes(part["more"]), size)
    return bits, more.reshape(2, -1)


def called_repeated(single: np.ndarray, window: int, bits: int, more: np.ndarray) -> np.ndarray:
    """The numbers of the windows whose anchors the sketch's lower count calls repeated."""
    runs, places = window_anchors(single, window)
    found = np.ones(len(runs[0]), bool)
    for row, values in enumerate(runs):
        cells = values >> np.uint64(64 - bits)
        found &= (more[row][cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & np.uint8(1)).astype(bool)
    return np.flatnonzero(found[places])


def remove_repeated(docs: DataFrame, window: int = 20) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``, the words that stay joined by one space.

    A word goes if a window over it also starts earlier: in a document of smaller ``doc_id``, or before
    it in the same one. Words are separated by white space and compared as they are; windows are judged
    on the input, not on what is left. Null and empty texts have no words, and texts shorter than a
    window lose none. Rows with the same ``doc_id`` take no words from one another. Rows without one
    come last, in an order that follows from their texts; equal ones take no words from one another. Columns of ``docs`` with these names are replaced.
    """
    spark = docs.sparkSession
    bits, more = repeated_cells(docs.select(F.col("text")), window)
    sketch = spark.sparkContext.broadcast(more)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, first, second = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1)), strict=True):
                single = word_hashes(text.split())
                found = called_repeated(single, window, bits, sketch.value)
                hashes = window_hashes(single, window)
                first.append(hashes[0][found])
                second.append((hashes[1][found] & np.uint64(0x7FFFFFFF)).astype(np.int32))
                ids.append(np.full(len(first[-1]), doc))
            if ids:
                columns = [np.concatenate(first).view(np.int64), np.concatenate(second), np.concatenate(ids)]
                kinds = (pa.int64(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), ["first", "second", "owner"])

    def start():
        def read_row(row: tuple[bytes, np.ndarray]) -> tuple[int, int, bytes]:
            text, owned = row
            words = text.split()
            single = word_hashes(words)
            repeated = called_repeated(single, window, bits, sketch.value)
            if not len(repeated):
                return len(words), 0, b" ".join(words)
            values = window_hashes(single, window)[0][repeated].view(np.int64)
            earliest = np.zeros(len(values), bool)
            earliest[np.unique(values, return_index=True)[1]] = True
            gone = repeated[~(earliest & np.isin(values, owned))]
            covered = np.zeros(len(words) + 1, int)
            covered[gone] += 1
            covered[gone + window] -= 1
            kept = np.cumsum(covered[:-1]) == 0
            return len(words), int((~kept).sum()), b" ".join([words[i] for i in np.flatnonzero(kept).tolist()])

        return read_row

    by_text = F.lit(LAST_ID) - F.xxhash64("text").bitwiseAND(LAST_ID >> 1)
    key = F.coalesce(F.col("doc_id").cast("long"), by_text)
    windows = docs.select(key, "text").mapInArrow(candidates, "first long, second int, owner long")
    owner, numbers, row = (unused(docs, name) for name in ("_owner", "_owned", "_row"))
    owners = windows.groupBy("first", "second").agg(F.min("owner").alias(owner))
    owned = owners.groupBy(owner).agg(F.collect_list("first").alias(numbers))
    both = docs.join(owned, key == owned[owner], "left").withColumn(row, F.struct("text", numbers))
    result = per_row(both, row, REMOVED, start, text_and_numbers)
    return result.drop(row, owner, numbers)


def text_and_numbers(rows: pa.StructArray) -> list[tuple[bytes, np.ndarray]]:
    """The pairs of a text in UTF-8 and its array of numbers; nulls are empty."""
    texts, lists = rows.flatten()
    none = np.zeros(0, np.int64)
    return [(text, none if x.values is None else x.values.to_numpy()) for text, x in zip(as_bytes(texts), lists, strict=True)]
