"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Documents with equal fingerprints are one entry. If two fingerprints differ in at most ``k`` bits, one
of ``k + 1`` blocks of them is equal, and so is one of ``k + 1`` blocks of what is left; a fingerprint
therefore goes to one bucket for each pair of blocks. Within a bucket, fingerprints are sorted by Gray
rank, so that neighbours share bits. An index factors the bits that all members of a group share into
the group's node, level by level, and a search adds up differences from the top down and drops a whole
group once they exceed ``k``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F, types as T

from reelstats.llm.frames import per_row
from reelstats.operators.components import components
from reelstats.session import stored

LOWER = bytes(byte + 32 if 65 <= byte <= 90 else byte for byte in range(256))
HASH_SEED = 42
#: Members of an index node.
FANOUT = 8
#: Pairs of a fingerprint and a node that a search looks at together.
SEARCH_PIECE = 1 << 20
#: Rows from which a task makes one index; a bucket is never cut.
BATCH_ROWS = 1 << 19
BITS = 64


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The SimHash of a text (UTF-8), as a signed 64-bit number: bits set in over half of all shingles' hashes."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(HASH_SEED)), np.uint64)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 4096):
        counts += np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            0, np.int64
        )
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text") -> DataFrame:
    """``docs`` with ``fingerprint``, a signed 64-bit number; 0 for a text without words."""
    fields = T.StructType([T.StructField("fingerprint", T.LongType())])
    return per_row(docs, text, fields, lambda: lambda value: (fingerprint(value, shingle),))


def _block(value: Column, width: int, blocks: int, number: int) -> tuple[Column, Column, int]:
    """Block ``number`` of the lowest ``width`` bits, the other bits moved together, and how many those are."""
    start, end = width * number // blocks, width * (number + 1) // blocks
    low = value.bitwiseAND(F.lit((1 << start) - 1))
    high = F.shiftleft(F.shiftrightunsigned(value, end), start) if end < width else F.lit(0).cast("long")
    block = F.shiftrightunsigned(value, start).bitwiseAND(F.lit((1 << (end - start)) - 1))
    return block, high.bitwiseOR(low), width - (end - start)


def bucket_keys(value: Column, distance: int) -> Column:
    """The buckets of a fingerprint: any two within ``distance`` bits share one."""
    keys = []
    for first in range(distance + 1):
        block, rest, width = _block(value, BITS, distance + 1, first)
        for second in range(distance + 1):
            inner, _, _ = _block(rest, width, distance + 1, second)
            keys.append(F.xxhash64(F.lit(first * (distance + 1) + second), block, inner))
    return F.array(*keys)


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The place of each bit pattern in Gray order, in which neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ (values >> np.uint64(shift))
    return values


def index_levels(values: np.ndarray, buckets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The index over sorted fingerprints, from the leaves to one node for each bucket.

    Each level has its nodes' shared mask and bit pattern, and where the members of each node start in
    the level below (with the end of the last one).
    """
    ones, zeros = values, ~values
    levels = [(~np.zeros_like(values), values, np.arange(len(values) + 1))]
    while len(buckets) > 1 and (buckets[1:] == buckets[:-1]).any():
        new = np.r_[True, buckets[1:] != buckets[:-1]]
        place = np.arange(len(buckets))
        place -= np.maximum.accumulate(np.where(new, place, 0))
        starts = np.flatnonzero(place % FANOUT == 0)
        ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)
        buckets = buckets[starts]
        levels.append((ones | zeros, ones, np.r_[starts, len(place)]))
    return levels


def similar_pairs(values: np.ndarray, buckets: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places with at most ``distance`` differing bits within a bucket, each pair once, in pieces.

    ``values`` are sorted by bucket and Gray rank.
    """
    if not len(values):
        return
    levels = index_levels(values, buckets)
    top = len(levels) - 1
    roots = np.cumsum(np.r_[False, buckets[1:] != buckets[:-1]])
    pieces = [(top, np.arange(len(values)), roots, np.zeros(len(values), np.uint8), np.zeros_like(values))]
    while pieces:
        level, query, node, differing, known = pieces.pop()
        if len(query) > SEARCH_PIECE:
            half = len(query) // 2
            pieces += [(level, *(x[part] for x in (query, node, differing, known))) for part in (slice(half), slice(half, None))]
            continue
        mask, pattern, starts = levels[level]
        # Only bits that no node above has compared.
        differing = differing + np.bitwise_count((values[query] ^ pattern[node]) & mask[node] & ~known)
        near = differing <= distance
        query, node, differing = query[near], node[near], differing[near]
        if level == 0:
            later = node > query
            yield query[later], node[later]
            continue
        sizes = starts[node + 1] - starts[node]
        offsets = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        pieces.append(
            (level - 1, np.repeat(query, sizes), np.repeat(starts[node], sizes) + offsets, np.repeat(differing, sizes), np.repeat(mask[node], sizes))
        )


def connect(size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``size`` places, the first place that the pairs connect it to."""
    root = np.arange(size)
    for a, b in pairs:
        while (open_ := root[a] != root[b]).any():
            a, b = a[open_], b[open_]
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
    return root


def links_in_buckets(distance: int):
    """A function for ``mapInArrow`` over rows sorted by bucket: each fingerprint with the one that stands for its group."""

    def link(rows: pa.Table) -> pa.RecordBatch:
        buckets = rows["bucket"].to_numpy()
        values = rows["fingerprint"].to_numpy().view(np.uint64)
        order = np.lexsort((gray_rank(values), buckets))
        buckets, values = buckets[order], values[order]
        root = connect(len(values), similar_pairs(values, buckets, distance))
        linked = root != np.arange(len(root))
        ends = [np.ascontiguousarray(x).view(np.int64) for x in (values[linked], values[root[linked]])]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in ends], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) < BATCH_ROWS:
                continue
            rows = pa.Table.from_batches(waiting)
            buckets = rows["bucket"].to_numpy()
            end = int(np.searchsorted(buckets, buckets[-1]))  # the last bucket may go on
            if end:
                yield link(rows.slice(0, end))
            waiting = rows.slice(end).combine_chunks().to_batches()
        if waiting:
            yield link(pa.Table.from_batches(waiting))

    return run


def fingerprint_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``distance`` bits, directly or in steps."""
    keys = fingerprints.select(F.explode(bucket_keys(F.col("fingerprint"), distance)).alias("bucket"), "fingerprint")
    together = keys.repartition("bucket").sortWithinPartitions("bucket")
    return together.mapInArrow(links_in_buckets(distance), "a long, b long").distinct()


def fingerprint_groups(printed: DataFrame, distance: int) -> DataFrame:
    """For each distinct fingerprint of ``printed`` its ``component_id``."""
    entries = stored(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-entries")
    roots = components(fingerprint_links(entries, distance))
    rooted = entries.join(roots, entries.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(smallest, "root").select("fingerprint", "component_id")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` reachable over links, for each row.

    Fingerprints link if they differ in at most ``distance`` bits. Null, empty and blank texts have
    fingerprint 0 and link like any other. Rows without a ``doc_id`` take part, but a group gets its id
    from the others; it is null if there are none. Other columns of ``docs`` play no part.
    """
    printed = stored(with_fingerprints(docs.select("doc_id", "text"), shingle).drop("text"), "fingerprints")
    return printed.join(fingerprint_groups(printed, distance), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with the document of the smallest id of each near-duplicate group, and none of the others.

    Rows with the same ``doc_id`` stay or go together; rows without one stay.
    """
    others = near_duplicates(docs, shingle, distance).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
