"""Ranks documents for stated queries by their words: an index in shards, searched by Block-Max MaxScore.

A first pass counts documents and terms. A second one builds an index shard for every few thousand
documents: for each term that a query asks for, the documents that hold it and what the term would add
to their scores, in compressed blocks that keep their highest such value outside. Each query then reads
a shard's lists in the order of the most they can add. Once the rest of them cannot bring a new document
among the best, they are only looked up for documents already found, and blocks whose highest value is
too low are never decompressed. The best of all shards are merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window, functions as F

from reelstats.llm.frames import as_bytes
from reelstats.llm.terms import term_table, terms_in_parts
from reelstats.session import stored

TERMS = term_table(digits=True)
#: Documents in an index shard, at most.
SHARD_DOCS = 8192
#: Documents in a block of a term's list.
BLOCK = 128
#: Queries are searched in groups of about this many characters, whose terms every task holds.
QUERY_CHARACTERS = 2_000_000

INDEX = "ids array<long>, terms array<int>, sizes array<int>, lasts array<int>, highest array<int>, blocks array<binary>"
FOUND = "item_id long, doc_id long, score long"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow`` over texts: how many have terms, and how many terms they have."""
    docs = total = 0
    for batch in batches:
        for text in as_bytes(batch.column(0)):
            size = sum(map(len, terms_in_parts(text, TERMS)))
            docs, total = docs + (size > 0), total + size
    yield pa.RecordBatch.from_pydict({"docs": [docs], "total": [total]})


def addends(counts: np.ndarray, sizes: np.ndarray, docs: int, total: int) -> np.ndarray:
    """What a term with weight 1 adds to the scores of documents that hold it ``counts`` times among ``sizes`` terms."""
    length = 50 + (50 * sizes * docs) // total
    return (1_000_000_000 * counts) // (1000 * counts + 20 * length)


def build_shards(numbers: dict[bytes, int], docs: int, total: int, shard_docs: int = SHARD_DOCS):
    """A function for ``mapInArrow`` over ids and texts: index shards for the terms in ``numbers``."""

    def shard(ids: list[int], sizes: list[int], found: list[np.ndarray]) -> pa.RecordBatch:
        place = np.repeat(np.arange(len(ids)), list(map(len, found)))
        keys, counts = np.unique(np.concatenate(found) * len(ids) + place, return_counts=True)
        term, place = np.divmod(keys, len(ids))
        added = addends(counts, np.array(sizes)[place], docs, total)
        terms, starts, lengths = np.unique(term, return_index=True, return_counts=True)
        cuts = [at for start, length in zip(starts.tolist(), lengths.tolist()) for at in range(start, start + length, BLOCK)]
        ends = [*cuts[1:], len(keys)] if cuts else []
        pack = zstandard.ZstdCompressor(1).compress
        both = np.stack([place, added]).astype("<i4")
        row = {
            "ids": ids,
            "terms": terms,
            "sizes": lengths,
            "lasts": place[np.array(ends, int) - 1],
            "highest": np.maximum.reduceat(added, cuts) if cuts else [],
            "blocks": [pack(both[:, a:b].tobytes()) for a, b in zip(cuts, ends)],
        }
        kinds = [pa.int64(), *[pa.int32()] * 4, pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], pa.list_(k)) for v, k in zip(row.values(), kinds)], list(row))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, found = [], [], []
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1)), strict=True):
                parts, size = [np.zeros(0, np.int64)], 0
                for terms in terms_in_parts(text, TERMS):
                    size += len(terms)
                    parts.append(np.array([numbers[term] for term in terms if term in numbers], np.int64))
                ids.append(doc)
                sizes.append(size)
                found.append(np.concatenate(parts))
                if len(ids) == shard_docs:
                    yield shard(ids, sizes, found)
                    ids, sizes, found = [], [], []
        if ids:
            yield shard(ids, sizes, found)

    return run


@dataclass
class Shard:
    """One index shard with the block numbers of each term's list."""

    ids: np.ndarray
    lists: dict[int, tuple[int, int]]
    lasts: np.ndarray
    highest: np.ndarray
    blocks: pa.Array

    @classmethod
    def read(cls, batch: pa.RecordBatch, row: int) -> Shard:
        ids, terms, sizes, lasts, highest, blocks = (column[row].values for column in batch.columns)
        ends = np.cumsum(-(-sizes.to_numpy() // BLOCK)).tolist()
        lists = {term: (start, end) for term, start, end in zip(terms.to_pylist(), [0, *ends], ends)}
        return cls(ids.to_numpy(), lists, lasts.to_numpy(), highest.to_numpy().astype(np.int64), blocks)

    def block(self, number: int) -> np.ndarray:
        """The documents' places in the shard, and what the term adds to each."""
        return np.frombuffer(zstandard.decompress(self.blocks[number].as_buffer()), "<i4").reshape(2, -1)


def search_shard(shard: Shard, query: list[tuple[int, int]], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the documents that may be among the best ``k`` of ``query`` (terms and weights).

    ``least`` is a score that ``k`` documents of other shards reach; lower ones may be left out.
    """
    lists = [(weight, *shard.lists[term]) for term, weight in query if term in shard.lists and weight > 0]
    lists = sorted(((weight * int(shard.highest[a:b].max()), weight, a, b) for weight, a, b in lists), reverse=True)
    rest = sum(bound for bound, *_ in lists)
    scores = np.zeros(len(shard.ids), np.int64)
    essential = 0
    while essential < len(lists) and rest >= max(least, 1):  # a document in none of the lists so far may still be good enough
        bound, weight, start, end = lists[essential]
        places, added = np.concatenate([shard.block(number) for number in range(start, end)], axis=1)
        scores[places] += weight * added.astype(np.int64)
        rest -= bound
        essential += 1
        if len(scores) > k and scores.max() > rest:
            least = max(least, int(np.partition(scores, -k)[-k]))
    places = np.flatnonzero(scores)
    for bound, weight, start, end in lists[essential:]:
        places = places[scores[places] + rest >= least]
        rest -= bound
        block = start + np.searchsorted(shard.lasts[start:end], places)
        inside = block < end
        hopeful = places[inside][scores[places[inside]] + weight * shard.highest[block[inside]] + rest >= least]
        for number in np.unique(start + np.searchsorted(shard.lasts[start:end], hopeful)).tolist():
            held, added = shard.block(number)
            # Documents that cannot get far enough may gain here too; their scores stay correct or too low.
            scores[held] += weight * added.astype(np.int64) * np.isin(held, hopeful)
    places = places[scores[places] >= max(least, 1)]
    return places, scores[places]


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, equal ones by ascending id."""
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def search_shards(queries: dict[int, list[tuple[int, int]]], k: int):
    """A function for ``mapInArrow`` over index shards: the best ``k`` documents of each query among a task's shards."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        heaps = dict.fromkeys(queries, (none, none))
        for batch in batches:
            for row in range(len(batch)):
                shard = Shard.read(batch, row)
                for item, query in queries.items():
                    ids, scores = heaps[item]
                    places, new = search_shard(shard, query, k, int(scores[-1]) if len(scores) == k else 0)
                    heaps[item] = best(np.r_[ids, shard.ids[places]], np.r_[scores, new], k)
        for item, (ids, scores) in heaps.items():
            yield pa.RecordBatch.from_pydict({"item_id": pa.array([item] * len(ids), pa.int64()), "doc_id": ids, "score": scores})

    return run


def _groups(items: DataFrame, characters: int) -> Iterator[dict[int, set[bytes]]]:
    """The items' terms, in groups of items with about ``characters`` in all."""
    group: dict[int, set[bytes]] = {}
    size, last = 0, None
    for item, text in items.orderBy("item_id").toLocalIterator():
        if size >= characters and item != last:
            yield group
            group, size = {}, 0
        group.setdefault(item, set()).update(*terms_in_parts((text or "").encode(), TERMS))
        size, last = size + len(text or ""), item
    yield group


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    query_characters: int = QUERY_CHARACTERS,
    shard_docs: int = SHARD_DOCS,
) -> DataFrame:
    """The ``k`` documents with the highest scores for each item: ``item_id, rank, doc_id, score``.

    Terms are runs of ASCII letters, digits and characters beyond ASCII; only A-Z are lower-cased. A
    term that ``df`` of ``N`` documents hold weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``, and adds
    more to a document that holds it often or is short (see ``addends``). Every document is searched
    whole. Equal scores rank by ascending ``doc_id``; documents without any of an item's weighty terms
    are not listed.

    Texts that are null or hold no terms are no documents. Rows without an id are left out; rows that
    repeat a ``doc_id`` rank each by itself, and those with the same ``item_id`` are one item. Other
    columns are not read. No documents or no items give no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text")).where("doc_id is not null")
    items = items.select(F.col("item_id").cast("long"), F.col("text")).where("item_id is not null")
    counted = docs.select("text").mapInArrow(count_terms, "docs long, total long")
    n_docs, total = counted.agg(F.sum("docs"), F.sum("total")).first()
    found = []
    for group in _groups(items, query_characters) if total else ():
        numbers = {term: number for number, term in enumerate(sorted(set().union(*group.values())))}
        index = stored(docs.mapInArrow(build_shards(numbers, n_docs, total, shard_docs), INDEX), "search-index")
        held = index.select(F.inline(F.arrays_zip("terms", "sizes"))).groupBy("terms").agg(F.sum("sizes"))
        weights = {term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for term, df in held.toLocalIterator()}
        queries = {item: [(numbers[t], weights[numbers[t]]) for t in terms if numbers[t] in weights] for item, terms in group.items()}
        found.append(stored(index.mapInArrow(search_shards(queries, k), FOUND), "shard-results"))
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    merged = found[0]
    for more in found[1:]:
        merged = merged.union(more)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return merged.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
