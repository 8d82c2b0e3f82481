"""Finds benchmark passages in documents with one Aho-Corasick automaton over normalised test items.

Both sides are reduced to lower-case words of letters and digits. Every run of ``window`` words of an
item is a pattern, so a document is scanned once however many items there are; hits are mapped back to
characters of the original text.
"""

from __future__ import annotations

import functools
import math
from array import array
from itertools import repeat

import ahocorasick
import numpy as np
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, functions as F, types as T

from reelstats.llm.frames import per_row, unused
from reelstats.session import stored

#: Patterns of one automaton come from at most about this many characters of test items. A million characters
#: of prose take some 120 MB in each Python worker.
ITEM_CHARACTERS = 3_000_000

#: Bytes of words: digits, letters (A-Z as a-z) and all of UTF-8 beyond ASCII. Others separate words.
WORD_BYTES = bytes(
    byte if byte >= 0x80 or chr(byte).isdigit() or chr(byte).islower() else byte + 32 if chr(byte).isupper() else 32
    for byte in range(256)
)

HITS = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("hit_words", T.ArrayType(T.IntegerType())),
        T.StructField("hit_spans", T.ArrayType(T.ArrayType(T.IntegerType()))),
        T.StructField("hit_items", T.ArrayType(T.LongType())),
    ]
)


class Windows:
    """One automaton over all windows of the items.

    Words are numbered and a word is two symbols, the high and the low part of its number. That takes a third of
    the nodes that letters would, and a node has few enough branches to search.
    """

    def __init__(self, items: list[tuple[int, str]], window: int):
        self.numbers: dict[bytes, int] = {}
        lines = []
        for item, text in items:
            words = (text or "").encode().translate(WORD_BYTES).split()
            lines.append((item, array("q", [self.numbers.setdefault(word, len(self.numbers) + 1) for word in words])))
        self.base = math.isqrt(len(self.numbers)) + 1
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        sizes, windows, holders = array("q"), array("q"), array("q")
        for item, line in lines:
            symbols = self.symbols(line)
            for at in range(max(1, len(line) - window + 1) if line else 0):
                part = symbols[2 * at : 2 * (at + window)]
                number = self.automaton.get(part, len(sizes))
                if number == len(sizes):
                    self.automaton.add_word(part, number)
                    sizes.append(len(part) // 2)
                windows.append(number)
                holders.append(item)
        self.automaton.make_automaton()
        order = np.argsort(windows, kind="stable")
        self.sizes, self.holders = np.array(sizes), np.array(holders)[order]
        self.starts = np.searchsorted(np.array(windows)[order], np.arange(len(sizes) + 1))

    def symbols(self, numbers: array) -> tuple[int, ...]:
        """Two symbols for each word number; low parts have symbols of their own, so that words match as a whole."""
        high, low = np.divmod(np.array(numbers, int), self.base)
        return tuple(np.stack([high, low + self.base + 1], axis=1).ravel().tolist())

    def scan(self, text: bytes) -> tuple:
        """The fields of ``HITS`` for one text (UTF-8)."""
        plain = text.translate(WORD_BYTES)
        words = plain.split()
        if not words or not len(self.automaton):
            return len(words), [], [], []
        # Number 0 is a word that no item has.
        line = self.symbols(array("q", map(self.numbers.get, words, repeat(0))))
        found = list(self.automaton.iter(line))
        if not found:
            return len(words), [], [], []
        ends, windows = np.array(found).T
        after = ends // 2 + 1
        hit = np.zeros(len(words) + 1, int)
        np.add.at(hit, after - self.sizes[windows], 1)
        np.add.at(hit, after, -1)
        hit = np.flatnonzero(np.cumsum(hit[:-1]))
        items = [self.holders[self.starts[number] : self.starts[number + 1]] for number in np.unique(windows)]
        return len(words), hit, original_spans(text, plain, hit), np.unique(np.concatenate(items))


@functools.lru_cache(maxsize=1)
def windows_of(items: Broadcast, window: int) -> Windows:
    """One automaton for each Python worker, which keeps it from task to task."""
    return Windows(items.value, window)


def original_spans(text: bytes, plain: bytes, hit: np.ndarray) -> list[list[int]]:
    """From and to which character of the original text each run of hit words reaches."""
    inside = np.frombuffer(b" " + plain + b" ", np.uint8) != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    breaks = np.flatnonzero(np.diff(hit) > 1)
    first, last = hit[np.r_[0, breaks + 1]], hit[np.r_[breaks, len(hit) - 1]]
    characters = np.r_[0, np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)]
    return np.stack([characters[edges[2 * first]], characters[edges[2 * last + 1]]], axis=1).tolist()


def find_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    item_characters: int = ITEM_CHARACTERS,
) -> DataFrame:
    """``docs`` with the benchmark items found in each whole text.

    Adds ``n_words``; ``hit_words``, the numbers of the words inside a window that also occurs in an
    item; ``hit_spans``, the same as ``[from, to)`` characters of the text; and ``hit_items``, the ids
    of those items. Columns of ``docs`` with these names are replaced. An item of fewer words than the
    window counts as one window; a null or empty text has no words and matches nothing; items without
    an id are left out; rows with the same item id are one item. An empty benchmark finds nothing.

    The items are sent to every worker. A benchmark of more than ``item_characters`` is cut into slices
    by a hash of the item id, and the documents are scanned once for each.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text")).where("item_id is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = 1 + size // item_characters
    earlier = {name: unused(docs, f"_{name}") for name in ("hit_words", "hit_spans", "hit_items")}
    kept = [name for name in docs.columns if name.lower() not in HITS.names]
    for number in range(slices):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(slices)) == number) if slices > 1 else items
        shared = docs.sparkSession.sparkContext.broadcast([tuple(row) for row in part.collect()])
        found = per_row(docs, "text", HITS, lambda shared=shared: windows_of(shared, window).scan)
        if number:
            found = found.select(
                *[f"`{name}`" for name in kept],
                "n_words",
                F.array_sort(F.array_union("hit_words", earlier["hit_words"])).alias("hit_words"),
                F.concat("hit_spans", earlier["hit_spans"]).alias("hit_spans"),
                F.array_sort(F.array_union("hit_items", earlier["hit_items"])).alias("hit_items"),
            )
        if number < slices - 1:
            docs = stored(found, "benchmark-slices").withColumnsRenamed(earlier)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` whose texts hold no window of any benchmark item, with their own columns."""
    return find_benchmark(docs, benchmark, window).where(F.size("hit_words") == 0).select(*docs.columns)


