"""Counts the tokens of whole texts with a tokenizer library, without keeping their ids.

Texts are cut where no token can reach across: before a blank that follows another character. What
lies between two cuts is mostly one word, so the library encodes each different piece once, many at a
time, and a text's count is the sum over its pieces.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from reelstats.llm.byte_level import tokenizer_path
from reelstats.llm.frames import as_bytes

#: Texts are counted in batches of about this many bytes; a longer text is cut into several stretches.
BATCH_BYTES = 1 << 20
#: Counts of so many short pieces are remembered in each Python worker, about 150 bytes each.
REMEMBERED = 500_000
SHORT = 48

#: Byte-level BPE starts a word with the blank before it.
BEFORE_BLANK = re.compile(r"(?<=\S)(?= )")
#: SentencePiece puts a blank (▁) before each text itself, so the blank at a cut is left out.
AT_BLANK = re.compile(r"(?<=[^\s▁]) (?=[0-9A-Za-z])")


def library_for(name: str, content: bytes) -> tuple[Callable[[list[str]], list[int]], re.Pattern | None]:
    """The function that counts each text's tokens, and where texts may be cut (None: nowhere).

    Files whose name ends in ``.model`` are read by sentencepiece, others by tokenizers.
    """
    if name.endswith(".model"):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=content)
        inner = any("▁" in pieces.id_to_piece(i).lstrip("▁") for i in range(pieces.get_piece_size()))
        apart = pieces.encode("a b") == pieces.encode("a") + pieces.encode("b")
        return lambda texts: list(map(len, pieces.encode(texts, num_threads=1))), AT_BLANK if apart and not inner else None
    parts = json.loads(content)
    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    split = parts["pre_tokenizer"] or {}
    own_words = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    plain = not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in parts["added_tokens"])
    cut = BEFORE_BLANK if own_words and plain and not parts["normalizer"] else None
    return lambda texts: list(map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))), cut


def stretches(text: str, size: int, cut: re.Pattern | None) -> Iterator[str]:
    """``text`` in parts that end at the first cut after ``size`` characters."""
    start = 0
    while cut and len(text) - start > size and (found := cut.search(text, start + size)):
        yield text[start : found.start()]
        start = found.end()
    yield text[start:]


class TokenCounter:
    """Counts tokens of texts, remembering the counts of short pieces."""

    def __init__(self, name: str, content: bytes, batch_bytes: int = BATCH_BYTES):
        self.count, self.cut = library_for(name, content)
        self.batch_bytes = batch_bytes
        self.known: dict[str, int] = {}

    def _count_new(self, pieces: set[str]) -> dict[str, int]:
        """The counts of ``pieces``, which the library gets in batches of about equal bytes."""
        counts, batch, size = {}, [], 0
        for piece in pieces:
            batch.append(piece)
            size += len(piece.encode())
            if size >= self.batch_bytes:
                counts.update(zip(batch, self.count(batch), strict=True))
                batch, size = [], 0
        counts.update(zip(batch, self.count(batch), strict=True))
        return counts

    def _count_batch(self, texts: list[str]) -> list[int]:
        split = [self.cut.split(text) if self.cut else [text] for text in texts]
        new = self._count_new(set().union(*split).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED:
            new |= {piece: self.known[piece] for piece in set().union(*split).intersection(self.known)}
            self.known.clear()
        self.known |= new
        counts = [sum(map(self.known.__getitem__, pieces)) for pieces in split]
        for piece in new:
            if len(piece) > SHORT:
                del self.known[piece]
        return counts

    def totals(self, texts: list[bytes]) -> list[int]:
        """The number of tokens of each text, given in UTF-8."""
        totals = [0] * len(texts)
        batch, owners, size = [], [], 0

        def add() -> None:
            for owner, count in zip(owners, self._count_batch(batch), strict=True):
                totals[owner] += count

        for owner, text in enumerate(texts):
            for stretch in stretches(text.decode("utf-8", "replace"), self.batch_bytes, self.cut):
                batch.append(stretch)
                owners.append(owner)
                size += min(len(text), len(stretch.encode()))
                if size >= self.batch_bytes:
                    add()
                    batch, owners, size = [], [], 0
        add()
        return totals


@functools.lru_cache(maxsize=1)
def token_counter(name: str, content: bytes) -> TokenCounter:
    """One counter for each Python worker, which loads its vocabulary once and keeps its memory from task to task."""
    return TokenCounter(name, content)


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = 512, text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` (in UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``tokenizer`` is the path of a tokenizers (.json) or sentencepiece (.model) file. Tokens that mark
    beginnings and ends are not added; a special token's string inside a text counts as the library
    takes it by default. A null or empty text has no tokens; a text without blanks, however long, is
    encoded in one piece; repeated rows count alike; columns with the results' names are replaced.
    """
    path = tokenizer or tokenizer_path()
    with open(path, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def totals(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = token_counter(path, content.value)
        for batch in batches:
            yield pa.array(counter.totals(as_bytes(batch)), pa.int64())

    # Postponed annotations are strings, which Spark cannot resolve for a nested function.
    totals.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    return docs.withColumns(
        {"n_bytes": F.octet_length(whole).cast("long"), "n_tokens": F.arrow_udf(totals, "long")(whole)}
    ).withColumn("over_limit", F.col("n_tokens") > limit)
