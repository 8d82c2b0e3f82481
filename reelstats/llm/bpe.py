"""BPE encoding and decoding by a tokenization automaton.

The automaton reads tokens. It starts as one state in which every byte may follow every byte. Each
merge (a, b) -> ab, in order, changes it by one gadget: the state that an ``a`` leads to loses its arc
``b``; wherever ``a`` could be read, ``ab`` can be read too; and it leads to where ``b`` led. After the
last merge exactly one path spells each word, and its arcs are the word's BPE tokens. Every token leads
to one state, so states are named by their tokens.

A state lacks few of all tokens. In an order that puts each token before those that begin with it, the
missing ones are few stretches, so the compiled transition table holds these for each state.
"""

from __future__ import annotations

import functools
import hashlib
import json
import math
from array import array
from bisect import bisect_right

import numpy as np
from pyspark.sql import DataFrame, functions as F, types as T

from reelstats.llm.byte_level import TextEncoder, alphabet, read_vocabulary, tokenizer_path
from reelstats.llm.frames import as_numbers, per_row

#: Encoded words that a Python worker remembers, about 200 bytes each.
WORDS = 250_000


class MergeGadgets:
    """The automaton while its merges are added, one gadget each."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)["model"]
        byte_of = {character: byte for byte, character in alphabet().items()}
        as_bytes = {token: bytes(map(byte_of.__getitem__, token)) for token in model["vocab"] if set(token) <= byte_of.keys()}
        number = {as_bytes[token]: id_ for token, id_ in model["vocab"].items() if token in as_bytes}
        self.parts: dict[int, tuple[int, int]] = {}
        self.born: dict[int, int] = {}  # the merge that made a token
        self.cuts: dict[int, dict[int, int]] = {}  # arcs that a token's state lost, and to which merge
        self.arcs = {label: id_ for label, id_ in number.items() if len(label) == 1}
        for rank, merge in enumerate(model["merges"]):
            a, b = (as_bytes[part] for part in (merge.split(" ") if isinstance(merge, str) else merge))
            followed = self._has_arc(number[a], number[b])
            self.cuts.setdefault(number[a], {})[number[b]] = rank
            ab = number[a + b]
            if followed and ab not in self.born:
                self.parts[ab], self.born[ab] = (number[a], number[b]), rank
                self.arcs[a + b] = ab

    def _has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow ``state``, by the merges added so far.

        ``token`` stands for arcs that its merges replaced, and ``state`` for states that it was copied
        from. An arc is missing if a merge took it away while both were still in use.
        """
        state_ends = math.inf
        while True:
            if cuts := self.cuts.get(state):
                part, part_ends = token, math.inf
                while True:
                    rank = cuts.get(part)
                    if rank is not None and rank < state_ends and rank <= part_ends:
                        return False
                    if part not in self.born:
                        break
                    part, part_ends = self.parts[part][0], self.born[part]
            if state not in self.born:
                return True
            state, state_ends = self.parts[state][1], self.born[state]


class MergeAutomaton:
    """The compiled automaton: ``places`` orders the tokens, and ``missing`` has stretches of places.

    Those from number ``first[state]`` to ``first[state + 1]`` are where the state's missing tokens start
    and end, in turn.
    """

    def __init__(self, vocabulary: str):
        gadgets = MergeGadgets(vocabulary)
        self.arcs = gadgets.arcs
        # How long a token can be, by its first three bytes.
        self.reach: dict[bytes, int] = {}
        for label in self.arcs:
            self.reach[label[:3]] = max(self.reach.get(label[:3], 0), len(label))
        longer: dict[int, list[int]] = {}
        for token in sorted(gadgets.born, key=gadgets.born.__getitem__):
            longer.setdefault(gadgets.parts[token][0], []).append(token)
        # Latest merges first: a lost arc takes along the tokens that were made from it later.
        self.places = array("I", bytes(4 * (1 + max(self.arcs.values()))))
        ends: dict[int, int] = {}
        place, waiting = 0, [token for token in self.arcs.values() if token not in gadgets.born]
        while waiting:
            token = waiting.pop()
            if token < 0:
                ends[~token] = place
                continue
            self.places[token] = place
            place += 1
            waiting += [~token, *longer.get(token, [])]
        lost = {}
        for state, cuts in gadgets.cuts.items():
            stretches = []
            for token, rank in cuts.items():
                later = [part for part in longer.get(token, []) if gadgets.born[part] >= rank]
                stretches.append((rank, self.places[token], ends[later[0]] if later else self.places[token] + 1))
            lost[state] = np.array(stretches).T  # in order of rank
        self.first, self.missing = array("I", [0]), array("I")
        for state in range(len(self.places)):
            found, until = [], math.inf
            while True:
                if state in lost:
                    found.append(lost[state][1:, : np.searchsorted(lost[state][0], until)])
                if state not in gadgets.born:
                    break
                state, until = gadgets.parts[state][1], gadgets.born[state]
            if found:
                starts, stops = np.concatenate(found, axis=1)
                order = np.argsort(starts)
                starts, stops = starts[order], np.maximum.accumulate(stops[order])
                apart = np.flatnonzero(starts[1:] > stops[:-1])
                self.missing.extend(np.stack([starts[np.r_[:1, apart + 1]], stops[np.r_[apart, -1]]], axis=1).ravel().tolist() if len(starts) else [])
            self.first.append(len(self.missing))

    def encode(self, word: bytes) -> list[int]:
        """The labels' ids on the one path that spells ``word``.

        Takes the longest arc first. At most one path reaches each place in the word, so a place from
        which no arc goes on is closed for good and the search is linear in the word's length.
        """
        arcs, reach, places, first, missing, end = self.arcs, self.reach, self.places, self.first, self.missing, len(word)
        path: list[int] = []
        reached = [0]
        closed = set()
        size = min(reach.get(word[:3], 2), end)
        low = high = 0
        while reached[-1] < end:
            at = reached[-1]
            while size:
                token = arcs.get(word[at : at + size])
                if token is not None and at + size not in closed:
                    if not (bisect_right(missing, places[token], low, high) - low) & 1:
                        break
                size -= 1
            if size:
                path.append(token)
                reached.append(at + size)
                size = min(reach.get(word[at + size : at + size + 3], 2), end - at - size)
            else:
                closed.add(reached.pop())
                path.pop()
                size = at - reached[-1] - 1
            low, high = (first[path[-1]], first[path[-1] + 1]) if path else (0, 0)
        return path


@functools.lru_cache(maxsize=1)
def compiled(vocabulary: str) -> tuple[str, MergeAutomaton]:
    """The special tokens and the automaton of a vocabulary, which are compiled once and sent to every task."""
    return json.dumps({"added_tokens": json.loads(vocabulary)["added_tokens"]}), MergeAutomaton(vocabulary)


#: The encoder of the vocabulary used last, by its hash; a Python worker keeps its word memory from task to task.
_encoders: dict[str, TextEncoder] = {}


def text_encoder(name: str, special: str, automaton: MergeAutomaton) -> TextEncoder:
    if name not in _encoders:
        _encoders.clear()
        _encoders[name] = TextEncoder(
            special, lambda words: [np.array(automaton.encode(word.encode()), np.uint32).tobytes() for word in words], WORDS
        )
    return _encoders[name]


@functools.lru_cache(maxsize=1)
def token_labels(vocabulary: str) -> list[bytes]:
    """The bytes of each token id; empty for numbers without a token."""
    parts = json.loads(vocabulary)
    byte_of = {character: byte for byte, character in alphabet().items()}
    tokens = parts["model"]["vocab"] | {token["content"]: token["id"] for token in parts["added_tokens"]}
    labels = [b""] * (max(tokens.values()) + 1)
    for token, number in tokens.items():
        labels[number] = b"".join(bytes([byte_of[c]]) if c in byte_of else c.encode() for c in token)
    return labels


def labels_text(numbers: np.ndarray, labels: list[bytes]) -> str:
    """The text that the labels of ``numbers`` spell; numbers without a token are left out."""
    numbers = numbers[(numbers >= 0) & (numbers < len(labels))].astype(int)
    return b"".join(map(labels.__getitem__, numbers.tolist())).decode("utf-8", "replace")


IDS = T.StructField("token_ids", T.ArrayType(T.IntegerType()))
DECODED = T.StructField("decoded", T.StringType())


def encode_texts(docs: DataFrame, tokenizer: str | None = None, text: str = "text", decode: bool = False) -> DataFrame:
    """``docs`` with ``token_ids``: the ids of each whole text, special tokens' strings included.

    With ``decode`` there is also ``decoded``, the text that these ids give, for checking a round trip
    without sending them to Python again. A null or empty text has no ids; repeated rows get equal ids;
    columns with the results' names are replaced. ``tokenizer`` is the path of a byte-level BPE file.
    """
    vocabulary = read_vocabulary(tokenizer or tokenizer_path())
    name = hashlib.sha256(vocabulary.encode()).hexdigest()
    spark = docs.sparkSession.sparkContext
    automaton, labels = spark.broadcast(compiled(vocabulary)), spark.broadcast(token_labels(vocabulary) if decode else [])

    def start():
        encoder, known = text_encoder(name, *automaton.value), labels.value

        def encode(value: bytes) -> tuple:
            ids = encoder.ids(value.decode("utf-8", "replace"))
            return (ids, labels_text(ids, known)) if decode else (ids,)

        return encode

    return per_row(docs, text, T.StructType([IDS, DECODED] if decode else [IDS]), start)


def decode_ids(encoded: DataFrame, tokenizer: str | None = None, ids: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded``: the text of each row's token ids, that is the labels of its arcs.

    Null ids give an empty text; bytes that aren't UTF-8 become U+FFFD; an id without a token is left out.
    """
    labels = encoded.sparkSession.sparkContext.broadcast(token_labels(read_vocabulary(tokenizer or tokenizer_path())))

    def start():
        known = labels.value
        return lambda numbers: (labels_text(numbers, known),)

    return per_row(encoded, ids, T.StructType([DECODED]), start, as_numbers)
