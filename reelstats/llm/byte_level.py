"""Byte-level BPE vocabulary files: word split, alphabet and a bounded memory of encoded words."""

from __future__ import annotations

import functools
import json
import os
import re
import sys
import unicodedata
from collections.abc import Callable, Iterable

import numpy as np
import regex
from tokenizers import pre_tokenizers

LETTER, DIGIT, SPACE, SIGN = 0, 1, 2, 3
#: What may follow an apostrophe as a word of its own: 's 't 'm 'd, and 're 've 'll.
SHORT_ENDINGS = ("s", "t", "m", "d")
LONG_ENDINGS = ("re", "ve", "ll")


@functools.cache
def character_classes() -> np.ndarray:
    """The class of every code point, as the tokenizers library sees it."""
    classes = np.full(sys.maxunicode + 1, SIGN, np.uint8)
    characters = "".join(chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000)
    for kind, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, characters):
            classes[np.frombuffer(run[0].encode("utf-32-le"), np.uint32)] = kind
    # Unicode versions differ in the characters assigned lately.
    words = pre_tokenizers.ByteLevel(add_prefix_space=False)
    for c in np.flatnonzero(classes != SIGN).tolist():
        if unicodedata.category(chr(c)) == "Cn":
            letter, digit = (len(words.pre_tokenize_str(before + chr(c))) == 1 for before in "a1")
            classes[c] = LETTER if letter else DIGIT if digit else SIGN
    return classes


def split_words(text: str) -> list[str]:
    """Cuts ``text`` into words that, joined, are the text again.

    A word is a run of letters, of digits or of other signs, with one blank before it if there is one;
    an English ending such as 's; or white space that belongs to no word. Equals what byte-level BPE
    tokenizers match with ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
    """
    if not text:
        return []
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kinds = character_classes()[points]
    first = np.ones(len(points) + 1, bool)
    first[1:-1] = kinds[1:] != kinds[:-1]
    after_space = np.flatnonzero(first[1:-1] & (kinds[:-1] == SPACE)) + 1
    first[after_space - 1] = True  # the last space stands alone, or
    first[after_space[points[after_space - 1] == 32]] = False  # starts the next word if it is a blank
    if "'" in text:
        for at in np.flatnonzero((points == 39) & first[:-1] & first[1:]).tolist():
            size = 1 if text[at + 1 : at + 2] in SHORT_ENDINGS else 2 * (text[at + 1 : at + 3] in LONG_ENDINGS)
            if size:
                first[at + 1], first[at + 1 + size] = False, True
    cuts = np.flatnonzero(first).tolist()
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


@functools.cache
def alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in a vocabulary file."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [byte for byte in range(256) if byte not in own]
    return {byte: chr(byte) for byte in own} | {byte: chr(256 + i) for i, byte in enumerate(rest)}


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> str:
    """The text of a vocabulary file, checked to be byte-level BPE; a few MB, sent to every task."""
    with open(path, encoding="utf-8") as file:
        content = file.read()
    parts = json.loads(content)
    split = parts["pre_tokenizer"] or {}
    if parts["model"]["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space"):
        raise ValueError(f"{path} is not a byte-level BPE vocabulary without a prefix space")
    if parts["normalizer"]:
        raise ValueError(f"{path} changes texts before it encodes them")
    return content


class WordMemory:
    """What ``encode`` gave for each word, kept for up to ``size`` words of at most ``longest`` characters."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], size: int = 1_000_000, longest: int = 48):
        self.known: dict[str, bytes] = {}
        self.encode, self.size, self.longest = encode, size, longest

    def encoded(self, words: list[str]) -> bytes:
        """The words' encodings, joined."""
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            new = list(set(words).difference(self.known))
        codes = dict(zip(new, self.encode(new), strict=True))
        result = b"".join([codes[word] if word in codes else self.known[word] for word in words])
        if len(self.known) + len(new) > self.size:
            self.known.clear()
        self.known.update((word, code) for word, code in codes.items() if len(word) <= self.longest)
        return result


class TextEncoder:
    """Encodes whole texts: special tokens' strings by their ids, the rest word by word with ``encode``."""

    def __init__(self, vocabulary: str, encode: Callable[[list[str]], Iterable[bytes]], words: int = 1_000_000):
        special = {token["content"]: token["id"] for token in json.loads(vocabulary)["added_tokens"]}
        self.special = {text: np.uint32(number).tobytes() for text, number in special.items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")
        self.memory = WordMemory(encode, words)

    def ids(self, text: str) -> np.ndarray:
        """The token ids of ``text``, as 32-bit numbers."""
        if not any(token in text for token in self.special):
            return np.frombuffer(self.memory.encoded(split_words(text)), np.uint32)
        parts = self.cut.split(text)
        return np.frombuffer(
            b"".join(self.special.get(part) or self.memory.encoded(split_words(part)) for part in parts), np.uint32
        )
