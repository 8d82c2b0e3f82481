"""Splits texts into search terms, byte by byte: only ASCII letters are lower-cased, all else beyond ASCII is kept."""

from __future__ import annotations

from collections.abc import Iterator

#: Texts are split in parts of about this many bytes, so that a very long one needs little memory.
PART_BYTES = 1 << 20


def term_table(digits: bool) -> bytes:
    """A table for ``bytes.translate`` that lower-cases A-Z and turns what separates terms into blanks."""

    def of_byte(byte: int) -> int:
        character = chr(byte)
        if byte >= 0x80 or "a" <= character <= "z" or digits and "0" <= character <= "9":
            return byte
        return ord(character.lower()) if "A" <= character <= "Z" else 32

    return bytes(map(of_byte, range(256)))


def terms_in_parts(text: bytes, table: bytes, size: int = PART_BYTES) -> Iterator[list[bytes]]:
    """The terms of ``text`` in their order, one list for each part of about ``size`` bytes."""
    plain, start = text.translate(table), 0
    while start < len(plain):
        end = plain.find(b" ", start + size)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end
