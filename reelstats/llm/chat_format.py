"""Formats conversations for training, with typed content parts, a loss mask and reversible escapes.

A message is a list of parts: text, images, audio and documents. A visitor turns each part into template
text, in order. Attachments become placeholders, and their references and the tokens that they will take
up are recorded beside the text.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from reelstats.llm.frames import per_row

START, END = "<|im_start|>", "<|im_end|>"
#: The role that a model learns to speak.
LEARNT_ROLE = "assistant"
#: Tokens of attachments: one for each square of an image, and so many for a second or a page.
IMAGE_SQUARE, AUDIO_SECOND, DOCUMENT_PAGE = 28, 25, 256

PART = "struct<type:string,text:string,reference:string,width:int,height:int,seconds:double,pages:int>"
FORMATTED = T.StructType(
    [
        T.StructField("conv_id", T.LongType()),
        T.StructField("formatted", T.StringType()),
        T.StructField("loss_spans", T.ArrayType(T.ArrayType(T.LongType()))),
        T.StructField(
            "attachments",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("type", T.StringType()),
                        T.StructField("reference", T.StringType()),
                        T.StructField("at", T.LongType()),
                        T.StructField("n_tokens", T.LongType()),
                    ]
                )
            ),
        ),
    ]
)


def escaped(text: str) -> str:
    """``text`` without control strings: a backslash more inside each ``<|``, ``<\\|`` and so on."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescaped(text: str) -> str:
    """The text that ``escaped`` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escaped_role(role: str) -> str:
    """A role on one line."""
    return escaped(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescaped_role(role: str) -> str:
    """The role that ``escaped_role`` was given."""
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], unescaped(role))


@dataclass
class Formatter:
    """Visits the parts of a conversation's messages and writes the template."""

    pieces: list[str] = field(default_factory=list)
    size: int = 0
    loss_spans: list[list[int]] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def write(self, piece: str) -> None:
        self.pieces.append(piece)
        self.size += len(piece)

    def message(self, role: str | None, parts: list[dict | None] | None) -> None:
        role = role or ""
        self.write(f"{START}{escaped_role(role)}\n")
        present = (part for part in parts or [] if part is not None)
        for kind, own in groupby(present, lambda part: part["type"] or "text"):
            if kind == "text":
                # Texts that follow one another are escaped as one: a control string could begin in one and end in the next.
                own = [{"text": "".join(part["text"] or "" for part in own)}]
            for part in own:
                getattr(self, f"visit_{kind}", self.visit_unknown)(part, role == LEARNT_ROLE)
        self.write(f"{END}\n")

    def visit_text(self, part: dict, learnt: bool) -> None:
        start = self.size
        self.write(escaped(part["text"] or ""))
        if learnt and self.size > start:
            self.loss_spans.append([start, self.size])

    def visit_image(self, part: dict, learnt: bool) -> None:
        sides = [math.ceil(max(1, part[side] or 1) / IMAGE_SQUARE) for side in ("width", "height")]
        self.attach(part, sides[0] * sides[1])

    def visit_audio(self, part: dict, learnt: bool) -> None:
        self.attach(part, max(1, math.ceil((part["seconds"] or 0) * AUDIO_SECOND)))

    def visit_document(self, part: dict, learnt: bool) -> None:
        self.attach(part, max(1, part["pages"] or 1) * DOCUMENT_PAGE)

    def visit_unknown(self, part: dict, learnt: bool) -> None:
        raise ValueError(f"unknown kind of content part: {part['type']}")

    def attach(self, part: dict, n_tokens: int) -> None:
        """A placeholder for an attachment, and where its tokens will go."""
        self.attachments.append(
            {"type": part["type"], "reference": part["reference"], "at": self.size, "n_tokens": n_tokens}
        )
        self.write(f"<|{part['type']}|>")


def text_parts(turns: DataFrame, text: str = "text") -> DataFrame:
    """``turns`` with ``content``: one text part for each row."""
    part = F.from_json(F.lit("{}"), PART.removeprefix("struct<").removesuffix(">").replace(":", " "))
    part = part.withField("type", F.lit("text")).withField("text", F.col(text))
    return turns.withColumn("content", F.array(part))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id``: ``formatted`` text, ``loss_spans`` and ``attachments``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``content``, an array of parts. ``loss_spans`` are
    the ``[from, to)`` characters of text that the assistant says. Rows are taken in order of ``turn``,
    then role and content, so that repeated turns have a fixed place; rows without a turn come first, and
    rows without a ``conv_id`` are one conversation. A null role, content or text is empty. Other columns
    are ignored. Conversations pass through a task one message at a time.
    """
    order = ["conv_id", "turn", "role", "content"]
    rows = turns.select(F.col("conv_id").cast("long"), "turn", "role", F.col("content").cast(f"array<{PART}>"))
    schema = to_arrow_schema(FORMATTED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        messages = (row for batch in batches for row in batch.to_pylist())
        for conv_id, own in groupby(messages, lambda row: row["conv_id"]):
            form = Formatter()
            for row in own:
                form.message(row["role"], row["content"])
            result = [conv_id, "".join(form.pieces), form.loss_spans, form.attachments]
            yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(result, schema)], schema=schema)

    return rows.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(run, FORMATTED)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each message of a formatted conversation, with placeholders as they are."""
    messages = formatted.split(START)[1:]
    parts = (message.removesuffix(f"{END}\n").split("\n", 1) for message in messages)
    return [(unescaped_role(role), unescaped(text)) for role, text in parts]


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats text conversations and reads them back, one row for each.

    ``turns_sha256`` is the hash of role, line end, text and line end for each turn; ``loss_chars`` and
    ``loss_sha256`` are the length and hash of the text under the loss mask.
    """
    fields = T.StructType(
        [
            T.StructField("n_turns", T.LongType()),
            T.StructField("turns_sha256", T.StringType()),
            T.StructField("loss_chars", T.LongType()),
            T.StructField("loss_sha256", T.StringType()),
            T.StructField("formatted_chars", T.LongType()),
        ]
    )

    def start():
        def digest(row: dict) -> tuple[int, str, int, str, int]:
            text = row["formatted"]
            turns = read_turns(text)
            learnt = "".join(unescaped(text[start:end]) for start, end in row["loss_spans"])
            said = "".join(f"{role}\n{said}\n" for role, said in turns)
            hashes = [hashlib.sha256(x.encode()).hexdigest() for x in (said, learnt)]
            return len(turns), hashes[0], len(learnt), hashes[1], len(text)

        return digest

    formatted = format_conversations(text_parts(turns)).withColumn("_row", F.struct("formatted", "loss_spans"))
    return per_row(formatted, "_row", fields, start, pa.Array.to_pylist).select("conv_id", *fields.names)
