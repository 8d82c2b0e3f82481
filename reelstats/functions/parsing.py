"""Strict parsing of raw rating text and of rating messages.

Raw CSV fields are taken exactly as written: an id or timestamp must be an
optional minus sign and digits, a rating a plain decimal such as 4, 4.0 or
4.00. Anything else (spaces, ``x``, ``NaN``, exponents, ``4.0 stars``, a byte
order mark) becomes null for that field only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"

# Options for reading ratings CSV: RFC 4180 quoting ("" inside quotes), no
# comment character, values kept verbatim (no trimming).
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

RAW_FIELDS_DDL = "userId STRING, movieId STRING, rating STRING, timestamp STRING"

# What a rating message carries, with JSON types enforced: ids and timestamp
# must be JSON integers, the rating a JSON number.
MESSAGE_PAYLOAD = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("rating", T.FloatType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"}

# A message is one JSON object, optionally surrounded by whitespace. A dot that matches line ends takes a
# tenth of the time of the class [\s\S].
JSON_OBJECT_SHAPE = r"(?s)^\s*\{.*\}\s*$"


def strict_long(text: str | Column) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def strict_rating(text: str | Column) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("float"))


def type_raw_fields(raw: DataFrame) -> DataFrame:
    """Four raw text fields to typed ``userId, movieId, rating, timestamp`` (other columns kept)."""
    return raw.withColumns(
        {
            "userId": strict_long("userId"),
            "movieId": strict_long("movieId"),
            "rating": strict_rating("rating"),
            "timestamp": strict_long("timestamp"),
        }
    )


def strip_one_cr(line: str | Column) -> Column:
    """Remove one trailing carriage return."""
    t = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(t, r"\r\z", "")


def split_csv_line(line: str | Column) -> Column:
    """Struct of the first four CSV fields of a line, as text; missing fields are null."""
    return F.from_csv(strip_one_cr(line), RAW_FIELDS_DDL, CSV_OPTIONS)


def decode_rating_message(value: str | Column = "value") -> Column:
    """UTF-8 JSON message bytes to a struct of the four rating fields.

    A field of the wrong JSON type is null on its own; an empty, null or
    unparsable message gives nulls in all four.
    """
    v = F.col(value) if isinstance(value, str) else value
    text = v.cast("string")
    # The parser stops after the first complete object; text after it makes the message invalid.
    one_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    whole_object = text.rlike(JSON_OBJECT_SHAPE) & one_value
    return F.from_json(F.when(whole_object, text).otherwise("{}"), MESSAGE_PAYLOAD, JSON_OPTIONS)


def encode_rating_message(
    user: str | Column = "userId",
    movie: str | Column = "movieId",
    rating: str | Column = "rating",
    ts: str | Column = "timestamp",
) -> Column:
    """A rating row as a JSON object; NaN ratings become null, null fields are omitted."""

    def c(x):
        return F.col(x) if isinstance(x, str) else x

    r = c(rating)
    return F.to_json(
        F.struct(
            c(user).alias("userId"),
            c(movie).alias("movieId"),
            F.when(~F.isnan(r), r).alias("rating"),
            c(ts).alias("timestamp"),
        )
    )
