"""What the operators share: Arrow functions of one column."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Rows whose results a Python worker holds at once; Spark's batches are larger.
ROWS_AT_ONCE = 256


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The texts in UTF-8; a null text is empty."""
    return [value or b"" for value in texts.cast(pa.binary()).to_pylist()]


def as_numbers(lists: pa.Array) -> list[np.ndarray]:
    """The lists of numbers as arrays; a null list is empty."""
    return [np.zeros(0) if value is None else value.to_numpy(zero_copy_only=False) for value in (x.values for x in lists)]


def unused(docs: DataFrame, name: str) -> str:
    """``name``, or the next longer one that no column of ``docs`` has."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def per_row(
    docs: DataFrame,
    column: str,
    fields: T.StructType,
    start: Callable[[], Callable[[Any], tuple]],
    read: Callable[[pa.Array], list] = as_bytes,
) -> DataFrame:
    """``docs`` with the columns of ``fields``, computed from each row's ``column``.

    ``start`` runs once in each task and returns the function of one value, as ``read`` gives it: a
    text in UTF-8 unless told otherwise. Only that column travels to Python; columns of ``docs`` that
    have a result's name are replaced.
    """
    kinds = [to_arrow_type(field.dataType) for field in fields]
    names = fields.names

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of_value = start()
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE) or [0]:
                values = read(batch.slice(first, ROWS_AT_ONCE))
                columns = zip(*map(of_value, values), strict=True) if values else [[] for _ in kinds]
                yield pa.StructArray.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], names
                )

    # Postponed annotations are strings, which Spark cannot resolve for a nested function.
    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    result = F.arrow_udf(run, fields)(F.col(f"`{column}`"))
    kept = [F.col(f"`{name}`") for name in docs.columns if name.lower() not in {n.lower() for n in names}]
    own = unused(docs, "_result")
    return docs.withColumn(own, result).select(*kept, *[F.col(own)[name].alias(name) for name in names])
