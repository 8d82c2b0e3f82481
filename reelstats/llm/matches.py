"""Places of a pattern's matches in texts, with SQL functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

SPAN = "struct<value:string,start:int,end:int>"


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once, however often ``use`` needs it for the elements of an array."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element of an array, all up to it combined, such as their sum.

    Each step combines runs of twice the length, so that ``n`` elements take about ``log2(n)`` steps.
    """

    def double(sofar: Column, step: Column) -> Column:
        reach = F.pow(F.lit(2), step).cast("int")
        return F.transform(sofar, lambda x, i: F.when(i >= reach, combine(F.get(sofar, i - reach), x)).otherwise(x))

    def steps(array: Column) -> Column:
        last = F.ceil(F.log2(F.size(array))).cast("int")
        return F.when(F.size(array) > 1, F.sequence(F.lit(0), last - 1)).otherwise(F.array().cast("array<int>"))

    return with_value(values, lambda array: F.aggregate(steps(array), array, double))


def with_matches(docs: DataFrame, patterns: dict[str, Column | str], text: str = "text") -> DataFrame:
    """``docs`` with a column for each pattern: its matches, leftmost first, as ``value``, ``start`` and ``end``.

    ``start`` and ``end`` (exclusive) count characters. A null text or pattern has no matches.
    """
    as_column = {name: F.lit(pattern) if isinstance(pattern, str) else pattern for name, pattern in patterns.items()}
    found = {name: F.regexp_extract_all(F.col(text), pattern, F.lit(0)) for name, pattern in as_column.items()}
    # Places add up from what lies between the matches, which is only cut out where there are any.
    between = {
        f"_{name}": F.when(F.size(name) > 0, F.transform(F.split(text, pattern, -1), F.length))
        for name, pattern in as_column.items()
    }

    def spans(name: str) -> Column:
        sizes = F.zip_with(name, F.slice(f"_{name}", 1, F.size(name)), lambda value, gap: gap + F.length(value))
        ends = running(sizes, lambda a, b: a + b)
        placed = F.zip_with(name, ends, lambda value, end: F.struct(value.alias("value"), (end - F.length(value)).alias("start"), end.alias("end")))
        return F.coalesce(F.when(F.size(name) > 0, placed), F.array().cast(f"array<{SPAN}>"))

    return docs.withColumns(found).withColumns(between).withColumns({name: spans(name) for name in found}).drop(*between)
