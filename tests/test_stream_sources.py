"""Streams over tables of one or many files, the monitor's wait, and texts at the edge of what parses."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelstats.functions import columns, parsing
from reelstats.sources import tables


def test_text_after_a_message_makes_it_invalid(spark):
    # Made-up messages: a good one, then two with more text after the object.
    good = '{"userId":1,"movieId":2,"rating":3.5,"timestamp":4}'
    rows = spark.createDataFrame([(i, good + more) for i, more in enumerate(["", ' {"x":1}', " junk}"])], "i int, value string")
    decoded = rows.select("i", parsing.decode_rating_message(F.col("value").cast("binary")).alias("m")).orderBy("i")
    assert [row["m"]["userId"] for row in decoded.collect()] == [1, None, None]


def test_extreme_times_and_double_carriage_returns(spark):
    rows = spark.createDataFrame([(-(2**63),), (2**63 - 1,), (0,)], "t long")
    assert [row[0] is None for row in rows.select(columns.event_time("t")).collect()] == [True, True, False]
    line = spark.createDataFrame([("1,2,3.5,4\r\r",)], "line string").select(parsing.strip_one_cr("line")).first()[0]
    assert line == "1,2,3.5,4\r"
