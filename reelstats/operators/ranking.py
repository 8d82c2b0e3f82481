"""Row numbers over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.session import stored


def numbered(rows: DataFrame, order: list, name: str) -> DataFrame:
    """``rows`` with ``name``: their place (from 0, without gaps) when sorted by ``order``."""
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    placed = stored(rows.orderBy(*order).select("*", F.spark_partition_id().alias("_part"), place.alias("_place")), "numbered-rows")
    # One row for each sorted partition.
    sizes = placed.groupBy("_part").agg(F.count("*").alias("size"))
    starts = sizes.select("_part", (F.sum("size").over(Window.orderBy("_part")) - F.col("size")).alias("_start"))
    joined = placed.join(F.broadcast(starts), "_part")
    return joined.select(*rows.columns, (F.col("_start") + F.col("_place")).alias(name))
