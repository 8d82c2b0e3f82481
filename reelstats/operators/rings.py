"""Rings of users who take part in the same rating bombs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.components import components
from reelstats.session import stored

#: Users in more bombs than this are compared with others one by one instead of by pairs of bombs.
BUSY_BOMBS = 64


def shared_bomb_links(parts: DataFrame, busy: int = BUSY_BOMBS) -> DataFrame:
    """Links ``a, b`` that connect all users who were together in at least two bombs.

    ``parts`` holds one ``userId, bomb`` for each user of a bomb. Users of one bomb are never paired with
    each other: for each two bombs, the users of both are linked to the smallest of them, which connects
    the same users. A user in n bombs is in n²/2 pairs of bombs, so users in more than ``busy`` bombs are
    instead counted against the users of their bombs, which costs one row for each of those.
    """
    bombs = parts.groupBy("userId").agg(F.array_sort(F.collect_list("bomb")).alias("bombs")).where(F.size("bombs") > 1)
    few = bombs.where(F.size("bombs") <= busy).select("userId", "bombs", F.posexplode("bombs").alias("at", "first"))
    later = F.slice("bombs", F.col("at") + 2, F.size("bombs"))
    both = few.select("userId", "first", F.explode(later).alias("second"))
    least = both.groupBy("first", "second").agg(F.min("userId").alias("b"), F.count("*").alias("users")).where("users > 1")
    by_bombs = both.join(least, ["first", "second"]).select(F.col("userId").alias("a"), "b")
    many = bombs.where(F.size("bombs") > busy).select(F.col("userId").alias("a"), F.explode("bombs").alias("bomb"))
    met = many.join(parts.withColumnRenamed("userId", "b"), "bomb").where("a != b").groupBy("a", "b").count()
    return by_bombs.union(met.where("count > 1").select("a", "b")).where("a != b").distinct()


def bomb_rings(participants: DataFrame, busy: int = BUSY_BOMBS) -> DataFrame:
    """``userId, ring_id, ring_size, bombs`` for every user in ``participants`` (see ``bomb_participants``).

    Users who took part together in at least two bombs are in one ring, and so is everyone linked to
    them through others. ``ring_id`` is its smallest user; a user without such links is a ring of one.
    """
    bomb = F.struct("window_start", "movieId").alias("bomb")
    parts = stored(participants.select("userId", bomb).distinct(), "bomb-participants")
    rings = components(shared_bomb_links(parts, busy)).select(F.col("node").alias("userId"), "component")
    users = parts.groupBy("userId").agg(F.count("*").alias("bombs")).join(rings, "userId", "left")
    users = users.select("userId", F.coalesce("component", "userId").alias("ring_id"), "bombs")
    sizes = users.groupBy("ring_id").agg(F.count("*").alias("ring_size"))
    return users.join(sizes, "ring_id").select("userId", "ring_id", "ring_size", "bombs")
