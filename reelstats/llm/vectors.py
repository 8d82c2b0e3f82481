"""Near-duplicate vectors by a subspace pigeonhole join.

Unit vectors of cosine ``c`` are ``sqrt(2 - 2 c)`` apart. After a rotation, which spreads differences
evenly, vectors are cut into blocks of few dimensions. Two that are near enough must, in at least one
block, be within that block's share of the squared distance. Each block is range-joined on its own under
that budget, and each pair so found is checked with the whole vectors, in the first block that finds it.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from reelstats.llm.frames import as_numbers
from reelstats.llm.simhash import connect
from reelstats.operators.components import components
from reelstats.session import stored

#: Dimensions of a block.
BLOCK_WIDTH = 8
#: Vectors of one side that a task compares at once.
SIDE_ROWS = 2_048
ROTATION_SEED = 20
#: Rounding error that budgets allow for.
SLACK = 1e-9


@functools.cache
def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(ROTATION_SEED).standard_normal((dimensions, dimensions)))[0]


def unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors in double precision, scaled to length 1."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = np.stack(as_numbers(column)).astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def block_budgets(dimensions: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Where each block starts, and its share of the squared distance."""
    starts = np.arange(0, dimensions, BLOCK_WIDTH)
    widths = np.diff(np.r_[starts, dimensions])
    return starts, (2 - 2 * cosine) * widths / dimensions + SLACK


def cells(column: pa.Array, cosine: float, splits: int) -> list[list[dict]]:
    """For each vector, the cells of each block that it lies in (``home``) or is near enough to.

    The first ``splits`` coordinates of a block are halved at zero, which a rotation makes the middle.
    """
    result = []
    for vector in as_numbers(column):
        turned = unit_vectors(pa.array([vector]))[0] @ rotation(len(vector))
        own = []
        for block, (start, budget) in enumerate(zip(*block_budgets(len(vector), cosine))):
            part = turned[start : start + BLOCK_WIDTH][:splits]
            home = int((part > 0) @ (1 << np.arange(len(part))))
            near = [home]
            for i in np.flatnonzero(np.abs(part) <= math.sqrt(budget)).tolist():
                near += [cell ^ (1 << i) for cell in near]
            own += [{"block": block, "cell": cell, "home": cell == home} for cell in near]
        result.append(own)
    return result


def compare(cosine: float):
    """A function for cogrouped cells: how many vectors on the right each vector on the left links to (``n_links``).

    ``b`` is the smallest vector that the links of the two sides connect ``a`` to. Vectors on the right have
    rows too, without links of their own: no other task need know what connects them.
    """

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["a", "b", "n_links"]
        if not len(left) or not len(right):
            return pa.table({name: pa.array([], pa.int64()) for name in names})
        x, y = unit_vectors(left["embedding"]), unit_vectors(right["embedding"])
        block = left["block"][0].as_py()
        starts, budgets = block_budgets(x.shape[1], cosine)
        turned_x, turned_y = x @ rotation(x.shape[1]), y @ rotation(x.shape[1])
        dims = slice(starts[block], starts[block] + BLOCK_WIDTH)
        p, q = turned_x[:, dims], turned_y[:, dims]
        i, j = np.nonzero((p**2).sum(1)[:, None] + (q**2).sum(1) - 2 * p @ q.T <= budgets[block] + SLACK)
        a, b = left["id"].to_numpy(), right["id"].to_numpy()
        copies = right["copies"].to_numpy()
        nodes, place = np.unique(np.r_[a, b], return_inverse=True)
        links = np.zeros(len(nodes), np.int64)
        pairs = []
        for at in range(0, len(i), 1 << 16):
            m, n = i[at : at + (1 << 16)], j[at : at + (1 << 16)]
            within = np.add.reduceat((turned_x[m] - turned_y[n]) ** 2, starts, axis=1) <= budgets
            found = (within.argmax(1) == block) & within.any(1) & (a[m] != b[n]) & ((x[m] * y[n]).sum(1) >= cosine)
            np.add.at(links, place[m[found]], copies[n[found]])
            pairs.append((place[m[found]], place[len(a) + n[found]]))
        root = nodes[connect(len(nodes), iter(pairs))]
        linked = (links > 0) | (root != nodes)
        return pa.table([pa.array(z[linked]) for z in (nodes, root, links)], names)

    return run


def link_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Two vectors link if their ``label`` is equal and their cosine is ``cosine`` or more.
    ``component_id`` is the smallest ``vec_id`` reachable over links, and ``kept`` marks that vector.
    A vector that is null, empty or zero, that holds a null or non-finite component, or that has no
    label links with nothing; so do vectors of different lengths. Equal vectors are compared once, and
    repeated rows count as vectors of their own. Rows without a ``vec_id`` take part, but a group gets its
    id from the others; it is null if there are none. Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", "label")
    entries = rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    entries = stored(entries.withColumn("id", F.monotonically_increasing_id()), "vectors")
    most = entries.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    splits = min(BLOCK_WIDTH, max(0, round(math.log2(max(1, most) / SIDE_ROWS))))

    def run(column: pa.Array) -> pa.Array:
        return pa.array(cells(column, cosine, splits), pa.list_(kind))

    run.__annotations__ = {"column": pa.Array, "return": pa.Array}
    kind = pa.struct([("block", pa.int32()), ("cell", pa.int32()), ("home", pa.bool_())])
    near = F.arrow_udf(run, "array<struct<block:int,cell:int,home:boolean>>")("embedding")
    placed = stored(entries.withColumn("near", near), "vector-cells").withColumn("dimensions", F.size("embedding"))
    placed = placed.select("*", F.inline("near")).drop("near")

    # A cell with many vectors is compared in parts: each part of its own vectors with each part of those near it.
    cell = ["label", "dimensions", "block", "cell"]
    parts = placed.groupBy(*cell).agg(
        F.ceil(F.count("*") / SIDE_ROWS).alias("left_parts"), F.ceil(F.count_if("home") / SIDE_ROWS).alias("right_parts")
    )
    dealt = placed.join(parts.where("right_parts > 0"), cell)
    sides = []
    for own, other, side in (("left", "right", dealt), ("right", "left", dealt.where("home"))):
        part = F.pmod(F.xxhash64("id"), F.col(f"{own}_parts")).alias(own)
        all_parts = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_parts") - 1)).alias(other)
        rows_of_side = side.select(*cell, "id", "copies", "embedding", part, all_parts)
        sides.append(rows_of_side.toDF(*rows_of_side.columns).groupBy(*cell, "left", "right"))
    links = sides[0].cogroup(sides[1]).applyInArrow(compare(cosine), "a long, b long, n_links long")
    links = stored(links, "vector-links")

    totals = links.groupBy(F.col("a").alias("id")).agg(F.sum("n_links").alias("others"))
    roots = components(links.select("a", "b")).withColumnRenamed("node", "id")
    found = entries.join(totals, "id", "left").join(roots, "id", "left").select(
        "label",
        "embedding",
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        "first_id",
        F.coalesce("component", "id").alias("root"),
    )
    smallest = found.groupBy("root").agg(F.min("first_id").alias("component_id"))
    result = rows.where(usable).join(found.join(smallest, "root"), ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("vec_id", F.lit(0).cast("long"), "vec_id")
    return result.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
