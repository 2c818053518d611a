"""Near-duplicate vectors by a pigeonhole join over subspaces.

Unit vectors with a cosine of at least c are at most 2 - 2c apart in squared
distance. Rotated and cut into low-dimensional blocks, two such vectors must be
within a proportional share of that distance in at least one block. Each block
is range-joined on its own: space is split into cells, a vector visits the
cells that its share reaches, and pairs that pass are verified in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from pricelake.llm.batches import longs
from pricelake.llm.components import connected_components
from pricelake.llm.vector_search import as_matrix, usable
from pricelake.session import stage

SUBSPACE = 8
TILE_ROWS = 8_192
STRIPE = 256
ROUNDING = 1e-9


def rotated(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1 and turned by a fixed random rotation."""
    turn, _ = np.linalg.qr(np.random.default_rng(17).normal(size=(vectors.shape[1],) * 2))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ turn


def blocks(width: int) -> list[slice]:
    """Subspaces of about SUBSPACE dimensions that cover all ``width``."""
    cuts = np.linspace(0, width, max(1, width // SUBSPACE) + 1).astype(int)
    return [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def visits(block: np.ndarray, splits: int, budget: float) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Cells each vector belongs to in one subspace: rows, cells, and whether it is at home there.

    The first ``splits`` coordinates cut the subspace at 0 into cells. A vector
    also visits each cell of a smaller number within its distance budget.
    """
    signs = (block[:, :splits] > 0) @ (1 << np.arange(splits, dtype=np.int64)) if splits else np.zeros(len(block), np.int64)
    everyone = np.arange(len(block))
    yield everyone, signs, True
    reached = [(everyone, signs, np.zeros(len(block)))]
    for d in range(splits):  # cross the border in coordinate d, after any crossings before it
        for rows, cells, used in list(reached):
            cost = used + block[rows, d] ** 2
            near = cost <= budget + ROUNDING
            if near.any():
                moved = (rows[near], cells[near] ^ (1 << d), cost[near])
                reached.append(moved)
                lower = moved[1] < signs[moved[0]]
                yield moved[0][lower], moved[1][lower], False


def joined(groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Each row's group, named by its smallest row, once rows ``a`` and ``b`` are linked as well."""
    while True:
        x, y = groups[a], groups[b]
        if (x == y).all():
            return groups
        np.minimum.at(groups, np.maximum(x, y), np.minimum(x, y))
        while (groups[groups] != groups).any():
            groups = groups[groups]


def near_pairs(block: np.ndarray, rows: np.ndarray, others: np.ndarray, budget: float) -> Iterator[np.ndarray]:
    """Pairs of ``rows`` and ``others`` within a squared distance of ``budget`` in one subspace."""
    squares = (block**2).sum(1)
    left = np.c_[-2 * block, squares, np.ones(len(block))][rows]
    right = np.c_[block, np.ones(len(block)), squares][others].T
    for start in range(0, len(rows), STRIPE):
        i, j = np.nonzero(left[start:start + STRIPE] @ right <= budget + 2 * ROUNDING)
        for cut in range(0, len(i), 1 << 16):
            yield np.stack([rows[start + i[cut:cut + (1 << 16)]], others[j[cut:cut + (1 << 16)]]])


def linked_vectors(table: pa.Table, cosine: float) -> pa.Table:
    """Links within one tile: each linked vector, its links' weight, and a vector of its group."""
    table = table.sort_by("vec_id")
    ids, weights = table["vec_id"].to_numpy(), table["copies"].to_numpy()
    side, home = table["side"].to_numpy(), table["home"].to_numpy(zero_copy_only=False)
    subspace = table["subspace"][0].as_py()
    vectors = as_matrix(table["embedding"]).astype(np.float64)
    unit, turned = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), rotated(vectors)
    parts = blocks(vectors.shape[1])
    budgets = np.array([(2 - 2 * cosine) * (part.stop - part.start) / vectors.shape[1] for part in parts])
    links, groups = np.zeros(len(ids)), np.arange(len(ids))
    one, two = side <= 1, side != 1
    alone = (side == 0).all()
    # two visitors of a cell meet elsewhere
    meetings = [(one & home, two & home), (one & home, two & ~home)] + ([] if alone else [(one & ~home, two & home)])
    for rows, others in meetings:
        for x, y in near_pairs(turned[:, parts[subspace]], np.flatnonzero(rows), np.flatnonzero(others), budgets[subspace]):
            if alone and home[y[0]]:
                x, y = x[x < y], y[x < y]
            apart = np.add.reduceat((turned[x] - turned[y]) ** 2, [part.start for part in parts], axis=1)
            near = apart <= budgets + ROUNDING
            # pairs near in an earlier subspace are counted there
            chosen = near[:, subspace] & ~near[:, :subspace].any(axis=1) & (np.einsum("ij,ij->i", unit[x], unit[y]) >= cosine)
            x, y = x[chosen], y[chosen]
            links += np.bincount(x, weights[y], len(ids)) + np.bincount(y, weights[x], len(ids))
            groups = joined(groups, x, y)
    found = links > 0
    return pa.table({"vec_id": longs(ids[found]), "links": longs(links[found].astype(np.int64)), "root": longs(ids[groups[found]])})


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine`` and group them.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Vectors that are
    null, zero or hold null or non-finite components, and those without a
    label, link with nothing; only vectors of equal length are compared. Equal
    vectors are compared once. Returns ``vec_id, n_links, component_id, kept``
    for every vec_id: the number of other vectors linked directly, the smallest
    vec_id reachable by links, and whether that is the vector itself. A vec_id
    that repeats counts each of its rows and appears once.

    Every subspace is split into more cells as the vectors of a label grow; cells
    that stay crowded are compared in tiles of two blocks of up to TILE_ROWS.
    """
    rows = usable(vectors, "label").where("label is not null").withColumn("width", F.size("embedding"))
    if vectors.schema["embedding"].dataType == ArrayType(FloatType()):
        rows = rows.withColumn("embedding", F.col("embedding").cast("array<float>"))  # half the bytes, same values
    rows = stage(rows, "vectors")
    distinct = rows.groupBy("label", "width", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    halvings = F.floor(F.log2(F.count("*") / TILE_ROWS))
    splits = distinct.groupBy("label", "width").agg(F.greatest(F.lit(0), F.least(F.lit(SUBSPACE), halvings)).cast("int").alias("splits"))
    distinct = stage(distinct.join(splits, ["label", "width"]), "distinct-vectors")

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = np.stack([batch["width"].to_numpy(), batch["splits"].to_numpy()])
            for width, depth in np.unique(kinds, axis=1).T:
                part = batch.take(pa.array(np.flatnonzero((kinds.T == (width, depth)).all(1))))
                turned = rotated(as_matrix(part["embedding"]).astype(np.float64))
                for s, block in enumerate(blocks(width)):
                    size = block.stop - block.start
                    for at, cells, home in visits(turned[:, block], min(depth, size), (2 - 2 * cosine) * size / width):
                        chosen = part.take(pa.array(at))
                        yield pa.RecordBatch.from_arrays(
                            [chosen["label"], chosen["width"], pa.array(np.full(len(at), s, np.int32)), longs(cells),
                             pa.array(np.full(len(at), home)), chosen["first"], chosen["copies"], chosen["embedding"]],
                            ["label", "width", "subspace", "cell", "home", "vec_id", "copies", "embedding"])

    kind, numbers = (distinct.schema[name].dataType.simpleString() for name in ("label", "embedding"))
    visited = distinct.mapInArrow(visit, f"label {kind}, width int, subspace int, cell bigint, home boolean, "
                                         f"vec_id bigint, copies bigint, embedding {numbers}")
    cell = ["label", "width", "subspace", "cell"]
    # a crowded cell is cut into blocks, and every two blocks make a tile
    crowd = stage(visited.groupBy(*cell).agg(F.ceil(F.count("*") / TILE_ROWS).alias("blocks")), "cells")
    mine, other = F.col("mine"), F.col("other")
    tiles = (visited.join(crowd, cell).withColumn("mine", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
             .withColumn("side", F.when(mine == other, 0).when(mine < other, 1).otherwise(2))
             .withColumn("i", F.least(mine, other)).withColumn("j", F.greatest(mine, other)))
    found = stage(tiles.groupBy(*cell, "i", "j").applyInArrow(lambda table: linked_vectors(table, cosine),
                                                            "vec_id bigint, links bigint, root bigint"), "links")
    copies = rows.join(distinct.select("label", "width", "embedding", "first", "copies"), ["label", "width", "embedding"])
    copies = stage(copies.select("vec_id", "first", "copies"), "copies")
    groups = connected_components(found.select(F.col("root").alias("a"), F.col("vec_id").alias("b"))
                                  .union(copies.select("first", "vec_id")))
    links = found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links"))
    counted = (copies.join(links, "first", "left")
               .groupBy("vec_id").agg(F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (vectors.select(F.col("vec_id").cast("bigint").alias("vec_id")).distinct().join(counted, "vec_id", "left")
            .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
