"""Nearest vectors by inner product with a forest of sorted hash codes.

Each tree gives every vector a long string of bits, one for each of many random
planes, and keeps the strings sorted. Vectors that share a long prefix with a
query's string are likely near it. A query descends to its longest match in
all trees at once, then goes up in all of them, as few bits as it takes until
enough candidates share its prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.session import stage

BLOCK_ROWS = 16_384
BLOCK_QUERIES = 4_096
TREES = 64
BITS = 32
# Queries that are multiplied with all rows of a block at once.
BATCH_QUERIES = 32
# Such products differ from the scores by less than this share of the largest product.
ROUNDING = 1e-9


def usable(vectors: DataFrame, *columns: str) -> DataFrame:
    """Vectors that aren't null or zero and have no null or non-finite component."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), *columns)
            .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0)))


def as_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy().reshape(len(column), -1)


class Forest:
    """Sorted hash strings of one block of vectors."""

    def __init__(self, vectors: np.ndarray, longest: float, seed: int = 3):
        self.vectors, self.longest = vectors, longest
        self.planes = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, TREES * BITS))
        # a further component gives all vectors the same norm, so that a small angle means a large product
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
        codes = self._codes(np.c_[vectors, rest])
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(codes, self.order, axis=1)

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        bits = (vectors @ self.planes > 0).reshape(len(vectors), TREES, BITS)
        return (bits @ (1 << np.arange(BITS - 1, -1, -1))).T.astype(np.int64)

    def _matches(self, codes: np.ndarray, dropped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each tree's strings begin and end that share a query's, its last ``dropped`` bits aside."""
        first = codes >> dropped << dropped
        low, high = (np.stack([np.searchsorted(tree, edge) for tree, edge in zip(self.sorted, edges, strict=True)])
                     for edges in (first, first + (1 << dropped)))
        return low, high

    def candidates(self, queries: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        """For each query the rows found on the way up until ``wanted`` hits, repeats included."""
        codes = self._codes(np.c_[queries, np.zeros(len(queries))])
        # hits only grow on the way up, so halving finds the first height with enough
        least, most = np.zeros(len(queries), np.int64), np.full(len(queries), BITS)
        while (least < most).any():
            middle = (least + most) // 2
            low, high = self._matches(codes, middle)
            enough = (high - low).sum(0) >= wanted
            least, most = np.where(enough, least, np.minimum(middle + 1, most)), np.where(enough, middle, most)
        low, high = self._matches(codes, least)
        for q in range(len(queries)):
            found = np.zeros(self.sorted.shape[1], dtype=bool)
            for t in range(TREES):
                found[self.order[t, low[t, q]:high[t, q]]] = True
            yield np.flatnonzero(found)


def search_block(table: pa.Table, nearest: int, effort: float, longest: float) -> pa.Table:
    """The nearest rows of a block to each of the block's queries."""
    is_query = table["is_query"].to_numpy()
    ids, vectors = table["vec_id"].to_numpy(), as_matrix(table["embedding"])
    queries, query_ids = vectors[is_query], ids[is_query]
    order = np.argsort(ids[~is_query], kind="stable")
    rows, row_ids = vectors[~is_query][order], ids[~is_query][order]
    out: list[tuple] = []
    if len(rows) and len(queries):
        forest = Forest(rows, longest)
        for q, found in enumerate(forest.candidates(queries, max(4 * nearest * TREES, int(effort * len(rows))))):
            at = q % BATCH_QUERIES
            if at == 0:
                products = queries[q:q + BATCH_QUERIES] @ rows.T
            found = found[row_ids[found] != query_ids[q]]
            if len(found) > nearest:
                rough = products[at, found]
                edge = np.partition(rough, -nearest)[-nearest]
                found = found[rough + ROUNDING * longest**2 >= edge]
            scores = np.einsum("ij,j->i", rows[found], queries[q])  # equal vectors get equal scores, unlike in a matrix product
            best = np.lexsort((row_ids[found], -scores))[:nearest]
            out += zip([query_ids[q]] * len(best), row_ids[found[best]], scores[best], strict=True)
    columns = list(zip(*out, strict=True)) or [(), (), ()]
    return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                     "score": pa.array(columns[2], pa.float64())})


def nearest_vectors(vectors: DataFrame, is_query: str, nearest: int = 20, effort: float = 0.6) -> DataFrame:
    """For each query row its ``nearest`` other rows of largest inner product, as far as found.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is an SQL
    condition that picks the queries. Vectors that are null, zero or hold null
    or non-finite components take no part; only vectors of equal length are
    compared. Rows are indexed in blocks, and every query visits every block.
    ``effort`` is the number of hits, repeats included, that a query gathers
    from a block's trees for each row of the block; more finds more. Returns
    ``query_id, rank, vec_id, score``, ties by the smaller vec_id.
    """
    rows = stage(usable(vectors).withColumn("width", F.size("embedding")), "vectors")
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    count, longest = rows.agg(F.count("*"), F.max(norm)).first()
    queries = rows.where(is_query)
    blocks = 1 + count // BLOCK_ROWS
    parts = 1 + queries.count() // BLOCK_QUERIES

    def spread(chosen: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return (chosen.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_count)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(other_count - 1).cast("bigint")))))

    asked = spread(queries, "part", parts, "block", blocks).withColumn("is_query", F.lit(True))
    stored = spread(rows, "block", blocks, "part", parts).withColumn("is_query", F.lit(False))
    found = (stored.unionByName(asked).groupBy("width", "block", "part")
             .applyInArrow(lambda table: search_block(table, nearest, effort, longest), "query_id bigint, vec_id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))
