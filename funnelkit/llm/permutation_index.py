"""Nearest neighbours by a permutation index.

A vector is represented by its nearest pivots in order: close vectors see the
pivots in a similar order.  Each shard of the index keeps an inverted file: per
pivot, the vectors that list it, and at which place.  A query adds up, over the
lists of its own pivots, how far the places agree.  That ranks all vectors of
the shard by the footrule distance of the two orders.  The best ranked ones are
compared by their true distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.llm.documents import map_arrow, stored

#: Rows that pivots are picked from, and the number of pivots.
SAMPLE_ROWS, PIVOTS = 4096, 128
#: Nearest pivots kept of each vector.
PLACES = 64
#: Share of a shard, and least number of its vectors, that are compared by true distance.
EXAMINED, LEAST_EXAMINED = 0.2, 512
#: Vectors in a shard and queries in a block, which meet in one task.
SHARD_ROWS, BLOCK_ROWS = 1 << 14, 1 << 12


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(id, vector)`` of the vectors that can be searched.

    A NULL, empty or zero vector, one with a NULL or non-finite component, and a
    row without an id take no part.
    """
    values = F.col(vector_col).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.col(id_col).isNotNull() & finite & F.exists(values, lambda x: x != 0)
    return vectors.where(usable).select(F.col(id_col).cast("long").alias("id"), values.alias("vector"))


def pick_pivots(vectors: DataFrame) -> np.ndarray:
    """Up to ``PIVOTS`` different vectors from a fixed random sample of ``SAMPLE_ROWS`` rows; one per row of the result.

    They have the length that most vectors of the sample have.
    """
    sample = [r[0] for r in vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").collect()]
    sizes = [len(v) for v in sample]
    size = max(set(sizes), key=lambda n: (sizes.count(n), n), default=0)
    different = dict.fromkeys(tuple(v) for v in sample if len(v) == size)
    return np.array(list(different)[:PIVOTS], np.float64).reshape(-1, max(size, 1))


def matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of an array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def index_vectors(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``places``, each vector's nearest pivots in order; vectors of another length than the pivots' are left out."""

    def make():
        norms = (pivots**2).sum(axis=1)

        def places(ids, found):
            order = np.argsort(norms - 2 * matrix(found) @ pivots.T, axis=1, kind="stable")[:, :PLACES]
            return {"id": ids, "vector": found, "places": list(order.astype(np.int16))}

        return places

    same = vectors.where(F.size("vector") == pivots.shape[1])
    return map_arrow(same, make, "id long, vector array<double>, places array<short>")


class InvertedFile:
    """Per pivot, the vectors of a shard that list it and how near it is to them."""

    def __init__(self, places: np.ndarray, pivots: int):
        self.size, self.depth = places.shape
        flat = places.ravel()
        order = np.argsort(flat, kind="stable")
        ends = np.searchsorted(flat[order], np.arange(pivots + 1))
        near = (self.depth - order % self.depth).astype(np.int32)
        self.lists = [(order[a:b] // self.depth, near[a:b]) for a, b in zip(ends[:-1], ends[1:])]

    def agreement(self, places: np.ndarray) -> np.ndarray:
        """How far the order of each vector agrees with ``places``.

        A pivot missing in one order counts as placed right after its end.
        Then the footrule distance is a constant minus twice this number.
        """
        total = np.zeros(self.size, np.int32)
        for at, pivot in enumerate(places.tolist()):
            rows, near = self.lists[pivot]
            total[rows] += np.minimum(near, self.depth - at)
        return total


def _search_shard(pivots: int, k: int):
    """Search the vectors of a shard for each query of a block."""
    names = ["query_id", "vec_id", "score"]

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if shard.num_rows and block.num_rows:
            ids, vectors, places = _columns(shard)
            posted = InvertedFile(places, pivots)
            examined = min(len(ids), max(LEAST_EXAMINED, int(EXAMINED * len(ids))))
            for query, vector, order in zip(*_columns(block)):
                agreement = posted.agreement(order)
                # All vectors that tie with the last examined one are examined too.
                least = np.partition(agreement, len(ids) - examined)[len(ids) - examined]
                near = np.flatnonzero((agreement >= least) & (ids != query))
                distance = np.sqrt(((vectors[near] - vector) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], distance))[:k]
                found += zip([query] * len(best), ids[near[best]].tolist(), distance[best].tolist())
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=names)

    return search


def _columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, vectors, places = (table[c].combine_chunks() for c in ("id", "vector", "places"))
    return ids.to_numpy(), matrix(vectors), matrix(places)


def nearest(index: DataFrame, queries: DataFrame, pivots: int, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``(query_id, rank, vec_id, score)``.

    Both tables come from :func:`index_vectors`.  ``score`` is the Euclidean
    distance; of equal ones the smaller id comes first.  Rows with the query's
    own id are no candidates.  Every block of queries meets every shard of the
    index in a task of bounded size, which returns at most ``k`` rows a query.
    """
    shards, blocks = -(-index.count() // SHARD_ROWS), -(-queries.count() // BLOCK_ROWS)

    def dealt(rows: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        part = F.pmod(F.xxhash64("id"), F.lit(max(n, 1))).alias(own)
        return rows.select("*", part, F.explode(F.expr(f"sequence(0L, {max(m, 1) - 1}L)")).alias(other))

    left = dealt(index, "shard", shards, "block", blocks).groupBy("shard", "block")
    right = dealt(queries, "block", blocks, "shard", shards).groupBy("shard", "block")
    found = left.cogroup(right).applyInArrow(_search_shard(pivots, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")).alias("rank")
    return found.select("query_id", rank, "vec_id", "score").where(F.col("rank") <= k)


def search_vectors(vectors: DataFrame, every: int = 100, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The nearest neighbours of each vector whose id is divisible by ``every``, among all vectors."""
    usable = usable_vectors(vectors, id_col, vector_col)
    pivots = pick_pivots(usable)
    index = stored(index_vectors(usable, pivots), "vectors")
    return nearest(index, index.where(F.col("id") % every == 0), len(pivots), k)
