"""Sums over the subtrees of a forest by centroid decomposition.

A piece is a connected part of a tree.  The nodes that hold more than half of
its weight below them form a path from its top; the last of them is the
centroid.  The piece is cut there: each child of the centroid heads a piece of
its own, and so does what remains above.  The total of the cut part is added
to every node on the path.  No new piece has more than half of the weight, so
even a chain is done after a logarithmic number of cuts.

Pieces too large for one task are cut by joins, all of them at once; the others
are spread over the tasks and cut there.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelkit.llm.documents import stored

#: Pieces of up to this many nodes are handled in one task.
PIECE_NODES = 1 << 16


def subtree_sums(forest: DataFrame, paths: DataFrame, values: Sequence[str], piece_nodes: int = PIECE_NODES) -> DataFrame:
    """Replace each of the ``values`` of every node by its sum over the node's subtree.

    ``forest`` has one row per node: ``node``, ``parent`` (NULL at a root),
    ``root``, ``depth``, ``member`` (a path through the node) and ``weight``,
    the sum of positive weights over its subtree.  ``paths`` has one row per
    path and node: ``member``, ``node``, ``parent``.  Other columns are kept.
    """
    values = list(values)
    pieces = forest.withColumnRenamed("root", "top").withColumns({f"_sum_{v}": F.lit(0).cast("long") for v in values})
    while True:
        sizes = pieces.groupBy("top").agg(F.count("*").alias("nodes"), F.max("weight").alias("whole"))
        large = sizes.where(F.col("nodes") > piece_nodes)
        if large.isEmpty():
            break
        pieces = stored(_cut(pieces, large.select("top", "whole"), paths, values), "pieces")
    sorted_pieces = pieces.repartition("top").sortWithinPartitions("top", "depth")
    schema = StructType([f for f in pieces.schema if not f.name.startswith("_sum_")])
    return sorted_pieces.mapInArrow(_sum_pieces(values, schema), schema).drop("top", "member", "weight")


def _cut(pieces: DataFrame, large: DataFrame, paths: DataFrame, values: list[str]) -> DataFrame:
    """Cut every large piece at its centroid; other pieces stay as they are."""
    marked = pieces.join(large, "top", "left").withColumn("on_path", F.coalesce(2 * F.col("weight") > F.col("whole"), F.lit(False)))
    last = F.max(F.struct("depth", "node", "weight")).alias("centre")
    centres = marked.where("on_path").groupBy("top").agg(last)
    # The paths through each centroid, with the child they take.
    steps = paths.select(F.col("member").alias("_member"), F.col("parent").alias("_centre"), F.col("node").alias("_child"))
    taken = steps.join(centres.select(F.col("centre.node").alias("_centre")), "_centre")
    placed = marked.join(centres, "top", "left").join(
        taken,
        (F.col("member") == F.col("_member")) & (F.col("centre.node") == F.col("_centre")) & (F.col("depth") > F.col("centre.depth")),
        "left",
    )
    is_centre = F.coalesce(F.col("node") == F.col("centre.node"), F.lit(False))
    cut = placed.where(is_centre | F.col("_child").isNotNull()).groupBy("top").agg(*[F.sum(v).alias(f"_cut_{v}") for v in values])

    def added(value: str):
        # The centroid becomes a piece of its own and still counts its own value.
        total = F.col(f"_cut_{value}") - F.when(is_centre, F.col(value)).otherwise(0)
        return (F.col(f"_sum_{value}") + F.when(F.col("on_path"), total).otherwise(0)).alias(f"_sum_{value}")

    moved = {
        "top": F.when(is_centre, F.col("node")).otherwise(F.coalesce("_child", "top")),
        "weight": F.col("weight") - F.when(F.col("on_path") & ~is_centre, F.col("centre.weight")).otherwise(0),
    }
    sums = [f"_sum_{v}" for v in values]
    return placed.join(cut, "top", "left").select(
        *[moved[c].alias(c) if c in moved else F.col(c) for c in pieces.columns if c not in sums], *[added(v) for v in values]
    )


def _sum_pieces(values: list[str], schema: StructType):
    """Sum up pieces that arrive one after another, each with its top first."""
    arrow = to_arrow_schema(schema, prefers_large_types=False)

    def summed(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        node, parent, top, weight = (rows[c].to_pylist() for c in ("node", "parent", "top", "weight"))
        own = list(zip(*[rows[v].to_pylist() for v in values]))
        totals = piece_sums(node, parent, top, weight, own)
        for i, v in enumerate(values):
            before = rows[f"_sum_{v}"].to_pylist()
            column = pa.array([b + t[i] for b, t in zip(before, totals)], pa.int64())
            rows = rows.set_column(rows.schema.get_field_index(v), v, column)
        yield from rows.select(arrow.names).cast(arrow).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            waiting = rows if waiting is None else pa.concat_tables([waiting, rows])
            # The last piece may go on in the next batch.
            tops = waiting["top"].to_pylist()
            start = tops.index(tops[-1]) if tops else 0
            if start:
                yield from summed(waiting.slice(0, start))
                waiting = waiting.slice(start)
        if waiting is not None and waiting.num_rows:
            yield from summed(waiting)

    return run


def piece_sums(node: list, parent: list, top: list, weight: list[int], own: list[tuple]) -> list[list[int]]:
    """Subtree sums of ``own`` within each piece, by repeated cuts at centroids."""
    index = {n: i for i, n in enumerate(node)}
    below: list[list[int]] = [[] for _ in node]
    for i, n in enumerate(node):
        if n != top[i]:
            below[index[parent[i]]].append(i)
    sums = [[0] * len(own[0]) for _ in node]

    def add(to: list[int], what: Sequence[int]) -> None:
        for k, x in enumerate(what):
            to[k] += x

    def take(head: int) -> list[int]:
        """Sum up the piece under ``head`` and return its total."""
        total = [0] * len(own[head])
        while True:
            path, whole = [head], weight[head]
            while heavy := [i for i in below[path[-1]] if 2 * weight[i] > whole]:
                path.append(heavy[0])
            centre = path.pop()
            part = list(own[centre])
            for child in below[centre]:
                add(part, take(child))
            add(total, part)
            for i in (*path, centre):
                add(sums[i], part)
            if not path:
                return total
            below[path[-1]].remove(centre)
            for i in path:
                weight[i] -= weight[centre]

    for i, n in enumerate(node):
        if n == top[i]:
            take(i)
    return sums
