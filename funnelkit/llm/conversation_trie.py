"""Prefix trie of conversations: turns that conversations share from their start are stored once.

A node is a distinct sequence of first turns; its members are the
conversations that begin with it.  The trie shows how many tokens shared
prefixes save when conversations are encoded together.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelkit.llm.documents import stored
from funnelkit.llm.subtree_sums import PIECE_NODES, subtree_sums


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, at, digest, words)``: turns numbered from 1, a digest of role and text, and the number of words.

    Turns are ordered by ``turn``, NULL first, then by role and text.  A NULL
    role or text is empty.
    """
    text = {c: F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")}
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return conversations.select("conv_id", "turn", *text.values()).select(
        "conv_id",
        F.row_number().over(order).alias("at"),
        F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))).alias("digest"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )


def branch_off(turns: DataFrame, group: int = 20, most: int = 3) -> DataFrame:
    """Let conversations branch off: each starts with up to ``most`` turns of the first one of its group.

    Groups are runs of ``group`` ids.  A conversation replaces as many of its
    own first turns as the CRC-32 of its id says.  Returns ``(conv_id, length,
    depth, digest, words)``, with a row of depth 0 for each conversation.
    """
    head = turns.where((F.col("conv_id") % group == 0) & (F.col("at") <= most)).groupBy(F.col("conv_id").alias("base"))
    heads = head.agg(F.sort_array(F.collect_list(F.struct("at", "digest", "words"))).alias("head"))
    replaced = (F.crc32(F.col("conv_id").cast("string")) % (most + 1)).cast("int")
    own = turns.groupBy("conv_id").agg(F.max("at").alias("n")).withColumns({"replaced": replaced, "base": F.col("conv_id") - F.col("conv_id") % group})
    taken = F.coalesce(F.slice("head", F.lit(1), F.col("replaced")), F.array())
    plans = own.join(heads, "base", "left").withColumn("taken", taken).select(
        "conv_id", "replaced", "taken", (F.size("taken") + F.greatest(F.col("n") - F.col("replaced"), F.lit(0))).alias("length")
    )
    start = F.array(F.struct(F.lit(0).alias("at"), F.lit(b"").alias("digest"), F.lit(0).cast("long").alias("words")))
    first = plans.select("conv_id", "length", F.inline(F.concat(start, "taken"))).withColumnRenamed("at", "depth")
    kept = turns.join(plans, "conv_id").where(F.col("at") > F.col("replaced"))
    rest = kept.select("conv_id", "length", (F.col("at") - F.col("replaced") + F.size("taken")).alias("depth"), "digest", "words")
    return first.unionByName(rest)


def prefixes(turns: DataFrame) -> DataFrame:
    """``(member, length, depth, node, parent, words)``: the node of every first ``depth`` turns.

    A prefix is named by two running sums of 64-bit hashes of its turns and
    their positions, so long conversations need no arrays.
    """
    upto = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    hashes = [F.when(F.col("depth") > 0, h).otherwise(0).cast("decimal(20,0)") for h in (F.xxhash64("depth", "digest"), F.xxhash64("digest", "depth"))]
    summed = turns.withColumns({"h0": hashes[0], "h1": hashes[1]}).withColumns({"s0": F.sum("h0").over(upto), "s1": F.sum("h1").over(upto)})

    def name(*sums: Column) -> Column:
        return F.unhex(F.md5(F.concat_ws(":", *[s.cast("decimal(38,0)").cast("string") for s in sums])))

    parent = F.when(F.col("depth") > 0, name(F.col("s0") - F.col("h0"), F.col("s1") - F.col("h1")))
    return summed.select(F.col("conv_id").alias("member"), "length", "depth", name(F.col("s0"), F.col("s1")).alias("node"), parent.alias("parent"), "words")


def _id_digests(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: digest of the comma-joined ids that end at each node, read in order and never gathered."""
    schema = "node binary, ends_sha256 string"
    arrow = to_arrow_schema(StructType.fromDDL(schema), prefers_large_types=False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            done = []
            for node, member in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if node == last:
                    digest.update(b",%d" % member)
                else:
                    if last is not None:
                        done.append((last, digest.hexdigest()))
                    last, digest = node, sha256(b"%d" % member)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), arrow)], schema=arrow)
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([digest.hexdigest()])], schema=arrow)

    return ends.select("node", "member").repartition("node").sortWithinPartitions("node", "member").mapInArrow(run, schema)


def build_trie(turns: DataFrame, piece_nodes: int = PIECE_NODES) -> DataFrame:
    """One row per node of the prefix trie of ``turns (conv_id, length, depth, digest, words)``.

    A node is named by its smallest member ``conv_id`` and its ``depth``.
    ``n_convs`` counts members, ``n_children`` and ``n_leaves`` the nodes
    directly below and the childless ones in its subtree.  ``saved_tokens`` is
    what sharing saves there: words of a turn, times the members that don't
    have to repeat it.  ``ends_sha256`` identifies the conversations that end at
    the node.  Without conversations there is no node.
    """
    paths = stored(prefixes(turns), "prefixes")
    nodes = paths.groupBy("node", "depth").agg(
        F.first("parent").alias("parent"),
        F.min("member").alias("member"),
        F.count("*").alias("n_convs"),
        F.first("words").alias("words"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
    )
    nodes = stored(nodes, "nodes")
    children = nodes.groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "node")
    parents = nodes.select(F.col("node").alias("parent"), F.col("member").alias("parent_conv_id"))
    ends = _id_digests(paths.where("depth = length"))
    forest = nodes.join(children, "node", "left").join(ends, "node", "left").join(parents, "parent", "left").select(
        "node",
        "parent",
        F.unhex(F.md5(F.lit("0:0"))).alias("root"),
        "depth",
        "member",
        "weight",
        F.col("member").alias("conv_id"),
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
    summed = subtree_sums(stored(forest, "forest"), paths.select("member", "node", "parent"), ["n_leaves", "saved_tokens"], piece_nodes)
    return summed.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
