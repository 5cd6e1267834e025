"""Shards of bounded size by extendible hashing.

A directory maps prefixes of a document's hash to shards.  It starts with one
shard for everything; only shards over the byte limit are split, each on the
next bit, until all fit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.documents import stored

#: Bits looked at in one pass over the open shards.
STEP, HASH_BITS = 8, 64


def _prefix(depth: int) -> Column:
    """The leading bits of a row's hash."""
    return F.shiftrightunsigned("hash", HASH_BITS - depth) if depth else F.lit(0).cast("long")


def _directory(rows: DataFrame, max_bytes: int) -> tuple[DataFrame, list[int]]:
    """Shards ``(depth, prefix, shard_bytes)`` that cover all hashes, and the depths in use."""
    found, opened, depth = [], rows, 0
    while True:
        bits = range(depth + (depth > 0), min(depth + STEP, HASH_BITS) + 1)
        cells = opened.groupBy(_prefix(bits[-1]).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"))
        at = F.explode(F.array(*[F.struct(F.lit(d).alias("depth"), F.shiftrightunsigned("cell", bits[-1] - d).alias("prefix")) for d in bits]))
        sums = cells.select(at.alias("at"), "n_bytes").groupBy("at").agg(F.sum("n_bytes").alias("shard_bytes"))
        sums = stored(sums.select("at.*", "shard_bytes"), "shards")
        # A shard is a prefix that fits while the prefix one bit shorter does not.
        over = sums.where(F.col("shard_bytes") > max_bytes)
        parents = over.select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        parted = sums.withColumn("parent", F.shiftrightunsigned("prefix", 1)).join(parents, ["depth", "parent"], "left_semi").drop("parent")
        top = sums.where(F.col("depth") == bits[0])
        shards = top.unionByName(parted.where(F.col("depth") > bits[0])).select("depth", "prefix", "shard_bytes")
        last = bits[-1] == HASH_BITS
        found.append(shards if last else shards.where(F.col("shard_bytes") <= max_bytes))
        if last:
            # One hash alone may be over the limit; anything longer was split.
            found[-1] = found[-1].where((F.col("shard_bytes") <= max_bytes) | (F.col("depth") == HASH_BITS))
        rest = over.where(F.col("depth") == bits[-1]).select(F.col("prefix").alias("cell"))
        if last or not rest.head(1):
            break
        opened, depth = opened.withColumn("cell", _prefix(bits[-1])).join(rest, "cell", "left_semi").drop("cell"), bits[-1]
    directory = stored(reduce(DataFrame.unionByName, found), "shards")
    return directory, [r["depth"] for r in directory.select("depth").distinct().collect()]


def assign_shards(docs: DataFrame, max_bytes: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The shard of every document: ``(id, n_bytes, shard, depth, shard_bytes)``.

    ``shard`` is the hash prefix in bits (empty for a single shard), ``depth``
    its length and ``shard_bytes`` the UTF-8 bytes of all its texts, at most
    ``max_bytes``.  The hash covers id and text, so rows that share only a key,
    or have none, still spread.  A text over the limit has a shard to
    itself; so do rows equal in id and text, which no hash can part.  A NULL
    text has 0 bytes.  Other columns are dropped.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        F.xxhash64(id_col, text_col).alias("hash"),
    )
    rows = stored(rows, "sizes")
    directory, depths = _directory(rows, max_bytes)
    if not depths:
        depths = [0]
    choices = F.array(*[F.struct(F.lit(d).alias("depth"), _prefix(d).alias("prefix")) for d in depths])
    placed = rows.withColumn("at", F.explode(choices)).select("id", "n_bytes", "at.*").join(directory, ["depth", "prefix"])
    bits = F.when(F.col("depth") == 0, "").otherwise(F.expr("right(lpad(bin(prefix), 64, '0'), depth)"))
    return placed.select(F.col("id").alias(id_col), "n_bytes", bits.alias("shard"), "depth", "shard_bytes")
