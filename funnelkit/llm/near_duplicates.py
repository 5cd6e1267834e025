"""Near-duplicate documents by circulant MinHash, with every link confirmed on full shingle sets.

All coordinates of a signature come from two permutations of a universe of
shingle positions.  The first one scatters the shingles; coordinate ``k`` is
the smallest value of the second one, shifted circularly by ``k``.  The values
a shingle takes under all shifts lie side by side in memory, so a signature is
the minimum over short slices of one array.

Documents with equal shingle sets are one node.  Bands of coordinates put
nodes into buckets.  In each bucket all nodes are compared with the one that
has the fewest shingles of its own.  Nodes still in different components are
compared too, unless their own shingles or their parity bits rule a link out.
So no link is lost, and a group of many copies doesn't yield all its pairs.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.components import connected_components
from funnelkit.llm.documents import map_arrow, stored
from funnelkit.llm.shingles import mix, shingle_sets

UNIVERSE_BITS = 20
#: 40 bands of 6 coordinates miss a pair of similarity 0.8 with a chance of 5 in a million.
BANDS, ROWS = 40, 6
#: Parity bits kept of a shingle set, in words of 64.
PARITY_WORDS = 16


class CirculantMinHash:
    """Signatures of shingle sets from two fixed permutations."""

    def __init__(self, bands: int = BANDS, rows: int = ROWS, seed: int = 1):
        size, n = 1 << UNIVERSE_BITS, bands * rows
        rng = np.random.default_rng(seed)
        self.first = rng.permutation(size)
        second = rng.permutation(size).astype(np.uint32)
        self.shifted = np.lib.stride_tricks.sliding_window_view(np.concatenate((second, second[: n - 1])), n)
        self.bands, self.rows = bands, rows
        self.weights = mix(np.arange(n, dtype=np.uint64).reshape(bands, rows) + np.uint64(seed)) | np.uint64(1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """The smallest value of each circular shift over a set of 64-bit shingle hashes."""
        at = self.first[(shingles >> np.uint64(64 - UNIVERSE_BITS)).astype(np.int64)]
        lows = [self.shifted[at[i : i + 2048]].min(axis=0) for i in range(0, len(at), 2048)]
        return lows[0] if len(lows) == 1 else np.min(lows, axis=0)

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """One 64-bit bucket name for each band of the signature."""
        values = self.signature(shingles).reshape(self.bands, self.rows).astype(np.uint64)
        return mix((values * self.weights).sum(axis=1, dtype=np.uint64)).view(np.int64)


def _node(shingles: np.ndarray) -> int | None:
    """A 64-bit name of a shingle set; an empty set has none."""
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True) if len(shingles) else None


def _sketches(keyed: DataFrame, words: int) -> DataFrame:
    """``(id, row_key, n_shingles, node, buckets)`` of every document."""

    def make():
        minhash = CirculantMinHash()

        def sketch(ids, keys, texts):
            sets = list(shingle_sets(texts, words))
            return {
                "id": ids,
                "row_key": keys,
                "n_shingles": [len(s) for s in sets],
                "node": [_node(s) for s in sets],
                "buckets": [minhash.buckets(s) if len(s) else None for s in sets],
            }

        return sketch

    kind = keyed.schema["id"].dataType.simpleString()
    return map_arrow(keyed, make, f"id {kind}, row_key long, n_shingles long, node long, buckets array<long>")


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """Whether each of 1,024 classes of hashes holds an odd number of the shingles.

    Each shingle that only one of two sets has flips one bit, so the sets differ
    in at least as many shingles as their parities do in bits.
    """
    counts = np.bincount((shingles % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _full_sets(keyed: DataFrame, chosen: DataFrame, words: int) -> DataFrame:
    """``(node, shingles, parity)`` read again from one document of each chosen node."""

    def make():
        def sets(nodes, texts):
            found = list(shingle_sets(texts, words))
            return {"node": nodes, "shingles": [s.view(np.int64) for s in found], "parity": [parity_bits(s) for s in found]}

        return sets

    found = keyed.join(chosen, "row_key").select("node", "text")
    return map_arrow(found, make, "node long, shingles array<long>, parity array<long>").dropDuplicates(["node"])


def _compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Whether each pair of nodes ``(a, b)`` reaches the similarity, counted on full sets."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    linked = 100 * both >= percent * (F.size("left") + F.size("right") - both)
    return pairs.join(right, "b").join(left, "a").select("a", "b", linked.alias("linked"))


def _sizes(sets: DataFrame) -> DataFrame:
    """``(node, n, own)``: size of each set, and how many of its shingles no other set has."""
    holders = sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
    own = holders.agg(F.min("node").alias("node"), F.count("*").alias("n")).where("n = 1").groupBy("node").count()
    sized = sets.select("node", F.size("shingles").cast("long").alias("n"))
    return sized.join(own, "node", "left").select("node", "n", F.coalesce("count", F.lit(0)).alias("own"))


def _reachable(percent: int, other_n: str, other_common: Column) -> Column:
    """Whether two sets could reach the similarity, were all shingles shared that neither owns alone."""
    common = F.least(F.col("n") - F.col("own"), other_common)
    return 100 * common >= percent * (F.col("n") + F.greatest(other_n, common) - common)


def _parity_fits(percent: int) -> Column:
    """Whether two sets could reach the similarity, differing in no more shingles than their parities show."""
    bits = sum((F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("other_parity")[i])) for i in range(PARITY_WORDS)), F.lit(0))
    return (100 + percent) * bits <= (100 - percent) * (F.col("n") + F.col("other_n"))


def _pairs(entries: DataFrame, others: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs of nodes in the same bucket and different components that could be similar enough."""
    renamed = others.select("bucket", *[F.col(c).alias(f"other_{c}") for c in others.columns if c != "bucket"])
    close = _reachable(percent, "other_n", F.col("other_n") - F.col("other_own"))
    if "parity" in entries.columns:
        close &= _parity_fits(percent)
    near = entries.join(renamed, (entries["bucket"] == renamed["bucket"]) & (F.col("label") != F.col("other_label")) & close)
    return near.select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct()


def _labels(shared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components of the nodes that share buckets: ``(node, label)`` for every linked node."""
    entries = stored(shared.join(_sizes(sets), "node").withColumn("label", F.col("node")), "entries")
    # The node with the fewest shingles of its own is the likeliest source of the copies in a bucket.
    rank = F.struct((F.col("own") / F.col("n")).alias("share"), "node", "label", "n", "own")
    hubs = entries.groupBy("bucket").agg(F.min(rank).alias("hub")).select("bucket", "hub.*")
    tested = stored(_compare(_pairs(entries, hubs, percent), sets, percent), "compared")
    labels = stored(connected_components(tested.where("linked")), "labels")

    # What is left: nodes outside the largest component of their bucket, against all others there.
    named = entries.drop("label").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    named = stored(named, "open")
    counts = named.groupBy("bucket", "label").agg(F.count("*").alias("count"), F.min("n").alias("n"), F.max(F.expr("n - own")).alias("common"))
    split = counts.groupBy("bucket").agg(
        F.max(F.struct("count", "label")).alias("main"), F.min("n").alias("least_n"), F.max("common").alias("most"), F.count("*").alias("labels")
    )
    # A node that no set of its bucket could match needs no comparison.
    named = named.join(split.where("labels > 1"), "bucket").where(_reachable(percent, "least_n", F.col("most")))
    named = named.select("bucket", "node", "label", "n", "own", "main").join(sets.select("node", "parity"), "node")
    loose = named.where("label <> main.label")
    pairs = _pairs(named, loose, percent).join(tested, ["a", "b"], "left_anti")
    more = _compare(pairs, sets, percent).where("linked").select("a", "b")
    # Components joined by the new links.
    for end in ("a", "b"):
        ends = labels.select(F.col("node").alias(end), F.col("label").alias("to"))
        more = more.join(ends, end, "left").withColumn(end, F.coalesce("to", end)).drop("to")
    joined = connected_components(more)
    first = labels.unionByName(joined.select("node", F.col("node").alias("label"))).dropDuplicates(["node"])
    merged = joined.select(F.col("node").alias("label"), F.col("label").alias("to"))
    return first.join(merged, "label", "left").select("node", F.coalesce("to", "label").alias("label"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The near-duplicate group of every document: ``(id, n_shingles, component_id, kept, class, row_key)``.

    Two documents are linked if their sets of ``words``-word shingles overlap
    by at least ``percent`` per cent of their union.  ``component_id`` is the
    smallest id that can be reached over links, ``kept`` marks documents that
    carry it, ``class`` names the group itself, and ``row_key`` is a hash of id
    and text.

    A text with fewer words is one shingle.  NULL texts and texts without
    words have no shingles and are linked with nothing: ``component_id`` is
    their own id and ``class`` is NULL.  Rows with a NULL id take part; a group
    without any id has a NULL ``component_id``, which its rows carry.  Each row
    gives one row, repeated ones too; other columns are dropped.
    """
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row_key"), F.col(text_col).alias("text"))
    sketches = stored(_sketches(keyed, words), "sketches")
    nodes = sketches.where("node is not null").groupBy("node").agg(
        F.min("row_key").alias("row_key"), F.first("buckets").alias("buckets")
    )
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    several = entries.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    shared = stored(entries.join(several.select("bucket"), "bucket"), "buckets")
    chosen = nodes.select("node", "row_key").join(shared.select("node").distinct(), "node", "left_semi")
    sets = stored(_full_sets(keyed, chosen, words), "shingles")
    labels = _labels(shared, sets, percent)

    rows = sketches.drop("buckets").join(labels, "node", "left").withColumn("class", F.coalesce("label", "node"))
    lowest = rows.where("class is not null").groupBy("class").agg(F.min("id").alias("lowest"))
    component = F.when(F.col("class").isNull(), F.col("id")).otherwise(F.col("lowest"))
    return rows.join(lowest, "class", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
        "class",
        "row_key",
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one row of each near-duplicate group, with all its columns: the one with the smallest id.

    Texts without words are in no group; of rows equal in id and text one stays.
    """
    marked = near_duplicates(docs, words, percent, id_col, text_col).where("kept")
    # Hashes of different rows may be equal, so a row is known by its id too.
    marked = marked.select("class", F.struct("row_key", F.col(id_col).alias("id")).alias("key"))
    chosen = marked.where("class is not null").groupBy("class").agg(F.min("key").alias("key")).select("key")
    chosen = chosen.unionByName(marked.where("class is null").select("key"))
    # One column as key: the join and the removal of repeated rows share a shuffle.
    key = F.struct(F.xxhash64(id_col, text_col).alias("row_key"), F.col(id_col).alias("id")).alias("key")
    rows = docs.select(key, F.struct("*").alias("row"))
    return rows.join(chosen, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
