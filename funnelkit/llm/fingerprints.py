"""Document fingerprints by one-permutation MinHash with optimal densification.

Every shingle hash falls into one bin and each bin keeps its smallest value:
one pass instead of one for each coordinate.  An empty bin borrows from the
first filled bin in a fixed random order of its own, so two texts borrow alike.
A fingerprint packs the low bits of all bins; likeness corrects for low bits
that agree by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelkit.llm.documents import SLICE_ROWS, map_arrow, stored
from funnelkit.llm.shingles import mix, shingle_sets

BINS, BITS, WORDS = 256, 8, 5


class Fingerprints:
    """Fingerprints of shingle sets and the likeness of two of them."""

    def __init__(self, seed: int = 1):
        orders = np.random.default_rng(seed).permuted(np.tile(np.arange(BINS, dtype=np.int16), (BINS, 1)), axis=1)
        #: ``rank[i, j]``: when bin ``i``, if empty, asks bin ``j``.
        self.rank = np.argsort(orders, axis=1).astype(np.int16)

    def pack(self, shingles: np.ndarray) -> bytes:
        """The fingerprint of a sorted set of 64-bit hashes; empty for an empty set."""
        if not len(shingles):
            return b""
        # The set is sorted, so the first hash of each bin (the leading bits) is its smallest.
        bins = (shingles >> np.uint64(64 - 8)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], bins[1:] != bins[:-1])))
        filled = bins[first]
        low = np.zeros(BINS, np.uint8)
        low[filled] = mix(shingles[first]) & np.uint64(0xFF)
        if len(filled) < BINS:
            empty = np.setdiff1d(np.arange(BINS), filled, assume_unique=True)
            low[empty] = low[filled[self.rank[np.ix_(empty, filled)].argmin(axis=1)]]
        return low.tobytes()


@lru_cache(maxsize=1)
def shared_prints() -> Fingerprints:
    """One set of probe orders for each Python worker."""
    return Fingerprints()


def likeness(a: bytes, b: bytes) -> float:
    """Estimated similarity of two shingle sets, 0 to 1; two empty sets are alike, an empty and another one are not."""
    if not a or not b:
        return float(a == b)
    agree = np.count_nonzero(np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8)) / BINS
    chance = 2.0**-BITS
    return max(0.0, (agree - chance) / (1 - chance))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Compare each text of ``docs (id, text)`` with its edited form and with the next text.

    The next text has the next smaller id; after the smallest comes the
    largest.  The edited text has its last third (in characters, rounded down)
    replaced by the first as many characters of the next text, or all of it if
    it is shorter.  NULL texts count as empty.  Rows of equal ids follow one
    another by text, and NULL ids come last.  A single row is its own next.

    Texts are dealt out by ranges of the id and move once.  Only the last row
    of each range needs a text from another one: these few are matched
    by range number.
    """
    order = [F.desc_nulls_last("id"), F.desc("text")]
    texts = docs.select("id", F.coalesce("text", F.lit("")).alias("text"))
    ranged = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    kind = docs.schema["id"].dataType.simpleString()
    rows = stored(ranged.mapInArrow(_compare_neighbours(kind), _schema(kind)), "fingerprints")

    # The last text of each range meets the first one of the next range that has rows; the last range meets the first.
    ends = rows.where("edge is not null").select("part", "edge", "id", "text")
    heads = ends.where("edge = 'first'")
    ring = heads.agg(F.sort_array(F.collect_list("part")).alias("parts")).select(F.posexplode("parts").alias("at", "part"), "parts")
    ring = ring.select("part", F.get("parts", F.expr("(at + 1) % size(parts)")).alias("next_part"))
    lasts = ends.where("edge = 'last'").join(F.broadcast(ring), "part")
    after = heads.select(F.col("part").alias("next_part"), F.col("text").alias("next_text"))
    pairs = lasts.join(after, "next_part").select("id", "text", "next_text")
    joined = map_arrow(pairs, _compare_pairs, f"id {kind}, {RESULT}")
    found = rows.where("edge is null").select(*joined.columns).unionByName(joined)
    # Digests are stored as bytes, which take half the space.
    return found.withColumns({c: F.lower(F.hex(c)) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")})


RESULT = "n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"


def _schema(kind: str) -> str:
    return f"id {kind}, {RESULT}, part int, edge string, text string"


def edit(text: str, following: str) -> str:
    """``text`` with its last third replaced by the start of the following text."""
    cut = len(text) // 3
    return text[: len(text) - cut] + following[:cut]


def _compared(texts: list[str], following: list[str]) -> dict[str, list]:
    """Result columns for texts and the text after each one."""
    prints = shared_prints()
    edited = [edit(t, n) for t, n in zip(texts, following)]
    own, other, after = (
        [prints.pack(s) for s in shingle_sets(pa.array(t, pa.large_string()), WORDS)] for t in (texts, edited, following)
    )
    return {
        "n_chars": [len(t) for t in texts],
        "edited_sha256": [sha256(t.encode()).digest() for t in edited],
        "fingerprint": own,
        "edited_fingerprint": other,
        "near_edited": [likeness(a, b) for a, b in zip(own, other)],
        "near_next": [likeness(a, b) for a, b in zip(own, after)],
    }


def _compare_pairs():
    return lambda ids, texts, following: {"id": ids, **_compared(texts.to_pylist(), following.to_pylist())}


def _compare_neighbours(kind: str):
    """Results for the rows of a sorted range, each with the row after it; its first and last texts go out too."""
    arrow = to_arrow_schema(StructType.fromDDL(_schema(kind)), prefers_large_types=False)

    def batch(columns: dict) -> pa.RecordBatch:
        n = len(columns["id"])
        return pa.RecordBatch.from_arrays([pa.array(columns.get(f.name, [None] * n), f.type) for f in arrow], schema=arrow)

    def edge(part: int, name: str, row: tuple) -> pa.RecordBatch:
        return batch({"part": [part], "edge": [name], "id": [row[0]], "text": [row[1]]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last = TaskContext.get().partitionId(), None
        for piece in (b.slice(i, SLICE_ROWS) for b in batches for i in range(0, b.num_rows, SLICE_ROWS)):
            ids, texts = piece.column(0).to_pylist(), piece.column(1).to_pylist()
            if last is None:
                yield edge(part, "first", (ids[0], texts[0]))
            else:
                ids, texts = [last[0], *ids], [last[1], *texts]
            if len(ids) > 1:
                yield batch({"id": ids[:-1], **_compared(texts[:-1], texts[1:])})
            last = ids[-1], texts[-1]
        if last is not None:
            yield edge(part, "last", last)

    return run
