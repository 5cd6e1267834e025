"""Removal of passages that an earlier document already has, by suffix arrays.

A passage repeats if a string of ``length`` bytes also starts in a document
with a smaller id.  Every such string has a seed, a shorter string in it that
its bytes alone select, so equal strings have equal seeds.  Neighbouring
strings with the same seed form one fragment of a text.

First only hashes travel, packed by seed: whoever holds a fragment that an
earlier document has too loses all of it, and a seed that one document holds
needs no further look.  (Fragments count as equal if their 64-bit hashes and those
of their seeds agree.)  What is left are different fragments around one seed.
Only their bytes are fetched from the texts and put into suffix arrays, a few
seeds at a time; equal strings lie side by side there, and the smallest id among
them decides.  A seed with too many fragments for one task has its strings
dealt out one by one instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.documents import map_arrow, stored
from funnelkit.llm.shingles import BLOCK_BYTES, CASED_VALUES, hash_runs, mix, text_blocks
from funnelkit.llm.suffix_sort import suffix_array

#: Bytes of the short strings whose hashes select the seeds.
SHORT_BYTES = 7
#: Different fragments are sorted together up to about this many bytes.
SORT_BYTES = 1 << 19
#: Hashes are packed for this many bytes of text at a time, by the first bits of the seed.
PACK_BYTES = 1 << 24
BUCKET_BITS = 13
#: Hashes compared at a time, unless one bucket has more.
COMPARE_ROWS = 1 << 20

#: Stands for a missing id: after all others.
NO_ID = (1 << 63) - 1

#: What becomes of a fragment: all of it goes, or its strings are compared, together with others or one by one.
LOST, SORTED, SINGLE = range(3)
#: An end after that of any fragment.
WHOLE = (1 << 31) - 1


def _window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` values in a row."""
    out, span = values, 1
    while span < size:
        step = min(span, size - span)
        out, span = np.minimum(out[:-step], out[step:]), span + step
    return out


def _fragments(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``(text, seed hash, fragment hash, first byte, end byte)`` of all runs of passages with one seed.

    The place of the smallest short string in a passage, modulo the number of places
    a seed can have, is where the seed starts.  This selects longer seeds than taking the
    smallest one, for about as many fragments, and longer seeds are rarely shared by chance.
    """
    n = len(data) - length + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    seed = (length + SHORT_BYTES + 1) // 2
    padded = np.append(data, np.zeros(8, np.uint8))
    short = np.ndarray(len(data) - SHORT_BYTES + 1, "<u8", padded, strides=(1,)) << np.uint64(64 - 8 * SHORT_BYTES)
    short ^= short >> np.uint64(32)
    short *= np.uint64(0x9E3779B97F4A7C15)
    # Of equal hashes the first counts, which is the same one in equal passages.
    short &= np.uint64(0xFFFFFFFF << 32)
    short |= np.arange(len(short), dtype=np.uint64)
    places = np.arange(n, dtype=np.uint32)
    seeds = _window_minima(short, length - SHORT_BYTES + 1).astype(np.uint32)
    # A passage has at most twice as many places for short strings as for seeds.
    count = np.uint32(length - seed + 1)
    seeds -= count * (seeds - places >= count)
    new = np.ones(n + 1, bool)
    np.not_equal(seeds[1:], seeds[:-1], out=new[1:-1])
    new[at[at < n]] = True
    # Passages that would run over the end of a text are the last ones of it.
    whole = np.ones(n, bool)
    for end in at[1:].tolist():
        whole[max(0, end - length + 1) : end] = False
    starts = np.flatnonzero(new[:-1] & whole)
    new[1:-1] |= ~whole[1:]
    ends = np.flatnonzero(new[1:] & whole) + length
    owner = np.searchsorted(at, starts, "right") - 1
    seeds = seeds[starts].astype(np.int64)
    hashes = hash_runs(data, np.append(seeds, starts), np.append(seeds + seed, ends), CASED_VALUES)
    return owner, hashes[: len(starts)], hashes[len(starts) :], starts, ends


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it."""
    out = np.ones(len(columns[0]), bool)
    out[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return out


def _first_holders(seeds: np.ndarray, names: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each fragment once, with the smallest id that holds it; and names and ids of the other holders."""
    order = np.argsort(names)
    seeds, names, ids = seeds[order], names[order], ids[order]
    starts = np.flatnonzero(_changes(names, seeds))
    lowest = np.minimum.reduceat(ids, starts)
    later = ids > np.repeat(lowest, np.diff(np.append(starts, len(ids))))
    return seeds[starts], names[starts], lowest, names[later], ids[later]


def _to_planes(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second ones and so on: like bytes side by side compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def _from_planes(raw: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(size, len(raw) // size).T).view(kind).ravel()


PACKED = pa.schema([("bucket", pa.int32()), ("seeds", pa.binary()), ("names", pa.binary()), ("ids", pa.binary())])


def _pack_hashes(length: int):
    """Hashes of all fragments, packed by bucket.

    Of equal fragments in one pack only that with the smallest id travels on; the
    others are lost already and come under a negative bucket.
    """

    def pack(held: list[tuple]) -> pa.RecordBatch:
        seeds, names, ids, lost_names, lost_ids = _first_holders(*map(np.concatenate, zip(*held)))
        # In the order of ids, the steps between them are small.
        order = np.argsort(ids)
        buckets = (seeds[order] >> np.uint64(64 - BUCKET_BITS)).astype(np.uint16)
        by_bucket = np.argsort(buckets, kind="stable")
        order, buckets = order[by_bucket], buckets[by_bucket]
        names, ids = names[order], ids[order]
        seeds = (seeds[order] >> np.uint64(32 - BUCKET_BITS)).astype(np.uint32)
        starts = np.flatnonzero(_changes(buckets))
        steps = np.diff(ids, prepend=0)
        steps[starts] = ids[starts]
        rows = [
            (int(buckets[a]), _to_planes(seeds[a:b]), _to_planes(names[a:b]), _to_planes(steps[a:b]))
            for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(order)])
        ]
        rows.append((-1 - int(buckets[len(buckets) // 2]), b"", _to_planes(lost_names), _to_planes(np.diff(lost_ids, prepend=0))))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PACKED)], schema=PACKED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, _, data, at in text_blocks(batch.column(1)):
                owner, seeds, names, _, _ = _fragments(data, at, length)
                if len(owner):
                    held.append((seeds, names, ids[first + owner]))
                size += len(data)
                if size > PACK_BYTES and held:
                    yield pack(held)
                    held, size = [], 0
        if held:
            yield pack(held)

    return run


def _compare_hashes(most: int):
    """``(id, name, fate)`` of the fragments that other documents may have too; the packs come sorted by bucket."""
    schema = pa.schema([("id", pa.int64()), ("name", pa.int64()), ("fate", pa.int8())])

    def fates(ids: np.ndarray, names: np.ndarray, fate: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(names.view(np.int64)), pa.array(fate.astype(np.int8))], schema=schema)

    def compare(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        seeds, names, ids, lost_names, lost_ids = _first_holders(*map(np.concatenate, zip(*held)))
        yield fates(lost_ids, lost_names, np.full(len(lost_ids), LOST))
        # The first holders of different fragments around one seed.
        order = np.argsort(seeds)
        seeds, names, ids = seeds[order], names[order], ids[order]
        starts = np.flatnonzero(_changes(seeds))
        counts = np.diff(np.append(starts, len(seeds)))
        several = np.repeat(np.minimum.reduceat(ids, starts) < np.maximum.reduceat(ids, starts), counts)
        yield fates(ids[several], names[several], np.where(np.repeat(counts, counts)[several] > most, SINGLE, SORTED))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            for bucket, seeds, names, ids in zip(*[c.to_pylist() for c in batch.columns]):
                names, ids = _from_planes(names, np.uint64), np.cumsum(_from_planes(ids, np.int64))
                if bucket < 0:
                    yield fates(ids, names, np.full(len(ids), LOST))
                    continue
                if bucket != last and size > COMPARE_ROWS:
                    yield from compare(held)
                    held, size = [], 0
                held.append((_from_planes(seeds, np.uint32) + (np.uint64(bucket) << np.uint64(32)), names, ids))
                size, last = size + len(ids), bucket
        if held:
            yield from compare(held)

    return run


def _pack_texts():
    """Texts as compressed bytes."""
    codec = pa.Codec("zstd", compression_level=1)

    def pack(ids, places, texts):
        raw = texts.cast(pa.binary())
        return {"id": ids, "place": places, "n_bytes": pc.binary_length(raw), "packed": [codec.compress(t.as_buffer(), asbytes=True) for t in raw]}

    return pack


def _unpacked_blocks(sizes: pa.Array, packed: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks as of :func:`text_blocks`, from compressed texts."""
    codec = pa.Codec("zstd")
    at = np.append(0, np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64))
    first = 0
    while first < len(sizes):
        end = max(first + 1, int(np.searchsorted(at, at[first] + BLOCK_BYTES, "right")) - 1)
        raw = b"".join(codec.decompress(packed[i].as_buffer(), int(at[i + 1] - at[i]), asbytes=True) for i in range(first, end))
        yield first, end, np.frombuffer(raw, np.uint8), at[first : end + 1] - at[first]
        first = end


def _of_row(names: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes that also tell the rows of a block apart."""
    return names.view(np.uint64) + mix(rows.astype(np.uint64) + np.uint64(1))


def _flat(lists: pa.Array, first: int, end: int) -> tuple[np.ndarray, pa.Array]:
    """The items of some rows of a list column, and the row of each."""
    part = lists.slice(first, end - first)
    return pc.list_parent_indices(part).to_numpy(zero_copy_only=False), part.flatten()


def _cut_fragments(length: int):
    """The bytes of the fragments to compare; those to compare one by one are cut into their strings."""

    def make():
        def cut(_, places, sizes, packed, wanted):
            out = {n: [] for n in ("seed", "id", "name", "from", "single", "piece")}
            places = places.to_numpy(zero_copy_only=False)
            for first, end, data, at in _unpacked_blocks(sizes, packed):
                owner, seeds, names, starts, ends = _fragments(data, at, length)
                rows, items = _flat(wanted, first, end)
                asked, fates = [items.field(i).to_numpy(zero_copy_only=False) for i in range(2)]
                asked = _of_row(asked, rows)
                order = np.argsort(asked)
                asked, fates, held = asked[order], fates[order], _of_row(names, owner)
                match = np.minimum(np.searchsorted(asked, held), len(asked) - 1)
                where = np.flatnonzero(asked[match] == held)
                # A text may hold a fragment more than once; one of them will do.
                match, once = np.unique(match[where], return_index=True)
                where, fates = where[once], fates[match]
                for single in (False, True):
                    chosen = where[(fates == SINGLE) == single]
                    a, b, shift = starts[chosen], ends[chosen], np.zeros(len(chosen), np.int64)
                    keys = seeds[chosen]
                    if single:
                        counts = b - a - length + 1
                        shift = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                        chosen, a = np.repeat(chosen, counts), np.repeat(a, counts) + shift
                        b = a + length
                        keys = hash_runs(data, a, b, CASED_VALUES)
                    out["seed"] += keys.view(np.int64).tolist()
                    out["id"] += places[first + owner[chosen]].tolist()
                    out["name"] += names[chosen].view(np.int64).tolist()
                    out["from"] += shift.tolist()
                    out["single"] += [single] * len(a)
                    out["piece"] += [data[i:j].tobytes() for i, j in zip(a.tolist(), b.tolist())]
            return out

        return cut

    return make


def lowest_ids(pieces: list[bytes], ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every passage in ``pieces``, the smallest id of all pieces that hold it; and where each piece begins in the result."""
    sizes = np.array([len(p) - length + 1 for p in pieces])
    begins = np.concatenate(([0], np.cumsum(sizes)))
    low = np.repeat(ids, sizes)
    if len(pieces) == 1:
        return low, begins
    raw = np.frombuffer(b"\0".join(pieces), np.uint8)
    offsets = np.cumsum([0, *[len(p) + 1 for p in pieces[:-1]]])
    symbols = raw.astype(np.int64) + 2
    symbols[offsets[1:] - 1] = 1
    order = np.array(suffix_array(np.append(symbols, 0)))
    # Only starts with a whole passage ahead of them count.
    at = np.full(len(symbols) + 1, -1)
    at[np.repeat(offsets - begins[:-1], sizes) + np.arange(begins[-1])] = np.arange(begins[-1])
    order = order[at[order] >= 0]
    texts = np.lib.stride_tricks.sliding_window_view(raw, length)
    same = np.concatenate([
        (texts[order[:-1][i : i + 65536]] == texts[order[1:][i : i + 65536]]).all(axis=1) for i in range(0, len(order), 65536)
    ])
    runs = np.flatnonzero(np.concatenate(([True], ~same)))
    passages = at[order]
    smallest = np.minimum.reduceat(low[passages], runs)
    low[passages] = np.repeat(smallest, np.diff(np.append(runs, len(order))))
    return low, begins


def _repeating_parts(pieces: list[bytes], length: int) -> list[tuple[int, int, int]]:
    """``(piece, start, end)`` of the parts whose passages all occur more than once, by their hashes; the rest needs no sorting."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    begins, counts = np.cumsum(sizes) - sizes, sizes - length + 1
    owner = np.repeat(np.arange(len(pieces)), counts)
    shift = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = begins[owner] + shift
    _, which, times = np.unique(hash_runs(data, starts, starts + length, CASED_VALUES), return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[which] > 1)
    if not len(again):
        return []
    new = np.flatnonzero(_changes(owner[again], again - np.arange(len(again))))
    last = np.append(new[1:], len(again)) - 1
    return list(zip(owner[again[new]].tolist(), shift[again[new]].tolist(), (shift[again[last]] + length).tolist()))


def _sorted_spans(length: int, sort_bytes: int):
    """Bytes that fragments lose to others with their seed; the rows come sorted by seed, piece and id."""
    schema = pa.schema([("id", pa.int64()), ("name", pa.int64()), ("from", pa.int32()), ("to", pa.int32())])

    def spans(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def resolve(rows: list[tuple]) -> list[tuple]:
        parts = _repeating_parts([r[-1] for r in rows], length)
        if not parts:
            return []
        texts = [rows[n][-1][a:b] for n, a, b in parts]
        # Equal parts are sorted once, for the smallest id among them.
        first: dict[bytes, int] = {}
        for text, (n, _, _) in zip(texts, parts):
            first[text] = min(rows[n][1], first.get(text, NO_ID))
        # Only parts that overlap in a passage with different ones need a suffix array.
        distinct = list(first)
        mixed = [distinct[n] for n in sorted({n for n, _, _ in _repeating_parts(distinct, length)})]
        number = dict(zip(mixed, range(len(mixed))))
        if mixed:
            low, begins = lowest_ids(mixed, np.array([first[text] for text in mixed]), length)
        out = []
        for text, (n, start, end) in zip(texts, parts):
            _, doc, name, *_ = rows[n]
            if doc > first[text]:
                out.append((doc, name, start, end))
                continue
            if text not in number:
                continue
            i = number[text]
            gone = np.flatnonzero(low[begins[i] : begins[i + 1]] < doc)
            if len(gone):
                # Passages that touch or overlap are one span.
                for part in np.split(gone, np.flatnonzero(np.diff(gone) > length) + 1):
                    out.append((doc, name, start + int(part[0]), start + int(part[-1]) + length))
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        size, string, lowest, last = 0, None, None, None
        for batch in batches:
            lost = []
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                seed, doc, name, start, single, piece = row
                if single:
                    # Equal strings follow each other, the one with the smallest id first.
                    if piece != string:
                        string, lowest = piece, doc
                    elif doc > lowest:
                        lost.append((doc, name, start, start + length))
                    continue
                if seed != last and size > sort_bytes:
                    yield spans(resolve(waiting))
                    waiting, size = [], 0
                waiting.append(row)
                size, last = size + len(piece), seed
            yield spans(lost)
        if waiting:
            yield spans(resolve(waiting))

    return run


def _keep_rest(length: int):
    """Cut the lost parts of fragments out of each text."""

    def make():
        def cut(ids, _, sizes, packed, lost):
            out = {"id": ids, "n_bytes": sizes, "n_removed": [], "n_spans": [], "kept": []}
            for first, end, data, at in _unpacked_blocks(sizes, packed):
                owner, _, names, starts, ends = _fragments(data, at, length)
                rows, items = _flat(lost, first, end)
                lost_names, begin, stop = [items.field(i).to_numpy(zero_copy_only=False) for i in range(3)]
                lost_names, names = _of_row(lost_names, rows), _of_row(names, owner)
                order = np.argsort(names)
                low, high = [np.searchsorted(names, lost_names, side, sorter=order) for side in ("left", "right")]
                # A text may hold a fragment more than once.
                which = np.repeat(np.arange(len(low)), high - low)
                found = order[np.arange(len(which)) - np.repeat(np.cumsum(high - low) - high, high - low)]
                a = starts[found] + begin[which]
                b = np.minimum(starts[found] + stop[which].astype(np.int64), ends[found])
                depth = np.bincount(a, minlength=len(data) + 1) - np.bincount(b, minlength=len(data) + 1)
                gone = np.cumsum(depth)[:-1] > 0
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                filled = at[:-1][np.diff(at) > 0]
                begins[filled] = gone[filled]
                removed, runs = [np.append(0, np.cumsum(x))[at] for x in (gone, begins)]
                rest, cuts = data[~gone].tobytes(), (at - removed).tolist()
                out["n_removed"] += np.diff(removed).tolist()
                out["n_spans"] += np.diff(runs).tolist()
                out["kept"] += [rest[i:j] for i, j in zip(cuts[:-1], cuts[1:])]
            return out

        return cut

    return make


def remove_repeats(
    docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text", sort_bytes: int = SORT_BYTES
) -> DataFrame:
    """What each document keeps: ``(id, n_bytes, n_removed, n_spans, kept)``.

    Every byte goes that is part of a string of ``length`` bytes which also starts in a
    document with a smaller id; ``kept`` are the other bytes in order and ``n_spans`` the
    number of unbroken runs removed.  Texts are UTF-8 bytes, and a NULL text
    is empty.  Rows with the same id don't take passages from each other; rows
    with a NULL id give way to all others.  Other columns are dropped.
    The texts are compared anew each time the result is read; store it to use it twice.
    Seeds with more than ``sort_bytes`` of different fragments are not
    sorted in one task; the result is the same.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    place = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("place")
    texts = docs.select(F.col(id_col).alias("id"), place, F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    hashes = texts.where(F.octet_length("text") >= length).select("place", "text")
    hashes = hashes.mapInArrow(_pack_hashes(length), "bucket int, seeds binary, names binary, ids binary")
    hashes = hashes.repartition("bucket").sortWithinPartitions("bucket")
    fates = stored(hashes.mapInArrow(_compare_hashes(sort_bytes // length), "id long, name long, fate byte"), "fates")

    # Both joins take the same columns and rows of the texts, so that Spark shuffles these once.
    # The inner join would add the condition, which always holds, on its side alone.
    packed = map_arrow(texts, _pack_texts, f"id {kind}, place long, n_bytes long, packed binary").where("place IS NOT NULL")
    wanted = fates.where(F.col("fate") != LOST).groupBy(F.col("id").alias("place"))
    wanted = packed.join(wanted.agg(F.collect_list(F.struct("name", "fate")).alias("wanted")), "place")
    wanted = wanted.select("id", "place", "n_bytes", "packed", "wanted")
    pieces = map_arrow(wanted, _cut_fragments(length), "seed long, id long, name long, from int, single boolean, piece binary")
    pieces = pieces.repartition("seed").sortWithinPartitions("seed", "piece", "id")
    parts = pieces.mapInArrow(_sorted_spans(length, sort_bytes), "id long, name long, from int, to int")

    whole = fates.where(F.col("fate") == LOST).select("id", "name", F.lit(0).alias("from"), F.lit(WHOLE).alias("to"))
    lost = whole.unionByName(parts).groupBy(F.col("id").alias("place")).agg(F.collect_list(F.struct("name", "from", "to")).alias("lost"))
    joined = packed.join(lost, "place", "left").select("id", "place", "n_bytes", "packed", "lost")
    kept = map_arrow(joined, _keep_rest(length), f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    return kept.withColumnRenamed("id", id_col)
