"""Near duplicates, repeated passages and fingerprints against brute force on small made-up texts."""

import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from funnelkit.llm.components import connected_components
from funnelkit.llm.fingerprints import compare_with_next, edit
from funnelkit.llm.near_duplicates import drop_near_duplicates, near_duplicates, parity_bits
from funnelkit.llm.repeated_passages import SORT_BYTES, remove_repeats
from funnelkit.llm.shingles import shingle_sets
from funnelkit.llm.suffix_sort import suffix_array
from funnelkit.sources.tables import shared_dir

SCHEMA = "doc_id long, text string, kept string"


def made_up_docs() -> list[tuple]:
    """Copies with growing edits, repeated rows, a missing id, empty and one-word texts, and a clashing column name."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for group in range(4):
        base = [rng.choice(words) for _ in range(120)]
        for copy in range(12):
            text = [rng.choice(words) if rng.random() < copy * 0.012 else w for w in base]
            rows.append((100 * group + copy, " ".join(text), "x"))
    rows += [(900, rows[3][1].upper(), None), rows[5], (None, rows[7][1], "x"), (901, None, "x"), (902, "", "x")]
    return rows + [(903, " \t\n", "x"), (904, "one", "x"), (905, "ONE", "x"), (906, "é" * 3000, "x")]


def shingles(text: str | None, size: int) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def test_near_duplicates_match_all_pairs(spark):
    rows = made_up_docs()
    sets = [shingles(t, 2) for _, t, _ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    lowest = {}
    for g, (doc, _, _) in zip(group, rows):
        lowest[g] = min((x for x in (lowest.get(g), doc) if x is not None), default=None)
    expected = sorted((str(doc), len(s), lowest[g]) for (doc, _, _), s, g in zip(rows, sets, group))
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), words=2).collect()
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in found) == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in found if r.doc_id is not None)


def test_one_row_of_each_group_stays(spark):
    rows = [(1, "a b c d e f g", "x"), (2, "a b c d e f g", "y"), (2, "a b c d e f g", "y"), (3, "other words are in this text", "x"), (4, None, "x")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.kept) for r in kept) == [(1, "x"), (3, "x"), (4, "x")]


def test_duplicates_of_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(empty).count() == remove_repeats(empty).count() == 0
    assert compare_with_next(empty.withColumnRenamed("doc_id", "id")).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 30)]
    found = {r.node: r.label for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 130), 100)}


@pytest.mark.parametrize("letters", [1, 2, 4])
def test_suffix_array_is_sorted(letters):
    rng = np.random.default_rng(letters)
    for size in range(40):
        symbols = np.append(rng.integers(1, letters + 1, size), 0)
        assert suffix_array(symbols) == sorted(range(size + 1), key=lambda i: symbols[i:].tolist())


@pytest.mark.parametrize("sort_bytes", [SORT_BYTES, 100])
def test_repeats_match_a_scan_of_all_strings(spark, sort_bytes):
    rng = random.Random(3)
    passages = ["".join(rng.choice("abcdé ") for _ in range(90)) for _ in range(6)]
    rows = [(i, "".join(rng.choice("xyz") * rng.randint(0, 9) + rng.choice(passages)[rng.randint(0, 30) :] for _ in range(5)), "x") for i in range(30)]
    rows += [(40, "ab" * 200, "x"), (41, "ab" * 300, "x"), (42, None, "x"), (43, "short", "x"), (44, passages[0][:49], "x")]
    seen, expected = set(), {}
    for doc, text, _ in rows:
        raw = (text or "").encode()
        own = [raw[i : i + 50] for i in range(len(raw) - 49)]
        gone = {i + j for i, s in enumerate(own) if s in seen for j in range(50)}
        seen.update(own)
        expected[doc] = (len(raw), len(gone), sum(i - 1 not in gone for i in gone), bytes(b for i, b in enumerate(raw) if i not in gone))
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA), sort_bytes=sort_bytes).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected


def test_texts_without_repeats_are_not_stored(spark):
    rng = random.Random(8)
    rows = [(i, "".join(rng.choices("abcdefgh ", k=20_000)), "x") for i in range(40)]
    folder = Path(shared_dir(spark).removeprefix("file:"), "funnelkit-text")
    before = set(folder.rglob("*.parquet"))
    assert sum(r.n_removed for r in remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()) == 0
    assert sum(f.stat().st_size for f in set(folder.rglob("*.parquet")) - before) < 100_000


def test_fingerprints_follow_the_next_text(spark):
    rows = made_up_docs()
    texts = [t or "" for _, t, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""), reverse=True)]
    found = compare_with_next(spark.createDataFrame([r[:2] for r in rows], "id long, text string")).collect()
    edited = [edit(t, texts[(i + 1) % len(texts)]) for i, t in enumerate(texts)]
    assert sorted(r.edited_sha256 for r in found) == sorted(sha256(e.encode()).hexdigest() for e in edited)
    by_digest = {r.edited_sha256: r for r in found}
    for text, new in zip(texts, edited):
        a, b = shingles(text, 5), shingles(new, 5)
        true = len(a & b) / len(a | b) if a | b else 1.0
        assert by_digest[sha256(new.encode()).hexdigest()].near_edited == pytest.approx(true, abs=0.2)


def test_shingles_ignore_case_and_white_space():
    a, b, c, none = shingle_sets(pa.array(["A b\tC", "a  B c", "a b d", None]), 2)
    assert a.tolist() == b.tolist() != c.tolist() and len(none) == 0


def test_parities_differ_in_no_more_bits_than_sets_in_shingles():
    rng = np.random.default_rng(2)
    for size, changed in [(0, 3), (5, 0), (150, 30), (5000, 900)]:
        base, new = rng.integers(0, 1 << 63, size, np.uint64), rng.integers(0, 1 << 63, changed, np.uint64)
        bits = np.bitwise_count(parity_bits(base) ^ parity_bits(np.append(base, new))).sum()
        assert bits <= changed and (bits > 0) == (changed > 0)
