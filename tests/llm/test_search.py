"""Vector search against all distances, and source divergence against its definition, on small made-up tables."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from funnelkit.llm import permutation_index
from funnelkit.llm.permutation_index import InvertedFile, search_vectors
from funnelkit.llm.source_divergence import source_divergence


def made_up_vectors(rows: int, size: int) -> list[tuple]:
    """Random vectors, many copies of one, and all kinds of unusable ones."""
    rng = np.random.default_rng(3)
    found = [(i, rng.normal(size=size).astype("f4").tolist(), "x") for i in range(rows)]
    found += [(i, found[-1][1], "x") for i in range(rows, rows + rows // 4)]
    odd = [None, [], [0.0] * size, [math.nan] * size, [math.inf] * size, [None] * size, [1.0] * (size - 1)]
    return found + [(100_000 + 100 * i, v, "x") for i, v in enumerate(odd)] + [(None, found[0][1], "x")]


def nearest_of_all(rows: list[tuple], k: int) -> dict:
    usable = {i: np.array(v, float) for i, v, _ in rows if i is not None and i < 100_000}
    found = {}
    for q in usable:
        if q % 100 == 0:
            scored = sorted((math.sqrt(((v - usable[q]) ** 2).sum()), i) for i, v in usable.items() if i != q)
            found[q] = scored[:k]
    return found


@pytest.mark.parametrize("rows", [5, 400, 3000])
def test_nearest_vectors(spark, rows, monkeypatch):
    monkeypatch.setattr(permutation_index, "SHARD_ROWS", 1500)
    monkeypatch.setattr(permutation_index, "BLOCK_ROWS", 10)
    made_up = made_up_vectors(rows, 16)
    found = defaultdict(list)
    for r in search_vectors(spark.createDataFrame(made_up, "vec_id long, embedding array<float>, id string")).orderBy("query_id", "rank").collect():
        assert r["rank"] == len(found[r.query_id]) + 1
        found[r.query_id].append((r.score, r.vec_id))
    expected = nearest_of_all(made_up, 10)
    assert {q: len(v) for q, v in found.items()} == {q: len(v) for q, v in expected.items()}
    hits = sum(len({i for _, i in expected[q]} & {i for _, i in found[q]}) for q in expected)
    assert hits >= (0.9 if rows > 400 else 1) * sum(map(len, expected.values()))
    for q, rows_found in found.items():
        assert rows_found == sorted(rows_found)
        assert [s for s, _ in rows_found] == pytest.approx([math.dist(made_up[q][1], made_up[i][1]) for _, i in rows_found], abs=1e-12)


def test_search_of_an_empty_table(spark):
    assert search_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_agreement_gives_the_footrule_distance():
    rng, depth = np.random.default_rng(4), 5
    places = np.array([rng.permutation(9)[:depth] for _ in range(40)])

    def at(order, pivot):
        return order.tolist().index(pivot) if pivot in order else depth

    footrule = [sum(abs(at(places[0], p) - at(o, p)) for p in range(9)) for o in places]
    agreement = InvertedFile(places, 9).agreement(places[0])
    assert footrule == (depth * (depth + 1) - 2 * agreement).tolist()


def made_up_docs(docs: int) -> list[tuple]:
    rng = random.Random(6)
    words = [*"the The cat Émile émile naïve x1y a-b É".split(), *(f"w{c}" for c in "abcdefghijk")]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 12))), rng.choice(["en", "de", None]), rng.choice([None, "s1", "s2", "ß", "s9"]), "x") for i in range(docs)]
    return rows + rows[:5] + [(900, None, "en", "silent", "x"), (901, "1 2 3", "fr", "one", "x"), (902, "mot", "fr", "two", "x")]


def expected_divergence(rows: list[tuple], min_docs: int, top: int) -> set:
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    kept = {lang: [t for t, n in terms.items() if n >= min_docs] for lang, terms in seen.items()}

    def shares(count: Counter, lang: str) -> dict:
        total = sum(count[t] for t in kept[lang]) + 5 * len(kept[lang])
        return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept[lang]}

    found = set()
    for (lang, source), count in counts.items():
        own = shares(count, lang)
        whole = shares(sum((c for (g, _), c in counts.items() if g == lang), Counter()), lang)
        pairs = []
        for (g, item), c in counts.items():
            if g == lang and item != source:
                other = shares(c, lang)
                pairs.append((item, sum(abs(own[t] - other[t]) for t in own)))
        terms = [(t, own[t] - whole[t]) for t in own if count[t] and own[t] > whole[t]]
        for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
            ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:limit]
            found |= {(lang, source, part, item, value, i) for i, (item, value) in enumerate(ranked, 1)}
    return found


@pytest.mark.parametrize("docs, min_docs", [(600, 30), (40, 30), (200, 1)])
def test_source_divergence(spark, docs, min_docs):
    rows = made_up_docs(docs)
    found = source_divergence(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, terms string"), min_docs, top=4).collect()
    assert {tuple(r) for r in found} == expected_divergence(rows, min_docs, 4)
    assert len(found) == len(expected_divergence(rows, min_docs, 4))


def test_divergence_of_an_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
