"""Tokens, secrets, benchmark texts, shards, languages and quality on small made-up texts."""

import os
import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelkit.llm import queries
from funnelkit.llm.byte_bpe import decode_ids, encode_texts
from funnelkit.llm.decontamination import find_contamination
from funnelkit.llm.language_id import fit_languages, identify_languages
from funnelkit.llm.quality_score import fit_quality, score_quality
from funnelkit.llm.secrets import find_secrets, mask_live, span_digests
from funnelkit.llm.sharding import assign_shards
from funnelkit.llm.token_counts import count_tokens

TEXTS = ["Hello  world's 12345 ünïcode!\n\n x", "", None, "<|endoftext|> a", "a" * 5000, " \t ", "日本語 text", "tail  "]


def folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_token_counts_match_the_library(spark):
    from tokenizers import Tokenizer

    file = queries.vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    found = count_tokens(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string"), file).collect()
    assert {r.doc_id: r.n_tokens for r in found} == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}


def test_encoding_matches_the_library_and_decodes(spark):
    import base64

    import tiktoken

    from funnelkit.llm.byte_bpe import SPLIT_PATTERN

    file = queries.vocabulary("byte_bpe_50k.tiktoken")
    with open(file, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    for r in decode_ids(encode_texts(docs, file), file).collect():
        assert np.frombuffer(bytes(r.token_ids), "<u4").tolist() == library.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


# The credentials below are made up for the test.
SECRETS = [
    (1, "éé password = hunter2secret, Token: 'ab' and AKIA" + "Q7" * 8 + "x", "a"),
    (2, "api_key=0123456789abcdef0123456789abcdef api-key=no", "b"),
    (3, "see 0123456789abcdef0123456789abcdef here", "b"),
    (4, "copied: passwd: example-value-1", "a"),
    (5, "copied: passwd: example-value-1", "b"),
    (6, "copied: passwd: example-value-1", None),
    (7, None, "a"),
    (8, "alone: Zq9-made-up-value-77 stands here", "c"),
    (9, "token=Zq9-made-up-value-77", "c"),
]


def test_secret_spans(spark):
    found = find_secrets(spark.createDataFrame(SECRETS, "doc_id int, text string, source string"))
    rows = {r.doc_id: r for r in span_digests(found).collect()}
    assert rows[1].spans == "assign:3:27,access:45:65"
    assert (rows[2].n_assign, rows[2].n_hex, rows[3].n_hex, rows[7].n_assign) == (1, 1, 1, 0)
    assert rows[8].spans == "reused:7:27" and rows[8].n_assign == 0
    assert [rows[i].n_live for i in (4, 5, 6)] == [0, 0, 0]
    texts = {r.doc_id: r.text for r in mask_live(found).collect()}
    assert texts[8] == "alone: <secret> stands here" and texts[2] == "<secret> api-key=no"
    assert texts[4].endswith("example-value-1") and texts[7] is None


def plain_scan(text: str) -> list[str]:
    """The three base kinds by plain searches."""
    patterns = [
        ("assign", r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 6),
        ("access", r"(AKIA[A-Z0-9]+)", 20),
        ("hex", r"([0-9a-f]+)", 24),
    ]
    found = [(m.start(), k, m.end()) for k, (_, p, least) in enumerate(patterns) for m in re.finditer(p, text) if len(m[1]) >= least]
    return [f"{patterns[k][0]}:{a}:{b}" for a, k, b in sorted(found)]


def test_base_spans_match_plain_searches(spark):
    rng = random.Random(8)
    # Made-up credentials and pieces that nearly are some.
    parts = ["password", "Token", "api_key", "secret: ", "=", ": ", "'", '"', " ", "é", "\n", "AKIA" + "Z9" * 8, "AKIA12", "0af3" * 6, "0af3", "x.y-z", "..", "hunter2hunter2hunter2"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "a", "own", 1) for i, t in enumerate(texts)], "doc_id int, text string, source string, row string, matches int")
    found = find_secrets(docs)
    assert found.columns == [*docs.columns, "spans", "base_spans", "live_spans"]
    for r in span_digests(found).collect():
        expected = plain_scan(texts[r.doc_id])
        assert r.base_sha256 == sha256(",".join(expected).encode()).hexdigest(), texts[r.doc_id]
        assert [s for s in r.spans.split(",") if s and not s.startswith("reused")] == expected


def test_a_text_may_hold_very_many_hashes(spark):
    # A made-up list of checksums.
    text = "\n".join(f"{i:032x}" for i in range(20_000))
    (row,) = span_digests(find_secrets(spark.createDataFrame([(1, text, "a")], "doc_id int, text string, source string"))).collect()
    assert (row.n_hex, row.n_assign) == (20_000, 0)


def test_live_values_are_found_within_longer_runs(spark):
    rows = [(1, "token=Zq9-made-up-value-77.", "a"), (2, "So it is Zq9-made-up-value-77.", "b"), (3, "AUTH=Zq9-made-up-value-77 ok", "b"), (4, "AUTH=Zq9-made-up-value-78", "b")]
    found = find_secrets(spark.createDataFrame(rows, "doc_id int, text string, source string"))
    assert {r.doc_id: r.text for r in mask_live(found).collect()} == {1: "<secret>", 2: "So it is <secret>.", 3: "AUTH=<secret> ok", 4: rows[3][1]}


def test_changed_questions_are_found(spark):
    question = "If {} buys {} apples for 7 dollars and {} sells {} of them later today how much is left over there."
    docs = [
        (1, "Intro. " + question.format("Anna", 3, "Anna", 3) + " End"),
        (2, "x " + question.format("Bob", 5, "Bob", 5)),
        (3, "x " + question.format("Bob", 5, "Carl", 6)),
        (4, "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15"),
        (5, None),
        (None, question.format("Anna", 3, "Anna", 3)),
    ]
    items = [(7, question.format("Anna", 3, "Anna", 3)), (8, "too short"), (9, None), (10, "9 8 7 6 5 4 3 2 1 0 1 2 3")]
    found = find_contamination(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"))
    assert {(r.doc_id, r.item_id, r.verbatim) for r in found.collect()} == {(1, 7, True), (2, 7, False), (None, 7, True)}


@pytest.mark.parametrize("limit", [10, 300, 100_000])
def test_shards_fit_their_limit(spark, limit):
    rows = [(i % 50, "x" * (i % 40)) for i in range(300)] + [(None, "y" * 500), (None, None)]
    shards: dict = {}
    for r in assign_shards(spark.createDataFrame(rows, "doc_id int, text string"), limit).collect():
        shards.setdefault(r.shard, []).append(r)
    assert sum(map(len, shards.values())) == len(rows)
    for name, held in shards.items():
        assert sum(r.n_bytes for r in held) == held[0].shard_bytes and len(name) == held[0].depth
        assert held[0].shard_bytes <= limit or len({(r.doc_id, r.n_bytes) for r in held}) == 1
        assert not any(other != name and other.startswith(name) for other in shards)


def test_languages_of_held_out_texts(spark):
    found = queries.languages(spark, folder("sf0.01")).where("held_out").alias("p")
    docs = spark.read.parquet(folder("sf0.01") + "/documents.parquet").select("doc_id", "lang")
    assert found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_texts_without_letters_or_training(spark):
    docs = spark.createDataFrame([(1, None, 1.0), (2, "12 !", 1.0), (3, "word", 1.0)], "doc_id int, text string, score double")
    none = fit_languages(spark.createDataFrame([], "id int, text string, label string"))
    assert {r.lang_pred for r in identify_languages(docs, none).collect()} == {"und"}
    one = fit_languages(spark.createDataFrame([(1, "some text", "en")], "id int, text string, label string"))
    assert {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, one).collect()} == {1: ("und", 0.0), 2: ("und", 0.0), 3: ("en", 1.0)}


def test_quality_of_held_out_texts(spark):
    labels = spark.read.parquet(folder("sf0.01") + "/labels.parquet").select("doc_id", "quality")
    found = queries.quality_scores(spark, folder("sf0.01")).where("held_out").join(labels, "doc_id").toPandas()
    good, bad = found[found.quality == 1], found[found.quality == 0]
    assert (good.predicted == 1).mean() > 0.97 and np.mean([(good.score > s).mean() for s in bad.score]) > 0.95
    assert found.score.between(0, 1).all()


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "text"), (2, None)], "id int, text string")
    net = fit_quality(docs, spark.createDataFrame([], "id int, label int"))
    assert [r.score for r in score_quality(docs, net).collect()] == [0.5, 0.5]


def test_masks_leave_no_token_value(spark):
    docs = spark.read.parquet(folder("odd") + "/documents.parquet")
    masked = mask_live(find_secrets(docs)).select("text").collect()
    assert not any(re.search(r"token = \"[0-9a-f]{40}", r.text or "") for r in masked)


def leaks(spark, docs: list, items: list) -> set:
    """Pairs (document, item) found, both numbered by their place in the list."""
    tables = [spark.createDataFrame(list(enumerate(rows)), f"{name} int, text string") for name, rows in (("doc_id", docs), ("item_id", items))]
    return {(r.doc_id, r.item_id) for r in find_contamination(*tables).collect()}


def test_copies_in_other_letter_case_are_found(spark):
    items = ["Yesterday Doña Inés met Peter Smith in Córdoba, and both of them went to see the old bridge.", "Name the river that flows through Prague."]
    docs = [items[0].upper(), "so: " + items[0].lower(), "NOW " + items[1].upper(), "The old bridge was seen by both of them."]
    assert leaks(spark, docs, items) == {(0, 0), (1, 0), (2, 1)}


def test_short_items_and_items_of_numbers_are_found_as_they_are(spark):
    items = ["What is 12 + 7 - 3 * 5?", "Solve 3x = 12", "中国的首都是哪里？", "Yes", "1 2 3 4 5 6 7 8 9 10 11", "谁写的"]
    docs = [
        "Quiz: what is 12 + 7 - 3 * 5? Yes, it is 4.",
        "What is 12 * 7 + 3 - 5? Solve 3x + 12",
        "**Solve 3x = 12** now",
        "问题一：中国的首都是哪里？北京。谁写的？",
        "Is it so?\nYes.\nGood",
        "0 1 2 3 4 5 6 7 8 9 10 12",
        "0 1 2 3 4 5 6 7 8 9 10 11 12",
    ]
    assert leaks(spark, docs, items) == {(0, 0), (2, 1), (3, 2), (3, 5), (4, 3), (6, 4)}


def test_questions_are_found_whatever_stands_before_them(spark):
    items = ["What is the capital of France?", "In which year did the war with Spain end?"]
    docs = [before + item for before in ("Question 12\n", "1) ", "so, ", "“", "<p>", "") for item in (items[0], items[1].replace("Spain", "Peru"))]
    assert leaks(spark, docs, items) == {(i, i % 2) for i in range(len(docs))}


def test_names_at_sentence_starts_and_of_several_words_may_change(spark):
    question = "{0} has {2} apples. {0} gives {3} to {1}. How many apples does {0} have left?"
    docs = [question.format(*x) for x in (("Sam", "Eve", 9, 4), ("Mary Ann Lee", "Eve", 7, 3), ("Élodie", "Bob Ray", 8, 1))]
    docs += [question.format("Sam", "Eve", 9, 4).replace("does Sam", "does Kim")]
    assert leaks(spark, docs, [question.format("Tom", "Ann", 5, 2)]) == {(0, 0), (1, 0), (2, 0)}


def test_german_nouns_are_no_names(spark):
    item = "Wie viele Äpfel hat der Junge in der Tasche, wenn er 5 Äpfel kauft und 2 Äpfel isst?"
    docs = [
        "Wie viele Hunde hat der Nachbar in der Wohnung, wenn er 3 Hunde kauft und 1 Katze sieht?",
        "Frage: " + item.replace("5", "9").replace("2", "4"),
        "Der Lehrer fragt. " + item,
        "Text in English first. " + item.upper(),
    ]
    assert leaks(spark, docs, [item]) == {(1, 0), (2, 0), (3, 0)}


def test_long_parts_of_long_items_are_found(spark):
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "re", "sa", "ti") for b in ("ba", "do", "fe", "gi", "hu", "jo", "ke", "pa")]
    docs = [" ".join(["so", *words[a:b], "end"]) for a, b in ((0, 30), (20, 33), (20, 32))]
    assert leaks(spark, docs, [" ".join(words)]) == {(0, 0), (1, 0)}
