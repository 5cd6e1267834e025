"""Prepares a document corpus for language-model training, stage by stage.

``run(spark, data_dir)`` applies the stages to the table ``documents`` of a data
folder.  Each stage's result is written and read back, so a stage starts from
stored data and is computed once.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.byte_bpe import decode_ids, encode_texts
from funnelkit.llm.decontamination import find_contamination
from funnelkit.llm.documents import read_table, stored
from funnelkit.llm.language_id import UNKNOWN, fit_languages, identify_languages
from funnelkit.llm.near_duplicates import drop_near_duplicates
from funnelkit.llm.secrets import find_secrets, mask_live

#: Columns the stages work with; all others are only carried along.
OWN = ("doc_id", "text", "lang", "source", "n_chars")
#: A text is in none of the known languages if no language reaches this mean probability.
#: Of 2,499 held-out texts in a known language at most two stayed below.
LEAST_CERTAIN = 0.5


def _carried(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run a step with the other columns under neutral names, so that none clashes with a column it adds."""
    names = [c if c in OWN else f"_carried_{i}" for i, c in enumerate(docs.columns)]
    return step(docs.toDF(*names)).select(*names).toDF(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters or in no known language; name the language where it is missing."""
    model = fit_languages(docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("label")))

    def step(rows: DataFrame) -> DataFrame:
        found = identify_languages(rows, model)
        # Without any labelled text no language is known, and only texts without letters go.
        known = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_CERTAIN) if model[1] else F.col("text").rlike(r"\p{L}")
        return found.where(known).withColumn("lang", F.coalesce("lang", F.nullif("lang_pred", F.lit(UNKNOWN))))

    return _carried(docs, step)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _carried(docs, drop_near_duplicates)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark text."""
    leaks = find_contamination(docs, read_table(spark, data_dir, "benchmark")).select("text_key").distinct()
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["text_key"], "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials that look live; widely copied examples stay."""

    def step(rows: DataFrame) -> DataFrame:
        masked = mask_live(find_secrets(rows))
        return masked.withColumn("n_chars", F.char_length("text").cast(rows.schema["n_chars"].dataType))

    return _carried(docs, step)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``token_ids`` (packed), ``n_tokens``, and ``intact``: whether they decode to the text again.

    A NULL text counts as empty.  Own columns with these three names are
    replaced; all others stay.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    kept = [c for c in docs.columns if c not in ("token_ids", "n_tokens", "intact")]
    neutral = [c if c in OWN else f"_carried_{i}" for i, c in enumerate(kept)]
    coded = decode_ids(encode_texts(docs.select(*[F.col(f"`{c}`") for c in kept]).toDF(*neutral), ranks), ranks)
    same = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    size = F.expr("octet_length(token_ids) div 4")
    coded = coded.select(*neutral, "token_ids", size.alias("n_tokens"), same.alias("intact"))
    return coded.toDF(*kept, "token_ids", "n_tokens", "intact")


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
