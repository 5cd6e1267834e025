"""Text queries: each takes a Spark session and the folder holding the tables.

Vocabulary files come from the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.byte_bpe import decode_ids, encode_texts
from funnelkit.llm.conversation_trie import branch_off, build_trie, numbered_turns
from funnelkit.llm.decontamination import find_contamination
from funnelkit.llm.documents import id_fold, read_table, stored
from funnelkit.llm.fingerprints import compare_with_next
from funnelkit.llm.language_id import fit_languages, identify_languages
from funnelkit.llm.near_duplicates import near_duplicates
from funnelkit.llm.permutation_index import search_vectors
from funnelkit.llm.quality_score import fit_quality, score_quality
from funnelkit.llm.repeated_passages import remove_repeats
from funnelkit.llm.secrets import find_secrets, span_digests
from funnelkit.llm.sharding import assign_shards
from funnelkit.llm.source_divergence import source_divergence
from funnelkit.llm.token_counts import count_tokens


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, marking those over 512 tokens."""
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"), limit=512)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of each document's token ids and of the text decoded from them."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = decode_ids(encode_texts(docs, ranks).drop("text"), ranks)
    return coded.select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of each document on two-word shingles, similarity 0.8 or more."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=2, percent=80).drop("class", "row_key")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter of the documents is held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = id_fold(F.col("doc_id"), 4) == 2
    model = fit_languages(docs.where(~held_out).select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("label")))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document; a fifth of the documents is held out from training."""
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    labels = read_table(spark, data_dir, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    net = fit_quality(docs, labels.where(id_fold(F.col("id"), 5) != 0))
    return score_quality(docs, net).select(
        F.col("id").alias("doc_id"),
        (id_fold(F.col("id"), 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document, and its likeness to an edited text and to the next document."""
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return compare_with_next(docs).withColumnRenamed("id", "doc_id")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document; a document's source is both its repository and its owner."""
    return span_digests(find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text", "source")))


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of each document, at most 16 MiB of text in one shard."""
    return assign_shards(read_table(spark, data_dir, "documents"), max_bytes=16 << 20)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark texts, verbatim or with other numbers, names or units."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.drop("text_key")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps once passages of 50 bytes that an earlier document has are removed."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"), length=50)
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix trie of conversations that branch off from the first one of every twenty."""
    return build_trie(branch_off(stored(numbered_turns(read_table(spark, data_dir, "conversations")), "turns")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return search_vectors(read_table(spark, data_dir, "embeddings"), every=100, k=10)


def divergent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which terms each one stands out."""
    return source_divergence(read_table(spark, data_dir, "documents"))
