"""The corpus pipeline on the small table with odd rows, with an extra column and on an empty table."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(folder + "/documents.parquet").withColumns({"score": F.lit("own"), "decoded": F.lit("own")})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, folder), "test")
        assert docs.columns == before.columns, name
        assert docs.count() > 0.85 * before.count(), name
    last = corpus_pipeline.tokenize(spark, docs, folder)
    assert last.agg(F.min("intact")).first()[0] and last.where("score = 'own' and decoded = 'own'").count() == docs.count()


def test_stages_on_an_empty_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(folder + "/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
