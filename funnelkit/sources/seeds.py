"""CSV snapshot files with a header row, loaded with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelkit.sources.export_lines import split_fields


class RaggedCsvError(ValueError):
    """A CSV snapshot holds lines whose field count differs from its schema's width."""


def ragged_lines(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Non-empty lines of the files at ``path`` whose quote-aware field count is not ``width``.

    Spark's CSV reader pads short rows with NULLs and drops extra fields, even
    in fail-fast mode, so the width is checked on the text lines.  Fields are
    split on commas outside double quotes; a quoted field spanning lines is
    not supported.
    """
    lines = spark.read.text(path).select(F.input_file_name().alias("file"), F.regexp_replace("value", "\r$", "").alias("line"))
    return (
        lines.where(F.length("line") > 0)
        .withColumn("fields", F.size(split_fields(F.col("line"))))
        .where(F.col("fields") != F.lit(width))
    )


def load_seed_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Typed rows of the CSV snapshot(s) at ``path``, whose first line is a header.

    Fails with :class:`RaggedCsvError` when any line has a field count other
    than the schema's width (one distributed count, no rows to the driver
    unless the check fails), and the typed read runs in fail-fast mode, so a
    value that does not parse as its column's type fails the read.
    """
    reader = spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
    rows = reader.csv(path)
    width = len(rows.columns)
    bad = ragged_lines(spark, path, width)
    n = bad.count()
    if n:
        sample = [(r["file"], r["fields"]) for r in bad.select("file", "fields").limit(3).collect()]
        raise RaggedCsvError(f"{n} line(s) of {path} do not have {width} fields, for example {sample}")
    return rows
