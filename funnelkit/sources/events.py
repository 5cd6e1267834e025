"""Scan of the nested daily hit export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.schemas import RAW_EVENT_SCHEMA


def scan_event_shards(
    spark: SparkSession,
    path: str | list[str],
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Read the daily export with the declared nested schema and keep shards in ``[start, end]``.

    ``path`` is a Parquet file or folder.  When the export is laid out as
    ``event_date=yyyyMMdd`` folders the range filter prunes whole folders;
    ``event_date`` is declared a string, so partition values such as
    ``20260201`` are never inferred as integers.  In a flat file the same filter
    is pushed to the Parquet reader and skips row groups by their statistics.
    """
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.schema(RAW_EVENT_SCHEMA).parquet(*paths)
    return keep_shard_range(raw, start, end)


def file_digest() -> Column:
    """Hash of the file that a row was read from, with its size and time of change."""
    return F.xxhash64("_metadata.file_path", "_metadata.file_size", F.unix_micros("_metadata.file_modification_time"))


def export_version(spark: SparkSession, path: str) -> str:
    """A short name of the present files of an export; it changes when any of them does."""
    files = spark.read.schema("event_date string").parquet(path).select(file_digest().alias("file")).distinct()
    return files.agg(F.lower(F.hex(F.xxhash64(F.count("*"), F.sum(F.col("file").cast("decimal(20,0)")))))).first()[0]


def keep_shard_range(raw: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Keep hits whose shard ``event_date`` lies in the inclusive text range."""
    if start is not None:
        raw = raw.where(F.col("event_date") >= F.lit(start))
    if end is not None:
        raw = raw.where(F.col("event_date") <= F.lit(end))
    return raw
