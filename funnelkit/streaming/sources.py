"""Streaming reads of the hit exports with the declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from funnelkit.schemas import RAW_EVENT_SCHEMA
from funnelkit.sources.tables import _exists


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def stream_events(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Hits of a Parquet export as a stream of appended files.

    A folder is watched for new files.  A single file is read by watching its
    folder with a name filter, since the file source only watches folders.
    """
    reader = spark.readStream.schema(RAW_EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _exists(spark, path) and not _is_dir(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
