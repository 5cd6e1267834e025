"""Idempotent micro-batch sinks keyed by batch id.

A micro-batch replayed after a failure carries the same batch id and the same
rows (the source offsets and the state store are versioned by batch), so
writing each batch to its own ``batch_id=<n>`` folder with overwrite makes the
output exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.sources.tables import _exists


class BatchLog:
    """Append-only table of micro-batch outputs at ``path``, one folder per batch id."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write (or rewrite, on replay) the rows of one micro-batch."""
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, schema: str) -> DataFrame:
        """Every stored batch, with its ``batch_id`` column."""
        if not _exists(self.spark, self.path):
            return self.spark.createDataFrame([], f"{schema}, batch_id bigint")
        return self.spark.read.schema(f"{schema}, batch_id bigint").parquet(self.path)

    def latest(self, schema: str, keys: list[str]) -> DataFrame:
        """Per key, the row of the newest batch that wrote it (an upserted table).

        Each batch holds at most one row per key, so the row with the largest
        batch id is the current value.  ``max_by`` is combined map-side, so a
        key rewritten by many batches ships one partial row per map task.
        """
        rows = self.read(schema)
        values = [c for c in rows.columns if c not in keys and c != "batch_id"]
        newest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
        out = {c: F.col(c) for c in keys} | {c: F.col(f"_v.{c}").alias(c) for c in values}
        return rows.groupBy(*keys).agg(newest).select(*[out[c] for c in rows.columns if c != "batch_id"])
