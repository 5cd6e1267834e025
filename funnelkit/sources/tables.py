"""Stored layers: a shared folder for tables and checkpoints, and table replacement."""

from __future__ import annotations

import os
import tempfile
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without the
    setting gets a fresh folder of its own (as in tests); on a cluster the
    setting must name storage every executor can reach.
    """
    conf = spark.sparkContext.getConf()
    d = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        master = conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        d = tempfile.mkdtemp(prefix="funnelkit-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d


class Warehouse:
    """Folder of stored layers, one Parquet table per ``layer/name``.

    Writing a table replaces it as a whole; downstream steps read it back, so
    each layer is computed once and later steps start from the stored data
    rather than from the full lineage.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @classmethod
    def for_input(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        """The warehouse named by ``funnelkit.warehouse``, else the one kept for this input in the shared folder.

        The same input has the same warehouse in every run, so stored layers are
        replaced and streams resume; other inputs never share it.
        """
        root = spark.conf.get("funnelkit.warehouse", None)
        if root:
            return cls(root)
        return cls(os.path.join(shared_dir(spark), "funnelkit", sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]))

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def write(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace table ``layer/name`` with ``df`` and return the stored table."""
        return materialize_table(df, self.path(layer, name), partition_by)

    def read(self, spark: SparkSession, layer: str, name: str) -> DataFrame:
        return spark.read.parquet(self.path(layer, name))

    def exists(self, spark: SparkSession, layer: str, name: str) -> bool:
        return _exists(spark, self.path(layer, name))


def materialize_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Fully replace the Parquet table at ``path`` with ``df`` and return a scan of it."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
