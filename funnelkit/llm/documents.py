"""Shared steps of the text operators: reading and storing tables, mapping texts in bounded slices, folds of document ids."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from funnelkit.sources.tables import materialize_table, shared_dir

SLICE_ROWS = 256
#: Bytes of one Arrow batch between Spark and its Python workers; Spark's own limit suits short rows.
BATCH_BYTES = 1 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` (a file or a folder of files) of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the cluster's shared folder and return a scan of it.

    Later steps then start from the table: nothing is computed twice, and a
    lost executor costs only its own tasks.
    """
    return materialize_table(df, f"{shared_dir(df.sparkSession).rstrip('/')}/funnelkit-text/{name}-{uuid.uuid4().hex}")


def map_arrow(df: DataFrame, make: Callable[[], Callable[..., dict]], schema: str, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Run a function over the columns of ``df``, a few hundred rows at a time.

    ``make()`` is called once per task and returns the function; it gets one
    Arrow array per column of ``df`` and returns one array or list per
    column of ``schema``.  Slices keep the Python worker's memory bounded
    whatever batch size Spark sends.  Unless the application sets another limit,
    the session's batches are bounded by ``BATCH_BYTES`` from then on.
    """
    if df.sparkSession.sparkContext.getConf().get(_BATCH_SETTING) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    arrow = to_arrow_schema(StructType.fromDDL(schema), prefers_large_types=False)

    def column(values, kind: pa.DataType) -> pa.Array:
        return values if isinstance(values, pa.Array) and values.type == kind else pa.array(values, type=kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = make()
        for batch in batches:
            for start in range(0, batch.num_rows, slice_rows):
                out = step(*batch.slice(start, slice_rows).columns)
                yield pa.RecordBatch.from_arrays([column(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def map_slices(df: DataFrame, make: Callable[[], Callable[..., dict]], schema: str) -> DataFrame:
    """As :func:`map_arrow`, with each column passed as a Python list."""

    def make_lists():
        step = make()
        return lambda *columns: step(*[c.to_pylist() for c in columns])

    return map_arrow(df, make_lists, schema)


def id_fold(doc_id: Column, folds: int) -> Column:
    """Stable fold of a document: CRC-32 of the id written as text, modulo ``folds`` (0 for a NULL id)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0)).cast("int")
