"""The staged hit table as date partitions: re-stage a shard range, merge the intraday export.

The table is Parquet partitioned by ``event_date``.  Every change replaces
whole dates through Spark's dynamic partition overwrite, so a date's rows come
from one write and are never appended twice; re-running after a stop rewrites
the same dates with the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators.staging import stage_events
from funnelkit.schemas import STAGED_EVENT_COLUMNS, STAGED_EVENT_DDL
from funnelkit.sources.events import file_digest, keep_shard_range, scan_event_shards
from funnelkit.sources.tables import _exists, materialize_table

COLUMNS = [n for n, _ in STAGED_EVENT_COLUMNS]


class StagedTable:
    """Date-partitioned staging table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        return _exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """All staged rows, columns in staging order (empty when nothing was written yet)."""
        if not self.exists():
            return self.spark.createDataFrame([], STAGED_EVENT_DDL)
        return self.spark.read.schema(STAGED_EVENT_DDL).option("basePath", self.path).parquet(self.path).select(*COLUMNS)

    def dates(self) -> DataFrame:
        return self.read().select("event_date").distinct()

    def replace_dates(self, rows: DataFrame) -> None:
        """Replace every date present in ``rows`` by exactly those rows; other dates are untouched.

        No shuffle: each task writes the dates it holds (the writer sorts a
        task's rows by date locally).  The export is sharded by day, so a task
        mostly holds one date and a day's files number about its input splits;
        shuffling by date instead would send a whole day to one task.
        """
        (
            rows.select(*COLUMNS)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("event_date")
            .parquet(self.path)
        )

    def keep_dates(self, current: DataFrame) -> None:
        """Clear every date that ``current`` (column ``event_date``) doesn't hold."""
        stale = self.dates().join(current.distinct(), "event_date", "left_anti")
        self.clear_dates([r["event_date"] for r in stale.collect()])

    def clear_dates(self, dates: list[str]) -> None:
        """Leave no rows for ``dates`` by statically overwriting each partition with an empty result."""
        if not dates or not self.exists():
            return
        name = f"staged_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {name} ({STAGED_EVENT_DDL}) USING parquet PARTITIONED BY (event_date) LOCATION '{self.path}'"
        )
        empty = f"{name}_empty"
        self.spark.createDataFrame([], STAGED_EVENT_DDL).drop("event_date").createOrReplaceTempView(empty)
        try:
            self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
            for d in dates:
                self.spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (event_date = '{d}') SELECT * FROM {empty}")
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.catalog.dropTempView(empty)


def restage_shard_range(table: StagedTable, raw: DataFrame, start: str, end: str) -> DataFrame:
    """Rebuild the staged rows of shards ``start``..``end`` from ``raw``; other dates stay as they are.

    Dates in the range that the export no longer has are cleared.  Returns
    the whole staged table afterwards.
    """
    fresh = stage_events(keep_shard_range(raw, start, end))
    stale = (
        table.dates()
        .where((F.col("event_date") >= start) & (F.col("event_date") <= end))
        .join(fresh.select("event_date").distinct(), "event_date", "left_anti")
    )
    stale_dates = [r["event_date"] for r in stale.collect()]
    table.replace_dates(fresh)
    table.clear_dates(stale_dates)
    return table.read()


def merge_intraday(daily_raw: DataFrame, intraday_raw: DataFrame) -> DataFrame:
    """Daily hits plus intraday hits of dates the daily export lacks, both flattened.

    The daily export's distinct dates (one row per day) decide which intraday
    shards survive, through an anti-join.
    """
    daily_dates = daily_raw.select("event_date").distinct()
    extra = intraday_raw.join(daily_dates, "event_date", "left_anti")
    return stage_events(daily_raw).unionByName(stage_events(extra))


def merge_intraday_shards(
    table: StagedTable, daily_raw: DataFrame, intraday_raw: DataFrame, versions: DataFrame | None = None
) -> DataFrame:
    """Upsert the merged shards into the staged table date by date and return the whole table.

    ``versions`` names the current input of each date (:func:`input_versions`).
    With it only dates whose input changed since the last merge are written.
    It is stored after the dates are, so a stopped merge starts them again.
    Dates that neither export holds any more are cleared.
    """
    merged, seen = merge_intraday(daily_raw, intraday_raw), f"{table.path}__versions"
    if versions is None:
        table.replace_dates(merged)
        table.keep_dates(daily_raw.select("event_date").unionByName(intraday_raw.select("event_date")))
        return table.read()
    # One row per date.
    now = {r["event_date"]: r["version"] for r in versions.collect()}
    known = table.exists() and _exists(table.spark, seen)
    before = {r["event_date"]: r["version"] for r in table.spark.read.parquet(seen).collect()} if known else {}
    changed = [d for d, version in now.items() if before.get(d) != version]
    if changed:
        table.replace_dates(merged.where(F.col("event_date").isin(changed)))
    if known:
        table.clear_dates([d for d in before if d not in now])
    else:
        table.keep_dates(versions.select("event_date"))
    if now != before:
        materialize_table(table.spark.createDataFrame(list(now.items()), "event_date string, version string").coalesce(1), seen)
    return table.read()


def input_versions(spark: SparkSession, daily: str, intraday: str) -> DataFrame:
    """``(event_date, version)`` of each date of the two exports.

    The version is a digest of the files that hold the date, with their sizes and
    times of change.  A date of the daily export takes its version from there alone.
    """

    def files(path: str, export: str) -> DataFrame:
        held = scan_event_shards(spark, path).select("event_date", file_digest().alias("file")).distinct()
        digest = F.concat_ws(":", F.lit(export), F.count("*"), F.sum(F.col("file").cast("decimal(20,0)")))
        return held.groupBy("event_date").agg(digest.alias("version"))

    finished = files(daily, "daily")
    return finished.unionByName(files(intraday, "intraday").join(finished, "event_date", "left_anti"))
