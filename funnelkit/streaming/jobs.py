"""Streaming jobs over the hit export.

Each job reads the export as a stream of files, keeps its progress and state
in a checkpoint folder, and writes micro-batches idempotently by batch id, so
stopping and restarting from the checkpoint gives the same final table.  No
watermark is set: hits may arrive days late and still update their date or
session, so state is kept for every key (use the RocksDB state store for
large state).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.columns import shard_date
from funnelkit.operators.assignment import matched_arm
from funnelkit.operators.staging import in_session_events, stage_events
from funnelkit.plans.shards import StagedTable
from funnelkit.schemas import FUNNEL_STEPS, SESSION_ATTRIBUTES, SESSION_KEY, STAGED_EVENT_DDL
from funnelkit.streaming.sinks import BatchLog

VOLUME_SCHEMA = "date date, events bigint"

SESSION_STATE_SCHEMA = (
    "user_pseudo_id string, session_id bigint, session_start_at timestamp, session_end_at timestamp, "
    "pageviews bigint, is_engaged bigint, " + ", ".join(f"{a} string" for a in SESSION_ATTRIBUTES)
)

SESSION_FUNNEL_SCHEMA = (
    "user_pseudo_id string, session_id bigint, device_category string, "
    + ", ".join(f"reached_{s} bigint" for s in FUNNEL_STEPS)
)


def _run(query_writer, checkpoint: str, available_now: bool = True):
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


# ---- running daily volume ------------------------------------------------------


def daily_volume_stream(hits: DataFrame) -> DataFrame:
    """Running hit count per shard date (a streaming aggregation in update mode)."""
    return hits.groupBy(shard_date("event_date").alias("date")).agg(F.count(F.lit(1)).alias("events"))


def run_daily_volume(hits: DataFrame, sink: BatchLog, checkpoint: str, available_now: bool = True):
    """Start the running daily volume; each micro-batch upserts the dates it changed."""
    writer = daily_volume_stream(hits).writeStream.outputMode("update").foreachBatch(lambda df, b: sink.write(df, b))
    return _run(writer, checkpoint, available_now)


def daily_volume_table(sink: BatchLog) -> DataFrame:
    return sink.latest(VOLUME_SCHEMA, ["date"])


# ---- session rollup ----------------------------------------------------------------


def session_state_stream(hits: DataFrame) -> DataFrame:
    """Per session, the mergeable parts of the session table, maintained by the state store."""
    events = in_session_events(stage_events(hits))
    name = F.col("event_name")
    return events.groupBy(*SESSION_KEY).agg(
        F.min("event_timestamp").alias("session_start_at"),
        F.max("event_timestamp").alias("session_end_at"),
        F.count_if(name == F.lit("page_view")).alias("pageviews"),
        F.max(F.when(F.col("session_engaged") == F.lit("1"), F.lit(1)).otherwise(F.lit(0))).cast("long").alias("is_engaged"),
        *[F.max(a).alias(a) for a in SESSION_ATTRIBUTES],
    )


def run_session_rollup(hits: DataFrame, sink: BatchLog, checkpoint: str, available_now: bool = True):
    """Start the session rollup; each micro-batch upserts the sessions its hits touched."""
    writer = session_state_stream(hits).writeStream.outputMode("update").foreachBatch(lambda df, b: sink.write(df, b))
    return _run(writer, checkpoint, available_now)


def sessions_table(sink: BatchLog) -> DataFrame:
    """The current session table from the upserted session states."""
    s = sink.latest(SESSION_STATE_SCHEMA, SESSION_KEY)
    duration = F.floor((F.unix_micros("session_end_at") - F.unix_micros("session_start_at")) / F.lit(1_000_000)).cast("long")
    return s.select(
        *SESSION_KEY,
        "session_start_at",
        "session_end_at",
        duration.alias("session_duration_seconds"),
        "pageviews",
        "is_engaged",
        *SESSION_ATTRIBUTES,
    )


# ---- funnel counts per arm and device ----------------------------------------------


def session_funnel_state_stream(hits: DataFrame) -> DataFrame:
    """Per session, its device (greatest so far) and a 0/1 flag per funnel step.

    A streaming aggregation in update mode: Spark's state store keeps one row
    per session and each micro-batch emits the sessions its hits touched with
    their merged state, so a session counts once however many batches its
    hits span.  Everything stays in the JVM.
    """
    events = in_session_events(stage_events(hits))
    name = F.col("event_name")
    return events.groupBy(*SESSION_KEY).agg(
        F.max("device_category").alias("device_category"),
        *[
            F.max(F.when(name == F.lit(s), F.lit(1)).otherwise(F.lit(0))).cast("long").alias(f"reached_{s}")
            for s in FUNNEL_STEPS
        ],
    )


def run_funnel_counts(hits: DataFrame, sink: BatchLog, checkpoint: str, available_now: bool = True):
    """Start the funnel counts; each micro-batch upserts the session states it changed."""
    writer = session_funnel_state_stream(hits).writeStream.outputMode("update").foreachBatch(lambda df, b: sink.write(df, b))
    return _run(writer, checkpoint, available_now)


def funnel_counts_table(sink: BatchLog) -> DataFrame:
    """Current step counts per (arm, device) segment holding at least one session.

    The arm is a function of the user id and a NULL user belongs to no arm
    and no device, as in the funnel mart; the segment sums are one grouped
    aggregate with map-side partial aggregation over the current sessions.
    """
    s = sink.latest(SESSION_FUNNEL_SCHEMA, SESSION_KEY)
    known = F.col("user_pseudo_id").isNotNull()
    return (
        s.select(
            matched_arm("user_pseudo_id").alias("aa_group"),
            F.when(known, F.col("device_category")).alias("device_category"),
            "user_pseudo_id",
            *[f"reached_{st}" for st in FUNNEL_STEPS],
        )
        .groupBy("aa_group", "device_category")
        .agg(
            F.count("user_pseudo_id").alias("total_sessions"),
            *[F.sum(f"reached_{st}").cast("long").alias(f"n_{st}") for st in FUNNEL_STEPS],
        )
    )


# ---- intraday ingest ---------------------------------------------------------------


class IntradayStagedTable:
    """Staged hits from a finalized daily export plus an intraday batch log.

    Daily shards live in a date-partitioned table; intraday micro-batches are
    stored by batch id.  Reading drops intraday rows of any date the daily
    table holds, so a finalized shard supersedes its intraday hits as soon as
    it is staged.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.daily = StagedTable(spark, f"{root.rstrip('/')}/daily")
        self.intraday = BatchLog(spark, f"{root.rstrip('/')}/intraday")

    def load_daily(self, daily_raw: DataFrame) -> None:
        """Stage the daily export; dates it no longer holds are cleared."""
        self.daily.replace_dates(stage_events(daily_raw))
        self.daily.keep_dates(daily_raw.select("event_date"))

    def read(self) -> DataFrame:
        daily = self.daily.read()
        extra = self.intraday.read(STAGED_EVENT_DDL).drop("batch_id").join(
            daily.select("event_date").distinct(), "event_date", "left_anti"
        )
        return daily.unionByName(extra)


def run_intraday_ingest(intraday_hits: DataFrame, table: IntradayStagedTable, checkpoint: str, available_now: bool = True):
    """Stream intraday files into the batch log; every micro-batch is written whole under its id."""
    staged = stage_events(intraday_hits)
    writer = staged.writeStream.outputMode("append").foreachBatch(lambda df, b: table.intraday.write(df, b))
    return _run(writer, checkpoint, available_now)
