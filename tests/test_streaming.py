"""Streaming jobs fed in several file drops, restarted from their checkpoint, against the batch results."""

import tempfile

import pytest
from pyspark.sql import functions as F

from funnelkit.operators.funnel import build_funnel_mart
from funnelkit.operators.profile import daily_event_volume
from funnelkit.operators.sessions import build_sessions
from funnelkit.operators.staging import stage_events
from funnelkit.plans.shards import merge_intraday
from funnelkit.sources.events import scan_event_shards
from funnelkit.streaming import jobs as streams
from funnelkit.streaming.sinks import BatchLog
from funnelkit.streaming.sources import stream_events

from .conftest import assert_same_rows, sf_dir

PARTS = 3


@pytest.fixture(scope="module")
def raw(spark):
    return scan_event_shards(spark, f"{sf_dir('odd')}/web_events.parquet")


def _drops(raw):
    """Split the hits into drops by a hash of the row, so every drop touches old dates and sessions."""
    h = F.pmod(F.xxhash64(*raw.columns), F.lit(PARTS))
    return [raw.where(h == i) for i in range(PARTS)]


def _feed(spark, raw, start_run):
    """Write the drops one at a time into a watched folder, restarting the stream after each."""
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    inbox, checkpoint = f"{root}/inbox", f"{root}/checkpoint"
    for part in _drops(raw):
        part.write.mode("append").parquet(inbox)
        start_run(stream_events(spark, inbox), checkpoint)
    return root


def test_daily_volume_restarts(spark, raw):
    sink_holder = {}

    def run(hits, checkpoint):
        sink = sink_holder.setdefault("s", BatchLog(spark, checkpoint + "_out"))
        streams.run_daily_volume(hits, sink, checkpoint)

    _feed(spark, raw, run)
    got = streams.daily_volume_table(sink_holder["s"]).toPandas()
    want = daily_event_volume(stage_events(raw)).toPandas()
    assert_same_rows(got, want, ["date", "events"])


def test_session_rollup_restarts(spark, raw):
    sink_holder = {}

    def run(hits, checkpoint):
        sink = sink_holder.setdefault("s", BatchLog(spark, checkpoint + "_out"))
        streams.run_session_rollup(hits, sink, checkpoint)

    _feed(spark, raw, run)
    got = streams.sessions_table(sink_holder["s"]).toPandas()
    want = build_sessions(stage_events(raw)).toPandas()
    assert_same_rows(got, want, list(want.columns))


def test_funnel_counts_restarts(spark, raw):
    sink_holder = {}

    def run(hits, checkpoint):
        sink = sink_holder.setdefault("s", BatchLog(spark, checkpoint + "_out"))
        streams.run_funnel_counts(hits, sink, checkpoint)

    _feed(spark, raw, run)
    got = streams.funnel_counts_table(sink_holder["s"]).toPandas()
    cols = ["aa_group", "device_category", "total_sessions", "n_session_start", "n_view_item", "n_add_to_cart",
            "n_begin_checkout", "n_purchase"]
    want = build_funnel_mart(stage_events(raw)).select(*cols).toPandas()
    assert_same_rows(got, want, cols)


def test_intraday_ingest_restarts(spark, raw):
    intraday = scan_event_shards(spark, f"{sf_dir('odd')}/intraday_events.parquet")
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    table = streams.IntradayStagedTable(spark, f"{root}/staged")
    table.load_daily(raw)
    inbox = f"{root}/inbox"
    for part in _drops(intraday):
        part.write.mode("append").parquet(inbox)
        streams.run_intraday_ingest(stream_events(spark, inbox), table, f"{root}/checkpoint")
    # A restart with no new files changes nothing.
    streams.run_intraday_ingest(stream_events(spark, inbox), table, f"{root}/checkpoint")
    got = table.read().toPandas()
    want = merge_intraday(raw, intraday).toPandas()
    assert_same_rows(got, want, list(want.columns))
