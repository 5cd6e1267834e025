"""Stored layers and streams across repeated calls of the jobs."""

import os

import pytest
from pyspark.sql import functions as F

from funnelkit import jobs
from funnelkit.sources.tables import Warehouse

from .conftest import sf_dir


@pytest.mark.parametrize("name", ["build_sessions", "restage_shard_range", "merge_intraday_shards", "streaming_daily_event_volume", "stream_intraday_events"])
def test_second_call_replaces_or_resumes(spark, name):
    job = getattr(jobs, name)
    first = sorted(map(str, job(spark, sf_dir("sf0.001")).collect()))
    assert sorted(map(str, job(spark, sf_dir("sf0.001")).collect())) == first


def test_inputs_have_their_own_warehouse(spark):
    a, b, again = (Warehouse.for_input(spark, d).root for d in ("/in/a", "/in/b", "/in/a/"))
    assert a == again != b


def test_shards_gone_from_both_exports_disappear(spark, tmp_path):
    events = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "web_events.parquet"))
    intraday = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "intraday_events.parquet"))
    from funnelkit.plans.shards import StagedTable, merge_intraday, merge_intraday_shards

    table = StagedTable(spark, str(tmp_path / "merged"))
    merge_intraday_shards(table, events, intraday)
    left = events.where("event_date < '20260420'"), intraday.where("event_date < '20260501'")
    found = merge_intraday_shards(table, *left)
    assert found.count() == merge_intraday(*left).count()
    assert found.agg(F.max("event_date")).first()[0] < "20260501"


def test_event_preview_takes_whole_rows(spark):
    found = jobs.preview_events(spark, sf_dir("sf0.001"))
    assert found.count() == 5


def test_quality_report_has_every_check(spark):
    found = jobs.quality_report(spark, sf_dir("sf0.001")).collect()
    assert len(found) == 16 and {r.status for r in found} <= {"pass", "warn", "error"}
