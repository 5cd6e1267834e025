"""Shard re-staging, intraday merge, the gated full build and the exploratory report."""

import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from funnelkit.operators.staging import stage_events
from funnelkit.plans.build import run_full_build
from funnelkit.plans.report import REPORTS, run_eda_report
from funnelkit.plans.shards import StagedTable, input_versions, merge_intraday, merge_intraday_shards, restage_shard_range
from funnelkit.sources.events import scan_event_shards
from funnelkit.sources.tables import Warehouse

from .conftest import assert_same_rows, sf_dir
from .hits import made_up_hits


@pytest.fixture(scope="module")
def raw(spark):
    return scan_event_shards(spark, f"{sf_dir('odd')}/web_events.parquet")


def _fresh(spark, name):
    return StagedTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + f"/{name}")


def _rows(df):
    return df.toPandas()


def test_restage_replaces_range_only(spark, raw):
    table = _fresh(spark, "staged")
    staged = stage_events(raw)
    table.replace_dates(staged.where("event_date < '20260301'"))
    out = restage_shard_range(table, raw, "20260220", "20260315")
    want = staged.where("event_date <= '20260315'")
    assert_same_rows(_rows(out), _rows(want), list(want.columns))
    # Running again, or after a stop, gives the same table.
    again = restage_shard_range(table, raw, "20260220", "20260315")
    assert_same_rows(_rows(again), _rows(want), list(want.columns))


def test_restage_clears_dates_gone_from_export(spark, raw):
    table = _fresh(spark, "staged")
    table.replace_dates(stage_events(raw))
    shrunk = raw.where("event_date <> '20260305'")
    out = restage_shard_range(table, shrunk, "20260301", "20260310")
    assert out.where("event_date = '20260305'").count() == 0
    assert out.count() == stage_events(shrunk).count()


def test_merge_writes_only_dates_whose_input_changed(spark, tmp_path):
    hits = pa.Table.from_pylist(made_up_hits(hits=60), schema=pq.read_schema(f"{sf_dir('odd')}/web_events.parquet"))
    at = hits.schema.get_field_index("event_date")

    def export(folder, date, rows):
        (tmp_path / folder).mkdir(exist_ok=True)
        pq.write_table(hits.slice(0, rows).set_column(at, "event_date", pa.array([date] * rows)), tmp_path / folder / f"{date}.parquet")

    def written():
        return {str(f): f.stat().st_mtime_ns for f in tmp_path.glob("merged/event_date=*/*.parquet")}

    def merge():
        daily, intraday = str(tmp_path / "daily"), str(tmp_path / "intraday")
        exports = [scan_event_shards(spark, path) for path in (daily, intraday)]
        found = merge_intraday_shards(StagedTable(spark, str(tmp_path / "merged")), *exports, input_versions(spark, daily, intraday))
        return {r["event_date"]: r["count"] for r in found.groupBy("event_date").count().collect()}

    export("daily", "20260201", 10)
    export("intraday", "20260201", 20)
    export("intraday", "20260202", 30)
    assert merge() == {"20260201": 10, "20260202": 30}
    first = written()
    assert merge() == {"20260201": 10, "20260202": 30} and written() == first
    export("daily", "20260202", 40)
    assert merge() == {"20260201": 10, "20260202": 40}
    assert len(written().items() & first.items()) == sum("20260201" in f for f in first) > 0


def test_merge_is_idempotent_and_follows_the_daily_export(spark, raw):
    intraday = scan_event_shards(spark, f"{sf_dir('odd')}/intraday_events.parquet")
    table = _fresh(spark, "merged")
    # The daily export first lacks its last shard, so the intraday copy of it is kept.
    last = raw.agg(F.max("event_date")).collect()[0][0]
    early = raw.where(F.col("event_date") < last)
    first = merge_intraday_shards(table, early, intraday)
    want_first = merge_intraday(early, intraday)
    assert_same_rows(_rows(first), _rows(want_first), list(want_first.columns))
    # Later the daily shard arrives and replaces the intraday rows of that date.
    merge_intraday_shards(table, raw, intraday)
    second = merge_intraday_shards(table, raw, intraday)
    want = merge_intraday(raw, intraday)
    assert_same_rows(_rows(second), _rows(want), list(want.columns))
    assert second.where(F.col("event_date") == last).count() == raw.where(F.col("event_date") == last).count()


def test_full_build_skips_after_error(spark, raw):
    wh = Warehouse(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    result = run_full_build(raw, wh)
    status = {n[0]: n[2] for n in result.nodes}
    assert status["staging_events"] == "success"
    assert status["staging_events.not_null.user_pseudo_id"] == "error"
    for m in ("sessions", "funnel_flags", "test_groups", "funnel_mart", "experiment_mart"):
        assert status[m] == "skipped"
    assert status["funnel_mart.expression.n_purchase"] == "skipped"
    assert result.failed
    assert len(result.nodes) == 6 + 16


def test_full_build_runs_every_layer_on_clean_input(spark, raw):
    wh = Warehouse(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    clean = raw.where(F.col("user_pseudo_id").isNotNull())
    result = run_full_build(clean, wh)
    status = {n[0]: n[2] for n in result.nodes}
    for m in ("staging_events", "sessions", "funnel_flags", "test_groups", "funnel_mart", "experiment_mart"):
        assert status[m] == "success"
    assert status["test_groups.unique.user_pseudo_id"] == "pass"
    assert status["staging_events.accepted_values.device_category"] == "warn"
    assert not result.failed
    assert wh.read(spark, "marts", "experiment_mart").count() == 1


def test_eda_report_writes_every_report(spark):
    raw = scan_event_shards(spark, f"{sf_dir('sf0.001')}/web_events.parquet")
    wh = Warehouse(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    index = {r["report_name"]: r for r in run_eda_report(spark, raw, wh).collect()}
    assert set(index) == set(REPORTS)
    assert index["funnel_totals"]["rows"] == 5 and index["experiment_results"]["rows"] == 1
