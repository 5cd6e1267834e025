"""Plans of the session and price reports, as Spark makes them."""

from pyspark.sql import functions as F

from funnelkit.operators import distributions
from funnelkit.operators.sessions import session_facts
from funnelkit.operators.staging import flatten_events, in_session_events

from .conftest import sf_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_session_filter_searches_the_parameters_once(spark):
    raw = spark.read.parquet(f"{sf_dir('sf0.001')}/web_events.parquet")
    plan = _plan(in_session_events(flatten_events(raw)).select("session_id"))
    filters = [line for line in plan.splitlines() if "Filter " in line]
    assert len(filters) == 1 and filters[0].count("filter(event_params") == 1
    assert "map_from_entries" not in plan


def test_session_reports_read_only_their_columns(spark):
    raw = spark.read.parquet(f"{sf_dir('sf0.001')}/web_events.parquet")
    plan = _plan(session_facts(flatten_events(raw)).groupBy("device_category").count())
    scan = plan[plan.index("ReadSchema") :]
    assert "event_params" in scan and "geo" not in scan and "items" not in scan


def test_box_plots_shuffle_no_raw_lines_by_category(spark, monkeypatch):
    """Only the counted values are read after the first aggregate."""
    prices = spark.range(1000).select(F.lit("Bags").alias("item_category"), (F.col("id") % 7).cast("double").alias("price_in_usd"))
    counted = []
    original = distributions.sorted_counts
    monkeypatch.setattr(distributions, "sorted_counts", lambda *a: counted.append(original(*a)) or counted[-1])
    plan = _plan(distributions.price_distribution(prices))
    assert counted[0].count() == 7 and "Range (" not in plan
