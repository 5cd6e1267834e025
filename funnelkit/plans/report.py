"""The exploratory report: every profile, traffic, product, order-value and experiment table in one run.

The staging, session, funnel-mart, experiment and purchasing-session layers
are stored once; every report reads those stored layers instead of
recomputing them from the raw export, and is itself written to
``reports/<name>``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from funnelkit.operators import commerce, distributions, experiment, funnel, profile, traffic
from funnelkit.operators.sessions import build_sessions
from funnelkit.operators.staging import stage_events
from funnelkit.sources.tables import Warehouse


@dataclass
class Layers:
    raw: DataFrame
    staged: DataFrame
    sessions: DataFrame
    mart: DataFrame
    experiment: DataFrame
    purchases: DataFrame
    daily_aov: DataFrame
    prices: DataFrame
    pairs: DataFrame


REPORTS: dict[str, Callable[[Layers], DataFrame]] = {
    "dataset_overview": lambda l: profile.dataset_overview(l.staged),
    "preview_events": lambda l: profile.preview_events(l.staged),
    "null_profile": lambda l: profile.null_profile(l.staged),
    "daily_event_volume": lambda l: profile.daily_event_volume(l.staged),
    "top_events": lambda l: profile.top_events(l.staged),
    "daily_sessions_purchases": lambda l: profile.daily_sessions_purchases(l.staged),
    "events_by_weekday": lambda l: profile.events_by_weekday(l.staged),
    "events_by_hour": lambda l: profile.events_by_hour(l.staged),
    "sessions_per_user": lambda l: profile.sessions_per_user(l.staged),
    "session_duration_histogram": lambda l: profile.session_duration_histogram(l.sessions),
    "pageview_histogram": lambda l: profile.pageview_histogram(l.sessions),
    "engagement_rate": lambda l: profile.engagement_rate(l.sessions),
    "top_source_medium": lambda l: l.pairs,
    "top_sources": lambda l: traffic.top_sources(l.pairs),
    "medium_breakdown": lambda l: traffic.medium_breakdown(l.pairs),
    "sessions_by_device": lambda l: profile.sessions_by_device(l.sessions),
    "top_countries": lambda l: traffic.top_countries(l.sessions),
    "conversion_by_device": lambda l: funnel.conversion_by_device(l.mart),
    "mean_rates_by_device": lambda l: funnel.mean_rates_by_device(l.mart),
    "funnel_totals": lambda l: funnel.funnel_totals(l.mart),
    "funnel_dropoff": lambda l: funnel.funnel_dropoff(funnel.funnel_totals(l.mart)),
    "category_revenue": lambda l: commerce.category_revenue(l.raw),
    "top_products": lambda l: commerce.top_products(l.raw),
    "price_distribution": lambda l: distributions.price_distribution(l.prices),
    "daily_aov": lambda l: l.daily_aov,
    "period_aov": lambda l: commerce.period_aov(l.daily_aov),
    "rolling_aov": lambda l: commerce.rolling_aov(l.daily_aov),
    "experiment_results": lambda l: l.experiment,
    "conversion_intervals": lambda l: experiment.conversion_intervals(l.experiment),
    "ztest_p_value": lambda l: experiment.ztest_p_value(l.experiment),
    "revenue_summary": lambda l: distributions.revenue_summary(l.purchases),
    "revenue_density": lambda l: distributions.revenue_density(l.purchases),
}

REPORT_INDEX_SCHEMA = "report_name string, rows bigint, path string"


def build_layers(raw: DataFrame, wh: Warehouse) -> Layers:
    """Store the layers the reports share and return scans of them."""
    staged = wh.write(stage_events(raw), "staging", "staging_events")
    sessions = wh.write(build_sessions(staged), "intermediate", "sessions")
    enriched = wh.write(funnel.enrich_sessions(staged), "intermediate", "enriched_sessions")
    return Layers(
        raw=raw,
        staged=staged,
        sessions=sessions,
        mart=wh.write(funnel.mart_of_sessions(enriched), "marts", "funnel_mart"),
        experiment=wh.write(experiment.mart_of_sessions(enriched), "marts", "experiment_mart"),
        purchases=wh.write(distributions.purchases_of_sessions(enriched), "intermediate", "purchasing_sessions"),
        daily_aov=wh.write(commerce.daily_aov(raw), "reports", "daily_aov"),
        prices=wh.write(commerce.viewed_item_prices(raw), "intermediate", "viewed_item_prices"),
        pairs=wh.write(traffic.top_source_medium(sessions), "reports", "top_source_medium"),
    )


def run_eda_report(spark: SparkSession, raw: DataFrame, wh: Warehouse) -> DataFrame:
    """Write every report and return an index of (report_name, rows, path)."""
    layers = build_layers(raw, wh)
    index = []
    for name, make in REPORTS.items():
        path = wh.path("reports", name)
        if name not in ("daily_aov", "top_source_medium"):
            stored = wh.write(make(layers), "reports", name)
        else:
            stored = wh.read(spark, "reports", name)
        index.append((name, stored.count(), path))
    return spark.createDataFrame(index, REPORT_INDEX_SCHEMA)
