"""Runnable jobs: each takes a Spark session and the folder holding the export tables.

The folder holds ``web_events.parquet`` (daily export), ``intraday_events.parquet``
(intraday export) and ``event_export_lines.parquet`` (CSV export lines); a
table may also be a folder of Parquet files.  Jobs that store a layer write it
to the warehouse folder (``funnelkit.warehouse``, else a folder under
``spark.checkpoint.dir`` that belongs to the input) and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelkit.operators import (
    acquisition,
    carts,
    channels,
    clustered,
    commerce,
    distributions,
    eligibility,
    experiment,
    funnel,
    orders,
    pages,
    profile,
    propensity,
    quality,
    retention,
    revenue_test,
    sessions,
    traffic,
)
from funnelkit.operators.assignment import assign_groups, distinct_users
from funnelkit.operators.staging import param_lookup_audit as audit_params
from funnelkit.operators.staging import stage_events as flatten_stage
from funnelkit.plans.layers import build_layer
from funnelkit.sources import export_lines
from funnelkit.sources.events import scan_event_shards
from funnelkit.sources.tables import Warehouse


def _utc(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_events(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    _utc(spark)
    return scan_event_shards(spark, table_path(data_dir, "web_events"), start, end)


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging layer computed from the daily export (lazy; not stored)."""
    return flatten_stage(raw_events(spark, data_dir))


# ---- stored layers -------------------------------------------------------


def stage_events(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Flatten the daily export (optionally a shard range) and store the staging table."""
    wh = Warehouse.for_input(spark, data_dir)
    return build_layer(wh, "staging_events", flatten_stage(raw_events(spark, data_dir, start, end))).table


def build_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the session table and run its not-NULL checks."""
    wh = Warehouse.for_input(spark, data_dir)
    return build_layer(wh, "sessions", sessions.build_sessions(staged(spark, data_dir))).table


def build_funnel_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the per-session funnel flags and run their not-NULL checks."""
    wh = Warehouse.for_input(spark, data_dir)
    return build_layer(wh, "funnel_flags", sessions.funnel_flags(staged(spark, data_dir))).table


def assign_test_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the A/A assignment of every user and run its uniqueness, not-NULL and value checks."""
    wh = Warehouse.for_input(spark, data_dir)
    return build_layer(wh, "test_groups", assign_groups(distinct_users(staged(spark, data_dir)))).table


def build_funnel_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the funnel mart per arm and device and run its checks."""
    wh = Warehouse.for_input(spark, data_dir)
    return build_layer(wh, "funnel_mart", funnel.build_funnel_mart(staged(spark, data_dir))).table


def build_experiment_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the one-row A/A readout."""
    wh = Warehouse.for_input(spark, data_dir)
    return build_layer(wh, "experiment_mart", experiment.build_experiment_mart(staged(spark, data_dir))).table


def enriched_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the session-level table of flags, arm, device, acquisition and country."""
    wh = Warehouse.for_input(spark, data_dir)
    return build_layer(wh, "enriched_sessions", funnel.enrich_sessions(staged(spark, data_dir)), []).table


# ---- checks ---------------------------------------------------------------


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged hits without a user id."""
    return quality.check_not_null(staged(spark, data_dir), "user_pseudo_id")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids that occur more than once in the assignment."""
    return quality.check_unique(assign_groups(distinct_users(staged(spark, data_dir))), "user_pseudo_id")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device categories of staged hits outside desktop, mobile and tablet."""
    return quality.check_accepted_values(staged(spark, data_dir), "device_category", quality.DEVICE_CATEGORIES)


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel mart rows with more purchases than checkouts."""
    return quality.check_expression(funnel.build_funnel_mart(staged(spark, data_dir)), "n_purchase <= n_begin_checkout")


# ---- profiles -------------------------------------------------------------


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.dataset_overview(staged(spark, data_dir))


def approx_dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_dataset_overview(staged(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_profile(staged(spark, data_dir))


def daily_event_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.daily_event_volume(staged(spark, data_dir))


def daily_sessions_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.daily_sessions_purchases(staged(spark, data_dir))


def events_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.events_by_weekday(staged(spark, data_dir))


def events_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.events_by_hour(staged(spark, data_dir))


def sessions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.sessions_per_user(staged(spark, data_dir))


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.build_sessions(staged(spark, data_dir))


def time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchasing sessions per whole minute from session start to the first purchase (60+ in one bucket)."""
    return profile.time_to_purchase_histogram(staged(spark, data_dir))


def session_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.session_duration_histogram(_sessions(spark, data_dir))


def pageview_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.pageview_histogram(_sessions(spark, data_dir))


def engagement_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.engagement_rate(_sessions(spark, data_dir))


def sessions_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.sessions_by_device(_sessions(spark, data_dir))


def preview_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.preview_events(staged(spark, data_dir))


def top_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_events(staged(spark, data_dir))


def session_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_attribute_conflicts(staged(spark, data_dir))


# ---- traffic --------------------------------------------------------------


def top_source_medium(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.top_source_medium(_sessions(spark, data_dir))


def top_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.top_sources(traffic.top_source_medium(_sessions(spark, data_dir)))


def medium_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.medium_breakdown(traffic.top_source_medium(_sessions(spark, data_dir)))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.top_countries(_sessions(spark, data_dir))


# ---- funnel reports -------------------------------------------------------


def _mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.build_funnel_mart(staged(spark, data_dir))


def conversion_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.conversion_by_device(_mart(spark, data_dir))


def mean_rates_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.mean_rates_by_device(_mart(spark, data_dir))


def funnel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_totals(_mart(spark, data_dir))


def funnel_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_dropoff(funnel.funnel_totals(_mart(spark, data_dir)))


def funnel_by_source_medium(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_by_source_medium(staged(spark, data_dir))


def funnel_by_session_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel counts and conversion for new, returning and unknown sessions."""
    return funnel.funnel_by_session_number(staged(spark, data_dir))


def funnel_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_by_country(staged(spark, data_dir))


def daily_funnel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.daily_funnel_trend(staged(spark, data_dir))


# ---- experiment -----------------------------------------------------------


def _experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.build_experiment_mart(staged(spark, data_dir))


def ztest_p_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.ztest_p_value(_experiment(spark, data_dir))


def conversion_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.conversion_intervals(_experiment(spark, data_dir))


def experiment_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.experiment_group_stats(staged(spark, data_dir))


def experiment_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.experiment_by_device(staged(spark, data_dir))


def experiment_by_source_medium(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session-level A/A comparison inside each acquisition source and medium pair."""
    return experiment.experiment_by_source_medium(staged(spark, data_dir))


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arm, the share of purchasing users who purchased in more than one session."""
    return experiment.repeat_purchase_rate(staged(spark, data_dir))


def user_level_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.user_level_experiment(staged(spark, data_dir))


def sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test that users and sessions split 50/50 between the arms."""
    return experiment.sample_ratio_check(staged(spark, data_dir))


def experiment_cumulative_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.experiment_cumulative_daily(staged(spark, data_dir))


def purchasing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.purchasing_sessions(staged(spark, data_dir))


def revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.revenue_summary(distributions.purchasing_sessions(staged(spark, data_dir)))


def revenue_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.revenue_density(distributions.purchasing_sessions(staged(spark, data_dir)))


def experiment_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session-level A/A comparison inside each session country."""
    return experiment.experiment_by_country(staged(spark, data_dir))


def _flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.funnel_flags(staged(spark, data_dir))


def clustered_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session conversion per arm with an error that allows for several sessions per user."""
    return clustered.clustered_experiment(_flags(spark, data_dir))


def repeated_aa_tests(spark: SparkSession, data_dir: str, splits: int = 200) -> DataFrame:
    """The A/A test over many splits of the users; the share of false differences per level is stored beside it."""
    wh = Warehouse.for_input(spark, data_dir)
    tests = wh.write(clustered.repeated_aa_tests(_flags(spark, data_dir), splits).coalesce(1), "marts", "repeated_aa_tests")
    wh.write(clustered.false_positive_shares(tests).coalesce(1), "marts", "false_positive_shares")
    return tests


def revenue_distribution_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether revenue per purchasing session is distributed alike in both arms."""
    return revenue_test.revenue_distribution_test(distributions.purchasing_sessions(staged(spark, data_dir)))


def experiment_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store which sessions an experiment may use, and the A/A readout over these alone."""
    wh = Warehouse.for_input(spark, data_dir)
    events, notices = staged(spark, data_dir), spark.read.parquet(table_path(data_dir, "traffic_notices"))
    eligible = wh.write(eligibility.session_eligibility(events, notices), "intermediate", "session_eligibility")
    readout = experiment.mart_of_sessions(eligibility.eligible_sessions(funnel.enrich_sessions(events), eligible))
    wh.write(readout, "marts", "eligible_experiment_mart")
    return eligible


# ---- acquisition, orders, pages ---------------------------------------------


def session_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the source, medium and campaign that brought each session."""
    wh = Warehouse.for_input(spark, data_dir)
    return wh.write(acquisition.session_acquisition(raw_events(spark, data_dir)), "intermediate", "session_acquisition")


def build_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one row per order, and apart from them the purchase hits that identify none."""
    wh = Warehouse.for_input(spark, data_dir)
    raw = raw_events(spark, data_dir)
    wh.write(orders.unidentified_purchases(raw), "intermediate", "unidentified_purchases")
    return wh.write(orders.build_orders(raw), "intermediate", "orders")


def attribute_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each order with the last non-direct session of its user up to the purchase."""
    wh = Warehouse.for_input(spark, data_dir)
    raw = raw_events(spark, data_dir)
    credited = orders.attribute_orders(orders.build_orders(raw), acquisition.session_sources(raw))
    return wh.write(credited, "marts", "attributed_orders")


def data_driven_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases shared among channels, by how many would be lost without each."""
    wh = Warehouse.for_input(spark, data_dir)
    sources = wh.write(acquisition.session_sources(raw_events(spark, data_dir)), "intermediate", "session_sources")
    return channels.attribute_channels(sources)


def page_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, how many sessions enter and leave there, and leave without having viewed a product."""
    wh = Warehouse.for_input(spark, data_dir)
    return pages.page_exits(wh.write(pages.session_pages(staged(spark, data_dir)), "intermediate", "session_pages"))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by the week they were first seen in, and how many return in each later week."""
    return retention.weekly_retention(_sessions(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that users put in the cart and have not bought since."""
    return carts.abandoned_carts(raw_events(spark, data_dir))


def purchase_propensity(spark: SparkSession, data_dir: str, cutoff: str = "2026-04-24") -> DataFrame:
    """How likely each recently active user is to purchase within seven days of the cutoff."""
    return propensity.purchase_propensity(raw_events(spark, data_dir), cutoff)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products in the same order, with their lift over chance."""
    wh = Warehouse.for_input(spark, data_dir)
    return carts.bought_together(wh.write(carts.order_products(raw_events(spark, data_dir)), "intermediate", "order_products"))


# ---- commerce -------------------------------------------------------------


def item_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return commerce.item_lines(raw_events(spark, data_dir), "purchase")


def viewed_item_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return commerce.viewed_item_prices(raw_events(spark, data_dir))


def price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.price_distribution(commerce.viewed_item_prices(raw_events(spark, data_dir)))


def approx_price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.approx_price_distribution(commerce.viewed_item_prices(raw_events(spark, data_dir)))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return commerce.category_revenue(raw_events(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return commerce.top_products(raw_events(spark, data_dir))


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return commerce.product_funnel(raw_events(spark, data_dir))


def daily_aov(spark: SparkSession, data_dir: str) -> DataFrame:
    return commerce.daily_aov(raw_events(spark, data_dir))


def period_aov(spark: SparkSession, data_dir: str) -> DataFrame:
    return commerce.period_aov(commerce.daily_aov(raw_events(spark, data_dir)))


def rolling_aov(spark: SparkSession, data_dir: str) -> DataFrame:
    return commerce.rolling_aov(commerce.daily_aov(raw_events(spark, data_dir)))


def param_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the six staged parameters are stored in the raw hits."""
    return audit_params(raw_events(spark, data_dir))


# ---- CSV exports ------------------------------------------------------------


def export_lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "event_export_lines"))


def load_event_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV export lines; store typed rows and quarantined lines; return the rows."""
    _utc(spark)
    wh = Warehouse.for_input(spark, data_dir)
    parsed = wh.write(export_lines.parse_export_lines(export_lines_table(spark, data_dir)), "staging", "export_parse")
    wh.write(export_lines.quarantined_lines(parsed), "staging", "export_quarantine")
    return wh.write(export_lines.parsed_rows(parsed), "staging", "export_events")


def export_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file line counts, parse outcomes and header check."""
    _utc(spark)
    return export_lines.export_file_summary(export_lines_table(spark, data_dir))


# ---- multi-step plans -------------------------------------------------------


def restage_shard_range(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Stage the daily export into a date-partitioned table, then rebuild shards ``start``..``end``.

    Without a range, every shard date present in the export is rebuilt.
    """
    from funnelkit.plans.shards import StagedTable, restage_shard_range as restage

    wh = Warehouse.for_input(spark, data_dir)
    raw = raw_events(spark, data_dir)
    table = StagedTable(spark, wh.path("staging", "staged_events"))
    if start is None or end is None:
        bounds = raw.agg({"event_date": "min"}).collect()[0][0], raw.agg({"event_date": "max"}).collect()[0][0]
        start, end = start or bounds[0], end or bounds[1]
    if start is None:
        return table.read()
    return restage(table, raw, start, end)


def merge_intraday_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily and intraday shards into the date-partitioned staged table; unchanged dates are not written again."""
    from funnelkit.plans.shards import StagedTable, input_versions, merge_intraday_shards as merge

    wh = Warehouse.for_input(spark, data_dir)
    table = StagedTable(spark, wh.path("staging", "merged_events"))
    intraday = scan_event_shards(spark, table_path(data_dir, "intraday_events"))
    versions = input_versions(spark, table_path(data_dir, "web_events"), table_path(data_dir, "intraday_events"))
    return merge(table, raw_events(spark, data_dir), intraday, versions)


def refresh_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the derived layers up to date with the intraday shards; returns the sessions that changed."""
    from funnelkit.plans.refresh import RefreshedLayers
    from funnelkit.sources.events import export_version

    version = export_version(spark, table_path(data_dir, "web_events"))
    layers = RefreshedLayers(Warehouse.for_input(spark, data_dir), raw_events(spark, data_dir), version)
    return layers.refresh(scan_event_shards(spark, table_path(data_dir, "intraday_events")))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen declared checks over the staged table and the layers built from it."""
    from funnelkit.operators.assignment import assign_groups as groups_of
    from funnelkit.plans.build import layer_quality_report

    wh = Warehouse.for_input(spark, data_dir)
    stage = wh.write(staged(spark, data_dir), "staging", "staging_events")
    tables = {
        "staging_events": stage,
        "sessions": wh.write(sessions.build_sessions(stage), "intermediate", "sessions"),
        "funnel_flags": wh.write(sessions.funnel_flags(stage), "intermediate", "funnel_flags"),
        "test_groups": wh.write(groups_of(distinct_users(stage)), "intermediate", "test_groups"),
    }
    mart = funnel.funnel_mart_from_layers(tables["funnel_flags"], tables["test_groups"], tables["sessions"])
    tables["funnel_mart"] = wh.write(mart, "marts", "funnel_mart")
    return layer_quality_report(tables)


def run_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test every layer in order; returns one row per model and test."""
    from funnelkit.plans.build import build_report, run_full_build as build

    result = build(raw_events(spark, data_dir), Warehouse.for_input(spark, data_dir))
    return build_report(spark, result)


# ---- streaming ------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    wh = Warehouse.for_input(spark, data_dir)
    return wh.path("streams", f"{name}_checkpoint"), wh.path("streams", name)


def streaming_daily_event_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running hits per shard date from the daily export read as a stream."""
    from funnelkit.streaming import jobs as streams
    from funnelkit.streaming.sinks import BatchLog
    from funnelkit.streaming.sources import stream_events

    _utc(spark)
    checkpoint, out = _stream_dirs(spark, data_dir, "daily_event_volume")
    sink = BatchLog(spark, out)
    streams.run_daily_volume(stream_events(spark, table_path(data_dir, "web_events")), sink, checkpoint)
    return streams.daily_volume_table(sink)


def streaming_session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session table maintained from hits read as a stream."""
    from funnelkit.streaming import jobs as streams
    from funnelkit.streaming.sinks import BatchLog
    from funnelkit.streaming.sources import stream_events

    _utc(spark)
    checkpoint, out = _stream_dirs(spark, data_dir, "sessions")
    sink = BatchLog(spark, out)
    streams.run_session_rollup(stream_events(spark, table_path(data_dir, "web_events")), sink, checkpoint)
    return streams.sessions_table(sink)


def streaming_funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel step counts per arm and device maintained from hits read as a stream."""
    from funnelkit.streaming import jobs as streams
    from funnelkit.streaming.sinks import BatchLog
    from funnelkit.streaming.sources import stream_events

    _utc(spark)
    checkpoint, out = _stream_dirs(spark, data_dir, "funnel_counts")
    sink = BatchLog(spark, out)
    streams.run_funnel_counts(stream_events(spark, table_path(data_dir, "web_events")), sink, checkpoint)
    return streams.funnel_counts_table(sink)


def stream_intraday_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily export staged, intraday files streamed in; returns the staged table."""
    from funnelkit.streaming import jobs as streams
    from funnelkit.streaming.sources import stream_events

    _utc(spark)
    checkpoint, out = _stream_dirs(spark, data_dir, "intraday_staged")
    table = streams.IntradayStagedTable(spark, out)
    table.load_daily(raw_events(spark, data_dir))
    streams.run_intraday_ingest(stream_events(spark, table_path(data_dir, "intraday_events")), table, checkpoint)
    return table.read()


def run_eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every exploratory report from shared stored layers; returns the index of reports."""
    from funnelkit.plans.report import run_eda_report as report

    return report(spark, raw_events(spark, data_dir), Warehouse.for_input(spark, data_dir))
