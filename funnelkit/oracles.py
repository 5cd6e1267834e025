"""DuckDB statements that state what a query returns, over views named after the tables.

Each statement lives beside its operator; this module only collects them by
query name.  ``ORACLE_SQL`` runs on plain DuckDB.  ``HASHED_SQL`` needs the
scalar function ``farm_fingerprint(text) -> BIGINT`` registered first (DuckDB
has no FarmHash), so it is kept apart.
"""

from __future__ import annotations

from funnelkit.operators import assignment, commerce, distributions, experiment, funnel, profile, sessions, staging, traffic

ORACLE_SQL: dict[str, str] = {
    "stage_events": staging.STAGED_EVENTS_SQL,
    "check_not_null": staging.NOT_NULL_USER_SQL,
    "param_lookup_audit": staging.PARAM_LOOKUP_AUDIT_SQL,
    "check_accepted_values": staging.UNACCEPTED_DEVICE_SQL,
    "check_unique": assignment.DUPLICATE_USERS_SQL,
    "build_sessions": sessions.SESSIONS_SQL,
    "build_funnel_flags": sessions.FUNNEL_FLAGS_SQL,
    "session_attribute_conflicts": sessions.ATTRIBUTE_CONFLICTS_SQL,
    "dataset_overview": profile.DATASET_OVERVIEW_SQL,
    "null_profile": profile.NULL_PROFILE_SQL,
    "daily_event_volume": profile.DAILY_EVENT_VOLUME_SQL,
    "daily_sessions_purchases": profile.DAILY_SESSIONS_PURCHASES_SQL,
    "events_by_weekday": profile.EVENTS_BY_WEEKDAY_SQL,
    "events_by_hour": profile.EVENTS_BY_HOUR_SQL,
    "sessions_per_user": profile.SESSIONS_PER_USER_SQL,
    "session_duration_histogram": profile.SESSION_DURATION_HISTOGRAM_SQL,
    "pageview_histogram": profile.PAGEVIEW_HISTOGRAM_SQL,
    "time_to_purchase": profile.TIME_TO_PURCHASE_SQL,
    "engagement_rate": profile.ENGAGEMENT_RATE_SQL,
    "sessions_by_device": profile.SESSIONS_BY_DEVICE_SQL,
    "top_events": profile.TOP_EVENTS_SQL,
    "top_source_medium": traffic.TOP_SOURCE_MEDIUM_SQL,
    "top_sources": traffic.TOP_SOURCES_SQL,
    "medium_breakdown": traffic.MEDIUM_BREAKDOWN_SQL,
    "top_countries": traffic.TOP_COUNTRIES_SQL,
    "funnel_by_source_medium": funnel.FUNNEL_BY_SOURCE_MEDIUM_SQL,
    "funnel_by_country": funnel.FUNNEL_BY_COUNTRY_SQL,
    "funnel_by_session_number": funnel.FUNNEL_BY_SESSION_NUMBER_SQL,
    "daily_funnel_trend": funnel.DAILY_FUNNEL_TREND_SQL,
    "funnel_totals": funnel.FUNNEL_TOTALS_SQL,
    "funnel_dropoff": funnel.FUNNEL_DROPOFF_SQL,
    "conversion_by_device": funnel.CONVERSION_BY_DEVICE_SQL,
    "item_lines": commerce.ITEM_LINES_SQL,
    "viewed_item_prices": commerce.VIEWED_ITEM_PRICES_SQL,
    "price_distribution": commerce.PRICE_DISTRIBUTION_SQL,
    "category_revenue": commerce.CATEGORY_REVENUE_SQL,
    "top_products": commerce.TOP_PRODUCTS_SQL,
    "product_funnel": commerce.PRODUCT_FUNNEL_SQL,
    "daily_aov": commerce.DAILY_AOV_SQL,
    "period_aov": commerce.PERIOD_AOV_SQL,
    "rolling_aov": commerce.ROLLING_AOV_SQL,
}

HASHED_SQL: dict[str, str] = {
    "assign_test_groups": assignment.TEST_GROUPS_SQL,
    "build_funnel_mart": funnel.FUNNEL_MART_SQL,
    "check_expression": funnel.CHECK_EXPRESSION_SQL,
    "mean_rates_by_device": funnel.MEAN_RATES_BY_DEVICE_SQL,
    "enriched_sessions": funnel.ENRICHED_SESSIONS_SQL,
    "build_experiment_mart": experiment.EXPERIMENT_MART_SQL,
    "experiment_group_stats": experiment.EXPERIMENT_GROUP_STATS_SQL,
    "experiment_by_device": experiment.EXPERIMENT_BY_DEVICE_SQL,
    "experiment_by_source_medium": experiment.EXPERIMENT_BY_SOURCE_MEDIUM_SQL,
    "user_level_experiment": experiment.USER_LEVEL_EXPERIMENT_SQL,
    "repeat_purchase_rate": experiment.REPEAT_PURCHASE_RATE_SQL,
    "experiment_cumulative_daily": experiment.EXPERIMENT_CUMULATIVE_DAILY_SQL,
    "sample_ratio_check": experiment.SAMPLE_RATIO_SQL,
    "conversion_intervals": experiment.CONVERSION_INTERVALS_SQL,
    "purchasing_sessions": distributions.PURCHASING_SESSIONS_SQL,
    "revenue_summary": distributions.REVENUE_SUMMARY_SQL,
}
