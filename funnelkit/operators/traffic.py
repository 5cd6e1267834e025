"""Acquisition and geography reports over the session table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.operators.funnel import not_set
from funnelkit.operators.staging import MISSING_LABELS, exclude_placeholders


def top_source_medium(sessions: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` (source, medium) pairs with most sessions; NULL and '' read as '(not set)'."""
    return (
        sessions.groupBy(not_set("traffic_source").alias("source"), not_set("traffic_medium").alias("medium"))
        .agg(F.count(F.lit(1)).alias("sessions"))
        .orderBy(F.desc("sessions"), "source", "medium")
        .limit(k)
    )


def top_sources(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Sessions per source summed over the given top pairs only (so the tail is undercounted)."""
    return (
        pairs.groupBy("source")
        .agg(F.sum("sessions").cast("long").alias("sessions"))
        .orderBy(F.desc("sessions"), "source")
        .limit(k)
    )


def medium_breakdown(pairs: DataFrame) -> DataFrame:
    """Sessions per medium summed over the given top pairs only."""
    return pairs.groupBy("medium").agg(F.sum("sessions").cast("long").alias("sessions")).orderBy(F.desc("sessions"), "medium")


def top_countries(sessions: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` countries with most sessions, without NULL, '' and '(not set)'; ties by name."""
    return (
        exclude_placeholders(sessions, "country", MISSING_LABELS)
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("sessions"))
        .orderBy(F.desc("sessions"), "country")
        .limit(k)
    )


def _sessions_sql(select: str) -> str:
    from funnelkit.operators.sessions import _with_layers

    return _with_layers(select)


_PAIRS = (
    "SELECT CASE WHEN traffic_source IS NULL OR traffic_source = '' THEN '(not set)' ELSE traffic_source END AS source, "
    "CASE WHEN traffic_medium IS NULL OR traffic_medium = '' THEN '(not set)' ELSE traffic_medium END AS medium, "
    "count(*) AS sessions FROM sessions GROUP BY 1, 2 ORDER BY sessions DESC, source, medium LIMIT 30"
)

# DuckDB: the thirty source and medium pairs with most sessions.
TOP_SOURCE_MEDIUM_SQL = _sessions_sql(_PAIRS)

# DuckDB: sessions per source over the top pairs, ten largest.
TOP_SOURCES_SQL = _sessions_sql(
    f"SELECT source, CAST(sum(sessions) AS BIGINT) AS sessions FROM ({_PAIRS}) GROUP BY source "
    "ORDER BY sessions DESC, source LIMIT 10"
)

# DuckDB: sessions per medium over the top pairs.
MEDIUM_BREAKDOWN_SQL = _sessions_sql(
    f"SELECT medium, CAST(sum(sessions) AS BIGINT) AS sessions FROM ({_PAIRS}) GROUP BY medium"
)

# DuckDB: the fifteen countries with most sessions.
TOP_COUNTRIES_SQL = _sessions_sql(
    "SELECT country, count(*) AS sessions FROM sessions WHERE country NOT IN ('', '(not set)') "
    "GROUP BY 1 ORDER BY sessions DESC, country LIMIT 15"
)
