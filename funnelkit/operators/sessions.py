"""Session rollups of the staged hits.

Sessions are given by the export (``ga_session_id``), not inferred.  The
session table and the funnel flags share the key (user, session), so both are
columns of one grouped aggregate, :func:`session_facts`; each public operator
selects its columns from it and Catalyst prunes the aggregates it does not
need.  The aggregate runs with map-side partial aggregation, so even a session
holding a large share of all hits reaches the shuffle as one partial row per
map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.columns import elapsed_seconds
from funnelkit.operators.staging import in_session_events
from funnelkit.schemas import FUNNEL_STEPS, SESSION_ATTRIBUTES, SESSION_KEY

SESSION_COLUMNS = [
    "user_pseudo_id",
    "session_id",
    "session_start_at",
    "session_end_at",
    "session_duration_seconds",
    "pageviews",
    "is_engaged",
    *SESSION_ATTRIBUTES,
]


def flag_columns(steps: Sequence[str] = FUNNEL_STEPS) -> list[str]:
    return [f"reached_{s}" for s in steps]


def funnel_flag_columns(steps: Sequence[str] = FUNNEL_STEPS) -> list[str]:
    return ["user_pseudo_id", "session_id", *flag_columns(steps), "revenue_usd", "transaction_id"]


def _any(cond: Column) -> Column:
    return F.max(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def session_facts(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """One row per (user_pseudo_id, session_id) with session attributes and funnel flags.

    Only hits with a session id take part; a NULL user forms its own group per
    session id.  Timing is the least and greatest hit time; the duration is the
    elapsed time truncated to whole seconds.  Each attribute is independently
    the greatest non-NULL value in binary order, so two attributes may come
    from different hits.  A step flag is 1 when any hit has exactly that name;
    steps are neither ordered nor dependent.  Revenue is the largest purchase
    revenue of the session (not the sum) and the transaction id is the greatest
    purchase id, chosen independently of the revenue.
    """
    name = F.col("event_name")
    is_purchase = name == F.lit("purchase")
    aggs = [
        F.min("event_timestamp").alias("session_start_at"),
        F.max("event_timestamp").alias("session_end_at"),
        F.count_if(name == F.lit("page_view")).alias("pageviews"),
        _any(F.col("session_engaged") == F.lit("1")).alias("is_engaged"),
        *[F.max(a).alias(a) for a in SESSION_ATTRIBUTES],
        *[_any(name == F.lit(s)).alias(f"reached_{s}") for s in steps],
        F.max(F.when(is_purchase, F.col("revenue_usd"))).alias("revenue_usd"),
        F.max(F.when(is_purchase, F.col("transaction_id"))).alias("transaction_id"),
    ]
    facts = in_session_events(events).groupBy(*SESSION_KEY).agg(*aggs)
    return facts.withColumn("session_duration_seconds", elapsed_seconds("session_start_at", "session_end_at"))


def build_sessions(events: DataFrame) -> DataFrame:
    """The session table: timing, pageviews, engagement and resolved attributes per session."""
    return session_facts(events).select(*SESSION_COLUMNS)


def funnel_flags(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Per session, a 0/1 ``reached_<step>`` per funnel step plus largest purchase revenue and an id.

    Needs only ``user_pseudo_id``, ``session_id``, ``event_name``,
    ``revenue_usd`` and ``transaction_id``.
    """
    name = F.col("event_name")
    is_purchase = name == F.lit("purchase")
    return (
        in_session_events(events)
        .groupBy(*SESSION_KEY)
        .agg(
            *[_any(name == F.lit(s)).alias(f"reached_{s}") for s in steps],
            F.max(F.when(is_purchase, F.col("revenue_usd"))).alias("revenue_usd"),
            F.max(F.when(is_purchase, F.col("transaction_id"))).alias("transaction_id"),
        )
    )


def session_attribute_conflicts(events: DataFrame, attributes: Sequence[str] = SESSION_ATTRIBUTES) -> DataFrame:
    """Sessions whose hits disagree on an attribute, with the value the session table keeps.

    Unpivots each hit to one (session, attribute, value) row per non-NULL
    attribute, removes repeated values (a distinct with map-side partial
    aggregation, so a map task ships each value of a session once), then
    counts values and takes the greatest per (session, attribute).  Unlike
    several exact distinct counts in one aggregate, this needs no row
    expansion per counted column and holds no per-session value sets, so a
    session with a large share of all hits stays cheap.
    """
    stacked = F.explode(
        F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes])
    ).alias("c")
    values = (
        in_session_events(events)
        .select(*SESSION_KEY, stacked)
        .select(*SESSION_KEY, "c.attribute", "c.value")
        .where(F.col("value").isNotNull())
        .distinct()
    )
    return (
        values.groupBy(*SESSION_KEY, "attribute")
        .agg(F.count(F.lit(1)).alias("distinct_values"), F.max("value").alias("chosen_value"))
        .where(F.col("distinct_values") > 1)
        .select(*SESSION_KEY, "attribute", "distinct_values", "chosen_value")
    )


def _duck_flag(step: str) -> str:
    return f"CAST(max(CASE WHEN event_name = '{step}' THEN 1 ELSE 0 END) AS BIGINT) AS reached_{step}"


# DuckDB body of the session table over ``stage_events``.
SESSIONS_BODY_SQL = (
    "SELECT user_pseudo_id, session_id, min(event_timestamp) AS session_start_at, "
    "max(event_timestamp) AS session_end_at, "
    "CAST((epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp))) // 1000000 AS BIGINT) AS session_duration_seconds, "
    "count(*) FILTER (WHERE event_name = 'page_view') AS pageviews, "
    "CAST(max(CASE WHEN session_engaged = '1' THEN 1 ELSE 0 END) AS BIGINT) AS is_engaged, "
    + ", ".join(f"max({a}) AS {a}" for a in SESSION_ATTRIBUTES)
    + " FROM stage_events WHERE session_id IS NOT NULL GROUP BY user_pseudo_id, session_id"
)

# DuckDB body of the funnel flags over ``stage_events``.
FUNNEL_FLAGS_BODY_SQL = (
    "SELECT user_pseudo_id, session_id, "
    + ", ".join(_duck_flag(s) for s in FUNNEL_STEPS)
    + ", max(CASE WHEN event_name = 'purchase' THEN revenue_usd END) AS revenue_usd"
    ", max(CASE WHEN event_name = 'purchase' THEN transaction_id END) AS transaction_id"
    " FROM stage_events WHERE session_id IS NOT NULL GROUP BY user_pseudo_id, session_id"
)



def _with_layers(select: str) -> str:
    from funnelkit.operators.staging import STAGED_EVENTS_CTE

    return (
        f"WITH {STAGED_EVENTS_CTE}, sessions AS ({SESSIONS_BODY_SQL}), "
        f"funnel_flags AS ({FUNNEL_FLAGS_BODY_SQL}) {select}"
    )


# DuckDB: the session table.
SESSIONS_SQL = _with_layers("SELECT * FROM sessions")

# DuckDB: the funnel flags.
FUNNEL_FLAGS_SQL = _with_layers("SELECT * FROM funnel_flags")

# DuckDB: sessions whose hits disagree on an attribute, with the value kept.
ATTRIBUTE_CONFLICTS_SQL = _with_layers(
    " UNION ALL ".join(
        f"SELECT user_pseudo_id, session_id, '{a}' AS attribute, count(DISTINCT {a}) AS distinct_values, "
        f"max({a}) AS chosen_value FROM stage_events WHERE session_id IS NOT NULL "
        f"GROUP BY user_pseudo_id, session_id HAVING count(DISTINCT {a}) > 1"
        for a in SESSION_ATTRIBUTES
    )
)
