"""Funnel marts and the reports read from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.columns import money_sum, round_half_away, safe_divide, utc_date
from funnelkit.operators.assignment import matched_arm
from funnelkit.operators.sessions import session_facts
from funnelkit.operators.staging import STAGED_EVENTS_CTE, in_session_events
from funnelkit.schemas import FUNNEL_STEPS, SESSION_KEY

MART_COLUMNS = [
    "aa_group",
    "device_category",
    "total_sessions",
    *[f"n_{s}" for s in FUNNEL_STEPS],
    "total_revenue_usd",
    "view_item_rate_pct",
    "add_to_cart_rate_pct",
    "begin_checkout_rate_pct",
    "purchase_rate_pct",
    "overall_conversion_rate_pct",
    "avg_order_value_usd",
    "revenue_per_session_usd",
]

ENRICHED_COLUMNS = [
    "user_pseudo_id",
    "session_id",
    "aa_group",
    "device_category",
    "traffic_source",
    "traffic_medium",
    "country",
    *[f"reached_{s}" for s in FUNNEL_STEPS],
    "revenue_usd",
    "transaction_id",
]


def enrich_sessions(events: DataFrame, hash: str = "farmhash64") -> DataFrame:
    """Funnel flags with the user's arm and the session's device, acquisition and country.

    Same result as joining the flags to the assignment on user and to the
    session table on (user, session) with left joins: the three tables come
    from the same hits, so the session attributes are columns of the same
    rollup and the arm is a function of the user id.  Rows of a NULL user
    match neither table and get NULL arm and attributes.  One shuffle, no join.
    """
    return enrich_facts(session_facts(events), hash)


def enrich_facts(facts: DataFrame, hash: str = "farmhash64") -> DataFrame:
    """:func:`enrich_sessions` of session facts that are there already."""
    known = F.col("user_pseudo_id").isNotNull()
    return facts.select(
        *SESSION_KEY,
        matched_arm("user_pseudo_id", hash).alias("aa_group"),
        *[F.when(known, F.col(c)).alias(c) for c in ("device_category", "traffic_source", "traffic_medium", "country")],
        *[f"reached_{s}" for s in FUNNEL_STEPS],
        "revenue_usd",
        "transaction_id",
    )


def enrich_funnel(flags: DataFrame, groups: DataFrame, sessions: DataFrame) -> DataFrame:
    """Join form of :func:`enrich_sessions` for stored layers or external assignments.

    Left join to the assignment on user, then to the sessions on (user,
    session).  Both join on keys that grow with the data, so no side is
    broadcast; adaptive execution splits skewed partitions.
    """
    s = sessions.select(*SESSION_KEY, "device_category", "traffic_source", "traffic_medium", "country")
    return (
        flags.join(groups.select("user_pseudo_id", "aa_group"), "user_pseudo_id", "left")
        .join(s, SESSION_KEY, "left")
        .select(*ENRICHED_COLUMNS)
    )


def funnel_counts(enriched: DataFrame, by: Sequence[str] = ("aa_group", "device_category")) -> DataFrame:
    """Per segment: sessions with a known user and session, summed step flags, total session revenue.

    Rows are unique per session, so counting rows with a non-NULL user equals
    the distinct count of (user, session) pairs.  Flags and revenue include
    rows of NULL users.  Revenue is summed exactly and rounded to 2 dp; a
    segment without purchase revenue has NULL, not 0.
    """
    return enriched.groupBy(*by).agg(
        F.count(F.col("user_pseudo_id")).alias("total_sessions"),
        *[F.sum(f"reached_{s}").cast("long").alias(f"n_{s}") for s in FUNNEL_STEPS],
        round_half_away(money_sum("revenue_usd"), 2).alias("total_revenue_usd"),
    )


def funnel_metrics(counts: DataFrame) -> DataFrame:
    """Step-over-step rates, overall conversion and order values, in percent and 2 dp.

    Each step rate divides by the previous step's count (the first by
    ``n_session_start``); overall conversion divides by all sessions.  Rates may
    exceed 100 because the funnel is unordered.  Order value and revenue per
    session divide the rounded revenue.  A zero denominator gives NULL.
    """

    def pct(num: str, den: str):
        return round_half_away(safe_divide(num, den) * F.lit(100.0), 2)

    return counts.select(
        *[c for c in counts.columns if c not in ("total_revenue_usd",)],
        "total_revenue_usd",
        pct("n_view_item", "n_session_start").alias("view_item_rate_pct"),
        pct("n_add_to_cart", "n_view_item").alias("add_to_cart_rate_pct"),
        pct("n_begin_checkout", "n_add_to_cart").alias("begin_checkout_rate_pct"),
        pct("n_purchase", "n_begin_checkout").alias("purchase_rate_pct"),
        pct("n_purchase", "total_sessions").alias("overall_conversion_rate_pct"),
        round_half_away(safe_divide("total_revenue_usd", "n_purchase"), 2).alias("avg_order_value_usd"),
        round_half_away(safe_divide("total_revenue_usd", "total_sessions"), 2).alias("revenue_per_session_usd"),
    )


def build_funnel_mart(events: DataFrame, hash: str = "farmhash64") -> DataFrame:
    """The funnel mart per (aa_group, device_category): counts, rates and revenue.

    Plan: staged hits -> one session rollup (shuffle on the session key) ->
    per-session arm -> segment aggregate (shuffle of partial rows only).
    """
    return mart_of_sessions(enrich_sessions(events, hash))


def mart_of_sessions(enriched: DataFrame) -> DataFrame:
    """The funnel mart computed from enriched sessions."""
    return funnel_metrics(funnel_counts(enriched)).select(*MART_COLUMNS)


def funnel_mart_from_layers(flags: DataFrame, groups: DataFrame, sessions: DataFrame) -> DataFrame:
    """The funnel mart computed from stored flags, assignment and session tables."""
    return funnel_metrics(funnel_counts(enrich_funnel(flags, groups, sessions))).select(*MART_COLUMNS)


def conversion_by_device(mart: DataFrame) -> DataFrame:
    """Sessions and purchases summed over arms per device, and their ratio in percent (unrounded)."""
    return mart.groupBy("device_category").agg(
        F.sum("total_sessions").cast("long").alias("sessions"),
        F.sum("n_purchase").cast("long").alias("purchases"),
    ).withColumn("conv_pct", safe_divide("purchases", "sessions") * F.lit(100.0))


RATE_COLUMNS = [
    "view_item_rate_pct",
    "add_to_cart_rate_pct",
    "begin_checkout_rate_pct",
    "purchase_rate_pct",
    "overall_conversion_rate_pct",
]


def mean_rates_by_device(mart: DataFrame) -> DataFrame:
    """Unweighted mean over arms of the mart's five rounded rates per device, skipping NULLs."""
    return mart.groupBy("device_category").agg(*[F.avg(c).alias(c) for c in RATE_COLUMNS])


def funnel_totals(mart: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Sessions per funnel step summed over all segments, as a percentage of the first step.

    The mart is first reduced to one row; the window that relates each step to
    the first runs over five rows only.
    """
    sums = mart.agg(*[F.sum(f"n_{s}").cast("long").alias(s) for s in steps])
    stacked = sums.select(
        F.posexplode(F.array(*[F.struct(F.lit(s).alias("step"), F.col(s).alias("sessions")) for s in steps]))
    ).select((F.col("pos") + 1).cast("long").alias("step_no"), "col.step", "col.sessions")
    first = F.first("sessions").over(Window.orderBy("step_no").rowsBetween(Window.unboundedPreceding, 0))
    return stacked.withColumn("pct_of_first", safe_divide(F.col("sessions"), first) * F.lit(100.0))


def funnel_dropoff(totals: DataFrame) -> DataFrame:
    """Share of sessions lost between adjacent steps, ``(a - b) / a * 100``; NULL when ``a`` is 0."""
    w = Window.orderBy("step_no")
    return (
        totals.select(
            "step_no",
            F.col("step").alias("from_step"),
            F.lead("step").over(w).alias("to_step"),
            F.col("sessions").alias("a"),
            F.lead("sessions").over(w).alias("b"),
        )
        .where(F.col("to_step").isNotNull())
        .select("from_step", "to_step", (safe_divide(F.col("a") - F.col("b"), "a") * F.lit(100.0)).alias("dropoff_pct"))
    )


def _segment_funnel(facts: DataFrame, dims: list) -> DataFrame:
    return facts.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("total_sessions"),
        *[F.sum(f"reached_{s}").cast("long").alias(f"n_{s}") for s in FUNNEL_STEPS],
    ).withColumn(
        "overall_conversion_rate_pct", round_half_away(safe_divide("n_purchase", "total_sessions") * F.lit(100.0), 2)
    )


def not_set(col: str) -> F.Column:
    """NULL and '' both become '(not set)'; any other text is kept exactly."""
    return F.when(F.col(col).isNull() | (F.col(col) == F.lit("")), F.lit("(not set)")).otherwise(F.col(col))


def funnel_by_source_medium(events: DataFrame) -> DataFrame:
    """Funnel step counts and overall conversion per session acquisition source and medium."""
    facts = session_facts(events).select(
        not_set("traffic_source").alias("source"), not_set("traffic_medium").alias("medium"), *[f"reached_{s}" for s in FUNNEL_STEPS]
    )
    return _segment_funnel(facts, ["source", "medium"])


def funnel_by_country(events: DataFrame) -> DataFrame:
    """Funnel step counts and overall conversion per session country (NULL, '' and '(not set)' kept apart)."""
    return _segment_funnel(session_facts(events), ["country"])


def visit_type(session_number: F.Column) -> F.Column:
    """'new' for a user's first session (number 1), 'returning' for later ones, else 'unknown'."""
    return (
        F.when(session_number == F.lit(1), F.lit("new"))
        .when(session_number > F.lit(1), F.lit("returning"))
        .otherwise(F.lit("unknown"))
    )


def funnel_by_session_number(events: DataFrame) -> DataFrame:
    """Funnel step counts and overall conversion for new, returning and unknown sessions.

    A session's number is the smallest ``session_number`` on its hits (the
    export repeats it on every hit of the session); a session without one is
    'unknown'.  One grouped aggregate per session with map-side partial
    aggregation, then a segment aggregate over three values.
    """
    name = F.col("event_name")
    facts = (
        in_session_events(events)
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("session_number").alias("_number"),
            *[
                F.max(F.when(name == F.lit(s), F.lit(1)).otherwise(F.lit(0))).cast("long").alias(f"reached_{s}")
                for s in FUNNEL_STEPS
            ],
        )
        .select(visit_type(F.col("_number")).alias("visit_type"), *[f"reached_{s}" for s in FUNNEL_STEPS])
    )
    return _segment_funnel(facts, ["visit_type"])


def daily_funnel_trend(events: DataFrame) -> DataFrame:
    """Funnel step counts and overall conversion per UTC date on which sessions started."""
    facts = session_facts(events).withColumn("date", utc_date("session_start_at"))
    return _segment_funnel(facts, ["date"])


def _layers_sql(select: str) -> str:
    from funnelkit.operators.sessions import _with_layers

    return _with_layers(select)


_STEP_SUMS = ", ".join(f"CAST(sum(f.reached_{s}) AS BIGINT) AS n_{s}" for s in FUNNEL_STEPS)
_MATCHED = "FROM funnel_flags f LEFT JOIN sessions s ON f.user_pseudo_id IS NOT DISTINCT FROM s.user_pseudo_id AND f.session_id = s.session_id"
_OVERALL = "round(100.0::DOUBLE * sum(f.reached_purchase) / nullif(count(*), 0), 2) AS overall_conversion_rate_pct"

# DuckDB: funnel counts and conversion per session source and medium.
FUNNEL_BY_SOURCE_MEDIUM_SQL = _layers_sql(
    "SELECT CASE WHEN s.traffic_source IS NULL OR s.traffic_source = '' THEN '(not set)' ELSE s.traffic_source END AS source, "
    "CASE WHEN s.traffic_medium IS NULL OR s.traffic_medium = '' THEN '(not set)' ELSE s.traffic_medium END AS medium, "
    f"count(*) AS total_sessions, {_STEP_SUMS}, {_OVERALL} {_MATCHED} GROUP BY 1, 2"
)

# DuckDB: funnel counts and conversion per session country.
FUNNEL_BY_COUNTRY_SQL = _layers_sql(
    f"SELECT s.country AS country, count(*) AS total_sessions, {_STEP_SUMS}, {_OVERALL} {_MATCHED} GROUP BY 1"
)

# DuckDB: funnel counts and conversion per UTC session start date.
DAILY_FUNNEL_TREND_SQL = _layers_sql(
    f"SELECT CAST(s.session_start_at AS DATE) AS date, count(*) AS total_sessions, {_STEP_SUMS}, {_OVERALL} {_MATCHED} GROUP BY 1"
)

# DuckDB: sessions per funnel step over all segments.
FUNNEL_TOTALS_SQL = _layers_sql(
    "SELECT step_no, step, sessions, 100.0::DOUBLE * sessions / nullif(first_value(sessions) OVER (ORDER BY step_no), 0) AS pct_of_first "
    "FROM (" + " UNION ALL ".join(
        f"SELECT {i + 1}::BIGINT AS step_no, '{s}' AS step, CAST(sum(reached_{s}) AS BIGINT) AS sessions FROM funnel_flags"
        for i, s in enumerate(FUNNEL_STEPS)
    ) + ")"
)

# DuckDB: share of sessions lost between adjacent steps.
FUNNEL_DROPOFF_SQL = _layers_sql(
    "SELECT from_step, to_step, 100.0::DOUBLE * (a - b) / nullif(a, 0) AS dropoff_pct FROM ("
    "SELECT step AS from_step, lead(step) OVER (ORDER BY step_no) AS to_step, sessions AS a, "
    "lead(sessions) OVER (ORDER BY step_no) AS b FROM ("
    + " UNION ALL ".join(
        f"SELECT {i + 1} AS step_no, '{s}' AS step, CAST(sum(reached_{s}) AS BIGINT) AS sessions FROM funnel_flags"
        for i, s in enumerate(FUNNEL_STEPS)
    )
    + ")) WHERE to_step IS NOT NULL"
)

# DuckDB: sessions and purchases per device over both arms.
CONVERSION_BY_DEVICE_SQL = _layers_sql(
    "SELECT CASE WHEN f.user_pseudo_id IS NULL THEN NULL ELSE s.device_category END AS device_category, "
    "count(f.user_pseudo_id) AS sessions, CAST(sum(f.reached_purchase) AS BIGINT) AS purchases, "
    "100.0::DOUBLE * sum(f.reached_purchase) / nullif(count(f.user_pseudo_id), 0) AS conv_pct "
    f"{_MATCHED} GROUP BY 1"
)


def _arm_sql(select: str) -> str:
    from funnelkit.operators.assignment import with_assignment

    return with_assignment(select)


_MART_BODY = (
    "SELECT aa_group, device_category, total_sessions, n_session_start, n_view_item, n_add_to_cart, n_begin_checkout, "
    "n_purchase, total_revenue_usd, "
    "round(100.0::DOUBLE * n_view_item / nullif(n_session_start, 0), 2) AS view_item_rate_pct, "
    "round(100.0::DOUBLE * n_add_to_cart / nullif(n_view_item, 0), 2) AS add_to_cart_rate_pct, "
    "round(100.0::DOUBLE * n_begin_checkout / nullif(n_add_to_cart, 0), 2) AS begin_checkout_rate_pct, "
    "round(100.0::DOUBLE * n_purchase / nullif(n_begin_checkout, 0), 2) AS purchase_rate_pct, "
    "round(100.0::DOUBLE * n_purchase / nullif(total_sessions, 0), 2) AS overall_conversion_rate_pct, "
    "round(total_revenue_usd / nullif(n_purchase, 0), 2) AS avg_order_value_usd, "
    "round(total_revenue_usd / nullif(total_sessions, 0), 2) AS revenue_per_session_usd FROM ("
    "SELECT aa_group, device_category, "
    "count(DISTINCT (user_pseudo_id, session_id)) FILTER (WHERE user_pseudo_id IS NOT NULL) AS total_sessions, "
    + ", ".join(f"CAST(sum(reached_{s}) AS BIGINT) AS n_{s}" for s in FUNNEL_STEPS)
    + ", round(sum(revenue_usd), 2) AS total_revenue_usd FROM enriched GROUP BY 1, 2)"
)

# DuckDB (needs farm_fingerprint): the funnel mart.
FUNNEL_MART_SQL = _arm_sql(_MART_BODY)

# DuckDB (needs farm_fingerprint): mart rows with more purchases than checkouts.
CHECK_EXPRESSION_SQL = _arm_sql(f"SELECT * FROM ({_MART_BODY}) WHERE NOT coalesce(n_purchase <= n_begin_checkout, true)")

# DuckDB (needs farm_fingerprint): mean of the mart's rounded rates per device.
MEAN_RATES_BY_DEVICE_SQL = _arm_sql(
    "SELECT device_category, "
    + ", ".join(f"avg({c}) AS {c}" for c in RATE_COLUMNS)
    + f" FROM ({_MART_BODY}) GROUP BY 1"
)

# DuckDB (needs farm_fingerprint): the session-level enriched table.
ENRICHED_SESSIONS_SQL = _arm_sql("SELECT * EXCLUDE (session_start_at) FROM enriched")

# DuckDB: funnel counts and conversion for new, returning and unknown sessions.
FUNNEL_BY_SESSION_NUMBER_SQL = (
    f"WITH {STAGED_EVENTS_CTE}, per_session AS (SELECT user_pseudo_id, session_id, min(session_number) AS sn, "
    + ", ".join(f"max(CASE WHEN event_name = '{s}' THEN 1 ELSE 0 END) AS reached_{s}" for s in FUNNEL_STEPS)
    + " FROM stage_events WHERE session_id IS NOT NULL GROUP BY 1, 2) "
    "SELECT CASE WHEN sn = 1 THEN 'new' WHEN sn > 1 THEN 'returning' ELSE 'unknown' END AS visit_type, "
    "count(*) AS total_sessions, "
    + ", ".join(f"CAST(sum(reached_{s}) AS BIGINT) AS n_{s}" for s in FUNNEL_STEPS)
    + ", round(100.0::DOUBLE * sum(reached_purchase) / nullif(count(*), 0), 2) AS overall_conversion_rate_pct "
    "FROM per_session GROUP BY 1"
)
