"""A/A experiment readouts: per-arm statistics, pooled z-test, intervals and variants.

Sessions are the analysis unit in the session-level readouts although users
are what is randomised; sessions of one user are correlated, so those
z-scores can understate the variance.  :func:`user_level_experiment` tests
with the randomised unit instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.columns import money_sum, round_half_away, safe_divide, utc_date
from funnelkit.functions.stats import normal_two_sided_p, pooled_z
from funnelkit.operators.assignment import attach_groups, matched_arm
from funnelkit.operators.funnel import enrich_sessions, not_set
from funnelkit.operators.sessions import session_facts
from funnelkit.operators.staging import STAGED_EVENTS_SQL

ARM_PREFIX = {"control": "ctrl", "treatment": "test"}
STAT_COLUMNS = ["sessions", "conversions", "conversion_rate", "revenue_usd", "aov_usd"]

EXPERIMENT_COLUMNS = [
    "ctrl_sessions",
    "ctrl_conversions",
    "ctrl_conversion_rate_pct",
    "ctrl_revenue_usd",
    "ctrl_aov_usd",
    "test_sessions",
    "test_conversions",
    "test_conversion_rate_pct",
    "test_revenue_usd",
    "test_aov_usd",
    "absolute_lift_pct",
    "relative_lift_pct",
    "z_score",
    "is_significant_90",
    "is_significant_95",
    "is_significant_99",
]

# Two-sided critical values of the standard normal at 90%, 95% and 99%.
CRITICAL_Z = {"is_significant_90": 1.645, "is_significant_95": 1.960, "is_significant_99": 2.576}


def _known_session():
    return F.col("user_pseudo_id").isNotNull() & F.col("session_id").isNotNull()


def group_stats(labelled: DataFrame) -> DataFrame:
    """Per arm: sessions, converting sessions, unrounded rate, revenue (2 dp) and order value (2 dp).

    ``labelled`` has one row per session with ``aa_group``.  Sessions of a NULL
    user are not counted as sessions or conversions, but their revenue is
    summed, as a revenue total over the arm's rows.  Order value divides the
    unrounded revenue by conversions.
    """
    known = _known_session()
    stats = labelled.groupBy("aa_group").agg(
        F.count_if(known).alias("sessions"),
        F.count_if(known & (F.col("reached_purchase") == 1)).alias("conversions"),
        money_sum("revenue_usd").alias("_revenue"),
    )
    return stats.select(
        "aa_group",
        "sessions",
        "conversions",
        safe_divide("conversions", "sessions").alias("conversion_rate"),
        round_half_away("_revenue", 2).alias("revenue_usd"),
        round_half_away(safe_divide("_revenue", "conversions"), 2).alias("aov_usd"),
    )


def pivot_groups(stats: DataFrame, measures=STAT_COLUMNS) -> DataFrame:
    """Control and treatment statistics side by side in one row (``ctrl_*``, ``test_*``).

    A global aggregate, so the result has exactly one row even for empty input;
    a missing arm leaves its columns NULL and other arms are ignored.
    """
    cols = []
    for arm, prefix in ARM_PREFIX.items():
        for m in measures:
            cols.append(F.max(F.when(F.col("aa_group") == F.lit(arm), F.col(m))).alias(f"{prefix}_{m}"))
    return stats.agg(*cols)


def two_proportion_ztest(wide: DataFrame) -> DataFrame:
    """Add the pooled conversion rate and the unrounded pooled z of treatment against control.

    ``q = (x_c + x_t) / (n_c + n_t)`` and ``z = (p_t - p_c) / sqrt(q (1 - q) (1/n_c + 1/n_t))``,
    without continuity correction; a zero denominator gives NULL.
    """
    return wide.withColumns(
        {
            "pooled_rate": safe_divide(
                F.col("ctrl_conversions") + F.col("test_conversions"), F.col("ctrl_sessions") + F.col("test_sessions")
            ),
            "z_score": pooled_z("ctrl_conversions", "ctrl_sessions", "test_conversions", "test_sessions"),
        }
    )


def conversion_lift(wide: DataFrame) -> DataFrame:
    """Add the absolute lift in points (4 dp) and the relative lift in percent (2 dp)."""
    pc, pt = F.col("ctrl_conversion_rate"), F.col("test_conversion_rate")
    return wide.withColumns(
        {
            "absolute_lift_pct": round_half_away((pt - pc) * F.lit(100.0), 4),
            "relative_lift_pct": round_half_away(safe_divide(pt - pc, pc) * F.lit(100.0), 2),
        }
    )


def experiment_results(wide: DataFrame) -> DataFrame:
    """The one-row experiment mart from the pivoted statistics.

    Rates in percent to 4 dp, absolute lift in points to 4 dp, relative lift in
    percent to 2 dp, pooled z to 4 dp.  Significance flags compare the
    unrounded |z| with 1.645, 1.960 and 2.576; a NULL z gives NULL flags.
    """
    tested = conversion_lift(two_proportion_ztest(wide))
    pc, pt = F.col("ctrl_conversion_rate"), F.col("test_conversion_rate")
    out = tested.select(
        "ctrl_sessions",
        "ctrl_conversions",
        round_half_away(pc * F.lit(100.0), 4).alias("ctrl_conversion_rate_pct"),
        "ctrl_revenue_usd",
        "ctrl_aov_usd",
        "test_sessions",
        "test_conversions",
        round_half_away(pt * F.lit(100.0), 4).alias("test_conversion_rate_pct"),
        "test_revenue_usd",
        "test_aov_usd",
        "absolute_lift_pct",
        "relative_lift_pct",
        F.col("z_score").alias("_z"),
    )
    return out.select(
        *EXPERIMENT_COLUMNS[:12],
        round_half_away("_z", 4).alias("z_score"),
        *[(F.abs("_z") > F.lit(k)).alias(name) for name, k in CRITICAL_Z.items()],
    )


def build_experiment_mart(events: DataFrame, hash: str = "farmhash64") -> DataFrame:
    """One-row A/A readout from the staged hits (session rollup -> per-arm stats -> one row)."""
    return mart_of_sessions(enrich_sessions(events, hash))


def mart_of_sessions(labelled: DataFrame) -> DataFrame:
    """The experiment mart computed from sessions with their arm."""
    return experiment_results(pivot_groups(group_stats(labelled)))


def experiment_mart_from_layers(flags: DataFrame, groups: DataFrame) -> DataFrame:
    """The experiment mart from stored flags and an assignment table (left join on user)."""
    return mart_of_sessions(attach_groups(flags, groups))


def experiment_group_stats(events: DataFrame, hash: str = "farmhash64") -> DataFrame:
    """Long form of the per-arm statistics, one row per arm present (NULL arm for NULL users)."""
    return group_stats(enrich_sessions(events, hash))


def ztest_p_value(results: DataFrame) -> DataFrame:
    """Two-sided p-value of the stored (rounded) z-score and the 95% verdict on the same rounded z."""
    z = F.col("z_score")
    return results.select(z, normal_two_sided_p(z).alias("p_value"), (F.abs(z) > F.lit(1.96)).alias("is_significant_95"))


def conversion_intervals(results: DataFrame, z: float = 1.96) -> DataFrame:
    """95% Wald intervals of each arm's stored conversion rate, in percentage points, unclipped.

    ``half_width = 1.96 * sqrt(p (1 - p) / n) * 100`` with ``p`` the stored,
    rounded rate.  A missing arm or ``n = 0`` gives NULLs.
    """
    arms = F.array(
        *[
            F.struct(
                F.lit(arm).alias("aa_group"),
                F.col(f"{prefix}_conversion_rate_pct").alias("rate_pct"),
                F.col(f"{prefix}_sessions").alias("n"),
            )
            for arm, prefix in ARM_PREFIX.items()
        ]
    )
    rows = results.select(F.inline(arms))
    p = F.col("rate_pct") / F.lit(100.0)
    var = safe_divide(p * (F.lit(1.0) - p), "n")
    half = F.lit(z) * F.sqrt(var) * F.lit(100.0)
    return rows.select(
        "aa_group",
        "rate_pct",
        half.alias("half_width_pct"),
        (F.col("rate_pct") - half).alias("lower_pct"),
        (F.col("rate_pct") + half).alias("upper_pct"),
    )


def _arm_counts(df: DataFrame, unit_known, converted, by: list[str]) -> DataFrame:
    aggs = []
    for arm, prefix in ARM_PREFIX.items():
        in_arm = (F.col("aa_group") == F.lit(arm)) & unit_known
        aggs.append(F.count_if(in_arm).alias(f"{prefix}_n"))
        aggs.append(F.count_if(in_arm & converted).alias(f"{prefix}_x"))
    return df.groupBy(*by).agg(*aggs)


def _segment_comparison(labelled: DataFrame, dims: list) -> DataFrame:
    """Session-level A/A comparison within each segment of ``dims`` (unrounded)."""
    counts = _arm_counts(labelled, _known_session(), F.col("reached_purchase") == 1, dims)
    pc = safe_divide("ctrl_x", "ctrl_n")
    pt = safe_divide("test_x", "test_n")
    z = pooled_z("ctrl_x", "ctrl_n", "test_x", "test_n")
    return counts.select(
        *dims,
        F.col("ctrl_n").alias("ctrl_sessions"),
        F.col("ctrl_x").alias("ctrl_conversions"),
        F.col("test_n").alias("test_sessions"),
        F.col("test_x").alias("test_conversions"),
        ((pt - pc) * F.lit(100.0)).alias("absolute_lift_pct"),
        z.alias("z_score"),
        normal_two_sided_p(z).alias("p_value"),
    )


def experiment_by_device(events: DataFrame, hash: str = "farmhash64") -> DataFrame:
    """Session-level A/A comparison within each device category (unrounded)."""
    return _segment_comparison(enrich_sessions(events, hash), ["device_category"])


def experiment_by_country(events: DataFrame, hash: str = "farmhash64") -> DataFrame:
    """Session-level A/A comparison within each session country (unrounded); unknown users are left out."""
    return _segment_comparison(enrich_sessions(events, hash).where(_known_session()), ["country"])


def experiment_by_source_medium(events: DataFrame, hash: str = "farmhash64") -> DataFrame:
    """Session-level A/A comparison within each acquisition source and medium pair (unrounded).

    NULL and '' source or medium read '(not set)', as in the traffic reports.
    A split that is balanced overall can still be off inside a channel, for
    example when one channel's users share id patterns; this shows where.
    """
    enriched = enrich_sessions(events, hash).select(
        not_set("traffic_source").alias("source"),
        not_set("traffic_medium").alias("medium"),
        "user_pseudo_id",
        "session_id",
        "aa_group",
        "reached_purchase",
    )
    return _segment_comparison(enriched, ["source", "medium"])


def user_level_experiment(events: DataFrame, hash: str = "farmhash64") -> DataFrame:
    """A/A comparison with users as the unit: users, converters, rates, pooled z and p-value.

    Sessions are first reduced per user (partial aggregation keeps a heavy
    user's sessions from landing in one task); the arm is then derived per
    user, and a global aggregate gives one row.
    """
    users = (
        session_facts(events)
        .where(F.col("user_pseudo_id").isNotNull())
        .groupBy("user_pseudo_id")
        .agg(F.max("reached_purchase").alias("converted"))
        .withColumn("aa_group", matched_arm("user_pseudo_id", hash))
    )
    aggs = []
    for arm, prefix in ARM_PREFIX.items():
        in_arm = F.col("aa_group") == F.lit(arm)
        aggs.append(F.count_if(in_arm).alias(f"{prefix}_users"))
        aggs.append(F.count_if(in_arm & (F.col("converted") == 1)).alias(f"{prefix}_converters"))
    counts = users.agg(*aggs)
    pc = safe_divide("ctrl_converters", "ctrl_users")
    pt = safe_divide("test_converters", "test_users")
    z = pooled_z("ctrl_converters", "ctrl_users", "test_converters", "test_users")
    return counts.select(
        "ctrl_users",
        "ctrl_converters",
        "test_users",
        "test_converters",
        (pc * F.lit(100.0)).alias("ctrl_rate_pct"),
        (pt * F.lit(100.0)).alias("test_rate_pct"),
        z.alias("z_score"),
        normal_two_sided_p(z).alias("p_value"),
    )


def repeat_purchase_rate(events: DataFrame, hash: str = "farmhash64") -> DataFrame:
    """Per arm: purchasing users, users who purchased in two or more sessions, and their share.

    A session purchased when any of its hits is a purchase; users without an
    id are left out.  Sessions are reduced per user with partial aggregation,
    so a heavy user reaches the arm aggregate as one row.
    """
    users = (
        session_facts(events)
        .where(F.col("user_pseudo_id").isNotNull())
        .groupBy("user_pseudo_id")
        .agg(F.sum("reached_purchase").cast("long").alias("_purchases"))
        .where(F.col("_purchases") > 0)
        .select(matched_arm("user_pseudo_id", hash).alias("aa_group"), "_purchases")
    )
    return (
        users.groupBy("aa_group")
        .agg(
            F.count(F.lit(1)).alias("purchasers"),
            F.count_if(F.col("_purchases") > 1).alias("repeat_purchasers"),
        )
        .withColumn("repeat_rate_pct", safe_divide("repeat_purchasers", "purchasers") * F.lit(100.0))
    )


def experiment_cumulative_daily(events: DataFrame, hash: str = "farmhash64") -> DataFrame:
    """Cumulative session-level A/A comparison by UTC session start date.

    Daily per-arm counts are aggregated first (one row per date); the running
    totals are a window over those date rows only.
    """
    facts = session_facts(events).where(F.col("user_pseudo_id").isNotNull())
    labelled = facts.select(
        utc_date("session_start_at").alias("date"),
        matched_arm("user_pseudo_id", hash).alias("aa_group"),
        "reached_purchase",
    )
    daily = _arm_counts(labelled, F.lit(True), F.col("reached_purchase") == 1, ["date"])
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    cum = daily.select(
        "date",
        *[F.sum(c).over(w).cast("long").alias(c) for c in ("ctrl_n", "ctrl_x", "test_n", "test_x")],
    )
    z = pooled_z("ctrl_x", "ctrl_n", "test_x", "test_n")
    return cum.select(
        "date",
        F.col("ctrl_n").alias("ctrl_sessions"),
        F.col("ctrl_x").alias("ctrl_conversions"),
        F.col("test_n").alias("test_sessions"),
        F.col("test_x").alias("test_conversions"),
        z.alias("z_score"),
        normal_two_sided_p(z).alias("p_value"),
    )


def sample_ratio_check(
    events: DataFrame, hash: str = "farmhash64", control_share: float = 0.5, alpha: float = 0.001
) -> DataFrame:
    """Sample-ratio mismatch test of the split, for users and for sessions.

    A split that does not match its design (for example a hash applied to a
    filtered population, or arms logged differently) biases every readout, so
    the observed counts per arm are tested against the designed control
    share with a one-degree-of-freedom chi-square test.  Users are the
    distinct non-NULL user ids of the hits (the assignment's population);
    sessions are the (user, session) pairs with both known.

    One pass: sessions are counted per user (distinct (user, session) pairs,
    deduplicated map-side), the arm is derived per user, and a global
    aggregate gives both units, so a heavy user reaches the last step as one
    row.  ``srm_detected`` is true when the p-value is below ``alpha``.
    """
    per_user = (
        events.where(F.col("user_pseudo_id").isNotNull())
        .groupBy("user_pseudo_id")
        .agg(F.count_distinct("session_id").alias("sessions"))
        .withColumn("aa_group", matched_arm("user_pseudo_id", hash))
    )
    is_c = F.col("aa_group") == F.lit("control")
    is_t = F.col("aa_group") == F.lit("treatment")
    counts = per_user.agg(
        F.count_if(is_c).alias("users_c"),
        F.count_if(is_t).alias("users_t"),
        F.coalesce(F.sum(F.when(is_c, F.col("sessions"))), F.lit(0)).cast("long").alias("sessions_c"),
        F.coalesce(F.sum(F.when(is_t, F.col("sessions"))), F.lit(0)).cast("long").alias("sessions_t"),
    )
    units = F.explode(
        F.array(
            F.struct(F.lit("users").alias("unit"), F.col("users_c").alias("c"), F.col("users_t").alias("t")),
            F.struct(F.lit("sessions").alias("unit"), F.col("sessions_c").alias("c"), F.col("sessions_t").alias("t")),
        )
    ).alias("u")
    rows = counts.select(units).select("u.*")
    total = (F.col("c") + F.col("t")).cast("double")
    exp_c = total * F.lit(control_share)
    exp_t = total * F.lit(1.0 - control_share)
    chi2 = F.when(
        total > 0,
        (F.col("c") - exp_c) * (F.col("c") - exp_c) / exp_c + (F.col("t") - exp_t) * (F.col("t") - exp_t) / exp_t,
    )
    p = normal_two_sided_p(F.sqrt(chi2))
    return rows.select(
        "unit",
        F.col("c").alias("control"),
        F.col("t").alias("treatment"),
        F.lit(control_share).alias("expected_control_share"),
        safe_divide(F.col("c"), total).alias("control_share"),
        chi2.alias("chi_square"),
        p.alias("p_value"),
        (p < F.lit(alpha)).alias("srm_detected"),
    )


def _arm_sql(select: str) -> str:
    from funnelkit.operators.assignment import with_assignment

    return with_assignment(select)


_Z = (
    "(pt - pc) / sqrt(nullif(q * (1 - q) * (1.0::DOUBLE / nullif(nc, 0) + 1.0::DOUBLE / nullif(nt, 0)), 0))"
)

_GROUP_STATS = (
    "SELECT aa_group, count(DISTINCT (user_pseudo_id, session_id)) FILTER (WHERE user_pseudo_id IS NOT NULL) AS sessions, "
    "count(DISTINCT (user_pseudo_id, session_id)) FILTER (WHERE user_pseudo_id IS NOT NULL AND reached_purchase = 1) AS conversions, "
    "sum(revenue_usd) AS revenue FROM enriched GROUP BY 1"
)

# DuckDB (needs farm_fingerprint): per-arm statistics in long form.
EXPERIMENT_GROUP_STATS_SQL = _arm_sql(
    "SELECT aa_group, sessions, conversions, conversions::DOUBLE / nullif(sessions, 0) AS conversion_rate, "
    f"round(revenue, 2) AS revenue_usd, round(revenue / nullif(conversions, 0), 2) AS aov_usd FROM ({_GROUP_STATS})"
)

_PIVOT = (
    "SELECT max(sessions) FILTER (WHERE aa_group = 'control') AS nc, max(conversions) FILTER (WHERE aa_group = 'control') AS xc, "
    "max(revenue) FILTER (WHERE aa_group = 'control') AS rc, max(sessions) FILTER (WHERE aa_group = 'treatment') AS nt, "
    "max(conversions) FILTER (WHERE aa_group = 'treatment') AS xt, max(revenue) FILTER (WHERE aa_group = 'treatment') AS rt "
    f"FROM ({_GROUP_STATS})"
)
_RATES = (
    "SELECT *, xc::DOUBLE / nullif(nc, 0) AS pc, xt::DOUBLE / nullif(nt, 0) AS pt, "
    f"(xc + xt)::DOUBLE / nullif(nc + nt, 0) AS q FROM ({_PIVOT})"
)

# DuckDB (needs farm_fingerprint): the one-row experiment mart.
EXPERIMENT_MART_SQL = _arm_sql(
    "SELECT nc AS ctrl_sessions, xc AS ctrl_conversions, round(pc * 100, 4) AS ctrl_conversion_rate_pct, "
    "round(rc, 2) AS ctrl_revenue_usd, round(rc / nullif(xc, 0), 2) AS ctrl_aov_usd, nt AS test_sessions, "
    "xt AS test_conversions, round(pt * 100, 4) AS test_conversion_rate_pct, round(rt, 2) AS test_revenue_usd, "
    "round(rt / nullif(xt, 0), 2) AS test_aov_usd, round((pt - pc) * 100, 4) AS absolute_lift_pct, "
    "round((pt - pc) / nullif(pc, 0) * 100, 2) AS relative_lift_pct, round(z, 4) AS z_score, "
    "abs(z) > 1.645 AS is_significant_90, abs(z) > 1.960 AS is_significant_95, abs(z) > 2.576 AS is_significant_99 "
    f"FROM (SELECT *, {_Z} AS z FROM ({_RATES}))"
)

# DuckDB (needs farm_fingerprint): per-device comparison, without the p-value.
EXPERIMENT_BY_DEVICE_SQL = _arm_sql(
    "SELECT device_category, nc AS ctrl_sessions, xc AS ctrl_conversions, nt AS test_sessions, xt AS test_conversions, "
    f"(pt - pc) * 100 AS absolute_lift_pct, {_Z} AS z_score FROM ("
    "SELECT *, xc::DOUBLE / nullif(nc, 0) AS pc, xt::DOUBLE / nullif(nt, 0) AS pt, (xc + xt)::DOUBLE / nullif(nc + nt, 0) AS q FROM ("
    "SELECT device_category, count(*) FILTER (WHERE aa_group = 'control' AND user_pseudo_id IS NOT NULL) AS nc, "
    "count(*) FILTER (WHERE aa_group = 'control' AND user_pseudo_id IS NOT NULL AND reached_purchase = 1) AS xc, "
    "count(*) FILTER (WHERE aa_group = 'treatment' AND user_pseudo_id IS NOT NULL) AS nt, "
    "count(*) FILTER (WHERE aa_group = 'treatment' AND user_pseudo_id IS NOT NULL AND reached_purchase = 1) AS xt "
    "FROM enriched GROUP BY 1))"
)

# DuckDB (needs farm_fingerprint): user-level comparison, without the p-value.
USER_LEVEL_EXPERIMENT_SQL = _arm_sql(
    "SELECT nc AS ctrl_users, xc AS ctrl_converters, nt AS test_users, xt AS test_converters, pc * 100 AS ctrl_rate_pct, "
    f"pt * 100 AS test_rate_pct, {_Z} AS z_score FROM ("
    "SELECT *, xc::DOUBLE / nullif(nc, 0) AS pc, xt::DOUBLE / nullif(nt, 0) AS pt, (xc + xt)::DOUBLE / nullif(nc + nt, 0) AS q FROM ("
    "SELECT count(*) FILTER (WHERE aa_group = 'control') AS nc, count(*) FILTER (WHERE aa_group = 'control' AND conv = 1) AS xc, "
    "count(*) FILTER (WHERE aa_group = 'treatment') AS nt, count(*) FILTER (WHERE aa_group = 'treatment' AND conv = 1) AS xt "
    "FROM (SELECT user_pseudo_id, max(aa_group) AS aa_group, max(reached_purchase) AS conv FROM enriched "
    "WHERE user_pseudo_id IS NOT NULL GROUP BY 1)))"
)

# DuckDB (needs farm_fingerprint): cumulative daily comparison, without the p-value.
EXPERIMENT_CUMULATIVE_DAILY_SQL = _arm_sql(
    f"SELECT date, nc AS ctrl_sessions, xc AS ctrl_conversions, nt AS test_sessions, xt AS test_conversions, {_Z} AS z_score FROM ("
    "SELECT *, xc::DOUBLE / nullif(nc, 0) AS pc, xt::DOUBLE / nullif(nt, 0) AS pt, (xc + xt)::DOUBLE / nullif(nc + nt, 0) AS q FROM ("
    "SELECT date, CAST(sum(dnc) OVER w AS BIGINT) AS nc, CAST(sum(dxc) OVER w AS BIGINT) AS xc, "
    "CAST(sum(dnt) OVER w AS BIGINT) AS nt, CAST(sum(dxt) OVER w AS BIGINT) AS xt FROM ("
    "SELECT CAST(session_start_at AS DATE) AS date, count(*) FILTER (WHERE aa_group = 'control') AS dnc, "
    "count(*) FILTER (WHERE aa_group = 'control' AND reached_purchase = 1) AS dxc, "
    "count(*) FILTER (WHERE aa_group = 'treatment') AS dnt, "
    "count(*) FILTER (WHERE aa_group = 'treatment' AND reached_purchase = 1) AS dxt "
    "FROM enriched WHERE user_pseudo_id IS NOT NULL GROUP BY 1) "
    "WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)))"
)

# DuckDB (needs farm_fingerprint): Wald intervals per arm from the stored mart row.
CONVERSION_INTERVALS_SQL = _arm_sql(
    "SELECT aa_group, rate_pct, 1.96 * sqrt((rate_pct / 100) * (1 - rate_pct / 100) / nullif(n, 0)) * 100 AS half_width_pct, "
    "rate_pct - 1.96 * sqrt((rate_pct / 100) * (1 - rate_pct / 100) / nullif(n, 0)) * 100 AS lower_pct, "
    "rate_pct + 1.96 * sqrt((rate_pct / 100) * (1 - rate_pct / 100) / nullif(n, 0)) * 100 AS upper_pct FROM ("
    "SELECT 'control' AS aa_group, round(pc * 100, 4) AS rate_pct, nc AS n FROM (" + _RATES + ") UNION ALL "
    "SELECT 'treatment', round(pt * 100, 4), nt FROM (" + _RATES + "))"
)

# DuckDB (needs farm_fingerprint): observed split and chi-square statistic per unit, without the p-value.
SAMPLE_RATIO_SQL = (
    "WITH s AS (SELECT * FROM (" + STAGED_EVENTS_SQL + ") WHERE user_pseudo_id IS NOT NULL), "
    "u AS (SELECT user_pseudo_id, count(DISTINCT session_id) AS sessions, "
    "CASE WHEN farm_fingerprint(user_pseudo_id) % 2 = 0 THEN 'control' ELSE 'treatment' END AS aa_group "
    "FROM s GROUP BY 1), "
    "c AS (SELECT 'users' AS unit, count(*) FILTER (WHERE aa_group = 'control') AS control, "
    "count(*) FILTER (WHERE aa_group = 'treatment') AS treatment FROM u "
    "UNION ALL SELECT 'sessions', coalesce(sum(sessions) FILTER (WHERE aa_group = 'control'), 0), "
    "coalesce(sum(sessions) FILTER (WHERE aa_group = 'treatment'), 0) FROM u) "
    "SELECT unit, CAST(control AS BIGINT) AS control, CAST(treatment AS BIGINT) AS treatment, "
    "0.5 AS expected_control_share, control / nullif(control + treatment, 0) AS control_share, "
    "CASE WHEN control + treatment > 0 THEN (control - (control + treatment) * 0.5) ^ 2 / ((control + treatment) * 0.5) "
    "+ (treatment - (control + treatment) * 0.5) ^ 2 / ((control + treatment) * 0.5) END AS chi_square FROM c"
)

# DuckDB (needs farm_fingerprint): per source and medium comparison, without the p-value.
EXPERIMENT_BY_SOURCE_MEDIUM_SQL = _arm_sql(
    "SELECT source, medium, nc AS ctrl_sessions, xc AS ctrl_conversions, nt AS test_sessions, xt AS test_conversions, "
    f"(pt - pc) * 100 AS absolute_lift_pct, {_Z} AS z_score FROM ("
    "SELECT *, xc::DOUBLE / nullif(nc, 0) AS pc, xt::DOUBLE / nullif(nt, 0) AS pt, (xc + xt)::DOUBLE / nullif(nc + nt, 0) AS q FROM ("
    "SELECT CASE WHEN traffic_source IS NULL OR traffic_source = '' THEN '(not set)' ELSE traffic_source END AS source, "
    "CASE WHEN traffic_medium IS NULL OR traffic_medium = '' THEN '(not set)' ELSE traffic_medium END AS medium, "
    "count(*) FILTER (WHERE aa_group = 'control' AND user_pseudo_id IS NOT NULL) AS nc, "
    "count(*) FILTER (WHERE aa_group = 'control' AND user_pseudo_id IS NOT NULL AND reached_purchase = 1) AS xc, "
    "count(*) FILTER (WHERE aa_group = 'treatment' AND user_pseudo_id IS NOT NULL) AS nt, "
    "count(*) FILTER (WHERE aa_group = 'treatment' AND user_pseudo_id IS NOT NULL AND reached_purchase = 1) AS xt "
    "FROM enriched GROUP BY 1, 2))"
)

# DuckDB (needs farm_fingerprint): purchasing and repeat-purchasing users per arm.
REPEAT_PURCHASE_RATE_SQL = _arm_sql(
    "SELECT aa_group, count(*) AS purchasers, count(*) FILTER (WHERE p > 1) AS repeat_purchasers, "
    "100.0 * (count(*) FILTER (WHERE p > 1))::DOUBLE / count(*) AS repeat_rate_pct FROM ("
    "SELECT user_pseudo_id, max(aa_group) AS aa_group, sum(reached_purchase) AS p FROM enriched "
    "WHERE user_pseudo_id IS NOT NULL GROUP BY 1) WHERE p > 0 GROUP BY 1"
)
