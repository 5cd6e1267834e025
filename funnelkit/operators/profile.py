"""Profiles of the staged hits and of the session table: volumes, time series and histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.columns import money_sum, round_half_away, safe_divide, shard_date, utc_hour
from funnelkit.operators.staging import STAGED_EVENTS_CTE, in_session_events
from funnelkit.schemas import FUNNEL_STEPS, SESSION_KEY

NULL_PROFILE_COLUMNS = [
    "session_id",
    "page_location",
    "page_title",
    "engagement_time_msec",
    "session_engaged",
    "transaction_id",
    "revenue_usd",
    "traffic_source",
    "traffic_medium",
    "device_category",
    "country",
    "city",
]


def _is_purchase():
    return F.col("event_name") == F.lit("purchase")


def _known_session():
    return F.col("user_pseudo_id").isNotNull() & F.col("session_id").isNotNull()


def _overview_item(kind: str, text: Column, number: Column | None = None, present: Column | None = None) -> Column:
    item = F.struct(
        F.lit(kind).alias("kind"),
        text.cast("string").alias("text"),
        (number if number is not None else F.lit(None)).cast("long").alias("number"),
    )
    return F.when(present, item) if present is not None else item


def dataset_overview(events: DataFrame) -> DataFrame:
    """One-row profile: hits, users, sessions, event names, date range, transactions, purchase revenue.

    Distinct counts are exact.  Sessions are counted as (user, session) pairs,
    so ('1', 23) and ('12', 3) are two sessions.  Revenue sums every purchase
    hit, repeats included.

    Plan: each hit becomes up to five (kind, text, number) keys (its date, user,
    session, event name and purchase transaction); one hash aggregate removes
    repeated keys map-side and counts hits and sums revenue per date; a final
    one-row aggregate counts keys per kind and takes the date range.  Several
    exact distinct counts in one aggregate would instead copy every hit once per
    count and, with the text date range, force a sort-based aggregation.
    """
    purchase = F.col("event_name") == F.lit("purchase")
    user, session = F.col("user_pseudo_id"), F.col("session_id")
    items = F.array(
        _overview_item("date", F.col("event_date")),
        _overview_item("user", user, present=user.isNotNull()),
        _overview_item("session", user, session, present=user.isNotNull() & session.isNotNull()),
        _overview_item("event", F.col("event_name"), present=F.col("event_name").isNotNull()),
        _overview_item("transaction", F.col("transaction_id"), present=purchase & F.col("transaction_id").isNotNull()),
    )
    keys = events.select(
        F.explode(F.filter(items, lambda i: i.isNotNull())).alias("i"), F.when(purchase, F.col("revenue_usd")).alias("rev")
    ).select("i.kind", "i.text", "i.number", F.when(F.col("i.kind") == F.lit("date"), F.col("rev")).alias("rev"))
    distinct_keys = keys.groupBy("kind", "text", "number").agg(
        F.count(F.lit(1)).alias("hits"), money_sum("rev").alias("rev")
    )

    def of(kind: str) -> Column:
        return F.col("kind") == F.lit(kind)

    return distinct_keys.agg(
        F.coalesce(F.sum(F.when(of("date"), F.col("hits"))), F.lit(0)).cast("long").alias("total_events"),
        F.count_if(of("user")).alias("unique_users"),
        F.count_if(of("session")).alias("unique_sessions"),
        F.count_if(of("event")).alias("event_types"),
        F.min(F.when(of("date"), F.col("text"))).alias("first_date"),
        F.max(F.when(of("date"), F.col("text"))).alias("last_date"),
        F.count_if(of("transaction")).alias("transactions"),
        round_half_away(F.coalesce(F.sum("rev"), F.lit(0.0)), 2).alias("total_revenue_usd"),
    )


def approx_dataset_overview(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Fast volume profile: exact hits and dates, HyperLogLog++ counts of users, sessions and transactions.

    With the default relative standard deviation of 1%, the counts stay well
    within 5% of the exact values; each is a fixed-size sketch merged across
    tasks, so there is no distinct-value shuffle.
    """
    session = F.when(_known_session(), F.concat_ws("\u0001", "user_pseudo_id", F.col("session_id").cast("string")))
    return events.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.approx_count_distinct("user_pseudo_id", rsd).alias("unique_users"),
        F.approx_count_distinct(session, rsd).alias("unique_sessions"),
        F.approx_count_distinct(F.when(_is_purchase(), F.col("transaction_id")), rsd).alias("transactions"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )


def null_profile(events: DataFrame, columns: Sequence[str] = NULL_PROFILE_COLUMNS) -> DataFrame:
    """Percentage of SQL NULLs per column (1 dp); placeholder labels count as present.

    One pass computes every count; the one-row result is then unpivoted.
    """
    counts = events.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = counts.unpivot("_rows", list(columns), "column_name", "nulls")
    return long.select(
        "column_name", round_half_away(safe_divide("nulls", "_rows") * F.lit(100.0), 1).alias("null_pct")
    )


def daily_event_volume(events: DataFrame) -> DataFrame:
    """Hits per shard date (the export's ``event_date``, not the hit time); empty days are absent."""
    return events.groupBy(shard_date("event_date").alias("date")).agg(F.count(F.lit(1)).alias("events"))


def daily_sessions_purchases(events: DataFrame) -> DataFrame:
    """Per shard date: distinct sessions with a hit that day and purchase hits.

    A session that spans two dates counts on both.  Sessions are first reduced
    to (date, user, session) with their purchase-hit counts, so the distinct
    count never needs all hits of a date in one task.
    """
    per_session = in_session_events(events).groupBy("event_date", *SESSION_KEY).agg(
        F.count_if(_is_purchase()).alias("purchases")
    )
    return per_session.groupBy(shard_date("event_date").alias("date")).agg(
        F.count_if(_known_session()).alias("sessions"),
        F.sum("purchases").cast("long").alias("purchases"),
    )


def events_by_weekday(events: DataFrame) -> DataFrame:
    """Hits per weekday of the shard date, Sunday = 1, with the full English day name."""
    d = shard_date("event_date")
    return events.groupBy(
        F.dayofweek(d).cast("long").alias("dow_num"), F.date_format(d, "EEEE").alias("day_name")
    ).agg(F.count(F.lit(1)).alias("events"))


def events_by_hour(events: DataFrame) -> DataFrame:
    """Hits per UTC hour of the hit time (never the shard date)."""
    return events.groupBy(utc_hour("event_timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("events"))


def sessions_per_user(events: DataFrame, limit: int = 30) -> DataFrame:
    """Users per number of distinct sessions, for the ``limit`` smallest counts present.

    Two grouped steps, each with map-side partial aggregation: sessions per
    user (NULL users form one group), then users per count.  Larger counts
    are dropped, not capped.
    """
    per_user = (
        in_session_events(events)
        .select("user_pseudo_id", "session_id")
        .distinct()
        .groupBy("user_pseudo_id")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    dist = per_user.groupBy("sessions").agg(F.count(F.lit(1)).alias("users"))
    return dist.orderBy("sessions").limit(limit)


def session_duration_histogram(sessions: DataFrame, cap_minutes: int = 60) -> DataFrame:
    """Sessions per whole minute of duration; the last bucket holds ``cap_minutes`` and more."""
    minutes = F.floor(F.col("session_duration_seconds") / F.lit(60))
    bucket = F.when(minutes.isNotNull(), F.least(minutes, F.lit(cap_minutes))).cast("long")
    return sessions.groupBy(bucket.alias("duration_min")).agg(F.count(F.lit(1)).alias("sessions"))


def time_to_purchase_histogram(events: DataFrame, cap_minutes: int = 60) -> DataFrame:
    """Purchasing sessions per whole minute from session start to the first purchase hit.

    Start is the session's earliest hit; the wait is truncated to whole
    seconds and then to whole minutes, and the last bucket holds
    ``cap_minutes`` and more.  Sessions without a purchase hit are left out.
    One aggregate per session (partial aggregation), then one over minutes.
    """
    is_purchase = F.col("event_name") == F.lit("purchase")
    per_session = (
        in_session_events(events)
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("event_timestamp").alias("_start"),
            F.min(F.when(is_purchase, F.col("event_timestamp"))).alias("_first_purchase"),
        )
        .where(F.col("_first_purchase").isNotNull())
    )
    seconds = F.floor((F.unix_micros("_first_purchase") - F.unix_micros("_start")) / F.lit(1_000_000))
    bucket = F.least(F.floor(seconds / F.lit(60)), F.lit(cap_minutes)).cast("long")
    return per_session.groupBy(bucket.alias("minutes_to_purchase")).agg(F.count(F.lit(1)).alias("sessions"))


def pageview_histogram(sessions: DataFrame, cap: int = 20) -> DataFrame:
    """Sessions per pageview count; the last bucket holds ``cap`` and more."""
    pv = F.col("pageviews")
    bucket = F.when(pv.isNotNull(), F.least(pv, F.lit(cap))).cast("long")
    return sessions.groupBy(bucket.alias("pageviews_bucket")).agg(F.count(F.lit(1)).alias("sessions"))


def engagement_rate(sessions: DataFrame) -> DataFrame:
    """Engaged and other sessions with their share of all sessions (unrounded percent).

    The share divides by the total of the at most two grouped rows.
    """
    counts = sessions.groupBy("is_engaged").agg(F.count(F.lit(1)).alias("sessions"))
    total = F.sum("sessions").over(Window.partitionBy(F.lit(0)))
    return counts.select("is_engaged", "sessions", (safe_divide(F.col("sessions"), total) * F.lit(100.0)).alias("share_pct"))


def sessions_by_device(sessions: DataFrame) -> DataFrame:
    """Sessions per device category (exact text, NULL its own group), most sessions first."""
    return (
        sessions.groupBy("device_category")
        .agg(F.count(F.lit(1)).alias("sessions"))
        .orderBy(F.desc("sessions"), F.asc_nulls_last("device_category"))
    )


def preview_events(events: DataFrame, n: int = 5) -> DataFrame:
    """A sample of ``n`` staged hits (which ones is not specified)."""
    return events.limit(n)


def top_events(events: DataFrame, k: int = 20, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """The ``k`` most frequent event names (exact text), ties by name, marking funnel steps."""
    return (
        events.groupBy("event_name")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.desc("cnt"), F.asc_nulls_last("event_name"))
        .limit(k)
        .withColumn("is_funnel_step", F.coalesce(F.col("event_name").isin(list(steps)), F.lit(False)))
    )


def _staged_sql(select: str) -> str:
    from funnelkit.operators.staging import STAGED_EVENTS_CTE

    return f"WITH {STAGED_EVENTS_CTE} {select}"


def _sessions_sql(select: str) -> str:
    from funnelkit.operators.sessions import _with_layers

    return _with_layers(select)


# DuckDB: one-row profile of the staged hits.
DATASET_OVERVIEW_SQL = _staged_sql(
    "SELECT count(*) AS total_events, count(DISTINCT user_pseudo_id) AS unique_users, "
    "count(DISTINCT (user_pseudo_id, session_id)) FILTER (WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL) AS unique_sessions, "
    "count(DISTINCT event_name) AS event_types, min(event_date) AS first_date, max(event_date) AS last_date, "
    "count(DISTINCT transaction_id) FILTER (WHERE event_name = 'purchase') AS transactions, "
    "round(coalesce(sum(CASE WHEN event_name = 'purchase' THEN revenue_usd END), 0), 2) AS total_revenue_usd "
    "FROM stage_events"
)

# DuckDB: percentage of NULLs per profiled column.
NULL_PROFILE_SQL = _staged_sql(
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, round(100.0::DOUBLE * count(*) FILTER (WHERE {c} IS NULL) / count(*), 1) AS null_pct FROM stage_events"
        for c in NULL_PROFILE_COLUMNS
    )
)

# DuckDB: hits per shard date.
DAILY_EVENT_VOLUME_SQL = _staged_sql(
    "SELECT CAST(strptime(event_date, '%Y%m%d') AS DATE) AS date, count(*) AS events FROM stage_events GROUP BY 1"
)

# DuckDB: sessions and purchase hits per shard date.
DAILY_SESSIONS_PURCHASES_SQL = _staged_sql(
    "SELECT CAST(strptime(event_date, '%Y%m%d') AS DATE) AS date, "
    "count(DISTINCT (user_pseudo_id, session_id)) FILTER (WHERE user_pseudo_id IS NOT NULL) AS sessions, "
    "count(*) FILTER (WHERE event_name = 'purchase') AS purchases "
    "FROM stage_events WHERE session_id IS NOT NULL GROUP BY 1"
)

# DuckDB: hits per weekday of the shard date.
EVENTS_BY_WEEKDAY_SQL = _staged_sql(
    "SELECT CAST(dayofweek(d) + 1 AS BIGINT) AS dow_num, dayname(d) AS day_name, count(*) AS events "
    "FROM (SELECT CAST(strptime(event_date, '%Y%m%d') AS DATE) AS d FROM stage_events) GROUP BY 1, 2"
)

# DuckDB: hits per UTC hour.
EVENTS_BY_HOUR_SQL = _staged_sql(
    "SELECT CAST(hour(event_timestamp) AS BIGINT) AS hour, count(*) AS events FROM stage_events GROUP BY 1"
)

# DuckDB: users per session count, 30 smallest counts.
SESSIONS_PER_USER_SQL = _staged_sql(
    "SELECT sessions, count(*) AS users FROM (SELECT user_pseudo_id, count(DISTINCT session_id) AS sessions "
    "FROM stage_events WHERE session_id IS NOT NULL GROUP BY user_pseudo_id) GROUP BY sessions ORDER BY sessions LIMIT 30"
)

# DuckDB: sessions per minute of duration, last bucket 60+.
SESSION_DURATION_HISTOGRAM_SQL = _sessions_sql(
    "SELECT CAST(least(session_duration_seconds // 60, 60) AS BIGINT) AS duration_min, count(*) AS sessions FROM sessions GROUP BY 1"
)

# DuckDB: sessions per pageview count, last bucket 20+.
PAGEVIEW_HISTOGRAM_SQL = _sessions_sql(
    "SELECT CAST(least(pageviews, 20) AS BIGINT) AS pageviews_bucket, count(*) AS sessions FROM sessions GROUP BY 1"
)

# DuckDB: engaged and other sessions with their shares.
ENGAGEMENT_RATE_SQL = _sessions_sql(
    "SELECT is_engaged, count(*) AS sessions, 100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS share_pct FROM sessions GROUP BY 1"
)

# DuckDB: sessions per device category.
SESSIONS_BY_DEVICE_SQL = _sessions_sql("SELECT device_category, count(*) AS sessions FROM sessions GROUP BY 1")

# DuckDB: the twenty most frequent event names.
TOP_EVENTS_SQL = _staged_sql(
    "SELECT event_name, count(*) AS cnt, coalesce(event_name IN ('session_start', 'view_item', 'add_to_cart', "
    "'begin_checkout', 'purchase'), false) AS is_funnel_step FROM stage_events GROUP BY 1 "
    "ORDER BY cnt DESC, event_name ASC NULLS LAST LIMIT 20"
)

# DuckDB: purchasing sessions per whole minute from session start to the first purchase, last bucket 60+.
TIME_TO_PURCHASE_SQL = (
    f"WITH {STAGED_EVENTS_CTE}, per_session AS (SELECT user_pseudo_id, session_id, min(event_timestamp) AS st, "
    "min(event_timestamp) FILTER (WHERE event_name = 'purchase') AS fp FROM stage_events "
    "WHERE session_id IS NOT NULL GROUP BY 1, 2) "
    "SELECT CAST(least(((epoch_us(fp) - epoch_us(st)) // 1000000) // 60, 60) AS BIGINT) AS minutes_to_purchase, "
    "count(*) AS sessions FROM per_session WHERE fp IS NOT NULL GROUP BY 1"
)
