"""Weekly cohorts of users and how many return."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.columns import safe_divide, utc_date


def weekly_retention(sessions: DataFrame) -> DataFrame:
    """Per week in which users were first seen, and weeks since: users of the cohort and those with a session.

    Weeks start on Monday, UTC; a session belongs to the week it starts in.
    Weeks without an active user have no row.  A user reaches the shuffle as
    the set of their weeks.
    """
    # 1970-01-01 was a Thursday.
    week = F.floor((F.unix_date(utc_date("session_start_at")) + 3) / 7).cast("long")
    users = sessions.where(F.col("user_pseudo_id").isNotNull()).groupBy("user_pseudo_id").agg(F.collect_set(week).alias("weeks"))
    seen = users.select(F.array_min("weeks").alias("cohort"), F.explode("weeks").alias("week"))
    active = seen.groupBy("cohort", (F.col("week") - F.col("cohort")).alias("weeks_since")).agg(F.count("*").alias("active_users"))
    # All users of a cohort are active in its week 0.
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort"))
    return active.select(
        F.date_from_unix_date((F.col("cohort") * 7 - 3).cast("int")).alias("cohort_week"),
        "weeks_since",
        size.alias("cohort_users"),
        "active_users",
        (safe_divide("active_users", size) * 100).alias("retention_pct"),
    )
