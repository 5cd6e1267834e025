"""Sessions that an experiment must leave out: refused consent or automated traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.operators.latest import attach_latest
from funnelkit.operators.staging import in_session_events
from funnelkit.schemas import SESSION_KEY

KINDS = {"consent": "consent_refused_hits", "bot": "bot_hits"}


def session_eligibility(events: DataFrame, notices: DataFrame) -> DataFrame:
    """Per session: hits, those refused by the notices in force, and whether it is free of them.

    The latest notice of each kind about the hit's user, up to the hit's time,
    decides; of several at one time, an excluding one does.  Notices without a
    verdict and hits of unknown users change nothing.
    """
    hits = in_session_events(events).select(*SESSION_KEY, F.unix_micros("event_timestamp").alias("at"))
    told = notices.where(F.col("kind").isin(list(KINDS)) & F.col("excluded").isNotNull())
    marks = told.select(
        "user_pseudo_id",
        F.col("noticed_at").alias("at"),
        *[F.when(F.col("kind") == kind, F.struct("noticed_at", "excluded")).alias(kind) for kind in KINDS],
    )
    judged = attach_latest(hits, marks, ["user_pseudo_id"], "at", list(KINDS))
    counts = judged.groupBy(*SESSION_KEY).agg(
        F.count("*").alias("hits"), *[F.count_if(F.col(f"{kind}.excluded")).alias(name) for kind, name in KINDS.items()]
    )
    clean = (F.col("consent_refused_hits") == 0) & (F.col("bot_hits") == 0)
    return counts.withColumn("is_eligible", clean.cast("long"))


def eligible_sessions(sessions: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Rows of a session-level table whose session is eligible, those of unknown users included."""
    ok = eligibility.where("is_eligible = 1").select(*[F.col(k).alias(f"_{k}") for k in SESSION_KEY])
    same = sessions["user_pseudo_id"].eqNullSafe(ok["_user_pseudo_id"]) & (sessions["session_id"] == ok["_session_id"])
    return sessions.join(ok, same, "left_semi")
