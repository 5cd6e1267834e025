"""Derived layers kept up to date from new intraday shards alone.

Everything a session row holds is a sum, a least or a greatest value over its
hits.  So the row of a session that got new hits follows from its stored row
and those hits; nothing else is read again.  Changed rows are stored beside
the base table and replace its rows when the layer is read, so rows of other
sessions stay as they were written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.columns import elapsed_seconds
from funnelkit.operators import experiment, funnel
from funnelkit.operators.assignment import assign_groups, distinct_users
from funnelkit.operators.sessions import SESSION_COLUMNS, funnel_flag_columns, session_facts
from funnelkit.operators.staging import stage_events
from funnelkit.schemas import SESSION_KEY
from funnelkit.sources.tables import Warehouse

LAYER = "refreshed"
MERGED = {"session_start_at": F.min, "pageviews": F.sum}


def _same_session(left: DataFrame, right: DataFrame):
    """Rows of one session; those of an unknown user belong together too."""
    return left["user_pseudo_id"].eqNullSafe(right["user_pseudo_id"]) & (left["session_id"] == right["session_id"])


def merge_facts(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Session rows after the hits behind ``fresh`` joined those behind ``stored``."""
    both = stored.unionByName(fresh)
    values = [c for c in stored.columns if c not in (*SESSION_KEY, "session_duration_seconds")]
    merged = both.groupBy(*SESSION_KEY).agg(*[MERGED.get(c, F.max)(c).alias(c) for c in values])
    return merged.withColumn("session_duration_seconds", elapsed_seconds("session_start_at", "session_end_at")).select(*stored.columns)


class RefreshedLayers:
    """Session facts, users and marts of a daily export and the intraday shards beyond it."""

    def __init__(self, warehouse: Warehouse, daily: DataFrame, version: str):
        self.wh, self.spark, self.daily, self.version = warehouse, daily.sparkSession, daily, version

    def _base(self, name: str, make) -> DataFrame:
        """A table of the daily export, written once for each version of it."""
        name = f"{name}_{self.version}"
        if self.wh.exists(self.spark, LAYER, f"{name}/_SUCCESS"):
            return self.wh.read(self.spark, LAYER, name)
        return self.wh.write(make(stage_events(self.daily)), LAYER, name)

    def refresh(self, intraday: DataFrame) -> DataFrame:
        """Take in the intraday shards that the daily export lacks; returns the sessions that this changed.

        The result depends on the two exports alone.  Each table is replaced
        whole, so a stopped run is simply run again.
        """
        facts, users = self._base("facts", session_facts), self._base("users", distinct_users)
        new_hits = stage_events(intraday.join(self.daily.select("event_date").distinct(), "event_date", "left_anti"))
        fresh = self.wh.write(session_facts(new_hits), LAYER, "new_facts")
        touched = facts.join(fresh, _same_session(facts, fresh), "left_semi")
        after = merge_facts(touched, fresh)
        pairs = after.join(touched.select(F.struct(*facts.columns).alias("before")), _is_before(after), "left")
        changed = pairs.where(~F.struct(*facts.columns).eqNullSafe(F.col("before"))).select(*facts.columns, "before")
        changed = self.wh.write(changed, LAYER, "changed_facts")
        self.wh.write(distinct_users(new_hits).exceptAll(users), LAYER, "new_users")
        enriched = funnel.enrich_facts(self.facts())
        self.wh.write(funnel.mart_of_sessions(enriched), "marts", "funnel_mart")
        self.wh.write(experiment.mart_of_sessions(enriched), "marts", "experiment_mart")

        bought = (F.col("reached_purchase") == 1) & (F.coalesce("before.reached_purchase", F.lit(0)) == 0)
        change = F.when(F.col("before").isNull(), F.lit("new")).otherwise(F.lit("changed"))
        return changed.select(*SESSION_KEY, change.alias("change"), bought.cast("long").alias("new_purchase"))

    def facts(self) -> DataFrame:
        """Facts of all sessions: changed ones as they are now, the others as they were stored."""
        base, changed = self._base("facts", session_facts), self.wh.read(self.spark, LAYER, "changed_facts").drop("before")
        return base.join(changed, _same_session(base, changed), "left_anti").unionByName(changed)

    def sessions(self) -> DataFrame:
        return self.facts().select(*SESSION_COLUMNS)

    def funnel_flags(self) -> DataFrame:
        return self.facts().select(*funnel_flag_columns())

    def test_groups(self) -> DataFrame:
        return assign_groups(self._base("users", distinct_users).unionByName(self.wh.read(self.spark, LAYER, "new_users")))


def _is_before(after: DataFrame):
    before = F.col("before")
    return after["user_pseudo_id"].eqNullSafe(before["user_pseudo_id"]) & (after["session_id"] == before["session_id"])
