"""The source that brought each session, from campaign tags and referrers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.urls import query_value, url_host
from funnelkit.operators.staging import extract_event_params, in_session_events
from funnelkit.schemas import SESSION_KEY

# Host of the shop's own pages; links between them bring no one.
OWN_HOST = "shop.example"

SOURCE_PARAMS = [("session_id", "ga_session_id", "int_value"), ("page_location", "page_location", "string_value")]

# What a session without any source reads.
DIRECT = {"source": "(direct)", "medium": "(none)", "campaign": "(direct)"}


def _first_text(key: str) -> Column:
    """Text slot of the first parameter called ``key``, which may repeat within a hit."""
    return F.get(F.filter("event_params", lambda p: p["key"] == key), F.lit(0))["value"]["string_value"]


def hit_source(own_host: str = OWN_HOST) -> Column:
    """``(source, medium, campaign)`` of a hit, or NULL if it tells none.

    Campaign tags in the page's address come first.  Otherwise it is the
    referring host, unless that is the shop itself or the hit says to ignore it.
    """
    tags = {part: query_value("page_location", f"utm_{part}") for part in DIRECT}
    tagged = F.struct(
        tags["source"].alias("source"),
        *[F.when(tags[c] != "", tags[c]).otherwise(F.lit("(not set)")).alias(c) for c in ("medium", "campaign")],
    )
    host = url_host(_first_text("page_referrer"))
    ignored = F.coalesce(_first_text("ignore_referrer") == "true", F.lit(False))
    referred = F.struct(host.alias("source"), F.lit("referral").alias("medium"), F.lit("(referral)").alias("campaign"))
    return F.when(tags["source"] != "", tagged).when((host != "") & (host != own_host) & ~ignored, referred)


def session_sources(raw: DataFrame, own_host: str = OWN_HOST) -> DataFrame:
    """Per session: ``started`` (microseconds), whether it ``purchased``, and source, medium and campaign.

    The earliest hit with a source decides; among hits of equal time it is the
    greatest source, medium and campaign.  Sessions without one are direct.
    Each session reaches the shuffle as one row per map task, however many
    hits it has.
    """
    hits = in_session_events(extract_event_params(raw, SOURCE_PARAMS)).select(
        *SESSION_KEY, "event_timestamp", hit_source(own_host).alias("from"), (F.col("event_name") == "purchase").alias("purchased")
    )
    first = F.max(F.when(F.col("from").isNotNull(), F.struct((-F.col("event_timestamp")).alias("age"), "from")))
    found = hits.groupBy(*SESSION_KEY).agg(
        F.min("event_timestamp").alias("started"), F.max("purchased").alias("purchased"), first.alias("first")
    )
    return found.select(
        *SESSION_KEY, "started", "purchased", *[F.coalesce(F.col(f"first.from.{c}"), F.lit(label)).alias(c) for c, label in DIRECT.items()]
    )


def session_acquisition(raw: DataFrame, own_host: str = OWN_HOST) -> DataFrame:
    """Source, medium and campaign of every session, those of unknown users included."""
    return session_sources(raw, own_host).drop("started", "purchased")
