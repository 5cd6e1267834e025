"""Pages on which sessions begin and end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.columns import safe_divide
from funnelkit.functions.urls import page_path
from funnelkit.operators.staging import in_session_events
from funnelkit.schemas import SESSION_KEY


def session_pages(events: DataFrame) -> DataFrame:
    """Per session and page: page views, first and last hit, and whether a product was viewed on it.

    Hits without a page have a NULL ``page_path``; they count only for the product view.
    """
    name = F.col("event_name")
    hits = in_session_events(events).withColumn("page_path", page_path("page_location"))
    return hits.groupBy(*SESSION_KEY, "page_path").agg(
        F.count_if(name == "page_view").alias("pageviews"),
        F.min("event_timestamp").alias("first_at"),
        F.max("event_timestamp").alias("last_at"),
        F.max(F.coalesce(name == "view_item", F.lit(False))).alias("viewed_item"),
    )


def page_exits(visits: DataFrame) -> DataFrame:
    """Per page: views, sessions, how many of them enter or leave there, and leave without having viewed a product.

    ``visits`` comes from :func:`session_pages`.  Of pages hit at the same
    time, a session enters on the first and exits on the last in binary order.
    ``exit_rate_pct`` is the share of the page's sessions that leave there.
    """
    on_page = F.col("page_path").isNotNull()
    zero = F.lit(0).cast("long")
    pages = visits.where(on_page).groupBy("page_path").agg(F.sum("pageviews").alias("pageviews"), F.count("*").alias("sessions"))
    ends = visits.groupBy(*SESSION_KEY).agg(
        F.min(F.when(on_page, F.struct("first_at", "page_path"))).alias("entry"),
        F.max(F.when(on_page, F.struct("last_at", "page_path"))).alias("exit"),
        F.max("viewed_item").alias("viewed_item"),
    )
    one = F.lit(1).cast("long")
    unseen = F.when(F.col("viewed_item"), zero).otherwise(one)

    def turn(page: str, *counts):
        return F.struct(F.col(page).alias("page_path"), *[c.alias(n) for c, n in zip(counts, ("entrances", "exits", "exits_without_view"))])

    turns = F.inline(F.array(turn("entry.page_path", one, zero, zero), turn("exit.page_path", zero, one, unseen)))
    turned = ends.where("entry is not null").select(turns)
    pages = pages.withColumns({c: zero for c in ("entrances", "exits", "exits_without_view")})
    turned = turned.withColumns({"pageviews": zero, "sessions": zero})
    counts = ["pageviews", "sessions", "entrances", "exits", "exits_without_view"]
    both = pages.unionByName(turned).groupBy("page_path").agg(*[F.sum(c).alias(c) for c in counts])
    return both.withColumn("exit_rate_pct", safe_divide("exits", "sessions") * 100)
