"""Orders: one row per transaction, and the session each one is credited to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.operators.acquisition import DIRECT
from funnelkit.operators.latest import attach_latest
from funnelkit.operators.staging import MISSING_LABELS, extract_event_params

SESSION_PARAM = [("session_id", "ga_session_id", "int_value")]


def purchase_hits(raw: DataFrame) -> DataFrame:
    """Hits named exactly ``purchase`` with their ``transaction_id`` on top."""
    return raw.where(F.col("event_name") == "purchase").withColumn("transaction_id", F.col("ecommerce.transaction_id"))


def _names_order() -> Column:
    return F.coalesce(~F.col("transaction_id").isin(MISSING_LABELS), F.lit(False))


def unidentified_purchases(raw: DataFrame) -> DataFrame:
    """Purchase hits that identify no order: their transaction id is NULL or a placeholder."""
    return purchase_hits(raw).where(~_names_order())


def _sum_of(values: Column, zero: Column) -> Column:
    """Sum of the non-NULL elements of an array; NULL if it has none."""
    present = F.filter(values, lambda v: v.isNotNull())
    return F.when(F.size(present) > 0, F.aggregate(present, zero, lambda a, b: a + b))


def build_orders(raw: DataFrame) -> DataFrame:
    """One row per transaction id, however often its purchase was sent.

    Time, user and session are those of the earliest hit (among hits of equal
    time of the greatest user, then session).  Revenue, quantity and the sum of
    the item lines are the greatest that any single hit states, so a hit sent
    again changes only ``hits``.
    """
    hits = extract_event_params(purchase_hits(raw).where(_names_order()), SESSION_PARAM).select(
        "transaction_id",
        F.struct((-F.col("event_timestamp")).alias("age"), "user_pseudo_id", "session_id").alias("hit"),
        F.col("ecommerce.purchase_revenue_in_usd").alias("revenue_usd"),
        _sum_of(F.col("items.quantity"), F.lit(0).cast("long")).alias("quantity"),
        _sum_of(F.col("items.item_revenue_in_usd"), F.lit(0.0)).alias("item_revenue_usd"),
    )
    orders = hits.groupBy("transaction_id").agg(
        F.max("hit").alias("first"),
        F.count("*").alias("hits"),
        *[F.max(c).alias(c) for c in ("revenue_usd", "quantity", "item_revenue_usd")],
    )
    return orders.select(
        "transaction_id",
        F.timestamp_micros(-F.col("first.age")).alias("purchased_at"),
        "first.user_pseudo_id",
        "first.session_id",
        "hits",
        "revenue_usd",
        "quantity",
        "item_revenue_usd",
    )


def attribute_orders(orders: DataFrame, sources: DataFrame) -> DataFrame:
    """Credit each order to the last session of its user that started by then and wasn't direct.

    ``sources`` has the start and source of every session.  Of sessions that
    started together the one with the greatest id counts.  Orders without such a
    session, or without a user, are direct.
    """
    bought = orders.select("user_pseudo_id", F.unix_micros("purchased_at").alias("started"), "transaction_id", "revenue_usd")
    marks = sources.where(F.col("source") != DIRECT["source"]).select(
        "user_pseudo_id", "started", F.struct("started", "session_id", *DIRECT).alias("credited")
    )
    credited = attach_latest(bought, marks, ["user_pseudo_id"], "started", ["credited"])
    return credited.select(
        "transaction_id",
        F.col("credited.session_id").alias("credited_session_id"),
        *[F.coalesce(F.col(f"credited.{c}"), F.lit(label)).alias(c) for c, label in DIRECT.items()],
        "revenue_usd",
    )
