"""Products left in carts, and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.operators.commerce import explode_items
from funnelkit.operators.staging import MISSING_LABELS


def abandoned_carts(raw: DataFrame) -> DataFrame:
    """Products that a user added to the cart and has not bought since, with the last step reached.

    One row per user and product, whatever the sessions: a purchase at or after
    the latest addition settles it.  The price is the greatest of that addition.
    """
    hits = raw.where(F.col("event_name").isin("add_to_cart", "begin_checkout", "purchase") & F.col("user_pseudo_id").isNotNull())
    lines = explode_items(hits, ["item_id", "price_in_usd"], ["user_pseudo_id", "event_name", "event_timestamp"])

    def latest(step: str, *more: str):
        return F.max(F.when(F.col("event_name") == step, F.struct("event_timestamp", *more) if more else F.col("event_timestamp")))

    carts = lines.where("item_id is not null").groupBy("user_pseudo_id", "item_id").agg(
        latest("add_to_cart", "price_in_usd").alias("added"),
        latest("begin_checkout").alias("checked_out"),
        latest("purchase").alias("bought"),
    )
    added = F.col("added.event_timestamp")
    return carts.where(added.isNotNull() & F.coalesce(F.col("bought") < added, F.lit(True))).select(
        "user_pseudo_id",
        "item_id",
        F.timestamp_micros(added).alias("added_at"),
        F.when(F.col("checked_out") >= added, F.lit("begin_checkout")).otherwise(F.lit("add_to_cart")).alias("last_step"),
        F.col("added.price_in_usd").alias("price_in_usd"),
    )


def order_products(raw: DataFrame) -> DataFrame:
    """The distinct products of every order: ``(transaction_id, item_id)``."""
    bought = raw.where(F.col("event_name") == "purchase").withColumn("transaction_id", F.col("ecommerce.transaction_id"))
    lines = explode_items(bought.where(~F.col("transaction_id").isin(MISSING_LABELS)), ["item_id"], ["transaction_id"])
    return lines.where("item_id is not null").distinct()


def bought_together(products: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with orders of both, of each, and the lift over chance.

    ``products`` comes from :func:`order_products`.  Pairs are formed within an
    order, whose products are few, and counted before the shuffle.
    """
    pairs = products.withColumnRenamed("item_id", "item_a").join(products.withColumnRenamed("item_id", "item_b"), "transaction_id")
    together = pairs.where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count("*").alias("orders_together"))
    each = products.groupBy("item_id").agg(F.count("*").alias("orders"))
    total = float(products.select("transaction_id").distinct().count())
    for end in ("a", "b"):
        together = together.join(each.select(F.col("item_id").alias(f"item_{end}"), F.col("orders").alias(f"orders_{end}")), f"item_{end}")
    lift = F.col("orders_together") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return together.select("item_a", "item_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
