"""Product and order-value reports built from the item arrays of raw hits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.columns import money_sum, round_half_away, shard_date

ITEM_FIELDS = ["item_id", "item_name", "item_category", "price_in_usd", "quantity", "item_revenue_in_usd"]

# Core product categories shown in the price distributions.
CORE_CATEGORIES = ["Apparel", "Bags", "Drinkware", "Accessories", "Office"]

# Category labels that mean "no category".
NO_CATEGORY = ["(not set)", "Uncategorized Items", ""]

# Item names that mean "no name".
NO_NAME = ["(not set)", ""]


def explode_items(raw: DataFrame, fields: Sequence[str], context: Sequence = ()) -> DataFrame:
    """One row per element of ``items`` carrying only ``fields`` (plus hit ``context`` columns).

    Zipping the field arrays before ``inline`` lets Parquet read just those
    item fields; exploding whole structs would read every field.  Empty and
    NULL arrays yield no rows.
    """
    zipped = F.arrays_zip(*[F.col(f"items.{f}").alias(f) for f in fields])
    return raw.select(*context, F.inline(zipped))


def item_lines(raw: DataFrame, event_name: str = "purchase") -> DataFrame:
    """Item lines of hits named exactly ``event_name``, with the hit's date, user and transaction."""
    hits = raw.where(F.col("event_name") == F.lit(event_name))
    return explode_items(
        hits,
        ITEM_FIELDS,
        [
            F.col("event_date"),
            F.col("event_name"),
            F.col("user_pseudo_id"),
            F.col("ecommerce.transaction_id").alias("transaction_id"),
        ],
    )


def viewed_item_prices(
    raw: DataFrame, categories: Sequence[str] = CORE_CATEGORIES, lo: float = 0.0, hi: float = 200.0
) -> DataFrame:
    """Prices of ``view_item`` lines in the given categories with ``lo < price < hi``; every line kept."""
    hits = raw.where(F.col("event_name") == F.lit("view_item"))
    lines = explode_items(hits, ["item_category", "price_in_usd"])
    return lines.where(
        F.col("item_category").isin(list(categories)) & (F.col("price_in_usd") > F.lit(lo)) & (F.col("price_in_usd") < F.lit(hi))
    )


def category_revenue(raw: DataFrame, k: int = 12) -> DataFrame:
    """Top ``k`` categories by purchased line revenue (0 dp), with products, mean price and lines."""
    lines = explode_items(
        raw.where(F.col("event_name") == F.lit("purchase")),
        ["item_name", "item_category", "price_in_usd", "item_revenue_in_usd"],
    ).where(~F.col("item_category").isin(NO_CATEGORY))
    return (
        lines.groupBy("item_category")
        .agg(
            F.count_distinct("item_name").alias("distinct_products"),
            round_half_away(money_sum("item_revenue_in_usd"), 0).alias("revenue_usd"),
            round_half_away(F.avg("price_in_usd"), 2).alias("avg_price_usd"),
            F.count(F.lit(1)).alias("items_sold"),
        )
        .orderBy(F.desc_nulls_last("revenue_usd"), F.asc("item_category"))
        .limit(k)
    )


def top_products(raw: DataFrame, k: int = 15) -> DataFrame:
    """Top ``k`` (name, category) pairs by purchased lines, with mean price (2 dp)."""
    lines = explode_items(
        raw.where(F.col("event_name") == F.lit("purchase")), ["item_name", "item_category", "price_in_usd"]
    ).where(~F.col("item_name").isin(NO_NAME))
    return (
        lines.groupBy("item_name", "item_category")
        .agg(F.count(F.lit(1)).alias("purchases"), round_half_away(F.avg("price_in_usd"), 2).alias("avg_price_usd"))
        .orderBy(F.desc("purchases"), F.asc_nulls_last("item_name"), F.asc_nulls_last("item_category"))
        .limit(k)
    )


def product_funnel(raw: DataFrame) -> DataFrame:
    """Per item id: lines viewed, added to cart and purchased, purchased quantity and revenue."""
    names = ["view_item", "add_to_cart", "purchase"]
    lines = explode_items(
        raw.where(F.col("event_name").isin(names)),
        ["item_id", "quantity", "item_revenue_in_usd"],
        [F.col("event_name")],
    )
    name = F.col("event_name")
    bought = name == F.lit("purchase")
    return lines.groupBy("item_id").agg(
        F.count_if(name == F.lit("view_item")).alias("views"),
        F.count_if(name == F.lit("add_to_cart")).alias("adds_to_cart"),
        F.count_if(bought).alias("purchases"),
        F.coalesce(F.sum(F.when(bought, F.col("quantity"))), F.lit(0)).cast("long").alias("quantity"),
        round_half_away(money_sum(F.when(bought, F.col("item_revenue_in_usd"))), 2).alias("revenue_usd"),
    )


def daily_aov(raw: DataFrame) -> DataFrame:
    """Per shard date: mean purchase revenue (2 dp) and distinct transactions of purchase hits with an id.

    Repeated purchase hits stay in the mean.
    """
    hits = raw.where((F.col("event_name") == F.lit("purchase")) & F.col("ecommerce.transaction_id").isNotNull())
    return hits.groupBy(shard_date("event_date").alias("date")).agg(
        round_half_away(F.avg("ecommerce.purchase_revenue_in_usd"), 2).alias("aov_usd"),
        F.count_distinct("ecommerce.transaction_id").alias("transactions"),
    )


def period_aov(daily: DataFrame) -> DataFrame:
    """Unweighted mean of the rounded daily order values, skipping NULL days."""
    return daily.agg(F.avg("aov_usd").alias("avg_aov_usd"))


def rolling_aov(daily: DataFrame, width: int = 7) -> DataFrame:
    """Centred moving mean over ``width`` rows of daily order value; NULL unless all are present.

    The window runs over the daily rows (one per date), so an unpartitioned
    window is bounded by the number of days.
    """
    half = width // 2
    w = Window.orderBy("date").rowsBetween(-half, half)
    return daily.select(
        "date",
        "aov_usd",
        F.when(F.count("aov_usd").over(w) == width, F.avg("aov_usd").over(w)).alias("rolling_aov_usd"),
    )


# DuckDB: purchased item lines with hit context.
ITEM_LINES_SQL = (
    "SELECT event_date, event_name, user_pseudo_id, ecommerce.transaction_id AS transaction_id, "
    "i.item_id, i.item_name, i.item_category, i.price_in_usd, i.quantity, i.item_revenue_in_usd "
    "FROM (SELECT *, unnest(items) AS i FROM web_events WHERE event_name = 'purchase')"
)

_VIEWED = (
    "SELECT i.item_category AS item_category, i.price_in_usd AS price_in_usd "
    "FROM (SELECT unnest(items) AS i FROM web_events WHERE event_name = 'view_item') "
    "WHERE i.item_category IN ('Apparel', 'Bags', 'Drinkware', 'Accessories', 'Office') "
    "AND i.price_in_usd > 0 AND i.price_in_usd < 200"
)

# DuckDB: viewed prices in the core categories.
VIEWED_ITEM_PRICES_SQL = _VIEWED

# DuckDB: box-plot statistics per core category.
PRICE_DISTRIBUTION_SQL = (
    f"WITH p AS ({_VIEWED}), q AS (SELECT item_category, count(*) AS n, quantile_cont(price_in_usd, 0.25) AS q1, "
    "quantile_cont(price_in_usd, 0.5) AS median, quantile_cont(price_in_usd, 0.75) AS q3 FROM p GROUP BY 1) "
    "SELECT q.item_category, n, min(p.price_in_usd) FILTER (WHERE p.price_in_usd >= q1 - 1.5 * (q3 - q1)) AS whisker_lo, "
    "q1, median, q3, max(p.price_in_usd) FILTER (WHERE p.price_in_usd <= q3 + 1.5 * (q3 - q1)) AS whisker_hi "
    "FROM q JOIN p USING (item_category) GROUP BY q.item_category, n, q1, median, q3"
)

_PURCHASE_LINES = "SELECT unnest(items) AS i FROM web_events WHERE event_name = 'purchase'"

# DuckDB: the twelve categories with most purchased revenue.
CATEGORY_REVENUE_SQL = (
    "SELECT i.item_category AS item_category, count(DISTINCT i.item_name) AS distinct_products, "
    "round(sum(i.item_revenue_in_usd), 0) AS revenue_usd, round(avg(i.price_in_usd), 2) AS avg_price_usd, "
    f"count(*) AS items_sold FROM ({_PURCHASE_LINES}) "
    "WHERE i.item_category NOT IN ('(not set)', 'Uncategorized Items', '') "
    "GROUP BY 1 ORDER BY revenue_usd DESC NULLS LAST, item_category LIMIT 12"
)

# DuckDB: the fifteen products with most purchased lines.
TOP_PRODUCTS_SQL = (
    "SELECT i.item_name AS item_name, i.item_category AS item_category, count(*) AS purchases, "
    f"round(avg(i.price_in_usd), 2) AS avg_price_usd FROM ({_PURCHASE_LINES}) "
    "WHERE i.item_name NOT IN ('(not set)', '') GROUP BY 1, 2 "
    "ORDER BY purchases DESC, item_name ASC NULLS LAST, item_category ASC NULLS LAST LIMIT 15"
)

# DuckDB: per item id, lines viewed, added and purchased.
PRODUCT_FUNNEL_SQL = (
    "SELECT i.item_id AS item_id, count(*) FILTER (WHERE event_name = 'view_item') AS views, "
    "count(*) FILTER (WHERE event_name = 'add_to_cart') AS adds_to_cart, "
    "count(*) FILTER (WHERE event_name = 'purchase') AS purchases, "
    "CAST(coalesce(sum(i.quantity) FILTER (WHERE event_name = 'purchase'), 0) AS BIGINT) AS quantity, "
    "round(sum(i.item_revenue_in_usd) FILTER (WHERE event_name = 'purchase'), 2) AS revenue_usd "
    "FROM (SELECT event_name, unnest(items) AS i FROM web_events "
    "WHERE event_name IN ('view_item', 'add_to_cart', 'purchase')) GROUP BY 1"
)

_DAILY = (
    "SELECT CAST(strptime(event_date, '%Y%m%d') AS DATE) AS date, round(avg(ecommerce.purchase_revenue_in_usd), 2) AS aov_usd, "
    "count(DISTINCT ecommerce.transaction_id) AS transactions FROM web_events "
    "WHERE event_name = 'purchase' AND ecommerce.transaction_id IS NOT NULL GROUP BY 1"
)

# DuckDB: daily order value and transactions.
DAILY_AOV_SQL = _DAILY

# DuckDB: mean of the daily order values.
PERIOD_AOV_SQL = f"SELECT avg(aov_usd) AS avg_aov_usd FROM ({_DAILY})"

# DuckDB: centred seven-row moving order value.
ROLLING_AOV_SQL = (
    "SELECT date, aov_usd, CASE WHEN count(aov_usd) OVER w = 7 THEN avg(aov_usd) OVER w END AS rolling_aov_usd "
    f"FROM ({_DAILY}) WINDOW w AS (ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)"
)
