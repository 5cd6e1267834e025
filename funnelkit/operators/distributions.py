"""Distributions: item price box plots and purchasing-session revenue by arm."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.columns import capped
from funnelkit.operators.assignment import matched_arm
from funnelkit.operators.quantiles import exact_quantiles, quantiles_of_counts, sorted_counts
from funnelkit.operators.sessions import session_facts

# exp(-u^2 / 2) is exactly 0.0 in double precision beyond |u| of about 38.6.
KERNEL_REACH = 39.0


def box_plot_stats(values: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: count, exact quartiles (linear interpolation) and Tukey whiskers.

    The whiskers are the most extreme values within 1.5 IQR of the box.  The
    values are counted once, before any shuffle; quartiles and whiskers both
    come from these counts.
    """
    counts = sorted_counts(values, [group], value)
    q = quantiles_of_counts(counts, [group], value, [0.25, 0.5, 0.75])
    wide = q.groupBy(group).agg(
        F.first("n").cast("long").alias("n"),
        F.max(F.when(F.col("q") == 0.25, F.col("quantile"))).alias("q1"),
        F.max(F.when(F.col("q") == 0.5, F.col("quantile"))).alias("median"),
        F.max(F.when(F.col("q") == 0.75, F.col("quantile"))).alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    fences = wide.select(
        F.col(group).alias("_g"), (F.col("q1") - 1.5 * iqr).alias("_lo"), (F.col("q3") + 1.5 * iqr).alias("_hi")
    )
    v = F.col(value)
    whiskers = (
        counts.join(fences, counts[group].eqNullSafe(fences["_g"]))
        .groupBy("_g")
        .agg(
            F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_lo"),
            F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_hi"),
        )
    )
    return wide.join(whiskers, wide[group].eqNullSafe(whiskers["_g"])).select(
        group, "n", "whisker_lo", "q1", "median", "q3", "whisker_hi"
    )


def price_distribution(prices: DataFrame) -> DataFrame:
    """Box-plot statistics of viewed item prices per category, over every line (no sampling)."""
    return box_plot_stats(prices, "item_category", "price_in_usd")


def approx_price_distribution(prices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per category from mergeable sketches, with exact counts.

    ``percentile_approx`` keeps a bounded summary per group; with the default
    accuracy the rank error is at most n / 10,000.
    """
    qs = F.percentile_approx("price_in_usd", [0.25, 0.5, 0.75], accuracy)
    return prices.groupBy("item_category").agg(F.count(F.lit(1)).alias("n"), qs.alias("_q")).select(
        "item_category", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )


def purchasing_sessions(events: DataFrame, hash: str = "farmhash64") -> DataFrame:
    """Sessions that purchased with positive revenue, with the user's arm (NULL users excluded)."""
    return purchases_of_sessions(session_facts(events).withColumn("aa_group", matched_arm("user_pseudo_id", hash)))


def purchases_of_sessions(labelled: DataFrame) -> DataFrame:
    """:func:`purchasing_sessions` of sessions that have their arm."""
    bought = (F.col("reached_purchase") == 1) & (F.col("revenue_usd") > 0) & F.col("user_pseudo_id").isNotNull()
    return labelled.where(bought).select("user_pseudo_id", "session_id", "aa_group", "revenue_usd")


def revenue_summary(purchases: DataFrame) -> DataFrame:
    """Per arm: sessions, exact median and mean of session revenue (unclipped, unrounded)."""
    med = exact_quantiles(purchases, ["aa_group"], "revenue_usd", [0.5]).select(
        F.col("aa_group").alias("_g"), F.col("quantile").alias("median_usd")
    )
    stats = purchases.groupBy("aa_group").agg(F.count(F.lit(1)).alias("n"), F.avg("revenue_usd").alias("mean_usd"))
    return stats.join(med, stats["aa_group"].eqNullSafe(med["_g"]), "left").select("aa_group", "n", "median_usd", "mean_usd")


def revenue_density(purchases: DataFrame, cap: float = 500.0, points: int = 1000) -> DataFrame:
    """Gaussian kernel density of capped session revenue per arm on an even grid.

    Bandwidth is Scott's rule, ``h = sd * n^(-1/5)``; the grid spans
    ``[min - r/2, max + r/2]`` with ``r`` the range.  Equal values are counted
    first, and each distinct value only visits grid points within 39
    bandwidths (farther kernel terms are exactly zero in double precision), so
    the work is distinct values times nearby points rather than sessions times
    points.  An arm with fewer than two values or no spread yields no rows.
    """
    v = capped("revenue_usd", cap).alias("v")
    values = purchases.select("aa_group", v).where(F.col("v").isNotNull())
    counts = values.groupBy("aa_group", "v").agg(F.count(F.lit(1)).alias("c"))
    stats = (
        values.groupBy("aa_group")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.stddev_samp("v").alias("sd"),
            F.min("v").alias("vmin"),
            F.max("v").alias("vmax"),
        )
        .where((F.col("n") >= 2) & (F.col("sd") > 0))
    )
    r = F.col("vmax") - F.col("vmin")
    grid = stats.select(
        F.col("aa_group").alias("_g"),
        "n",
        (F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"),
        (F.col("vmin") - r / 2).alias("x0"),
        (2 * r / F.lit(points - 1)).alias("dx"),
    )
    joined = counts.join(grid, counts["aa_group"].eqNullSafe(grid["_g"]))
    reach = F.lit(KERNEL_REACH) * F.col("h")
    i_lo = F.greatest(F.lit(0), F.ceil((F.col("v") - reach - F.col("x0")) / F.col("dx")).cast("int"))
    i_hi = F.least(F.lit(points - 1), F.floor((F.col("v") + reach - F.col("x0")) / F.col("dx")).cast("int"))
    near = joined.where(i_lo <= i_hi).select(
        "_g", "v", "c", "h", "x0", "dx", F.explode(F.sequence(i_lo, i_hi)).alias("point_no")
    )
    x = F.col("x0") + F.col("point_no") * F.col("dx")
    u = (x - F.col("v")) / F.col("h")
    sums = near.groupBy("_g", "point_no").agg(F.sum(F.col("c") * F.exp(-u * u / 2)).alias("_k"))
    full = grid.select("_g", "n", "h", "x0", "dx", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_no"))
    out = full.join(sums, ["_g", "point_no"], "left")
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    return out.select(
        F.col("_g").alias("aa_group"),
        F.col("point_no").cast("long").alias("point_no"),
        (F.col("x0") + F.col("point_no") * F.col("dx")).alias("x"),
        (F.coalesce(F.col("_k"), F.lit(0.0)) / norm).alias("density"),
    )


def _arm_sql(select: str) -> str:
    from funnelkit.operators.assignment import with_assignment

    return with_assignment(select)


_PURCHASING = (
    "SELECT f.user_pseudo_id, f.session_id, g.aa_group, f.revenue_usd FROM funnel_flags f "
    "JOIN test_groups g ON f.user_pseudo_id = g.user_pseudo_id "
    "WHERE f.reached_purchase = 1 AND f.revenue_usd IS NOT NULL AND f.revenue_usd > 0"
)

# DuckDB (needs farm_fingerprint): purchasing sessions with positive revenue and their arm.
PURCHASING_SESSIONS_SQL = _arm_sql(_PURCHASING)

# DuckDB (needs farm_fingerprint): count, exact median and mean of session revenue per arm.
REVENUE_SUMMARY_SQL = _arm_sql(
    f"SELECT aa_group, count(*) AS n, quantile_cont(revenue_usd, 0.5) AS median_usd, avg(revenue_usd) AS mean_usd "
    f"FROM ({_PURCHASING}) GROUP BY 1"
)
