"""Exact quantiles per group without gathering a group in one task.

Spark's exact ``percentile`` merges every distinct value of a group into one
task.  Here the distinct values (with their multiplicities) are range
partitioned on (group, value), so a large group is spread over many tasks.
Per-partition totals (one row per group and partition) give each partition's
rank offset; only the partitions holding a target rank are then searched, each
by a window bounded by its own partition.  The result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.sources.tables import shared_dir


def _same_groups(left: Sequence[str], right: Sequence[str]):
    conds = [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(left, right)]
    return reduce(lambda x, y: x & y, conds, F.lit(True))


def sorted_counts(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Distinct non-NULL values per group with their counts ``_c``, in sorted runs numbered by ``_pid``."""
    shared_dir(df.sparkSession)
    g = list(groups)
    vc = df.where(F.col(value).isNotNull()).groupBy(*g, value).agg(F.count(F.lit(1)).alias("_c"))
    # Range partitioning puts contiguous (group, value) ranges in each task; the
    # checkpoint fixes which partition every row landed in.
    return (
        vc.repartitionByRange(*[F.col(c).asc_nulls_first() for c in g], F.col(value))
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Quantiles of ``value`` per group at each probability, linearly interpolated.

    The quantile at ``q`` lies at 0-based position ``(n - 1) q`` among the
    group's sorted non-NULL values; between two order statistics it is
    interpolated.  Returns ``(*groups, q, quantile, n)``; NULL group keys form
    their own group.
    """
    return quantiles_of_counts(sorted_counts(df, groups, value), groups, value, probs)


def quantiles_of_counts(ordered: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """:func:`exact_quantiles` of values that :func:`sorted_counts` has counted."""
    g = list(groups)
    parts = ordered.groupBy(*g, "_pid").agg(F.sum("_c").alias("_pc"))
    by_group = Window.partitionBy(*g) if g else Window.partitionBy(F.lit(0))
    parts = parts.withColumn(
        "_offset", F.coalesce(F.sum("_pc").over(by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).withColumn("_n", F.sum("_pc").over(by_group))

    # Target ranks: both order statistics around (n - 1) q, per group and q.
    tg = [f"_t{i}" for i in range(len(g))]
    pos = (F.col("_n") - 1) * F.col("q")
    targets = (
        parts.select(*[F.col(c).alias(t) for c, t in zip(g, tg)], "_n")
        .distinct()
        .select(*tg, "_n", F.explode(F.array(*[F.lit(float(q)) for q in probs])).alias("q"))
        .select(*tg, "_n", "q", F.explode(F.array(F.floor(pos).cast("long"), F.ceil(pos).cast("long"))).alias("_r"))
        .distinct()
    )
    # The partition holding each target rank (both sides have a few rows per group).
    located = targets.join(
        parts.select(*g, F.col("_pid").alias("_tpid"), "_offset", "_pc"),
        _same_groups(tg, g) & (F.col("_offset") <= F.col("_r")) & (F.col("_r") < F.col("_offset") + F.col("_pc")),
    ).select(*tg, "q", "_r", "_tpid", "_offset")

    # Running counts inside each selected partition; a window is bounded by one partition.
    within = Window.partitionBy(*g, "_pid").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = ordered.join(located.select(F.col("_tpid").alias("_pid")).distinct(), "_pid").withColumn(
        "_upto", F.sum("_c").over(within)
    )
    hits = ranked.join(
        located,
        _same_groups(g, tg)
        & (F.col("_pid") == F.col("_tpid"))
        & (F.col("_offset") + F.col("_upto") - F.col("_c") <= F.col("_r"))
        & (F.col("_r") < F.col("_offset") + F.col("_upto")),
    ).select(*tg, "q", "_r", F.col(value).alias("_v"))

    lo_hi = hits.groupBy(*tg, "q").agg(
        F.min_by("_v", "_r").alias("_lo"), F.max_by("_v", "_r").alias("_hi"), F.min("_r").alias("_rlo")
    )
    sizes = targets.select(*tg, F.col("_n").alias("n"), F.col("q").alias("_q")).distinct()
    out = lo_hi.join(sizes.withColumnsRenamed({t: f"{t}s" for t in tg}), _same_groups(tg, [f"{t}s" for t in tg]) & (F.col("q") == F.col("_q")))
    frac = (F.col("n") - 1) * F.col("q") - F.col("_rlo")
    return out.select(
        *[F.col(t).alias(c) for t, c in zip(tg, g)],
        "q",
        (F.col("_lo") + frac * (F.col("_hi") - F.col("_lo"))).alias("quantile"),
        "n",
    )
