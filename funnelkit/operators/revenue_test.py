"""Two-sample Kolmogorov-Smirnov test of session revenue between the arms."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.columns import safe_divide
from funnelkit.sources.tables import shared_dir

ARMS = {"control": "ctrl_n", "treatment": "test_n"}


def kolmogorov_p(scaled: Column) -> Column:
    """Two-sided p-value of the limiting distribution at ``scaled`` = D * sqrt(n m / (n + m)).

    The alternating series converges fast from 1 on; below, the equivalent
    theta series does.  Five terms of either reach double precision.
    """
    tail = sum((2 * (-1) ** (k - 1) * F.exp(-2 * k * k * scaled * scaled) for k in range(1, 6)), F.lit(0.0))
    odd = [(2 * k - 1) ** 2 * math.pi**2 / 8 for k in range(1, 6)]
    below = math.sqrt(2 * math.pi) / scaled * sum((F.exp(-a / (scaled * scaled)) for a in odd), F.lit(0.0))
    return F.when(scaled == 0, F.lit(1.0)).when(scaled >= 1, tail).otherwise(1 - below)


def revenue_distribution_test(purchases: DataFrame) -> DataFrame:
    """Whether purchasing sessions of both arms have the same revenue distribution: one row.

    ``purchases`` has ``aa_group`` and ``revenue_usd`` per session.  Equal
    revenues are counted first and taken together.  The counts are spread over
    tasks by ranges of revenue; each range starts from the totals of those
    before it, so no task holds an arm.  Gaps are compared in whole numbers.
    An arm without rows gives NULL.
    """
    shared_dir(purchases.sparkSession)
    counts = purchases.groupBy("revenue_usd").agg(*[F.count_if(F.col("aa_group") == arm).alias(n) for arm, n in ARMS.items()])
    # The checkpoint fixes which range every revenue is in.
    ranges = counts.repartitionByRange("revenue_usd").withColumn("part", F.spark_partition_id()).checkpoint()
    sums = ranges.groupBy("part").agg(*[F.sum(n).alias(n) for n in ARMS.values()])
    n_ctrl, n_test = (n or 0 for n in sums.agg(*[F.sum(n) for n in ARMS.values()]).first())

    # One row per range.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("part", *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"before_{n}") for n in ARMS.values()])
    upto = Window.partitionBy("part").orderBy("revenue_usd").rowsBetween(Window.unboundedPreceding, 0)
    c, t = ((F.sum(n).over(upto) + F.col(f"before_{n}")).cast("decimal(19,0)") for n in ARMS.values())
    gap = F.abs(c * F.lit(n_test).cast("decimal(18,0)") - t * F.lit(n_ctrl).cast("decimal(18,0)"))
    widest = ranges.join(starts, "part").select(gap.alias("gap")).agg(F.max("gap").cast("double").alias("gap"))

    d = safe_divide("gap", F.lit(float(n_ctrl * n_test)))
    scale = (n_ctrl * n_test / max(n_ctrl + n_test, 1)) ** 0.5
    return widest.select(
        F.lit(n_ctrl).cast("long").alias("ctrl_n"),
        F.lit(n_test).cast("long").alias("test_n"),
        d.alias("ks_statistic"),
        kolmogorov_p(d * scale).alias("p_value"),
    )
