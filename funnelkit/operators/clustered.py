"""Tests of session conversion that respect the unit of randomisation, the user.

A user's sessions are alike, so a test that takes sessions as independent
claims too small an error.  Both tests here work on six sums per arm over its
users, which add up exactly in any order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.columns import safe_divide
from funnelkit.functions.farmhash import prefixed_fingerprints
from funnelkit.functions.stats import normal_two_sided_p, pooled_z
from funnelkit.operators.assignment import matched_arm
from funnelkit.operators.experiment import ARM_PREFIX, CRITICAL_Z

# Sums over users with s sessions of which c converted.
SUMS = {"users": "1", "sessions": "s", "conversions": "c", "cc": "c * c", "cs": "c * s", "ss": "s * s"}
ARM_SUMS = [f"{arm}_{name}" for arm in ARM_PREFIX.values() for name in SUMS]


def user_conversions(flags: DataFrame) -> DataFrame:
    """Per known user: sessions ``s`` and converting sessions ``c``, from the funnel flags."""
    known = flags.where(F.col("user_pseudo_id").isNotNull())
    return known.groupBy("user_pseudo_id").agg(F.count("*").alias("s"), F.sum("reached_purchase").cast("long").alias("c"))


def _exact(name: str) -> Column:
    return F.col(name).cast("decimal(38,0)")


def _rate_variance(arm: str) -> Column:
    """Cluster-robust variance of an arm's conversion rate; NULL for fewer than two users.

    The squared deviations ``(n c - x s)^2`` are summed in whole numbers, so
    users who all convert alike give exactly 0.
    """
    m, n, x, cc, cs, ss = (_exact(f"{arm}_{name}") for name in SUMS)
    spread = (n * n * cc - 2 * n * x * cs + x * x * ss).cast("double")
    users, sessions = F.col(f"{arm}_users").cast("double"), F.col(f"{arm}_sessions").cast("double")
    return safe_divide(users, users - 1) * safe_divide(safe_divide(spread, sessions * sessions), sessions * sessions)


def _rate(arm: str) -> Column:
    return safe_divide(f"{arm}_conversions", f"{arm}_sessions")


def clustered_z() -> Column:
    """z of treatment against control with the cluster-robust error; NULL where that is 0 or unknown."""
    return safe_divide(_rate("test") - _rate("ctrl"), F.sqrt(_rate_variance("ctrl") + _rate_variance("test")))


def clustered_experiment(flags: DataFrame, hash: str = "farmhash64") -> DataFrame:
    """One-row A/A comparison of session conversion with an error that allows for several sessions per user.

    ``variance_ratio`` compares the error's square with that of independent
    sessions: above 1, the plain session test is too sure of itself.  Anything
    divided by zero is NULL.
    """
    users = user_conversions(flags).withColumn("arm", matched_arm("user_pseudo_id", hash))
    sums = users.agg(
        *[
            F.coalesce(F.sum(F.when(F.col("arm") == arm, F.expr(what).cast("decimal(28,0)"))), F.lit(0)).cast("decimal(38,0)").alias(f"{prefix}_{name}")
            for arm, prefix in ARM_PREFIX.items()
            for name, what in SUMS.items()
        ]
    )
    pc, pt = _rate("ctrl"), _rate("test")
    variance = _rate_variance("ctrl") + _rate_variance("test")
    independent = safe_divide(pc * (1 - pc), "ctrl_sessions") + safe_divide(pt * (1 - pt), "test_sessions")
    return sums.select(
        *[F.col(f"{arm}_{unit}").cast("long").alias(f"{arm}_{unit}") for arm in ARM_PREFIX.values() for unit in ("users", "sessions")],
        (pc * 100).alias("ctrl_rate_pct"),
        (pt * 100).alias("test_rate_pct"),
        ((pt - pc) * 100).alias("lift_pct"),
        (F.sqrt(variance) * 100).alias("standard_error_pct"),
        clustered_z().alias("z_score"),
        normal_two_sided_p(clustered_z()).alias("p_value"),
        safe_divide(variance, independent).alias("variance_ratio"),
    )


def _split_sums(splits: int):
    """For each split, the six sums over the users of either arm.

    A user is in the control arm of split k if the fingerprint of ``k:user`` is even.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [u.encode() for u in batch.column(0).to_pylist()]
            s, c = (batch.column(i).to_numpy() for i in (1, 2))
            values = np.stack([np.ones_like(s), s, c, c * c, c * s, s * s])
            everyone, rows = values.sum(axis=1), []
            for k in range(1, splits + 1):
                control = values[:, prefixed_fingerprints(f"{k}:".encode(), ids) % 2 == 0].sum(axis=1)
                rows.append([k, *control.tolist(), *(everyone - control).tolist()])
            yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in zip(*rows)], names=["split", *ARM_SUMS])

    return run


def repeated_aa_tests(flags: DataFrame, splits: int = 200) -> DataFrame:
    """The A/A test repeated over independent splits of the users: counts per arm and both z-scores.

    ``z_score`` takes sessions as independent, ``user_z_score`` allows for
    several sessions per user.  Sessions are rolled up to users once; each
    task then adds up all splits of its users, so only sums are shuffled.
    """
    parts = user_conversions(flags).mapInArrow(_split_sums(splits), ", ".join(f"{name} long" for name in ("split", *ARM_SUMS)))
    sums = parts.groupBy("split").agg(*[F.sum(_exact(name)).alias(name) for name in ARM_SUMS])
    every = flags.sparkSession.range(1, splits + 1).select(F.col("id").alias("split"))
    arms = every.join(sums, "split", "left").fillna(0)
    return arms.select(
        "split",
        *[F.col(f"{arm}_{what}").cast("long").alias(f"{arm}_{what}") for arm in ARM_PREFIX.values() for what in ("sessions", "conversions")],
        pooled_z("ctrl_conversions", "ctrl_sessions", "test_conversions", "test_sessions").alias("z_score"),
        clustered_z().alias("user_z_score"),
    )


def false_positive_shares(tests: DataFrame) -> DataFrame:
    """Share of splits that each score calls significant, per level; a sound test comes near ``expected``.

    Splits whose score is NULL don't count.
    """
    scores = F.explode(F.array(*[F.struct(F.lit(c).alias("score"), F.abs(c).alias("z")) for c in ("z_score", "user_z_score")]))
    levels = F.explode(
        F.array(*[F.struct(F.lit(int(name[-2:])).alias("level"), F.lit(z).alias("limit")) for name, z in CRITICAL_Z.items()])
    )
    long = tests.select(scores.alias("t"), "*").select("t.*", levels.alias("l"))
    return long.groupBy("score", "l.level").agg(
        F.count("z").alias("splits"),
        F.avg((F.col("z") > F.col("l.limit")).cast("double")).alias("significant_share"),
        F.first(1 - F.col("l.level") / 100).alias("expected"),
    )
