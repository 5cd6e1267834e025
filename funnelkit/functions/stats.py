"""Statistics expressed as JVM-side column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normal_two_sided_p(z: Column | str) -> Column:
    """Two-sided p-value ``2 * (1 - Phi(|z|))`` of a standard-normal statistic.

    Evaluated as ``erfc(|z| / sqrt 2)`` through commons-math3, which ships with
    Spark, so it stays in the JVM.  NULL (or NaN) z gives NULL.
    """
    zc = _c(z).cast("double")
    erfc = F.call_function(
        "java_method",
        F.lit("org.apache.commons.math3.special.Erf"),
        F.lit("erfc"),
        F.abs(zc) / F.lit(math.sqrt(2.0)),
    ).cast("double")
    return F.when(zc.isNotNull() & ~F.isnan(zc), erfc)


def pooled_z(x_c: Column | str, n_c: Column | str, x_t: Column | str, n_t: Column | str) -> Column:
    """Pooled two-proportion z statistic, without continuity correction.

    ``z = (p_t - p_c) / sqrt(q (1 - q) (1/n_c + 1/n_t))`` with ``q`` the pooled
    rate.  Any zero denominator or NULL operand gives NULL (never an error).
    """
    xc, nc, xt, nt = (_c(v).cast("double") for v in (x_c, n_c, x_t, n_t))
    p_c = F.try_divide(xc, nc)
    p_t = F.try_divide(xt, nt)
    q = F.try_divide(xc + xt, nc + nt)
    var = q * (F.lit(1.0) - q) * (F.try_divide(F.lit(1.0), nc) + F.try_divide(F.lit(1.0), nt))
    return F.when(var > 0, (p_t - p_c) / F.sqrt(var))
