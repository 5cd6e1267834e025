"""Distributions against brute-force computations on rows built in the test and on the stored tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelkit import jobs
from funnelkit.operators.distributions import (
    approx_price_distribution,
    box_plot_stats,
    price_distribution,
    revenue_density,
    revenue_summary,
)
from funnelkit.operators.quantiles import exact_quantiles

from .conftest import sf_dir


def test_box_plot_example(spark):
    df = spark.createDataFrame([("Bags", float(v)) for v in [1, 2, 3, 4, 100]], "item_category string, price_in_usd double")
    r = price_distribution(df).collect()[0]
    assert (r["n"], r["q1"], r["median"], r["q3"], r["whisker_lo"], r["whisker_hi"]) == (5, 2.0, 3.0, 4.0, 1.0, 4.0)


def test_exact_quantiles_with_skewed_group(spark):
    rng = np.random.default_rng(7)
    hot = rng.integers(0, 5000, 30000) / 100.0
    rows = [("hot", float(v)) for v in hot] + [("cold", 1.0), ("cold", 3.0), (None, 2.0), ("cold", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r["g"], r["q"]): r["quantile"] for r in exact_quantiles(df, ["g"], "v", [0.1, 0.5, 0.99]).collect()}
    for q in (0.1, 0.5, 0.99):
        assert got[("hot", q)] == pytest.approx(np.quantile(hot, q), abs=1e-9)
        assert got[("cold", q)] == pytest.approx(np.quantile([1.0, 3.0], q), abs=1e-9)
        assert got[(None, q)] == 2.0


def _kde(values, points=1000):
    v = np.asarray(values, dtype=float)
    n = len(v)
    h = v.std(ddof=1) * n ** (-0.2)
    r = v.max() - v.min()
    grid = np.linspace(v.min() - r / 2, v.max() + r / 2, points)
    dens = np.exp(-(((grid[:, None] - v[None, :]) / h) ** 2) / 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    return grid, dens


def test_density_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    ctrl = list(np.round(rng.lognormal(4, 0.8, 400), 2)) + [900.0, 1500.0]  # two above the cap
    test = list(np.round(rng.lognormal(4.1, 0.7, 300), 2))
    rows = [("control", float(v)) for v in ctrl] + [("treatment", float(v)) for v in test] + [("lonely", 5.0)]
    df = spark.createDataFrame(rows, "aa_group string, revenue_usd double")
    got = revenue_density(df).toPandas()
    assert set(got["aa_group"]) == {"control", "treatment"}
    for arm, vals in (("control", ctrl), ("treatment", test)):
        g = got[got.aa_group == arm].sort_values("point_no")
        assert list(g.point_no) == list(range(1000))
        grid, dens = _kde(np.minimum(vals, 500.0))
        np.testing.assert_allclose(g.x.to_numpy(), grid, rtol=1e-12, atol=1e-9)
        np.testing.assert_allclose(g.density.to_numpy(), dens, rtol=1e-9, atol=1e-15)
        area = np.trapezoid(g.density.to_numpy(), g.x.to_numpy())
        assert area == pytest.approx(1.0, abs=0.01)


def test_density_narrow_kernel_reaches_only_nearby_points(spark):
    vals = [float(v) for v in np.linspace(0, 500, 5000)] + [250.0] * 20000
    df = spark.createDataFrame([("control", v) for v in vals], "aa_group string, revenue_usd double")
    got = revenue_density(df).where(F.col("aa_group") == "control").orderBy("point_no").toPandas()
    grid, dens = _kde(vals)
    np.testing.assert_allclose(got.density.to_numpy(), dens, rtol=1e-9, atol=1e-15)


def test_revenue_summary_exact_median(spark):
    rows = [("control", v) for v in [1.0, 2.0, 2.0, 10.0]] + [("treatment", v) for v in [5.0, 7.0, 9.0]]
    df = spark.createDataFrame(rows, "aa_group string, revenue_usd double")
    got = {r["aa_group"]: r for r in revenue_summary(df).collect()}
    assert (got["control"]["n"], got["control"]["median_usd"], got["control"]["mean_usd"]) == (4, 2.0, 3.75)
    assert (got["treatment"]["median_usd"], got["treatment"]["mean_usd"]) == (7.0, 7.0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quartiles_within_rank_bound(spark, folder):
    prices = jobs.viewed_item_prices(spark, sf_dir(folder))
    approx = {r["item_category"]: r for r in approx_price_distribution(prices).collect()}
    by_cat = {}
    for r in prices.collect():
        by_cat.setdefault(r["item_category"], []).append(r["price_in_usd"])
    for cat, vals in by_cat.items():
        s = sorted(vals)
        n = len(s)
        assert approx[cat]["n"] == n
        for q, col in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            target = math.ceil(q * n)
            v = approx[cat][col]
            lo = s.index(v) + 1
            hi = n - s[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (cat, q)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_overview_within_five_percent(spark, folder):
    exact = jobs.dataset_overview(spark, sf_dir(folder)).collect()[0]
    approx = jobs.approx_dataset_overview(spark, sf_dir(folder)).collect()[0]
    assert approx["total_events"] == exact["total_events"]
    assert (approx["first_date"], approx["last_date"]) == (exact["first_date"], exact["last_date"])
    for c in ("unique_users", "unique_sessions", "transactions"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]


def test_box_plot_groups_nulls(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 2.0)], "g string, v double")
    got = {r["g"]: r for r in box_plot_stats(df, "g", "v").collect()}
    assert got[None]["median"] == 2.0 and got["a"]["q1"] == 2.0
