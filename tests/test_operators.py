"""Unit scenarios, published goldens and edge cases of the operators, on tables built in the test."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from funnelkit.functions.columns import round_half_away
from funnelkit.operators import commerce, experiment, funnel, profile, quality, sessions, traffic
from funnelkit.operators.assignment import assign_groups, distinct_users
from funnelkit.operators.staging import flatten_events, param_lookup_audit
from funnelkit.schemas import RAW_EVENT_SCHEMA

from .helpers import hit, staged_df

STEP_COLS = ["reached_session_start", "reached_view_item", "reached_add_to_cart", "reached_begin_checkout", "reached_purchase"]


def flags_of(df):
    return {(r["user_pseudo_id"], r["session_id"]): r for r in df.collect()}


def test_funnel_unit_scenarios(spark):
    hits = [hit("user_A", 100, s) for s in ["session_start", "view_item", "add_to_cart", "begin_checkout"]]
    hits.append(hit("user_A", 100, "purchase", revenue_usd=42.5, transaction_id="TXN001"))
    hits += [hit("user_B", 200, "session_start"), hit("user_B", 200, "view_item")]
    hits += [hit("user_C", 300, "page_view")]
    got = flags_of(sessions.funnel_flags(staged_df(spark, hits)))
    assert [got[("user_A", 100)][c] for c in STEP_COLS] == [1, 1, 1, 1, 1]
    assert (got[("user_A", 100)]["revenue_usd"], got[("user_A", 100)]["transaction_id"]) == (42.5, "TXN001")
    assert [got[("user_B", 200)][c] for c in STEP_COLS] == [1, 1, 0, 0, 0]
    assert got[("user_B", 200)]["revenue_usd"] is None and got[("user_B", 200)]["transaction_id"] is None
    assert [got[("user_C", 300)][c] for c in STEP_COLS] == [0, 0, 0, 0, 0]


def test_flags_need_only_five_columns(spark):
    df = spark.createDataFrame(
        [("u", 1, "purchase", 5.0, "T"), ("u", 1, "view_item", None, None)],
        "user_pseudo_id string, session_id bigint, event_name string, revenue_usd double, transaction_id string",
    )
    r = sessions.funnel_flags(df).collect()[0]
    assert r["reached_purchase"] == 1 and r["reached_view_item"] == 1 and r["revenue_usd"] == 5.0


def test_largest_purchase_and_independent_transaction(spark):
    hits = [
        hit("u", 1, "purchase", revenue_usd=30.0, transaction_id="T1"),
        hit("u", 1, "purchase", revenue_usd=10.0, transaction_id="T2"),
    ]
    staged = staged_df(spark, hits)
    r = sessions.funnel_flags(staged).collect()[0]
    assert (r["revenue_usd"], r["transaction_id"]) == (30.0, "T2")
    assert profile.dataset_overview(staged).collect()[0]["total_revenue_usd"] == 40.0


def test_greatest_attribute_per_column(spark):
    hits = [
        hit("u", 1, traffic_source="alpha", traffic_medium="z"),
        hit("u", 1, traffic_source="beta", traffic_medium="a"),
    ]
    r = sessions.build_sessions(staged_df(spark, hits)).collect()[0]
    assert (r["traffic_source"], r["traffic_medium"]) == ("beta", "z")
    conflicts = {c["attribute"]: c for c in sessions.session_attribute_conflicts(staged_df(spark, hits)).collect()}
    assert conflicts["traffic_source"]["chosen_value"] == "beta" and conflicts["traffic_medium"]["distinct_values"] == 2


def test_duration_truncates(spark):
    hits = [hit("u", 1, seconds=0.9), hit("u", 1, seconds=2.1), hit("v", 2, seconds=5)]
    got = {r["user_pseudo_id"]: r["session_duration_seconds"] for r in sessions.build_sessions(staged_df(spark, hits)).collect()}
    assert got == {"u": 1, "v": 0}


def test_sessions_do_not_collide(spark):
    hits = [hit("1", 23), hit("12", 3)]
    assert profile.dataset_overview(staged_df(spark, hits)).collect()[0]["unique_sessions"] == 2


def test_null_user_segment(spark):
    hits = [hit(None, 5, "session_start"), hit("u", 1, "session_start", device_category="desktop")]
    mart = {(r["aa_group"], r["device_category"]): r for r in funnel.build_funnel_mart(staged_df(spark, hits)).collect()}
    assert mart[(None, None)]["total_sessions"] == 0
    assert mart[(None, None)]["n_session_start"] == 1


def test_unordered_funnel_rates(spark):
    hits = [
        hit("u", 1, "purchase", revenue_usd=1.0, device_category="desktop"),
        hit("u", 1, "begin_checkout", device_category="desktop"),
        hit("u", 2, "purchase", revenue_usd=1.0, device_category="desktop"),
    ]
    mart = funnel.build_funnel_mart(staged_df(spark, hits))
    r = mart.collect()[0]
    assert r["purchase_rate_pct"] == 200.0
    totals = funnel.funnel_totals(mart)
    drops = {d["from_step"]: d["dropoff_pct"] for d in funnel.funnel_dropoff(totals).collect()}
    assert drops["begin_checkout"] == -100.0
    assert drops["session_start"] is None
    rep = {(q["check_name"]): q["status"] for q in quality.quality_report({"funnel_mart": mart}).collect()}
    assert rep["expression.n_purchase"] == "warn"


def test_user_without_session_is_assigned_only(spark):
    hits = [hit("solo", None, "page_view"), hit("u", 1)]
    staged = staged_df(spark, hits)
    users = {r["user_pseudo_id"] for r in assign_groups(distinct_users(staged)).collect()}
    assert "solo" in users
    assert "solo" not in {r["user_pseudo_id"] for r in sessions.build_sessions(staged).collect()}


def test_session_on_two_dates_counts_on_each(spark):
    hits = [hit("u", 1, event_date="20260201"), hit("u", 1, event_date="20260202", seconds=3600)]
    rows = profile.daily_sessions_purchases(staged_df(spark, hits)).collect()
    assert sorted(r["sessions"] for r in rows) == [1, 1]


def test_sessions_per_user_drops_tail(spark):
    hits = [hit(f"u{n}", s) for n in range(1, 32) for s in range(n)]
    rows = profile.sessions_per_user(staged_df(spark, hits)).collect()
    assert len(rows) == 30 and max(r["sessions"] for r in rows) == 30


def test_histogram_buckets(spark):
    df = spark.createDataFrame([(59, 0), (60, 19), (3600, 20), (9000, 45)], "session_duration_seconds bigint, pageviews bigint")
    d = {r["duration_min"]: r["sessions"] for r in profile.session_duration_histogram(df).collect()}
    assert d == {0: 1, 1: 1, 60: 2}
    p = {r["pageviews_bucket"]: r["sessions"] for r in profile.pageview_histogram(df).collect()}
    assert p == {0: 1, 19: 1, 20: 2}


def test_small_limits(spark):
    hits = [hit("u", i, f"e{i % 5}") for i in range(20)]
    assert profile.top_events(staged_df(spark, hits), k=3).count() == 3
    top = profile.top_events(staged_df(spark, hits), k=3).collect()
    assert [r["event_name"] for r in top] == ["e0", "e1", "e2"]


def test_rolling_window_rows(spark):
    df = spark.createDataFrame([(dt.date(2026, 2, i), float(i)) for i in range(1, 10)], "date date, aov_usd double")
    got = [r["rolling_aov_usd"] for r in commerce.rolling_aov(df).orderBy("date").collect()]
    assert got == [None, None, None, 4.0, 5.0, 6.0, None, None, None]


def test_checks_let_null_pass(spark):
    df = spark.createDataFrame([(None, None), ("desktop", 1), ("Desktop", 2), ("smart tv", None)], "d string, x bigint")
    bad = {r["value"]: r["n"] for r in quality.check_accepted_values(df, "d", ["desktop", "mobile", "tablet"]).collect()}
    assert bad == {"Desktop": 1, "smart tv": 1}
    assert quality.check_expression(df, "x <= 1").count() == 1
    assert quality.check_not_null(df, "d").count() == 1
    dup = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",)], "v string")
    assert {r["value"]: r["n"] for r in quality.check_unique(dup, "v").collect()} == {"a": 2}


def test_rounding_half_away_on_binary_value(spark):
    df = spark.createDataFrame([(1.005,), (2.5,), (-2.5,), (-0.001,), (0.125,)], "x double")
    got = [r[0] for r in df.select(round_half_away("x", 2)).collect()]
    assert got == [1.0, 2.5, -2.5, 0.0, 0.13]
    assert math.copysign(1, got[3]) == 1.0


def _raw(spark, params):
    row = {
        "event_date": "20260201",
        "event_timestamp": 1769947200000000,
        "event_name": "page_view",
        "event_params": params,
        "user_pseudo_id": "1.2",
        "ecommerce": None,
        "items": None,
        "traffic_source": None,
        "device": None,
        "geo": None,
    }
    return spark.createDataFrame([row], RAW_EVENT_SCHEMA)


def p(key, s=None, i=None):
    return {"key": key, "value": {"string_value": s, "int_value": i}}


def test_param_lookup_slots(spark):
    raw = _raw(spark, [p("session_engaged", i=1), p("ga_session_id", i=7), p("ignore_referrer", s="t"), p("ignore_referrer", s="t")])
    r = flatten_events(raw).collect()[0]
    assert r["session_id"] == 7 and r["session_engaged"] is None and r["page_title"] is None
    null_params = flatten_events(_raw(spark, None)).collect()[0]
    assert null_params["session_id"] is None
    audit = {a["param_key"]: a for a in param_lookup_audit(raw).collect()}
    assert audit["session_engaged"]["hits_other_slot_only"] == 1
    assert audit["ga_session_id"]["hits_expected_slot"] == 1


def test_repeated_requested_key_fails(spark):
    raw = _raw(spark, [p("ga_session_id", i=7), p("ga_session_id", i=8)])
    with pytest.raises(Exception, match="more than once|DUPLICATED_MAP_KEY|Duplicate map key"):
        flatten_events(raw).collect()


def test_experiment_degenerate_inputs(spark):
    empty = staged_df(spark, [])
    rows = experiment.build_experiment_mart(empty).collect()
    assert len(rows) == 1 and rows[0]["z_score"] is None and rows[0]["is_significant_95"] is None
    no_conv = staged_df(spark, [hit(f"user{i}", 1, "session_start") for i in range(20)])
    r = experiment.build_experiment_mart(no_conv).collect()[0]
    assert r["z_score"] is None and r["is_significant_90"] is None


def test_funnel_golden_rates(spark):
    """Published mart rows: counts in, rates and order values out."""
    cols = "aa_group string, device_category string, total_sessions bigint, n_session_start bigint, n_view_item bigint, " \
           "n_add_to_cart bigint, n_begin_checkout bigint, n_purchase bigint, total_revenue_usd double"
    counts = spark.createDataFrame(
        [
            ("control", "desktop", 104225, 102695, 22383, 4389, 3217, 1396, 91285.0),
            ("control", "tablet", 3970, 3909, 853, 171, 121, 47, 2785.0),
            ("treatment", "tablet", 4032, 3970, 847, 150, 119, 57, 3125.0),
        ],
        cols,
    )
    got = {(r["aa_group"], r["device_category"]): r for r in funnel.funnel_metrics(counts).collect()}
    r = got[("control", "desktop")]
    assert (r["view_item_rate_pct"], r["add_to_cart_rate_pct"], r["begin_checkout_rate_pct"], r["purchase_rate_pct"]) == (21.80, 19.61, 73.30, 43.39)
    assert (r["overall_conversion_rate_pct"], r["avg_order_value_usd"], r["revenue_per_session_usd"]) == (1.34, 65.39, 0.88)
    r = got[("treatment", "tablet")]
    assert (r["purchase_rate_pct"], r["avg_order_value_usd"], r["revenue_per_session_usd"]) == (47.90, 54.82, 0.78)


def test_experiment_golden(spark):
    stats = spark.createDataFrame(
        [("control", 180227, 2458, 2458 / 180227, 160024.0, 160024 / 2458), ("treatment", 179902, 2390, 2390 / 179902, 158766.0, 158766 / 2390)],
        "aa_group string, sessions bigint, conversions bigint, conversion_rate double, revenue_usd double, aov_usd double",
    )
    r = experiment.experiment_results(experiment.pivot_groups(stats)).collect()[0]
    assert (r["ctrl_conversion_rate_pct"], r["test_conversion_rate_pct"]) == (1.3638, 1.3285)
    assert (r["absolute_lift_pct"], r["relative_lift_pct"]) == (-0.0353, -2.59)
    assert round(r["z_score"], 2) == -0.92
    assert (r["is_significant_90"], r["is_significant_95"], r["is_significant_99"]) == (False, False, False)
    one = spark.createDataFrame([r.asDict()])
    pz = experiment.ztest_p_value(one).collect()[0]
    assert pz["p_value"] == pytest.approx(math.erfc(abs(r["z_score"]) / math.sqrt(2)), rel=1e-12)
    ci = {c["aa_group"]: c for c in experiment.conversion_intervals(one).collect()}
    assert ci["control"]["half_width_pct"] == pytest.approx(0.053548, abs=5e-7)
    assert ci["treatment"]["half_width_pct"] == pytest.approx(0.052907, abs=5e-7)


def test_p_value_of_published_z(spark):
    df = spark.createDataFrame([(-0.92,), (None,)], "z_score double")
    got = [r["p_value"] for r in experiment.ztest_p_value(df).collect()]
    assert got[0] == pytest.approx(0.357573, abs=5e-7) and got[1] is None


def test_swapping_arms_negates_z(spark):
    a = spark.createDataFrame([("control", 1000, 30, 0.03, 1.0, 1.0), ("treatment", 900, 20, 20 / 900, 1.0, 1.0)],
                              "aa_group string, sessions bigint, conversions bigint, conversion_rate double, revenue_usd double, aov_usd double")
    b = a.withColumn("aa_group", F.when(F.col("aa_group") == "control", "treatment").otherwise("control"))
    za = experiment.experiment_results(experiment.pivot_groups(a)).collect()[0]["z_score"]
    zb = experiment.experiment_results(experiment.pivot_groups(b)).collect()[0]["z_score"]
    assert za == -zb and za != 0


def test_top_countries_excludes_placeholders(spark):
    df = spark.createDataFrame([(c,) for c in ["Chile", "Chile", "", "(not set)", None, "Éire"]], "country string")
    got = [(r["country"], r["sessions"]) for r in traffic.top_countries(df).collect()]
    assert got == [("Chile", 2), ("Éire", 1)]
