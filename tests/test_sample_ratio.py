"""Sample-ratio check against a brute-force count over small hand-built hits."""

import math

import pytest

from funnelkit.functions.farmhash import fingerprint64_text
from funnelkit.operators.experiment import sample_ratio_check

from .helpers import hit, staged_df


def _arm(user):
    return "control" if fingerprint64_text(user) % 2 == 0 else "treatment"


def _brute(hits, share=0.5):
    sessions = {}
    for h in hits:
        if h["user_pseudo_id"] is None:
            continue
        sessions.setdefault(h["user_pseudo_id"], set())
        if h["session_id"] is not None:
            sessions[h["user_pseudo_id"]].add(h["session_id"])
    out = {}
    for unit in ("users", "sessions"):
        c = t = 0
        for user, s in sessions.items():
            n = 1 if unit == "users" else len(s)
            if _arm(user) == "control":
                c += n
            else:
                t += n
        total = c + t
        ec, et = total * share, total * (1 - share)
        chi2 = (c - ec) ** 2 / ec + (t - et) ** 2 / et
        out[unit] = (c, t, chi2, math.erfc(math.sqrt(chi2) / math.sqrt(2)))
    return out


def test_sample_ratio_matches_brute_force(spark):
    hits = []
    for i in range(40):
        user = f"user-{i}"
        for s in range(1 + i % 3):
            hits.append(hit(user=user, session=100 + s))
            hits.append(hit(user=user, session=100 + s))  # the same hit twice
    hits.append(hit(user=None, session=7))  # hit without a user: in no unit
    hits.append(hit(user="user-0", session=None))  # hit outside any session: user counts, no session
    hits.append(hit(user="late-user", session=None))  # user seen only outside sessions
    got = {r["unit"]: r for r in sample_ratio_check(staged_df(spark, hits)).collect()}
    want = _brute(hits)
    assert set(got) == {"users", "sessions"}
    for unit, (c, t, chi2, p) in want.items():
        r = got[unit]
        assert (r["control"], r["treatment"]) == (c, t)
        assert r["expected_control_share"] == 0.5
        assert r["control_share"] == pytest.approx(c / (c + t))
        assert r["chi_square"] == pytest.approx(chi2, rel=1e-12, abs=1e-12)
        assert r["p_value"] == pytest.approx(p, rel=1e-9)
        assert r["srm_detected"] == (p < 0.001)


def test_sample_ratio_flags_a_lopsided_split(spark):
    control = [u for u in (f"c{i}" for i in range(2000)) if _arm(u) == "control"][:300]
    treatment = [u for u in (f"t{i}" for i in range(2000)) if _arm(u) == "treatment"][:100]
    hits = [hit(user=u, session=1) for u in control + treatment]
    rows = {r["unit"]: r for r in sample_ratio_check(staged_df(spark, hits)).collect()}
    assert (rows["users"]["control"], rows["users"]["treatment"]) == (300, 100)
    assert rows["users"]["chi_square"] == pytest.approx(100.0)
    assert rows["users"]["srm_detected"] is True


def test_sample_ratio_without_users(spark):
    rows = sample_ratio_check(staged_df(spark, [hit(user=None, session=1)])).collect()
    assert {r["unit"]: (r["control"], r["treatment"], r["chi_square"], r["p_value"]) for r in rows} == {
        "users": (0, 0, None, None),
        "sessions": (0, 0, None, None),
    }
