"""Repeat-purchase share per arm against a brute-force count."""

from funnelkit.functions.farmhash import fingerprint64_text
from funnelkit.operators.experiment import repeat_purchase_rate

from .helpers import hit, staged_df


def _brute(hits):
    bought = {}
    for h in hits:
        u, s = h["user_pseudo_id"], h["session_id"]
        if u is None or s is None:
            continue
        sessions = bought.setdefault(u, set())
        if h["event_name"] == "purchase":
            sessions.add(s)
    out = {}
    for u, sessions in bought.items():
        if not sessions:
            continue
        arm = "control" if fingerprint64_text(u) % 2 == 0 else "treatment"
        p, r = out.get(arm, (0, 0))
        out[arm] = (p + 1, r + int(len(sessions) > 1))
    return {a: (p, r, 100.0 * r / p) for a, (p, r) in out.items()}


def test_repeat_purchase_rate_matches_brute_force(spark):
    hits = []
    for i in range(30):
        user = f"user-{i}"
        hits.append(hit(user=user, session=1, name="purchase"))
        hits.append(hit(user=user, session=1, name="purchase"))  # two purchases in one session: not a repeat
        if i % 3 == 0:
            hits.append(hit(user=user, session=2, name="purchase"))
        if i % 5 == 0:
            hits.append(hit(user=user, session=3, name="view_item"))
    hits.append(hit(user="browser-only", session=1, name="view_item"))  # never purchases
    hits.append(hit(user=None, session=1, name="purchase"))  # no user id: left out
    hits.append(hit(user="user-1", session=None, name="purchase"))  # outside any session: ignored
    got = {
        r["aa_group"]: (r["purchasers"], r["repeat_purchasers"], r["repeat_rate_pct"])
        for r in repeat_purchase_rate(staged_df(spark, hits)).collect()
    }
    want = _brute(hits)
    assert got.keys() == want.keys()
    for arm, (p, r, pct) in want.items():
        assert got[arm][:2] == (p, r)
        assert abs(got[arm][2] - pct) < 1e-9
