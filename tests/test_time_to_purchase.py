"""Time from session start to first purchase against a brute-force count."""

import math

from funnelkit.operators.profile import time_to_purchase_histogram

from .helpers import hit, staged_df


def _brute(hits, cap=60):
    sessions = {}
    for h in hits:
        if h["session_id"] is None:
            continue
        s = sessions.setdefault((h["user_pseudo_id"], h["session_id"]), {"start": None, "buy": None})
        t = h["event_timestamp"]
        s["start"] = t if s["start"] is None else min(s["start"], t)
        if h["event_name"] == "purchase":
            s["buy"] = t if s["buy"] is None else min(s["buy"], t)
    out = {}
    for s in sessions.values():
        if s["buy"] is None:
            continue
        minutes = min(math.floor((s["buy"] - s["start"]).total_seconds()) // 60, cap)
        out[minutes] = out.get(minutes, 0) + 1
    return out


def test_time_to_purchase_matches_brute_force(spark):
    hits = [
        hit(user="u1", session=1, name="session_start", seconds=0),
        hit(user="u1", session=1, name="purchase", seconds=59.9),  # under a minute
        hit(user="u1", session=1, name="purchase", seconds=30),  # the earlier purchase counts
        hit(user="u2", session=1, name="page_view", seconds=10),
        hit(user="u2", session=1, name="purchase", seconds=10 + 125.5),
        hit(user="u2", session=1, name="purchase", seconds=10 + 125.5),  # the same hit twice
        hit(user="u3", session=2, name="purchase", seconds=4000),
        hit(user="u3", session=2, name="session_start", seconds=0),  # start arrives after the purchase row
        hit(user="u4", session=3, name="view_item", seconds=0),  # no purchase: left out
        hit(user=None, session=3, name="purchase", seconds=5),  # NULL user: its own session, wait 0
        hit(user="u5", session=None, name="purchase", seconds=0),  # outside any session: ignored
    ]
    got = {r["minutes_to_purchase"]: r["sessions"] for r in time_to_purchase_histogram(staged_df(spark, hits)).collect()}
    assert got == _brute(hits) == {0: 2, 2: 1, 60: 1}
