"""Funnel by new, returning and unknown sessions against a brute-force count."""

from funnelkit.operators.funnel import funnel_by_session_number
from funnelkit.schemas import FUNNEL_STEPS

from .helpers import hit, staged_df


def _brute(hits):
    sessions = {}
    for h in hits:
        if h["session_id"] is None:
            continue
        s = sessions.setdefault((h["user_pseudo_id"], h["session_id"]), {"numbers": [], "names": set()})
        if h["session_number"] is not None:
            s["numbers"].append(h["session_number"])
        s["names"].add(h["event_name"])
    out = {}
    for s in sessions.values():
        n = min(s["numbers"]) if s["numbers"] else None
        kind = "unknown" if n is None or n < 1 else ("new" if n == 1 else "returning")
        row = out.setdefault(kind, [0] + [0] * len(FUNNEL_STEPS))
        row[0] += 1
        for i, step in enumerate(FUNNEL_STEPS):
            row[i + 1] += int(step in s["names"])
    return {k: tuple(v) + (round(100.0 * v[-1] / v[0], 2),) for k, v in out.items()}


def test_funnel_by_session_number_matches_brute_force(spark):
    hits = [
        hit(user="u1", session=1, name="session_start", session_number=1),
        hit(user="u1", session=1, name="view_item", session_number=1),
        hit(user="u1", session=1, name="view_item", session_number=1),  # the same hit twice
        hit(user="u1", session=2, name="session_start", session_number=2),
        hit(user="u1", session=2, name="purchase", session_number=None),  # number missing on one hit
        hit(user="u2", session=5, name="add_to_cart", session_number=3),
        hit(user="u2", session=5, name="purchase", session_number=2),  # hits disagree: smallest wins
        hit(user="u3", session=9, name="session_start", session_number=None),  # no number at all
        hit(user=None, session=9, name="purchase", session_number=1),  # NULL user: its own session
        hit(user="u4", session=None, name="purchase", session_number=1),  # outside any session: ignored
        hit(user="u5", session=4, name="begin_checkout", session_number=0),  # out-of-range number
    ]
    got = {
        r["visit_type"]: (
            r["total_sessions"],
            *[r[f"n_{s}"] for s in FUNNEL_STEPS],
            r["overall_conversion_rate_pct"],
        )
        for r in funnel_by_session_number(staged_df(spark, hits)).collect()
    }
    assert got == _brute(hits)
    assert set(got) == {"new", "returning", "unknown"}
