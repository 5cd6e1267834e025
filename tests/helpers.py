"""Builders of small staged-hit tables for unit tests."""

import datetime as dt

from funnelkit.schemas import STAGED_EVENT_COLUMNS, STAGED_EVENT_DDL

BASE = dt.datetime(2026, 2, 1, 12, 0, 0)


def hit(user="u1", session=1, name="page_view", seconds=0.0, **kw):
    row = {n: None for n, _ in STAGED_EVENT_COLUMNS}
    row.update(
        event_date=kw.pop("event_date", "20260201"),
        event_timestamp=BASE + dt.timedelta(seconds=seconds),
        event_name=name,
        user_pseudo_id=user,
        session_id=session,
    )
    row.update(kw)
    return row


def staged_df(spark, hits):
    cols = [n for n, _ in STAGED_EVENT_COLUMNS]
    return spark.createDataFrame([tuple(h[c] for c in cols) for h in hits], STAGED_EVENT_DDL)
