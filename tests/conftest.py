import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from funnelkit.functions.farmhash import fingerprint64_text

TABLES = ["web_events", "intraday_events", "event_export_lines"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="funnelkit-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("funnelkit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    con.create_function(
        "farm_fingerprint", lambda s: None if s is None else fingerprint64_text(s), ["VARCHAR"], "BIGINT",
        null_handling="special",
    )
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def _as_text(v) -> str:
    """Dates and timestamps as text; a midnight timestamp reads as its date (DuckDB returns dates as timestamps)."""
    t = str(v)[:26]
    return t[:10] if t.endswith("00:00:00") else t


def _key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    pdf = pdf[list(columns)].astype(object).where(pdf[list(columns)].notna(), None)
    return sorted((tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False)), key=_key)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns=None, rel=1e-9):
    columns = list(columns or expected.columns)
    assert list(actual.columns)[: len(columns)] == columns or set(columns) <= set(actual.columns)
    a, e = rows_of(actual, columns), rows_of(expected, columns)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for c, va, ve in zip(columns, ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                assert (va is None) == (ve is None), f"{c}: {va} != {ve} in {ra} / {re_}"
                if va is not None:
                    assert va == pytest.approx(ve, rel=rel, abs=1e-9), f"{c}: {va} != {ve} in {ra}"
            else:
                if hasattr(va, "isoformat") and hasattr(ve, "isoformat"):
                    va, ve = _as_text(va), _as_text(ve)
                assert va == ve, f"{c}: {va!r} != {ve!r} in {ra} / {re_}"
