"""Loading CSV snapshots: typed rows, and a clear failure on ragged lines."""

import os
import tempfile

import pytest

from funnelkit.sources.seeds import RaggedCsvError, load_seed_csv, ragged_lines

SCHEMA = "user_pseudo_id string, session_id bigint, revenue_usd double"


def _csv(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="seed-")
    path = os.path.join(folder, "seed.csv")
    with open(path, "w") as f:
        f.write(text)
    return path


def test_loads_typed_rows_and_keeps_ids_as_text(spark):
    # Made-up snapshot rows; the quoted field holds a comma.
    path = _csv('user_pseudo_id,session_id,revenue_usd\n0012.5,3000000001,1.5\n"a,b",7,\n')
    rows = sorted(load_seed_csv(spark, path, SCHEMA).collect(), key=lambda r: r["session_id"])
    assert [tuple(r) for r in rows] == [("a,b", 7, None), ("0012.5", 3000000001, 1.5)]


@pytest.mark.parametrize("line", ["u1,1", "u1,1,2.0,extra"])
def test_ragged_line_fails_the_load(spark, line):
    path = _csv(f"user_pseudo_id,session_id,revenue_usd\nu0,0,1.0\n{line}\n")
    with pytest.raises(RaggedCsvError, match="1 line"):
        load_seed_csv(spark, path, SCHEMA)
    assert [r["fields"] for r in ragged_lines(spark, path, 3).collect()] == [len(line.split(","))]


def test_empty_lines_and_crlf_are_not_ragged(spark):
    path = _csv("user_pseudo_id,session_id,revenue_usd\r\nu1,1,2.0\r\n\r\n")
    assert load_seed_csv(spark, path, SCHEMA).count() == 1
