"""Each query against a DuckDB statement of what it returns, on the sf0.01 and odd tables."""

import pytest

from funnelkit import jobs
from funnelkit.oracles import HASHED_SQL, ORACLE_SQL

from .conftest import assert_same_rows, duck_for, sf_dir

FOLDERS = ["sf0.01", "odd"]
CASES = sorted({**ORACLE_SQL, **HASHED_SQL}.items())


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_statement(spark, folder, name, sql):
    d = sf_dir(folder)
    expected = duck_for(d).execute(sql).df()
    actual = getattr(jobs, name)(spark, d).toPandas()
    assert_same_rows(actual, expected, list(expected.columns))
