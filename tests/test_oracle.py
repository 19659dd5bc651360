"""Every job with reference SQL returns the same multiset of rows as DuckDB."""

from __future__ import annotations

import pytest

from hierarchy_engine import plans
from hierarchy_engine.plans.sql import expected_sql
from tests.compare import duck_rows, duckdb_for, multiset_diff, spark_rows
from tests.conftest import data_dir

CASES = sorted(expected_sql())


@pytest.fixture(scope="module")
def tables() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="module")
def con(tables):
    return duckdb_for(tables)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference(spark, tables, con, name):
    df = getattr(plans, name)(spark, tables)
    diff = multiset_diff(spark_rows(df), duck_rows(con, expected_sql()[name], df.columns))
    assert diff is None, diff
