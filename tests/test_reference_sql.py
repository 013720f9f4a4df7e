"""Each query with reference SQL returns the same rows as that SQL run in DuckDB."""

import os

import pytest

from encore import queries as Q
from encore.operators.sql import reference_sql
from tests.compare import assert_same, duckdb_frame

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert_same(getattr(Q, name)(spark, folder), duckdb_frame(SQL[name], folder))
