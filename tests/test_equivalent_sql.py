"""Queries compared with the DuckDB SQL that states their result."""

import os

import pytest

from retailmart.plans import queries as q
from retailmart.plans.equivalent_sql import SQL_BY_QUERY
from tests.compare import assert_same_rows, duck_rows, duckdb_over, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_BY_QUERY))
def test_query_matches_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    con = duckdb_over(path)
    got = spark_rows(getattr(q, name)(spark, path))
    assert_same_rows(got, duck_rows(con, SQL_BY_QUERY[name]), f"{name}@{folder}")
