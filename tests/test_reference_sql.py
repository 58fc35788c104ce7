"""Every query with reference SQL returns exactly the SQL's rows and column types."""

from __future__ import annotations

import pytest
from compare import diff, duck_connection, duck_types, rows_of, spark_types
from conftest import data_dir

from tripstar.plans import queries, reference_sql

NAMES = [n for n in reference_sql.names() if hasattr(queries, n)]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    folder = data_dir(request.param)
    return folder, duck_connection(folder)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, tables, name):
    folder, con = tables
    sql = reference_sql.load(name)
    df = getattr(queries, name)(spark, folder)
    assert spark_types(df) == duck_types(con, sql)
    got, want = rows_of(df.collect()), rows_of(con.sql(sql).fetchall())
    assert got == want, diff(got, want)
