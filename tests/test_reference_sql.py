"""Each query with reference SQL returns exactly what the SQL returns in DuckDB."""

import os

import duckdb
import pytest

from starmart import jobs
from starmart.reference_sql import reference_queries
from starmart.sources.schemas import SOURCE_TABLES
from tests.compare import diff, rows_of_duckdb, rows_of_spark

QUERIES = reference_queries()


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in (*SOURCE_TABLES, "customers_later"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, sf001, duck, name):
    got = rows_of_spark(getattr(jobs, name)(spark, sf001))
    want = rows_of_duckdb(duck, QUERIES[name])
    assert got == want, diff(got, want)
