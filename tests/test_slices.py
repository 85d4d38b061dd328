"""The general measure slicer: cube subtotals, another date role and a filter."""

import os

import duckdb
from pyspark.sql import functions as F

from starmart.jobs import loaded_warehouse
from starmart.plans.analytics import slice_measures
from starmart.reference_sql import SQL_DIR
from starmart.sources.schemas import SOURCE_TABLES
from tests.compare import diff, rows_of_duckdb, rows_of_spark


def test_cube_by_shipper_and_required_year(spark, sf001):
    wh = loaded_warehouse(spark, sf001)
    got = rows_of_spark(slice_measures(
        wh, by=("shipper_name", "year"), measures=("total_sales", "orders"), subtotals="cube", role="required",
        filters=F.col("discount") > 0,
    ))
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    star = (SQL_DIR / "_star.sql").read_text()
    want = rows_of_duckdb(con, star + """
        SELECT CAST(grouping(shipper_name) * 2 + grouping(ryear) AS INTEGER) AS level, shipper_name, ryear AS year,
               CAST(sum(line_total) AS DECIMAL(19, 4)) AS total_sales, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
        FROM (SELECT *, CASE WHEN date_key_required > 0 THEN CAST(date_key_required // 10000 AS INTEGER) ELSE 1900 END
                        AS ryear FROM fact WHERE discount > 0)
        GROUP BY CUBE (shipper_name, ryear)""")
    assert got == want, diff(got, want)
