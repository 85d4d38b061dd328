"""Parameterized source queries with explicit keys, bounds and thresholds."""

import os
from datetime import datetime

import duckdb
import pytest

from starmart.jobs import sources
from starmart.plans import operational as op
from starmart.sources.schemas import SOURCE_TABLES
from tests.compare import diff, rows_of_duckdb, rows_of_spark


@pytest.fixture(scope="module")
def src(spark, sf0001):
    return sources(spark, sf0001)


@pytest.fixture(scope="module")
def duck(sf0001):
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf0001, t + '.parquet')}')")
    return con


def some_customers(duck, n=3):
    return [r[0] for r in duck.execute(
        "SELECT customer_id FROM order_headers WHERE customer_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT ?",
        [n]).fetchall()]


def test_customer_keys_match_ignoring_case_and_trailing_spaces(spark, src, duck):
    ids = some_customers(duck)
    asked = [ids[0].lower() + "  ", ids[1], ids[2].upper()]
    got = rows_of_spark(op.customer_orders(src, asked))
    want = rows_of_duckdb(duck, "SELECT customer_id, order_id, order_date, required_date, shipped_date "
                                f"FROM order_headers WHERE upper(rtrim(customer_id)) IN "
                                f"({', '.join(repr(a.rstrip().upper()) for a in asked)})")
    assert got == want and sum(got.values()) > 0, diff(got, want)
    as_frame = spark.createDataFrame([(a,) for a in asked], "id string")
    assert rows_of_spark(op.customer_orders(src, as_frame)) == got


def test_order_lines_for_keys_and_date_bounds(spark, src, duck):
    ids = some_customers(duck, 2)
    lo, hi = datetime(2019, 1, 1), datetime(2021, 6, 30)
    got = op.customer_order_lines(src, ids, lo, hi)
    rows = got.collect()
    assert rows and all(lo <= r.order_date <= hi for r in rows)
    assert {r.customer_id.rstrip().upper() for r in rows} <= {i.rstrip().upper() for i in ids}
    unbounded = op.customer_order_lines(src, ids).count()
    assert unbounded >= len(rows)
    orders = [r.order_id for r in rows[:3]]
    lines = rows_of_spark(op.order_summary_lines(src, orders).select("order_id", "product_id"))
    want = rows_of_duckdb(duck, "SELECT DISTINCT d.order_id, d.product_id FROM order_details d "
                                "JOIN products p ON p.product_id = d.product_id JOIN categories c ON c.category_id = p.category_id "
                                f"WHERE d.order_id IN ({', '.join(str(o) for o in orders)})")
    assert lines == want


def test_low_stock_threshold_and_category_year_fallback(spark, src, duck):
    got = rows_of_spark(op.low_stock_products(src, 10).select("product_id"))
    want = rows_of_duckdb(duck, "SELECT product_id FROM products WHERE NOT discontinued AND units_in_stock <= 10")
    assert got == want
    cat = duck.execute("SELECT category_name FROM categories ORDER BY category_id LIMIT 1").fetchone()[0]
    # A year outside the allowed ones falls back to the last allowed year.
    a = rows_of_spark(op.category_purchases(src, cat.lower() + " ", year=1990, allowed_years=(2019, 2020)))
    b = rows_of_spark(op.category_purchases(src, cat, year=2020, allowed_years=(2019, 2020)))
    assert a == b
