"""Rolling revenue counts only the months present among the last three calendar months."""

import tempfile
from datetime import datetime
from decimal import Decimal

from starmart.plans import analytics
from starmart.plans.loads import full_load
from starmart.plans.warehouse import Warehouse
from starmart.sources.reader import SourceTables
from starmart.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES


def test_rolling_window_skips_missing_months(spark):
    t0 = datetime(2020, 1, 1)
    audit = {"row_version": 1, "created_date": t0, "updated_date": t0}
    # Made-up orders in January, February, April and May 2020 (no March), one line of 100 each.
    months = [1, 2, 4, 5]
    headers = [{"order_id": m, "order_date": datetime(2020, m, 10), "freight": Decimal("1"), **audit} for m in months]
    lines = [{"order_id": m, "product_id": 1, "unit_price": Decimal("100"), "quantity": 1, "discount": Decimal("0"),
              **audit} for m in months]
    data = {"order_headers": headers, "order_details": lines}
    frames = {}
    for t in SOURCE_TABLES:
        fields = SOURCE_SCHEMAS[t].fieldNames()
        frames[t] = spark.createDataFrame([tuple(r.get(f) for f in fields) for r in data.get(t, [])], SOURCE_SCHEMAS[t])
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")
    full_load(SourceTables(spark, None, frames), wh, now=datetime(2021, 1, 1))
    got = {r.month: (r.rolling_sum, r.rolling_avg, r.months_in_window) for r in analytics.rolling_revenue(wh).collect()}
    assert got == {
        1: (Decimal("100.0000"), Decimal("100.0000"), 1),
        2: (Decimal("200.0000"), Decimal("100.0000"), 2),
        4: (Decimal("200.0000"), Decimal("100.0000"), 2),
        5: (Decimal("200.0000"), Decimal("100.0000"), 2),
    }
    growth = {r.month: r.prior_revenue for r in analytics.monthly_yoy_growth(wh).collect()}
    assert all(v is None for v in growth.values())


def _warehouse(spark, orders):
    """A loaded warehouse from (order_id, order_date, unit_price, quantity) made-up rows."""
    t0 = datetime(2015, 1, 1)
    audit = {"row_version": 1, "created_date": t0, "updated_date": t0}
    data = {
        "order_headers": [{"order_id": o, "order_date": d, **audit} for o, d, _, _ in orders],
        "order_details": [{"order_id": o, "product_id": 1, "unit_price": Decimal(p), "quantity": q,
                           "discount": Decimal("0"), **audit} for o, _, p, q in orders],
    }
    frames = {}
    for t in SOURCE_TABLES:
        fields = SOURCE_SCHEMAS[t].fieldNames()
        frames[t] = spark.createDataFrame([tuple(r.get(f) for f in fields) for r in data.get(t, [])], SOURCE_SCHEMAS[t])
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")
    full_load(SourceTables(spark, None, frames), wh, now=datetime(2021, 1, 1))
    return wh


def test_growth_uses_latest_earlier_year_and_null_for_zero_prior(spark):
    wh = _warehouse(spark, [
        (1, datetime(2018, 1, 5), "100", 1), (2, datetime(2020, 1, 5), "150", 1),
        (3, datetime(2019, 2, 5), "10", 0), (4, datetime(2020, 2, 5), "10", 1),
    ])
    got = {(r.year, r.month): (r.prior_revenue, r.growth_pct) for r in analytics.monthly_yoy_growth(wh).collect()}
    assert got[(2020, 1)] == (Decimal("100.0000"), Decimal("50.00"))
    assert got[(2020, 2)] == (Decimal("0.0000"), None)
    assert got[(2018, 1)] == (None, None)


def test_rank_with_gaps_after_ties(spark):
    from starmart.plans.analytics import _rank_with_gaps

    df = spark.createDataFrame([("a", Decimal("10")), ("b", Decimal("10")), ("c", Decimal("5")), ("d", Decimal("1"))],
                               "name string, revenue decimal(19,4)")
    got = {r.name: r.rank for r in _rank_with_gaps(df, "revenue", "rank").collect()}
    assert got == {"a": 1, "b": 1, "c": 3, "d": 4}


def test_out_of_range_and_missing_dates_get_key_zero(spark):
    from pyspark.sql import functions as F

    wh = _warehouse(spark, [(1, datetime(2031, 3, 1, 10), "5", 1), (2, None, "5", 1), (3, datetime(2020, 5, 1), "5", 1)])
    keys = {r.order_id: (r.date_key_order, r.order_year) for r in wh.fact().collect()}
    assert keys == {1: (0, 2031), 2: (0, None), 3: (20200501, 2020)}
    assert wh.calendar().filter(F.col("date_key") == 20310301).count() == 1
    assert analytics.revenue_by_quarter(wh).count() == 1
