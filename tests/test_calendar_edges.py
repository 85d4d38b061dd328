from datetime import datetime

from starmart.operators.calendar import build_calendar


def test_an_order_on_the_day_of_the_unknown_date_gets_its_own_row(spark):
    day = datetime(1900, 1, 1, 12)
    orders = spark.createDataFrame(
        [(day, None, None)], "order_date timestamp_ntz, required_date timestamp_ntz, shipped_date timestamp_ntz"
    )
    once = build_calendar(spark, orders, start="2020-01-01", end="2020-01-03")
    keys = [r.date_key for r in build_calendar(spark, orders, once).collect()]
    assert sorted(keys) == [0, 19000101, 20200101, 20200102, 20200103]
