"""Money, calendar and text expressions."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.functions.dates import date_key, sunday_week_of_year
from starmart.functions.money import extended_price, line_total, money_div
from starmart.operators.calendar import build_calendar, calendar
from starmart.plans.analytics import discount_band


def test_line_total_and_extended_price(spark):
    df = spark.createDataFrame(
        [(1, Decimal("12.345"), Decimal("0")), (3, Decimal("0.3333"), Decimal("0.055")), (-2, Decimal("10"), Decimal("0.1"))],
        "q short, p decimal(19,4), d decimal(5,4)",
    )
    got = df.select(line_total("q", "p", "d").alias("lt"), extended_price("q", "p", "d").alias("ep")).collect()
    # 3 * 0.3333 * 0.945 = 0.9449055 -> 0.9449 and 0.94; negatives round away from zero.
    assert [(r.lt, r.ep) for r in got] == [
        (Decimal("12.3450"), Decimal("12.3500")),
        (Decimal("0.9449"), Decimal("0.9400")),
        (Decimal("-18.0000"), Decimal("-18.0000")),
    ]


def test_money_div_truncates_toward_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("10"), 3), (Decimal("-10"), 3), (Decimal("2"), 3), (Decimal("1"), 0), (None, 2), (Decimal("0.0002"), 3)],
        "a decimal(29,4), b long",
    )
    got = [r.q for r in df.select(money_div("a", "b").alias("q")).collect()]
    assert got == [Decimal("3.3333"), Decimal("-3.3333"), Decimal("0.6666"), None, None, Decimal("0.0000")]


def test_money_div_matches_integer_division_on_random_values(spark):
    import random

    rnd = random.Random(7)
    rows = [(Decimal(rnd.randint(-10**12, 10**12)) / 10000, rnd.randint(1, 10**6)) for _ in range(500)]
    df = spark.createDataFrame(rows, "a decimal(29,4), b long")
    got = {(r.a, r.b): r.q for r in df.select("a", "b", money_div("a", "b").alias("q")).collect()}
    for a, b in rows:
        unscaled = int(a * 10000)
        q = abs(unscaled) // b
        expect = Decimal(q if (unscaled >= 0) else -q) / 10000
        assert got[(a, b)] == expect, (a, b)


def test_sunday_weeks_and_date_keys(spark):
    df = spark.createDataFrame(
        [(datetime(1997, 1, 5),), (datetime(1999, 1, 1),), (datetime(2000, 12, 31, 13, 5),), (datetime(2031, 1, 1),),
         (datetime(1989, 12, 31),), (None,)],
        "ts timestamp_ntz",
    )
    got = df.select(sunday_week_of_year("ts").alias("w"), date_key("ts").alias("k")).collect()
    assert [r.w for r in got[:3]] == [2, 1, 54]
    assert [r.k for r in got] == [19970105, 19990101, 20001231, 0, 0, 0]


def test_calendar_size_attributes_and_rerun(spark):
    cal = calendar(spark)
    assert cal.count() == 14975
    row = cal.filter(F.col("date_key") == 20001231).first()
    assert (row.day_of_week, row.day_name, row.is_weekend, row.week_of_year, row.semester_name, row.quarter_name) == (
        0, "Sunday", True, 54, "S2", "Q4")
    orders = spark.createDataFrame(
        [(datetime(2031, 3, 1), datetime(1989, 6, 1, 10), None), (datetime(2020, 1, 1), None, datetime(2031, 3, 1))],
        "order_date timestamp_ntz, required_date timestamp_ntz, shipped_date timestamp_ntz",
    )
    full = build_calendar(spark, orders).cache()
    assert full.count() == 14975 + 1 + 2
    assert full.filter(F.col("date_key") == 0).first().full_date == date(1900, 1, 1)
    again = build_calendar(spark, orders, existing=full)
    assert again.count() == full.count()


def test_discount_bands_edges(spark):
    vals = ["0", "0.05", "0.055", "0.10", "0.20", "0.25", "0.01", "0.06", "0.11"]
    df = spark.createDataFrame([(Decimal(v),) for v in vals], "d decimal(5,4)")
    got = [r.b for r in df.select(discount_band(F.col("d")).alias("b")).collect()]
    assert got == ["No Discount", "1%-5%", "> 20%", "6%-10%", "11%-20%", "> 20%", "1%-5%", "6%-10%", "11%-20%"]
