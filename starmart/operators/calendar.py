"""The calendar dimension and the observed-dates listing.

The calendar is generated from ``spark.range`` over day offsets, so no date
list passes through the driver. Dates the orders use outside the generated
range are appended from one scan of the order headers.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.dates import CALENDAR_END, CALENDAR_START, calendar_columns, yyyymmdd

CALENDAR_COLUMNS = (
    "date_key", "full_date", "year", "quarter", "month", "day", "month_name", "quarter_name", "day_of_week",
    "day_name", "is_weekend", "week_of_year", "semester", "semester_name", "is_holiday", "holiday_name",
)


def _with_attributes(days: DataFrame, weekday_base: int, semester_prefix: str) -> DataFrame:
    cols = calendar_columns("full_date", weekday_base, semester_prefix)
    return days.select(yyyymmdd("full_date").alias("date_key"), "full_date", *[v.alias(k) for k, v in cols.items()])


def calendar(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, weekday 0 = Sunday."""
    n = (date.fromisoformat(end) - date.fromisoformat(start)).days + 1
    days = spark.range(n).select(F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("full_date"))
    return _with_attributes(days, 0, "S").select(*CALENDAR_COLUMNS)


def unknown_date(spark: SparkSession) -> DataFrame:
    """The calendar row for unknown dates: key 0, 1900-01-01."""
    schema = T.StructType(
        [
            T.StructField("date_key", T.IntegerType()),
            T.StructField("full_date", T.DateType()),
            *[T.StructField(c, T.IntegerType()) for c in ("year", "quarter", "month", "day")],
            T.StructField("month_name", T.StringType()),
            T.StructField("quarter_name", T.StringType()),
            T.StructField("day_of_week", T.IntegerType()),
            T.StructField("day_name", T.StringType()),
            T.StructField("is_weekend", T.BooleanType()),
            T.StructField("week_of_year", T.IntegerType()),
            T.StructField("semester", T.IntegerType()),
            T.StructField("semester_name", T.StringType()),
            T.StructField("is_holiday", T.BooleanType()),
            T.StructField("holiday_name", T.StringType()),
        ]
    )
    row = (0, date(1900, 1, 1), 1900, 1, 1, 1, "Unknown", "Q1", 0, "Unknown", False, 1, 1, "S1", False, None)
    return spark.createDataFrame([row], schema)


def order_days(order_headers: DataFrame) -> DataFrame:
    """Distinct calendar days of non-null order, required and shipped dates (one scan)."""
    d = F.explode(
        F.array(F.to_date("order_date"), F.to_date("required_date"), F.to_date("shipped_date"))
    ).alias("full_date")
    return order_headers.select(d).filter(F.col("full_date").isNotNull()).distinct()


def append_missing_dates(cal: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Add calendar rows for order days the calendar lacks (outside its range)."""
    # The unknown date has key 0 but looks like 1900-01-01; a real order of that day still needs its row.
    missing = order_days(order_headers).join(cal.filter("date_key != 0").select("full_date"), "full_date", "left_anti")
    return cal.unionByName(_with_attributes(missing, 0, "S").select(*CALENDAR_COLUMNS))


def build_calendar(
    spark: SparkSession,
    order_headers: DataFrame,
    existing: DataFrame | None = None,
    start: str = CALENDAR_START,
    end: str = CALENDAR_END,
) -> DataFrame:
    """The full calendar: the range, the unknown date and out-of-range order days.

    With an ``existing`` calendar only missing rows are added, so a rerun adds
    nothing.
    """
    base = existing if existing is not None else calendar(spark, start, end)
    base = base.unionByName(unknown_date(spark).join(base.select("date_key"), "date_key", "left_anti"))
    return append_missing_dates(base, order_headers)


def observed_dates(order_headers: DataFrame) -> DataFrame:
    """Calendar attributes of every day used by an order, weekday 1 = Sunday, halves H1/H2."""
    out = _with_attributes(order_days(order_headers), 1, "H")
    return out.select(*[c for c in CALENDAR_COLUMNS if c != "date_key"])
