"""Calendar arithmetic as Column expressions.

Weeks are Sunday-first with 1 January always in week 1, which is not ISO
``weekofyear``: the week number counts how many Sundays have started a new
week since the year began.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_START = "1990-01-01"
CALENDAR_END = "2030-12-31"
UNKNOWN_DATE = "1900-01-01"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def yyyymmdd(d: Column | str) -> Column:
    """Integer ``yyyymmdd`` of a date or timestamp."""
    d = F.to_date(_c(d))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_key(ts: Column | str, start: str = CALENDAR_START, end: str = CALENDAR_END) -> Column:
    """Calendar key of a date: ``yyyymmdd``, or 0 when null or outside the calendar."""
    d = F.to_date(_c(ts))
    inside = d.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return F.when(inside, yyyymmdd(d)).otherwise(F.lit(0)).cast("int")


def sunday_week_of_year(d: Column | str) -> Column:
    """Sunday-first week number with 1 January in week 1 (2000-12-31 is week 54)."""
    d = F.to_date(_c(d))
    first_dow = F.dayofweek(F.trunc(d, "year"))
    return (F.floor((F.dayofyear(d) + first_dow - 2) / 7) + 1).cast("int")


def calendar_columns(d: Column | str, weekday_base: int = 0, semester_prefix: str = "S") -> dict[str, Column]:
    """Attributes of a calendar day.

    ``weekday_base`` 0 numbers Sunday..Saturday as 0..6 (the warehouse
    calendar); 1 numbers them 1..7 (the observed-dates listing).
    """
    d = F.to_date(_c(d))
    quarter = F.quarter(d)
    semester = F.when(quarter <= 2, F.lit(1)).otherwise(F.lit(2))
    dow = F.dayofweek(d)
    return {
        "year": F.year(d).cast("int"),
        "quarter": quarter.cast("int"),
        "month": F.month(d).cast("int"),
        "day": F.dayofmonth(d).cast("int"),
        "month_name": F.date_format(d, "MMMM"),
        "quarter_name": F.concat(F.lit("Q"), quarter.cast("string")),
        "day_of_week": (dow - 1 + weekday_base).cast("int"),
        "day_name": F.date_format(d, "EEEE"),
        "is_weekend": dow.isin(1, 7),
        "week_of_year": sunday_week_of_year(d),
        "semester": semester.cast("int"),
        "semester_name": F.concat(F.lit(semester_prefix), semester.cast("string")),
        "is_holiday": F.lit(False),
        "holiday_name": F.lit(None).cast("string"),
    }
