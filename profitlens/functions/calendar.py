"""Calendar expressions: date keys, English names and Sunday-start week numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """The day as the integer yyyyMMdd."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_name(d: Column) -> Column:
    """Full English month name with a capital initial, e.g. ``January``."""
    return F.date_format(d, "MMMM")


def name_of_month(month: Column | str) -> Column:
    """Full English name of a month number, 1 to 12."""
    return month_name(F.make_date(F.lit(2000), month, F.lit(1)))


def day_name(d: Column) -> Column:
    """Full English weekday name, e.g. ``Sunday``."""
    return F.date_format(d, "EEEE")


def name_of_weekday(number: Column | str) -> Column:
    """Full English name of a weekday number, Sunday = 1 (1 January 2000 was a Saturday)."""
    return day_name(F.date_add(F.lit("2000-01-01").cast("date"), number))


def day_of_week(d: Column) -> Column:
    """Weekday number with Sunday = 1 through Saturday = 7."""
    return F.dayofweek(d)


def week_of_year(d: Column) -> Column:
    """Week number where weeks start on Sunday and week 1 holds 1 January.

    floor((day_of_year + w - 2) / 7) + 1, with w the weekday number of
    1 January of the same year. Unlike ISO weeks, a year can reach week 54.
    """
    first_weekday = F.dayofweek(F.trunc(d, "year"))
    return (F.floor((F.dayofyear(d) + first_weekday - 2) / 7) + 1).cast("int")


def year_of_key(key: Column) -> Column:
    """The year of a yyyyMMdd date key."""
    return F.floor(key / 10000).cast("int")
