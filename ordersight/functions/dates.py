"""Calendar keys for grouping orders by month and weekday."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date: Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(date, "month")


def year_month(date: Column) -> Column:
    """The month as ``yyyy-MM`` text."""
    return F.date_format(date, "yyyy-MM")


def weekday_name(date: Column) -> Column:
    """English weekday name, capitalised, without padding."""
    return F.date_format(date, "EEEE")


def weekday_number(date: Column) -> Column:
    """0 for Sunday up to 6 for Saturday."""
    return (F.dayofweek(date) - 1).cast("int")


def whole_months_between(later_month: Column, earlier_month: Column) -> Column:
    """Calendar months from one month start to another, as an int."""
    return ((F.year(later_month) - F.year(earlier_month)) * 12 + F.month(later_month) - F.month(earlier_month)).cast("int")
