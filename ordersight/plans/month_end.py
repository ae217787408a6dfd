"""Estimating a month's revenue from its first days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions.dates import month_start

#: Days behind the weekday profile and behind the current level of revenue.
PROFILE_WEEKS, LEVEL_DAYS = 52, 28


def _calendar(orders: DataFrame) -> DataFrame:
    """Revenue per day, from the first day of the first month to the last of the last, days without orders included."""
    daily = orders.filter("order_date IS NOT NULL").groupBy("order_date").agg(F.sum("order_value").alias("revenue"), F.count("*").alias("orders"))
    span = daily.agg(F.explode(F.sequence(F.trunc(F.min("order_date"), "month"), F.last_day(F.max("order_date")))).alias("order_date"))
    return span.join(daily, "order_date", "left").select("order_date", F.coalesce("revenue", F.lit(0)).alias("revenue"), F.coalesce("orders", F.lit(0)).alias("orders"))


def _expected(profile: Column, first: Column, days: Column) -> Column:
    """What the weekday profile gives for so many days from ``first`` on."""
    weekday = lambda i: F.weekday(F.date_add(first, i))
    return F.aggregate(F.slice(F.sequence(F.lit(0), days), 2, days), F.lit(0.0), lambda total, i: total + F.coalesce(profile[weekday(i - 1)], F.lit(0.0)))


def month_end_revenue_forecast(orders: DataFrame, known_days: int = 10) -> DataFrame:
    """Each month's revenue as expected after its first ``known_days`` days, beside what it came to.

    The remaining days are estimated twice, each time by how much each weekday brought in the year
    before: at the level of the month's known days, which follows a change of season at once, and at that of the
    last four weeks, which varies less.  The mean of both counts.  Nothing after the known days is used.  ``past_error_pct``
    is the mean error of the estimates for earlier months, in percent of their revenue.
    """
    # These windows run over one row per calendar day.
    days = _calendar(orders)
    last = lambda n, by: by.orderBy("order_date").rowsBetween(1 - n, 0)
    of_weekday = F.avg(F.col("revenue").cast("double")).over(last(PROFILE_WEEKS, Window.partitionBy(F.weekday("order_date"))))
    days = days.select("*", F.struct(F.weekday("order_date"), of_weekday).alias("of_weekday"), month_start(F.col("order_date")).alias("month"))
    days = days.select(
        "*",
        F.map_from_entries(F.collect_list("of_weekday").over(last(7, Window.partitionBy()))).alias("profile"),
        F.sum("revenue").over(last(LEVEL_DAYS, Window.partitionBy())).alias("lately"),
        F.count("*").over(last(LEVEL_DAYS, Window.partitionBy())).cast("int").alias("late_days"),
    )
    known = F.dayofmonth("order_date") <= known_days
    at_end = lambda c: F.max_by(c, F.when(known, F.col("order_date"))).alias(c)
    months = days.groupBy("month").agg(
        F.coalesce(F.sum(F.when(known, F.col("revenue"))), F.lit(0)).cast("decimal(20,2)").alias("known_revenue"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("orders").alias("orders"),
        F.max(F.when(known, F.col("order_date"))).alias("today"),
        *map(at_end, ("profile", "lately", "late_days")),
    )
    past, left = F.dayofmonth("today"), F.date_diff(F.last_day("month"), F.col("today"))
    rest = _expected(F.col("profile"), F.date_add("today", 1), left)
    by_month = F.try_divide(F.col("known_revenue").cast("double"), _expected(F.col("profile"), F.col("month"), past))
    by_weeks = F.try_divide(F.col("lately").cast("double"), _expected(F.col("profile"), F.date_sub("today", F.col("late_days") - 1), F.col("late_days")))
    estimate = F.col("known_revenue").cast("double") + F.coalesce(rest * (by_month + by_weeks) / 2, F.lit(0.0))
    months = months.filter("orders > 0").select("month", "known_revenue", estimate.alias("estimated_revenue"), "revenue")
    error = F.when(F.col("revenue") > 0, 100 * F.abs(F.col("estimated_revenue") - F.col("revenue").cast("double")) / F.col("revenue").cast("double"))
    before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    return months.withColumn("past_error_pct", F.avg(error).over(before)).orderBy("month")
