"""Buyers of any period, and those that two periods share, from small daily summaries.

A theta sketch keeps the smallest hashes of the customer ids it has seen.  Sketches of days can
be joined to one of any period, and two periods intersected, without reading an order again.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.functions.dates import month_start

#: Binary logarithm of the hashes that a sketch keeps at most: 131,072, for a standard error of 0.3 % of the customers in either period.
SKETCH_SIZE = 17


def write_daily_customers(orders: DataFrame, path: str) -> None:
    """Store one summary of the buying customers per order day; at most 1 MB each."""
    days = orders.filter("order_date IS NOT NULL AND customer_id IS NOT NULL").groupBy("order_date")
    days.agg(F.theta_sketch_agg("customer_id", SKETCH_SIZE).alias("customers")).write.mode("overwrite").parquet(path)


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("order_date date, customers binary").parquet(path)


def _size(sketch: Column) -> Column:
    return F.theta_sketch_estimate(sketch)


def customers_between(spark: SparkSession, path: str, first: datetime.date, last: datetime.date) -> DataFrame:
    """One row: about how many customers bought between two dates, both included."""
    period = _read(spark, path).filter(F.col("order_date").between(first, last))
    return period.agg(F.coalesce(_size(F.theta_union_agg("customers", SKETCH_SIZE)), F.lit(0)).alias("customers"))


def shared_customers_by_month(spark: SparkSession, path: str) -> DataFrame:
    """For each two months, about how many customers bought in either and in both."""
    months = _read(spark, path).groupBy(month_start(F.col("order_date")).alias("month")).agg(F.theta_union_agg("customers", SKETCH_SIZE).alias("customers"))
    every = _read(spark, path).agg(F.collect_set(month_start(F.col("order_date")))).scalar()
    earlier = months.select("month", "customers", F.explode(every).alias("later_month")).filter("later_month > month")
    pairs = earlier.join(months.select(F.col("month").alias("later_month"), F.col("customers").alias("later")), "later_month")
    both = (F.theta_union("customers", "later", SKETCH_SIZE), F.theta_intersection("customers", "later"))
    return pairs.select("month", "later_month", _size(both[0]).alias("all_customers"), _size(both[1]).alias("shared_customers"))
