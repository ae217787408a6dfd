"""Acquisition cohorts kept current: each load adds what its own orders say, and no old order is read again.

The stored activity has one bit per customer and month.  The customers of a block have ids that
differ in the last six bits only, so one row holds up to 64 of them, and ids without any pattern
take a row each.  Rows of several loads are joined by ``or``: orders may come late, in any order
or twice.  A customer who turns out to have bought earlier moves to the earlier cohort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersight.functions.dates import month_start, whole_months_between
from ordersight.plans.customers import retention_rates


def record_activity(orders: DataFrame, path: str) -> None:
    """Add the months in which customers ordered to the activity at ``path``; a load that failed can be run again."""
    bought = orders.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("customer_id").bitwiseAND(63).cast("int"))
    blocks = bought.groupBy(month_start(F.col("order_date")).alias("month"), F.shiftright("customer_id", 6).alias("block"))
    blocks.agg(F.bit_or(bit).alias("customers")).write.mode("append").parquet(path)


def cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    """Monthly acquisition cohorts and the share of each that bought in each later month, from the stored activity.

    A block has at most 64 cohorts, and gives no more rows than its customers have months with orders.
    """
    stored = spark.read.schema("month date, block bigint, customers bigint").parquet(path)
    months = stored.repartition("block").groupBy("block", "month").agg(F.bit_or("customers").alias("customers"))
    by_month = Window.partitionBy("block").orderBy("month")
    known = F.coalesce(F.bit_or("customers").over(by_month.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    months = months.withColumn("new", F.col("customers").bitwiseAND(F.bitwise_not(known)))
    cohort = F.when(F.col("new") != 0, F.struct(F.col("month").alias("cohort_month"), F.col("new").alias("members")))
    cohorts = F.collect_list(cohort).over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    active = months.withColumn("cohorts", cohorts).select("month", "customers", F.inline("cohorts"))
    active = active.withColumn("active", F.bit_count(F.col("members").bitwiseAND(F.col("customers")))).filter("active > 0")
    number = whole_months_between(F.col("month"), F.col("cohort_month"))
    return retention_rates(active.groupBy("cohort_month", number.alias("month_number")).agg(F.sum("active").alias("active_customers")))
