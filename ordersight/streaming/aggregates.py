"""Order measures kept current over a stream of order files.

Orders arrive as Parquet files in a landing folder, in recording order, so
rows recorded late arrive after later months have started.  No watermark is
set: a late row always updates its own month or cell, because months and
categories are few and their state stays small.  Repeated rows are counted
each time they arrive, like the batch analyses count stored repeats.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersight.functions import measures as M
from ordersight.functions.dates import month_start, year_month
from ordersight.sources.tables import ORDER_SCHEMA
from ordersight.streaming.snapshots import latest_snapshot, run_to_snapshots, snapshots


def order_stream(spark: SparkSession, path: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of order rows from the Parquet files of a folder, or from a single one, oldest file first."""
    reader = spark.readStream.schema(ORDER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name = os.path.split(path.rstrip("/"))
    return reader.parquet(f"{folder}/{{{name}}}")  # as a pattern, since a plain path has to be a folder


MONTHLY_STATE = T.StructType(
    [T.StructField("month", T.DateType()), T.StructField("revenue", T.DecimalType(20, 2)), T.StructField("orders", T.LongType())]
)


def keep_monthly_revenue(stream: DataFrame, state_dir: str, output_dir: str) -> DataFrame:
    """Monthly revenue and orders over everything that has arrived; late rows update their month."""
    agg = stream.groupBy(month_start(F.col("order_date")).alias("month")).agg(M.revenue().alias("revenue"), M.orders().alias("orders"))
    run_to_snapshots(agg, state_dir, output_dir)
    return latest_snapshot(stream.sparkSession, output_dir, MONTHLY_STATE).orderBy("month")


HEATMAP_STATE = T.StructType(
    [
        T.StructField("product_category", T.StringType()),
        T.StructField("year_month", T.StringType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("failed_deliveries", T.LongType()),
    ]
)


def keep_failure_heatmap(stream: DataFrame, state_dir: str, output_dir: str) -> DataFrame:
    """The category-by-month failure heatmap over everything that has arrived."""
    agg = stream.groupBy("product_category", year_month(F.col("order_date")).alias("year_month")).agg(
        M.orders().alias("total_orders"), M.failed_orders().alias("failed_deliveries")
    )
    run_to_snapshots(agg, state_dir, output_dir)
    cells = latest_snapshot(stream.sparkSession, output_dir, HEATMAP_STATE)
    return cells.select("*", M.rate_pct(F.col("failed_deliveries"), F.col("total_orders")).alias("failure_rate_pct")).orderBy(
        "product_category", "year_month"
    )


KPI_CHANGES = T.StructType(
    [
        T.StructField("total_orders", T.LongType()),
        T.StructField("total_revenue", T.DecimalType(20, 2)),
        T.StructField("delivered_sum", T.LongType()),
        T.StructField("failed", T.LongType()),
        T.StructField("failed_revenue", T.DecimalType(20, 2)),
        T.StructField("new_customers", T.LongType()),
    ]
)


def keep_kpi_summary(stream: DataFrame, state_dir: str, output_dir: str) -> DataFrame:
    """The headline measures over everything that has arrived.

    One query reads the source.  Its keyed state has a row for the running totals and
    one per customer, with the times of the first and the last batch that had them.  The two are equal
    for a customer who is new, so each batch can add its number of new customers.
    """
    everyone, one = F.struct(F.lit(True).alias("all"), F.lit(None).cast("long").alias("customer_id")), F.struct(F.lit(False).alias("all"), "customer_id")
    keyed = stream.select("order_value", "delivered", F.explode(F.array(everyone, one)).alias("key"), F.current_timestamp().alias("batch_time"))
    state = keyed.groupBy("key").agg(
        M.orders().alias("total_orders"),
        M.revenue().alias("total_revenue"),
        M.delivered_flag_sum().alias("delivered_sum"),
        M.failed_orders().alias("failed"),
        F.sum(F.when(F.col("delivered") == 0, F.col("order_value"))).cast("decimal(20,2)").alias("failed_revenue"),
        (F.min("batch_time") == F.max("batch_time")).alias("new"),
    )
    totals = [F.max(F.when(F.col("key.all"), F.col(c))).alias(c) for c in KPI_CHANGES.fieldNames()[:-1]]
    newcomers = F.count_if(F.col("new") & F.col("key.customer_id").isNotNull()).alias("new_customers")
    run_to_snapshots(state, state_dir, output_dir, mode="update", summary=lambda batch: batch.agg(*totals, newcomers))
    changes = snapshots(stream.sparkSession, output_dir, KPI_CHANGES)
    newest = F.max_by(F.struct(*KPI_CHANGES.fieldNames()), F.when(F.col("total_orders").isNotNull(), F.col("epoch")))
    row = changes.agg(newest.alias("t"), F.coalesce(F.sum("new_customers"), F.lit(0)).alias("total_customers")).select("t.*", "total_customers")
    n = F.coalesce(F.col("total_orders"), F.lit(0)).cast("long")
    has_rows = n > 0
    return row.select(
        n.alias("total_orders"),
        F.col("total_customers").cast("long").alias("total_customers"),
        F.col("total_revenue"),
        M.mean_money(F.col("total_revenue"), n).alias("avg_order_value"),
        M.rate_pct(F.col("delivered_sum"), n).alias("overall_delivery_rate_pct"),
        F.when(has_rows, F.col("failed")).cast("long").alias("total_failed_deliveries"),
        F.when(has_rows, F.coalesce(F.col("failed_revenue"), M.zero_money())).alias("total_revenue_at_risk"),
    )


FAILURES = T.StructType([f for f in ORDER_SCHEMA.fields if f.name in ("order_id", "customer_id", "order_date", "order_value")])


def repeated_failures(failures: DataFrame, min_failures: int = 2, days: int = 30) -> DataFrame:
    """Customers with ``min_failures`` failed orders whose dates are at most ``days`` days apart, and the day that completed the first such group.

    ``failures`` has one row per failed order.  They are added up per day first, so the
    window of a customer holds one row per day at most.
    """
    daily = failures.groupBy("customer_id", "order_date").agg(M.orders().alias("n"), F.sum("order_value").alias("value"))
    lately = Window.partitionBy("customer_id").orderBy(F.unix_date("order_date")).rangeBetween(-days, 0)
    complete = daily.withColumn("complete", F.sum("n").over(lately) >= min_failures)
    return (
        complete.groupBy("customer_id")
        .agg(
            F.min(F.when(F.col("complete"), F.col("order_date"))).alias("alert_date"),
            F.sum("n").cast("long").alias("failed_orders"),
            F.sum("value").cast("decimal(20,2)").alias("failed_revenue"),
        )
        .filter("alert_date IS NOT NULL")
    )


def keep_failure_alerts(stream: DataFrame, state_dir: str, output_dir: str, min_failures: int = 2, days: int = 30) -> DataFrame:
    """The current :func:`repeated_failures` over everything that has arrived, copies of an order counting once.

    The query's state is the failed orders seen; each batch stores those that are new.  Alerts go by
    order date, so they are worked out from all stored failures, and a late order can move one to an earlier day.
    """
    failed = stream.filter("delivered = 0").select(*FAILURES.fieldNames()).dropDuplicates(["order_id"])
    run_to_snapshots(failed, state_dir, output_dir, mode="append")
    return repeated_failures(snapshots(stream.sparkSession, output_dir, FAILURES), min_failures, days)


REPEATED_FAILURE_ALERTS_SQL = """
WITH failures AS (SELECT DISTINCT order_id, customer_id, order_date, order_value FROM shop_orders WHERE delivered = 0),
alerts AS (
  SELECT customer_id, order_date,
         count(*) OVER (PARTITION BY customer_id ORDER BY order_date RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND CURRENT ROW) AS lately
  FROM failures
)
SELECT customer_id, CAST(alert_date AS DATE) AS alert_date, failed_orders, failed_revenue
FROM (SELECT customer_id, min(order_date) AS alert_date FROM alerts WHERE lately >= 2 GROUP BY 1)
JOIN (SELECT customer_id, count(*) AS failed_orders, CAST(sum(order_value) AS DECIMAL(20,2)) AS failed_revenue FROM failures GROUP BY 1) USING (customer_id)
"""
