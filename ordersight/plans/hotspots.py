"""Where deliveries fail more often than chance explains.

Orders are counted once per combination of all traits; every coarser segment
is added up from those counts, whose number the catalogue and the calendar
bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions import measures as M
from ordersight.functions.dates import weekday_name, year_month
from ordersight.functions.rounding import percent, whole
from ordersight.functions.sql_text import sql_percent
from ordersight.operators.stage import materialize

TRAITS = ("product_category", "payment_method", "year_month", "day_of_week")


def delivery_failure_hotspots(orders: DataFrame, min_expected: float = 5, z: float = 3) -> DataFrame:
    """Segments of one to four traits whose failures exceed the expected number by ``z`` standard deviations.

    The expected number is the segment's orders times the failure rate of all
    orders; segments that expect fewer than ``min_expected`` failures are too
    small to judge.  A missing payment method is a value like any other.
    """
    finest = materialize(
        orders.withColumns({"year_month": year_month(F.col("order_date")), "day_of_week": weekday_name(F.col("order_date"))})
        .groupBy(*TRAITS)
        .agg(M.orders().alias("_orders"), M.failed_orders().alias("_failed"), M.failed_revenue().alias("_at_risk"))
    )
    overall = finest.agg(F.struct(F.sum("_orders").alias("orders"), F.sum("_failed").alias("failed"))).scalar()
    given = F.concat_ws(",", *[F.when(F.grouping(t) == 0, F.lit(t)) for t in TRAITS])
    segments = finest.cube(*TRAITS).agg(
        given.alias("traits"), F.sum("_orders").alias("total_orders"), F.sum("_failed").alias("failed_deliveries"), F.sum("_at_risk").cast("decimal(20,2)").alias("revenue_at_risk")
    )
    # One division of whole numbers, so that a segment exactly at the limit counts.
    expected = (whole(F.col("total_orders")) * whole(F.col("_all.failed"))).cast("double") / F.col("_all.orders")
    delivered_share = (F.col("_all.orders") - F.col("_all.failed")) / F.col("_all.orders")
    return (
        segments.where(F.col("traits") != "")
        .withColumn("_all", overall)
        .withColumn("_expected", expected)
        .withColumn("excess_failures", F.col("failed_deliveries") - F.col("_expected"))
        .where((F.col("_expected") >= min_expected) & (F.col("excess_failures") > z * F.sqrt(F.col("_expected") * delivered_share)))
        .select(
            "traits",
            *TRAITS,
            "total_orders",
            "failed_deliveries",
            percent(F.col("failed_deliveries"), F.col("total_orders")).alias("failure_rate_pct"),
            "excess_failures",
            "revenue_at_risk",
        )
        .orderBy(F.desc("excess_failures"), "traits", *TRAITS)
    )


DELIVERY_FAILURE_HOTSPOTS_SQL = f"""
WITH o AS (SELECT *, strftime(order_date, '%Y-%m') AS year_month, dayname(order_date) AS day_of_week FROM shop_orders),
a AS (SELECT count(*) AS n, count(*) FILTER (WHERE delivered = 0) AS f FROM o),
s AS (
  SELECT concat_ws(',', CASE WHEN grouping(product_category) = 0 THEN 'product_category' END, CASE WHEN grouping(payment_method) = 0 THEN 'payment_method' END,
                   CASE WHEN grouping(year_month) = 0 THEN 'year_month' END, CASE WHEN grouping(day_of_week) = 0 THEN 'day_of_week' END) AS traits,
         product_category, payment_method, year_month, day_of_week, count(*) AS total_orders, count(*) FILTER (WHERE delivered = 0) AS failed_deliveries,
         CAST(sum(order_value) FILTER (WHERE delivered = 0) AS DECIMAL(20,2)) AS revenue_at_risk
  FROM o GROUP BY CUBE (product_category, payment_method, year_month, day_of_week)
),
e AS (SELECT *, CAST(total_orders * f AS DOUBLE) / n AS expected, (n - f) / n AS ok FROM s, a WHERE traits <> '')
SELECT traits, product_category, payment_method, year_month, day_of_week, total_orders, failed_deliveries,
       {sql_percent('failed_deliveries', 'total_orders')} AS failure_rate_pct, failed_deliveries - expected AS excess_failures, revenue_at_risk
FROM e WHERE expected >= 5 AND failed_deliveries - expected > 3 * sqrt(expected * ok)
"""
