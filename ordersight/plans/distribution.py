"""Order value distributions: percentile bands, histogram, box plots and approximations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions import measures as M
from ordersight.functions.dates import year_month
from ordersight.functions.sql_text import sql_cents, sql_money_mean, sql_percent
from ordersight.operators.distribution import band_label, box_outliers, box_statistics, equal_width_histogram, label_by_percentiles, value_histogram
from ordersight.operators.stage import materialize
from ordersight.operators.sketches import PERCENTILE_ACCURACY, approx_distinct_by, approx_percentiles

# Order value bands, highest first, with the percentile each starts at; the
# dash is U+2014.
ORDER_VALUE_BANDS = (
    ("Top 10% — High Value", 0.9),
    ("Q4 — Above Average", 0.75),
    ("Q3 — Average", 0.5),
    ("Q2 — Below Average", 0.25),
)
ORDER_VALUE_BASE_BAND = "Q1 — Low Value"

# Percentiles reported by the approximate percentile job.
APPROX_PERCENTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def _band_measures(banded: DataFrame, extra=()) -> DataFrame:
    bands = banded.groupBy("value_band", *extra).agg(
        M.orders().alias("orders"), M.revenue().alias("total_revenue"), M.delivered_orders().alias("_d")
    )
    return _finish_bands(bands, extra)


def _finish_bands(bands: DataFrame, extra=()) -> DataFrame:
    return bands.select(
        "value_band",
        *extra,
        "orders",
        "total_revenue",
        M.mean_money(F.col("total_revenue"), F.col("orders")).alias("avg_order_value"),
        M.rate_pct(F.col("_d"), F.col("orders")).alias("delivery_rate_pct"),
        M.share_pct(F.col("total_revenue"), F.sum("total_revenue").over(Window.partitionBy())).alias("revenue_share_pct"),
    ).orderBy(F.desc("avg_order_value"))


def order_value_bands(orders: DataFrame) -> DataFrame:
    """Orders banded at the exact 25th, 50th, 75th and 90th value percentiles, with band measures.

    Cut-offs and measures come from one histogram of order values (rows and
    delivered rows per value), so the orders are scanned once.
    """
    hist = materialize(value_histogram(orders, "order_value", _d=M.delivered_orders()))
    banded = label_by_percentiles(hist, "order_value", ORDER_VALUE_BANDS, ORDER_VALUE_BASE_BAND, out="value_band", count_col="_n")
    bands = banded.groupBy("value_band").agg(
        F.sum("_n").alias("orders"), F.sum(F.col("order_value") * F.col("_n")).cast("decimal(20,2)").alias("total_revenue"), F.sum("_d").alias("_d")
    )
    return _finish_bands(bands)


ORDER_VALUE_BANDS_SQL = f"""
WITH p AS (
  SELECT quantile_cont(CAST(order_value AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(order_value AS DOUBLE), 0.5) AS p50,
         quantile_cont(CAST(order_value AS DOUBLE), 0.75) AS p75, quantile_cont(CAST(order_value AS DOUBLE), 0.9) AS p90
  FROM shop_orders
), b AS (
  SELECT CASE WHEN order_value >= p90 THEN 'Top 10% — High Value' WHEN order_value >= p75 THEN 'Q4 — Above Average'
              WHEN order_value >= p50 THEN 'Q3 — Average' WHEN order_value >= p25 THEN 'Q2 — Below Average' ELSE 'Q1 — Low Value' END AS value_band,
         order_value, delivered
  FROM shop_orders, p
), g AS (
  SELECT value_band, count(*) AS orders, CAST(sum(order_value) AS DECIMAL(20,2)) AS total_revenue, count(*) FILTER (WHERE delivered = 1) AS d
  FROM b GROUP BY value_band
)
SELECT value_band, orders, total_revenue, {sql_money_mean('total_revenue', 'orders')} AS avg_order_value,
       {sql_percent('d', 'orders')} AS delivery_rate_pct,
       {sql_percent(sql_cents('total_revenue'), sql_cents('sum(total_revenue) OVER ()'))} AS revenue_share_pct
FROM g ORDER BY avg_order_value DESC
"""


def order_value_histogram(orders: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histogram of order value, minimum to maximum, empty bins kept."""
    return equal_width_histogram(orders, "order_value", bins)


ORDER_VALUE_HISTOGRAM_SQL = """
WITH r AS (
  SELECT CASE WHEN min(order_value) = max(order_value) THEN min(order_value) - 0.5 ELSE min(order_value) END AS lo,
         CASE WHEN min(order_value) = max(order_value) THEN max(order_value) + 0.5 ELSE max(order_value) END AS hi
  FROM shop_orders
), b AS (
  SELECT least(CAST((CAST(order_value * 100 AS HUGEINT) - CAST(lo * 100 AS HUGEINT)) * 50 AS HUGEINT) // (CAST(hi * 100 AS HUGEINT) - CAST(lo * 100 AS HUGEINT)), 49) AS bin
  FROM shop_orders, r
), c AS (SELECT bin, count(*) AS orders FROM b GROUP BY bin)
SELECT CAST(s.bin AS INTEGER) AS bin, CAST(lo AS DOUBLE) + s.bin * (CAST(hi AS DOUBLE) - CAST(lo AS DOUBLE)) / 50.0 AS lower,
       CAST(lo AS DOUBLE) + (s.bin + 1) * (CAST(hi AS DOUBLE) - CAST(lo AS DOUBLE)) / 50.0 AS upper, coalesce(c.orders, 0) AS orders
FROM (SELECT range AS bin FROM range(50)) s CROSS JOIN r LEFT JOIN c ON c.bin = s.bin ORDER BY bin
"""


def order_value_boxplot(orders: DataFrame) -> DataFrame:
    """Box statistics of order value per category: quartiles, whiskers and outlier count."""
    return box_statistics(orders, "order_value", ["product_category"])


_BOX_CTE = """
WITH q AS (
  SELECT product_category, quantile_cont(CAST(order_value AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(order_value AS DOUBLE), 0.5) AS median,
         quantile_cont(CAST(order_value AS DOUBLE), 0.75) AS q3
  FROM shop_orders GROUP BY product_category
), f AS (
  SELECT *, CAST(q1 AS DECIMAL(20,4)) - 1.5 * (CAST(q3 AS DECIMAL(20,4)) - CAST(q1 AS DECIMAL(20,4))) AS lo,
         CAST(q3 AS DECIMAL(20,4)) + 1.5 * (CAST(q3 AS DECIMAL(20,4)) - CAST(q1 AS DECIMAL(20,4))) AS hi
  FROM q
)"""

ORDER_VALUE_BOXPLOT_SQL = (
    _BOX_CTE
    + """
SELECT f.product_category, q1, median, q3,
       least(min(CAST(order_value AS DOUBLE)) FILTER (WHERE order_value >= lo), q1) AS whisker_low,
       greatest(max(CAST(order_value AS DOUBLE)) FILTER (WHERE order_value <= hi), q3) AS whisker_high,
       count(*) FILTER (WHERE order_value < lo OR order_value > hi) AS outliers
FROM shop_orders o JOIN f ON o.product_category = f.product_category
GROUP BY f.product_category, q1, median, q3
"""
)


def order_value_outliers(orders: DataFrame) -> DataFrame:
    """Every stored order outside its own category's box-plot fences, columns unchanged."""
    return box_outliers(orders, "order_value", ["product_category"])


ORDER_VALUE_OUTLIERS_SQL = (
    _BOX_CTE
    + """
SELECT o.* FROM shop_orders o JOIN f ON o.product_category = f.product_category WHERE o.order_value < lo OR o.order_value > hi
"""
)


def approx_order_value_percentiles(orders: DataFrame) -> DataFrame:
    """Order value at the 10th, 25th, 50th, 75th and 90th percentiles, within 0.01 % of rank."""
    return approx_percentiles(orders, "order_value", APPROX_PERCENTILES)


def approx_monthly_unique_customers(orders: DataFrame) -> DataFrame:
    """Exact orders and approximate distinct customers per ``yyyy-MM`` month."""
    monthly = approx_distinct_by(orders.withColumn("year_month", year_month(F.col("order_date"))), ["year_month"], "customer_id")
    return monthly.select("year_month", "orders", F.col("approx_distinct").alias("approx_customers")).orderBy("year_month")


def approx_order_value_bands(orders: DataFrame) -> DataFrame:
    """Order value bands against approximate percentile cut-offs, measures exact over those bands."""
    probs = [p for _, p in ORDER_VALUE_BANDS]
    cuts = orders.agg(F.percentile_approx("order_value", probs, PERCENTILE_ACCURACY).alias("_c"))
    bands = [(label, cuts.select(F.col("_c")[i]).scalar()) for i, (label, _) in enumerate(ORDER_VALUE_BANDS)]
    lower = None
    for label, cut in bands:
        lower = F.when(F.col("value_band") == label, cut) if lower is None else lower.when(F.col("value_band") == label, cut)
    banded = orders.withColumn("value_band", band_label(F.col("order_value"), bands, ORDER_VALUE_BASE_BAND))
    banded = banded.withColumn("lower_bound", lower.cast("decimal(10,2)"))
    measured = _band_measures(banded, extra=("lower_bound",))
    return measured.select("value_band", "lower_bound", "orders", "total_revenue", "avg_order_value", "delivery_rate_pct", "revenue_share_pct")
