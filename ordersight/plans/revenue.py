"""Revenue over time and across payment methods and categories.

Every function takes the order table (one row per stored order, repeats
included) and returns a small, lazily evaluated result.  Grouping keys here are
calendar days, months, weekdays, categories and methods, so the grouped
results are small; the only heavy work is the first, map-side combined
aggregation over the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions import measures as M
from ordersight.functions.dates import month_start, weekday_name, weekday_number, year_month
from ordersight.functions.rounding import cents, money_ratio, percent, round_money, units_to_money, rounded_units
from ordersight.functions.sql_text import sql_cents, sql_money_mean, sql_percent, sql_units
from ordersight.operators.distribution import value_histogram
from ordersight.operators.ordering import exact_percentiles
from ordersight.operators.stage import materialize


def monthly_revenue_trend(orders: DataFrame, window: int = 3) -> DataFrame:
    """Monthly revenue and orders, a rolling mean over ``window`` month rows and growth.

    Months without orders have no row and are skipped by the rolling mean and
    by growth, which compare with the previous row.  Growth is null on the
    first row and after a month of zero revenue.
    """
    monthly = orders.groupBy(month_start(F.col("order_date")).alias("month")).agg(
        M.revenue().alias("revenue"), M.orders().alias("orders")
    )
    by_month = Window.orderBy("month")
    frame = by_month.rowsBetween(-(window - 1), 0)
    rev = cents(F.col("revenue"))
    prev = F.lag(rev).over(by_month)
    return monthly.select(
        "month",
        "revenue",
        "orders",
        money_ratio(F.sum(rev).over(frame), F.count(F.lit(1)).over(frame)).alias("revenue_3m_rolling_avg"),
        F.when(prev != 0, percent(rev - prev, prev)).alias("mom_growth_pct"),
    ).orderBy("month")


MONTHLY_REVENUE_TREND_SQL = f"""
WITH m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
         CAST(sum(order_value) AS DECIMAL(20,2)) AS revenue, count(*) AS orders
  FROM shop_orders GROUP BY 1
), w AS (
  SELECT *, sum({sql_cents('revenue')}) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
         count(*) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS c3,
         lag({sql_cents('revenue')}) OVER (ORDER BY month) AS prev
  FROM m
)
SELECT month, revenue, orders,
       CAST(CAST({sql_units('s3', 'c3', 0)} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS revenue_3m_rolling_avg,
       CASE WHEN prev <> 0 THEN {sql_percent(f"({sql_cents('revenue')} - prev)", 'prev')} END AS mom_growth_pct
FROM w ORDER BY month
"""


MONTHLY_REVENUE_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sum(order_value) AS DECIMAL(20,2)) AS revenue, count(*) AS orders
FROM shop_orders GROUP BY 1 ORDER BY 1
"""


def weekday_pattern(orders: DataFrame) -> DataFrame:
    """Orders, revenue and delivery rate per weekday, Sunday (0) first, with share of all orders."""
    days = orders.groupBy(
        weekday_name(F.col("order_date")).alias("day_of_week"), weekday_number(F.col("order_date")).alias("dow_number")
    ).agg(M.orders().alias("total_orders"), M.revenue().alias("total_revenue"), M.delivered_orders().alias("_delivered"))
    everything = Window.partitionBy()
    return days.select(
        "day_of_week",
        "dow_number",
        "total_orders",
        "total_revenue",
        M.mean_money(F.col("total_revenue"), F.col("total_orders")).alias("avg_order_value"),
        M.rate_pct(F.col("_delivered"), F.col("total_orders")).alias("delivery_rate_pct"),
        M.rate_pct(F.col("total_orders"), F.sum("total_orders").over(everything)).alias("pct_of_all_orders"),
    ).orderBy("dow_number")


WEEKDAY_PATTERN_SQL = f"""
WITH d AS (
  SELECT dayname(order_date) AS day_of_week, CAST(dayofweek(order_date) AS INTEGER) AS dow_number,
         count(*) AS total_orders, CAST(sum(order_value) AS DECIMAL(20,2)) AS total_revenue,
         count(*) FILTER (WHERE delivered = 1) AS dlv
  FROM shop_orders GROUP BY 1, 2
)
SELECT day_of_week, dow_number, total_orders, total_revenue,
       {sql_money_mean('total_revenue', 'total_orders')} AS avg_order_value,
       {sql_percent('dlv', 'total_orders')} AS delivery_rate_pct,
       {sql_percent('total_orders', 'sum(total_orders) OVER ()')} AS pct_of_all_orders
FROM d ORDER BY dow_number
"""


def daily_sales(orders: DataFrame) -> DataFrame:
    """Revenue, orders and unrounded mean order value per day that has orders."""
    return (
        orders.groupBy("order_date")
        .agg(M.revenue().alias("daily_revenue"), M.orders().alias("order_count"))
        .select("order_date", "daily_revenue", "order_count", M.plain_mean(F.col("daily_revenue"), F.col("order_count")).alias("avg_order_value"))
        .orderBy("order_date")
    )


DAILY_SALES_SQL = """
SELECT order_date, CAST(sum(order_value) AS DECIMAL(20,2)) AS daily_revenue, count(*) AS order_count,
       CAST(sum(order_value) AS DOUBLE) / count(*) AS avg_order_value
FROM shop_orders GROUP BY order_date ORDER BY order_date
"""


def daily_revenue_stats(orders: DataFrame) -> DataFrame:
    """Mean, highest and lowest daily revenue over days with orders, half-even to cents."""
    daily = orders.groupBy("order_date").agg(M.revenue().alias("r"))
    return daily.agg(
        F.count(F.lit(1)).alias("days_with_orders"),
        money_ratio(cents(F.sum("r")), F.count(F.lit(1)), half_even=True).alias("avg_daily_revenue"),
        round_money(F.max("r"), half_even=True).alias("max_daily_revenue"),
        round_money(F.min("r"), half_even=True).alias("min_daily_revenue"),
    )


DAILY_REVENUE_STATS_SQL = f"""
WITH d AS (SELECT order_date, sum(order_value) AS r FROM shop_orders GROUP BY order_date)
SELECT count(*) AS days_with_orders,
       {sql_money_mean('sum(r)', 'count(*)', half_even=True)} AS avg_daily_revenue,
       CAST(max(r) AS DECIMAL(20,2)) AS max_daily_revenue, CAST(min(r) AS DECIMAL(20,2)) AS min_daily_revenue
FROM d
"""


def monthly_summary(orders: DataFrame) -> DataFrame:
    """Per ``yyyy-MM``: revenue, orders, half-even mean, distinct customers and delivered orders.

    Distinct customers come from a first aggregation per month and customer, so
    no row expansion is needed for the distinct count and a heavy buyer costs
    one row per map task.
    """
    per_customer = orders.groupBy(year_month(F.col("order_date")).alias("year_month"), "customer_id").agg(
        M.revenue().alias("r"), M.orders().alias("n"), M.delivered_orders().alias("d")
    )
    return (
        per_customer.groupBy("year_month")
        .agg(
            F.sum("r").cast("decimal(20,2)").alias("total_revenue"),
            F.sum("n").alias("order_count"),
            F.count("customer_id").alias("unique_customers"),
            F.sum("d").alias("delivered_count"),
        )
        .select(
            "year_month",
            "total_revenue",
            "order_count",
            M.mean_money(F.col("total_revenue"), F.col("order_count"), half_even=True).alias("avg_order_value"),
            "unique_customers",
            "delivered_count",
        )
        .orderBy("year_month")
    )


MONTHLY_SUMMARY_SQL = f"""
WITH m AS (
  SELECT strftime(order_date, '%Y-%m') AS year_month, CAST(sum(order_value) AS DECIMAL(20,2)) AS total_revenue,
         count(*) AS order_count, count(DISTINCT customer_id) AS unique_customers,
         count(*) FILTER (WHERE delivered = 1) AS delivered_count
  FROM shop_orders GROUP BY 1
)
SELECT year_month, total_revenue, order_count, {sql_money_mean('total_revenue', 'order_count', half_even=True)} AS avg_order_value,
       unique_customers, delivered_count
FROM m ORDER BY year_month
"""


def _revenue_by(orders: DataFrame, key: str) -> DataFrame:
    return (
        orders.groupBy(key)
        .agg(M.revenue().alias("total_revenue"), M.orders().alias("order_count"))
        .select(key, "total_revenue", M.plain_mean(F.col("total_revenue"), F.col("order_count")).alias("avg_order_value"), "order_count")
        .orderBy(F.desc("total_revenue"))
    )


def revenue_by_payment(orders: DataFrame) -> DataFrame:
    """Revenue, unrounded mean and orders per non-null payment method, highest revenue first."""
    return _revenue_by(orders.where(F.col("payment_method").isNotNull()), "payment_method")


REVENUE_BY_PAYMENT_SQL = """
SELECT payment_method, CAST(sum(order_value) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(order_value) AS DOUBLE) / count(*) AS avg_order_value, count(*) AS order_count
FROM shop_orders WHERE payment_method IS NOT NULL GROUP BY payment_method ORDER BY total_revenue DESC
"""


def revenue_by_category(orders: DataFrame) -> DataFrame:
    """Revenue, unrounded mean and orders per category exactly as stored, highest revenue first."""
    return _revenue_by(orders, "product_category")


REVENUE_BY_CATEGORY_SQL = """
SELECT product_category, CAST(sum(order_value) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(order_value) AS DOUBLE) / count(*) AS avg_order_value, count(*) AS order_count
FROM shop_orders GROUP BY product_category ORDER BY total_revenue DESC
"""


def date_coverage(orders: DataFrame) -> DataFrame:
    """First and last order date and the days between them (no +1); nulls on an empty table."""
    return orders.agg(F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date")).select(
        "first_date", "last_date", F.datediff("last_date", "first_date").cast("int").alias("days_covered")
    )


DATE_COVERAGE_SQL = """
SELECT min(order_date) AS first_date, max(order_date) AS last_date,
       CAST(max(order_date) - min(order_date) AS INTEGER) AS days_covered
FROM shop_orders
"""


def revenue_loss_share(orders: DataFrame) -> DataFrame:
    """All revenue, revenue in failed deliveries and its share in percent."""
    totals = orders.agg(
        M.revenue().alias("total_revenue"),
        F.coalesce(F.sum(F.when(F.col("delivered") == 0, F.col("order_value"))).cast("decimal(20,2)"), M.zero_money()).alias("revenue_at_risk"),
    )
    return totals.select("total_revenue", "revenue_at_risk", M.share_pct(F.col("revenue_at_risk"), F.col("total_revenue")).alias("loss_pct"))


REVENUE_LOSS_SHARE_SQL = f"""
WITH t AS (
  SELECT CAST(sum(order_value) AS DECIMAL(20,2)) AS total_revenue,
         CAST(coalesce(sum(order_value) FILTER (WHERE delivered = 0), 0) AS DECIMAL(20,2)) AS revenue_at_risk
  FROM shop_orders
)
SELECT total_revenue, revenue_at_risk, {sql_percent(sql_cents('revenue_at_risk'), sql_cents('total_revenue'))} AS loss_pct FROM t
"""


def monthly_category_revenue(orders: DataFrame) -> DataFrame:
    """Orders and revenue per month and category, with the category's share of the month."""
    cells = orders.groupBy(month_start(F.col("order_date")).alias("month"), "product_category").agg(
        M.orders().alias("orders"), M.revenue().alias("revenue")
    )
    in_month = Window.partitionBy("month")
    return cells.select(
        "month", "product_category", "orders", "revenue", M.share_pct(F.col("revenue"), F.sum("revenue").over(in_month)).alias("revenue_share_pct")
    ).orderBy("month", F.desc("revenue"))


MONTHLY_CATEGORY_REVENUE_SQL = f"""
WITH c AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, product_category, count(*) AS orders,
         CAST(sum(order_value) AS DECIMAL(20,2)) AS revenue
  FROM shop_orders GROUP BY 1, 2
)
SELECT month, product_category, orders, revenue,
       {sql_percent(sql_cents('revenue'), sql_cents('sum(revenue) OVER (PARTITION BY month)'))} AS revenue_share_pct
FROM c ORDER BY month, revenue DESC
"""


def revenue_stats(orders: DataFrame) -> DataFrame:
    """Total, mean, median, minimum, maximum and sample standard deviation of order value, half-even.

    Everything comes from one histogram of order values: exact sums for the
    total and mean, the exact median from its prefix counts, and the standard
    deviation centred on the mean over the histogram rows.
    """
    hist = materialize(value_histogram(orders.where(F.col("order_value").isNotNull()), "order_value"))
    weighted = F.col("order_value") * F.col("_n")
    totals = hist.agg(
        F.sum(weighted).cast("decimal(20,2)").alias("total_revenue"),
        F.sum("_n").alias("_rows"),
        F.min("order_value").alias("min_order_value"),
        F.max("order_value").alias("max_order_value"),
    )
    mean = totals.select((F.col("total_revenue").cast("double") / F.col("_rows")).alias("_mean")).scalar()
    spread = hist.agg(F.sum(F.col("_n") * F.pow(F.col("order_value").cast("double") - mean, 2)).alias("_ss"))
    std = F.when(F.col("_rows") > 1, F.sqrt(spread.scalar() / (F.col("_rows") - 1)))
    median = exact_percentiles(hist, "order_value", {"_median": 0.5}, count_col="_n").select("_median").scalar()
    return totals.select(
        "total_revenue",
        M.mean_money(F.col("total_revenue"), F.col("_rows"), half_even=True).alias("avg_order_value"),
        round_money(median, half_even=True).alias("median_order_value"),
        "min_order_value",
        "max_order_value",
        F.bround(std, 2).alias("std_order_value"),
    )


REVENUE_STATS_SQL = f"""
SELECT CAST(sum(order_value) AS DECIMAL(20,2)) AS total_revenue,
       {sql_money_mean('sum(order_value)', 'count(*)', half_even=True)} AS avg_order_value,
       CAST(round_even(CAST(quantile_cont(CAST(order_value AS DOUBLE), 0.5) AS DECIMAL(20,4)), 2) AS DECIMAL(20,2)) AS median_order_value,
       min(order_value) AS min_order_value, max(order_value) AS max_order_value,
       round_even(stddev_samp(CAST(order_value AS DOUBLE)), 2) AS std_order_value
FROM shop_orders
"""
