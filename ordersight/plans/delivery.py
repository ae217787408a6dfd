"""Delivery outcomes: scorecards by category, payment method and month, and the headline KPIs.

Groups are categories, payment methods, months and their pairs: small results
from one map-side combined aggregation.  Ranks and overall baselines are
windows over those small grouped results, never over orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions import measures as M
from ordersight.functions.dates import year_month
from ordersight.functions.rounding import rounded_units, units_to_double
from ordersight.functions.sql_text import sql_cents, sql_money_mean, sql_percent, sql_units


def _scorecard(orders: DataFrame, *keys) -> DataFrame:
    return orders.groupBy(*keys).agg(
        M.orders().alias("total_orders"),
        M.revenue().alias("total_revenue"),
        M.delivered_orders().alias("delivered_count"),
        M.failed_orders().alias("failed_deliveries"),
        M.failed_revenue().alias("revenue_at_risk"),
    )


def category_scorecard(orders: DataFrame) -> DataFrame:
    """Orders, revenue, mean order, delivery rate, failures and revenue at risk per category."""
    return _scorecard(orders, "product_category").select(
        "product_category",
        "total_orders",
        "total_revenue",
        M.mean_money(F.col("total_revenue"), F.col("total_orders")).alias("avg_order_value"),
        M.rate_pct(F.col("delivered_count"), F.col("total_orders")).alias("delivery_rate_pct"),
        "failed_deliveries",
        "revenue_at_risk",
    )


def category_performance(orders: DataFrame) -> DataFrame:
    """The category scorecard ranked by revenue and by delivery risk (1 is the worst rate)."""
    cards = category_scorecard(orders)
    return cards.select(
        "*",
        F.rank().over(Window.orderBy(F.desc("total_revenue"))).cast("long").alias("revenue_rank"),
        F.rank().over(Window.orderBy(F.asc("delivery_rate_pct"))).cast("long").alias("delivery_risk_rank"),
    ).orderBy(F.desc("total_revenue"))


_CATEGORY_CARD_SQL = f"""
WITH c AS (
  SELECT product_category, count(*) AS total_orders, CAST(sum(order_value) AS DECIMAL(20,2)) AS total_revenue,
         count(*) FILTER (WHERE delivered = 1) AS dlv, count(*) FILTER (WHERE delivered = 0) AS failed_deliveries,
         CAST(coalesce(sum(order_value) FILTER (WHERE delivered = 0), 0) AS DECIMAL(20,2)) AS revenue_at_risk
  FROM shop_orders GROUP BY product_category
), s AS (
  SELECT product_category, total_orders, total_revenue, {sql_money_mean('total_revenue', 'total_orders')} AS avg_order_value,
         {sql_percent('dlv', 'total_orders')} AS delivery_rate_pct, failed_deliveries, revenue_at_risk
  FROM c
)"""

CATEGORY_SCORECARD_SQL = _CATEGORY_CARD_SQL + "\nSELECT * FROM s ORDER BY total_revenue DESC\n"

CATEGORY_PERFORMANCE_SQL = (
    _CATEGORY_CARD_SQL
    + """
SELECT *, rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank,
       rank() OVER (ORDER BY delivery_rate_pct ASC) AS delivery_risk_rank
FROM s ORDER BY total_revenue DESC
"""
)


def payment_delivery_deviation(orders: DataFrame) -> DataFrame:
    """Delivery per payment method against the order-weighted rate of all orders.

    Both rates are rounded to one place before the difference is taken.  A
    null method is one group.
    """
    cards = _scorecard(orders, "payment_method")
    everything = Window.partitionBy()
    rate = rounded_units(F.col("delivered_count") * 100, F.col("total_orders"), 1)
    overall = rounded_units(F.sum("delivered_count").over(everything) * 100, F.sum("total_orders").over(everything), 1)
    return cards.select(
        "payment_method",
        "total_orders",
        "delivered_count",
        F.col("failed_deliveries").alias("failed_count"),
        units_to_double(rate, 1).alias("delivery_rate_pct"),
        M.mean_money(F.col("total_revenue"), F.col("total_orders")).alias("avg_order_value"),
        F.col("revenue_at_risk").alias("lost_revenue"),
        units_to_double(overall, 1).alias("overall_delivery_rate"),
        units_to_double(rate - overall, 1).alias("vs_average_pct"),
    ).orderBy("delivery_rate_pct")


PAYMENT_DELIVERY_DEVIATION_SQL = f"""
WITH c AS (
  SELECT payment_method, count(*) AS total_orders, count(*) FILTER (WHERE delivered = 1) AS delivered_count,
         count(*) FILTER (WHERE delivered = 0) AS failed_count, CAST(sum(order_value) AS DECIMAL(20,2)) AS rev,
         CAST(coalesce(sum(order_value) FILTER (WHERE delivered = 0), 0) AS DECIMAL(20,2)) AS lost_revenue
  FROM shop_orders GROUP BY payment_method
), u AS (
  SELECT *, {sql_units('100 * delivered_count', 'total_orders', 1)} AS ru,
         {sql_units('100 * sum(delivered_count) OVER ()', 'sum(total_orders) OVER ()', 1)} AS ou
  FROM c
)
SELECT payment_method, total_orders, delivered_count, failed_count, CAST(ru AS DOUBLE) / 10.0 AS delivery_rate_pct,
       {sql_money_mean('rev', 'total_orders')} AS avg_order_value, lost_revenue,
       CAST(ou AS DOUBLE) / 10.0 AS overall_delivery_rate, CAST(ru - ou AS DOUBLE) / 10.0 AS vs_average_pct
FROM u ORDER BY delivery_rate_pct
"""


def payment_analysis_view(orders: DataFrame) -> DataFrame:
    """Delivery per payment method against the plain mean of the methods' rates.

    Every method group, the null one included, weighs the same in the
    baseline.  The unrounded rates are kept to 18 places, and what their last place
    is off by is rounded away before the mean is rounded to one.
    """
    cards = _scorecard(orders, "payment_method")
    everything = Window.partitionBy()
    exact_rate = F.col("delivered_count").cast("decimal(38,18)") / F.col("total_orders").cast("decimal(20,0)")
    mean_rate = F.avg(exact_rate).over(everything)
    baseline = F.round(F.round(mean_rate * F.lit(100), 12), 1)
    rate = rounded_units(F.col("delivered_count") * 100, F.col("total_orders"), 1)
    return cards.select(
        "payment_method",
        "total_orders",
        units_to_double(rate, 1).alias("delivery_rate_pct"),
        M.mean_money(F.col("total_revenue"), F.col("total_orders")).alias("avg_order_value"),
        F.col("revenue_at_risk").alias("lost_revenue"),
        units_to_double(rate - (baseline * 10).cast("decimal(38,0)"), 1).alias("vs_avg_pct"),
    ).orderBy("delivery_rate_pct")


PAYMENT_ANALYSIS_VIEW_SQL = f"""
WITH c AS (
  SELECT payment_method, count(*) AS total_orders, count(*) FILTER (WHERE delivered = 1) AS dlv,
         CAST(sum(order_value) AS DECIMAL(20,2)) AS rev,
         CAST(coalesce(sum(order_value) FILTER (WHERE delivered = 0), 0) AS DECIMAL(20,2)) AS lost_revenue
  FROM shop_orders GROUP BY payment_method
), u AS (
  SELECT *, {sql_units('100 * dlv', 'total_orders', 1)} AS ru,
         CAST(round(100 * avg(CAST(dlv AS DOUBLE) / total_orders) OVER (), 1) * 10 AS HUGEINT) AS bu
  FROM c
)
SELECT payment_method, total_orders, CAST(ru AS DOUBLE) / 10.0 AS delivery_rate_pct,
       {sql_money_mean('rev', 'total_orders')} AS avg_order_value, lost_revenue, CAST(ru - bu AS DOUBLE) / 10.0 AS vs_avg_pct
FROM u ORDER BY delivery_rate_pct
"""


def _failure_cells(orders: DataFrame, *keys, with_risk: bool = False) -> DataFrame:
    aggs = [M.orders().alias("total_orders"), M.failed_orders().alias("failed_deliveries")]
    if with_risk:
        aggs.append(M.failed_revenue().alias("revenue_at_risk"))
    cells = orders.groupBy(*keys).agg(*aggs)
    cols = [*keys, "total_orders", "failed_deliveries", M.rate_pct(F.col("failed_deliveries"), F.col("total_orders")).alias("failure_rate_pct")]
    if with_risk:
        cols.append("revenue_at_risk")
    return cells.select(*cols)


def delivery_failure_heatmap(orders: DataFrame) -> DataFrame:
    """Failures per category and ``yyyy-MM`` month; only cells with orders, zero-failure cells kept."""
    with_month = orders.withColumn("year_month", year_month(F.col("order_date")))
    return _failure_cells(with_month, "product_category", "year_month").orderBy("product_category", "year_month")


DELIVERY_FAILURE_HEATMAP_SQL = f"""
WITH c AS (
  SELECT product_category, strftime(order_date, '%Y-%m') AS year_month, count(*) AS total_orders,
         count(*) FILTER (WHERE delivered = 0) AS failed_deliveries
  FROM shop_orders GROUP BY 1, 2
)
SELECT product_category, year_month, total_orders, failed_deliveries,
       {sql_percent('failed_deliveries', 'total_orders')} AS failure_rate_pct
FROM c ORDER BY product_category, year_month
"""


def category_failure_trend(orders: DataFrame) -> DataFrame:
    """Month-over-month change of each category's failure rate.

    Each heatmap cell (category, month with orders) carries the rate of the
    category's preceding month with orders and the change in percentage points
    (both null for a category's first month). The window is partitioned by
    category over the aggregated cells, so it sorts at most categories x months
    rows and never order rows.
    """
    by_month = Window.partitionBy("product_category").orderBy("year_month")
    cells = _failure_cells(orders.withColumn("year_month", year_month(F.col("order_date"))), "product_category", "year_month")
    previous = F.lag("failure_rate_pct").over(by_month)
    return (
        cells.withColumn("previous_failure_rate_pct", previous)
        .withColumn("change_pct_points", F.round(F.col("failure_rate_pct") - F.col("previous_failure_rate_pct"), 1))
        .orderBy("product_category", "year_month")
    )


CATEGORY_FAILURE_TREND_SQL = f"""
WITH c AS (
  SELECT product_category, strftime(order_date, '%Y-%m') AS year_month, count(*) AS total_orders,
         count(*) FILTER (WHERE delivered = 0) AS failed_deliveries
  FROM shop_orders GROUP BY 1, 2
), r AS (
  SELECT product_category, year_month, total_orders, failed_deliveries,
         {sql_percent('failed_deliveries', 'total_orders')} AS failure_rate_pct
  FROM c
), p AS (
  SELECT *, lag(failure_rate_pct) OVER (PARTITION BY product_category ORDER BY year_month) AS previous_failure_rate_pct
  FROM r
)
SELECT *, round(failure_rate_pct - previous_failure_rate_pct, 1) AS change_pct_points
FROM p ORDER BY product_category, year_month
"""


def worst_failure_months(orders: DataFrame, n: int = 1, min_orders: int = 1) -> DataFrame:
    """The ``n`` category-months with the highest rounded failure rate among cells with enough orders."""
    cells = delivery_failure_heatmap(orders).where(F.col("total_orders") >= min_orders)
    return cells.orderBy(F.desc("failure_rate_pct"), "product_category", "year_month").limit(n)


WORST_FAILURE_MONTHS_SQL = f"""
WITH c AS (
  SELECT product_category, strftime(order_date, '%Y-%m') AS year_month, count(*) AS total_orders,
         count(*) FILTER (WHERE delivered = 0) AS failed_deliveries
  FROM shop_orders GROUP BY 1, 2
)
SELECT product_category, year_month, total_orders, failed_deliveries,
       {sql_percent('failed_deliveries', 'total_orders')} AS failure_rate_pct
FROM c WHERE total_orders >= 1
ORDER BY failure_rate_pct DESC, product_category COLLATE "C", year_month LIMIT 1
"""


def category_payment_failure_matrix(orders: DataFrame) -> DataFrame:
    """Failures and revenue at risk for every category and payment method pair with orders."""
    return _failure_cells(orders, "product_category", "payment_method", with_risk=True)


CATEGORY_PAYMENT_FAILURE_MATRIX_SQL = f"""
WITH c AS (
  SELECT product_category, payment_method, count(*) AS total_orders, count(*) FILTER (WHERE delivered = 0) AS failed_deliveries,
         CAST(coalesce(sum(order_value) FILTER (WHERE delivered = 0), 0) AS DECIMAL(20,2)) AS revenue_at_risk
  FROM shop_orders GROUP BY 1, 2
)
SELECT product_category, payment_method, total_orders, failed_deliveries,
       {sql_percent('failed_deliveries', 'total_orders')} AS failure_rate_pct, revenue_at_risk
FROM c
"""


def monthly_failure_rate(orders: DataFrame) -> DataFrame:
    """Failures and revenue at risk per ``yyyy-MM`` month over all categories."""
    with_month = orders.withColumn("year_month", year_month(F.col("order_date")))
    return _failure_cells(with_month, "year_month", with_risk=True).orderBy("year_month")


MONTHLY_FAILURE_RATE_SQL = f"""
WITH c AS (
  SELECT strftime(order_date, '%Y-%m') AS year_month, count(*) AS total_orders, count(*) FILTER (WHERE delivered = 0) AS failed_deliveries,
         CAST(coalesce(sum(order_value) FILTER (WHERE delivered = 0), 0) AS DECIMAL(20,2)) AS revenue_at_risk
  FROM shop_orders GROUP BY 1
)
SELECT year_month, total_orders, failed_deliveries, {sql_percent('failed_deliveries', 'total_orders')} AS failure_rate_pct, revenue_at_risk
FROM c ORDER BY year_month
"""


def _delivery_rate_by(orders: DataFrame, key: str) -> DataFrame:
    return (
        orders.groupBy(key)
        .agg(M.delivered_orders().alias("delivered"), M.orders().alias("total"))
        .select(key, "delivered", "total", M.rate_pct(F.col("delivered"), F.col("total"), 2, half_even=True).alias("delivery_rate_pct"))
        .orderBy(F.desc("delivery_rate_pct"))
    )


def delivery_rate_by_category(orders: DataFrame) -> DataFrame:
    """Delivered, all orders and the half-even two-place rate per category, best first."""
    return _delivery_rate_by(orders, "product_category")


def delivery_rate_by_payment(orders: DataFrame) -> DataFrame:
    """Delivered, all orders and the half-even two-place rate per non-null method, best first."""
    return _delivery_rate_by(orders.where(F.col("payment_method").isNotNull()), "payment_method")


def _delivery_rate_sql(key: str, where: str = "") -> str:
    return f"""
WITH c AS (SELECT {key}, count(*) FILTER (WHERE delivered = 1) AS delivered, count(*) AS total FROM shop_orders {where} GROUP BY {key})
SELECT {key}, delivered, total, {sql_percent('delivered', 'total', 2, half_even=True)} AS delivery_rate_pct
FROM c ORDER BY delivery_rate_pct DESC
"""


DELIVERY_RATE_BY_CATEGORY_SQL = _delivery_rate_sql("product_category")
DELIVERY_RATE_BY_PAYMENT_SQL = _delivery_rate_sql("payment_method", "WHERE payment_method IS NOT NULL")


def delivery_status_distribution(orders: DataFrame) -> DataFrame:
    """Always two rows, Delivered and Not Delivered, with counts and half-even shares of all rows."""
    totals = orders.agg(
        M.delivered_orders().alias("d"), M.failed_orders().alias("f"), M.orders().alias("n")
    )
    pairs = F.array(
        F.struct(F.lit("Delivered").alias("status"), F.col("d").alias("orders")),
        F.struct(F.lit("Not Delivered").alias("status"), F.col("f").alias("orders")),
    )
    return totals.select(F.inline(pairs), "n").select(
        "status", "orders", M.rate_pct(F.col("orders"), F.col("n"), 2, half_even=True).alias("pct")
    )


DELIVERY_STATUS_DISTRIBUTION_SQL = f"""
WITH t AS (SELECT count(*) FILTER (WHERE delivered = 1) AS d, count(*) FILTER (WHERE delivered = 0) AS f, count(*) AS n FROM shop_orders),
s AS (SELECT 'Delivered' AS status, d AS orders, n FROM t UNION ALL SELECT 'Not Delivered', f, n FROM t)
SELECT status, orders, {sql_percent('orders', 'n', 2, half_even=True)} AS pct FROM s
"""


def revenue_by_delivery_status(orders: DataFrame) -> DataFrame:
    """Revenue, unrounded mean and orders for delivered and for failed orders; other flags left out."""
    status = F.when(F.col("delivered") == 1, F.lit("Delivered")).otherwise(F.lit("Not Delivered"))
    return (
        orders.where(F.col("delivered").isin(0, 1))
        .groupBy(status.alias("status"))
        .agg(M.revenue().alias("total_revenue"), M.orders().alias("order_count"))
        .select("status", "total_revenue", M.plain_mean(F.col("total_revenue"), F.col("order_count")).alias("avg_order_value"), "order_count")
    )


REVENUE_BY_DELIVERY_STATUS_SQL = """
SELECT CASE WHEN delivered = 1 THEN 'Delivered' ELSE 'Not Delivered' END AS status,
       CAST(sum(order_value) AS DECIMAL(20,2)) AS total_revenue, CAST(sum(order_value) AS DOUBLE) / count(*) AS avg_order_value,
       count(*) AS order_count
FROM shop_orders WHERE delivered IN (0, 1) GROUP BY 1
"""


def kpi_summary(orders: DataFrame) -> DataFrame:
    """One row of headline measures over all stored rows.

    Aggregated per customer first and then overall, so the distinct customer
    count needs no row expansion.  On an empty table the two counts are 0 and
    every other measure, the failure count included, is null.
    """
    per_customer = orders.groupBy("customer_id").agg(
        M.orders().alias("n"),
        M.revenue().alias("r"),
        M.delivered_flag_sum().alias("d"),
        M.failed_orders().alias("f"),
        F.sum(F.when(F.col("delivered") == 0, F.col("order_value"))).alias("fr"),
    )
    return kpi_from_customer_totals(per_customer)


def kpi_from_customer_totals(per_customer: DataFrame) -> DataFrame:
    """The headline row from per-customer partial totals ``n, r, d, f, fr``."""
    totals = per_customer.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_orders"),
        F.count(F.lit(1)).alias("total_customers"),
        F.sum("r").cast("decimal(20,2)").alias("total_revenue"),
        F.sum("d").alias("_d"),
        F.sum("f").alias("_f"),
        F.sum("fr").cast("decimal(20,2)").alias("_fr"),
    )
    has_rows = F.col("total_orders") > 0
    return totals.select(
        "total_orders",
        "total_customers",
        "total_revenue",
        M.mean_money(F.col("total_revenue"), F.col("total_orders")).alias("avg_order_value"),
        M.rate_pct(F.col("_d"), F.col("total_orders")).alias("overall_delivery_rate_pct"),
        F.when(has_rows, F.col("_f")).cast("long").alias("total_failed_deliveries"),
        F.when(has_rows, F.coalesce(F.col("_fr"), M.zero_money())).alias("total_revenue_at_risk"),
    )


KPI_SUMMARY_SQL = f"""
WITH t AS (
  SELECT count(*) AS total_orders, count(DISTINCT customer_id) AS total_customers,
         CAST(sum(order_value) AS DECIMAL(20,2)) AS total_revenue, sum(delivered) AS d,
         count(*) FILTER (WHERE delivered = 0) AS f,
         CAST(coalesce(sum(order_value) FILTER (WHERE delivered = 0), 0) AS DECIMAL(20,2)) AS fr
  FROM shop_orders
)
SELECT total_orders, total_customers, total_revenue,
       {sql_money_mean('total_revenue', 'total_orders')} AS avg_order_value,
       {sql_percent('d', 'total_orders')} AS overall_delivery_rate_pct,
       CASE WHEN total_orders > 0 THEN f END AS total_failed_deliveries,
       CASE WHEN total_orders > 0 THEN fr END AS total_revenue_at_risk
FROM t
"""
