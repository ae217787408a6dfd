"""The seven dashboard sources as views, for a BI tool to query or to load as CSV.

The views are stored as SQL text over an order table.  Spark reads that text anew for every
query, so a view shows the table as it is at that moment, and views kept in a catalog
database serve sessions that did not create them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.plans.customers import LTV_BANDS, LTV_BASE_BAND


def _units(part: str, total: str, digits: int = 0) -> str:
    """``part / total`` of whole numbers in units of 10^-digits, rounded half away from zero; null if ``total`` is 0."""
    a, b = f"CAST({part} AS DECIMAL(38,0))", f"CAST(nullif({total}, 0) AS DECIMAL(38,0))"
    return f"(CAST(sign({a}) * sign({b}) AS INT) * ((abs({a}) * {2 * 10**digits} + abs({b})) div (abs({b}) * 2)))"


def _percent(part: str, total: str) -> str:
    return f"(CAST({_units(f'100 * ({part})', total, 1)} AS DOUBLE) / 10D)"


def _mean(money: str, count: str) -> str:
    return f"CAST({_units(f'100 * ({money})', count)} * 0.01 AS DECIMAL(20,2))"


_MEASURES = """count(*) AS total_orders, CAST(sum(order_value) AS DECIMAL(20,2)) AS total_revenue,
  count_if(delivered = 1) AS delivered_orders, count_if(delivered = 0) AS failed_deliveries,
  CAST(coalesce(sum(order_value) FILTER (WHERE delivered = 0), 0) AS DECIMAL(20,2)) AS revenue_at_risk"""


def _revenue_trend(orders: str) -> str:
    return f"""
WITH months AS (
  SELECT CAST(trunc(order_date, 'MM') AS DATE) AS month, CAST(sum(order_value) AS DECIMAL(20,2)) AS revenue, count(*) AS orders
  FROM {orders} GROUP BY 1
), w AS (
  SELECT *, sum(revenue) OVER last_3 AS sum_3, count(*) OVER last_3 AS n_3, lag(revenue) OVER (ORDER BY month) AS before
  FROM months WINDOW last_3 AS (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT month, revenue, orders, {_mean("sum_3", "n_3")} AS rolling_avg_3m,
  {_percent("100 * (revenue - before)", "100 * before")} AS mom_growth_pct
FROM w ORDER BY month"""


def _category_scorecard(orders: str) -> str:
    return f"""
WITH c AS (SELECT product_category, {_MEASURES} FROM {orders} GROUP BY product_category)
SELECT product_category, total_orders, total_revenue, {_mean("total_revenue", "total_orders")} AS avg_order_value,
  {_percent("delivered_orders", "total_orders")} AS delivery_rate_pct, failed_deliveries, revenue_at_risk
FROM c ORDER BY total_revenue DESC"""


def _delivery_heatmap(orders: str) -> str:
    return f"""
WITH c AS (SELECT product_category, date_format(order_date, 'yyyy-MM') AS year_month, {_MEASURES} FROM {orders} GROUP BY 1, 2)
SELECT product_category, year_month, total_orders, failed_deliveries, {_percent("failed_deliveries", "total_orders")} AS failure_rate_pct
FROM c ORDER BY product_category, year_month"""


def _payment_analysis(orders: str) -> str:
    # the mean of the methods' rates: what their 18th place is off by is rounded away first
    return f"""
WITH c AS (SELECT payment_method, {_MEASURES} FROM {orders} GROUP BY payment_method),
r AS (
  SELECT *, {_units("100 * delivered_orders", "total_orders", 1)} AS rate,
    round(round(100 * avg(CAST(delivered_orders AS DECIMAL(38,18)) / CAST(total_orders AS DECIMAL(20,0))) OVER (), 12), 1) AS mean_rate
  FROM c
)
SELECT payment_method, total_orders, CAST(rate AS DOUBLE) / 10D AS delivery_rate_pct, {_mean("total_revenue", "total_orders")} AS avg_order_value,
  revenue_at_risk AS lost_revenue, CAST(rate - CAST(mean_rate * 10 AS DECIMAL(38,0)) AS DOUBLE) / 10D AS vs_avg_pct
FROM r ORDER BY delivery_rate_pct"""


def _customer_cohort(orders: str) -> str:
    return f"""
WITH active AS (SELECT DISTINCT customer_id, CAST(trunc(order_date, 'MM') AS DATE) AS month FROM {orders}),
a AS (SELECT month, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM active),
c AS (
  SELECT cohort_month, CAST((year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month) AS INT) AS month_number, count(*) AS active_customers
  FROM a GROUP BY 1, 2
), s AS (SELECT *, max(CASE WHEN month_number = 0 THEN active_customers END) OVER (PARTITION BY cohort_month) AS cohort_size FROM c)
SELECT cohort_month, month_number, active_customers, cohort_size, {_percent("active_customers", "cohort_size")} AS retention_rate_pct
FROM s ORDER BY cohort_month, month_number"""


def _customer_ltv_segments(orders: str) -> str:
    """Exact percentiles come from positions of distinct revenues, numbered within buckets, so no task sorts all customers."""

    def cut(share: float) -> str:
        position = f"({Decimal(str(share))} * (n_customers - 1))"
        at = lambda place: f"max(CASE WHEN {place}({position}) >= before AND {place}({position}) < before + n THEN total_revenue END)"
        return f"{at('floor')} + ({at('ceil')} - {at('floor')}) * max({position} - floor({position}))"

    cuts = ", ".join(f"{cut(share)} AS cut_{i}" for i, (_, share) in enumerate(LTV_BANDS))
    bands = " ".join(f"WHEN total_revenue >= cut_{i} THEN '{label}'" for i, (label, _) in enumerate(LTV_BANDS))
    return f"""
WITH c AS (SELECT customer_id, {_MEASURES} FROM {orders} GROUP BY customer_id),
v AS (
  SELECT total_revenue, count(*) AS n, CAST(sign(total_revenue) * floor(ln(1 + abs(CAST(total_revenue AS DOUBLE))) * 1000) AS INT) AS bucket
  FROM c GROUP BY total_revenue
), b AS (
  SELECT bucket, sum(sum(n)) OVER (ORDER BY bucket) - sum(n) AS bucket_before, sum(sum(n)) OVER () AS n_customers FROM v GROUP BY bucket
), p AS (
  SELECT total_revenue, n, n_customers, bucket_before + sum(n) OVER (PARTITION BY bucket ORDER BY total_revenue) - n AS before FROM v JOIN b USING (bucket)
), cuts AS (SELECT {cuts} FROM p)
SELECT customer_id, total_revenue, total_orders, {_mean("total_revenue", "total_orders")} AS avg_order_value,
  {_percent("delivered_orders", "total_orders")} AS personal_delivery_rate_pct, CASE {bands} ELSE '{LTV_BASE_BAND}' END AS value_band
FROM c CROSS JOIN cuts ORDER BY total_revenue DESC, customer_id"""


def _kpi_summary(orders: str) -> str:
    return f"""
WITH c AS (SELECT customer_id, {_MEASURES} FROM {orders} GROUP BY customer_id),
t AS (
  SELECT coalesce(sum(total_orders), 0) AS total_orders, count(*) AS total_customers, CAST(sum(total_revenue) AS DECIMAL(20,2)) AS total_revenue,
    sum(delivered_orders) AS delivered_orders, sum(failed_deliveries) AS total_failed_deliveries, CAST(sum(revenue_at_risk) AS DECIMAL(20,2)) AS total_revenue_at_risk
  FROM c
)
SELECT total_orders, total_customers, total_revenue, {_mean("total_revenue", "total_orders")} AS avg_order_value,
  {_percent("delivered_orders", "total_orders")} AS overall_delivery_rate_pct, total_failed_deliveries, total_revenue_at_risk
FROM t"""


DASHBOARD_VIEWS = {
    "v_revenue_trend": _revenue_trend,
    "v_category_scorecard": _category_scorecard,
    "v_delivery_heatmap": _delivery_heatmap,
    "v_payment_analysis": _payment_analysis,
    "v_customer_cohort": _customer_cohort,
    "v_customer_ltv_segments": _customer_ltv_segments,
    "v_kpi_summary": _kpi_summary,
}


def stored_file(path: str) -> str:
    """Parquet at ``path`` as a relation in SQL, whose files are listed anew by every query."""
    return f"parquet.`{path.replace('`', '``')}`"


def register_views(spark: SparkSession, orders: str, database: str | None = None) -> list[str]:
    """Create the seven views over ``orders``, a relation in SQL; returns their names.

    With ``database`` they are kept there, and last as long as the catalog does; without it
    they are this session's own.
    """
    names = {name: f"{database}.{name}" if database else name for name in DASHBOARD_VIEWS}
    for name, text in DASHBOARD_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE {'' if database else 'TEMPORARY '}VIEW {names[name]} AS {text(orders)}")
    return list(names.values())


def view_totals(spark: SparkSession, database: str) -> DataFrame:
    """Rows, orders and revenue that each view in ``database`` shows; null where a view has no such column."""
    totals = None
    for name in DASHBOARD_VIEWS:
        view = spark.table(f"{database}.{name}")
        total = lambda *columns: next((F.sum(c) for c in columns if c in view.columns), F.lit(None))
        row = view.agg(
            F.count(F.lit(1)).alias("rows"), total("orders", "total_orders").cast("bigint").alias("total_orders"),
            total("revenue", "total_revenue").cast("decimal(20,2)").alias("total_revenue"),
        ).select(F.lit(name).alias("view_name"), "*")
        totals = row if totals is None else totals.unionByName(row)
    return totals


def export_csv(df: DataFrame, path: str) -> None:
    """Write a result as a CSV folder with a header row."""
    df.write.option("header", True).option("escape", '"').csv(path)


def publish_dashboard_views(spark: SparkSession, orders: str, out_dir: str) -> DataFrame:
    """Register the views, export each as CSV under ``out_dir``, and count the exported rows."""
    counts = None
    for name in register_views(spark, orders):
        path = f"{out_dir}/{name}"
        export_csv(spark.table(name), path)
        exported = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view_name"), "rows")
        counts = exported if counts is None else counts.unionByName(exported)
    return counts


PUBLISH_DASHBOARD_VIEWS_SQL = """
SELECT 'v_revenue_trend' AS view_name, (SELECT count(*) FROM (SELECT DISTINCT date_trunc('month', order_date) FROM shop_orders)) AS rows
UNION ALL SELECT 'v_category_scorecard', (SELECT count(*) FROM (SELECT DISTINCT product_category FROM shop_orders))
UNION ALL SELECT 'v_delivery_heatmap', (SELECT count(*) FROM (SELECT DISTINCT product_category, strftime(order_date, '%Y-%m') FROM shop_orders))
UNION ALL SELECT 'v_payment_analysis', (SELECT count(*) FROM (SELECT DISTINCT payment_method FROM shop_orders))
UNION ALL SELECT 'v_customer_cohort', (SELECT count(*) FROM (
  SELECT DISTINCT f.cohort_month, a.month FROM (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month FROM shop_orders) a
  JOIN (SELECT customer_id, min(date_trunc('month', order_date)) AS cohort_month FROM shop_orders GROUP BY 1) f USING (customer_id)))
UNION ALL SELECT 'v_customer_ltv_segments', (SELECT count(DISTINCT customer_id) FROM shop_orders)
UNION ALL SELECT 'v_kpi_summary', 1
"""
