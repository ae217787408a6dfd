"""Whether customers come back: scores, what their coming and going does to revenue, and what failures cost.

Orders collapse to one row per customer and day or month before any window
runs, so a customer with a large share of all orders has no more rows than the
calendar has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions import measures as M
from ordersight.functions.dates import month_start
from ordersight.functions.rounding import percent
from ordersight.functions.sql_text import sql_percent
from ordersight.operators.ordering import cut_off_values
from ordersight.operators.stage import in_even_parts, materialize
from ordersight.plans.customers import customer_totals

# Each score is 1 plus the number of these percentiles that a customer reaches.
SCORE_PERCENTILES = (0.2, 0.4, 0.6, 0.8)


def _score(customers: DataFrame, measure: str) -> Column:
    cuts = cut_off_values(customers.select(measure), measure, {f"p{i}": p for i, p in enumerate(SCORE_PERCENTILES)})
    names = [f"p{i}" for i in range(len(SCORE_PERCENTILES))]
    cut = cuts.select(F.struct(*names)).scalar()
    return sum(((F.col(measure) >= cut[name]).cast("int") for name in names), F.lit(1))


def customer_rfm_scores(orders: DataFrame) -> DataFrame:
    """Every customer scored 1 to 5 on how recently, how often and for how much they buy.

    The scores cut all customers at the 20th, 40th, 60th and 80th percentiles of
    the last order date, the orders and the revenue.  Equal values score equally.
    """
    totals = customer_totals(orders).select(
        "customer_id", F.col("_last").alias("last_order_date"), F.unix_date("_last").alias("_last_day"), "total_orders", "total_revenue"
    )
    totals = materialize(totals)
    newest = totals.agg(F.max("last_order_date")).scalar()
    return totals.select(
        "customer_id",
        "last_order_date",
        F.datediff(newest, "last_order_date").alias("recency_days"),
        "total_orders",
        "total_revenue",
        _score(totals, "_last_day").alias("recency_score"),
        _score(totals, "total_orders").alias("frequency_score"),
        _score(totals, "total_revenue").alias("monetary_score"),
    )


CUSTOMER_RFM_SCORES_SQL = """
WITH c AS (
  SELECT customer_id, max(order_date) AS last_order_date, count(*) AS total_orders, CAST(sum(order_value) AS DECIMAL(20,2)) AS total_revenue,
         max(order_date) - DATE '1970-01-01' AS last_day
  FROM shop_orders GROUP BY customer_id
), p AS (
  SELECT quantile_cont(CAST(last_day AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS r, quantile_cont(CAST(total_orders AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS f,
         quantile_cont(CAST(total_revenue AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS m, max(last_order_date) AS newest
  FROM c
)
SELECT customer_id, last_order_date, CAST(newest - last_order_date AS INTEGER) AS recency_days, total_orders, total_revenue,
       CAST(1 + len(list_filter(r, lambda x: last_day >= x)) AS INTEGER) AS recency_score,
       CAST(1 + len(list_filter(f, lambda x: total_orders >= x)) AS INTEGER) AS frequency_score,
       CAST(1 + len(list_filter(m, lambda x: total_revenue >= x)) AS INTEGER) AS monetary_score
FROM c, p
"""


def revenue_change_drivers(orders: DataFrame) -> DataFrame:
    """Each month's change in revenue, split by what its customers did since the month before.

    The month before is the last earlier one with orders.  New customers order
    for the first time, returned ones skipped the month before, lapsed ones
    bought then but not now; the others spend more or less than they did.
    """
    spent = materialize(orders.groupBy("customer_id", month_start(F.col("order_date")).alias("month")).agg(M.revenue().alias("revenue")))
    in_time = Window.partitionBy().orderBy("month")
    # One row per calendar month.
    months = spent.select("month").distinct().select("month", F.lag("month").over(in_time).alias("_before"), F.lead("month").over(in_time).alias("_after"))
    by_customer = Window.partitionBy("customer_id").orderBy("month")
    moves = (
        spent.withColumn("_last_active", F.lag("month").over(by_customer))
        .withColumn("_next_active", F.lead("month").over(by_customer))
        .withColumn("_last_revenue", F.lag("revenue").over(by_customer))
        .join(F.broadcast(months), on="month")
    )
    new = F.col("_last_active").isNull()
    stayed = F.col("_last_active") == F.col("_before")
    change = F.col("revenue") - F.col("_last_revenue")

    def total(value: Column, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, value)), F.lit(0)).cast("decimal(20,2)")

    per_month = moves.groupBy("month").agg(
        M.revenue("revenue").alias("revenue"),
        total(F.col("revenue"), new).alias("new_revenue"),
        total(F.col("revenue"), ~new & ~stayed).alias("returned_revenue"),
        total(change, stayed & (change > 0)).alias("increased_revenue"),
        total(change, stayed & (change < 0)).alias("decreased_revenue"),
        total(-F.col("revenue"), ~F.col("_next_active").eqNullSafe(F.col("_after"))).alias("_lapses_next"),
    )
    return per_month.select(
        "month",
        "revenue",
        (F.col("revenue") - F.lag("revenue", 1, 0).over(in_time)).cast("decimal(20,2)").alias("revenue_change"),
        "new_revenue",
        "returned_revenue",
        "increased_revenue",
        "decreased_revenue",
        F.coalesce(F.lag("_lapses_next").over(in_time), M.zero_money()).alias("lapsed_revenue"),
    ).orderBy("month")


REVENUE_CHANGE_DRIVERS_SQL = """
WITH s AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(order_value) AS revenue FROM shop_orders GROUP BY 1, 2),
f AS (SELECT customer_id, min(month) AS first_month FROM s GROUP BY 1),
m AS (SELECT month, lag(month) OVER (ORDER BY month) AS before, sum(revenue) AS revenue FROM s GROUP BY month),
here AS (
  SELECT m.month, s.revenue, p.revenue AS earlier, f.first_month = m.month AS is_new
  FROM m JOIN s USING (month) JOIN f USING (customer_id) LEFT JOIN s p ON p.customer_id = s.customer_id AND p.month = m.before
),
gone AS (
  SELECT m.month, -sum(p.revenue) AS lapsed FROM m JOIN s p ON p.month = m.before
  WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.customer_id = p.customer_id AND s.month = m.month) GROUP BY m.month
),
g AS (
  SELECT month, sum(revenue) FILTER (WHERE is_new) AS n, sum(revenue) FILTER (WHERE NOT is_new AND earlier IS NULL) AS r,
         sum(revenue - earlier) FILTER (WHERE revenue > earlier) AS i, sum(revenue - earlier) FILTER (WHERE revenue < earlier) AS d
  FROM here GROUP BY month
)
SELECT month, CAST(revenue AS DECIMAL(20,2)) AS revenue, CAST(revenue - coalesce(lag(revenue) OVER (ORDER BY month), 0) AS DECIMAL(20,2)) AS revenue_change,
       CAST(coalesce(n, 0) AS DECIMAL(20,2)) AS new_revenue, CAST(coalesce(r, 0) AS DECIMAL(20,2)) AS returned_revenue,
       CAST(coalesce(i, 0) AS DECIMAL(20,2)) AS increased_revenue, CAST(coalesce(d, 0) AS DECIMAL(20,2)) AS decreased_revenue,
       CAST(coalesce(lapsed, 0) AS DECIMAL(20,2)) AS lapsed_revenue
FROM m JOIN g USING (month) LEFT JOIN gone USING (month) ORDER BY month
"""


def reorder_after_failure(orders: DataFrame, days: int = 90) -> DataFrame:
    """How often customers order again within ``days`` days of a failed and of a successful delivery.

    Copies of a row count once.  Orders of the last ``days`` days are not judged,
    since their time to reorder is not over, but they count as reorders.  A
    customer's first day of orders is told apart from later ones.
    """
    last_judged = F.date_sub(orders.agg(F.max("order_date")).scalar(), days)
    per_day = in_even_parts(orders).distinct().groupBy("customer_id", "order_date").agg(M.delivered_orders().alias("_delivered"), M.failed_orders().alias("_failed"))
    by_customer = Window.partitionBy("customer_id").orderBy("order_date")
    gap = F.datediff(F.lead("order_date").over(by_customer), "order_date")
    stage = F.when(F.lag("order_date").over(by_customer).isNull(), "New").otherwise("Returning")
    judged = per_day.withColumn("_gap", gap).withColumn("customer_stage", stage).where(F.col("order_date") <= last_judged)
    outcomes = F.array(
        F.struct(F.lit("Delivered").alias("status"), F.col("_delivered").alias("_n")), F.struct(F.lit("Not Delivered").alias("status"), F.col("_failed").alias("_n"))
    )
    # At most ``days`` + 1 rows per stage and status.
    gaps = (
        judged.select("customer_stage", F.when(F.col("_gap") <= days, F.col("_gap")).alias("_gap"), F.inline(outcomes))
        .where(F.col("_n") > 0)
        .groupBy("customer_stage", "status", "_gap")
        .agg(F.sum("_n").alias("_n"))
    )
    result = gaps.groupBy("customer_stage", "status").agg(
        F.sum("_n").alias("orders"),
        F.coalesce(F.sum(F.when(F.col("_gap").isNotNull(), F.col("_n"))), F.lit(0)).alias("reordered_orders"),
        F.percentile("_gap", F.lit(0.5), F.col("_n")).alias("median_days"),
    )
    return result.select(
        "customer_stage", "status", "orders", "reordered_orders", percent(F.col("reordered_orders"), F.col("orders")).alias("reorder_rate_pct"), "median_days"
    ).orderBy("customer_stage", "status")


REORDER_AFTER_FAILURE_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM shop_orders),
d AS (SELECT customer_id, order_date, min(order_date) OVER (PARTITION BY customer_id) AS first_date,
             lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) - order_date AS gap
      FROM (SELECT DISTINCT customer_id, order_date FROM o)),
j AS (SELECT CASE WHEN o.order_date = first_date THEN 'New' ELSE 'Returning' END AS customer_stage,
             CASE delivered WHEN 1 THEN 'Delivered' ELSE 'Not Delivered' END AS status, CASE WHEN gap <= 90 THEN gap END AS gap
      FROM o JOIN d USING (customer_id, order_date)
      WHERE delivered IN (0, 1) AND order_date <= (SELECT max(order_date) FROM o) - 90)
SELECT customer_stage, status, count(*) AS orders, count(gap) AS reordered_orders, {sql_percent('count(gap)', 'count(*)')} AS reorder_rate_pct,
       CAST(median(gap) AS DOUBLE) AS median_days
FROM j GROUP BY 1, 2 ORDER BY 1, 2
"""
