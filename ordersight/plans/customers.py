"""Customer value: spending, lifetime value ranks, tiles, bands, cohorts and concentration.

The customer table can be as large as the order table's key space, so nothing
here orders all customers in one window.  Ranks, percent ranks, tiles,
percentile cut-offs and cumulative shares come from
:func:`ordersight.operators.ordering.value_counts_with_prefix`, which counts
customers per distinct revenue and accumulates those counts bucket by bucket.
A revenue shared by a huge number of customers collapses to one row there;
joining it back to its customers is a skewed join that adaptive execution
splits.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions import measures as M
from ordersight.functions.dates import month_start, whole_months_between
from ordersight.functions.rounding import cents, percent, round_money, rounded_units, units_to_double
from ordersight.functions.sql_text import sql_cents, sql_money_mean, sql_percent
from ordersight.operators.distribution import band_label
from ordersight.operators.stage import materialize
from ordersight.operators.ordering import (
    cut_off_values,
    exact_percentiles,
    tile_bounds,
    tile_of_position,
    value_counts_with_prefix,
)

# Customers sharing one revenue are numbered within ranges of so many ids, so no
# task numbers an unbounded tie.
TIE_ID_RANGE = 65_536

# Labels of the dashboard customer value bands, highest first, with the
# percentile each band starts at; the dash is U+2014.
LTV_BANDS = (
    ("1 — Top 10%", 0.9),
    ("2 — Top 25%", 0.75),
    ("3 — Above Median", 0.5),
)
LTV_BASE_BAND = "4 — Below Median"


def customer_totals(orders: DataFrame) -> DataFrame:
    """Per customer: orders, exact revenue, delivered flag sum and first and last order date."""
    return orders.groupBy("customer_id").agg(
        M.orders().alias("total_orders"),
        M.revenue().alias("total_revenue"),
        M.delivered_flag_sum().alias("_delivered"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
    )


def customer_spending(orders: DataFrame) -> DataFrame:
    """Orders, total spent and half-even mean order value for every customer."""
    return (
        orders.groupBy("customer_id")
        .agg(M.orders().alias("order_count"), M.revenue().alias("total_spent"))
        .select(
            "customer_id", "order_count", "total_spent", M.mean_money(F.col("total_spent"), F.col("order_count"), half_even=True).alias("avg_order_value")
        )
    )


CUSTOMER_SPENDING_SQL = f"""
WITH c AS (SELECT customer_id, count(*) AS order_count, CAST(sum(order_value) AS DECIMAL(20,2)) AS total_spent FROM shop_orders GROUP BY customer_id)
SELECT customer_id, order_count, total_spent, {sql_money_mean('total_spent', 'order_count', half_even=True)} AS avg_order_value FROM c
"""


def top_customers(orders: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` largest spenders, lower id first among equal totals (a distributed top-k)."""
    return customer_spending(orders).orderBy(F.desc("total_spent"), "customer_id").limit(n)


TOP_CUSTOMERS_SQL = CUSTOMER_SPENDING_SQL.rstrip() + " ORDER BY total_spent DESC, customer_id LIMIT 5\n"


def customer_overview(orders: DataFrame) -> DataFrame:
    """Distinct customers, all rows and the half-even mean orders per customer."""
    per_customer = orders.groupBy("customer_id").agg(M.orders().alias("n"))
    totals = per_customer.agg(F.count(F.lit(1)).alias("unique_customers"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_orders"))
    return totals.select(
        "unique_customers",
        "total_orders",
        units_to_double(rounded_units(F.col("total_orders"), F.col("unique_customers"), 2, half_even=True), 2).alias("avg_orders_per_customer"),
    )


CUSTOMER_OVERVIEW_SQL = """
WITH t AS (SELECT count(DISTINCT customer_id) AS unique_customers, count(*) AS total_orders FROM shop_orders)
SELECT unique_customers, total_orders,
       CASE WHEN unique_customers > 0 THEN round_even(CAST(total_orders AS DECIMAL(38,10)) / unique_customers, 2) END::DOUBLE AS avg_orders_per_customer
FROM t
"""


def customer_value_stats(orders: DataFrame) -> DataFrame:
    """Mean, interpolated median and highest customer lifetime value, half-even to cents."""
    totals = materialize(customer_totals(orders).select("customer_id", "total_revenue"))
    overall = totals.agg(F.sum("total_revenue").alias("_sum"), F.count(F.lit(1)).alias("_n"), F.max("total_revenue").alias("_max"))
    median = exact_percentiles(totals, "total_revenue", {"_median": 0.5}).select("_median").scalar()
    return overall.select(
        M.mean_money(F.col("_sum"), F.col("_n"), half_even=True).alias("avg_ltv"),
        round_money(median, half_even=True).alias("median_ltv"),
        round_money(F.col("_max"), half_even=True).alias("max_ltv"),
    )


CUSTOMER_VALUE_STATS_SQL = f"""
WITH c AS (SELECT customer_id, sum(order_value) AS ltv FROM shop_orders GROUP BY customer_id)
SELECT {sql_money_mean('sum(ltv)', 'count(*)', half_even=True)} AS avg_ltv,
       CAST(round_even(CAST(median(ltv) AS DECIMAL(38,4)), 2) AS DECIMAL(20,2)) AS median_ltv,
       CAST(max(ltv) AS DECIMAL(20,2)) AS max_ltv
FROM c
"""


def _ranked_customers(totals: DataFrame) -> DataFrame:
    """Customers with rank, percent rank and revenue quartile over all customers.

    Ties keep one rank.  For the quartile, customers sharing a revenue that
    straddles a tile cut are numbered by customer id: counted per range of
    ``TIE_ID_RANGE`` ids, then numbered inside each range.
    """
    rows = F.col("group_rows")
    stats = value_counts_with_prefix(totals, "total_revenue").withColumn("_above", rows - F.col("below") - F.col("n"))
    first_tile = tile_of_position(F.col("_above"), rows, 4)
    last_tile = tile_of_position(F.col("_above") + F.col("n") - 1, rows, 4)
    stats = materialize(stats.withColumn("revenue_quartile", first_tile).withColumn("_straddles", first_tile != last_tile))

    clear = totals.join(stats.where(~F.col("_straddles")), on="total_revenue")
    # four tiles have three cuts, so at most three revenues straddle one
    tied = totals.join(F.broadcast(stats.where(F.col("_straddles"))), on="total_revenue")
    tied = tied.withColumn("_part", F.floor(F.col("customer_id").cast("decimal(20,0)") / F.lit(TIE_ID_RANGE)).cast("long"))
    in_part = Window.partitionBy("total_revenue", "_part").orderBy("customer_id")
    tied = tied.withColumn("_index_in_part", F.row_number().over(in_part) - 1)
    part_sizes = tied.groupBy("total_revenue", "_part").agg(F.count(F.lit(1)).alias("_part_rows"))
    earlier_parts = Window.partitionBy("total_revenue").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    part_offsets = part_sizes.select("total_revenue", "_part", F.coalesce(F.sum("_part_rows").over(earlier_parts), F.lit(0)).alias("_part_offset"))
    tied = tied.join(part_offsets, on=["total_revenue", "_part"]).withColumn(
        "revenue_quartile", tile_of_position(F.col("_above") + F.col("_part_offset") + F.col("_index_in_part"), rows, 4)
    )
    cols = [c for c in clear.columns]
    ranked = clear.unionByName(tied.select(*cols))
    return ranked.withColumn("revenue_rank", (F.col("_above") + 1).cast("long")).withColumn(
        "revenue_percentile", F.when(rows > 1, F.col("below").cast("double") / (rows - 1).cast("double")).otherwise(F.lit(0.0))
    )


def customer_ltv_ranking(orders: DataFrame) -> DataFrame:
    """Lifetime value per customer with revenue rank, quartile and percent rank over all customers."""
    ranked = _ranked_customers(materialize(customer_totals(orders)))
    return ranked.select(
        "customer_id",
        "total_orders",
        "total_revenue",
        M.mean_money(F.col("total_revenue"), F.col("total_orders")).alias("avg_order_value"),
        F.datediff("_last", "_first").cast("int").alias("customer_lifespan_days"),
        M.rate_pct(F.col("_delivered"), F.col("total_orders")).alias("personal_delivery_rate_pct"),
        "revenue_rank",
        "revenue_quartile",
        "revenue_percentile",
    ).orderBy("revenue_rank", "customer_id")


CUSTOMER_LTV_RANKING_SQL = f"""
WITH c AS (
  SELECT customer_id, count(*) AS total_orders, CAST(sum(order_value) AS DECIMAL(20,2)) AS total_revenue,
         sum(delivered) AS dsum, max(order_date) - min(order_date) AS lifespan
  FROM shop_orders GROUP BY customer_id
)
SELECT customer_id, total_orders, total_revenue, {sql_money_mean('total_revenue', 'total_orders')} AS avg_order_value,
       CAST(lifespan AS INTEGER) AS customer_lifespan_days, {sql_percent('dsum', 'total_orders')} AS personal_delivery_rate_pct,
       rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank,
       ntile(4) OVER (ORDER BY total_revenue DESC, customer_id) AS revenue_quartile,
       CASE WHEN count(*) OVER () > 1 THEN CAST((count(*) OVER ()) - (rank() OVER (ORDER BY total_revenue DESC)) - (count(*) OVER (PARTITION BY total_revenue)) + 1 AS DOUBLE) / (count(*) OVER () - 1) ELSE 0.0 END AS revenue_percentile
FROM c ORDER BY revenue_rank, customer_id
"""


def customer_pareto(orders: DataFrame, limit: int = 50) -> DataFrame:
    """The top ``limit`` customers by revenue with rank share and cumulative revenue share.

    The top customers come from a distributed top-k; their ranks and
    cumulative shares come from the revenue counts over all customers, so tied
    peers beyond the cut still count in the cumulative share.
    """
    totals = materialize(customer_totals(orders).select("customer_id", "total_revenue"))
    stats = value_counts_with_prefix(totals, "total_revenue", with_sums=True)
    top = totals.orderBy(F.desc("total_revenue"), "customer_id").limit(limit)
    joined = F.broadcast(top).join(stats, on="total_revenue")
    rank = F.col("group_rows") - F.col("below") - F.col("n") + 1
    at_least = F.col("group_sum") - F.col("sum_below")
    return joined.select(
        rank.cast("long").alias("revenue_rank"),
        "customer_id",
        F.col("total_revenue").alias("revenue"),
        percent(rank, F.col("group_rows")).alias("pct_of_customers"),
        percent(cents(at_least), cents(F.col("group_sum"))).alias("cumulative_revenue_pct"),
    ).orderBy("revenue_rank", "customer_id")


CUSTOMER_PARETO_SQL = f"""
WITH c AS (SELECT customer_id, CAST(sum(order_value) AS DECIMAL(20,2)) AS revenue FROM shop_orders GROUP BY customer_id),
r AS (
  SELECT customer_id, revenue, rank() OVER (ORDER BY revenue DESC) AS revenue_rank, count(*) OVER () AS n,
         sum(revenue) OVER (ORDER BY revenue DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(revenue) OVER () AS total
  FROM c
)
SELECT revenue_rank, customer_id, revenue, {sql_percent('revenue_rank', 'n')} AS pct_of_customers,
       {sql_percent(sql_cents('cum'), sql_cents('total'))} AS cumulative_revenue_pct
FROM r ORDER BY revenue_rank, customer_id LIMIT 50
"""


def top_customer_share(orders: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Revenue share of the top ``floor(fraction * n)`` customers; ties at the cut do not change it."""
    totals = customer_totals(orders).select("customer_id", "total_revenue")
    stats = value_counts_with_prefix(totals, "total_revenue")
    rows = F.col("group_rows")
    k = F.floor(F.lit(Decimal(str(fraction))) * rows.cast("decimal(20,0)")).cast("long")
    above = rows - F.col("below") - F.col("n")
    taken = F.least(F.col("n"), F.greatest(F.lit(0), k - above))
    share = stats.agg(
        F.max(k).alias("customers"),
        F.sum(F.col("total_revenue") * taken).alias("_top"),
        F.sum(F.col("total_revenue") * F.col("n")).alias("_all"),
    )
    return share.select(
        F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
        F.coalesce(F.col("_top"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        percent(cents(F.col("_top")), cents(F.col("_all"))).alias("revenue_share_pct"),
    )


TOP_CUSTOMER_SHARE_SQL = f"""
WITH c AS (SELECT customer_id, sum(order_value) AS revenue FROM shop_orders GROUP BY customer_id),
r AS (SELECT revenue, row_number() OVER (ORDER BY revenue DESC, customer_id) AS pos, count(*) OVER () AS n FROM c),
t AS (SELECT CAST(floor(0.2 * max(n)) AS BIGINT) AS customers,
             CAST(coalesce(sum(revenue) FILTER (WHERE pos <= floor(0.2 * n)), 0) AS DECIMAL(20,2)) AS revenue,
             sum(revenue) AS total FROM r)
SELECT coalesce(customers, 0) AS customers, revenue, {sql_percent(sql_cents('revenue'), sql_cents('total'))} AS revenue_share_pct FROM t
"""


def ltv_quartile_summary(orders: DataFrame) -> DataFrame:
    """Customers, revenue and revenue share per revenue quartile (descending revenue, then id).

    Tied customers hold the same revenue, so a tile's totals follow from the
    per-revenue counts alone: each distinct revenue covers a run of positions
    and contributes its overlap with each tile.
    """
    totals = customer_totals(orders).select("customer_id", "total_revenue")
    stats = value_counts_with_prefix(totals, "total_revenue")
    rows = F.col("group_rows")
    start = rows - F.col("below") - F.col("n")
    end = start + F.col("n")
    aggs = [F.sum(F.col("total_revenue") * F.col("n")).alias("_all")]
    for t in range(1, 5):
        lo, hi = tile_bounds(t, rows, 4)
        overlap = F.greatest(F.lit(0), F.least(end, hi) - F.greatest(start, lo))
        aggs += [F.sum(overlap).alias(f"_c{t}"), F.sum(F.col("total_revenue") * overlap).alias(f"_r{t}")]
    per_tile = stats.agg(*aggs)
    tiles = F.array(*[F.struct(F.lit(t).cast("long").alias("revenue_quartile"), F.col(f"_c{t}").alias("customers"), F.col(f"_r{t}").alias("r")) for t in range(1, 5)])
    return (
        per_tile.select(F.inline(tiles), "_all")
        .where(F.col("customers") > 0)
        .select(
            "revenue_quartile",
            F.col("customers").cast("long").alias("customers"),
            F.col("r").cast("decimal(20,2)").alias("total_revenue"),
            percent(cents(F.col("r")), cents(F.col("_all"))).alias("revenue_share_pct"),
        )
        .orderBy("revenue_quartile")
    )


LTV_QUARTILE_SUMMARY_SQL = f"""
WITH c AS (SELECT customer_id, sum(order_value) AS revenue FROM shop_orders GROUP BY customer_id),
q AS (SELECT revenue, ntile(4) OVER (ORDER BY revenue DESC, customer_id) AS revenue_quartile FROM c),
g AS (SELECT revenue_quartile, count(*) AS customers, CAST(sum(revenue) AS DECIMAL(20,2)) AS total_revenue FROM q GROUP BY 1)
SELECT CAST(revenue_quartile AS BIGINT) AS revenue_quartile, customers, total_revenue,
       {sql_percent(sql_cents('total_revenue'), sql_cents('sum(total_revenue) OVER ()'))} AS revenue_share_pct
FROM g ORDER BY revenue_quartile
"""


def spending_tiers(orders: DataFrame, high: float = 0.75, low: float = 0.25) -> DataFrame:
    """Label each customer High, Mid or Low by interpolated percentile cut-offs of total spent."""
    totals = materialize(customer_totals(orders).select("customer_id", F.col("total_revenue").alias("total_spent")))
    cuts = cut_off_values(totals, "total_spent", {"_high": high, "_low": low})
    tier = band_label(F.col("total_spent"), [("High", cuts.select("_high").scalar()), ("Mid", cuts.select("_low").scalar())], "Low")
    return totals.select("customer_id", "total_spent", tier.alias("tier"))


SPENDING_TIERS_SQL = """
WITH c AS (SELECT customer_id, CAST(sum(order_value) AS DECIMAL(20,2)) AS total_spent FROM shop_orders GROUP BY customer_id),
p AS (SELECT quantile_cont(CAST(total_spent AS DOUBLE), 0.75) AS hi, quantile_cont(CAST(total_spent AS DOUBLE), 0.25) AS lo FROM c)
SELECT customer_id, total_spent, CASE WHEN total_spent >= hi THEN 'High' WHEN total_spent >= lo THEN 'Mid' ELSE 'Low' END AS tier
FROM c, p
"""


def customer_ltv_segments(orders: DataFrame) -> DataFrame:
    """Each customer's value measures with a band at the 90th, 75th and 50th revenue percentiles."""
    totals = materialize(customer_totals(orders))
    probs = {f"_p{i}": p for i, (_, p) in enumerate(LTV_BANDS)}
    cuts = cut_off_values(totals.select("total_revenue"), "total_revenue", probs)
    band = band_label(F.col("total_revenue"), [(label, cuts.select(f"_p{i}").scalar()) for i, (label, _) in enumerate(LTV_BANDS)], LTV_BASE_BAND)
    return (
        totals.select(
            "customer_id",
            "total_revenue",
            "total_orders",
            M.mean_money(F.col("total_revenue"), F.col("total_orders")).alias("avg_order_value"),
            M.rate_pct(F.col("_delivered"), F.col("total_orders")).alias("personal_delivery_rate_pct"),
            band.alias("value_band"),
        )
        .orderBy(F.desc("total_revenue"), "customer_id")
    )


_LTV_SEGMENTS_CTE = f"""
WITH c AS (
  SELECT customer_id, CAST(sum(order_value) AS DECIMAL(20,2)) AS total_revenue, count(*) AS total_orders, sum(delivered) AS dsum
  FROM shop_orders GROUP BY customer_id
), p AS (
  SELECT quantile_cont(CAST(total_revenue AS DOUBLE), 0.9) AS p90, quantile_cont(CAST(total_revenue AS DOUBLE), 0.75) AS p75,
         quantile_cont(CAST(total_revenue AS DOUBLE), 0.5) AS p50 FROM c
), s AS (
  SELECT customer_id, total_revenue, total_orders, {sql_money_mean('total_revenue', 'total_orders')} AS avg_order_value,
         {sql_percent('dsum', 'total_orders')} AS personal_delivery_rate_pct,
         CASE WHEN total_revenue >= p90 THEN '1 — Top 10%' WHEN total_revenue >= p75 THEN '2 — Top 25%'
              WHEN total_revenue >= p50 THEN '3 — Above Median' ELSE '4 — Below Median' END AS value_band
  FROM c, p
)"""

CUSTOMER_LTV_SEGMENTS_SQL = _LTV_SEGMENTS_CTE + "\nSELECT * FROM s ORDER BY total_revenue DESC, customer_id\n"


def ltv_band_summary(orders: DataFrame) -> DataFrame:
    """Customers, revenue and revenue share per dashboard value band."""
    seg = customer_ltv_segments(orders)
    bands = seg.groupBy("value_band").agg(F.count(F.lit(1)).alias("customers"), F.sum("total_revenue").cast("decimal(20,2)").alias("total_revenue"))
    return bands.select(
        "value_band", "customers", "total_revenue", M.share_pct(F.col("total_revenue"), F.sum("total_revenue").over(Window.partitionBy())).alias("revenue_share_pct")
    ).orderBy("value_band")


LTV_BAND_SUMMARY_SQL = (
    _LTV_SEGMENTS_CTE
    + f""", b AS (SELECT value_band, count(*) AS customers, CAST(sum(total_revenue) AS DECIMAL(20,2)) AS total_revenue FROM s GROUP BY value_band)
SELECT value_band, customers, total_revenue,
       {sql_percent(sql_cents('total_revenue'), sql_cents('sum(total_revenue) OVER ()'))} AS revenue_share_pct
FROM b ORDER BY value_band
"""
)


def retention_rates(cells: DataFrame) -> DataFrame:
    """``cells`` (``cohort_month``, ``month_number``, ``active_customers``) with each cohort's size and retention rate."""
    size = F.max(F.when(F.col("month_number") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return (
        cells.withColumn("cohort_size", size)
        .select(
            "cohort_month",
            "month_number",
            "active_customers",
            "cohort_size",
            percent(F.col("active_customers"), F.col("cohort_size")).alias("retention_rate_pct"),
        )
        .orderBy("cohort_month", "month_number")
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Monthly acquisition cohorts and the share of each cohort buying in each later month.

    Orders first collapse to distinct (customer, month) pairs, map-side
    combined, so each customer then has at most one row per calendar month and
    the per-customer window that finds the cohort month is bounded.
    """
    active = orders.select("customer_id", month_start(F.col("order_date")).alias("month")).distinct()
    by_customer = Window.partitionBy("customer_id")
    active = active.withColumn("cohort_month", F.min("month").over(by_customer))
    cells = active.groupBy("cohort_month", whole_months_between(F.col("month"), F.col("cohort_month")).alias("month_number")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    return retention_rates(cells)


COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM shop_orders),
f AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY customer_id),
j AS (SELECT f.cohort_month, CAST((year(a.month) - year(f.cohort_month)) * 12 + month(a.month) - month(f.cohort_month) AS INTEGER) AS month_number, a.customer_id
      FROM a JOIN f USING (customer_id)),
g AS (SELECT cohort_month, month_number, count(DISTINCT customer_id) AS active_customers FROM j GROUP BY 1, 2)
SELECT cohort_month, month_number, active_customers,
       max(active_customers) FILTER (WHERE month_number = 0) OVER (PARTITION BY cohort_month) AS cohort_size,
       {sql_percent('active_customers', 'max(active_customers) FILTER (WHERE month_number = 0) OVER (PARTITION BY cohort_month)')} AS retention_rate_pct
FROM g ORDER BY cohort_month, month_number
"""


def repeat_purchase_rate(orders: DataFrame, days: int = 30) -> DataFrame:
    """Per acquisition month: new customers and the share who ordered again within ``days`` days.

    An order is one order id (stored copies of a row are one order).  A
    customer repeats when a second order id is dated at most ``days`` days
    after their first order date (the same day counts).  Orders are counted per
    customer and day before anything is joined, so a customer with a large share
    of all orders has no more rows than the calendar has days.
    """
    per_order = orders.groupBy("customer_id", "order_id").agg(F.min("order_date").alias("_d"))
    per_day = per_order.groupBy("customer_id", "_d").agg(F.count(F.lit(1)).alias("_orders"))
    first = per_day.groupBy("customer_id").agg(F.min("_d").alias("_first"))
    early = (
        per_day.join(first, on="customer_id")
        .groupBy("customer_id", "_first")
        .agg(F.sum(F.when(F.col("_d") <= F.date_add(F.col("_first"), days), F.col("_orders")).otherwise(0)).alias("_early"))
    )
    cohorts = early.groupBy(month_start(F.col("_first")).alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("_early") >= 2).alias("repeat_customers")
    )
    return cohorts.select(
        "cohort_month", "customers", "repeat_customers", percent(F.col("repeat_customers"), F.col("customers")).alias("repeat_rate_pct")
    ).orderBy("cohort_month")


REPEAT_PURCHASE_RATE_SQL = f"""
WITH o AS (SELECT customer_id, order_id, min(order_date) AS d FROM shop_orders GROUP BY 1, 2),
f AS (SELECT customer_id, min(d) AS first_date FROM o GROUP BY 1),
e AS (SELECT o.customer_id, f.first_date, count(*) FILTER (WHERE o.d <= f.first_date + INTERVAL 30 DAY) AS early
      FROM o JOIN f USING (customer_id) GROUP BY 1, 2),
c AS (SELECT CAST(date_trunc('month', first_date) AS DATE) AS cohort_month, count(*) AS customers,
             count(*) FILTER (WHERE early >= 2) AS repeat_customers FROM e GROUP BY 1)
SELECT cohort_month, customers, repeat_customers, {sql_percent('repeat_customers', 'customers')} AS repeat_rate_pct
FROM c ORDER BY cohort_month
"""
