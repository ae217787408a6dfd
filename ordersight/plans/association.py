"""What goes together: payment methods with failed deliveries, and categories with each other."""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions.dates import month_start
from ordersight.operators.stage import materialize


def payment_failure_odds(orders: DataFrame) -> DataFrame:
    """Odds that a delivery fails with each payment method against all others, with category and month held fixed.

    A method that is used most where deliveries fail anyway looks worse in plain rates than it is.
    So odds are compared within each category and month and then pooled (Mantel-Haenszel), with a 95 %
    interval (Robins, Breslow and Greenland).  ``plain_odds_ratio`` is what the whole table shows without that.
    """
    failed = F.count_if(F.col("delivered") == 0).cast("double")
    cells = orders.groupBy("payment_method", "product_category", month_start(F.col("order_date")).alias("month")).agg(failed.alias("a"), (F.count("*") - failed).alias("b"))
    stratum = Window.partitionBy("product_category", "month")
    cells = cells.select("*", (F.sum("a").over(stratum) - F.col("a")).alias("c"), (F.sum("b").over(stratum) - F.col("b")).alias("d"))
    a, b, c, d = map(F.col, "abcd")
    n = a + b + c + d
    cells = cells.select("payment_method", "a", "b", (a * d / n).alias("r"), (b * c / n).alias("s"), ((a + d) / n).alias("p"), ((b + c) / n).alias("q"))
    r, s, p, q = map(F.col, "rspq")
    terms = {"r": r, "s": s, "pr": p * r, "mixed": p * s + q * r, "qs": q * s, "a": a, "b": b}
    sums = cells.groupBy("payment_method").agg(*[F.sum(term).alias(name) for name, term in terms.items()])
    # One row per method from here on.
    everything = Window.partitionBy()
    c, d = F.sum("a").over(everything) - a, F.sum("b").over(everything) - b
    ratio = F.try_divide(r, s)
    variance = F.try_divide("pr", 2 * r * r) + F.try_divide("mixed", 2 * r * s) + F.try_divide("qs", 2 * s * s)
    return sums.select(
        "payment_method",
        (a + b).cast("long").alias("total_orders"),
        a.cast("long").alias("failed_deliveries"),
        F.try_divide(a * d, b * c).alias("plain_odds_ratio"),
        ratio.alias("odds_ratio"),
        (ratio * F.exp(-1.96 * F.sqrt(variance))).alias("odds_ratio_low"),
        (ratio * F.exp(1.96 * F.sqrt(variance))).alias("odds_ratio_high"),
    )


PAYMENT_FAILURE_ODDS_SQL = """
WITH cells AS (
  SELECT payment_method, product_category, date_trunc('month', order_date) AS month,
         count(*) FILTER (WHERE delivered = 0)::DOUBLE AS a, count(*) FILTER (WHERE delivered <> 0)::DOUBLE AS b
  FROM shop_orders GROUP BY ALL
), strata AS (
  SELECT product_category, month, sum(a) AS failed, sum(b) AS other FROM cells GROUP BY ALL
), t AS (
  SELECT payment_method, a, b, failed - a AS c, other - b AS d, failed + other AS n FROM cells JOIN strata USING (product_category, month)
), m AS (
  SELECT payment_method, sum(a) AS a, sum(b) AS b, sum(a * d / n) AS r, sum(b * c / n) AS s, sum((a + d) / n * a * d / n) AS pr,
         sum((a + d) / n * b * c / n + (b + c) / n * a * d / n) AS mixed, sum((b + c) / n * b * c / n) AS qs
  FROM t GROUP BY 1
)
SELECT payment_method, CAST(a + b AS BIGINT) AS total_orders, CAST(a AS BIGINT) AS failed_deliveries,
       a * (sum(b) OVER () - b) / nullif(b * (sum(a) OVER () - a), 0) AS plain_odds_ratio, r / nullif(s, 0) AS odds_ratio,
       r / nullif(s, 0) * exp(-1.96 * sqrt(pr / nullif(2 * r * r, 0) + mixed / nullif(2 * r * s, 0) + qs / nullif(2 * s * s, 0))) AS odds_ratio_low,
       r / nullif(s, 0) * exp(1.96 * sqrt(pr / nullif(2 * r * r, 0) + mixed / nullif(2 * r * s, 0) + qs / nullif(2 * s * s, 0))) AS odds_ratio_high
FROM m
"""


def category_purchase_rules(orders: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Which further category customers buy who have bought a set of others.

    Every set of categories that at least ``min_support`` of all customers have together gives a rule for each of its
    members.  Sets are grown from frequent ones only (FP-growth), so the number of categories has no limit.
    """
    baskets = materialize(orders.groupBy("customer_id").agg(F.collect_set("product_category").alias("items")))
    customers = baskets.count()
    # Slightly below, since the count that a share stands for may come out a little too high as a float.
    found = FPGrowth(minSupport=min_support * (1 - 1e-9), minConfidence=0.0).fit(baskets).associationRules
    rules = found.select(
        F.array_join(F.array_sort("antecedent"), " + ").alias("if_bought"),
        F.size("antecedent").alias("set_size"),
        F.col("consequent")[0].alias("then_bought"),
        F.round(F.col("support") * customers).cast("long").alias("customers"),
        "confidence",
        "lift",
    )
    return rules.filter(F.col("customers") >= F.lit(Decimal(str(min_support)) * customers))
