"""Orders that were probably entered twice under different order numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.operators.stage import in_even_parts

ALIKE = ("customer_id", "product_category", "order_value")


def suspected_double_orders(orders: DataFrame, days: int = 7) -> DataFrame:
    """Orders with an alike one, of the same customer, category and value, at most ``days`` days before, and the last such one.

    Time is cut into stretches longer than ``days``, and each order is also shown to the next stretch.  So
    a customer with very many alike orders is dealt over many windows, and each looks back
    far enough.  Copies of a row, which share the order id, count as one order.
    """
    distinct = in_even_parts(orders.select("order_id", "order_date", *ALIKE)).distinct()
    stretch = F.floor(F.unix_date("order_date") / F.lit(4 * (days + 1)))
    shown = distinct.select("*", F.posexplode(F.array(stretch, stretch + 1)).alias("context", "stretch"))
    before = Window.partitionBy(*ALIKE, "stretch").orderBy("order_date", "order_id")
    compared = shown.select("*", F.lag("order_id").over(before).alias("earlier_order_id"), F.lag("order_date").over(before).alias("earlier_date"))
    apart = F.date_diff("order_date", "earlier_date")
    found = compared.filter((F.col("context") == 0) & (apart <= days))
    return found.select("order_id", "earlier_order_id", "customer_id", "order_date", "product_category", "order_value", apart.alias("days_apart"))


SUSPECTED_DOUBLE_ORDERS_SQL = """
SELECT order_id, earlier_order_id, customer_id, order_date, product_category, order_value, order_date - earlier_date AS days_apart
FROM (
  SELECT *, lag(order_id) OVER alike AS earlier_order_id, lag(order_date) OVER alike AS earlier_date
  FROM (SELECT DISTINCT order_id, customer_id, order_date, product_category, order_value FROM shop_orders)
  WINDOW alike AS (PARTITION BY customer_id, product_category, order_value ORDER BY order_date, order_id)
) WHERE order_date - earlier_date <= 7
"""
