"""The shared order measures, defined once.

Aggregate expressions used by every scorecard: order counts, exact revenue,
delivered and failed counts and the revenue sitting in failed deliveries, and
the finishing expressions that turn them into rounded means and rates.
Revenue includes failed orders.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersight.functions.rounding import cents, money_ratio, percent


def zero_money() -> Column:
    """0.00 as ``decimal(20,2)``."""
    return F.lit(0).cast("decimal(20,2)")


def orders() -> Column:
    """Number of rows; a repeated row counts each time."""
    return F.count(F.lit(1))


def revenue(value: str = "order_value") -> Column:
    """Exact sum of order value as ``decimal(20,2)``."""
    return F.sum(F.col(value)).cast("decimal(20,2)")


def delivered_orders() -> Column:
    """Rows with ``delivered = 1``."""
    return F.count_if(F.col("delivered") == 1)


def failed_orders() -> Column:
    """Rows with ``delivered = 0``."""
    return F.count_if(F.col("delivered") == 0)


def failed_revenue(value: str = "order_value") -> Column:
    """Order value of failed rows; 0.00 for a non-empty group without failures."""
    at_risk = F.sum(F.when(F.col("delivered") == 0, F.col(value))).cast("decimal(20,2)")
    return F.when(F.count(F.lit(1)) > 0, F.coalesce(at_risk, zero_money()))


def delivered_flag_sum() -> Column:
    """Sum of the delivery flag, for rates defined as a mean of the flag."""
    return F.sum(F.col("delivered").cast("long"))


def mean_money(total: Column, count: Column, *, half_even: bool = False) -> Column:
    """Exact mean of an amount, rounded once to cents."""
    return money_ratio(cents(total), count, half_even=half_even)


def rate_pct(part: Column, total: Column, digits: int = 1, *, half_even: bool = False) -> Column:
    """``100 * part / total`` rounded once, as a double."""
    return percent(part, total, digits, half_even=half_even)


def share_pct(part_money: Column, total_money: Column, digits: int = 1, *, half_even: bool = False) -> Column:
    """Share of an amount in a total, in percent; null when the total is 0."""
    return percent(cents(part_money), cents(total_money), digits, half_even=half_even)


def plain_mean(total: Column, count: Column) -> Column:
    """Unrounded mean of an exact total, as a double."""
    return total.cast("double") / count.cast("double")
