"""Exact rounding of ratios of whole numbers.

Money stays in exact decimals until the last step.  A rounded mean or share is
computed from two exact integers (for example revenue in cents and an order
count) with integer arithmetic, so no intermediate rounding can move a value
that sits close to a tie.  Spark's own ``avg`` on a decimal and its decimal
division round to six places first, which is one rounding too many.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def whole(col: Column) -> Column:
    """An integer-valued column as an exact 38-digit whole number."""
    return col.cast(_WHOLE)


def cents(money: Column) -> Column:
    """A decimal amount with two places as a whole number of cents."""
    return whole(money * F.lit(100))


def rounded_units(num: Column, den: Column, digits: int, *, half_even: bool = False) -> Column:
    """``num / den`` rounded to ``digits`` places, as a whole number of 10^-digits units.

    ``num`` and ``den`` must hold whole numbers.  Ties round away from zero, or
    to the even neighbour with ``half_even``.  Null when ``den`` is 0 or null.
    """
    a = whole(num) * F.lit(10**digits).cast(_WHOLE)
    b = whole(den)
    negative = (a < 0) != (b < 0)
    aa = F.abs(a)
    bb = F.abs(b)
    rem = aa % bb
    quot = ((aa - rem) / bb).cast(_WHOLE)
    twice = rem * F.lit(2)
    if half_even:
        bump = (twice > bb) | ((twice == bb) & ((quot % 2) == 1))
    else:
        bump = twice >= bb
    magnitude = quot + F.when(bump, 1).otherwise(0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    return F.when(b != 0, signed)


def units_to_money(units: Column) -> Column:
    """Whole cents as ``decimal(20,2)``."""
    return (whole(units) / F.lit(100)).cast("decimal(20,2)")


def units_to_double(units: Column, digits: int) -> Column:
    """Whole 10^-digits units as the nearest double, e.g. 954 with 1 digit is 95.4."""
    return units.cast("double") / F.lit(float(10**digits))


def money_ratio(num_cents: Column, den: Column, *, half_even: bool = False) -> Column:
    """An exact mean of money, ``num_cents / den`` cents, rounded to cents."""
    return units_to_money(rounded_units(num_cents, den, 0, half_even=half_even))


def percent(part: Column, total: Column, digits: int = 1, *, half_even: bool = False) -> Column:
    """``100 * part / total`` rounded to ``digits`` places, as a double; null when total is 0."""
    return units_to_double(rounded_units(whole(part) * F.lit(100), total, digits, half_even=half_even), digits)


def round_money(value: Column, *, half_even: bool = False) -> Column:
    """An exact decimal rounded to cents, as ``decimal(20,2)``.

    ``bround`` and ``round`` on decimals are exact in Spark, so this is a single
    rounding of the true value.
    """
    rounded = F.bround(value, 2) if half_even else F.round(value, 2)
    return rounded.cast("decimal(20,2)")
