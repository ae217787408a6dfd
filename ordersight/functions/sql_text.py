"""DuckDB SQL fragments for the expected-result SQL kept beside each analysis.

That SQL states what an analysis returns in plain set-based SQL, and
the tests compare every analysis with it.  DuckDB divides decimals into
doubles, so the exact rounding rules are spelled with integer arithmetic here,
mirroring :mod:`ordersight.functions.rounding`.
"""

from __future__ import annotations


def sql_units(num: str, den: str, digits: int, *, half_even: bool = False) -> str:
    """SQL for ``num / den`` rounded to ``digits`` places, in whole 10^-digits units."""
    a = f"(abs(CAST({num} AS HUGEINT)) * {10**digits})"
    b = f"abs(CAST({den} AS HUGEINT))"
    sign = f"(CASE WHEN (CAST({num} AS HUGEINT) < 0) <> (CAST({den} AS HUGEINT) < 0) THEN -1 ELSE 1 END)"
    if half_even:
        q = f"({a} // {b})"
        r = f"({a} % {b})"
        mag = f"({q} + CASE WHEN 2 * {r} > {b} OR (2 * {r} = {b} AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    else:
        mag = f"((2 * {a} + {b}) // (2 * {b}))"
    return f"(CASE WHEN CAST({den} AS HUGEINT) = 0 THEN NULL ELSE {sign} * {mag} END)"


def sql_percent(part: str, total: str, digits: int = 1, *, half_even: bool = False) -> str:
    """SQL for ``100 * part / total`` rounded to ``digits`` places, as a double."""
    return f"(CAST({sql_units(f'100 * CAST({part} AS HUGEINT)', total, digits, half_even=half_even)} AS DOUBLE) / {10**digits}.0)"


def sql_money_mean(total: str, count: str, *, half_even: bool = False) -> str:
    """SQL for a money total divided by a count, rounded to cents, as DECIMAL(20,2)."""
    units = sql_units(f"CAST(({total}) * 100 AS HUGEINT)", count, 0, half_even=half_even)
    return f"CAST(CAST({units} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2))"


def sql_cents(money: str) -> str:
    """SQL for a two-place amount as whole cents."""
    return f"CAST(({money}) * 100 AS HUGEINT)"
