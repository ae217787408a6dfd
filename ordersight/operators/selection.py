"""Exact percentiles of whole numbers of any size and spread, in a fixed number of passes.

Ids may be dense, random or made from the time of day, so no fixed buckets suit them all.
Instead a wanted position is found digit by digit.  A pass counts the rows per value of the
next 16 bits, among the rows that agree with what is known of the position so far, and
the running count tells the next digit.  So a window never holds more than 65,536 rows,
and a 64-bit column takes four passes; bits that all values share take none.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from fractions import Fraction
from math import ceil, floor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIGIT_BITS = 16


@dataclass(frozen=True)
class _Target:
    """The value at ``position``: ``skip`` rows into those whose value begins with ``high``, all but its last ``bits`` bits."""

    column: str
    position: int
    skip: int
    high: int
    bits: int


def _next_digits(df: DataFrame, values: dict[str, Column], targets: list[_Target]) -> list[_Target]:
    """Every target with one more digit known, from one pass over ``df``."""
    digits = []
    for column, bits in sorted({(t.column, t.bits) for t in targets}):  # the targets of a column have the same bits to go
        high = F.shiftright(values[column], bits) if bits < 64 else F.when(values[column].isNotNull(), F.lit(0).cast("bigint"))
        digit = F.shiftright(values[column], max(bits - DIGIT_BITS, 0))
        digits.append(F.when(high.isin({t.high for t in targets if t.column == column}), F.struct(F.lit(column).alias("column"), high.alias("high"), digit.alias("digit"))))
    counts = df.select(F.explode(F.array(*digits)).alias("d")).filter("d IS NOT NULL").groupBy("d.column", "d.high", "d.digit").agg(F.count("*").alias("rows"))
    counts = counts.withColumn("before", F.sum("rows").over(Window.partitionBy("column", "high").orderBy("digit")) - F.col("rows"))
    here = lambda t: (F.col("column") == t.column) & (F.col("high") == t.high) & (F.col("before") <= t.skip) & (F.col("before") + F.col("rows") > t.skip)
    reached = F.array_compact(F.array(*[F.when(here(t), F.lit(i)) for i, t in enumerate(targets)]))
    rows = counts.select(F.explode(reached).alias("target"), "digit", "before").collect()  # one per target
    return [replace(t, skip=t.skip - r.before, high=r.digit, bits=max(t.bits - DIGIT_BITS, 0)) for r in rows for t in [targets[r.target]]]


def whole_number_percentiles(df: DataFrame, values: dict[str, Column], probs: list[float]) -> dict[str, list[Fraction | None]]:
    """For each of ``values`` (whole numbers of at most 64 bits), its linearly interpolated percentiles.

    Nulls are ignored.  A column without values has null percentiles.
    """
    values = {name: value.cast("bigint") for name, value in values.items()}
    extent = df.agg(*[F.struct(F.count(v).alias("rows"), F.min(v).alias("low"), F.max(v).alias("high")).alias(name) for name, v in values.items()]).first()
    places = {name: [Fraction(str(p)) * (extent[name].rows - 1) for p in probs] for name in values if extent[name].rows}
    targets = []
    for name, wanted in places.items():
        low, high = extent[name].low, extent[name].high
        bits = 64 if low < 0 <= high else (low ^ high).bit_length()
        targets += [_Target(name, at, at, low >> bits if bits < 64 else 0, bits) for at in sorted({f(p) for p in wanted for f in (floor, ceil)})]
    found = {}
    while targets:
        found |= {(t.column, t.position): t.high for t in targets if t.bits == 0}
        targets = [t for t in targets if t.bits]
        targets = targets and _next_digits(df, values, targets)

    def interpolated(name: str, place: Fraction) -> Fraction:
        below, above = found[name, floor(place)], found[name, ceil(place)]
        return below + (above - below) * (place - floor(place))

    return {name: [interpolated(name, p) for p in places[name]] if name in places else [None] * len(probs) for name in values}
