"""Positions in a sorted column without sorting it in one task.

Ranks, percent ranks, tiles, running shares and exact percentiles all depend
only on how many rows sit below or above each distinct value.  A window ordered
over a whole table runs in a single partition, so instead:

1. count rows per distinct value (map-side combined, so a value held by a third
   of the rows costs one row per map task);
2. give each distinct value a coarse bucket that is a fixed, monotone function
   of the value, so equal values always share a bucket and buckets are ordered
   like their values;
3. total each bucket, and each coarse bucket of consecutive buckets: the
   coarse table has a few dozen rows per group whatever the data size, so a
   running sum over it is cheap;
4. finish with running sums inside each coarse bucket and inside each bucket,
   partitioned by that bucket.

Percentiles need only a few positions, not every value's place: for them
:func:`select_positions` uses the bucket totals to find the bucket holding
each target position and orders only the rows of those buckets.

The bucket is ``floor(ln|v| * BUCKETS_PER_E)`` with the sign kept, so each bucket
spans about 1.6 % of magnitude and the whole double range fits in about 190,000
buckets (a few thousand for money).  Being a pure function of the value, the
boundaries never depend on sampling and two evaluations always agree.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_PER_E = 64
_MAGNITUDE_OFFSET = 48_000  # keeps every finite non-zero magnitude's bucket at 1 or more


def value_bucket(value: Column) -> Column:
    """A monotone, non-decreasing bucket number of a numeric value.

    Zero is bucket 0, positive values get positive buckets and negative values
    negative ones.  ``ln`` is semi-monotone on the JVM, so order is preserved.
    """
    v = value.cast("double")
    magnitude = F.floor(F.log(F.abs(v)) * F.lit(float(BUCKETS_PER_E))) + F.lit(_MAGNITUDE_OFFSET + 1)
    return F.when(v > 0, magnitude).when(v < 0, -magnitude).otherwise(F.lit(0)).cast("long")


def linear_bucket(width: int):
    """A bucket function for dense whole numbers such as ids: ``floor(v / width)``."""

    def bucket(value: Column) -> Column:
        return F.floor(value / F.lit(width)).cast("long")

    return bucket


def value_counts_with_prefix(
    df: DataFrame,
    value: str,
    group_cols: Sequence[str] = (),
    *,
    with_sums: bool = False,
    bucket=value_bucket,
    fanout: int = BUCKETS_PER_E,
    count_col: str | None = None,
) -> DataFrame:
    """One row per group and distinct non-null value, with its place in the group's order.

    Columns: the group columns, ``value``, ``n`` (rows holding the value),
    ``below`` (rows of the group with a smaller value), ``group_rows``, and with
    ``with_sums`` also ``sum_below`` (sum of smaller values over rows) and
    ``group_sum``.  ``above`` is ``group_rows - below - n``.

    Offsets are accumulated on two bucket levels: fine buckets from ``bucket``
    and coarse buckets of ``fanout`` consecutive fine ones.  The single running
    sum per group runs over coarse buckets only; every other running sum is
    partitioned by a bucket and bounded by its width.  Use
    :func:`linear_bucket` for dense whole numbers such as ids.

    With ``count_col`` the input is already a histogram: each row stands for
    that many rows of its value (the re-grouping is then free when the
    histogram is partitioned by the same keys).
    """
    g = list(group_cols)
    rows = F.sum(count_col).cast("long") if count_col else F.count(F.lit(1))
    counts = df.where(F.col(value).isNotNull()).groupBy(*g, value).agg(rows.alias("n"))
    fine = bucket(F.col(value))
    counts = counts.withColumn("_fine", fine).withColumn("_coarse", F.floor(F.col("_fine") / F.lit(fanout)).cast("long"))
    weighted = F.col(value) * F.col("n")

    def totals(df_in, keys, rows_col, sum_col):
        aggs = [F.sum(rows_col).alias("_rows")]
        if with_sums:
            aggs.append(F.sum(sum_col).alias("_sum"))
        return df_in.groupBy(*keys).agg(*aggs)

    def offsets(table, part_keys, order_key, prefix, *, group_totals=False):
        part = Window.partitionBy(*part_keys) if part_keys else Window.partitionBy()
        earlier = part.orderBy(order_key).rowsBetween(Window.unboundedPreceding, -1)
        cols = [F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias(f"{prefix}_rows_before")]
        if with_sums:
            cols.append(F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias(f"{prefix}_sum_before"))
        if group_totals:
            cols.append(F.sum("_rows").over(part).alias("group_rows"))
            if with_sums:
                cols.append(F.sum("_sum").over(part).alias("group_sum"))
        return table.select(*table.columns, *cols)

    fine_table = totals(counts, [*g, "_coarse", "_fine"], F.col("n"), weighted)
    coarse_table = totals(fine_table, [*g, "_coarse"], F.col("_rows"), F.col("_sum") if with_sums else None)
    coarse_offsets = offsets(coarse_table, g, "_coarse", "_c", group_totals=True).drop("_rows", "_sum")
    # Without groups the coarse table is bounded by the bucket function's range
    # (a few dozen rows for money); with groups, adaptive execution sizes it.
    if not g:
        coarse_offsets = F.broadcast(coarse_offsets)
    fine_offsets = offsets(fine_table, [*g, "_coarse"], "_fine", "_f").drop("_rows", "_sum").join(coarse_offsets, on=[*g, "_coarse"])

    within = Window.partitionBy(*g, "_fine").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    joined = counts.join(fine_offsets, on=[*g, "_coarse", "_fine"])
    out_cols = [
        *g,
        value,
        "n",
        (F.col("_c_rows_before") + F.col("_f_rows_before") + F.coalesce(F.sum("n").over(within), F.lit(0))).alias("below"),
        "group_rows",
    ]
    if with_sums:
        out_cols += [
            (F.col("_c_sum_before") + F.col("_f_sum_before") + F.coalesce(F.sum(weighted).over(within), F.lit(0))).alias("sum_below"),
            "group_sum",
        ]
    return joined.select(*out_cols)


def _decimal_literal(p: float) -> Column:
    text = format(Decimal(str(p)).normalize(), "f")
    return F.lit(Decimal(text))


def _position(p: float, rows: Column) -> Column:
    """Exact position ``p * (rows - 1)`` as a decimal."""
    return _decimal_literal(p) * (rows - F.lit(1)).cast("decimal(20,0)")


def values_at_positions(stats: DataFrame, value: str, positions: dict[str, Column], group_cols: Sequence[str] = ()) -> DataFrame:
    """Pick, per group, the sorted value at each named zero-based position.

    ``stats`` holds per-value ``n``, ``below`` and ``group_rows`` (as from
    :func:`value_counts_with_prefix`); ``positions`` maps an output column name
    to a whole-number expression over ``group_rows``.  Only rows covering one
    of the positions survive the filter, so the result has one row per group.
    """
    g = list(group_cols)
    names = list(positions)
    targets = F.array(*[F.struct(F.lit(i).alias("i"), positions[name].cast("long").alias("pos")) for i, name in enumerate(names)])
    hits = stats.select(
        *g,
        value,
        "group_rows",
        F.explode(F.filter(targets, lambda t: (t["pos"] >= F.col("below")) & (t["pos"] < F.col("below") + F.col("n")))).alias("_t"),
    )
    return hits.groupBy(*g).agg(
        F.max("group_rows").alias("group_rows"),
        *[F.max(F.when(F.col("_t.i") == i, F.col(value))).alias(name) for i, name in enumerate(names)],
    )


def select_positions(
    df: DataFrame,
    value: str,
    positions: dict[str, Column],
    group_cols: Sequence[str] = (),
    *,
    count_col: str | None = None,
    bucket=value_bucket,
    fanout: int = BUCKETS_PER_E,
) -> DataFrame:
    """The sorted value at each named position, opening only the buckets that hold one.

    Bucket totals (coarse, then fine) locate the fine bucket of every target
    position; only rows of those few buckets are then ordered.  The work over
    all distinct values is two aggregations and a filter, with no join or
    window over them.  Arguments as for :func:`value_counts_with_prefix` and
    :func:`values_at_positions`.
    """
    g = list(group_cols)
    rows = F.sum(count_col).cast("long") if count_col else F.count(F.lit(1))
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*g, value)
        .agg(rows.alias("n"))
        .withColumn("_fine", bucket(F.col(value)))
        .withColumn("_coarse", F.floor(F.col("_fine") / F.lit(fanout)).cast("long"))
    )
    fine_table = counts.groupBy(*g, "_coarse", "_fine").agg(F.sum("n").alias("_rows"))
    coarse_table = fine_table.groupBy(*g, "_coarse").agg(F.sum("_rows").alias("_crows"))
    part = Window.partitionBy(*g) if g else Window.partitionBy()
    coarse_off = coarse_table.select(
        *g,
        "_coarse",
        F.coalesce(F.sum("_crows").over(part.orderBy("_coarse").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_c_before"),
        F.sum("_crows").over(part).alias("group_rows"),
    )
    in_coarse = Window.partitionBy(*g, "_coarse").orderBy("_fine").rowsBetween(Window.unboundedPreceding, -1)
    fine_off = fine_table.join(coarse_off, on=[*g, "_coarse"]).select(
        *g, "_fine", "_rows", "group_rows", (F.col("_c_before") + F.coalesce(F.sum("_rows").over(in_coarse), F.lit(0))).alias("_f_before")
    )
    names = list(positions)
    targets = F.array(*[F.struct(F.lit(i).alias("i"), positions[name].cast("long").alias("pos")) for i, name in enumerate(names)])
    wanted = fine_off.select(
        *g,
        "_fine",
        "_f_before",
        "group_rows",
        F.size(F.filter(targets, lambda t: (t["pos"] >= F.col("_f_before")) & (t["pos"] < F.col("_f_before") + F.col("_rows")))).alias("_hits"),
    ).where(F.col("_hits") > 0).drop("_hits")
    # At most (groups x positions) buckets are wanted.
    wanted = F.broadcast(wanted) if not g else wanted
    inside = counts.join(wanted, on=[*g, "_fine"])
    within = Window.partitionBy(*g, "_fine").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    stats = inside.select(*g, value, "n", "group_rows", (F.col("_f_before") + F.coalesce(F.sum("n").over(within), F.lit(0))).alias("below"))
    return values_at_positions(stats, value, positions, g)


def exact_percentiles(
    df: DataFrame,
    value: str,
    probs: dict[str, float],
    group_cols: Sequence[str] = (),
    *,
    count_col: str | None = None,
    bucket=value_bucket,
    fanout: int = BUCKETS_PER_E,
) -> DataFrame:
    """Linearly interpolated percentiles, exactly, one row per group.

    For each name and p, the value at position ``p * (n - 1)`` of the ascending
    non-null values, interpolating between neighbours; returned as an exact
    decimal.  Groups without values are absent.
    """
    g = list(group_cols)
    positions: dict[str, Column] = {}
    for name, p in probs.items():
        pos = _position(p, F.col("group_rows"))
        positions[f"_{name}_lo"] = F.floor(pos)
        positions[f"_{name}_hi"] = F.ceil(pos)
    picked = select_positions(df, value, positions, g, count_col=count_col, bucket=bucket, fanout=fanout)
    out = [*g]
    for name, p in probs.items():
        pos = _position(p, F.col("group_rows"))
        frac = pos - F.floor(pos).cast("decimal(38,0)")
        lo = F.col(f"_{name}_lo")
        hi = F.col(f"_{name}_hi")
        out.append((lo + (hi - lo) * frac).alias(name))
    return picked.select(*out)


def cut_off_values(
    df: DataFrame,
    value: str,
    probs: dict[str, float],
    group_cols: Sequence[str] = (),
    *,
    count_col: str | None = None,
    bucket=value_bucket,
    fanout: int = BUCKETS_PER_E,
) -> DataFrame:
    """For banding with ``v >= percentile``: the sorted value at ``ceil(p * (n - 1))``.

    Because no value lies strictly between two neighbours in sorted order,
    ``v >= interpolated percentile`` holds exactly when ``v >=`` this value, so
    bands need no interpolation and compare exact decimals.
    """
    positions = {name: F.ceil(_position(p, F.col("group_rows"))) for name, p in probs.items()}
    return select_positions(df, value, positions, group_cols, count_col=count_col, bucket=bucket, fanout=fanout)


def tile_of_position(position: Column, rows: Column, tiles: int) -> Column:
    """Tile number (1-based) of a zero-based position when ``rows`` are cut into ``tiles``.

    The first ``rows mod tiles`` tiles hold one row more than the others.
    """
    size = F.floor(rows / F.lit(tiles)).cast("long")
    bigger = (rows % F.lit(tiles)).cast("long")
    head = bigger * (size + F.lit(1))
    in_head = F.floor(position / (size + F.lit(1))) + F.lit(1)
    in_tail = bigger + F.floor((position - head) / F.greatest(size, F.lit(1))) + F.lit(1)
    return F.when(position < head, in_head).otherwise(in_tail).cast("long")


def tile_bounds(tile: int, rows: Column, tiles: int) -> tuple[Column, Column]:
    """Zero-based ``[start, end)`` positions of a 1-based tile."""
    size = F.floor(rows / F.lit(tiles)).cast("long")
    bigger = (rows % F.lit(tiles)).cast("long")
    k = F.lit(tile - 1)
    start = k * size + F.least(k, bigger)
    end = start + size + F.when(k < bigger, F.lit(1)).otherwise(F.lit(0))
    return start, end
