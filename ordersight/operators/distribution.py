"""Value distributions: percentile bands, equal-width histograms and box statistics.

Cut-offs and box statistics are exact (see :mod:`ordersight.operators.ordering`).
The per-band and per-bin results are small; the rows are labelled in one pass
against cut-offs read as scalar subqueries (computed once, before the pass),
or against a per-group table of fences that adaptive execution broadcasts when
it is small.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.functions.rounding import cents, whole
from ordersight.operators.ordering import cut_off_values, exact_percentiles
from ordersight.operators.stage import broadcast_if_small, materialize


def band_label(value: Column, bands: Sequence[tuple[str, Column]], base: str) -> Column:
    """The first band whose cut-off ``value`` reaches (``>=``), tested from the top."""
    expr = None
    for label, cut in bands:
        test = value >= cut
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr.otherwise(F.lit(base))


def value_histogram(df: DataFrame, value: str, group_cols: Sequence[str] = (), **sums: Column) -> DataFrame:
    """Rows per group and distinct value (``_n``), plus named aggregates of those rows.

    Most order values repeat, so the histogram is far smaller than the rows;
    percentile cut-offs and per-band measures can both be read from it, and the
    rows are scanned once.
    """
    return df.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_n"), *[agg.alias(name) for name, agg in sums.items()])


def label_by_percentiles(
    df: DataFrame, value: str, bands: Sequence[tuple[str, float]], base: str, out: str = "band", count_col: str | None = None
) -> DataFrame:
    """Label each row with the first band whose exact percentile its value reaches.

    With ``count_col`` the rows are a histogram and each stands for that many rows.
    """
    names = {f"_cut{i}": p for i, (_, p) in enumerate(bands)}
    cuts = cut_off_values(df, value, names, count_col=count_col)
    label = band_label(F.col(value), [(lbl, cuts.select(f"_cut{i}").scalar()) for i, (lbl, _) in enumerate(bands)], base)
    return df.withColumn(out, label)


def equal_width_histogram(df: DataFrame, value: str, bins: int) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the minimum to the maximum of a money column.

    Bins are half-open except the last, which holds the maximum; a constant
    column spans value ± 0.5.  Bin numbers are computed exactly in cents.
    Empty bins are kept.
    """
    spark = df.sparkSession
    bounds = df.agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    bounds = bounds.select(
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - F.lit(0.5)).otherwise(F.col("_lo")).cast("decimal(21,2)").alias("_lo"),
        F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + F.lit(0.5)).otherwise(F.col("_hi")).cast("decimal(21,2)").alias("_hi"),
    )
    lo_value, hi_value = bounds.select("_lo").scalar(), bounds.select("_hi").scalar()
    offset = (cents(F.col(value)) - cents(lo_value)) * F.lit(bins)
    span = cents(hi_value) - cents(lo_value)
    exact_bin = whole((offset - offset % span) / span)
    binned = df.select(F.least(exact_bin, F.lit(bins - 1)).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("orders"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    lo = lo_value.cast("double")
    width = hi_value.cast("double") - lo
    return (
        all_bins.join(counts, on="bin", how="left")
        .select(
            "bin",
            (lo + F.col("bin") * width / F.lit(float(bins))).alias("lower"),
            (lo + (F.col("bin") + 1) * width / F.lit(float(bins))).alias("upper"),
            F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
        )
        .orderBy("bin")
    )


def box_fences(df: DataFrame, value: str, group_cols: Sequence[str], count_col: str | None = None) -> DataFrame:
    """Exact quartiles and the 1.5 × IQR fences of ``value`` per group."""
    quart = exact_percentiles(df, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, group_cols, count_col=count_col)
    # Quartiles of two-place amounts have four places, so six keep the fences exact.
    quart = quart.select(*group_cols, *[F.col(q).cast("decimal(30,6)").alias(q) for q in ("q1", "median", "q3")])
    iqr = (F.col("q3") - F.col("q1")) * F.lit(Decimal("1.5"))
    return quart.select(
        *group_cols, "q1", "median", "q3", (F.col("q1") - iqr).alias("low_fence"), (F.col("q3") + iqr).alias("high_fence")
    )


def box_statistics(df: DataFrame, value: str, group_cols: Sequence[str]) -> DataFrame:
    """Quartiles, whiskers and outlier counts per group, as a box plot draws them.

    Whiskers are the most extreme observed values within the fences, never
    inside the box.  Quartiles, whiskers and outliers all come from one
    histogram per group, so the rows are scanned once.
    """
    hist = materialize(value_histogram(df, value, group_cols))
    fences = box_fences(hist, value, group_cols, count_col="_n")
    v = F.col(value)
    inside_low = v >= F.col("low_fence")
    inside_high = v <= F.col("high_fence")
    stats = hist.join(fences, on=list(group_cols)).groupBy(*group_cols).agg(
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(inside_low, v)).alias("_wl"),
        F.max(F.when(inside_high, v)).alias("_wh"),
        F.coalesce(F.sum(F.when(~inside_low | ~inside_high, F.col("_n"))), F.lit(0)).cast("long").alias("outliers"),
    )
    return stats.select(
        *group_cols,
        F.col("q1").cast("double").alias("q1"),
        F.col("median").cast("double").alias("median"),
        F.col("q3").cast("double").alias("q3"),
        F.least(F.col("_wl"), F.col("q1")).cast("double").alias("whisker_low"),
        F.greatest(F.col("_wh"), F.col("q3")).cast("double").alias("whisker_high"),
        "outliers",
    )


def box_outliers(df: DataFrame, value: str, group_cols: Sequence[str]) -> DataFrame:
    """The rows of ``df`` whose value lies strictly outside their group's fences.

    There is one pair of fences per group; unless groups number in the millions they
    are sent to the rows, so that a group holding most rows isn't gathered.
    """
    hist = materialize(value_histogram(df, value, group_cols))
    fences = materialize(box_fences(hist, value, group_cols, count_col="_n").select(*group_cols, "low_fence", "high_fence"))
    v = F.col(value)
    return df.join(broadcast_if_small(fences), on=list(group_cols)).where((v < F.col("low_fence")) | (v > F.col("high_fence"))).select(*df.columns)
