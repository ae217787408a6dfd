"""Profiling of the order table: preview, describe, duplicates, missing values and shares.

These read the table as stored, dirty rows included: nulls, repeated rows and
repeated keys are counted, never silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions import measures as M
from ordersight.functions.sql_text import sql_percent
from ordersight.operators.selection import whole_number_percentiles
from ordersight.operators.stage import in_even_parts
from ordersight.sources.tables import ORDER_COLUMNS


def order_preview(orders: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` stored rows with the lowest order id (a distributed top-k)."""
    return orders.orderBy("order_id").limit(n)


ORDER_PREVIEW_SQL = "SELECT * FROM shop_orders ORDER BY order_id LIMIT 5\n"


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Each distinct row once; a null equals a null, any other difference keeps both rows."""
    return in_even_parts(orders).distinct()


DEDUPLICATE_ORDERS_SQL = "SELECT DISTINCT * FROM shop_orders\n"


def duplicate_rows(orders: DataFrame) -> DataFrame:
    """Rows repeating an earlier row in all columns, the row count and the column count."""
    groups = in_even_parts(orders).groupBy(*orders.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return groups.agg(F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("total_rows"), F.count(F.lit(1)).alias("_distinct")).select(
        (F.col("total_rows") - F.col("_distinct")).alias("duplicate_rows"), "total_rows", F.lit(len(orders.columns)).alias("total_columns")
    )


DUPLICATE_ROWS_SQL = """
SELECT (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS duplicate_rows,
       (SELECT count(*) FROM shop_orders) AS total_rows, 7 AS total_columns
"""


def missing_values(orders: DataFrame) -> DataFrame:
    """Nulls (and NaN in floating columns) per column, with row and column counts."""
    floating = {f.name for f in orders.schema.fields if f.dataType.typeName() in ("double", "float")}

    def missing(name):
        test = F.col(name).isNull()
        if name in floating:
            test = test | F.isnan(F.col(name))
        return F.count_if(test)

    counts = orders.agg(M.orders().alias("total_rows"), *[missing(c).alias(c) for c in orders.columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in orders.columns])
    return counts.select(F.inline(pairs), "total_rows").select("column_name", "missing", "total_rows", F.lit(len(orders.columns)).alias("total_columns"))


MISSING_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing, count(*) AS total_rows, 7 AS total_columns FROM shop_orders"
    for c in ORDER_COLUMNS
)


# Described columns; order_date is described as days since 1970-01-01.
_DESCRIBED = ("order_id", "customer_id", "order_value", "delivered", "order_date")


def _described(name: str):
    return F.unix_date(F.col(name)) if name == "order_date" else F.col(name)


def _exact(name: str):
    """The column for an exact sum: ids as decimals, whose total can't overflow."""
    return F.col(name).cast("decimal(20,0)") if name in ("order_id", "customer_id") else _described(name)


def summary_statistics(orders: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of each numeric column.

    ``order_date`` is described as days since 1970-01-01, with a null std.
    Counts, exact sums, extremes and standard deviations come from one
    aggregate over the native columns.  The quartiles are found digit by digit
    when the description is built, so ids may be dense, random or sparse.
    """
    basics = orders.agg(
        *[
            agg
            for name in _DESCRIBED
            for agg in (
                F.count(_described(name)).alias(f"{name}__count"),
                (F.sum(_exact(name)).cast("double") / F.count(_described(name))).alias(f"{name}__mean"),
                F.stddev_samp(_described(name).cast("double")).alias(f"{name}__std"),
                F.min(_described(name)).cast("double").alias(f"{name}__min"),
                F.max(_described(name)).cast("double").alias(f"{name}__max"),
            )
        ]
    )
    measures = ("count", "mean", "std", "min", "max")
    basics = basics.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("column_name"), *[F.col(f"{name}__{m}").alias(m) for m in measures])
                    for name in _DESCRIBED
                ]
            )
        )
    )
    # Values as whole numbers: cents, flags, days and ids.
    whole = {name: F.col(name) * 100 if name == "order_value" else _described(name) for name in _DESCRIBED}
    found = whole_number_percentiles(orders, whole, [0.25, 0.5, 0.75])
    rows = [(name, *(None if q is None else float(q / 100 if name == "order_value" else q) for q in found[name])) for name in _DESCRIBED]
    quartiles = orders.sparkSession.createDataFrame(rows, "column_name string, p25 double, p50 double, p75 double")
    joined = basics.join(F.broadcast(quartiles), on="column_name", how="left")
    std = F.when(F.col("column_name") != "order_date", F.col("std"))
    return joined.select(
        "column_name",
        F.col("count").cast("long").alias("count"),
        "mean",
        std.alias("std"),
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )


SUMMARY_STATISTICS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, count(x) AS count, avg(CAST(x AS DOUBLE)) AS mean,
       {'CAST(NULL AS DOUBLE)' if name == 'order_date' else 'stddev_samp(CAST(x AS DOUBLE))'} AS std, CAST(min(x) AS DOUBLE) AS min,
       quantile_cont(CAST(x AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(x AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(x AS DOUBLE), 0.75) AS p75, CAST(max(x) AS DOUBLE) AS max
FROM (SELECT {expr} AS x FROM shop_orders)"""
    for name, expr in (
        ("order_id", "order_id"),
        ("customer_id", "customer_id"),
        ("order_value", "order_value"),
        ("delivered", "delivered"),
        ("order_date", "date_diff('day', DATE '1970-01-01', order_date)"),
    )
)


def payment_distribution(orders: DataFrame) -> DataFrame:
    """Orders and half-even share per non-null payment method, most used first."""
    counts = orders.where(F.col("payment_method").isNotNull()).groupBy("payment_method").agg(M.orders().alias("orders"))
    return counts.select(
        "payment_method", "orders", M.rate_pct(F.col("orders"), F.sum("orders").over(Window.partitionBy()), 2, half_even=True).alias("pct")
    ).orderBy(F.desc("orders"))


PAYMENT_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT payment_method, count(*) AS orders FROM shop_orders WHERE payment_method IS NOT NULL GROUP BY 1)
SELECT payment_method, orders, {sql_percent('orders', 'sum(orders) OVER ()', 2, half_even=True)} AS pct FROM c ORDER BY orders DESC
"""


def category_distribution(orders: DataFrame) -> DataFrame:
    """Orders and half-even share per category as stored, with the number of categories."""
    counts = orders.groupBy("product_category").agg(M.orders().alias("orders"))
    everything = Window.partitionBy()
    return counts.select(
        "product_category",
        "orders",
        M.rate_pct(F.col("orders"), F.sum("orders").over(everything), 1, half_even=True).alias("pct"),
        F.count(F.lit(1)).over(everything).alias("total_categories"),
    ).orderBy(F.desc("orders"))


CATEGORY_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT product_category, count(*) AS orders FROM shop_orders GROUP BY 1)
SELECT product_category, orders, {sql_percent('orders', 'sum(orders) OVER ()', 1, half_even=True)} AS pct,
       count(*) OVER () AS total_categories
FROM c ORDER BY orders DESC
"""
