"""Merging newly landed workbooks into a lasting order table, the latest report of an order winning.

The table is plain Parquet, dealt into buckets by order id.  A merge reads and rewrites only the
buckets of the orders that new files report.  Under the table's folder lie:

* ``orders/bucket=<n>-of-<buckets>``: one row per order;
* ``log/batch=<n>``: what each file added, corrected or left unchanged;
* ``quarantine/batch=<n>``: refused rows with the rules they break;
* ``staged``: the last merge as it was worked out, before any of the above was changed.

A merge that stopped while it changed the table is finished from ``staged`` by the next one, so
no file is merged twice or counted wrongly.  Only one merge may run on a table at a time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersight.operators.stage import materialize, path_exists
from ordersight.sources import conform, validate, workbooks
from ordersight.sources.tables import ORDER_COLUMNS, ORDER_SCHEMA

_ORDER_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ORDER_SCHEMA.fields)
_TEXT_DDL = ", ".join(f"{c} string" for c in ORDER_COLUMNS)

#: The parts of a table that a merge changes, in the order in which it does; the log comes last.
_PARTS = {
    "orders": (f"{_ORDER_DDL}, bucket string", "bucket"),
    "quarantine": (f"source_file string, row_number int, {_TEXT_DDL}, failed_rules array<string>, batch long", "batch"),
    "log": (
        "path string, modification_time timestamp, readable boolean, refused_rows long, new_orders long, "
        "corrected_orders long, unchanged_orders long, batch long",
        "batch",
    ),
}


def _read(spark: SparkSession, location: str, part: str) -> DataFrame:
    schema = _PARTS[part.split("/")[-1]][0]
    path = f"{location}/{part}"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def merged_orders(spark: SparkSession, location: str) -> DataFrame:
    """The order table, one row per order."""
    return _read(spark, location, "orders").select(*ORDER_COLUMNS)


def merge_log(spark: SparkSession, location: str) -> DataFrame:
    """One row per merged file."""
    return _read(spark, location, "log").drop("batch")


def refused_rows(spark: SparkSession, location: str) -> DataFrame:
    """Rows that the table refused, as text, with the rules they break."""
    return _read(spark, location, "quarantine").drop("batch")


def _apply_staged(spark: SparkSession, location: str) -> None:
    """Put the staged merge into the table, unless its log says that this has been done."""
    staged = _read(spark, location, "staged/log").select("batch").distinct()
    if staged.join(_read(spark, location, "log"), "batch", "left_anti").limit(1).count() == 0:
        return
    for part, (_, key) in _PARTS.items():
        rows = _read(spark, location, f"staged/{part}")
        rows.repartition(key).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(f"{location}/{part}")


def _bucket(order_id: Column, buckets: int) -> Column:
    return F.concat(F.pmod(F.xxhash64(order_id), F.lit(buckets)).cast("string"), F.lit(f"-of-{buckets}"))


def _bucket_count(table: DataFrame, wanted: int) -> int:
    """How many buckets the table was begun with, or ``wanted`` for a new one."""
    row = table.select("bucket").first()
    return int(row.bucket.split("-of-")[1]) if row else wanted


def merge_workbooks(spark: SparkSession, files: DataFrame, location: str, buckets: int = 64) -> DataFrame:
    """Merge those of ``files`` (``path``, ``modification_time``, ``content``) that the table at ``location`` lacks; returns the log.

    Files are taken by modification time, then path.  Of a file's accepted rows with one order
    id the last one counts.  Rows that break a rule by themselves are refused.  ``buckets``
    holds for a new table; choose it so that a bucket fits a few tasks.
    """
    _apply_staged(spark, location)
    log, table = _read(spark, location, "log"), _read(spark, location, "orders")
    new = files.join(log.select("path"), "path", "left_anti")
    if new.select("path").limit(1).count() == 0:
        return merge_log(spark, location)
    batch = F.lit((log.agg(F.max("batch")).first()[0] or 0) + 1).cast("long")
    buckets = _bucket_count(table, buckets)

    parsed = materialize(workbooks.parse_workbooks(new))
    checked = materialize(validate.rows_with_failures(conform.conform_rows(workbooks.workbook_rows(parsed), keep_text=True)))
    landed = new.select(F.col("path").alias("source_file"), "modification_time")
    order = F.struct(*ORDER_COLUMNS)
    accepted = checked.filter(F.size("failed_rules") == 0).groupBy("order_id", "source_file").agg(F.max_by(order, "row_number").alias("order"))
    reports = materialize(accepted.join(landed, "source_file").withColumn("bucket", _bucket(F.col("order_id"), buckets)))

    touched = [r.bucket for r in reports.select("bucket").distinct().collect()]
    absent = [F.lit(None).cast(reports.schema[c].dataType).alias(c) for c in ("source_file", "modification_time")]
    known = table.filter(F.col("bucket").isin(touched)).select("order_id", order.alias("order"), "bucket", *absent)
    by_landing = Window.partitionBy("order_id").orderBy(F.asc_nulls_first("modification_time"), F.asc_nulls_first("source_file"))
    before = F.lag("order").over(by_landing)
    change = F.when(before.isNull(), "new_orders").when(before == F.col("order"), "unchanged_orders").otherwise("corrected_orders")
    versions = materialize(reports.unionByName(known).select("*", change.alias("change"), F.lead("bucket").over(by_landing).isNull().alias("latest")))

    counts = versions.filter("source_file IS NOT NULL").groupBy(F.col("source_file").alias("path")).pivot("change", ["new_orders", "corrected_orders", "unchanged_orders"]).count()
    refused = checked.filter(F.size("failed_rules") > 0).groupBy(F.col("source_file").alias("path")).agg(F.count("*").alias("refused_rows"))
    unreadable = workbooks.unreadable_files(parsed).select("path", F.lit(False).alias("readable"))
    result = reduce(lambda left, right: left.join(right, "path", "left"), (counts, refused, unreadable), new.select("path", "modification_time"))
    numbers = ("refused_rows", "new_orders", "corrected_orders", "unchanged_orders")
    staged = {
        "orders": versions.filter("latest").select("order.*", "bucket"),
        "quarantine": validate.quarantine(checked).withColumn("batch", batch),
        # One row per file; a single part file appears as a whole or not at all.
        "log": result.select("path", "modification_time", F.coalesce("readable", F.lit(True)).alias("readable"), *[F.coalesce(n, F.lit(0)).alias(n) for n in numbers], batch.alias("batch")).coalesce(1),
    }
    for part, rows in staged.items():
        rows.write.mode("overwrite").parquet(f"{location}/staged/{part}")
    _apply_staged(spark, location)
    return merge_log(spark, location)
