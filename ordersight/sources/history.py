"""Every version of an order, as successive workbooks report it.

A workbook that exports an order again with other values opens a new version,
so a failed delivery that later arrived shows as two.  The history is rebuilt
from all workbooks and replaces the history table; refused rows and unreadable
files are kept in tables beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersight.operators.stage import materialize
from ordersight.sources import conform, load, validate, workbooks
from ordersight.sources.ingest import create_unreadable_table
from ordersight.sources.tables import ORDER_COLUMNS, ORDER_SCHEMA


def order_versions(reports: DataFrame) -> DataFrame:
    """One row per order and version from valid rows with ``source_file``, ``row_number`` and ``modification_time``.

    Reports are taken in the order in which their files landed.  One that repeats
    the values of the report before it opens no version.
    """
    values = F.struct(*ORDER_COLUMNS)

    def changes(df: DataFrame, window) -> DataFrame:
        return df.withColumn("_changed", ~F.lag(values).over(window).eqNullSafe(values)).where("_changed").drop("_changed")

    # Repeats inside a file go first, so that an order with very many rows leaves few for its own window.
    per_file = changes(reports, Window.partitionBy("order_id", "source_file").orderBy("row_number"))
    by_landing = Window.partitionBy("order_id").orderBy("modification_time", "source_file", "row_number")
    versions = changes(per_file, by_landing)
    return versions.select(
        "order_id",
        F.row_number().over(by_landing).alias("version"),
        *[c for c in ORDER_COLUMNS if c != "order_id"],
        F.col("modification_time").alias("valid_from"),
        F.lead("modification_time").over(by_landing).alias("valid_to"),
    )


def create_history_table(spark: SparkSession, name: str, location: str) -> None:
    """Create the history table if it does not exist yet."""
    values = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ORDER_SCHEMA.fields if f.name != "order_id")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (order_id bigint, version int, {values}, valid_from timestamp, valid_to timestamp) "
        f"USING parquet LOCATION '{location}'"
    )


def keep_order_history(spark: SparkSession, files: DataFrame, table: str, location: str) -> DataFrame:
    """Replace the history table (with ``_quarantine`` and ``_unreadable`` beside it) from a binary listing of workbooks.

    Returns the history as read back.
    """
    parsed = materialize(workbooks.parse_workbooks(files))
    create_unreadable_table(spark, f"{table}_unreadable", f"{location}_unreadable")
    load.create_quarantine_table(spark, f"{table}_quarantine", f"{location}_quarantine")
    create_history_table(spark, table, location)
    checked = materialize(validate.rows_with_failures(conform.conform_rows(workbooks.workbook_rows(parsed), keep_text=True)))
    load.replace_contents(workbooks.unreadable_files(parsed), f"{table}_unreadable")
    load.replace_contents(validate.quarantine(checked), f"{table}_quarantine")
    landed = files.select(F.col("path").alias("source_file"), "modification_time")
    reports = checked.where(F.size("failed_rules") == 0).select("source_file", "row_number", *ORDER_COLUMNS).join(landed, on="source_file")
    load.replace_contents(order_versions(reports), table)
    return spark.table(table)
