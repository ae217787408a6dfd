"""The whole workbook ingest: read, conform, validate, quarantine and replace the order table.

Rows from every workbook are checked together, so an order exported again in
a later file with different values is a conflict in all of its copies,
whichever file or task it came from.  The parsed rows are checkpointed once,
so the Python parsing step runs once per file even though the rows feed the
table, the quarantine and the unreadable-file list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordersight.operators.stage import materialize
from ordersight.sources import load, workbooks


def create_unreadable_table(spark: SparkSession, name: str, location: str) -> None:
    """Create the table listing files that are not valid workbooks, if absent."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (path string, error string) USING parquet LOCATION '{location}'")


def ingest_workbooks(spark: SparkSession, files: DataFrame, table: str, location: str) -> DataFrame:
    """Ingest a binary listing of workbooks into ``table`` (with ``_quarantine`` and ``_unreadable`` beside it).

    Returns the order table as read back after the load.
    """
    parsed = materialize(workbooks.parse_workbooks(files))
    create_unreadable_table(spark, f"{table}_unreadable", f"{location}_unreadable")
    load.replace_contents(workbooks.unreadable_files(parsed), f"{table}_unreadable")
    return load.load_orders(spark, workbooks.workbook_rows(parsed), table, location, f"{table}_quarantine", f"{location}_quarantine")
