"""Loading the order table: create it if absent, then replace its contents.

The table is a Parquet catalog table at a given location, with exactly the
seven declared columns.  A load replaces the contents (``INSERT OVERWRITE``),
never appends, so running it twice leaves the same rows.  Rows that break a
rule go to a quarantine table beside it, with the rules they break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordersight.sources import conform, validate
from ordersight.sources.tables import ORDER_SCHEMA


def _ddl_columns() -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ORDER_SCHEMA.fields)


def create_order_table(spark: SparkSession, name: str, location: str) -> None:
    """Create the seven-column order table if it does not exist yet."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl_columns()}) USING parquet LOCATION '{location}'")


def create_quarantine_table(spark: SparkSession, name: str, location: str) -> None:
    """Create the quarantine table (text cells and failed rules) if it does not exist yet."""
    text = ", ".join(f"`{f.name}` string" for f in ORDER_SCHEMA.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (source_file string, row_number int, {text}, failed_rules array<string>) "
        f"USING parquet LOCATION '{location}'"
    )


def replace_contents(df: DataFrame, table: str) -> None:
    """Replace every row of ``table`` with ``df``, columns matched by name."""
    target = df.sparkSession.table(table)
    df.select(*target.columns).write.insertInto(table, overwrite=True)


def load_orders(
    spark: SparkSession,
    raw: DataFrame,
    table: str,
    location: str,
    quarantine_table: str,
    quarantine_location: str,
) -> DataFrame:
    """Conform and check raw text rows, quarantine the bad ones and replace the order table.

    Returns the order table as read back after the load.
    """
    checked = validate.checked_rows(conform.conform_rows(raw, keep_text=True))
    create_order_table(spark, table, location)
    create_quarantine_table(spark, quarantine_table, quarantine_location)
    replace_contents(validate.quarantine(checked), quarantine_table)
    replace_contents(validate.valid_orders(checked), table)
    return spark.table(table)
