"""The order table's declared schema and readers for the stored tables.

Every analysis reads one fact table of orders, one row per order.  The table is
stored as Parquet; readers pass the declared schema so the types are the
contract, not whatever a writer happened to infer.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "product_category",
    "order_value",
    "payment_method",
    "delivered",
)

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("order_value", T.DecimalType(10, 2)),
        T.StructField("payment_method", T.StringType()),
        T.StructField("delivered", T.ShortType()),
    ]
)

# Longest text the declared table accepts, in characters.
CATEGORY_MAX_CHARS = 100
PAYMENT_METHOD_MAX_CHARS = 50

RAW_TEXT_COLUMNS = ORDER_COLUMNS

RAW_ROW_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("row_number", T.IntegerType()),
    ]
    + [T.StructField(name, T.StringType()) for name in RAW_TEXT_COLUMNS]
)

WORKBOOK_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_orders(spark: SparkSession, tables_dir: str, name: str = "shop_orders") -> DataFrame:
    """The order table, in its declared seven-column schema."""
    return spark.read.schema(ORDER_SCHEMA).parquet(table_path(tables_dir, name))


def read_raw_rows(spark: SparkSession, tables_dir: str, name: str = "raw_order_rows") -> DataFrame:
    """Order rows as text, one row per sheet row of an exported file."""
    return spark.read.schema(RAW_ROW_SCHEMA).parquet(table_path(tables_dir, name))


def read_workbook_files(spark: SparkSession, tables_dir: str, name: str = "order_workbooks") -> DataFrame:
    """A listing of workbook files with their bytes, as a binary file source gives."""
    return spark.read.schema(WORKBOOK_FILE_SCHEMA).parquet(table_path(tables_dir, name))
