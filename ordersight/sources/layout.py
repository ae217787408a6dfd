"""Writing the order table as month folders with sorted files, for cheap lookups.

The declared table had indexes on date, customer, category and the delivery
flag.  On files the same lookups become partition pruning and row-group
skipping: one sub-folder per order month, and inside each file rows sorted by
date and then customer, so Parquet min/max statistics on those columns are
tight; a bloom filter tells whether a file holds a customer at all.  Rows are range-partitioned on the full sort key, with the order id
and then each row's position in the input last, so a heavy customer, a busy
day or a large group of identical repeated rows is split over several tasks
and files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersight.functions.dates import month_start
from ordersight.sources.tables import ORDER_COLUMNS, ORDER_SCHEMA

MONTH_COLUMN = "order_month"
SORT_KEYS = ("order_date", "customer_id")

LAYOUT_SCHEMA = T.StructType(ORDER_SCHEMA.fields + [T.StructField(MONTH_COLUMN, T.DateType())])


def write_by_month(orders: DataFrame, path: str, partitions: int | None = None, max_rows_per_file: int = 5_000_000) -> None:
    """Write ``orders`` under ``path`` as ``order_month=YYYY-MM-01`` folders of sorted files."""
    keyed = orders.withColumn(MONTH_COLUMN, month_start(F.col("order_date"))).withColumn("_row", F.monotonically_increasing_id())
    keys = [MONTH_COLUMN, *SORT_KEYS, "order_id", "_row"]
    spread = keyed.repartitionByRange(partitions, *keys) if partitions else keyed.repartitionByRange(*keys)
    (
        spread.sortWithinPartitions(*keys)
        .drop("_row")
        .write.partitionBy(MONTH_COLUMN)
        .option("maxRecordsPerFile", max_rows_per_file)
        .option("parquet.bloom.filter.enabled#customer_id", "true")
        .option("parquet.bloom.filter.adaptive.enabled", "true")
        .parquet(path)
    )


def read_by_month(spark: SparkSession, path: str) -> DataFrame:
    """The month-partitioned table, seven order columns plus ``order_month``."""
    return spark.read.schema(LAYOUT_SCHEMA).parquet(path)


def month_file_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per written month: rows and files, read back from the folder."""
    back = read_by_month(spark, path)
    return (
        back.select(MONTH_COLUMN, F.col("_metadata.file_path").alias("_file"))
        .groupBy(MONTH_COLUMN)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_file").alias("files"))
        .orderBy(MONTH_COLUMN)
    )


def read_back_orders(spark: SparkSession, path: str) -> DataFrame:
    """The written rows in the seven declared columns."""
    return read_by_month(spark, path).select(*ORDER_COLUMNS)


WRITE_ORDERS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS rows
FROM shop_orders GROUP BY 1 ORDER BY 1
"""
