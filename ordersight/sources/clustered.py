"""An order store in which lookups by date, customer, category and delivery flag open few files.

Orders are laid out along a curve that interleaves the bits of all four columns, so each file
holds a small range of each.  Beside the orders lie two small tables: ``files`` has each file's
dates, categories and flags; ``customers`` has the files in which each customer has orders,
sorted by customer.  A lookup chooses its files from these two and opens no others.

A customer's or a day's orders may fill many files, as may many copies of one row.
"""

from __future__ import annotations

import datetime
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.operators.stage import broadcast_if_small, materialize
from ordersight.sources.tables import ORDER_COLUMNS, ORDER_SCHEMA

#: Bits of the curve that each column gets: 1,024 ranges of days and of customers, eight groups of categories.
DAY_BITS, CUSTOMER_BITS, CATEGORY_BITS = 10, 10, 3


def _bits(value: Column, bits: int) -> list[Column]:
    """The bits of a number, highest first."""
    return [F.shiftright(value, bit).bitwiseAND(1) for bit in reversed(range(bits))]


def _curve(orders: DataFrame) -> Column:
    """A row's place on the curve: whether it failed, then day, customer and category bits in turn."""
    first, last = orders.agg(F.min("order_date"), F.max("order_date")).first()
    days = (last - first).days + 1 if first else 1
    day = F.floor(F.date_diff("order_date", F.lit(first)) * (1 << DAY_BITS) / days).cast("int")
    customer = F.pmod(F.xxhash64("customer_id"), F.lit(1 << CUSTOMER_BITS)).cast("int")
    category = F.pmod(F.xxhash64("product_category"), F.lit(1 << CATEGORY_BITS)).cast("int")
    turns = zip_longest(_bits(F.coalesce(day, F.lit(0)), DAY_BITS), _bits(customer, CUSTOMER_BITS), _bits(category, CATEGORY_BITS))
    place = (F.coalesce("delivered", F.lit(1)) == 0).cast("int")
    for bit in (b for turn in turns for b in turn if b is not None):
        place = place * 2 + bit
    return place


def write_clustered(orders: DataFrame, path: str, partitions: int | None = None, max_rows_per_file: int = 5_000_000) -> None:
    """Write every row of ``orders`` under ``path``, which must not exist yet, with the two tables that lookups need."""
    keys = ["_place", "order_date", "customer_id", "order_id", "_row"]
    placed = orders.select(*ORDER_COLUMNS, _curve(orders).alias("_place"), F.monotonically_increasing_id().alias("_row"))
    spread = placed.repartitionByRange(partitions, *keys) if partitions else placed.repartitionByRange(*keys)
    spread.sortWithinPartitions(*keys).drop("_place", "_row").write.option("maxRecordsPerFile", max_rows_per_file).parquet(f"{path}/orders")

    written = orders.sparkSession.read.schema(ORDER_SCHEMA).parquet(f"{path}/orders").withColumn("file", F.col("_metadata.file_path"))
    sets = [F.collect_set(F.coalesce(F.col(c).cast("string"), F.lit(""))).alias(c) for c in ("product_category", "delivered")]
    written.groupBy("file").agg(F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"), *sets).write.parquet(f"{path}/files")
    pairs = written.filter("customer_id IS NOT NULL").select("customer_id", "file").distinct()
    pairs.repartitionByRange("customer_id", "file").sortWithinPartitions("customer_id").write.parquet(f"{path}/customers")


def read_clustered(spark: SparkSession, path: str) -> DataFrame:
    """Every order of the store."""
    return spark.read.schema(ORDER_SCHEMA).parquet(f"{path}/orders")


def lookup(
    spark: SparkSession,
    path: str,
    *,
    since: datetime.date | None = None,
    until: datetime.date | None = None,
    category: str | None = None,
    delivered: int | None = None,
    customers: DataFrame | list[int] | None = None,
) -> DataFrame:
    """Stored rows between two dates (both included), of one category, with one flag and of some customers, as far as given.

    ``customers`` may be a table with the column ``customer_id`` of any size.  The names of the files to open come
    to Spark's driver, as for any read of a folder.
    """
    files = spark.read.parquet(f"{path}/files")
    rows = [F.lit(True)]
    if since is not None:
        files, rows = files.filter(F.col("last_date") >= since), [*rows, F.col("order_date") >= since]
    if until is not None:
        files, rows = files.filter(F.col("first_date") <= until), [*rows, F.col("order_date") <= until]
    for column, value in (("product_category", category), ("delivered", delivered)):
        if value is not None:
            files, rows = files.filter(F.array_contains(column, str(value))), [*rows, F.col(column) == value]
    if isinstance(customers, list):
        customers = spark.createDataFrame([(c,) for c in customers], "customer_id bigint")
    if customers is not None:
        customers = broadcast_if_small(materialize(customers.select("customer_id").distinct()))
        theirs = spark.read.parquet(f"{path}/customers").join(customers, "customer_id", "left_semi")
        files = files.join(theirs, "file", "left_semi")
    chosen = [r.file for r in files.select("file").collect()]
    if not chosen:
        return spark.createDataFrame([], ORDER_SCHEMA)
    found = spark.read.schema(ORDER_SCHEMA).parquet(*chosen)
    for condition in rows[1:]:
        found = found.filter(condition)
    return found if customers is None else found.join(customers, "customer_id", "left_semi").select(*ORDER_COLUMNS)


def orders_of_failed_customers(spark: SparkSession, path: str, days: int = 7, category: str | None = None) -> DataFrame:
    """Every stored row of each customer with a failed delivery in the last ``days`` days, in ``category`` if given.

    A repeated row stays repeated.
    """
    latest = spark.read.parquet(f"{path}/files").agg(F.max("last_date")).first()[0]
    if latest is None:
        return spark.createDataFrame([], ORDER_SCHEMA)
    cases = lookup(spark, path, since=latest - datetime.timedelta(days=days - 1), category=category, delivered=0)
    return lookup(spark, path, customers=cases)


ORDERS_OF_FAILED_CUSTOMERS_SQL = """
SELECT * FROM shop_orders WHERE customer_id IN (
  SELECT customer_id FROM shop_orders WHERE delivered = 0 AND order_date > (SELECT max(order_date) FROM shop_orders) - 7
)
"""
