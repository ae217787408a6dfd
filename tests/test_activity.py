"""Cohorts from stored activity equal those counted from all orders."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from ordersight.plans import activity, customers
from ordersight.sources.tables import ORDER_SCHEMA, read_orders
from tests.compare import assert_same


def test_loads_in_any_order_equal_sql(spark, sf_dir, tmp_path):
    """The latest year comes first, and one load repeats orders of another."""
    orders, path = read_orders(spark, sf_dir), str(tmp_path / "activity")
    years = sorted((r.y for r in orders.select(F.year("order_date").alias("y")).distinct().collect()), reverse=True)
    for year in years:
        activity.record_activity(orders.filter(F.year("order_date") == year), path)
    activity.record_activity(orders.filter("customer_id % 3 = 0"), path)
    assert_same(activity.cohort_retention(spark, path), customers.COHORT_RETENTION_SQL, sf_dir, ordered=True)


def test_ids_of_any_size(spark, tmp_path):
    r = random.Random(4)
    ids = [r.randrange(-(2**63), 2**63) for _ in range(200)] + list(range(-70, 70)) + [2**63 - 1, -(2**63), 63, 127]
    day = lambda: datetime.date(2023, 1, 1) + datetime.timedelta(days=r.randrange(700))
    rows = [(i, c, day(), "a", None, "b", 1) for i, c in enumerate(r.choice(ids) for _ in range(3000))]
    orders = spark.createDataFrame(rows, ORDER_SCHEMA)
    for part in range(3):
        activity.record_activity(orders.filter(F.col("order_id") % 3 == part), str(tmp_path / "activity"))
    assert activity.cohort_retention(spark, str(tmp_path / "activity")).collect() == customers.cohort_retention(orders).collect()


def test_rows_without_customer_or_date_and_empty_loads(spark, tmp_path):
    path = str(tmp_path / "activity")
    rows = [(1, None, datetime.date(2024, 1, 5), "a", None, "b", 1), (2, 7, None, "a", None, "b", 1)]
    activity.record_activity(spark.createDataFrame(rows, ORDER_SCHEMA), path)
    activity.record_activity(spark.createDataFrame([], ORDER_SCHEMA), path)
    assert activity.cohort_retention(spark, path).collect() == []
