"""The clustered order store: every lookup gives the right rows and opens few files."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from ordersight.sources import clustered
from ordersight.sources.tables import ORDER_SCHEMA, read_orders
from tests.compare import assert_same, normalised

FILES = 64


@pytest.fixture(scope="module")
def store(spark, sf_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("store") / "orders")
    clustered.write_clustered(read_orders(spark, sf_dir), path, partitions=FILES)
    return path


def rows(df):
    return normalised([tuple(r) for r in df.collect()])


@pytest.mark.parametrize("wanted, condition, most_files", [
    (dict(since=datetime.date(2024, 3, 1), until=datetime.date(2024, 3, 7)), "order_date BETWEEN '2024-03-01' AND '2024-03-07'", FILES // 2),
    (dict(category="Books"), "product_category = 'Books'", FILES * 2 // 3),
    (dict(delivered=0), "delivered = 0", FILES // 8),
    (dict(category="Books", until=datetime.date(2023, 2, 1)), "product_category = 'Books' AND order_date <= '2023-02-01'", FILES // 4),
])
def test_lookup_by_column(spark, sf_dir, store, wanted, condition, most_files):
    found = clustered.lookup(spark, store, **wanted)
    assert len(found.inputFiles()) <= most_files
    assert rows(found) == rows(read_orders(spark, sf_dir).filter(condition))


def test_lookup_by_customer_opens_only_their_files(spark, sf_dir, store):
    orders = read_orders(spark, sf_dir)
    few = [r.customer_id for r in orders.groupBy("customer_id").count().filter("count = 3").orderBy("customer_id").limit(2).collect()]
    found = clustered.lookup(spark, store, customers=few)
    assert len(found.select("customer_id").inputFiles()) <= 6
    assert rows(found) == rows(orders.filter(F.col("customer_id").isin(few)))
    assert clustered.lookup(spark, store, customers=[-1]).count() == 0


def test_store_keeps_every_row(spark, odd_dir, tmp_path):
    orders = read_orders(spark, odd_dir)
    path = str(tmp_path / "odd")
    clustered.write_clustered(orders.unionByName(spark.createDataFrame([(None,) * 7] * 2, ORDER_SCHEMA)), path, partitions=5)
    stored = clustered.read_clustered(spark, path)
    assert stored.filter("order_id IS NULL").count() == 2
    assert rows(stored.filter("order_id IS NOT NULL")) == rows(orders)
    assert_same(clustered.orders_of_failed_customers(spark, path), clustered.ORDERS_OF_FAILED_CUSTOMERS_SQL, odd_dir)
    assert clustered.orders_of_failed_customers(spark, path, category="no such category").count() == 0


def test_empty_store(spark, tmp_path):
    path = str(tmp_path / "empty")
    clustered.write_clustered(spark.createDataFrame([], ORDER_SCHEMA), path)
    assert clustered.lookup(spark, path, delivered=0).count() == 0
    assert clustered.orders_of_failed_customers(spark, path).count() == 0
