"""Merging workbooks into the bucketed order table."""

from __future__ import annotations

import datetime
import os
import shutil

import pytest

from ordersight.sources import merge
from tests.test_workbooks import HEADER, workbook_bytes


def listing(spark, files: dict[str, tuple[int, bytes]]):
    rows = [(name, datetime.datetime(2024, 1, day), len(data), bytearray(data)) for name, (day, data) in files.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def book(*orders: tuple) -> bytes:
    """A made-up export with (order id, value, flag) per row."""
    return workbook_bytes(HEADER, [[str(i), "7", "2024-01-01", "Garden", value, "Card", flag] for i, value, flag in orders])


FILES = {
    "b.xlsx": (1, book((1, "5.00", "0"), (2, "6.00", "1"), (2, "7.00", "1"), (3, "-1.00", "1"))),
    "a.xlsx": (2, book((1, "5.00", "1"), (2, "7.00", "1"), (4, "9.00", "1"))),
    "c.xlsx": (2, b"no workbook"),
    "d.xlsx": (3, book()),
    "e.xlsx": (4, book((4, "9.50", "1"), (5, "1.00", "5"), (6, "2.00", "1"))),
}
LOG = [("a.xlsx", True, 0, 1, 1, 1), ("b.xlsx", True, 1, 2, 0, 0), ("c.xlsx", False, 0, 0, 0, 0), ("d.xlsx", True, 0, 0, 0, 0), ("e.xlsx", True, 1, 1, 1, 0)]
ORDERS = [(1, "5.00", 1), (2, "7.00", 1), (4, "9.50", 1), (6, "2.00", 1)]


def state(spark, location: str) -> tuple:
    log = sorted((r.path, r.readable, r.refused_rows, r.new_orders, r.corrected_orders, r.unchanged_orders) for r in merge.merge_log(spark, location).collect())
    orders = sorted((r.order_id, str(r.order_value), r.delivered) for r in merge.merged_orders(spark, location).collect())
    return log, orders, sorted(r.source_file for r in merge.refused_rows(spark, location).collect())


@pytest.mark.parametrize("rounds", [1, 2, 5])
def test_any_split_into_merges_gives_the_same_table(spark, tmp_path, rounds):
    location, by_age = str(tmp_path / "orders"), sorted(FILES, key=lambda f: (FILES[f][0], f))
    for end in range(1, rounds + 1):
        landed = by_age[: len(by_age) * end // rounds]
        merge.merge_workbooks(spark, listing(spark, {f: FILES[f] for f in landed}), location, buckets=3 + end)
    assert state(spark, location) == (LOG, ORDERS, ["b.xlsx", "e.xlsx"])


def test_only_buckets_of_reported_orders_are_rewritten(spark, tmp_path):
    location = str(tmp_path / "orders")
    merge.merge_workbooks(spark, listing(spark, {"a.xlsx": (1, book(*((i, "1.00", "1") for i in range(200))))}), location, buckets=16)
    files = lambda: {d: set(os.listdir(f"{location}/orders/{d}")) for d in os.listdir(f"{location}/orders") if d.startswith("bucket=")}
    before = files()
    merge.merge_workbooks(spark, listing(spark, {"b.xlsx": (2, book((7, "2.00", "1")))}), location)
    after = files()
    assert len(before) == 16 and sum(before[d] != after[d] for d in before) == 1


def test_stopped_merge_is_finished_by_the_next(spark, tmp_path):
    location = tmp_path / "orders"
    merge.merge_workbooks(spark, listing(spark, {"b.xlsx": FILES["b.xlsx"]}), str(location))
    merge.merge_workbooks(spark, listing(spark, FILES), str(location))
    # As if it had stopped after it changed the orders and before it wrote its log.
    shutil.rmtree(location / "log" / "batch=2")
    assert len(merge.merge_log(spark, str(location)).collect()) == 1
    merge.merge_workbooks(spark, listing(spark, FILES), str(location))
    assert state(spark, str(location)) == (LOG, ORDERS, ["b.xlsx", "e.xlsx"])
