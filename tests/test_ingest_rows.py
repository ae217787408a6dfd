from __future__ import annotations

import datetime
import os
import uuid
from decimal import Decimal

import duckdb
import pytest

from ordersight.sources import conform, load, validate
from ordersight.sources.tables import RAW_ROW_SCHEMA, read_raw_rows, table_path


def raw_of(spark, rows):
    cols = [f.name for f in RAW_ROW_SCHEMA.fields]
    full = []
    for i, r in enumerate(rows):
        d = dict(source_file="f.xlsx", row_number=i + 2, order_id=str(i + 1), customer_id="7", order_date="2024-01-05",
                 product_category="Garden", order_value="10.00", payment_method="Card", delivered="1")
        d.update(r)
        full.append(tuple(d[c] for c in cols))
    return spark.createDataFrame(full, RAW_ROW_SCHEMA)


def test_conform_cell_rules(spark):
    cases = [
        dict(order_id=" 12 ", order_value="12.345", delivered="1.0", order_date="2024-02-29 00:00:00"),
        dict(order_id="12.0", order_value="-0.005", delivered="2", order_date="2024-13-01"),
        dict(order_id="#N/A", order_value="12,50", delivered="0.5", order_date="31/02/2024"),
        dict(order_id="2000x1", order_value="1.2.3", delivered=None, order_date="0000-00-00"),
        dict(order_id="", order_value="99999999999.00", delivered="0.0", order_date="TBD"),
        dict(order_id="-3", order_value=".5", delivered="1", order_date="2024-02-30"),
    ]
    out = conform.conform_rows(raw_of(spark, cases)).orderBy("row_number").collect()
    assert [r.order_id for r in out] == [12, 12, None, None, None, -3]
    assert [r.order_value for r in out] == [Decimal("12.35"), Decimal("-0.01"), None, None, None, Decimal("0.50")]
    assert [r.delivered for r in out] == [1, 2, None, None, 0, 1]
    assert [r.order_date for r in out] == [datetime.date(2024, 2, 29), None, None, None, None, None]


def test_every_rule_reported_once(spark):
    bad = [
        dict(order_id=None), dict(customer_id="x"), dict(order_date="TBD"), dict(product_category=None),
        dict(order_value="#VALUE!"), dict(payment_method=None), dict(delivered="0.5"),
        dict(product_category="c" * 101), dict(payment_method="m" * 51), dict(order_value="-1.00"), dict(delivered="2"),
        dict(order_id="500"), dict(order_id="500"),
    ]
    counts = {r.rule: r.violations for r in validate.constraint_violations(conform.conform_rows(raw_of(spark, bad))).collect()}
    assert len(counts) == 12
    assert all(v >= 1 for v in counts.values()), counts
    assert counts["order_id_unique"] == 1 and counts["delivered_not_null"] == 1


def test_conflicts_quarantine_all_copies(spark):
    rows = [dict(order_id="1"), dict(order_id="1"), dict(order_id="2"), dict(order_id="2", delivered="0"), dict(order_id="3", delivered="2")]
    checked = validate.checked_rows(conform.conform_rows(raw_of(spark, rows), keep_text=True))
    q = {r.row_number: r.failed_rules for r in validate.quarantine(checked).collect()}
    assert q == {4: ["order_id_conflict"], 5: ["order_id_conflict"], 6: ["delivered_in_0_1"]}
    assert sorted(r.order_id for r in validate.valid_orders(checked).collect()) == [1]


def test_load_replaces_and_reruns_identically(spark, tmp_path):
    raw = raw_of(spark, [dict(order_id="1"), dict(order_id="1"), dict(order_id="2", delivered="2")])
    name = f"orders_{uuid.uuid4().hex[:8]}"
    args = (name, str(tmp_path / "t"), name + "_q", str(tmp_path / "q"))
    first = sorted(tuple(r) for r in load.load_orders(spark, raw, *args).collect())
    second = sorted(tuple(r) for r in load.load_orders(spark, raw, *args).collect())
    assert first == second and len(first) == 1
    assert spark.table(name + "_q").count() == 1
    assert [f.dataType.simpleString() for f in spark.table(name).schema.fields] == ["bigint", "bigint", "date", "string", "decimal(10,2)", "string", "smallint"]


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_stored_rows_end_in_table_or_quarantine(spark, request, which):
    tables = request.getfixturevalue(which)
    checked = validate.checked_rows(conform.conform_rows(read_raw_rows(spark, tables), keep_text=True))
    quarantined = validate.quarantine(checked).count()
    valid_rows = checked.where("size(failed_rules) = 0")
    n_raw = duckdb.sql(f"SELECT count(*) FROM read_parquet('{table_path(tables, 'raw_order_rows')}')").fetchall()[0][0]
    assert quarantined + valid_rows.count() == n_raw
    distinct_valid = valid_rows.select("order_id", "customer_id", "order_date", "product_category", "order_value", "payment_method", "delivered").distinct().count()
    assert validate.valid_orders(checked).count() == distinct_valid


from ordersight.sources.tables import read_orders
from tests.compare import assert_same

SQL_CASES = [
    ("conform", lambda s, d: conform.conform_rows(read_raw_rows(s, d)), conform.CONFORM_ORDER_ROWS_SQL),
    ("types", lambda s, d: conform.conformed_column_types(conform.conform_rows(read_raw_rows(s, d))), conform.CONFORMED_COLUMN_TYPES_SQL),
    ("violations", lambda s, d: validate.constraint_violations(conform.conform_rows(read_raw_rows(s, d))), validate.ORDER_CONSTRAINT_VIOLATIONS_SQL),
    ("quarantine", lambda s, d: validate.quarantine(validate.checked_rows(conform.conform_rows(read_raw_rows(s, d), keep_text=True))), validate.QUARANTINE_ORDER_ROWS_SQL),
    ("report", lambda s, d: validate.quality_report(validate.checked_rows(conform.conform_rows(read_raw_rows(s, d), keep_text=True))), validate.ORDER_DATA_QUALITY_REPORT_SQL),
    ("valid", lambda s, d: validate.valid_orders(validate.checked_rows(conform.conform_rows(read_raw_rows(s, d), keep_text=True))), validate.LOAD_ORDER_TABLE_SQL),
]


@pytest.mark.parametrize("name,fn,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, which, name, fn, sql):
    tables = request.getfixturevalue(which)
    assert_same(fn(spark, tables), sql, tables)
