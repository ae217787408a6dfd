from __future__ import annotations

import datetime
import uuid

from ordersight.sources import ingest, workbooks
from ordersight.sources.tables import ORDER_COLUMNS, WORKBOOK_FILE_SCHEMA, read_workbook_files
from tests.workbook_files import workbook_bytes

HEADER = list(ORDER_COLUMNS)
# Made-up order rows for the test.
ROWS = [
    ["1", "7", "44927", "Garden", "10.5", "Card", "1"],
    ["2", "8", "2024-02-03", "Crème & Skincare", "3", "E-Wallet", "0"],
    ["3", "7", "pending", " Audio ", "7.25", "Card", "1"],
]


def listing(spark, files):
    now = datetime.datetime(2025, 1, 1)
    return spark.createDataFrame([(p, now, len(b), b) for p, b in files], WORKBOOK_FILE_SCHEMA)


def rows_of(spark, files):
    parsed = workbooks.parse_workbooks(listing(spark, files))
    return sorted(tuple(r) for r in workbooks.workbook_rows(parsed).collect()), workbooks.unreadable_files(parsed).collect()


def test_first_sheet_by_header_name(spark):
    shuffled = ["delivered", "order_value", "order_id", "order_date", "customer_id", "payment_method", "product_category", "notes"]
    body = [[r[HEADER.index(h)] if h in HEADER else "x" for h in shuffled] for r in ROWS]
    data = workbook_bytes(shuffled, body, orders_part="sheet2.xml", inline=("payment_method",), numeric=("order_id", "delivered"), skip={(1, "order_value")})
    got, bad = rows_of(spark, [("a.xlsx", data)])
    assert bad == []
    assert got[0] == ("a.xlsx", 2, "1", "7", "44927", "Garden", "10.5", "Card", "1")
    assert got[1][6] is None and got[1][5] == "Crème & Skincare"
    assert got[2][4] == "pending" and got[2][5] == " Audio "


def test_date_serial_becomes_iso_date(spark):
    data = workbook_bytes(HEADER, ROWS)
    got, _ = rows_of(spark, [("b.xlsx", data)])
    assert got[0][4] == "44927"
    numeric = workbook_bytes(HEADER, [ROWS[0]], numeric=("order_date",))
    got, _ = rows_of(spark, [("c.xlsx", numeric)])
    assert got[0][4] == "2023-01-01"


def test_broken_file_gives_no_rows_and_is_listed(spark):
    good = workbook_bytes(HEADER, ROWS)
    got, bad = rows_of(spark, [("good.xlsx", good), ("cut.xlsx", good[: len(good) // 2])])
    assert {r[0] for r in got} == {"good.xlsx"}
    assert [r.path for r in bad] == ["cut.xlsx"]


def test_round_trip_many_rows(spark):
    body = [[str(i), str(i % 13), "2024-01-0%d" % (1 + i % 9), f"Cat {i % 5}", f"{i}.25", "Card", str(i % 2)] for i in range(1, 2001)]
    got, _ = rows_of(spark, [("big.xlsx", workbook_bytes(HEADER, body))])
    assert sorted([list(r[2:]) for r in got]) == sorted(body)
    assert sorted(int(r[2]) for r in got) == list(range(1, 2001))


def test_reexported_order_with_changed_flag_is_quarantined_everywhere(spark, tmp_path):
    first = workbook_bytes(HEADER, [["1", "7", "2024-01-01", "Garden", "10.00", "Card", "0"], ["2", "7", "2024-01-01", "Garden", "5.00", "Card", "1"]], numeric=("order_id",))
    again = workbook_bytes(HEADER, [["1", "7", "2024-01-01", "Garden", "10.00", "Card", "1"], ["2", "7", "2024-01-01", "Garden", "5.00", "Card", "1"]])
    name = f"wb_{uuid.uuid4().hex[:8]}"
    out = ingest.ingest_workbooks(spark, listing(spark, [("f1.xlsx", first), ("f2.xlsx", again), ("bad.xlsx", b"junk")]), name, str(tmp_path / name))
    assert [r.order_id for r in out.collect()] == [2]
    q = spark.table(f"{name}_quarantine").collect()
    assert sorted(r.source_file for r in q) == ["f1.xlsx", "f2.xlsx"] and all(r.failed_rules == ["order_id_conflict"] for r in q)
    assert [r.path for r in spark.table(f"{name}_unreadable").collect()] == ["bad.xlsx"]


def test_stored_workbooks_parse(spark, sf_dir):
    parsed = workbooks.parse_workbooks(read_workbook_files(spark, sf_dir))
    rows = workbooks.workbook_rows(parsed)
    assert rows.count() > 0
    assert rows.groupBy("source_file", "row_number").count().where("count > 1").count() == 0
    assert workbooks.unreadable_files(parsed).count() >= 1


def test_stream_ingest_equals_batch_and_resumes(spark, tmp_path):
    import os
    import time

    from ordersight.streaming import ingest as SI

    def wb(rows):
        return workbook_bytes(HEADER, rows)

    # Made-up exports: order 1 lands again later with a changed flag.
    files = [
        ("e1.xlsx", wb([["1", "7", "2024-01-01", "Garden", "10.00", "Card", "0"], ["2", "7", "2024-01-02", "Audio", "5.00", "Card", "1"]])),
        ("e2.xlsx", wb([["3", "8", "2024-01-03", "Garden", "1.00", "Card", "1"]])),
        ("e3.xlsx", b"not a workbook"),
        ("e4.xlsx", wb([["1", "7", "2024-01-01", "Garden", "10.00", "Card", "1"], ["4", "9", "2024-01-04", "Garden", "2.00", "UPI", "2"]])),
    ]
    landing = tmp_path / "landing"
    landing.mkdir()
    name = f"ws_{uuid.uuid4().hex[:8]}"
    loc, state = str(tmp_path / name), str(tmp_path / "state")
    for i, (fname, data) in enumerate(files[:2]):
        (landing / fname).write_bytes(data)
        os.utime(landing / fname, (1_700_000_000 + i, 1_700_000_000 + i))
    first = SI.keep_order_table(SI.workbook_stream(spark, str(landing), max_files_per_trigger=1), name, loc, state)
    assert sorted(r.order_id for r in first.collect()) == [1, 2, 3]
    for i, (fname, data) in enumerate(files[2:]):
        (landing / fname).write_bytes(data)
        os.utime(landing / fname, (1_700_000_100 + i, 1_700_000_100 + i))
    final = SI.keep_order_table(SI.workbook_stream(spark, str(landing), max_files_per_trigger=1), name, loc, state)
    assert sorted(r.order_id for r in final.collect()) == [2, 3]
    batch_name = f"wbb_{uuid.uuid4().hex[:8]}"
    batch = ingest.ingest_workbooks(spark, listing(spark, [(str(landing / f), d) for f, d in files]), batch_name, str(tmp_path / batch_name))
    assert sorted(tuple(r) for r in final.collect()) == sorted(tuple(r) for r in batch.collect())
    q = sorted((os.path.basename(r.source_file), r.row_number, tuple(r.failed_rules)) for r in spark.table(f"{name}_quarantine").collect())
    assert q == [("e1.xlsx", 2, ("order_id_conflict",)), ("e4.xlsx", 2, ("order_id_conflict",)), ("e4.xlsx", 3, ("delivered_in_0_1",))]
    assert [os.path.basename(r.path) for r in spark.table(f"{name}_unreadable").collect()] == ["e3.xlsx"]
    assert SI.landed_file_count(spark, loc).first().files == 4
    rerun = SI.keep_order_table(SI.workbook_stream(spark, str(landing)), name, loc, state)
    assert sorted(tuple(r) for r in rerun.collect()) == sorted(tuple(r) for r in batch.collect())


def test_catching_up_rebuilds_the_table_a_few_times(spark, tmp_path, monkeypatch):
    from ordersight.sources import load
    from ordersight.streaming import ingest as SI

    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(9):  # made-up exports of one order each
        (landing / f"e{i}.xlsx").write_bytes(workbook_bytes(HEADER, [[str(i), "7", "2024-01-01", "Garden", "10.00", "Card", "0"]]))
    rebuilds, load_orders = [], load.load_orders
    monkeypatch.setattr(load, "load_orders", lambda *args: rebuilds.append(1) or load_orders(*args))
    name = f"ws_{uuid.uuid4().hex[:8]}"

    def orders():
        table = SI.keep_order_table(SI.workbook_stream(spark, str(landing), max_files_per_trigger=1), name, str(tmp_path / name), str(tmp_path / "state"))
        return sorted(r.order_id for r in table.collect())

    assert orders() == list(range(9))
    assert len(rebuilds) == 5  # after one, two, four and eight batches, and at the end
    assert orders() == list(range(9)) and len(rebuilds) == 5
