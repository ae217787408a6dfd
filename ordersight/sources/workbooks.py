"""Reading the first sheet of exported order workbooks (.xlsx) as text rows.

Spark has no spreadsheet source, so one small Python step per file opens the
zip container, finds the sheet listed first in the workbook (whichever part
stores it), and walks its rows, resolving shared and inline strings and
matching columns by their header name.  It runs inside ``mapInArrow`` over a
binary file listing, so files are read in parallel, one file per task slice,
and nothing passes through Spark's driver.  Everything after that, turning date
serials into dates and splitting off unreadable files, is Spark expressions.

A file that is not a valid workbook yields no rows, only a record naming it.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersight.sources.tables import ORDER_COLUMNS

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Day serials count from this date in spreadsheet files.
SERIAL_EPOCH = "1899-12-30"
# Serial of 9999-12-31, the last date a sheet can hold.
LAST_SERIAL = 2_958_465

PARSED_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("row_number", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in ORDER_COLUMNS]
    + [T.StructField("_date_is_number", T.BooleanType()), T.StructField("_error", T.StringType())]
)
_ARROW_SCHEMA = pa.schema(
    [pa.field("source_file", pa.string()), pa.field("row_number", pa.int32())]
    + [pa.field(c, pa.string()) for c in ORDER_COLUMNS]
    + [pa.field("_date_is_number", pa.bool_()), pa.field("_error", pa.string())]
)


def _text_of(node) -> str:
    """Text of a string item: a plain ``<t>`` or rich-text runs, phonetic hints left out."""
    parts = []
    for child in node:
        if child.tag == f"{_MAIN}t":
            parts.append(child.text or "")
        elif child.tag == f"{_MAIN}r":
            t = child.find(f"{_MAIN}t")
            if t is not None:
                parts.append(t.text or "")
    return "".join(parts)


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n


def _first_sheet_part(z: zipfile.ZipFile) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    first = book.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rel_id = first.get(f"{_DOC_REL}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("first sheet has no part")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.iter(f"{_MAIN}si")]


def sheet_rows(path: str, content: bytes) -> list[tuple]:
    """All data rows of a workbook's first sheet as (row number, 7 texts, date-is-number).

    Raises if the file is not a readable workbook, so a broken file never
    yields part of its rows.
    """
    z = zipfile.ZipFile(io.BytesIO(content))
    part = _first_sheet_part(z)
    shared = _shared_strings(z)
    positions: dict[int, int] = {}
    out = []
    with z.open(part) as stream:
        row_no = 0
        for _, elem in ET.iterparse(stream, events=("end",)):
            if elem.tag != f"{_MAIN}row":
                continue
            row_no = int(elem.get("r")) if elem.get("r") else row_no + 1
            cells: dict[int, tuple[str | None, bool]] = {}
            col = 0
            for c in elem.iter(f"{_MAIN}c"):
                ref = c.get("r")
                col = _column_index(ref) if ref else col + 1
                kind = c.get("t")
                if kind == "s":
                    v = c.find(f"{_MAIN}v")
                    text = shared[int(v.text)] if v is not None and v.text is not None else None
                elif kind == "inlineStr":
                    node = c.find(f"{_MAIN}is")
                    text = _text_of(node) if node is not None else None
                else:
                    v = c.find(f"{_MAIN}v")
                    text = v.text if v is not None else None
                cells[col] = (text, kind in (None, "n"))
            elem.clear()
            if row_no == 1:
                names = {text.strip(): i for i, (text, _) in cells.items() if text is not None}
                positions = {j: names[name] for j, name in enumerate(ORDER_COLUMNS) if name in names}
                continue
            values = [cells.get(positions[j], (None, False)) if j in positions else (None, False) for j in range(len(ORDER_COLUMNS))]
            date_idx = ORDER_COLUMNS.index("order_date")
            out.append((row_no, [v[0] for v in values], values[date_idx][1] and values[date_idx][0] is not None))
    return out


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            path, content = path.as_py(), content.as_py()
            cols: dict[str, list] = {f.name: [] for f in _ARROW_SCHEMA}
            try:
                rows = sheet_rows(path, content)
                error = None
            except Exception as exc:  # any failure means the file is not a readable workbook
                rows, error = [], f"{type(exc).__name__}: {exc}"
            if error is not None:
                cols["source_file"].append(path)
                cols["row_number"].append(None)
                for c in ORDER_COLUMNS:
                    cols[c].append(None)
                cols["_date_is_number"].append(None)
                cols["_error"].append(error)
            for row_no, texts, date_is_number in rows:
                cols["source_file"].append(path)
                cols["row_number"].append(row_no)
                for c, t in zip(ORDER_COLUMNS, texts):
                    cols[c].append(t)
                cols["_date_is_number"].append(date_is_number)
                cols["_error"].append(None)
            yield pa.RecordBatch.from_pydict(cols, schema=_ARROW_SCHEMA)


def parse_workbooks(files: DataFrame, partitions: int | None = None) -> DataFrame:
    """Parsed first-sheet rows of every file in a binary listing (``path``, ``content``).

    The listing is spread by path over ``partitions`` tasks (default: the
    cluster's parallelism) so files parse in parallel even when the listing
    itself arrives in a few large splits.
    """
    n = partitions or files.sparkSession.sparkContext.defaultParallelism
    return files.select("path", "content").repartition(n, "path").mapInArrow(_parse_batches, PARSED_SCHEMA)


def workbook_rows(parsed: DataFrame) -> DataFrame:
    """One text row per sheet row of the readable files; date serials given as ``YYYY-MM-DD``.

    A number too large or small for a date stays as the cell has it.
    """
    serial = F.col("order_date").try_cast("double")
    serial_day = F.date_add(F.lit(SERIAL_EPOCH).cast("date"), F.floor(F.when(serial.between(0, LAST_SERIAL), serial)).cast("int"))
    order_date = F.when(F.col("_date_is_number") & serial.between(0, LAST_SERIAL), F.date_format(serial_day, "yyyy-MM-dd")).otherwise(F.col("order_date"))
    cols = [F.col("source_file"), F.col("row_number")] + [order_date.alias(c) if c == "order_date" else F.col(c) for c in ORDER_COLUMNS]
    return parsed.where(F.col("_error").isNull()).select(*cols)


def unreadable_files(parsed: DataFrame) -> DataFrame:
    """Files that are not valid workbooks, with the reason."""
    return parsed.where(F.col("_error").isNotNull()).select(F.col("source_file").alias("path"), F.col("_error").alias("error"))
