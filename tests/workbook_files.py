"""Build small .xlsx files for tests: the order rows here are made up for the test."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def workbook_bytes(header, rows, *, orders_part="sheet1.xml", inline=(), numeric=(), skip=()):
    """An xlsx whose first sheet holds ``header`` and ``rows``; a second sheet holds notes.

    ``numeric`` names columns written as number cells, ``inline`` columns written
    as inline strings, and ``skip`` holds (row index, column name) cells left out.
    """
    shared: list[str] = []

    def sidx(text):
        if text not in shared:
            shared.append(text)
        return shared.index(text)

    def cell(ref, value, name):
        if name in numeric:
            return f'<c r="{ref}"><v>{value}</v></c>'
        if name in inline:
            return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return f'<c r="{ref}" t="s"><v>{sidx(value)}</v></c>'

    lines = ['<row r="1">' + "".join(f'<c r="{_col(j)}1" t="s"><v>{sidx(h)}</v></c>' for j, h in enumerate(header)) + "</row>"]
    for i, row in enumerate(rows):
        r = i + 2
        cells = [cell(f"{_col(j)}{r}", row[j], header[j]) for j in range(len(header)) if (i, header[j]) not in skip and row[j] is not None]
        lines.append(f'<row r="{r}">' + "".join(cells) + "</row>")
    orders_xml = f'<?xml version="1.0" encoding="UTF-8"?><worksheet {NS}><sheetData>{"".join(lines)}</sheetData></worksheet>'
    notes_xml = f'<?xml version="1.0" encoding="UTF-8"?><worksheet {NS}><sheetData><row r="1"><c r="A1" t="s"><v>{sidx("Exported notes")}</v></c></row></sheetData></worksheet>'
    notes_part = "sheet2.xml" if orders_part == "sheet1.xml" else "sheet1.xml"
    sst = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<?xml version="1.0"?><workbook {NS} {RNS}><sheets><sheet name="Orders" sheetId="1" r:id="rId1"/><sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId1" Type="worksheet" Target="worksheets/{orders_part}"/>'
            f'<Relationship Id="rId2" Type="worksheet" Target="worksheets/{notes_part}"/></Relationships>',
        )
        z.writestr(f"xl/worksheets/{orders_part}", orders_xml)
        z.writestr(f"xl/worksheets/{notes_part}", notes_xml)
        z.writestr("xl/sharedStrings.xml", f'<?xml version="1.0"?><sst {NS}>{sst}</sst>')
    return buf.getvalue()
