"""The workbook reader on a hand-built file (all cell values are made up)."""

from __future__ import annotations

import io
import os
import tracemalloc
import zipfile

from reelscope.sources.workbooks import parse_workbook, read_workbooks

M = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
R = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"
DOC = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _write(path: str) -> None:
    sheet = (
        f"<worksheet {M}><sheetData>"
        '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
        '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="C2"><v>42</v></c>'
        '<c r="D2" s="1"><v>46084</v></c><c r="E2" t="b"><v>0</v></c>'
        '<c r="F2" t="str"><f>A2</f><v>x_x000D_y</v></c></row>'
        '<row r="4"><c r="A4" t="inlineStr"><is><t>inline, "quoted"</t></is></c><c r="B4"><v>1039.5</v></c></row>'
        "</sheetData></worksheet>"
    )
    styles = (
        f'<styleSheet {M}><numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy-mm-dd"/></numFmts>'
        '<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="164"/></cellXfs></styleSheet>'
    )
    shared = f'<sst {M}><si><t>header</t></si><si><r><t>rich </t></r><r><t>text</t></r></si></sst>'
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {M} {R}><sheets><sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>')
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="{PKG}"><Relationship Id="rId7" Type="{DOC}/worksheet" Target="worksheets/data.xml"/></Relationships>',
        )
        zf.writestr("xl/worksheets/data.xml", sheet)
        zf.writestr("xl/styles.xml", styles)
        zf.writestr("xl/sharedStrings.xml", shared)


def test_reader_cell_kinds(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "books")
    os.makedirs(folder)
    _write(os.path.join(folder, "history_a.xlsx"))
    rows = sorted(read_workbooks(spark, folder).collect(), key=lambda r: r.row_no)
    assert [(r.workbook, r.row_no) for r in rows] == [("history_a.xlsx", 2), ("history_a.xlsx", 4)]
    assert rows[0].cells == ["rich text", "", "42", "2026-03-03 00:00:00", "FALSE", "x\ry"]
    assert rows[1].cells == ['inline, "quoted"', "1039.5"]


def _sheet_only(rows: int) -> bytes:
    """A workbook of one long sheet with inline text."""
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {M} {R}><sheets><sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>')
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="{PKG}"><Relationship Id="rId7" Type="{DOC}/worksheet" Target="worksheets/data.xml"/></Relationships>',
        )
        cells = "".join(f'<row r="{k}"><c r="A{k}" t="inlineStr"><is><t>text {k}</t></is></c></row>' for k in range(1, rows + 1))
        zf.writestr("xl/worksheets/data.xml", f"<worksheet {M}><sheetData>{cells}</sheetData></worksheet>")
    return packed.getvalue()


def test_memory_does_not_grow_with_the_sheet():
    peaks = []
    for rows in (2_000, 40_000):
        content = _sheet_only(rows)
        tracemalloc.start()
        assert sum(1 for _ in parse_workbook("w.xlsx", content)) == rows - 1
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    # The packed file itself is held once.
    assert peaks[1] < peaks[0] + len(content) + 200_000
