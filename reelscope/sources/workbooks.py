"""Read a folder of .xlsx workbooks: one row of cell texts per data row of the
first sheet.

Files are loaded with the ``binaryFile`` source and parsed in the tasks that
load them, so no content is shuffled.  The source deals files out by size: a
workbook as large as ``spark.sql.files.maxPartitionBytes`` has a task of its own
(a zip archive cannot be split), and smaller ones share one up to that size.
The sheet is read as a stream that forgets each row, so memory is bounded by the
file, its shared strings and one output batch, however many rows it has.
Cached cell values are read: shared and inline strings, numbers, booleans,
formula results and date serials (rendered ``yyyy-mm-dd hh:mm:ss``).  Row 1
is the header; data rows start at row 2.  Missing cells inside a row read as
empty text; cells after the row's last stored cell are absent.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from itertools import islice
from typing import IO
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

OUTPUT_SCHEMA = "workbook string, row_no long, cells array<string>"
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_M = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# Built-in number formats that display dates or times.
_BUILTIN_DATE_FORMATS = set(range(14, 23)) | {45, 46, 47}
_ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)
BATCH_ROWS = 5_000


def _unescape(s: str) -> str:
    return _ESCAPE.sub(lambda m: chr(int(m.group(1), 16)), s)


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{_M}t"))


def _first_sheet(zf: zipfile.ZipFile) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    if sheet is None:
        raise ValueError("workbook has no sheet")
    rid = sheet.get(_REL)
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("first sheet not found")


def _elements(xml: IO[bytes], name: str) -> Iterator[ET.Element]:
    """Every ``name`` element in turn; each is dropped from the tree once the next one is asked for."""
    open_elements: list[ET.Element] = []
    for event, el in ET.iterparse(xml, events=("start", "end")):
        if event == "start":
            open_elements.append(el)
            continue
        open_elements.pop()
        if el.tag == f"{_M}{name}":
            yield el
            open_elements[-1].clear()


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    with zf.open("xl/sharedStrings.xml") as xml:
        return [_unescape(_text(si)) for si in _elements(xml, "si")]


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ET.fromstring(zf.read("xl/styles.xml"))
    custom = {}
    for nf in root.findall("m:numFmts/m:numFmt", _NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", nf.get("formatCode", "")).lower()
        custom[int(nf.get("numFmtId"))] = bool(re.search(r"[dmyhs]", code))
    out = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", _NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _BUILTIN_DATE_FORMATS or custom.get(fid, False):
            out.add(i)
    return out


def _column(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _number_text(v: str) -> str:
    try:
        x = float(v)
    except ValueError:
        return v
    if v.lstrip("+-").isdigit():
        return v
    return repr(x)


def _cell_text(c, shared: list[str], dates: set[int]) -> str:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        is_el = c.find(f"{_M}is")
        return _unescape(_text(is_el)) if is_el is not None else ""
    v = c.find(f"{_M}v")
    raw = v.text if v is not None and v.text is not None else ""
    if kind == "s":
        return shared[int(raw)] if raw else ""
    if kind == "b":
        return "TRUE" if raw == "1" else "FALSE"
    if kind in ("str", "e"):
        return _unescape(raw)
    if raw and int(c.get("s", "0")) in dates:
        try:
            return str(_EXCEL_EPOCH + dt.timedelta(days=float(raw)))[:19]
        except (ValueError, OverflowError):
            return raw
    return _number_text(raw) if raw else ""


def parse_workbook(name: str, content: bytes) -> Iterator[tuple[str, int, list[str]]]:
    """(workbook, row_no, cells) for every data row of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared, dates = _shared_strings(zf), _date_styles(zf)
        with zf.open(_first_sheet(zf)) as sheet:
            for el in _elements(sheet, "row"):
                row_no = int(el.get("r"))
                if row_no >= 2:
                    cells: dict[int, str] = {}
                    for pos, c in enumerate(el.findall(f"{_M}c")):
                        ref = c.get("r")
                        cells[_column(ref) if ref else pos] = _cell_text(c, shared, dates)
                    if cells:
                        width = max(cells) + 1
                        yield name, row_no, [cells.get(i, "") for i in range(width)]


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("workbook", pa.string()), ("row_no", pa.int64()), ("cells", pa.list_(pa.string()))])
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):  # one file's content is copied at a time
            rows = parse_workbook(path.as_py().rsplit("/", 1)[-1], content.as_py())
            while part := list(islice(rows, BATCH_ROWS)):
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def read_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Every data row of the first sheet of every workbook in ``folder``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return files.select("path", "content").mapInArrow(_parse_files, OUTPUT_SCHEMA)
