"""Bind raw delivery rows to the 22 payload fields, still as text.

History workbooks arrive as an array of 30 positional cells (trailing empty
cells may be absent); daily sheet exports as 25 named text columns.  Both
bindings are plain projections, so they fuse into the scan's code-generated
stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.schemas import DAILY_LAYOUT, HISTORY_LAYOUT, PAYLOAD_COLUMNS


def bind_history(workbook_rows: DataFrame, cells_col: str = "cells") -> DataFrame:
    """workbook, row_no and the 22 text fields; positions past the array's end are NULL."""
    cells = F.col(cells_col)
    return workbook_rows.select(
        "workbook",
        "row_no",
        *[F.get(cells, HISTORY_LAYOUT[name]).alias(name) for name in PAYLOAD_COLUMNS],
    )


def bind_daily(sheet_rows: DataFrame) -> DataFrame:
    """delivery, row_no and the 22 text fields; the three ignored cells are dropped."""
    return sheet_rows.select("delivery", "row_no", *PAYLOAD_COLUMNS)
