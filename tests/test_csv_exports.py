"""Daily exports read from CSV files (the rows are made up for the test)."""

from __future__ import annotations

import csv
import os

from reelscope.operators.cleaning import clean_sheet_rows
from reelscope.schemas import DAILY_CELLS
from reelscope.sources.csv_exports import read_daily_exports


def _row(post_id: str, caption: str, day: str) -> list[str]:
    cells = {name: "" for name in DAILY_CELLS}
    cells.update(post_id=post_id, caption=caption, scrape_date=day, username=" someone", views="1,234", is_shared_to_feed="FALSE")
    return [cells[n] for n in DAILY_CELLS]


def test_csv_exports_keep_rows_and_line_numbers(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "exports")
    os.makedirs(folder)
    files = {
        "daily_export_2026-03-19_s00.csv": [
            _row("111", 'two\nlines, "quoted"', "19/03/2026"),
            _row("None", "plain", "2026-03-19"),
        ],
        "daily_export_2026-03-20_s00.csv": [_row(" 222 ", "", "03/20/2026")[:20] + [""] + _row("", "", "")[21:]],
    }
    for name, rows in files.items():
        with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as fh:
            w = csv.writer(fh)
            w.writerow(DAILY_CELLS)
            w.writerows(rows)
    raw = read_daily_exports(spark, folder)
    got = {(r.delivery, r.row_no): r for r in raw.collect()}
    assert set(got) == {
        ("daily_export_2026-03-19_s00.csv", 2),
        ("daily_export_2026-03-19_s00.csv", 3),
        ("daily_export_2026-03-20_s00.csv", 2),
    }
    assert got[("daily_export_2026-03-19_s00.csv", 2)].caption == 'two\nlines, "quoted"'
    cleaned = {(r.file, r.row_no): r for r in clean_sheet_rows(raw).collect()}
    first = cleaned[("daily_export_2026-03-19_s00.csv", 2)]
    assert (first.post_id, first.username, first.views, first.is_shared_to_feed) == ("111", "someone", 1.0, False)
    assert cleaned[("daily_export_2026-03-19_s00.csv", 3)].post_id is None
    assert cleaned[("daily_export_2026-03-20_s00.csv", 2)].post_id == "222"
    assert str(cleaned[("daily_export_2026-03-20_s00.csv", 2)].scrape_date) == "2026-03-20"
    assert cleaned[("daily_export_2026-03-20_s00.csv", 2)].is_shared_to_feed is False
    assert cleaned[("daily_export_2026-03-20_s00.csv", 2)].caption is None
