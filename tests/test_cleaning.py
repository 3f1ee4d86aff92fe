"""Cleaning rules: documented cell cases, and every raw cell of the test
tables against the plain-Python statement of the rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelscope import jobs
from reelscope.functions import cleaning as C
from tests import brute

D = dt.date


def _eval(spark, cells, fn):
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    return [r[0] for r in df.select(fn(F.col("c"))).collect()]


DATE_CASES = [
    ("2026-03-04T10:00:00Z", D(2026, 3, 4)),
    ("03/04/2026", D(2026, 4, 3)),
    ("04/13/2026", D(2026, 4, 13)),
    ("13/4/2026 10:00", D(2026, 4, 13)),
    ("3/4/2026 10:00", None),
    ("31/02/2026", None),
    ("3/4/26", None),
    ("", None),
    (None, None),
    ("2026-2-3", D(2026, 2, 3)),
    ("2026-03-04 00:00:00", D(2026, 3, 4)),
    (" 2026-03-04", D(2026, 3, 4)),
    ("n/a", None),
    ("2026-02-30", None),
]


def test_dates(spark):
    got = _eval(spark, [c for c, _ in DATE_CASES], C.clean_date)
    assert got == [e for _, e in DATE_CASES]


@pytest.mark.parametrize(
    "profile,cells,expected",
    [
        ("history", ["1e3", "NaN", "inf", "", "1,234", "12abc", " 42 ", "-1.5", None], [1000.0, None, None, None, None, None, 42.0, -1.5, None]),
        ("daily", ["1e3", "NaN", "inf", "", "1,234", "12abc", " 42 ", "-1.5", "1.2340e+03"], [1000.0, None, None, None, 1.0, 12.0, 42.0, -1.5, 1234.0]),
    ],
)
def test_metrics(spark, profile, cells, expected):
    assert _eval(spark, cells, lambda c: C.clean_metric(c, profile)) == expected


def test_missing_views_are_zero(spark):
    assert _eval(spark, ["", None, "NaN", "7"], lambda c: C.clean_views(c, "history")) == [0.0, 0.0, 0.0, 7.0]


@pytest.mark.parametrize(
    "profile,expected",
    [("history", [2, -2, 9007199254740993, 5000001234, None, 3]), ("daily", [3, -2, 9007199254740993, 5000001234, 1, 3])],
)
def test_integers(spark, profile, expected):
    cells = ["2.7", "-2.5", "9007199254740993", "5000001234.0", "1,234", "3"]
    assert _eval(spark, cells, lambda c: C.clean_integer(c, profile)) == expected


def test_acc_no_range(spark):
    assert _eval(spark, ["40000", "-32768", "4.0"], lambda c: C.clean_smallint(c, "history")) == [None, -32768, 4]


def test_text_rules(spark):
    assert _eval(spark, ["None", "  ", " 123 ", "NONE", ""], C.clean_post_id) == [None, None, "123", None, None]
    assert _eval(spark, ["-", " - ", "Ann  ", ""], lambda c: C.clean_owner(c, "history")) == [None, None, "Ann  ", None]
    assert _eval(spark, ["-", " - ", "Ann  ", "  "], lambda c: C.clean_owner(c, "daily")) == [None, None, "Ann", None]
    assert _eval(spark, ["FALSE", "0", "", "TRUE", "1", "yes", None], C.clean_flag) == [False, False, False, True, True, True, None]


def _raw_cells(sf_dir):
    import duckdb

    from reelscope.schemas import DAILY_LAYOUT, HISTORY_LAYOUT

    con = duckdb.connect()
    out = {}
    for r in con.execute(f"SELECT * FROM '{sf_dir}/sheet_rows.parquet'").fetchdf().to_dict("records"):
        out[("sheet", r["delivery"], r["row_no"])] = ("daily", {k: r[k] for k in DAILY_LAYOUT})
    for r in con.execute(f"SELECT workbook, row_no, cells FROM '{sf_dir}/workbook_rows.parquet'").fetchall():
        cells = list(r[2])
        out[("workbook", r[0], r[1])] = (
            "history",
            {k: (cells[i] if i < len(cells) else None) for k, i in HISTORY_LAYOUT.items()},
        )
    return out


def _none(v):
    return None if v != v else v  # pandas NaN for missing text


def test_every_raw_cell_matches_plain_rules(spark, sf_medium):
    raw = _raw_cells(sf_medium)
    got = {(r.source, r.file, r.row_no): r for r in jobs._cleaned(spark, sf_medium).collect()}
    assert set(got) == set(raw)
    for key, (profile, cells) in raw.items():
        cells = {k: _none(v) for k, v in cells.items()}
        row = got[key]
        assert row.post_timestamp == brute.clean_date(cells["post_timestamp"]), (key, cells["post_timestamp"])
        assert row.scrape_date == brute.clean_date(cells["scrape_date"]), (key, cells["scrape_date"])
        for m in ("comments", "likes", "x_score", "followers"):
            assert row[m] == brute.clean_metric(cells[m], profile), (key, m, cells[m])
        views = brute.clean_metric(cells["views"], profile)
        assert row.views == (0.0 if views is None else views), (key, cells["views"])
        assert row.user_id == brute.clean_integer(cells["user_id"], profile), (key, cells["user_id"])
        assert row.acc_no == brute.clean_smallint(cells["acc_no"], profile), (key, cells["acc_no"])
        assert row.is_shared_to_feed == brute.clean_flag(cells["is_shared_to_feed"]), key
        assert row.username == brute.clean_handle(cells["username"]), key
        assert row.post_id == brute.clean_post_id(cells["post_id"]), key
        assert row.employee == brute.clean_owner(cells["employee"], profile), (key, cells["employee"])
        for t in ("post_url", "caption", "verticals", "model_stage_name", "team", "trial"):
            assert row[t] == brute.clean_text(cells[t]), (key, t)


def test_rejects_and_keys_partition_the_input(spark, sf_medium):
    cleaned = jobs._cleaned(spark, sf_medium)
    rejects = jobs.reject_incomplete(spark, sf_medium)
    keys = jobs.row_keys(spark, sf_medium)
    assert rejects.count() + keys.count() == cleaned.count()
    assert keys.join(rejects, ["source", "file", "row_no"], "inner").count() == 0
    bad = keys.where(~F.col("row_key").endswith(F.date_format("scrape_date", "yyyy-MM-dd")))
    assert bad.count() == 0


def test_last_row_wins(spark, sf_medium):
    keys = jobs.row_keys(spark, sf_medium).select("source", "row_key", "file", "row_no")
    kept = jobs.dedup_last_wins(spark, sf_medium)
    later = keys.alias("k").join(kept.alias("w"), ["source", "row_key"]).where(
        (F.col("k.file") > F.col("w.file")) | ((F.col("k.file") == F.col("w.file")) & (F.col("k.row_no") > F.col("w.row_no")))
    )
    assert later.count() == 0
    assert kept.count() == keys.select("source", "row_key").distinct().count()
