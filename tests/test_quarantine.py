"""Losses of imports, on deliveries made up for the test."""

from __future__ import annotations

import json

from reelscope import jobs
from reelscope.functions.cleaning import DAILY, HISTORY
from reelscope.operators.quarantine import batch_losses, delivery_losses, read_elements
from reelscope.schemas import PAYLOAD_COLUMNS


def _bound(spark, rows):
    names = ["name", "row_no", *PAYLOAD_COLUMNS]
    full = [tuple({"name": "f", "row_no": k, "username": "a", "scrape_date": "2026-03-01"}.get(n) if n not in r else r[n] for n in names)
            for k, r in enumerate(rows)]
    return spark.createDataFrame(full, ", ".join(f"{n} {'long' if n == 'row_no' else 'string'}" for n in names))


def test_cells_read_in_part_or_not_at_all(spark):
    rows = [{"views": "1,234", "likes": "12.5", "post_timestamp": "3/4/26"}, {"username": " ", "acc_no": "40000"},
            {"scrape_date": "n/a", "views": " "}, {"user_id": "5000001234.0", "followers": "NaN", "comments": "1e3 "}]
    common = {(0, "unreadable", "views", "1,234"), (0, "unreadable", "post_timestamp", "3/4/26"), (1, "rejected", None, None),
              (1, "unreadable", "acc_no", "40000"), (2, "rejected", None, None), (2, "unreadable", "scrape_date", "n/a"),
              (3, "unreadable", "followers", "NaN")}
    for profile in (DAILY, HISTORY):
        lost = delivery_losses(_bound(spark, rows), profile, "sheet", "name").collect()
        assert {tuple(r)[2:] for r in lost} == common and len(lost) == len(common)


def test_malformed_batches_leave_others_alone(spark):
    good = [{"row_key": "a", "views": "12", "user_id": 9007199254740993}, {"row_key": None, "views": "many"}, 7, "text",
            {"row_key": "b", "scrape_date": "01/02/2026", "likes": [1, {"x": "]"}], "followers": None, "acc_no": " "}]
    bad = ['[{"row_key": "a"}', "{'row_key': 1}", '{"row_key": "a"}', "[NaN]", "[1] more", "", "[" * 100_000]
    table = spark.createDataFrame([(0, json.dumps(good)), (99, " [ ] "), *enumerate(bad, 1)], "batch_id long, batch string")
    lost = {tuple(r) for r in batch_losses(table).collect()}
    assert lost == {("json", str(k), None, "bad_batch", None, text) for k, text in enumerate(bad, 1)} | {
        ("json", "0", k, "rejected", None, None) for k in (1, 2, 3)} | {
        ("json", "0", 1, "unreadable", "views", "many"), ("json", "0", 4, "unreadable", "scrape_date", "01/02/2026"),
        ("json", "0", 4, "unreadable", "likes", '[1, {"x": "]"}]')}


def test_values_keep_their_written_form():
    (keyed, values), = read_elements('[ {"row_key" : "k\\"", "views":1.50e2 , "likes" :"\\u0031", "views2": {}} ]')
    assert keyed and {v for v in values if v} == {"1.50e2", "1"}


def test_rejected_rows_are_those_the_imports_skip(spark, sf_small):
    lost = jobs.import_quarantine(spark, sf_small).where("problem = 'rejected' AND source != 'json'").select("source", "file", "row_no")
    skipped = jobs.reject_incomplete(spark, sf_small).select("source", "file", "row_no")
    assert sorted(map(tuple, lost.collect())) == sorted(map(tuple, skipped.collect())) != []
