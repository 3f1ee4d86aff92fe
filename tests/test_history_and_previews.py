"""Outlier history, filled daily views, remakes and load previews on small made-up rows and against the real load."""

from __future__ import annotations

import datetime as dt

import pytest
from reelscope.operators.daily_views import daily_views_filled
from reelscope.operators.outlier_history import latest_spans, medians_over_time, outlier_history
from reelscope.schemas import SNAPSHOT_SCHEMA
from reelscope.sources.tables import read_table
from tests.fixtures import D


def snapshots(spark, rows: list[dict]):
    """A snapshot table with the given values; other columns are null."""
    full = [{"id": str(k), "row_key": f"{r.get('post_id')}__{r.get('scrape_date')}"} | r for k, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(f.name) for f in SNAPSHOT_SCHEMA.fields) for r in full], SNAPSHOT_SCHEMA)


def row(post: str | None, day: dt.date | None, views: float | None, user: str | None = "a", **more) -> dict:
    return {"post_id": post, "scrape_date": day, "views": views, "username": user} | more


def test_a_post_becomes_an_outlier_when_others_move_the_median(spark):
    table = snapshots(spark, [
        row("p", D(3, 1), 250.0), row("q", D(3, 1), 250.0), row("r", D(3, 1), 250.0),
        row("q", D(3, 4), 90.0), row("r", D(3, 6), 100.0), row("p", D(3, 8), 150.0), row("x", None, 9e9)])
    assert [tuple(r) for r in outlier_history(table).collect()] == [("p", D(3, 6), "a", 250.0, 100.0, False, False)]


def test_outliers_under_another_handle_and_without_one(spark):
    table = snapshots(spark, [
        row("p", D(3, 1), 2e5, "a"), row("p", D(3, 2), 2e5, None), row("q", D(3, 1), 3e5, None), row("r", D(3, 1), None, "b")])
    assert [tuple(r) for r in outlier_history(table).collect()] == [("p", D(3, 1), "a", 2e5, 2e5, True, False)]
    assert outlier_history(table.limit(0)).collect() == []


def test_medians_of_large_handles_are_split_without_a_difference(spark, sf_medium):
    spans = latest_spans(read_table(spark, sf_medium, "snapshots"))
    whole, split = (sorted(tuple(r) for r in medians_over_time(spans, most).collect()) for most in (10**9, 20))
    assert whole and whole == split


def test_gaps_are_filled_evenly(spark):
    table = snapshots(spark, [
        row("p", D(3, 1), 10.0), row("p", D(3, 4), 40.0), row("p", D(3, 5), 20.0), row("p", D(3, 7), 20.0),
        row("p", D(3, 7), 99.0, row_key="a"), row("p", D(3, 9), None), row(None, D(3, 9), 1.0), row("q", None, 1.0)])
    days = sorted(tuple(r)[1:] for r in daily_views_filled(table).collect())
    assert days == [
        (D(3, 1), 10.0, 0.0, True), (D(3, 2), 20.0, 10.0, False), (D(3, 3), 30.0, 10.0, False), (D(3, 4), 40.0, 10.0, True),
        (D(3, 5), 20.0, -20.0, True), (D(3, 6), 20.0, 0.0, False), (D(3, 7), 20.0, 0.0, True)]


def test_gains_sum_to_last_minus_first(spark, sf_medium):
    filled = daily_views_filled(read_table(spark, sf_medium, "snapshots"))
    filled.createOrReplaceTempView("filled")
    off = spark.sql("""SELECT post_id FROM filled GROUP BY post_id
        HAVING abs(sum(views_gained) - (max_by(views, day) - min_by(views, day))) > 1e-6 OR count(*) != date_diff(max(day), min(day)) + 1""")
    assert off.count() == 0 and filled.count() > 0
