"""Physical plans: built-in expressions only, pruned scans, pushed filters."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from reelscope import jobs

READ_ONLY = [
    "post_latest", "account_median", "account_current", "vertical_current", "views_timeline", "scored_posts",
    "dashboard_top_reels", "dashboard_winner_stats", "dashboard_winner_count", "winner_stats_model",
    "winner_stats_account", "vertical_winner_stats", "clean_dates", "row_keys", "dedup_last_wins",
    "model_reassignments", "post_growth_curve", "constraint_audit", "ingest_json_batches", "daily_gain_by_model",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_in_plan(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert not [n for n in PYTHON_NODES if n in plan]


def _snapshot_scans(plan: str) -> list[str]:
    return re.findall(r"Location: [^\n]*snapshots\.parquet[^\n]*\n(?:[^\n]*\n)*?ReadSchema: ([^\n]*)", plan)


def test_winner_stats_scan_is_pruned(spark, sf_small):
    scans = _snapshot_scans(_plan(jobs.winner_stats_model(spark, sf_small)))
    assert scans
    for schema in scans:
        assert "caption" not in schema and "tracking_link" not in schema


def test_top_reels_never_reads_captions(spark, sf_small):
    scans = _snapshot_scans(_plan(jobs.dashboard_top_reels(spark, sf_small)))
    assert scans and all("caption" not in s for s in scans)


def test_timeline_null_filters_reach_the_scan(spark, sf_small):
    plan = _plan(jobs.views_timeline(spark, sf_small))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("IsNotNull(post_timestamp)" in p and "IsNotNull(post_id)" in p for p in pushed)
