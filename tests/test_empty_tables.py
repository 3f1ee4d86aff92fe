"""Jobs that fix dates or fit models from the data have a defined result on an empty snapshot table."""

from __future__ import annotations

import datetime as dt

from reelscope.operators import forecast
from reelscope.operators.context import Derived
from reelscope.operators.dashboard import kpi_period_change
from reelscope.schemas import SNAPSHOT_SCHEMA
from tests.fixtures import golden_snapshots


def test_key_figures_of_nothing_are_zero(spark):
    owners = spark.createDataFrame([], "employee string, qm string")
    found = kpi_period_change(Derived(spark.createDataFrame([], SNAPSHOT_SCHEMA), owners)).collect()
    assert [tuple(r) for r in found] == [
        ("posts", 0.0, 0.0, None), ("winners", 0.0, 0.0, None), ("winner_rate_pct", None, None, None), ("total_views", 0.0, 0.0, None)]


def test_forecast_without_posts_to_learn_from(spark):
    day = dt.date(2026, 1, 1)
    for table, posts in ((spark.createDataFrame([], SNAPSHOT_SCHEMA), 0), (golden_snapshots(spark), 6)):
        d = Derived(table)
        found = forecast.winner_forecast(d.snapshots, d.latest, day, day, dt.date(2026, 3, 31)).collect()
        assert len(found) == posts and all(r.p_winner is None for r in found)
