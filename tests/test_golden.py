"""Scored posts, timeline, exports and stats on the golden table."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F
from reelscope.operators import dashboard, derived, stats
from reelscope.operators.context import Derived
from tests.fixtures import D, golden_snapshots


def _derived(spark):
    owner_qm = spark.createDataFrame([("e1", "q1")], "employee string, qm string")
    config = spark.createDataFrame([("m1", True), ("m2", True), ("m3", False)], "model_name string, is_active boolean")
    return Derived(golden_snapshots(spark), owner_qm, config)


def test_scored_posts(spark):
    rows = {r.post_id: r for r in _derived(spark).scored.collect()}
    expected = {
        "p1": (-200.0, 1000.0, Decimal("0.80"), False, False, "a2", "m3", "art, travel"),
        "p2": (0.0, 1000.0, Decimal("1.00"), False, False, "a2", "m3", "art, travel"),
        "p3": (0.0, 1000.0, Decimal("2.50"), False, False, "a2", "m3", "art, travel"),
        "p4": (15000.0, 112500.0, Decimal("1.11"), True, True, "b", "m2", None),
        "p5": (0.0, 112500.0, Decimal("0.89"), True, True, "b", "m2", None),
        "p6": (0.0, 0.0, None, False, False, None, None, None),
    }
    assert set(rows) == set(expected)
    for post, exp in expected.items():
        r = rows[post]
        got = (r.views_gained, r.median_views, r.multiplier_score, r.is_winner, r.met_multiplier, r.curr_user,
               r.curr_model, r.curr_vert)
        assert got == exp, post


def test_timeline_gain_skips_undated_rows(spark):
    tl = {(r.post_id, r.scrape_date): r.views_gained for r in derived.views_timeline(golden_snapshots(spark)).collect()}
    assert tl[("p4", D(3, 3))] == 25000.0
    assert ("p4", D(3, 2)) not in tl


def test_winner_stats_by_model(spark):
    rows = {r.model: r for r in stats.winner_stats_model(_derived(spark).latest).collect()}
    assert (rows["m1"].total_posts, rows["m1"].winner_count) == (4, 0)
    assert (rows["m2"].total_posts, rows["m2"].winner_count, rows["m2"].winner_rate_pct) == (2, 2, Decimal("100.00"))


def test_gains_sum_to_last_minus_first(spark, sf_medium):
    from pyspark.sql import functions as F

    from reelscope import jobs

    g = jobs.views_gained(spark, sf_medium)
    per_post = g.groupBy("post_id").agg(
        F.sum("views_gained").alias("s"),
        F.max_by("views", F.struct(F.col("scrape_date").isNull(), "scrape_date", "row_key")).alias("last"),
        F.min_by("views", F.struct(F.col("scrape_date").isNull(), "scrape_date", "row_key")).alias("first"),
        F.count_if(F.col("views").isNull()).alias("nulls"),
    )
    bad = per_post.where((F.col("nulls") == 0) & (F.abs(F.col("s") - (F.col("last") - F.col("first"))) > 1e-6))
    assert bad.count() == 0


def test_facets_without_active_creators_list_every_handle(spark):
    from reelscope.operators.context import Derived as D

    d = _derived(spark)
    inactive = spark.createDataFrame([("m1", False)], "model_name string, is_active boolean")
    facets = {(r.facet, r.value) for r in dashboard.filter_options(D(d.snapshots, d.owner_qm, inactive)).collect()}
    assert {v for f, v in facets if f == "username"} == {"a", "b", "c"}
    assert not [v for f, v in facets if f == "model"]
    active = {(r.facet, r.value) for r in dashboard.filter_options(d).collect()}
    assert {v for f, v in active if f == "model"} == {"m1", "m2"}
    assert {v for f, v in active if f == "vertical"} == {"art", "travel"}
