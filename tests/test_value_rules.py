"""Value rules whose expected results are written out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelscope.functions.cleaning import DAILY, clean_integer
from reelscope.operators import entities, reports
from reelscope.sources.workbooks import _number_text
from tests.fixtures import D, golden_snapshots


def test_daily_integers_round_half_up(spark):
    cells = {"5000000000000001.0": 5000000000000001, "2.5": 3, "-2.5": -2, "2.49": 2, "0.49999999999999994": 0}
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    assert {r.c: r.n for r in df.select("c", clean_integer(F.col("c"), DAILY).alias("n")).collect()} == cells


def test_long_workbook_ids_keep_their_digits():
    assert _number_text("9007199254740993") == "9007199254740993"


def test_entities_keep_every_key(spark):
    snaps = golden_snapshots(spark)
    posts = {r.post_id: r for r in entities.entity_posts(snaps).collect()}
    assert len(posts) == 6 and posts["p1"].verticals == "art" and posts["p4"].post_timestamp == D(2, 28)
    owners = spark.createDataFrame([("e1", "q1")], "employee string, qm string")
    accounts = {r.username: r for r in entities.entity_accounts(snaps, owners).collect()}
    assert set(accounts) == {"a", "a2", "b", "c"} and accounts["a2"].stage_name == "m3" and accounts["b"].qm == "q1"
    assert {r.stage_name for r in entities.entity_models(snaps).collect()} == {"m1", "m2", "m3"}
    nameless = snaps.withColumn("username", F.lit(None).cast("string")).withColumn("user_id", F.lit(None).cast("long"))
    assert entities.normalize_entities(nameless).snapshots.count() == snaps.count()


def test_velocity_outliers(spark):
    # Three posts of one handle gain 10, 20 and 60 views a day; a later jump must not count.
    rows = [(p, "h", D(3, 1), D(3, d), v, f"{p}-{d}") for p, d, v in
            [("x", 1, 0.0), ("x", 3, 20.0), ("y", 1, 0.0), ("y", 2, 20.0), ("z", 1, 0.0), ("z", 5, 240.0), ("x", 20, 9e6)]]
    timeline = spark.createDataFrame(rows, "post_id string, username string, post_date date, scrape_date date, views double, row_key string")
    got = reports.post_velocity_outliers(timeline).collect()
    assert [(r.post_id, r.daily_gain, r.typical_gain, r.gain_ratio, r.is_winner) for r in got] == [("z", 60.0, 20.0, 3.0, False)]
