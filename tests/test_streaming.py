"""Streaming jobs over a small landing folder equal their batch counterparts,
across a restart and a replayed file."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

from pyspark.sql import functions as F

from reelscope.operators import derived
from reelscope.plans.refresh import refresh_derived
from reelscope.plans.store import TableStore
from reelscope.sources.tables import read_table, table_path
from tests.compare import rows_of

T0 = dt.datetime(2026, 4, 1, 8, 0)


def _deliveries(spark, sf_small, scratch_dir, n=3):
    sheet = read_table(spark, sf_small, "sheet_rows")
    names = sorted(r.delivery for r in sheet.select("delivery").distinct().collect())[:n]
    files = []
    for i, name in enumerate(names):
        out = os.path.join(scratch_dir, "split", str(i))
        sheet.where(F.col("delivery") == name).coalesce(1).write.parquet(out)
        files.append(glob.glob(os.path.join(out, "*.parquet"))[0])
    return sheet.where(F.col("delivery").isin(names)), files


def _land(files, landing, start):
    os.makedirs(landing, exist_ok=True)
    for i, f in enumerate(files, start):
        target = os.path.join(landing, f"{i:04d}.parquet")
        shutil.copyfile(f, target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def _store(spark, sf_small, path):
    store = TableStore(spark, path, fresh=True)
    store.attach("snapshots", table_path(sf_small, "snapshots"), commit=False)
    return store


def test_latest_rows_are_found_by_their_dates(spark, scratch_dir):
    from tests.fixtures import golden_snapshots

    store = TableStore(spark, os.path.join(scratch_dir, "store"), fresh=True)
    snaps = golden_snapshots(spark)
    twice = snaps.unionByName(snaps.where("row_key = 'p2__2026-03-02'"))
    for table in (snaps, twice):
        version = store.write_by_date("snapshots", table, "scrape_date")
        newest = derived.newest_snapshots(store.read_path(version))
        got = derived.latest_rows(store.read_dates(version, {str(r[0]) for r in newest.select("scrape_date").collect()}), newest)
        assert rows_of(got.collect()) == rows_of(derived.post_latest(table).collect())
    assert {str(r[0]) for r in store.read_dates(version, {"2026-03-01"}).select("scrape_date").collect()} == {"2026-03-01"}


def test_latest_posts_need_only_the_newest_two_snapshots(spark, sf_small, scratch_dir, monkeypatch):
    from reelscope.plans.refresh import refresh_derived
    from tests.fixtures import golden_snapshots

    golden = golden_snapshots(spark)
    undated = golden.where("row_key = 'p2__2026-03-02'").withColumn("scrape_date", F.lit(None).cast("date"))
    for table in (golden, golden.where("row_key != 'p2__2026-03-02'").unionByName(undated)):
        assert rows_of(derived.post_latest(derived.newest_two(table)).collect()) == rows_of(derived.post_latest(table).collect())

    seen = []
    whole = derived.post_latest
    monkeypatch.setattr(derived, "post_latest", lambda rows: seen.append(rows.count()) or whole(rows))
    store = TableStore(spark, os.path.join(scratch_dir, "store"), fresh=True)
    snaps = read_table(spark, sf_small, "snapshots")
    refreshed = refresh_derived(store, snaps)
    ages = snaps.where("post_id is not null").groupBy("post_id").count()
    needed = ages.agg(F.sum(F.least("count", F.lit(2)))).first()[0]
    assert needed <= seen[0] < needed + snaps.count() / 100
    assert rows_of(refreshed.collect()) == rows_of(whole(snaps).collect())
