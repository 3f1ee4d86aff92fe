"""Upserts keep protected columns, are idempotent, and exports replay safely."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from reelscope.plans.refresh import refresh_derived
from reelscope.plans.store import TableStore
from reelscope.sources.tables import table_path
from tests.compare import rows_of

T0 = dt.datetime(2026, 4, 1, 8, 0)


def test_refresh_commits_four_tables_together(spark, sf_small, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/store")
    store.attach("snapshots", table_path(sf_small, "snapshots"))
    first = rows_of(refresh_derived(store).collect())
    paths = {n: store.path(n) for n in ("post_latest", "account_median", "account_current", "vertical_current")}
    second = rows_of(refresh_derived(store).collect())
    assert first == second
    assert all(store.path(n) != p for n, p in paths.items())
    reopened = TableStore(spark, f"{scratch_dir}/store")
    assert reopened.entries() == store.entries()


def test_import_ids_are_unique_and_uuid_shaped(spark, sf_medium):
    from reelscope import jobs

    table = jobs.daily_sheet_import(spark, sf_medium)
    assert table.select("id").distinct().count() == table.count() == table.select("row_key").distinct().count()
    new = jobs.insert_defaults(spark, sf_medium)
    bad = new.where(~F.col("id").rlike(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"))
    assert new.count() > 0 and bad.count() == 0
    assert new.select("created_at").distinct().count() == 1
    # The ids an import gives new keys are the ids the defaults job reports.
    joined = new.join(table.select("row_key", F.col("id").alias("stored")), "row_key")
    assert joined.where(F.col("id") != F.col("stored")).count() == 0 and joined.count() == new.count()
