"""Migration of the stored snapshot table off its legacy columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelscope.plans.refresh import refresh_derived
from reelscope.plans.store import TableStore
from reelscope.schemas import LEGACY_COLUMNS


def drop_legacy_columns(store: TableStore) -> DataFrame:
    """Rewrite the table without the eight legacy columns that are present.

    Absent columns are ignored, so a second run rewrites the same rows.  Every
    row and every other value is kept.  The derived tables are refreshed.
    """
    current = store.read("snapshots")
    present = [c for c in LEGACY_COLUMNS if c in current.columns]
    store.commit(snapshots=store.write_by_date("snapshots", current.drop(*present), "scrape_date"))
    refresh_derived(store)
    return store.read("snapshots")
