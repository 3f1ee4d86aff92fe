"""Recompute and store the four derived tables together."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.operators import derived
from reelscope.plans.store import TableStore

DERIVED_TABLES = ("post_latest", "account_median", "account_current", "vertical_current")


def at_once(store: TableStore, *writes: Callable[[], object]) -> list:
    """Run independent writes side by side and return their results: small ones would leave most cores idle in turn."""
    inherit = inheritable_thread_target(store.spark)
    with ThreadPoolExecutor(len(writes)) as pool:
        return [done.result() for done in [pool.submit(inherit(write)) for write in writes]]


def publish_month() -> Column:
    """The partition of a latest-post row: its publish month (NULL dates form one)."""
    return F.date_format(F.col("post_timestamp"), "yyyy-MM")


def write_latest(store: TableStore, latest: DataFrame, keep: dict | None = None) -> str:
    """Write latest-post rows by publish month.  Snapshots arriving on a day
    mostly belong to recently published posts, so an incremental refresh
    rewrites a few months instead of the whole table."""
    return store.write_by_date("post_latest", latest, publish_month(), keep=keep)


def rewrite_latest(store: TableStore, touched: DataFrame, change: Callable[[DataFrame], DataFrame]) -> str:
    """Pass the stored latest-post rows of the publish months in ``touched`` (rows with a ``post_timestamp``)
    through ``change``; other months are listed unchanged.  Returns the new, uncommitted version."""
    if not store.is_by_date("post_latest"):
        return write_latest(store, change(store.read("post_latest")))
    months = {r[0] for r in touched.select(publish_month()).distinct().collect()}
    keep = {m: p for m, p in store.manifest("post_latest").items() if m not in months}
    return write_latest(store, change(store.read_dates(store.path("post_latest"), months)), keep)


def mark_latest(store: TableStore, posts: DataFrame) -> str:
    """The stored latest-post rows with ``transferred`` set for ``posts`` (uncommitted).

    Nothing else in the derived tables depends on that flag, so an export
    rewrites only the publish months of the posts it sent.
    """
    sent = posts.select("post_id").where(F.col("post_id").isNotNull()).distinct()
    hits = store.read("post_latest").where(~F.coalesce("transferred", F.lit(False))).join(sent, "post_id", "left_semi")

    def change(rows: DataFrame) -> DataFrame:
        marked = rows.join(sent.withColumn("_sent", F.lit(True)), "post_id", "left")
        flag = F.coalesce("_sent", "transferred")
        return marked.withColumn("transferred", flag).select(*rows.columns)

    return rewrite_latest(store, hits, change)


def refresh_derived(store: TableStore, rows: DataFrame | None = None, **also_commit: str | None) -> DataFrame:
    """Write post_latest, then the medians from the *written* post_latest, then
    the current attributes and tags, and commit all four in one log entry.

    They are computed from ``rows`` (a snapshot version not yet committed, say)
    or else from the stored snapshots.  ``also_commit`` names further entries
    to commit with the four tables.
    Returns the stored post_latest.
    """
    snaps = rows if rows is not None else store.read("snapshots")

    def latest_and_medians() -> tuple[str, str]:
        latest = write_latest(store, derived.post_latest(derived.newest_two(snaps)))
        return latest, store.write("account_median", derived.account_median(store.read_path(latest)))

    (latest, medians), accounts, tags = at_once(
        store,
        latest_and_medians,
        lambda: store.write("account_current", derived.account_current(snaps)),
        lambda: store.write("vertical_current", derived.vertical_current(snaps)),
    )
    store.commit(post_latest=latest, account_median=medians, account_current=accounts, vertical_current=tags, **also_commit)
    return store.read("post_latest")
