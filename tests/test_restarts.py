"""Jobs stopped between their steps, and streams that start over, end like undisturbed ones."""

from __future__ import annotations

import pytest

from reelscope.operators.components import connected_components
from reelscope.plans.refresh import refresh_derived
from reelscope.plans.store import TableStore
from tests.fixtures import golden_snapshots


def _golden_store(spark, path):
    store = TableStore(spark, path, fresh=True)
    store.commit(snapshots=store.write("snapshots", golden_snapshots(spark)))
    refresh_derived(store)
    return store


def _lookups(spark):
    return (spark.createDataFrame([("r1", "m1"), ("r2", "m2")], "id string, alias string"),
            spark.createDataFrame([("v1", "art")], "id string, vertical string"))


def _batch(key, views):
    # Made-up upsert batch with one record.
    return f'[{{"row_key": "{key}", "post_id": "{key[:2]}", "scrape_date": "2026-03-09", "username": "a", "views": {views}}}]'


def test_long_chains_are_one_component(spark):
    chain = spark.range(1_500).selectExpr("id AS a", "id + 1 AS b")
    found = connected_components(chain.unionByName(spark.createDataFrame([(9_000, 9_000), (None, 1)], "a long, b long")))
    assert {(r.component, r["count"]) for r in found.groupBy("component").count().collect()} == {(0, 1_501), (9_000, 1)}
