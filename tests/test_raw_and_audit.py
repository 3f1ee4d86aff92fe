"""JSON batches, import summaries, the audit, the legacy migration and tag links."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from reelscope import jobs
from reelscope.operators.audit import constraint_audit
from reelscope.plans.migrate import drop_legacy_columns
from reelscope.plans.store import TableStore
from reelscope.schemas import LEGACY_COLUMNS, SNAPSHOT_COLUMNS
from tests.fixtures import golden_snapshots


def _batches(spark, *arrays):
    rows = [(i, json.dumps(a)) for i, a in enumerate(arrays)]
    return spark.createDataFrame(rows, "batch_id long, batch string").withColumn("received_at", F.current_timestamp())


def test_import_summary_invariants(spark, sf_medium):
    for r in jobs.import_summary(spark, sf_medium).collect():
        assert r.keys_new + r.keys_updated == r.keys_upserted
        assert r.rows_read >= r.rows_skipped + r.keys_upserted


def test_audit_finds_each_violation(spark):
    snaps = golden_snapshots(spark)
    dup = snaps.limit(1)
    nulled = snaps.limit(1).withColumn("row_key", F.lit(None).cast("string")).withColumn("id", F.lit("other"))
    table = snaps.unionByName(dup).unionByName(nulled)
    account_model = spark.createDataFrame([(1, "m1"), (1, "m9"), (2, "ghost")], "user_id long, model_name string")
    config = spark.createDataFrame([("m1", True)], "model_name string, is_active boolean")
    batches = _batches(spark, [{"row_key": "k1", "acc_no": 40000}, {"row_key": "k2", "acc_no": 3}])
    got = {(r.check, r.table_name, r.key_value): r.occurrences for r in constraint_audit(table, account_model, config, batches).collect()}
    first = snaps.first()
    assert got == {
        ("null_row_key", "snapshots", None): 1,
        ("duplicate_row_key", "snapshots", first.row_key): 2,
        ("duplicate_id", "snapshots", first.id): 2,
        ("duplicate_user_id", "account_model", "1"): 2,
        ("unknown_model", "account_model", "1"): 1,
        ("unknown_model", "account_model", "2"): 1,
        ("acc_no_range", "json_batches", "k1"): 1,
    }


def test_clean_tables_audit_empty(spark, sf_medium):
    audit = jobs.constraint_audit(spark, sf_medium)
    assert audit.where(F.col("check").isin("null_row_key", "duplicate_row_key", "duplicate_id")).count() == 0


def test_legacy_migration_drops_present_columns_only(spark, scratch_dir):
    snaps = golden_snapshots(spark)
    legacy = snaps.withColumn("curr_vert", F.lit("x")).withColumn("thumbnail", F.lit("t"))
    store = TableStore(spark, f"{scratch_dir}/store", fresh=True)
    store.commit(snapshots=store.write("snapshots", legacy))
    once = drop_legacy_columns(store)
    assert once.columns == SNAPSHOT_COLUMNS
    assert not set(LEGACY_COLUMNS) & set(once.columns)
    twice = drop_legacy_columns(store)
    from tests.compare import rows_of

    assert rows_of(twice.collect()) == rows_of(once.collect()) == rows_of(snaps.collect())
