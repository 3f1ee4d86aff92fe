"""Audit of stored tables for rows the source database would have refused."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.sources.json_batches import expand_batches

AUDIT_COLUMNS = ["check", "table_name", "key_value", "occurrences"]


def _dupes(df: DataFrame, col: str, check: str, table: str) -> DataFrame:
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(check).alias("check"), F.lit(table).alias("table_name"),
                F.col(col).cast("string").alias("key_value"), "occurrences")
    )


def constraint_audit(
    snapshots: DataFrame, account_model: DataFrame, model_config: DataFrame, json_batches: DataFrame
) -> DataFrame:
    """One row per violation: null or repeated keys, unknown creators, account numbers out of range."""
    null_keys = (
        snapshots.where(F.col("row_key").isNull())
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 0)
        .select(F.lit("null_row_key").alias("check"), F.lit("snapshots").alias("table_name"),
                F.lit(None).cast("string").alias("key_value"), "occurrences")
    )
    known = model_config.select(F.col("model_name").alias("_known"))
    unknown = (
        account_model.join(known, account_model["model_name"] == known["_known"], "left_anti")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit("unknown_model").alias("check"), F.lit("account_model").alias("table_name"),
                F.col("user_id").cast("string").alias("key_value"), "occurrences")
    )
    acc = (
        expand_batches(json_batches)
        .where(~F.col("acc_no").between(-32768, 32767))
        .groupBy("row_key")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit("acc_no_range").alias("check"), F.lit("json_batches").alias("table_name"),
                F.col("row_key").alias("key_value"), "occurrences")
    )
    parts = [
        null_keys,
        _dupes(snapshots, "row_key", "duplicate_row_key", "snapshots"),
        _dupes(snapshots, "id", "duplicate_id", "snapshots"),
        _dupes(account_model, "user_id", "duplicate_user_id", "account_model"),
        unknown,
        acc,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
