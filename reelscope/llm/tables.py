"""Small helpers the corpus operators share: stored intermediate tables, positions along a sort key, running sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.session import new_run_dir


def store(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    Later stages start from the files, so a lost executor costs them only their
    own tasks, and values that depend on partitioning stay fixed.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(df: DataFrame, order: list[Column], size: Column, label: str) -> DataFrame:
    """Add ``before`` (sum of ``size`` over all earlier rows) and ``slot`` (the row's part along the order).

    Rows are range-partitioned by ``order``; each part sums its own rows, and
    only one total per part is summed in sequence.  The result is stored.
    """
    names = df.columns
    ranged = df.withColumn("_size", size.cast("long")).repartitionByRange(*order)
    parts = store(ranged.withColumn("slot", F.spark_partition_id()), f"{label}-parts")
    totals = parts.groupBy("slot").agg(F.sum("_size").alias("_total"))
    # One row per part of the range partitioning, whatever the number of rows.
    ahead = totals.select("slot", F.coalesce(F.sum("_total").over(
        Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_ahead"))
    inside = F.coalesce(F.sum("_size").over(
        Window.partitionBy("slot").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return parts.withColumn("_inside", inside).join(ahead, "slot").select(
        *names, "slot", (F.col("_inside") + F.col("_ahead")).alias("before"))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, label: str) -> DataFrame:
    """Texts of at most ``rows`` labelled documents, the same ones on every run.

    The labels are picked by the hash of their id, so only that bounded list is
    sent to the tasks that scan the texts.  The sample is stored.
    """
    known = labels.where(F.col("doc_id").isNotNull())
    picked = known.orderBy(F.xxhash64("doc_id"), *known.columns).limit(rows).dropDuplicates(["doc_id"])
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    return store(texts, label)
