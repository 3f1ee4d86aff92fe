"""Account identity across renames: connected components of handles and ids.

Handles and account ids form a bipartite graph, one edge per distinct
(handle, id) pair seen on a snapshot.  The number of rounds to find its
components grows with the logarithm of the longest rename chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.operators.components import connected_components
from reelscope.operators.quantiles import exact_median


def account_clusters(snapshots: DataFrame) -> DataFrame:
    """username, cluster_id (least account id in its component, NULL if none), cluster_size."""
    edges = snapshots.where(F.col("username").isNotNull() & F.col("user_id").isNotNull()).select("username", "user_id").distinct()
    nodes = connected_components(edges.select(
        F.concat(F.lit("handle:"), "username").alias("a"), F.concat(F.lit("id:"), F.col("user_id").cast("string")).alias("b")))
    least = nodes.where(F.col("node").startswith("id:")).groupBy("component").agg(
        F.min(F.expr("substring(node, 4)").cast("long")).alias("label"))
    labels = nodes.where(F.col("node").startswith("handle:")).join(least, "component").select(
        F.expr("substring(node, 8)").alias("username"), "label")
    handles = snapshots.where(F.col("username").isNotNull()).select("username").distinct()
    clustered = handles.join(labels, "username", "left").withColumnRenamed("label", "cluster_id")
    sizes = clustered.where(F.col("cluster_id").isNotNull()).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("cluster_size")
    )
    out = clustered.join(sizes, "cluster_id", "left").select(
        "username", "cluster_id", F.coalesce(F.col("cluster_size"), F.lit(1)).cast("long").alias("cluster_size")
    )
    return out


def stitched_account_median(latest: DataFrame, clusters: DataFrame) -> DataFrame:
    """Median of latest views over all handles of a stitched account."""
    keyed = latest.where(F.col("username").isNotNull()).join(clusters.select("username", "cluster_id"), "username", "left")
    group = F.coalesce(F.concat(F.lit("id:"), F.col("cluster_id").cast("string")), F.concat(F.lit("handle:"), F.col("username")))
    keyed = keyed.withColumn("_g", group)
    med = exact_median(keyed, ["_g"], "views", "stitched_median")
    per_handle = keyed.select("username", "cluster_id", "_g").distinct()
    return per_handle.join(med, "_g", "left").select("username", "cluster_id", "stitched_median")
