"""Approximate aggregates for very large groups: mergeable sketches that
combine map-side, so hot groups never gather their rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.operators.quantiles import approx_quantiles

# Relative standard deviation of the distinct-count sketch (HLL++).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_account_median(latest: DataFrame) -> DataFrame:
    return approx_quantiles(latest, ["username"], "views", {"approx_median": 0.5}, QUANTILE_ACCURACY)


def approx_views_quantiles_by_model(latest: DataFrame) -> DataFrame:
    return approx_quantiles(
        latest.withColumnRenamed("model_stage_name", "model"), ["model"], "views",
        {"p50": 0.5, "p90": 0.9, "p99": 0.99}, QUANTILE_ACCURACY,
    )


def approx_distinct_posts_by_model(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy(F.col("model_stage_name").alias("model")).agg(
        F.approx_count_distinct("post_id", DISTINCT_RSD).cast("long").alias("est_posts")
    )
