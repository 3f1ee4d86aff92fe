"""Forecasts from the snapshot history.

* :func:`winner_forecast` predicts from a post's first days of snapshots
  whether it will reach the winner threshold: distributed logistic regression
  (Spark ML) on the post's own early counters.
* :func:`next_snapshot_forecast` predicts a post's views at its next
  snapshot from earlier snapshots: the last value plus the recent daily gain,
  damped by a factor fitted on earlier days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.operators.derived import post_latest
from reelscope.schemas import WINNER_VIEWS

EARLY_DAYS = 3
FEATURES = ["log_views", "log_likes", "log_comments", "age_days", "log_views_per_day"]


def _log1p(c):
    """log(1 + x) of a counter, reading NULL and negatives as 0."""
    return F.log1p(F.greatest(F.coalesce(c, F.lit(0.0)), F.lit(0.0)))


def early_features(snapshots: DataFrame, latest: DataFrame, days: int = EARLY_DAYS) -> DataFrame:
    """Per post, counters of its newest snapshot within ``days`` of publishing."""
    pub = latest.where(F.col("post_timestamp").isNotNull()).select(
        "post_id", F.col("post_timestamp").alias("_pub"), F.col("views").alias("_final")
    )
    early = snapshots.join(pub, "post_id").where(
        F.col("scrape_date").isNotNull() & (F.col("scrape_date") <= F.date_add("_pub", days))
    )
    newest = early.groupBy("post_id", "_pub", "_final").agg(
        F.max_by(F.struct("views", "likes", "comments", "scrape_date"), F.struct("scrape_date", "row_key")).alias("e")
    )
    age = F.greatest(F.datediff("e.scrape_date", "_pub"), F.lit(0)).cast("double")
    return newest.select(
        "post_id",
        F.col("_pub").alias("post_timestamp"),
        (F.col("_final") >= F.lit(WINNER_VIEWS)).cast("double").alias("label"),
        _log1p(F.col("e.views")).alias("log_views"),
        _log1p(F.col("e.likes")).alias("log_likes"),
        _log1p(F.col("e.comments")).alias("log_comments"),
        age.alias("age_days"),
        _log1p(F.col("e.views") / (age + 1)).alias("log_views_per_day"),
    )


def winner_forecast(
    snapshots: DataFrame,
    latest: DataFrame,
    train_before: dt.date,
    score_from: dt.date,
    score_to: dt.date,
) -> DataFrame:
    """p_winner for posts published in [score_from, score_to] that have an early snapshot.

    The model is fitted only on posts published before ``train_before``, with
    features and labels from snapshots dated before ``score_from``.  Without any
    such post ``p_winner`` is null.
    """
    known = snapshots.where(F.col("scrape_date") < F.lit(score_from))
    # A post whose latest views are unknown has no label.  The small table serves every fitting step.
    train = early_features(known, post_latest(known)).where(
        (F.col("post_timestamp") < F.lit(train_before)) & F.col("label").isNotNull()).persist()
    score = early_features(snapshots, latest).where(F.col("post_timestamp").between(F.lit(score_from), F.lit(score_to)))
    if train.isEmpty():
        return score.select("post_id", F.lit(None).cast("double").alias("p_winner"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
        ]
    )
    model = pipeline.fit(train)
    train.unpersist()
    scored = model.transform(score)
    return scored.select("post_id", vector_to_array("probability")[1].alias("p_winner"))


HOLDOUT_DAYS = 7


def next_snapshot_forecast(snapshots: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Predicted views for each post snapshot on the last ``holdout_days`` scrape
    dates that has an earlier-dated snapshot, using only earlier-dated snapshots.

    Each post is reduced to a daily series (last snapshot of each date), so
    two snapshots of one date never count as earlier than each other.
    prediction = last views + damping * recent daily gain * days since then;
    the damping factor is the median ratio of realised to extrapolated gain
    over series points dated before the hold-out window.
    """
    rows = snapshots.where(F.col("post_id").isNotNull() & F.col("scrape_date").isNotNull()).select(
        "row_key", "post_id", "scrape_date", "views"
    )
    dated = snapshots.where(F.col("scrape_date").isNotNull()).select("scrape_date").distinct()
    days = [r[0] for r in dated.orderBy(F.col("scrape_date").desc()).limit(holdout_days).collect()]
    if not days:
        return rows.limit(0).select("row_key", F.lit(0.0).alias("predicted_views"))
    first_holdout = min(days)
    daily = rows.groupBy("post_id", "scrape_date").agg(F.max_by("views", "row_key").alias("_dv"))
    w = Window.partitionBy("post_id").orderBy("scrape_date")
    series = (
        daily.withColumn("_v1", F.lag("_dv", 1).over(w))
        .withColumn("_d1", F.lag("scrape_date", 1).over(w))
        .withColumn("_v2", F.lag("_dv", 2).over(w))
        .withColumn("_d2", F.lag("scrape_date", 2).over(w))
        .where(F.col("_d1").isNotNull())
    )
    gap_prev = F.datediff("_d1", "_d2")
    rate = F.when(
        F.col("_v2").isNotNull() & F.col("_v1").isNotNull(), F.greatest(F.col("_v1") - F.col("_v2"), F.lit(0.0)) / gap_prev
    ).otherwise(F.lit(0.0))
    series = series.withColumn("_step", rate * F.datediff("scrape_date", "_d1"))
    fit = series.where((F.col("scrape_date") < F.lit(first_holdout)) & (F.col("_step") > 0)).agg(
        F.percentile_approx((F.col("_dv") - F.col("_v1")) / F.col("_step"), 0.5, 10_000).alias("damping")
    )
    damping = fit.first().damping
    damping = 0.0 if damping is None else min(max(float(damping), 0.0), 1.0)
    pred = F.coalesce(F.col("_v1"), F.lit(0.0)) + F.lit(damping) * F.col("_step")
    holdout = rows.where(F.col("scrape_date").isin(days)).join(
        series.select("post_id", "scrape_date", pred.alias("_pred")), ["post_id", "scrape_date"]
    )
    return holdout.select("row_key", F.greatest(F.col("_pred"), F.lit(0.0)).alias("predicted_views"))
