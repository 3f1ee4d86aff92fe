"""Forecasts are checked on held-out posts and days."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from reelscope import jobs
from reelscope.sources.tables import read_table


def _auc(y, p):
    y, p = np.asarray(y), np.asarray(p)
    pos, neg = p[y == 1], p[y == 0]
    return (np.sum(pos[:, None] > neg[None, :]) + 0.5 * np.sum(pos[:, None] == neg[None, :])) / (len(pos) * len(neg))


def test_winner_forecast_ranks_winners_first(spark, sf_medium):
    scored = jobs.winner_forecast(spark, sf_medium)
    labels = jobs.post_latest(spark, sf_medium).select("post_id", (F.col("views") >= 100000).cast("int").alias("y"))
    pdf = scored.join(labels, "post_id").toPandas()
    assert pdf.p_winner.between(0, 1).all()
    assert scored.count() == scored.select("post_id").distinct().count()
    assert (pdf.y == 1).sum() >= 5 and (pdf.y == 0).sum() >= 5
    assert _auc(pdf.y, pdf.p_winner) >= 0.95


def test_next_snapshot_forecast_error(spark, sf_medium):
    pred = jobs.next_day_views_forecast(spark, sf_medium)
    actual = read_table(spark, sf_medium, "snapshots").select("row_key", "views")
    pdf = pred.join(actual, "row_key").toPandas()
    assert (pdf.predicted_views >= 0).all()
    big = pdf[pdf.views >= 100]
    assert len(big) > 0
    assert float(np.median(np.abs(big.predicted_views - big.views) / big.views)) <= 0.04
