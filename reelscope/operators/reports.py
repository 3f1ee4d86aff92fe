"""Operational and growth reports over the snapshot table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.operators.quantiles import exact_median
from reelscope.schemas import MULTIPLIER_FACTOR, WINNER_VIEWS


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def late_arrival_report(snapshots: DataFrame) -> DataFrame:
    """Per scrape day: rows, rows loaded more than a day late, longest delay."""
    delay = F.datediff(utc_date(F.col("created_at")), F.col("scrape_date"))
    return (
        snapshots.select("scrape_date", delay.alias("_d"))
        .groupBy("scrape_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_d") > 1).alias("late_rows"),
            F.max("_d").cast("int").alias("max_delay_days"),
        )
    )


def account_rename_history(snapshots: DataFrame) -> DataFrame:
    """Every handle of each account id that used more than one, with first and last day.

    Rows are first reduced to (account, handle) pairs; the per-account count
    then runs over those pairs, a few per account however many rows it has.
    """
    pairs = (
        snapshots.where(F.col("user_id").isNotNull() & F.col("username").isNotNull())
        .groupBy("user_id", "username")
        .agg(
            F.min("scrape_date").alias("first_seen"),
            F.max("scrape_date").alias("last_seen"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    handles = F.count(F.lit(1)).over(Window.partitionBy("user_id"))
    return pairs.withColumn("_h", handles).where(F.col("_h") > 1).drop("_h")


def previous_in_order(df: DataFrame, key: str, value: str) -> DataFrame:
    """Add ``_prev``: ``value`` of the previous row of the same ``key`` in
    (scrape_date, row_key) order with NULL dates last, and ``_has_prev``.

    A window over the whole key would put a hot account in one task.  Rows
    are instead ordered inside (key, day) slices, and the first row of each
    slice takes the last value of the key's previous non-empty day from a
    per-day summary, which has one row per key and day.
    """
    day = F.when(F.col("scrape_date").isNull(), F.lit(99_999_999)).otherwise(
        F.date_format("scrape_date", "yyyyMMdd").cast("int")
    )
    rows = df.withColumn("_day", day)
    in_day = Window.partitionBy(key, "_day").orderBy("row_key")
    rows = rows.withColumn("_lag", F.lag(value).over(in_day)).withColumn("_pos", F.row_number().over(in_day))
    days = rows.groupBy(key, "_day").agg(F.max_by(value, "row_key").alias("_last"))
    by_day = Window.partitionBy(key).orderBy("_day")
    days = days.select(
        key, "_day", F.lag("_last").over(by_day).alias("_prev_day_last"),
        (F.row_number().over(by_day) > 1).alias("_prev_day_exists"),
    )
    j = rows.join(days, [key, "_day"], "left")
    first = F.col("_pos") == 1
    return j.select(
        *df.columns,
        F.when(first, F.col("_prev_day_last")).otherwise(F.col("_lag")).alias("_prev"),
        F.when(first, F.col("_prev_day_exists")).otherwise(F.lit(True)).alias("_has_prev"),
    )


def model_reassignments(snapshots: DataFrame) -> DataFrame:
    """Every change of creator on an account id, NULL equal to NULL, first row silent."""
    rows = snapshots.where(F.col("user_id").isNotNull()).select("user_id", "scrape_date", "row_key", "model_stage_name")
    marked = previous_in_order(rows, "user_id", "model_stage_name")
    return marked.where(F.col("_has_prev") & ~F.col("_prev").eqNullSafe(F.col("model_stage_name"))).select(
        "user_id",
        F.col("scrape_date").alias("change_date"),
        F.col("row_key").alias("change_key"),
        F.col("_prev").alias("from_model"),
        F.col("model_stage_name").alias("to_model"),
    )


def daily_gain_by_model(timeline: DataFrame) -> DataFrame:
    """Per scrape day and creator: distinct posts, summed gains and summed views."""
    return timeline.groupBy("scrape_date", "model").agg(
        F.count_distinct("post_id").alias("posts"),
        F.sum("views_gained").alias("views_gained_sum"),
        F.sum("views").alias("views_sum"),
    )


def post_growth_curve(timeline: DataFrame) -> DataFrame:
    """Per age in days since publishing: snapshots, distinct posts and exact median views.

    Age groups are few and large, so the median uses the bucketed exact
    selection rather than one buffer per group.
    """
    aged = timeline.withColumn("age_days", F.datediff("scrape_date", "post_date").cast("int"))
    counts = aged.groupBy("age_days").agg(
        F.count(F.lit(1)).alias("snapshots"), F.count_distinct("post_id").alias("posts")
    )
    med = exact_median(aged, ["age_days"], "views", "median_views")
    return counts.join(med, "age_days", "left")


def post_velocity_outliers(timeline: DataFrame, factor: float = MULTIPLIER_FACTOR) -> DataFrame:
    """Posts whose daily gain in their first week is at least ``factor`` times their handle's median one.

    ``timeline`` holds dated post snapshots.  A post needs early snapshots on
    two days; the handle is that of its last early one.
    """
    early = timeline.where(F.col("views").isNotNull() & F.datediff("scrape_date", "post_date").between(0, 6))
    at = F.struct("scrape_date", "row_key")
    seen = F.struct("scrape_date", "views", "username")
    posts = early.groupBy("post_id").agg(F.min_by(seen, at).alias("a"), F.max_by(seen, at).alias("z"))
    days = F.datediff("z.scrape_date", "a.scrape_date")
    gains = posts.where((days > 0) & F.col("z.username").isNotNull()).select(
        "post_id", F.col("z.username").alias("username"), ((F.col("z.views") - F.col("a.views")) / days).alias("daily_gain"),
        F.col("z.views").alias("early_views"))
    typical = exact_median(gains, ["username"], "daily_gain", "typical_gain").where("typical_gain > 0")
    ratio = F.col("daily_gain") / F.col("typical_gain")
    return gains.join(typical, "username").withColumn("gain_ratio", ratio).where(F.col("gain_ratio") >= factor).select(
        "post_id", "username", "daily_gain", "typical_gain", "gain_ratio", "early_views",
        (F.col("early_views") >= WINNER_VIEWS).alias("is_winner"))
