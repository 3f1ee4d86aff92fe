"""Winner statistics: posts, winners and winner rates per creator, account,
manager and tag.  All are grouped aggregations with map-side partial
aggregation, so hot groups are pre-combined before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.scoring import rate_pct
from reelscope.functions.text import tag_items
from reelscope.operators.joins import join_null_safe
from reelscope.operators.quantiles import exact_median
from reelscope.operators.scoring import map_owner_to_qm
from reelscope.schemas import WINNER_VIEWS


def _counts(winner_col=None, threshold: float = WINNER_VIEWS) -> list:
    win = F.col("is_winner") if winner_col == "flag" else (F.col("views") >= F.lit(threshold))
    return [F.count(F.lit(1)).alias("total_posts"), F.count_if(win).alias("winner_count")]


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("winner_rate_pct", rate_pct(F.col("winner_count"), F.col("total_posts")))


def winner_stats_model(latest: DataFrame, threshold: float = WINNER_VIEWS) -> DataFrame:
    """Per (creator, team), most winners first."""
    out = latest.groupBy(F.col("model_stage_name").alias("model"), "team").agg(*_counts(threshold=threshold))
    return _with_rate(out).orderBy(F.col("winner_count").desc(), F.col("total_posts").desc(), "model", "team")


def winner_stats_account(
    latest: DataFrame, current: DataFrame, owner_qm: DataFrame, threshold: float = WINNER_VIEWS
) -> DataFrame:
    """Per (handle, account number, creator, team, owner, current tm); manager follows owner."""
    rows = latest.join(current.select("user_id", "curr_tm"), "user_id", "left")
    grouped = rows.groupBy(
        "username",
        "acc_no",
        F.col("model_stage_name").alias("model"),
        "team",
        F.col("employee").alias("owner"),
        F.col("curr_tm").alias("tm"),
    ).agg(*_counts(threshold=threshold))
    out = map_owner_to_qm(grouped, owner_qm, "owner")
    return _with_rate(out).select(
        "username", "acc_no", "model", "team", "owner", "qm", "tm", "total_posts", "winner_count", "winner_rate_pct"
    )


def winner_stats_by_qm(scored: DataFrame) -> DataFrame:
    """Per owner manager (NULL is one group), with outliers counted too."""
    out = scored.groupBy("qm").agg(*_counts("flag"), F.count_if(F.col("met_multiplier")).alias("outlier_count"))
    return _with_rate(out).select("qm", "total_posts", "winner_count", "outlier_count", "winner_rate_pct")


def vertical_winner_stats(scored: DataFrame) -> DataFrame:
    """Each post counts once under every distinct trimmed tag of its account's current tags."""
    tagged = scored.where(F.col("curr_vert").isNotNull()).select(
        F.explode(F.array_distinct(tag_items(F.col("curr_vert")))).alias("vertical"), "is_winner"
    )
    out = tagged.groupBy("vertical").agg(*_counts("flag"))
    return _with_rate(out)


def stacked_winner_stats(rows: DataFrame, threshold: float = WINNER_VIEWS) -> DataFrame:
    """Stats per creator stacked on stats per handle, from one scan.

    One ``GROUPING SETS ((creator), (handle))`` aggregation; rows are labelled
    by ``grouping_id()`` so a NULL name stays its own group in either half.
    """
    g = rows.groupingSets([["model_stage_name"], ["username"]], "model_stage_name", "username").agg(
        *_counts(threshold=threshold), F.grouping_id().alias("_gid")
    )
    out = g.select(
        F.when(F.col("_gid") == 1, F.lit("model")).otherwise(F.lit("account")).alias("entity_type"),
        F.when(F.col("_gid") == 1, F.col("model_stage_name")).otherwise(F.col("username")).alias("entity_name"),
        "total_posts",
        "winner_count",
    )
    return _with_rate(out)


def owner_winner_stats(scored: DataFrame) -> DataFrame:
    """Per owner (NULL is one group) with the owner's manager: posts, winners, outliers, rate."""
    out = scored.groupBy("owner", "qm").agg(*_counts("flag"), F.count_if(F.col("met_multiplier")).alias("outlier_count"))
    return _with_rate(out).select("owner", "qm", "total_posts", "winner_count", "outlier_count", "winner_rate_pct")


def content_format(col) -> "F.Column":
    """Content type folded to a format: anything naming a reel is 'reel', else the trimmed lower-case type."""
    low = F.lower(F.trim(col))
    return F.when(low.contains("reel"), F.lit("reel")).otherwise(low)


def content_type_winner_stats(scored: DataFrame) -> DataFrame:
    """Per content format: posts, winners, outliers and both rates, to compare formats."""
    out = scored.groupBy(content_format(F.col("content_type")).alias("content_format")).agg(
        *_counts("flag"), F.count_if(F.col("met_multiplier")).alias("outlier_count")
    )
    return _with_rate(out).withColumn(
        "outlier_rate_pct", rate_pct(F.col("outlier_count"), F.col("total_posts"))
    ).select("content_format", "total_posts", "winner_count", "outlier_count", "winner_rate_pct", "outlier_rate_pct")


def model_weekly_trend(latest: DataFrame, threshold: float = WINNER_VIEWS) -> DataFrame:
    """Per creator and ISO publish week: posts published, winners and exact median latest views.

    Posts without a publish date are left out; a NULL creator is its own group.
    """
    dated = latest.where(F.col("post_timestamp").isNotNull()).select(
        F.col("model_stage_name").alias("model"),
        F.date_trunc("week", F.col("post_timestamp")).cast("date").alias("week_start"),
        "views",
    )
    counts = dated.groupBy("model", "week_start").agg(*_counts(threshold=threshold))
    medians = exact_median(dated, ["model", "week_start"], "views", "median_views")
    return join_null_safe(counts, medians, ["model", "week_start"], "left").select(
        "model", "week_start", "total_posts", "winner_count", "median_views"
    )


def account_outlier_streaks(scored: DataFrame, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive publish days on which a handle had an outlier post.

    Posts are first reduced to (handle, day) pairs, so the run-finding window
    holds at most one row per day for any account, however many posts it has.
    """
    days = (
        scored.where(F.col("met_multiplier") & F.col("post_timestamp").isNotNull())
        .groupBy("username", F.col("post_timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    w = Window.partitionBy("username").orderBy("day")
    island = F.date_sub(F.col("day"), F.row_number().over(w).cast("int"))
    runs = days.withColumn("_island", island).groupBy("username", "_island").agg(
        F.min("day").alias("streak_start"),
        F.max("day").alias("streak_end"),
        F.count(F.lit(1)).alias("days"),
        F.sum("posts").alias("outlier_posts"),
    )
    return runs.where(F.col("days") >= min_days).select("username", "streak_start", "streak_end", "days", "outlier_posts")
