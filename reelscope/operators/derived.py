"""The derived tables: latest row per post, gains, current account attributes,
current tags and account medians.

Newest means greatest ``scrape_date`` with a NULL date counting as newest,
ties broken by the greatest ``row_key``.  Post-level windows are partitioned by
``post_id``; a post has at most one snapshot per day, so no window partition
outgrows the date span.  Per-account "latest" values use ``max_by``, which
combines map-side, so a hot account never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.text import split_current_tags
from reelscope.operators.joins import split_by_key
from reelscope.operators.quantiles import exact_median
from reelscope.schemas import POST_LATEST_COLUMNS, SNAPSHOT_COLUMNS


def newest_first() -> list[Column]:
    """Sort order putting the newest snapshot first."""
    return [F.col("scrape_date").desc_nulls_first(), F.col("row_key").desc()]


def recency() -> Column:
    """A struct whose maximum is the newest snapshot (NULL dates are newest)."""
    return F.struct(F.col("scrape_date").isNull(), F.col("scrape_date"), F.col("row_key"))


def _gain(prev_views: Column) -> Column:
    return F.coalesce(F.col("views") - prev_views, F.lit(0.0))


def views_gained(snapshots: DataFrame) -> DataFrame:
    """Every post snapshot with views minus the previous snapshot's views.

    The previous snapshot in ascending (date, row_key) order is the next one
    in newest-first order, so one descending sort serves both.
    """
    w = Window.partitionBy("post_id").orderBy(*newest_first())
    return (
        snapshots.where(F.col("post_id").isNotNull())
        .select("row_key", "post_id", "scrape_date", "views")
        .withColumn("views_gained", _gain(F.lead("views").over(w)))
    )


def post_latest(snapshots: DataFrame) -> DataFrame:
    """Newest snapshot of every post (25 columns) plus its last view gain."""
    w = Window.partitionBy("post_id").orderBy(*newest_first())
    cols = [c for c in SNAPSHOT_COLUMNS if c != "created_at"]
    return (
        snapshots.where(F.col("post_id").isNotNull())
        .select(*cols)
        .withColumn("_rn", F.row_number().over(w))
        .withColumn("views_gained", _gain(F.lead("views").over(w)))
        .where(F.col("_rn") == 1)
        .select(*POST_LATEST_COLUMNS)
    )


def newest_two(snapshots: DataFrame) -> DataFrame:
    """The two newest snapshots of every post, and a few more: all that :func:`post_latest` needs.

    They are found in three narrow columns, so whole rows of older snapshots are never shuffled.
    """
    w = Window.partitionBy("post_id").orderBy(*newest_first())
    posts = snapshots.where(F.col("post_id").isNotNull())
    newest = posts.select("post_id", "scrape_date", "row_key").withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    return split_by_key(posts, newest, "row_key")[0]


def newest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Which snapshot of every post is the newest, and the views of the one before it."""
    w = Window.partitionBy("post_id").orderBy(*newest_first())
    return (
        snapshots.where(F.col("post_id").isNotNull())
        .select("post_id", "id", "row_key", "scrape_date", F.lead("views").over(w).alias("views_before"), F.row_number().over(w).alias("_rn"))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def latest_rows(snapshots: DataFrame, newest: DataFrame) -> DataFrame:
    """The rows :func:`post_latest` gives for the posts in ``newest``, the result of :func:`newest_snapshots`.

    A snapshot stored more than once is taken once.
    """
    chosen = newest.select("post_id", F.col("id").alias("_id"), "views_before")
    rows = snapshots.join(chosen, "post_id").where(F.col("id") == F.col("_id"))
    once = rows.withColumn("_rn", F.row_number().over(Window.partitionBy("post_id").orderBy(*newest_first()))).where(F.col("_rn") == 1)
    return once.withColumn("views_gained", _gain(F.col("views_before"))).select(*POST_LATEST_COLUMNS)


def account_current(snapshots: DataFrame) -> DataFrame:
    """Handle, talent manager and creator of each account id's newest row, NULLs included."""
    newest = F.max_by(
        F.struct(
            F.col("username").alias("curr_user"),
            F.col("talent_manager").alias("curr_tm"),
            F.col("model_stage_name").alias("curr_model"),
        ),
        recency(),
    )
    return (
        snapshots.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(newest.alias("_a"))
        .select("user_id", "_a.curr_user", "_a.curr_tm", "_a.curr_model")
    )


def vertical_current(snapshots: DataFrame) -> DataFrame:
    """Newest non-NULL tag text per handle (NULL handles form one group)."""
    return (
        snapshots.where(F.col("verticals").isNotNull())
        .groupBy("username")
        .agg(F.max_by("verticals", recency()).alias("curr_vert"))
    )


def account_median(latest: DataFrame) -> DataFrame:
    """Exact median of latest post views per handle, over every latest post."""
    return exact_median(latest, ["username"], "views", "median_views")


def views_timeline(snapshots: DataFrame) -> DataFrame:
    """Dated post snapshots with the gain since the previous *dated* snapshot.

    Rows without a post id, scrape date or publish date are removed before the
    gain is computed.
    """
    w = Window.partitionBy("post_id").orderBy(F.col("scrape_date").desc(), F.col("row_key").desc())
    kept = snapshots.where(
        F.col("post_id").isNotNull() & F.col("scrape_date").isNotNull() & F.col("post_timestamp").isNotNull()
    )
    return kept.select(
        "scrape_date",
        F.col("post_timestamp").alias("post_date"),
        "post_id",
        "post_url",
        "username",
        F.col("model_stage_name").alias("model"),
        "team",
        F.col("talent_manager").alias("tm"),
        "views",
        _gain(F.lead("views").over(w)).alias("views_gained"),
        "row_key",
    )


def timeline_order(df: DataFrame) -> DataFrame:
    """Presentation order of the timeline: publish date, scrape date, handle."""
    return df.orderBy("post_date", "scrape_date", "username", "post_id")


def verticals_array(current_tags: DataFrame) -> DataFrame:
    """Each handle's current tag text and its split into tags (empty items kept)."""
    return current_tags.select("username", "curr_vert", split_current_tags(F.col("curr_vert")).alias("verticals_array"))
