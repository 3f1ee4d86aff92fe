"""The central scored-posts view and the flags derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.scoring import is_winner, met_multiplier, multiplier_score
from reelscope.functions.text import split_current_tags
from reelscope.schemas import MULTIPLIER_FACTOR, NOTABLE_VIEWS, WINNER_VIEWS

SCORED_COLUMNS = [
    "row_id", "post_id", "post_url", "post_timestamp", "content_type", "caption", "curr_vert",
    "verticals_array", "verticals", "trial_type", "transferred", "username", "curr_user", "acc_no",
    "owner", "talent_manager", "tm", "user_id", "tracking_link", "model", "curr_model", "team",
    "views", "likes", "comments", "followers", "x_score", "scrape_date", "views_gained",
    "median_views", "multiplier_score", "is_winner", "met_multiplier", "qm",
]


def map_owner_to_qm(df: DataFrame, owner_qm: DataFrame, owner_col: str = "employee") -> DataFrame:
    """Attach the owner's manager by exact owner text; unmapped owners get NULL.

    The map has one row per owner, so the join never repeats rows.  It is a
    small configuration table: the planner broadcasts it from its size.
    """
    qm = owner_qm.select(F.col("employee").alias("_owner"), "qm")
    return df.join(qm, df[owner_col] == qm["_owner"], "left").drop("_owner")


def post_context(
    latest: DataFrame, current: DataFrame, tags: DataFrame, owner_qm: DataFrame
) -> DataFrame:
    """Latest posts with current account attributes and manager, no median.

    ``tags`` joins by handle, ``current`` by account id (a rename therefore
    splits the tag baseline but not the account attributes).
    """
    # Plain equality: a NULL handle keeps its post with a NULL curr_vert.
    with_tags = latest.join(tags, "username", "left")
    with_current = with_tags.join(current, "user_id", "left")
    return map_owner_to_qm(with_current, owner_qm)


def scored_posts(
    latest: DataFrame,
    medians: DataFrame,
    current: DataFrame,
    tags: DataFrame,
    owner_qm: DataFrame,
    winner_views: float = WINNER_VIEWS,
    factor: float = MULTIPLIER_FACTOR,
) -> DataFrame:
    """Each latest post with its account median, attributes, multiplier and flags.

    Posts whose handle has no median row (NULL handles) drop out.
    """
    # The tables with one row per handle are joined first, so posts meet a hot handle only once.
    handles = medians.join(tags, "username", "left")
    ctx = map_owner_to_qm(latest.join(handles, "username").join(current, "user_id", "left"), owner_qm)
    views, med = F.col("views"), F.col("median_views")
    return ctx.select(
        F.col("id").alias("row_id"),
        "post_id",
        "post_url",
        "post_timestamp",
        "content_type",
        "caption",
        "curr_vert",
        split_current_tags(F.col("curr_vert")).alias("verticals_array"),
        "verticals",
        F.col("trial").alias("trial_type"),
        "transferred",
        "username",
        "curr_user",
        "acc_no",
        F.col("employee").alias("owner"),
        "talent_manager",
        F.col("curr_tm").alias("tm"),
        "user_id",
        "tracking_link",
        F.col("model_stage_name").alias("model"),
        "curr_model",
        "team",
        "views",
        "likes",
        "comments",
        "followers",
        "x_score",
        "scrape_date",
        "views_gained",
        "median_views",
        multiplier_score(views, med).alias("multiplier_score"),
        is_winner(views, winner_views).alias("is_winner"),
        met_multiplier(views, med, winner_views, factor).alias("met_multiplier"),
        "qm",
    )


def outlier_flags(
    latest: DataFrame, medians: DataFrame, winner_views: float = WINNER_VIEWS, factor: float = MULTIPLIER_FACTOR
) -> DataFrame:
    """Score latest posts against the absolute threshold and their account median."""
    views, med = F.col("views"), F.col("median_views")
    return latest.join(medians, "username", "inner").select(
        "post_id",
        "views",
        "median_views",
        multiplier_score(views, med).alias("multiplier_score"),
        is_winner(views, winner_views).alias("is_winner"),
        met_multiplier(views, med, winner_views, factor).alias("met_multiplier"),
    )


def notable_posts(latest: DataFrame, threshold: float = NOTABLE_VIEWS) -> DataFrame:
    """Every latest post with the dashboard's notable marker."""
    return latest.select("post_id", "views", (F.col("views") >= F.lit(threshold)).alias("is_notable"))


def join_active_models(latest: DataFrame, model_config: DataFrame) -> DataFrame:
    """Latest posts whose creator is configured active (exact name match).

    A semi-join never repeats posts, even if a name is configured twice.
    """
    active = model_config.where(F.col("is_active")).select(F.col("model_name").alias("model_stage_name"))
    return latest.join(active, "model_stage_name", "left_semi")


def join_assigned_model(latest: DataFrame, account_model: DataFrame) -> DataFrame:
    """Older current-creator rule: the post's creator if it equals the assigned one."""
    assigned = account_model.select("user_id", F.col("model_name").alias("assigned_model"))
    return latest.join(assigned, "user_id", "left").select(
        "post_id",
        F.col("model_stage_name").alias("model"),
        "assigned_model",
        F.when(F.col("model_stage_name") == F.col("assigned_model"), F.col("model_stage_name")).alias("curr_model"),
    )
