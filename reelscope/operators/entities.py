"""Split flat snapshot rows into creator, account, post and snapshot tables.

Accounts are keyed by account id (rows without one by handle; rows with neither
keep a NULL account), posts by post id; every snapshot row is kept; each entity carries its newest attributes, chosen with ``max_by`` so hot
accounts combine map-side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.operators.derived import recency
from reelscope.operators.scoring import map_owner_to_qm


@dataclass
class Entities:
    creators: DataFrame
    accounts: DataFrame
    posts: DataFrame
    snapshots: DataFrame


def account_key() -> F.Column:
    return F.coalesce(F.concat(F.lit("id:"), F.col("user_id").cast("string")), F.concat(F.lit("handle:"), F.col("username")))


def normalize_entities(snapshots: DataFrame) -> Entities:
    rows = snapshots.withColumn("account_key", account_key())
    creators = rows.where(F.col("model_stage_name").isNotNull()).groupBy(F.col("model_stage_name").alias("model")).agg(
        F.count_distinct("account_key").alias("accounts"),
        F.min("scrape_date").alias("first_seen"),
        F.max("scrape_date").alias("last_seen"),
    )
    accounts = rows.where(F.col("account_key").isNotNull()).groupBy("account_key").agg(
        F.max_by(
            F.struct("user_id", "username", F.col("model_stage_name").alias("model"), "acc_no", "employee",
                     "talent_manager", "team", "verticals", "followers"),
            recency(),
        ).alias("a"),
        F.min("scrape_date").alias("first_seen"),
        F.max("scrape_date").alias("last_seen"),
    ).select("account_key", "a.*", "first_seen", "last_seen")
    posts = rows.where(F.col("post_id").isNotNull()).groupBy("post_id").agg(
        F.max_by(
            F.struct("account_key", "post_url", "post_timestamp", "content_type", "caption", "verticals", "trial",
                     "is_shared_to_feed"),
            recency(),
        ).alias("p"),
        F.count(F.lit(1)).alias("snapshots"),
        F.min("scrape_date").alias("first_scraped"),
        F.max("scrape_date").alias("last_scraped"),
    ).select("post_id", "p.*", "snapshots", "first_scraped", "last_scraped")
    facts = rows.select(
        "row_key", "post_id", "account_key", "scrape_date", "views", "likes", "comments", "x_score", "followers",
        "transferred", "created_at",
    )
    return Entities(creators, accounts, posts, facts)


def entity_posts(snapshots: DataFrame) -> DataFrame:
    """One row per post id: the newest known value of each descriptive column."""
    newest = {"trial": "trial_type"}
    columns = ["username", "post_url", "post_timestamp", "content_type", "caption", "verticals", "trial", "is_shared_to_feed"]
    return snapshots.where(F.col("post_id").isNotNull()).groupBy("post_id").agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), recency())).alias(newest.get(c, c)) for c in columns])


def entity_accounts(snapshots: DataFrame, owner_qm: DataFrame) -> DataFrame:
    """One row per handle with the attributes of its newest snapshot and its owner's manager."""
    newest = F.max_by(F.struct("user_id", "acc_no", F.col("model_stage_name").alias("stage_name"), "employee",
                               F.col("talent_manager").alias("tm")), recency())
    rows = snapshots.where(F.col("username").isNotNull()).groupBy("username").agg(newest.alias("a")).select("username", "a.*")
    return map_owner_to_qm(rows, owner_qm).select("username", "user_id", "acc_no", "stage_name", "employee", "qm", "tm")


def entity_models(snapshots: DataFrame) -> DataFrame:
    """One row per creator name with the team of its newest snapshot."""
    return snapshots.where(F.col("model_stage_name").isNotNull()).groupBy(F.col("model_stage_name").alias("stage_name")).agg(
        F.max_by("team", recency()).alias("team"))
