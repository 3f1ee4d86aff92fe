"""Whole-table cleaning of raw deliveries: typed fields, rejects, upsert keys
and last-row-wins de-duplication.

Input rows are tagged with their source (``sheet`` or ``workbook``), file and
row number, which together order the deliveries: a later file, then a later
row, overwrites an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions import cleaning as C
from reelscope.schemas import PAYLOAD_COLUMNS
from reelscope.sources.layouts import bind_daily, bind_history

SOURCE_KEY = ["source", "file", "row_no"]
PLAIN_TEXT = ["post_url", "content_type", "caption", "verticals", "model_stage_name", "tracking_link", "trial",
              "talent_manager", "team"]


def clean_fields(bound: DataFrame, profile: str) -> list:
    """The 22 typed payload columns from bound text fields, by profile."""
    col = F.col
    out = {
        "post_id": C.clean_post_id(col("post_id")),
        "post_timestamp": C.clean_date(col("post_timestamp")),
        "scrape_date": C.clean_date(col("scrape_date")),
        "comments": C.clean_metric(col("comments"), profile),
        "likes": C.clean_metric(col("likes"), profile),
        "views": C.clean_views(col("views"), profile),
        "x_score": C.clean_metric(col("x_score"), profile),
        "followers": C.clean_metric(col("followers"), profile),
        "username": C.clean_trimmed_text(col("username")),
        "employee": C.clean_owner(col("employee"), profile),
        "acc_no": C.clean_smallint(col("acc_no"), profile),
        "user_id": C.clean_integer(col("user_id"), profile),
        "is_shared_to_feed": C.clean_flag(col("is_shared_to_feed")),
    }
    for name in PLAIN_TEXT:
        out[name] = C.clean_plain_text(col(name))
    return [out[name].alias(name) for name in PAYLOAD_COLUMNS]


def clean_sheet_rows(sheet_rows: DataFrame) -> DataFrame:
    """Daily sheet exports cleaned by the daily profile."""
    bound = bind_daily(sheet_rows)
    return bound.select(
        F.lit("sheet").alias("source"), F.col("delivery").alias("file"), "row_no", *clean_fields(bound, C.DAILY)
    )


def clean_workbook_rows(workbook_rows: DataFrame) -> DataFrame:
    """History workbook rows cleaned by the history profile."""
    bound = bind_history(workbook_rows)
    return bound.select(
        F.lit("workbook").alias("source"), F.col("workbook").alias("file"), "row_no", *clean_fields(bound, C.HISTORY)
    )


def clean_deliveries(sheet_rows: DataFrame | None, workbook_rows: DataFrame | None) -> DataFrame:
    """Both raw sources cleaned and stacked."""
    parts = []
    if sheet_rows is not None:
        parts.append(clean_sheet_rows(sheet_rows))
    if workbook_rows is not None:
        parts.append(clean_workbook_rows(workbook_rows))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reject_incomplete(cleaned: DataFrame) -> DataFrame:
    """Rows an import skips: no handle, else no parseable scrape date."""
    return cleaned.where(F.col("username").isNull() | F.col("scrape_date").isNull()).select(
        *SOURCE_KEY,
        F.when(F.col("username").isNull(), F.lit("no_username")).otherwise(F.lit("no_scrape_date")).alias("reason"),
    )


def keep_complete(cleaned: DataFrame) -> DataFrame:
    return cleaned.where(F.col("username").isNotNull() & F.col("scrape_date").isNotNull())


def row_key(post_id, username, scrape_date):
    """``{post_id}__{date}``, or ``acct__{username}__{date}`` without a post id."""
    day = F.date_format(scrape_date, "yyyy-MM-dd")
    return F.when(post_id.isNotNull(), F.concat(post_id, F.lit("__"), day)).otherwise(
        F.concat(F.lit("acct__"), username, F.lit("__"), day)
    )


def with_row_keys(kept: DataFrame) -> DataFrame:
    return kept.withColumn("row_key", row_key(F.col("post_id"), F.col("username"), F.col("scrape_date")))


def last_wins(keyed: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` tuple.

    ``max_by`` over a struct combines map-side, so a key repeated many times
    is reduced before the shuffle.
    """
    others = [c for c in keyed.columns if c not in key]
    picked = keyed.groupBy(*key).agg(
        F.max_by(F.struct(*others), F.struct(*[F.col(c) for c in order])).alias("_last")
    )
    return picked.select(*key, *[F.col(f"_last.{c}").alias(c) for c in others])


def dedup_last_wins(keyed: DataFrame) -> DataFrame:
    """Last delivered row per (source, row_key), by file name then row number."""
    return last_wins(keyed, ["source", "row_key"], ["file", "row_no"])


def sheet_redelivery_report(keyed_sheet: DataFrame) -> DataFrame:
    """Keys delivered in more than one sheet row, and whether their views disagree."""
    return (
        keyed_sheet.groupBy("row_key")
        .agg(
            F.count_distinct("file").alias("deliveries"),
            F.count(F.lit(1)).alias("rows"),
            (F.count_distinct("views") > 1).alias("views_differ"),
        )
        .where(F.col("rows") > 1)
    )
