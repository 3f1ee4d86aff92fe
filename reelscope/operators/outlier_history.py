"""When each post first counted as an outlier, as the tables stood on every past day.

Nothing is recomputed per day.  A post's latest snapshot holds from its scrape
day until the post's next one, so a post is a row of such spans.  A handle's
median can change only on days on which one of its posts starts or ends a span.
:func:`medians_over_time` finds the median after each of those days, and each
span is then compared with the few medians that held during it.

One task follows the medians of a handle through its days.  Only for a handle
with very many different values is this done in two steps, like in
:func:`reelscope.operators.quantiles.exact_median`: first with counts per value
bucket and day, then separately within the buckets that hold a middle rank.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.scoring import is_winner, met_multiplier
from reelscope.operators.quantiles import value_bucket
from reelscope.schemas import MULTIPLIER_FACTOR, WINNER_VIEWS
from reelscope.sources.tables import stored


def latest_spans(snapshots: DataFrame) -> DataFrame:
    """post_id, username, views, since, until: what a post's latest snapshot said from ``since`` to the day before ``until``.

    ``until`` is null for the newest snapshot.  Of several snapshots of one day
    the greatest ``row_key`` counts; undated ones count nowhere.
    """
    following = F.lead("scrape_date").over(Window.partitionBy("post_id").orderBy("scrape_date", "row_key"))
    dated = snapshots.where(F.col("post_id").isNotNull() & F.col("scrape_date").isNotNull())
    return (
        dated.select("post_id", "row_key", "username", "views", F.col("scrape_date").alias("since"), "scrape_date")
        .withColumn("until", following)
        .where(F.col("until").isNull() | (F.col("until") > F.col("since")))
        .select("post_id", "username", "views", "since", "until")
    )


def _at_ranks(day: np.ndarray, value: np.ndarray, change: np.ndarray, ask_day: np.ndarray, ask_rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each (day, rank) asked in day order, the value of that rank among all present and the number of smaller ones.

    ``change`` says how many of ``value`` come (or go, if negative) on ``day``.
    Memory follows the number of distinct values.
    """
    values, code = np.unique(value, return_inverse=True)
    order = np.argsort(day, kind="stable")
    day, code, change = day[order], code[order], change[order]
    present, found, below = np.zeros(len(values), np.int64), np.zeros(len(ask_day), np.int64), np.zeros(len(ask_day), np.int64)
    days, first = np.unique(ask_day, return_index=True)
    done = 0
    for until, a, z in zip(np.searchsorted(day, days, "right"), first, np.append(first[1:], len(ask_day))):
        np.add.at(present, code[done:until], change[done:until])
        done = until
        upto = np.cumsum(present)
        found[a:z] = np.searchsorted(upto, ask_rank[a:z])
        below[a:z] = upto[found[a:z]] - present[found[a:z]]
    return values[found], below


def _numbers(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table[n].to_numpy() for n in names]


def _middle_ranks(changes: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Per day with any posts, twice: the day, and the lower and the upper middle rank."""
    day, change = _numbers(changes, "day", "change")
    days, at = np.unique(day, return_inverse=True)
    posts = np.cumsum(np.bincount(at, change)).astype(np.int64)
    days, posts = days[posts > 0], posts[posts > 0]
    return np.repeat(days, 2), np.stack([(posts + 1) // 2, posts // 2 + 1], 1).ravel()


def _middles(key: tuple, changes: pa.Table) -> pa.Table:
    """The two middle values after each day of one handle."""
    day, rank = _middle_ranks(changes)
    value, _ = _at_ranks(*_numbers(changes, "day", "views", "change"), day, rank)
    return pa.table({"username": pa.repeat(key[0], len(rank)), "day": pa.array(day, pa.int32()), "views": value})


def _middle_buckets(key: tuple, changes: pa.Table) -> pa.Table:
    """The buckets of the two middle values after each day of one handle, and their ranks within these."""
    day, rank = _middle_ranks(changes)
    bucket, below = _at_ranks(*_numbers(changes, "day", "bucket", "change"), day, rank)
    return pa.table({"username": pa.repeat(key[0], len(rank)), "bucket": bucket, "day": pa.array(day, pa.int32()), "rank": rank - below})


def _middles_in_bucket(key: tuple, changes: pa.Table, asked: pa.Table) -> pa.Table:
    """The values at the asked ranks of one handle's bucket; most buckets are never asked."""
    day, rank = _numbers(asked.sort_by("day"), "day", "rank")
    value = _at_ranks(*_numbers(changes, "day", "views", "change"), day, rank)[0] if len(rank) else np.zeros(0)
    return pa.table({"username": pa.repeat(key[0], len(rank)), "day": pa.array(day, pa.int32()), "views": value})


def medians_over_time(spans: DataFrame, most: int = 1_000_000) -> DataFrame:
    """username, day, median_views: the exact median of a handle's latest views from ``day`` until its next row.

    Null views are ignored, and days without any other leave no row.  Days are
    whole days since 1970.  A handle with more than ``most`` different changes
    is split by value buckets.
    """
    counted = spans.where(F.col("username").isNotNull() & F.col("views").isNotNull())
    begins = counted.select("username", "views", F.unix_date("since").alias("day"), F.lit(1).alias("n"))
    ends = counted.where(F.col("until").isNotNull()).select("username", "views", F.unix_date("until").alias("day"), F.lit(-1).alias("n"))
    # Read several times below, so it is written once.
    changes = stored(begins.unionByName(ends).groupBy("username", "views", "day").agg(F.sum("n").alias("change")), "median-changes")
    large = changes.groupBy("username").count().where(F.col("count") > most).select("username")
    middle = "username string, day int, views double"
    usual = changes.join(large, "username", "left_anti").groupBy("username").applyInArrow(_middles, middle)
    hot = changes.join(large, "username", "left_semi").withColumn("bucket", value_bucket(F.col("views")))
    asked = hot.groupBy("username", "bucket", "day").agg(F.sum("change").alias("change")).groupBy("username").applyInArrow(
        _middle_buckets, "username string, bucket long, day int, rank long")
    split = hot.groupBy("username", "bucket").cogroup(asked.groupBy("username", "bucket")).applyInArrow(_middles_in_bucket, middle)
    halves = F.lit(0.5) * F.min("views") + F.lit(0.5) * F.max("views")
    return usual.unionByName(split).groupBy("username", "day").agg(
        F.when(F.min("views") == F.max("views"), F.min("views")).otherwise(halves).alias("median_views"))


def outlier_history(snapshots: DataFrame, winner_views: float = WINNER_VIEWS, factor: float = MULTIPLIER_FACTOR) -> DataFrame:
    """One row per post that was an outlier on any scrape day, with its values on the first such day."""
    spans = latest_spans(snapshots)
    medians = medians_over_time(spans)
    # At most one entry per day and handle.
    series = medians.groupBy("username").agg(
        F.array_sort(F.collect_list(F.struct("day", "median_views"))).alias("series"),
        F.min(F.when(F.col("median_views") > 0, F.col("median_views"))).alias("least_median"),
    )
    since, until, views = F.unix_date("since"), F.unix_date("until"), F.col("views")

    def met_during(entry, at):
        """Whether the post was an outlier under the median ``entry`` of the series, which holds until the next one."""
        ends = F.get("series", at + 1)["day"]
        held = (ends.isNull() | (ends > since)) & (until.isNull() | (entry["day"] < until))
        return held & met_multiplier(views, entry["median_views"], winner_views, factor)

    # The lowest median of all decides quickly for most spans.
    ever = met_multiplier(views, F.col("least_median"), winner_views, factor)
    first = F.when(ever, F.get(F.filter("series", met_during), F.lit(0)))
    last = F.element_at("series", -1)["median_views"]
    judged = spans.where(F.col("username").isNotNull() & views.isNotNull()).join(series, "username").select(
        "post_id", "username", "views", "since", first.alias("first"),
        (until.isNull() & met_multiplier(views, last, winner_views, factor)).alias("still"))
    hits = judged.where(F.col("first").isNotNull()).select(
        "post_id", F.greatest("since", F.date_from_unix_date("first.day")).alias("first_outlier_date"), "username", "views",
        F.col("first.median_views").alias("median_views"), is_winner(views, winner_views).alias("is_winner"), "still")
    earliest = F.min_by(F.struct("first_outlier_date", "username", "views", "median_views", "is_winner"), "first_outlier_date")
    return hits.groupBy("post_id").agg(earliest.alias("_f"), F.coalesce(F.bool_or("still"), F.lit(False)).alias("still_outlier")).select(
        "post_id", "_f.*", "still_outlier")


# The same by recomputing every table for every scrape day, for DuckDB.
OUTLIER_HISTORY_SQL = """
WITH days AS (SELECT DISTINCT scrape_date AS day FROM snapshots WHERE scrape_date IS NOT NULL),
latest AS (
    SELECT d.day, s.post_id, s.username, s.views FROM days d JOIN snapshots s ON s.scrape_date <= d.day
    WHERE s.post_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY d.day, s.post_id ORDER BY s.scrape_date DESC, s.row_key DESC) = 1),
medians AS (SELECT day, username, quantile_cont(views, 0.5) AS median_views FROM latest GROUP BY day, username),
flags AS (
    SELECT day, post_id, username, views, median_views, views >= 100000 AS is_winner,
        views >= 100000 OR (median_views > 0 AND views / median_views >= 2.5) AS met_multiplier
    FROM latest JOIN medians USING (day, username)),
first_days AS (
    SELECT * FROM flags WHERE met_multiplier QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY day) = 1),
last_day AS (SELECT post_id FROM flags WHERE met_multiplier AND day = (SELECT max(day) FROM days))
SELECT post_id, day AS first_outlier_date, username, views, median_views, is_winner,
    post_id IN (SELECT post_id FROM last_day) AS still_outlier
FROM first_days
"""
