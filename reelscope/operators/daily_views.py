"""A gap-free daily view series of every post, for growth charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_views_filled(snapshots: DataFrame) -> DataFrame:
    """post_id, day, views, views_gained, is_observed for every day from a post's first to its last snapshot.

    Days without a snapshot lie on the straight line between their neighbours,
    so a gain across a gap is spread evenly over its days.  Snapshots without a
    post, date or views are ignored; of several of one day the greatest
    ``row_key`` counts.
    """
    by_post = Window.partitionBy("post_id").orderBy("scrape_date", "row_key")
    usable = F.col("post_id").isNotNull() & F.col("scrape_date").isNotNull() & F.col("views").isNotNull()
    rows = snapshots.where(usable).select("post_id", "scrape_date", "row_key", "views")
    # The last row of each day, then the day before it: both windows read one sort.
    next_day = F.lead("scrape_date").over(by_post)
    observed = rows.withColumn("_next", next_day).where(F.col("_next").isNull() | (F.col("_next") > F.col("scrape_date")))
    observed = observed.withColumn("_from", F.lag("scrape_date").over(by_post)).withColumn("_base", F.lag("views").over(by_post))
    length = F.coalesce(F.date_diff("scrape_date", "_from"), F.lit(1))
    steps = observed.withColumn("_length", length).withColumn("_step", F.explode(F.sequence(F.lit(1), F.col("_length"))))

    def views_at(step):
        on_line = F.col("_base") + (F.col("views") - F.col("_base")) * step / F.col("_length")
        return F.when(step == F.col("_length"), F.col("views")).when(step == 0, F.col("_base")).otherwise(on_line)

    step = F.col("_step")
    gained = F.coalesce(views_at(step) - views_at(step - 1), F.lit(0.0))
    return steps.select(
        "post_id", F.date_add("scrape_date", step - F.col("_length")).alias("day"), views_at(step).alias("views"),
        gained.alias("views_gained"), (step == F.col("_length")).alias("is_observed"))


# The same with a calendar per post and the nearest scraped days looked up for each day, for DuckDB.
DAILY_VIEWS_FILLED_SQL = """
WITH observed AS (
    SELECT post_id, scrape_date AS day, arg_max(views, row_key) AS views FROM snapshots
    WHERE post_id IS NOT NULL AND scrape_date IS NOT NULL AND views IS NOT NULL GROUP BY ALL),
calendar AS (
    SELECT post_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
    FROM observed GROUP BY post_id),
around AS (
    SELECT c.post_id, c.day, a.day AS day_before, a.views AS before, b.day AS day_after, b.views AS after
    FROM calendar c
    ASOF JOIN observed a ON c.post_id = a.post_id AND c.day >= a.day
    ASOF JOIN observed b ON c.post_id = b.post_id AND c.day <= b.day),
filled AS (
    SELECT post_id, day, day = day_before AS is_observed, CASE WHEN day = day_before THEN before
        ELSE before + (after - before) * (day - day_before) / (day_after - day_before) END AS views FROM around)
SELECT post_id, day, views, coalesce(views - lag(views) OVER (PARTITION BY post_id ORDER BY day), 0) AS views_gained,
    is_observed FROM filled
"""
