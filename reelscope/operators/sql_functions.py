"""Winner statistics as a SQL table function with named optional arguments.

``SELECT * FROM winner_stats(team => 'Team South', vertical => 'fit')``
returns the per-creator rows stacked on the per-handle rows.  A NULL
argument disables its predicate; equality filters drop rows whose column is
NULL; ``vertical`` is a case-insensitive LIKE with % and _ as wildcards.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from reelscope.operators.context import Derived

ROWS_VIEW = "winner_stat_rows"

WINNER_STATS_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION winner_stats(
    date_from DATE DEFAULT NULL,
    date_to DATE DEFAULT NULL,
    model STRING DEFAULT NULL,
    username STRING DEFAULT NULL,
    team STRING DEFAULT NULL,
    tm STRING DEFAULT NULL,
    qm STRING DEFAULT NULL,
    vertical STRING DEFAULT NULL,
    active_models ARRAY<STRING> DEFAULT NULL)
RETURNS TABLE (
    entity_type STRING,
    entity_name STRING,
    total_posts BIGINT,
    winner_count BIGINT,
    winner_rate_pct DECIMAL(38,2))
RETURN
SELECT
    CASE WHEN grouping_id() = 1 THEN 'model' ELSE 'account' END AS entity_type,
    CASE WHEN grouping_id() = 1 THEN r.model_stage_name ELSE r.username END AS entity_name,
    count(*) AS total_posts,
    count_if(r.views >= 100000) AS winner_count,
    CAST(round(CAST(count_if(r.views >= 100000) AS DECIMAL(18,0)) * 100
               / CAST(count(*) AS DECIMAL(18,0)), 2) AS DECIMAL(38,2)) AS winner_rate_pct
FROM {ROWS_VIEW} r
WHERE (winner_stats.date_from IS NULL OR r.post_timestamp >= winner_stats.date_from)
  AND (winner_stats.date_to IS NULL OR r.post_timestamp <= winner_stats.date_to)
  AND (winner_stats.model IS NULL OR r.model_stage_name = winner_stats.model)
  AND (winner_stats.username IS NULL OR r.username = winner_stats.username)
  AND (winner_stats.team IS NULL OR r.team = winner_stats.team)
  AND (winner_stats.tm IS NULL OR r.curr_tm = winner_stats.tm)
  AND (winner_stats.qm IS NULL OR r.qm = winner_stats.qm)
  AND (winner_stats.vertical IS NULL OR r.curr_vert ILIKE '%' || replace(winner_stats.vertical, '\\\\', '\\\\\\\\') || '%')
  AND (winner_stats.active_models IS NULL OR array_contains(winner_stats.active_models, r.model_stage_name))
GROUP BY GROUPING SETS ((r.model_stage_name), (r.username))
"""


def register_winner_stats(spark: SparkSession, d: Derived) -> None:
    """Register the row view and the ``winner_stats`` table function in this session."""
    d.context.select(
        "post_timestamp", "model_stage_name", "username", "team", "curr_tm", "qm", "curr_vert", "views"
    ).createOrReplaceTempView(ROWS_VIEW)
    spark.sql(WINNER_STATS_FUNCTION)
