"""Reference SQL for DuckDB over the same tables (registered as views under
their names).  Each constant states what one query returns in plain SQL; the
tests compare the Spark plans with them.  They are specifications, not the
implementation: the Spark jobs never run them.
"""

from __future__ import annotations

# Shared definitions: latest row per post with its gain, current account
# attributes, current tags and medians.
_DERIVED = """
post_ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY post_id ORDER BY scrape_date DESC NULLS FIRST, row_key DESC) AS rn,
        lag(views) OVER (PARTITION BY post_id ORDER BY scrape_date ASC NULLS LAST, row_key ASC) AS prev_views
    FROM snapshots WHERE post_id IS NOT NULL
),
post_latest AS (
    SELECT id, row_key, post_url, post_id, post_timestamp, content_type, caption, verticals, comments, likes,
        views, scrape_date, username, model_stage_name, x_score, followers, employee, tracking_link, acc_no,
        trial, is_shared_to_feed, user_id, talent_manager, team, transferred,
        COALESCE(views - prev_views, 0) AS views_gained
    FROM post_ranked WHERE rn = 1
),
account_current AS (
    SELECT user_id, username AS curr_user, talent_manager AS curr_tm, model_stage_name AS curr_model FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY scrape_date DESC NULLS FIRST, row_key DESC) AS rn
        FROM snapshots WHERE user_id IS NOT NULL) WHERE rn = 1
),
vertical_current AS (
    SELECT username, verticals AS curr_vert FROM (
        SELECT *, row_number() OVER (PARTITION BY username ORDER BY scrape_date DESC NULLS FIRST, row_key DESC) AS rn
        FROM snapshots WHERE verticals IS NOT NULL) WHERE rn = 1
),
account_median AS (
    SELECT username, quantile_cont(views, 0.5) AS median_views FROM post_latest GROUP BY username
),
post_context AS (
    SELECT p.*, v.curr_vert, a.curr_user, a.curr_tm, a.curr_model, o.qm
    FROM post_latest p
    LEFT JOIN vertical_current v ON p.username = v.username
    LEFT JOIN account_current a ON p.user_id = a.user_id
    LEFT JOIN owner_qm o ON p.employee = o.employee
),
scored_posts AS (
    SELECT c.id AS row_id, c.post_id, c.post_url, c.post_timestamp, c.content_type, c.caption, c.curr_vert,
        regexp_split_to_array(c.curr_vert, '\\s*,\\s*') AS verticals_array, c.verticals, c.trial AS trial_type,
        c.transferred, c.username, c.curr_user, c.acc_no, c.employee AS owner, c.talent_manager, c.curr_tm AS tm,
        c.user_id, c.tracking_link, c.model_stage_name AS model, c.curr_model, c.team, c.views, c.likes,
        c.comments, c.followers, c.x_score, c.scrape_date, c.views_gained, m.median_views,
        CASE WHEN m.median_views > 0
             THEN CAST(round(CAST(c.views / m.median_views AS DECIMAL(38,15)), 2) AS DECIMAL(38,2)) END
             AS multiplier_score,
        c.views >= 100000 AS is_winner,
        (c.views >= 100000) OR (m.median_views > 0 AND c.views / m.median_views >= 2.5) AS met_multiplier,
        c.qm
    FROM post_context c JOIN account_median m ON c.username = m.username
),
timeline AS (
    SELECT scrape_date, post_timestamp AS post_date, post_id, post_url, username, model_stage_name AS model,
        team, talent_manager AS tm, views,
        COALESCE(views - lag(views) OVER (PARTITION BY post_id ORDER BY scrape_date, row_key), 0) AS views_gained
    FROM snapshots
    WHERE post_id IS NOT NULL AND scrape_date IS NOT NULL AND post_timestamp IS NOT NULL
)
"""


def _with(select: str) -> str:
    return f"WITH {_DERIVED}\n{select}"


def _rate(w: str, t: str) -> str:
    return f"CAST(round(CAST({w} AS DECIMAL(18,0)) * 100 / CAST({t} AS DECIMAL(18,0)), 2) AS DECIMAL(38,2))"


POST_LATEST_SQL = _with("SELECT * FROM post_latest")
ACCOUNT_CURRENT_SQL = _with("SELECT * FROM account_current")
VERTICAL_CURRENT_SQL = _with("SELECT * FROM vertical_current")
ACCOUNT_MEDIAN_SQL = _with("SELECT * FROM account_median")
SCORED_POSTS_SQL = _with("SELECT * FROM scored_posts")
VIEWS_TIMELINE_SQL = _with(
    "SELECT * FROM timeline ORDER BY post_date NULLS FIRST, scrape_date NULLS FIRST, username NULLS FIRST, "
    "post_id NULLS FIRST"
)
VIEWS_GAINED_SQL = """
SELECT row_key, post_id, scrape_date, views,
    COALESCE(views - lag(views) OVER (PARTITION BY post_id ORDER BY scrape_date ASC NULLS LAST, row_key), 0)
        AS views_gained
FROM snapshots WHERE post_id IS NOT NULL
"""
VERTICALS_ARRAY_SQL = _with(
    "SELECT username, curr_vert, regexp_split_to_array(curr_vert, '\\s*,\\s*') AS verticals_array "
    "FROM vertical_current"
)
OUTLIER_FLAGS_SQL = _with(
    "SELECT post_id, views, median_views, multiplier_score, is_winner, met_multiplier FROM scored_posts"
)
NOTABLE_POSTS_SQL = _with("SELECT post_id, views, views >= 50000 AS is_notable FROM post_latest")
MAP_OWNER_TO_QM_SQL = _with(
    "SELECT p.post_id, p.employee AS owner, o.qm FROM post_latest p LEFT JOIN owner_qm o ON p.employee = o.employee"
)
JOIN_ACTIVE_MODELS_SQL = _with(
    "SELECT post_id, model_stage_name AS model FROM post_latest "
    "WHERE model_stage_name IN (SELECT model_name FROM model_config WHERE is_active)"
)
JOIN_ASSIGNED_MODEL_SQL = _with(
    "SELECT p.post_id, p.model_stage_name AS model, a.model_name AS assigned_model, "
    "CASE WHEN p.model_stage_name = a.model_name THEN p.model_stage_name END AS curr_model "
    "FROM post_latest p LEFT JOIN account_model a ON p.user_id = a.user_id"
)
PENDING_EXPORTS_SQL = _with(
    "SELECT post_id, username, views, median_views, multiplier_score, is_winner FROM scored_posts "
    "WHERE met_multiplier AND NOT transferred"
)
FILTER_DATE_RANGE_SQL = _with(
    "SELECT post_id, post_timestamp FROM scored_posts "
    "WHERE post_timestamp >= DATE '2026-02-01' AND post_timestamp <= DATE '2026-02-28'"
)
FILTER_MULTI_SELECT_SQL = _with(
    "SELECT post_id, username, team, qm, tm FROM scored_posts WHERE team IN ('Team North', 'Team East')"
)
FILTER_ACTIVE_FALLBACK_SQL = _with(
    "SELECT post_id, model FROM scored_posts WHERE model IN (SELECT model_name FROM model_config WHERE is_active)"
)
FILTER_VERTICALS_SQL = _with(
    "SELECT post_id, curr_vert FROM scored_posts WHERE curr_vert ILIKE '%art%' OR curr_vert ILIKE '%Food%'"
)
FILTER_REELS_SQL = _with("SELECT post_id, content_type FROM scored_posts WHERE content_type ILIKE '%reel%'")
FILTER_SCALAR_PARAMS_SQL = _with(
    "SELECT post_id, model_stage_name AS model, username, team FROM post_context "
    "WHERE team = 'Team South' AND curr_vert ILIKE '%fit%'"
)
FILTER_LOOKBACK_SQL = _with(
    "SELECT post_id, scrape_date, views_gained FROM timeline WHERE scrape_date >= DATE '2026-03-31' - 21"
)
WINNER_STATS_MODEL_SQL = _with(
    "SELECT model_stage_name AS model, team, count(*) AS total_posts, "
    "count(*) FILTER (WHERE views >= 100000) AS winner_count, "
    f"{_rate('count(*) FILTER (WHERE views >= 100000)', 'count(*)')} AS winner_rate_pct "
    "FROM post_latest GROUP BY 1, 2 ORDER BY winner_count DESC, total_posts DESC, model NULLS FIRST, team NULLS FIRST"
)
WINNER_STATS_ACCOUNT_SQL = _with(
    "SELECT username, acc_no, model_stage_name AS model, team, employee AS owner, "
    "(SELECT qm FROM owner_qm o WHERE o.employee = c.employee) AS qm, curr_tm AS tm, count(*) AS total_posts, "
    "count(*) FILTER (WHERE views >= 100000) AS winner_count, "
    f"{_rate('count(*) FILTER (WHERE views >= 100000)', 'count(*)')} AS winner_rate_pct "
    "FROM post_context c GROUP BY username, acc_no, model_stage_name, team, employee, curr_tm"
)
WINNER_STATS_BY_QM_SQL = _with(
    "SELECT qm, count(*) AS total_posts, count(*) FILTER (WHERE is_winner) AS winner_count, "
    "count(*) FILTER (WHERE met_multiplier) AS outlier_count, "
    f"{_rate('count(*) FILTER (WHERE is_winner)', 'count(*)')} AS winner_rate_pct FROM scored_posts GROUP BY qm"
)
VERTICAL_WINNER_STATS_SQL = _with(
    "SELECT vertical, count(*) AS total_posts, count(*) FILTER (WHERE is_winner) AS winner_count, "
    f"{_rate('count(*) FILTER (WHERE is_winner)', 'count(*)')} AS winner_rate_pct FROM ("
    "  SELECT DISTINCT post_id, trim(t.v) AS vertical, is_winner "
    "  FROM scored_posts, unnest(string_split(curr_vert, ',')) AS t(v) WHERE curr_vert IS NOT NULL"
    ") WHERE vertical <> '' GROUP BY vertical"
)
_ACTIVE = "(SELECT model_name FROM model_config WHERE is_active)"
DASHBOARD_WINNER_COUNT_SQL = _with(
    f"SELECT count(*) FILTER (WHERE is_winner) AS winner_count FROM scored_posts WHERE model IN {_ACTIVE}"
)
DASHBOARD_TOP_REELS_SQL = _with(
    "SELECT post_url, post_timestamp, model, username, acc_no, owner, qm, tm, curr_vert, views, multiplier_score, "
    f"median_views, is_winner, trial_type FROM scored_posts WHERE model IN {_ACTIVE} "
    "ORDER BY views DESC NULLS FIRST, post_id LIMIT 50"
)
_STACKED = (
    "SELECT CASE WHEN grouping(model_stage_name) = 0 THEN 'model' ELSE 'account' END AS entity_type, "
    "CASE WHEN grouping(model_stage_name) = 0 THEN model_stage_name ELSE username END AS entity_name, "
    "count(*) AS total_posts, count(*) FILTER (WHERE views >= 100000) AS winner_count, "
    f"{_rate('count(*) FILTER (WHERE views >= 100000)', 'count(*)')} AS winner_rate_pct "
    "FROM post_context {where} GROUP BY GROUPING SETS ((model_stage_name), (username))"
)
DASHBOARD_WINNER_STATS_SQL = _with(_STACKED.format(where=f"WHERE model_stage_name IN {_ACTIVE}"))
WINNER_STATS_SQL_SQL = _with(_STACKED.format(where=""))
DASHBOARD_TIMELINE_SQL = _with(
    "SELECT t.scrape_date, t.post_id, t.post_url, t.username, t.views_gained FROM timeline t "
    "WHERE t.post_id IN (SELECT post_id FROM scored_posts "
    f"  WHERE model IN {_ACTIVE} AND content_type ILIKE '%reel%' "
    "  ORDER BY views DESC NULLS FIRST, post_id LIMIT 20) "
    "AND t.scrape_date >= (SELECT max(scrape_date) FROM snapshots) - 21 ORDER BY t.scrape_date, t.post_id"
)
FILTER_COMBINATIONS_SQL = _with(
    f"SELECT DISTINCT qm, curr_tm AS tm, team, curr_vert FROM post_context WHERE model_stage_name IN {_ACTIVE}"
)
OWNER_WINNER_STATS_SQL = _with(
    "SELECT owner, qm, count(*) AS total_posts, count(*) FILTER (WHERE is_winner) AS winner_count, "
    "count(*) FILTER (WHERE met_multiplier) AS outlier_count, "
    f"{_rate('count(*) FILTER (WHERE is_winner)', 'count(*)')} AS winner_rate_pct FROM scored_posts GROUP BY owner, qm"
)
CONTENT_TYPE_WINNER_STATS_SQL = _with(
    "SELECT content_format, count(*) AS total_posts, count(*) FILTER (WHERE is_winner) AS winner_count, "
    "count(*) FILTER (WHERE met_multiplier) AS outlier_count, "
    f"{_rate('count(*) FILTER (WHERE is_winner)', 'count(*)')} AS winner_rate_pct, "
    f"{_rate('count(*) FILTER (WHERE met_multiplier)', 'count(*)')} AS outlier_rate_pct FROM ("
    "  SELECT *, CASE WHEN lower(trim(content_type)) LIKE '%reel%' THEN 'reel' ELSE lower(trim(content_type)) END"
    "  AS content_format FROM scored_posts) GROUP BY content_format"
)
LATE_ARRIVAL_REPORT_SQL = """
SELECT scrape_date, count(*) AS rows,
    count(*) FILTER (WHERE CAST(timezone('UTC', created_at) AS DATE) - scrape_date > 1) AS late_rows,
    CAST(max(CAST(timezone('UTC', created_at) AS DATE) - scrape_date) AS INTEGER) AS max_delay_days
FROM snapshots GROUP BY scrape_date
"""
ACCOUNT_RENAME_HISTORY_SQL = """
WITH pairs AS (
    SELECT user_id, username, min(scrape_date) AS first_seen, max(scrape_date) AS last_seen, count(*) AS rows
    FROM snapshots WHERE user_id IS NOT NULL AND username IS NOT NULL GROUP BY user_id, username)
SELECT * FROM pairs WHERE user_id IN (SELECT user_id FROM pairs GROUP BY user_id HAVING count(*) > 1)
"""
MODEL_REASSIGNMENTS_SQL = """
WITH ordered AS (
    SELECT user_id, scrape_date, row_key, model_stage_name,
        lag(model_stage_name) OVER w AS prev_model, row_number() OVER w AS rn
    FROM snapshots WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY scrape_date ASC NULLS LAST, row_key))
SELECT user_id, scrape_date AS change_date, row_key AS change_key, prev_model AS from_model,
    model_stage_name AS to_model
FROM ordered WHERE rn > 1 AND prev_model IS DISTINCT FROM model_stage_name
"""
DAILY_GAIN_BY_MODEL_SQL = _with(
    "SELECT scrape_date, model, count(DISTINCT post_id) AS posts, sum(views_gained) AS views_gained_sum, "
    "sum(views) AS views_sum FROM timeline GROUP BY scrape_date, model"
)
POST_GROWTH_CURVE_SQL = _with(
    "SELECT CAST(scrape_date - post_date AS INTEGER) AS age_days, count(*) AS snapshots, "
    "count(DISTINCT post_id) AS posts, quantile_cont(views, 0.5) AS median_views FROM timeline GROUP BY 1"
)
KPI_PERIOD_CHANGE_SQL = f"""WITH {_DERIVED},
bounds AS (
    SELECT max(scrape_date) AS hi, max(scrape_date) - 14 AS lo, max(scrape_date) - 15 AS p_hi,
           max(scrape_date) - 29 AS p_lo FROM snapshots),
agg AS (
    SELECT
        count(*) FILTER (WHERE post_timestamp BETWEEN lo AND hi) AS cp,
        count(*) FILTER (WHERE post_timestamp BETWEEN lo AND hi AND is_winner) AS cw,
        coalesce(sum(views) FILTER (WHERE post_timestamp BETWEEN lo AND hi), 0) AS cv,
        count(*) FILTER (WHERE post_timestamp BETWEEN p_lo AND p_hi) AS pp,
        count(*) FILTER (WHERE post_timestamp BETWEEN p_lo AND p_hi AND is_winner) AS pw,
        coalesce(sum(views) FILTER (WHERE post_timestamp BETWEEN p_lo AND p_hi), 0) AS pv
    FROM scored_posts, bounds),
k AS (
    SELECT 1 AS o, 'posts' AS kpi, CAST(cp AS DOUBLE) AS c, CAST(pp AS DOUBLE) AS p FROM agg
    UNION ALL SELECT 2, 'winners', CAST(cw AS DOUBLE), CAST(pw AS DOUBLE) FROM agg
    UNION ALL SELECT 3, 'winner_rate_pct', CASE WHEN cp > 0 THEN cw * 100.0 / cp END,
                     CASE WHEN pp > 0 THEN pw * 100.0 / pp END FROM agg
    UNION ALL SELECT 4, 'total_views', cv, pv FROM agg)
SELECT kpi, c AS current_value, p AS prior_value, CASE WHEN p <> 0 THEN (c - p) * 100 / p END AS change_pct
FROM k ORDER BY o
"""
EXPLODE_POST_VERTICALS_SQL = _with(
    "SELECT post_id, CAST(row_number() OVER (PARTITION BY post_id ORDER BY i) - 1 AS INTEGER) AS pos, v AS vertical "
    "FROM (SELECT post_id, trim(unnest(string_split(verticals, ','))) AS v, "
    "unnest(generate_series(1, len(string_split(verticals, ',')))) AS i FROM post_latest "
    "WHERE verticals IS NOT NULL) WHERE v <> ''"
)
_PENDING = "(SELECT * FROM scored_posts WHERE met_multiplier AND NOT transferred)"
LINK_MODELS_SQL = _with(
    "SELECT p.post_id, p.model, m.model_id IS NOT NULL AS model_found, m.model_id "
    f"FROM {_PENDING} p LEFT JOIN (SELECT alias, min(id) AS model_id FROM model_lookup GROUP BY alias) m "
    "ON p.model = m.alias"
)
MODEL_WEEKLY_TREND_SQL = _with(
    "SELECT model_stage_name AS model, CAST(date_trunc('week', post_timestamp) AS DATE) AS week_start, "
    "count(*) AS total_posts, count(*) FILTER (WHERE views >= 100000) AS winner_count, "
    "quantile_cont(views, 0.5) AS median_views FROM post_latest WHERE post_timestamp IS NOT NULL GROUP BY 1, 2"
)
ACCOUNT_OUTLIER_STREAKS_SQL = f"""WITH {_DERIVED},
days AS (
    SELECT username, post_timestamp AS day, count(*) AS posts FROM scored_posts
    WHERE met_multiplier AND post_timestamp IS NOT NULL GROUP BY 1, 2),
islands AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY username ORDER BY day) AS INTEGER) AS island FROM days)
SELECT username, min(day) AS streak_start, max(day) AS streak_end, count(*) AS days, sum(posts) AS outlier_posts
FROM islands GROUP BY username, island HAVING count(*) >= 3
"""
