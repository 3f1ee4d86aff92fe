"""What changed an account: winners and its followers, new talent managers, and the day its reach shifted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.operators.quantiles import exact_median
from reelscope.schemas import WINNER_VIEWS

# Days, from its publication on, in which a post counts for an account's followers and for its own reach.
WEEK = 7


def winner_follower_gain(snapshots: DataFrame, latest: DataFrame) -> DataFrame:
    """Mean daily follower gain of each handle in the week from a winner's publication, and on its other days.

    username, winner_days, other_days, winner_gain, other_gain.  A change between
    two observed days is spread evenly over the days between them.  A handle
    observed on a single day has no gain and no row.
    """
    usable = F.col("username").isNotNull() & F.col("scrape_date").isNotNull() & F.col("followers").isNotNull()
    observed = snapshots.where(usable).groupBy("username", "scrape_date").agg(F.max_by("followers", "row_key").alias("followers"))
    by_handle = Window.partitionBy("username").orderBy("scrape_date")
    steps = observed.withColumn("_from", F.lag("scrape_date").over(by_handle)).withColumn(
        "_gain", (F.col("followers") - F.lag("followers").over(by_handle)) / F.date_diff("scrape_date", "_from")
    ).where(F.col("_from").isNotNull())
    days = steps.select("username", "_gain", F.explode(F.sequence(F.date_add("_from", 1), F.col("scrape_date"))).alias("day"))

    winners = latest.where((F.col("views") >= WINNER_VIEWS) & F.col("post_timestamp").isNotNull())
    weeks = winners.select("username", "post_timestamp").distinct().select(
        "username", F.explode(F.sequence("post_timestamp", F.date_add("post_timestamp", WEEK - 1))).alias("day")
    ).distinct().withColumn("_won", F.lit(True))
    won = F.coalesce("_won", F.lit(False))
    return days.join(weeks, ["username", "day"], "left").groupBy("username").agg(
        F.count_if(won).alias("winner_days"), F.count_if(~won).alias("other_days"),
        F.avg(F.when(won, F.col("_gain"))).alias("winner_gain"), F.avg(F.when(~won, F.col("_gain"))).alias("other_gain"))


def manager_handover_effect(snapshots: DataFrame, latest: DataFrame) -> DataFrame:
    """How an account's posts did under each successive talent manager.

    user_id, from_date, talent_manager, to_date, posts, winners, median_views,
    change (median against the previous tenure's).  Posts belong to the tenure
    in force when they were published, those before the first tenure to it.
    """
    usable = F.col("user_id").isNotNull() & F.col("scrape_date").isNotNull() & F.col("talent_manager").isNotNull()
    days = snapshots.where(usable).groupBy("user_id", "scrape_date").agg(F.max_by("talent_manager", "row_key").alias("talent_manager"))
    by_account = Window.partitionBy("user_id").orderBy("scrape_date")
    starts = days.withColumn("_old", F.lag("talent_manager").over(by_account)).where(
        F.col("_old").isNull() | (F.col("_old") != F.col("talent_manager")))
    successive = Window.partitionBy("user_id").orderBy("from_date")
    tenures = starts.select("user_id", F.col("scrape_date").alias("from_date"), "talent_manager").withColumn(
        "to_date", F.date_sub(F.lead("from_date").over(successive), 1))

    # An account has at most one tenure a day, so its list of first days stays short.
    first_days = tenures.groupBy("user_id").agg(F.sort_array(F.collect_list("from_date")).alias("_days"))
    posts = latest.where(F.col("post_timestamp").isNotNull()).select("user_id", "post_timestamp", "views").join(first_days, "user_id")
    in_force = F.array_max(F.filter("_days", lambda d: d <= F.col("post_timestamp")))
    dated = posts.select("user_id", F.coalesce(in_force, F.col("_days")[0]).alias("from_date"), "views")
    counts = dated.groupBy("user_id", "from_date").agg(F.count("*").alias("posts"), F.count_if(F.col("views") >= WINNER_VIEWS).alias("winners"))
    medians = exact_median(dated, ["user_id", "from_date"], "views", "median_views")
    none = F.lit(0).cast("long")
    return tenures.join(counts, ["user_id", "from_date"], "left").join(medians, ["user_id", "from_date"], "left").select(
        "user_id", "from_date", "talent_manager", "to_date", F.coalesce("posts", none).alias("posts"),
        F.coalesce("winners", none).alias("winners"), "median_views",
        F.try_divide("median_views", F.lag("median_views").over(successive)).alias("change"))


def account_reach_shift(snapshots: DataFrame, min_posts: int = 5) -> DataFrame:
    """The publish date that best splits a handle's posts into two levels of reach.

    username, change_date, posts_before, posts_after, factor (typical reach after
    against before) and explained (share of the variation the split removes).
    Reach is a post's views within a week, on a log scale.  Only posts with a
    whole week behind them count, at least ``min_posts`` on either side.
    """
    newest = snapshots.agg(F.max("scrape_date")).scalar()
    age = F.date_diff("scrape_date", "post_timestamp")
    early = snapshots.where(F.col("post_id").isNotNull() & F.col("views").isNotNull() & age.between(0, WEEK - 1))
    reached = early.groupBy("post_id").agg(
        F.max_by(F.struct("username", "post_timestamp", "views"), F.struct("scrape_date", "row_key")).alias("_p")).select("_p.*")
    whole = reached.where(F.col("username").isNotNull() & (F.date_diff(newest, F.col("post_timestamp")) >= WEEK - 1))
    level = F.log1p(F.greatest("views", F.lit(0.0)))
    # One row per handle and publish date; everything below stays within the date span.
    dates = whole.groupBy("username", "post_timestamp").agg(F.count("*").alias("n"), F.sum(level).alias("sum"))
    spread = whole.groupBy("username").agg(
        (F.var_pop(level) * F.count("*")).alias("variation"), (F.min(level) < F.max(level)).alias("varies")).where("varies")
    earlier = Window.partitionBy("username").orderBy("post_timestamp").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("username").orderBy("post_timestamp").rowsBetween(0, Window.unboundedFollowing)
    splits = dates.select(
        "username", "post_timestamp", F.sum("n").over(earlier).alias("posts_before"), F.sum("n").over(later).alias("posts_after"),
        (F.sum("sum").over(later) / F.sum("n").over(later) - F.sum("sum").over(earlier) / F.sum("n").over(earlier)).alias("rise")
    ).where((F.col("posts_before") >= min_posts) & (F.col("posts_after") >= min_posts))
    # What a split takes off the squared differences follows from the two means alone.
    removed = F.col("rise") ** 2 * F.col("posts_before") * F.col("posts_after") / (F.col("posts_before") + F.col("posts_after"))
    best = splits.withColumn("removed", removed).groupBy("username").agg(
        F.max_by(F.struct(F.col("post_timestamp").alias("change_date"), "posts_before", "posts_after", "rise", "removed"),
                 F.struct("removed", F.date_diff(F.lit("1970-01-01").cast("date"), "post_timestamp"))).alias("_s"))
    return best.join(spread, "username").select(
        "username", "_s.change_date", "_s.posts_before", "_s.posts_after", F.exp("_s.rise").alias("factor"),
        (F.col("_s.removed") / F.col("variation")).alias("explained"))


_LATEST = """latest AS (
    SELECT * FROM snapshots WHERE post_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY scrape_date DESC NULLS FIRST, row_key DESC) = 1)"""

# The same with a calendar per handle, looking up the observed days around each day, for DuckDB.
WINNER_FOLLOWER_GAIN_SQL = f"""
WITH {_LATEST},
observed AS (
    SELECT username, scrape_date AS day, arg_max(followers, row_key) AS followers FROM snapshots
    WHERE username IS NOT NULL AND scrape_date IS NOT NULL AND followers IS NOT NULL GROUP BY ALL),
calendar AS (
    SELECT username, CAST(unnest(generate_series(min(day) + 1, max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM observed GROUP BY username),
gains AS (
    SELECT c.username, c.day, (b.followers - a.followers) / (b.day - a.day) AS gain,
        EXISTS (SELECT 1 FROM latest l WHERE l.username = c.username AND l.views >= 100000
            AND c.day - l.post_timestamp BETWEEN 0 AND 6) AS won
    FROM calendar c
    ASOF JOIN observed a ON c.username = a.username AND c.day > a.day
    ASOF JOIN observed b ON c.username = b.username AND c.day <= b.day)
SELECT username, count(*) FILTER (WHERE won) AS winner_days, count(*) FILTER (WHERE NOT won) AS other_days,
    avg(gain) FILTER (WHERE won) AS winner_gain, avg(gain) FILTER (WHERE NOT won) AS other_gain FROM gains GROUP BY username
"""

# The same with tenures as islands of equal managers and an interval join, for DuckDB.
MANAGER_HANDOVER_EFFECT_SQL = f"""
WITH {_LATEST},
days AS (
    SELECT user_id, scrape_date AS day, arg_max(talent_manager, row_key) AS tm FROM snapshots
    WHERE user_id IS NOT NULL AND scrape_date IS NOT NULL AND talent_manager IS NOT NULL GROUP BY ALL),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY day) - row_number() OVER (PARTITION BY user_id, tm ORDER BY day) AS island FROM days),
tenures AS (
    SELECT user_id, tm, min(day) AS from_date FROM islands GROUP BY user_id, tm, island),
ranged AS (
    SELECT *, lead(from_date) OVER w - 1 AS to_date, row_number() OVER w AS nth FROM tenures
    WINDOW w AS (PARTITION BY user_id ORDER BY from_date)),
summed AS (
    SELECT t.user_id, t.from_date, t.tm, t.to_date, count(l.post_id) AS posts,
        count(*) FILTER (WHERE l.views >= 100000) AS winners, quantile_cont(l.views, 0.5) AS median_views
    FROM ranged t LEFT JOIN latest l ON l.user_id = t.user_id AND (l.post_timestamp >= t.from_date OR nth = 1 AND l.post_timestamp IS NOT NULL)
        AND (t.to_date IS NULL OR l.post_timestamp <= t.to_date) GROUP BY ALL)
SELECT user_id, from_date, tm AS talent_manager, to_date, posts, winners, median_views,
    median_views / nullif(lag(median_views) OVER (PARTITION BY user_id ORDER BY from_date), 0) AS change FROM summed
"""

# The same by trying every publish date against all posts of its handle, for DuckDB.
ACCOUNT_REACH_SHIFT_SQL = """
WITH reached AS (
    SELECT * FROM snapshots WHERE post_id IS NOT NULL AND views IS NOT NULL AND scrape_date - post_timestamp BETWEEN 0 AND 6
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY scrape_date DESC, row_key DESC) = 1),
posts AS (
    SELECT username, post_timestamp AS day, ln(1 + greatest(views, 0)) AS level FROM reached
    WHERE username IS NOT NULL AND (SELECT max(scrape_date) FROM snapshots) - post_timestamp >= 6),
splits AS (
    SELECT d.username, d.day, count(*) FILTER (WHERE p.day < d.day) AS before, count(*) FILTER (WHERE p.day >= d.day) AS after,
        avg(level) FILTER (WHERE p.day < d.day) AS low, avg(level) FILTER (WHERE p.day >= d.day) AS high,
        before * var_pop(level) FILTER (WHERE p.day < d.day) + after * var_pop(level) FILTER (WHERE p.day >= d.day) AS error,
        count(*) * var_pop(level) AS whole
    FROM (SELECT DISTINCT username, day FROM posts) d JOIN posts p USING (username) GROUP BY ALL
    HAVING before >= 5 AND after >= 5 AND min(level) < max(level))
SELECT username, day AS change_date, before AS posts_before, after AS posts_after, exp(high - low) AS factor, 1 - error / whole AS explained
FROM splits QUALIFY row_number() OVER (PARTITION BY username ORDER BY error, day) = 1
"""
