"""The dashboard's queries: top posts, timeline, winner stats and count,
facet values and period KPIs, each one lazy plan over the derived frames."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions import filters as flt
from reelscope.functions.filters import Filters
from reelscope.functions.text import tag_items
from reelscope.operators.context import Derived
from reelscope.operators.derived import views_timeline
from reelscope.operators.stats import stacked_winner_stats

DEFAULT_TOP_LIMIT = 50
TIMELINE_POSTS = 20
LOOKBACK_DAYS = 21
KPI_DAYS = 14

TOP_REELS_COLUMNS = [
    "post_url", "post_timestamp", "model", "username", "acc_no", "owner", "qm", "tm", "curr_vert",
    "views", "multiplier_score", "median_views", "is_winner", "trial_type",
]


class Active:
    """The active creators: a configuration table, or names given directly."""

    def __init__(self, model_config: DataFrame | None = None, names: Sequence[str] | None = None):
        self.names = None if names is None and model_config is not None else list(names or ())
        self.table = None
        if self.names is None:
            self.table = model_config.where(F.col("is_active")).select(F.col("model_name").alias("_m")).distinct()

    def filter(self, df: DataFrame, f: Filters, model_col: str = "model", tm_col: str = "tm") -> DataFrame:
        """Apply every dashboard filter; without chosen models, active creators are kept if there are any."""
        if f.models or self.table is None:
            pred = flt.dashboard_predicate(f, self.names, model_col=model_col, tm_col=tm_col)
            return flt.apply(df, pred)
        pred = flt.dashboard_predicate(f, None, model_col=model_col, tm_col=tm_col)
        none_active = self.table.agg(F.count(F.lit(1))).scalar() == 0
        rows = flt.apply(df, pred).join(self.table, F.col(model_col) == F.col("_m"), "left")
        return rows.where(F.col("_m").isNotNull() | none_active).drop("_m")


def _rank(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("views").desc_nulls_first(), F.col("post_id").asc_nulls_last())


def top_reels(d: Derived, f: Filters, active: Active, limit: int | None = None) -> DataFrame:
    """Filtered top posts by views (NULL first, ties by post id); 0 or None means 50."""
    n = limit or DEFAULT_TOP_LIMIT
    rows = active.filter(d.scored, f)
    return _rank(rows).limit(n).select(*TOP_REELS_COLUMNS)


def winner_count(d: Derived, f: Filters, active: Active) -> DataFrame:
    """Exact number of filtered winners; one row, 0 when nothing matches."""
    rows = active.filter(d.scored, f)
    return rows.agg(F.count_if(F.col("is_winner")).alias("winner_count"))


def top_reel_ids(d: Derived, f: Filters, active: Active, n: int = TIMELINE_POSTS) -> DataFrame:
    rows = active.filter(d.scored.where(F.col("content_type").ilike("%reel%")), f)
    return _rank(rows).limit(n).select("post_id")


def lookback_cutoff(date_from, date_to, today) -> Column:
    """date_from if given, else (date_to, else today) minus the lookback."""
    if date_from is not None:
        return F.lit(date_from)
    end = F.lit(date_to) if date_to is not None else (today if isinstance(today, Column) else F.lit(today))
    return F.date_sub(end, LOOKBACK_DAYS)


def filter_lookback(timeline: DataFrame, date_from=None, date_to=None, today=None) -> DataFrame:
    """Keep timeline rows on or after the cutoff; gains were computed before it."""
    return timeline.where(F.col("scrape_date") >= lookback_cutoff(date_from, date_to, today))


def timeline(d: Derived, f: Filters, active: Active, today: dt.date | Column) -> DataFrame:
    """Daily gains of the 20 most-viewed filtered reels since the cutoff.

    The 20 ids are a proven-small side, so they are broadcast into a
    semi-join that runs *before* the gain window (the window is partitioned
    by post, so restricting posts first is exact); the date cut runs after.
    """
    ids = F.broadcast(top_reel_ids(d, f, active))
    rows = views_timeline(d.snapshots.join(ids, "post_id", "left_semi"))
    rows = filter_lookback(rows, f.date_from, f.date_to, today)
    return rows.select("scrape_date", "post_id", "post_url", "username", "views_gained").orderBy(
        "scrape_date", "post_id"
    )


def winner_stats(d: Derived, f: Filters, active: Active) -> DataFrame:
    """Filtered stats per creator and per handle, stacked; no median join."""
    rows = active.filter(d.context, f, model_col="model_stage_name", tm_col="curr_tm")
    return stacked_winner_stats(rows)


def filter_combinations(d: Derived) -> DataFrame:
    """Distinct (qm, tm, team, curr_vert) among latest posts of active creators."""
    active = d.active_config().select(F.col("model_name").alias("model_stage_name"))
    rows = d.context.join(active, "model_stage_name", "left_semi")
    return rows.select("qm", F.col("curr_tm").alias("tm"), "team", "curr_vert").distinct()


def filter_options(d: Derived) -> DataFrame:
    """The six facet lists as (facet, value) rows."""
    combos = filter_combinations(d)
    models = d.active_config().select(F.lit("model").alias("facet"), F.col("model_name").alias("value"))
    people = combos.select(
        F.explode(
            F.array(
                F.struct(F.lit("team").alias("facet"), F.col("team").alias("value")),
                F.struct(F.lit("qm").alias("facet"), F.col("qm").alias("value")),
                F.struct(F.lit("tm").alias("facet"), F.col("tm").alias("value")),
            )
        ).alias("_f")
    ).select("_f.facet", "_f.value")
    tags = combos.select(F.lit("vertical").alias("facet"), F.explode(tag_items(F.col("curr_vert"))).alias("value"))
    # Handles of posts under an active creator; all handles when none is active.
    active = d.active_config().select(F.col("model_name").alias("model_stage_name"))
    any_active = d.active_config().limit(1).count() > 0
    posts = d.latest.join(active, "model_stage_name", "left_semi") if any_active else d.latest
    handles = posts.select(F.lit("username").alias("facet"), F.col("username").alias("value"))
    out = models.unionByName(people).unionByName(tags).unionByName(handles)
    return out.where(F.col("value").isNotNull() & (F.col("value") != "")).distinct()


def kpi_period_change(d: Derived, date_from: dt.date | None = None, date_to: dt.date | None = None) -> DataFrame:
    """Posts, winners, winner rate and total views for a publish-date period and
    the equally long prior period, with the percentage change.

    The period ends on the newest scrape date unless given; without any, today.
    """
    if date_to is None:
        date_to = d.snapshots.agg(F.max("scrape_date")).first()[0] or dt.date.today()
    if date_from is None:
        date_from = date_to - dt.timedelta(days=KPI_DAYS)
    days = (date_to - date_from).days + 1
    prior_to = date_from - dt.timedelta(days=1)
    prior_from = date_from - dt.timedelta(days=days)
    ts = F.col("post_timestamp")
    cur = ts.between(F.lit(date_from), F.lit(date_to))
    pri = ts.between(F.lit(prior_from), F.lit(prior_to))
    rows = d.scored.where(ts.between(F.lit(prior_from), F.lit(date_to)))
    a = rows.agg(
        F.count_if(cur).alias("cp"),
        F.count_if(cur & F.col("is_winner")).alias("cw"),
        F.coalesce(F.sum(F.when(cur, F.col("views"))), F.lit(0.0)).alias("cv"),
        F.count_if(pri).alias("pp"),
        F.count_if(pri & F.col("is_winner")).alias("pw"),
        F.coalesce(F.sum(F.when(pri, F.col("views"))), F.lit(0.0)).alias("pv"),
    )

    def rate(w: str, p: str) -> Column:
        return F.when(F.col(p) > 0, F.col(w).cast("double") * 100 / F.col(p))

    kpis = a.select(
        F.explode(
            F.array(
                F.struct(F.lit("posts").alias("kpi"), F.col("cp").cast("double").alias("c"), F.col("pp").cast("double").alias("p")),
                F.struct(F.lit("winners").alias("kpi"), F.col("cw").cast("double").alias("c"), F.col("pw").cast("double").alias("p")),
                F.struct(F.lit("winner_rate_pct").alias("kpi"), rate("cw", "cp").alias("c"), rate("pw", "pp").alias("p")),
                F.struct(F.lit("total_views").alias("kpi"), F.col("cv").alias("c"), F.col("pv").alias("p")),
            )
        ).alias("k")
    )
    c, p = F.col("k.c"), F.col("k.p")
    return kpis.select(
        F.col("k.kpi").alias("kpi"),
        c.alias("current_value"),
        p.alias("prior_value"),
        F.when(p != 0, (c - p) * 100 / p).alias("change_pct"),
    )
