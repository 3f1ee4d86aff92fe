"""Named jobs: each takes ``(spark, data_dir)``, reads the folder's tables and
returns the job's result as a DataFrame.

These are the entry points a scheduler or notebook calls.  Read-only jobs
return one lazy plan; jobs that write keep their stored tables in a fresh
folder under the cluster's checkpoint root (see :mod:`reelscope.session`) and
return the stored result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.filters import Filters, ScalarArgs, date_range, scalar_predicate
from reelscope.operators import account_trends, approx, audit, cleaning, daily_views, dashboard, derived, entities, export, forecast
from reelscope.operators import identity, outlier_history as outliers, quarantine, remakes, reports, scoring, stats
from reelscope.operators.context import Derived
from reelscope.operators.dashboard import Active
from reelscope.operators.sql_functions import register_winner_stats
from reelscope.plans import exports as export_plans
from reelscope.plans import imports
from reelscope.plans.merge import inserted_defaults
from reelscope.plans.migrate import drop_legacy_columns
from reelscope.plans.refresh import refresh_derived
from reelscope.plans.store import TableStore
from reelscope.session import new_run_dir
from reelscope.sources.json_batches import expand_batches
from reelscope.sources.layouts import bind_daily, bind_history
from reelscope.sources.tables import read_table, table_path


def _derived(spark: SparkSession, data_dir: str, owner_qm: bool = True, model_config: bool = True) -> Derived:
    return Derived(
        read_table(spark, data_dir, "snapshots"),
        read_table(spark, data_dir, "owner_qm") if owner_qm else None,
        read_table(spark, data_dir, "model_config") if model_config else None,
    )


# ---------------------------------------------------------------- derived tables


def post_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _derived(spark, data_dir, False, False).latest


def views_gained(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived.views_gained(read_table(spark, data_dir, "snapshots"))


def views_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    tl = derived.views_timeline(read_table(spark, data_dir, "snapshots"))
    return derived.timeline_order(tl).drop("row_key")


def account_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived.account_current(read_table(spark, data_dir, "snapshots"))


def vertical_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived.vertical_current(read_table(spark, data_dir, "snapshots"))


def verticals_array(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived.verticals_array(derived.vertical_current(read_table(spark, data_dir, "snapshots")))


def account_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return _derived(spark, data_dir, False, False).medians


# ---------------------------------------------------------------- scoring


def scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _derived(spark, data_dir, True, False).scored


def outlier_flags(
    spark: SparkSession, data_dir: str, winner_views: float = 100_000.0, factor: float = 2.5
) -> DataFrame:
    d = _derived(spark, data_dir, False, False)
    return scoring.outlier_flags(d.latest, d.medians, winner_views, factor)


def notable_posts(spark: SparkSession, data_dir: str, threshold: float = 50_000.0) -> DataFrame:
    return scoring.notable_posts(_derived(spark, data_dir, False, False).latest, threshold)


def map_owner_to_qm(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _derived(spark, data_dir, True, False)
    return scoring.map_owner_to_qm(d.latest, d.owner_qm).select("post_id", F.col("employee").alias("owner"), "qm")


def join_active_models(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _derived(spark, data_dir, False, True)
    return scoring.join_active_models(d.latest, d.model_config).select(
        "post_id", F.col("model_stage_name").alias("model")
    )


def join_assigned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _derived(spark, data_dir, False, False)
    return scoring.join_assigned_model(d.latest, read_table(spark, data_dir, "account_model"))


def pending_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return export.pending_exports(_derived(spark, data_dir, True, False).scored).select(
        "post_id", "username", "views", "median_views", "multiplier_score", "is_winner"
    )


# ---------------------------------------------------------------- filters


def filter_date_range(
    spark: SparkSession, data_dir: str, date_from: dt.date | None = dt.date(2026, 2, 1),
    date_to: dt.date | None = dt.date(2026, 2, 28),
) -> DataFrame:
    scored = _derived(spark, data_dir, True, False).scored
    pred = date_range(F.col("post_timestamp"), date_from, date_to)
    return scored.where(pred).select("post_id", "post_timestamp")


def filter_multi_select(
    spark: SparkSession, data_dir: str, usernames="", teams="Team North, Team East,", qms="", tms=""
) -> DataFrame:
    scored = _derived(spark, data_dir, True, False).scored
    f = Filters.of(usernames=usernames, teams=teams, qms=qms, tms=tms)
    return Active(names=[]).filter(scored, f).select("post_id", "username", "team", "qm", "tm")


def filter_active_fallback(spark: SparkSession, data_dir: str, models="", active=None) -> DataFrame:
    d = _derived(spark, data_dir, True, True)
    chosen = Active(d.model_config) if active is None else Active(names=list(active))
    return chosen.filter(d.scored, Filters.of(models=models)).select("post_id", "model")


def filter_verticals(spark: SparkSession, data_dir: str, verticals="art, Food") -> DataFrame:
    scored = _derived(spark, data_dir, True, False).scored
    f = Filters.of(verticals=verticals)
    return Active(names=[]).filter(scored, f).select("post_id", "curr_vert")


def filter_reels(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _derived(spark, data_dir, True, False).scored
    return scored.where(F.col("content_type").ilike("%reel%")).select("post_id", "content_type")


def filter_scalar_params(
    spark: SparkSession, data_dir: str, args: ScalarArgs = ScalarArgs(team="Team South", vertical="fit")
) -> DataFrame:
    d = _derived(spark, data_dir, True, False)
    pred = scalar_predicate(args)
    rows = d.context.withColumnRenamed("curr_tm", "tm")
    return rows.where(pred).select("post_id", F.col("model_stage_name").alias("model"), "username", "team")


def filter_lookback(
    spark: SparkSession, data_dir: str, date_from: dt.date | None = None, date_to: dt.date | None = None,
    today: dt.date = dt.date(2026, 3, 31),
) -> DataFrame:
    tl = derived.views_timeline(read_table(spark, data_dir, "snapshots"))
    return dashboard.filter_lookback(tl, date_from, date_to, today).select(
        "post_id", "scrape_date", "views_gained"
    )


# ---------------------------------------------------------------- dashboard


def dashboard_top_reels(
    spark: SparkSession, data_dir: str, filters: Filters = Filters(), limit: int | None = None
) -> DataFrame:
    d = _derived(spark, data_dir)
    return dashboard.top_reels(d, filters, Active(d.model_config), limit)


def dashboard_timeline(
    spark: SparkSession, data_dir: str, filters: Filters = Filters(), today: dt.date | None = None
) -> DataFrame:
    """``today`` defaults to the newest scrape date in the table (a scalar subquery of the same plan)."""
    d = _derived(spark, data_dir)
    newest = today or d.snapshots.agg(F.max("scrape_date")).scalar()
    return dashboard.timeline(d, filters, Active(d.model_config), newest)


def dashboard_winner_stats(spark: SparkSession, data_dir: str, filters: Filters = Filters()) -> DataFrame:
    d = _derived(spark, data_dir)
    return dashboard.winner_stats(d, filters, Active(d.model_config))


def dashboard_winner_count(spark: SparkSession, data_dir: str, filters: Filters = Filters()) -> DataFrame:
    d = _derived(spark, data_dir)
    return dashboard.winner_count(d, filters, Active(d.model_config))


def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.filter_options(_derived(spark, data_dir))


def filter_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.filter_combinations(_derived(spark, data_dir))


def kpi_period_change(
    spark: SparkSession, data_dir: str, date_from: dt.date | None = None, date_to: dt.date | None = None
) -> DataFrame:
    return dashboard.kpi_period_change(_derived(spark, data_dir, True, False), date_from, date_to)


# ---------------------------------------------------------------- statistics


def winner_stats_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.winner_stats_model(_derived(spark, data_dir, False, False).latest)


def winner_stats_account(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _derived(spark, data_dir, True, False)
    return stats.winner_stats_account(d.latest, d.current, d.owner_qm)


def winner_stats_by_qm(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.winner_stats_by_qm(_derived(spark, data_dir, True, False).scored)


def vertical_winner_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.vertical_winner_stats(_derived(spark, data_dir, True, False).scored)


def winner_stats_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    register_winner_stats(spark, _derived(spark, data_dir, True, False))
    return spark.sql("SELECT * FROM winner_stats()")


# ---------------------------------------------------------------- raw deliveries


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_deliveries(read_table(spark, data_dir, "sheet_rows"), read_table(spark, data_dir, "workbook_rows"))


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaned(spark, data_dir).select("source", "file", "row_no", "post_timestamp", "scrape_date")


def clean_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaned(spark, data_dir).select(
        "source", "file", "row_no", "comments", "likes", "views", "x_score", "followers"
    )


def clean_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaned(spark, data_dir).select("source", "file", "row_no", "acc_no", "user_id")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["post_url", "post_id", "content_type", "caption", "verticals", "username", "model_stage_name",
            "employee", "tracking_link", "trial", "talent_manager", "team"]
    return _cleaned(spark, data_dir).select("source", "file", "row_no", *cols)


def clean_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaned(spark, data_dir).select("source", "file", "row_no", "is_shared_to_feed")


def reject_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.reject_incomplete(_cleaned(spark, data_dir))


def row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed = cleaning.with_row_keys(cleaning.keep_complete(_cleaned(spark, data_dir)))
    return keyed.select("source", "file", "row_no", "row_key", "post_id", "username", "scrape_date")


def dedup_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed = cleaning.with_row_keys(cleaning.keep_complete(_cleaned(spark, data_dir)))
    return cleaning.dedup_last_wins(keyed.select("source", "row_key", "file", "row_no"))


def sheet_redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = cleaning.clean_sheet_rows(read_table(spark, data_dir, "sheet_rows"))
    return cleaning.sheet_redelivery_report(cleaning.with_row_keys(cleaning.keep_complete(cleaned)))


def ingest_history_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    return bind_history(read_table(spark, data_dir, "workbook_rows"))


def ingest_daily_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    return bind_daily(read_table(spark, data_dir, "sheet_rows"))


def ingest_json_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return expand_batches(read_table(spark, data_dir, "json_batches"))


def import_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    snaps = read_table(spark, data_dir, "snapshots")
    parts = [
        imports.summarize(imports.prepare_sheet_rows(read_table(spark, data_dir, "sheet_rows")), snaps),
        imports.summarize(imports.prepare_workbook_rows(read_table(spark, data_dir, "workbook_rows")), snaps),
        imports.summarize(imports.prepare_json_batches(read_table(spark, data_dir, "json_batches")), snaps),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- stored-table jobs


def _store(spark: SparkSession, data_dir: str, label: str):
    store = TableStore(spark, new_run_dir(spark, label), fresh=True)
    store.attach("snapshots", table_path(data_dir, "snapshots"), commit=False)
    return store


def import_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save what the imports lose in a quarantine table of its own."""
    deliveries = [read_table(spark, data_dir, n) for n in ("sheet_rows", "workbook_rows", "json_batches")]
    store = TableStore(spark, new_run_dir(spark, "quarantine"), fresh=True)
    return store.put("quarantine", quarantine.import_losses(*deliveries))


def workbook_history_import(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir, "workbook-import")
    prepared = imports.prepare_workbook_rows(read_table(spark, data_dir, "workbook_rows"))
    return imports.run_import(store, prepared).snapshots


def daily_sheet_import(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir, "daily-import")
    prepared = imports.prepare_sheet_rows(read_table(spark, data_dir, "sheet_rows"))
    return imports.run_import(store, prepared).snapshots


def json_batch_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir, "json-upsert")
    prepared = imports.prepare_json_batches(read_table(spark, data_dir, "json_batches"))
    return imports.run_import(store, prepared).snapshots


def upsert_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir, "catch-up")
    return imports.catch_up(
        store,
        read_table(spark, data_dir, "workbook_rows"),
        read_table(spark, data_dir, "json_batches"),
        read_table(spark, data_dir, "sheet_rows"),
    )


def import_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """What :func:`upsert_snapshots` would change in the stored snapshots."""
    return imports.preview_catch_up(*(
        read_table(spark, data_dir, name) for name in ("snapshots", "workbook_rows", "json_batches", "sheet_rows")))


def insert_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = imports.prepare_sheet_rows(read_table(spark, data_dir, "sheet_rows"))
    return inserted_defaults(read_table(spark, data_dir, "snapshots"), prepared.payload, imports.run_timestamp())


def refresh_derived_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_derived(_store(spark, data_dir, "refresh"))


def legacy_column_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_legacy_columns(_store(spark, data_dir, "migrate"))


def mark_transferred(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir, "mark")
    d = Derived(store.read("snapshots"), read_table(spark, data_dir, "owner_qm"))
    ids = store.spark.read.parquet(store.write("marked_posts", export.pending_exports(d.scored).select("post_id").distinct()))
    return export_plans.mark_exported(store, ids)


def median_export_run(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir, "export")
    return export_plans.export_run(
        store, read_table(spark, data_dir, "model_lookup"), read_table(spark, data_dir, "vertical_lookup"), "run-1"
    )


def export_once_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _store(spark, data_dir, "export-once")
    return export_plans.export_run(
        store, read_table(spark, data_dir, "model_lookup"), read_table(spark, data_dir, "vertical_lookup"), "run-1",
        once_per_post=True,
    )


def _pending(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _derived(spark, data_dir, False, False)
    return export.pending_from_latest(d.latest, d.medians)


def link_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return export.link_models(_pending(spark, data_dir), read_table(spark, data_dir, "model_lookup"))


def link_verticals(spark: SparkSession, data_dir: str) -> DataFrame:
    return export.link_verticals(_pending(spark, data_dir), read_table(spark, data_dir, "vertical_lookup"))


def collect_vertical_links(spark: SparkSession, data_dir: str) -> DataFrame:
    pending = _pending(spark, data_dir)
    links = export.link_verticals(pending, read_table(spark, data_dir, "vertical_lookup"))
    return export.collect_vertical_links(pending, links)


def explode_post_verticals(spark: SparkSession, data_dir: str) -> DataFrame:
    return export.explode_post_verticals(_derived(spark, data_dir, False, False).latest)


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.constraint_audit(
        read_table(spark, data_dir, "snapshots"),
        read_table(spark, data_dir, "account_model"),
        read_table(spark, data_dir, "model_config"),
        read_table(spark, data_dir, "json_batches"),
    )


# ---------------------------------------------------------------- reports


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_arrival_report(read_table(spark, data_dir, "snapshots"))


def account_rename_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.account_rename_history(read_table(spark, data_dir, "snapshots"))


def model_reassignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.model_reassignments(read_table(spark, data_dir, "snapshots"))


def daily_gain_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_gain_by_model(derived.views_timeline(read_table(spark, data_dir, "snapshots")))


def post_growth_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.post_growth_curve(derived.views_timeline(read_table(spark, data_dir, "snapshots")))


def daily_views_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_views.daily_views_filled(read_table(spark, data_dir, "snapshots"))


def outlier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.outlier_history(read_table(spark, data_dir, "snapshots"))


def winner_follower_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _derived(spark, data_dir, False, False)
    return account_trends.winner_follower_gain(d.snapshots, d.latest)


def manager_handover_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _derived(spark, data_dir, False, False)
    return account_trends.manager_handover_effect(d.snapshots, d.latest)


def account_reach_shift(spark: SparkSession, data_dir: str, min_posts: int = 5) -> DataFrame:
    return account_trends.account_reach_shift(read_table(spark, data_dir, "snapshots"), min_posts)


def remake_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _derived(spark, data_dir, False, False)
    return remakes.remake_performance(d.latest, d.medians)


def account_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.account_clusters(read_table(spark, data_dir, "snapshots"))


def stitched_account_median(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _derived(spark, data_dir, False, False)
    return identity.stitched_account_median(d.latest, identity.account_clusters(d.snapshots))


def approx_account_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_account_median(_derived(spark, data_dir, False, False).latest)


def approx_distinct_posts_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_posts_by_model(read_table(spark, data_dir, "snapshots"))


def approx_views_quantiles_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_views_quantiles_by_model(_derived(spark, data_dir, False, False).latest)


def entity_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return entities.entity_posts(read_table(spark, data_dir, "snapshots"))


def entity_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return entities.entity_accounts(read_table(spark, data_dir, "snapshots"), read_table(spark, data_dir, "owner_qm"))


def entity_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return entities.entity_models(read_table(spark, data_dir, "snapshots"))


def post_velocity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.post_velocity_outliers(derived.views_timeline(read_table(spark, data_dir, "snapshots")))


def normalize_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post entity table of the normalised split."""
    return entities.normalize_entities(read_table(spark, data_dir, "snapshots")).posts


# ---------------------------------------------------------------- forecasts

TRAIN_BEFORE = dt.date(2026, 2, 15)
SCORE_TO = dt.date(2026, 3, 10)


def winner_forecast(
    spark: SparkSession, data_dir: str, train_before: dt.date = TRAIN_BEFORE, score_to: dt.date = SCORE_TO
) -> DataFrame:
    """Trained on posts published before ``train_before``; scores posts published from then to ``score_to``."""
    d = _derived(spark, data_dir, False, False)
    return forecast.winner_forecast(d.snapshots, d.latest, train_before, train_before, score_to)


def next_day_views_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.next_snapshot_forecast(read_table(spark, data_dir, "snapshots"))


# ---------------------------------------------------------------- further rollups


def owner_winner_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.owner_winner_stats(_derived(spark, data_dir, True, False).scored)


def model_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.model_weekly_trend(_derived(spark, data_dir, False, False).latest)


def account_outlier_streaks(spark: SparkSession, data_dir: str, min_days: int = 3) -> DataFrame:
    return stats.account_outlier_streaks(_derived(spark, data_dir, True, False).scored, min_days)


def content_type_winner_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.content_type_winner_stats(_derived(spark, data_dir, True, False).scored)
