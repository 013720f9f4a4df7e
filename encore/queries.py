"""Named queries over a folder of log tables.

Each function takes a session and the folder holding `multi_event.parquet`,
`multi_event_late.parquet` and `likes.parquet`, and returns a DataFrame. Queries whose
job writes tables write them under a new folder inside the session's shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.config import DEFAULT
from encore.operators import approx, backtest, behaviour, churn, cleaning, dashboard, marts, profiling, quality, state, tracks, validation
from encore.plans import curate as curate_job
from encore.plans import dashboard as dashboard_job
from encore.plans import deliveries as late_job
from encore.plans import marts as marts_job
from encore.plans import validate as validate_job
from encore.session import run_dir
from encore.sources.events import read_events, read_likes, table_path
from encore.sources.sinks import publish
from encore.streaming import jobs as stream_jobs


def raw_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_events(spark, table_path(folder, "multi_event"))


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_events(spark, table_path(folder, "multi_event_late"))


def likes_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_likes(spark, table_path(folder, "likes"))


def _written(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Publish `df` under a new run folder and return the published table."""
    return spark.read.parquet(publish(df, f"{run_dir(spark, name)}/{name}"))


def _ordered(name: str, df: DataFrame) -> DataFrame:
    return df.orderBy(*marts.mart_order(name))


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_events(raw_events(spark, folder))


def _clean_layer(spark: SparkSession, folder: str) -> DataFrame:
    """The clean layer written once and read back, for queries that use it twice."""
    return _written(spark, "clean_events", _clean(spark, folder))


def _src(spark: SparkSession, folder: str, period_seconds: int = DEFAULT.day_seconds) -> DataFrame:
    return marts.scan_source(_clean(spark, folder), period_seconds)


def _content_mart(clean: DataFrame) -> DataFrame:
    """The content mart of a written clean layer."""
    return marts.mart_content_health(marts.scan_source(clean), materialize=True, stored=True)


def _transitions(spark: SparkSession, folder: str) -> DataFrame:
    return state.state_transitions(_clean(spark, folder))


# Loading


def load_event_log(spark: SparkSession, folder: str) -> DataFrame:
    return raw_events(spark, folder)


def load_likes_log(spark: SparkSession, folder: str) -> DataFrame:
    return likes_log(spark, folder)


# Raw-log profiles


def event_overview(spark, folder):
    return profiling.overview(raw_events(spark, folder))


def null_profile(spark, folder):
    return profiling.null_profile(raw_events(spark, folder))


def timestamp_profile(spark, folder):
    return profiling.timestamp_profile(raw_events(spark, folder))


def event_type_summary(spark, folder):
    return profiling.event_summary(raw_events(spark, folder))


def listen_profile(spark, folder):
    return profiling.listen_profile(raw_events(spark, folder))


def daily_activity(spark, folder):
    return profiling.daily_activity(raw_events(spark, folder))


def user_activity(spark, folder):
    return profiling.user_activity(raw_events(spark, folder))


def item_activity(spark, folder):
    return profiling.item_activity(raw_events(spark, folder))


def listen_kpis(spark, folder):
    return profiling.listen_kpis(raw_events(spark, folder))


def ratio_distribution(spark, folder):
    return profiling.ratio_distribution(raw_events(spark, folder))


def length_distribution(spark, folder, up_to_p99: bool = False):
    return profiling.length_distribution(raw_events(spark, folder), up_to_p99)


def completion_bands(spark, folder):
    return profiling.completion_bands(raw_events(spark, folder))


def daily_trend_30(spark, folder):
    return profiling.daily_trend(profiling.daily_activity(raw_events(spark, folder)))


def top_users(spark, folder):
    return profiling.top_k(profiling.user_activity(raw_events(spark, folder)), "events", ["uid"])


def top_items(spark, folder):
    return profiling.top_k(profiling.item_activity(raw_events(spark, folder)), "listens", ["item_id"])


def top_bursts(spark, folder):
    bins = quality.burst_bins(raw_events(spark, folder))
    return profiling.top_k(bins.select("uid", "timestamp", "events", "items", "event_types"), "events", ["uid", "timestamp"])


# Data quality


def quality_counters(spark, folder):
    return quality.quality_counters(raw_events(spark, folder))


def inconsistent_item_lengths(spark, folder):
    return quality.inconsistent_lengths(raw_events(spark, folder))


def long_track_count(spark, folder):
    return quality.long_tracks(raw_events(spark, folder))


def contradictory_action_bins(spark, folder):
    return quality.contradictory_bins(raw_events(spark, folder))


def state_family_profile(spark, folder):
    return quality.state_family_profile(raw_events(spark, folder))


def first_event_reversal(spark, folder):
    return quality.first_event_reversal(raw_events(spark, folder))


def burst_bins(spark, folder):
    return quality.burst_bins(raw_events(spark, folder))


def burst_profile(spark, folder):
    return quality.burst_profile(quality.burst_bins(raw_events(spark, folder)))


def anomaly_summary(spark, folder):
    return _written(spark, "anomaly_summary", quality.anomaly_summary(raw_events(spark, folder)))


def enriched_events(spark, folder):
    return _written(spark, "enriched_events", quality.enrich(raw_events(spark, folder)))


def row_anomalies(spark, folder):
    return _written(spark, "row_anomalies", quality.row_anomalies(quality.enrich(raw_events(spark, folder))))


def enriched_profile(spark, folder):
    return quality.enriched_profile(quality.enrich(raw_events(spark, folder)))


# Cleaning


def velocity_bins(spark, folder):
    valid = cleaning.valid_events(raw_events(spark, folder))
    return _written(spark, "velocity_bins", cleaning.velocity_bins(valid))


def suspected_bot_users(spark, folder):
    return cleaning.suspected_bot_users(cleaning.velocity_bins(cleaning.valid_events(raw_events(spark, folder))))


def clean_events(spark, folder):
    return _written(spark, "clean_events", _clean(spark, folder))


def clean_profile(spark, folder):
    return cleaning.clean_profile(_clean(spark, folder))


def velocity_profile(spark, folder):
    return cleaning.velocity_profile(cleaning.velocity_bins(cleaning.valid_events(raw_events(spark, folder))))


def cleaning_summary(spark, folder):
    raw = raw_events(spark, folder)
    valid = cleaning.valid_events(raw)
    bins = cleaning.velocity_bins(valid)
    clean = cleaning.assemble_clean(cleaning.velocity_bins(valid, on_rows=True), profiling.length_p99(raw))
    return _written(spark, "cleaning_summary", cleaning.cleaning_summary(raw, bins, clean))


# State


def state_transitions(spark, folder):
    return _written(spark, "state_transitions", _transitions(spark, folder))


def daily_state_snapshot(spark, folder):
    return _written(spark, "daily_state_snapshot", state.daily_snapshot(_transitions(spark, folder)))


def latest_state_snapshot(spark, folder):
    return _written(spark, "latest_state_snapshot", state.latest_snapshot(_transitions(spark, folder)))


def state_profile(spark, folder):
    transitions = _transitions(spark, folder)
    return state.state_profile(transitions, state.daily_snapshot(transitions), state.latest_snapshot(transitions))


def state_as_of_day(spark, folder, as_of_day: int = 149):
    return state.state_as_of_day(state.daily_snapshot(_transitions(spark, folder)), as_of_day)


def liked_pairs_per_day(spark, folder):
    clean = _clean_layer(spark, folder)
    return state.liked_pairs_per_day(state.daily_snapshot(state.state_transitions(clean)), clean)


# Full marts


def mart_daily_metrics(spark, folder):
    return _ordered("mart_daily_metrics", _written(spark, "mart_daily_metrics", marts.mart_daily_metrics(_src(spark, folder))))


def mart_daily_metrics_17280(spark, folder):
    return _ordered("mart_daily_metrics", marts.mart_daily_metrics(_src(spark, folder, DEFAULT.legacy_period_seconds)))


def mart_event_daily(spark, folder):
    return _ordered("mart_event_daily", _written(spark, "mart_event_daily", marts.mart_event_daily(_src(spark, folder))))


def mart_event_daily_17280(spark, folder):
    return _ordered("mart_event_daily", marts.mart_event_daily(_src(spark, folder, DEFAULT.legacy_period_seconds)))


def mart_user_segments(spark, folder):
    return _ordered("mart_user_segments", _written(spark, "mart_user_segments", marts.mart_user_segments(_src(spark, folder))))


def mart_content_health(spark, folder):
    return _ordered("mart_content_health", _written(spark, "mart_content_health", _content_mart(_clean_layer(spark, folder))))


# Compact marts over the likes log


def compact_daily_metrics(spark, folder):
    return _written(spark, "compact_daily_metrics", marts.compact_daily_metrics(likes_log(spark, folder)))


def compact_user_segments(spark, folder):
    return _written(spark, "compact_user_segments", marts.compact_user_segments(likes_log(spark, folder)))


def compact_content_health(spark, folder):
    return _written(
        spark, "compact_content_health", marts.compact_content_health(likes_log(spark, folder), materialize=True)
    )


# Dashboard tables


def weekly_dynamics(spark, folder):
    return dashboard.weekly_dynamics(marts.mart_daily_metrics(_src(spark, folder)))


def segment_shares(spark, folder):
    return dashboard.segment_shares(marts.mart_user_segments(_src(spark, folder)))


def segment_completion_box(spark, folder):
    return dashboard.segment_completion_box(marts.mart_user_segments(_src(spark, folder)))


def tier_stats(spark, folder):
    return dashboard.tier_stats(_content_mart(_clean_layer(spark, folder)))


def segment_daily_activity(spark, folder):
    clean = _clean_layer(spark, folder)
    return dashboard.segment_daily_activity(clean, marts.mart_user_segments(marts.scan_source(clean)))


def tier_daily_listens(spark, folder):
    clean = _clean_layer(spark, folder)
    return dashboard.tier_daily_listens(clean, _content_mart(clean))


# Behaviour over time


def tier_weekly_completion(spark, folder):
    clean = _clean_layer(spark, folder)
    items = _content_mart(clean)
    return behaviour.tier_weekly_completion(clean, items)


def user_retention_by_segment(spark, folder):
    clean = _clean_layer(spark, folder)
    return behaviour.user_retention_by_segment(clean, marts.mart_user_segments(marts.scan_source(clean)))


def offline_sync_profile(spark, folder):
    return behaviour.offline_sync_profile(cleaning.velocity_bins(cleaning.valid_events(raw_events(spark, folder))))


def listening_sessions(spark, folder):
    return _written(spark, "listening_sessions", behaviour.listening_sessions(_clean(spark, folder)))


def session_start_sources(spark, folder):
    clean = _clean_layer(spark, folder)
    return behaviour.session_start_sources(clean, marts.mart_user_segments(marts.scan_source(clean)))


def listen_concentration(spark, folder):
    return behaviour.listen_concentration(_clean(spark, folder))


def discovery_outcomes(spark, folder):
    return behaviour.discovery_outcomes(_clean(spark, folder))


def segment_migration(spark, folder):
    return behaviour.segment_migration(_clean(spark, folder))


# Similar and recommended tracks


def _likes_and_similar(spark, clean) -> tuple[DataFrame, DataFrame]:
    likes = _written(spark, "liked_tracks", tracks.liked_tracks(state.latest_snapshot(state.state_transitions(clean))))
    return likes, _written(spark, "similar_tracks", tracks.similar_tracks(likes))


def similar_tracks(spark, folder):
    return _likes_and_similar(spark, _clean(spark, folder))[1]


def recommend_tracks(spark, folder):
    clean = _clean_layer(spark, folder)
    likes, similar = _likes_and_similar(spark, clean)
    return _written(spark, "recommendations", tracks.recommend_tracks(likes, similar, clean))


def churn_risk(spark, folder):
    return churn.churn_risk(_written(spark, "user_days", churn.user_days(_clean(spark, folder))))


def growth_tracks(spark, folder):
    items = _content_mart(_clean_layer(spark, folder))
    return tracks.growth_tracks(_written(spark, "mart_content_health", items))


def recommendation_backtest(spark, folder, test_days: int = 30):
    """Recommendations from all but the last `test_days` days, held against what users then played."""
    past, test = backtest.split_by_day(_clean_layer(spark, folder), test_days)
    touched = _written(spark, "touched_tracks", past.select("uid", "item_id").distinct())
    new = _written(spark, "new_tracks", backtest.new_tracks(touched, test))
    ranked = _written(spark, "ranked_tracks", backtest.ranked_tracks(past))
    evaluated = touched.join(new.select("uid").distinct(), "uid", "left_semi")
    likes, similar = _likes_and_similar(spark, past)
    methods = {"similar": tracks.recommend_tracks(likes, similar, past), "popular": backtest.popular_tracks(ranked, evaluated)}
    return _written(spark, "recommendation_backtest", backtest.compare_methods(methods, new))


# Approximations


def approx_daily_active_users(spark, folder):
    return approx.approx_daily_active_users(_src(spark, folder))


def approx_track_length_p99(spark, folder):
    return approx.approx_track_length_p99(raw_events(spark, folder))


def approx_top_tracks(spark, folder):
    return approx.approx_top_tracks(_src(spark, folder))


def approx_item_listeners(spark, folder):
    return approx.approx_item_listeners(_src(spark, folder))


# Checks


def validate_clean(spark, folder):
    return validation.validate_clean(clean_events(spark, folder))


def validate_transitions(spark, folder):
    return validation.validate_transitions(state_transitions(spark, folder))


def _compact_dir(spark, folder) -> str:
    out = run_dir(spark, "compact_marts")
    marts_job.build_compact_marts(spark, table_path(folder, "likes"), out)
    return out


def check_mart_contract(spark, folder):
    out = _compact_dir(spark, folder)
    found = marts_job.read_marts(spark, out, marts_job.COMPACT_MARTS)
    return validation.checks_from_values(spark, validation.mart_contract_values(found, marts.COMPACT_MART_COLUMNS))


def check_source(spark, folder):
    return validation.check_source(spark.read.parquet(table_path(folder, "likes")))


def like_totals(spark, folder):
    return validation.like_totals(likes_log(spark, folder))


def reconcile_daily(spark, folder):
    likes = likes_log(spark, folder)
    return validation.reconcile_daily(likes, compact_daily_metrics(spark, folder))


def reconcile_users(spark, folder):
    likes = likes_log(spark, folder)
    return validation.reconcile_users(likes, compact_user_segments(spark, folder))


def reconcile_content(spark, folder):
    likes = likes_log(spark, folder)
    return validation.reconcile_content(likes, compact_content_health(spark, folder))


def check_mart_nulls(spark, folder):
    out = _compact_dir(spark, folder)
    found = marts_job.read_marts(spark, out, marts_job.COMPACT_MARTS)
    return validation.check_mart_nulls([found[n] for n in marts_job.COMPACT_MARTS])


def check_segments(spark, folder):
    return validation.check_segments(compact_user_segments(spark, folder))


def check_tiers(spark, folder):
    return validation.check_tiers(compact_content_health(spark, folder))


def validate_marts(spark, folder):
    """Rows of every compact-mart check; `plans.validate.validate_marts` is the failing job."""
    out = _compact_dir(spark, folder)
    return validate_job.compact_mart_checks(spark, table_path(folder, "likes"), out)


def compact_mart_figures(spark, folder):
    """Figures of the compact marts; the bytes of their files are written beside them."""
    out = _compact_dir(spark, folder)
    publish(validate_job.mart_sizes(spark, out), f"{out}/mart_sizes")
    return validate_job.compact_mart_figures(spark, table_path(folder, "likes"), out)


def validate_full_marts(spark, folder):
    out = run_dir(spark, "full_marts")
    clean = _clean_layer(spark, folder)
    marts_job.build_marts(spark, clean, out)
    return validate_job.full_mart_checks(spark, clean, out)


# Jobs


def curate_events(spark, folder):
    return curate_job.curate(spark, table_path(folder, "multi_event"), run_dir(spark, "curated"))


def build_marts(spark, folder):
    clean = _clean_layer(spark, folder)
    return marts_job.build_marts(spark, clean, run_dir(spark, "marts"))


def export_marts_csv(spark, folder):
    out = run_dir(spark, "export")
    clean = _clean_layer(spark, folder)
    marts_job.build_marts(spark, clean, f"{out}/marts")
    return marts_job.export_marts_csv(spark, f"{out}/marts", f"{out}/csv")


def build_dashboard(spark, folder):
    """Dashboard tables from marts built for this call."""
    out = run_dir(spark, "dashboard")
    marts_job.build_marts(spark, _clean_layer(spark, folder), f"{out}/marts")
    return dashboard_job.build_dashboard(spark, f"{out}/marts", f"{out}/tables")


def run_full_refresh(spark, folder):
    return validate_job.run_full_refresh(spark, table_path(folder, "multi_event"), run_dir(spark, "refresh"))


# Late deliveries


def _merged_store(spark, folder, keep_state: bool = False, keep_daily: bool = False) -> late_job.DeliveryStore:
    """A store holding the log, then updated with the later delivery."""
    store = late_job.DeliveryStore(spark, run_dir(spark, "deliveries"))
    store.add(raw_events(spark, folder), "multi_event")
    if keep_state:
        store.refresh_state()
    if keep_daily:
        store.refresh_daily_metrics()
    store.add(late_events(spark, folder), "multi_event_late")
    return store


def late_delivery_profile(spark, folder):
    return late_job.late_delivery_profile(raw_events(spark, folder), late_events(spark, folder))


def merge_late_delivery(spark, folder):
    return _merged_store(spark, folder).refresh_clean()


def upsert_latest_state_late(spark, folder):
    return _merged_store(spark, folder, keep_state=True).refresh_state()


def merge_daily_metrics_late(spark, folder):
    return _ordered("mart_daily_metrics", _merged_store(spark, folder, keep_daily=True).refresh_daily_metrics())


def refresh_marts_late(spark, folder):
    """Marts published from the log, then refreshed with the later delivery."""
    out = run_dir(spark, "refreshed_marts")
    store = late_job.DeliveryStore(spark, f"{out}/deliveries")
    store.add(raw_events(spark, folder), "multi_event")
    marts_job.build_marts(spark, store.refresh_clean(), f"{out}/marts")
    store.add(late_events(spark, folder), "multi_event_late")
    return marts_job.refresh_marts(spark, store.refresh_clean(), f"{out}/marts")


# Streams


def stream_clean_events(spark, folder):
    return stream_jobs.stream_clean_events(spark, table_path(folder, "multi_event"), run_dir(spark, "stream_clean"))


def stream_daily_metrics(spark, folder):
    return _ordered("mart_daily_metrics", stream_jobs.stream_daily_metrics(spark, table_path(folder, "multi_event"), run_dir(spark, "stream_daily")))


def stream_latest_state(spark, folder):
    return stream_jobs.stream_latest_state(spark, table_path(folder, "multi_event"), run_dir(spark, "stream_state"))


def stream_bot_bins(spark, folder):
    return stream_jobs.stream_bot_bins(spark, table_path(folder, "multi_event"), run_dir(spark, "stream_bots"))
