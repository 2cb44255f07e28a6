"""Jobs of ``(spark, root)``: read the tables under ``root``, run, return a DataFrame.

``root`` is a folder holding one ``{name}.parquet`` dataset per table
(``export_events``, ``vital_beacons``, ...). Jobs that materialise a table
write it below the session's shared folder (``spark.checkpoint.dir``) and
return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.operators import errors as err
from tagtrail.operators import robots
from tagtrail.operators import sessions as ses
from tagtrail.operators import vitals as vit
from tagtrail.plans import tables
from tagtrail.session import ensure_utc, table_root
from tagtrail.sources.export import read_export
from tagtrail.sources.telemetry import read_table


def export(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_export(spark, table_root(root, "export_events"))


def _rebuilt(spark: SparkSession, df: DataFrame, name: str, day, cluster_by=None, day_name="event_day", in_place=False):
    table = f"{tables.report_namespace(spark)}.{name}"
    build = tables.replace_table(df, table, day, day_name=day_name, cluster_by=cluster_by, in_place=in_place)
    return spark.table(build).select(*df.columns)


# ---------------------------------------------------------------- sessions


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Session table over all shards, written partitioned by ``session_date_pt``."""
    df = ses.user_sessions(export(spark, root))
    return _rebuilt(spark, df, "user_sessions", F.col("session_date_pt"), day_name="session_date_pt")


# ---------------------------------------------------------------- vitals


def web_vitals_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary rebuilt whole, partitioned by UTC day and clustered by metric; LCP, TTFB and FCP in seconds."""
    df = vit.web_vitals_summary(export(spark, root), seconds=True)
    return _rebuilt(
        spark, df, "web_vitals_summary", F.to_date("event_timestamp"), cluster_by=["metric_name"]
    )


def web_vitals_summary_per_user(spark: SparkSession, root: str) -> DataFrame:
    return vit.web_vitals_summary_per_user(export(spark, root))


def ttfb_distribution(spark: SparkSession, root: str) -> DataFrame:
    return vit.ttfb_distribution(export(spark, root))


def ttfb_distribution_coerced(spark: SparkSession, root: str) -> DataFrame:
    return vit.ttfb_distribution(export(spark, root), coerce=True)


def ttfb_null_report(spark: SparkSession, root: str) -> DataFrame:
    return vit.ttfb_null_report(export(spark, root))


def vitals_p75_by_page(spark: SparkSession, root: str) -> DataFrame:
    return vit.vitals_p75_by_page(export(spark, root))


def vitals_p75_approx_by_page(spark: SparkSession, root: str) -> DataFrame:
    return vit.vitals_p75_approx_by_page(export(spark, root))


def vitals_p75_by_day(spark: SparkSession, root: str) -> DataFrame:
    return vit.vitals_p75_by_day(export(spark, root))


def vitals_p75_by_browser_version(spark: SparkSession, root: str) -> DataFrame:
    return vit.vitals_p75_by_browser_version(export(spark, root))


def vitals_rating_share_by_day(spark: SparkSession, root: str) -> DataFrame:
    return vit.vitals_rating_share_by_day(export(spark, root))


def cwv_assessment_by_page(spark: SparkSession, root: str) -> DataFrame:
    return vit.cwv_assessment_by_page(export(spark, root))


def vitals_by_connection(spark: SparkSession, root: str) -> DataFrame:
    return vit.vitals_by_connection(export(spark, root))


def vitals_by_device(spark: SparkSession, root: str) -> DataFrame:
    return vit.vitals_by_device(export(spark, root))


def poor_vitals_debug_targets(spark: SparkSession, root: str) -> DataFrame:
    return vit.poor_vitals_debug_targets(export(spark, root))


# ---------------------------------------------------------------- errors


def website_errors(spark: SparkSession, root: str) -> DataFrame:
    """Error log rebuilt whole, partitioned by UTC day."""
    df = err.website_errors(export(spark, root))
    return _rebuilt(spark, df, "website_errors", F.to_date("event_timestamp"))


def missing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Page-view log rebuilt whole, partitioned by UTC day."""
    df = err.missing_pages(export(spark, root))
    return _rebuilt(spark, df, "missing_pages", F.to_date("event_timestamp"))


def error_trend_by_day(spark: SparkSession, root: str) -> DataFrame:
    return err.error_trend_by_day(err.website_errors(export(spark, root)))


def top_error_messages(spark: SparkSession, root: str) -> DataFrame:
    return err.top_error_messages(err.website_errors(export(spark, root)))


def error_issue_list(spark: SparkSession, root: str) -> DataFrame:
    return err.error_issue_list(err.website_errors(export(spark, root)))


def page_error_rates(spark: SparkSession, root: str) -> DataFrame:
    return err.page_error_rates(export(spark, root))


def not_found_pages(spark: SparkSession, root: str) -> DataFrame:
    return err.not_found_pages(err.missing_pages(export(spark, root)))


def not_found_by_source(spark: SparkSession, root: str) -> DataFrame:
    return err.not_found_by_source(err.missing_pages(export(spark, root)))


def error_browser_matrix(spark: SparkSession, root: str) -> DataFrame:
    return err.error_browser_matrix(err.website_errors(export(spark, root)))


def daily_error_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return err.daily_error_anomalies(err.website_errors(export(spark, root)))


# ---------------------------------------------------------------- telemetry


def normalize_vitals(spark: SparkSession, root: str) -> DataFrame:
    from tagtrail.operators.telemetry import normalize_vitals as run

    return run(read_table(spark, root, "vital_beacons"))


def round_vitals(spark: SparkSession, root: str) -> DataFrame:
    from tagtrail.operators.telemetry import round_vitals as run

    return run(read_table(spark, root, "vital_beacons"))


def client_context(spark: SparkSession, root: str) -> DataFrame:
    from tagtrail.operators.telemetry import client_context as run

    return run(read_table(spark, root, "client_beacons"))


def resource_errors(spark: SparkSession, root: str) -> DataFrame:
    from tagtrail.operators.telemetry import resource_errors as run

    return run(read_table(spark, root, "raw_errors"))


def script_errors(spark: SparkSession, root: str) -> DataFrame:
    from tagtrail.operators.telemetry import script_errors as run

    return run(read_table(spark, root, "raw_errors"))


def console_errors(spark: SparkSession, root: str) -> DataFrame:
    from tagtrail.operators.telemetry import console_errors as run

    return run(read_table(spark, root, "console_calls"))


def network_errors(spark: SparkSession, root: str) -> DataFrame:
    from tagtrail.operators.telemetry import network_errors as run

    return run(read_table(spark, root, "net_requests"))


def failing_endpoints(spark: SparkSession, root: str) -> DataFrame:
    from tagtrail.operators.telemetry import failing_endpoints as run

    return run(read_table(spark, root, "net_requests"))


def client_error_events(spark: SparkSession, root: str) -> DataFrame:
    from tagtrail.operators.telemetry import client_error_events as run

    ensure_utc(spark)
    return run(
        read_table(spark, root, "raw_errors"),
        read_table(spark, root, "console_calls"),
        read_table(spark, root, "net_requests"),
    )


def telemetry_to_export(spark: SparkSession, root: str) -> DataFrame:
    from tagtrail.operators.telemetry import telemetry_to_export as run

    ensure_utc(spark)
    return run(*(read_table(spark, root, t) for t in
                 ("vital_beacons", "client_beacons", "raw_errors", "console_calls", "net_requests")))


# ---------------------------------------------------------------- pages


def jsonld_errors(spark: SparkSession, root: str) -> DataFrame:
    from tagtrail.operators.jsonld import jsonld_errors as run

    return run(read_table(spark, root, "stored_pages"))


def jsonld_page_audit(spark: SparkSession, root: str) -> DataFrame:
    from tagtrail.operators.jsonld import jsonld_page_audit as run

    return run(read_table(spark, root, "stored_pages"))


# ---------------------------------------------------------------- streams
#
# Each streaming job reads its table as a file stream, runs until all
# available input is processed (availableNow), and returns the sink's
# contents. Sinks and checkpoints live in a fresh folder below the shared
# folder, so every call starts from an empty checkpoint.


def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    from tagtrail.session import fresh_path

    base = fresh_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def _stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    from tagtrail.sources.telemetry import stream_table

    ensure_utc(spark)
    return stream_table(spark, root, table)


def _appended(spark: SparkSession, stream: DataFrame, name: str) -> DataFrame:
    from tagtrail.streaming.runner import append_to_folder, drain, read_appended

    out, ck = _stream_paths(spark, name)
    drain(append_to_folder(stream, out, ck))
    return read_appended(spark, out, stream.schema)


def _aggregated(spark: SparkSession, stream: DataFrame, name: str, keys: list[str]) -> DataFrame:
    from tagtrail.streaming.runner import changes_to_folder, drain, newest_rows, use_rocksdb_state

    use_rocksdb_state(spark)
    out, ck = _stream_paths(spark, name)
    drain(changes_to_folder(stream, out, ck, keys))
    return newest_rows(spark, out, keys, stream.schema)


def notification_resources(spark: SparkSession, root: str) -> DataFrame:
    from tagtrail.streaming.notifications import notification_resources as run

    return _appended(spark, run(_stream(spark, root, "notifications")), "notification_resources")


# Callback target of the outbox job; the delivering service reads the outbox.
WEBHOOK_URL = "https://hooks.shop.example/export-complete"
WEBHOOK_ID = "shop analytics&reports"


def notification_outbox(spark: SparkSession, root: str) -> DataFrame:
    from tagtrail.streaming.notifications import notification_outbox as run

    stream = run(_stream(spark, root, "notifications"), WEBHOOK_URL, WEBHOOK_ID)
    return _appended(spark, stream, "notification_outbox")


def shard_refresh_requests(spark: SparkSession, root: str) -> DataFrame:
    from tagtrail.streaming.notifications import shard_refresh_requests as run

    return _aggregated(spark, run(_stream(spark, root, "notifications")), "shard_refresh_requests", ["table_suffix"])


def stream_normalize_vitals(spark: SparkSession, root: str) -> DataFrame:
    from tagtrail.streaming.telemetry import stream_normalize_vitals as run

    return _appended(spark, run(_stream(spark, root, "vital_beacons")), "stream_normalize_vitals")


def stream_dedup_beacons(spark: SparkSession, root: str) -> DataFrame:
    from tagtrail.streaming.runner import use_rocksdb_state
    from tagtrail.streaming.telemetry import stream_dedup_beacons as run

    use_rocksdb_state(spark)
    return _appended(spark, run(_stream(spark, root, "vital_beacons")), "stream_dedup_beacons")


def _error_streams(spark: SparkSession, root: str) -> DataFrame:
    from tagtrail.streaming.telemetry import stream_client_errors as run

    return run(*(_stream(spark, root, t) for t in ("raw_errors", "console_calls", "net_requests")))


def stream_client_errors(spark: SparkSession, root: str) -> DataFrame:
    return _appended(spark, _error_streams(spark, root), "stream_client_errors")


def stream_error_counts_5min(spark: SparkSession, root: str) -> DataFrame:
    from tagtrail.streaming.telemetry import finish_error_counts, stream_error_counts, stream_error_users

    keys = ["w", "error_type"]
    counts = _aggregated(spark, stream_error_counts(_error_streams(spark, root)), "error_counts_5min", keys)
    users = _aggregated(spark, stream_error_users(_error_streams(spark, root)), "error_users_5min", keys)
    return finish_error_counts(counts, users)


def stream_vitals_p75_hourly(spark: SparkSession, root: str) -> DataFrame:
    from tagtrail.streaming.telemetry import finish_vitals_p75, stream_vitals_p75_hourly as run

    stream = run(_stream(spark, root, "vital_beacons"))
    return finish_vitals_p75(_aggregated(spark, stream, "stream_vitals_p75_hourly", ["w", "name"]))


def realtime_active_users(spark: SparkSession, root: str) -> DataFrame:
    from tagtrail.streaming.export import active_minutes, finish_active_users, rows_by_minute
    from tagtrail.streaming.runner import use_rocksdb_state

    use_rocksdb_state(spark)
    users = _appended(spark, active_minutes(_stream(spark, root, "export_events")), "active_minutes")
    rows = _aggregated(spark, rows_by_minute(_stream(spark, root, "export_events")), "rows_by_minute", ["minute"])
    return finish_active_users(users, rows)


# ---------------------------------------------------------------- export quality


def export_shard_inventory(spark: SparkSession, root: str) -> DataFrame:
    from tagtrail.operators.quality import export_shard_inventory as run

    return run(export(spark, root))


def export_quality_report(spark: SparkSession, root: str) -> DataFrame:
    from tagtrail.operators.quality import export_quality_report as run

    return run(export(spark, root))


def quarantine_bad_events(spark: SparkSession, root: str) -> DataFrame:
    """Write clean rows and quarantined rows to their own tables; return the quarantine."""
    from tagtrail.operators.quality import split_quarantine

    clean, bad = split_quarantine(export(spark, root))
    shard = F.col("table_suffix")
    _rebuilt(spark, clean, "export_clean", shard, day_name="table_suffix")
    return _rebuilt(spark, bad, "export_quarantine", shard, day_name="table_suffix")


def flatten_event_params(spark: SparkSession, root: str) -> DataFrame:
    from tagtrail.operators.quality import flatten_event_params as run

    return run(export(spark, root))


def flat_events(spark: SparkSession, root: str) -> DataFrame:
    from tagtrail.operators.quality import flat_events as run

    return run(export(spark, root))


# ---------------------------------------------------------------- session reports


def _report(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        from tagtrail.operators import reports

        return getattr(reports, name)(export(spark, root))

    job.__name__ = name
    job.__doc__ = f"The ``{name}`` report over all shards of the export under ``root``."
    return job


daily_session_kpis = _report("daily_session_kpis")
funnel_conversion_by_day = _report("funnel_conversion_by_day")
traffic_source_performance = _report("traffic_source_performance")
landing_page_report = _report("landing_page_report")
sessions_by_landing_source = _report("sessions_by_landing_source")
new_vs_returning_conversion = _report("new_vs_returning_conversion")
device_breakdown = _report("device_breakdown")
session_duration_histogram = _report("session_duration_histogram")
user_value_snapshot = _report("user_value_snapshot")
retention_cohorts = _report("retention_cohorts")
revenue_by_country_currency = _report("revenue_by_country_currency")
engagement_time_by_page = _report("engagement_time_by_page")
error_impact_on_conversion = _report("error_impact_on_conversion")
vitals_vs_conversion = _report("vitals_vs_conversion")


# ---------------------------------------------------------------- sequences, graph, sketches, model


def gap_sessions(spark: SparkSession, root: str) -> DataFrame:
    from tagtrail.operators.sequences import gap_sessions as run

    return run(export(spark, root))


def page_transitions(spark: SparkSession, root: str) -> DataFrame:
    from tagtrail.operators.sequences import page_transitions as run

    return run(export(spark, root))


def session_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    from tagtrail.operators.sequences import session_id_collisions as run

    return run(export(spark, root))


def identity_stitching(spark: SparkSession, root: str) -> DataFrame:
    from tagtrail.operators.sequences import identity_stitching as run
    from tagtrail.session import shared_dir

    shared_dir(spark)
    return run(export(spark, root))


def approx_daily_users(spark: SparkSession, root: str) -> DataFrame:
    from tagtrail.operators.approx import approx_daily_users as run

    return run(export(spark, root))


def approx_top_pages(spark: SparkSession, root: str) -> DataFrame:
    from tagtrail.operators.approx import approx_top_pages as run

    return run(export(spark, root))


def approx_sessions_by_page(spark: SparkSession, root: str) -> DataFrame:
    from tagtrail.operators.approx import approx_sessions_by_page as run

    return run(export(spark, root))


PROPENSITY_TRAIN_UNTIL = "2024-01-20"
PROPENSITY_SCORE_FROM = "2024-01-21"


def purchase_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Train on sessions up to 2024-01-20, save the model, score sessions from 2024-01-21."""
    import datetime as dt

    from tagtrail.operators.propensity import score_propensity, train_propensity
    from tagtrail.session import fresh_path

    sessions = ses.user_sessions(export(spark, root))
    path = fresh_path(spark, "models/purchase_propensity")
    trained = train_propensity(sessions, dt.date.fromisoformat(PROPENSITY_TRAIN_UNTIL), path)
    return score_propensity(sessions, dt.date.fromisoformat(PROPENSITY_SCORE_FROM), path if trained else None)


# ---------------------------------------------------------------- page context


def telemetry_with_page_context(spark: SparkSession, root: str) -> DataFrame:
    """All browser telemetry with its pages' settings, also written as events that the report jobs can read."""
    from tagtrail.operators import page_context

    vitals, pages, loads = (read_table(spark, root, t) for t in ("vital_beacons", "stored_pages", "page_loads"))
    log = page_context.telemetry_with_page_context(vitals, client_error_events(spark, root), pages, loads)
    shard = F.col("table_suffix")
    _rebuilt(spark, page_context.as_export_events(log), "telemetry_events", shard, day_name="table_suffix")
    return log


def complete_telemetry_events(spark: SparkSession, root: str) -> DataFrame:
    """All browser telemetry as complete export events, stored for the report jobs and shown as a flat table."""
    from tagtrail.operators import complete_events

    names = "vital_beacons", "raw_errors", "console_calls", "net_requests", "stored_pages", "page_loads"
    log = complete_events.telemetry_log(*(read_table(spark, root, t) for t in names))
    shard = F.col("table_suffix")
    stored = _rebuilt(spark, complete_events.to_events(log), "complete_telemetry_events", shard, day_name="table_suffix")
    return complete_events.from_events(stored)


def release_health(spark: SparkSession, root: str) -> DataFrame:
    from tagtrail.operators.page_context import release_health as run

    return run(read_table(spark, root, "vital_beacons"), client_error_events(spark, root), read_table(spark, root, "page_loads"))


# ---------------------------------------------------------------- customers

CLEAN_COLUMNS = ["table_suffix", "event_date", "event_timestamp", "event_name", "user_pseudo_id", "user_id"]


def clean_export(spark: SparkSession, root: str) -> DataFrame:
    """Write each event once, with all columns of the export, and list the events with their copies."""
    from tagtrail.functions.params import param_int
    from tagtrail.operators.customers import clean_export as run

    events = run(export(spark, root))
    clean = _rebuilt(spark, events, "clean_events", F.col("table_suffix"), day_name="table_suffix", in_place=True)
    return clean.select(*CLEAN_COLUMNS, param_int("ga_session_id").alias("ga_session_id"), "copies")


def viewed_together(spark: SparkSession, root: str) -> DataFrame:
    from tagtrail.operators.customers import viewed_together as run

    return run(export(spark, root))


def order_attribution(spark: SparkSession, root: str) -> DataFrame:
    from tagtrail.operators.customers import order_attribution as run

    return run(export(spark, root))


def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    from tagtrail.operators.customers import abandoned_carts as run

    return run(export(spark, root), identity_stitching(spark, root))


def robot_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Visitors that act like programs, with what gives them away."""
    return robots.find_robots(export(spark, root))
