"""Runnable jobs: each takes a session and the folder of stored tables.

A job opens the tables it needs, builds one lazy plan from the operators and
returns it; jobs that write take their output folder from the session's shared
folder and return what they wrote.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analytics as A
from ..operators import datasets as D
from ..operators import insights as N
from ..operators import metrics as M
from ..operators import quality as Q
from ..operators import reports as R
from ..schemas import LOG_TYPES
from ..functions.columns import epoch_in_window
from ..session import new_run_dir, use_utc
from ..sources.audit import read_audit
from ..sources.envelopes import read_envelopes
from ..sources.files import read_current
from ..sources.redact import drop_sensitive
from ..sources.tables import table_path
from ..sources import logs as L
from ..sources.trail import trail_records
from ..streaming import pipelines as S
from . import ingest as I
from . import nightly
from . import publish as P
from .delivery import deliver_logs as deliver
from .delivery import delivered_counts
from .tables import Tables


# --- curated datasets -------------------------------------------------------

def chat_activity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return D.chat_activity(t["chat_logs"], t["feedback_logs"])


def _chat_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return D.chat_activity_totals(t["chat_logs"], t["feedback_logs"])


def agent_hours_usage(spark: SparkSession, root: str) -> DataFrame:
    return D.agent_hours(Tables(spark, root)["agent_hours_logs"])


def index_usage_current(spark: SparkSession, root: str) -> DataFrame:
    return D.index_usage(Tables(spark, root)["index_usage_logs"])


def kb_sync_records(spark: SparkSession, root: str) -> DataFrame:
    return D.kb_sync(Tables(spark, root)["kb_file_sync_logs"])


def api_audit_events(spark: SparkSession, root: str) -> DataFrame:
    return D.api_audit(Tables(spark, root)["audit_events"])


def api_audit_from_envelopes(spark: SparkSession, root: str) -> DataFrame:
    return D.api_audit_from_envelopes(Tables(spark, root)["audit_envelopes"])


# --- named reports ----------------------------------------------------------

def log_table_health(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    tables = {name: t[name] for name in LOG_TYPES}
    tables["audit_events"] = t["audit_events"]
    return R.log_table_health(tables)


def daily_adoption(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_adoption(Tables(spark, root)["chat_logs"])


def top_chat_users(spark: SparkSession, root: str) -> DataFrame:
    return R.top_chat_users(Tables(spark, root)["chat_logs"])


def chat_error_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return R.chat_error_breakdown(Tables(spark, root)["chat_logs"])


def feedback_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.feedback_summary(Tables(spark, root)["feedback_logs"])


def hours_by_surface(spark: SparkSession, root: str) -> DataFrame:
    return R.hours_by_surface(Tables(spark, root)["agent_hours_logs"])


def index_storage_by_source(spark: SparkSession, root: str) -> DataFrame:
    return R.index_storage_by_source(Tables(spark, root)["index_usage_logs"])


def kb_sync_failures(spark: SparkSession, root: str) -> DataFrame:
    return R.kb_sync_failures(Tables(spark, root)["kb_file_sync_logs"])


def api_change_calls(spark: SparkSession, root: str) -> DataFrame:
    return R.api_change_calls(api_audit_events(spark, root))


def api_denied_calls(spark: SparkSession, root: str) -> DataFrame:
    return R.api_denied_calls(api_audit_events(spark, root))


def api_read_calls(spark: SparkSession, root: str) -> DataFrame:
    return R.api_read_calls(api_audit_events(spark, root))


def api_change_calls_from_envelopes(spark: SparkSession, root: str) -> DataFrame:
    return R.api_change_calls(api_audit_from_envelopes(spark, root))


# --- metrics ----------------------------------------------------------------

def engagement_by_day(spark: SparkSession, root: str) -> DataFrame:
    return M.engagement_by_day(_chat_totals(spark, root))


def answer_quality_by_day(spark: SparkSession, root: str) -> DataFrame:
    return M.answer_quality_by_day(_chat_totals(spark, root))


def satisfaction_by_agent(spark: SparkSession, root: str) -> DataFrame:
    return M.satisfaction(_chat_totals(spark, root), ["agent_id"])


def agent_cost_by_user(spark: SparkSession, root: str) -> DataFrame:
    return M.agent_cost(agent_hours_usage(spark, root), ["user_name"])


def current_storage_totals(spark: SparkSession, root: str) -> DataFrame:
    return M.current_storage(index_usage_current(spark, root))


def sync_outcomes_by_run(spark: SparkSession, root: str) -> DataFrame:
    return M.sync_outcomes(kb_sync_records(spark, root)).select(
        "knowledge_base_id", "sync_id", "documents", "available", "unavailable", "unknown", "available_share"
    )


def failed_documents(spark: SparkSession, root: str) -> DataFrame:
    return M.failed_documents(kb_sync_records(spark, root))


def audit_activity_by_kind(spark: SparkSession, root: str) -> DataFrame:
    return M.audit_activity(api_audit_events(spark, root))


def curated_datasets(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five curated datasets over one folder of tables, by dataset name."""
    return {
        "chat_activity": chat_activity(spark, root),
        "agent_hours": agent_hours_usage(spark, root),
        "index_usage": index_usage_current(spark, root),
        "kb_sync": kb_sync_records(spark, root),
        "api_audit": api_audit_events(spark, root),
    }


# The moment the trailing-window reports are computed at, for the stored month.
REPORT_AS_OF = datetime(2026, 11, 1, tzinfo=timezone.utc)


def health_overview_7d(spark: SparkSession, root: str) -> DataFrame:
    """The week before the report moment. Turns, metering and sync rows are cut to
    the window on their raw epoch first, so scans skip older row groups; storage and
    audit rows are not, since their newest-per-source and earliest-per-event picks
    look outside the window."""
    t = Tables(spark, root)
    start = REPORT_AS_OF - timedelta(days=7)

    def recent(name: str) -> DataFrame:
        return t[name].where(epoch_in_window("event_timestamp", start, REPORT_AS_OF))

    datasets = {
        "chat_activity": D.chat_activity_totals(recent("chat_logs"), t["feedback_logs"]),
        "agent_hours": D.agent_hours(recent("agent_hours_logs")),
        "index_usage": D.index_usage(t["index_usage_logs"]),
        "kb_sync": D.kb_sync(recent("kb_file_sync_logs")),
        "api_audit": D.api_audit(t["audit_events"]),
    }
    return M.health_overview(datasets, REPORT_AS_OF, days=7)


def metric_query(spark: SparkSession, root: str) -> DataFrame:
    """Example metric: failed API calls per operation kind and day, asked by synonyms."""
    return M.metric_query(api_audit_events(spark, root), "api_audit", ["errors", "calls"], by=["kind"], grain="day")


# --- analytics --------------------------------------------------------------

def latest_feedback_per_answer(spark: SparkSession, root: str) -> DataFrame:
    return A.latest_feedback_per_answer(Tables(spark, root)["feedback_logs"])


def chat_cited_resources(spark: SparkSession, root: str) -> DataFrame:
    return A.chat_cited_resources(Tables(spark, root)["chat_logs"])


def conversation_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.conversation_summary(Tables(spark, root)["chat_logs"])


def agent_roster_latest(spark: SparkSession, root: str) -> DataFrame:
    return A.agent_roster_latest(Tables(spark, root)["agent_metadata_logs"])


def daily_index_storage(spark: SparkSession, root: str) -> DataFrame:
    return A.daily_index_storage(Tables(spark, root)["index_usage_logs"])


def kb_error_trend(spark: SparkSession, root: str) -> DataFrame:
    return A.kb_error_trend(Tables(spark, root)["kb_file_sync_logs"])


def top_api_actors(spark: SparkSession, root: str) -> DataFrame:
    return A.top_api_actors(api_audit_events(spark, root))


def api_error_rate_by_operation(spark: SparkSession, root: str) -> DataFrame:
    return A.api_error_rate_by_operation(api_audit_events(spark, root)).select(
        "event_name", "operation_kind", "calls", "failed_calls", "failure_rate"
    )


def hourly_api_volume(spark: SparkSession, root: str) -> DataFrame:
    return A.hourly_api_volume(api_audit_events(spark, root))


def user_role_mix_daily(spark: SparkSession, root: str) -> DataFrame:
    return A.user_role_mix_daily(Tables(spark, root)["chat_logs"])


def dlp_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.dlp_daily_summary(Tables(spark, root)["dlp_logs"])


def agent_hours_daily_by_service(spark: SparkSession, root: str) -> DataFrame:
    return A.agent_hours_daily_by_service(agent_hours_usage(spark, root))


def flow_usage_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.flow_usage_summary(_chat_totals(spark, root))


def user_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    return A.user_activity_profile(_chat_totals(spark, root), agent_hours_usage(spark, root))


def feedback_orphans(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.feedback_orphans(t["feedback_logs"], t["chat_logs"])


def daily_active_users_approx(spark: SparkSession, root: str) -> DataFrame:
    return A.daily_active_users_approx(Tables(spark, root)["chat_logs"])


# --- data quality -----------------------------------------------------------

def table_freshness(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return Q.table_freshness(t.logs(), {"audit_events": t["audit_events"]}, REPORT_AS_OF)


def audit_write_amplification(spark: SparkSession, root: str) -> DataFrame:
    return Q.write_amplification(Tables(spark, root)["audit_events"])


def trail_source_mix(spark: SparkSession, root: str) -> DataFrame:
    return Q.source_mix(trail_records(Tables(spark, root)["trail_files"], ("eventSource", "readOnly")))


def log_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    return Q.log_duplicate_report(Tables(spark, root).logs())


def epoch_unit_audit(spark: SparkSession, root: str) -> DataFrame:
    parts = [A.epoch_unit_counts(df, name) for name, df in Tables(spark, root).logs().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sensitive_field_census(spark: SparkSession, root: str) -> DataFrame:
    return Q.sensitive_field_census(Tables(spark, root).logs())


def trail_delivery_lag(spark: SparkSession, root: str) -> DataFrame:
    return Q.delivery_lag(trail_records(Tables(spark, root)["trail_files"], ("eventTime",)))


def trail_delivery_lag_approx(spark: SparkSession, root: str) -> DataFrame:
    return Q.delivery_lag_approx(trail_records(Tables(spark, root)["trail_files"], ("eventTime",)))


def redact_chat_logs(spark: SparkSession, root: str) -> DataFrame:
    return drop_sensitive(Tables(spark, root)["chat_logs"], "chat_logs")


# --- raw log lines ----------------------------------------------------------

def split_malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    _, bad = L.split_malformed(Tables(spark, root)["log_lines"])
    return bad.select("seq_no", "file_key", "line")


def read_chat_logs(spark: SparkSession, root: str) -> DataFrame:
    return L.read_log_lines(Tables(spark, root)["log_lines"], "chat_logs")


def read_agent_hours_lines(spark: SparkSession, root: str) -> DataFrame:
    return L.read_log_lines(Tables(spark, root)["log_lines"], "agent_hours_logs")


def log_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    return L.schema_drift(Tables(spark, root)["log_lines"])


def deliver_usage_logs(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_dir(spark, "deliveries")
    return deliver(spark, Tables(spark, root)["log_lines"], out)


# --- audit ingest -----------------------------------------------------------

def shape_audit_rows(spark: SparkSession, root: str) -> DataFrame:
    return I.shape_audit_rows(Tables(spark, root)["trail_files"])


# The run the hourly job is shown at, and the moment the backfill recovers up to.
HOURLY_AS_OF = datetime(2026, 10, 20, 12, 0, tzinfo=timezone.utc)
BACKFILL_AS_OF = datetime(2026, 11, 1, 12, 0, tzinfo=timezone.utc)
# The hourly schedule the miss report replays: every hour of the stored month and two days after.
SCHEDULE_FIRST_RUN = datetime(2026, 10, 1, 0, 0, tzinfo=timezone.utc)
SCHEDULE_LAST_RUN = datetime(2026, 11, 3, 0, 0, tzinfo=timezone.utc)


def materialise_audit_hourly(spark: SparkSession, root: str) -> DataFrame:
    target = new_run_dir(spark, "audit-table")
    return I.materialise_audit(Tables(spark, root)["trail_files"], target, HOURLY_AS_OF, 3, 1)


def backfill_audit(spark: SparkSession, root: str) -> DataFrame:
    target = new_run_dir(spark, "audit-table")
    return I.backfill_audit(Tables(spark, root)["trail_files"], target, BACKFILL_AS_OF, days=30)


def upsert_audit_events(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    target = new_run_dir(spark, "audit-table")
    # The new table starts with the stored rows, so both go into its first merge.
    return I.upsert_audit(spark, t["audit_events"].unionByName(I.shape_audit_rows(t["trail_files"])), target)


def schedule_miss_report(spark: SparkSession, root: str) -> DataFrame:
    return I.schedule_misses(Tables(spark, root)["trail_files"], SCHEDULE_FIRST_RUN, SCHEDULE_LAST_RUN, 3)


# --- publishing -------------------------------------------------------------

_PUBLISHED_TABLES = (*LOG_TYPES, "audit_events", "audit_envelopes")


def _all_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = Tables(spark, root)
    return {name: t[name] for name in _PUBLISHED_TABLES}


def publish_curated_datasets(spark: SparkSession, root: str) -> DataFrame:
    return P.publish_datasets(spark, _all_tables(spark, root), new_run_dir(spark, "datasets"))


def nightly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Everything from raw lines and trail files in one run, and its daily control totals."""
    t = Tables(spark, root)
    return nightly.refresh(spark, t["log_lines"], t["trail_files"], new_run_dir(spark, "nightly"))


def register_sql_views(spark: SparkSession, root: str) -> DataFrame:
    return P.register_views(spark, _all_tables(spark, root), "table")


def run_named_report(spark: SparkSession, root: str) -> DataFrame:
    """The adoption report, kept as CSV in a results folder and read back."""
    return P.run_named_report(spark, _all_tables(spark, root), "adoption", new_run_dir(spark, "results"))


# --- streams ----------------------------------------------------------------

def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _stream(spark: SparkSession, root: str, name: str, **limits: int) -> DataFrame:
    use_utc(spark)
    return S.table_stream(spark, table_path(root, name), **limits)


def stream_usage_logs(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_dir(spark, "deliveries")
    _run(S.stream_logs(spark, _stream(spark, root, "log_lines"), out, new_run_dir(spark, "checkpoints")))
    return delivered_counts(spark, out)


def stream_audit_from_trail(spark: SparkSession, root: str) -> DataFrame:
    target = new_run_dir(spark, "audit-table")
    _run(S.stream_audit(spark, _stream(spark, root, "trail_files"), target, new_run_dir(spark, "checkpoints")))
    return read_audit(spark, target)


def stream_dedupe_audit(spark: SparkSession, root: str) -> DataFrame:
    target = new_run_dir(spark, "audit-table")
    _run(S.stream_audit(spark, _stream(spark, root, "trail_files"), target, new_run_dir(spark, "checkpoints"),
                        dedupe_within="48 hours"))
    return read_audit(spark, target)


def stream_daily_adoption(spark: SparkSession, root: str) -> DataFrame:
    results = new_run_dir(spark, "results")
    _run(S.stream_daily_adoption(spark, _stream(spark, root, "chat_logs"), results, new_run_dir(spark, "checkpoints")))
    return read_current(spark, results).orderBy(F.col("day").desc_nulls_last())


def stream_hours_by_surface(spark: SparkSession, root: str) -> DataFrame:
    results = new_run_dir(spark, "results")
    _run(S.stream_hours_by_surface(spark, _stream(spark, root, "agent_hours_logs"), results,
                                   new_run_dir(spark, "checkpoints")))
    return read_current(spark, results).orderBy(
        F.col("hours").desc_nulls_last(), F.col("reporting_service").asc_nulls_last(), F.col("usage_group").asc_nulls_last())


def stream_envelopes(spark: SparkSession, root: str) -> DataFrame:
    target = new_run_dir(spark, "envelopes")
    lines = _stream(spark, root, "audit_envelope_lines", max_bytes_per_trigger=S.ENVELOPE_BATCH)
    _run(S.stream_envelopes(lines, target, new_run_dir(spark, "checkpoints"),
                            available_now=True))
    return D.api_audit_from_envelopes(read_envelopes(spark, f"{target}/envelopes"))


def stream_chat_activity(spark: SparkSession, root: str) -> DataFrame:
    target = new_run_dir(spark, "datasets")
    _run(S.stream_chat_activity(spark, _stream(spark, root, "chat_logs"), _stream(spark, root, "feedback_logs"),
                                target, new_run_dir(spark, "checkpoints")))
    return S.read_chat_activity(spark, target)


# --- further reports --------------------------------------------------------

def answer_rating_delay(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return A.answer_rating_delay(t["chat_logs"], t["feedback_logs"])


def conversation_depth(spark: SparkSession, root: str) -> DataFrame:
    return A.conversation_depth(Tables(spark, root)["chat_logs"])


def api_actor_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return A.api_actor_arrivals(api_audit_events(spark, root))


def overage_spikes(spark: SparkSession, root: str) -> DataFrame:
    return A.overage_spikes(agent_hours_usage(spark, root))


def sync_run_timeline(spark: SparkSession, root: str) -> DataFrame:
    return A.sync_run_timeline(kb_sync_records(spark, root))


def failed_call_recovery(spark: SparkSession, root: str) -> DataFrame:
    return N.failed_call_recovery(api_audit_events(spark, root))


def chat_retention_weekly(spark: SparkSession, root: str) -> DataFrame:
    return N.chat_retention_weekly(Tables(spark, root)["chat_logs"])


def agent_adoption(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return N.agent_adoption(t["agent_metadata_logs"], t["chat_logs"])


def kb_unsearchable_now(spark: SparkSession, root: str) -> DataFrame:
    return N.kb_unsearchable_now(kb_sync_records(spark, root))


def agent_access_review(spark: SparkSession, root: str) -> DataFrame:
    return N.agent_access_review(Tables(spark, root)["agent_metadata_logs"])


def dashboard_period_figures(
    spark: SparkSession, root: str,
    start: datetime = datetime(2026, 10, 18, tzinfo=timezone.utc), end: datetime = datetime(2026, 11, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """All dashboard figures of a period. Turns, metering and sync rows are cut to it on their
    raw epoch, which scans use to skip what lies outside."""
    t = Tables(spark, root)

    def within(name: str) -> DataFrame:
        return t[name].where(epoch_in_window("event_timestamp", start, end))

    return M.period_figures({
        "chat_activity": D.chat_activity_totals(within("chat_logs"), t["feedback_logs"]),
        "agent_hours_usage": D.agent_hours(within("agent_hours_logs")),
        "index_usage_current": D.index_usage(t["index_usage_logs"]),
        "kb_sync_records": D.kb_sync(within("kb_file_sync_logs")),
        "api_audit_events": D.api_audit(t["audit_events"]),
    }, start, end)
