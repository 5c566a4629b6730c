"""The eleven named reports over the log tables and the API audit dataset.

Each report is a lazy DataFrame function. Ordering ties are broken on the
remaining output columns, ascending with NULLs last, so results are stable.
Each ``*_SQL`` constant states the same report in DuckDB SQL over the stored
tables (registered as views under their names); tests compare the two.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (
    count_where,
    epoch_to_time,
    is_read_name,
    last_segment,
    megabytes,
    or_default,
    utc_day_start,
)
from .datasets import API_AUDIT_FROM_ENVELOPES_SQL, latest_index_rows


def _asc(*cols: str):
    return [F.col(c).asc_nulls_last() for c in cols]


def log_table_health(tables: Mapping[str, DataFrame], audit_tables: tuple[str, ...] = ("audit_events",)) -> DataFrame:
    """Rows per table passed in; an audit table counts distinct non-NULL event ids."""
    parts = []
    for name, df in tables.items():
        measure = F.count_distinct("event_id") if name in audit_tables else F.count(F.lit(1))
        parts.append(df.agg(measure.cast("long").alias("rows")).select(F.lit(name).alias("source_table"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("source_table")


LOG_TABLE_HEALTH_SQL = """
SELECT 'agent_hours_logs' AS source_table, CAST(count(*) AS BIGINT) AS rows FROM agent_hours_logs
UNION ALL SELECT 'agent_metadata_logs', CAST(count(*) AS BIGINT) FROM agent_metadata_logs
UNION ALL SELECT 'audit_events', CAST(count(DISTINCT event_id) AS BIGINT) FROM audit_events
UNION ALL SELECT 'chat_logs', CAST(count(*) AS BIGINT) FROM chat_logs
UNION ALL SELECT 'dlp_logs', CAST(count(*) AS BIGINT) FROM dlp_logs
UNION ALL SELECT 'feedback_logs', CAST(count(*) AS BIGINT) FROM feedback_logs
UNION ALL SELECT 'index_usage_logs', CAST(count(*) AS BIGINT) FROM index_usage_logs
UNION ALL SELECT 'kb_file_sync_logs', CAST(count(*) AS BIGINT) FROM kb_file_sync_logs
ORDER BY source_table
"""


def daily_adoption(chat: DataFrame) -> DataFrame:
    """Chat turns, distinct users and failed turns per UTC day, newest day first."""
    status = F.col("status_code")
    return (
        chat.select(utc_day_start(epoch_to_time("event_timestamp")).alias("day"), "user_arn", "status_code")
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("turns"),
            F.count_distinct("user_arn").alias("users"),
            count_where(status != F.lit("success")).alias("failures"),
        )
        .orderBy(F.col("day").desc_nulls_last())
    )


# Epoch of either unit to a UTC timestamp, in DuckDB.
_EPOCH = (
    "make_timestamp(CAST(CASE WHEN event_timestamp > 100000000000 THEN event_timestamp // 1000 "
    "ELSE event_timestamp END AS BIGINT) * 1000000)"
)

DAILY_ADOPTION_SQL = f"""
SELECT date_trunc('day', {_EPOCH}) AS day,
       CAST(count(*) AS BIGINT) AS turns,
       CAST(count(DISTINCT user_arn) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE status_code <> 'success') AS BIGINT) AS failures
FROM chat_logs GROUP BY 1 ORDER BY day DESC NULLS LAST
"""


def top_chat_users(chat: DataFrame, n: int = 25) -> DataFrame:
    """The busiest chat users by turns, with their role."""
    return (
        chat.select(last_segment("user_arn").alias("user_name"), "user_type")
        .groupBy("user_name", "user_type")
        .agg(F.count(F.lit(1)).alias("turns"))
        .orderBy(F.col("turns").desc(), *_asc("user_name", "user_type"))
        .limit(n)
    )


TOP_CHAT_USERS_SQL = """
SELECT split_part(user_arn, '/', -1) AS user_name, user_type, CAST(count(*) AS BIGINT) AS turns
FROM chat_logs GROUP BY 1, 2
ORDER BY turns DESC, user_name ASC NULLS LAST, user_type ASC NULLS LAST LIMIT 25
"""


def chat_error_breakdown(chat: DataFrame) -> DataFrame:
    """Turns that did not succeed, by outcome, grounding scope and agent, largest first."""
    return (
        chat.where(F.col("status_code") != F.lit("success"))
        .groupBy("status_code", "message_scope", "agent_id")
        .agg(F.count(F.lit(1)).alias("turns"))
        .orderBy(F.col("turns").desc(), *_asc("status_code", "message_scope", "agent_id"))
    )


CHAT_ERROR_BREAKDOWN_SQL = """
SELECT status_code, message_scope, agent_id, CAST(count(*) AS BIGINT) AS turns
FROM chat_logs WHERE status_code <> 'success' GROUP BY 1, 2, 3
ORDER BY turns DESC, status_code ASC NULLS LAST, message_scope ASC NULLS LAST, agent_id ASC NULLS LAST
"""


def feedback_summary(feedback: DataFrame) -> DataFrame:
    """Ratings by type and reason, largest first; a NULL or empty reason is '(none given)'."""
    return (
        feedback.select("feedback_type", or_default("feedback_reason", "(none given)").alias("feedback_reason"))
        .groupBy("feedback_type", "feedback_reason")
        .agg(F.count(F.lit(1)).alias("ratings"))
        .orderBy(F.col("ratings").desc(), *_asc("feedback_type", "feedback_reason"))
    )


FEEDBACK_SUMMARY_SQL = """
SELECT feedback_type, coalesce(nullif(feedback_reason, ''), '(none given)') AS feedback_reason,
       CAST(count(*) AS BIGINT) AS ratings
FROM feedback_logs GROUP BY 1, 2 ORDER BY ratings DESC, feedback_type ASC NULLS LAST, feedback_reason ASC NULLS LAST
"""


def hours_by_surface(logs: DataFrame) -> DataFrame:
    """Agent hours (sum rounded to 4 digits) and records by surface and entitlement group."""
    return (
        logs.groupBy("reporting_service", "usage_group")
        .agg(F.round(F.sum("usage_hours"), 4).alias("hours"), F.count(F.lit(1)).alias("records"))
        .orderBy(F.col("hours").desc_nulls_last(), *_asc("reporting_service", "usage_group"))
    )


HOURS_BY_SURFACE_SQL = """
SELECT reporting_service, usage_group, round(sum(usage_hours), 4) AS hours,
       CAST(count(*) AS BIGINT) AS records
FROM agent_hours_logs GROUP BY 1, 2
ORDER BY hours DESC NULLS LAST, reporting_service ASC NULLS LAST, usage_group ASC NULLS LAST
"""


def index_storage_by_source(logs: DataFrame) -> DataFrame:
    """Current storage per source from its newest change event, largest source first."""
    latest = latest_index_rows(logs)
    return latest.orderBy(
        F.col("consumed_source_size").desc_nulls_last(), *_asc("source_type", "source_name", "source_arn")
    ).select(
        "source_type",
        "source_name",
        megabytes("consumed_source_size", 2).alias("mb"),
        F.col("consumed_source_doc_count").alias("docs"),
    )


# Newest change per source in DuckDB, with the full tie-break.
_LATEST_INDEX = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY source_arn ORDER BY event_timestamp DESC NULLS LAST,
      consumed_source_size ASC NULLS LAST, consumed_source_doc_count ASC NULLS LAST,
      consumed_index_size ASC NULLS LAST, source_name ASC NULLS LAST, source_type ASC NULLS LAST) AS rn
  FROM index_usage_logs) WHERE rn = 1
"""

INDEX_STORAGE_BY_SOURCE_SQL = f"""
SELECT source_type, source_name, round(CAST(consumed_source_size AS DOUBLE) / 1048576, 2) AS mb,
       consumed_source_doc_count AS docs
FROM ({_LATEST_INDEX})
ORDER BY consumed_source_size DESC NULLS LAST, source_type ASC NULLS LAST, source_name ASC NULLS LAST,
  source_arn ASC NULLS LAST
"""


def kb_sync_failures(logs: DataFrame) -> DataFrame:
    """Documents that did not become searchable, grouped with error type and suggested fix."""
    return (
        logs.where(F.col("sync_result") != F.lit("AVAILABLE"))
        .select(
            "knowledge_base_id",
            "document_status",
            or_default("error_type", "(none)").alias("error_type"),
            or_default("error_mitigation", "(none)").alias("suggested_fix"),
        )
        .groupBy("knowledge_base_id", "document_status", "error_type", "suggested_fix")
        .agg(F.count(F.lit(1)).alias("documents"))
        .orderBy(F.col("documents").desc(), *_asc("knowledge_base_id", "document_status", "error_type", "suggested_fix"))
    )


KB_SYNC_FAILURES_SQL = """
SELECT knowledge_base_id, document_status,
       coalesce(nullif(error_type, ''), '(none)') AS error_type,
       coalesce(nullif(error_mitigation, ''), '(none)') AS suggested_fix,
       CAST(count(*) AS BIGINT) AS documents
FROM kb_file_sync_logs WHERE sync_result <> 'AVAILABLE' GROUP BY 1, 2, 3, 4
ORDER BY documents DESC, knowledge_base_id ASC NULLS LAST, document_status ASC NULLS LAST, error_type ASC NULLS LAST,
  suggested_fix ASC NULLS LAST
"""


def api_change_calls(api_audit: DataFrame, n: int = 50) -> DataFrame:
    """Top calls whose name starts with no read prefix, by operation, actor and error code."""
    name = F.col("event_name")
    return (
        api_audit.where(name.isNotNull() & ~is_read_name(name))
        .select(
            name.alias("operation"),
            "actor",
            or_default("error_code", "None").alias("error_code"),
        )
        .groupBy("operation", "actor", "error_code")
        .agg(F.count(F.lit(1)).alias("calls"))
        .orderBy(F.col("calls").desc(), *_asc("operation", "actor", "error_code"))
        .limit(n)
    )


def api_denied_calls(api_audit: DataFrame, n: int = 50) -> DataFrame:
    """Top calls that returned an error, by operation, error code and message."""
    code = F.col("error_code")
    return (
        api_audit.where(code.isNotNull() & (code != F.lit("")) & (code != F.lit("None")))
        .select(F.col("event_name").alias("operation"), "error_code", "error_message")
        .groupBy("operation", "error_code", "error_message")
        .agg(F.count(F.lit(1)).alias("calls"))
        .orderBy(F.col("calls").desc(), *_asc("operation", "error_code", "error_message"))
        .limit(n)
    )


def api_read_calls(api_audit: DataFrame, n: int = 50) -> DataFrame:
    """Top read-only calls by operation and actor."""
    return (
        api_audit.where(F.col("is_read_only") == F.lit("Yes"))
        .select(F.col("event_name").alias("operation"), "actor")
        .groupBy("operation", "actor")
        .agg(F.count(F.lit(1)).alias("calls"))
        .orderBy(F.col("calls").desc(), *_asc("operation", "actor"))
        .limit(n)
    )


# The API audit dataset in DuckDB: one row per event id, earliest copy first.
API_AUDIT_EVENTS_SQL = """
SELECT event_id, event_name, event_source, actor, actor_type, source_ip, user_agent, error_code,
       error_message, is_read_only, operation_kind, event_region,
       make_timestamp(epoch_us(event_time)) AS event_time,
       CAST(CASE WHEN error_code = 'None' THEN 1 ELSE 0 END AS BIGINT) AS successful_calls,
       CAST(CASE WHEN error_code <> 'None' THEN 1 ELSE 0 END AS BIGINT) AS failed_calls,
       CAST(1 AS BIGINT) AS api_calls
FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY event_time ASC NULLS LAST,
      event_name ASC NULLS LAST, event_source ASC NULLS LAST, actor ASC NULLS LAST,
      actor_type ASC NULLS LAST, source_ip ASC NULLS LAST, user_agent ASC NULLS LAST,
      error_code ASC NULLS LAST, error_message ASC NULLS LAST, is_read_only ASC NULLS LAST,
      operation_kind ASC NULLS LAST, event_region ASC NULLS LAST) AS rn
  FROM audit_events) WHERE rn = 1
"""

API_CHANGE_CALLS_SQL = f"""
SELECT event_name AS operation, actor, coalesce(nullif(error_code, ''), 'None') AS error_code,
       CAST(count(*) AS BIGINT) AS calls
FROM ({API_AUDIT_EVENTS_SQL})
WHERE event_name IS NOT NULL AND NOT (starts_with(event_name, 'Describe') OR starts_with(event_name, 'List')
      OR starts_with(event_name, 'Search') OR starts_with(event_name, 'Get'))
GROUP BY 1, 2, 3
ORDER BY calls DESC, operation ASC NULLS LAST, actor ASC NULLS LAST, error_code ASC NULLS LAST LIMIT 50
"""

API_DENIED_CALLS_SQL = f"""
SELECT event_name AS operation, error_code, error_message, CAST(count(*) AS BIGINT) AS calls
FROM ({API_AUDIT_EVENTS_SQL})
WHERE error_code IS NOT NULL AND error_code <> '' AND error_code <> 'None'
GROUP BY 1, 2, 3
ORDER BY calls DESC, operation ASC NULLS LAST, error_code ASC NULLS LAST, error_message ASC NULLS LAST LIMIT 50
"""

API_READ_CALLS_SQL = f"""
SELECT event_name AS operation, actor, CAST(count(*) AS BIGINT) AS calls
FROM ({API_AUDIT_EVENTS_SQL})
WHERE is_read_only = 'Yes'
GROUP BY 1, 2 ORDER BY calls DESC, operation ASC NULLS LAST, actor ASC NULLS LAST LIMIT 50
"""


API_CHANGE_CALLS_FROM_ENVELOPES_SQL = f"""
SELECT event_name AS operation, actor, coalesce(nullif(error_code, ''), 'None') AS error_code,
       CAST(count(*) AS BIGINT) AS calls
FROM ({API_AUDIT_FROM_ENVELOPES_SQL})
WHERE event_name IS NOT NULL AND NOT (starts_with(event_name, 'Describe') OR starts_with(event_name, 'List')
      OR starts_with(event_name, 'Search') OR starts_with(event_name, 'Get'))
GROUP BY 1, 2, 3
ORDER BY calls DESC, operation ASC NULLS LAST, actor ASC NULLS LAST, error_code ASC NULLS LAST LIMIT 50
"""
