"""The curated datasets: one lazy DataFrame function per dataset.

Each takes the stored tables it reads and returns rows with a fixed column list.
They do no I/O and never collect, so the row-wise ones also run on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (
    actor,
    epoch_to_time,
    first_non_empty,
    flow_label,
    has_items,
    indicator,
    iso_time,
    megabytes,
    operation_kind,
    or_default,
    user_name,
)
from ..schemas import AUDIT_COLUMNS, DEFAULT_ENVELOPE_SOURCE, DEFAULT_ENVELOPE_TYPE
from .windows import earliest_per_key, latest_per_key

CHAT_ACTIVITY_COLUMNS = (
    "conversation_id", "user_message_id", "system_message_id", "user_name", "user_type",
    "status_code", "message_scope", "agent_id", "flow_id", "answer_cited_sources",
    "had_attachment", "feedback_type", "feedback_reason", "turns", "was_rated", "rated_useful",
    "rated_not_useful", "succeeded", "failed", "event_time",
)

CHAT_INPUT = (
    "conversation_id", "user_message_id", "system_message_id", "user_arn", "user_type",
    "status_code", "message_scope", "agent_id", "flow_id", "cited_resource", "file_attachment",
    "event_timestamp",
)


def attach_feedback(chat: DataFrame, feedback: DataFrame) -> DataFrame:
    """Left outer join of turns to their ratings on ``system_message_id``, equal ratings of an
    answer as one row with their number as ``weight``.

    Unrated turns stay with weight 1 and orphan ratings go. Ratings are counted before the
    join, so an answer with very many brings a row for each type and reason only. Turns
    without an id match nothing; a second key spreads them over all tasks.
    """
    key = "system_message_id"
    ratings = (feedback.where(F.col(key).isNotNull()).groupBy(key, "feedback_type", "feedback_reason")
               .agg(F.count("*").alias("weight")).withColumn("_spread", F.lit(0).cast("long")))
    spread = F.when(F.col(key).isNull(), F.xxhash64("conversation_id", "user_message_id", "event_timestamp")).otherwise(0)
    turns = chat.select(*CHAT_INPUT).withColumn("_spread", spread)
    return turns.join(ratings, [key, "_spread"], "left").drop("_spread").withColumn("weight", F.coalesce("weight", F.lit(1)))


def chat_activity(chat: DataFrame, feedback: DataFrame) -> DataFrame:
    """One row per chat turn and each rating it received, with outcome and rating indicators.

    Equal ratings of an answer are repeated in blocks, so no row holds a long array.
    """
    block = 10_000
    rows = attach_feedback(chat, feedback)
    blocks = rows.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("weight") - 1, F.lit(block))).alias("_from"))
    copies = F.array_repeat(F.lit(1).cast("long"), F.least(F.lit(block), F.col("weight") - F.col("_from")).cast("int"))
    return chat_activity_columns(blocks.select(*CHAT_INPUT, "feedback_type", "feedback_reason", F.explode(copies).alias("weight")))


def chat_activity_totals(chat: DataFrame, feedback: DataFrame) -> DataFrame:
    """The chat dataset with the rows of a turn's equal ratings added up: ``turns`` and the
    indicators hold their number. Sums and distinct counts are those of ``chat_activity``."""
    return chat_activity_columns(attach_feedback(chat, feedback))


def chat_activity_columns(rows: DataFrame) -> DataFrame:
    """The chat dataset's columns from turns joined with their rating fields and weight."""
    status = F.col("status_code")
    rating = F.col("feedback_type")

    def counted(condition: Column) -> Column:
        return F.when(condition, F.col("weight")).otherwise(0).cast("long")

    return rows.select(
        "conversation_id",
        "user_message_id",
        "system_message_id",
        user_name("user_arn").alias("user_name"),
        "user_type",
        "status_code",
        "message_scope",
        "agent_id",
        flow_label("flow_id").alias("flow_id"),
        has_items("cited_resource").alias("answer_cited_sources"),
        has_items("file_attachment").alias("had_attachment"),
        F.coalesce(rating, F.lit("Not rated")).alias("feedback_type"),
        F.coalesce(F.col("feedback_reason"), F.lit("None")).alias("feedback_reason"),
        F.col("weight").alias("turns"),
        counted(rating.isNotNull()).alias("was_rated"),
        counted(rating == F.lit("Useful")).alias("rated_useful"),
        counted(rating == F.lit("Not Useful")).alias("rated_not_useful"),
        counted(status == F.lit("success")).alias("succeeded"),
        counted(status != F.lit("success")).alias("failed"),
        epoch_to_time("event_timestamp").alias("event_time"),
    )


def agent_hours(logs: DataFrame) -> DataFrame:
    """Agent hours per metering record, split into included entitlement and billable overage."""
    group = F.col("usage_group")
    hours = F.col("usage_hours")
    return logs.select(
        user_name("user_arn").alias("user_name"),
        "subscription_type",
        "reporting_service",
        "usage_group",
        hours.alias("usage_hours"),
        F.when(group == F.lit("Extra"), hours).otherwise(F.lit(0.0)).alias("overage_hours"),
        F.when(group == F.lit("Included"), hours).otherwise(F.lit(0.0)).alias("included_hours"),
        "service_resource_arn",
        epoch_to_time("event_timestamp").alias("event_time"),
    )


# Tie-break of two changes of one source with the same stored timestamp.
INDEX_TIE_BREAK = (
    "consumed_source_size", "consumed_source_doc_count", "consumed_index_size", "source_name",
    "source_type",
)


def latest_index_rows(logs: DataFrame) -> DataFrame:
    """The newest change event of each source (NULL ``source_arn`` rows form one source)."""
    return latest_per_key(logs, "source_arn", "event_timestamp", INDEX_TIE_BREAK)


def index_usage(logs: DataFrame) -> DataFrame:
    """Current index storage of each source, taken from its newest change event."""
    latest = latest_index_rows(
        logs.select("source_name", "source_type", "source_arn", "event_timestamp", *INDEX_TIE_BREAK[:3])
    )
    return latest.select(
        "source_name",
        "source_type",
        "source_arn",
        F.col("consumed_source_size").alias("bytes_consumed"),
        megabytes("consumed_source_size", 3).alias("megabytes_consumed"),
        F.col("consumed_source_doc_count").alias("document_count"),
        F.col("consumed_index_size").alias("total_index_bytes"),
        epoch_to_time("event_timestamp").alias("event_time"),
    )


def kb_sync(logs: DataFrame) -> DataFrame:
    """One row per document outcome of a sync run, with error defaults and searchable indicators."""
    result = F.col("sync_result")
    return logs.select(
        "knowledge_base_id",
        "sync_id",
        "data_source_id",
        "document_title",
        "document_id",
        "document_status",
        "sync_result",
        or_default("error_type", "None").alias("error_type"),
        or_default("error_message", "None").alias("error_message"),
        or_default("error_mitigation", "None").alias("error_mitigation"),
        indicator(result == F.lit("AVAILABLE")).alias("documents_available"),
        indicator(result == F.lit("UNAVAILABLE")).alias("documents_unavailable"),
        F.lit(1).cast("long").alias("documents"),
        epoch_to_time("event_timestamp").alias("event_time"),
    )


API_AUDIT_COLUMNS = (
    "event_id", "event_name", "event_source", "actor", "actor_type", "source_ip", "user_agent",
    "error_code", "error_message", "is_read_only", "operation_kind", "event_region", "event_time",
    "successful_calls", "failed_calls", "api_calls",
)


def dedupe_events(audit: DataFrame) -> DataFrame:
    """Earliest stored copy of each event id (NULL times last, then the smallest other
    columns in stored order); all NULL ids collapse into one row."""
    others = [c for c in AUDIT_COLUMNS if c not in ("event_id", "event_time")]
    return earliest_per_key(audit.select(*AUDIT_COLUMNS), "event_id", "event_time", others)


def _with_call_indicators(rows: DataFrame) -> DataFrame:
    code = F.col("error_code")
    return rows.select(
        *API_AUDIT_COLUMNS[:13],
        indicator(code == F.lit("None")).alias("successful_calls"),
        indicator(code != F.lit("None")).alias("failed_calls"),
        F.lit(1).cast("long").alias("api_calls"),
    )


def api_audit(audit: DataFrame) -> DataFrame:
    """One row per distinct event of the stored audit table, with success and failure indicators."""
    return _with_call_indicators(dedupe_events(audit))


def match_envelopes(
    envelopes: DataFrame,
    source: str = DEFAULT_ENVELOPE_SOURCE,
    detail_type: str = DEFAULT_ENVELOPE_TYPE,
) -> DataFrame:
    """Keep the product's API-call envelopes."""
    return envelopes.where((F.col("source") == F.lit(source)) & (F.col("detail_type") == F.lit(detail_type)))


def api_audit_from_envelopes(
    envelopes: DataFrame,
    source: str = DEFAULT_ENVELOPE_SOURCE,
    detail_type: str = DEFAULT_ENVELOPE_TYPE,
) -> DataFrame:
    """The API audit dataset built from event-bus envelopes; write calls only, not deduplicated.

    The envelope id serves as the event id; region and time come from the envelope.
    """
    d = F.col("detail")
    identity = d["userIdentity"]
    shaped = match_envelopes(envelopes, source, detail_type).select(
        F.col("id").alias("event_id"),
        d["eventName"].alias("event_name"),
        d["eventSource"].alias("event_source"),
        actor(identity).alias("actor"),
        first_non_empty(identity["type"], default="unknown").alias("actor_type"),
        or_default(d["sourceIPAddress"], "unknown").alias("source_ip"),
        or_default(d["userAgent"], "unknown").alias("user_agent"),
        or_default(d["errorCode"], "None").alias("error_code"),
        or_default(d["errorMessage"], "None").alias("error_message"),
        F.lit("No").alias("is_read_only"),
        operation_kind(d["eventName"]).alias("operation_kind"),
        F.col("region").alias("event_region"),
        iso_time("time").alias("event_time"),
    )
    return _with_call_indicators(shaped)


# --- the same datasets in DuckDB SQL over the stored tables, for tests -------

# Epoch of either unit to a UTC timestamp.
EPOCH_SQL = (
    "make_timestamp(CAST(CASE WHEN event_timestamp > 100000000000 THEN event_timestamp // 1000 "
    "ELSE event_timestamp END AS BIGINT) * 1000000)"
)

CHAT_ACTIVITY_SQL = f"""
SELECT c.conversation_id, c.user_message_id, c.system_message_id,
  coalesce(nullif(split_part(c.user_arn, '/', -1), ''), c.user_arn, 'unknown') AS user_name,
  c.user_type, c.status_code, c.message_scope, c.agent_id,
  CASE WHEN c.flow_id IS NULL OR c.flow_id = '-' THEN 'Not a flow' ELSE c.flow_id END AS flow_id,
  CASE WHEN c.cited_resource IS NULL OR c.cited_resource IN ('', '[]') THEN 'No' ELSE 'Yes' END AS answer_cited_sources,
  CASE WHEN c.file_attachment IS NULL OR c.file_attachment IN ('', '[]') THEN 'No' ELSE 'Yes' END AS had_attachment,
  coalesce(f.feedback_type, 'Not rated') AS feedback_type,
  coalesce(f.feedback_reason, 'None') AS feedback_reason,
  CAST(1 AS BIGINT) AS turns,
  CAST(CASE WHEN f.feedback_type IS NOT NULL THEN 1 ELSE 0 END AS BIGINT) AS was_rated,
  CAST(CASE WHEN f.feedback_type = 'Useful' THEN 1 ELSE 0 END AS BIGINT) AS rated_useful,
  CAST(CASE WHEN f.feedback_type = 'Not Useful' THEN 1 ELSE 0 END AS BIGINT) AS rated_not_useful,
  CAST(CASE WHEN c.status_code = 'success' THEN 1 ELSE 0 END AS BIGINT) AS succeeded,
  CAST(CASE WHEN c.status_code <> 'success' THEN 1 ELSE 0 END AS BIGINT) AS failed,
  make_timestamp(CAST(CASE WHEN c.event_timestamp > 100000000000 THEN c.event_timestamp // 1000
       ELSE c.event_timestamp END AS BIGINT) * 1000000) AS event_time
FROM chat_logs c LEFT JOIN feedback_logs f ON c.system_message_id = f.system_message_id
"""

AGENT_HOURS_USAGE_SQL = f"""
SELECT coalesce(nullif(split_part(user_arn, '/', -1), ''), user_arn, 'unknown') AS user_name,
  subscription_type, reporting_service, usage_group, usage_hours,
  CASE WHEN usage_group = 'Extra' THEN usage_hours ELSE 0.0 END AS overage_hours,
  CASE WHEN usage_group = 'Included' THEN usage_hours ELSE 0.0 END AS included_hours,
  service_resource_arn, {EPOCH_SQL} AS event_time
FROM agent_hours_logs
"""

INDEX_USAGE_CURRENT_SQL = f"""
SELECT source_name, source_type, source_arn, consumed_source_size AS bytes_consumed,
  round(CAST(consumed_source_size AS DOUBLE) / 1048576, 3) AS megabytes_consumed,
  consumed_source_doc_count AS document_count, consumed_index_size AS total_index_bytes,
  {EPOCH_SQL} AS event_time
FROM (SELECT *, row_number() OVER (PARTITION BY source_arn ORDER BY event_timestamp DESC NULLS LAST,
      consumed_source_size ASC NULLS LAST, consumed_source_doc_count ASC NULLS LAST,
      consumed_index_size ASC NULLS LAST, source_name ASC NULLS LAST, source_type ASC NULLS LAST) AS rn
  FROM index_usage_logs) WHERE rn = 1
"""

KB_SYNC_RECORDS_SQL = f"""
SELECT knowledge_base_id, sync_id, data_source_id, document_title, document_id, document_status, sync_result,
  coalesce(nullif(error_type, ''), 'None') AS error_type,
  coalesce(nullif(error_message, ''), 'None') AS error_message,
  coalesce(nullif(error_mitigation, ''), 'None') AS error_mitigation,
  CAST(CASE WHEN sync_result = 'AVAILABLE' THEN 1 ELSE 0 END AS BIGINT) AS documents_available,
  CAST(CASE WHEN sync_result = 'UNAVAILABLE' THEN 1 ELSE 0 END AS BIGINT) AS documents_unavailable,
  CAST(1 AS BIGINT) AS documents, {EPOCH_SQL} AS event_time
FROM kb_file_sync_logs
"""

# ISO-8601 instant with an explicit zone, parsed to a UTC timestamp.
_ISO_RE = r"'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$'"


def iso_sql(expr: str) -> str:
    return (f"CASE WHEN regexp_matches({expr}, {_ISO_RE}) "
            f"THEN make_timestamp(epoch_us(CAST({expr} AS TIMESTAMPTZ))) END")


API_AUDIT_FROM_ENVELOPES_SQL = f"""
SELECT id AS event_id, detail.eventName AS event_name, detail.eventSource AS event_source,
  coalesce(nullif(detail.userIdentity.sessionContext.sessionIssuer.userName, ''),
           nullif(detail.userIdentity.userName, ''), nullif(detail.userIdentity.type, ''), 'unknown') AS actor,
  coalesce(nullif(detail.userIdentity.type, ''), 'unknown') AS actor_type,
  coalesce(nullif(detail.sourceIPAddress, ''), 'unknown') AS source_ip,
  coalesce(nullif(detail.userAgent, ''), 'unknown') AS user_agent,
  coalesce(nullif(detail.errorCode, ''), 'None') AS error_code,
  coalesce(nullif(detail.errorMessage, ''), 'None') AS error_message,
  'No' AS is_read_only,
  CASE WHEN starts_with(detail.eventName, 'Create') THEN 'Create'
       WHEN starts_with(detail.eventName, 'Update') THEN 'Update'
       WHEN starts_with(detail.eventName, 'Delete') THEN 'Delete'
       WHEN starts_with(detail.eventName, 'Describe') OR starts_with(detail.eventName, 'List')
         OR starts_with(detail.eventName, 'Search') OR starts_with(detail.eventName, 'Get') THEN 'Read'
       ELSE 'Other' END AS operation_kind,
  region AS event_region, {iso_sql('time')} AS event_time,
  CAST(CASE WHEN coalesce(nullif(detail.errorCode, ''), 'None') = 'None' THEN 1 ELSE 0 END AS BIGINT) AS successful_calls,
  CAST(CASE WHEN coalesce(nullif(detail.errorCode, ''), 'None') <> 'None' THEN 1 ELSE 0 END AS BIGINT) AS failed_calls,
  CAST(1 AS BIGINT) AS api_calls
FROM audit_envelopes WHERE source = 'svc.assist' AND detail_type = 'API Call via Audit Trail'
"""
