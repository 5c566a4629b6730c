"""Declared schemas of the usage logs, the API trail, the envelopes and the audit table.

Schemas are fixed and applied on read; nothing is inferred. One field list per log
type drives both what a delivery writes and what a reader returns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The seven usage-log types, by table name. The log type carried in a record is
# the table name in upper case.
LOG_TYPES = (
    "chat_logs",
    "feedback_logs",
    "agent_hours_logs",
    "agent_metadata_logs",
    "index_usage_logs",
    "kb_file_sync_logs",
    "dlp_logs",
)

# Log types whose records spell the envelope keys in camelCase (logType, accountId);
# the rest use snake_case (log_type, account_id).
CAMEL_ENVELOPE = frozenset({"chat_logs", "feedback_logs", "agent_hours_logs"})

# Fields that are sensitive and dropped unless a caller opts in.
SENSITIVE_FIELDS = {
    "chat_logs": ("user_message", "system_text_message"),
    "feedback_logs": ("feedback_details",),
    "agent_hours_logs": (),
    "agent_metadata_logs": (
        "magic_builder_query",
        "instructions",
        "custom_prompt_input",
        "welcome_message",
        "starter_prompts",
    ),
    "index_usage_logs": (),
    "kb_file_sync_logs": (),
    "dlp_logs": ("file_name",),
}

# Fields that are not strings; every other declared field is a string.
_TYPED = {
    "usage_hours": T.DoubleType(),
    "consumed_index_size": T.LongType(),
    "consumed_source_size": T.LongType(),
    "consumed_source_doc_count": T.LongType(),
    "file_size": T.LongType(),
    "event_timestamp": T.LongType(),
}

# Body fields of each log type, in declared order (the envelope follows them).
BODY_FIELDS = {
    "chat_logs": (
        "user_arn", "user_type", "status_code", "conversation_id", "system_message_id",
        "message_scope", "user_message_id", "user_message", "agent_id", "flow_id",
        "system_text_message", "user_selected_resources", "action_connectors",
        "cited_resource", "file_attachment",
    ),
    "feedback_logs": (
        "user_arn", "user_type", "status_code", "conversation_id", "system_message_id",
        "user_message_id", "feedback_type", "feedback_reason", "feedback_details",
    ),
    "agent_hours_logs": (
        "user_arn", "subscription_type", "reporting_service", "usage_group", "usage_hours",
        "service_resource_arn",
    ),
    "agent_metadata_logs": (
        "user_arn", "event_name", "event_version", "agent_id", "agent_arn", "agent_name",
        "agent_status", "request_id", "description", "spaces", "permissions_granted",
        "permissions_revoked", "permissions_state", "update_action", "version", "icon_id",
        "failed_to_add_spaces", "failed_to_remove_spaces", "draft_discarded",
        "magic_builder_query", "instructions", "custom_prompt_input", "welcome_message",
        "starter_prompts",
    ),
    "index_usage_logs": (
        "user_arn", "consumed_index_size", "source_type", "source_name", "source_arn",
        "consumed_source_size", "consumed_source_doc_count",
    ),
    "kb_file_sync_logs": (
        "document_id", "document_title", "document_status", "sync_result", "sync_id",
        "data_source_id", "source_uri", "error_message", "error_mitigation", "error_type",
        "knowledge_base_id",
    ),
    "dlp_logs": (
        "event_type", "request_id", "user_arn", "dlp_job_id", "dlp_setting_id",
        "policy_action", "file_name", "file_size", "failure_type", "policy_message",
        "dlp_setting_name", "status", "provider_type", "auth_type", "provider_outage_mode",
        "unmapped_action", "last_updated_by", "changes",
    ),
}


def field_type(name: str) -> T.DataType:
    """Spark type of a declared log field."""
    return _TYPED.get(name, T.StringType())


def envelope_keys(log_type: str) -> tuple[str, str]:
    """Wire names of the (log type, account id) envelope keys of a log type."""
    if log_type in CAMEL_ENVELOPE:
        return ("logType", "accountId")
    return ("log_type", "account_id")


def stored_columns(log_type: str, include_sensitive: bool = True) -> list[str]:
    """Columns of a stored log table: body fields, then the four envelope fields."""
    drop = set() if include_sensitive else set(SENSITIVE_FIELDS[log_type])
    body = [f for f in BODY_FIELDS[log_type] if f not in drop]
    return body + ["resource_arn", "event_timestamp", *envelope_keys(log_type)]


def delivered_columns(log_type: str, include_sensitive: bool = False) -> list[str]:
    """Columns of a delivered or read log record: envelope keys under their snake names."""
    drop = set() if include_sensitive else set(SENSITIVE_FIELDS[log_type])
    body = [f for f in BODY_FIELDS[log_type] if f not in drop]
    return body + ["resource_arn", "event_timestamp", "log_type", "account_id"]


def delivered_schema(log_type: str, include_sensitive: bool = False) -> T.StructType:
    return T.StructType(
        [T.StructField(c, field_type(c), True) for c in delivered_columns(log_type, include_sensitive)]
    )


def stored_schema(log_type: str, include_sensitive: bool = True) -> T.StructType:
    return T.StructType(
        [T.StructField(c, field_type(c), True) for c in stored_columns(log_type, include_sensitive)]
    )


# ---------------------------------------------------------------------------
# API trail. Wire spelling of the record fields, as the trail writes them.

_S = T.StringType()

TRAIL_IDENTITY = T.StructType([
    T.StructField("type", _S), T.StructField("principalId", _S), T.StructField("arn", _S),
    T.StructField("accountId", _S), T.StructField("invokedBy", _S),
    T.StructField("accessKeyId", _S), T.StructField("userName", _S),
    T.StructField("sessionContext", T.StructType([
        T.StructField("attributes", T.StructType([
            T.StructField("mfaAuthenticated", _S), T.StructField("creationDate", _S)])),
        T.StructField("sessionIssuer", T.StructType([
            T.StructField("type", _S), T.StructField("principalId", _S),
            T.StructField("arn", _S), T.StructField("accountId", _S),
            T.StructField("userName", _S)])),
    ])),
])

TRAIL_RECORD = T.StructType(
    [T.StructField(n, _S) for n in (
        "eventVersion", "eventTime", "eventSource", "eventName", "eventRegion",
        "sourceIPAddress", "userAgent", "errorCode", "errorMessage", "requestID", "eventID",
        "eventType", "apiVersion", "readOnly", "recipientAccountId", "sharedEventID",
        "vpcEndpointId")]
    + [
        T.StructField("resources", T.ArrayType(T.StructType([
            T.StructField("ARN", _S), T.StructField("accountId", _S), T.StructField("type", _S)]))),
        T.StructField("userIdentity", TRAIL_IDENTITY),
    ]
)

# One raw trail file: {"Records": [...]}.
TRAIL_FILE = T.StructType([T.StructField("Records", T.ArrayType(TRAIL_RECORD))])

# The folder columns of a trail file: <root>/<region>/<yyyy>/<mm>/<dd>/.
TRAIL_FOLDER_COLUMNS = ("region", "year", "month", "day")

# ---------------------------------------------------------------------------
# Event-bus envelopes of API calls.

ENVELOPE_DETAIL = T.StructType([
    T.StructField("eventName", _S), T.StructField("eventSource", _S),
    T.StructField("eventTime", _S), T.StructField("eventRegion", _S),
    T.StructField("sourceIPAddress", _S), T.StructField("userAgent", _S),
    T.StructField("errorCode", _S), T.StructField("errorMessage", _S),
    T.StructField("readOnly", T.BooleanType()),
    T.StructField("userIdentity", T.StructType([
        T.StructField("type", _S), T.StructField("userName", _S), T.StructField("arn", _S),
        T.StructField("principalId", _S), T.StructField("accountId", _S),
        T.StructField("sessionContext", T.StructType([
            T.StructField("sessionIssuer", T.StructType([
                T.StructField("userName", _S), T.StructField("arn", _S),
                T.StructField("type", _S)]))])),
    ])),
])

# Wire form: the envelope type key is spelled "detail-type".
ENVELOPE_WIRE = T.StructType([
    T.StructField("version", _S), T.StructField("id", _S), T.StructField("detail-type", _S),
    T.StructField("source", _S), T.StructField("account", _S), T.StructField("time", _S),
    T.StructField("region", _S), T.StructField("detail", ENVELOPE_DETAIL),
])

# ---------------------------------------------------------------------------
# Stored audit table: the 13 shaped columns, in stored order.

AUDIT_COLUMNS = (
    "event_id", "event_time", "event_name", "event_source", "actor", "actor_type",
    "source_ip", "user_agent", "error_code", "error_message", "is_read_only",
    "operation_kind", "event_region",
)

AUDIT_SCHEMA = T.StructType(
    [T.StructField(c, T.TimestampType() if c == "event_time" else _S, True) for c in AUDIT_COLUMNS]
)

# The product's own service and home region, the defaults of the audit filter.
DEFAULT_SERVICE = "assist.cloud.example"
DEFAULT_REGION = "north-1"
# Envelope filter defaults: the product's bus source and the API-call envelope type.
DEFAULT_ENVELOPE_SOURCE = "svc.assist"
DEFAULT_ENVELOPE_TYPE = "API Call via Audit Trail"


@dataclass(frozen=True)
class ColumnSpec:
    """Semantics of one curated-dataset column, published as column metadata."""

    name: str
    display: str
    role: str  # "dimension" or "measure"
    aggregation: str | None = None  # default aggregation of a measure
    synonyms: tuple[str, ...] = ()
