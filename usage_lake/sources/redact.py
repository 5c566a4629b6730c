"""Removal of sensitive fields: columns are dropped, never masked."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..schemas import SENSITIVE_FIELDS


def drop_sensitive(df: DataFrame, log_type: str, include_sensitive: bool = False) -> DataFrame:
    """Keep every column but the log type's sensitive ones, unless a caller opts in."""
    if include_sensitive:
        return df
    return df.drop(*SENSITIVE_FIELDS[log_type])


# The shared chat table in DuckDB SQL: every column but the sensitive ones.
REDACT_CHAT_LOGS_SQL = "SELECT " + ", ".join(
    c for c in ("user_arn", "user_type", "status_code", "conversation_id", "system_message_id", "message_scope",
                "user_message_id", "agent_id", "flow_id", "user_selected_resources", "action_connectors",
                "cited_resource", "file_attachment", "resource_arn", "event_timestamp", "logType", "accountId")
) + " FROM chat_logs"
