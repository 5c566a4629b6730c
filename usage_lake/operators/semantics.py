"""Column semantics of the five curated datasets: display name, role, default
aggregation and synonyms. The metric layer resolves names through this table,
and published datasets carry it as column metadata.
"""

from __future__ import annotations

from ..schemas import ColumnSpec


def _dim(name: str, display: str, *synonyms: str) -> ColumnSpec:
    return ColumnSpec(name, display, "dimension", None, synonyms)


def _sum(name: str, display: str, *synonyms: str) -> ColumnSpec:
    return ColumnSpec(name, display, "measure", "SUM", synonyms)


# Display names and synonyms of every curated column, as the dashboards and the
# question-answering layer know them.
DATASET_COLUMNS: dict[str, tuple[ColumnSpec, ...]] = {
    "chat_activity": (
        _dim("conversation_id", "Conversation ID", "session", "dialogue"),
        _dim("user_message_id", "Question ID"),
        _dim("system_message_id", "Answer ID"),
        _dim("user_name", "User", "colleague", "employee", "chat user"),
        _dim("user_type", "User Role", "access level", "seat type"),
        _dim("status_code", "Outcome", "turn status", "how it ended"),
        _dim("message_scope", "Grounding Scope", "knowledge scope", "answered from"),
        _dim("agent_id", "Agent", "agent used", "answering agent"),
        _dim("flow_id", "Flow", "workflow", "automation"),
        _dim("answer_cited_sources", "Cited Sources", "has sources", "with references"),
        _dim("had_attachment", "Had Attachment", "with file", "has file"),
        _dim("feedback_type", "Feedback", "verdict", "user rating"),
        _dim("feedback_reason", "Feedback Reason", "rating reason", "what was wrong"),
        _sum("turns", "Chat Turns", "turn count", "prompts", "chat volume"),
        _sum("was_rated", "Rated Answers", "ratings", "answers with a rating"),
        _sum("rated_useful", "Rated Useful", "good ratings", "liked answers"),
        _sum("rated_not_useful", "Rated Not Useful", "bad ratings", "disliked answers"),
        _sum("succeeded", "Successful Answers", "completed turns", "ok turns"),
        _sum("failed", "Failed Answers", "unsuccessful turns", "failed turns"),
        _dim("event_time", "Event Time", "asked at", "turn time"),
    ),
    "agent_hours": (
        _dim("user_name", "User", "metered user", "employee"),
        _dim("subscription_type", "Subscription", "subscription level", "seat type"),
        _dim("reporting_service", "Product Surface", "product area", "metered by"),
        _dim("usage_group", "Entitlement", "hour type", "billable"),
        _dim("service_resource_arn", "Resource"),
        _sum("usage_hours", "Agent Hours", "metered hours", "total hours"),
        _sum("overage_hours", "Billable Overage Hours", "billable", "hours beyond plan"),
        _sum("included_hours", "Included Hours", "hours in plan", "prepaid hours"),
        _dim("event_time", "Event Time", "metered at", "usage time"),
    ),
    "index_usage": (
        _dim("source_name", "Source", "indexed source", "source title"),
        _dim("source_type", "Source Type", "connector", "source category"),
        _dim("source_arn", "Source ARN"),
        _sum("bytes_consumed", "Bytes Consumed", "source bytes", "size in bytes"),
        _sum("megabytes_consumed", "MB Consumed", "source megabytes", "size in mb"),
        _sum("document_count", "Documents Indexed", "indexed documents", "number of documents"),
        ColumnSpec("total_index_bytes", "Total Index Bytes", "measure", "MAX", ("whole index size", "index total")),
        _dim("event_time", "Event Time", "measured at", "storage time"),
    ),
    "kb_sync": (
        _dim("knowledge_base_id", "Knowledge Base", "base", "synced base"),
        _dim("sync_id", "Sync Run", "sync job", "refresh"),
        _dim("data_source_id", "Data Source"),
        _dim("document_title", "Document", "document name", "synced document"),
        _dim("document_id", "Document ID", "document key", "document address"),
        _dim("document_status", "Document Status", "indexing state", "document state"),
        _dim("sync_result", "Sync Result", "searchable state", "sync verdict"),
        _dim("error_type", "Error Type", "problem type", "failure class"),
        _dim("error_message", "Error Message", "problem text", "failure text"),
        _dim("error_mitigation", "Suggested Fix", "what to do", "next step"),
        _sum("documents", "Documents", "synced documents", "document outcomes"),
        _sum("documents_available", "Documents Indexed", "searchable documents", "usable documents"),
        _sum("documents_unavailable", "Documents Not Indexed", "unsearchable documents", "documents to repair"),
        _dim("event_time", "Event Time", "synced at", "outcome time"),
    ),
    "api_audit": (
        _dim("event_id", "Event ID"),
        _dim("event_name", "API Operation", "operation name", "method"),
        _dim("event_source", "Event Source"),
        _dim("actor", "Actor", "called by", "account name"),
        _dim("actor_type", "Actor Type", "kind of identity", "identity class"),
        _dim("source_ip", "Source IP", "network address", "caller address"),
        _dim("user_agent", "User Agent", "client software", "sdk"),
        _dim("error_code", "Error Code", "failure code", "refusal code"),
        _dim("error_message", "Error Message", "failure text", "refusal text"),
        _dim("operation_kind", "Operation Kind", "kind", "read or change"),
        _dim("is_read_only", "Read Only", "reads only", "without changes"),
        _dim("event_region", "Region", "location", "data centre"),
        _sum("api_calls", "API Calls", "calls", "number of calls"),
        _sum("successful_calls", "Successful Calls", "accepted calls", "calls that worked"),
        _sum("failed_calls", "Failed Calls", "errors", "refused calls"),
        _dim("event_time", "Event Time", "called at", "call time"),
    ),
}

# Columns that only join or identify rows; hidden from the metric layer's topic view.
PLUMBING_COLUMNS = {"api_audit": ("event_id",)}


def resolve(dataset: str, name: str, role: str) -> ColumnSpec:
    """Find a column of a dataset by column name, display name or synonym.

    Measures and dimensions are looked up separately, so a word that is a
    synonym of one measure and one dimension is not ambiguous. A word that still
    names two columns of the same role raises.
    """
    if dataset not in DATASET_COLUMNS:
        raise KeyError(f"unknown dataset {dataset!r}")
    word = name.strip().lower()
    specs = [s for s in DATASET_COLUMNS[dataset] if s.role == role]
    for spec in specs:
        if spec.name == word:
            return spec
    hits = [s for s in specs if s.display.lower() == word]
    if not hits:
        hits = [s for s in specs if word in s.synonyms]
    if not hits:
        raise KeyError(f"{name!r} names no {role} of {dataset}")
    if len(hits) > 1:
        raise KeyError(f"{name!r} is ambiguous in {dataset}: {[s.name for s in hits]}")
    return hits[0]


def display_names(df, dataset: str, topic_only: bool = False):
    """Rename a dataset's columns to their display names; ``topic_only`` also drops
    plumbing columns."""
    specs = DATASET_COLUMNS[dataset]
    if topic_only:
        df = df.drop(*PLUMBING_COLUMNS.get(dataset, ()))
    renames = {s.name: s.display for s in specs if s.name in df.columns}
    return df.withColumnsRenamed(renames)


def column_metadata(spec: ColumnSpec) -> dict:
    return {
        "display_name": spec.display,
        "role": spec.role,
        "aggregation": spec.aggregation,
        "synonyms": list(spec.synonyms),
    }
