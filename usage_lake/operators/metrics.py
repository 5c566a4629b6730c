"""Metrics over the curated datasets.

``metric_query`` is the generic form: measures by dimensions with each
measure's default aggregation. The named metrics below fix the measures and
ratios that dashboards show. A ratio with a zero denominator is NULL.

Those over chat take ``chat_activity`` or, cheaper, ``chat_activity_totals``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import safe_ratio, utc_date, utc_day_start, utc_hour_start
from .semantics import resolve

_AGGREGATIONS = {
    "SUM": F.sum,
    "AVERAGE": F.avg,
    "MIN": F.min,
    "MAX": F.max,
    "COUNT": F.count,
    "DISTINCT_COUNT": F.count_distinct,
}

_GRAINS = {"hour": utc_hour_start, "day": utc_day_start, "date": utc_date}
from .datasets import AGENT_HOURS_USAGE_SQL, CHAT_ACTIVITY_SQL, INDEX_USAGE_CURRENT_SQL, KB_SYNC_RECORDS_SQL
from .reports import API_AUDIT_EVENTS_SQL


def _window(df: DataFrame, start: datetime | None, end: datetime | None, time_col: str = "event_time") -> DataFrame:
    if start is not None:
        df = df.where(F.col(time_col) >= F.lit(start))
    if end is not None:
        df = df.where(F.col(time_col) < F.lit(end))
    return df


def metric_query(
    df: DataFrame,
    dataset: str,
    measures: Sequence[str],
    by: Sequence[str] = (),
    where: Column | None = None,
    grain: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Aggregate named measures of a curated dataset by named dimensions.

    Names may be column names, display names or synonyms. ``grain`` ('hour',
    'day' or 'date') buckets ``event_time`` and adds it as the first dimension.
    Identifier columns (ending ``_id`` or ``_arn``) are dimensions only.
    """
    rows = _window(df, start, end)
    if where is not None:
        rows = rows.where(where)
    keys: list[Column] = []
    if grain is not None:
        if grain not in _GRAINS:
            raise ValueError(f"grain must be one of {sorted(_GRAINS)}")
        keys.append(_GRAINS[grain]("event_time").alias(grain))
    for name in by:
        spec = resolve(dataset, name, "dimension")
        keys.append(F.col(spec.name))
    aggs = []
    for name in measures:
        spec = resolve(dataset, name, "measure")
        if spec.name.endswith(("_id", "_arn")):
            raise ValueError(f"{spec.name} is an identifier and cannot be aggregated")
        aggs.append(_AGGREGATIONS[spec.aggregation](spec.name).alias(spec.name))
    if not aggs:
        raise ValueError("name at least one measure")
    return rows.groupBy(*keys).agg(*aggs)


def engagement(
    chat_activity: DataFrame, by: Sequence[str] = (),
    start: datetime | None = None, end: datetime | None = None,
) -> DataFrame:
    """Turns, distinct conversations and distinct active users (never summed across groups)."""
    return _window(chat_activity, start, end).groupBy(*by).agg(
        F.sum("turns").alias("turns"),
        F.count_distinct("conversation_id").alias("conversations"),
        F.count_distinct("user_name").alias("active_users"),
    )


def engagement_by_day(chat_activity: DataFrame) -> DataFrame:
    return engagement(chat_activity.withColumn("day", utc_day_start("event_time")), ["day"])


def _cited_turns() -> Column:
    return F.sum(F.when(F.col("answer_cited_sources") == F.lit("Yes"), F.col("turns")).otherwise(0))


def answer_quality(
    chat_activity: DataFrame, by: Sequence[str] = (),
    start: datetime | None = None, end: datetime | None = None,
) -> DataFrame:
    """Successful, failed and source-citing turns, with their rates."""
    out = _window(chat_activity, start, end).groupBy(*by).agg(
        F.sum("turns").alias("turns"),
        F.sum("succeeded").alias("succeeded"),
        F.sum("failed").alias("failed"),
        _cited_turns().alias("cited"),
    )
    return out.withColumns({
        "success_rate": safe_ratio(F.col("succeeded"), F.col("turns")),
        "citation_rate": safe_ratio(F.col("cited"), F.col("turns")),
    })


def answer_quality_by_day(chat_activity: DataFrame) -> DataFrame:
    return answer_quality(chat_activity.withColumn("day", utc_day_start("event_time")), ["day"])


def satisfaction(
    chat_activity: DataFrame, by: Sequence[str] = ("agent_id",),
    start: datetime | None = None, end: datetime | None = None,
) -> DataFrame:
    """Useful against not useful; unrated answers are counted apart, never as negative."""
    out = _window(chat_activity, start, end).groupBy(*by).agg(
        F.sum("turns").alias("turns"),
        F.sum("was_rated").alias("rated"),
        (F.sum("turns") - F.sum("was_rated")).alias("unrated"),
        F.sum("rated_useful").alias("useful"),
        F.sum("rated_not_useful").alias("not_useful"),
    )
    return out.withColumns({
        "useful_share": safe_ratio(F.col("useful"), F.col("useful") + F.col("not_useful")),
        "rated_share": safe_ratio(F.col("rated"), F.col("turns")),
    })


def agent_cost(
    agent_hours: DataFrame, by: Sequence[str] = ("user_name",), n: int | None = None,
    start: datetime | None = None, end: datetime | None = None, grain: str | None = None,
) -> DataFrame:
    """Total, included and overage hours per group, largest overage first; cost is overage only.

    ``grain`` ('hour', 'day' or 'date') groups by time as well.
    """
    rows = _window(agent_hours, start, end)
    if grain is not None:
        rows, by = rows.withColumn(grain, _GRAINS[grain]("event_time")), [grain, *by]
    out = rows.groupBy(*by).agg(
        F.sum("usage_hours").alias("total_hours"),
        F.sum("included_hours").alias("included_hours"),
        F.sum("overage_hours").alias("overage_hours"),
        F.count(F.lit(1)).alias("records"),
    ).orderBy(F.col("overage_hours").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in by])
    return out.limit(n) if n is not None else out


def current_storage(
    index_usage: DataFrame, by: Sequence[str] = (),
    start: datetime | None = None, end: datetime | None = None,
) -> DataFrame:
    """Sources, summed (rounded) megabytes and documents, and the largest reported index size."""
    return _window(index_usage, start, end).groupBy(*by).agg(
        F.count(F.lit(1)).alias("sources"),
        F.sum("megabytes_consumed").alias("total_megabytes"),
        F.sum("document_count").alias("total_documents"),
        F.max("total_index_bytes").alias("max_index_bytes"),
    )


def sync_outcomes(
    kb_sync: DataFrame, by: Sequence[str] = ("knowledge_base_id", "sync_id"),
    start: datetime | None = None, end: datetime | None = None,
) -> DataFrame:
    """Searchable and unsearchable outcomes per group; only AVAILABLE is searchable."""
    out = _window(kb_sync, start, end).groupBy(*by).agg(
        F.sum("documents").alias("documents"),
        F.sum("documents_available").alias("available"),
        F.sum("documents_unavailable").alias("unavailable"),
    )
    return out.withColumns({
        "unknown": F.col("documents") - F.col("available") - F.col("unavailable"),
        "available_share": safe_ratio(F.col("available"), F.col("documents")),
    })


def failed_documents(
    kb_sync: DataFrame, start: datetime | None = None, end: datetime | None = None,
) -> DataFrame:
    """Every document outcome that did not become searchable (a NULL result is unknown, not failed)."""
    result = F.col("sync_result")
    return _window(kb_sync, start, end).where(result.isNotNull() & (result != F.lit("AVAILABLE"))).select(
        "knowledge_base_id", "sync_id", "document_id", "document_title", "document_status",
        "sync_result", "error_type", "error_mitigation", "event_time",
    )


def audit_activity(
    api_audit: DataFrame, by: Sequence[str] = ("operation_kind",),
    start: datetime | None = None, end: datetime | None = None,
) -> DataFrame:
    """Reads against changes, with successful and failed calls; a change is any kind but Read."""
    out = _window(api_audit, start, end).groupBy(*by).agg(
        F.sum("api_calls").alias("calls"),
        F.sum("successful_calls").alias("successful_calls"),
        F.sum("failed_calls").alias("failed_calls"),
    )
    if "operation_kind" in by:
        is_change = F.when(F.col("operation_kind") == F.lit("Read"), F.lit("No")).otherwise(F.lit("Yes"))
        out = out.select(*by, is_change.alias("is_change"), "calls", "successful_calls", "failed_calls")
    return out


def period_figures(datasets: Mapping[str, DataFrame], start: datetime, end: datetime) -> DataFrame:
    """All dashboard figures of ``[start, end)``, one row per metric and group.

    Each dataset is grouped by what its dashboard shows: days, agents, source types,
    knowledge bases or kinds of operation. A sum over NULL values alone is 0.
    """
    day = utc_date("event_time").cast("string")

    def figures(dataset: str, group: Column, **values: Column) -> DataFrame:
        sums = [F.coalesce(v.cast("double"), F.lit(0.0)).alias(k) for k, v in values.items()]
        return (_window(datasets[dataset], start, end).groupBy(group.alias("group_value")).agg(*sums)
                .unpivot("group_value", list(values), "metric", "value").select("metric", "group_value", "value"))

    def sums(*names: str) -> dict[str, Column]:
        return {name: F.sum(name) for name in names}

    parts = [
        figures("chat_activity", day, **sums("turns", "succeeded", "failed"),
                cited=_cited_turns(),
                conversations=F.count_distinct("conversation_id"), active_users=F.count_distinct("user_name")),
        figures("chat_activity", F.col("agent_id"), **sums("rated_useful", "rated_not_useful"),
                unrated=F.sum(F.col("turns") - F.col("was_rated"))),
        figures("agent_hours_usage", day, **sums("usage_hours", "overage_hours")),
        figures("index_usage_current", F.col("source_type"), **sums("megabytes_consumed", "document_count")),
        figures("kb_sync_records", F.col("knowledge_base_id"), **sums("documents_available", "documents_unavailable")),
        figures("api_audit_events", F.col("operation_kind"), **sums("successful_calls", "failed_calls")),
    ]
    return reduce(DataFrame.union, parts)


def health_overview(
    datasets: Mapping[str, DataFrame],
    as_of: datetime,
    days: int = 7,
) -> DataFrame:
    """Headline figures of the five datasets over ``[as_of - days, as_of)``, one row per metric."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    start = as_of - timedelta(days=days)

    def win(name: str) -> DataFrame:
        return _window(datasets[name], start, as_of)

    def zero(c: Column) -> Column:
        return F.coalesce(c.cast("double"), F.lit(0.0))

    chat = win("chat_activity").agg(
        zero(F.sum("turns")).alias("turns"),
        F.count_distinct("user_name").cast("double").alias("active_users"),
        safe_ratio(F.sum("succeeded"), F.sum("turns")).alias("success_rate"),
        safe_ratio(F.sum("rated_useful"), F.sum("rated_useful") + F.sum("rated_not_useful")).alias("useful_share"),
    )
    hours = win("agent_hours").agg(
        zero(F.sum("usage_hours")).alias("agent_hours"),
        zero(F.sum("overage_hours")).alias("overage_hours"),
    )
    storage = win("index_usage").agg(zero(F.sum("megabytes_consumed")).alias("storage_megabytes"))
    sync = win("kb_sync").agg(
        zero(F.sum("documents")).alias("documents_synced"),
        zero(F.sum("documents_unavailable")).alias("documents_unavailable"),
    )
    audit = win("api_audit").agg(
        zero(F.sum("api_calls")).alias("api_calls"),
        zero(F.sum("failed_calls")).alias("failed_api_calls"),
    )
    parts = []
    for frame in (chat, hours, storage, sync, audit):
        parts.append(frame.unpivot([], frame.columns, "metric", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "metric",
        F.col("value").cast("double").alias("value"),
        F.lit(start).alias("window_start"),
        F.lit(as_of).alias("window_end"),
    )


# --- the same metrics in DuckDB SQL over the stored tables, for tests --------


ENGAGEMENT_BY_DAY_SQL = f"""
SELECT date_trunc('day', event_time) AS day, CAST(sum(turns) AS BIGINT) AS turns,
  CAST(count(DISTINCT conversation_id) AS BIGINT) AS conversations,
  CAST(count(DISTINCT user_name) AS BIGINT) AS active_users
FROM ({CHAT_ACTIVITY_SQL}) GROUP BY 1
"""

ANSWER_QUALITY_BY_DAY_SQL = f"""
SELECT day, turns, succeeded, failed, cited,
  CASE WHEN turns <> 0 THEN succeeded / turns END AS success_rate,
  CASE WHEN turns <> 0 THEN cited / turns END AS citation_rate
FROM (SELECT date_trunc('day', event_time) AS day, CAST(sum(turns) AS BIGINT) AS turns,
  CAST(sum(succeeded) AS BIGINT) AS succeeded, CAST(sum(failed) AS BIGINT) AS failed,
  CAST(count(*) FILTER (WHERE answer_cited_sources = 'Yes') AS BIGINT) AS cited
  FROM ({CHAT_ACTIVITY_SQL}) GROUP BY 1)
"""

SATISFACTION_BY_AGENT_SQL = f"""
SELECT agent_id, turns, rated, unrated, useful, not_useful,
  CASE WHEN useful + not_useful <> 0 THEN useful / (useful + not_useful) END AS useful_share,
  CASE WHEN turns <> 0 THEN rated / turns END AS rated_share
FROM (SELECT agent_id, CAST(sum(turns) AS BIGINT) AS turns, CAST(sum(was_rated) AS BIGINT) AS rated,
  CAST(count(*) FILTER (WHERE was_rated = 0) AS BIGINT) AS unrated,
  CAST(sum(rated_useful) AS BIGINT) AS useful, CAST(sum(rated_not_useful) AS BIGINT) AS not_useful
  FROM ({CHAT_ACTIVITY_SQL}) GROUP BY 1)
"""

AGENT_COST_BY_USER_SQL = f"""
SELECT user_name, sum(usage_hours) AS total_hours, sum(included_hours) AS included_hours,
  sum(overage_hours) AS overage_hours, CAST(count(*) AS BIGINT) AS records
FROM ({AGENT_HOURS_USAGE_SQL}) GROUP BY 1 ORDER BY overage_hours DESC NULLS LAST, user_name ASC NULLS LAST
"""

CURRENT_STORAGE_TOTALS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS sources, sum(megabytes_consumed) AS total_megabytes,
  CAST(sum(document_count) AS BIGINT) AS total_documents, max(total_index_bytes) AS max_index_bytes
FROM ({INDEX_USAGE_CURRENT_SQL})
"""

SYNC_OUTCOMES_BY_RUN_SQL = f"""
SELECT knowledge_base_id, sync_id, documents, available, unavailable,
  documents - available - unavailable AS unknown,
  CASE WHEN documents <> 0 THEN available / documents END AS available_share
FROM (SELECT knowledge_base_id, sync_id, CAST(sum(documents) AS BIGINT) AS documents,
  CAST(sum(documents_available) AS BIGINT) AS available, CAST(sum(documents_unavailable) AS BIGINT) AS unavailable
  FROM ({KB_SYNC_RECORDS_SQL}) GROUP BY 1, 2)
"""

FAILED_DOCUMENTS_SQL = f"""
SELECT knowledge_base_id, sync_id, document_id, document_title, document_status, sync_result,
  error_type, error_mitigation, event_time
FROM ({KB_SYNC_RECORDS_SQL}) WHERE sync_result <> 'AVAILABLE'
"""

AUDIT_ACTIVITY_BY_KIND_SQL = f"""
SELECT operation_kind, CASE WHEN operation_kind = 'Read' THEN 'No' ELSE 'Yes' END AS is_change,
  CAST(sum(api_calls) AS BIGINT) AS calls, CAST(sum(successful_calls) AS BIGINT) AS successful_calls,
  CAST(sum(failed_calls) AS BIGINT) AS failed_calls
FROM ({API_AUDIT_EVENTS_SQL}) GROUP BY 1
"""


def _in_window(sql: str) -> str:
    return (f"(SELECT * FROM ({sql}) WHERE event_time >= TIMESTAMP '2026-10-25 00:00:00' "
            f"AND event_time < TIMESTAMP '2026-11-01 00:00:00')")


HEALTH_OVERVIEW_7D_SQL = f"""
WITH c AS (SELECT coalesce(CAST(sum(turns) AS DOUBLE), 0) AS turns,
                  CAST(count(DISTINCT user_name) AS DOUBLE) AS active_users,
                  CASE WHEN sum(turns) <> 0 THEN sum(succeeded) / sum(turns) END AS success_rate,
                  CASE WHEN sum(rated_useful) + sum(rated_not_useful) <> 0
                       THEN sum(rated_useful) / (sum(rated_useful) + sum(rated_not_useful)) END AS useful_share
           FROM {_in_window(CHAT_ACTIVITY_SQL)}),
     h AS (SELECT coalesce(sum(usage_hours), 0) AS agent_hours, coalesce(sum(overage_hours), 0) AS overage_hours
           FROM {_in_window(AGENT_HOURS_USAGE_SQL)}),
     s AS (SELECT coalesce(sum(megabytes_consumed), 0) AS storage_megabytes FROM {_in_window(INDEX_USAGE_CURRENT_SQL)}),
     k AS (SELECT coalesce(CAST(sum(documents) AS DOUBLE), 0) AS documents_synced,
                  coalesce(CAST(sum(documents_unavailable) AS DOUBLE), 0) AS documents_unavailable
           FROM {_in_window(KB_SYNC_RECORDS_SQL)}),
     a AS (SELECT coalesce(CAST(sum(api_calls) AS DOUBLE), 0) AS api_calls,
                  coalesce(CAST(sum(failed_calls) AS DOUBLE), 0) AS failed_api_calls
           FROM {_in_window(API_AUDIT_EVENTS_SQL)}),
     m AS (SELECT 'turns' AS metric, turns AS value FROM c UNION ALL SELECT 'active_users', active_users FROM c
           UNION ALL SELECT 'success_rate', success_rate FROM c UNION ALL SELECT 'useful_share', useful_share FROM c
           UNION ALL SELECT 'agent_hours', agent_hours FROM h UNION ALL SELECT 'overage_hours', overage_hours FROM h
           UNION ALL SELECT 'storage_megabytes', storage_megabytes FROM s
           UNION ALL SELECT 'documents_synced', documents_synced FROM k
           UNION ALL SELECT 'documents_unavailable', documents_unavailable FROM k
           UNION ALL SELECT 'api_calls', api_calls FROM a UNION ALL SELECT 'failed_api_calls', failed_api_calls FROM a)
SELECT metric, CAST(value AS DOUBLE) AS value, TIMESTAMP '2026-10-25 00:00:00' AS window_start,
       TIMESTAMP '2026-11-01 00:00:00' AS window_end FROM m
"""

# Failed and total API calls per operation kind and UTC day, over the audit dataset.
FAILED_AND_TOTAL_CALLS_BY_KIND_AND_DAY_SQL = f"""
SELECT date_trunc('day', event_time) AS day, operation_kind, CAST(sum(failed_calls) AS BIGINT) AS failed_calls,
  CAST(sum(api_calls) AS BIGINT) AS api_calls
FROM ({API_AUDIT_EVENTS_SQL}) GROUP BY 1, 2
"""
