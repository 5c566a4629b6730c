"""Further reports over the log tables and curated datasets.

All are single lazy plans: grouped aggregates with map-side partial
aggregation, top-1-per-key windows, and joins of pre-aggregated sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import (
    count_where,
    epoch_to_time,
    is_millis,
    or_default,
    safe_ratio,
    utc_date,
    utc_day_start,
    utc_hour_start,
)
from ..functions.json import member, tagged_elements, untagged
from .datasets import INDEX_TIE_BREAK
from .quantiles import exact_quantiles, pivot_quantiles
from .windows import latest_per_key, top_per_key
from .datasets import AGENT_HOURS_USAGE_SQL, CHAT_ACTIVITY_SQL, EPOCH_SQL, KB_SYNC_RECORDS_SQL
from .reports import API_AUDIT_EVENTS_SQL


def latest_feedback_per_answer(feedback: DataFrame) -> DataFrame:
    """The latest rating of each answer, so twice-rated answers count once."""
    rows = feedback.where(F.col("system_message_id").isNotNull()).select(
        "system_message_id", "conversation_id", "user_arn", "feedback_type", "feedback_reason", "event_timestamp"
    )
    latest = latest_per_key(
        rows, "system_message_id", "event_timestamp",
        ("feedback_type", "feedback_reason", "conversation_id", "user_arn"),
    )
    return latest.select(
        "system_message_id", "conversation_id", "user_arn", "feedback_type", "feedback_reason",
        epoch_to_time("event_timestamp").alias("event_time"),
    )


def chat_cited_resources(chat: DataFrame) -> DataFrame:
    """One row per cited object in each answer's JSON list of cited resources."""
    items = chat.select(
        "system_message_id", "conversation_id", "event_timestamp",
        F.posexplode(tagged_elements(F.col("cited_resource"))).alias("pos", "item"),
    ).where(F.col("item").startswith("{"))
    return items.select(
        "system_message_id",
        "conversation_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        untagged(member(F.col("item"), "id")).alias("resource_id"),
        untagged(member(F.col("item"), "type")).alias("resource_type"),
        epoch_to_time("event_timestamp").alias("event_time"),
    )


def conversation_summary(chat: DataFrame) -> DataFrame:
    """One row per conversation: turns, users, agents, failures, first and last turn."""
    rows = chat.where(F.col("conversation_id").isNotNull()).select(
        "conversation_id", "user_arn", "agent_id", "status_code",
        epoch_to_time("event_timestamp").alias("t"),
    )
    out = rows.groupBy("conversation_id").agg(
        F.count(F.lit(1)).alias("turns"),
        F.count_distinct("user_arn").alias("users"),
        F.count_distinct("agent_id").alias("agents"),
        count_where(F.col("status_code") != F.lit("success")).alias("failed_turns"),
        F.min("t").alias("first_time"),
        F.max("t").alias("last_time"),
    )
    return out.withColumn(
        "duration_seconds", F.unix_seconds("last_time") - F.unix_seconds("first_time")
    )


def agent_roster_latest(metadata: DataFrame) -> DataFrame:
    """Current state of each custom agent from its lifecycle log."""
    ts = F.col("event_timestamp")
    req = F.col("request_id")
    # Newest row first: largest stored timestamp (NULL last), then smallest request id (NULL last).
    rank = F.struct(ts.isNull(), -ts, req.isNull(), req)
    state = F.struct(
        F.col("agent_name").alias("agent_name"), F.col("agent_status").alias("agent_status"),
        F.col("version").alias("version"), F.col("event_name").alias("last_event_name"),
        epoch_to_time(ts).alias("last_event_time"),
    )
    created = F.when(F.col("event_name") == F.lit("CreateAgent"), epoch_to_time(ts))
    out = metadata.groupBy("agent_id").agg(
        F.min_by(state, rank).alias("s"),
        F.count(F.lit(1)).alias("operations"),
        F.min(created).alias("created_time"),
    )
    return out.select(
        "agent_id", "s.agent_name", "s.agent_status", "s.version", "s.last_event_name",
        "s.last_event_time", "operations", "created_time",
    )


def daily_index_storage(logs: DataFrame) -> DataFrame:
    """Index storage as it stood at the end of each UTC day, from the change log.

    A source's state on day D is its newest change (by stored timestamp, with
    the usual tie-break) among changes up to the end of D. Rather than pairing
    every day with every source, the plan keeps each source's best change per
    day, finds the days on which its state changes, turns those into deltas and
    sums the deltas over a calendar of days. Every window here runs over at most
    one row per source and day, and the final running sum over one row per day.
    """
    rows = logs.where(F.col("event_timestamp").isNotNull()).select(
        "source_arn", "event_timestamp", *INDEX_TIE_BREAK,
        utc_date(epoch_to_time("event_timestamp")).alias("day"),
    )
    order = [F.col("event_timestamp").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in INDEX_TIE_BREAK]
    daily_best = top_per_key(rows, ["source_arn", "day"], order)
    by_source = Window.partitionBy("source_arn")
    ranked = daily_best.withColumn("r", F.row_number().over(by_source.orderBy(*order)))
    running = by_source.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    changes = ranked.withColumn("best", F.min("r").over(running)).where(F.col("r") == F.col("best"))
    prev = by_source.orderBy("day")
    size = F.col("consumed_source_size")
    docs = F.col("consumed_source_doc_count")
    deltas = changes.select(
        "day",
        F.when(F.lag("day").over(prev).isNull(), F.lit(1)).otherwise(F.lit(0)).alias("d_sources"),
        (F.coalesce(size, F.lit(0)) - F.coalesce(F.lag(size).over(prev), F.lit(0))).alias("d_bytes"),
        (F.when(size.isNotNull(), 1).otherwise(0)
         - F.coalesce(F.lag(F.when(size.isNotNull(), 1).otherwise(0)).over(prev), F.lit(0))).alias("d_nbytes"),
        (F.coalesce(docs, F.lit(0)) - F.coalesce(F.lag(docs).over(prev), F.lit(0))).alias("d_docs"),
        (F.when(docs.isNotNull(), 1).otherwise(0)
         - F.coalesce(F.lag(F.when(docs.isNotNull(), 1).otherwise(0)).over(prev), F.lit(0))).alias("d_ndocs"),
    ).groupBy("day").agg(*[F.sum(c).alias(c) for c in ("d_sources", "d_bytes", "d_nbytes", "d_docs", "d_ndocs")])
    calendar = rows.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    # One row per calendar day: the running sum is over days, not over data rows.
    cumulative = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = calendar.join(deltas, "day", "left")
    totals = filled.select(
        "day", *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(cumulative).alias(c)
                 for c in ("d_sources", "d_bytes", "d_nbytes", "d_docs", "d_ndocs")]
    )
    return totals.select(
        "day",
        F.col("d_sources").cast("long").alias("sources"),
        F.when(F.col("d_nbytes") > 0, F.col("d_bytes")).cast("long").alias("total_bytes"),
        F.when(F.col("d_ndocs") > 0, F.col("d_docs")).cast("long").alias("total_documents"),
    )


def kb_error_trend(logs: DataFrame) -> DataFrame:
    """Daily documents that failed to index, by error type."""
    rows = logs.where(F.col("sync_result") == F.lit("UNAVAILABLE")).select(
        utc_date(epoch_to_time("event_timestamp")).alias("day"),
        or_default("error_type", "None").alias("error_type"),
        "document_id", "knowledge_base_id",
    )
    return rows.groupBy("day", "error_type").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct("document_id").alias("distinct_documents"),
        F.count_distinct("knowledge_base_id").alias("knowledge_bases"),
    )


def top_api_actors(api_audit: DataFrame, n: int = 50) -> DataFrame:
    """The most active API actors: calls, distinct operations, failures and active period."""
    return (
        api_audit.groupBy("actor")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_distinct("event_name").alias("operations"),
            F.sum("failed_calls").alias("failed_calls"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
        .orderBy(F.col("calls").desc(), F.col("actor").asc_nulls_last())
        .limit(n)
    )


def api_error_rate_by_operation(api_audit: DataFrame) -> DataFrame:
    """Failure rate of each API operation over distinct events.

    Counting by (name, kind) first keeps the big aggregate a hash aggregate; the
    kind of each name is then taken from that small result.
    """
    per_kind = api_audit.groupBy("event_name", "operation_kind").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("failed_calls").alias("failed_calls"),
    )
    out = per_kind.groupBy("event_name").agg(
        F.min("operation_kind").alias("operation_kind"),
        F.sum("calls").alias("calls"),
        F.sum("failed_calls").alias("failed_calls"),
    )
    return out.withColumn("failure_rate", safe_ratio(F.col("failed_calls"), F.col("calls")))


def hourly_api_volume(api_audit: DataFrame) -> DataFrame:
    """API calls per UTC hour, split into reads and changes, with failures."""
    out = api_audit.groupBy(utc_hour_start("event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("calls"),
        count_where(F.col("operation_kind") == F.lit("Read")).alias("reads"),
        F.sum("failed_calls").alias("failed_calls"),
    )
    return out.select("hour", "calls", "reads", (F.col("calls") - F.col("reads")).alias("changes"), "failed_calls")


def user_role_mix_daily(chat: DataFrame) -> DataFrame:
    """Chat turns and distinct users per day and user role."""
    return chat.groupBy(utc_day_start(epoch_to_time("event_timestamp")).alias("day"), "user_type").agg(
        F.count(F.lit(1)).alias("turns"),
        F.count_distinct("user_arn").alias("users"),
    )


def dlp_daily_summary(dlp: DataFrame) -> DataFrame:
    """Data-loss-prevention events per day, type and action, with users and file volume."""
    return dlp.groupBy(
        utc_date(epoch_to_time("event_timestamp")).alias("day"), "event_type", "policy_action"
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_arn").alias("users"),
        F.sum("file_size").alias("file_bytes"),
    )


def agent_hours_daily_by_service(agent_hours: DataFrame) -> DataFrame:
    """Daily agent hours per product surface, split into included and overage hours."""
    return agent_hours.groupBy(utc_date("event_time").alias("day"), "reporting_service").agg(
        F.sum("usage_hours").alias("usage_hours"),
        F.sum("included_hours").alias("included_hours"),
        F.sum("overage_hours").alias("overage_hours"),
        F.count(F.lit(1)).alias("records"),
    )


def flow_usage_summary(chat_activity: DataFrame) -> DataFrame:
    """Turns, conversations, users and failures per automated flow."""
    return chat_activity.where(F.col("flow_id") != F.lit("Not a flow")).groupBy("flow_id").agg(
        F.sum("turns").alias("turns"),
        F.count_distinct("conversation_id").alias("conversations"),
        F.count_distinct("user_name").alias("users"),
        F.sum("failed").alias("failed"),
        F.sum("rated_useful").alias("rated_useful"),
    )


def user_activity_profile(chat_activity: DataFrame, agent_hours: DataFrame) -> DataFrame:
    """Per user, chat activity alongside metered agent hours.

    Both sides are aggregated to one row per user before the full outer join,
    so the join moves one row per user and side.
    """
    chat = chat_activity.groupBy("user_name").agg(
        F.sum("turns").alias("turns"),
        F.count_distinct(utc_date("event_time")).alias("active_days"),
    )
    hours = agent_hours.groupBy("user_name").agg(
        F.sum("usage_hours").alias("usage_hours"),
        F.sum("overage_hours").alias("overage_hours"),
    )
    joined = chat.join(hours, "user_name", "full")
    return joined.select(
        "user_name",
        F.coalesce("turns", F.lit(0)).cast("long").alias("turns"),
        F.coalesce("active_days", F.lit(0)).cast("long").alias("active_days"),
        F.coalesce("usage_hours", F.lit(0.0)).alias("usage_hours"),
        F.coalesce("overage_hours", F.lit(0.0)).alias("overage_hours"),
    )


def feedback_orphans(feedback: DataFrame, chat: DataFrame) -> DataFrame:
    """Ratings that attach to no chat turn, which the chat dataset drops."""
    key = "system_message_id"
    cols = (key, "conversation_id", "feedback_type", "feedback_reason", "event_timestamp")
    ids = chat.where(F.col(key).isNotNull()).select(key)
    keyed = feedback.where(F.col(key).isNotNull()).select(*cols).join(ids, key, "left_anti")
    unkeyed = feedback.where(F.col(key).isNull()).select(*cols)
    return keyed.unionByName(unkeyed).select(
        key, "conversation_id", "feedback_type", "feedback_reason",
        epoch_to_time("event_timestamp").alias("event_time"),
    )


def daily_active_users_approx(chat: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily turns (exact) and a HyperLogLog++ estimate of distinct users.

    The sketch has a fixed size per day, whatever the number of users.
    """
    return chat.groupBy(utc_day_start(epoch_to_time("event_timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("turns"),
        F.approx_count_distinct("user_arn", rsd).cast("double").alias("users_estimate"),
    )


def epoch_unit_counts(df: DataFrame, name: str) -> DataFrame:
    """Seconds and milliseconds timestamps in one log table."""
    ts = F.col("event_timestamp")
    t = epoch_to_time(ts)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(is_millis(ts)).alias("millis_rows"),
        count_where(ts <= F.lit(10**11)).alias("seconds_rows"),
        count_where(ts.isNull()).alias("null_rows"),
        F.min(t).alias("first_time"),
        F.max(t).alias("last_time"),
    ).select(F.lit(name).alias("source_table"), "*")


# --- the same reports in DuckDB SQL over the stored tables, for tests --------


LATEST_FEEDBACK_PER_ANSWER_SQL = f"""
SELECT system_message_id, conversation_id, user_arn, feedback_type, feedback_reason, {EPOCH_SQL} AS event_time
FROM (SELECT *, row_number() OVER (PARTITION BY system_message_id ORDER BY event_timestamp DESC NULLS LAST,
  feedback_type ASC NULLS LAST, feedback_reason ASC NULLS LAST, conversation_id ASC NULLS LAST,
  user_arn ASC NULLS LAST) AS rn FROM feedback_logs WHERE system_message_id IS NOT NULL) WHERE rn = 1
"""

CONVERSATION_SUMMARY_SQL = f"""
SELECT conversation_id, CAST(count(*) AS BIGINT) AS turns, CAST(count(DISTINCT user_arn) AS BIGINT) AS users,
  CAST(count(DISTINCT agent_id) AS BIGINT) AS agents,
  CAST(count(*) FILTER (WHERE status_code <> 'success') AS BIGINT) AS failed_turns,
  min({EPOCH_SQL}) AS first_time, max({EPOCH_SQL}) AS last_time,
  CAST(epoch(max({EPOCH_SQL})) - epoch(min({EPOCH_SQL})) AS BIGINT) AS duration_seconds
FROM chat_logs WHERE conversation_id IS NOT NULL GROUP BY 1
"""

AGENT_ROSTER_LATEST_SQL = f"""
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY agent_id ORDER BY event_timestamp DESC NULLS LAST,
  request_id ASC NULLS LAST) AS rn, count(*) OVER (PARTITION BY agent_id) AS ops,
  min(CASE WHEN event_name = 'CreateAgent' THEN {EPOCH_SQL} END) OVER (PARTITION BY agent_id) AS created
  FROM agent_metadata_logs)
SELECT agent_id, agent_name, agent_status, version, event_name AS last_event_name,
  {EPOCH_SQL} AS last_event_time, CAST(ops AS BIGINT) AS operations, created AS created_time
FROM ranked WHERE rn = 1
"""

KB_ERROR_TREND_SQL = f"""
SELECT CAST({EPOCH_SQL} AS DATE) AS day, coalesce(nullif(error_type, ''), 'None') AS error_type,
  CAST(count(*) AS BIGINT) AS documents, CAST(count(DISTINCT document_id) AS BIGINT) AS distinct_documents,
  CAST(count(DISTINCT knowledge_base_id) AS BIGINT) AS knowledge_bases
FROM kb_file_sync_logs WHERE sync_result = 'UNAVAILABLE' GROUP BY 1, 2
"""

TOP_API_ACTORS_SQL = f"""
SELECT actor, CAST(count(*) AS BIGINT) AS calls, CAST(count(DISTINCT event_name) AS BIGINT) AS operations,
  CAST(sum(failed_calls) AS BIGINT) AS failed_calls, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM ({API_AUDIT_EVENTS_SQL}) GROUP BY 1 ORDER BY calls DESC, actor ASC NULLS LAST LIMIT 50
"""

API_ERROR_RATE_BY_OPERATION_SQL = f"""
SELECT event_name, min(operation_kind) AS operation_kind, CAST(count(*) AS BIGINT) AS calls,
  CAST(sum(failed_calls) AS BIGINT) AS failed_calls, sum(failed_calls) / count(*) AS failure_rate
FROM ({API_AUDIT_EVENTS_SQL}) GROUP BY 1
"""

HOURLY_API_VOLUME_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour, CAST(count(*) AS BIGINT) AS calls,
  CAST(count(*) FILTER (WHERE operation_kind = 'Read') AS BIGINT) AS reads,
  CAST(count(*) - count(*) FILTER (WHERE operation_kind = 'Read') AS BIGINT) AS changes,
  CAST(sum(failed_calls) AS BIGINT) AS failed_calls
FROM ({API_AUDIT_EVENTS_SQL}) GROUP BY 1
"""

USER_ROLE_MIX_DAILY_SQL = f"""
SELECT date_trunc('day', {EPOCH_SQL}) AS day, user_type, CAST(count(*) AS BIGINT) AS turns,
  CAST(count(DISTINCT user_arn) AS BIGINT) AS users
FROM chat_logs GROUP BY 1, 2
"""

DLP_DAILY_SUMMARY_SQL = f"""
SELECT CAST({EPOCH_SQL} AS DATE) AS day, event_type, policy_action, CAST(count(*) AS BIGINT) AS events,
  CAST(count(DISTINCT user_arn) AS BIGINT) AS users, CAST(sum(file_size) AS BIGINT) AS file_bytes
FROM dlp_logs GROUP BY 1, 2, 3
"""

AGENT_HOURS_DAILY_BY_SERVICE_SQL = f"""
SELECT CAST(event_time AS DATE) AS day, reporting_service, sum(usage_hours) AS usage_hours,
  sum(included_hours) AS included_hours, sum(overage_hours) AS overage_hours, CAST(count(*) AS BIGINT) AS records
FROM ({AGENT_HOURS_USAGE_SQL}) GROUP BY 1, 2
"""

FLOW_USAGE_SUMMARY_SQL = f"""
SELECT flow_id, CAST(sum(turns) AS BIGINT) AS turns, CAST(count(DISTINCT conversation_id) AS BIGINT) AS conversations,
  CAST(count(DISTINCT user_name) AS BIGINT) AS users, CAST(sum(failed) AS BIGINT) AS failed,
  CAST(sum(rated_useful) AS BIGINT) AS rated_useful
FROM ({CHAT_ACTIVITY_SQL}) WHERE flow_id <> 'Not a flow' GROUP BY 1
"""

USER_ACTIVITY_PROFILE_SQL = f"""
WITH c AS (SELECT user_name, sum(turns) AS turns, count(DISTINCT CAST(event_time AS DATE)) AS active_days
           FROM ({CHAT_ACTIVITY_SQL}) GROUP BY 1),
     h AS (SELECT user_name, sum(usage_hours) AS usage_hours, sum(overage_hours) AS overage_hours
           FROM ({AGENT_HOURS_USAGE_SQL}) GROUP BY 1)
SELECT coalesce(c.user_name, h.user_name) AS user_name, CAST(coalesce(c.turns, 0) AS BIGINT) AS turns,
  CAST(coalesce(c.active_days, 0) AS BIGINT) AS active_days, coalesce(h.usage_hours, 0.0) AS usage_hours,
  coalesce(h.overage_hours, 0.0) AS overage_hours
FROM c FULL OUTER JOIN h ON c.user_name = h.user_name
"""

FEEDBACK_ORPHANS_SQL = f"""
SELECT system_message_id, conversation_id, feedback_type, feedback_reason, {EPOCH_SQL} AS event_time
FROM feedback_logs f
WHERE system_message_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM chat_logs c WHERE c.system_message_id = f.system_message_id)
"""

DAILY_INDEX_STORAGE_SQL = f"""
WITH r AS (SELECT *, CAST({EPOCH_SQL} AS DATE) AS d FROM index_usage_logs WHERE event_timestamp IS NOT NULL),
     days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM r),
     best AS (SELECT days.day, r.*, row_number() OVER (PARTITION BY days.day, r.source_arn
                ORDER BY r.event_timestamp DESC NULLS LAST, r.consumed_source_size ASC NULLS LAST,
                r.consumed_source_doc_count ASC NULLS LAST, r.consumed_index_size ASC NULLS LAST,
                r.source_name ASC NULLS LAST, r.source_type ASC NULLS LAST) AS rn
              FROM days JOIN r ON r.d <= days.day)
SELECT days.day, CAST(count(best.day) AS BIGINT) AS sources, CAST(sum(consumed_source_size) AS BIGINT) AS total_bytes,
  CAST(sum(consumed_source_doc_count) AS BIGINT) AS total_documents
FROM days LEFT JOIN best ON best.day = days.day AND best.rn = 1 GROUP BY 1
"""


def answer_rating_delay(chat: DataFrame, feedback: DataFrame) -> DataFrame:
    """Seconds from an answer to each of its ratings, per agent: rated answers, and the
    exact nearest-rank median and 95th percentile of the delay.

    Ratings join turns on the answer id, both sides NULL-free; repeated rows on
    either side count each time. Percentiles come from the distributed histogram in
    ``quantiles``, so no agent's delays are gathered in one task.
    """
    key = "system_message_id"
    turns = chat.where(F.col(key).isNotNull()).select(
        key, "agent_id", epoch_to_time("event_timestamp").alias("answered"))
    rated = feedback.where(F.col(key).isNotNull()).select(key, epoch_to_time("event_timestamp").alias("rated"))
    delays = turns.join(rated, key).select(
        "agent_id", key, (F.unix_seconds("rated") - F.unix_seconds("answered")).cast("double").alias("delay"))
    totals = delays.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct(key).alias("rated_answers"),
    )
    qs = pivot_quantiles(exact_quantiles(delays, ["agent_id"], "delay", [0.5, 0.95]), ["agent_id"],
                         {0.5: "median_delay_seconds", 0.95: "p95_delay_seconds"}).withColumnRenamed("agent_id", "q_agent")
    return totals.join(qs, totals["agent_id"].eqNullSafe(qs["q_agent"]), "left").select(
        "agent_id", "ratings", "rated_answers", "median_delay_seconds", "p95_delay_seconds")


# Turn-count buckets of a conversation, as (label, lowest turns, highest turns or None).
DEPTH_BUCKETS = (("1", 1, 1), ("2", 2, 2), ("3-5", 3, 5), ("6-10", 6, 10), ("11+", 11, None))


def conversation_depth(chat: DataFrame) -> DataFrame:
    """Conversations and their turns by depth bucket (turns per conversation)."""
    per = chat.where(F.col("conversation_id").isNotNull()).groupBy("conversation_id").agg(
        F.count(F.lit(1)).alias("turns"))
    label = None
    for name, lo, hi in DEPTH_BUCKETS:
        cond = F.col("turns") >= F.lit(lo) if hi is None else F.col("turns").between(lo, hi)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return per.groupBy(label.alias("depth")).agg(
        F.count(F.lit(1)).alias("conversations"), F.sum("turns").alias("turns"))


def api_actor_arrivals(api_audit: DataFrame) -> DataFrame:
    """Per UTC day: actors active that day and actors seen for the first time that day.

    Each actor's first day comes from one grouped aggregate and is joined back on
    (actor, day) pairs, so no actor's events are gathered together.
    """
    days = api_audit.where(F.col("event_time").isNotNull()).select(
        "actor", utc_date("event_time").alias("day")).distinct()
    first = days.groupBy("actor").agg(F.min("day").alias("day")).withColumn("is_new", F.lit(1))
    flagged = days.join(first, ["actor", "day"], "left")
    return flagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("active_actors"),
        F.count("is_new").alias("new_actors"),
    )


ANSWER_RATING_DELAY_SQL = f"""
WITH d AS (SELECT c.agent_id, c.system_message_id,
             CAST(epoch(make_timestamp(CAST(CASE WHEN f.event_timestamp > 100000000000 THEN f.event_timestamp // 1000
                  ELSE f.event_timestamp END AS BIGINT) * 1000000))
                - epoch(make_timestamp(CAST(CASE WHEN c.event_timestamp > 100000000000 THEN c.event_timestamp // 1000
                  ELSE c.event_timestamp END AS BIGINT) * 1000000)) AS DOUBLE) AS delay
           FROM chat_logs c JOIN feedback_logs f ON c.system_message_id = f.system_message_id),
     r AS (SELECT *, row_number() OVER (PARTITION BY agent_id ORDER BY delay) AS k,
                  count(*) FILTER (WHERE delay IS NOT NULL) OVER (PARTITION BY agent_id) AS n FROM d)
SELECT agent_id, CAST(count(*) AS BIGINT) AS ratings, CAST(count(DISTINCT system_message_id) AS BIGINT) AS rated_answers,
  min(delay) FILTER (WHERE k >= ceil(0.5 * n)) AS median_delay_seconds,
  min(delay) FILTER (WHERE k >= ceil(0.95 * n)) AS p95_delay_seconds
FROM r GROUP BY 1
"""

CONVERSATION_DEPTH_SQL = """
SELECT CASE WHEN turns = 1 THEN '1' WHEN turns = 2 THEN '2' WHEN turns BETWEEN 3 AND 5 THEN '3-5'
            WHEN turns BETWEEN 6 AND 10 THEN '6-10' ELSE '11+' END AS depth,
  CAST(count(*) AS BIGINT) AS conversations, CAST(sum(turns) AS BIGINT) AS turns
FROM (SELECT conversation_id, count(*) AS turns FROM chat_logs WHERE conversation_id IS NOT NULL GROUP BY 1)
GROUP BY 1
"""

API_ACTOR_ARRIVALS_SQL = f"""
WITH d AS (SELECT DISTINCT actor, CAST(event_time AS DATE) AS day FROM ({API_AUDIT_EVENTS_SQL})
           WHERE event_time IS NOT NULL),
     f AS (SELECT actor, min(day) AS first_day FROM d GROUP BY 1)
SELECT d.day, CAST(count(*) AS BIGINT) AS active_actors,
  CAST(count(*) FILTER (WHERE d.day = f.first_day) AS BIGINT) AS new_actors
FROM d JOIN f ON d.actor IS NOT DISTINCT FROM f.actor GROUP BY 1
"""

# Cited objects of JSON-array texts, with their 1-based place.
CHAT_CITED_RESOURCES_SQL = """
WITH a AS (SELECT system_message_id, conversation_id, event_timestamp, cited_resource AS t FROM chat_logs
           WHERE cited_resource IS NOT NULL AND json_valid(cited_resource) AND json_type(cited_resource) = 'ARRAY'),
     e AS (SELECT system_message_id, conversation_id, event_timestamp,
                  unnest(range(1, CAST(json_array_length(t) AS BIGINT) + 1)) AS position, t FROM a)
SELECT system_message_id, conversation_id, CAST(position AS INTEGER) AS position,
  json_extract(t, '$[' || (position - 1) || ']') ->> 'id' AS resource_id,
  json_extract(t, '$[' || (position - 1) || ']') ->> 'type' AS resource_type,
  make_timestamp(CAST(CASE WHEN event_timestamp > 100000000000 THEN event_timestamp // 1000 ELSE event_timestamp END AS BIGINT) * 1000000) AS event_time
FROM e WHERE json_type(json_extract(t, '$[' || (position - 1) || ']')) = 'OBJECT'
"""


def overage_spikes(agent_hours: DataFrame, days: int = 7, factor: float = 3.0, min_hours: float = 1.0) -> DataFrame:
    """User-days whose billable overage is far above the user's own recent level.

    Overage hours are summed per user and UTC day. A day is a spike when its
    overage is at least ``min_hours`` and more than ``factor`` times the median of
    the user's previous ``days`` days with metering (at least three of them). The
    window holds at most ``days`` rows, so a user with many records costs no more
    than one with few.
    """
    daily = agent_hours.where(F.col("event_time").isNotNull()).groupBy(
        "user_name", utc_date("event_time").alias("day")
    ).agg(F.coalesce(F.sum("overage_hours"), F.lit(0.0)).alias("overage_hours"))
    w = Window.partitionBy("user_name").orderBy("day").rowsBetween(-days, -1)
    prior = F.array_sort(F.collect_list("overage_hours").over(w))
    n = F.size("prior")
    middle = F.when(n % 2 == 1, F.element_at("prior", ((n + 1) / 2).cast("int"))).otherwise(
        (F.element_at("prior", (n / 2).cast("int")) + F.element_at("prior", (n / 2 + 1).cast("int"))) / 2)
    scored = daily.withColumn("prior", prior).withColumn("median_prior", F.when(n >= 3, middle))
    return scored.where(
        (F.col("overage_hours") >= F.lit(min_hours))
        & (F.col("median_prior").isNotNull())
        & (F.col("overage_hours") > F.lit(factor) * F.col("median_prior"))
    ).select("user_name", "day", "overage_hours", "median_prior", F.size("prior").alias("prior_days"))


OVERAGE_SPIKES_SQL = f"""
WITH d AS (SELECT user_name, CAST(event_time AS DATE) AS day, coalesce(sum(overage_hours), 0.0) AS overage_hours
           FROM ({AGENT_HOURS_USAGE_SQL}) WHERE event_time IS NOT NULL GROUP BY 1, 2),
     s AS (SELECT *, median(overage_hours) OVER w AS m, count(*) OVER w AS k FROM d
           WINDOW w AS (PARTITION BY user_name ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT user_name, day, overage_hours, m AS median_prior, CAST(k AS INTEGER) AS prior_days FROM s
WHERE k >= 3 AND overage_hours >= 1.0 AND overage_hours > 3.0 * m
"""


def sync_run_timeline(kb_sync: DataFrame) -> DataFrame:
    """When each sync run of a knowledge base started and finished, how long it took,
    and how many of its documents ended up unsearchable."""
    out = kb_sync.groupBy("knowledge_base_id", "sync_id").agg(
        F.sum("documents").alias("documents"),
        F.sum("documents_unavailable").alias("unavailable"),
        F.min("event_time").alias("started"),
        F.max("event_time").alias("finished"),
    )
    return out.withColumn("duration_seconds", F.unix_seconds("finished") - F.unix_seconds("started"))


SYNC_RUN_TIMELINE_SQL = f"""
SELECT knowledge_base_id, sync_id, CAST(sum(documents) AS BIGINT) AS documents,
  CAST(sum(documents_unavailable) AS BIGINT) AS unavailable, min(event_time) AS started, max(event_time) AS finished,
  CAST(epoch(max(event_time)) - epoch(min(event_time)) AS BIGINT) AS duration_seconds
FROM ({KB_SYNC_RECORDS_SQL}) GROUP BY 1, 2
"""
