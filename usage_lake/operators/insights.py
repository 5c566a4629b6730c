"""Follow-up questions that cross rows or tables: recovery, retention, adoption and access."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import count_where, epoch_to_time, utc_hour_start, utc_week_start
from ..functions.json import is_text, member, tagged_elements, untagged
from .analytics import agent_roster_latest


def failed_call_recovery(api_audit: DataFrame) -> DataFrame:
    """For each failed call, when its actor next succeeded with the same operation.

    Successes are looked for within the failure's hour first, then among the first
    successes of later hours, so a window never holds an actor's whole history. A call
    without a name or time, or by the actor 'unknown', has no recovery.
    """
    rows = api_audit.select("event_id", "event_name", "actor", "error_code", "event_time",
                            "failed_calls", F.when(F.col("successful_calls") == 1, F.col("event_time")).alias("success"))
    known = F.col("event_name").isNotNull() & (F.col("actor") != "unknown") & F.col("event_time").isNotNull()
    calls = rows.where(known).withColumn("hour", utc_hour_start("event_time"))
    key = ["actor", "event_name"]

    later = Window.partitionBy(*key, "hour").orderBy(-F.unix_micros("event_time")).rangeBetween(
        Window.unboundedPreceding, -1)
    failures = calls.withColumn("same_hour", F.min("success").over(later)).where("failed_calls = 1")
    later_hours = Window.partitionBy(*key).orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = calls.groupBy(*key, "hour").agg(F.min("success").alias("first")).select(
        *key, "hour", F.min("first").over(later_hours).alias("next_hours"))
    recovered = failures.join(hours, [*key, "hour"], "left").withColumn(
        "recovered_at", F.coalesce("same_hour", "next_hours"))
    others = rows.where(~F.coalesce(known, F.lit(False))).where("failed_calls = 1").withColumn(
        "recovered_at", F.lit(None).cast("timestamp"))

    columns = ["event_id", "event_name", "actor", "error_code", "event_time", "recovered_at"]
    seconds = F.expr("(unix_micros(recovered_at) - unix_micros(event_time)) div 1000000")
    return recovered.select(*columns).union(others.select(*columns)).withColumn("recovery_seconds", seconds)


def chat_retention_weekly(chat: DataFrame) -> DataFrame:
    """Of the users who first chatted in a week, how many chatted in each later one."""
    weeks = (chat.where(F.col("user_arn").isNotNull())
             .select("user_arn", utc_week_start(epoch_to_time("event_timestamp")).alias("week"))
             .where(F.col("week").isNotNull()).distinct())
    # After the distinct, a user has one row for each active week.
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_arn")))
    later = F.expr("(unix_seconds(week) - unix_seconds(cohort_week)) div 604800")
    active = cohorts.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count("*").alias("active_users"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_users", size).withColumn(
        "retained_share", F.col("active_users") / F.col("cohort_users"))


def agent_adoption(metadata: DataFrame, chat: DataFrame) -> DataFrame:
    """Lifecycle state beside chat use for every agent that either log names."""
    roster = agent_roster_latest(metadata).where(F.col("agent_id").isNotNull()).select(
        "agent_id", "agent_name", "agent_status", "created_time")
    use = chat.where(F.col("agent_id").isNotNull()).groupBy("agent_id").agg(
        F.count("*").alias("turns"), F.count_distinct("user_arn").alias("users"),
        count_where(F.col("status_code") != "success").alias("failed_turns"),
        F.max(epoch_to_time("event_timestamp")).alias("last_used"))
    return roster.join(use, "agent_id", "full").na.fill(0, ["turns", "users", "failed_turns"])


def kb_unsearchable_now(kb_sync: DataFrame) -> DataFrame:
    """Documents whose newest sync outcome leaves them out of search, since when and why.

    The first grouping finds them; only their rows since the last success are read again.
    """
    key = ["knowledge_base_id", "document_id"]
    rows = kb_sync.where(F.col("sync_result").isNotNull() & F.col("event_time").isNotNull()).select(
        *key, "sync_id", "sync_result", "document_status", "error_type", "error_mitigation", "event_time")
    available = F.when(F.col("sync_result") == "AVAILABLE", F.col("event_time"))
    missing = (rows.groupBy(*key).agg(F.max(available).alias("last_ok"), F.max("event_time").alias("last_seen"))
               .where("last_ok is null or last_ok < last_seen").toDF("kb", "document", "last_ok", "last_seen"))
    same = F.col("knowledge_base_id").eqNullSafe(F.col("kb")) & F.col("document_id").eqNullSafe(F.col("document"))
    since = rows.join(missing, same).where("last_ok is null or event_time > last_ok")
    state = F.struct("document_status", "error_type", "error_mitigation")
    return since.groupBy(*key, "last_seen").agg(
        F.min(F.when(F.col("event_time") == F.col("last_seen"), state)).alias("state"),
        F.min("event_time").alias("unsearchable_since"), F.count_distinct("sync_id").alias("failed_syncs"),
    ).select(*key, "state.*", "unsearchable_since", "last_seen", "failed_syncs")


def _texts(json_array: Column, key: str | None = None) -> Column:
    """The different texts in a JSON array, or under ``key`` in its objects; the rest is skipped."""
    values = tagged_elements(json_array)
    if key is not None:
        values = F.transform(values, lambda v: member(v, key))
    return F.array_distinct(F.transform(F.filter(values, is_text), untagged))


def agent_access_review(metadata: DataFrame) -> DataFrame:
    """How many agents that still exist give a principal access to a space.

    An agent's permissions and spaces are the newest that its log rows state.
    """
    rank = [F.col("event_timestamp").isNull(), -F.col("event_timestamp"), F.col("request_id").isNull(), F.col("request_id")]

    def newest(value: Column) -> Column:
        return F.min(F.when(value.isNotNull(), F.struct(*rank, value.alias("value"))))["value"]

    exists = F.coalesce(F.col("event_name") != "DeleteAgent", F.lit(True))
    agents = metadata.where(F.col("agent_id").isNotNull()).groupBy("agent_id").agg(
        newest(exists).alias("exists"), newest(F.col("permissions_state")).alias("permissions"),
        newest(F.col("spaces")).alias("spaces")).where("exists")
    principals = agents.select(
        F.explode(_texts(F.col("permissions"), "principal")).alias("principal"), "spaces")
    return (principals.select("principal", F.explode(_texts(F.col("spaces"))).alias("space_id"))
            .groupBy("principal", "space_id").agg(F.count("*").alias("agents")))
