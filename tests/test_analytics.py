"""Further reports on small hand-built tables with odd rows."""

from __future__ import annotations

from datetime import date, datetime

from usage_lake.operators import analytics as A
from usage_lake.operators import datasets as D
from usage_lake.schemas import stored_schema


def rows(spark, log_type, dicts):
    schema = stored_schema(log_type)
    return spark.createDataFrame([tuple(d.get(c) for c in schema.fieldNames()) for d in dicts], schema)


def test_conversation_summary_ignores_null_times(spark):
    chat = rows(spark, "chat_logs", [
        dict(conversation_id="c1", user_arn="u/1", agent_id="SYSTEM", status_code="success", event_timestamp=1790000000000),
        dict(conversation_id="c1", user_arn="u/2", agent_id="a-1", status_code="throttled", event_timestamp=1790000060),
        dict(conversation_id="c1", user_arn=None, agent_id=None, status_code=None, event_timestamp=None),
        dict(conversation_id=None, user_arn="u/3", event_timestamp=1790000000000),
    ])
    got = A.conversation_summary(chat).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["turns"], r["users"], r["agents"], r["failed_turns"], r["duration_seconds"]) == (3, 2, 2, 1, 60)


def test_agent_roster_without_a_create_event(spark):
    meta = rows(spark, "agent_metadata_logs", [
        dict(agent_id="a", event_name="UpdateAgent", agent_name="old", request_id="r2", event_timestamp=1790000000000),
        dict(agent_id="a", event_name="UpdateAgent", agent_name="new", request_id="r1", event_timestamp=1790000000000),
        dict(agent_id="b", event_name="CreateAgent", agent_name="x", request_id="r3", event_timestamp=None),
        dict(agent_id="b", event_name="UpdateAgent", agent_name="y", request_id="r4", event_timestamp=1790000001000),
    ])
    got = {r["agent_id"]: r for r in A.agent_roster_latest(meta).collect()}
    assert got["a"]["agent_name"] == "new" and got["a"]["created_time"] is None and got["a"]["operations"] == 2
    assert got["b"]["agent_name"] == "y" and got["b"]["created_time"] is None


def test_kb_error_trend_defaults_empty_error_types(spark):
    logs = rows(spark, "kb_file_sync_logs", [
        dict(sync_result="UNAVAILABLE", error_type="", document_id="d1", knowledge_base_id="k", event_timestamp=1790000000000),
        dict(sync_result="UNAVAILABLE", error_type=None, document_id="d1", knowledge_base_id="k", event_timestamp=1790000000000),
        dict(sync_result="UNAVAILABLE", error_type="too_large", document_id="d2", knowledge_base_id=None, event_timestamp=None),
        dict(sync_result="AVAILABLE", error_type="x", document_id="d3", knowledge_base_id="k", event_timestamp=1790000000000),
    ])
    got = {(r["day"], r["error_type"]): (r["documents"], r["distinct_documents"], r["knowledge_bases"])
           for r in A.kb_error_trend(logs).collect()}
    assert got == {(date(2026, 9, 21), "None"): (2, 1, 1), (None, "too_large"): (1, 1, 0)}


def test_sync_run_timeline_durations(spark):
    logs = rows(spark, "kb_file_sync_logs", [
        dict(knowledge_base_id="k", sync_id="s1", sync_result="AVAILABLE", event_timestamp=1790000000000),
        dict(knowledge_base_id="k", sync_id="s1", sync_result="UNAVAILABLE", event_timestamp=1790000090000),
        dict(knowledge_base_id="k", sync_id="s2", sync_result=None, event_timestamp=None),
    ])
    got = {r["sync_id"]: r for r in A.sync_run_timeline(D.kb_sync(logs)).collect()}
    assert (got["s1"]["documents"], got["s1"]["unavailable"], got["s1"]["duration_seconds"]) == (2, 1, 90)
    assert got["s1"]["started"] == datetime(2026, 9, 21, 14, 13, 20)
    assert got["s2"]["duration_seconds"] is None


def test_end_of_day_storage_follows_the_raw_epoch(spark):
    day1 = 1790000000  # 2026-09-21 in seconds
    logs = rows(spark, "index_usage_logs", [
        dict(source_arn="s1", source_name="a", source_type="KB", consumed_source_size=10,
             consumed_source_doc_count=1, event_timestamp=day1 * 1000),
        # Two days later but sent in seconds: a smaller raw value, so not the newest change.
        dict(source_arn="s1", source_name="a", source_type="KB", consumed_source_size=5,
             consumed_source_doc_count=2, event_timestamp=day1 + 2 * 86400),
        dict(source_arn="s2", source_name="b", source_type="KB", consumed_source_size=None,
             consumed_source_doc_count=7, event_timestamp=(day1 + 2 * 86400) * 1000),
    ])
    got = {r["day"]: (r["sources"], r["total_bytes"], r["total_documents"])
           for r in A.daily_index_storage(logs).collect()}
    assert got == {date(2026, 9, 21): (1, 10, 1), date(2026, 9, 22): (1, 10, 1), date(2026, 9, 23): (2, 10, 8)}


def test_user_profile_keeps_users_from_either_side(spark):
    chat = rows(spark, "chat_logs", [
        dict(user_arn="x/chatonly", system_message_id="m1", event_timestamp=1790000000000),
        dict(user_arn=None, system_message_id="m2", event_timestamp=1790000000000),
        dict(user_arn=None, system_message_id="m3", event_timestamp=1790086400000),
    ])
    feedback = rows(spark, "feedback_logs", [])
    hours = rows(spark, "agent_hours_logs", [
        dict(user_arn="x/hoursonly", usage_group="Extra", usage_hours=1.5, event_timestamp=1790000000),
        dict(user_arn=None, usage_group="Included", usage_hours=None, event_timestamp=1790000000),
    ])
    got = {r["user_name"]: tuple(r)[1:] for r in
           A.user_activity_profile(D.chat_activity(chat, feedback), D.agent_hours(hours)).collect()}
    assert got == {"chatonly": (1, 1, 0.0, 0.0), "hoursonly": (0, 0, 1.5, 1.5), "unknown": (2, 2, 0.0, 0.0)}


def test_text_that_looks_like_an_object_is_no_cited_resource(spark):
    rows = [("a", "c", 1700000000000, '["{\\"id\\":\\"x\\"}", {"id": "y", "type": "t"}, 3, null]')]
    chat = spark.createDataFrame(rows, "system_message_id string, conversation_id string, event_timestamp long, cited_resource string")
    assert [(r.position, r.resource_id) for r in A.chat_cited_resources(chat).collect()] == [(2, "y")]
