"""Reports that cross rows or tables, against plain Python over the same rows."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from usage_lake.operators import analytics, insights, metrics
from usage_lake.plans import jobs

START = datetime(2026, 10, 5, tzinfo=timezone.utc)


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_recovery_is_the_next_success_of_actor_and_operation(spark, root):
    calls = jobs.api_audit_events(spark, root).collect()
    successes = defaultdict(list)
    for r in calls:
        if r.successful_calls and r.event_time:
            successes[r.actor, r.event_name].append(r.event_time)
    expected = Counter()
    for r in calls:
        if r.failed_calls:
            known = r.event_time and r.event_name is not None and r.actor != "unknown"
            later = [t for t in successes[r.actor, r.event_name] if t > r.event_time] if known else []
            at = min(later, default=None)
            expected[r.event_id, at, at and (at - r.event_time) // timedelta(seconds=1)] += 1
    got = jobs.failed_call_recovery(spark, root).collect()
    assert Counter((r.event_id, r.recovered_at, r.recovery_seconds) for r in got) == expected


def test_recovery_within_the_hour_and_later(spark):
    rows = [("a", "Get", "u", 0, True), ("b", "Get", "u", 0, False), ("c", "Get", "u", 5, False), ("d", "Get", "u", 9, True),
            ("e", "Get", "u", 10, False), ("f", "Get", "u", 300, True), ("g", "Get", "unknown", 1, False),
            ("h", None, "u", 1, False), ("i", "Get", "u", None, False), ("j", "Get", "u", 301, False)]
    df = spark.createDataFrame(
        [(i, n, a, "None" if ok else "Denied", None if m is None else START + timedelta(minutes=m), int(not ok), int(ok))
         for i, n, a, m, ok in rows],
        "event_id string, event_name string, actor string, error_code string, event_time timestamp,"
        " failed_calls long, successful_calls long")
    got = {r.event_id: r.recovery_seconds for r in insights.failed_call_recovery(df).collect()}
    assert got == {"b": 540, "c": 240, "e": 17400, "g": None, "h": None, "i": None, "j": None}


def test_retention_counts_users_of_each_first_week(spark):
    day = 86400
    monday = int(START.timestamp())
    turns = [("u", monday), ("u", monday + 7 * day - 1), ("u", monday + 14 * day), ("v", (monday + day) * 1000),
             ("w", monday - 1), ("w", monday), (None, monday)]
    got = insights.chat_retention_weekly(
        spark.createDataFrame(turns, "user_arn string, event_timestamp long")).collect()
    assert {(int(r.cohort_week.timestamp()), r.weeks_later, r.active_users, r.cohort_users, r.retained_share) for r in got} == {
        (monday, 0, 2, 2, 1.0), (monday, 2, 1, 2, 0.5), (monday - 7 * day, 0, 1, 1, 1.0), (monday - 7 * day, 1, 1, 1, 1.0)}


def test_adoption_counts_every_turn_with_an_agent(spark, root):
    chat = spark.read.parquet(f"{root}/chat_logs.parquet").where("agent_id is not null")
    got = jobs.agent_adoption(spark, root).collect()
    assert len({r.agent_id for r in got}) == len(got)
    assert {r.agent_id: r.turns for r in got if r.turns} == Counter(r.agent_id for r in chat.select("agent_id").collect())


def test_unsearchable_documents_have_no_newest_success(spark, root):
    documents = defaultdict(list)
    for r in jobs.kb_sync_records(spark, root).collect():
        if r.sync_result is not None and r.event_time is not None:
            documents[r.knowledge_base_id, r.document_id].append(r)
    expected = {}
    for key, rows in documents.items():
        last = max(r.event_time for r in rows)
        good = max((r.event_time for r in rows if r.sync_result == "AVAILABLE"), default=None)
        if good != last:
            since = [r for r in rows if good is None or r.event_time > good]
            expected[key] = min(r.event_time for r in since), last, len({r.sync_id for r in since})
    got = jobs.kb_unsearchable_now(spark, root).collect()
    assert {(r.knowledge_base_id, r.document_id): (r.unsearchable_since, r.last_seen, r.failed_syncs) for r in got} == expected
    assert len(got) == len(expected)


def test_access_follows_the_newest_permissions_and_spaces(spark):
    people = json.dumps([{"principal": "p"}, {"principal": "p"}, {"principal": 5}, "p2", {"other": "x"}, None])
    rows = [("a", 2, "r2", "UpdateAgent", None, '["s", "s", 3]'), ("a", 1, "r1", "CreateAgent", people, '["old"]'),
            ("b", 1, "r1", "CreateAgent", people, '["s", "t"]'), ("b", 2, "r2", None, '[{"principal": "q"}]', None),
            ("gone", 1, "r1", "CreateAgent", people, '["s"]'), ("gone", 2, "r2", "DeleteAgent", None, None),
            ("bad", 1, "r1", "CreateAgent", "{}", '["s"]')]
    df = spark.createDataFrame(rows, "agent_id string, event_timestamp long, request_id string, event_name string,"
                                     " permissions_state string, spaces string")
    assert {tuple(r) for r in insights.agent_access_review(df).collect()} == {("p", "s", 1), ("q", "s", 1), ("q", "t", 1)}


def test_streamed_envelopes_are_the_matching_lines(spark, root):
    expected = Counter()
    for r in spark.read.parquet(f"{root}/audit_envelope_lines.parquet").collect():
        try:
            e = json.loads(r.line)
        except ValueError:
            continue
        if isinstance(e, dict) and (e.get("source"), e.get("detail-type")) == ("svc.assist", "API Call via Audit Trail"):
            detail = e.get("detail")
            expected[e.get("id"), detail.get("eventName") if isinstance(detail, dict) else None] += 1
    got = jobs.stream_envelopes(spark, root).collect()
    assert Counter((r.event_id, r.event_name) for r in got) == expected


def test_periods_include_their_start_and_not_their_end(spark):
    end = START + timedelta(days=2)
    times = [START - timedelta(microseconds=1), START, end - timedelta(microseconds=1), end, None]
    hours = spark.createDataFrame([("u", 1.0, 1.0, 0.0, t) for t in times],
                                  "user_name string, usage_hours double, included_hours double, overage_hours double, event_time timestamp")
    assert [r.records for r in metrics.agent_cost(hours, start=START, end=end).collect()] == [2]
    assert [r.records for r in metrics.agent_cost(hours, start=START, end=end, grain="day").collect()] == [1, 1]
    storage = spark.createDataFrame([("web", 2, 3, 4, t) for t in times],
                                    "source_type string, megabytes_consumed long, document_count long, total_index_bytes long, event_time timestamp")
    assert [tuple(r) for r in metrics.current_storage(storage, ["source_type"], START, end).collect()] == [("web", 2, 4, 6, 4)]


def test_period_figures_agree_with_the_metrics(spark, root):
    end = datetime(2026, 11, 1, tzinfo=timezone.utc)
    got = {(r.metric, r.group_value): r.value for r in jobs.dashboard_period_figures(spark, root, START, end).collect()}
    kinds = metrics.audit_activity(jobs.api_audit_events(spark, root), start=START, end=end).collect()
    assert {r.operation_kind: r.failed_calls for r in kinds} == {g: v for (m, g), v in got.items() if m == "failed_calls"}
    chat = metrics.satisfaction(jobs.chat_activity(spark, root), start=START, end=end).collect()
    assert {r.agent_id: r.unrated for r in chat} == {g: v for (m, g), v in got.items() if m == "unrated"}
    total = metrics.engagement(jobs.chat_activity(spark, root), start=START, end=end).first().turns
    assert total == sum(v for (m, _), v in got.items() if m == "turns")


def test_a_repeated_key_costs_no_row(spark):
    agents = [("a", "CreateAgent", 1, "r", '[{"principal":"u1"},{"principal":"u2","x":1,"x":2},{"principal":3},"u4"]', '["s1","s1",2]')]
    schema = "agent_id string, event_name string, event_timestamp long, request_id string, permissions_state string, spaces string"
    got = insights.agent_access_review(spark.createDataFrame(agents, schema)).collect()
    assert sorted(map(tuple, got)) == [("u1", "s1", 1), ("u2", "s1", 1)]
    chat = spark.createDataFrame([("m", "c", 1, '[{"id":"d1"},{"id":2.50,"type":"t","x":1,"x":2},"{}"]')],
                                 "system_message_id string, conversation_id string, event_timestamp long, cited_resource string")
    got = analytics.chat_cited_resources(chat).collect()
    assert [tuple(r)[2:5] for r in got] == [(1, "d1", None), (2, "2.50", "t")]
