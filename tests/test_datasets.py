"""Curated datasets and reports on small hand-built tables with odd rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from usage_lake.operators import datasets as D
from usage_lake.operators import reports as R
from usage_lake.operators.datasets import CHAT_INPUT, attach_feedback, chat_activity, chat_activity_totals
from usage_lake.operators.metrics import answer_quality, satisfaction
from usage_lake.schemas import AUDIT_SCHEMA, stored_schema


def chat_rows(spark, rows):
    cols = stored_schema("chat_logs").fieldNames()
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, stored_schema("chat_logs"))


def feedback_rows(spark, rows):
    cols = stored_schema("feedback_logs").fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], stored_schema("feedback_logs"))


def test_chat_activity_pairs_turns_and_ratings(spark):
    chat = chat_rows(spark, [
        {"system_message_id": "a1", "status_code": "success", "event_timestamp": 1790000000000},
        {"system_message_id": "a2", "status_code": None, "event_timestamp": 1790000000000},
        {"system_message_id": None, "status_code": "throttled", "event_timestamp": 1790000000000},
    ])
    feedback = feedback_rows(spark, [
        {"system_message_id": "a1", "feedback_type": "Useful", "feedback_reason": ""},
        {"system_message_id": "a1", "feedback_type": "Not Useful", "feedback_reason": "Inaccurate"},
        {"system_message_id": "orphan", "feedback_type": "Useful"},
        {"system_message_id": None, "feedback_type": "Useful"},
    ])
    out = D.chat_activity(chat, feedback)
    rows = sorted(out.select("system_message_id", "feedback_type", "feedback_reason", "turns", "was_rated",
                             "succeeded", "failed").collect(), key=lambda r: (str(r[0]), r[1]))
    assert [tuple(r) for r in rows] == [
        (None, "Not rated", "None", 1, 0, 0, 1),
        ("a1", "Not Useful", "Inaccurate", 1, 1, 1, 0),
        ("a1", "Useful", "", 1, 1, 1, 0),
        ("a2", "Not rated", "None", 1, 0, 0, 0),
    ]


def test_agent_hours_groups(spark):
    schema = stored_schema("agent_hours_logs")
    cols = schema.fieldNames()
    rows = [dict(usage_group="Trial", usage_hours=2.0), dict(usage_group="Extra", usage_hours=None),
            dict(usage_group="Included", usage_hours=0.5)]
    df = spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)
    got = [tuple(r) for r in D.agent_hours(df).select("usage_group", "overage_hours", "included_hours").collect()]
    assert got == [("Trial", 0.0, 0.0), ("Extra", None, 0.0), ("Included", 0.0, 0.5)]


def test_index_usage_keeps_newest_change(spark):
    schema = stored_schema("index_usage_logs")
    cols = schema.fieldNames()
    rows = [dict(source_arn="s1", consumed_source_size=5 * 1048576, event_timestamp=1),
            dict(source_arn="s1", consumed_source_size=2 * 1048576, event_timestamp=2),
            dict(source_arn="s2", consumed_source_size=9, event_timestamp=7),
            dict(source_arn="s2", consumed_source_size=3, event_timestamp=7),
            dict(source_arn=None, consumed_source_size=1, event_timestamp=None),
            dict(source_arn=None, consumed_source_size=4, event_timestamp=3)]
    df = spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)
    got = sorted((r[0] or "", r[1]) for r in D.index_usage(df).select("source_arn", "bytes_consumed").collect())
    assert got == [("", 4), ("s1", 2 * 1048576), ("s2", 3)]


def test_kb_sync_null_result_is_neither(spark):
    schema = stored_schema("kb_file_sync_logs")
    cols = schema.fieldNames()
    rows = [dict(sync_result=None, error_type=""), dict(sync_result="UNAVAILABLE", error_type="TOO_LARGE")]
    df = spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)
    got = [tuple(r) for r in D.kb_sync(df).select("error_type", "documents_available", "documents_unavailable").collect()]
    assert got == [("None", 0, 0), ("TOO_LARGE", 0, 1)]
    failures = R.kb_sync_failures(df).collect()
    assert len(failures) == 1 and failures[0]["error_type"] == "TOO_LARGE"


def audit(spark, rows):
    base = dict(event_name="GetX", event_source="assist.cloud.example", actor="a", actor_type="t",
                source_ip="ip", user_agent="ua", error_code="None", error_message="None", is_read_only="Yes",
                operation_kind="Read", event_region="north-1")
    full = [tuple({**base, **r}.get(c) for c in AUDIT_SCHEMA.fieldNames()) for r in rows]
    return spark.createDataFrame(full, AUDIT_SCHEMA)


def test_api_audit_dedupes_and_collapses_null_ids(spark):
    t = datetime(2026, 10, 5, 1, 0, 0)
    df = audit(spark, [
        dict(event_id="e1", event_time=t), dict(event_id="e1", event_time=t), dict(event_id="e1", event_time=None),
        dict(event_id=None, event_time=t), dict(event_id=None, event_time=t, actor="b"),
    ])
    out = D.api_audit(df)
    assert out.count() == 2
    health = R.log_table_health({"audit_events": df}).collect()
    assert health[0]["rows"] == 1


def test_denied_calls_exclude_successes_and_count_once(spark):
    t = datetime(2026, 10, 5, 1, 0, 0)
    ok = dict(event_id="ok", event_time=t, event_name="CreateX", error_code="None")
    denied = dict(event_id="no", event_time=t, event_name="CreateX", error_code="AccessDenied", error_message="denied")
    df = audit(spark, [ok, ok, ok, denied, denied, denied])
    rows = R.api_denied_calls(D.api_audit(df)).collect()
    assert [(r["operation"], r["error_code"], r["calls"]) for r in rows] == [("CreateX", "AccessDenied", 1)]


def test_batch_get_is_a_change_by_name_and_a_read_by_flag(spark):
    t = datetime(2026, 10, 5, 1, 0, 0)
    df = D.api_audit(audit(spark, [dict(event_id="b", event_time=t, event_name="BatchGetX", is_read_only="Yes",
                                        operation_kind="Other")]))
    assert [r["operation"] for r in R.api_change_calls(df).collect()] == ["BatchGetX"]
    assert [r["operation"] for r in R.api_read_calls(df).collect()] == ["BatchGetX"]


def test_daily_adoption_null_status_is_neither(spark):
    chat = chat_rows(spark, [
        {"user_arn": "u/1", "status_code": None, "event_timestamp": 1790000000000},
        {"user_arn": "u/1", "status_code": "throttled", "event_timestamp": 1790000000000},
        {"user_arn": None, "status_code": "success", "event_timestamp": None},
    ])
    got = {r["day"]: (r["turns"], r["users"], r["failures"]) for r in R.daily_adoption(chat).collect()}
    assert got[None] == (1, 0, 0)
    assert list(v for k, v in got.items() if k is not None) == [(2, 1, 1)]


def test_dataset_outputs_have_declared_columns(spark, data_dir):
    from usage_lake.operators.semantics import DATASET_COLUMNS
    from usage_lake.plans import jobs

    built = jobs.curated_datasets(spark, f"{data_dir}/sf0.001")
    for name, df in built.items():
        assert set(df.columns) == {s.name for s in DATASET_COLUMNS[name]}, name


def test_duplicate_counts_tell_null_placement_apart(spark):
    from usage_lake.operators.quality import duplicate_counts

    df = spark.createDataFrame([("x", None), (None, "x"), ("x", None), (None, None), (None, None), ("y", "z")],
                               "a string, b string")
    row = duplicate_counts(df, "t").collect()[0]
    assert (row["stored_rows"], row["distinct_rows"], row["repeated_rows"]) == (6, 4, 2)


def test_freshness_age_truncates_fractional_seconds(spark):
    from datetime import timezone

    from usage_lake.operators.quality import table_freshness

    t = datetime(2026, 10, 31, 23, 59, 58, 700000)
    audit = audit_rows_at(spark, [t, None])
    row = table_freshness({}, {"audit_events": audit}, datetime(2026, 11, 1, tzinfo=timezone.utc)).collect()[0]
    assert (row["stored_rows"], row["age_seconds"]) == (2, 1)


def audit_rows_at(spark, times):
    return audit(spark, [dict(event_id=f"e{i}", event_time=t) for i, t in enumerate(times)])


def test_an_answer_with_a_third_of_all_ratings_keeps_every_row(spark):
    ids = spark.range(3000).select(F.when(F.col("id") % 10 == 0, None).otherwise(F.col("id") % 1500).cast("string").alias("system_message_id"))
    chat = ids.select(*(F.col(c) if c == "system_message_id" else F.lit(None).cast("string").alias(c) for c in CHAT_INPUT))
    ratings = spark.range(900).select(
        F.when(F.col("id") < 300, 7).when(F.col("id") < 310, None).otherwise(F.col("id") * 3).cast("string").alias("system_message_id"),
        F.lit("Useful").alias("feedback_type"), F.col("id").cast("string").alias("feedback_reason"))
    left = [r[0] for r in ids.collect()]
    by_id = {}
    for i, _, reason in ratings.collect():
        by_id.setdefault(i, []).append(reason)
    want = sorted((i or "", r or "") for i in left for r in ((by_id.get(i) if i else None) or [None]))
    got = attach_feedback(chat, ratings).select("system_message_id", "feedback_reason").collect()
    assert sorted((i or "", r or "") for i, r in got) == want


def test_totals_add_up_the_rows_of_equal_ratings(spark):
    turns = [("a", "success"), ("a", "success"), ("b", "throttled"), ("c", None), (None, "success")]
    chat = spark.createDataFrame([(i, s, "u", 1) for i, s in turns], "system_message_id string, status_code string, user_arn string, event_timestamp long")
    chat = chat.select("*", *[F.lit(None).cast("string").alias(c) for c in CHAT_INPUT if c not in chat.columns])
    # One answer has so many equal ratings that they are repeated in several blocks.
    ratings = spark.range(25_000).select(F.lit("a").alias("system_message_id"), F.lit("Useful").alias("feedback_type"), F.lit(None).cast("string").alias("feedback_reason"))
    ratings = ratings.union(spark.createDataFrame([("b", "Not Useful", "x"), ("b", None, "y"), ("z", "Useful", "x")],
                                              "system_message_id string, feedback_type string, feedback_reason string"))
    rows, totals = chat_activity(chat, ratings), chat_activity_totals(chat, ratings)
    assert totals.columns == rows.columns and totals.count() == 6 and rows.count() == 50_004
    numbers = ["turns", "was_rated", "rated_useful", "rated_not_useful", "succeeded", "failed"]
    sums = [F.sum(c).alias(c) for c in numbers]
    assert rows.agg(*sums).first() == totals.agg(*sums).first() == (50_004, 50_001, 50_000, 1, 50_001, 2)
    assert answer_quality(rows).first() == answer_quality(totals).first() and satisfaction(rows, []).first() == satisfaction(totals, []).first()
