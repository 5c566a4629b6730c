"""Physical plans: native expressions only, top-1 windows limited before the shuffle,
and trail filters pushed into the scan."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from usage_lake.plans import ingest, jobs

READ_ONLY_JOBS = [
    "chat_activity", "agent_hours_usage", "index_usage_current", "kb_sync_records", "api_audit_events",
    "api_audit_from_envelopes", "daily_adoption", "top_chat_users", "engagement_by_day", "health_overview_7d",
    "chat_cited_resources", "conversation_summary", "agent_roster_latest", "daily_index_storage",
    "user_activity_profile", "log_duplicate_report", "trail_delivery_lag", "trail_delivery_lag_approx",
    "read_chat_logs", "log_schema_drift", "split_malformed_lines", "schedule_miss_report", "shape_audit_rows",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_evaluation(spark, data_dir, name):
    p = plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in p and "PythonUDF" not in p


@pytest.mark.parametrize("name", ["api_audit_events", "index_usage_current", "latest_feedback_per_answer"])
def test_top_one_is_limited_before_the_shuffle(spark, data_dir, name):
    p = plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    exchange = p.index("Exchange hashpartitioning")
    assert "WindowGroupLimit" in p[exchange:], "partial limit below the shuffle"
    assert "WindowGroupLimit" in p[:exchange], "final limit above the shuffle"


def test_backfill_filters_reach_the_scan(spark, data_dir):
    files = spark.read.parquet(f"{data_dir}/sf0.001/trail_files.parquet")
    rows = ingest.backfill_rows(files, datetime(2026, 11, 1, 12, tzinfo=timezone.utc), 3)
    p = plan(rows)
    scan = p[p.index("FileScan parquet"):]
    assert "PushedFilters" in scan and "arrived_at" in scan.split("PushedFilters")[1] and "year" in scan
    assert "ReadSchema" in scan and "user_message" not in scan


def test_scan_reads_only_needed_columns(spark, data_dir):
    p = plan(jobs.daily_adoption(spark, f"{data_dir}/sf0.001"))
    read_schema = p[p.index("ReadSchema"):].split("\n")[0]
    assert "user_message" not in read_schema and "event_timestamp" in read_schema


def test_health_window_reaches_the_scan(spark, data_dir):
    p = plan(jobs.health_overview_7d(spark, f"{data_dir}/sf0.001"))
    pushed = [line for line in p.split("\n") if "FileScan parquet" in line and "chat_logs" in line]
    assert pushed and "event_timestamp" in pushed[0].split("PushedFilters")[1]


def test_chat_is_read_once_and_joined_once_with_counted_ratings(spark, data_dir):
    for job in (jobs.chat_activity, jobs.engagement_by_day):
        p = plan(job(spark, f"{data_dir}/sf0.001"))
        assert p.count("Join") == 1 and "LeftOuter" in p and p.count("chat_logs.parquet") == 1
        # Ratings are counted before the join, and turns without an id spread by a second key.
        assert "count(1)" in p.split("Join")[1] and "_spread" in p.split("Join")[1].split("\n")[0]
    assert "Generate" not in plan(jobs.engagement_by_day(spark, f"{data_dir}/sf0.001"))


def test_trail_reports_read_only_the_fields_they_use(spark, data_dir):
    length = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(length)
    spark.conf.set(length, "10000")  # print the whole schema of a scan, not its beginning
    try:
        for job, used in ((jobs.trail_source_mix, ("eventSource", "readOnly")),
                          (jobs.trail_delivery_lag_approx, ("eventTime",))):
            p = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
            scan = p[p.index("ReadSchema"):].split("\n")[0]
            assert all(f in scan for f in used), scan
            assert "userAgent" not in scan and "userIdentity" not in scan, scan
    finally:
        spark.conf.set(length, before)


@pytest.mark.parametrize("name", ["read_chat_logs", "read_agent_hours_lines", "log_schema_drift", "split_malformed_lines"])
def test_log_lines_are_parsed_a_few_times_only(spark, data_dir, name):
    p = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= max(p.count("from_json("), p.count("JsonToStructs")) <= 8
