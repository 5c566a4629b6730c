"""Publishing, SQL views, named reports and the metric layer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from usage_lake.operators import metrics as M
from usage_lake.operators.semantics import DATASET_COLUMNS, display_names, resolve
from usage_lake.plans import jobs, publish

from .conftest import rows_of


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return jobs._all_tables(spark, f"{data_dir}/sf0.001")


def test_views_answer_sql_and_hide_the_trail(spark, tables):
    views = {r["view_name"]: r["kind"] for r in publish.register_views(spark, tables).collect()}
    assert views["api_audit"] == "dataset" and views["audit_events"] == "table" and "trail_files" not in views
    n = spark.sql("SELECT count(*) AS n FROM api_audit").collect()[0]["n"]
    assert n == spark.table("audit_events").select("event_id").distinct().count()
    assert not spark.catalog.tableExists("trail_files")


def test_no_buildable_dataset_is_an_error(spark, tables):
    with pytest.raises(ValueError):
        publish.register_views(spark, {"dlp_logs": tables["dlp_logs"]})


def test_every_named_report_runs_and_is_kept(spark, tables, tmp_path):
    for name in publish.NAMED_REPORTS:
        back = publish.run_named_report(spark, tables, name, str(tmp_path))
        assert (tmp_path / name).exists()
        audit = publish.D.api_audit(tables["audit_events"])
        want = publish.NAMED_REPORTS[name](tables, audit)
        key = lambda r: str(tuple(None if x == "" else x for x in r))
        assert sorted(map(key, back.collect())) == sorted(map(key, want.collect())), name


def test_health_counts_the_audit_source_in_use(spark, data_dir, tables, tmp_path):
    envelopes = spark.read.parquet(f"{data_dir}/sf0.001/audit_envelopes.parquet")
    given = {**tables, "audit_envelopes": envelopes}
    for source, name, rows in (("table", "audit_events", tables["audit_events"].select("event_id").dropna().distinct().count()),
                               ("envelopes", "audit_envelopes", envelopes.count())):
        got = dict(map(tuple, publish.run_named_report(spark, given, "health", str(tmp_path / source), source).collect()))
        assert {n: k for n, k in got.items() if n.startswith("audit")} == {name: rows}


def test_saved_texts_come_back_as_they_were(spark, tmp_path):
    rows = [(" a ", 1), ('say "x", y', 2), ("two\nlines", 3), ("back\\slash", 4), (None, 5)]
    df = spark.createDataFrame(rows, "t string, n int")
    publish.save_result(df, str(tmp_path / "r"))
    back = spark.read.schema(df.schema).options(**publish.CSV_OPTIONS).csv(str(tmp_path / "r"))
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == rows


def test_names_resolve_by_column_display_name_or_synonym():
    assert resolve("chat_activity", "Chat Turns", "measure").name == "turns"
    assert resolve("chat_activity", "prompts", "measure").name == "turns"
    assert resolve("agent_hours", "billable", "measure").name == "overage_hours"
    assert resolve("agent_hours", "billable", "dimension").name == "usage_group"
    assert resolve("kb_sync", "searchable documents", "measure").name == "documents_available"
    assert resolve("api_audit", "refusal code", "dimension").name == "error_code"
    with pytest.raises(KeyError):
        resolve("chat_activity", "no such thing", "measure")


def test_metric_query_matches_a_direct_aggregate(spark, tables):
    audit = publish.build_datasets(tables)["api_audit"]
    got = M.metric_query(audit, "api_audit", ["errors", "API Calls"], by=["kind"])
    want = audit.groupBy("operation_kind").agg(F.sum("failed_calls").alias("failed_calls"),
                                               F.sum("api_calls").alias("api_calls"))
    assert rows_of(got) == rows_of(want)
    storage = publish.build_datasets(tables)["index_usage"]
    top = M.metric_query(storage, "index_usage", ["index total"]).collect()[0][0]
    assert top == storage.agg(F.max("total_index_bytes")).collect()[0][0]


def test_display_names_hide_plumbing(spark, tables):
    audit = publish.build_datasets(tables)["api_audit"]
    shown = display_names(audit, "api_audit", topic_only=True)
    assert "Event ID" not in shown.columns and "API Operation" in shown.columns
    assert {s.display for s in DATASET_COLUMNS["api_audit"] if s.name != "event_id"} == set(shown.columns)


def test_metric_query_grains_and_bounds(spark, tables):
    from datetime import datetime, timezone

    chat = publish.build_datasets(tables)["chat_activity"]
    start, end = datetime(2026, 10, 10, tzinfo=timezone.utc), datetime(2026, 10, 12, tzinfo=timezone.utc)
    by_day = M.metric_query(chat, "chat_activity", ["Chat Turns"], grain="day", start=start, end=end)
    assert by_day.columns == ["day", "turns"]
    days = {r["day"] for r in by_day.collect()}
    assert days <= {datetime(2026, 10, 10), datetime(2026, 10, 11)}
    want = chat.where((F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(end))).count()
    assert sum(r["turns"] for r in by_day.collect()) == want
    hours = M.metric_query(chat, "chat_activity", ["turns"], by=["seat type"], grain="hour")
    assert hours.columns == ["hour", "user_type", "turns"]
    with pytest.raises(ValueError):
        M.metric_query(chat, "chat_activity", ["turns"], grain="week")
