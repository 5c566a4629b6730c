"""Audit ingest: schedule rules, replays, backfill and merge, on the trail table."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from usage_lake.operators.datasets import api_audit
from usage_lake.plans import ingest as I
from usage_lake.sources.audit import audit_files, read_audit, write_audit
from usage_lake.sources.trail import trail_records

from .conftest import rows_of

UTC = timezone.utc


@pytest.fixture(scope="module")
def files(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/trail_files.parquet")


def test_lookback_under_two_intervals_is_rejected(files, tmp_path):
    with pytest.raises(ValueError):
        I.materialise_audit(files, str(tmp_path / "t"), datetime(2026, 10, 20, tzinfo=UTC), 1, 1)
    assert not (tmp_path / "t").exists()


def test_backfill_days_must_be_positive(files, tmp_path):
    for bad in (0, -1, 1.5, True):
        with pytest.raises(ValueError):
            I.backfill_audit(files, str(tmp_path / "t"), datetime(2026, 11, 1, tzinfo=UTC), bad)


def test_first_folder_follows_long_lookbacks():
    as_of = datetime(2024, 3, 1, 12, tzinfo=UTC)
    assert I.first_folder(as_of, 3) == date(2024, 2, 28)
    assert I.first_folder(as_of, 24 * 5) == date(2024, 2, 25)


def test_lookback_boundary(spark):
    from usage_lake.schemas import TRAIL_FILE

    as_of = datetime(2026, 10, 20, 12, tzinfo=UTC)
    def rec(i, t):
        return {"eventID": f"e{i}", "eventTime": t, "eventSource": "assist.cloud.example"}

    records = [rec(1, "2026-10-20T09:00:00Z"), rec(2, "2026-10-20T08:59:59Z")]
    files = spark.createDataFrame(
        [("k1", "north-1", "2026", "10", "20", datetime(2026, 10, 20, 11, 0), records)],
        "file_key string, region string, year string, month string, day string, arrived_at timestamp, "
        f"records {TRAIL_FILE['Records'].dataType.simpleString()}",
    )
    got = [r["event_id"] for r in I.hourly_rows(files, as_of, 3, 1).collect()]
    assert got == ["e1"]


def test_hourly_replays_leave_the_dataset_unchanged(spark, files, tmp_path):
    target = str(tmp_path / "audit")
    start = datetime(2026, 10, 1, 0, tzinfo=UTC)
    for h in range(0, 24 * 33, 7):
        I.materialise_audit(files, target, start + timedelta(hours=h), lookback_hours=9, interval_hours=3)
    once = rows_of(api_audit(read_audit(spark, target)))
    I.materialise_audit(files, target, start + timedelta(hours=24 * 10), lookback_hours=9, interval_hours=3)
    assert rows_of(api_audit(read_audit(spark, target))) == once


def test_backfill_dry_run_writes_nothing(spark, files, tmp_path):
    target = str(tmp_path / "audit")
    rows = I.backfill_audit(files, target, datetime(2026, 11, 1, 12, tzinfo=UTC), 30, dry_run=True)
    assert rows.count() > 0
    assert not (tmp_path / "audit").exists()


def test_upsert_is_idempotent(spark, data_dir, tmp_path):
    current = spark.read.parquet(f"{data_dir}/sf0.001/audit_events.parquet")
    new = I.shape_audit_rows(spark.read.parquet(f"{data_dir}/sf0.001/trail_files.parquet"))
    target = str(tmp_path / "audit")
    write_audit(current, target)
    first = rows_of(I.upsert_audit(spark, new, target))
    assert first == rows_of(I.merge_audit(current, new))
    again = rows_of(I.upsert_audit(spark, new, target))
    assert first == again
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids))


def _events(spark, *rows):
    """Audit rows from (event id, day of October, name), made up for the tests of merges."""
    df = spark.createDataFrame([(i, None if d is None else datetime(2026, 10, d, 12, tzinfo=UTC), n) for i, d, n in rows],
                               "event_id string, event_time timestamp, event_name string")
    return df.select(*(c if c in df.columns else F.lit("x").alias(c) for c in I.AUDIT_COLUMNS))


def _stored(spark, target):
    return sorted(((r.event_id, r.event_time and r.event_time.day, r.event_name) for r in read_audit(spark, target).collect()), key=str)


def test_a_merge_rewrites_only_the_dates_it_touches(spark, tmp_path):
    target = str(tmp_path / "audit")
    I.upsert_audit(spark, _events(spark, ("a", 1, "A"), ("b", 2, "B"), ("c", 3, "C"), (None, None, "N"), ("b", 5, "late copy")), target)
    before = audit_files(spark, target).dates
    assert set(before) == {"2026-10-01", "2026-10-02", "2026-10-03", "none"}
    # An earlier copy of "c" moves it to another date; its old date is then empty.
    write_audit(_events(spark, ("d", 4, "D"), ("c", 2, "earlier copy")), target)
    I.upsert_audit(spark, _events(spark, ("d", 4, "D")), target)
    after = audit_files(spark, target)
    assert _stored(spark, target) == sorted(
        [("a", 1, "A"), ("b", 2, "B"), ("c", 2, "earlier copy"), ("d", 4, "D"), (None, None, "N")], key=str)
    assert set(after.dates) == {"2026-10-01", "2026-10-02", "2026-10-04", "none"} and not after.appended
    assert {d for d in before if before[d] == after.dates.get(d)} == {"2026-10-01", "none"}


def test_rows_appended_during_a_merge_are_kept(spark, tmp_path, monkeypatch):
    target, commit = str(tmp_path / "audit"), I.commit_merge
    I.upsert_audit(spark, _events(spark, ("a", 1, "A")), target)

    def append_first(*args):
        write_audit(_events(spark, ("b", 1, "B")), target)
        commit(*args)

    monkeypatch.setattr(I, "commit_merge", append_first)
    I.upsert_audit(spark, _events(spark, ("c", 1, "C")), target)
    assert _stored(spark, target) == [("a", 1, "A"), ("b", 1, "B"), ("c", 1, "C")]


def test_a_merge_that_stops_or_comes_second_changes_nothing(spark, tmp_path, monkeypatch):
    target, commit = str(tmp_path / "audit"), I.commit_merge
    write_audit(_events(spark, ("a", 1, "A"), ("a", 1, "A")), target)
    I.upsert_audit(spark, _events(spark), target)
    write_audit(_events(spark, ("b", 2, "B")), target)
    want = [("a", 1, "A"), ("b", 2, "B")]

    def stop(*args):
        raise RuntimeError("stopped")

    for step in ("finished", "merge_audit", "commit_merge"):
        with monkeypatch.context() as m, pytest.raises(RuntimeError):
            m.setattr(I, step, stop)
            I.upsert_audit(spark, _events(spark, ("c", 3, "C")), target)
        assert _stored(spark, target) == want

    def other_first(*args):
        monkeypatch.setattr(I, "commit_merge", commit)
        I.upsert_audit(spark, _events(spark, ("d", 4, "D")), target)
        commit(*args)

    monkeypatch.setattr(I, "commit_merge", other_first)
    with pytest.raises(Exception, match="already exists"):
        I.upsert_audit(spark, _events(spark, ("c", 3, "C")), target)
    assert _stored(spark, target) == [*want, ("d", 4, "D")]


def test_misses_never_captured_by_any_run(files):
    first, last = datetime(2026, 10, 1, tzinfo=UTC), datetime(2026, 11, 3, tzinfo=UTC)
    misses = {(r["file_key"], r["event_id"]) for r in I.schedule_misses(files, first, last).collect()}
    recs = trail_records(files).where(F.col("region") == "north-1").collect()
    runs = [first + timedelta(hours=h) for h in range(int((last - first).total_seconds() // 3600) + 1)]
    assert misses
    for r in recs:
        if (r["file_key"], r["eventID"]) in misses:
            t = datetime.fromisoformat(r["eventTime"].replace("Z", "+00:00"))
            arrived = r["arrived_at"].replace(tzinfo=UTC)
            folder = date(int(r["year"]), int(r["month"]), int(r["day"]))
            assert not any(arrived <= run and t >= run - timedelta(hours=3) and folder >= run.date() - timedelta(days=2)
                           for run in runs)


def test_a_missed_run_loses_nothing(spark, files, tmp_path):
    start = datetime(2026, 10, 12, 0, tzinfo=UTC)
    every, skipped = str(tmp_path / "every"), str(tmp_path / "skipped")
    for h in range(30):
        run = start + timedelta(hours=h)
        I.materialise_audit(files, every, run, 3, 1)
        if h != 15:
            I.materialise_audit(files, skipped, run, 3, 1)
    assert rows_of(api_audit(read_audit(spark, every))) == rows_of(api_audit(read_audit(spark, skipped)))

