"""Raw trail files and envelope lines written to folders, read back through the readers."""

from __future__ import annotations

import gzip
import json
import os
from datetime import date

from pyspark.sql import functions as F

from usage_lake.operators.datasets import api_audit_from_envelopes
from usage_lake.sources.envelopes import parse_envelopes, read_envelopes
from usage_lake.sources.trail import read_trail, trail_records

from .conftest import rows_of


def write_trail(spark, files, root):
    """Lay trail files out as raw JSON documents in region/yyyy/mm/dd folders."""
    for row in files.select("file_key", "region", "year", "month", "day", F.to_json(F.struct(
            F.col("records").alias("Records"))).alias("doc")).collect():
        folder = os.path.join(root, row["region"], row["year"], row["month"], row["day"])
        os.makedirs(folder, exist_ok=True)
        with gzip.open(os.path.join(folder, row["file_key"]), "wt") as fh:
            fh.write(row["doc"])


def test_read_trail_opens_only_asked_days(spark, data_dir, tmp_path):
    files = spark.read.parquet(f"{data_dir}/sf0.001/trail_files.parquet")
    root = str(tmp_path / "trail")
    write_trail(spark, files, root)
    got = read_trail(spark, root, "north-1", date(2026, 10, 5), date(2026, 10, 20))
    assert {r["day"] for r in got.select("day").distinct().collect()} <= {f"{d:02d}" for d in range(5, 21)}
    want = files.where((F.col("region") == "north-1") & (F.col("day") >= "05") & (F.col("day") <= "20")
                       & (F.col("month") == "10"))
    key = ["file_key", "eventID", "record_pos"]
    assert rows_of(trail_records(got).select(*key)) == rows_of(trail_records(want).select(*key))


def _envelope_lines(spark, data_dir):
    env = spark.read.parquet(f"{data_dir}/sf0.001/audit_envelopes.parquet")
    wire = env.select(F.to_json(F.struct(*[F.col(c).alias("detail-type" if c == "detail_type" else c)
                                           for c in env.columns])).alias("line"))
    return env, [r["line"] for r in wire.collect()]


def test_envelope_lines_round_trip(spark, data_dir, tmp_path):
    env, lines = _envelope_lines(spark, data_dir)
    folder = tmp_path / "inbox"
    folder.mkdir()
    # Two made-up bad lines: truncated and not JSON.
    with gzip.open(folder / "part-0.json.gz", "wt") as fh:
        fh.write("\n".join(lines + ['{"id": "x", ', "not json"]) + "\n")
    back = read_envelopes(spark, str(folder))
    assert rows_of(api_audit_from_envelopes(back)) == rows_of(api_audit_from_envelopes(env))


def test_jobs_over_raw_folders_match_the_stored_table(spark, data_dir, tmp_path):
    from datetime import datetime, timezone

    from usage_lake.plans import ingest

    files = spark.read.parquet(f"{data_dir}/sf0.01/trail_files.parquet")
    root = str(tmp_path / "trail")
    write_trail(spark, files, root)
    # Give each raw file the arrival time of its stored row.
    for r in files.select("file_key", "region", "year", "month", "day", "arrived_at").collect():
        path = os.path.join(root, r["region"], r["year"], r["month"], r["day"], r["file_key"])
        ts = r["arrived_at"].replace(tzinfo=timezone.utc).timestamp()
        os.utime(path, (ts, ts))
    for as_of in (datetime(2026, 10, 13, 15, tzinfo=timezone.utc), datetime(2026, 10, 24, 10, tzinfo=timezone.utc)):
        from_folders = ingest.materialise_from_trail(spark, root, str(tmp_path / "a"), as_of, 6, 3)
        from_table = ingest.hourly_rows(files, as_of, 6, 3)
        assert from_table.count() > 0
        assert rows_of(from_folders) == rows_of(from_table)
    as_of = datetime(2026, 11, 1, 12, tzinfo=timezone.utc)
    assert rows_of(ingest.backfill_from_trail(spark, root, str(tmp_path / "b"), as_of, 30, dry_run=True)) == \
        rows_of(ingest.backfill_rows(files, as_of, 30))


def test_missing_folders_read_as_empty_tables(spark, tmp_path):
    got = read_trail(spark, str(tmp_path / "none"), "north-1", date(2026, 10, 1), date(2026, 10, 3))
    assert got.count() == 0 and "records" in got.columns
    assert trail_records(got).count() == 0
    assert read_envelopes(spark, str(tmp_path / "none")).count() == 0


def test_envelope_numbers_keep_their_text(spark):
    # Made-up lines with numbers where texts are declared.
    lines = ['{"id":1.50,"detail-type":"x","detail":{"eventName":12345678901234567890.5,"readOnly":true,"userIdentity":{"type":[1.0,"a"]}}}',
             '{"id":"2","detail-type":null,"detail":7}']
    envelopes, bad = parse_envelopes(spark.createDataFrame([(x,) for x in lines], "line string"))
    first, second = envelopes.collect()
    assert (first.id, first.detail_type, first.detail.eventName, first.detail.readOnly) == ("1.50", "x", "12345678901234567890.5", True)
    assert first.detail.userIdentity.type == '[1.0,"a"]' and (second.id, second.detail) == ("2", None)
    assert bad.count() == 0
