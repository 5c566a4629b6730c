"""Scalar rules on hand-built edge rows."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from usage_lake.functions import columns as C


def one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_epoch_units(spark):
    got = one_col(spark, [1700000000, 1700000000999, 100000000000, 100000000001, None], "bigint", C.epoch_to_time)
    assert got[0] == got[1] == datetime(2023, 11, 14, 22, 13, 20)
    assert got[2] == datetime(5138, 11, 16, 9, 46, 40)
    assert got[3] == datetime(1973, 3, 3, 9, 46, 40)
    assert got[4] is None


def test_user_name(spark):
    got = one_col(spark, ["a/b/kim", "kim", "a/b/", "", None], "string", C.user_name)
    assert got == ["kim", "kim", "a/b/", "", "unknown"]
    assert one_col(spark, ["a/b/", None], "string", C.last_segment) == ["", None]


def test_actor(spark):
    schema = "i struct<type:string,userName:string,sessionContext:struct<sessionIssuer:struct<userName:string>>>"
    rows = [
        (("AssumedRole", "u", (("r",),)),),
        (("IAMUser", "u", (("",),)),),
        (("Root", None, None),),
        (None,),
    ]
    df = spark.createDataFrame(rows, schema)
    assert [r[0] for r in df.select(C.actor("i")).collect()] == ["r", "u", "Root", "unknown"]


def test_operation_kind(spark):
    got = one_col(spark, ["CreateX", "GetX", "BatchGetX", "createX", "DeleteY", "ListZ", None], "string", C.operation_kind)
    assert got == ["Create", "Read", "Other", "Other", "Delete", "Read", "Other"]


def test_read_only_flag(spark):
    assert one_col(spark, ["true", "TRUE", "false", None], "string", C.read_only_flag) == ["Yes", "Yes", "No", "No"]
    assert one_col(spark, [True, False, None], "boolean", C.read_only_flag) == ["Yes", "No", "No"]


def test_has_items_and_flow(spark):
    assert one_col(spark, [None, "", "[]", "[1]", "{}", "[ ]"], "string", C.has_items) == ["No", "No", "No", "Yes", "Yes", "Yes"]
    assert one_col(spark, [None, "-", "", "flow-1"], "string", C.flow_label) == ["Not a flow", "Not a flow", "", "flow-1"]


def test_megabytes(spark):
    assert one_col(spark, [65536], "bigint", lambda c: C.megabytes(c, 3)) == [0.063]
    assert one_col(spark, [131072], "bigint", lambda c: C.megabytes(c, 2)) == [0.13]


def test_iso_time(spark):
    got = one_col(spark, ["2026-10-03T04:02:32Z", "2026-10-03T04:02:32.250Z", "2026-10-03T06:02:32+02:00",
                          "13/10/2026 04:02", "2026-10-03", None], "string", C.iso_time)
    assert got[0] == datetime(2026, 10, 3, 4, 2, 32)
    assert got[1] == datetime(2026, 10, 3, 4, 2, 32, 250000)
    assert got[2] == datetime(2026, 10, 3, 4, 2, 32)
    assert got[3:] == [None, None, None]


def test_utc_truncation(spark):
    t = [datetime(2026, 10, 3, 23, 59, 59), datetime(2026, 10, 4, 0, 0, 0)]
    assert one_col(spark, t, "timestamp", C.utc_day_start) == [datetime(2026, 10, 3), datetime(2026, 10, 4)]
    assert one_col(spark, t, "timestamp", C.utc_hour_start) == [datetime(2026, 10, 3, 23), datetime(2026, 10, 4)]


def test_json_field(spark):
    got = one_col(spark, ['[{"id":"d1"}]', '{"a":{"b":2}}', None], "string", lambda c: C.json_field(c, "$.a.b"))
    assert got == [None, "2", None]


def test_epoch_window_matches_the_converted_time(spark):
    start, end = datetime(2026, 10, 25, tzinfo=timezone.utc), datetime(2026, 11, 1, tzinfo=timezone.utc)
    values = [int(start.timestamp()) - 1, int(start.timestamp()), int(end.timestamp()) - 1, int(end.timestamp()),
              int(start.timestamp()) * 1000 - 1, int(start.timestamp()) * 1000, int(end.timestamp()) * 1000 - 1,
              int(end.timestamp()) * 1000, None]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    fast = [r[0] for r in df.select(C.epoch_in_window("v", start, end)).collect()]
    t = C.epoch_to_time("v")
    slow = [r[0] for r in df.select((t >= F.lit(start)) & (t < F.lit(end))).collect()]
    assert fast == slow


def test_epochs_that_no_time_can_hold_are_null(spark):
    """A nanosecond epoch and the extremes give no time and don't stop the others."""
    got = one_col(spark, [1700000000000000000, 2**63 - 1, -(2**63), 1700000000], "bigint", C.epoch_to_time)
    assert [x is None for x in got] == [True, True, True, False]
