"""Raw log lines against a brute-force Python reading of the same lines."""

from __future__ import annotations

import glob
import gzip
import json
import os
import re

import pytest

from usage_lake.plans import jobs
from usage_lake.schemas import SENSITIVE_FIELDS, delivered_columns, field_type

from .conftest import table_folders, _data_dir

FOLDERS = table_folders(_data_dir())


def parse(line):
    """Exactly one JSON object, as the standard library reads it (NaN and Infinity refused)."""
    if line is None:
        return None
    try:
        value = json.loads(line, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (dict, list)):
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return json.dumps(value)


def expected_records(lines, log_type):
    out = []
    for line in lines:
        rec = parse(line)
        if rec is None:
            continue
        wire = rec.get("logType") if rec.get("logType") is not None else rec.get("log_type")
        if wire != log_type.upper():
            continue
        row = []
        for c in delivered_columns(log_type):
            if c == "log_type":
                row.append(wire)
            elif c == "account_id":
                row.append(text(rec.get("accountId") if rec.get("accountId") is not None else rec.get("account_id")))
            else:
                v = rec.get(c)
                kind = type(field_type(c)).__name__
                if kind == "LongType":
                    ok = isinstance(v, int) and not isinstance(v, bool) or isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v)
                    row.append(int(v) if ok else None)
                elif kind == "DoubleType":
                    ok = (isinstance(v, (int, float)) and not isinstance(v, bool)) or (
                        isinstance(v, str) and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v))
                    row.append(float(v) if ok else None)
                else:
                    row.append(text(v))
        out.append(tuple(row))
    return out


def _lines(spark, folder):
    return spark.read.parquet(f"{folder}/log_lines.parquet")


def test_redact_removes_columns(spark, data_dir):
    df = jobs.redact_chat_logs(spark, f"{data_dir}/sf0.001")
    assert not set(df.columns) & set(SENSITIVE_FIELDS["chat_logs"])
