"""The nightly refresh: totals, reruns, and what readers see while it runs or fails."""

from __future__ import annotations

import os

import pytest

from usage_lake.plans import jobs, nightly

from .conftest import assert_matches, duck, table_folders


def test_totals_match_sql_over_the_raw_input(spark, data_dir):
    for root in table_folders(data_dir):
        assert_matches(jobs.nightly_refresh(spark, root), *duck(root, nightly.NIGHTLY_REFRESH_SQL))


def test_empty_input(spark, data_dir, tmp_path):
    lines, trail = (spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet").limit(0) for t in ("log_lines", "trail_files"))
    assert nightly.refresh(spark, lines, trail, str(tmp_path / "lake")).collect() == []
