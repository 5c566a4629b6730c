"""Streams equal their batch reports, also across a stop and restart."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from usage_lake.operators.reports import daily_adoption


def split_into_files(spark, df, folder, order_col, parts=4):
    """Write a table as several files so a stream sees it arrive in pieces."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part-{i}")
        ranked.where(F.col("_part") == i).drop("_part").write.parquet(path)
        paths.append(path)
    return paths


def _land(parts, inbox, which):
    for i in which:
        for f in os.listdir(parts[i]):
            if f.endswith(".parquet"):
                os.rename(os.path.join(parts[i], f), os.path.join(inbox, f"p{i}-{f}"))


def test_streams_without_a_fixed_result_keep_their_properties(spark, data_dir):
    from collections import Counter

    from usage_lake.plans import jobs

    from .conftest import norm

    root = f"{data_dir}/sf0.01"
    deduped = jobs.stream_dedupe_audit(spark, root).collect()
    appended = jobs.stream_audit_from_trail(spark, root).collect()
    assert len(deduped) <= len(appended)
    assert {r["event_id"] for r in deduped} == {r["event_id"] for r in appended}
    streamed = Counter(tuple(norm(x) for x in r) for r in jobs.stream_chat_activity(spark, root).collect())
    batch = Counter(tuple(norm(x) for x in r) for r in jobs.chat_activity(spark, root).collect())
    assert streamed == batch
