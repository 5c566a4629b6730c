"""The nightly refresh: log tables, audit table and curated datasets, rebuilt from raw input.

Everything is written to a new version of the target folder and committed together, so
readers see all tables of one night or all of the night before, also if a run fails:

    logs/           the seven log tables as JSON lines, and the lines set aside
    audit_events/   shaped API events, repeats included
    datasets/       the five curated datasets as Parquet
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import utc_day_start
from ..operators.datasets import AGENT_HOURS_USAGE_SQL, CHAT_ACTIVITY_SQL, INDEX_USAGE_CURRENT_SQL, KB_SYNC_RECORDS_SQL
from ..operators.reports import API_AUDIT_EVENTS_SQL
from ..schemas import LOG_TYPES
from ..sources.audit import read_audit, write_audit
from ..sources.files import commit_version, current_path, new_version
from ..sources.logs import read_lines_sql, read_logs
from .delivery import ensure_type_folders, route_lines, write_routed
from .ingest import SHAPE_AUDIT_ROWS_SQL, shape_audit_rows
from .publish import build_datasets, with_metadata

#: The measure of each dataset that the control totals add up.
CONTROL_MEASURES = {
    "chat_activity": "failed", "agent_hours": "usage_hours", "index_usage": "megabytes_consumed",
    "kb_sync": "documents_unavailable", "api_audit": "failed_calls",
}


def refresh(spark: SparkSession, lines: DataFrame, trail_files: DataFrame, target: str) -> DataFrame:
    """Rebuild all tables below ``target`` from raw log lines and trail files in one commit,
    and return their control totals. The raw lines are parsed once for all types."""
    version = new_version(spark, target)
    write_routed(route_lines(lines), f"{version}/logs", "nightly")
    ensure_type_folders(spark, f"{version}/logs", LOG_TYPES)
    write_audit(shape_audit_rows(trail_files), f"{version}/audit_events", "nightly")
    tables = {t: read_logs(spark, f"{version}/logs", t) for t in LOG_TYPES}
    tables["audit_events"] = read_audit(spark, f"{version}/audit_events")
    for name, df in build_datasets(tables).items():
        with_metadata(df, name).write.option("compression", "snappy").parquet(f"{version}/datasets/{name}")
    commit_version(spark, version)
    return control_totals(read_datasets(spark, target))


def read_datasets(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The curated datasets of the last committed refresh, all from the same one."""
    path = current_path(spark, target)
    return {name: spark.read.parquet(f"{path}/datasets/{name}") for name in CONTROL_MEASURES}


def control_totals(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and total of the main measure for each dataset and UTC day; rows without a time
    form a day of their own."""
    return reduce(DataFrame.union, [
        datasets[name].groupBy(utc_day_start("event_time").alias("day"))
        .agg(F.count("*").alias("records"), F.coalesce(F.sum(measure).cast("double"), F.lit(0.0)).alias("amount"))
        .select(F.lit(name).alias("dataset"), "day", "records", "amount")
        for name, measure in CONTROL_MEASURES.items()])


# --- the same totals in DuckDB SQL over the raw input, for tests --------------

NIGHTLY_REFRESH_SQL = (
    "WITH " + ", ".join(f"{t} AS ({read_lines_sql(t)})" for t in LOG_TYPES)
    + f", audit_events AS ({SHAPE_AUDIT_ROWS_SQL}) "
    + " UNION ALL ".join(
        f"SELECT '{name}' AS dataset, date_trunc('day', event_time) AS day, CAST(count(*) AS BIGINT) AS records, "
        f"CAST(coalesce(sum({measure}), 0) AS DOUBLE) AS amount FROM ({sql}) GROUP BY 2"
        for (name, measure), sql in zip(CONTROL_MEASURES.items(), (
            CHAT_ACTIVITY_SQL, AGENT_HOURS_USAGE_SQL, INDEX_USAGE_CURRENT_SQL, KB_SYNC_RECORDS_SQL, API_AUDIT_EVENTS_SQL)))
)
