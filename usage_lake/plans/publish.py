"""Publishing: curated datasets as tables with column metadata, SQL views, named reports."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import datasets as D
from ..operators.datasets import AGENT_HOURS_USAGE_SQL, CHAT_ACTIVITY_SQL, INDEX_USAGE_CURRENT_SQL, KB_SYNC_RECORDS_SQL
from ..operators import reports as R
from ..operators.reports import API_AUDIT_EVENTS_SQL
from ..operators.semantics import DATASET_COLUMNS, column_metadata
from ..schemas import LOG_TYPES
from ..sources.files import read_current, replace_table

# Which tables each curated dataset is built from.
DATASET_INPUTS = {
    "chat_activity": ("chat_logs", "feedback_logs"),
    "agent_hours": ("agent_hours_logs",),
    "index_usage": ("index_usage_logs",),
    "kb_sync": ("kb_file_sync_logs",),
}


def build_datasets(tables: Mapping[str, DataFrame], audit_source: str = "table") -> dict[str, DataFrame]:
    """Every curated dataset whose inputs are present; the audit one from the chosen source."""
    builders: dict[str, Callable[[], DataFrame]] = {
        "chat_activity": lambda: D.chat_activity(tables["chat_logs"], tables["feedback_logs"]),
        "agent_hours": lambda: D.agent_hours(tables["agent_hours_logs"]),
        "index_usage": lambda: D.index_usage(tables["index_usage_logs"]),
        "kb_sync": lambda: D.kb_sync(tables["kb_file_sync_logs"]),
    }
    out = {name: build() for name, build in builders.items() if all(t in tables for t in DATASET_INPUTS[name])}
    if audit_source == "table" and "audit_events" in tables:
        out["api_audit"] = D.api_audit(tables["audit_events"])
    elif audit_source == "envelopes" and "audit_envelopes" in tables:
        out["api_audit"] = D.api_audit_from_envelopes(tables["audit_envelopes"])
    elif audit_source not in ("table", "envelopes"):
        raise ValueError("audit_source must be 'table' or 'envelopes'")
    return out


def with_metadata(df: DataFrame, dataset: str) -> DataFrame:
    """Attach each column's display name, role and default aggregation as column metadata."""
    specs = {s.name: s for s in DATASET_COLUMNS[dataset]}
    return df.select(*[
        F.col(c).alias(c, metadata=column_metadata(specs[c])) if c in specs else F.col(c) for c in df.columns
    ])


def publish_datasets(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write the five curated datasets as Parquet tables under ``root``, replacing earlier versions.

    Returns one row per dataset with the number of rows written, read back from
    the written tables.
    """
    built = build_datasets(tables)
    counts = []
    for name, df in built.items():
        path = f"{root.rstrip('/')}/{name}"
        replace_table(spark, with_metadata(df, name), path)
        counts.append(read_current(spark, path).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("dataset"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def register_views(spark: SparkSession, tables: Mapping[str, DataFrame], audit_source: str = "table") -> DataFrame:
    """Open the log tables, the chosen audit table and every buildable dataset to plain SQL.

    The raw trail is never registered. Having no buildable dataset is an error.
    """
    audit_table = {"table": "audit_events", "envelopes": "audit_envelopes"}.get(audit_source)
    if audit_table is None:
        raise ValueError("audit_source must be 'table' or 'envelopes'")
    rows = []
    for name in [*LOG_TYPES, audit_table]:
        if name in tables:
            tables[name].createOrReplaceTempView(name)
            rows.append((name, "table"))
    built = build_datasets(tables, audit_source)
    if not built:
        raise ValueError("no curated dataset can be built from the tables given")
    for name, df in built.items():
        df.createOrReplaceTempView(name)
        rows.append((name, "dataset"))
    return spark.createDataFrame(rows, "view_name string, kind string")


def _health(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of the log tables and of the audit source in use: the stored table, else the envelopes."""
    audit = "audit_events" if "audit_events" in tables else "audit_envelopes"
    return R.log_table_health({n: tables[n] for n in (*LOG_TYPES, audit) if n in tables})


# The eleven named reports, each a function of the tables (and the audit dataset).
NAMED_REPORTS: dict[str, Callable[[Mapping[str, DataFrame], DataFrame], DataFrame]] = {
    "health": lambda t, a: _health(t),
    "adoption": lambda t, a: R.daily_adoption(t["chat_logs"]),
    "top_users": lambda t, a: R.top_chat_users(t["chat_logs"]),
    "chat_errors": lambda t, a: R.chat_error_breakdown(t["chat_logs"]),
    "feedback": lambda t, a: R.feedback_summary(t["feedback_logs"]),
    "hours_by_surface": lambda t, a: R.hours_by_surface(t["agent_hours_logs"]),
    "index_storage": lambda t, a: R.index_storage_by_source(t["index_usage_logs"]),
    "kb_failures": lambda t, a: R.kb_sync_failures(t["kb_file_sync_logs"]),
    "api_changes": lambda t, a: R.api_change_calls(a),
    "api_denied": lambda t, a: R.api_denied_calls(a),
    "api_reads": lambda t, a: R.api_read_calls(a),
}


# CSV that gives texts back as they were: spaces, quotes, line feeds and empty texts.
CSV_OPTIONS = {
    "header": True, "escape": '"', "multiLine": True, "quoteAll": False,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def save_result(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Keep a report's result in a results folder, in as many files as it has partitions."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    writer.format(fmt).save(path)


def run_named_report(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    name: str,
    results_root: str,
    audit_source: str = "table",
    fmt: str = "csv",
) -> DataFrame:
    """Run one named report and keep its result under ``<results_root>/<name>``.

    API events come from the stored audit table, or with ``audit_source="envelopes"`` from
    ``audit_envelopes``.
    """
    if name not in NAMED_REPORTS:
        raise KeyError(f"unknown report {name!r}; one of {sorted(NAMED_REPORTS)}")
    if audit_source == "envelopes":
        tables = {n: df for n, df in tables.items() if n != "audit_events"}
    audit = None
    if name.startswith("api_"):
        audit = (D.api_audit_from_envelopes(tables["audit_envelopes"]) if audit_source == "envelopes"
                 else D.api_audit(tables["audit_events"]))
    result = NAMED_REPORTS[name](tables, audit)
    path = f"{results_root.rstrip('/')}/{name}"
    save_result(result, path, fmt)
    reader = spark.read.schema(result.schema)
    return reader.options(**CSV_OPTIONS).csv(path) if fmt == "csv" else reader.format(fmt).load(path)


# --- the same results in DuckDB SQL over the stored tables, for tests --------

PUBLISH_CURATED_DATASETS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, CAST(count(*) AS BIGINT) AS rows FROM ({sql})"
    for name, sql in (("chat_activity", CHAT_ACTIVITY_SQL), ("agent_hours", AGENT_HOURS_USAGE_SQL),
                      ("index_usage", INDEX_USAGE_CURRENT_SQL), ("kb_sync", KB_SYNC_RECORDS_SQL),
                      ("api_audit", API_AUDIT_EVENTS_SQL))
)

REGISTER_SQL_VIEWS_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{name}', '{kind}')" for name, kind in [
        *[(t, "table") for t in LOG_TYPES], ("audit_events", "table"),
        ("chat_activity", "dataset"), ("agent_hours", "dataset"), ("index_usage", "dataset"),
        ("kb_sync", "dataset"), ("api_audit", "dataset")]
) + ") AS v(view_name, kind)"
