"""Data-quality reports: freshness, duplicates, units, exposure and delivery lag."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import count_where, epoch_to_time, iso_time, safe_ratio
from ..schemas import SENSITIVE_FIELDS
from .datasets import EPOCH_SQL, iso_sql
from .quantiles import approx_quantiles, exact_quantiles, pivot_quantiles


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_freshness(
    logs: Mapping[str, DataFrame], audit: Mapping[str, DataFrame], as_of: datetime
) -> DataFrame:
    """Stored rows, newest event time and its age at ``as_of`` per table; empty tables report NULL times."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    parts = []
    for name, df in logs.items():
        parts.append(df.agg(F.count(F.lit(1)).alias("stored_rows"),
                            F.max(epoch_to_time("event_timestamp")).alias("last_event_time"))
                     .select(F.lit(name).alias("source_table"), "*"))
    for name, df in audit.items():
        parts.append(df.agg(F.count(F.lit(1)).alias("stored_rows"), F.max("event_time").alias("last_event_time"))
                     .select(F.lit(name).alias("source_table"), "*"))
    # Whole seconds of the exact difference, truncated toward zero.
    return _union(parts).withColumn(
        "age_seconds", F.timestamp_diff("SECOND", F.col("last_event_time"), F.lit(as_of))
    )


def write_amplification(audit: DataFrame) -> DataFrame:
    """Stored rows, distinct events and how many copies of each event are stored."""
    out = audit.agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.count_distinct("event_id").alias("distinct_events"),
        count_where(F.col("event_id").isNull()).alias("null_id_rows"),
    )
    return out.withColumn("amplification", safe_ratio(F.col("stored_rows"), F.col("distinct_events")))


def source_mix(records: DataFrame) -> DataFrame:
    """Events, reads and writes per service in the account-wide trail.

    The share divides by the total over the aggregated rows, one per service.
    """
    per = records.groupBy(F.col("eventSource").alias("event_source")).agg(
        F.count(F.lit(1)).alias("events"),
        count_where(F.lower(F.col("readOnly")) == F.lit("true")).alias("reads"),
    )
    total = F.sum("events").over(Window.partitionBy())
    return per.select(
        "event_source", "events", "reads", (F.col("events") - F.col("reads")).alias("writes"),
        (F.col("events") / total).alias("share"),
    ).orderBy(F.col("events").desc(), F.col("event_source").asc_nulls_last())


def duplicate_counts(df: DataFrame, name: str) -> DataFrame:
    """Stored rows and rows that differ in at least one column (NULL equals NULL).

    Rows are first counted by a 64-bit hash of all columns, which shuffles one long
    per row instead of the full row. Only rows whose hash occurs more than once
    (repeats, and the rare collision) are compared in full, so the result is exact
    while the wide texts of unique rows never cross the shuffle.
    """
    cols = df.columns
    # Each value is tagged with its NULL-ness so that (x, NULL) and (NULL, x) hash apart.
    h = F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in cols]).alias("_h")
    per_hash = df.select(h).groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
    shared = per_hash.where(F.col("_n") > 1).select("_h")
    candidates = df.select(h, *cols).join(shared, "_h", "left_semi")
    distinct_shared = candidates.groupBy("_h", *cols).agg(F.count(F.lit(1)).alias("_m")).agg(
        F.count(F.lit(1)).alias("distinct_shared"))
    totals = per_hash.agg(
        F.sum("_n").alias("stored_rows"),
        F.count_if(F.col("_n") == 1).alias("distinct_rows"),
    )
    # Two one-row results are added up through a union, not joined.
    both = totals.unionByName(distinct_shared.select(
        F.lit(0).cast("long").alias("stored_rows"), F.col("distinct_shared").alias("distinct_rows")))
    return both.agg(
        F.coalesce(F.sum("stored_rows"), F.lit(0)).cast("long").alias("stored_rows"),
        F.coalesce(F.sum("distinct_rows"), F.lit(0)).cast("long").alias("distinct_rows"),
    ).select(
        F.lit(name).alias("source_table"), "stored_rows", "distinct_rows",
        (F.col("stored_rows") - F.col("distinct_rows")).alias("repeated_rows"),
    )


def log_duplicate_report(logs: Mapping[str, DataFrame]) -> DataFrame:
    return _union([duplicate_counts(df, name) for name, df in logs.items()])


def sensitive_field_census(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Filled sensitive fields per log table; only counts and lengths leave the job."""
    parts = []
    for name, df in logs.items():
        fields = SENSITIVE_FIELDS.get(name, ())
        if not fields:
            continue
        aggs = [F.count(F.lit(1)).alias("rows")]
        for f in fields:
            filled = F.col(f).isNotNull() & (F.col(f) != F.lit(""))
            aggs += [count_where(filled).alias(f"{f}__filled"),
                     F.max(F.when(filled, F.char_length(f))).alias(f"{f}__max")]
        one = df.agg(*aggs)
        per_field = F.explode(F.array(*[
            F.struct(F.lit(f).alias("field"), F.col(f"{f}__filled").alias("filled_rows"),
                     F.col(f"{f}__max").cast("int").alias("max_chars")) for f in fields
        ])).alias("x")
        parts.append(one.select(F.lit(name).alias("source_table"), "rows", per_field)
                     .select("source_table", "x.field", "rows", "x.filled_rows", "x.max_chars"))
    return _union(parts)


def trail_lags(records: DataFrame) -> DataFrame:
    """Seconds from each readable event time to its file's arrival (may be negative)."""
    t = iso_time("eventTime")
    lag = (F.unix_micros("arrived_at") - F.unix_micros(t)).cast("double") / F.lit(1e6)
    return records.select("region", lag.alias("lag")).where(F.col("lag").isNotNull())


def _lag_report(lags: DataFrame, quantiles: DataFrame) -> DataFrame:
    totals = lags.groupBy("region").agg(
        F.count(F.lit(1)).alias("records"), F.max("lag").alias("max_seconds")
    )
    qs = pivot_quantiles(quantiles, ["region"], {0.5: "median_seconds", 0.95: "p95_seconds"})
    qs = qs.withColumnRenamed("region", "q_region")
    return totals.join(qs, totals["region"].eqNullSafe(qs["q_region"]), "left").select(
        "region", "records", "median_seconds", "p95_seconds", "max_seconds"
    )


def delivery_lag(records: DataFrame) -> DataFrame:
    """Exact nearest-rank median and p95 delivery lag per folder region, with the maximum."""
    lags = trail_lags(records)
    return _lag_report(lags, exact_quantiles(lags, ["region"], "lag", [0.5, 0.95]))


def delivery_lag_approx(records: DataFrame, rel_err: float = 0.005) -> DataFrame:
    """Median and p95 delivery lag within ``rel_err`` relative error, from a log-bucket sketch."""
    lags = trail_lags(records)
    return _lag_report(lags, approx_quantiles(lags, ["region"], "lag", [0.5, 0.95], rel_err))


# --- the same reports in DuckDB SQL over the stored tables, for tests --------

_LOGS = ("chat_logs", "feedback_logs", "agent_hours_logs", "agent_metadata_logs", "index_usage_logs",
         "kb_file_sync_logs", "dlp_logs")

TABLE_FRESHNESS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, CAST(count(*) AS BIGINT) AS stored_rows, max({EPOCH_SQL}) AS last_event_time, "
    f"CAST(trunc((epoch_us(TIMESTAMP '2026-11-01 00:00:00') - epoch_us(max({EPOCH_SQL}))) / 1e6) AS BIGINT) "
    f"AS age_seconds FROM {t}"
    for t in _LOGS
) + (" UNION ALL SELECT 'audit_events', CAST(count(*) AS BIGINT), make_timestamp(epoch_us(max(event_time))), "
     "CAST(trunc((epoch_us(TIMESTAMP '2026-11-01 00:00:00') - epoch_us(max(event_time))) / 1e6) AS BIGINT) "
     "FROM audit_events")

AUDIT_WRITE_AMPLIFICATION_SQL = """
SELECT CAST(count(*) AS BIGINT) AS stored_rows, CAST(count(DISTINCT event_id) AS BIGINT) AS distinct_events,
  CAST(count(*) FILTER (WHERE event_id IS NULL) AS BIGINT) AS null_id_rows,
  CASE WHEN count(DISTINCT event_id) <> 0 THEN count(*) / count(DISTINCT event_id) END AS amplification
FROM audit_events
"""

# Trail record occurrences with their file's folder columns.
TRAIL_RECORDS_SQL = """
SELECT file_key, region, year, month, day, arrived_at, r.*
FROM (SELECT file_key, region, year, month, day, arrived_at, unnest(records) AS r FROM trail_files)
"""

TRAIL_SOURCE_MIX_SQL = f"""
SELECT eventSource AS event_source, CAST(count(*) AS BIGINT) AS events,
  CAST(count(*) FILTER (WHERE lower(readOnly) = 'true') AS BIGINT) AS reads,
  CAST(count(*) - count(*) FILTER (WHERE lower(readOnly) = 'true') AS BIGINT) AS writes,
  count(*) / sum(count(*)) OVER () AS share
FROM ({TRAIL_RECORDS_SQL}) GROUP BY 1 ORDER BY events DESC, event_source ASC NULLS LAST
"""

LOG_DUPLICATE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS stored_rows, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows, "
    f"CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS repeated_rows"
    for t in _LOGS
)

EPOCH_UNIT_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE event_timestamp > 100000000000) AS BIGINT) AS millis_rows, "
    f"CAST(count(*) FILTER (WHERE event_timestamp <= 100000000000) AS BIGINT) AS seconds_rows, "
    f"CAST(count(*) FILTER (WHERE event_timestamp IS NULL) AS BIGINT) AS null_rows, "
    f"min({EPOCH_SQL}) AS first_time, max({EPOCH_SQL}) AS last_time FROM {t}"
    for t in _LOGS
)

SENSITIVE_FIELD_CENSUS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, '{f}' AS field, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE {f} IS NOT NULL AND {f} <> '') AS BIGINT) AS filled_rows, "
    f"CAST(max(CASE WHEN {f} <> '' THEN length({f}) END) AS INTEGER) AS max_chars FROM {t}"
    for t, fields in SENSITIVE_FIELDS.items() for f in fields
)

_LAGS_SQL = f"""
SELECT region, (epoch_us(arrived_at) - epoch_us({iso_sql('eventTime')})) / 1e6 AS lag
FROM ({TRAIL_RECORDS_SQL}) WHERE {iso_sql('eventTime')} IS NOT NULL
"""

TRAIL_DELIVERY_LAG_SQL = f"""
WITH l AS ({_LAGS_SQL}),
     r AS (SELECT region, lag, row_number() OVER (PARTITION BY region ORDER BY lag) AS k,
                  count(*) OVER (PARTITION BY region) AS n FROM l)
SELECT region, CAST(max(n) AS BIGINT) AS records,
  min(lag) FILTER (WHERE k >= ceil(0.5 * n)) AS median_seconds,
  min(lag) FILTER (WHERE k >= ceil(0.95 * n)) AS p95_seconds,
  max(lag) AS max_seconds
FROM r GROUP BY 1
"""
