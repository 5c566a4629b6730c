"""Audit ingest: shape trail records into the 13 audit columns and store them.

The hourly job re-reads an overlapping window and appends, so the stored table
holds repeats; readers remove them by event id (``datasets.dedupe_events``).
Runs are stateless and safe to repeat. The backfill covers whole past days, and
the merge leaves one row per event id and rewrites only the dates it touches.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import (
    actor,
    first_non_empty,
    iso_time,
    operation_kind,
    or_default,
    read_only_flag,
    utc_date,
)
from ..operators.datasets import dedupe_events, iso_sql
from ..operators.quality import TRAIL_RECORDS_SQL
from ..schemas import AUDIT_COLUMNS, AUDIT_SCHEMA, DEFAULT_REGION, DEFAULT_SERVICE
from ..session import new_run_dir
from ..sources.audit import audit_files, commit_merge, finished, read_audit, read_audit_files, write_audit
from ..sources.trail import filter_service, folder_date, folder_on_or_after, read_trail, trail_records


def _utc(t: datetime) -> datetime:
    return t.replace(tzinfo=timezone.utc) if t.tzinfo is None else t.astimezone(timezone.utc)


def shape_audit(records: DataFrame) -> DataFrame:
    """Flatten trail records to the 13 audit columns, with 'unknown' and 'None' defaults."""
    identity = F.col("userIdentity")
    return records.select(
        F.col("eventID").alias("event_id"),
        iso_time("eventTime").alias("event_time"),
        F.col("eventName").alias("event_name"),
        F.col("eventSource").alias("event_source"),
        actor(identity).alias("actor"),
        first_non_empty(identity["type"], default="unknown").alias("actor_type"),
        or_default("sourceIPAddress", "unknown").alias("source_ip"),
        or_default("userAgent", "unknown").alias("user_agent"),
        or_default("errorCode", "None").alias("error_code"),
        or_default("errorMessage", "None").alias("error_message"),
        read_only_flag("readOnly").alias("is_read_only"),
        operation_kind("eventName").alias("operation_kind"),
        F.col("eventRegion").alias("event_region"),
    )


def shape_audit_rows(files: DataFrame, event_source: str = DEFAULT_SERVICE, region: str = DEFAULT_REGION) -> DataFrame:
    """Shaped audit rows of one service in one folder region, one per record occurrence."""
    return shape_audit(filter_service(trail_records(files), event_source, region))


def check_schedule(lookback_hours: int, interval_hours: int) -> None:
    """A lookback must cover at least two intervals, so one missed run loses nothing."""
    if interval_hours <= 0 or lookback_hours < 2 * interval_hours:
        raise ValueError(
            f"lookback of {lookback_hours} h must be at least twice the interval of {interval_hours} h"
        )


def first_folder(as_of: datetime, lookback_hours: int) -> date:
    """Earliest folder a run opens: two days back, or further when the lookback needs it."""
    as_of = _utc(as_of)
    return min(as_of.date() - timedelta(days=2), (as_of - timedelta(hours=lookback_hours)).date())


def filter_lookback(rows: DataFrame, as_of: datetime, hours: int = 3) -> DataFrame:
    """Keep shaped rows with an event time at or after ``as_of - hours``; there is no
    upper bound, and NULL times are dropped."""
    return rows.where(F.col("event_time") >= F.lit(_utc(as_of) - timedelta(hours=hours)))


def filter_days(files: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Keep trail files whose folder is dated ``date(as_of) - days`` or later."""
    return files.where(folder_on_or_after(_utc(as_of).date() - timedelta(days=days)))


def hourly_rows(
    files: DataFrame,
    as_of: datetime,
    lookback_hours: int = 3,
    interval_hours: int = 1,
    event_source: str = DEFAULT_SERVICE,
    region: str = DEFAULT_REGION,
) -> DataFrame:
    """The rows one scheduled run appends: recent records of files that exist at ``as_of``."""
    check_schedule(lookback_hours, interval_hours)
    as_of = _utc(as_of)
    present = files.where((F.col("arrived_at") <= F.lit(as_of)) & folder_on_or_after(first_folder(as_of, lookback_hours)))
    return filter_lookback(shape_audit_rows(present, event_source, region), as_of, lookback_hours)


def materialise_audit(
    files: DataFrame,
    target: str,
    as_of: datetime,
    lookback_hours: int = 3,
    interval_hours: int = 1,
    event_source: str = DEFAULT_SERVICE,
    region: str = DEFAULT_REGION,
) -> DataFrame:
    """One stateless scheduled run: prune, filter, shape and append to the audit table.

    Returns the appended rows, read back from the run's own files. The schedule is
    validated before anything is read.
    """
    rows = hourly_rows(files, as_of, lookback_hours, interval_hours, event_source, region)
    return write_audit(rows, target, f"hourly-{_utc(as_of):%Y%m%dT%H%M}")


def check_days(days: int) -> None:
    if not isinstance(days, int) or isinstance(days, bool) or days <= 0:
        raise ValueError(f"days must be a positive integer, not {days!r}")


def backfill_rows(
    files: DataFrame,
    as_of: datetime,
    days: int = 30,
    event_source: str = DEFAULT_SERVICE,
    region: str = DEFAULT_REGION,
) -> DataFrame:
    """Rows of whole past days: folders from ``date(as_of) - days`` on, with no event-time filter."""
    check_days(days)
    as_of = _utc(as_of)
    present = filter_days(files.where(F.col("arrived_at") <= F.lit(as_of)), as_of, days)
    return shape_audit_rows(present, event_source, region)


def backfill_audit(
    files: DataFrame,
    target: str,
    as_of: datetime,
    days: int = 30,
    dry_run: bool = False,
    event_source: str = DEFAULT_SERVICE,
    region: str = DEFAULT_REGION,
) -> DataFrame:
    """Recover whole past days from the raw trail; a dry run returns the rows and writes nothing."""
    rows = backfill_rows(files, as_of, days, event_source, region)
    if dry_run:
        return rows
    return write_audit(rows, target, f"backfill-{_utc(as_of):%Y%m%dT%H%M}")


def materialise_from_trail(
    spark: SparkSession,
    trail_root: str,
    target: str,
    as_of: datetime,
    lookback_hours: int = 3,
    interval_hours: int = 1,
    event_source: str = DEFAULT_SERVICE,
    region: str = DEFAULT_REGION,
) -> DataFrame:
    """The scheduled run over raw trail folders: only the region's day folders the
    date bound allows are listed, and a file's arrival is its modification time."""
    check_schedule(lookback_hours, interval_hours)
    as_of = _utc(as_of)
    files = read_trail(spark, trail_root, region, first_folder(as_of, lookback_hours), as_of.date())
    return materialise_audit(files, target, as_of, lookback_hours, interval_hours, event_source, region)


def backfill_from_trail(
    spark: SparkSession,
    trail_root: str,
    target: str,
    as_of: datetime,
    days: int = 30,
    dry_run: bool = False,
    event_source: str = DEFAULT_SERVICE,
    region: str = DEFAULT_REGION,
) -> DataFrame:
    """The backfill over raw trail folders, listing the ``days + 1`` day folders only."""
    check_days(days)
    as_of = _utc(as_of)
    files = read_trail(spark, trail_root, region, as_of.date() - timedelta(days=days), as_of.date())
    return backfill_audit(files, target, as_of, days, dry_run, event_source, region)


def merge_audit(current: DataFrame, new_rows: DataFrame) -> DataFrame:
    """One row per event id over the stored rows and the new ones (earliest copy kept)."""
    both = current.select(*AUDIT_COLUMNS).unionByName(new_rows.select(*AUDIT_COLUMNS))
    return dedupe_events(both).select(*AUDIT_COLUMNS)


def upsert_audit(spark: SparkSession, new_rows: DataFrame, target: str) -> DataFrame:
    """Merge new rows, and all rows appended since the last merge, into the audit table ``target``.

    Afterwards each event id has one row. Only the event dates of these rows, and those
    where the table already holds one of their ids, are read in full and written again.
    The merge counts from one commit on; a run that stops earlier changes nothing, and
    rows appended while it runs stay for the next merge. Repeating it with the same rows
    leaves the table unchanged.
    """
    before = audit_files(spark, target)
    taken = finished(spark, before)
    appended = read_audit_files(spark, (f"{before.root}/{name}" for name in taken))
    day = F.coalesce(utc_date("event_time").cast("string"), F.lit("none"))

    if before.dates:
        # Stored once, as the dates to rewrite are looked up before the merge itself.
        folder = new_run_dir(spark, "incoming-audit-rows")
        merge_audit(appended, new_rows).write.parquet(folder)
        incoming = spark.read.schema(AUDIT_SCHEMA).parquet(folder)
        ids = incoming.select(F.col("event_id").alias("id"))
        held = read_audit_files(spark, (f"{before.root}/{path}" for path in before.dates.values())).join(
            ids, F.col("event_id").eqNullSafe(F.col("id")), "left_semi")
        # At most one row for each day comes to the driver.
        touched = {r.day for r in incoming.select(day.alias("day")).union(held.select(day.alias("day"))).distinct().collect()}
        merged = merge_audit(read_audit_files(spark, (f"{before.root}/{before.dates[d]}" for d in sorted(touched & before.dates.keys()))), incoming)
    else:
        touched, merged = set(), merge_audit(appended, new_rows)

    written = f"_merged/{uuid.uuid4().hex}"
    (merged.withColumn("event_date", day).hint("rebalance", "event_date").write.option("compression", "snappy")
     .partitionBy("event_date").parquet(f"{before.root}/{written}"))
    commit_merge(spark, before, taken, touched, written)
    return read_audit(spark, target)


def schedule_misses(
    files: DataFrame,
    first_run: datetime,
    last_run: datetime,
    lookback_hours: int = 3,
    event_source: str = DEFAULT_SERVICE,
    region: str = DEFAULT_REGION,
) -> DataFrame:
    """Record occurrences that no hourly run between ``first_run`` and ``last_run`` captures.

    A run at hour r captures an occurrence when its file has arrived by r, its
    event time is at or after r minus the lookback, and its folder is no older
    than date(r) minus 2 days. Every bound but the arrival one only gets harder
    as r grows, so the earliest run after arrival decides: each occurrence is
    tested once, in closed form, with no pairing of runs and records.
    Occurrences whose event id some other captured occurrence carries are not misses.
    """
    first_run, last_run = _utc(first_run), _utc(last_run)
    recs = filter_service(trail_records(files), event_source, region).select(
        F.col("eventID").alias("event_id"),
        iso_time("eventTime").alias("event_time"),
        "file_key", "arrived_at", folder_date().alias("folder_date"),
    ).where(F.col("event_time").isNotNull())
    hour = 3600 * 1_000_000
    arrived = F.unix_micros("arrived_at")
    first_after = F.timestamp_micros((arrived + F.lit(hour - 1)) - F.pmod(arrived + F.lit(hour - 1), F.lit(hour)))
    r0 = F.greatest(first_after, F.lit(first_run))
    captured = (
        (r0 <= F.lit(last_run))
        & (r0 <= F.col("event_time") + F.expr(f"INTERVAL {int(lookback_hours)} HOURS"))
        & (F.date_sub(utc_date(r0), 2) <= F.col("folder_date"))
    )
    tested = recs.withColumn("captured", F.coalesce(captured, F.lit(False)))
    caught_ids = tested.where(F.col("captured") & F.col("event_id").isNotNull()).select("event_id").distinct()
    missed = tested.where(~F.col("captured"))
    keyed = missed.where(F.col("event_id").isNotNull()).join(caught_ids, "event_id", "left_anti")
    unkeyed = missed.where(F.col("event_id").isNull())
    out = keyed.unionByName(unkeyed)
    return out.select(
        "event_id", "event_time", "file_key", "arrived_at",
        ((F.unix_micros("arrived_at") - F.unix_micros("event_time")).cast("double") / F.lit(1e6)).alias("delay_seconds"),
    )


# --- the same jobs' rows in DuckDB SQL over the stored tables, for tests -----

_SHAPED_SQL = f"""
SELECT eventID AS event_id, {iso_sql('eventTime')} AS event_time, eventName AS event_name,
  eventSource AS event_source,
  coalesce(nullif(userIdentity.sessionContext.sessionIssuer.userName, ''), nullif(userIdentity.userName, ''),
           nullif(userIdentity.type, ''), 'unknown') AS actor,
  coalesce(nullif(userIdentity.type, ''), 'unknown') AS actor_type,
  coalesce(nullif(sourceIPAddress, ''), 'unknown') AS source_ip,
  coalesce(nullif(userAgent, ''), 'unknown') AS user_agent,
  coalesce(nullif(errorCode, ''), 'None') AS error_code,
  coalesce(nullif(errorMessage, ''), 'None') AS error_message,
  CASE WHEN lower(readOnly) = 'true' THEN 'Yes' ELSE 'No' END AS is_read_only,
  CASE WHEN starts_with(eventName, 'Create') THEN 'Create' WHEN starts_with(eventName, 'Update') THEN 'Update'
       WHEN starts_with(eventName, 'Delete') THEN 'Delete'
       WHEN starts_with(eventName, 'Describe') OR starts_with(eventName, 'List') OR starts_with(eventName, 'Search')
         OR starts_with(eventName, 'Get') THEN 'Read' ELSE 'Other' END AS operation_kind,
  eventRegion AS event_region,
  make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER)) AS folder_date,
  arrived_at, file_key
FROM ({TRAIL_RECORDS_SQL}) WHERE eventSource = 'assist.cloud.example' AND region = 'north-1'
"""

_AUDIT_SELECT = ", ".join(AUDIT_COLUMNS)

SHAPE_AUDIT_ROWS_SQL = f"SELECT {_AUDIT_SELECT} FROM ({_SHAPED_SQL})"

MATERIALISE_AUDIT_HOURLY_SQL = f"""
SELECT {_AUDIT_SELECT} FROM ({_SHAPED_SQL})
WHERE arrived_at <= TIMESTAMPTZ '2026-10-20 12:00:00+00' AND folder_date >= DATE '2026-10-18'
  AND event_time >= TIMESTAMP '2026-10-20 09:00:00'
"""

BACKFILL_AUDIT_SQL = f"""
SELECT {_AUDIT_SELECT} FROM ({_SHAPED_SQL})
WHERE arrived_at <= TIMESTAMPTZ '2026-11-01 12:00:00+00' AND folder_date >= DATE '2026-10-02'
"""

UPSERT_AUDIT_EVENTS_SQL = f"""
SELECT {_AUDIT_SELECT} FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY {", ".join(c + " ASC NULLS LAST" for c in AUDIT_COLUMNS[1:])}) AS rn
  FROM (SELECT {", ".join("make_timestamp(epoch_us(event_time)) AS event_time" if c == "event_time" else c for c in AUDIT_COLUMNS)}
        FROM audit_events UNION ALL {SHAPE_AUDIT_ROWS_SQL})) WHERE rn = 1
"""

# Brute force over every hourly run of the replayed schedule.
SCHEDULE_MISS_REPORT_SQL = f"""
WITH o AS (SELECT row_number() OVER () AS occ, * FROM ({_SHAPED_SQL}) WHERE event_time IS NOT NULL),
     runs AS (SELECT unnest(generate_series(TIMESTAMP '2026-10-01 00:00:00', TIMESTAMP '2026-11-03 00:00:00',
                                            INTERVAL 1 HOUR)) AS r),
     cap AS (SELECT DISTINCT o.occ FROM o JOIN runs
             ON make_timestamp(epoch_us(o.arrived_at)) <= runs.r AND o.event_time >= runs.r - INTERVAL 3 HOUR
            AND o.folder_date >= CAST(runs.r AS DATE) - INTERVAL 2 DAY),
     caught AS (SELECT DISTINCT event_id FROM o WHERE occ IN (SELECT occ FROM cap) AND event_id IS NOT NULL)
SELECT event_id, event_time, file_key, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
  (epoch_us(arrived_at) - epoch_us(event_time)) / 1e6 AS delay_seconds
FROM o WHERE occ NOT IN (SELECT occ FROM cap)
  AND (event_id IS NULL OR event_id NOT IN (SELECT event_id FROM caught))
"""
