"""Column-to-column rules shared by the datasets, reports and ingest jobs.

Every function here returns a native Spark expression, so it stays inside
whole-stage code generation and works the same on batch and streaming frames.
Time rules use integer arithmetic on epoch seconds, so they give UTC results
whatever the session time zone is.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# An epoch value strictly above this is milliseconds; anything else is seconds.
MILLIS_THRESHOLD = 10**11

# ISO-8601 instant with an explicit zone: date, 'T', time with optional fraction,
# then 'Z' or a +hh:mm / -hh:mm offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"

# Epoch seconds of 0001-01-01 and of the last second of 9999.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799

_READ_PREFIXES = ("Describe", "List", "Search", "Get")
_CHANGE_KINDS = ("Create", "Update", "Delete")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_seconds(col: Column | str) -> Column:
    """Epoch value in whole seconds: above 10^11 it is milliseconds, integer-divided by 1000."""
    c = _c(col)
    return F.when(c > F.lit(MILLIS_THRESHOLD), F.floor(c / F.lit(1000))).otherwise(c)


def epoch_to_time(col: Column | str) -> Column:
    """UTC timestamp in whole seconds from an epoch of either unit.

    NULL stays NULL, and so does a value outside the years 1 to 9999, such as an epoch
    in nanoseconds: one bad record must not fail the job that reads it.
    """
    seconds = epoch_seconds(col)
    return F.timestamp_seconds(F.when(seconds.between(F.lit(FIRST_SECOND), F.lit(LAST_SECOND)), seconds))


def epoch_in_window(col: Column | str, start: datetime, end: datetime) -> Column:
    """Exactly ``start <= epoch_to_time(col) < end``, written as plain range tests on
    the raw epoch so that Parquet scans can skip row groups.

    For a window of ordinary dates, its seconds lie below 10^11 and its
    milliseconds above, so the two unit ranges never overlap.
    """
    c = _c(col)
    start, end = (t if t.tzinfo else t.replace(tzinfo=timezone.utc) for t in (start, end))
    lo, hi = int(start.timestamp()), int(end.timestamp())
    if not lo * 1000 > MILLIS_THRESHOLD >= hi:
        return (epoch_to_time(c) >= F.lit(start)) & (epoch_to_time(c) < F.lit(end))
    return ((c >= F.lit(lo)) & (c < F.lit(hi))) | ((c >= F.lit(lo * 1000)) & (c < F.lit(hi * 1000)))


def is_millis(col: Column | str) -> Column:
    return _c(col) > F.lit(MILLIS_THRESHOLD)


def _floor_to(seconds: Column, width: int) -> Column:
    return seconds - F.pmod(seconds, F.lit(width))


def utc_day_start(ts: Column | str) -> Column:
    """Start of the UTC day of a timestamp, as a timestamp."""
    return F.timestamp_seconds(_floor_to(F.unix_seconds(_c(ts)), 86400))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour of a timestamp."""
    return F.timestamp_seconds(_floor_to(F.unix_seconds(_c(ts)), 3600))


def utc_week_start(ts: Column | str) -> Column:
    """Monday 00:00 UTC of the timestamp's week."""
    seconds = F.unix_seconds(_c(ts))
    return F.timestamp_seconds(seconds - F.pmod(seconds - F.lit(4 * 86400), F.lit(7 * 86400)))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    s = F.unix_seconds(_c(ts))
    return F.date_from_unix_date((_floor_to(s, 86400) / F.lit(86400)).cast("int"))


def user_name(arn: Column | str) -> Column:
    """Last '/' segment of an ARN; the whole ARN if that is empty; 'unknown' if NULL."""
    c = _c(arn)
    return F.coalesce(F.nullif(F.substring_index(c, "/", -1), F.lit("")), c, F.lit("unknown"))


def last_segment(arn: Column | str) -> Column:
    """Text after the last '/', with no fallback: empty for a trailing '/', NULL for NULL."""
    return F.substring_index(_c(arn), "/", -1)


def or_default(col: Column | str, label: str) -> Column:
    """The value, or a label when it is NULL or empty."""
    return F.coalesce(F.nullif(_c(col), F.lit("")), F.lit(label))


def first_non_empty(*cols: Column | str, default: str) -> Column:
    return F.coalesce(*[F.nullif(_c(c), F.lit("")) for c in cols], F.lit(default))


def actor(identity: Column | str) -> Column:
    """First non-empty of the session issuer's user name, the user name and the identity type."""
    i = _c(identity)
    return first_non_empty(
        i["sessionContext"]["sessionIssuer"]["userName"], i["userName"], i["type"], default="unknown"
    )


def operation_kind(name: Column | str) -> Column:
    """Case-sensitive prefix class of an API operation name."""
    c = _c(name)
    expr = None
    for kind in _CHANGE_KINDS:
        expr = (F.when(c.startswith(kind), F.lit(kind)) if expr is None
                else expr.when(c.startswith(kind), F.lit(kind)))
    for prefix in _READ_PREFIXES:
        expr = expr.when(c.startswith(prefix), F.lit("Read"))
    return expr.otherwise(F.lit("Other"))


def is_read_name(name: Column | str) -> Column:
    """True when an operation name starts with a read prefix (NULL for a NULL name)."""
    c = _c(name)
    out = None
    for prefix in _READ_PREFIXES:
        out = c.startswith(prefix) if out is None else out | c.startswith(prefix)
    return out


def read_only_flag(col: Column | str) -> Column:
    """'Yes' when the value, as lower-case text, is 'true'; else 'No', NULL included."""
    return F.when(F.lower(_c(col).cast("string")) == F.lit("true"), F.lit("Yes")).otherwise(F.lit("No"))


def iso_time(col: Column | str) -> Column:
    """Parse an ISO-8601 instant with an explicit zone; anything else gives NULL."""
    c = _c(col)
    return F.when(c.rlike(ISO_INSTANT), c.try_cast("timestamp"))


def has_items(json_text: Column | str) -> Column:
    """'No' for NULL, empty text or exactly '[]'; else 'Yes'."""
    c = _c(json_text)
    return F.when(c.isNull() | c.isin("", "[]"), F.lit("No")).otherwise(F.lit("Yes"))


def flow_label(col: Column | str) -> Column:
    """NULL or '-' becomes 'Not a flow'; anything else, empty text included, is kept."""
    c = _c(col)
    return F.when(c.isNull() | (c == F.lit("-")), F.lit("Not a flow")).otherwise(c)


def indicator(cond: Column, value: int = 1) -> Column:
    """The value where the condition holds; zero where it is false or NULL."""
    return F.when(cond, F.lit(value)).otherwise(F.lit(0)).cast("long")


def megabytes(byte_count: Column | str, digits: int) -> Column:
    """Bytes over 1,048,576 as a double, rounded half away from zero."""
    return F.round(_c(byte_count).cast("double") / F.lit(1048576.0), digits)


def json_field(json_text: Column | str, path: str) -> Column:
    """Value at a JSONPath inside a JSON-text column, as text."""
    return F.get_json_object(_c(json_text), path)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when the denominator is zero or NULL."""
    return F.when(den != F.lit(0), num.cast("double") / den.cast("double"))


def count_where(cond: Column) -> Column:
    """Rows where the condition holds, as a bigint (zero when none do)."""
    return F.count_if(cond).cast("long")
