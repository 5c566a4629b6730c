"""The raw account-wide API trail.

Trail files sit in ``<root>/<region>/<yyyy>/<mm>/<dd>/`` folders, each one JSON
document holding a ``Records`` array. The stored form, one row per file with
its folder columns and its records, is what the jobs below read; ``read_trail``
turns raw files into that form while opening only the folders asked for.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import DEFAULT_REGION, DEFAULT_SERVICE, TRAIL_FILE
from .files import file_system

# Stored form of a trail file: its key, folder columns, arrival time and records.
STORED_TRAIL_FILE = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("file_key", "region", "year", "month", "day")]
    + [T.StructField("arrived_at", T.TimestampType()), T.StructField("records", TRAIL_FILE["Records"].dataType)]
)


def folder_dates(first: date, last: date) -> list[date]:
    n = (last - first).days
    return [first + timedelta(days=i) for i in range(n + 1)]


def read_trail(spark: SparkSession, root: str, region: str, first_day: date, last_day: date) -> DataFrame:
    """Stored form of the raw trail files of one region, opening only the day folders asked for.

    The brace glob names each folder, so the listing never touches other days;
    members of the glob that do not exist are skipped.
    """
    days = ",".join(d.strftime("%Y/%m/%d") for d in folder_dates(first_day, last_day))
    pattern = f"{root.rstrip('/')}/{region}/{{{days}}}/*"
    if not _matches(spark, pattern):
        return spark.createDataFrame([], STORED_TRAIL_FILE)
    raw = (
        spark.read.schema(TRAIL_FILE)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .json(pattern)
        .select("Records", F.col("_metadata.file_path").alias("path"),
                F.col("_metadata.file_modification_time").alias("arrived_at"))
    )
    parts = F.split(F.col("path"), "/")
    n = F.size(parts)
    return raw.select(
        F.element_at(parts, -1).alias("file_key"),
        F.element_at(parts, n - 4).alias("region"),
        F.element_at(parts, n - 3).alias("year"),
        F.element_at(parts, n - 2).alias("month"),
        F.element_at(parts, n - 1).alias("day"),
        "arrived_at",
        F.col("Records").alias("records"),
    )


def _matches(spark: SparkSession, pattern: str) -> bool:
    fs, path, _ = file_system(spark, pattern)
    found = fs.globStatus(path)
    return found is not None and len(found) > 0


def trail_records(files: DataFrame, fields: tuple[str, ...] = ()) -> DataFrame:
    """One row per record occurrence, with the file's key, folder columns and arrival time.

    With ``fields``, rows hold only these of the record, and the scan reads no others.
    """
    records = F.arrays_zip(*(F.col("records")[f].alias(f) for f in fields)) if fields else F.col("records")
    return files.select(
        "file_key", "region", "year", "month", "day", "arrived_at",
        F.posexplode(records).alias("record_pos", "r"),
    ).select("file_key", "region", "year", "month", "day", "arrived_at", "record_pos", "r.*")


def folder_date(files: DataFrame | None = None) -> Column:
    """The folder date of a trail file as a date."""
    return F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))


def folder_on_or_after(first: date) -> Column:
    """Folder date >= ``first``, as comparisons on the zero-padded folder texts.

    Plain comparisons on stored columns reach the Parquet scan as pushed filters,
    so row groups of older folders are skipped.
    """
    y, m, d = first.strftime("%Y"), first.strftime("%m"), first.strftime("%d")
    year, month, day = F.col("year"), F.col("month"), F.col("day")
    return (year > F.lit(y)) | ((year == F.lit(y)) & (month > F.lit(m))) | (
        (year == F.lit(y)) & (month == F.lit(m)) & (day >= F.lit(d))
    )


def filter_service(records: DataFrame, event_source: str = DEFAULT_SERVICE, region: str = DEFAULT_REGION) -> DataFrame:
    """Keep one service's records in files of one folder region (not the record's own region)."""
    return records.where((F.col("eventSource") == F.lit(event_source)) & (F.col("region") == F.lit(region)))
