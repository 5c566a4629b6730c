"""Stored tables: each table is ``<root>/<name>.parquet`` (a file or a folder of parts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import AUDIT_SCHEMA, LOG_TYPES, stored_schema


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a stored Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(root, name))


def read_log_table(spark: SparkSession, root: str, log_type: str) -> DataFrame:
    """Scan a stored log table with its declared schema, so a missing column reads as NULL."""
    if log_type not in LOG_TYPES:
        raise ValueError(f"unknown log type {log_type!r}")
    return spark.read.schema(stored_schema(log_type)).parquet(table_path(root, log_type))


def read_audit_table(spark: SparkSession, root: str, name: str = "audit_events") -> DataFrame:
    """Scan the stored audit table, duplicates included."""
    return spark.read.schema(AUDIT_SCHEMA).parquet(table_path(root, name))
