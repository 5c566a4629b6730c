"""A folder of stored tables, opened lazily by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import LOG_TYPES
from ..session import use_utc
from ..sources.tables import read_audit_table, read_log_table, read_table


class Tables:
    """The stored tables under one root folder.

    Log tables and the audit table are scanned with their declared schemas;
    every other table with the schema stored in its files.
    """

    def __init__(self, spark: SparkSession, root: str):
        use_utc(spark)
        self.spark = spark
        self.root = root

    def __getitem__(self, name: str) -> DataFrame:
        if name in LOG_TYPES:
            return read_log_table(self.spark, self.root, name)
        if name == "audit_events":
            return read_audit_table(self.spark, self.root, name)
        return read_table(self.spark, self.root, name)

    def logs(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in LOG_TYPES}
