"""Reading documents and keeping intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_run_dir
from ..sources.tables import read_table


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The document id and text of every row of ``documents``."""
    return read_table(spark, root, "documents").select("doc_id", "text")


def stored(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder shared by the cluster and read it back.

    What follows no longer depends on the steps before it, so a lost executor
    costs only the tasks it ran, and several uses don't repeat the work.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


