"""Top-1-per-key selection, the only window pattern the datasets need.

``row_number() == 1`` over a key lets Spark plan a partial WindowGroupLimit
before the shuffle, so a key holding a large share of the rows reaches the
final sort as at most one row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under a total order; NULL keys form one group."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_per_key(df: DataFrame, key: str, order_by: str, tie_break: Sequence[str] = ()) -> DataFrame:
    """Newest row per key by the raw ``order_by`` value (NULL last); ties go to the
    smallest ``tie_break`` values, ascending, NULLs last."""
    order = [F.col(order_by).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]
    return top_per_key(df, [key], order)


def earliest_per_key(df: DataFrame, key: str, order_by: str, tie_break: Sequence[str] = ()) -> DataFrame:
    """Earliest row per key (NULL times last), ties to the smallest ``tie_break`` values."""
    order = [F.col(order_by).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]
    return top_per_key(df, [key], order)
