"""Distributed quantiles per group without gathering a group in one task.

Values are counted in logarithmic buckets (a DDSketch-style histogram): bucket
``i`` holds values in ``(g^(i-1), g^i]`` with ``g = (1 + a) / (1 - a)``, so any
value in a bucket is within relative error ``a`` of the bucket's representative
value. Bucket counts are small (logarithmic in the value range) and are built
with map-side partial aggregation.

* ``approx_quantiles`` returns the representative of the bucket holding the
  nearest-rank position: within relative error ``a`` of the exact value.
* ``exact_quantiles`` finds that bucket, counts its values in ``CELLS`` cells of equal
  width, and ranks only the distinct values of the cell that holds the position. So a
  bucket with most of the rows is spread over all tasks, and what one task ranks depends
  on the resolution of the values, not on the number of rows: for times in microseconds
  at most about 300,000 values where a delay is of the order of ten days.

The nearest-rank q-quantile of n values is the smallest value L such that at
least ``ceil(q * n)`` values are at or below L.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Cells into which the bucket that holds a quantile is cut.
CELLS = 1 << 16


def _bucket(v: Column, gamma: float) -> Column:
    """Signed log bucket: 0 for zero, +i for positive, -i for negative values."""
    mag = F.ceil(F.log(F.abs(v)) / F.lit(math.log(gamma)))
    # Shift so that positive and negative buckets never collide with zero.
    return (F.when(v > 0, mag + F.lit(1 << 20))
            .when(v < 0, -(mag + F.lit(1 << 20)))
            .otherwise(F.lit(0))).cast("long")


def _representative(b: Column, gamma: float) -> Column:
    i = F.abs(b) - F.lit(1 << 20)
    mag = F.lit(2.0) * F.pow(F.lit(gamma), i.cast("double")) / F.lit(gamma + 1.0)
    return F.when(b > 0, mag).when(b < 0, -mag).otherwise(F.lit(0.0))


def _join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on keys where NULL equals NULL, so a NULL group keeps its rows."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def _targets(hist: DataFrame, group: Sequence[str], quantiles: Sequence[float]) -> DataFrame:
    """Target ranks per group, counted from the small histogram rather than the values."""
    counts = hist.groupBy(*group).agg(F.sum("_c").alias("_n"))
    q = F.explode(F.array(*[F.lit(float(x)) for x in quantiles])).alias("_q")
    return counts.select(*group, "_n", q).withColumn(
        "_k", F.greatest(F.ceil(F.col("_q") * F.col("_n")), F.lit(1)).cast("long")
    )


def _locate(hist: DataFrame, targets: DataFrame, group: Sequence[str], key: str) -> DataFrame:
    """For each target rank, the histogram entry holding it and the rank within it."""
    w = Window.partitionBy(*group).orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("_hi", F.sum("_c").over(w)).withColumn("_lo", F.col("_hi") - F.col("_c"))
    joined = _join(cum, targets, list(group))
    return joined.where((F.col("_k") > F.col("_lo")) & (F.col("_k") <= F.col("_hi")))


def approx_quantiles(
    df: DataFrame, group: Sequence[str], value: str, quantiles: Sequence[float], rel_err: float = 0.005
) -> DataFrame:
    """Per group and quantile ``_q``: ``_value`` within ``rel_err`` of the nearest-rank quantile."""
    gamma = (1 + rel_err) / (1 - rel_err)
    vals = df.where(F.col(value).isNotNull())
    hist = vals.groupBy(*group, _bucket(F.col(value), gamma).alias("_b")).agg(F.count(F.lit(1)).alias("_c"))
    hit = _locate(hist, _targets(hist, group, quantiles), group, "_b")
    return hit.select(*group, "_q", _representative(F.col("_b"), gamma).alias("_value"))


def _narrow(vals: DataFrame, ranges: DataFrame, group: Sequence[str], cell: Column) -> DataFrame:
    """Cut the range ``_from`` to ``_to`` of every target into cells, and keep the cell that
    holds rank ``_k`` with the bounds of its values and the rank within it."""
    inside = _join(vals, ranges, group).where(F.col("_v").between(F.col("_from"), F.col("_to")))
    cells = inside.groupBy(*group, "_q", "_k", cell.alias("_cell")).agg(
        F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_from"), F.max("_v").alias("_to"))
    w = Window.partitionBy(*group, "_q").orderBy("_cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rank = F.col("_k") - (F.col("_hi") - F.col("_c"))
    return cells.withColumn("_hi", F.sum("_c").over(w)).where((F.col("_k") <= F.col("_hi")) & (rank > 0)).select(
        *group, "_q", rank.alias("_k"), "_from", "_to")


def exact_quantiles(
    df: DataFrame, group: Sequence[str], value: str, quantiles: Sequence[float], rel_err: float = 0.01
) -> DataFrame:
    """Per group and quantile ``_q``: the exact nearest-rank value ``_value``."""
    gamma = (1 + rel_err) / (1 - rel_err)
    vals = df.where(F.col(value).isNotNull()).select(*group, F.col(value).alias("_v"))
    hist = vals.groupBy(*group, _bucket(F.col("_v"), gamma).alias("_b")).agg(
        F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_from"), F.max("_v").alias("_to"))
    ranges = _locate(hist, _targets(hist, group, quantiles), group, "_b").select(
        *group, "_q", (F.col("_k") - F.col("_lo")).alias("_k"), "_from", "_to")
    share = (F.col("_v") - F.col("_from")) / F.nullif(F.col("_to") - F.col("_from"), F.lit(0))
    ranges = _narrow(vals, ranges, group, F.coalesce(F.floor(share * CELLS), F.lit(0)))
    # The cells of the last step are the distinct values themselves.
    return _narrow(vals, ranges, group, F.col("_v")).select(*group, "_q", F.col("_from").alias("_value"))


def pivot_quantiles(q: DataFrame, group: Sequence[str], names: dict[float, str]) -> DataFrame:
    """One row per group with one column per named quantile."""
    aggs = [F.max(F.when(F.col("_q") == F.lit(float(p)), F.col("_value"))).alias(n) for p, n in names.items()]
    return q.groupBy(*group).agg(*aggs)
