"""Dealing a corpus into shards in random order, with DataFrame functions alone.

The first pass scatters the rows over buckets of a size that fits into memory and
counts them; the second shuffles each bucket and writes it to its place in the shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_dir
from .tables import documents, stored

#: Text that a bucket holds, on average.
BUCKET_BYTES = 32 << 20


def shard_of(key: Column, shards: int) -> Column:
    """The shard whose hash with the key is highest. A further shard only takes keys, each
    from the shard that held it."""
    marks = [F.struct(F.xxhash64(key, F.lit(i)).alias("mark"), F.lit(i).alias("shard")) for i in range(shards)]
    return F.array_max(F.array(*marks))["shard"]


def write_shards(docs: DataFrame, path: str, shards: int = 8, seed: int = 17) -> None:
    """Write ``docs`` (``doc_id``, ``text``) to ``path`` in folders ``shard=0`` and on.

    ``doc_id`` and the number of shards decide the shard (rows without an id share one);
    ``grown_shard`` is the shard with one more. ``slot`` counts the rows of a shard from
    0 in their shuffled order, in which the files hold them. Equal texts scatter like
    others; only rows with equal id and text share a bucket.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    total = rows.agg(F.sum(size)).first()[0] or 0
    buckets = 1 + total // (shards * BUCKET_BYTES)
    scattered = rows.withColumn("shard", shard_of(F.col("doc_id"), shards)).withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(buckets)))

    key = ["shard", "bucket"]
    counts = scattered.groupBy(*key).agg(F.count("*").cast("int").alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # shuffle() is a Fisher-Yates shuffle. Its outcome is stored, so a task that runs again
    # places its rows as before.
    places = stored(counts.select(
        *key, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
        F.shuffle(F.sequence(F.lit(0), F.col("n") - 1), seed).alias("order")), "shuffled-buckets")

    number = F.row_number().over(Window.partitionBy(*key).orderBy("doc_id", F.xxhash64("text")))
    placed = (scattered.withColumn("number", number).join(places, key)
              .withColumn("slot", F.col("before") + F.element_at("order", F.col("number")))
              .withColumn("grown_shard", shard_of(F.col("doc_id"), shards + 1)))
    (placed.select("doc_id", "text", "slot", "grown_shard", "shard").sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard").option("compression", "zstd").parquet(path))


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all shards, with their ``shard`` and ``slot``."""
    return spark.read.schema("doc_id long, text string, slot long, grown_shard int, shard int").parquet(path)


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all of ``documents`` to eight shards and list what the files hold."""
    path = new_run_dir(spark, "shards")
    write_shards(documents(spark, root), path)
    text = F.coalesce("text", F.lit(""))
    return read_shards(spark, path).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        "shard", "slot", "grown_shard")
