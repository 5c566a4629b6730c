"""Token ids of a corpus as ORC files in document order.

ORC packs the ids of a stripe with run-length and bit-packed integer encodings, keeps
the range of document ids of every stripe and row group, and here also Bloom filters
on them. Readers split files by stripe, and a filter on ``doc_id`` skips the stripes
and row groups that can't hold it.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_dir
from .tables import documents
from .tokens import default_tokenizer, encode_documents, id_arrays, share_tokenizer

SCHEMA = "doc_id long, part int, part_start long, n_tokens long, token_ids array<int>"
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode the texts of ``docs`` (``doc_id``, ``text``) and write them to ``path``.

    Documents are dealt out by ranges of ``doc_id`` and sorted, so the files in order of
    ``part`` hold them in ascending order; rows without an id come first, and rows with
    the same id stand in the order of their texts' hashes. ``end_id`` follows the ids of
    every document, also of one without text. ``part_start`` counts the ids before the
    document in its part. Each task holds one batch of texts at a time.
    """
    definition = share_tokenizer(docs.sparkSession, tokenizer)

    def encode(batches):
        part, start = TaskContext.get().partitionId(), 0
        for batch, ids in encode_documents(batches, definition, end_id):
            counts = [len(x) // 4 for x in ids]
            starts = []
            for n in counts:
                starts.append(start)
                start += n
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([part] * len(ids), pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(counts, pa.int64()), id_arrays(ids)],
                ["doc_id", "part", "part_start", "n_tokens", "token_ids"])

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(encode, SCHEMA).write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents with their ids; filters on ``doc_id`` prune stripes."""
    return spark.read.schema(SCHEMA).orc(path)


def token_index(files: DataFrame) -> DataFrame:
    """Where each stored document's ids begin in the whole corpus, how many there are
    and their checksum, all taken from the ids as read back."""

    def digest(batches):
        for batch in batches:
            ids = batch.column("token_ids")
            values = memoryview(ids.values.cast(pa.int32()).buffers()[1] or b"").cast("B")
            at = [4 * (x + ids.values.offset) for x in ids.offsets.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), batch.column("part_start"),
                 pa.array([(b - a) // 4 for a, b in zip(at, at[1:])], pa.int64()),
                 pa.array([zlib.crc32(values[a:b]) for a, b in zip(at, at[1:])], pa.int64())],
                ["doc_id", "part", "part_start", "n_tokens", "ids_crc32"])

    # One row for each file, so the running total over all of them stays small.
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = totals.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("before"))
    rows = files.mapInArrow(
        digest, "doc_id long, part int, part_start long, n_tokens long, ids_crc32 long")
    return rows.join(parts, "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32")


def tokenise_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the token files of ``documents`` and return what they hold, per document."""
    path = new_run_dir(spark, "token-files")
    write_token_files(documents(spark, root), path, default_tokenizer())
    return token_index(read_token_files(spark, path))
