"""From raw documents to training sequences: one pass of filtering, deduplication,
decontamination and packing.

Each stage takes the session, the documents left by the one before and the folder of
tables. Its result is written before the next stage starts, so a lost executor never
costs more than the stage it ran.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usage_lake.llm.decontaminate import contamination
from usage_lake.llm.near_duplicates import near_duplicates
from usage_lake.llm.packing import pack_corpus
from usage_lake.llm.quality_rules import apply_rules
from usage_lake.llm.repeated_passages import remove_repeated_passages
from usage_lake.llm.tables import stored
from usage_lake.llm.tokens import default_tokenizer
from usage_lake.sources.tables import read_table


def _keep(docs: DataFrame, verdicts: DataFrame, kept: str) -> DataFrame:
    """The documents whose verdict is ``kept``; their columns stay as they are."""
    chosen = verdicts.where(kept).select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality rules reject."""
    return _keep(docs, apply_rules(docs, read_table(spark, sf_dir, "labels")), "kept")


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that earlier documents hold; a document with nothing else goes."""
    return remove_repeated_passages(docs).where("n_cut = 0 or n_cut < n_words").select(*docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _keep(docs, near_duplicates(docs), "kept")


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark text."""
    return _keep(docs, contamination(docs, read_table(spark, sf_dir, "benchmark")), "not contaminated")


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_corpus(docs, default_tokenizer())


STAGES = [
    ("quality rules", quality),
    ("repeated passages", repeated_passages),
    ("near copies", near_copies),
    ("benchmark passages", benchmark_passages),
    ("sequences", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
