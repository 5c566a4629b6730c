"""Finding benchmark passages in documents with a search for many patterns at once.

The search skips along a text: a table of word blocks tells how far the next window
can begin, buckets by the hash of a window's end name the few passages that may stand
there, and comparing the words decides.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .tables import documents
from .words import Alphabet, text_batches

WINDOW_WORDS = 13
#: Benchmark text that one pass over the documents searches for; more takes more passes.
BYTES_PER_PASS = 16 << 20

#: ASCII letters (A-Z lowered), digits and everything beyond ASCII make words.
ALPHABET = Alphabet(bytes(b for b in range(128) if not chr(b).isalnum()))


class PatternSearch:
    """Word sequences to look for, grouped by length.

    Each group of sequences of ``m`` words has shifts for blocks of two words (one, if
    m is 1): how far a window ending in the block may move on without missing a
    sequence. Only a block that ends a sequence has shift 0.
    """

    def __init__(self, patterns: dict[tuple[bytes, ...], list[str]]):
        self.groups = []
        by_length = defaultdict(list)
        for words in patterns:
            by_length[len(words)].append(words)
        for m, group in by_length.items():
            block = min(2, m)
            shifts: dict = {}
            buckets = defaultdict(list)
            for words in group:
                for end in range(block, m + 1):
                    key = words[end - block : end]
                    shifts[key] = min(shifts.get(key, m), m - end)
                buckets[hash(words[-block:])].append((words, patterns[words]))
            self.groups.append((m, block, shifts, dict(buckets)))

    def find(self, words: list[bytes]):
        """``(first word, end word, items)`` of each occurrence."""
        n = len(words)
        for m, block, shifts, buckets in self.groups:
            skip, end = m - block + 1, m
            while end <= n:
                tail = tuple(words[end - block : end])
                shift = shifts.get(tail, skip)
                if shift:
                    end += shift
                    continue
                for pattern, items in buckets[hash(tail)]:
                    if tuple(words[end - m : end]) == pattern:
                        yield end - m, end, items
                end += 1


def item_windows(items, size: int = WINDOW_WORDS) -> dict[tuple[bytes, ...], list[str]]:
    """Every window of ``size`` words of ``(item_id, text)`` rows, with its items; a
    shorter item is one window, and one without words has none."""
    found = defaultdict(set)
    for item, text in items:
        words = tuple(ALPHABET.split((text or "").encode()))
        for i in range(max(1, len(words) - size + 1) if words else 0):
            found[words[i : i + size]].add(str(item))
    return {w: sorted(i) for w, i in found.items()}


def _search_pass(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Add what one part of the benchmark finds to the columns ``spans`` and ``items``."""
    patterns = docs.sparkSession.sparkContext.broadcast(item_windows(items.toLocalIterator()))

    def search(batches):
        finder = PatternSearch(patterns.value)
        for batch, texts in text_batches(batches):
            counts, spans, names = [], [], []
            for text, old, known in zip(texts, batch.column("spans").to_pylist(), batch.column("items").to_pylist()):
                words = ALPHABET.split(text or b"")
                hits, found = [(s["first"], s["end"]) for s in old], set(known)
                for first, end, of in finder.find(words):
                    hits.append((first, end))
                    found.update(of)
                counts.append(len(words))
                spans.append(_merged(hits))
                names.append(sorted(found))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(counts, pa.int64()),
                 pa.array(spans, SPANS), pa.array(names, pa.list_(pa.string()))],
                [*kept, "n_words", "spans", "items"])

    kept = [c for c in docs.columns if c not in ("n_words", "spans", "items")]
    return docs.mapInArrow(search, docs.schema)


SPANS = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))


def _merged(hits: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for first, end in sorted(hits):
        if out and first <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"first": first, "end": end})
    return out


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where windows of 13 benchmark words occur in each document.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``.
    Returns for each document ``n_words``, ``spans`` (word positions covered by
    occurrences, merged) and ``items`` (ids of the items whose windows occur, as sorted
    strings). A row without text has no words; a benchmark item without an id counts
    as ``None``. A benchmark of any size is searched for in parts of a bounded size, each in a pass
    of the same job over the documents, so nothing is shuffled.
    """
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // BYTES_PER_PASS
    out = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        F.lit(0).cast("long").alias("n_words"), F.expr("cast(array() as array<struct<first: bigint, end: bigint>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"))
    for i in range(parts):
        out = _search_pass(out, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == i))
    return out.drop("text")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document its words, those inside benchmark passages, the items found (their number
    and a digest of their ids), and whether at least a twentieth of its words is benchmark text."""
    found = benchmark_overlap(docs, benchmark)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
    ).withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))


def find_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Contamination of every row of ``documents`` with ``benchmark``."""
    return contamination(documents(spark, root), read_table(spark, root, "benchmark"))
