"""Removing passages that stand in more than one place of a corpus.

A paragraph is often one physical line, so a line here is ``LINE_WORDS`` words, begun at
every word, and a passage is any run of ``PASSAGE_WORDS`` words. Winnowing picks the
smallest line hash of each run as its fingerprint. Neighbouring runs mostly share one, and
form a block around it: the fingerprint, extended both ways as far as its runs reach.

1. Fingerprints are joined by their hash. Those that stand in one place only are done.
2. Blocks that are equal as a whole are settled by one row each: all but the first are cut.
3. Only where a fingerprint has different surroundings, the first copy of each different
   block is extended word by word, to find how much of it stands elsewhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table
from .tables import stored
from .words import AS_WRITTEN, hash_runs, hash_words, mix, text_batches

#: Words of a line, lines of a run, and so the words of the shortest passage.
LINE_WORDS, WINDOW_LINES = 26, 25
PASSAGE_WORDS = LINE_WORDS + WINDOW_LINES - 1


def _lines_of(texts: list[bytes | None]):
    """The index and the line hashes of each text that is long enough for a passage."""
    hashes, _, _, first = hash_words(texts, AS_WRITTEN)
    lines = hash_runs(hashes, LINE_WORDS)
    for i, (a, b) in enumerate(zip(first, first[1:])):
        if b - a >= PASSAGE_WORDS:
            yield i, lines[a : b - LINE_WORDS + 1]


def _hash_of_runs(lines: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Hashes of the runs that begin at ``start``; a run's first and last line hold all its words."""
    return mix(lines[start] * np.uint64(3) + lines[start + WINDOW_LINES - 1])


def _places(batch: pa.RecordBatch, found: list[tuple], **columns: type) -> pa.RecordBatch:
    """One row for each place found: the document's keys, then ``columns``. An entry of
    ``found`` is the index of a text and an array for each column."""
    row = np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)
    values = [np.concatenate([np.zeros(0, kind), *(f[k] for f in found)]).astype(kind) for k, kind in enumerate(columns.values(), 1)]
    return pa.RecordBatch.from_arrays(
        [batch.column("doc").take(pa.array(row)), batch.column("version").take(pa.array(row)), *map(pa.array, values)],
        ["doc", "version", *columns])


def _blocks(batches):
    """Each fingerprint with the hash of its block, the block's first run and number of runs."""
    for batch, texts in text_batches(batches):
        found = []
        for i, lines in _lines_of(texts):
            windows = np.lib.stride_tricks.sliding_window_view(lines, WINDOW_LINES)
            at, start, runs = np.unique(windows.argmin(axis=1) + np.arange(len(windows)), return_index=True, return_counts=True)
            # The first and the last run hold all words of a block.
            ends = _hash_of_runs(lines, start) * np.uint64(3) + _hash_of_runs(lines, start + runs - 1)
            block = mix(ends + ((at - start) * WINDOW_LINES + runs).astype(np.uint64))
            found.append((i, lines[at].view(np.int64), block.view(np.int64), start, runs))
        yield _places(batch, found, line=np.int64, block=np.int64, start=np.int32, runs=np.int32)


def _runs(batches):
    """Every run of the blocks ``open``."""
    for batch, texts in text_batches(batches):
        blocks, found = batch.column("open"), []
        for i, lines in _lines_of(texts):
            first, runs = (blocks[i].values.field(k).to_numpy() for k in ("start", "runs"))
            start = np.repeat(first - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
            found.append((i, _hash_of_runs(lines, start).view(np.int64), start))
        yield _places(batch, found, run=np.int64, start=np.int32)


def _stands_earlier() -> Column:
    """Whether a place comes after its ``source`` and doesn't overlap it."""
    return ((F.col("doc") != F.col("source.doc")) | (F.col("version") != F.col("source.version"))
            | (F.col("start") >= F.col("source.start") + PASSAGE_WORDS))


def _first_places(places: DataFrame, key: str) -> DataFrame:
    """The first place of each ``key`` that has several."""
    return places.groupBy(key).agg(F.count("*").alias("n"), F.min(F.struct("doc", "version", "start")).alias("source")).where("n > 1").drop("n")


def repeated_runs(bodies: DataFrame) -> DataFrame:
    """Where runs begin that stand earlier in the corpus: ``doc``, ``version``, ``start`` and
    the number of such ``runs`` from there on. ``bodies`` has ``doc``, ``version`` and ``text``."""
    # Each table is stored, so that the joins are stages of their own, in which a line,
    # block or run that very many documents hold is split over tasks.
    blocks = stored(bodies.mapInArrow(_blocks, "doc long, version long, line long, block long, start int, runs int"), "blocks")
    lines = stored(
        blocks.groupBy("line").agg(F.count("*").alias("n"), (F.min("block") != F.max("block")).alias("differ"))
        .where("n > 1").drop("n"), "lines")
    shared = stored(blocks.join(lines, "line").drop("line"), "shared-blocks")
    judged = stored(
        shared.join(stored(_first_places(shared, "block"), "first-blocks"), "block", "left")
        .select("doc", "version", "start", "runs", "differ", F.coalesce(_stands_earlier(), F.lit(False)).alias("earlier"))
        .where("earlier or differ"), "judged-blocks")

    extend = judged.where("not earlier").groupBy("doc", "version").agg(F.collect_set(F.struct("start", "runs")).alias("open"))
    runs = stored(bodies.join(extend, ["doc", "version"]).mapInArrow(_runs, "doc long, version long, run long, start int"), "runs")
    later = runs.join(stored(_first_places(runs, "run"), "first-runs"), "run").where(_stands_earlier())
    return judged.where("earlier").select("doc", "version", "start", "runs").unionByName(
        later.select("doc", "version", "start", F.lit(1).alias("runs")))


def cut_passages(text: bytes, repeated: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """Cut runs of ``PASSAGE_WORDS`` words, given as the word where the first begins and
    the number of runs from there on: the text left, its words before, words cut."""
    if not repeated:
        return text, len(text.split()), 0
    _, starts, _, _ = hash_words([text], AS_WRITTEN)
    spans: list[list[int]] = []
    for start, runs in sorted(repeated):
        end = start + runs - 1 + PASSAGE_WORDS
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    left, at, cut = [], 0, 0
    for start, end in spans:
        left.append(text[at : starts[start]])
        at = starts[end] if end < len(starts) else len(text)
        cut += end - start
    return b"".join([*left, text[at:]]), len(starts), cut


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with later copies of passages cut from ``text``, and ``n_words`` and ``n_cut``.

    The first place of a passage, by ``doc_id`` and position, keeps it; every later one,
    in the same or another document, loses it. ``docs`` needs ``doc_id`` and ``text`` and
    keeps its other columns and all its rows; columns named ``n_words`` or ``n_cut`` are
    replaced. Texts of fewer than ``PASSAGE_WORDS`` words aren't touched, nor rows without
    text. Rows that repeat both id and text count as one document; a row without an id
    comes before all others.
    """
    columns = [c for c in docs.columns if c.lower() not in ("n_words", "n_cut")]
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc"), F.xxhash64("text").alias("version"),
        F.col("text").cast("binary").alias("body"), F.struct(*columns).alias("row"))
    found = repeated_runs(rows.select("doc", "version", F.col("body").alias("text"))).groupBy("doc", "version").agg(
        F.collect_set(F.struct("start", "runs")).alias("passages"))

    def cut(batches):
        for batch in batches:
            done = [(None, 0, 0) if t is None else cut_passages(t, [(r["start"], r["runs"]) for r in p or []]) for t, p in zip(
                batch.column("body").to_pylist(), batch.column("passages").to_pylist())]
            text, words, gone = zip(*done) if done else ((), (), ())
            row = batch.column("row")
            yield pa.RecordBatch.from_arrays(
                [row, pa.array(text, pa.binary()), pa.array(words, pa.int64()), pa.array(gone, pa.int64())],
                ["row", "body", "n_words", "n_cut"])

    others = [c for c in columns if c.lower() != "text"]
    joined = rows.withColumn("row", F.struct(*(F.col("row")[c].alias(c) for c in others))).join(
        found, ["doc", "version"], "left").select("row", "body", "passages")
    schema = T.StructType([joined.schema["row"], T.StructField("body", T.BinaryType()),
                           T.StructField("n_words", T.LongType()), T.StructField("n_cut", T.LongType())])
    return joined.mapInArrow(cut, schema).select(
        *(F.col("body").cast("string").alias(c) if c.lower() == "text" else F.col("row")[c].alias(c) for c in columns),
        "n_words", "n_cut")


def cut_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All of ``documents`` without the passages that earlier ones hold."""
    return remove_repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"))
