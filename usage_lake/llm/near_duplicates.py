"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Each set of shingles is hashed by one function and keeps its smallest values, its
sketch. Inverted lists of retained values bring similar sets together, the sketch of
a pair's union estimates its similarity, and the full sets confirm it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .components import components
from .tables import documents, stored
from .words import hash_runs, hash_words, mix, shingle_set, text_batches

SHINGLE_WORDS = 5
#: Retained values of a set, and how many of the smallest open an inverted list.
SKETCH_SIZE, LISTED = 64, 32
#: In lists of up to this many sets all members meet.
SHORT_LIST = 8
#: Members of a longer list that all others meet.
HUBS = 2
#: A sketch's estimate may miss by this much; the error's deviation is 0.054 at 0.75.
MARGIN = 0.25

_EMPTY = np.uint32(0xFFFFFFFF)


def _sets(texts: list[bytes | None]):
    """The shingle set of each text."""
    hashes, _, _, first = hash_words(texts)
    runs = hash_runs(hashes, SHINGLE_WORDS)
    for a, b in zip(first, first[1:]):
        yield shingle_set(hashes[a:b], runs[a : max(a, b - SHINGLE_WORDS + 1)], SHINGLE_WORDS)


def _sketches(batches):
    for batch, texts in text_batches(batches):
        sizes, digests, sketches, lists = [], [], [], []
        for values in _sets(texts):
            sizes.append(len(values))
            digests.append(int(mix(np.bitwise_xor.reduce(mix(values)) + np.uint64(len(values))).view(np.int64)) if len(values) else 0)
            sketch = np.full(SKETCH_SIZE, _EMPTY)
            sketch[: len(values)] = values[:SKETCH_SIZE] >> np.uint64(32)
            sketches.append(sketch.tobytes())
            low = values[:LISTED]
            lists.append(mix(low[:-1] * np.uint64(3) + low[1:]).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()),
             pa.array(sketches, pa.binary()), pa.array(lists, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "digest", "sketch", "lists"])


def _lists(nodes: DataFrame) -> DataFrame:
    """``node``, ``key`` and length ``n`` of each inverted list that holds more than one set."""
    rows = nodes.select("node", F.explode("lists").alias("key"))
    sizes = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    return stored(rows.join(sizes, "key"), "lists")


def _candidates(rows: DataFrame) -> DataFrame:
    """Pairs of sets ``a`` and ``b`` that share an inverted list, in numbers that grow with
    the lists' lengths, not with their squares.

    A list is opened by two retained values that follow each other. Any two sets of
    similarity 0.75 share about half of theirs, and small ones always share one. In
    short lists all members meet. In longer ones they meet the list's hubs: the members
    found in the longest lists, one from each half of all sets. That order is the same for
    every list, so the lists of a group share their hubs and a set meets only a few. What
    these leave unlinked, ``_crowded`` pairs.
    """
    weight = rows.groupBy("node").agg(F.sum("n").alias("weight"))
    rows = rows.join(weight, "node")
    rank, half = F.struct("weight", F.xxhash64("node")), F.pmod(F.xxhash64("node"), F.lit(HUBS))
    hubs = F.array_compact(F.array(*[F.max_by("node", F.when(half == i, rank)) for i in range(HUBS)]))
    short = F.collect_set(F.when(F.col("n") <= SHORT_LIST, F.col("node")))
    hubs = rows.groupBy("key").agg(F.when(F.max("n") <= SHORT_LIST, short).otherwise(hubs).alias("hubs"))
    return (rows.select("key", "node").join(hubs, "key").select("node", F.explode("hubs").alias("hub"))
            .where("node <> hub").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))
            .distinct())


def _shingles(batches):
    for batch, texts in text_batches(batches):
        values = list(_sets(texts))
        sizes = np.fromiter(map(len, values), np.int64, len(values))
        row = pa.array(np.repeat(np.arange(len(values)), sizes))
        yield pa.RecordBatch.from_arrays(
            [batch.column("node").take(row), batch.column("version").take(row), pa.array(np.repeat(sizes, sizes)),
             pa.array(np.concatenate([*values, np.zeros(0, np.uint64)]).view(np.int64))],
            ["node", "version", "size", "shingle"])


def _crowded(rows: DataFrame, texts: DataFrame, found: DataFrame, threshold: int) -> DataFrame:
    """All pairs of sets in long lists that may be linked and aren't in one component yet.

    The shingles of these sets are ordered from the rarest to the most frequent. The first
    one that two linked sets share stands so early in both that what follows can still
    make up the threshold. What a whole group has in common comes last, so it brings sets
    together only where it makes up most of them; those are in one component by then, and
    only sets outside a shingle's largest component look for partners there.
    """
    long = rows.where(F.col("n") > SHORT_LIST).join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = long.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    crowd = stored(long.join(split, "key", "left_semi").select("node", "component").distinct(), "crowd")
    shingles = stored(
        texts.toDF("node", "text").join(crowd.hint("merge"), "node", "left_semi")
        .select("node", F.xxhash64("text").alias("version"), "text").distinct()
        .mapInArrow(_shingles, "node long, version long, size long, shingle long"), "shingles")
    shared = stored(shingles.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1"), "shared")
    # Shingles that no other set holds come first, and only their number matters.
    text = Window.partitionBy("node", "version")
    left = F.count("*").over(text) - F.row_number().over(text.orderBy("holders", "shingle")) + 1
    early = (shingles.join(shared, "shingle").withColumn("left", left)
             .where(100 * F.col("left") >= threshold * F.col("size"))
             .join(crowd, "node").select("shingle", "node", "component", "size", "left"))
    early = stored(early, "early")
    largest = (early.groupBy("shingle", "component").agg(F.count("*").alias("n"))
               .groupBy("shingle").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("n"))
               .where("n > 1").drop("n"))
    largest = stored(largest, "largest")
    outside = early.join(largest, "shingle").where("component <> largest")
    reach = (100 + threshold) * F.least("x.left", "y.left") >= threshold * (F.col("x.size") + F.col("y.size"))
    once = (F.col("y.component") == F.col("x.largest")) | (F.col("x.node") < F.col("y.node"))
    return (stored(outside, "outside").alias("x").join(early.alias("y"), (F.col("x.shingle") == F.col("y.shingle"))
                                   & (F.col("x.component") != F.col("y.component")) & once & reach)
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct())


def _estimates(least: float):
    """Keeps pairs whose similarity, estimated on the smallest values of the union of their
    sketches, is at least ``least``."""

    def estimate(batches):
        for batch in batches:
            yield from _estimated(batch, least)

    return estimate


def _estimated(batch: pa.RecordBatch, least: float):
    x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, SKETCH_SIZE)
            for c in ("x", "y"))
    both = np.sort(np.concatenate([x, y], axis=1), axis=1)
    new = np.ones(both.shape, bool)
    new[:, 1:] = both[:, 1:] != both[:, :-1]
    in_union = (both != _EMPTY) & (np.cumsum(new, axis=1) <= SKETCH_SIZE)
    union = (in_union & new).sum(axis=1)
    shared = (in_union & ~new).sum(axis=1)
    found = shared / np.maximum(union, 1)
    yield pa.RecordBatch.from_arrays(
        [batch.column("a"), batch.column("b"), pa.array(found)], ["a", "b", "estimate"]).filter(pa.array(found >= least))


def _confirm(threshold: int):
    """Keeps the pairs whose full sets have ``100 * intersection >= threshold * union``."""

    def confirm(batches):
        last, known = None, None
        for batch in batches:
            keep = []
            for b, x, y in zip(*(batch.column(c).to_pylist() for c in ("b", "x", "y"))):
                if b != last or y != known[0]:
                    last, known = b, (y, next(_sets([y])))
                values = next(_sets([x]))
                shared = len(np.intersect1d(values, known[1], assume_unique=True))
                keep.append(100 * shared >= threshold * (len(values) + len(known[1]) - shared) > 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return confirm


def near_duplicates(docs: DataFrame, threshold: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Documents are linked if their sets of five-word shingles (A-Z lowered, words between
    white space) share at least ``threshold`` percent of their union. ``component_id``
    is the smallest id reachable over links, and that document is kept. Documents
    without words are linked with nothing. Rows that share an id are one document; a row
    without an id stands alone, with no component, and is kept.

    Equal sets are joined first by a digest, so copies cost one row each. Links between
    different sets are searched on one document of each. Those with the best estimates
    are confirmed first; the others only where they would join two components. Large groups
    that share much of their text are then searched for the links still missing.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, n_shingles long, digest long, sketch binary, lists array<long>"
    sets = stored(rows.mapInArrow(_sketches, schema), "sketches")
    full = sets.where("n_shingles > 0 and doc_id is not null")
    classes = stored(full.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("node")), "classes")
    nodes = (full.join(classes.withColumnRenamed("node", "doc_id"), ["digest", "n_shingles", "doc_id"], "left_semi")
             .select(F.col("doc_id").alias("node"), "n_shingles", "sketch", "lists"))

    sketch = nodes.select("node", "sketch", "n_shingles")
    ratio = 100 * F.least("nx", "ny") >= threshold * F.greatest("nx", "ny")

    def likely(some: DataFrame) -> DataFrame:
        return (some.join(sketch.toDF("a", "x", "nx"), "a").join(sketch.toDF("b", "y", "ny"), "b").where(ratio)
                .select("a", "b", "x", "y")
                .mapInArrow(_estimates(threshold / 100 - MARGIN), "a long, b long, estimate double"))

    lists = _lists(nodes)
    pairs = stored(likely(_candidates(lists)), "pairs")

    members = pairs.select("a").union(pairs.select("b")).union(lists.where(F.col("n") > SHORT_LIST).select("node")).distinct()
    # The members grow with the documents, so they are never sent to every task.
    members = members.withColumnRenamed("a", "doc_id").hint("merge")
    texts = stored(rows.join(members, "doc_id", "left_semi"), "texts")

    def confirmed(some: DataFrame) -> DataFrame:
        known = texts.select("doc_id", F.col("text").cast("binary"))
        return (some.join(known.toDF("a", "x"), "a").join(known.toDF("b", "y"), "b").select("a", "b", "x", "y")
                .mapInArrow(_confirm(threshold), "a long, b long"))

    # A set meets at most a few others in each of its lists, so these windows are short.
    both = pairs.union(pairs.select("b", "a", "estimate"))
    best = Window.partitionBy("a").orderBy(F.desc("estimate"), "b")
    tried = (both.withColumn("rank", F.row_number().over(best)).where("rank <= 2")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    tried = stored(tried, "tried")
    links = stored(confirmed(tried), "confirmed")
    found = stored(components(links), "components")
    rest = (pairs.select("a", "b").join(tried, ["a", "b"], "left_anti")
            .join(found.toDF("a", "ca"), "a", "left").join(found.toDF("b", "cb"), "b", "left")
            .where("coalesce(ca, a) <> coalesce(cb, b)").select("a", "b"))
    links = stored(links.union(confirmed(rest)), "confirmed")
    found = stored(components(links), "components")
    crowded = likely(_crowded(lists, texts, found, threshold)).select("a", "b")
    found = stored(components(links.union(confirmed(crowded))), "components")

    component = classes.join(found, "node", "left").select(
        "digest", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    out = sets.select("doc_id", "n_shingles", "digest").join(
        component, ["digest", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups among all of ``documents``."""
    return near_duplicates(documents(spark, root))
