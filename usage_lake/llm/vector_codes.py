"""Short codes for vectors: each of a vector's equal parts is replaced by the number of
the nearest entry in a codebook for that position.

The codebooks are fitted by Lloyd's rounds on integers, so results don't depend on how
the rows are dealt. A task puts the parts of a block of vectors into trees and the
entries into others, and goes down both together: the boxes around two nodes bound the
distances between them and rule most entries out. Where one entry is left, it takes the
whole node with the sum that the node keeps; only in leaves where several remain are
distances computed part by part.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .tables import stored

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Vectors whose parts share a tree, and parts that a leaf holds at least.
BLOCK, LEAF = 4096, 8
#: Larger integers count as this, so that no sum of squares leaves 64 bits.
LIMIT = 1 << 24


def to_integers(values: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """``floor(scale * x)`` of each component."""
    return np.clip(np.floor(values.astype(np.float64) * scale), -LIMIT, LIMIT).astype(np.int64)


@dataclass
class Trees:
    """One balanced tree over the rows of each position, all of the same shape.

    ``order`` lists the rows of every position leaf by leaf. Level ``i`` has ``2 ** i``
    nodes a position, which hold the rows from ``edges[i][k]`` to ``edges[i][k + 1]``.
    """

    order: np.ndarray
    edges: list[np.ndarray]
    low: list[np.ndarray]
    high: list[np.ndarray]
    total: list[np.ndarray]

    @property
    def depth(self) -> int:
        return len(self.edges) - 1


def grow_trees(points: np.ndarray, leaf: int) -> Trees:
    """Trees over ``points`` (position, row, component), split in the middle of the widest side."""
    positions, n, width = points.shape
    depth = max(0, (n // leaf).bit_length() - 1)
    flat = points.reshape(-1, width)
    order = np.arange(len(flat))
    edges = []
    for level in range(depth + 1):
        cuts = (np.arange(1 << level) * n) >> level
        edges.append(np.append((np.arange(positions)[:, None] * n + cuts).ravel(), len(flat)))
        if level < depth:
            ordered, starts = flat[order], edges[-1][:-1]
            widest = np.argmax(np.maximum.reduceat(ordered, starts) - np.minimum.reduceat(ordered, starts), axis=1)
            node = np.repeat(np.arange(len(starts)), np.diff(edges[-1]))
            order = order[np.lexsort((ordered[np.arange(len(flat)), widest[node]], node))]
    ordered, starts = flat[order], edges[-1][:-1]
    low, high, total = [np.minimum.reduceat(ordered, starts)], [np.maximum.reduceat(ordered, starts)], [np.add.reduceat(ordered, starts)]
    for _ in range(depth):
        low.insert(0, np.minimum(low[0][::2], low[0][1::2]))
        high.insert(0, np.maximum(high[0][::2], high[0][1::2]))
        total.insert(0, total[0][::2] + total[0][1::2])
    return Trees(order, edges, low, high, total)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its size."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


def nearest_entries(points: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each position the number of the entry of ``books`` nearest to each row of
    ``points``, and each entry's number of rows and their sum. Ties go to the lower number."""
    positions, n, width = points.shape
    entries = books.shape[1]
    # Repeats of the last entry fill the tree and never win a tie.
    books = np.concatenate([books, np.repeat(books[:, -1:], (1 << (entries - 1).bit_length()) - entries, axis=1)], axis=1)
    size = books.shape[1]
    tree, codes = grow_trees(points, LEAF), grow_trees(books, 1)
    rows, flat_books = points.reshape(-1, width), books.reshape(-1, width)
    found = np.zeros(positions * n, np.int64)
    count, total = np.zeros(positions * size, np.int64), np.zeros((positions * size, width), np.int64)
    at = below = 0
    node = other = np.arange(positions)
    while len(node):
        low, high = tree.low[at][node], tree.high[at][node]
        from_, to = codes.low[below][other], codes.high[below][other]
        least = (np.maximum(np.maximum(from_ - high, low - to), 0) ** 2).sum(axis=1)
        most = (np.maximum(to - low, high - from_) ** 2).sum(axis=1)
        first = np.flatnonzero(np.diff(node, prepend=-1))
        bound = np.repeat(np.minimum.reduceat(most, first), np.diff(np.append(first, len(node))))
        node, other = node[least <= bound], other[least <= bound]
        alone = np.zeros(len(node), bool)
        if below == codes.depth:
            alone = np.bincount(node)[node] == 1
            whole, entry = node[alone], codes.order[other[alone]]
            start, held = tree.edges[at][whole], np.diff(tree.edges[at])[whole]
            found[tree.order[_ranges(start, held)]] = np.repeat(entry, held)
            np.add.at(count, entry, held)
            np.add.at(total, entry, tree.total[at][whole])
            node, other = node[~alone], other[~alone]
        if at == tree.depth and below == codes.depth:
            break
        if at < tree.depth:  # both halves of a node keep its entries
            first = np.flatnonzero(np.diff(node, prepend=-1))
            held = np.diff(np.append(first, len(node)))
            pick = _ranges(np.repeat(first, 2), np.repeat(held, 2))
            node = np.repeat((2 * node[first][:, None] + [0, 1]).ravel(), np.repeat(held, 2))
            other, at = other[pick], at + 1
        if below < codes.depth:
            node, other, below = np.repeat(node, 2), (2 * other[:, None] + [0, 1]).ravel(), below + 1
    if len(node):
        held = np.diff(tree.edges[at])[node]
        row = tree.order[_ranges(tree.edges[at][node], held)]
        entry = np.repeat(codes.order[other], held)
        distance = ((rows[row] - flat_books[entry]) ** 2).sum(axis=1)
        best = np.full(len(rows), np.iinfo(np.int64).max)
        np.minimum.at(best, row, distance)
        tied = distance == best[row]
        winner = np.full(len(rows), len(flat_books))
        np.minimum.at(winner, row[tied], entry[tied])
        row = np.unique(row)
        found[row] = winner[row]
        np.add.at(count, winner[row], 1)
        np.add.at(total, winner[row], rows[row])
    return (found.reshape(positions, n) % size, count.reshape(positions, size)[:, :entries],
            total.reshape(positions, size, width)[:, :entries])


def _blocks(batches, parts: int):
    """Arrow batches cut to blocks, with the integer parts of their vectors by position."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            block = batch.slice(start, BLOCK)
            vectors = to_integers(block.column("vector").flatten().to_numpy(zero_copy_only=False))
            yield block, np.ascontiguousarray(vectors.reshape(block.num_rows, parts, -1).swapaxes(0, 1))


def usable(vectors: DataFrame, parts: int = PARTS) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` of the rows that can be coded.

    NULL vectors and those with NULL, NaN or infinite components are left out, as are
    those that can't be cut into ``parts`` equal parts or are not as long as the one with the
    smallest id.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"),
                           F.col("embedding").cast("array<float>").alias("vector"))
            .where(F.col("vector").isNotNull() & finite & (F.size("vector") > 0) & (F.size("vector") % parts == 0)))
    first = rows.orderBy(*_ascending()).select(F.size("vector")).first()
    return rows.where(F.size("vector") == (first[0] if first else parts))


def _ascending() -> list[Column]:
    return [F.asc_nulls_last("vec_id"), F.col("vector"), F.col("label")]


def fit_codebooks(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray | None:
    """Codebooks (position, entry, component) for the ``usable`` rows; None if there are none.

    They start as the parts of the vectors with the smallest ids. Each round moves an entry to
    the floor of the mean of the parts nearest to it; one without parts stays. Tasks add up
    their parts first, so the driver gets one sum for each component of the codebooks.
    """
    seeds = [r[0] for r in rows.orderBy(*_ascending()).limit(entries).select("vector").collect()]
    if not seeds:
        return None
    books = np.ascontiguousarray(to_integers(np.array(seeds)).reshape(len(seeds), parts, -1).swapaxes(0, 1))
    for _ in range(rounds):

        def add_up(batches, books=books):
            count, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
            for _, points in _blocks(batches, parts):
                _, n, sums = nearest_entries(points, books)
                count += n
                total += sums
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), pa.array(count.ravel()[used]), pa.array(list(total.reshape(-1, total.shape[2])[used]), pa.list_(pa.int64()))],
                ["entry", "n", "total"])

        sums = (rows.select("vector").mapInArrow(add_up, "entry long, n long, total array<long>")
                .select("entry", "n", F.posexplode("total").alias("component", "value"))
                .groupBy("entry", "component").agg(F.sum("n").alias("n"), F.sum("value").alias("value")))
        books = books.copy()
        flat = books.reshape(-1, books.shape[2])
        for entry, component, n, value in sums.collect():
            flat[entry, component] = value // n
    return books


def encode_vectors(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, the ``code`` of each of the ``usable`` rows (two hex digits a
    part) and its ``error``, the squared distance between the vector and what the code stands for."""
    parts = len(books)

    def encode(batches):
        for block, points in _blocks(batches, parts):
            found, _, _ = nearest_entries(points, books)
            error = ((points - np.take_along_axis(books, found[:, :, None], axis=1)) ** 2).sum(axis=(0, 2))
            text = found.T.astype(np.uint8).tobytes().hex()
            yield pa.RecordBatch.from_arrays(
                [block.column("vec_id"), block.column("label"),
                 pa.array([text[i : i + 2 * parts] for i in range(0, len(text), 2 * parts)]), pa.array(error)],
                ["vec_id", "label", "code", "error"])

    return rows.select("vec_id", "label", "vector").mapInArrow(encode, "vec_id long, label int, code string, error long")


def compress_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Codes for all of ``embeddings``, with each label's total error and the codebooks' digest.

    A label's total is NULL if it doesn't fit into a long.
    """
    rows = usable(read_table(spark, root, "embeddings"))
    books = fit_codebooks(rows)
    if books is None:
        return spark.createDataFrame(
            [], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    codes = stored(encode_vectors(rows, books), "vector-codes")
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
