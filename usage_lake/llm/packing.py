"""Packing documents into training sequences of a fixed length.

How many pieces there are of each length decides the packing, so it is planned on the
histogram of lengths, which has at most one row per token of a sequence whatever the
corpus. A configuration is a set of lengths that fits into one sequence. The linear
program asks for the fewest sequences whose configurations cover the histogram.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import documents, stored
from .tokens import default_tokenizer, encode_documents, share_tokenizer

#: Rows of one length that one task ranks, on average.
ROWS_PER_RANKING = 200_000

Configuration = tuple[int, ...]


def _best_fill(capacity: int, lengths: np.ndarray, prices: np.ndarray) -> np.ndarray:
    """Knapsack by dynamic programming: for each room up to ``capacity``, the piece to
    take first for the dearest filling, or 0 to leave one token free."""
    value, take = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        if k := fits[room]:
            options = value[room - lengths[:k]] + prices[:k]
            best = int(options.argmax())
            if options[best] > value[room]:
                value[room], take[room] = options[best], lengths[best]
    return take


def fractional_cover(
    counts: dict[int, int], capacity: int, rounds: int = 12, rate: float = 0.1
) -> dict[Configuration, float]:
    """Solve the linear program by multiplicative weights: how often to use which configuration.

    A piece's price starts a little above its share of a sequence, the more the longer it is, as
    long pieces are hard to place. In each round the knapsack finds,
    for every length still to be covered, the dearest configuration that holds it, and
    uses it for a part of what is left. Prices of lengths that lag behind are then
    multiplied up, so that later configurations prefer them.
    """
    left = {n: float(c) for n, c in counts.items()}
    price = {n: (n / capacity) ** 1.3 for n in counts}
    uses: dict[Configuration, float] = defaultdict(float)
    for i in range(rounds):
        lengths = np.array(sorted(n for n in left if left[n] > 1e-9), np.int64)
        if not len(lengths):
            break
        take = _best_fill(capacity, lengths, np.array([price[n] for n in lengths.tolist()]))
        for longest in reversed(lengths.tolist()):
            if left[longest] <= 1e-9:
                continue
            pieces, room = [longest], capacity - longest
            while room > 0:
                if n := int(take[room]):
                    pieces.append(n)
                room -= n or 1
            need = defaultdict(int)
            for n in pieces:
                need[n] += 1
            part = left[longest] / (rounds - i)
            amount = min([part, *(left[n] / k for n, k in need.items())])
            if amount > 1e-9:
                uses[tuple(sorted(pieces, reverse=True))] += amount
                for n, k in need.items():
                    left[n] -= k * amount
        share = {n: left[n] / counts[n] for n in left}
        mean = sum(share.values()) / len(share)
        for n in price:
            price[n] *= float(np.exp(rate * (share[n] - mean)))
    return uses


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[Configuration, int]]:
    """Longest pieces first, each into the fullest sequence with room for it.

    Sequences with the same contents are handled together, so the work follows the
    number of lengths, not of pieces.
    """
    open_: dict[int, list[tuple[Configuration, int]]] = defaultdict(list)
    rooms: list[int] = []
    for n in sorted(counts, reverse=True):
        todo = counts[n]
        while todo > 0:
            i = bisect_left(rooms, n)
            room = rooms[i] if i < len(rooms) else capacity
            if i < len(rooms):
                pieces, times = open_[room].pop()
                if not open_[room]:
                    rooms.pop(i)
            else:
                pieces, times = (), max(1, todo // (capacity // n))
            used = min(times, todo)
            if used < times:
                if not open_[room]:
                    insort(rooms, room)
                open_[room].append((pieces, times - used))
            if not open_[room - n]:
                insort(rooms, room - n)
            open_[room - n].append((pieces + (n,), used))
            todo -= used
    return [x for group in open_.values() for x in group]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[Configuration, int]]:
    """Configurations and how many sequences use each, holding exactly the given pieces.

    The fractional solution is rounded down; what it leaves is packed by best fit.
    """
    plan, left = [], dict(counts)
    for pieces, amount in fractional_cover(counts, capacity).items():
        if times := int(amount + 1e-9):
            plan.append((pieces, times))
            for n in pieces:
                left[n] -= times
    return plan + best_fit({n: c for n, c in left.items() if c}, capacity)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length``; other columns are kept. It is
    read more than once, so pass a stored table. The pieces of a length are numbered and
    the plan says which numbers go where. A length may be shared by most rows: they are
    numbered in groups of a hash, after the counts of the groups before.
    """
    spark = pieces.sparkSession
    groups = max(1, pieces.count() // ROWS_PER_RANKING)
    rows = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = rows.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    counts = {r[0]: r[1] for r in sizes.groupBy("length").agg(F.sum("_n")).collect()}

    first: list[tuple[int, int, int, int, int]] = []  # length, first number, per sequence, sequence, offset
    used: dict[int, int] = defaultdict(int)
    sequence = 0
    for config, times in plan_sequences(counts, capacity):
        offset = 0
        for n in dict.fromkeys(config):
            k = config.count(n)
            first.append((n, used[n], k, sequence, offset))
            used[n] += k * times
            offset += k * n
        sequence += times
    first.sort()
    # At most a few entries for each length and round of planning, whatever the corpus.
    table = spark.sparkContext.broadcast(np.array(first, np.int64).reshape(-1, 5).T)

    def place(batches):
        lengths, starts, per, sequences, offsets = table.value
        keys = (lengths << 44) + starts
        for batch in batches:
            n = batch.column("length").to_numpy(zero_copy_only=False)
            rank = batch.column("_rank").to_numpy(zero_copy_only=False)
            i = np.searchsorted(keys, (n << 44) + rank, "right") - 1
            turn, slot = np.divmod(rank - starts[i], per[i])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(sequences[i] + turn), pa.array(offsets[i] + slot * n)],
                [*kept, "sequence_id", "offset"])

    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece"))
    ranked = rows.withColumn("_number", number).join(starts, ["length", "_group"])
    ranked = ranked.select(*kept, (F.col("_before") + F.col("_number") - 1).cast("long").alias("_rank"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(*kept).schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Token ids of each document, cut every ``capacity`` ids: ``doc_id``, ``piece``,
    ``start`` and ``token_ids`` (little-endian unsigned 32-bit integers).

    A document without text is its end id alone.
    """
    definition = share_tokenizer(docs.sparkSession, tokenizer)

    def cut(batches):
        for batch, ids in encode_documents(batches, definition, end_id):
            doc, piece, data = [], [], []
            for i, x in enumerate(ids):
                for k in range(0, len(x), 4 * capacity):
                    doc.append(i)
                    piece.append(k // (4 * capacity))
                    data.append(x[k : k + 4 * capacity])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array([p * capacity for p in piece], pa.int64()), pa.array(data, pa.binary())],
                ["doc_id", "piece", "start", "token_ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, token_ids binary")


def pack_corpus(docs: DataFrame, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """Where every piece of every document goes: spans of ids, their checksum, sequence and offset."""
    pieces = cut_documents(docs, tokenizer, capacity).select(
        "doc_id", "piece", "start", (F.octet_length("token_ids") / 4).cast("long").alias("length"),
        F.crc32("token_ids").alias("ids_crc32"))
    return pack(stored(pieces, "pieces"), capacity)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all of ``documents`` into sequences of 4096 tokens."""
    return pack_corpus(documents(spark, root), default_tokenizer())
