"""Vector codes against plain Lloyd's rounds that compare every part with every entry."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from usage_lake.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain(rows, parts=16, entries=64, rounds=2):
    kept = sorted((i, v, label) for i, v, label, _ in rows if v and None not in v and all(map(math.isfinite, v)))
    points = np.array([[math.floor(256 * float(np.float32(x))) for x in v] for _, v, _ in kept]).reshape(len(kept), parts, -1)
    books = points[:entries].swapaxes(0, 1).copy()
    for done in range(rounds + 1):
        distance = ((points[:, :, None] - books) ** 2).sum(axis=3)
        codes = distance.argmin(axis=2)
        if done < rounds:
            for p in range(parts):
                for e in range(books.shape[1]):
                    held = points[codes[:, p] == e, p]
                    if len(held):
                        books[p, e] = held.sum(axis=0) // len(held)
    errors = distance.min(axis=2).sum(axis=1)
    by_label = {}
    for (_, _, label), e in zip(kept, errors):
        by_label[label] = by_label.get(label, 0) + int(e)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return sorted((i, "".join(f"{c:02x}" for c in code), int(e), by_label[label], digest)
                  for (i, _, label), code, e in zip(kept, codes, errors))


@pytest.mark.parametrize("n", [5, 700])
def test_codes_are_those_of_comparing_all_parts_with_all_entries(spark, tmp_path, n):
    rng = random.Random(n)
    rows = [(i, [rng.choice([rng.gauss(0, 0.1), 0.0, -0.25]) for _ in range(32)], rng.choice([1, 1, 1, 2, None]), "x") for i in range(n)]
    rows += [(n + i, rows[0][1], 3, None) for i in range(40)]  # copies of one vector
    rows += [(-3, None, 1, "x"), (-2, [None] * 32, 1, "x"), (-1, [float("nan")] * 32, 1, "x"), (-4, [float("inf")] + [0.0] * 31, 1, "x")]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = vector_codes.compress_embeddings(spark, str(tmp_path))
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, got.collect())) == plain(rows)


def test_no_vectors(spark, tmp_path):
    spark.createDataFrame([(1, None, 1, "x")], SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert vector_codes.compress_embeddings(spark, str(tmp_path)).collect() == []


def test_trees_give_the_nearest_entry_and_exact_sums():
    rng = np.random.default_rng(3)
    for n, entries, width, spread in [(900, 64, 4, 40), (900, 64, 4, 2), (37, 7, 1, 2), (1, 1, 3, 9)]:
        points = rng.normal(0, spread, (3, n, width)).astype(np.int64)
        books = points[:, :entries].copy()
        found, count, total = vector_codes.nearest_entries(points, books)
        best = ((points[:, :, None] - books[:, None]) ** 2).sum(axis=3).argmin(axis=2)
        assert (found == best).all()
        for p in range(3):
            sums = np.zeros_like(books[p])
            np.add.at(sums, best[p], points[p])
            assert (count[p] == np.bincount(best[p], minlength=books.shape[1])).all() and (total[p] == sums).all()
