"""Spelling variants against trying every edit of every word."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from usage_lake.llm import spellings

SCHEMA = "doc_id long, text string, n int, word string"


def plain(rows):
    counts = Counter()
    for doc, text, *_ in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c < "\x80" else c for c in word)
            h = zlib.crc32(f"{'' if doc is None else doc}:{word}".encode())
            if h % 199 == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            counts[word] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    letters = sorted(set("".join(words)))
    near, form = {}, {}
    for w in words:
        edits = {w[:i] + a + w[i + k :] for i in range(len(w) + 1) for k in (0, 1) for a in ["", *letters]}
        near[w] = sorted((edits - {w}) & words.keys(), key=lambda x: (-words[x], x))
        form[w] = near[w][0] if near[w] and words[near[w][0]] >= 5 * words[w] else None
    out = []
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return sorted(out, key=str)


def test_variants_are_those_of_trying_all_edits(spark, tmp_path):
    rng = random.Random(2)
    base = ["".join(rng.choice("abé") for _ in range(rng.choice([5, 6, 7, 8, 12, 60]))) for _ in range(30)]

    def typed(word):
        for _ in range(rng.choice([0, 0, 0, 0, 1, 1, 2])):
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice(["", "a", "b", "É", "X×", word[i] * 2]) + word[i + rng.choice([0, 1]) :]
        return word

    rows = [(i % 90 or None, " ".join(typed(rng.choice(base[: rng.choice([3, 10, 30])])) for _ in range(rng.choice([0, 5, 300]))), 1, "x")
            for i in range(200)]
    # One variant leads to the next, which leads to the root; a very long word has a variant, too.
    rows += [(500, "abcdefghij " * 6 + "abcdefgij " * 31 + "Abcdfgij, " * 200, 1, "x"), (501, None, None, None), (502, "", 1, "x"),
             (503, ("no" * 900 + " ") * 50 + ("no" * 899 + "n ") * 5, 1, "x")]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    got = spellings.group_spellings(spark, str(tmp_path))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    want = plain(rows)
    assert sorted(map(tuple, got.collect()), key=str) == want
    assert any(form and form != root for _, form, root, *_ in want)


@pytest.mark.parametrize("text", [None, "too short"])
def test_no_words(spark, tmp_path, text):
    spark.createDataFrame([(1, text, 1, "x")], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert spellings.group_spellings(spark, str(tmp_path)).collect() == []
