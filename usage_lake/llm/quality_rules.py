"""Quality rules: fixed limits, then an ordered list of threshold rules learned from labels."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .tables import documents
from .words import AS_WRITTEN, hash_runs, hash_words, text_batches

#: Labelled documents that the rules are learned from, at most.
LABELLED_ROWS = 20_000
REPEAT_WORDS = 8
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_stops")
#: What rules may test: ratios, so that they hold for texts of any length.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "full_stops_per_word": "n_stops / greatest(n_words, 1)",
}
#: Too short, or too much of it repeated.
BASE_FAILED = "n_words < 20 or 100 * n_repeat_words > 30 * n_words"


def _statistics(batches):
    for batch, texts in text_batches(batches):
        hashes, starts, ends, first = hash_words(texts, AS_WRITTEN)
        runs = hash_runs(hashes, REPEAT_WORDS)
        columns = {c: [] for c in STATISTICS}
        for text, a, b in zip(texts, first, first[1:]):
            data = np.frombuffer(text or b"", np.uint8)
            n, repeated, lines = int(b - a), 0, 0
            if n >= REPEAT_WORDS:
                _, back, times = np.unique(runs[a : b - REPEAT_WORDS + 1], return_inverse=True, return_counts=True)
                marks = np.zeros(n + 1, np.int64)
                at = np.flatnonzero(times[back] > 1)
                np.add.at(marks, at, 1)
                np.add.at(marks, at + REPEAT_WORDS, -1)
                repeated = int((np.cumsum(marks) > 0).sum())
            seen = set()
            for line in (text or b"").split(b"\n"):
                if line in seen:
                    lines += bool(line.split())
                seen.add(line)
            characters = (data & 0xC0) != 0x80
            spaces = ~AS_WRITTEN.is_word[data]
            for name, value in (
                ("n_words", n), ("word_chars", int((characters & ~spaces).sum())),
                ("n_symbols", int(_SYMBOLS[data].sum())), ("n_dup_lines", lines), ("n_repeat_words", repeated),
                ("n_upper", int(((data >= 65) & (data <= 90)).sum())), ("n_stops", int((data == 46).sum())),
            ):
                columns[name].append(value)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in batch.schema.names if c != "text"), *(pa.array(v, pa.int64()) for v in columns.values())],
            [*(c for c in batch.schema.names if c != "text"), *columns])


def text_statistics(docs: DataFrame, others: tuple[str, ...] = ()) -> DataFrame:
    """Counts over each whole text: words between white space and their characters, symbols,
    repeated lines, words in eight-word windows found twice or more, capitals and full
    stops. A row without text counts 0 throughout. The string columns ``others`` are kept."""
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), *others, F.col("text").cast("string").alias("text"))
    columns = ["doc_id long", *(f"{c} string" for c in others), *(f"{c} long" for c in STATISTICS)]
    return rows.mapInArrow(_statistics, ", ".join(columns))


Condition = tuple[int, str, float]
Rule = tuple[tuple[Condition, ...], bool]


def _holds(x: np.ndarray, conditions) -> np.ndarray:
    out = np.ones(len(x), bool)
    for feature, sign, limit in conditions:
        out &= (x[:, feature] >= limit) if sign == ">=" else (x[:, feature] <= limit)
    return out


def _grow(x: np.ndarray, bad: np.ndarray, most: int = 3) -> tuple[Condition, ...]:
    """Add the condition that gains most information until only bad rows are covered."""
    rule: tuple[Condition, ...] = ()
    inside = np.ones(len(x), bool)
    while len(rule) < most and not bad[inside].all():
        p, n = bad[inside].sum(), inside.sum()
        best = (0.0, None)
        for f in range(x.shape[1]):
            values = x[inside, f]
            for limit in np.unique(np.quantile(values, np.linspace(0, 1, 41), method="nearest")):
                for sign, hit in ((">=", values >= limit), ("<=", values <= limit)):
                    k, total = bad[inside][hit].sum(), hit.sum()
                    if k:
                        gain = k * (np.log2(k / total) - np.log2(max(p, 1) / n))
                        if gain > best[0] + 1e-9:
                            best = (gain, (f, sign, float(limit)))
        if best[1] is None:
            break
        rule += (best[1],)
        inside = _holds(x, rule)
    return rule


def _worth(x: np.ndarray, bad: np.ndarray, rule) -> float:
    hit = _holds(x, rule)
    return (bad[hit].sum() - (~bad[hit]).sum()) / max(hit.sum(), 1)


def learn_rules(x: np.ndarray, bad: np.ndarray, precision: float = 0.9, seed: int = 7) -> list[tuple[Condition, ...]]:
    """Sequential covering: grow a rule on two thirds of the rows, prune its last conditions
    on the rest while that doesn't hurt, remove what it covers, and go on.

    It ends when a rule is wrong for more than ``1 - precision`` of the held-out rows it
    covers, or covers fewer than three of them.
    """
    order = np.random.default_rng(seed).permutation(len(x))
    x, bad = x[order], bad[order]
    grow = np.arange(len(x)) % 3 < 2
    rules = []
    while bad[grow].any():
        rule = _grow(x[grow], bad[grow])
        held, labels = x[~grow], bad[~grow]
        while len(rule) > 1 and _worth(held, labels, rule[:-1]) >= _worth(held, labels, rule):
            rule = rule[:-1]
        hit = _holds(held, rule)
        if not rule or hit.sum() < 3 or labels[hit].mean() < precision:
            break
        rules.append(rule)
        left = ~_holds(x, rule)
        x, bad, grow = x[left], bad[left], grow[left]
    return rules


def rule_expression(rules: list[tuple[Condition, ...]]) -> Column:
    """The rules in order as one conditional expression: the first that holds rejects."""
    names = list(FEATURES.values())
    out = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        tests = [F.expr(names[f]) >= v if sign == ">=" else F.expr(names[f]) <= v for f, sign, v in rule]
        out = out.when(reduce(Column.__and__, tests), F.lit(False))
    return out.otherwise(F.lit(True))


def fit_rules(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> list[tuple[Condition, ...]]:
    """Learn from at most ``rows`` labelled documents (``quality`` 1 or 0), those with the lowest
    hashes of their ids, that pass the base limits. Without labels of both kinds there are no rules."""
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").join(known, "doc_id", "left_semi")
    table = text_statistics(texts).where(~F.expr(BASE_FAILED)).join(known, "doc_id").selectExpr(
        "doc_id", *FEATURES.values(), "quality").toPandas().sort_values("doc_id").to_numpy(float)
    bad = table[:, -1] == 0
    return learn_rules(table[:, 1:-1], bad) if bad.any() and not bad.all() else []


def apply_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of each document, ``base_failed`` and ``kept``.

    A document fails the base limits with fewer than 20 words, or with over 30 percent
    of its words in repeated windows. The learned rules judge the others.
    """
    verdict = rule_expression(fit_rules(docs, labels))
    return (text_statistics(docs).withColumn("base_failed", F.expr(BASE_FAILED))
            .withColumn("kept", ~F.col("base_failed") & verdict)
            .select("doc_id", *STATISTICS[:5], "base_failed", "kept"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every row of ``documents``, by rules learned from ``labels``."""
    return apply_rules(documents(spark, root), read_table(spark, root, "labels"))
