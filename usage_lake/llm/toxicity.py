"""Toxicity by a chain of linear classifiers, each of which sees what the earlier ones found."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .tables import documents
from .words import Alphabet, hash_words, mix, text_batches

#: Labelled documents that the chain is trained on, at most.
LABELLED_ROWS = 8_000
FEATURES = 1 << 18
#: First bytes of a word that are features besides the word, which catch its derived forms.
STEM_BYTES = (4, 5, 6)
TELLING = 4.0

_LETTERS = Alphabet(bytes(b for b in range(128) if not chr(b).isalpha()))


def _features(texts: list[bytes | None]) -> list[np.ndarray]:
    """The distinct words and word beginnings of each text as feature numbers."""
    hashes, starts, ends, first = hash_words(texts, _LETTERS)
    data = np.frombuffer(b"".join(t or b"" for t in texts) + bytes(max(STEM_BYTES)), np.uint8)
    offset = np.cumsum([0] + [len(t or b"") for t in texts])[:-1]
    at = starts + np.repeat(offset, np.diff(first))
    stem, found = np.zeros(len(hashes), np.uint64), [hashes]
    for j in range(max(STEM_BYTES)):
        stem = mix(stem + _LETTERS.codes[data[at + j]] * (starts + j < ends))
        if j + 1 in STEM_BYTES:
            found.append(stem)
    numbers = np.stack([(f % np.uint64(FEATURES)).astype(np.int32) for f in found])
    return [np.unique(numbers[:, a:b]) for a, b in zip(first, first[1:])]


class Rows:
    """Feature numbers of many texts, one after the other."""

    def __init__(self, features: list[np.ndarray]):
        self.index = np.concatenate([*features, np.zeros(0, np.int32)])
        self.row = np.repeat(np.arange(len(features)), [len(f) for f in features])
        self.count = len(features)

    def only(self, wanted: np.ndarray) -> Rows:
        out = Rows([])
        keep = wanted[self.index]
        out.index, out.row, out.count = self.index[keep], self.row[keep], self.count
        return out

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.index], self.count)


@dataclass
class Linear:
    """A logistic model over text features and the probabilities of earlier categories."""

    weights: np.ndarray
    earlier: np.ndarray
    bias: float

    def probability(self, rows: Rows, before: np.ndarray) -> np.ndarray:
        z = rows.dot(self.weights) + before @ self.earlier + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_linear(rows: Rows, before: np.ndarray, y: np.ndarray, use: np.ndarray, steps: int = 60) -> Linear:
    """Logistic regression on the rows in ``use``, by gradient descent with momentum.

    Only features whose shares in the two classes differ by more than ``TELLING`` standard
    errors count, each scaled by the logarithm of their ratio; so a few telling words
    outweigh any number of ordinary ones.
    """
    y, inside = y.astype(float), use.astype(float)
    seen = [np.bincount(rows.index, (inside * (y == c))[rows.row], FEATURES) + 0.5 for c in (1, 0)]
    total = [max((inside * (y == c)).sum(), 1) for c in (1, 0)]
    shares = seen[0] / total[0], seen[1] / total[1]
    both = (seen[0] + seen[1]) / sum(total)
    error = np.sqrt(both * (1 - np.minimum(both, 0.999)) * (1 / total[0] + 1 / total[1]))
    scale = np.where(np.abs(shares[0] - shares[1]) > TELLING * error, np.log(shares[0] / shares[1]), 0.0)
    share = np.where(y == 1, 0.5 / total[0], 0.5 / total[1]) * inside  # both classes weigh the same
    rows = rows.only(scale != 0)
    model = Linear(scale.copy(), np.zeros(before.shape[1]), 0.0)
    w, speed = np.ones(FEATURES), np.zeros(FEATURES)
    fast_e, fast_b = np.zeros(before.shape[1]), 0.0
    for _ in range(steps):
        error = (model.probability(rows, before) - y) * share
        slope = np.bincount(rows.index, error[rows.row], FEATURES) * scale + 1e-6 * w
        speed = 0.9 * speed - 2.0 * slope
        fast_e = 0.9 * fast_e - 2.0 * (error @ before)
        fast_b = 0.9 * fast_b - 2.0 * error.sum()
        w += speed
        model = Linear(w * scale, model.earlier + fast_e, model.bias + fast_b)
    return model


@dataclass
class Chain:
    """One model for each category, in order, and the probability from which it holds."""

    categories: tuple[str, ...]
    models: list[Linear]
    limits: list[float]

    def predict(self, texts: list[bytes | None]) -> np.ndarray:
        rows = Rows(_features(texts))
        found = np.zeros((len(texts), 0))
        for model in self.models:
            found = np.column_stack([found, model.probability(rows, found)])
        return found


def fit_chain(texts: list[bytes | None], labels: np.ndarray, categories: tuple[str, ...], folds: int = 5) -> Chain:
    """Train the models in order. A later one learns from the earlier ones' probabilities for
    rows that they weren't trained on, as it will meet such probabilities in new texts.

    A category's limit is the one with the best F1 score on those rows, so it is rarely
    exceeded by chance.
    """
    features: list[np.ndarray] = []
    for i in range(0, len(texts), 500):
        features += _features(texts[i : i + 500])
    rows, fold = Rows(features), np.arange(len(texts)) % folds
    before, models, limits = np.zeros((len(texts), 0)), [], []
    for c in range(len(categories)):
        y = labels[:, c] == 1
        held_out = np.zeros(len(texts))
        for k in range(folds):
            held_out[fold == k] = fit_linear(rows, before, y, fold != k).probability(rows, before)[fold == k]
        models.append(fit_linear(rows, before, y, np.ones(len(texts), bool)))
        order = np.argsort(-held_out, kind="stable")
        right = np.cumsum(y[order])
        score = 2 * right / (np.arange(1, len(y) + 1) + max(y.sum(), 1))
        best = int(score.argmax()) if len(y) else 0
        following = held_out[order[best + 1]] if best + 1 < len(y) else 0.0
        limits.append(float((held_out[order[best]] + following) / 2) if y.any() else 2.0)
        before = np.column_stack([before, held_out])
    return Chain(categories, models, limits)


def score_toxicity(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...], rows: int = LABELLED_ROWS) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``) the probability of each category and
    whether it holds (``is_<category>``).

    ``labels`` has ``doc_id`` and a column of 0 or 1 for each category, in the order of
    the chain. At most ``rows`` labelled documents are used, those with the lowest hashes
    of their ids; labels with nulls are left out. A category without a positive label
    holds for no document. Rows without text score like texts without words.
    """
    complete = labels.select("doc_id", *(F.col(c).cast("int").alias(c) for c in categories)).dropna().dropDuplicates(["doc_id"])
    chosen = complete.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    table = docs.select("doc_id", "text").join(chosen, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).toPandas()
    texts = [None if t is None else t.encode() for t in table["text"]]
    chain = docs.sparkSession.sparkContext.broadcast(
        fit_chain(texts, table[list(categories)].to_numpy(int).reshape(-1, len(categories)), categories))

    def score(batches):
        limits = np.array(chain.value.limits)
        for batch, some in text_batches(batches):
            found = chain.value.predict(some)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x) for x in found.T), *(pa.array(x) for x in (found >= limits).T)],
                ["doc_id", *categories, *(f"is_{c}" for c in categories)])

    schema = ", ".join(["doc_id long", *(f"{c} double" for c in categories), *(f"is_{c} boolean" for c in categories)])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(score, schema)


def find_toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Judge all of ``documents``: first whether a text is junk, as junk is rarely an insult,
    then whether it is toxic."""
    labels = read_table(spark, root, "labels").selectExpr("doc_id", "1 - quality as junk", "toxic")
    return score_toxicity(documents(spark, root), labels, ("junk", "toxic"))
