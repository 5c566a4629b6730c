"""Document quality from its text and from the site and section it comes from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .quality_rules import FEATURES, text_statistics

#: Labelled documents that the text classifier is fitted on, at most.
LABELLED_ROWS = 20_000


def fit_evidence(x: np.ndarray, good: np.ndarray, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model in which both classes weigh the same, so that its
    log-odds are the evidence of the text alone."""
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    z = np.column_stack([(x - mean) / spread, np.ones(len(x))])
    share = np.where(good, 0.5 / good.sum(), 0.5 / (~good).sum())
    w = np.zeros(z.shape[1])
    for _ in range(steps):  # Newton steps with a little shrinkage
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        slope = z.T @ ((p - good) * share) + 1e-3 * w
        curve = (z * (p * (1 - p) * share)[:, None]).T @ z + 1e-3 * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w[:-1] / spread, float(w[-1] - (w[:-1] * mean / spread).sum())


def _strength(groups: DataFrame, prior: Column) -> float:
    """How many labels the prior of a level is worth, by the method of moments: few if the
    groups' shares differ by more than chance, many if they don't."""
    error = F.pow(F.col("good") / F.col("n") - prior, 2) * F.col("n")
    row = groups.where("n > 0").agg(
        F.sum(error), F.sum(prior * (1 - prior)), F.sum("n"), F.count("*")).first()
    spread, chance, labels, count = (float(v or 0) for v in row)
    if not count or chance <= 0:
        return 1.0
    between = max(spread - chance, 0) / (labels * chance / count)
    return float(min(max(1 / between - 1 if between else 1e4, 1.0), 1e4))


def site_rates(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, float]:
    """Posterior share of good documents for each ``site`` and ``section``, and over all.

    A site's share is drawn toward the global one, a section's toward its site's, the more
    so the fewer labels it has. Sections without labels have their site's share. Labels
    are counted per section before anything else, so a site with most of the rows costs
    no more than others.
    """
    known = docs.select("doc_id", "site", "section").join(
        labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")), "doc_id", "left")
    sections = known.groupBy("site", "section").agg(F.count("quality").alias("n"), F.coalesce(F.sum("quality"), F.lit(0)).alias("good"))
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    n, good = sites.agg(F.sum("n"), F.sum("good")).first()
    overall = ((good or 0) + 1) / ((n or 0) + 2)
    k = _strength(sites, F.lit(overall))
    sites = sites.select("site", ((F.col("good") + k * overall) / (F.col("n") + k)).alias("site_rate"))
    sections = sections.join(sites, sections["site"].eqNullSafe(sites["site"])).drop(sites["site"])
    k = _strength(sections, F.col("site_rate"))
    return sections.select("site", "section", "site_rate", (
        (F.col("good") + k * F.col("site_rate")) / (F.col("n") + k)).alias("section_rate")), overall


def judge_documents(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """``quality``, the probability that a document is good, and ``kept`` (at least even).

    ``docs`` needs ``doc_id``, ``text``, ``site`` and ``section``, the path below a site;
    nulls in the last two are a site or section of their own. ``labels`` has ``quality`` 1
    or 0. The text's evidence is added to the log-odds of the section. At most ``rows``
    labelled texts fit the classifier, those with the lowest hashes of their ids; without
    labels of both kinds the texts are no evidence.
    """
    rates, _ = site_rates(docs, labels)
    complete = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("label"))
    chosen = complete.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    table = text_statistics(docs.join(chosen, "doc_id", "left_semi")).join(chosen, "doc_id").selectExpr(
        "doc_id", *FEATURES.values(), "label").toPandas().sort_values("doc_id").to_numpy(float)
    good = table[:, -1] == 1
    weights, bias = fit_evidence(table[:, 1:-1], good) if good.any() and not good.all() else (np.zeros(len(FEATURES)), 0.0)
    evidence = sum((F.expr(e) * float(w) for e, w in zip(FEATURES.values(), weights)), F.lit(bias))

    statistics = text_statistics(docs, ("site", "section")).withColumn("evidence", evidence)
    same = statistics["site"].eqNullSafe(rates["site"]) & statistics["section"].eqNullSafe(rates["section"])
    odds = F.col("evidence") + F.log(F.col("section_rate") / (1 - F.col("section_rate")))
    return (statistics.join(rates, same)
            .select("doc_id", "evidence", "site_rate", "section_rate", (1 / (1 + F.exp(-odds))).alias("quality"))
            .withColumn("kept", F.col("quality") >= 0.5))


def judge_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all ``documents``: the source is the site, a language of it a section."""
    docs = read_table(spark, root, "documents").selectExpr("doc_id", "text", "source as site", "lang as section")
    return judge_documents(docs, read_table(spark, root, "labels"))
