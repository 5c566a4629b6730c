"""Distributed quantiles against a sort of every value."""

from __future__ import annotations

import math
import random

from usage_lake.operators.quantiles import approx_quantiles, exact_quantiles
from usage_lake.plans import jobs

from .conftest import duck
from usage_lake.operators import reports


def nearest_rank(values, q):
    s = sorted(values)
    return s[max(math.ceil(q * len(s)), 1) - 1]


def make(spark):
    rng = random.Random(7)
    rows = [("a", rng.lognormvariate(5, 2)) for _ in range(3000)] + [("a", 0.0)] * 40
    rows += [("b", -rng.random() * 100) for _ in range(500)] + [("b", 12.5)] * 200 + [("c", 3.0)]
    return rows, spark.createDataFrame(rows, "g string, v double")


def test_exact_matches_sorted_values(spark):
    rows, df = make(spark)
    qs = [0.01, 0.5, 0.95, 1.0]
    got = {(r["g"], r["_q"]): r["_value"] for r in exact_quantiles(df, ["g"], "v", qs).collect()}
    for g in "abc":
        vals = [v for k, v in rows if k == g]
        for q in qs:
            assert got[(g, q)] == nearest_rank(vals, q)


def test_approx_within_relative_error(spark):
    rows, df = make(spark)
    got = {(r["g"], r["_q"]): r["_value"] for r in approx_quantiles(df, ["g"], "v", [0.5, 0.95], 0.005).collect()}
    for g in "abc":
        vals = [v for k, v in rows if k == g]
        for q in (0.5, 0.95):
            exact = nearest_rank(vals, q)
            assert abs(got[(g, q)] - exact) <= 0.01 * abs(exact)


def test_lag_approx_within_one_percent(spark, data_dir):
    exact = {r["region"]: r for r in jobs.trail_delivery_lag(spark, f"{data_dir}/sf0.01").collect()}
    approx = {r["region"]: r for r in jobs.trail_delivery_lag_approx(spark, f"{data_dir}/sf0.01").collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert a["records"] == e["records"] and a["max_seconds"] == e["max_seconds"]
        for c in ("median_seconds", "p95_seconds"):
            assert abs(a[c] - e[c]) <= 0.01 * abs(e[c])


def test_daily_users_estimate_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    _, exact = duck(folder, reports.DAILY_ADOPTION_SQL)
    users = {r[0]: r[2] for r in exact}
    for r in jobs.daily_active_users_approx(spark, folder).collect():
        assert abs(r["users_estimate"] - users[r["day"]]) <= 0.05 * users[r["day"]]


def test_null_group_keeps_its_quantiles(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 5.0), (None, 9.0), ("x", 2.0)], "g string, v double")
    got = {(r["g"], r["_q"]): r["_value"] for r in exact_quantiles(df, ["g"], "v", [0.5]).collect()}
    assert got == {(None, 0.5): 5.0, ("x", 0.5): 2.0}


def test_one_bucket_with_most_of_the_values(spark, monkeypatch):
    from usage_lake.operators import quantiles

    # All but a few delays lie within half a percent of each other, some of them equal.
    rng = random.Random(3)
    rows = [("hot", round(1000 + 5 * rng.random(), 4)) for _ in range(4000)] + [("hot", 1002.5)] * 900 + [("hot", 1.0), ("hot", -7.0), ("b", 1001.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs, ranked, narrow = [0.001, 0.25, 0.5, 0.95], [], quantiles._narrow

    def kept(*args):
        ranked.append(narrow(*args))
        return ranked[-1]

    monkeypatch.setattr(quantiles, "_narrow", kept)
    got = {(r["g"], r["_q"]): r["_value"] for r in exact_quantiles(df, ["g"], "v", qs).collect()}
    assert got == {(g, q): nearest_rank([v for k, v in rows if k == g], q) for g in ("hot", "b") for q in qs}
    # What is left to rank in one task is a sliver of the bucket.
    assert all(r["_to"] - r["_from"] < 0.001 for r in ranked[0].collect())


def test_whole_numbers_keep_their_type(spark):
    df = spark.createDataFrame([("a", v) for v in (0, 3, 3, 9, 2**40)], "g string, v long")
    got = exact_quantiles(df, ["g"], "v", [0.2, 0.6, 1.0])
    assert dict(got.dtypes)["_value"] == "bigint" and {r["_q"]: r["_value"] for r in got.collect()} == {0.2: 0, 0.6: 3, 1.0: 2**40}
