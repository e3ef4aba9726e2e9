"""Rank tests, correlation and global ranks against brute force."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.ranks import (
    approx_quantiles, auc, global_rank, mann_whitney, mid_ranks, spearman,
)


def brute_u(first, second):
    return sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in first for b in second)


def brute_midranks(values):
    order = sorted(values)
    out = {}
    for v in set(values):
        lo = order.index(v)
        hi = lo + order.count(v)
        out[v] = (lo + 1 + hi) / 2.0
    return [out[v] for v in values]


@pytest.fixture(scope="module")
def tied_sample(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 12), rnd.random() < 0.4) for _ in range(400)]
    rows += [(None, True), (5, None)]  # left out: NULL value or NULL side
    return rows, spark.createDataFrame(rows, "v int, side boolean")


def test_mann_whitney_matches_brute_force(tied_sample):
    rows, df = tied_sample
    a = [v for v, s in rows if v is not None and s is True]
    b = [v for v, s in rows if v is not None and s is False]
    r = mann_whitney(df, "v", F.col("side")).first()
    u = brute_u(a, b)
    assert r["n1"] == len(a) and r["n2"] == len(b)
    assert r["u"] == pytest.approx(u)
    assert r["effect_size"] == pytest.approx(u / (len(a) * len(b)))
    allv = a + b
    n = len(allv)
    tie = sum(allv.count(v) ** 3 - allv.count(v) for v in set(allv))
    var = len(a) * len(b) / 12 * (n + 1 - tie / (n * (n - 1)))
    z = (u - len(a) * len(b) / 2 - 0.5) / math.sqrt(var)
    assert r["z"] == pytest.approx(z)
    assert r["p_value"] == pytest.approx(0.5 * math.erfc(z / math.sqrt(2)))


def test_u_sums_to_n1_n2(tied_sample):
    _, df = tied_sample
    x = mann_whitney(df, "v", F.col("side")).first()
    y = mann_whitney(df, "v", ~F.col("side")).first()
    assert x["u"] + y["u"] == pytest.approx(x["n1"] * x["n2"])


def test_empty_sample_gives_null_statistics(spark):
    df = spark.createDataFrame([(1, True), (2, True)], "v int, side boolean")
    r = mann_whitney(df, "v", F.col("side")).first()
    assert r["n2"] == 0 and r["u"] is None and r["z"] is None and r["p_value"] is None


def test_auc_with_near_unique_scores(spark):
    rnd = random.Random(3)
    rows = [(rnd.random() + (0.3 if lab else 0.0), lab) for lab in [rnd.random() < 0.7 for _ in range(600)]]
    df = spark.createDataFrame([(s, int(lab)) for s, lab in rows], "score double, label int")
    pos = [s for s, lab in rows if lab]
    neg = [s for s, lab in rows if not lab]
    r = auc(df, "score", "label").first()
    assert r["auc"] == pytest.approx(brute_u(pos, neg) / (len(pos) * len(neg)))


def test_mid_ranks_and_spearman(spark):
    rnd = random.Random(11)
    xs = [rnd.randint(0, 9) for _ in range(120)]
    ys = [x + rnd.randint(-3, 3) for x in xs]
    df = spark.createDataFrame(list(zip(range(120), xs, ys)), "id int, x int, y int")
    got = {r["id"]: r["rx"] for r in mid_ranks(df, "x", "rx").collect()}
    want = brute_midranks(xs)
    assert all(got[i] == pytest.approx(want[i]) for i in range(120))
    rx, ry = brute_midranks(xs), brute_midranks(ys)
    mx, my = sum(rx) / 120, sum(ry) / 120
    cov = sum((a - mx) * (b - my) for a, b in zip(rx, ry))
    rho = cov / math.sqrt(sum((a - mx) ** 2 for a in rx) * sum((b - my) ** 2 for b in ry))
    r = spearman(df, "x", "y").first()
    assert r["n"] == 120 and r["rho"] == pytest.approx(rho)


def test_spearman_null_for_constant_or_tiny(spark):
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 4.0)], "x double, y double")
    assert spearman(const, "x", "y").first()["rho"] is None
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert spearman(one, "x", "y").first()["rho"] is None


def test_global_rank_is_a_permutation_in_order(spark):
    rnd = random.Random(5)
    rows = [(i, float(rnd.randint(0, 30))) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, gap double").repartition(7)
    got = [(r["g"], r["rank"]) for r in global_rank(df, ["gap", "g"]).collect()]
    want = sorted(rows, key=lambda t: (t[1], t[0]))
    assert sorted(got, key=lambda t: t[1]) == [(g, i + 1) for i, (g, _) in enumerate(want)]


def test_approx_quantiles_within_rank_tolerance(spark):
    rnd = random.Random(9)
    vals = [(rnd.randint(0, 500), rnd.random() < 0.5) for _ in range(3000)]
    df = spark.createDataFrame(vals, "v int, s boolean")
    qs = [0.1, 0.25, 0.5, 0.75, 0.9]
    for r in approx_quantiles(df, "v", F.col("s"), qs).collect():
        side = [v for v, s in vals if s == (r["side"] == "positive")]
        srt = sorted(side)
        n = len(srt)
        assert r["n"] == n
        ranks = [i + 1 for i, v in enumerate(srt) if v == r["value"]]
        assert ranks and min(abs(k - r["q"] * n) for k in ranks) <= 0.01 * n + 1
