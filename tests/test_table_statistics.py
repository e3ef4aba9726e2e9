"""Jobs without SQL, checked on the sf0.01 tables against exact computations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.plans import statistics
from cohortlens.plans.inputs import reviews


@pytest.fixture(scope="module")
def lengths(spark, sf001):
    df = reviews(spark, sf001, ["app_id", "voted_up"], ["review_len"]).where(F.col("voted_up").isNotNull())
    return df.toPandas()


def within_tolerance(values, picked, q, slack):
    srt = np.sort(values)
    n = len(srt)
    ranks = np.nonzero(srt == picked)[0] + 1
    return len(ranks) > 0 and np.min(np.abs(ranks - q * n)) <= slack(n)


def test_approx_length_quantiles(spark, sf001, lengths):
    for r in statistics.approx_length_quantiles(spark, sf001).collect():
        side = lengths[lengths.voted_up == (r["side"] == "positive")].review_len.to_numpy()
        assert r["n"] == len(side)
        assert within_tolerance(side, r["value"], r["q"], lambda n: 0.01 * n + 1)


def test_approx_within_game_length_gap(spark, sf001, lengths):
    exact = {r["app_id"]: r for r in statistics.within_game_length_gap(spark, sf001).collect()}
    approx = {r["app_id"]: r for r in statistics.approx_within_game_length_gap(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for app, r in approx.items():
        assert (r["n_pos"], r["n_neg"]) == (exact[app]["n_pos"], exact[app]["n_neg"])
        g = lengths[lengths.app_id == app]
        for side, col in ((True, "median_pos"), (False, "median_neg")):
            vals = g[g.voted_up == side].review_len.to_numpy()
            n = len(vals)
            assert within_tolerance(vals, r[col], 0.5, lambda n: 0.01 * n + 1)
        assert r["gap"] == pytest.approx(r["median_neg"] - r["median_pos"])


def test_length_mann_whitney_on_tables(spark, sf001, lengths):
    r = statistics.length_mann_whitney(spark, sf001).first()
    neg = lengths[~lengths.voted_up].review_len.to_numpy()
    pos = lengths[lengths.voted_up].review_len.to_numpy()
    pos_sorted = np.sort(pos)
    below = np.searchsorted(pos_sorted, neg, side="left")
    ties = np.searchsorted(pos_sorted, neg, side="right") - below
    u = float(below.sum() + 0.5 * ties.sum())
    assert (r["n_neg"], r["n_pos"]) == (len(neg), len(pos))
    assert r["u"] == pytest.approx(u)
    assert r["effect_size"] == pytest.approx(u / (len(neg) * len(pos)))
    allv = np.concatenate([neg, pos])
    _, t = np.unique(allv, return_counts=True)
    n = len(allv)
    var = len(neg) * len(pos) / 12 * (n + 1 - float((t.astype(float) ** 3 - t).sum()) / (n * (n - 1)))
    z = (u - len(neg) * len(pos) / 2 - 0.5) / math.sqrt(var)
    assert r["z"] == pytest.approx(z)
    assert r["p_value"] == pytest.approx(0.5 * math.erfc(z / math.sqrt(2)), rel=1e-6)
