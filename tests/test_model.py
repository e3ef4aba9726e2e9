"""Split, standardisation and the fixed-effects logit against NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import model
from cohortlens.plans import statistics


@pytest.fixture(scope="module")
def split_rows(spark, sf001):
    return statistics._model_split(spark, sf001).persist()


def test_split_keeps_class_shares(split_rows):
    per = split_rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"),
                                          F.count_if(F.col("split") == "test").alias("t")).collect()
    for r in per:
        assert abs(r["t"] - 0.25 * r["n"]) <= 1
    assert split_rows.where(~F.col("split").isin("train", "test")).count() == 0
    assert split_rows.select("recommendationid").distinct().count() == split_rows.count()


def test_split_ignores_partitioning_and_order(spark, sf001, split_rows):
    from cohortlens.operators.model import MODEL_FEATURES, modelling_rows, stratified_split
    from cohortlens.plans.inputs import reviews
    df = reviews(spark, sf001, ["recommendationid", "app_id", "voted_up"], MODEL_FEATURES)
    again = stratified_split(modelling_rows(df).repartition(13).orderBy(F.rand(1)))
    a = {r["recommendationid"]: r["split"] for r in split_rows.collect()}
    b = {r["recommendationid"]: r["split"] for r in again.collect()}
    assert a == b


def test_standardize_uses_population_sd(split_rows):
    train = split_rows.where(F.col("split") == "train").toPandas()
    got = {r["feature"]: r for r in model.standardize(split_rows.where(F.col("split") == "train")).collect()}
    assert list(got) == model.MODEL_FEATURES
    for f in model.MODEL_FEATURES:
        x = train[f].astype(float).to_numpy()
        assert got[f]["n_train"] == len(x)
        assert got[f]["mean"] == pytest.approx(x.mean())
        assert got[f]["sd"] == pytest.approx(x.std(ddof=0))


def newton_logit(X, y, C, iters=50):
    """Minimise 0.5 |w|^2 + C sum log(1 + exp(-s (Xw + b))), b unpenalised."""
    n, d = X.shape
    A = np.hstack([X, np.ones((n, 1))])
    theta = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[-1, -1] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-A @ theta))
        grad = reg @ theta + C * A.T @ (p - y)
        hess = reg + C * (A.T * (p * (1 - p))) @ A + 1e-12 * np.eye(d + 1)
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.abs(step).max() < 1e-10:
            break
    return theta


def test_logit_matches_numpy_optimum(spark, split_rows):
    fit = model.fixed_effects_logit(split_rows)
    got = dict(zip(fit.features, fit.coefficients()))
    train = split_rows.where(F.col("split") == "train").toPandas()
    params = {r["feature"]: (r["mean"], r["sd"]) for r in fit.params.collect()}
    Z = np.column_stack([(train[f].astype(float) - params[f][0]) / params[f][1] for f in model.MODEL_FEATURES])
    games = sorted(train["app_id"].astype(str).unique())
    G = (train["app_id"].astype(str).to_numpy()[:, None] == np.array(games)[None, :]).astype(float)
    theta = newton_logit(np.hstack([Z, G]), train["label"].to_numpy(float), C=1.0)
    for i, f in enumerate(model.MODEL_FEATURES):
        assert np.exp(got[f]) == pytest.approx(np.exp(theta[i]), rel=0.01)
    ranked = model.odds_ratios(fit, spark).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == [1, 2, 3, 4]
    assert [r["odds_ratio"] for r in ranked] == sorted(r["odds_ratio"] for r in ranked)


def test_auc_matches_brute_force(spark, split_rows):
    fit = model.fixed_effects_logit(split_rows)
    r = model.score_auc(fit, split_rows).first()
    scored = model.score(fit, split_rows.where(F.col("split") == "test")).select("score", "label").toPandas()
    pos = scored[scored.label == 1].score.to_numpy()
    neg = scored[scored.label == 0].score.to_numpy()
    brute = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert r["auc"] == pytest.approx(brute)
    p = split_rows.agg(F.avg("label")).first()[0]
    assert r["majority_share"] == pytest.approx(max(p, 1 - p))
    assert r["n_train"] + r["n_test"] == split_rows.count()


def test_planted_effect_is_recovered(spark):
    rng = np.random.default_rng(0)
    n = 4000
    g = rng.integers(0, 5, n)
    x = rng.normal(size=n)
    logit = 1.2 * x + (g - 2) * 0.8
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    rows = [(f"r{i}", int(g[i]), bool(y[i]), float(x[i]), 1.0, 0.5, bool(i % 3 == 0)) for i in range(n)]
    df = spark.createDataFrame(rows, "recommendationid string, app_id bigint, voted_up boolean, "
                                     "log_playtime double, log_review_len double, log_votes_up double, has_funny boolean")
    split = model.stratified_split(model.modelling_rows(df)).persist()
    fit = model.fixed_effects_logit(split)
    coef = dict(zip(fit.features, fit.coefficients()))
    assert coef["log_playtime"] == pytest.approx(1.2, rel=0.15)
    assert model.score_auc(fit, split).first()["auc"] > 0.7


def test_many_small_groups_match_the_optimum(spark):
    """600 groups of a few rows each, one without an id and some with one outcome only."""
    rng = np.random.default_rng(3)
    n = 3000
    g = rng.integers(0, 600, n)
    x = rng.normal(size=(n, 2))
    y = (rng.random(n) < 1 / (1 + np.exp(-(0.8 * x[:, 0] - 0.5 * x[:, 1] + rng.normal(size=600)[g])))).astype(int)
    rows = [(None if g[i] == 0 else int(g[i]), int(y[i]), float(x[i, 0]), float(x[i, 1]), "train") for i in range(n)]
    split = spark.createDataFrame(rows, "app_id bigint, label int, a double, b double, split string")
    fit = model.fixed_effects_logit(split, features=["a", "b"])
    z = (x - x.mean(0)) / x.std(0)
    theta = newton_logit(np.hstack([z, (g[:, None] == np.arange(600)).astype(float)]), y.astype(float), C=1.0)
    assert fit.weights == pytest.approx(theta[[0, 1, -1]], abs=1e-5)
    effects = {r["_group"] or 0: r["_effect"] for r in fit.effects.collect()}
    assert len(effects) == len(set(g.tolist()))
    assert all(effects[k] == pytest.approx(theta[2 + k], abs=1e-5) for k in effects)
