"""Fixed-effects logistic regression of the outcome on review features.

* ``stratified_split``: reproducible train/test split that keeps class shares;
  rows are ordered per class by a seeded hash of their id, ranked without a
  global sort (see :mod:`cohortlens.operators.ranks`), and the first
  round(test_share x class size) go to test.
* ``standardize``: z-score parameters from the training rows (population SD).
* ``fixed_effects_logit``: L2-penalised logistic regression on standardised
  features plus one effect per group, minimising 0.5 |w|^2 + C sum(loss); the
  intercept is not penalised.  Newton steps eliminate the group effects: each
  group's effect follows from its own sums and the step of the few shared
  weights.  Effects stay in a table with one row per group, so there may be
  millions of groups; only sums over all of them reach the driver.
* ``score_auc``: AUC of the fitted model on the test rows via a rank sum.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.ranks import auc, default_buckets, running_below
from cohortlens.session import work_root

MODEL_FEATURES = ["log_playtime", "log_review_len", "log_votes_up", "has_funny"]


def modelling_rows(df: DataFrame, label: str = "voted_up",
                   features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Rows with a label and every feature present; label as 1/0, flags as 1/0."""
    cond = F.col(label).isNotNull()
    for f in features:
        cond = cond & F.col(f).isNotNull()
    casts = {f: F.col(f).cast("double") for f in features}
    return df.where(cond).withColumns({"label": F.col(label).cast("int"), **casts})


def stratified_split(rows: DataFrame, id_col: str = "recommendationid", label: str = "label",
                     test_share: float = 0.25, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train'/'test') keeping each class's test count at
    round(test_share x class size).  Depends only on ids, labels and seed."""
    h = F.xxhash64(F.col(id_col), F.lit(seed))
    bits = max(10, default_buckets(rows).bit_length())
    keyed = rows.withColumn("_h", h)
    ranked = running_below(keyed, ["_h", id_col], {"_one": F.lit(1)},
                           F.shiftright(F.col("_h"), 64 - bits), partition=[label])
    sizes = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))  # one row per class
    n_test = F.round(F.col("_n") * test_share)
    out = ranked.join(F.broadcast(sizes), label).withColumn(
        "split", F.when(F.col("_one_below") < n_test, F.lit("test")).otherwise(F.lit("train")))
    return out.drop("_h", "_one_below", "_n")


def standardize(train: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """One row per feature in the given order: n_train, mean, population sd."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, f in enumerate(features):
        aggs += [F.avg(f).alias(f"m{i}"), F.stddev_pop(f).alias(f"s{i}")]
    rows = [F.struct(F.lit(f).alias("feature"), F.col("n").alias("n_train"),
                     F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("sd"))
            for i, f in enumerate(features)]
    return train.agg(*aggs).select(F.inline(F.array(*rows)))


def apply_standardization(df: DataFrame, params: DataFrame,
                          features: Sequence[str] = MODEL_FEATURES, suffix: str = "_z") -> DataFrame:
    """Add z-scores (x - mean) / sd; NULL where sd is 0.  ``params`` holds one
    row per feature, so it is read as a bounded list."""
    p = {r["feature"]: (r["mean"], r["sd"]) for r in params.collect()}
    out = {}
    for f in features:
        mean, sd = p[f]
        out[f + suffix] = (F.col(f) - F.lit(mean)) / F.lit(sd) if sd else F.lit(None).cast("double")
    return df.withColumns(out)


@dataclass
class FittedLogit:
    weights: np.ndarray      # one per feature, then the intercept
    effects: DataFrame       # (_group, _effect), one row per group seen in training
    features: list[str]
    n_train: int
    params: DataFrame

    def coefficients(self) -> list[float]:
        return [float(w) for w in self.weights[:-1]]


def _z_scores(rows: DataFrame, params: DataFrame, features: Sequence[str]) -> DataFrame:
    """Standardised features; a feature without spread counts as 0."""
    return apply_standardization(rows, params, features).withColumns(
        {f + "_z": F.coalesce(F.col(f + "_z"), F.lit(0.0)) for f in features})


def _linear(weights: np.ndarray, features: Sequence[str]) -> Column:
    """Log odds of a row without its group's effect."""
    eta = F.lit(float(weights[-1]))
    for w, f in zip(weights, features):
        eta = eta + F.lit(float(w)) * F.col(f + "_z")
    return eta


def _group_sums(train: DataFrame, effects: DataFrame, weights: np.ndarray, features: Sequence[str],
                C: float) -> DataFrame:
    """Per group, with its effect: the loss and its first and second
    derivatives by the shared weights (g0.., h0_0..; the intercept is last)."""
    rows = (train.join(effects, F.col("_g").eqNullSafe(F.col("_group")))
            .withColumn("_eta", _linear(weights, features) + F.col("_effect"))
            .withColumn("_p", 1 / (1 + F.exp(-F.col("_eta")))))
    inputs = [F.col(f + "_z") for f in features] + [F.lit(1.0)]
    curve = F.col("_p") * (1 - F.col("_p"))
    loss = F.greatest("_eta", F.lit(0.0)) + F.log1p(F.exp(-F.abs("_eta"))) - F.col("label") * F.col("_eta")
    sums = {"loss": loss}
    for i, x in enumerate(inputs):
        sums[f"g{i}"] = (F.col("_p") - F.col("label")) * x
        sums |= {f"h{i}_{j}": curve * x * inputs[j] for j in range(i, len(inputs))}
    return rows.groupBy("_group").agg(F.first("_effect").alias("_effect"),
                                      *[(C * F.sum(v)).alias(k) for k, v in sums.items()])


def _newton_system(groups: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Objective, gradient and curvature by the shared weights, once every
    group's effect follows them."""
    n = len(weights)
    last = n - 1
    own_slope = F.col("_effect") + F.col(f"g{last}")
    own_curve = 1 + F.col(f"h{last}_{last}")
    cross = [F.col(f"h{i}_{last}") for i in range(n)]
    sums = [F.sum(F.col("loss") + F.col("_effect") ** 2 / 2)]
    sums += [F.sum(F.col(f"g{i}") - cross[i] * own_slope / own_curve) for i in range(n)]
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    sums += [F.sum(F.col(f"h{i}_{j}") - cross[i] * cross[j] / own_curve) for i, j in pairs]
    found = np.array([x or 0.0 for x in groups.agg(*[s.alias(f"s{k}") for k, s in enumerate(sums)]).first()])
    penalised = np.r_[np.ones(last), 0.0]
    curvature = np.diag(penalised)
    for (i, j), value in zip(pairs, found[n + 1:]):
        curvature[i, j] += value
        curvature[j, i] = curvature[i, j]
    return found[0] + (weights[:-1] ** 2).sum() / 2, found[1:n + 1] + penalised * weights, curvature


def fixed_effects_logit(split: DataFrame, group: str = "app_id",
                        features: Sequence[str] = MODEL_FEATURES, C: float = 1.0,
                        max_iter: int = 50, tol: float = 1e-6) -> FittedLogit:
    """Fit on the 'train' rows of ``split``; groups unseen in training have no
    effect when scored.  A NULL group is a group of its own.

    Ends when no shared weight moves by more than ``tol``.  A step that makes
    the objective worse is halved."""
    work_root(split.sparkSession)  # effects are checkpointed in the shared folder
    train = split.where(F.col("split") == "train")
    params = standardize(train, features)
    train = _z_scores(train, params, features).select(
        F.col(group).alias("_g"), F.col("label").cast("double").alias("label"), *[f + "_z" for f in features]).persist()
    n, last = len(features) + 1, len(features)
    weights, step, best = np.zeros(n), np.zeros(n), np.inf
    effects = train.groupBy(F.col("_g").alias("_group")).agg(F.lit(0.0).alias("_effect"))
    reached, moves, share = weights, None, 1.0
    for _ in range(max_iter):
        groups = _group_sums(train, effects, weights, features, C).checkpoint()
        objective, slope, curvature = _newton_system(groups, weights)
        if objective <= best * (1 + 1e-12):
            best, reached, share = objective, weights, 1.0
            step = np.linalg.lstsq(curvature, slope, rcond=None)[0]
            follows = F.col("_effect") + F.col(f"g{last}")
            for i in range(n):
                follows = follows - F.lit(float(step[i])) * F.col(f"h{i}_{last}")
            moves = groups.select("_group", "_effect", (follows / (1 + F.col(f"h{last}_{last}"))).alias("_move"))
        else:
            share /= 2
        weights = reached - share * step
        effects = moves.select("_group", (F.col("_effect") - share * F.col("_move")).alias("_effect"))
        if np.abs(share * step).max() < tol:
            break
    n_train = train.count()
    train.unpersist()
    return FittedLogit(weights, effects, list(features), n_train, params)


def odds_ratios(fit: FittedLogit, spark) -> DataFrame:
    """exp(weight) per standardised feature, ranked from the smallest."""
    rows = [(f, float(c)) for f, c in zip(fit.features, fit.coefficients())]
    coef = spark.createDataFrame(rows, "feature string, weight double")
    ranked = coef.withColumn("odds_ratio", F.exp("weight"))
    from pyspark.sql.window import Window
    w = Window.orderBy("odds_ratio", "feature")  # bounded: one row per feature
    return ranked.select("feature", "odds_ratio", F.row_number().over(w).alias("rank"))


def score(fit: FittedLogit, rows: DataFrame, group: str = "app_id") -> DataFrame:
    """Add ``score`` = fitted probability of the positive class."""
    known = _z_scores(rows, fit.params, fit.features).join(
        fit.effects, F.col(group).eqNullSafe(F.col("_group")), "left")
    log_odds = _linear(fit.weights, fit.features) + F.coalesce("_effect", F.lit(0.0))
    return known.withColumn("score", 1 / (1 + F.exp(-log_odds))).drop("_group", "_effect")


def score_auc(fit: FittedLogit, split: DataFrame, group: str = "app_id") -> DataFrame:
    """Test AUC beside the majority-class share of all modelling rows."""
    test = split.where(F.col("split") == "test")
    a = auc(score(fit, test, group), "score", "label")
    p = split.agg(F.avg("label").alias("p"), F.count_if(F.col("split") == "train").alias("n_train"),
                  F.count_if(F.col("split") == "test").alias("n_test"))
    pp = p.select(F.struct("p", "n_train", "n_test")).scalar()
    return a.select(pp["n_train"].alias("n_train"), pp["n_test"].alias("n_test"), "auc",
                    F.greatest(pp["p"], 1 - pp["p"]).alias("majority_share"))
