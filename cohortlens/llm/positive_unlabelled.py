"""Quality scores learned from trusted positives and unlabelled text only.

There are no trusted negatives on the web.  Writing p for the share of good
documents (the class prior), the risk of a classifier is

    p * loss(positives, good) + max(0, loss(unlabelled, bad) - p * loss(positives, bad))

where the second part estimates the loss on bad documents.  It is kept from
going below zero, as a flexible model would otherwise overfit there.  The
prior is estimated from the same two samples: among documents that score above
a cutoff, the share of unlabelled ones over that of positives is never below
p, and comes close to it where scores are highest.

Features are frequencies of single bytes and hashed byte pairs over the whole
text, plus its length and how much its lines and words repeat.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIR_BUCKETS = 512
N_FEATURES = 256 + PAIR_BUCKETS + 4
FOLDS = 2


def text_features(text: str | None) -> np.ndarray:
    """Fixed-length description of a whole text; all zero if it is empty."""
    out = np.zeros(N_FEATURES, np.float32)
    if not text:
        return out
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    singles = np.bincount(data, minlength=256)
    out[:256] = np.sqrt(singles / len(data))
    if len(data) > 1:
        pairs = (data[:-1].astype(np.uint32) * 40503 + data[1:] * np.uint32(9973)) % PAIR_BUCKETS
        out[256:-4] = np.sqrt(np.bincount(pairs, minlength=PAIR_BUCKETS) / len(pairs))
    words, lines = text.split(), text.split("\n")
    out[-4:] = (np.log1p(len(words)) / 10, len(set(words)) / max(1, len(words)),
                sum(map(eq, words, words[1:])) / max(1, len(words)), len(set(lines)) / len(lines))
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class Scorer:
    """One hidden layer on standardised features."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, hidden: int = 24, seed: int = 3):
        draw = np.random.default_rng(seed)
        self.mean, self.scale = mean, scale
        self.weights = [draw.normal(0, 1 / np.sqrt(len(mean)), (len(mean), hidden)).astype(np.float32),
                        np.zeros(hidden, np.float32),
                        draw.normal(0, 1 / np.sqrt(hidden), hidden).astype(np.float32),
                        np.zeros(1, np.float32)]

    def margin(self, features: np.ndarray) -> np.ndarray:
        first, shift, last, bias = self.weights
        return np.maximum((features - self.mean) / self.scale @ first + shift, 0) @ last + bias

    def score(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.margin(features))

    def fit(self, positive: np.ndarray, unlabelled: np.ndarray, prior: float | None,
            steps: int = 1500, batch: int = 256, rate: float = 0.001, seed: int = 4) -> None:
        """Minimise the non-negative risk; without a ``prior``, tell positives
        from unlabelled rows (equal weight), which serves to estimate it."""
        draw = np.random.default_rng(seed)
        mean = [np.zeros_like(w) for w in self.weights]
        square = [np.zeros_like(w) for w in self.weights]
        for step in range(1, steps + 1):
            rows = draw.integers(0, len(unlabelled), batch)
            p = positive[draw.integers(0, len(positive), len(rows))]
            both = np.concatenate([p, unlabelled[rows]])
            s = self.score(both)
            good, all_rows = s[:len(rows)], s[len(rows):]
            # slopes of the logistic loss: score - 1 for 'good', score for 'bad'
            if prior is None:
                slope = np.concatenate([good - 1, all_rows])
            else:
                bad_loss = -np.log1p(-all_rows + 1e-7).mean() + prior * np.log1p(-good + 1e-7).mean()
                slope = (np.concatenate([prior * (good - 1) - prior * good, all_rows]) if bad_loss >= 0
                         else np.concatenate([prior * good, -all_rows]))
            for i, g in enumerate(self.gradients(both, (slope / len(rows)).astype(np.float32))):
                g = g + 1e-4 * self.weights[i]
                mean[i] += 0.1 * (g - mean[i])
                square[i] += 0.001 * (g * g - square[i])
                self.weights[i] -= (rate * (mean[i] / (1 - 0.9 ** step))
                                    / (np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8))

    def gradients(self, features: np.ndarray, slope: np.ndarray) -> list[np.ndarray]:
        first, shift, last, _ = self.weights
        x = (features - self.mean) / self.scale
        inner = x @ first + shift
        back = slope[:, None] * last * (inner > 0)
        return [x.T @ back, back.sum(0), np.maximum(inner, 0).T @ slope, slope.sum(keepdims=True)]


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray, least_share: float = 0.2) -> float:
    """Share of good rows among the unlabelled, from scores of both samples
    that the scorer was not fitted on."""
    above = [(np.mean(unlabelled >= cut), np.mean(positive >= cut))
             for cut in np.quantile(positive, np.linspace(0, 1 - least_share, 40))]
    # the least of many noisy ratios would be too low: compare upper bounds
    slack = 1 / np.sqrt(len(positive)) + 1 / np.sqrt(len(unlabelled))
    of_unlabelled, of_positive = min(above, key=lambda share: (share[0] + slack) / share[1])
    return float(np.clip(of_unlabelled / of_positive, 0.01, 0.99))


def train_scorer(positive: np.ndarray, unlabelled: np.ndarray) -> tuple[Scorer, float]:
    """Fit on two feature arrays; also returns the estimated prior, the mean
    over both halves of the samples, each scored by the other half's model."""
    both = np.concatenate([positive, unlabelled])
    mean, scale = both.mean(0), both.std(0) + 1e-3
    priors = []
    for fold in range(FOLDS):
        probe = Scorer(mean, scale)
        probe.fit(positive[fold::FOLDS], unlabelled[fold::FOLDS], None, steps=400)
        rest = (fold + 1) % FOLDS
        priors.append(estimate_prior(probe.score(positive[rest::FOLDS]), probe.score(unlabelled[rest::FOLDS])))
    prior = float(np.mean(priors))
    scorer = Scorer(mean, scale)
    scorer.fit(positive, unlabelled, prior)
    return scorer, prior


def sample_features(docs: DataFrame, ids: DataFrame, size: int) -> np.ndarray:
    """Features of at most ``size`` documents, chosen by a hash of their id."""
    chosen = ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t.as_py()).astype(np.float16).tobytes() for t in texts], pa.binary())

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by size
            .select("doc_id", packed("text").alias("f")).orderBy("doc_id", "f").limit(size).collect())
    return np.stack([np.frombuffer(r["f"], np.float16).astype(np.float32) for r in rows]) if rows \
        else np.zeros((0, N_FEATURES), np.float32)


def train_on(docs: DataFrame, trusted: DataFrame, judged: DataFrame, sample: int = 8000) -> Scorer | None:
    """Fit on ``docs``: ids in ``trusted`` are good, ids outside ``judged`` are
    unlabelled.  Each side is a sample of at most ``sample`` documents.  None
    if either side is empty."""
    ids = docs.select("doc_id")
    positive = sample_features(docs, ids.join(trusted, "doc_id", "left_semi"), sample)
    unlabelled = sample_features(docs, ids.join(judged, "doc_id", "left_anti"), sample)
    if min(len(positive), len(unlabelled)) < FOLDS:
        return None
    return train_scorer(positive, unlabelled)[0]


def quality_score(text: Column, scorer: Scorer | None) -> Column:
    """Probability that a whole text is good (NULL counts as empty; 0.5 from
    an untrained scorer)."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if scorer is None or not len(texts):
            return pa.array([0.5] * len(texts), pa.float64())
        return pa.array(scorer.score(np.stack([text_features(t.as_py()) for t in texts])).astype(np.float64))

    return score(text)
