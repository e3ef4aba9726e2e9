"""Language identification with a convolutional network over UTF-8 bytes.

Filters of several widths slide over the bytes of a window; the maximum of
each filter over the window goes to a softmax over the languages.  The network
is trained in numpy on a bounded sample of labelled windows, and applied to
every text in full: the text is cut into windows of fixed length that overlap
by the widest filter, and the windows' probabilities are averaged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

UNKNOWN = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
WINDOWS_AT_ONCE = 512


class ByteNetwork:
    """Byte embeddings, filters of widths 2 to 4, max pooling, softmax."""

    def __init__(self, languages: list[str], filters: int = 16, embedding: int = 8, seed: int = 5):
        draw = np.random.default_rng(seed)
        widest = max(WIDTHS)
        self.languages = languages
        total = filters * len(WIDTHS)
        # narrow filters are stored at the widest width; their mask keeps the rest at zero
        self.mask = np.zeros((widest, embedding, total), np.float32)
        for i, width in enumerate(WIDTHS):
            self.mask[:width, :, i * filters:(i + 1) * filters] = 1
        self.weights = {
            "bytes": draw.normal(0, 0.5, (256, embedding)),
            "filters": draw.normal(0, 0.3, self.mask.shape) * self.mask,
            "bias": np.zeros(total),
            "out": draw.normal(0, 0.1, (total, len(languages))),
            "prior": np.zeros(len(languages)),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximum of each filter per window, where it is, and the embeddings."""
        w = self.weights
        embedded = w["bytes"][windows]
        n, length, size = embedded.shape
        widest = len(w["filters"])
        spans = np.lib.stride_tricks.as_strided(
            embedded, (n, length - widest + 1, widest * size), embedded.strides, writeable=False)
        response = spans.reshape(-1, widest * size) @ w["filters"].reshape(widest * size, -1)
        response = response.reshape(n, length - widest + 1, -1)
        return response.max(1) + w["bias"], response, embedded

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        top, _, _ = self.pooled(windows)
        return softmax(np.maximum(top, 0) @ self.weights["out"] + self.weights["prior"])

    def train(self, windows: np.ndarray, targets: np.ndarray, epochs: int = 8, batch: int = 64,
              rate: float = 0.003, seed: int = 6) -> None:
        """Cross-entropy by Adam.  Only the position of each maximum gets a gradient."""
        draw = np.random.default_rng(seed)
        w = self.weights
        mean = {k: np.zeros_like(v) for k, v in w.items()}
        square = {k: np.zeros_like(v) for k, v in w.items()}
        step = 0
        for _ in range(epochs):
            order = draw.permutation(len(windows))
            for at in range(0, len(order), batch):
                rows = order[at:at + batch]
                top, response, embedded = self.pooled(windows[rows])
                hidden = np.maximum(top, 0)
                error = softmax(hidden @ w["out"] + w["prior"])
                error[np.arange(len(rows)), targets[rows]] -= 1
                error /= len(rows)
                back = (error @ w["out"].T) * (top > 0)
                grads = {"out": hidden.T @ error, "prior": error.sum(0), "bias": back.sum(0),
                         "filters": np.zeros_like(w["filters"]), "bytes": np.zeros_like(w["bytes"])}
                place = response.argmax(1)
                row = np.arange(len(rows))[:, None]
                for k in range(len(w["filters"])):
                    seen = embedded[row, place + k]
                    grads["filters"][k] = np.einsum("nfe,nf->ef", seen, back)
                    np.add.at(grads["bytes"], windows[rows][row, place + k],
                              back[:, :, None] * w["filters"][k].T[None])
                grads["filters"] *= self.mask
                step += 1
                for k, g in grads.items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    w[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and probability per text, over all of its bytes.  Without any
        known language, every text is unknown."""
        if not self.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        cut = [as_windows(t) if t and any(map(str.isalpha, t)) else np.zeros((0, WINDOW), np.uint8) for t in texts]
        owner = np.repeat(np.arange(len(texts)), [len(c) for c in cut])
        sums = np.zeros((len(texts), len(self.languages)))
        windows = np.concatenate(cut) if cut else np.zeros((0, WINDOW), np.uint8)
        for at in range(0, len(windows), WINDOWS_AT_ONCE):
            np.add.at(sums, owner[at:at + WINDOWS_AT_ONCE], self.probabilities(windows[at:at + WINDOWS_AT_ONCE]))
        out = []
        for c, s in zip(cut, sums):
            out.append((self.languages[int(s.argmax())], float(s.max() / len(c)))
                       if len(c) else (UNKNOWN, 0.0))
        return out


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def as_windows(text: str) -> np.ndarray:
    """The text's bytes in rows of WINDOW, overlapping by the widest filter
    less one; the last row is filled with zeros."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    step = WINDOW - max(WIDTHS) + 1
    rows = max(1, -(-(len(data) - max(WIDTHS) + 1) // step))
    padded = np.zeros((rows - 1) * step + WINDOW, np.uint8)
    padded[:len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::step]


def train_on(labelled: DataFrame, windows_per_language: int = 3000) -> ByteNetwork:
    """Fit a network on (doc_id, text, lang).

    The sample is bounded: per language at most ``windows_per_language``
    documents, chosen by a hash of id and text, with one window from each,
    half of them shortened so that short texts are learned as well."""
    code = F.xxhash64("doc_id", "text")
    start = F.pmod(code, F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    size = F.when(code % 2 == 0, WINDOW).otherwise(F.pmod(code, F.lit(WINDOW - 20)).cast("int") + 20)
    first = Window.partitionBy("lang").orderBy("_code", "_window")
    rows = (labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
            .select("lang", code.alias("_code"), F.col("text").substr(start, size).alias("_window"))
            .withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= windows_per_language)
            .select("lang", "_window").collect())
    rows.sort()
    languages = sorted({r["lang"] for r in rows})
    network = ByteNetwork(languages)
    if len(languages) > 1:
        windows = np.stack([as_windows(r["_window"])[0] for r in rows])
        network.train(windows, np.array([languages.index(r["lang"]) for r in rows]))
    return network


def identify(text: Column, network: ByteNetwork) -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1).  NULL texts and texts
    without a letter give 'und' with score 0."""

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found: list[tuple[str, float]] = []
        for at in range(0, len(texts), 256):
            found += network.predict(texts.slice(at, 256).to_pylist())
        return pa.StructArray.from_arrays(
            [pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
            names=["lang_pred", "score"])

    return predict(text)
