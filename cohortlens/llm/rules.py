"""Quality rules whose cutoffs come with a statistical guarantee.

Each rule compares one measure of a text with a cutoff.  Judged documents
serve as holdout: for a candidate cutoff, the rule's false rejections among
the good ones follow a binomial law, whose exact (Clopper-Pearson) upper bound
limits the true rate.  Per stratum and rule, the strictest cutoff is used for
which this bound stays at or below the allowed rate.  Cutoffs are tested from
the loosest to the strictest, up to the first failure, so only the first wrong
one can do harm and the error probability is divided by strata x rules alone:
with probability ``1 - error`` no chosen cutoff breaks its limit anywhere.  A
stratum with too few judged documents certifies no cutoff and rejects nothing;
a warning in the log names it.
"""

from __future__ import annotations

import logging
import re
from functools import reduce
from itertools import takewhile
from math import lgamma, log
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import WORD, saved

LOG = logging.getLogger(__name__)
WORDS = re.compile(WORD)
SYMBOLS = re.compile(r"[#*$%&|<>]")
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Rules: share of the words or characters in question; higher is worse.
RULES = {
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "repeated_lines_per_word": "try_divide(n_dup_lines, n_words)",
    "chars_per_word": "try_divide(word_chars, n_words)",
}


def repeated_words(words: list[str], width: int = 3) -> int:
    """Words inside a window of ``width`` words that occurs at least twice."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    numbers: dict[str, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    windows = ids[:n]
    for k in range(1, width):
        # renumbered after each word, so the codes stay small and exact
        _, windows = np.unique(windows * len(numbers) + ids[k:n + k], return_inverse=True)
    often = np.bincount(windows)[windows] > 1
    covered = np.zeros(len(words), bool)
    for k in range(width):
        covered[k:n + k] |= often
    return int(covered.sum())


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    words = WORDS.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
    return (len(words), sum(map(len, words)), len(SYMBOLS.findall(text or "")),
            len(lines) - len(set(lines)), repeated_words(words))


def measures(text: Column) -> Column:
    """Struct of counts over each whole text (NULL: none)."""

    @F.arrow_udf(", ".join(f"{name} bigint" for name in MEASURES))
    def count(texts: pa.Array) -> pa.Array:
        columns = np.array([measure(t.as_py()) for t in texts], np.int64).reshape(-1, len(MEASURES)).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=MEASURES)

    return count(text)


def log_binomial_tail(n: int, k: int, p: float) -> float:
    """log P(X <= k) for X ~ Binomial(n, p), 0 < p < 1 and k <= n p."""
    top = lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * log(p) + (n - k) * log(1 - p)
    total = term = 1.0
    while k > 0 and term > 1e-17 * total:  # terms fall quickly below the mean
        term *= k * (1 - p) / ((n - k + 1) * p)
        total += term
        k -= 1
    return top + log(total)


def certified(n: int, k: int, limit: float, error: float) -> bool:
    """Whether the exact upper bound of a rate with ``k`` hits in ``n`` trials
    is at most ``limit``: true if so few hits would be this unlikely at it."""
    return n > 0 and k < limit * n and log_binomial_tail(n, k, limit) <= log(error)


def choose_cutoffs(judged: DataFrame, stratum: str, limit: float, error: float,
                   steps: int = 50) -> dict[tuple[str | None, str], float]:
    """The strictest certified cutoff per (stratum, rule).

    ``judged`` holds the measures and ``good`` (boolean).  Candidates are
    quantiles of each measure over the judged documents.  Only counts per
    stratum and cutoff reach the driver."""
    grid = judged.agg(*[F.percentile_approx(F.expr(rule), [i / steps for i in range(1, steps)], 10000).alias(name)
                        for name, rule in RULES.items()]).first()
    candidates = {name: sorted(set(grid[name] or ())) for name in RULES}
    hits = [F.count_if(F.expr(RULES[name]) > cut).alias(f"{name}_{i}")
            for name, cuts in candidates.items() for i, cut in enumerate(cuts)]
    rows = judged.where("good").groupBy(stratum).agg(F.count(F.lit(1)).alias("_n"), *hits).collect()
    sequences = max(1, len(rows) * len(RULES))
    chosen = {}
    for row in rows:
        for name, cuts in candidates.items():
            loosest_first = reversed(range(len(cuts)))
            passing = list(takewhile(lambda i: certified(row["_n"], row[f"{name}_{i}"], limit, error / sequences),
                                     loosest_first))
            if passing:
                chosen[row[stratum], name] = cuts[passing[-1]]
    return chosen


def filtered(docs: DataFrame, judgements: DataFrame, stratum: str = "lang",
             limit: float = 0.02, error: float = 0.05) -> DataFrame:
    """Per document: its measures, ``base_failed`` and ``kept``.

    ``judgements`` (doc_id, quality) marks good documents with 1; NULLs are
    left out.  ``limit`` is the allowed rate of good documents that one rule
    rejects within a stratum; 2% can be certified from about 300 good documents
    on.  Texts under 50 words or mostly made of repeated
    windows fail the base rules and are never kept.  A NULL stratum is a
    stratum of its own."""
    spark = docs.sparkSession
    measured = saved(docs.select("doc_id", F.col(stratum).alias("_stratum"), measures(F.col("text")).alias("_m"))
                     .select("doc_id", "_stratum", "_m.*")
                     .withColumn("base_failed", (F.col("n_words") < 50)
                                 | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))), "measures")
    good = judgements.where("quality is not null").select("doc_id", (F.col("quality") == 1).alias("good"))
    chosen = choose_cutoffs(measured.where(~F.col("base_failed")).join(good, "doc_id"), "_stratum", limit, error)
    certain = {value for value, _ in chosen}
    if bare := [row[0] for row in measured.select("_stratum").distinct().collect() if row[0] not in certain]:
        LOG.warning("no certified cutoff, only the base rules apply: %s in %s", stratum, bare)
    cuts = spark.createDataFrame(
        [(value, *[chosen.get((value, name)) for name in RULES]) for value in certain],
        "_value string, " + ", ".join(f"_cut_{name} double" for name in RULES))
    beyond = [F.coalesce(F.expr(rule) > F.col(f"_cut_{name}"), F.lit(False)) for name, rule in RULES.items()]
    rejected = reduce(or_, beyond)
    return (measured.join(cuts, F.col("_stratum").cast("string").eqNullSafe(F.col("_value")), "left")
            .select("doc_id", *MEASURES, "base_failed",
                    (~F.col("base_failed") & ~rejected).alias("kept")))
