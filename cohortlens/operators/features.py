"""Per-review derived measures and binning.

``derive_features`` adds the measures every statistical chapter shares.
All of them are row-wise built-in expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import clip_low, col, count_where, log1p_nonneg, share

FEATURE_COLUMNS = [
    "hours_at_review", "played_after_hrs", "review_len", "log_playtime",
    "log_review_len", "log_votes_up", "has_funny",
]


def feature_exprs() -> dict[str, Column]:
    """Derived measures as expressions over clean review columns.

    * hours_at_review = playtime_at_review / 60
    * played_after_hrs = max(playtime_forever - playtime_at_review, 0) / 60
    * review_len = code points of review (CRLF counts two), 0 for NULL text
    * log_* = ln(1 + x), NULL for NULL or negative x
    * has_funny = votes_funny >= 1
    """
    review_len = F.coalesce(F.length("review"), F.lit(0))
    after = clip_low(F.col("playtime_forever") - F.col("playtime_at_review"), 0)
    return {
        "hours_at_review": F.col("playtime_at_review") / F.lit(60.0),
        "played_after_hrs": after / F.lit(60.0),
        "review_len": review_len,
        "log_playtime": log1p_nonneg("playtime_at_review"),
        "log_review_len": log1p_nonneg(review_len),
        "log_votes_up": log1p_nonneg("votes_up"),
        "has_funny": F.col("votes_funny") >= 1,
    }


def derive_features(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    exprs = feature_exprs()
    return df.withColumns({n: exprs[n] for n in (names or FEATURE_COLUMNS)})


# Playtime-at-review buckets in minutes (left-closed, right-open).
PLAYTIME_EDGES = [0, 30, 60, 120, 600, 3000, None]
PLAYTIME_LABELS = ["<30m", "30-60m", "1-2h", "2-10h", "10-50h", "50h+"]
# Library-size buckets in games owned; 0 marks a private profile.
LIBRARY_EDGES = [1, 10, 50, 200, None]
LIBRARY_LABELS = ["1-9", "10-49", "50-199", "200+"]


def bucket_index(c: str | Column, edges: Sequence[float | None]) -> Column:
    """Index of the left-closed, right-open bin holding x (None = no upper
    limit); NULL for NULL or out-of-range x."""
    x = col(c)
    expr = None
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        cond = x >= lo if hi is None else (x >= lo) & (x < hi)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def bucketize(df: DataFrame, c: str, edges: Sequence[float | None],
              labels: Sequence[str], idx_name: str = "bucket_idx",
              label_name: str = "bucket") -> DataFrame:
    idx = bucket_index(c, edges)
    label = F.element_at(F.array(*[F.lit(s) for s in labels]), idx + 1)
    return df.withColumn(idx_name, idx.cast("int")).withColumn(label_name, label)


def sentinel_coverage(df: DataFrame, c: str = "num_games_owned", sentinel: int = 0) -> DataFrame:
    """Rows with a usable value (>= sentinel + 1), hidden ones (= sentinel) and
    missing ones (NULL or below the sentinel), with shares of all rows."""
    x = F.col(c)
    return df.agg(
        F.count(F.lit(1)).alias("n_total"),
        count_where(x >= sentinel + 1).alias("n_usable"),
        count_where(x == sentinel).alias("n_hidden"),
        count_where(x.isNull() | (x < sentinel)).alias("n_missing"),
    ).select(
        "n_total", "n_usable", "n_hidden", "n_missing",
        share(F.col("n_usable"), F.col("n_total")).alias("usable_share"),
        share(F.col("n_hidden"), F.col("n_total")).alias("hidden_share"),
    )


def usable_rows(df: DataFrame, c: str = "num_games_owned", sentinel: int = 0) -> DataFrame:
    return df.where(F.col(c) >= sentinel + 1)
