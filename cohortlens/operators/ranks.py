"""Ranks, rank tests and rank correlation without a global sort in one task.

A window ordered over a whole table runs in a single task.  Instead, rows
are assigned to buckets that are monotone in the sort order (approximate
quantile boundaries of the leading sort value, or the top bits of a uniform
hash); a small per-bucket table gives each bucket's offset, and a window
runs only inside each bucket.  Rank tests first reduce the input to one row
per distinct value with partial aggregation, so heavy ties cost nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.functions.stats import normal_upper_tail
from cohortlens.session import work_root

LEAST_BUCKETS = 256


def default_buckets(df: DataFrame) -> int:
    """Buckets grow with the shuffle partitions set for the data's size."""
    return max(LEAST_BUCKETS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _ensure_checkpoint_dir(df: DataFrame) -> None:
    work_root(df.sparkSession)


def quantile_bucket(df: DataFrame, value: str, n_buckets: int | None = None) -> Column:
    """Bucket index that never decreases with ``value``: the number of
    approximate quantile boundaries strictly below it.

    The ``n_buckets - 1`` boundaries are computed by one aggregation job and
    embedded as a literal array, as a range partitioner samples its bounds;
    their number is a parameter, not a function of the data size."""
    n_buckets = n_buckets or default_buckets(df)
    qs = [i / n_buckets for i in range(1, n_buckets)]
    row = df.select(F.percentile_approx(F.col(value).cast("double"), qs, 10000)).first()
    bounds = sorted(set(row[0])) if row is not None and row[0] is not None else []
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(float(b)) for b in bounds])
    v = F.col(value).cast("double")
    return F.size(F.filter(arr, lambda b: b < v))


def running_below(df: DataFrame, order: Sequence[str], weights: dict[str, Column],
                  bucket: Column, partition: Sequence[str] = ()) -> DataFrame:
    """For each row, the sum of each weight over the rows that come strictly
    before it in ``order`` (within ``partition``), as ``<name>_below``.

    ``order`` must be a total order within each partition, and ``bucket``
    must never decrease along it.
    """
    part = list(partition)
    t = df.withColumns({"_b": bucket, **{f"_w_{k}": c for k, c in weights.items()}})
    totals = t.groupBy(*part, "_b").agg(*[F.sum(f"_w_{k}").alias(f"_t_{k}") for k in weights])
    # bounded: one row per bucket (and partition value)
    before = Window.partitionBy(*part).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, "_b", *[
        F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0)).alias(f"_o_{k}") for k in weights])
    inside = Window.partitionBy(*part, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = t.withColumns({f"_l_{k}": F.coalesce(F.sum(f"_w_{k}").over(inside), F.lit(0))
                           for k in weights})
    joined = local.join(F.broadcast(offsets), [*part, "_b"])
    out = joined.withColumns({f"{k}_below": F.col(f"_o_{k}") + F.col(f"_l_{k}") for k in weights})
    return out.drop("_b", *[f"_{p}_{k}" for k in weights for p in ("w", "o", "l")])


def global_rank(df: DataFrame, order: Sequence[str], name: str = "rank",
                n_buckets: int | None = None) -> DataFrame:
    """1-based row number over the whole table in ``order`` (a total order;
    the first column must be numeric)."""
    _ensure_checkpoint_dir(df)
    df = df.checkpoint()
    bucket = quantile_bucket(df, order[0], n_buckets)
    ranked = running_below(df, order, {"_one": F.lit(1)}, bucket)
    return ranked.withColumn(name, (F.col("_one_below") + 1).cast("int")).drop("_one_below")


def ranked_gaps(gaps: DataFrame, group: str = "app_id", gap: str = "gap") -> DataFrame:
    """Groups ranked by gap (1 = smallest; ties by group id), flagging gap > 0."""
    ranked = global_rank(gaps.select(group, gap), [gap, group])
    return ranked.select(group, gap, "rank", (F.col(gap) > 0).alias("consistent"))


def mid_ranks(df: DataFrame, value: str, name: str, n_buckets: int | None = None) -> DataFrame:
    """Add the mid-rank of ``value`` (tied values share their average rank);
    rows with NULL value get NULL."""
    _ensure_checkpoint_dir(df)
    counts = (df.where(F.col(value).isNotNull()).groupBy(value)
              .agg(F.count(F.lit(1)).alias("_c")).checkpoint())
    below = running_below(counts, [value], {"_n": F.col("_c")}, quantile_bucket(counts, value, n_buckets))
    ranks = below.select(value, (F.col("_n_below") + (F.col("_c") + 1) / 2.0).alias(name))
    return df.join(ranks, value, "left")


def rank_sum(df: DataFrame, value: str, first: Column, n_buckets: int | None = None) -> DataFrame:
    """Mann-Whitney U of the ``first`` sample against the rest, one row.

    Rows with NULL value or NULL ``first`` are left out.  u counts pairs in
    which the first-sample value is larger, ties counting one half;
    ``tie_term`` is sum(t^3 - t) over groups of equal values.
    """
    _ensure_checkpoint_dir(df)
    rows = df.where(F.col(value).isNotNull() & first.isNotNull())
    # one row per distinct value, materialised once: the bucket boundaries
    # and the rank sum both read it
    counts = (rows.groupBy(value).agg(F.count_if(first).alias("a"), F.count_if(~first).alias("b"))
              .checkpoint())
    below = running_below(counts, [value], {"b": F.col("b")},
                          quantile_bucket(counts, value, n_buckets))
    t = (F.col("a") + F.col("b")).cast("double")
    return below.agg(
        F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("n1"),
        F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("n2"),
        F.sum(F.col("a").cast("double") * (F.col("b_below") + F.col("b") / 2.0)).alias("u"),
        F.sum(t * t * t - t).alias("tie_term"),
    )


def mann_whitney(df: DataFrame, value: str, first: Column) -> DataFrame:
    """One-sided ("first is greater") Mann-Whitney test with the normal
    approximation, tie correction and continuity correction.

    Returns n_first, n_second, u, effect_size = u / (n1 n2), z and the upper
    tail p-value; statistics are NULL when a sample is empty.
    """
    s = rank_sum(df, value, first)
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    n = n1 + n2
    both = (F.col("n1") > 0) & (F.col("n2") > 0)
    var = n1 * n2 / 12.0 * (n + 1 - F.try_divide(F.col("tie_term"), n * (n - 1)))
    z = F.try_divide(F.col("u") - n1 * n2 / 2.0 - 0.5, F.sqrt(var))
    out = s.select(
        "n1", "n2",
        F.when(both, F.col("u")).alias("u"),
        F.when(both, F.try_divide(F.col("u"), n1 * n2)).alias("effect_size"),
        F.when(both & (var > 0), z).alias("z"),
    )
    return out.withColumn("p_value", normal_upper_tail(F.col("z")))


def auc(scored: DataFrame, score: str, label: str) -> DataFrame:
    """Area under the ROC curve: share of (positive, negative) pairs in which
    the positive scores higher, ties one half.  One row: n_pos, n_neg, auc."""
    s = rank_sum(scored, score, F.col(label) == 1)
    return s.select(F.col("n1").alias("n_pos"), F.col("n2").alias("n_neg"),
                    F.try_divide(F.col("u"), F.col("n1").cast("double") * F.col("n2")).alias("auc"))


def spearman(df: DataFrame, x: str, y: str) -> DataFrame:
    """Spearman's rho of x and y over rows where both are non-null: Pearson
    correlation of mid-ranks.  NULL for fewer than two rows or a constant side.
    One row: n, rho."""
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(x, y)
    ranked = mid_ranks(mid_ranks(both, x, "_rx"), y, "_ry")
    return ranked.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("_rx", "_ry").alias("_cov"),
        F.stddev_pop("_rx").alias("_sx"),
        F.stddev_pop("_ry").alias("_sy"),
    ).select("n", F.when(F.col("n") >= 2, F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy"))).alias("rho"))


def approx_quantiles(df: DataFrame, value: str, side: Column, qs: Sequence[float],
                     sides=("positive", "negative"), accuracy: int = 10000) -> DataFrame:
    """Per side: exact count and approximate quantiles (observed values whose
    rank error is about n / accuracy)."""
    rows = df.where(side.isNotNull() & F.col(value).isNotNull()).select(
        F.when(side, F.lit(sides[0])).otherwise(F.lit(sides[1])).alias("side"),
        F.col(value).cast("double").alias("v"))
    per = rows.groupBy("side").agg(F.count(F.lit(1)).alias("n"),
                                   F.percentile_approx("v", list(qs), accuracy).alias("vals"))
    q_arr = F.array(*[F.lit(float(q)) for q in qs])
    return per.select("side", "n", F.arrays_zip(q_arr.alias("q"), F.col("vals").alias("value")).alias("z")) \
        .select("side", F.inline("z"), "n").select("side", "q", "n", "value")
