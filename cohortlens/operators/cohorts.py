"""Pooled cohort statistics over clean reviews.

Each operator is one aggregation pass (partial aggregation absorbs skewed
games) and returns a small result table.  Several contrasts are computed in a
single ``agg`` and then turned into rows with ``inline``, so the input is
scanned once however many sides or metrics are reported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.functions.columns import (
    count_where, median_where, rate, rate_where, share,
)
from cohortlens.operators.features import bucketize

OUTCOME = "voted_up"


def _rows(agg: DataFrame, rows: Sequence[dict[str, Column]]) -> DataFrame:
    """Turn one aggregated row into several rows of the same shape."""
    return agg.select(F.inline(F.array(*[F.struct(*[c.alias(k) for k, c in r.items()]) for r in rows])))


def corpus_overview(df: DataFrame, group: str = "app_id", category: str = "language",
                    outcome: str = OUTCOME) -> DataFrame:
    """Rows, distinct groups, distinct non-null categories and overall rate."""
    return df.agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct(group).alias("n_games"),
        F.count_distinct(category).alias("n_languages"),
        rate(outcome).alias("recommend_rate"),
    )


def bucket_rate(df: DataFrame, c: str, edges, labels, outcome: str = OUTCOME) -> DataFrame:
    """Size and rate per non-empty bucket of ``c``; rows outside every bucket are dropped."""
    b = bucketize(df.select(c, outcome), c, edges, labels)
    return (b.where(F.col("bucket_idx").isNotNull())
            .groupBy("bucket_idx", "bucket")
            .agg(F.count(F.lit(1)).alias("n"), rate(outcome).alias("rate"))
            .orderBy("bucket_idx"))


def side_stats(mask: Column, outcome: str = OUTCOME) -> dict[str, Column]:
    """Row counts and rates on each side of a nullable mask plus the gap."""
    return {
        "n_true": count_where(mask),
        "n_false": count_where(~mask),
        "rate_true": rate_where(mask, outcome),
        "rate_false": rate_where(~mask, outcome),
    }


def pooled_contrast(df: DataFrame, masks: dict[str, Column], outcome: str = OUTCOME) -> DataFrame:
    """Rate on each side of each mask, pooled over all groups; one row per mask.

    gap = rate_false - rate_true in points.
    """
    aggs = []
    rows = []
    for i, (name, mask) in enumerate(masks.items()):
        stats = side_stats(mask, outcome)
        aggs += [c.alias(f"{k}_{i}") for k, c in stats.items()]
        rows.append({
            "mask": F.lit(name),
            **{k: F.col(f"{k}_{i}") for k in stats},
            "gap": F.col(f"rate_false_{i}") - F.col(f"rate_true_{i}"),
        })
    return _rows(df.agg(*aggs), rows)


def review_masks() -> dict[str, Column]:
    """The three pooled review traits: early playtime, Early Access, free copy."""
    return {
        "under_2h": F.col("playtime_at_review") < 120,
        "early_access": F.coalesce(F.col("written_during_early_access"), F.lit(False)),
        "free_copy": F.col("received_for_free"),
    }


def cohort_profile(df: DataFrame, cohort: Column, metric: str = "playtime_at_review",
                   outcome: str = OUTCOME) -> DataFrame:
    """Cohort (``cohort`` true) against the rest (false or NULL) and everyone."""
    inside = F.coalesce(cohort, F.lit(False))
    return df.agg(
        count_where(inside).alias("n_refunded"),
        share(count_where(inside), F.count(F.lit(1))).alias("refunded_share"),
        rate_where(inside, outcome).alias("rate_refunded"),
        rate_where(~inside, outcome).alias("rate_rest"),
        rate(outcome).alias("rate_all"),
        median_where(inside, metric).alias("median_playtime_refunded"),
    )


def median_contrast(df: DataFrame, metrics: Sequence[str], side: str = OUTCOME) -> DataFrame:
    """Exact median per side (side true = positive) and ratio neg / pos, per metric."""
    pos, neg = F.col(side), ~F.col(side)
    aggs, rows = [], []
    for i, m in enumerate(metrics):
        aggs += [median_where(pos, m).alias(f"mp{i}"), median_where(neg, m).alias(f"mn{i}"),
                 F.count(F.when(pos, F.col(m))).alias(f"np{i}"),
                 F.count(F.when(neg, F.col(m))).alias(f"nn{i}")]
        rows.append({
            "metric": F.lit(m), "median_pos": F.col(f"mp{i}"), "median_neg": F.col(f"mn{i}"),
            "ratio": F.try_divide(F.col(f"mn{i}"), F.col(f"mp{i}")),
            "n_pos": F.col(f"np{i}"), "n_neg": F.col(f"nn{i}"),
        })
    return _rows(df.agg(*aggs), rows)


def tail_shares(df: DataFrame, cuts: dict[str, tuple[float, float]], side: str = OUTCOME) -> DataFrame:
    """Per metric and side: non-null count and percent strictly below lo / above hi."""
    aggs, rows = [], []
    sides = {"positive": F.col(side), "negative": ~F.col(side)}
    for i, (m, (lo, hi)) in enumerate(cuts.items()):
        for j, (sname, s) in enumerate(sides.items()):
            x = F.when(s, F.col(m))
            tag = f"{i}_{j}"
            aggs += [F.count(x).alias(f"n{tag}"),
                     (F.avg((x < lo).cast("int")) * 100.0).alias(f"b{tag}"),
                     (F.avg((x > hi).cast("int")) * 100.0).alias(f"a{tag}")]
            rows.append({"metric": F.lit(m), "side": F.lit(sname), "n": F.col(f"n{tag}"),
                         "share_below": F.col(f"b{tag}"), "share_above": F.col(f"a{tag}")})
    return _rows(df.agg(*aggs), rows)


def segment_vs_baseline(df: DataFrame, segment: Column, outcome: str = OUTCOME) -> DataFrame:
    """Size, share and rate of a segment against the overall rate."""
    inside = F.coalesce(segment, F.lit(False))
    return df.agg(
        count_where(inside).alias("n_short"),
        share(count_where(inside), F.count(F.lit(1))).alias("short_share"),
        rate_where(inside, outcome).alias("rate_short"),
        rate(outcome).alias("rate_all"),
    )


def winsorized_medians(df: DataFrame, metric: str = "review_len", q: float = 0.9,
                       side: str = OUTCOME) -> DataFrame:
    """Clip the metric at its global q-quantile (exact, interpolated) and
    report medians per side before and after clipping.  Rows are clipped,
    never removed; the cap is a scalar subquery, not a join."""
    cap = df.select(F.percentile(F.col(metric), F.lit(q)).cast("double")).scalar()
    x = F.col(metric).cast("double")
    clipped = F.when(x > cap, cap).otherwise(x)
    pos, neg = F.col(side), ~F.col(side)
    return df.agg(
        median_where(pos, x).alias("median_pos_raw"),
        median_where(neg, x).alias("median_neg_raw"),
        median_where(pos, clipped).alias("median_pos_clipped"),
        median_where(neg, clipped).alias("median_neg_clipped"),
    ).select(cap.alias("cap"), "median_pos_raw", "median_neg_raw",
             "median_pos_clipped", "median_neg_clipped")


def rate_by_category(df: DataFrame, c: str, outcome: str = OUTCOME) -> DataFrame:
    """Size and rate per exact category value; NULL is its own category."""
    return df.groupBy(c).agg(F.count(F.lit(1)).alias("n"), rate(outcome).alias("rate"))


def top_categories(df: DataFrame, c: str, k: int = 8) -> DataFrame:
    """The k most frequent non-null values (ties by value, binary order) with
    their percent share of all non-null rows.  The limit is the feature."""
    counts = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    top = counts.orderBy(F.col("n").desc(), F.col(c).asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col(c).asc())
    return top.select(F.row_number().over(w).alias("rank"), c, "n",
                      (F.col("n") * 100.0 / total).alias("share"))


def modal_share(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Per variable: non-null rows, most frequent value as text (ties to the
    smallest text), its share, and the number of distinct values.

    Unpivots to (variable, value) pairs and counts them with partial
    aggregation, so each partition is reduced to its distinct values first.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v).cast("string").alias("value"))
        for v in variables])).alias("p")).select("p.variable", "p.value")
    counts = (pairs.where(F.col("value").isNotNull())
              .groupBy("variable", "value").agg(F.count(F.lit(1)).alias("cnt")))
    per_var = counts.groupBy("variable").agg(
        F.sum("cnt").alias("n_nonnull"),
        F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("value").alias("value"))).alias("m"),
        F.count(F.lit(1)).alias("n_distinct"),
    )
    names = df.sparkSession.createDataFrame([(v,) for v in variables], "variable string")
    return names.join(per_var, "variable", "left").select(
        "variable",
        F.coalesce(F.col("n_nonnull"), F.lit(0)).cast("bigint").alias("n_nonnull"),
        F.col("m.value").alias("modal_value"),
        share(-F.col("m.neg"), F.col("n_nonnull")).alias("modal_share"),
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"),
    )


def headline_facts(df: DataFrame, outcome: str = OUTCOME) -> DataFrame:
    """The single row of headline numbers quoted by the written report."""
    y = F.col(outcome)
    owned = F.col("num_games_owned")
    play = F.col("playtime_at_review")
    after = F.col("played_after_hrs")
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("app_id").alias("games"),
        F.count_distinct("language").alias("langs"),
        rate(outcome).alias("overall"),
        rate_where(play < 120, outcome).alias("sub2_rate"),
        rate_where(play >= 120, outcome).alias("over2_rate"),
        rate_where(F.col("refunded"), outcome).alias("ref_rate"),
        median_where(y, after).alias("after_rec"),
        median_where(~y, after).alias("after_non"),
        (F.avg(F.when(~y, (after < 1).cast("int"))) * 100.0).alias("stop_non"),
        median_where(y, "review_len").alias("len_pos"),
        median_where(~y, "review_len").alias("len_neg"),
        rate_where((owned >= 1) & (owned < 10), outcome).alias("vet_small"),
        rate_where(owned >= 200, outcome).alias("vet_big"),
    )


def status_summary(manifest: DataFrame, status: str = "status") -> DataFrame:
    """Entities per exact status value; NULL forms its own row."""
    return manifest.groupBy(status).agg(F.count(F.lit(1)).alias("n_games"))
