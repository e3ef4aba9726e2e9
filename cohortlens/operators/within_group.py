"""Within-group tests: does an effect reproduce inside individual groups?

A pooled contrast can be produced purely by mixing groups with different
base rates (Simpson's paradox).  These operators compute the contrast per
group with one ``groupBy(group)`` of conditional aggregates - partial
aggregation keeps a dominant group from overloading a task - keep groups
with enough data on both sides, and summarise the per-group gaps.

Sign convention: a *gap* is the mask-false side minus the mask-true side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import count_where, flag, median_where, rate_where, share

OUTCOME = "voted_up"


def within_group_rate_gap(df: DataFrame, group: str, mask: Column, outcome: str = OUTCOME,
                          min_per_side: int = 30) -> DataFrame:
    """Per group: non-null outcome counts and rates (percent) on each side of
    ``mask``; gap = rate_false - rate_true.  Groups with fewer than
    ``min_per_side`` non-null outcomes on a side are left out.  A NULL mask
    puts the row on neither side; negating the mask negates the gap."""
    y = flag(outcome)
    per = df.groupBy(group).agg(
        F.count(F.when(mask, y)).alias("n_true"),
        F.count(F.when(~mask, y)).alias("n_false"),
        (F.avg(F.when(mask, y)) * 100.0).alias("rate_true"),
        (F.avg(F.when(~mask, y)) * 100.0).alias("rate_false"),
    )
    return (per.where((F.col("n_true") >= min_per_side) & (F.col("n_false") >= min_per_side))
            .withColumn("gap", F.col("rate_false") - F.col("rate_true")))


def within_group_median_gap(df: DataFrame, group: str, metric: str, side: str = OUTCOME,
                            min_per_side: int = 30) -> DataFrame:
    """Per group: non-null metric counts and exact medians for the side-true
    (``pos``) and side-false (``neg``) rows; groups below the minimum on
    either side are left out.  Callers choose the sign of the gap."""
    pos, neg = F.col(side), ~F.col(side)
    per = df.groupBy(group).agg(
        F.count(F.when(pos, F.col(metric))).alias("n_pos"),
        F.count(F.when(neg, F.col(metric))).alias("n_neg"),
        median_where(pos, metric).alias("median_pos"),
        median_where(neg, metric).alias("median_neg"),
    )
    return per.where((F.col("n_pos") >= min_per_side) & (F.col("n_neg") >= min_per_side))


def within_group_approx_median_gap(df: DataFrame, group: str, metric: str,
                                   side: str = OUTCOME, min_per_side: int = 30,
                                   accuracy: int = 10000) -> DataFrame:
    """As :func:`within_group_median_gap` with ``percentile_approx`` medians
    (bounded memory per group, relative rank error about 1/accuracy);
    counts and the set of groups are exact."""
    pos, neg = F.col(side), ~F.col(side)
    x = F.col(metric).cast("double")
    per = df.groupBy(group).agg(
        F.count(F.when(pos, x)).alias("n_pos"),
        F.count(F.when(neg, x)).alias("n_neg"),
        F.percentile_approx(F.when(pos, x), 0.5, accuracy).alias("median_pos"),
        F.percentile_approx(F.when(neg, x), 0.5, accuracy).alias("median_neg"),
    )
    return per.where((F.col("n_pos") >= min_per_side) & (F.col("n_neg") >= min_per_side))


def two_cohort_gap(df: DataFrame, group: str, a: Column, b: Column, outcome: str = OUTCOME,
                   min_per_side: int = 30) -> DataFrame:
    """Cohorts that need not be complements: per group, rows in each cohort
    (NULL outcomes included) and their rates; gap = rate_a - rate_b.  A group
    needs ``min_per_side`` rows and a non-null rate in both cohorts."""
    per = df.groupBy(group).agg(
        count_where(a).alias("n_small"),
        count_where(b).alias("n_big"),
        rate_where(a, outcome).alias("rate_small"),
        rate_where(b, outcome).alias("rate_big"),
    )
    return (per.where((F.col("n_small") >= min_per_side) & (F.col("n_big") >= min_per_side)
                      & F.col("rate_small").isNotNull() & F.col("rate_big").isNotNull())
            .withColumn("gap", F.col("rate_small") - F.col("rate_big")))


def gap_summary(gaps: DataFrame, gap: str = "gap") -> DataFrame:
    """Groups, groups with a gap strictly above 0, their share (NULL for no
    groups) and the exact median gap."""
    return gaps.agg(
        F.count(F.lit(1)).alias("n_groups"),
        F.count_if(F.col(gap) > 0).alias("n_positive"),
        F.median(gap).cast("double").alias("median_gap"),
    ).select("n_groups", "n_positive",
             share(F.col("n_positive"), F.when(F.col("n_groups") > 0, F.col("n_groups"))).alias("share_positive"),
             "median_gap")


def comparable_groups(df: DataFrame, group: str, mask: Column, min_per_side: int = 30) -> DataFrame:
    """Groups with at least ``min_per_side`` rows on both sides of ``mask``."""
    per = df.groupBy(group).agg(count_where(mask).alias("n_ea"), count_where(~mask).alias("n_other"))
    return per.where((F.col("n_ea") >= min_per_side) & (F.col("n_other") >= min_per_side))


def confounding_check(df: DataFrame, group: str, mask: Column, outcome: str = OUTCOME,
                      min_per_side: int = 30) -> DataFrame:
    """Pooled rate gap (mask false minus true) beside the within-group
    summary of the same gap.  A pooled gap that the within-group gaps do not
    reproduce comes from mixing groups, not from the trait."""
    pooled = df.agg(
        rate_where(mask, outcome).alias("pooled_rate_ea"),
        rate_where(~mask, outcome).alias("pooled_rate_other"),
    ).withColumn("pooled_gap", F.col("pooled_rate_other") - F.col("pooled_rate_ea"))
    within = gap_summary(within_group_rate_gap(df, group, mask, outcome, min_per_side))
    packed = within.select(F.struct("n_groups", "n_positive", "median_gap")).scalar()
    return pooled.select("pooled_rate_ea", "pooled_rate_other", "pooled_gap",
                         packed["n_groups"].alias("n_groups"),
                         packed["n_positive"].alias("n_positive"),
                         packed["median_gap"].alias("median_gap"))
