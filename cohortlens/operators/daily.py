"""Daily series per group and their dip summary (review-bomb detection)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.functions.columns import rate

OUTCOME = "voted_up"


def daily_rate(df: DataFrame, group: str = "app_id", ts: str = "timestamp_created",
               outcome: str = OUTCOME, min_n: int = 10, dip: float = 60.0) -> DataFrame:
    """Per group and UTC day: rows and rate; days with fewer than ``min_n``
    rows are dropped; ``dip`` marks a rate below the threshold."""
    per_day = (df.where(F.col(ts).isNotNull())
               .groupBy(group, F.to_date(ts).alias("day"))
               .agg(F.count(F.lit(1)).alias("n"), rate(outcome).alias("rate")))
    return per_day.where(F.col("n") >= min_n).withColumn("dip", F.col("rate") < dip)


def dips_against_history(df: DataFrame, group: str = "app_id", ts: str = "timestamp_created",
                         outcome: str = OUTCOME, min_n: int = 10, dip: float = 60.0,
                         min_history: int = 30) -> DataFrame:
    """Each populated day beside the rate of all earlier days of its group.

    ``bomb`` marks a day below ``dip`` in a group whose history is not: a group
    that is always disliked, or has under ``min_history`` earlier outcomes, is
    not called bombed.  The window runs over one row per group and day."""
    per_day = (df.where(F.col(ts).isNotNull()).groupBy(group, F.to_date(ts).alias("day"))
               .agg(F.count(F.lit(1)).alias("n"), rate(outcome).alias("rate"),
                    F.count(outcome).alias("_votes"), F.count_if(F.col(outcome)).alias("_up")))
    earlier = Window.partitionBy(group).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    votes = F.coalesce(F.sum("_votes").over(earlier), F.lit(0))
    known = per_day.withColumns({"baseline_n": votes,
                                 "baseline_rate": F.try_divide(F.sum("_up").over(earlier) * 100.0, votes)})
    bomb = (F.col("rate") < dip) & (F.col("baseline_n") >= min_history) & (F.col("baseline_rate") >= dip)
    return known.where(F.col("n") >= min_n).select(
        group, "day", "n", "rate", "baseline_n", "baseline_rate",
        (F.col("baseline_rate") - F.col("rate")).alias("drop"), F.coalesce(bomb, F.lit(False)).alias("bomb"))


def dip_summary(days: DataFrame, group: str = "app_id") -> DataFrame:
    """Per group: populated days, their span, dip days and the lowest day
    (lowest non-null rate, earliest day on ties)."""
    lowest = F.min(F.when(F.col("rate").isNotNull(),
                          F.struct(F.col("rate").alias("r"), F.col("day").alias("d"))))
    return days.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_if(F.col("dip")).alias("n_dip_days"),
        lowest.alias("low"),
    ).select(group, "n_days", "first_day", "last_day",
             F.datediff("last_day", "first_day").alias("span_days"),
             "n_dip_days", F.col("low.d").alias("lowest_day"), F.col("low.r").alias("lowest_rate"))
