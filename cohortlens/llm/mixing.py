"""Mix documents of many sources to target weights by repeating or thinning.

Tokens are summed per source.  A source's weight gives its target, and target
over size is the source's repetition rate.  Each document is taken floor(rate)
times, plus once more with the rate's fraction as probability.  That draw is a
seeded hash of the document id, so every run and every retried task agrees.

Sources without text take nothing.  A NULL source is a source of its own.
Repeated ids share one draw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.llm.common import WORD, saved

UNIFORM_STEPS = 2 ** 53


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_positions(sizes: DataFrame) -> DataFrame:
    """Add ``position``: 0, 1, 2.. by code point of the source, NULL last.

    Sources are ranged over tasks; a task's first position is the number of
    sources in the tasks before it, so no task sees all of them."""
    ranged = (sizes.repartitionByRange(F.col("source").asc_nulls_last())
              .sortWithinPartitions(F.col("source").asc_nulls_last())
              .withColumn("_row", F.monotonically_increasing_id()))
    ranged = saved(ranged, "sources").withColumns(
        {"_task": F.shiftright("_row", 33), "_at": F.col("_row").bitwiseAND(2 ** 33 - 1)})
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("_task").agg(F.count(F.lit(1)).alias("_n"))  # one row per task
              .select("_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")))
    return (ranged.join(starts, "_task").withColumn("position", F.col("_start") + F.col("_at"))
            .drop("_row", "_task", "_at", "_start"))


def capped_targets(sizes: DataFrame, total_share: float, max_rate: float) -> DataFrame:
    """Add ``target``: the sources (source, source_size, weight) share
    ``total_share`` times all tokens by weight, but none gets more than
    ``max_rate`` times its size; what is over goes to the others by weight.

    A source below its cap gets level x weight.  The level only rises while
    capped sources drop out, so the loop ends at the exact solution; each
    round reads two sums."""
    cap = max_rate * F.col("source_size")
    level = 0.0
    while True:
        full = cap <= level * F.col("weight")
        row = sizes.agg(
            (total_share * F.sum("source_size") - F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0))).alias("left"),
            F.sum(F.when(~full, F.col("weight"))).alias("weights")).first()
        if not row["weights"] or row["left"] / row["weights"] <= level:
            break
        level = row["left"] / row["weights"]
    return sizes.withColumn("target", F.least(cap, level * F.col("weight")).cast("double"))


def copies(rate: Column, doc_id: Column, seed: int) -> Column:
    """floor(rate), plus one with probability rate - floor(rate)."""
    draw = F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(UNIFORM_STEPS)) / F.lit(float(UNIFORM_STEPS))
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def planned(docs: DataFrame, cycle: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5,
            max_rate: float = 2.0, seed: int = 17) -> DataFrame:
    """``docs`` with ``mix_size`` (words), ``mix_source_size``, ``mix_target``
    and ``mix_copies``.  Sources by code point, NULL last, take the weights of
    ``cycle`` in turn."""
    sized = docs.withColumn("mix_size", word_count(F.col("text")))
    totals = sized.groupBy("source").agg(F.sum("mix_size").alias("source_size"))
    weights = F.element_at(F.array(*[F.lit(float(w)) for w in cycle]),
                           (F.col("position") % len(cycle) + 1).cast("int"))
    targets = saved(source_positions(totals).withColumn("weight", weights), "source-weights")
    targets = (capped_targets(targets, total_share, max_rate)
               .select(F.col("source").alias("_source"), F.col("source_size").alias("mix_source_size"),
                       F.col("target").alias("mix_target")))
    rate = F.coalesce(F.try_divide("mix_target", "mix_source_size"), F.lit(0.0))
    return (sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("mix_copies", copies(rate, F.col("doc_id"), seed)))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as its source's rate says."""
    plan = planned(docs, **options)
    return (plan.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("mix_copies"))))
            .select(*docs.columns))
