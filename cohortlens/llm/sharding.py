"""Deal rows to shards in uniformly random order, with exact shard sizes.

A shuffle that draws a shard for every row on its own leaves shards of uneven
size.  Here the sizes come first: for each part of the input, how many of its
rows go to each shard is drawn from the distribution that a uniform shuffle of
all rows would give (a hypergeometric one), so the columns of this table of
counts add up to the exact shard sizes.  Each part then permutes its rows to
settle which ones go where, rows are exchanged, and each shard is permuted again.

The rows are written once with their part and place, so a lost executor cannot
change a decision.  The counts have one row per input part.  Within a shard, rows
are exchanged in blocks of bounded size by a random key, so no task holds a shard.

Texts, NULLs and repeated rows play no part: every row gets one slot.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.llm.common import saved

ROWS_PER_BLOCK = 50_000
PART_BITS = 33  # monotonically_increasing_id counts rows below this bit and parts above


def draw_matching(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items taken without replacement from ``good`` and
    ``bad`` ones are good.

    Weights follow from their ratios, starting at the most likely count and going
    12 standard deviations to each side; what lies beyond has no weight in double
    precision.  So there is no limit on the size of the population."""
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    total = good + bad
    mode = min(max((draws + 1) * (good + 1) // (total + 2), low), high)
    share = good / total
    reach = 20 + int(12 * (draws * share * (1 - share)) ** 0.5)
    counts = np.arange(max(low, mode - reach), min(high, mode + reach) + 1, dtype=np.float64)
    k = counts[:-1]
    steps = np.log((good - k) * (draws - k)) - np.log((k + 1) * (bad - draws + k + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    weights = np.cumsum(np.exp(logs - logs.max()))
    return int(counts[np.searchsorted(weights, rng.random() * weights[-1], side="right")])


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each part sends to each shard.  Row sums are ``rows``, and
    column sums differ by at most one."""
    rng = np.random.default_rng(seed)
    total = sum(rows)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    matrix = np.zeros((len(rows), shards), dtype=np.int64)
    for part, left in enumerate(rows):
        others = sum(room)
        for shard in range(shards):
            others -= room[shard]
            taken = draw_matching(rng, room[shard], others, left)
            matrix[part, shard] = taken
            left -= taken
        room = [free - int(taken) for free, taken in zip(room, matrix[part])]
    return matrix


def _permuted_shard(row: Column, counts: dict[int, list[int]], seed: int) -> Column:
    """The shard of each row: its part's counts, laid out and permuted."""

    @F.pandas_udf("int")
    def shard(rows: pd.Series) -> pd.Series:
        parts, places = rows.to_numpy() >> PART_BITS, rows.to_numpy() & ((1 << PART_BITS) - 1)
        found = np.zeros(len(rows), dtype=np.int32)
        for part in np.unique(parts):
            if part not in layouts:
                layouts.clear()
                layout = np.repeat(np.arange(len(counts[part]), dtype=np.int32), counts[part])
                layouts[part] = np.random.default_rng([seed, part]).permutation(layout)
            here = parts == part
            found[here] = layouts[part][places[here]]
        return pd.Series(found)

    layouts: dict[int, np.ndarray] = {}
    return shard(row)


def sharded(docs: DataFrame, shards: int = 8, seed: int = 29, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's
    place in its shard without gaps from 0.  Shard sizes differ by at most one."""
    placed = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "placed-rows")
    sizes = (placed.groupBy(F.shiftright("_row", PART_BITS).alias("part")).agg(F.count(F.lit(1)).alias("n"))
             .orderBy("part").collect())  # one row per input part
    matrix = communication_matrix([size["n"] for size in sizes], shards, seed)
    counts = {size["part"]: row.tolist() for size, row in zip(sizes, matrix)}
    blocks = 1 + sum(size["n"] for size in sizes) // (shards * rows_per_block)

    draw = F.xxhash64("_row", F.lit(seed))
    keyed = placed.withColumns({"shard": _permuted_shard(F.col("_row"), counts, seed), "_draw": draw,
                                "_block": F.pmod(F.shiftright(draw, 20), F.lit(blocks))})
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = saved(keyed.groupBy("shard", "_block").agg(F.count(F.lit(1)).alias("_n")).select(
        "shard", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")), "block-starts")
    inside = Window.partitionBy("shard", "_block").orderBy("_draw", "_row")
    return (keyed.withColumn("_place", F.row_number().over(inside) - 1).join(starts, ["shard", "_block"])
            .select(*docs.columns, "shard", (F.col("_start") + F.col("_place")).alias("slot")))
