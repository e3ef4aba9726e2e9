"""Histograms and densities with every bin reported, empty ones included.

Rows are binned with arithmetic on built-in expressions and counted with one
aggregation; the fixed bin frame (a parameter-sized ``range``) is joined to
the counts so empty bins appear with n = 0.  Range bounds that depend on the
data are scalar subqueries.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _bin_frame(spark: SparkSession, bins: int, sides: list[str] | None) -> DataFrame:
    """Every (side, bin) cell, generated from the parameters alone."""
    if not sides:
        return spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    names = F.array(*[F.lit(s) for s in sides])
    return spark.range(len(sides) * bins).select(
        F.element_at(names, (F.col("id") / bins).cast("int") + 1).alias("side"),
        (F.col("id") % bins).cast("int").alias("bin"))


def equal_width_histogram(df: DataFrame, x: str | Column, bins: int = 40) -> DataFrame:
    """Equal-width bins over the observed minimum to maximum of ``x`` (NULLs
    ignored; a single distinct value gets the range value +- 0.5).  Bin i is
    [lo, hi), the last bin also holds its upper edge.  No rows for no data."""
    xv = (F.col(x) if isinstance(x, str) else x).cast("double")
    vals = df.select(xv.alias("x")).where(F.col("x").isNotNull())
    stats = vals.select(F.struct(F.min("x").alias("lo"), F.max("x").alias("hi"))).scalar()
    same = stats["lo"] == stats["hi"]
    lo = F.when(same, stats["lo"] - 0.5).otherwise(stats["lo"])
    hi = F.when(same, stats["hi"] + 0.5).otherwise(stats["hi"])
    width = (hi - lo) / bins
    x = F.col("x")
    k0 = F.floor((x - lo) / width)
    # keep the index consistent with the reported edges lo + i * width
    k1 = (F.when(x < lo + k0 * width, k0 - 1)
          .when(x >= lo + (k0 + 1) * width, k0 + 1).otherwise(k0))
    b = F.least(F.greatest(k1, F.lit(0)), F.lit(bins - 1)).cast("int")
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    frame = _bin_frame(df.sparkSession, bins, None)
    return (frame.join(counts, "bin", "left")
            .select("bin", (lo + F.col("bin") * width).alias("lo"),
                    (lo + (F.col("bin") + 1) * width).alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
            .where(F.col("lo").isNotNull()))


def clipped_density(df: DataFrame, x: str, side: Column, top: float = 20.0, bins: int = 40,
                    sides=("positive", "negative")) -> DataFrame:
    """Per side, a density over [0, top] in equal bins; values above ``top``
    are set to ``top`` and fall in the last bin.  Rows with NULL x or NULL
    side are left out.  density = n / (side rows x bin width)."""
    width = top / bins
    v = F.when(F.col(x) > top, F.lit(top)).otherwise(F.col(x))
    rows = df.where(F.col(x).isNotNull() & side.isNotNull()).select(
        F.when(side, F.lit(sides[0])).otherwise(F.lit(sides[1])).alias("side"),
        F.least(F.floor(v / width), F.lit(bins - 1)).cast("int").alias("bin"))
    counts = rows.groupBy("side", "bin").agg(F.count(F.lit(1)).alias("n"))
    frame = _bin_frame(df.sparkSession, bins, list(sides))
    out = frame.join(counts, ["side", "bin"], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    side_total = F.sum("n").over(Window.partitionBy("side"))  # bounded: bins rows per side
    return out.select(
        "side", "bin", (F.col("bin") * width).alias("lo"), ((F.col("bin") + 1) * width).alias("hi"),
        "n", F.try_divide(F.col("n").cast("double"), side_total * width).alias("density"))


def log_edge(k: Column | int, top_exp: float, bins: int) -> Column:
    k = F.lit(k) if isinstance(k, int) else k
    return F.pow(F.lit(10.0), k.cast("double") * F.lit(top_exp / bins))


def log_density(df: DataFrame, x: str, side: Column, top_exp: float = 3.5, bins: int = 44,
                sides=("positive", "negative")) -> DataFrame:
    """Per side, a density over log-spaced bins e_k = 10^(top_exp k / bins).

    x is raised to 1 first; values above the last edge are left out of the
    counts and of the total; the last bin also holds its upper edge."""
    v = F.greatest(F.col(x).cast("double"), F.lit(1.0))
    top = 10.0 ** top_exp
    k0 = F.floor(F.log10(v) * F.lit(bins / top_exp)).cast("int")
    # correct floating error at the edges so that e_k <= v < e_(k+1)
    k1 = (F.when(v < log_edge(k0, top_exp, bins), k0 - 1)
          .when(v >= log_edge(k0 + 1, top_exp, bins), k0 + 1).otherwise(k0))
    rows = df.where(F.col(x).isNotNull() & side.isNotNull()).select(
        F.when(side, F.lit(sides[0])).otherwise(F.lit(sides[1])).alias("side"),
        v.alias("v"), F.least(k1, F.lit(bins - 1)).alias("bin"))
    counts = (rows.where(F.col("v") <= F.lit(top))
              .groupBy("side", "bin").agg(F.count(F.lit(1)).alias("n")))
    frame = _bin_frame(df.sparkSession, bins, list(sides))
    out = frame.join(counts, ["side", "bin"], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    lo = log_edge(F.col("bin"), top_exp, bins)
    hi = log_edge(F.col("bin") + 1, top_exp, bins)
    side_total = F.sum("n").over(Window.partitionBy("side"))  # bounded: bins rows per side
    return out.select("side", "bin", lo.alias("lo"), hi.alias("hi"), "n",
                      F.try_divide(F.col("n").cast("double"), side_total * (hi - lo)).alias("density"))


