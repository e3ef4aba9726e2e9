"""Within-group tests: sign, minimum sizes, Simpson's paradox, summaries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.cohorts import pooled_contrast
from cohortlens.operators.histograms import clipped_density, equal_width_histogram, log_density
from cohortlens.operators.within_group import (
    confounding_check, gap_summary, within_group_median_gap, within_group_rate_gap,
)


def simpson(spark):
    """Game 1: mostly early reviews and a low rate; game 2: mostly late and
    high.  Inside each game early and late reviews recommend equally."""
    rows = []
    for i in range(100):
        rows.append((1, True, i < 40))     # 40% positive
    for i in range(20):
        rows.append((1, False, i < 8))     # 40% positive
    for i in range(20):
        rows.append((2, True, i < 18))     # 90%
    for i in range(100):
        rows.append((2, False, i < 90))    # 90%
    rows += [(3, None, True), (3, True, None)]
    return spark.createDataFrame(rows, "g int, early boolean, y boolean")


def test_pooled_gap_vanishes_within_games(spark):
    df = simpson(spark)
    pooled = pooled_contrast(df, {"early": F.col("early")}, "y").first()
    assert pooled["gap"] > 30
    gaps = within_group_rate_gap(df, "g", F.col("early"), "y", min_per_side=20).collect()
    assert sorted(r["g"] for r in gaps) == [1, 2]
    assert all(r["gap"] == pytest.approx(0.0) for r in gaps)
    c = confounding_check(df, "g", F.col("early"), "y", min_per_side=20).first()
    assert c["n_groups"] == 2 and c["n_positive"] == 0 and c["median_gap"] == pytest.approx(0.0)


def test_negating_mask_negates_gap(spark):
    df = simpson(spark).withColumn("y", F.when(F.rand(3) < 0.5, ~F.col("y")).otherwise(F.col("y")))
    a = {r["g"]: r["gap"] for r in within_group_rate_gap(df, "g", F.col("early"), "y", 20).collect()}
    b = {r["g"]: r["gap"] for r in within_group_rate_gap(df, "g", ~F.col("early"), "y", 20).collect()}
    assert a.keys() == b.keys() and all(a[k] == pytest.approx(-b[k]) for k in a)


def test_minimum_per_side_is_inclusive(spark):
    rows = [(1, True, True)] * 30 + [(1, False, True)] * 30 + [(2, True, True)] * 29 + [(2, False, False)] * 40
    df = spark.createDataFrame(rows, "g int, m boolean, y boolean")
    assert [r["g"] for r in within_group_rate_gap(df, "g", F.col("m"), "y", 30).collect()] == [1]


def test_even_sized_median_and_summary(spark):
    rows = [(1, True, float(x)) for x in (1, 2, 3, 10)] + [(1, False, float(x)) for x in (4, 6)]
    df = spark.createDataFrame(rows, "g int, y boolean, x double")
    r = within_group_median_gap(df, "g", "x", "y", 2).first()
    assert r["median_pos"] == 2.5 and r["median_neg"] == 5.0
    gaps = spark.createDataFrame([(1, 2.0), (2, -1.0), (3, 4.0), (4, 0.0)], "g int, gap double")
    s = gap_summary(gaps).first()
    assert (s["n_groups"], s["n_positive"], s["share_positive"], s["median_gap"]) == (4, 2, 0.5, 1.0)
    empty = gap_summary(gaps.limit(0)).first()
    assert empty["n_groups"] == 0 and empty["share_positive"] is None and empty["median_gap"] is None


def test_densities_integrate_to_one_and_edges(spark):
    vals = [(True, float(x)) for x in (0, 0.5, 19.99, 20, 25, 3)] + [(False, 1.0), (None, 2.0)]
    df = spark.createDataFrame(vals, "s boolean, x double")
    d = clipped_density(df, "x", F.col("s"), 20.0, 40).collect()
    assert len(d) == 80
    for side in ("positive", "negative"):
        assert sum(r["density"] * 0.5 for r in d if r["side"] == side) == pytest.approx(1.0)
    pos = {r["bin"]: r["n"] for r in d if r["side"] == "positive"}
    assert pos[0] == 1 and pos[1] == 1 and pos[39] == 3
    lens = spark.createDataFrame([(True, x) for x in (0, 1, 5, 3162, 3163, 10000)], "s boolean, x int")
    ld = log_density(lens, "x", F.col("s"), 3.5, 44).collect()
    pos = [r for r in ld if r["side"] == "positive"]
    assert sum(r["n"] for r in pos) == 4
    assert sum(r["density"] * (r["hi"] - r["lo"]) for r in pos) == pytest.approx(1.0)


def test_equal_width_histogram(spark):
    df = spark.createDataFrame([(x,) for x in (1.0, 2.0, 3.0, 5.0)], "x double")
    h = equal_width_histogram(df, "x", 4).orderBy("bin").collect()
    assert [r["n"] for r in h] == [1, 1, 1, 1] and h[0]["lo"] == 1.0 and h[-1]["hi"] == 5.0
    single = equal_width_histogram(spark.createDataFrame([(2.0,), (2.0,)], "x double"), "x", 4).collect()
    assert sum(r["n"] for r in single) == 2 and min(r["lo"] for r in single) == 1.5
    assert equal_width_histogram(df.limit(0), "x", 4).count() == 0


def test_results_ignore_partitioning(spark, sf001):
    from cohortlens.plans import statistics
    a = sorted(statistics.within_game_rate_gap(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(statistics.within_game_rate_gap(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(a) == len(b) and all(x["app_id"] == y["app_id"] and x["gap"] == pytest.approx(y["gap"])
                                    for x, y in zip(a, b))
