"""Saving an intermediate result leaves only its own files."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens.llm.common import saved


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}


def test_shuffled_rows_leave_the_disk_once_saved(spark):
    before = shuffle_files(spark)
    counts = saved(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    assert shuffle_files(spark) <= before
    assert sorted(r["k"] for r in counts.collect()) == list(range(7))
