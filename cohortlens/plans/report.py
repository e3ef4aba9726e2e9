"""The written report, computed from published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.cleaning import clean_metadata, clean_reviews
from cohortlens.operators.contract import ContractViolation, publish_staged, stage
from cohortlens.plans import statistics
from cohortlens.plans.chapters import to_long
from cohortlens.plans.inputs import landed
from cohortlens.session import job_folder, run_folder
from cohortlens.sources.io import PublishedVersion, newest_version, write_table

# Statistics that the report quotes or draws, with the columns that name a row.
SECTIONS = [
    (statistics.headline_facts, []),
    (statistics.playtime_bucket_rate, ["bucket"]),
    (statistics.median_contrasts, ["metric"]),
    (statistics.tail_shares, ["metric", "side"]),
    (statistics.library_bucket_rate, ["bucket"]),
    (statistics.daily_game_rate, ["app_id", "day"]),
]


def publishable(reviews: DataFrame, metadata: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split clean reviews into those that keep the hard rules for single rows
    (an id, a language, a known game) and the others."""
    games = metadata.select("app_id", F.lit(True).alias("_known"))
    marked = reviews.join(games, "app_id", "left")
    keeps = F.col("recommendationid").isNotNull() & F.col("language").isNotNull() & F.col("_known").isNotNull()
    return (marked.where(keeps).select(*reviews.columns), marked.where(~keeps).select(*reviews.columns))


def written_report(spark: SparkSession, version: PublishedVersion) -> DataFrame:
    """Every number of the report as (section, item, measure, value), from one
    published version."""
    parts = [to_long(statistic(spark, version), statistic.__name__, keys) for statistic, keys in SECTIONS]
    report = parts[0]
    for part in parts[1:]:
        report = report.union(part)
    return report


def report_from_published_tables(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish the clean tables below ``root`` and report on the newest version.

    Reviews that would break a hard rule are set aside in a table of their own.
    If another hard rule fails, nothing is published and the run fails."""
    root = root or job_folder(spark, "report-tables")
    clean = stage({"reviews": clean_reviews(landed(spark, tables_dir, "raw_reviews")),
                   "metadata": clean_metadata(landed(spark, tables_dir, "raw_metadata"))})
    kept, others = publishable(clean["reviews"], clean["metadata"])
    write_table(others, run_folder(spark, "reviews-set-aside"))
    result = publish_staged({"reviews": kept, "metadata": clean["metadata"]}, root)
    if not result.ok:
        raise ContractViolation(result.report.collect())
    return written_report(spark, newest_version(spark, root))
