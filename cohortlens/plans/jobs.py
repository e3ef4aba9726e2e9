"""Cleaning, landing and publishing jobs that write tables.

Outputs go below the session's shared work folder (``spark.checkpoint.dir``).
Cleaning writes a fresh folder per run.  Landing and publishing add to a
lasting folder, which the caller can name: records are appended there, and
each publication becomes one more version.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.columns import app_id_from_file
from cohortlens.operators.cleaning import clean_metadata, clean_reviews, quarantine
from cohortlens.operators.contract import (
    REPORT_SCHEMA, ContractViolation, PublishResult, promote, publish_staged, stage,
)
from cohortlens.plans.inputs import landed
from cohortlens.session import configure, job_folder, run_folder
from cohortlens.sources import schemas
from cohortlens.sources.io import (
    JSONL_ORDER, append_by_game, list_game_files, read_raw_metadata_files, read_raw_review_files, read_table, write_table,
)

log = logging.getLogger(__name__)


def run_clean_reviews(spark: SparkSession, raw: DataFrame, out: str) -> tuple[str, str, int]:
    """Write clean reviews to ``out/reviews`` and torn lines to
    ``out/quarantine``; returns both paths and the torn-line count, which is
    also logged as a warning."""
    reviews_path, torn_path = f"{out}/reviews", f"{out}/quarantine"
    write_table(quarantine(raw), torn_path)
    n_torn = spark.read.parquet(torn_path).count()
    if n_torn:
        log.warning("%d landed review line(s) did not parse and were quarantined", n_torn)
    write_table(clean_reviews(raw), reviews_path)
    return reviews_path, torn_path, n_torn


def clean_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed review lines to the typed, deduplicated reviews table (Parquet)."""
    raw = landed(spark, tables_dir, "raw_reviews")
    reviews_path, _, _ = run_clean_reviews(spark, raw, run_folder(spark, "clean-reviews"))
    return spark.read.schema(schemas.REVIEWS).parquet(reviews_path)


def clean_metadata_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-game store records to the typed metadata table (Parquet)."""
    out = run_folder(spark, "clean-metadata")
    write_table(clean_metadata(landed(spark, tables_dir, "raw_metadata")), out)
    return spark.read.schema(schemas.METADATA).parquet(out)


def quarantine_torn_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed review lines that did not parse, as landed."""
    return quarantine(landed(spark, tables_dir, "raw_reviews"))


def landing_append_by_game(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Append parsed landed records as JSON lines into one folder per game and
    report how many records each game received."""
    raw = landed(spark, tables_dir, "raw_reviews").where(F.col("corrupt_record").isNull())
    fields = [f.name for f in schemas.REVIEW_RECORD.fields]
    records = raw.select(app_id_from_file("file_name").alias("app_id"), *fields)
    append_by_game(records, folder or job_folder(spark, "landing"))
    # counted from the landed columns (a pruned scan), not by re-reading the JSON
    return records.groupBy("app_id").agg(F.count(F.lit(1)).alias("records_written"))


def publish_reviews(spark: SparkSession, tables_dir: str, root: str | None = None) -> PublishResult:
    """Publish clean reviews and metadata as one new version below ``root``.

    If a hard rule of the contract fails, nothing is written and the run ends
    with a :class:`ContractViolation` that carries the report, so a scheduler
    sees it as failed."""
    tables = {
        "reviews": clean_reviews(landed(spark, tables_dir, "raw_reviews")),
        "metadata": clean_metadata(landed(spark, tables_dir, "raw_metadata")),
    }
    return promote(tables, root or job_folder(spark, "published"))


def validate_and_publish(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """As :func:`publish_reviews`, but always return every violation."""
    try:
        return publish_reviews(spark, tables_dir, root).report
    except ContractViolation as violation:
        log.warning("%s: nothing published", violation)
        return spark.createDataFrame(violation.report, REPORT_SCHEMA)


def clean_raw_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Clean a folder of landed raw files, publish both tables below ``root`` if no
    hard rule of the contract fails, and account for every line.

    Reads ``{app_id}_reviews.jsonl`` and ``{app_id}_metadata.json``; other files are
    ignored.  Lines are parsed once.  Torn ones go to a quarantine table, and every
    violation to a report beside it.  One row per game with a file: lines_read,
    torn_lines, clean_reviews, has_metadata and published."""
    configure(spark)
    out = run_folder(spark, "raw-files")
    parsed = read_raw_review_files(spark, folder)
    write_table(parsed, f"{out}/lines")
    lines = read_table(spark, f"{out}/lines", parsed.schema)
    torn = F.col("corrupt_record").isNotNull()
    write_table(lines.where(torn).select("app_id", "file_name", "block_start", "row_pos", "corrupt_record"),
                f"{out}/quarantine")

    staged = stage({"reviews": clean_reviews(lines, order=JSONL_ORDER),
                    "metadata": clean_metadata(read_raw_metadata_files(spark, folder))})
    result = publish_staged(staged, root or job_folder(spark, "published"))
    write_table(result.report, f"{out}/violations")
    if not result.ok:
        log.warning("hard contract rule(s) failed: nothing published, see %s/violations", out)

    games = list_game_files(spark, folder).groupBy("app_id").agg(F.bool_or(F.col("kind") == "metadata").alias("has_metadata"))
    read = lines.groupBy("app_id").agg(F.count(F.lit(1)).alias("lines_read"), F.count_if(torn).alias("torn_lines"))
    kept = staged["reviews"].groupBy("app_id").agg(F.count(F.lit(1)).alias("clean_reviews"))
    none = F.lit(0).cast("bigint")
    return games.join(read, "app_id", "left").join(kept, "app_id", "left").select(
        "app_id", *[F.coalesce(c, none).alias(c) for c in ("lines_read", "torn_lines", "clean_reviews")],
        "has_metadata", F.lit(result.ok).alias("published"))
