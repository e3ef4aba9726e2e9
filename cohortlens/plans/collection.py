"""Collection-side jobs: store details, identity checks, page logs, planning.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.names import normalized_name
from cohortlens.operators import matching, pages
from cohortlens.operators.collection import run_collection
from cohortlens.plans.inputs import landed, metadata, reviews
from cohortlens.session import run_folder
from cohortlens.sources.io import write_table


def app_details_unpack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each detail response's entry for its own game id, fields kept only on success."""
    return matching.unpack_details(landed(spark, tables_dir, "app_details"))


def name_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comparable core of each listed game name."""
    g = landed(spark, tables_dir, "game_list")
    return g.select("app_id", "name", normalized_name("name").alias("normalized"))


def name_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similarity of each listed name to the store's name for the same id."""
    return matching.name_pairs(landed(spark, tables_dir, "game_list"),
                               landed(spark, tables_dir, "app_details"))


def _verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.identity_guard(landed(spark, tables_dir, "game_list"),
                                   landed(spark, tables_dir, "app_details"))


def identity_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed game: does the store data belong to it ('ok', 'mismatch', 'no_data')?"""
    return _verdicts(spark, tables_dir).drop("data")


def _assembled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.assemble_metadata(_verdicts(spark, tables_dir),
                                      landed(spark, tables_dir, "review_pages"))


def assemble_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted games' details with first-page totals, written as metadata records."""
    out = run_folder(spark, "assembled-metadata")
    write_table(_assembled(spark, tables_dir), out)
    return spark.read.parquet(out)


def metadata_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge freshly assembled records into the clean metadata table, write it
    whole, and return the merged fields beside price, critic score and date."""
    merged = matching.upsert_metadata(metadata(spark, tables_dir), _assembled(spark, tables_dir))
    out = run_folder(spark, "metadata-merged")
    write_table(merged, out)
    return spark.read.parquet(out).select("app_id", *matching.UPSERT_FIELDS, "price_final_usd", "metacritic_score",
                                          "release_date")


def pending_fetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed games a new run must still collect, with their resume cursor."""
    return matching.pending_entities(landed(spark, tables_dir, "game_list"),
                                     landed(spark, tables_dir, "fetch_manifest"))


def fetch_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games per collection status."""
    from cohortlens.operators.cohorts import status_summary
    return status_summary(landed(spark, tables_dir, "fetch_manifest"))


def collection_run_replay(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The progress record after one more collection run over the landed pages.

    Below ``root`` the run leaves the accepted reviews per game, a metadata record
    per started game and, last of all, the progress record."""
    entities, details, pages_log, progress = (
        landed(spark, tables_dir, name) for name in ("game_list", "app_details", "review_pages", "fetch_manifest"))
    return run_collection(spark, entities, details, pages_log, root or run_folder(spark, "collection"), progress)


def unpack_review_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per review object carried by successful landed pages."""
    return pages.unpack_pages(landed(spark, tables_dir, "review_pages"))


def cursor_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each game's page sequence from its first request, with loops detected."""
    return pages.cursor_chain(landed(spark, tables_dir, "review_pages"))


def page_log_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game: pages and reviews a capped cursor walk accepts, and why it stops."""
    a = pages.audit_pages(landed(spark, tables_dir, "review_pages"))
    return a.withColumnRenamed("first_total", "summary_total_reviews")


def recent_reviews_per_game(spark: SparkSession, tables_dir: str, cap: int = 500) -> DataFrame:
    """Each game's newest reviews up to ``cap`` (500; the full mode uses 10,000)."""
    df = reviews(spark, tables_dir, ["app_id", "recommendationid", "timestamp_created"])
    return pages.recent_per_group(df, cap=cap).select("app_id", "recommendationid",
                                                      "timestamp_created", "rank")


