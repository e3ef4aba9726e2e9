"""Writing jobs: what they add, and how they end when something fails."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.columns import epoch_seconds
from cohortlens.operators.cleaning import clean_reviews
from cohortlens.operators.contract import ContractViolation, promote
from cohortlens.plans import collection, jobs
from cohortlens.sources.io import latest_version, read_raw_review_files
from cohortlens.sources.schemas import RAW_REVIEWS
from cohortlens.streaming import ingest
from tests.test_cleaning import raw_row
from tests.test_contract import good


def test_times_after_year_9999_are_kept(spark):
    year = F.year(epoch_seconds("t"))
    rows = spark.createDataFrame([(300_000_000_000,), (2 ** 62,), (None,)], "t bigint").select(year.alias("y")).collect()
    assert [r["y"] for r in rows] == [11476, None, None]


def test_failed_read_stops_the_batch_and_a_replay_repairs_it(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="ingest-")
    paths = ingest.IngestPaths(*(f"{base}/{x}" for x in ("landing", "reviews", "quarantine", "daily", "checkpoint")))
    first = [raw_row(f"r{i}", "10_reviews.jsonl", i) for i in range(5)]
    second = [raw_row(f"r{i}", "10_reviews.jsonl", 10 + i) for i in range(3, 8)]
    ingest.process_batch(spark.createDataFrame(first, RAW_REVIEWS), 0, paths)
    read = ingest.read_if_present

    def broken(*_):
        raise OSError("the store did not answer")

    monkeypatch.setattr(ingest, "read_if_present", broken)
    with pytest.raises(OSError):
        ingest.process_batch(spark.createDataFrame(second, RAW_REVIEWS), 1, paths)
    monkeypatch.setattr(ingest, "read_if_present", read)
    ingest.process_batch(spark.createDataFrame(second, RAW_REVIEWS), 1, paths)
    want = clean_reviews(spark.createDataFrame(first + second, RAW_REVIEWS))
    got = ingest.ingested_reviews(spark, paths)
    assert got.count() == want.count() == 8 and got.exceptAll(want).isEmpty()


def test_landing_twice_doubles_the_records(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="landing-")
    once = jobs.landing_append_by_game(spark, sf0001, folder).agg(F.sum("records_written")).first()[0]
    assert read_raw_review_files(spark, folder).count() == once
    jobs.landing_append_by_game(spark, sf0001, folder)
    assert read_raw_review_files(spark, folder).count() == 2 * once


def test_other_files_in_a_landing_folder_are_ignored(spark):
    folder = tempfile.mkdtemp(prefix="raw-")
    for name in ("7_reviews.jsonl", "7_metadata.json", "notes.txt"):
        with open(os.path.join(folder, name), "w") as f:
            f.write('{"recommendationid": "1"}\n\n')
    rows = read_raw_review_files(spark, folder).collect()
    assert [(r["app_id"], r["recommendationid"]) for r in rows] == [(7, "1")]


def test_a_broken_contract_ends_the_run_as_failed(spark, sf0001):
    root = tempfile.mkdtemp(prefix="published-")
    with pytest.raises(ContractViolation) as failed:
        jobs.publish_reviews(spark, sf0001, root)
    report = jobs.validate_and_publish(spark, sf0001, root).collect()
    assert {r["check"] for r in failed.value.report} == {r["check"] for r in report}
    assert latest_version(spark, root) is None


def test_the_newer_of_two_versions_is_found(spark):
    root = tempfile.mkdtemp(prefix="published-")
    reviews, metadata = good(spark)
    versions = [promote({"reviews": reviews, "metadata": metadata}, root).version for _ in range(2)]
    assert latest_version(spark, root) == versions[1] > versions[0]


def test_merged_metadata_keeps_all_columns(spark, sf0001, monkeypatch):
    written = []
    monkeypatch.setattr(collection, "write_table", lambda df, path: (written.append(df), df.write.parquet(path)))
    shown = collection.metadata_upsert(spark, sf0001)
    assert len(shown.columns) == 10 and len(written[0].columns) == 21
    assert written[0].where("size(genres) > 0").count() > 0
