"""Cleaning from raw files, and the report on a published version."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import contract
from cohortlens.operators.cleaning import clean_reviews
from cohortlens.plans import jobs, report, statistics
from cohortlens.sources.io import latest_version, newest_version, publish_version, read_published
from cohortlens.sources.schemas import RAW_METADATA, RAW_REVIEWS
from tests.test_cleaning import raw_row


def line(review_id, **fields):
    return json.dumps({"recommendationid": review_id, "language": "english", "voted_up": True, **fields}, ensure_ascii=False)


def folder_of(files):
    folder = tempfile.mkdtemp(prefix="raw-")
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
            out.write(text)
    return folder


# made-up files: blank lines, a torn line, a replayed line, a file of
# blank lines, an empty file, and files of no game
FILES = {
    "10_reviews.jsonl": "\n".join(["", line("a", review="first ✓"), "  ", line("b"), '{"recommendationid": "c', line("a", review="again"), ""]),
    "20_reviews.jsonl": "\n \n", "21_reviews.jsonl": "", "10_metadata.json": '{"app_id": 10,\n "appdetails": {"name": "Ten"}}',
    "30_metadata.json": '{"app_id": 30, "appdetails": {"name": "Thirty"}}',
    "old_reviews.jsonl": line("x"), "part-00000.json": line("y"), "10_reviews.jsonl.tmp": line("z"),
    "my_metadata.json": '{"app_id": 50}', "notes.txt": "{",
}


def test_every_line_of_the_raw_files_is_accounted_for(spark):
    root = tempfile.mkdtemp(prefix="published-")
    got = {tuple(r) for r in jobs.clean_raw_files(spark, folder_of(FILES), root).collect()}
    assert got == {(10, 4, 1, 2, True, True), (20, 0, 0, 0, False, True), (30, 0, 0, 0, True, True)}
    reviews = read_published(spark, root, "reviews").collect()
    assert {(r["app_id"], r["recommendationid"], r["review"]) for r in reviews} == {(10, "a", "first ✓"), (10, "b", None)}
    assert read_published(spark, root, "metadata").count() == 2


def test_a_hard_failure_in_raw_files_publishes_nothing(spark):
    root = tempfile.mkdtemp(prefix="published-")
    files = {**FILES, "40_reviews.jsonl": line("orphan")}
    got = jobs.clean_raw_files(spark, folder_of(files), root)
    assert got.count() == 4 and got.where("published").count() == 0 and os.listdir(root) == []


def tables(spark, rows):
    folder = tempfile.mkdtemp(prefix="tables-")
    spark.createDataFrame(rows, RAW_REVIEWS).write.parquet(f"{folder}/raw_reviews.parquet")
    games = [(app, None, None) for app in (10, 20)]
    spark.createDataFrame(games, RAW_METADATA).write.parquet(f"{folder}/raw_metadata.parquet")
    return folder


def test_the_report_equals_its_statistics_over_the_publishable_reviews(spark):
    good = [raw_row(f"r{i}", f"{10 + i % 2 * 10}_reviews.jsonl", i, voted=i % 3 != 0, text="x" * i) for i in range(40)]
    bad = [raw_row(None, "10_reviews.jsonl", 90), raw_row("orphan", "77_reviews.jsonl", 91)]
    root = tempfile.mkdtemp(prefix="report-")
    got = report.report_from_published_tables(spark, tables(spark, good + bad), root)
    clean, rows = tables(spark, good), {}
    for statistic, keys in report.SECTIONS:
        for r in statistic(spark, clean).collect():
            item = "|".join(str(r[k]) for k in keys)
            rows.update({(statistic.__name__, item, c): r[c] for c in r.asDict()
                         if c not in keys and isinstance(r[c], (int, float, type(None)))})
    rows = {key: value if value is None else float(value) for key, value in rows.items()}
    found = {(r["section"], r["item"], r["measure"]): r["value"] for r in got.collect()}
    assert found == pytest.approx(rows) and found["headline_facts", "", "n"] == 40


def test_a_reader_keeps_its_version(spark):
    root = tempfile.mkdtemp(prefix="versions-")
    publish_version(spark, {"reviews": spark.range(3)}, root)
    pinned = newest_version(spark, root)
    publish_version(spark, {"reviews": spark.range(5)}, root)
    assert pinned.read(spark, "reviews").count() == 3 and read_published(spark, root, "reviews").count() == 5


def test_records_that_land_during_the_run_are_not_published_unchecked(spark, monkeypatch):
    folder = tables(spark, [raw_row("a", "10_reviews.jsonl", 1)])
    root, validate = tempfile.mkdtemp(prefix="late-"), contract.validate

    def landing_meanwhile(checked, rules):
        found = validate(checked, rules).persist()
        found.count()
        late = [raw_row("late", "99_reviews.jsonl", 1)]  # breaks a hard rule
        spark.createDataFrame(late, RAW_REVIEWS).write.mode("append").parquet(f"{folder}/raw_reviews.parquet")
        return found

    monkeypatch.setattr(contract, "validate", landing_meanwhile)
    assert jobs.publish_reviews(spark, folder, root).version == latest_version(spark, root)
    assert [r[0] for r in read_published(spark, root, "reviews").select("recommendationid").collect()] == ["a"]
