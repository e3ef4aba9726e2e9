"""Collection runs over a page log made up for the tests: what each game gains,
and what a stopped or repeated run leaves behind."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from cohortlens.operators import collection
from cohortlens.operators.collection import collected_reviews, replayed_run, run_collection
from cohortlens.sources import schemas

NOW = dt.datetime(2027, 1, 5)


def page(app, no, request, n, cursor, success=1, total=None):
    blank = dict.fromkeys(schemas.REVIEW_RECORD.fieldNames())
    reviews = None if n is None else [dict(blank, recommendationid=f"{app}-{no}-{i}") for i in range(n)]
    summary = None if total is None else dict(dict.fromkeys(schemas.QUERY_SUMMARY.fieldNames()), total_reviews=total)
    return (app, no, request, success, reviews, cursor, summary, NOW)


PAGES = [
    page(1, 0, "*", 3, "b", total=9), page(1, 1, "b", 3, "c"), page(1, 2, "c", 1, "d"),   # new, ends with a short page
    page(2, 0, "*", 3, "x"), page(2, 1, "x", 3, "y"), page(2, 2, "y", 3, "z", success=2),  # resumed at x, then fails
    page(3, 0, "*", 3, "k", total=5),                                                      # another game's data
    page(4, 0, "*", None, None, total=0),                                                  # new, without reviews
    page(5, 0, "*", 3, "q"),                                                               # already done
    page(7, 0, "*", 3, "r", total=3), page(7, 1, "r", 3, "*"),                             # new, the API loops
]
PROGRESS = [(2, "Two", "in_progress", "x", 3, "ok", 1.0, "Two"), (5, "Five", "done", None, 3, "ok", 1.0, "Five"),
            (6, "Six", "in_progress", None, None, "ok", 0.9, "Six"), (99, "Gone", "failed", None, 0, None, None, None)]


@pytest.fixture(scope="module")
def log(spark):
    names = {1: "One", 2: "Zwei", 3: "Three", 4: "Four", 5: "Five", 6: "Six", 7: "Seven"}
    games = spark.createDataFrame([(k, v) for k, v in names.items()], "app_id bigint, name string")
    answers = {1: "One", 3: "Quite Different", 4: "Four", 7: "Seven"}
    details = spark.createDataFrame([(k, NOW, json.dumps({str(k): {"success": True, "data": {"name": v}}}))
                                     for k, v in answers.items()], schemas.APP_DETAILS)
    progress = spark.createDataFrame([(*row, None, None, None) for row in PROGRESS], schemas.FETCH_MANIFEST)
    return games, progress, details, spark.createDataFrame(PAGES, schemas.REVIEW_PAGES)


def by_game(progress):
    return {r["app_id"]: (r["name"], r["status"], r["last_cursor"], r["reviews_written"], r["guard_status"])
            for r in progress.collect()}


def test_each_game_gains_what_its_walk_accepts(log):
    run = replayed_run(*log, page_size=3)
    assert by_game(run.progress) == {
        1: ("One", "done", "d", 7, "ok"),
        2: ("Two", "in_progress", "y", 6, "ok"),
        3: ("Three", "skipped", None, 0, "mismatch"),
        4: ("Four", "done", None, 0, "ok"),
        5: ("Five", "done", None, 3, "ok"),
        6: ("Six", "in_progress", None, 0, "ok"),
        7: ("Seven", "done", "*", 6, "ok"),
        99: ("Gone", "failed", None, 0, None),
    }
    ids = {r["recommendationid"] for r in run.reviews.collect()}
    assert len(ids) == run.reviews.count() == 16 and {i[0] for i in ids} == {"1", "2", "7"}
    assert {r["app_id"]: r["query_summary"]["total_reviews"] for r in run.metadata.collect()} == {1: 9, 4: 0, 7: 3}


def test_cap_cuts_the_last_page_and_counts_this_run_only(log):
    run = replayed_run(*log, page_size=3, cap=4)
    got = by_game(run.progress)
    assert got[1][1:4] == ("done", "c", 4) and got[2][1:4] == ("in_progress", "y", 6)
    assert sorted(r["recommendationid"] for r in run.reviews.where("app_id = 1").collect()) == [
        "1-0-0", "1-0-1", "1-0-2", "1-1-0"]


def test_a_run_stopped_before_its_progress_repeats_safely(spark, log, monkeypatch):
    games, progress, details, pages = log
    root = tempfile.mkdtemp(prefix="collection-")
    with monkeypatch.context() as broken:
        broken.setattr(collection, "publish_version", lambda *args: 1 / 0)  # stops after the reviews are written
        with pytest.raises(ZeroDivisionError):
            run_collection(spark, games, details, pages, root, progress, page_size=3)
    first = run_collection(spark, games, details, pages, root, progress, page_size=3)
    assert by_game(first)[1][3] == 7 and collected_reviews(spark, root).count() == 16
    # finished games add nothing; the one whose page failed goes on from there
    again = run_collection(spark, games, details, pages, root, progress, page_size=3)
    assert by_game(again) == by_game(first)
    assert collected_reviews(spark, root).count() == 16
