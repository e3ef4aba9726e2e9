"""Cleaning on built records: ids from file names, first copies, types,
exact text, torn lines, JSON-lines landing and metadata flattening."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from cohortlens.operators.cleaning import clean_metadata, clean_reviews, dedup_first, quarantine
from cohortlens.sources.io import append_by_game, read_raw_review_files
from cohortlens.sources.schemas import RAW_METADATA, RAW_REVIEWS, REVIEW_RECORD

LANDED = dt.datetime(2027, 1, 3)


def raw_row(rid, file_name, line_no, text="ok", score="0.5", voted=True, corrupt=None, author=True, **kw):
    r = dict.fromkeys(RAW_REVIEWS.fieldNames())
    r.update(recommendationid=rid, language="english", review=text, timestamp_created=1700000000,
             timestamp_updated=1700000100, voted_up=voted, weighted_vote_score=score,
             file_name=file_name, line_no=line_no, batch_no=0, landed_at=LANDED, corrupt_record=corrupt,
             author={"steamid": "765", "num_games_owned": 3, "playtime_at_review": 60,
                     "playtime_forever": 90, "last_played": 1700000200, "personaname": "x"} if author else None)
    r.update(kw)
    if corrupt:
        for k in REVIEW_RECORD.fieldNames():
            r[k] = None
    return r


def test_first_copy_types_and_text(spark):
    rows = [raw_row("a", "10_reviews.jsonl", 1, text="第一\r\n😀  x"),
            raw_row("a", "10_reviews.jsonl", 9, text="edited later", votes_up=5),
            raw_row("b", "10_reviews.jsonl", 2, score="n/a", author=False),
            raw_row(None, "20_reviews.jsonl", 1, score="0,4812"),
            raw_row(None, "20_reviews.jsonl", 2, score="NaN"),
            raw_row("c", "20_reviews.jsonl", 3, score=""),
            raw_row("d", "20_reviews.jsonl", 4, score="1.25"),
            # a torn line, made up for the test
            raw_row(None, "20_reviews.jsonl", 5, corrupt='{"recommendationid": "e", "l')]
    raw = spark.createDataFrame(rows, RAW_REVIEWS)
    out = {r["recommendationid"]: r for r in clean_reviews(raw).collect()}
    assert set(out) == {"a", "b", None, "c", "d"}
    a = out["a"]
    assert a["review"] == "第一\r\n😀  x" and a["votes_up"] is None and a["app_id"] == 10
    assert a["weighted_vote_score"] == 0.5 and a["timestamp_created"] == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert a["playtime_at_review"] == 60 and a["last_played"] == dt.datetime(2023, 11, 14, 22, 16, 40)
    assert out["b"]["steamid"] is None and out["b"]["weighted_vote_score"] is None
    assert out[None]["weighted_vote_score"] is None and out[None]["app_id"] == 20
    assert out["c"]["weighted_vote_score"] is None and out["d"]["weighted_vote_score"] == 1.25
    torn = quarantine(raw).collect()
    assert len(torn) == 1 and torn[0]["app_id"] == 20 and torn[0]["line_no"] == 5


def test_dedup_is_idempotent(spark, sf001):
    from cohortlens.plans.inputs import landed
    once = clean_reviews(landed(spark, sf001, "raw_reviews"))
    twice = dedup_first(once.withColumn("o", F.lit(0)), "recommendationid", ["o"], once.columns)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0


def test_metadata_fixture_cases(spark):
    def app(i, name, price=None, genres=None, date=None, meta=None):
        return {"app_id": i, "appdetails": {"name": name, "is_free": price is None,
                                            "price_overview": None if price is None else {"final": price, "initial": price},
                                            "genres": genres, "release_date": {"coming_soon": False, "date": date},
                                            "metacritic": None if meta is None else {"score": meta}},
                "query_summary": None}
    rows = [app(1, "Paid", 999, [{"id": "1", "description": "Action"}, {"id": "2", "description": "RPG"}],
                "Mar 24, 2013", 80),
            app(2, "Free", None, None, "Coming soon"), app(3, "Euro", 100, [], "24 Mar, 2013"),
            app(4, "Iso", 100, None, "2013-03-06"), app(5, "Quarter", 100, None, "Q3 2027"),
            app(6, "Month", 100, None, "March 2025"), app(7, "Short day", 100, None, "Mar 6, 2013")]
    out = {r["app_id"]: r for r in clean_metadata(spark.createDataFrame(rows, RAW_METADATA)).collect()}
    assert out[1]["price_final_usd"] == 9.99 and out[1]["release_date"] == dt.date(2013, 3, 24)
    assert out[1]["genres"] == ["Action", "RPG"] and out[1]["metacritic_score"] == 80
    assert out[2]["price_final_usd"] is None and out[2]["metacritic_score"] is None
    assert out[2]["genres"] == [] and out[2]["release_date"] is None and out[2]["total_reviews"] is None
    assert out[3]["release_date"] == dt.date(2013, 3, 24) and out[4]["release_date"] == dt.date(2013, 3, 6)
    assert out[5]["release_date"] is None and out[6]["release_date"] is None
    assert out[7]["release_date"] == dt.date(2013, 3, 6)


def test_jsonl_files_blank_lines_empty_files_and_torn_line(spark):
    folder = tempfile.mkdtemp(prefix="landed-")
    recs = [{"recommendationid": "1", "review": "ünïcode ✓", "voted_up": True, "author": {"num_games_owned": 2}},
            {"recommendationid": "2", "review": "two", "voted_up": False}]
    with open(os.path.join(folder, "42_reviews.jsonl"), "w", encoding="utf-8") as f:
        f.write(json.dumps(recs[0], ensure_ascii=False) + "\n\n" + json.dumps(recs[1]) + "\n")
        f.write('{"recommendationid": "3", "rev')  # torn final line, made up for the test
    open(os.path.join(folder, "43_reviews.jsonl"), "w").close()
    raw = read_raw_review_files(spark, folder)
    rows = raw.collect()
    assert len(rows) == 3 and {r["app_id"] for r in rows} == {42}
    good = [r for r in rows if r["corrupt_record"] is None]
    assert sorted(r["review"] for r in good) == ["two", "ünïcode ✓"]
    assert good[0]["author"] is None or good[0]["author"]["num_games_owned"] in (2, None)


def test_append_by_game_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    recs = spark.createDataFrame(
        [(7, "a", "ÆØÅ — emoji 😀", True), (7, "b", None, False), (8, "c", "x", None)],
        "app_id bigint, recommendationid string, review string, voted_up boolean")
    append_by_game(recs, folder)
    append_by_game(recs, folder)
    back = read_raw_review_files(spark, folder)
    got = sorted((r["app_id"], r["recommendationid"], r["review"]) for r in back.collect())
    want = sorted([(7, "a", "ÆØÅ — emoji 😀"), (7, "b", None), (8, "c", "x")] * 2)
    assert got == want


def test_empty_input_gives_typed_empty_tables(spark):
    from cohortlens.operators.contract import validate
    from cohortlens.sources.schemas import METADATA, REVIEWS
    raw = spark.createDataFrame([], RAW_REVIEWS)
    reviews = clean_reviews(raw)
    assert reviews.count() == 0 and reviews.schema == REVIEWS
    meta = clean_metadata(spark.createDataFrame([], RAW_METADATA))
    assert meta.count() == 0 and [f.name for f in meta.schema] == METADATA.fieldNames()
    report = {(r["table"], r["check"]): r["severity"] for r in validate({"reviews": reviews, "metadata": meta}).collect()}
    assert report[("reviews", "not_empty")] == "hard" and report[("metadata", "not_empty")] == "hard"
