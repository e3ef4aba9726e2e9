"""Name cores, similarity and the identity guard on hand-built pairs."""

from __future__ import annotations

import difflib

import pytest
from hypothesis import given, settings, strategies as st

from cohortlens.functions.names import core_similarity, name_core
from cohortlens.operators.matching import identity_guard, unpack_details


def test_core_drops_case_signs_accents_and_punctuation():
    assert name_core("MOSS GATE™ III") == "moss gate iii"
    assert name_core("Brûmeval:  Édition®!") == "brumeval edition"
    assert name_core("  The  Keeper  of  Tarn!") == "the keeper of tarn"
    assert name_core("Großmoor") == "grossmoor"
    assert name_core(None) == ""
    assert name_core("シオカゼ") == ""
    assert name_core("Маяк") == ""


@settings(max_examples=200, deadline=None)
@given(st.text())
def test_core_is_idempotent(s):
    once = name_core(s)
    assert name_core(once) == once
    assert set(once) <= set("abcdefghijklmnopqrstuvwxyz0123456789 ")


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=30), st.text(max_size=30))
def test_similarity_matches_plain_ratcliff_obershelp(a, b):
    ca, cb = name_core(a), name_core(b)
    expected = difflib.SequenceMatcher(None, ca, cb, autojunk=False).ratio()
    assert core_similarity(ca, cb) == expected
    assert 0.0 <= expected <= 1.0


def test_similarity_fixture_pairs():
    assert core_similarity(name_core("Amber Tide"), name_core("AMBER TIDE")) == 1.0
    assert core_similarity("", "") == 1.0
    r = core_similarity(name_core("Velvet Anchor"), name_core("Velvet Anchor - The Harbour Cut"))
    assert r < 0.85


def _body(app_id, name, success=True, key=None):
    import json
    key = str(app_id if key is None else key)
    entry = {"success": success}
    if success:
        entry["data"] = {"name": name, "type": "game", "is_free": False,
                         "price_overview": {"final": 999}, "genres": [{"id": "1", "description": "Action"}]}
    return json.dumps({key: entry}, ensure_ascii=False)


@pytest.fixture
def guard_inputs(spark):
    import datetime as dt
    t = dt.datetime(2027, 1, 1)
    listed = spark.createDataFrame(
        [(1, "Amber Tide"), (2, "Ferry Keeper"), (3, "Velvet Anchor"), (4, "Lantern"),
         (5, "Hollow Ferry"), (6, "Tarn Paradox"), (7, "Wrong Key Game")],
        "app_id bigint, name string")
    payloads = spark.createDataFrame(
        [(1, t, _body(1, "AMBER TIDE")), (2, t, _body(2, "Quartz VR")),
         (3, t, _body(3, "Velvet Anchor - The Harbour Cut")), (4, t, _body(4, "Lantern Riders")),
         (5, t, _body(5, None, success=False)),
         (6, t, '{"6": {"success": true, "data": {"name": "Tarn Paradox\\u2122"}}}'),
         (7, t, _body(7, "Wrong Key Game", key=8))],
        "app_id bigint, fetched_at timestamp, body string")
    return listed, payloads


def test_identity_guard_statuses(spark, guard_inputs):
    listed, payloads = guard_inputs
    rows = {r["app_id"]: r for r in identity_guard(listed, payloads).collect()}
    assert rows[1]["status"] == "ok" and rows[1]["ratio"] == 1.0
    assert rows[2]["status"] == "mismatch" and rows[2]["data"] is None
    assert rows[3]["status"] == "ok" and rows[3]["ratio"] < 0.85
    assert rows[4]["status"] == "mismatch"
    assert rows[5]["status"] == "no_data" and rows[5]["ratio"] is None and rows[5]["actual_name"] is None
    assert rows[6]["status"] == "ok" and rows[6]["actual_name"] == "Tarn Paradox™"
    assert rows[7]["status"] == "no_data"


def test_unpack_details_keeps_only_own_successful_entry(spark, guard_inputs):
    _, payloads = guard_inputs
    rows = {r["app_id"]: r for r in unpack_details(payloads).collect()}
    assert rows[1]["found"] and rows[1]["success"] and rows[1]["price_final_cents"] == 999
    assert rows[1]["genre_count"] == 1
    assert rows[5]["found"] and rows[5]["success"] is False and rows[5]["name"] is None
    assert rows[7]["found"] is False and rows[7]["success"] is None and rows[7]["name"] is None


def test_name_jobs_on_tables(spark, sf001):
    from cohortlens.plans import collection
    norm = collection.name_normalize(spark, sf001).collect()
    assert all(r["normalized"] == name_core(r["name"]) for r in norm)
    pairs = collection.name_similarity(spark, sf001).collect()
    for r in pairs:
        want = core_similarity(name_core(r["expected"]), name_core(r["actual"]))
        assert r["ratio"] == pytest.approx(want)
    guard = collection.identity_guard(spark, sf001).collect()
    assert {r["status"] for r in guard} <= {"ok", "mismatch", "no_data"}
    assert len(guard) == spark.read.parquet(f"{sf001}/game_list.parquet").count()


# Invented pairs: listed name, store name (None: the store has no data), and
# the verdict that follows from the rules: 'ok' from a ratio of 0.85, or if the
# store name adds words to a listed name of two words or more.
VERDICTS = [
    ("Copper Lantern", "COPPER LANTERN™", "ok"),
    ("Copper Lantern", "Copper Lantern: Complete Harbour Edition", "ok"),
    ("Lantern", "Lantern Complete Harbour Edition", "mismatch"),
    ("Copper Lantern", "Copper Lanterns", "ok"),
    ("Copper Lantern", "Copperhead Lantern Saga Two", "mismatch"),
    ("Mossgate Trials", "Velvet Anchor", "mismatch"),
    ("Mossgate Trials", "Trials Mossgate", "mismatch"),
    ("Mossgate Trials", None, "no_data"),
]


def test_identity_guard_verdicts(spark):
    import datetime as dt
    t = dt.datetime(2027, 1, 1)
    listed = spark.createDataFrame([(i, n) for i, (n, _, _) in enumerate(VERDICTS)], "app_id bigint, name string")
    payloads = spark.createDataFrame([(i, t, _body(i, actual, success=actual is not None))
                                      for i, (_, actual, _) in enumerate(VERDICTS)],
                                     "app_id bigint, fetched_at timestamp, body string")
    got = {r["app_id"]: r["status"] for r in identity_guard(listed, payloads).collect()}
    assert [got[i] for i in range(len(VERDICTS))] == [verdict for _, _, verdict in VERDICTS]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_assemble_metadata_matches_plain_python(spark, scale):
    import json
    import os
    from cohortlens.plans import collection
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    details = [(r["app_id"], r["fetched_at"], r["body"]) for r in spark.read.parquet(f"{folder}/app_details.parquet").collect()]
    ok = {r["app_id"] for r in collection.identity_guard(spark, folder).where("status = 'ok'").collect()}
    data = {}
    for app_id, _, body in details:
        entry = json.loads(body).get(str(app_id))
        if app_id in ok and entry and entry.get("success") is True and isinstance(entry.get("data"), dict):
            data[app_id] = entry["data"]
    first = {}
    for r in spark.read.parquet(f"{folder}/review_pages.parquet").collect():
        if r["success"] == 1 and (r["app_id"] not in first or r["page_no"] < first[r["app_id"]][0]):
            first[r["app_id"]] = (r["page_no"], r["query_summary"])
    want = {}
    for app_id, d in data.items():
        s = first.get(app_id, (None, None))[1]
        if s is not None:
            want[app_id] = (d.get("name"), d.get("is_free"), s["total_positive"], s["total_negative"],
                            s["total_reviews"], s["review_score"])
    got = {r["app_id"]: (r["name"], r["is_free"], r["total_positive"], r["total_negative"],
                         r["total_reviews"], r["review_score"])
           for r in collection.assemble_metadata(spark, folder).collect()}
    assert got == want
