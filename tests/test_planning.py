"""Fetch planning and metadata merges on built per-game tables."""

from __future__ import annotations

from cohortlens.operators.matching import pending_entities, upsert_metadata
from cohortlens.sources.schemas import FETCH_MANIFEST, METADATA


def test_pending_entities_statuses(spark):
    listed = spark.createDataFrame([(i, f"g{i}") for i in range(1, 8)], "app_id bigint, name string")
    rows = [(1, "g1", "done", None, 10), (2, "g2", "in_progress", "cur", None),
            (3, "g3", "in_progress", None, 7), (4, "g4", "failed", "x", 5), (5, "g5", "skipped", None, 1),
            (6, "g6", "Done ", None, 3)]
    manifest = spark.createDataFrame(
        [dict(dict.fromkeys(FETCH_MANIFEST.fieldNames()), app_id=a, name=n, status=s, last_cursor=c,
              reviews_written=w) for a, n, s, c, w in rows], FETCH_MANIFEST)
    got = {r["app_id"]: r for r in pending_entities(listed, manifest).collect()}
    assert set(got) == {2, 3, 4, 5, 6, 7}
    assert (got[2]["start_cursor"], got[2]["needs_guard"], got[2]["written_before"]) == ("cur", False, 0)
    assert (got[3]["start_cursor"], got[3]["written_before"]) == ("*", 7)
    assert (got[4]["start_cursor"], got[4]["needs_guard"], got[4]["written_before"]) == ("*", True, 0)
    assert got[6]["prior_status"] == "Done " and got[7]["prior_status"] is None


def test_upsert_replaces_store_fields_and_is_idempotent(spark):
    base = dict.fromkeys(METADATA.fieldNames())
    existing = spark.createDataFrame(
        [dict(base, app_id=1, name="old", is_free=False, total_reviews=5, price_final_usd=9.99,
              metacritic_score=80, genres=[]),
         dict(base, app_id=2, name="kept", total_reviews=3, genres=[])], METADATA)
    updates = spark.createDataFrame(
        [(1, "new", True, 1, 1, None, 8), (3, "added", False, 4, 0, 4, 9)],
        "app_id bigint, name string, is_free boolean, total_positive bigint, total_negative bigint, "
        "total_reviews bigint, review_score bigint")
    once = upsert_metadata(existing, updates)
    got = {r["app_id"]: r for r in once.collect()}
    assert (got[1]["name"], got[1]["is_free"], got[1]["total_reviews"], got[1]["price_final_usd"]) == \
        ("new", True, None, 9.99)
    assert got[2]["name"] == "kept" and got[2]["total_reviews"] == 3
    assert got[3]["name"] == "added" and got[3]["price_final_usd"] is None
    twice = upsert_metadata(once, updates)
    assert sorted(twice.collect()) == sorted(once.collect())
