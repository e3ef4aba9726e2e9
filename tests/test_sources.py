"""Readers of landed documents, Parquet round trips and versioned publishing."""

from __future__ import annotations

import json
import os
import tempfile

from cohortlens.sources.io import (
    latest_version, publish_version, read_entity_list, read_manifest, read_published,
    read_raw_metadata_files, read_table, write_table,
)


def test_metadata_documents(spark):
    folder = tempfile.mkdtemp(prefix="meta-")
    for app, name in [(10, "Café Story™"), (20, "Ночь")]:
        doc = {"app_id": app, "appdetails": {"name": name, "genres": [{"id": "1", "description": "RPG"}],
                                             "price_overview": {"final": 999}},
               "query_summary": {"total_reviews": 5}}
        with open(os.path.join(folder, f"{app}_metadata.json"), "w", encoding="utf-8") as f:
            json.dump(doc, f, ensure_ascii=False, indent=2)
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("not a metadata document")
    rows = {r["app_id"]: r for r in read_raw_metadata_files(spark, folder).collect()}
    assert set(rows) == {10, 20}
    assert rows[10]["appdetails"]["name"] == "Café Story™" and rows[20]["query_summary"]["total_reviews"] == 5


def test_game_list_document(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="list-"), "game_list.json")
    games = [{"app_id": 1, "name": "A", "genre": "RPG", "price_tier": "free", "price_usd": 0.0,
              "tags": ["x"], "include_reason": "r"},
             {"app_id": 2, "name": "B", "genre": "FPS", "price_tier": "mid", "price_usd": 19.99,
              "tags": [], "include_reason": "r", "data_warning": "thin"}]
    with open(path, "w") as f:
        json.dump({"version": 1, "games": games}, f, indent=2)
    rows = sorted(read_entity_list(spark, path).collect())
    assert [r["app_id"] for r in rows] == [1, 2] and rows[1]["data_warning"] == "thin"
    assert rows[0]["data_warning"] is None and rows[0]["tags"] == ["x"]


def test_manifest_document(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="manifest-"), "manifest.json")
    manifest = {"5": {"name": "A", "status": "done", "reviews_written": 10},
                "6": {"name": "B", "status": "in_progress", "last_cursor": None}}
    with open(path, "w") as f:
        json.dump(manifest, f, indent=2)
    rows = {r["app_id"]: r for r in read_manifest(spark, path).collect()}
    assert rows[5]["status"] == "done" and rows[5]["reviews_written"] == 10
    assert rows[6]["status"] == "in_progress" and rows[6]["last_cursor"] is None


def test_parquet_round_trip_keeps_unicode_and_lists(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="rt-"), "t")
    df = spark.createDataFrame([(1, "中文 ✓ émoji 😀", ["a", "b"]), (2, None, [])],
                               "id bigint, s string, l array<string>")
    write_table(df, path)
    write_table(df, path)
    assert sorted(read_table(spark, path).collect()) == sorted(df.collect())


def test_versions_publish_together(spark):
    root = tempfile.mkdtemp(prefix="pub-")
    assert latest_version(spark, root) is None
    a = spark.createDataFrame([(1,)], "x int")
    v1 = publish_version(spark, {"one": a, "two": a}, root)
    v2 = publish_version(spark, {"one": a.union(a), "two": a}, root)
    assert v2 > v1 and latest_version(spark, root) == v2
    assert read_published(spark, root, "one").count() == 2
