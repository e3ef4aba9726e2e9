"""Chapter jobs on a small corpus whose numbers can be worked out by hand.

One game with 90 made-up reviews: 40 short praises by owners of 5 games, written
after an hour and played on for 3 hours; 40 longer complaints by owners of 300
games, written after ten hours and never played again, all in Early Access; and 10
more short praises from private profiles.
"""

from __future__ import annotations

import tempfile

import pytest

from cohortlens.plans import chapters
from cohortlens.sources.schemas import RAW_METADATA, RAW_REVIEWS
from tests.test_cleaning import raw_row


def reviews():
    groups = [(40, True, 5, 10, 60, 240, False), (40, False, 300, 50, 600, 600, True), (10, True, 0, 10, 60, 240, None)]
    rows = []
    for size, voted, owned, length, before, forever, early in groups:
        for _ in range(size):
            author = {"num_games_owned": owned, "playtime_at_review": before, "playtime_forever": forever}
            row = raw_row(f"r{len(rows)}", "10_reviews.jsonl", len(rows), text="x" * length, voted=voted,
                          written_during_early_access=early, received_for_free=False)
            rows.append({**row, "author": author})
    return rows


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="chapters-")
    spark.createDataFrame(reviews(), RAW_REVIEWS).write.parquet(f"{path}/raw_reviews.parquet")
    spark.createDataFrame([(10, None, None)], RAW_METADATA).write.parquet(f"{path}/raw_metadata.parquet")
    return path


EXPECTED = {
    "veteran_chapter": {
        ("private_profile_coverage", "", "usable_share"): 80 / 90,
        ("private_profile_coverage", "", "n_hidden"): 10,
        ("library_bucket_rate", "0|1-9", "rate"): 100, ("library_bucket_rate", "3|200+", "rate"): 0,
        ("library_size_gap", "10", "gap"): 100, ("library_size_gap_summary", "", "share_positive"): 1,
    },
    "goodbye_chapter": {
        ("median_contrast", "played_after_hrs", "median_pos"): 3,
        ("median_contrast", "played_after_hrs", "median_neg"): 0,
        ("tail_shares", "played_after_hrs|negative", "share_below"): 100,
        ("tail_shares", "played_after_hrs|positive", "share_below"): 0,
        ("within_game_hours_gap", "10", "gap"): 3,
    },
    "verbosity_chapter": {
        ("median_contrast", "review_len", "ratio"): 5,
        ("length_mann_whitney", "", "u"): 40 * 50, ("length_mann_whitney", "", "effect_size"): 1,
        ("winsorized_length_medians", "", "cap"): 50,
        ("short_review_rate", "", "rate_short"): 100, ("short_review_rate", "", "rate_all"): 100 * 50 / 90,
        ("within_game_length_gap", "10", "gap"): 40,
    },
    "methodology_chapter": {
        ("corpus_overview", "", "n_reviews"): 90, ("top_languages", "1|english", "share"): 100,
        ("comparable_early_access_games", "10", "n_ea"): 40,
        ("comparable_early_access_games", "10", "n_other"): 40,
        ("confounding_check", "", "pooled_gap"): 100, ("confounding_check", "", "median_gap"): 100,
    },
}


@pytest.mark.parametrize("name", EXPECTED)
def test_chapter_values(spark, folder, name):
    rows = getattr(chapters, name)(spark, folder).collect()
    got = {(r["section"], r["item"], r["measure"]): r["value"] for r in rows}
    assert {key: got.get(key) for key in EXPECTED[name]} == pytest.approx(EXPECTED[name])
