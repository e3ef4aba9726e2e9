"""The ingest stream equals a batch clean across stops, replays and edits."""

from __future__ import annotations

import random
import tempfile

import pytest

from cohortlens.operators.cleaning import clean_reviews
from cohortlens.operators.daily import daily_rate
from cohortlens.sources.schemas import RAW_REVIEWS
from cohortlens.streaming.ingest import (
    IngestPaths, current_daily_rate, ingested_reviews, process_batch, start_review_ingest,
)
from tests.test_cleaning import raw_row


def land(spark, rows, folder):
    spark.createDataFrame(rows, RAW_REVIEWS).coalesce(1).write.mode("append").parquet(folder)


def test_restart_replay_and_edit(spark):
    base = tempfile.mkdtemp(prefix="ingest-")
    paths = IngestPaths(f"{base}/landing", f"{base}/reviews", f"{base}/quarantine",
                        f"{base}/daily", f"{base}/checkpoint")
    first = [raw_row(f"r{i}", "10_reviews.jsonl", i, voted=i % 3 != 0) for i in range(12)]
    first.append(raw_row(None, "10_reviews.jsonl", 50, corrupt='{"torn'))  # made-up torn line
    first.append(raw_row("r1", "10_reviews.jsonl", 60, text="edited in the same batch"))
    first.append(raw_row(None, "10_reviews.jsonl", 70, text="no id"))
    replay = [raw_row(f"r{i}", "10_reviews.jsonl", 100 + i, text="replayed") for i in range(12)]
    replay.append(raw_row(None, "10_reviews.jsonl", 170, text="no id again"))
    edit = [raw_row("r3", "10_reviews.jsonl", 200, text="edited later", votes_up=9),
            raw_row("old", "10_reviews.jsonl", 201, timestamp_created=1400000000),
            # lands last but comes first in file order: the one review without an id
            raw_row(None, "05_reviews.jsonl", 1, text="no id, earlier file", voted=False)]
    everything = []
    for batch in (first, replay, edit):
        land(spark, batch, paths.landing)
        everything += batch
        start_review_ingest(spark, paths).awaitTermination()
    # a batch processed again after a crash rewrites its own output only
    again = spark.createDataFrame(edit, RAW_REVIEWS)
    process_batch(again, 2, paths)
    got = ingested_reviews(spark, paths)
    want = clean_reviews(spark.createDataFrame(everything, RAW_REVIEWS))
    assert got.count() == want.count() == 14
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert spark.read.parquet(paths.quarantine).count() == 1
    daily = current_daily_rate(spark, paths, min_n=1)
    assert sorted(daily.collect()) == sorted(daily_rate(want, min_n=1).collect())


@pytest.mark.parametrize("seed", range(3))
def test_any_landing_order_equals_the_batch_clean(spark, seed):
    # made-up copies of twelve reviews, and some without an id, over two files
    draw = random.Random(seed)
    rows = [raw_row(draw.choice([None, *"abcdefghijkl"]), f"{draw.choice([10, 20])}_reviews.jsonl", line,
                    text=f"copy {line}", voted=draw.random() < 0.5, timestamp_created=1700000000 + 86400 * (line % 3))
            for line in range(60)]
    draw.shuffle(rows)
    base = tempfile.mkdtemp(prefix="shuffled-")
    paths = IngestPaths(*(f"{base}/{name}" for name in ("landing", "reviews", "quarantine", "daily", "checkpoint")))
    for batch_id in range(4):
        batch = spark.createDataFrame(rows[batch_id * 15:][:15], RAW_REVIEWS)
        process_batch(batch, batch_id, paths)
        process_batch(batch, batch_id, paths)  # replayed after a crash
        want = clean_reviews(spark.createDataFrame(rows[:batch_id * 15 + 15], RAW_REVIEWS))
        assert sorted(ingested_reviews(spark, paths).collect(), key=repr) == sorted(want.collect(), key=repr)
    daily = current_daily_rate(spark, paths, min_n=1)
    assert sorted(daily.collect()) == sorted(daily_rate(want, min_n=1).collect())
