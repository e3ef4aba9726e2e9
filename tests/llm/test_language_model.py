"""The language model over several parts, on texts made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from cohortlens.llm import pitman_yor
from cohortlens.session import work_root


def texts(n: int, words: int) -> list[str]:
    """Half of all words are "The"; the others are mostly rare."""
    draw = random.Random(3)
    return [" ".join("The" if i % 2 else f"w{int(draw.paretovariate(0.4)) % 10**6}é" for i in range(words)) for _ in range(n)]


def scored(docs) -> dict:
    return {r["doc_id"]: r for r in pitman_yor.scored_documents(docs, F.col("doc_id") % 5 == 1).collect()}


def kept_bytes(spark) -> int:
    return sum(p.stat().st_size for p in Path(urlparse(work_root(spark)).path).rglob("*.parquet"))


def test_what_is_kept_stays_far_smaller_than_the_texts(spark):
    rows = [*enumerate(texts(400, 500))]
    before = kept_bytes(spark)
    assert len(scored(spark.createDataFrame(rows, "doc_id bigint, text string"))) == 400
    assert kept_bytes(spark) - before < 0.4 * sum(len(t.encode()) for _, t in rows)


def test_parts_change_no_count_and_partitions_no_score(spark, monkeypatch):
    rows = [*enumerate([*texts(60, 200), None, "", " \n\x0b "])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    whole = scored(docs)
    monkeypatch.setattr(pitman_yor, "PART_BYTES", 8_000)
    dealt, again = scored(docs.repartition(3)), scored(docs.coalesce(1))
    tokens = {i: [*(t or "").lower().split(), ""] for i, t in rows}
    counts = Counter(w for i, words in tokens.items() if i % 5 != 1 for w in words)
    total = sum(counts.values())
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        for row in (whole[i], dealt[i]):
            assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
            assert row["base_score"] == pytest.approx(base)
        assert dealt[i]["score"] == pytest.approx(again[i]["score"])
    assert sum(r["score"] for r in dealt.values()) == pytest.approx(sum(r["score"] for r in whole.values()), rel=0.01)
