"""Phrase mining, exact shards and prefix trees against brute force, on small
rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import phrases, prefix_trie, sharding

DOCS = "doc_id bigint, text string, lang string, piece bigint, id string, shard int, n int"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, lang, 7, "clash", -1, None) for i, (text, lang) in enumerate(rows)], DOCS)


def odd_texts():
    draw = random.Random(4)
    words = "Ab ab É é co di e-f".split() + ["gh\t", " ", "12"]
    texts = ["".join(draw.choice(words) + draw.choice([" ", " ", "  ", ", ", "\n", "! ", "\r\n"]) for _ in range(n))
             for n in [0, 1, 2, 400, 900] + [60] * 60]
    rows = [(text, draw.choice(["aa", "bb", None])) for text in texts]
    return rows + rows[:20] + [(None, "aa"), ("", None), (" . ", "cc"), ("of of of of of of", "dd")] * 3


def brute_collocations(rows, top, least, longest, percent):
    counts, sizes = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for n in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        kept = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least:
                continue
            inside = lambda q: any(q[i:i + len(phrase)] == phrase for i in range(len(q) - len(phrase) + 1))
            if any(len(q) > len(phrase) and c >= least and 100 * c >= percent * a and inside(q) for q, c in f.items()):
                continue
            score, _, l, r = min((1000 * a * sizes[lang] // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                 for k in range(1, len(phrase)))
            kept.append((-score, -a, " ".join(phrase).encode(), l, r))
        found += [(lang, rank + 1, text.decode(), -a, l, r, sizes[lang], -score)
                  for rank, (score, a, text, l, r) in enumerate(sorted(kept)[:top])]
    return sorted(found)


@pytest.mark.parametrize("percent", [100, 60])
def test_collocations_equal_brute_force(spark, percent):
    rows = odd_texts()
    got = phrases.collocations(documents(spark, rows), top=40, least_count=3, percent=percent)
    want = brute_collocations(rows, 40, 3, phrases.LONGEST, percent)
    assert len(want) > 60 and sorted(map(tuple, got.collect())) == want


def test_collocations_of_nothing(spark):
    assert phrases.collocations(documents(spark, [(None, None)])).count() == 0
    assert phrases.collocations(documents(spark, [("a b", "aa")]).where("false")).count() == 0


def test_matching_draws_follow_the_exact_distribution():
    rng, good, bad, draws = np.random.default_rng(3), 5, 7, 6
    seen = Counter(sharding.draw_matching(rng, good, bad, draws) for _ in range(20_000))
    for k in range(6):
        share = math.comb(good, k) * math.comb(bad, draws - k) / math.comb(good + bad, draws)
        assert abs(seen[k] / 20_000 - share) < 0.015
    large = [sharding.draw_matching(rng, 10 ** 11, 3 * 10 ** 11, 10 ** 8) for _ in range(50)]
    assert abs(np.mean(large) - 2.5e7) < 5 * (1e8 * 0.25 * 0.75 / 50) ** 0.5
    assert sharding.draw_matching(rng, 0, 5, 3) == 0 and sharding.draw_matching(rng, 4, 0, 3) == 3


def test_communication_matrix_has_exact_sums():
    rows = [0, 1, 250, 3, 7000, 12]
    matrix = sharding.communication_matrix(rows, 5, seed=1)
    assert matrix.sum(axis=1).tolist() == rows and matrix.min() >= 0
    assert set(matrix.sum(axis=0)) <= {sum(rows) // 5, sum(rows) // 5 + 1}


def test_shards_hold_every_row_once(spark):
    docs = documents(spark, odd_texts()).drop("shard").repartition(5)
    docs = docs.union(docs.where("doc_id < 3"))
    dealt = sharding.sharded(docs, shards=4, rows_per_block=9).cache()
    assert dealt.drop("shard", "slot").exceptAll(docs).count() == 0 and dealt.count() == docs.count()
    sizes = Counter()
    for shard, slots in dealt.groupBy("shard").agg(F.sort_array(F.collect_list("slot"))).collect():
        sizes[shard] = len(slots)
        assert slots == list(range(len(slots)))
    assert set(sizes) == {0, 1, 2, 3} and max(sizes.values()) - min(sizes.values()) <= 1
    assert sharding.sharded(docs.where("false")).count() == 0


def test_shards_are_uniform(spark):
    # an input of two uneven parts: each shard gets a third of either, over many seeds
    rows = spark.range(40, numPartitions=1).union(spark.range(40, 60, numPartitions=1))
    seen = Counter()
    for seed in range(12):
        seen.update((r["id"] < 40, r["shard"]) for r in sharding.sharded(rows, shards=3, seed=seed).collect())
    for shard in range(3):  # 160 of the first part's rows are expected, with a deviation of 6
        assert abs(seen[True, shard] - 160) < 30


def brute_trie(turns, conversations):
    paths = {c: [] for c in conversations}
    for conv_id, turn, role, text in sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        paths.setdefault(conv_id, []).append((role or "", text or ""))
    members = {}
    for conv_id in sorted(paths):
        for depth in range(len(paths[conv_id]) + 1):
            members.setdefault(tuple(paths[conv_id][:depth]), []).append(conv_id)
    found = []
    for prefix, ids in members.items():
        below = [q for q in members if q[:len(prefix)] == prefix]
        ends = ",".join(str(c) for c in ids if len(paths[c]) == len(prefix))
        children = lambda p: sum(len(q) == len(p) + 1 and q[:len(p)] == p for q in members)
        found.append((ids[0], len(prefix), members[prefix[:-1]][0] if prefix else None, len(ids), children(prefix),
                      sum(children(q) == 0 for q in below),
                      sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below if q),
                      hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=repr)


def test_prefix_trie_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "TURNS_PER_BLOCK", 4)  # several ranges per conversation
    draw, turns = random.Random(8), []
    for conv_id in range(-3, 40):
        length = draw.choice([1, 2, 3, 4, 5, 8, 9, 17])
        texts = draw.choices(["", "a", "é", None], weights=[1, 8, 2, 1], k=length)
        turns += [(conv_id, turn if turn else None, draw.choice(["u", "u", "u", None]), text)
                  for turn, text in enumerate(texts)]
    turns += turns[:2]  # repeated rows are turns of their own
    table = spark.createDataFrame([(*t, "clash") for t in turns],
                                  "conv_id bigint, turn bigint, role string, text string, depth string")
    silent = spark.createDataFrame([(100,), (0,)], "conv_id bigint")
    got = prefix_trie.trie_report(table, silent).collect()
    assert sorted(map(tuple, got), key=repr) == brute_trie(turns, [100])
    assert prefix_trie.trie_report(table.where("false")).count() == 0
    only = prefix_trie.trie_report(table.where("false"), silent).collect()
    assert [tuple(r)[:7] for r in only] == [(0, 0, None, 2, 0, 1, 0)]
