"""The text operators against brute force, exact round trips and held-out
accuracy, on small rows made up for the tests."""

from __future__ import annotations

import json
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import (
    graph, jobs, language, mixing, near_duplicates, pieces, pitman_yor, positive_unlabelled, privacy, rules, simhash,
    tool_calls,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, n int, score double"
SYLLABLES = {"aa": "ka lo mi nu ra te so vi po da".split(), "bb": "sch ung ein ver zu ich ten ber gel orf".split()}


def prose(seed: int, words: int, lang: str = "aa") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words))


def table(spark, texts):
    rows = [(i, t, "aa", f"s{i % 3}", len(t or ""), "clash", 1, 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """NULLs in every column, empty and very long texts, repeated rows and ids,
    and columns named like those that operators use inside."""
    texts = [prose(i, 60) for i in range(6)] + [None, "", " \n ", prose(9, 20_000), "x", "12 34"]
    docs = table(spark, texts)
    nothing = spark.createDataFrame([(50, None, None, None, None, None, None, None)], SCHEMA)
    return docs.union(docs.where("doc_id < 2")).union(table(spark, [prose(77, 30)])).union(nothing)


LABELS = "doc_id bigint, quality int, toxic int"
PER_ROW = {
    "pieces": pieces.encoded_documents,
    "near duplicates": near_duplicates.near_duplicate_classes,
    "fingerprints": simhash.edited_fingerprints,
    "privacy": privacy.span_report,
    "sanitised": privacy.sanitised,
    "mixing": mixing.planned,
    "language model": lambda d: pitman_yor.scored_documents(d, F.col("doc_id") % 5 == 1),
    "language": lambda d: d.select("doc_id", language.identify(F.col("text"), language.train_on(d))),
    "rules": lambda d: rules.filtered(d, d.sparkSession.createDataFrame([(0, 1, 0), (1, None, 0)], LABELS)),
    "quality": lambda d: d.select("doc_id", positive_unlabelled.quality_score(F.col("text"), positive_unlabelled.train_on(
        d, d.where("doc_id < 3"), d.where("doc_id < 3")))),
}


@pytest.mark.parametrize("name", PER_ROW)
def test_every_row_gets_a_row(odd, name):
    want = sorted(r["doc_id"] for r in odd.select("doc_id").collect())
    assert sorted(r["doc_id"] for r in PER_ROW[name](odd).collect()) == want
    assert PER_ROW[name](odd.where("false")).count() == 0


def test_pieces_equal_the_sentencepiece_library(spark):
    from sentencepiece import SentencePieceProcessor
    path = pieces.default_model_path()
    library, own = SentencePieceProcessor(model_file=path), pieces.PieceEncoder(pieces.Vocabulary.load(path))
    draw, known = random.Random(1), list(own.id_of)
    texts = ["", " ", "  a  ", "a\n\tb", "日本 🤖é́", "1234 5,6", "a" * 500, "▁x ▁", "<s></s><0x41>\x00"]
    texts += ["".join(draw.choices(known, k=draw.randint(1, 9))).replace("▁", " ") for _ in range(1500)]
    texts += ["".join(draw.choices("abethino  .sr", k=draw.randint(1, 60))) for _ in range(1500)]
    for text in texts:
        ids = own.encode(text)
        assert ids == library.encode(text) and own.decode(ids) == library.decode(ids) == text.replace("▁", " ")
    vocabulary = pieces.Vocabulary.load(path)
    docs = table(spark, texts[:20]).withColumn("ids", pieces.encode(F.col("text"), vocabulary))
    assert docs.where(pieces.decode(F.col("ids"), vocabulary) != F.replace("text", F.lit("▁"), F.lit(" "))).count() == 0


def test_encoder_does_not_keep_whole_texts():
    # made-up texts without spaces
    own = pieces.PieceEncoder(pieces.Vocabulary.load(pieces.default_model_path()))
    texts = [prose(i, 300).replace(" ", "") for i in range(40)]
    assert all(own.decode(own.encode(t)) == t for t in texts)
    assert sum(map(len, own.units)) < len(texts[0])


def test_near_duplicates_equal_brute_force(spark):
    draw, texts = random.Random(2), []
    for base in range(12):
        words = prose(base, 80).split()
        for _ in range(6):
            texts.append(" ".join(words))
            words[draw.randrange(80)] = f"edit{draw.random()}"
    sets = [set(near_duplicates.shingle_units(t).tolist()) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates.near_duplicate_classes(table(spark, texts)).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == dict(enumerate(root))
    assert near_duplicates.one_per_class(table(spark, texts)).count() == len(set(root))


def test_near_duplicates_inside_a_large_template_family(spark):
    # all texts share a long passage and are 0.75 alike; every tenth has a partner at 0.82
    passage, texts = prose(1, 304), []
    for i in range(900):
        own = prose(1000 + i, 46).split()
        texts.append(f"{passage} {' '.join(own)}")
        if i % 10 == 0:
            texts.append(f"{passage} {' '.join(own[:18])} {prose(5000 + i, 28)}")
    sets = [near_duplicates.shingle_units(t) for t in texts]
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    held = np.zeros((len(sets), codes.max() + 1), np.float32)
    held[np.repeat(np.arange(len(sets)), [len(s) for s in sets]), codes] = 1
    shared, size = held @ held.T, held.sum(1)
    alike = np.argwhere(np.triu(shared >= 0.8 * (size[:, None] + size - shared), 1))
    assert len(alike) == 90 and (np.diff(alike) == 1).all()
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(table(spark, texts)).collect()}
    assert got == dict(enumerate(range(len(texts)))) | {int(b): int(a) for a, b in alike}


def test_a_text_meets_one_leader_per_band_group(spark):
    # a made-up group: a component of 200 texts, and 200 texts apart
    rows = [(i, 7, 100, 0 if i < 200 else i) for i in range(400)]
    grouped = spark.createDataFrame(rows, "node bigint, band bigint, size int, root bigint")
    pairs = near_duplicates._leader_pairs(grouped, 1, 0.8).collect()
    assert sorted(r["a"] for r in pairs) == list(range(200, 400)) and len({r["b"] for r in pairs}) == 1


def test_signatures_agree_as_often_as_sets_overlap():
    shared, a, b = (np.arange(n, n + 300, dtype=np.uint64) for n in (0, 1000, 2000))
    x, y = near_duplicates.signatures([np.r_[shared, a], np.r_[shared, b]], 4000)
    assert np.mean(x == y) == pytest.approx(1 / 3, abs=0.04)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    links = spark.createDataFrame(chain + [(100, i) for i in range(101, 140)], "a int, b int")
    got = {r["node"]: r["root"] for r in graph.components(links).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100)}


def test_links_merge_known_components(spark):
    earlier = [(1, 2), (3, 4), (4, 5), (8, 9)]
    further = [(5, 2), (9, 20), (30, 31)]
    roots = graph.components(spark.createDataFrame(earlier, "a int, b int"))
    got = graph.merged(roots, spark.createDataFrame(further, "a int, b int")).collect()
    assert sorted(map(tuple, got)) == [(1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (8, 8), (9, 8), (20, 8), (30, 30), (31, 30)]


def test_radius_search_finds_all_and_only_matches(spark):
    draw = random.Random(3)
    prints = [draw.getrandbits(64) for _ in range(40)]
    prints += [p ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 5))) for p in prints for _ in range(4)]
    rows = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "fingerprint bigint")
    got = {(r["query"] % 2 ** 64, r["fingerprint"] % 2 ** 64) for r in simhash.within_radius(rows, rows, 3).collect()}
    assert got == {(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 3}


def test_identifiers_follow_their_patterns_and_checks(spark):
    # invented addresses and numbers; the card number is a public test number
    texts = {"mail a.b@c.example, then": "email:5:18", "1.2.3.4.5.6.7.256": "ip:0:7", "é 4111 1111 1111 1111": "card:2:21",
             "4111 1111 1111 1112": "", "+1 (555) 010-0199": "phone:0:17", "a@b.c@d.e": "email:0:5"}
    got = privacy.span_report(table(spark, list(texts))).orderBy("doc_id").collect()
    assert [r["spans"] for r in got] == list(texts.values())


def test_a_name_beside_one_number_is_disclosing(spark):
    # made-up sentences: one name always stands beside one phone number
    texts = [f"w{i} x{i} caller Zanzibor v{i} at +1 555 010 9900 t{i} u{i} now" for i in range(6)]
    texts += [f"caller {prose(i, 12)} now at" for i in range(80)]
    clean = [r["text"] for r in privacy.sanitised(table(spark, texts)).orderBy("doc_id").collect()]
    assert all("Zanzibor" not in t and "<PHONE>" in t and f"w{i} x{i} caller" in t for i, t in enumerate(clean[:6]))
    assert clean[6:] == texts[6:]


def test_copies_of_a_text_do_not_hide_a_disclosing_name(spark):
    # made-up sentences, one of them copied many times
    texts = [f"w{i} x{i} caller Zanzibor v{i} at +1 555 010 9900 t{i} u{i} now" for i in range(6)]
    texts += [f"caller {prose(i, 12)} now at" for i in range(80)] + texts[:1] * 999
    clean = privacy.sanitised(table(spark, texts))
    assert clean.where(F.contains("text", F.lit("Zanzibor"))).count() == 0


def test_a_fixed_signature_in_different_texts_is_disclosing(spark):
    # a made-up contact block below different texts, and edited copies of one text with another block
    block = "\nZanzibor Quellmann, Harbour Lane, z.q@mail.example"
    copied = prose(500, 60)
    texts = [prose(i, 60) + block for i in range(8)] + [prose(100 + i, 60) for i in range(200)]
    texts += [f"edit{i} {copied}\nOrlanda Vex, o.v@mail.example" for i in range(8)]
    clean = [r["text"] for r in privacy.sanitised(table(spark, texts)).orderBy("doc_id").collect()]
    assert all("Zanzibor" not in t and "<EMAIL>" in t for t in clean[:8])
    assert clean[8:208] == texts[8:208] and all("Orlanda Vex, <EMAIL>" in t for t in clean[208:])


def test_exact_bound_certifies_a_cutoff():
    tail = sum(math.comb(300, i) * 0.02 ** i * 0.98 ** (300 - i) for i in range(2))
    assert rules.log_binomial_tail(300, 1, 0.02) == pytest.approx(math.log(tail))
    assert rules.certified(300, 1, 0.02, 0.05) and not rules.certified(300, 3, 0.02, 0.05)
    assert not rules.certified(20, 0, 0.02, 0.05)


def test_every_language_with_300_good_texts_gets_cutoffs(spark, caplog):
    rows = [(i, prose(i, 60) + " #" * (40 * (i % 8 == 0)), f"l{i % 3}") for i in range(1080)] + [(2000, prose(1, 60), "rare")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    judged = docs.where("doc_id < 2000").select("doc_id", (F.col("doc_id") % 8 != 0).cast("int").alias("quality"))
    kept = {r["doc_id"] for r in rules.filtered(docs, judged).where("kept").collect()}
    assert not any(i % 8 == 0 for i in kept - {2000}) and len(kept) >= 0.92 * 945
    assert "['rare']" in caplog.text


def test_repeated_words_are_counted_once():
    for seed in range(60):
        draw = random.Random(seed)
        words = draw.choices("abc", k=draw.randint(0, 25))
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert rules.repeated_words(words) == len(covered)


def test_targets_share_by_weight_below_the_cap(spark):
    texts = [prose(i, 20 + i % 50) for i in range(900)]
    plan = mixing.planned(table(spark, texts)).collect()
    assert all(0 <= r["mix_copies"] <= 2 for r in plan)
    sources = {r["source"]: (r["mix_source_size"], r["mix_target"]) for r in plan}
    assert sum(t for _, t in sources.values()) == pytest.approx(1.5 * sum(s for s, _ in sources.values()))
    assert sources["s0"][1] == 2 * sources["s0"][0] and sources["s1"][1] == pytest.approx(2 * sources["s2"][1])
    for source, (_, target) in sources.items():
        taken = sum(r["mix_size"] * r["mix_copies"] for r in plan if r["source"] == source)
        assert taken == pytest.approx(target, rel=0.15)


def test_language_of_unseen_texts(spark):
    rows = [(i, prose(i, 30, lang), lang) for i in range(300) for lang in SYLLABLES]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    network = language.train_on(docs.where("doc_id < 200"))
    found = docs.where("doc_id >= 200").withColumn("p", language.identify(F.col("text"), network)["lang_pred"])
    assert found.where("p = lang").count() >= 0.97 * found.count()
    assert network.predict([None, "12 !"]) == [("und", 0.0)] * 2


def test_quality_learned_without_negatives():
    good = [positive_unlabelled.text_features(prose(i, 60)) for i in range(900)]
    bad = [positive_unlabelled.text_features("# ".join(prose(i, 3).split() * 12)) for i in range(200)]
    scorer, prior = positive_unlabelled.train_scorer(np.stack(good[:400]), np.stack(good[400:800] + bad[:100]))
    assert prior == pytest.approx(0.8, abs=0.08)
    assert np.mean(scorer.score(np.stack(good[800:])) >= 0.7) > 0.9 > 0.1 > np.mean(scorer.score(np.stack(bad[100:])) >= 0.7)


def test_language_model_prefers_real_text(spark):
    docs = table(spark, [prose(i, 80) for i in range(200)] + [prose(i, 80, "bb") for i in range(5)])
    rows = pitman_yor.scored_documents(docs, F.col("doc_id") % 5 == 1).collect()
    held = [r["score"] / r["n_tokens"] for r in rows if r["held_out"] and r["doc_id"] < 200]
    assert min(held) > max(r["score"] / r["n_tokens"] for r in rows if r["doc_id"] >= 200 and r["held_out"])
    spelling = pitman_yor.Spelling.sample(*_cells([b"tok", b"tik", b"tak"]))
    chance = np.exp(spelling.log_cell.astype(float).reshape(-1, pitman_yor.CLASSES)).sum(1)
    assert chance == pytest.approx(np.ones_like(chance), rel=1e-3)


def test_language_model_knows_the_order_of_long_words(spark):
    cycle = [f"word{c}" for c in "abcdefgh"]
    docs = table(spark, [" ".join((cycle if i != 6 else cycle[::-1]) * 5) for i in range(60)])
    score = {r["doc_id"]: r["score"] for r in pitman_yor.scored_documents(docs, F.col("doc_id") % 5 == 1).collect()}
    assert score[1] > score[6] + 20


def _cells(words):
    cell, data, _ = pitman_yor.spell(words)
    return np.bincount(cell, minlength=pitman_yor.CELLS), np.bincount(data, minlength=256)


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # a made-up log: a chain in reverse order, a circle, a repeated line, stray sides
    calls = [("c", str(i), str(i - 1) if i else None, "add", '{"y": 1.50, "x": %d}' % i) for i in range(9, -1, -1)]
    calls += [calls[0], ("c", "p", "q", "add", "{}"), ("c", "q", "p", "gone", "{}"), ("d", "0", "9", "add", "[1]"),
              (None, "0", None, None, None), ("d", "1", None, None, None)]
    results = [("c", "0", '{"b":[1, 2],"a":"é"}'), ("c", "0", '{"b":[1, 2],"a":"é"}'), ("c", "1", 'plain "text"'), ("e", "7", "")]
    tools = spark.createDataFrame([("add", {"x": "integer", "y": "number"}, ["x"])],
                                  "name string, types map<string,string>, required array<string>")
    call_schema = "conv_id string, call_id string, waits_for string, name string, arguments string"
    got = {(r["conv_id"], r["call_id"]): r for r in tool_calls.linked_calls(
        spark.createDataFrame(calls, call_schema),
        spark.createDataFrame(results, "conv_id string, call_id string, content string"), tools).collect()}
    assert len(got) == 15 and [got["c", str(i)]["step"] for i in range(10)] == list(range(1, 11))
    assert got["c", "p"]["step"] is None and got["c", "p"]["problems"] == ["missing x"]
    assert got["c", "q"]["problems"] == ["unknown tool"] and got["d", "0"]["problems"] == ["arguments are no JSON object"]
    assert got["c", "0"]["record"] == ('{"arguments":{"x":0,"y":1.5},"call_id":"0","name":"add",'
                                       '"result":{"a":"é","b":[1,2]}}')
    assert json.loads(got["c", "1"]["record"])["result"] == 'plain "text"'
    assert got["e", "7"]["record"] is None and got["e", "7"]["n_results"] == 1 and got["c", "0"]["problems"] == []


def test_jobs_hold_out_what_they_say(spark, sf001):
    found = jobs.language_predictions(spark, sf001).join(jobs.documents(spark, sf001), "doc_id").where("held_out")
    assert found.where("lang_pred = lang").count() >= 0.95 * found.count()
    assert re.fullmatch("[0-9a-f]{64}", jobs.piece_encoding(spark, sf001).first()["ids_sha256"])
