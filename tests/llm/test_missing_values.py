"""Documents that lack an id, a language or a letter, and endless words, made up
for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens.llm import language, near_duplicates, pitman_yor

DOCS = "doc_id bigint, text string, lang string"


def predicted(docs):
    found = docs.select("text", language.identify(F.col("text"), language.train_on(docs)).alias("found"))
    return {r["text"]: r["found"]["lang_pred"] for r in found.collect()}


def test_numbers_and_signs_are_no_letters(spark):
    texts = ["ka lo mi nu", "sch ung ein", "12 ½", "² Ⅷ", "_ - _", "", None, "½ é"]
    got = predicted(spark.createDataFrame([(i, t, "ab"[i % 2]) for i, t in enumerate(texts)], DOCS))
    assert {t for t, lang in got.items() if lang == "und"} == {"12 ½", "² Ⅷ", "_ - _", "", None}


def test_without_labels_every_text_is_unknown(spark):
    docs = spark.createDataFrame([(1, "ka lo", None), (2, None, None)], DOCS)
    assert predicted(docs) == {"ka lo": "und", None: "und"}


def test_rows_without_an_id_stay_once_per_text(spark):
    rows = [(None, "a b", "x"), (None, "a b", "x"), (None, "c d", "x"), (None, None, "x"), (1, "a b", "x"), (2, "a b", "x")]
    kept = near_duplicates.one_per_class(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept if r["doc_id"]) == [(1, "a b")]
    assert {r["text"] for r in kept if r["doc_id"] is None} == {"a b", "c d", None} and len(kept) == 4


def test_longer_words_stay_less_likely(spark):
    texts = ["ka lo mi nu"] * 5 + ["k" * 400, "k" * 4000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    rows = pitman_yor.scored_documents(docs, F.col("doc_id") >= 5).collect()
    score = {r["doc_id"]: r["score"] for r in rows}
    assert score[6] < 5 * score[5] < 0  # about ten times as many letters
