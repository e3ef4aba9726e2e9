"""The pipeline from documents to an encoded mix, on small rows made up for the tests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

import corpus_pipeline
from cohortlens.llm import pieces
from cohortlens.session import SESSION_DEFAULTS


def test_the_last_stage_gives_the_encoding_itself(spark):
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=pieces.default_model_path())
    texts = {1: "the cat sat", 2: "", 3: None, 4: "1234 日本 🤖 end"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = {r["doc_id"]: r for r in corpus_pipeline.encoded(spark, docs, "").collect()}
    for doc_id, text in texts.items():
        ids = library.encode(text or "")
        assert got[doc_id]["ids"] == ids and got[doc_id]["n_tokens"] == len(ids)
        assert got[doc_id]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[doc_id]["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_long_texts_reach_python_in_small_batches(spark):
    @F.arrow_udf("bigint")
    def rows_at_once(texts):
        import pyarrow as pa
        return pa.array([len(texts)] * len(texts), pa.int64())

    docs = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("ka lo mi "), 1000).alias("text"))
    assert docs.select(rows_at_once("text").alias("n")).agg(F.max("n")).first()[0] < 1000


def test_a_stage_called_alone_has_small_batches(spark):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.unset(key)
    try:
        corpus_pipeline.encoded(spark, spark.createDataFrame([(1, "the cat")], "doc_id bigint, text string"), "")
        assert spark.conf.get(key) == SESSION_DEFAULTS[key]
    finally:
        spark.conf.set(key, before)
