"""The text operators applied to whole tables.

Each function takes the session and a folder of tables and returns one row per
document, in the shape that the function's docstring names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (
    language, mixing, near_duplicates, phrases, pieces, pitman_yor, positive_unlabelled, privacy, rules,
    sharding, simhash,
)
from cohortlens.llm.common import documents, fold_remainder, labels


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, counts per kind of identifier, base_sha256, spans: personal
    data and disclosing terms in every text."""
    return privacy.span_report(documents(spark, tables_dir))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, held_out, score, predicted: quality of every text, learned from
    the judgements outside a held-out quarter."""
    docs = documents(spark, tables_dir)
    held_out = fold_remainder("doc_id", 4) == 2
    judged = labels(spark, tables_dir).where(~held_out & F.col("quality").isNotNull())
    scorer = positive_unlabelled.train_on(docs.where(~held_out), judged.where("quality = 1"), judged)
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         positive_unlabelled.quality_score(F.col("text"), scorer).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next: how fingerprints follow a half-edited text."""
    return simhash.edited_fingerprints(documents(spark, tables_dir))


def certified_quality_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, word and line counts, base_failed, kept: which documents pass
    rules whose false rejections are limited per language."""
    return rules.filtered(documents(spark, tables_dir), labels(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, size, source_size, target, taken: words that a mix with source
    weights 5, 2, 1 takes from each document."""
    plan = mixing.planned(documents(spark, tables_dir).select("doc_id", "source", "text"))
    return plan.select("doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
                       F.col("mix_target").alias("target"),
                       (F.col("mix_size") * F.col("mix_copies")).alias("taken"))


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, held_out, lang_pred, score: language of every text, learned
    from the labelled documents outside a held-out third."""
    docs = documents(spark, tables_dir)
    held_out = fold_remainder("doc_id", 3) == 1
    network = language.train_on(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        language.identify(F.col("text"), network).alias("_found"))
            .select("doc_id", "held_out", "_found.*"))


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256, decoded_sha256 of every text, encoded
    with the vocabulary in the folder TOKENIZER_DIR."""
    return pieces.encoded_documents(documents(spark, tables_dir)).select("doc_id", *pieces.digests())


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score:
    log10 probability of every text, learned outside a held-out fifth."""
    return pitman_yor.scored_documents(documents(spark, tables_dir), fold_remainder("doc_id", 5) == 1)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, class_id, class_size: the group of near duplicates of every
    document."""
    return near_duplicates.near_duplicate_classes(documents(spark, tables_dir))


def frequent_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """lang, rank, phrase, a, l, r, n, score: the 2,000 phrases of each
    language whose words stand together most oddly often."""
    return phrases.collocations(documents(spark, tables_dir))


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, size, text_crc32, law, shard, slot, grown_shard: all documents in
    random order in eight shards whose numbers of rows differ by at most one."""
    dealt = sharding.sharded(documents(spark, tables_dir).select("doc_id", "text"))
    text = F.coalesce("text", F.lit(""))
    return dealt.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
                        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
