"""From raw documents to an encoded training mix, stage by stage.

Each stage takes the documents that the one before it kept and returns
documents again (the last one returns their encoding).  ``run`` writes every
stage's result as Parquet to the shared work folder and reads it back, so a
lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import language, mixing, near_duplicates, pieces, privacy
from cohortlens.llm.common import documents, saved
from cohortlens.session import configure

LEAST_LANGUAGE_SCORE = 0.3
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def configured(stage: Stage) -> Stage:
    """The stage with the library's session settings, also where it is called
    alone: they keep batches of long texts small."""
    @wraps(stage)
    def with_settings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        return stage(configure(spark), docs, sf_dir)

    return with_settings


@configured
def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter, and those in which no language stands out.
    If no document tells its language, only the former go."""
    network = language.train_on(docs)
    if not network.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language.identify(F.col("text"), network))
    return found.where((F.col("_found.lang_pred") != language.UNKNOWN)
                       & (F.col("_found.score") >= LEAST_LANGUAGE_SCORE)).select(*docs.columns)


@configured
def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.one_per_class(docs)


@configured
def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts; no document goes."""
    return privacy.sanitised(docs)


@configured
def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin documents so that sources meet their target weights."""
    return mixing.mixed(docs)


@configured
def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every text, their number, and digests to compare them by."""
    return pieces.encoded_documents(docs).select("doc_id", *pieces.digests(), "ids")


STAGES = [
    ("language ID", known_language),
    ("near duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("source mix", weighted_mix),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
