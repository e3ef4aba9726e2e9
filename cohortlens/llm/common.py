"""Small helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import configure, run_folder

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of documents: doc_id, text, lang, source, n_chars."""
    configure(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Human judgements of some documents: doc_id, quality, toxic."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read back.

    Later steps then start from files that every executor sees, so a lost
    executor costs a re-read and not a recomputation.  What was shuffled on the
    way is not needed again, and leaves the disk at once."""
    path = run_folder(df.sparkSession, label)
    with session_setting(df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def working_database(spark: SparkSession, label: str) -> Iterator[str]:
    """A database in the shared work folder for the tables that one run needs
    only while it lasts.  It is dropped, with their files, when the run ends."""
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    location = run_folder(spark, label).replace("'", "\\'")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Run with another value of a session setting, then set it back."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def fold_remainder(doc_id: str, folds: int) -> Column:
    """crc32 of the id as text, modulo ``folds``: a stable split of documents."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds
