"""Shared inputs of the jobs: clean reviews and clean metadata derived from
the landed tables, projected to what each job needs.

Cleaning is row-wise up to the per-review-id deduplication, so derived
measures (lengths, log features) are computed before the shuffle and only
the needed columns travel through it - the review text itself is never
shuffled by the statistical jobs.

A job can also be given a published version in place of the folder of landed
tables.  It then reads the clean tables of that version and cleans nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.cleaning import clean_metadata, clean_reviews
from cohortlens.operators.features import feature_exprs
from cohortlens.session import configure
from cohortlens.sources.io import PublishedVersion, read_landed


def landed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed table; also applies the runtime settings the jobs rely on
    (UTC days, adaptive execution) to the session."""
    configure(spark)
    return read_landed(spark, tables_dir, name)


def reviews(spark: SparkSession, tables: str | PublishedVersion, columns: Sequence[str] | None = None,
            features: Sequence[str] = ()) -> DataFrame:
    """Clean reviews (one row per review id) with ``columns`` and derived ``features``."""
    extra = {f: feature_exprs()[f] for f in features}
    if isinstance(tables, PublishedVersion):
        configure(spark)
        clean = tables.read(spark, "reviews")
        return clean.withColumns(extra).select(*(clean.columns if columns is None else columns), *features)
    return clean_reviews(landed(spark, tables, "raw_reviews"), columns=columns, extra=extra)


def metadata(spark: SparkSession, tables: str | PublishedVersion) -> DataFrame:
    if isinstance(tables, PublishedVersion):
        return tables.read(spark, "metadata")
    return clean_metadata(landed(spark, tables, "raw_metadata"))
