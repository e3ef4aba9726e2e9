"""Clean review records as they land, surviving stops and restarts.

``start_review_ingest`` reads landed review lines as a file stream with the
explicit raw schema and processes each micro-batch with ``foreachBatch``:

1. torn lines go to ``<quarantine>/batch_id=N``;
2. parsed lines are cleaned and reduced to the first copy per review id in
   landing order (a partial aggregation, so copies collapse before the
   shuffle);
3. each copy meets the one stored by *earlier* batches, if any.  The first in
   landing order wins, whenever it lands: later copies are dropped, an earlier
   one is added to ``<table>/batch_id=N`` and the copy it replaces is noted in
   ``<superseded>/batch_id=N``.  Rows without an id are one key, as in batch
   cleaning;
4. the change in each game's and day's counts goes to ``<daily_parts>/batch_id=N``.

Readers take the table without the superseded copies, a short list, so the
result equals a batch clean of everything landed so far in any landing order.

Every output of batch N is written with overwrite to its own folder, so if
the query stops after writing but before committing batch N, the restart
replays batch N and rewrites the same folders: nothing is lost or doubled.
Progress lives in the checkpoint folder.  Reviews of any age are kept; no
watermark cuts off late arrivals.

Step 3 reads a few narrow columns of earlier batches.  A table that was never
written counts as empty; any other failure to read stops the batch, which is
then replayed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from cohortlens.operators.cleaning import REVIEW_COLUMNS, dedup_first, quarantine, typed_reviews
from cohortlens.sources import schemas
from cohortlens.sources.io import read_if_present

KEY = "recommendationid"
ORDER = ("file_name", "line_no")
DAILY_COLUMNS = ("app_id", "timestamp_created", "voted_up")
STORED_SCHEMA = StructType([*schemas.REVIEWS.fields, StructField("file_name", StringType()),
                            StructField("line_no", LongType())])


@dataclass
class IngestPaths:
    landing: str
    table: str
    quarantine: str
    daily_parts: str
    checkpoint: str
    superseded: str = ""

    def __post_init__(self) -> None:
        if not self.superseded:
            self.superseded = self.table.rstrip("/") + "_superseded"


def _stored(spark: SparkSession, paths: IngestPaths, batch_id: int, ids: DataFrame) -> DataFrame:
    """The copy that earlier batches hold of each review in ``ids``: its id as
    ``_id`` and, in ``old``, its batch, landing place and what the daily counts read."""
    table = read_if_present(spark, paths.table)
    if table is None:
        table = spark.createDataFrame([], StructType([*STORED_SCHEMA.fields, StructField("batch_id", IntegerType())]))
    ids = ids.select(F.col(KEY).alias("_id"))
    found = table.where(F.col("batch_id") < batch_id).join(ids, F.col(KEY).eqNullSafe(F.col("_id")), "left_semi")
    return found.groupBy(F.col(KEY).alias("_id")).agg(F.min(F.struct(*ORDER, "batch_id", *DAILY_COLUMNS)).alias("old"))


def process_batch(batch: DataFrame, batch_id: int, paths: IngestPaths) -> None:
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        quarantine(batch).write.mode("overwrite").parquet(f"{paths.quarantine}/batch_id={batch_id}")
        first = dedup_first(typed_reviews(batch), KEY, ORDER, STORED_SCHEMA.fieldNames()).persist()
        met = first.join(_stored(spark, paths, batch_id, first), F.col(KEY).eqNullSafe(F.col("_id")), "left")
        earlier = F.struct(*ORDER) < F.struct(*[F.col(f"old.{c}").alias(c) for c in ORDER])
        won = met.where(F.col("old").isNull() | earlier).drop("_id").persist()
        won.drop("old").write.mode("overwrite").parquet(f"{paths.table}/batch_id={batch_id}")
        replaced = won.where("old IS NOT NULL")
        replaced.select(KEY, F.col("old.batch_id").alias("replaced_batch")).write.mode("overwrite").parquet(
            f"{paths.superseded}/batch_id={batch_id}")
        less = daily_counts(replaced.select("old.*")).select(
            "app_id", "day", *[(-F.col(c)).alias(c) for c in ("n", "n_voted", "n_up")])
        daily_counts(won).union(less).write.mode("overwrite").parquet(f"{paths.daily_parts}/batch_id={batch_id}")
        won.unpersist()
        first.unpersist()
    finally:
        batch.unpersist()


def daily_counts(reviews: DataFrame) -> DataFrame:
    """Additive per game and UTC day counts: rows, non-null and true outcomes."""
    return (reviews.where(F.col("timestamp_created").isNotNull())
            .groupBy("app_id", F.to_date("timestamp_created").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.count("voted_up").alias("n_voted"),
                 F.count_if(F.col("voted_up")).alias("n_up")))


def start_review_ingest(spark: SparkSession, paths: IngestPaths, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start (or resume) the ingest stream over ``paths.landing``."""
    reader = spark.readStream.schema(schemas.RAW_REVIEWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(paths.landing)
    writer = (stream.writeStream.foreachBatch(lambda df, i: process_batch(df, i, paths))
              .option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingested_reviews(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The reviews table built so far: the first landed copy of every review."""
    replaced = spark.read.parquet(paths.superseded).select(F.col(KEY).alias("_id"), "replaced_batch")
    gone = F.col(KEY).eqNullSafe(F.col("_id")) & (F.col("batch_id") == F.col("replaced_batch"))
    return spark.read.parquet(paths.table).join(replaced, gone, "left_anti").select(*REVIEW_COLUMNS)


def current_daily_rate(spark: SparkSession, paths: IngestPaths, min_n: int = 10,
                       dip: float = 60.0) -> DataFrame:
    """Daily count and rate per game from the additive parts written so far."""
    parts = spark.read.parquet(paths.daily_parts).select("app_id", "day", "n", "n_voted", "n_up")
    total = parts.groupBy("app_id", "day").agg(F.sum("n").alias("n"), F.sum("n_voted").alias("v"),
                                               F.sum("n_up").alias("u"))
    r = F.try_divide(F.col("u").cast("double"), F.col("v")) * 100.0
    return (total.where(F.col("n") >= min_n)
            .select("app_id", "day", F.col("n").cast("bigint").alias("n"), r.alias("rate"),
                    (r < dip).alias("dip")))


__all__ = ["IngestPaths", "start_review_ingest", "process_batch", "ingested_reviews",
           "current_daily_rate", "daily_counts"]
