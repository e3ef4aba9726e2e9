"""One collection run over landed responses: what each game gains from it.

``planned_run`` decides per game whether it is left alone, skipped, resumed or
started.  ``replayed_run`` walks the landed pages from each game's start cursor
and returns the accepted reviews, the metadata records of started games and the
updated progress record.

``run_collection`` writes them so that a stopped run is safe to repeat.  Its
output goes to folders named after the progress record it started from, and the
new progress record is published last.  A repeated attempt starts from the same
record and replaces its own output; readers skip what no later record covers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cohortlens.operators.matching import identity_guard, pending_entities
from cohortlens.operators.pages import FIRST_REQUEST, PAGE_SIZE, REVIEW_CAP, walk_chains, walk_ends
from cohortlens.session import work_root
from cohortlens.sources import schemas
from cohortlens.sources.io import append_by_game, latest_version, newest_version, publish_version

PROGRESS_COLUMNS = ["app_id", "name", "status", "last_cursor", "reviews_written", "guard_status", "guard_ratio",
                    "actual_name"]
UNFINISHED = ["failed", "end"]  # the log ends here, the game's reviews may not


@dataclass
class Run:
    reviews: DataFrame   # app_id and the fields of a landed review record
    metadata: DataFrame  # app_id, appdetails, query_summary
    progress: DataFrame


def planned_run(entities: DataFrame, progress: DataFrame, details: DataFrame) -> DataFrame:
    """Games that this run works on, with their record as it stands before the
    first page: a game whose store data is another game's becomes ``skipped``
    (``start_cursor`` NULL), others are ``in_progress``."""
    todo = pending_entities(entities, progress)
    before = progress.select("app_id", F.col("name").alias("_name"), "last_cursor", "guard_status", "guard_ratio", "actual_name")
    resumed = todo.where(~F.col("needs_guard")).join(before, "app_id").select(
        "app_id", F.col("_name").alias("name"), "start_cursor", "last_cursor", "written_before", "guard_status",
        "guard_ratio", "actual_name", F.lit(None).cast(schemas.APP_DETAILS_DATA).alias("data"))
    fresh = todo.where("needs_guard").select("app_id", "name")
    start = F.when(F.col("status") == "ok", F.lit(FIRST_REQUEST))
    started = identity_guard(fresh, details).select(
        "app_id", F.col("expected_name").alias("name"), start.alias("start_cursor"), start.alias("last_cursor"),
        F.lit(0).cast("bigint").alias("written_before"), F.col("status").alias("guard_status"),
        F.col("ratio").alias("guard_ratio"), "actual_name", "data")
    return resumed.union(started)


def replayed_run(entities: DataFrame, progress: DataFrame, details: DataFrame, pages: DataFrame,
                 page_size: int = PAGE_SIZE, cap: int = REVIEW_CAP) -> Run:
    """Walk the landed ``pages`` for every game that ``progress`` leaves open.

    ``cap`` counts the reviews of this run only.  The last accepted page is cut
    where the cap is reached."""
    work_root(progress.sparkSession)
    plan = planned_run(entities, progress, details).checkpoint()  # one row per open game
    walk = walk_chains(pages, plan.where("start_cursor IS NOT NULL").select("app_id", "start_cursor")).checkpoint()
    ends = walk_ends(walk, page_size, cap)
    taken = walk.join(ends, "app_id").where(F.col("step") < F.col("pages_taken")).select(
        "app_id", "step", "page_no", "cursor", "n_reviews", "reviews_before")

    landed = pages.select("app_id", "page_no", "reviews", "query_summary")
    content = taken.join(landed, ["app_id", "page_no"]).dropDuplicates(["app_id", "page_no"])
    reviews = (content.select("app_id", "reviews_before", F.posexplode("reviews").alias("_at", "_review"))
               .where(F.col("reviews_before") + F.col("_at") < cap).select("app_id", "_review.*"))
    totals = content.where("step = 0 AND query_summary IS NOT NULL").select("app_id", "query_summary")
    metadata = plan.where("data IS NOT NULL").select("app_id", F.col("data").alias("appdetails")).join(totals, "app_id")

    held = F.when(F.col("n_reviews") > 0, F.col("step"))
    last = taken.groupBy("app_id").agg(
        F.max(F.struct(held.alias("step"), "cursor")).alias("_held"),
        F.min(F.struct("step", "cursor")).alias("_first"))
    moved = F.when(F.col("_held.step").isNotNull(), F.col("_held.cursor")).otherwise(F.col("_first.cursor"))
    started = F.col("start_cursor").isNotNull()
    done = F.col("stop_reason").isNotNull() & ~F.col("stop_reason").isin(UNFINISHED)
    after = plan.join(ends, "app_id", "left").join(last, "app_id", "left").select(
        "app_id", "name",
        F.when(~started, F.lit("skipped")).when(done, F.lit("done")).otherwise(F.lit("in_progress")).alias("status"),
        F.when(F.col("_first").isNotNull(), moved).otherwise(F.col("last_cursor")).alias("last_cursor"),
        (F.col("written_before") + F.coalesce("reviews_accepted", F.lit(0))).alias("reviews_written"),
        "guard_status", "guard_ratio", "actual_name")
    untouched = progress.select(*PROGRESS_COLUMNS).join(plan.select("app_id"), "app_id", "left_anti")
    return Run(reviews, metadata, untouched.union(after))


def run_collection(spark: SparkSession, entities: DataFrame, details: DataFrame, pages: DataFrame, root: str,
                   first_progress: DataFrame, **limits: int) -> DataFrame:
    """Run once more below ``root`` and return the new progress record.

    The first run starts from ``first_progress``, later ones from the newest
    record below ``root``."""
    since = latest_version(spark, f"{root}/progress")
    progress = newest_version(spark, f"{root}/progress").read(spark, "progress") if since else first_progress
    run = replayed_run(entities, progress, details, pages, **limits)
    append_by_game(run.reviews, f"{root}/reviews/since={since or 'start'}", mode="overwrite")
    run.metadata.write.mode("overwrite").json(f"{root}/metadata/since={since or 'start'}")
    publish_version(spark, {"progress": run.progress}, f"{root}/progress")
    return newest_version(spark, f"{root}/progress").read(spark, "progress")


def collected_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Every review record that the newest progress record below ``root`` counts."""
    newest = newest_version(spark, f"{root}/progress").version
    folders = [StructField("app_id", LongType()), StructField("since", StringType())]
    return spark.read.schema(StructType([*folders, *schemas.REVIEW_RECORD.fields])).json(f"{root}/reviews").where(F.col("since") != newest).drop("since")
