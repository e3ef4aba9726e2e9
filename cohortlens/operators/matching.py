"""Entity matching and collection planning over per-game tables.

* ``unpack_details``: the store-detail entry answering for each row's own id.
* ``identity_guard``: decide per listed game whether the store data belongs
  to it (name similarity or an edition suffix), and keep details only for
  accepted games.
* ``assemble_metadata``: accepted details paired with first-page totals.
* ``pending_entities``: games a new run must still collect, with resume cursor.
* ``upsert_metadata``: merge assembled records into the metadata table.

All inputs are per-game tables; the joins are equi-joins on the game id and
AQE turns them into broadcast joins when the runtime size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.names import is_edition, name_ratio, normalized_name
from cohortlens.sources.schemas import APP_DETAILS_BODY

MATCH_THRESHOLD = 0.85


def details_entry(payloads: DataFrame, key: str = "app_id", body: str = "body") -> DataFrame:
    """Add ``found``, ``success`` and ``data`` of the body entry keyed by the
    row's own id; other keys are ignored.  ``data`` is NULL unless found and
    successful."""
    m = F.from_json(F.col(body), APP_DETAILS_BODY)
    k = F.col(key).cast("string")
    entry = F.try_element_at(m, k)
    found = F.coalesce(F.array_contains(F.map_keys(m), k), F.lit(False))
    success = F.when(found, entry["success"])
    data = F.when(found & F.coalesce(success, F.lit(False)), entry["data"])
    return payloads.withColumns({"found": found, "success": success, "data": data})


def unpack_details(payloads: DataFrame) -> DataFrame:
    d = details_entry(payloads)
    data = F.col("data")
    return d.select(
        F.col("app_id").cast("bigint").alias("app_id"), "found", "success",
        data["name"].alias("name"), data["type"].alias("type"), data["is_free"].alias("is_free"),
        data["price_overview"]["final"].alias("price_final_cents"),
        F.when(data["genres"].isNotNull(), F.size(data["genres"])).cast("int").alias("genre_count"),
    )


def accepted_details(payloads: DataFrame) -> DataFrame:
    """One successful detail record per game (the latest fetch if several)."""
    d = details_entry(payloads).where(F.col("data").isNotNull())
    return d.groupBy("app_id").agg(F.max_by("data", "fetched_at").alias("data"))


def name_pairs(entities: DataFrame, payloads: DataFrame) -> DataFrame:
    """Each listed game with each successful detail row of its id; NULL
    names read as ''."""
    d = details_entry(payloads).where(F.col("found") & F.coalesce(F.col("success"), F.lit(False)))
    pairs = entities.select("app_id", F.coalesce(F.col("name"), F.lit("")).alias("expected")).join(
        d.select("app_id", F.coalesce(F.col("data")["name"], F.lit("")).alias("actual")), "app_id")
    return pairs.select("app_id", "expected", "actual",
                        name_ratio("expected", "actual").alias("ratio"))


def identity_guard(entities: DataFrame, payloads: DataFrame,
                   threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """Per listed game: status 'no_data', 'ok' or 'mismatch', with the
    details kept in ``data`` only for 'ok' games."""
    details = accepted_details(payloads)
    j = entities.select("app_id", F.col("name").alias("expected_name")).join(details, "app_id", "left")
    actual = F.col("data")["name"]
    e_core = normalized_name(F.coalesce(F.col("expected_name"), F.lit("")))
    a_core = normalized_name(F.coalesce(actual, F.lit("")))
    scored = j.withColumns({
        "actual_name": actual,
        "ratio": F.when(F.col("data").isNotNull(), name_ratio("expected_name", actual)),
        "_edition": is_edition(e_core, a_core),
    })
    status = (F.when(F.col("data").isNull(), F.lit("no_data"))
              .when((F.col("ratio") >= threshold) | F.col("_edition"), F.lit("ok"))
              .otherwise(F.lit("mismatch")))
    out = scored.withColumn("status", status)
    return out.select("app_id", "expected_name", "actual_name", "ratio", "status",
                      F.when(F.col("status") == "ok", F.col("data")).alias("data"))


def first_page_summary(pages: DataFrame) -> DataFrame:
    """Per game: query summary of its successful page with the lowest page_no."""
    ok = pages.where(F.col("success") == 1)
    return ok.groupBy("app_id").agg(F.min_by("query_summary", "page_no").alias("summary"))


def assemble_metadata(verdicts: DataFrame, pages: DataFrame) -> DataFrame:
    """Accepted games' details paired with their first-page totals; games
    lacking either are absent."""
    ok = verdicts.where((F.col("status") == "ok") & F.col("data").isNotNull())
    summary = first_page_summary(pages).where(F.col("summary").isNotNull())
    j = ok.select("app_id", "data").join(summary, "app_id")
    s = F.col("summary")
    return j.select("app_id", F.col("data")["name"].alias("name"),
                    F.col("data")["is_free"].alias("is_free"),
                    s["total_positive"].alias("total_positive"),
                    s["total_negative"].alias("total_negative"),
                    s["total_reviews"].alias("total_reviews"),
                    s["review_score"].alias("review_score"))


def pending_entities(entities: DataFrame, manifest: DataFrame) -> DataFrame:
    """Listed games whose manifest status is not exactly 'done', with the
    cursor to resume from: an in-progress game resumes at its last cursor
    (or '*') without a new identity check; every other game starts over."""
    m = manifest.select("app_id", F.col("status").alias("prior_status"), "last_cursor",
                        "reviews_written")
    j = entities.select("app_id", "name").join(m, "app_id", "left")
    todo = j.where(F.col("prior_status").isNull() | (F.col("prior_status") != "done"))
    resuming = F.coalesce(F.col("prior_status") == "in_progress", F.lit(False))
    return todo.select(
        "app_id", "name", "prior_status",
        F.when(resuming, F.coalesce(F.col("last_cursor"), F.lit("*"))).otherwise(F.lit("*")).alias("start_cursor"),
        (~resuming).alias("needs_guard"),
        F.when(resuming, F.coalesce(F.col("reviews_written"), F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias("written_before"),
    )


# Fields that an update brings; all others belong to the existing table.
UPSERT_FIELDS = ["name", "is_free", "total_positive", "total_negative", "total_reviews", "review_score"]


def upsert_metadata(existing: DataFrame, updates: DataFrame, key: str = "app_id") -> DataFrame:
    """Full outer merge on ``key``: updated games take the update's store
    fields (NULLs included), other columns keep existing values (NULL for new
    games); games only in ``existing`` are unchanged.  Idempotent."""
    u = updates.select(key, *[F.col(c).alias(f"_u_{c}") for c in UPSERT_FIELDS],
                       F.lit(True).alias("_u"))
    j = existing.join(u, key, "full_outer")
    has_u = F.coalesce(F.col("_u"), F.lit(False))
    return j.select(*[F.when(has_u, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) if c in UPSERT_FIELDS else c
                      for c in existing.columns])
