"""Cleaning: landed records to the typed ``reviews`` and ``metadata`` tables.

``clean_reviews`` is three row-wise steps and one keyed step:

1. drop torn lines (``corrupt_record`` set) - they go to ``quarantine``;
2. ``flatten_select``: lift the kept author fields, keep the kept top-level
   fields, drop profile names, avatars, reactions and landing columns;
3. ``coerce_types``: parse the vote score text, turn epoch seconds into UTC
   instants; text is never touched;
4. ``dedup_first``: one row per review id, the first landed copy.

Because steps 1-3 are row-wise, any projection or derived column may be
computed *before* the keyed step; the plans use this to shuffle only the
columns a query needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import (
    app_id_from_file, decimal_text, epoch_seconds,
)
from cohortlens.sources import schemas

# Top-level review fields kept by cleaning, in table order.
REVIEW_TOP_FIELDS = [
    "recommendationid", "language", "review", "timestamp_created", "timestamp_updated",
    "voted_up", "votes_up", "votes_funny", "weighted_vote_score", "comment_count",
    "steam_purchase", "received_for_free", "refunded", "written_during_early_access",
    "primarily_steam_deck",
]
# Author fields lifted to top level; the rest of author is dropped.
AUTHOR_FIELDS = [
    "steamid", "num_games_owned", "num_reviews", "playtime_forever",
    "playtime_last_two_weeks", "playtime_at_review", "last_played",
]
REVIEW_COLUMNS = [f.name for f in schemas.REVIEWS.fields]
LANDED_ORDER = ("file_name", "line_no")


def quarantine(raw: DataFrame) -> DataFrame:
    """Landed lines that did not parse, as landed; a line landed twice stays twice."""
    return raw.where(F.col("corrupt_record").isNotNull()).select(
        app_id_from_file("file_name").alias("app_id"), "file_name", "line_no",
        "landed_at", "corrupt_record")


def flatten_select(df: DataFrame, struct: str = "author",
                   fields: Sequence[str] = AUTHOR_FIELDS,
                   keep: Sequence[str] = REVIEW_TOP_FIELDS,
                   carry: Sequence[str] = ()) -> DataFrame:
    """Keep ``keep`` top-level columns and lift ``fields`` out of ``struct``.

    A NULL struct gives NULL for every lifted field.  ``carry`` columns (order
    keys, ids) pass through unchanged.
    """
    return df.select(*carry, *keep, *[F.col(f"{struct}.{f}").alias(f) for f in fields])


def coerce_types(df: DataFrame) -> DataFrame:
    """Vote score text to double (NULL unless a plain decimal number); epoch
    seconds to UTC timestamps.  Negative votes or future times are kept."""
    return df.withColumns({
        "weighted_vote_score": decimal_text("weighted_vote_score"),
        "timestamp_created": epoch_seconds("timestamp_created"),
        "timestamp_updated": epoch_seconds("timestamp_updated"),
        "last_played": epoch_seconds("last_played"),
    })


def typed_reviews(raw: DataFrame, order: Sequence[str] = LANDED_ORDER) -> DataFrame:
    """Row-wise part of cleaning: parsed lines, flattened and typed.

    Keeps the ``order`` columns so :func:`dedup_first` can pick first copies.
    ``app_id`` comes from the landed file name unless the input already has it.
    """
    parsed = raw.where(F.col("corrupt_record").isNull())
    if "app_id" in raw.columns:
        app_id = F.col("app_id").cast("bigint")
    else:
        app_id = app_id_from_file("file_name")
    flat = flatten_select(parsed.withColumn("app_id", app_id), carry=["app_id", *order])
    return coerce_types(flat).select(*order, *REVIEW_COLUMNS)


def dedup_first(df: DataFrame, key: str, order: Sequence[str],
                columns: Sequence[str] | None = None) -> DataFrame:
    """First row per ``key`` (NULL is one key) in ``order``.

    Implemented as a grouped ``min`` over a struct whose leading fields are
    the order columns, so each partition already reduces its copies before the
    shuffle: a key with very many copies never lands whole in one task.
    Rows tied on every order column must be identical.
    """
    if columns is None:
        columns = [c for c in df.columns if c not in order]
    carried = [c for c in columns if c != key]
    packed = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c).alias(f"_c{i}") for i, c in enumerate(carried)])
    first = df.groupBy(key).agg(F.min(packed).alias("_first"))
    picked = {c: F.col(f"_first._c{i}").alias(c) for i, c in enumerate(carried)}
    return first.select(*[F.col(key) if c == key else picked[c] for c in columns])


def clean_reviews(raw: DataFrame, columns: Sequence[str] | None = None,
                  extra: dict[str, Column] | None = None,
                  order: Sequence[str] = LANDED_ORDER) -> DataFrame:
    """Landed review lines to clean reviews, one row per ``recommendationid``.

    ``columns`` restricts the output (default: the full table); ``extra`` adds
    derived columns computed on the typed rows before deduplication.
    """
    typed = typed_reviews(raw, order)
    if extra:
        typed = typed.withColumns(extra)
    wanted = list(columns) if columns is not None else list(REVIEW_COLUMNS)
    wanted += [c for c in (extra or {}) if c not in wanted]
    if "recommendationid" not in wanted:
        wanted = ["recommendationid", *wanted]
    return dedup_first(typed, "recommendationid", order, wanted)


# ---------------------------------------------------------------------------
# metadata

# Store release-date formats understood, tried in this order.
RELEASE_DATE_FORMATS = ["MMM d, yyyy", "d MMM, yyyy", "yyyy-MM-dd"]


def lenient_date(text: str | Column, formats: Sequence[str] = RELEASE_DATE_FORMATS) -> Column:
    """First format that parses the trimmed text, else NULL."""
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.coalesce(*[F.try_to_date(t, f) for f in formats])


def clean_metadata(raw: DataFrame) -> DataFrame:
    """Flatten per-game store records into the typed metadata table."""
    d = F.col("appdetails")
    price = d["price_overview"]
    summary = F.col("query_summary")
    genres = F.transform(d["genres"], lambda g: g["description"])
    return raw.select(
        F.col("app_id").cast("bigint").alias("app_id"),
        d["name"].alias("name"), d["type"].alias("type"), d["is_free"].alias("is_free"),
        d["required_age"].alias("required_age"),
        (price["final"] / F.lit(100.0)).alias("price_final_usd"),
        (price["initial"] / F.lit(100.0)).alias("price_initial_usd"),
        price["discount_percent"].alias("discount_percent"),
        F.coalesce(genres, F.array().cast("array<string>")).alias("genres"),
        d["release_date"]["coming_soon"].alias("coming_soon"),
        d["metacritic"]["score"].alias("metacritic_score"),
        d["recommendations"]["total"].alias("recommendations_total"),
        d["platforms"]["windows"].alias("platform_windows"),
        d["platforms"]["mac"].alias("platform_mac"),
        d["platforms"]["linux"].alias("platform_linux"),
        summary["total_positive"].alias("total_positive"),
        summary["total_negative"].alias("total_negative"),
        summary["total_reviews"].alias("total_reviews"),
        summary["review_score"].alias("review_score"),
        summary["review_score_desc"].alias("review_score_desc"),
        lenient_date(d["release_date"]["date"]).alias("release_date"),
    )
