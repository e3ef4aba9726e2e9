"""Explicit schemas of the landed inputs and of the two clean tables.

Landed records are read with these schemas rather than inferred ones, so a
field that is absent from a batch still appears (as NULL) and loosely typed
scalars such as the vote score stay text until they are parsed on purpose.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


AUTHOR = _struct(
    ("steamid", StringType()), ("num_games_owned", LongType()), ("num_reviews", LongType()),
    ("playtime_forever", LongType()), ("playtime_last_two_weeks", LongType()),
    ("playtime_at_review", LongType()), ("last_played", LongType()),
    ("personaname", StringType()), ("persona_status", StringType()),
    ("profile_url", StringType()), ("avatar", StringType()),
)

# One review object as the store's review API sends it.
REVIEW_RECORD = _struct(
    ("recommendationid", StringType()), ("language", StringType()), ("review", StringType()),
    ("timestamp_created", LongType()), ("timestamp_updated", LongType()),
    ("voted_up", BooleanType()), ("votes_up", LongType()), ("votes_funny", LongType()),
    ("weighted_vote_score", StringType()), ("comment_count", LongType()),
    ("steam_purchase", BooleanType()), ("received_for_free", BooleanType()),
    ("refunded", BooleanType()), ("written_during_early_access", BooleanType()),
    ("primarily_steam_deck", BooleanType()), ("reactions", ArrayType(StringType())),
    ("app_release_date", StringType()), ("author", AUTHOR),
)

# Landed review lines: the review fields plus where and when each line landed.
RAW_REVIEWS = StructType(REVIEW_RECORD.fields + _struct(
    ("corrupt_record", StringType()), ("file_name", StringType()), ("line_no", LongType()),
    ("batch_no", LongType()), ("landed_at", TimestampType()),
).fields)

QUERY_SUMMARY = _struct(
    ("num_reviews", LongType()), ("review_score", LongType()), ("review_score_desc", StringType()),
    ("total_positive", LongType()), ("total_negative", LongType()), ("total_reviews", LongType()),
)

REVIEW_PAGES = _struct(
    ("app_id", LongType()), ("page_no", IntegerType()), ("request_cursor", StringType()),
    ("success", IntegerType()), ("reviews", ArrayType(REVIEW_RECORD)), ("cursor", StringType()),
    ("query_summary", QUERY_SUMMARY), ("fetched_at", TimestampType()),
)

APP_DETAILS_DATA = _struct(
    ("type", StringType()), ("name", StringType()), ("is_free", BooleanType()),
    ("required_age", LongType()),
    ("price_overview", _struct(("currency", StringType()), ("initial", LongType()),
                               ("final", LongType()), ("discount_percent", LongType()))),
    ("genres", ArrayType(_struct(("id", StringType()), ("description", StringType())))),
    ("release_date", _struct(("coming_soon", BooleanType()), ("date", StringType()))),
    ("metacritic", _struct(("score", LongType()))),
    ("recommendations", _struct(("total", LongType()))),
    ("platforms", _struct(("windows", BooleanType()), ("mac", BooleanType()), ("linux", BooleanType()))),
)

RAW_METADATA = _struct(
    ("app_id", LongType()), ("appdetails", APP_DETAILS_DATA), ("query_summary", QUERY_SUMMARY),
)

GAME_LIST = _struct(
    ("app_id", LongType()), ("name", StringType()), ("genre", StringType()),
    ("price_tier", StringType()), ("price_usd", DoubleType()), ("tags", ArrayType(StringType())),
    ("include_reason", StringType()), ("data_warning", StringType()),
)

APP_DETAILS = _struct(
    ("app_id", LongType()), ("fetched_at", TimestampType()), ("body", StringType()),
)

# The body of a store-detail response: entries keyed by game id as text.
APP_DETAILS_BODY = "map<string, struct<success: boolean, data: {}>>".format(
    APP_DETAILS_DATA.simpleString())

FETCH_MANIFEST = _struct(
    ("app_id", LongType()), ("name", StringType()), ("status", StringType()),
    ("last_cursor", StringType()), ("reviews_written", LongType()),
    ("guard_status", StringType()), ("guard_ratio", DoubleType()),
    ("actual_name", StringType()), ("started_at", StringType()),
    ("updated_at", StringType()), ("error", StringType()),
)

LANDED = {
    "raw_reviews": RAW_REVIEWS,
    "review_pages": REVIEW_PAGES,
    "raw_metadata": RAW_METADATA,
    "game_list": GAME_LIST,
    "app_details": APP_DETAILS,
    "fetch_manifest": FETCH_MANIFEST,
}

# The clean reviews table, one row per review id.
REVIEWS = _struct(
    ("app_id", LongType()), ("recommendationid", StringType()), ("language", StringType()),
    ("review", StringType()), ("timestamp_created", TimestampType()),
    ("timestamp_updated", TimestampType()), ("voted_up", BooleanType()),
    ("votes_up", LongType()), ("votes_funny", LongType()), ("weighted_vote_score", DoubleType()),
    ("comment_count", LongType()), ("steam_purchase", BooleanType()),
    ("received_for_free", BooleanType()), ("refunded", BooleanType()),
    ("written_during_early_access", BooleanType()), ("primarily_steam_deck", BooleanType()),
    ("steamid", StringType()), ("num_games_owned", LongType()), ("num_reviews", LongType()),
    ("playtime_forever", LongType()), ("playtime_last_two_weeks", LongType()),
    ("playtime_at_review", LongType()), ("last_played", TimestampType()),
)

# The clean metadata table, one row per game.
METADATA = _struct(
    ("app_id", LongType()), ("name", StringType()), ("type", StringType()),
    ("is_free", BooleanType()), ("required_age", LongType()),
    ("price_final_usd", DoubleType()), ("price_initial_usd", DoubleType()),
    ("discount_percent", LongType()), ("genres", ArrayType(StringType())),
    ("coming_soon", BooleanType()), ("metacritic_score", LongType()),
    ("recommendations_total", LongType()), ("platform_windows", BooleanType()),
    ("platform_mac", BooleanType()), ("platform_linux", BooleanType()),
    ("total_positive", LongType()), ("total_negative", LongType()),
    ("total_reviews", LongType()), ("review_score", LongType()),
    ("review_score_desc", StringType()), ("release_date", DateType()),
)
