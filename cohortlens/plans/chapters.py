"""Whole report chapters, each one job over a single cleaning of the corpus.

A chapter cleans the landed reviews once (with every column and measure its
sections need), persists that frame, and runs its section operators on it.
The sections are returned together as one long table
``(section, item, measure, value)``: ``item`` names the row within a section
(bucket, game, side, bin ...) and every numeric result becomes a ``measure``
with a double ``value`` (booleans as 1/0).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from cohortlens.operators import cohorts, daily, histograms, model, ranks, within_group
from cohortlens.operators.features import (
    LIBRARY_EDGES, LIBRARY_LABELS, PLAYTIME_EDGES, PLAYTIME_LABELS, sentinel_coverage,
)
from cohortlens.plans.inputs import metadata, reviews
from cohortlens.session import work_root

CHAPTER_COLUMNS = "section string, item string, measure string, value double"


def to_long(df: DataFrame, section: str, keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot a section result: key columns form ``item``, numeric and
    boolean columns become (measure, value) pairs."""
    measures = [f.name for f in df.schema.fields
                if f.name not in keys and isinstance(f.dataType, (NumericType, BooleanType))]
    item = F.concat_ws("|", *[F.col(k).cast("string") for k in keys]) if keys else F.lit("")
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                      for m in measures])
    return df.select(F.lit(section).alias("section"), item.alias("item"),
                     F.inline(pairs))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _corpus(spark: SparkSession, tables_dir: str, columns: list[str], features: list[str]) -> DataFrame:
    """The chapter's projection of the clean reviews, written once to the
    shared checkpoint folder: every section reads it, and a lost executor
    re-reads it instead of re-running the cleaning shuffle."""
    work_root(spark)
    return reviews(spark, tables_dir, columns, features).checkpoint()


def refund_window_chapter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate by playtime bucket, within-game under-two-hours gaps and their
    summary, the refunded cohort and its playtime histogram, and the
    fixed-effects model's odds ratios and test AUC."""
    df = _corpus(spark, tables_dir,
                 ["recommendationid", "app_id", "voted_up", "playtime_at_review", "refunded"],
                 ["hours_at_review", *model.MODEL_FEATURES])
    gaps = within_group.within_group_rate_gap(df, "app_id", F.col("playtime_at_review") < 120)
    refunded = df.where(F.col("refunded") & (F.col("hours_at_review") < 10))
    split = model.stratified_split(model.modelling_rows(df)).checkpoint()
    fit = model.fixed_effects_logit(split)
    return _union([
        to_long(cohorts.bucket_rate(df, "playtime_at_review", PLAYTIME_EDGES, PLAYTIME_LABELS),
                "playtime_bucket_rate", ["bucket_idx", "bucket"]),
        to_long(gaps, "within_game_rate_gap", ["app_id"]),
        to_long(within_group.gap_summary(gaps), "within_game_gap_summary"),
        to_long(cohorts.cohort_profile(df, F.col("refunded")), "refund_cohort_profile"),
        to_long(histograms.equal_width_histogram(refunded, "hours_at_review", 40),
                "refunded_playtime_histogram", ["bin"]),
        to_long(model.odds_ratios(fit, spark), "odds_ratios", ["feature"]),
        to_long(model.score_auc(fit, split), "logit_test_auc"),
    ])


def goodbye_chapter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours played after the review by verdict: pooled medians, tail
    shares, clipped densities and the within-game median gap."""
    df = _corpus(spark, tables_dir, ["app_id", "voted_up"], ["played_after_hrs"])
    gaps = within_group.within_group_median_gap(df, "app_id", "played_after_hrs").withColumn(
        "gap", F.col("median_pos") - F.col("median_neg"))
    return _union([
        to_long(cohorts.median_contrast(df, ["played_after_hrs"]), "median_contrast", ["metric"]),
        to_long(cohorts.tail_shares(df, {"played_after_hrs": (1, 10)}), "tail_shares",
                ["metric", "side"]),
        to_long(histograms.clipped_density(df, "played_after_hrs", F.col("voted_up"), 20.0, 40),
                "post_review_hours_density", ["side", "bin"]),
        to_long(gaps, "within_game_hours_gap", ["app_id"]),
        to_long(within_group.gap_summary(gaps), "within_game_hours_gap_summary"),
    ])


def verbosity_chapter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review length by verdict: medians, rank test, log-spaced densities,
    clipped medians, short-review rate and within-game gaps."""
    df = _corpus(spark, tables_dir, ["app_id", "voted_up"], ["review_len"])
    gaps = within_group.within_group_median_gap(df, "app_id", "review_len").withColumn(
        "gap", F.col("median_neg") - F.col("median_pos"))
    return _union([
        to_long(cohorts.median_contrast(df, ["review_len"]), "median_contrast", ["metric"]),
        to_long(ranks.mann_whitney(df, "review_len", ~F.col("voted_up")), "length_mann_whitney"),
        to_long(histograms.log_density(df, "review_len", F.col("voted_up"), 3.5, 44),
                "review_length_log_histogram", ["side", "bin"]),
        to_long(cohorts.winsorized_medians(df, "review_len", 0.9), "winsorized_length_medians"),
        to_long(cohorts.segment_vs_baseline(df, F.col("review_len") < 20), "short_review_rate"),
        to_long(cohorts.tail_shares(df, {"review_len": (20, 200)}), "tail_shares", ["metric", "side"]),
        to_long(gaps, "within_game_length_gap", ["app_id"]),
        to_long(within_group.gap_summary(gaps), "within_game_length_gap_summary"),
    ])


def veteran_chapter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Public-profile coverage, rate by library-size bucket and the per-game
    gap between the smallest and the largest libraries."""
    df = _corpus(spark, tables_dir, ["app_id", "voted_up", "num_games_owned"], [])
    owned = F.col("num_games_owned")
    gaps = within_group.two_cohort_gap(df, "app_id", (owned >= 1) & (owned < 50), owned >= 200)
    return _union([
        to_long(sentinel_coverage(df), "private_profile_coverage"),
        to_long(cohorts.bucket_rate(df, "num_games_owned", LIBRARY_EDGES, LIBRARY_LABELS),
                "library_bucket_rate", ["bucket_idx", "bucket"]),
        to_long(gaps, "library_size_gap", ["app_id"]),
        to_long(within_group.gap_summary(gaps), "library_size_gap_summary"),
    ])


def methodology_chapter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus overview, language mix, and the pooled-versus-within-game
    Early Access comparison that exposes confounding."""
    df = _corpus(spark, tables_dir, ["app_id", "language", "voted_up", "written_during_early_access"], [])
    ea = F.coalesce(F.col("written_during_early_access"), F.lit(False))
    n_meta = metadata(spark, tables_dir).agg(F.count(F.lit(1)).alias("n_metadata_games"))
    return _union([
        to_long(cohorts.corpus_overview(df), "corpus_overview"),
        to_long(n_meta, "metadata_coverage"),
        to_long(cohorts.top_categories(df, "language", 8), "top_languages", ["rank", "language"]),
        to_long(within_group.comparable_groups(df, "app_id", F.col("written_during_early_access")),
                "comparable_early_access_games", ["app_id"]),
        to_long(within_group.confounding_check(df, "app_id", ea), "confounding_check"),
    ])


MODAL_VARIABLES = [
    "language", "steam_purchase", "received_for_free", "refunded",
    "written_during_early_access", "primarily_steam_deck", "votes_funny", "comment_count",
]


def rejected_variables_chapter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evidence behind each discarded hypothesis: how few games allow an
    Early Access comparison, the worst single-game daily dip, hollow
    variables, and rank correlations of game rate with price and critic
    score."""
    df = _corpus(spark, tables_dir,
                 ["app_id", "voted_up", "timestamp_created", "written_during_early_access",
                  "received_for_free", *[v for v in MODAL_VARIABLES
                                         if v not in ("written_during_early_access", "received_for_free")]],
                 [])
    comparable = within_group.comparable_groups(df, "app_id", F.col("written_during_early_access"))
    dips = daily.dip_summary(daily.daily_rate(df))
    worst = dips.orderBy(F.col("lowest_rate").asc_nulls_last(), "app_id").limit(1)  # the single worst game
    per_game = (df.groupBy("app_id").agg(F.avg(F.col("voted_up").cast("int")).alias("rate"))
                .where(F.col("rate").isNotNull()))
    m = metadata(spark, tables_dir).select("app_id", "is_free", "price_final_usd", "metacritic_score")
    games = per_game.join(m, "app_id")
    paid = games.where(~F.col("is_free") & F.col("price_final_usd").isNotNull())
    free = cohorts.pooled_contrast(df, {"free_copy": F.col("received_for_free")})
    return _union([
        to_long(comparable.agg(F.count(F.lit(1)).alias("n_comparable_games")), "early_access_comparability"),
        to_long(worst, "worst_daily_dip", ["app_id", "lowest_day"]),
        to_long(cohorts.modal_share(df, MODAL_VARIABLES), "modal_share", ["variable", "modal_value"]),
        to_long(ranks.spearman(paid, "rate", "price_final_usd"), "spearman_price"),
        to_long(ranks.spearman(games, "rate", "metacritic_score"), "spearman_metacritic"),
        to_long(free, "free_copy_contrast", ["mask"]),
    ])
