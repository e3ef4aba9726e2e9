"""Statistical jobs over the review corpus.

Every function takes ``(spark, tables_dir)`` - a folder holding the landed
tables as Parquet - and returns a lazy result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import cohorts, daily, histograms, within_group
from cohortlens.operators.features import (
    FEATURE_COLUMNS, LIBRARY_EDGES, LIBRARY_LABELS, PLAYTIME_EDGES, PLAYTIME_LABELS,
    sentinel_coverage,
)
from cohortlens.plans.inputs import reviews

# Candidate review variables screened for hollowness.
MODAL_VARIABLES = [
    "language", "steam_purchase", "received_for_free", "refunded",
    "written_during_early_access", "primarily_steam_deck", "votes_funny", "comment_count",
]


def review_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clean review: the derived measures the statistical chapters share."""
    return reviews(spark, tables_dir, ["recommendationid", "app_id"], FEATURE_COLUMNS)


def corpus_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews, games, languages and the overall recommend rate."""
    return cohorts.corpus_overview(reviews(spark, tables_dir, ["app_id", "language", "voted_up"]))


def playtime_bucket_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommend rate by playtime-at-review bucket, around the two-hour refund window."""
    df = reviews(spark, tables_dir, ["playtime_at_review", "voted_up"])
    return cohorts.bucket_rate(df, "playtime_at_review", PLAYTIME_EDGES, PLAYTIME_LABELS)


def library_bucket_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommend rate by library size among public profiles (owned >= 1)."""
    df = reviews(spark, tables_dir, ["num_games_owned", "voted_up"])
    return cohorts.bucket_rate(df, "num_games_owned", LIBRARY_EDGES, LIBRARY_LABELS)


def private_profile_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews with a usable library size against private (0) and missing ones."""
    return sentinel_coverage(reviews(spark, tables_dir, ["num_games_owned"]))


def pooled_contrasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled rate on each side of early playtime, Early Access and free copy."""
    df = reviews(spark, tables_dir, ["playtime_at_review", "written_during_early_access",
                                     "received_for_free", "voted_up"])
    return cohorts.pooled_contrast(df, cohorts.review_masks())


def refund_cohort_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunded reviewers against everyone else."""
    df = reviews(spark, tables_dir, ["refunded", "playtime_at_review", "voted_up"])
    return cohorts.cohort_profile(df, F.col("refunded"))


def median_contrasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median review length and post-review hours, positive against negative."""
    df = reviews(spark, tables_dir, ["voted_up"], ["review_len", "played_after_hrs"])
    return cohorts.median_contrast(df, ["review_len", "played_after_hrs"])


def tail_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares of very small and very large post-review hours and lengths per side."""
    df = reviews(spark, tables_dir, ["voted_up"], ["review_len", "played_after_hrs"])
    return cohorts.tail_shares(df, {"played_after_hrs": (1, 10), "review_len": (20, 200)})


def short_review_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate of reviews under 20 characters against the overall rate."""
    df = reviews(spark, tables_dir, ["voted_up"], ["review_len"])
    return cohorts.segment_vs_baseline(df, F.col("review_len") < 20)


def winsorized_length_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length medians per side before and after clipping at the 0.9 quantile."""
    df = reviews(spark, tables_dir, ["voted_up"], ["review_len"])
    return cohorts.winsorized_medians(df, "review_len", 0.9)


def refunded_playtime_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """40 equal-width bins of hours at review for refunded reviewers under 10 h."""
    df = reviews(spark, tables_dir, ["refunded"], ["hours_at_review"])
    kept = df.where(F.col("refunded") & (F.col("hours_at_review") < 10))
    return histograms.equal_width_histogram(kept, "hours_at_review", 40)


def post_review_hours_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density of hours played after the review per side over [0, 20] hours."""
    df = reviews(spark, tables_dir, ["voted_up"], ["played_after_hrs"])
    return histograms.clipped_density(df, "played_after_hrs", F.col("voted_up"), 20.0, 40)


def review_length_log_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density of review length over 44 log-spaced bins per side."""
    df = reviews(spark, tables_dir, ["voted_up"], ["review_len"])
    return histograms.log_density(df, "review_len", F.col("voted_up"), 3.5, 44)


def daily_game_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game and UTC day with 10+ reviews: count, rate and dip below 60%."""
    df = reviews(spark, tables_dir, ["app_id", "timestamp_created", "voted_up"])
    return daily.daily_rate(df)


def review_bomb_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game and day: the recommend rate against the game's own earlier
    reviews, telling review bombs from games that are always disliked."""
    df = reviews(spark, tables_dir, ["app_id", "timestamp_created", "voted_up"])
    return daily.dips_against_history(df)


def review_bomb_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game: span of populated days, dip days and the worst day."""
    return daily.dip_summary(daily_game_rate(spark, tables_dir))


def rate_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews and recommend rate per exact language value."""
    return cohorts.rate_by_category(reviews(spark, tables_dir, ["language", "voted_up"]), "language")


def top_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight most common languages with their percent share."""
    return cohorts.top_categories(reviews(spark, tables_dir, ["language"]), "language", 8)


def modal_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of rows at the most common value of each candidate variable."""
    return cohorts.modal_share(reviews(spark, tables_dir, MODAL_VARIABLES), MODAL_VARIABLES)


def headline_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single row of headline numbers the report quotes."""
    df = reviews(spark, tables_dir,
                 ["app_id", "language", "voted_up", "playtime_at_review", "refunded",
                  "num_games_owned"], ["played_after_hrs", "review_len"])
    return cohorts.headline_facts(df)


# --- within-game tests ------------------------------------------------------

def within_game_rate_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game: rate after minus within the first two hours of play."""
    df = reviews(spark, tables_dir, ["app_id", "playtime_at_review", "voted_up"])
    return within_group.within_group_rate_gap(df, "app_id", F.col("playtime_at_review") < 120)


def within_game_gap_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games, games with a positive early-playtime gap, their share and median gap."""
    return within_group.gap_summary(within_game_rate_gap(spark, tables_dir))


def within_game_hours_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game: median post-review hours of recommenders minus non-recommenders."""
    df = reviews(spark, tables_dir, ["app_id", "voted_up"], ["played_after_hrs"])
    per = within_group.within_group_median_gap(df, "app_id", "played_after_hrs")
    return per.withColumn("gap", F.col("median_pos") - F.col("median_neg"))


def within_game_length_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game: median length of negative minus positive reviews."""
    df = reviews(spark, tables_dir, ["app_id", "voted_up"], ["review_len"])
    per = within_group.within_group_median_gap(df, "app_id", "review_len")
    return per.withColumn("gap", F.col("median_neg") - F.col("median_pos"))


def approx_within_game_length_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game length gap from approximate medians (bounded memory per game)."""
    df = reviews(spark, tables_dir, ["app_id", "voted_up"], ["review_len"])
    per = within_group.within_group_approx_median_gap(df, "app_id", "review_len")
    return per.withColumn("gap", F.col("median_neg") - F.col("median_pos"))


def library_size_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game: rate of small libraries (1-49) minus very large ones (200+)."""
    df = reviews(spark, tables_dir, ["app_id", "num_games_owned", "voted_up"])
    owned = F.col("num_games_owned")
    return within_group.two_cohort_gap(df, "app_id", (owned >= 1) & (owned < 50), owned >= 200)


def comparable_early_access_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games with 30+ Early Access and 30+ other reviews."""
    df = reviews(spark, tables_dir, ["app_id", "written_during_early_access"])
    return within_group.comparable_groups(df, "app_id", F.col("written_during_early_access"))


def confounding_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled Early Access gap beside the within-game summary of the same gap."""
    df = reviews(spark, tables_dir, ["app_id", "written_during_early_access", "voted_up"])
    ea = F.coalesce(F.col("written_during_early_access"), F.lit(False))
    return within_group.confounding_check(df, "app_id", ea)


def ranked_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games ordered by early-playtime gap, flagging those that agree with the effect."""
    from cohortlens.operators.ranks import ranked_gaps as rank_gaps
    return rank_gaps(within_game_rate_gap(spark, tables_dir), "app_id", "gap")


# --- rank tests and correlation --------------------------------------------

def length_mann_whitney(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-sided rank test that negative reviews are longer than positive ones."""
    from cohortlens.operators.ranks import mann_whitney
    df = reviews(spark, tables_dir, ["voted_up"], ["review_len"])
    t = mann_whitney(df, "review_len", ~F.col("voted_up"))
    return t.select(F.col("n1").alias("n_neg"), F.col("n2").alias("n_pos"),
                    "u", "effect_size", "z", "p_value")


def approx_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate length quantiles 0.1-0.9 per sentiment side."""
    from cohortlens.operators.ranks import approx_quantiles
    df = reviews(spark, tables_dir, ["voted_up"], ["review_len"])
    return approx_quantiles(df, "review_len", F.col("voted_up"), [0.1, 0.25, 0.5, 0.75, 0.9])


# --- model -----------------------------------------------------------------

def _model_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    from cohortlens.operators.model import MODEL_FEATURES, modelling_rows, stratified_split
    df = reviews(spark, tables_dir, ["recommendationid", "app_id", "voted_up"], MODEL_FEATURES)
    return stratified_split(modelling_rows(df))


def _checkpointed_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The split written once to the shared checkpoint folder; the model fit
    and the scoring read it many times."""
    from cohortlens.session import work_root
    work_root(spark)
    return _model_split(spark, tables_dir).checkpoint()


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """75/25 train/test split of the modelling rows keeping the positive share."""
    return _model_split(spark, tables_dir).select("recommendationid", "app_id", "label", "split")


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """z-score parameters of the four model features fitted on the train rows."""
    from cohortlens.operators.model import standardize
    return standardize(_model_split(spark, tables_dir).where(F.col("split") == "train"))


def fixed_effects_logit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Odds ratios per SD of the four features from the game fixed-effects logit."""
    from cohortlens.operators import model
    fit = model.fixed_effects_logit(_checkpointed_split(spark, tables_dir))
    return model.odds_ratios(fit, spark)


def logit_test_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test AUC of the fixed-effects model beside the majority-class share."""
    from cohortlens.operators import model
    split = _checkpointed_split(spark, tables_dir)
    fit = model.fixed_effects_logit(split)
    return model.score_auc(fit, split)


def within_game_free_copy_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game: recommend rate of paid reviewers minus reviewers who got a
    free copy (NULL flag on neither side), for games with 30+ non-null
    outcomes on each side - whether the pooled free-copy gap holds inside games."""
    df = reviews(spark, tables_dir, ["app_id", "received_for_free", "voted_up"])
    return within_group.within_group_rate_gap(df, "app_id", F.col("received_for_free"))
