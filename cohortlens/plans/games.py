"""Per-game jobs that combine the review sample with store metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.columns import rate, share
from cohortlens.operators.ranks import spearman
from cohortlens.plans.inputs import metadata, reviews
from cohortlens.session import work_root


def _store_rate() -> F.Column:
    pos, neg = F.col("total_positive"), F.col("total_negative")
    return F.try_divide(pos.cast("double") * 100.0, (pos + neg).cast("double"))


def game_rate_spearman(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank correlation across games of recommend rate with price (paid games)
    and with critic score."""
    per_game = (reviews(spark, tables_dir, ["app_id", "voted_up"])
                .groupBy("app_id").agg(F.avg(F.col("voted_up").cast("int")).alias("rate"))
                .where(F.col("rate").isNotNull()))
    m = metadata(spark, tables_dir).select("app_id", "is_free", "price_final_usd", "metacritic_score")
    work_root(spark)
    games = per_game.join(m, "app_id").checkpoint()  # one row per game, ranked several times
    paid = games.where(~F.col("is_free") & F.col("price_final_usd").isNotNull())
    price = spearman(paid, "rate", "price_final_usd").select(
        F.lit("price").alias("attribute"), F.col("n").alias("n_games"), "rho")
    critic = spearman(games, "rate", "metacritic_score").select(
        F.lit("metacritic").alias("attribute"), F.col("n").alias("n_games"), "rho")
    return price.unionByName(critic)


def game_scorecard(spark: SparkSession, tables_dir: str, min_per_side: int = 30) -> DataFrame:
    """One row per reviewed game: sample size, rate, medians, early-playtime
    gap (as within_game_rate_gap, NULL when the game does not qualify) and
    store totals.  All per-game numbers come from one aggregation."""
    df = reviews(spark, tables_dir, ["app_id", "voted_up", "playtime_at_review"],
                 ["review_len", "played_after_hrs"])
    early = F.col("playtime_at_review") < 120
    y = F.col("voted_up").cast("int")
    per = df.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), rate("voted_up").alias("rate"),
        F.median("review_len").cast("double").alias("median_len"),
        F.median("played_after_hrs").cast("double").alias("median_after_hrs"),
        F.count(F.when(early, y)).alias("_nt"), F.count(F.when(~early, y)).alias("_nf"),
        (F.avg(F.when(early, y)) * 100.0).alias("_rt"), (F.avg(F.when(~early, y)) * 100.0).alias("_rf"))
    qualifies = (F.col("_nt") >= min_per_side) & (F.col("_nf") >= min_per_side)
    m = metadata(spark, tables_dir).select("app_id", "name", "total_reviews", "total_positive",
                                           "total_negative")
    j = per.join(m, "app_id", "left")
    return j.select("app_id", "name", "n_reviews", "rate", "median_len", "median_after_hrs",
                    F.when(qualifies, F.col("_rf") - F.col("_rt")).alias("under2h_gap"),
                    F.col("total_reviews").alias("store_total_reviews"),
                    _store_rate().alias("store_rate"))


def sample_vs_store_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game in both tables: sample rate against the store's population rate."""
    per = (reviews(spark, tables_dir, ["app_id", "voted_up"]).groupBy("app_id")
           .agg(F.count(F.lit(1)).alias("sample_n"), rate("voted_up").alias("sample_rate")))
    m = metadata(spark, tables_dir).select("app_id", "total_reviews", "total_positive", "total_negative")
    j = per.join(m, "app_id")
    store_rate = _store_rate()
    return j.select("app_id", "sample_n", "sample_rate",
                    F.col("total_reviews").alias("store_total"), store_rate.alias("store_rate"),
                    (F.col("sample_rate") - store_rate).alias("diff"),
                    share(F.col("sample_n"), F.col("total_reviews")).alias("coverage"))


def rate_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommend rate per store genre, each review counted once per genre of its game.

    Reviews are first reduced to per-game counts, and only then paired with
    the (deduplicated) genre list, so the explode multiplies game rows, not
    review rows."""
    per_game = (reviews(spark, tables_dir, ["app_id", "voted_up"]).groupBy("app_id")
                .agg(F.count(F.lit(1)).alias("n"), F.count("voted_up").alias("v"),
                     F.count_if(F.col("voted_up")).alias("u")))
    genres = metadata(spark, tables_dir).select(
        "app_id", F.explode(F.array_distinct("genres")).alias("genre"))
    j = per_game.join(genres, "app_id")
    return j.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_games"), F.sum("n").alias("n_reviews"),
        (F.try_divide(F.sum("u").cast("double"), F.sum("v")) * 100.0).alias("rate"))
