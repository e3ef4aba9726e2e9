"""Each injected fault has the right severity; a hard one publishes nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.contract import ContractViolation, promote, validate
from cohortlens.sources.io import latest_version, read_published
from cohortlens.sources.schemas import METADATA, REVIEWS

NOW = dt.datetime(2027, 1, 10)


def good(spark):
    base = dict.fromkeys(REVIEWS.fieldNames())
    reviews = []
    for i, app in enumerate([10, 10, 20]):
        r = dict(base, app_id=app, recommendationid=f"r{i}", language="english", review="fine",
                 voted_up=True, timestamp_created=dt.datetime(2024, 1, 1), weighted_vote_score=0.5,
                 playtime_forever=100, playtime_at_review=50, votes_up=1)
        reviews.append(r)
    meta = [dict(dict.fromkeys(METADATA.fieldNames()), app_id=a, name=f"g{a}", total_positive=5,
                 total_negative=1, total_reviews=6, genres=[]) for a in (10, 20)]
    return spark.createDataFrame(reviews, REVIEWS), spark.createDataFrame(meta, METADATA)


def checks(report):
    return {(r["table"], r["column"], r["check"]): r for r in report.collect()}


def test_clean_tables_pass(spark):
    r, m = good(spark)
    assert checks(validate({"reviews": r, "metadata": m})) == {}


@pytest.mark.parametrize("fault, key, severity", [
    ("duplicate_id", ("reviews", "recommendationid", "unique"), "hard"),
    ("missing_review", ("reviews", "review", "present"), "hard"),
    ("orphan", ("reviews", "app_id", "references"), "hard"),
    ("empty", ("reviews", "*", "not_empty"), "hard"),
    ("null_language", ("reviews", "language", "not_null"), "hard"),
    ("score_1_5", ("reviews", "weighted_vote_score", "range"), "soft"),
    ("totals", ("metadata", "total_reviews", "totals"), "soft"),
    ("future", ("reviews", "timestamp_created", "future"), "soft"),
])
def test_fault_severity(spark, fault, key, severity):
    r, m = good(spark)
    if fault == "duplicate_id":
        r = r.unionByName(r.limit(1))
    elif fault == "missing_review":
        r = r.drop("review")
    elif fault == "orphan":
        r = r.withColumn("app_id", F.when(F.col("recommendationid") == "r2", 99).otherwise(F.col("app_id")))
    elif fault == "empty":
        r = r.limit(0)
    elif fault == "null_language":
        r = r.withColumn("language", F.when(F.col("recommendationid") == "r1", None).otherwise(F.col("language")))
    elif fault == "score_1_5":
        r = r.withColumn("weighted_vote_score", F.lit(1.5))
    elif fault == "totals":
        m = m.withColumn("total_reviews", F.lit(2))
    elif fault == "future":
        r = r.withColumn("timestamp_created", F.current_timestamp() + F.expr("INTERVAL 2 DAYS"))
    got = checks(validate({"reviews": r, "metadata": m}))
    assert key in got and got[key]["severity"] == severity and got[key]["n_failed"] >= 1
    if fault == "orphan":
        assert got[key]["n_failed"] == 1 and got[key]["example"] == "99"


def test_the_example_is_the_column_s_own_value(spark):
    r, m = good(spark)
    key = ("metadata", "total_reviews", "totals")
    for total in (None, 2):
        found = checks(validate({"reviews": r, "metadata": m.withColumn("total_reviews", F.lit(total).cast("bigint"))}))
        assert found[key]["n_failed"] == 2 and found[key]["example"] == (total and str(total))


def test_hard_failure_writes_nothing(spark):
    r, m = good(spark)
    root = tempfile.mkdtemp(prefix="publish-")
    with pytest.raises(ContractViolation):
        promote({"reviews": r.unionByName(r), "metadata": m}, root)
    assert latest_version(spark, root) is None
    assert os.listdir(root) == []


def test_soft_failure_publishes_both_tables_together(spark):
    r, m = good(spark)
    root = tempfile.mkdtemp(prefix="publish-")
    res = promote({"reviews": r.withColumn("votes_up", F.lit(-1)), "metadata": m}, root)
    assert res.ok and res.version == latest_version(spark, root)
    assert read_published(spark, root, "reviews").count() == 3
    assert read_published(spark, root, "metadata").count() == 2
    assert ("reviews", "votes_up", "range") in checks(res.report)


def test_row_ceiling_is_soft(spark):
    from cohortlens.operators.contract import REVIEW_CONTRACT, Contract
    r, m = good(spark)
    tight = Contract(**{**REVIEW_CONTRACT.__dict__, "ceiling": ("reviews", "metadata", "app_id", 1)})
    got = checks(validate({"reviews": r, "metadata": m}, tight))
    assert got[("reviews", "*", "row_ceiling")]["severity"] == "soft"


def test_contract_on_tables(spark, sf001):
    from cohortlens.plans import jobs
    rows = jobs.validate_and_publish(spark, sf001).collect()
    assert all(r["n_failed"] > 0 for r in rows)
    assert len({(r["table"], r["column"], r["check"]) for r in rows}) == len(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_counts_match_pandas(spark, scale):
    import pandas as pd
    from cohortlens.plans import jobs
    from tests.conftest import data_dir
    folder = data_dir(scale)
    R = jobs.clean_reviews_job(spark, folder).toPandas()
    M = jobs.clean_metadata_job(spark, folder).toPandas()
    got = {(r["table"], r["column"], r["check"]): r["n_failed"]
           for r in jobs.validate_and_publish(spark, folder).collect()}
    want = {}
    for col in ("app_id", "recommendationid", "language"):
        want[("reviews", col, "not_null")] = int(R[col].isna().sum())
    want[("metadata", "app_id", "not_null")] = int(M["app_id"].isna().sum())
    ids = R["recommendationid"].dropna()
    want[("reviews", "recommendationid", "unique")] = int(ids.duplicated(keep=False).sum())
    want[("metadata", "app_id", "unique")] = int(M["app_id"].dropna().duplicated(keep=False).sum())
    want[("reviews", "app_id", "references")] = len(set(R["app_id"].dropna()) - set(M["app_id"].dropna()))
    ranges = {("reviews", "weighted_vote_score"): (0, 1), ("reviews", "playtime_forever"): (0, None),
              ("reviews", "playtime_at_review"): (0, None), ("reviews", "votes_up"): (0, None),
              ("reviews", "votes_funny"): (0, None), ("reviews", "comment_count"): (0, None),
              ("metadata", "review_score"): (0, 9), ("metadata", "metacritic_score"): (0, 100),
              ("metadata", "total_positive"): (0, None), ("metadata", "total_negative"): (0, None),
              ("metadata", "total_reviews"): (0, None), ("metadata", "price_final_usd"): (0, None)}
    for (table, col), (lo, hi) in ranges.items():
        x = (R if table == "reviews" else M)[col].dropna().astype(float)
        bad = (x < lo) | ((x > hi) if hi is not None else False)
        want[(table, col, "range")] = int(bad.sum())
    z = M[["total_positive", "total_negative", "total_reviews"]].fillna(0)
    want[("metadata", "total_reviews", "totals")] = int((z.total_positive + z.total_negative > z.total_reviews).sum())
    now = pd.Timestamp.now(tz="UTC").tz_localize(None)
    want[("reviews", "timestamp_created", "future")] = int((R["timestamp_created"].dropna() > now).sum())
    want = {k: v for k, v in want.items() if v > 0}
    got.pop(("reviews", "*", "row_ceiling"), None)
    assert got == want
