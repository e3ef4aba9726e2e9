"""Page-log unpacking, cursor chains and walk audits on built page logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortlens.operators.pages import audit_pages, cursor_chain, unpack_pages, walk_chains
from cohortlens.sources.schemas import REVIEW_PAGES

T = dt.datetime(2027, 1, 5)


def review(i):
    return {"recommendationid": f"r{i}", "voted_up": True, "timestamp_created": 1700000000 + i,
            "review": f"text {i}", "author": {"playtime_at_review": i}}


def page(app, no, req, n, cursor, success=1, total=None, reviews="list"):
    revs = None if reviews is None else [review(app * 1000 + no * 10 + k) for k in range(n)]
    summary = None if total is None else {"total_reviews": total, "total_positive": total, "total_negative": 0,
                                          "num_reviews": n, "review_score": 8, "review_score_desc": "x"}
    return (app, no, req, success, revs, cursor, summary, T)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, REVIEW_PAGES)


def test_walk_stop_reasons_at_page_size_two(spark):
    rows = [
        # 1: full, full, short -> short
        page(1, 0, "*", 2, "a", total=9), page(1, 1, "a", 2, "b"), page(1, 2, "b", 1, "c"),
        # 2: repeated cursor after two pages (the API loops)
        page(2, 0, "*", 2, "x", total=4), page(2, 1, "x", 2, "*"),
        # 3: empty first page still gives its summary
        page(3, 0, "*", 0, None, total=7, reviews=None),
        # 4: cap 3 trims mid-page
        page(4, 0, "*", 2, "p"), page(4, 1, "p", 2, "q"), page(4, 2, "q", 2, "r"),
        # 5: failed page before taking
        page(5, 0, "*", 2, "f", total=5), page(5, 1, "f", 2, "g", success=0),
        # 6: no next page
        page(6, 0, "*", 2, "zz"),
        # 7: missing cursor on a full page
        page(7, 0, "*", 2, None),
        # 8: no first request at all
        page(8, 3, "k", 2, None),
    ]
    got = {r["app_id"]: r for r in audit_pages(pages_df(spark, rows), page_size=2, cap=3).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6, 7}
    assert (got[1]["pages_taken"], got[1]["reviews_accepted"], got[1]["stop_reason"]) == (2, 3, "cap")
    assert (got[2]["pages_taken"], got[2]["stop_reason"], got[2]["first_total"]) == (2, "cap", 4)
    assert (got[3]["pages_taken"], got[3]["reviews_accepted"], got[3]["stop_reason"], got[3]["first_total"]) == \
        (1, 0, "empty", 7)
    assert (got[4]["pages_taken"], got[4]["reviews_accepted"], got[4]["stop_reason"]) == (2, 3, "cap")
    assert (got[5]["pages_taken"], got[5]["reviews_accepted"], got[5]["stop_reason"]) == (1, 2, "failed")
    assert got[6]["stop_reason"] == "end"
    assert got[7]["stop_reason"] == "no_cursor"
    uncapped = {r["app_id"]: r for r in audit_pages(pages_df(spark, rows), page_size=2, cap=100).collect()}
    assert (uncapped[1]["pages_taken"], uncapped[1]["reviews_accepted"], uncapped[1]["stop_reason"]) == (3, 5, "short")
    assert (uncapped[2]["pages_taken"], uncapped[2]["stop_reason"]) == (2, "repeated_cursor")


def test_long_chain_with_loop(spark):
    n = 37
    rows = [page(9, 0, "*", 1, "c1")] + [page(9, i, f"c{i}", 1, f"c{i + 1}") for i in range(1, n)]
    rows.append(page(9, n, f"c{n}", 1, "c5"))  # loops back
    rows.append(page(9, n + 1, "c3", 1, "zzz"))  # a later copy of c3: lowest page_no wins
    chain = cursor_chain(pages_df(spark, rows)).orderBy("step").collect()
    assert [r["step"] for r in chain] == list(range(n + 1))
    assert [r["page_no"] for r in chain] == list(range(n + 1))
    assert [r["loop_closed"] for r in chain] == [False] * n + [True]
    w = walk_chains(pages_df(spark, rows)).orderBy("step").collect()
    assert [r["reviews_before"] for r in w] == list(range(n + 1))


def test_unpack_pages_keeps_copies_and_first_summary(spark):
    rows = [page(1, 0, "*", 2, "a", total=None), page(1, 1, "a", 2, "b", total=50),
            page(1, 1, "a", 2, "b", total=50), page(1, 2, "b", 2, None, success=0, total=60),
            page(2, 0, "*", 0, None, reviews=None, total=3), page(3, 0, "*", 1, None, total=11)]
    out = unpack_pages(pages_df(spark, rows)).collect()
    assert len(out) == 2 + 2 + 2 + 1
    assert {r["summary_total_reviews"] for r in out if r["app_id"] == 1} == {None}
    assert [r["summary_total_reviews"] for r in out if r["app_id"] == 3] == [11]
    assert sorted(r["position"] for r in out if r["app_id"] == 1 and r["page_no"] == 0) == [0, 1]


def test_recent_per_group_cap(spark):
    from cohortlens.operators.pages import recent_per_group
    rows = [(1, f"r{i:02d}", dt.datetime(2020, 1, 1 + i % 5)) for i in range(12)] + [(1, "n1", None), (2, "x", None)]
    df = spark.createDataFrame(rows, "app_id bigint, recommendationid string, timestamp_created timestamp")
    out = recent_per_group(df, cap=4).orderBy("app_id", "rank").collect()
    assert [r["recommendationid"] for r in out if r["app_id"] == 1] == ["r04", "r09", "r03", "r08"]
    assert [r["rank"] for r in out if r["app_id"] == 2] == [1]
    everything = recent_per_group(df, cap=500)
    assert everything.where(F.col("app_id") == 1).count() == 13
