"""The landed API page log: unpacking, cursor chains and walk audits.

Each game's pages form a linked list: a page's ``cursor`` is the
``request_cursor`` of the next page.  ``walk_chains`` follows every game's
list from its first request ('*') with pointer doubling: after round k each
page knows its 2^k-th successor and the number of reviews on the way, and
the set of pages reached from the start doubles.  A chain of length L needs
about log2(L) rounds of equi-joins, whatever the skew between games, and
no game's page log is ever gathered into one task.  Each round's tables
are checkpointed so the plan stays small.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.operators.matching import first_page_summary
from cohortlens.session import run_folder
from cohortlens.sources.io import read_table, write_table

PAGE_SIZE = 80
REVIEW_CAP = 10_000
FIRST_REQUEST = "*"


def unpack_pages(pages: DataFrame) -> DataFrame:
    """One row per review object on successful pages (copies kept), with the
    game's first-page total.  The summary, one short row per game, is written
    first, so that its size is known and the pages need not move to meet it."""
    ok = pages.where(F.col("success") == 1)
    summary = first_page_summary(pages).select(
        "app_id", F.col("summary")["total_reviews"].alias("summary_total_reviews"))
    path = run_folder(pages.sparkSession, "page-summaries")
    write_table(summary, path)
    summary = read_table(pages.sparkSession, path, summary.schema)
    j = ok.select("app_id", "page_no", "reviews").join(summary, "app_id", "left")
    exploded = j.select("app_id", "page_no", "summary_total_reviews",
                        F.posexplode("reviews").alias("position", "r"))
    r = F.col("r")
    return exploded.select(
        "app_id", "page_no", F.col("position").cast("int").alias("position"),
        r["recommendationid"].alias("recommendationid"), r["voted_up"].alias("voted_up"),
        r["timestamp_created"].alias("timestamp_created"), r["review"].alias("review"),
        r["author"]["playtime_at_review"].alias("playtime_at_review"),
        "summary_total_reviews")


def _nodes(pages: DataFrame) -> DataFrame:
    """One node per (game, request cursor): its lowest-numbered page."""
    n_reviews = F.coalesce(F.size(F.col("reviews")), F.lit(0))
    n_reviews = F.when(F.col("reviews").isNull(), F.lit(0)).otherwise(n_reviews)
    first = F.min(F.struct(
        F.col("page_no"), F.col("success"), n_reviews.cast("int").alias("n_reviews"),
        F.col("cursor"), F.col("query_summary")["total_reviews"].alias("summary_total_reviews")))
    return pages.where(F.col("request_cursor").isNotNull()).groupBy("app_id", "request_cursor") \
        .agg(first.alias("p")).select("app_id", "request_cursor", "p.*")


def walk_chains(pages: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """Pages reached from each game's first request, in walk order, or from the
    request that ``starts`` (app_id, start_cursor; one row per game) names.

    One row per page on the walk: app_id, step (0-based), request_cursor,
    page_no, success, n_reviews, cursor, summary_total_reviews,
    reviews_before (reviews on earlier steps) and loop_closed (on the last
    step, true when its cursor leads back to a page already walked).
    The walk ends at a NULL cursor, a cursor with no page, or a repeat.
    """
    spark = pages.sparkSession
    from cohortlens.session import work_root
    work_root(spark)  # reliable checkpoints need the shared folder
    nodes = _nodes(pages).checkpoint()
    longest = nodes.groupBy("app_id").count().agg(F.max("count")).first()[0] or 0
    rounds = max(1, math.ceil(math.log2(longest + 1)))

    succ = nodes.alias("u").join(
        nodes.select("app_id", F.col("request_cursor").alias("_next")).alias("v"),
        (F.col("u.app_id") == F.col("v.app_id")) & (F.col("u.cursor") == F.col("v._next")), "left")
    # jump: 2^k-th successor of each node and reviews on the 2^k nodes from it
    jump = succ.select(F.col("u.app_id").alias("app_id"), F.col("u.request_cursor").alias("rc"),
                       F.col("v._next").alias("to"),
                       F.col("u.n_reviews").cast("bigint").alias("sum")).checkpoint()
    if starts is None:
        first = nodes.where(F.col("request_cursor") == FIRST_REQUEST)
    else:
        first = nodes.join(starts.select("app_id", F.col("start_cursor").alias("request_cursor")),
                           ["app_id", "request_cursor"])
    reached = (first
               .select("app_id", F.col("request_cursor").alias("rc"),
                       F.lit(0).cast("bigint").alias("d"), F.lit(0).cast("bigint").alias("before")))
    for k in range(rounds):
        step = 1 << k
        moved = reached.join(jump, ["app_id", "rc"]).where(F.col("to").isNotNull()).select(
            "app_id", F.col("to").alias("rc"), (F.col("d") + step).alias("d"),
            (F.col("before") + F.col("sum")).alias("before"))
        # keep each page's first visit only: later visits are inside a loop
        reached = (reached.unionByName(moved).groupBy("app_id", "rc")
                   .agg(F.min(F.struct("d", "before")).alias("f"))
                   .select("app_id", "rc", "f.d", "f.before")).checkpoint()
        if k + 1 < rounds:
            a, b = jump.alias("a"), jump.alias("b")
            jump = a.join(b, (F.col("a.app_id") == F.col("b.app_id")) & (F.col("a.to") == F.col("b.rc")),
                          "left").select(
                F.col("a.app_id").alias("app_id"), F.col("a.rc").alias("rc"),
                F.col("b.to").alias("to"),
                (F.col("a.sum") + F.coalesce(F.col("b.sum"), F.lit(0))).alias("sum")).checkpoint()

    walked = reached.join(nodes.withColumnRenamed("request_cursor", "rc"), ["app_id", "rc"])
    # last step per game as an aggregate joined back (no per-game window)
    last = reached.groupBy("app_id").agg(F.max("d").alias("_last"))
    has_next = succ.select(F.col("u.app_id").alias("app_id"), F.col("u.request_cursor").alias("rc"),
                           F.col("v._next").isNotNull().alias("_has_next"))
    out = walked.join(has_next, ["app_id", "rc"]).join(last, "app_id")
    return out.select(
        "app_id", F.col("d").cast("int").alias("step"), F.col("rc").alias("request_cursor"),
        "page_no", "success", "n_reviews", "cursor", "summary_total_reviews",
        F.col("before").alias("reviews_before"),
        ((F.col("d") == F.col("_last")) & F.col("_has_next")).alias("loop_closed"))


def cursor_chain(pages: DataFrame) -> DataFrame:
    return walk_chains(pages).select("app_id", "step", "page_no", "request_cursor",
                                     "n_reviews", "loop_closed")


def walk_ends(walk: DataFrame, page_size: int = PAGE_SIZE, cap: int = REVIEW_CAP) -> DataFrame:
    """Where a cursor walk that takes at most ``cap`` reviews ends in each game of
    ``walk`` (from :func:`walk_chains`): pages_taken, reviews_accepted,
    stop_reason and first_total.

    Before taking a page the walk stops on a failed page; after taking it,
    on an empty page, a short page, a missing cursor or a reached cap;
    at the end of the chain on a repeated cursor or on no next page.
    """
    n, before = F.col("n_reviews"), F.col("reviews_before")
    after_reason = (F.when(n == 0, F.lit("empty"))
                    .when(n < page_size, F.lit("short"))
                    .when(F.col("cursor").isNull(), F.lit("no_cursor"))
                    .when(before + n >= cap, F.lit("cap"))
                    .when(F.col("loop_closed"), F.lit("repeated_cursor")))
    stop = (F.when(F.col("success") != 1, F.struct(F.col("step"), F.lit("failed").alias("reason"),
                                                   F.col("step").alias("taken"), before.alias("acc")))
            .when(after_reason.isNotNull(),
                  F.struct(F.col("step"), after_reason.alias("reason"), (F.col("step") + 1).alias("taken"),
                           (before + n).alias("acc"))))
    per = walk.groupBy("app_id").agg(
        F.min(stop).alias("s"),
        F.max(F.struct("step", (before + n).alias("acc"))).alias("last"),
        F.min_by(F.when(F.col("success") == 1, F.col("summary_total_reviews")), F.col("step")).alias("first_total"),
    )
    stopped = F.col("s").isNotNull()
    taken = F.when(stopped, F.col("s.taken")).otherwise(F.col("last.step") + 1)
    acc = F.when(stopped, F.col("s.acc")).otherwise(F.col("last.acc"))
    return per.select(
        "app_id", taken.cast("bigint").alias("pages_taken"),
        F.least(acc, F.lit(cap)).cast("bigint").alias("reviews_accepted"),
        F.when(stopped, F.col("s.reason")).otherwise(F.lit("end")).alias("stop_reason"),
        "first_total")


def audit_pages(pages: DataFrame, page_size: int = PAGE_SIZE, cap: int = REVIEW_CAP) -> DataFrame:
    """:func:`walk_ends` of every game with a first request."""
    return walk_ends(walk_chains(pages), page_size, cap)


def recent_per_group(df: DataFrame, group: str = "app_id", ts: str = "timestamp_created",
                     tie: str = "recommendationid", cap: int = 500) -> DataFrame:
    """Newest ``cap`` rows per group (NULL times last, ties by ``tie``) with
    rank 1 = newest.  The rank filter is pushed below the shuffle as a
    per-partition group limit, so a dominant group sends at most ``cap`` rows
    per input partition."""
    w = Window.partitionBy(group).orderBy(F.col(ts).desc_nulls_last(), F.col(tie).asc_nulls_last())
    ranked = df.select(group, tie, ts, F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= cap)
