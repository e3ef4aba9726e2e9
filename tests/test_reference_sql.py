"""Every job that has reference SQL returns the same rows as the SQL."""

from __future__ import annotations

import pytest

from cohortlens.plans import collection, games, jobs, statistics
from cohortlens.plans.sql import reference_sql
from tests.conftest import data_dir, duck, same_rows

MODULES = [statistics, collection, games, jobs]
# Jobs that need a landing stream are checked elsewhere.
STREAMED = {"incremental_review_ingest", "streaming_daily_game_rate"}


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(set(reference_sql()) - STREAMED))
def test_job_matches_reference_sql(spark, scale, name):
    folder = data_dir(scale)
    df = job(name)(spark, folder)
    expected = duck(folder).execute(reference_sql()[name])
    sql_cols = [d[0] for d in expected.description]
    assert sql_cols == df.columns
    ok, why = same_rows(df.collect(), expected.fetchall(), df.columns)
    assert ok, why
