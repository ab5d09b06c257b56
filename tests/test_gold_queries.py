"""Gold jobs over the sf0.01 feed against independent DuckDB formulations."""

from __future__ import annotations

import pytest

from pitwall.plans import jobs
from tests.helpers import assert_same_bag, duck

CASES = [
    (jobs.driver_standings, jobs.DRIVER_STANDINGS_SQL, ()),
    (jobs.constructor_standings, jobs.CONSTRUCTOR_STANDINGS_SQL, ()),
    (jobs.drop_season_counts, jobs.DROP_SEASON_COUNTS_SQL, ()),
    (jobs.reconcile_counts, jobs.RECONCILE_COUNTS_SQL, ()),
    (jobs.ingest_results, jobs.SILVER_RESULTS_SQL, ("data_source", "ingestion_date")),
]


@pytest.mark.parametrize("job,sql,skip", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, feed, job, sql, skip):
    assert_same_bag(job(spark, feed), duck(feed, sql), skip)


def test_race_results_matches_reference_sql(spark, feed):
    sql = jobs.RACE_RESULTS_SQL_BODY + " SELECT * FROM gold"
    assert_same_bag(jobs.race_results(spark, feed), duck(feed, sql), ("race_date", "created_date"))
