"""Silver loads, audited scoring and the rebuild against DuckDB formulations (run instants left out)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitwall.plans import jobs
from tests.helpers import assert_same_bag, duck

CASES = [
    (jobs.ingest_circuits, jobs.SILVER_CIRCUITS_SQL),
    (jobs.ingest_races, jobs.SILVER_RACES_SQL),
    (jobs.ingest_constructors, jobs.SILVER_CONSTRUCTORS_SQL),
    (jobs.ingest_drivers, jobs.SILVER_DRIVERS_SQL),
    (jobs.ingest_pit_stops, jobs.SILVER_PIT_STOPS_SQL),
    (jobs.ingest_lap_times, jobs.SILVER_LAP_TIMES_SQL),
    (jobs.ingest_qualifying, jobs.SILVER_QUALIFYING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_silver_load_matches_sql(spark, feed, job, sql):
    df = job(spark, feed)
    assert df.schema["ingestion_date"].dataType.typeName() == "timestamp"
    assert df.select("ingestion_date").distinct().count() == 1
    assert_same_bag(df, duck(feed, sql), ("ingestion_date",))


def test_calculated_race_results(spark, feed):
    df = jobs.calculated_race_results(spark, feed)
    got = df.withColumn("was_updated", F.col("updated_date").isNotNull()).drop("created_date", "updated_date")
    assert_same_bag(got, duck(feed, jobs.CALCULATED_RACE_RESULTS_SQL))
    assert df.where(F.col("created_date").isNull()).count() == 0


def test_rebuild_presentation(spark, feed):
    assert_same_bag(jobs.rebuild_presentation(spark, feed), duck(feed, jobs.REBUILD_PRESENTATION_SQL),
                    ("race_date", "created_date"))


def test_race_dates_are_utc_start_times(spark, feed):
    rr = jobs.race_results(spark, feed)
    races = duck(feed, jobs.SILVER_RACES_SQL)[["race_id", "race_time_stamp"]]
    got = {r["race_id"]: r["race_date"] for r in rr.select("race_id", "race_date").distinct().collect()}
    for rid, ts in zip(races["race_id"], races["race_time_stamp"]):
        if rid in got:
            want = None if ts is None or str(ts) == "NaT" else ts.to_pydatetime()
            assert got[rid] == want


def test_qualifying_resent_twice_keeps_one_row(spark, odd_feed):
    df = jobs.ingest_qualifying(spark, odd_feed)
    assert_same_bag(df, duck(odd_feed, jobs.SILVER_QUALIFYING_SQL), ("ingestion_date",))
