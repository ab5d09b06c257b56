"""Report jobs over the sf0.01 feed against independent DuckDB formulations."""

from __future__ import annotations

import pytest

from pitwall.plans import reports as r
from pitwall.sources.readers import read_feed
from tests.helpers import assert_same_bag, duck

CASES = [
    (r.positions_gained_job, r.POSITIONS_GAINED_SQL),
    (r.driver_career_summary_job, r.DRIVER_CAREER_SUMMARY_SQL),
    (r.season_points_progression_job, r.SEASON_POINTS_PROGRESSION_SQL),
    (r.circuit_winners_job, r.CIRCUIT_WINNERS_SQL),
    (r.retirement_rate_by_constructor_job, r.RETIREMENT_RATE_BY_CONSTRUCTOR_SQL),
    (r.constructor_season_summary_job, r.CONSTRUCTOR_SEASON_SUMMARY_SQL),
    (r.grid_win_rate_job, r.GRID_WIN_RATE_SQL),
    (r.rescored_standings_job, r.RESCORED_STANDINGS_SQL),
    (r.teammate_head_to_head_job, r.TEAMMATE_HEAD_TO_HEAD_SQL),
    (r.counts_per_race_job, r.COUNTS_PER_RACE_SQL),
    (r.lap_time_summary_job, r.LAP_TIME_SUMMARY_SQL),
    (r.pit_stop_summary_job, r.PIT_STOP_SUMMARY_SQL),
    (r.fastest_lap_per_race_job, r.FASTEST_LAP_PER_RACE_SQL),
    (r.circuit_lap_record_job, r.CIRCUIT_LAP_RECORD_SQL),
    (r.driver_lap_consistency_job, r.DRIVER_LAP_CONSISTENCY_SQL),
    (r.lap_position_changes_job, r.LAP_POSITION_CHANGES_SQL),
    (r.qualifying_best_times_job, r.QUALIFYING_BEST_TIMES_SQL),
    (r.duplicate_keys_job, r.DUPLICATE_KEYS_SQL),
    (r.late_corrections_report_job, r.LATE_CORRECTIONS_REPORT_SQL),
    (r.late_lap_arrivals_job, r.LATE_LAP_ARRIVALS_SQL),
    (r.orphan_facts_job, r.ORPHAN_FACTS_SQL),
    (r.results_quality_report_job, r.RESULTS_QUALITY_REPORT_SQL),
    (r.drop_change_summary_job, r.DROP_CHANGE_SUMMARY_SQL),
    (r.filter_recent_job, r.FILTER_RECENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, feed, job, sql):
    assert_same_bag(job(spark, feed), duck(feed, sql))


@pytest.mark.parametrize("job,sql", CASES[:12], ids=[c[0].__name__ for c in CASES[:12]])
def test_report_on_odd_rows(spark, odd_feed, job, sql):
    assert_same_bag(job(spark, odd_feed), duck(odd_feed, sql))


@pytest.mark.parametrize("report", [r.lap_time_summary, r.lap_position_changes])
def test_laps_are_shuffled_once(spark, small_feed, report):
    """Laps of a driver in a race come together without what the report does not need."""
    plan = report(read_feed(spark, small_feed, "lap_times"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "time#" not in plan


def test_seasonal_lap_spread_moves_only_what_it_needs(spark, small_feed):
    plan = r.driver_lap_consistency_job(spark, small_feed)._jdf.queryExecution().executedPlan().toString()
    assert "time#" not in plan and "position#" not in plan
