"""Driver and car pace against a dense least-squares solution."""

from __future__ import annotations

import numpy as np
import pytest

from pitwall.plans import pace
from pitwall.plans.replay import Replay
from pitwall.sources.readers import read_feed

SCHEMA = "race_id BIGINT, driver_id BIGINT, typical_ms DOUBLE, constructor_id BIGINT, race_year INT"


def solved(rows):
    """Contributions by the normal equations, with a penalty on drivers and cars only."""
    names = sorted({("race", r.race_id) for r in rows}) + sorted({("driver", r.driver_id) for r in rows})
    names += sorted({("car", r.race_year, r.constructor_id) for r in rows})
    at = {name: i for i, name in enumerate(names)}
    x = np.zeros((len(rows), len(names)))
    for i, r in enumerate(rows):
        for name in (("race", r.race_id), ("driver", r.driver_id), ("car", r.race_year, r.constructor_id)):
            x[i, at[name]] = 1
    y = np.array([r.typical_ms for r in rows])
    penalty = np.diag([float(name[0] != "race") for name in names])
    shares = np.linalg.solve(x.T @ x + penalty, x.T @ y)
    return {name: shares[i] + y.mean() for name, i in at.items() if name[0] != "race"}


def check(laps):
    rows, want = laps.collect(), None
    want = solved(rows)
    got = {
        ("driver", r.driver_id) if r.kind == "driver" else ("car", r.race_year, r.constructor_id): r
        for r in pace.driver_and_car_pace(laps).collect()
    }
    assert set(got) == set(want)
    for name, value in want.items():
        assert got[name].pace_ms == pytest.approx(value, rel=1e-5), name
    assert sum(r.observations for r in got.values()) == 2 * len(rows)


def test_pace_of_the_feed(spark, small_feed):
    r = Replay(spark, small_feed)
    check(pace.typical_laps(read_feed(spark, small_feed, "lap_times"), r.fact("results"), r.races_raw_order()).cache())


def test_small_and_unlinked_seasons(spark):
    one_race = [(1, 1, 90000.0, 7, 2020), (1, 2, 91000.0, 7, 2020), (1, 3, 95000.0, 8, 2020)]
    check(spark.createDataFrame(one_race, SCHEMA))
    check(spark.createDataFrame(one_race + [(2, 4, 70000.0, 7, 2021), (2, 5, 70500.0, 9, 2021)], SCHEMA))
    check(spark.createDataFrame(one_race[:1], SCHEMA))
    check(spark.createDataFrame([(1, d, 90000.0, 7, 2020) for d in (1, 2)], SCHEMA))
    assert pace.driver_and_car_pace(spark.createDataFrame([], SCHEMA)).count() == 0


def test_typical_lap_is_the_lower_middle_one(spark):
    laps = spark.createDataFrame(
        [(1, 1, lap, 1, "", ms, "d1") for lap, ms in ((1, 10), (2, 40), (3, 20), (4, 30), (5, 50), (6, None))]
        + [(1, 1, 5, 1, "", 60, "d2"), (1, 2, 2, 1, "", 70, "d1")],
        "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds BIGINT, file_date STRING",
    )
    results = spark.createDataFrame(
        [(1, 1, 9, "d1"), (1, 1, 6, "d2"), (1, 1, 5, "d2")], "race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, file_date STRING"
    )
    races = spark.createDataFrame([(1, 2020)], "race_id BIGINT, race_year INT")
    (row,) = pace.typical_laps(laps, results, races).collect()
    assert (row.driver_id, row.typical_ms, row.constructor_id, row.race_year) == (1, 30.0, 5, 2020)


def test_few_passes_over_the_laps(spark):
    """Made-up seasons in which drivers and cars change slowly, so that far ends hang together loosely."""
    rows = [
        (race, race // 4 + k, 80000.0 + 10000 * (race % 7) + 300 * k * k + 100 * (race // 4 + k), (race + k) // 2 % 9, 1950 + race // 10)
        for race in range(400) for k in range(6)
    ]
    laps, scheduler = spark.createDataFrame(rows, SCHEMA).cache(), spark.sparkContext._jsc.sc().dagScheduler()
    laps.count()
    before = scheduler.numTotalJobs()
    pace.driver_and_car_pace(laps)
    assert scheduler.numTotalJobs() - before < 80
    check(laps)
