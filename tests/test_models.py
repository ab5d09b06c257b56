"""Elo against a plain-Python recurrence, the podium model's quality and the anomaly flags."""

from __future__ import annotations

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from pitwall.plans import jobs, models
from pitwall.plans.replay import Replay
from tests.helpers import assert_same_bag, duck


def _elo_brute_force(entries):
    """Straightforward Elo over races ordered by (date, round, race_id)."""
    races = {}
    for race_id, date, rnd, driver, pos in entries:
        races.setdefault((date, rnd, race_id), []).append((driver, pos))
    rating, count = {}, {}
    for key in sorted(races):
        field = races[key]
        for d, _ in field:
            rating.setdefault(d, 1500.0)
            count.setdefault(d, 0)
        n = len(field)
        if n < 2:
            continue
        before = {d: rating[d] for d, _ in field}
        for a, pa in field:
            total = 0.0
            for b, pb in field:
                if a == b:
                    continue
                s = 1.0 if pa < pb else 0.5 if pa == pb else 0.0
                e = 1.0 / (1.0 + 10 ** ((before[b] - before[a]) / 400.0))
                total += s - e
            rating[a] = before[a] + 32.0 / (n - 1) * total
            count[a] += 1
    return rating, count


@pytest.mark.parametrize("chunk_rows", [10_000_000, 40])
def test_elo_matches_brute_force(spark, small_feed, tmp_path, chunk_rows):
    r = Replay(spark, small_feed)
    entries = models.race_entries(r.fact("results"), r.races_raw_order())
    got = models.elo_ratings(spark, entries, str(tmp_path / f"elo{chunk_rows}"), rows_per_chunk=chunk_rows)
    rows = entries.select("race_id", "date", "round", "driver_id", "pos").collect()
    rating, count = _elo_brute_force([tuple(x) for x in rows])
    out = {x["driver_id"]: (x["rating"], x["races"]) for x in got.collect()}
    assert set(out) == set(rating)
    for d, (rt, n) in out.items():
        assert math.isclose(rt, rating[d], rel_tol=0, abs_tol=1e-6)
        assert n == count[d]


def test_elo_update_is_zero_sum():
    import numpy as np

    delta = models.elo_update(np.array([1.0, 2.0, 2.0, 4.0]), np.array([1500.0, 1600.0, 1450.0, 1550.0]))
    assert abs(delta.sum()) < 1e-9


def _auc(labels, scores):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = 0.0
    neg_sorted = sorted(neg)
    import bisect

    for s in pos:
        lo = bisect.bisect_left(neg_sorted, s)
        hi = bisect.bisect_right(neg_sorted, s)
        wins += lo + 0.5 * (hi - lo)
    return wins / (len(pos) * len(neg))


def test_podium_model_quality(spark, feed):
    got = models.podium_probability_model_job(spark, feed)
    silver = duck(feed, jobs.SILVER_RESULTS_SQL)
    races = duck(feed, "SELECT raceId AS race_id, year FROM races")
    truth = silver.merge(races, on="race_id")
    truth = truth[truth["year"] >= 2021]
    pdf = got.toPandas()
    assert len(pdf) == len(truth)
    assert pdf["podium_probability"].between(0, 1).all()
    lab = truth.assign(podium=truth["position"].between(1, 3).fillna(False).astype(int))
    merged = pdf.merge(lab[["result_id", "race_id", "driver_id", "podium"]].drop_duplicates(),
                       on=["result_id", "race_id", "driver_id"])
    assert _auc(list(merged["podium"]), list(merged["podium_probability"])) >= 0.70
    assert abs(merged["podium_probability"].mean() - merged["podium"].mean()) <= 0.03


def test_pit_stop_anomalies_flag_outliers(spark):
    # made-up stops for the test: one circuit-season of ordinary stops plus two extreme ones
    stops = [(1, d, 1, 20, 23000 + (d * 37) % 900) for d in range(1, 40)] + [(1, 99, 1, 20, 95000),
                                                                            (1, 98, 2, 30, 2000)]
    df = spark.createDataFrame(stops, "race_id BIGINT, driver_id BIGINT, stop STRING, lap INT, milliseconds INT")
    races = spark.createDataFrame([(1, 7, 2024)], "race_id BIGINT, circuit_id BIGINT, race_year INT")
    out = models.pit_stop_anomalies(df, races)
    flagged = sorted(r["driver_id"] for r in out.where("is_anomaly").collect())
    assert flagged == [98, 99]
    assert out.count() == len(stops)


def test_replay_latest_drop_diff(spark, feed):
    got = jobs.replay_latest_drop_diff(spark, feed)
    assert_same_bag(got, duck(feed, jobs.REPLAY_LATEST_DROP_DIFF_SQL))
    assert duckdb and F
