"""Approximate reports within their stated error, and the row preview."""

from __future__ import annotations

import math

import numpy as np

from pitwall.plans import reports
from pitwall.sources.readers import read_feed
from tests.helpers import duck, rows_of_spark


def test_approx_distinct_within_five_percent(spark, feed):
    got = {r["race_year"]: r["approx_drivers"] for r in reports.approx_distinct_drivers_per_season_job(spark, feed).collect()}
    exact = duck(feed, reports.EXACT_DISTINCT_DRIVERS_SQL)
    assert set(got) == set(exact["race_year"])
    for year, n in zip(exact["race_year"], exact["drivers"]):
        assert abs(got[year] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(spark, feed):
    got = {r["circuit_id"]: r for r in reports.approx_lap_time_quantiles_job(spark, feed).collect()}
    laps = duck(feed, reports.TIMED_LAPS_BY_CIRCUIT_SQL)
    for cid, grp in laps.groupby("circuit_id"):
        values = np.sort(grp["milliseconds"].to_numpy())
        n = len(values)
        row = got[cid]
        assert row["laps"] == n
        for q, col in ((0.5, "p50_ms"), (0.9, "p90_ms")):
            target = math.ceil(q * n)
            lo = np.searchsorted(values, row[col], side="left") + 1
            hi = np.searchsorted(values, row[col], side="right")
            assert lo <= hi, "estimate is not a value of the column"
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_preview_rows_are_input_rows(spark, feed):
    got = rows_of_spark(reports.preview_rows_job(spark, feed))
    assert len(got) == 10
    src = read_feed(spark, feed, "lap_times")
    for row in got:
        cond = None
        for c, v in zip(src.columns, row):
            e = src[c].isNull() if v is None else (src[c] == v)
            cond = e if cond is None else cond & e
        assert src.where(cond).count() >= got.count(row)
