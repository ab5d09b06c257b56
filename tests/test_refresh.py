"""Weekly refresh and backfill: chunking, resumption and the incremental-equals-full law."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from pitwall.context import validate_file_date
from pitwall.operators.upsert import apply_drops
from pitwall.plans import gold, refresh
from pitwall.plans.replay import Replay
from pitwall.sources.readers import read_feed
from tests.helpers import rows_of_spark

CLOCK = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def _state(wh):
    out = {}
    for key in [*refresh.SILVER_TABLES, *refresh.GOLD_TABLES]:
        df = wh.read(key)
        out[key] = rows_of_spark(df.select(sorted(df.columns)))
    return out


def test_rejects_bad_file_date(spark, small_feed, tmp_path):
    for bad in ("2021-3-21", "21-03-2021", "", "2021-02-30", "2021-03-21' OR 1=1"):
        with pytest.raises(ValueError):
            refresh.weekly_refresh(spark, small_feed, str(tmp_path / "wh"), bad)
    assert not (tmp_path / "wh").exists()
    assert validate_file_date("2021-03-21") == "2021-03-21"


def test_chunked_resume_equals_single_pass(spark, small_feed, tmp_path):
    one = refresh.backfill_drops(spark, small_feed, str(tmp_path / "one"), chunk_size=1000, clock=CLOCK)
    root = str(tmp_path / "resumed")
    refresh.backfill_drops(spark, small_feed, root, chunk_size=1, clock=CLOCK, stop_after_chunks=3)
    part = refresh.Warehouse(spark, root)
    assert len(rows_of_spark(refresh.progress(part))) == 3
    resumed = refresh.backfill_drops(spark, small_feed, root, chunk_size=5, clock=CLOCK)
    assert _state(one) == _state(resumed)
    assert rows_of_spark(refresh.progress(one).orderBy("file_date")) == rows_of_spark(
        refresh.progress(resumed).orderBy("file_date")
    )
    # the stored tables equal the set-based builds of the same feed
    r = Replay(spark, small_feed, data_source="", clock=CLOCK)
    silver = r.fact("results")
    assert rows_of_spark(one.read("results").select(sorted(silver.columns))) == rows_of_spark(
        silver.select(sorted(silver.columns))
    )
    rr = r.race_results()
    assert rows_of_spark(one.read("race_results").select(sorted(rr.columns))) == rows_of_spark(
        rr.select(sorted(rr.columns))
    )
    ds = gold.driver_standings(rr)
    assert rows_of_spark(one.read("driver_standings").select(sorted(ds.columns))) == rows_of_spark(
        ds.select(sorted(ds.columns))
    )


def test_missed_drop_is_applied_after_later_ones(spark, small_feed, tmp_path):
    root, drops = str(tmp_path / "wh"), refresh.feed_drops(spark, small_feed)
    refresh.refresh_drops(refresh.Warehouse(spark, root), small_feed, drops[1:], clock=CLOCK)
    late = refresh.weekly_refresh(spark, small_feed, root, drops[0], clock=CLOCK)
    once = refresh.backfill_drops(spark, small_feed, str(tmp_path / "once"), chunk_size=1000, clock=CLOCK)
    # Which merge created a scored row differs, as the runs did; everything else is as in date order.
    plain = lambda wh, key: rows_of_spark(wh.read(key).drop("created_date", "updated_date"))
    for key in [*refresh.SILVER_TABLES, *refresh.GOLD_TABLES]:
        assert plain(late, key) == plain(once, key), key
    before = _state(late)
    assert _state(refresh.weekly_refresh(spark, small_feed, root, drops[0], clock=CLOCK)) == before


def test_loading_one_race_writes_only_its_rows(spark, small_feed, tmp_path):
    wh, drops = refresh.Warehouse(spark, str(tmp_path / "wh")), refresh.feed_drops(spark, small_feed, ["lap_times"])
    for part in (drops[:-1], drops[-1:]):
        refresh.refresh_drops(wh, small_feed, part, tables=["lap_times"])
    last = max(wh.numbers("lap_times"))
    written = spark.read.parquet(f"{wh.root}/processed/lap_times/load={last}")
    late = read_feed(spark, small_feed, "lap_times").where(f"file_date = '{drops[-1]}'")
    races = {r.raceId for r in late.select("raceId").distinct().collect()}
    assert {r.race_id for r in written.select("race_id").distinct().collect()} == races
    assert written.count() == wh.read("lap_times").where(F.col("race_id").isin(*races)).count()


def test_any_order_of_drops_gives_the_same_table(spark):
    """Three drops in which keys repeat, go missing and come back, applied one by one in every order."""
    schema = "k INT, v STRING, file_date STRING"
    drops = {
        "d1": [(1, "a", "d1"), (1, "b", "d1"), (2, "c", "d1"), (None, "n", "d1"), (5, "s", "d1")],
        "d2": [(1, "e", "d2"), (3, "f", "d2"), (3, "g", "d2"), (None, "n", "d2"), (5, "s", "d2"), (5, "s", "d2")],
        "d3": [(2, "h", "d3"), (3, "i", "d3"), (4, "j", "d3"), (4, "j", "d3")],
    }
    states = set()
    for order in itertools.permutations(drops):
        stored = None
        for drop in order:
            state = apply_drops(stored, spark.createDataFrame(drops[drop], schema), ["k"], "file_date", "equal")
            stored = spark.createDataFrame(state.collect(), state.schema)
        states.add(tuple(rows_of_spark(stored)))
    # Key 1 came twice at first, and with differing values: that is an error only once an older drop has it.
    assert states == {tuple(sorted([
        (1, "e", "d2", "d1"), (1, "e", "d2", "d1"), (2, "h", "d3", "d1"), (3, "i", "d3", "d2"), (3, "i", "d3", "d2"),
        (4, "j", "d3", "d3"), (4, "j", "d3", "d3"), (5, "s", "d2", "d1"), (None, "n", "d1", "d1"), (None, "n", "d2", "d2"),
    ], key=repr))}
