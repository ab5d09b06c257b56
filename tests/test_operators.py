"""Merge, update and delete rules on small tables built by the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitwall.operators import dedupe
from pitwall.operators.upsert import (
    apply_drops, delete_where, insert_missing, replay_upserts, update_where, upsert_audited,
)
from pitwall.plans import gold

SCHEMA = "k INT, v STRING, file_date STRING"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def apply_one_by_one(spark, batches):
    state = None
    for b in batches:
        state = replay_upserts(state, spark.createDataFrame(b, SCHEMA), ["k"])
        state = spark.createDataFrame(state.collect(), SCHEMA)
    return state


def test_replay_equals_sequential_merges(spark):
    batches = [
        [(1, "a", "d1"), (2, "b", "d1"), (None, "n1", "d1"), (3, "c", "d1"), (3, "c2", "d1")],
        [(1, "a2", "d2"), (None, "n2", "d2"), (4, "e", "d2")],
        [(3, "c3", "d3"), (1, "a3", "d3"), (None, "n1", "d3")],
    ]
    seq = apply_one_by_one(spark, batches)
    allrows = spark.createDataFrame([r for b in batches for r in b], SCHEMA)
    replayed = replay_upserts(None, allrows, ["k"], "file_date")
    assert rows(seq) == rows(replayed)
    # key 3 was inserted twice in its first batch, so both copies take the later value
    assert [r for r in rows(replayed) if r[0] == 3] == [(3, "c3", "d3"), (3, "c3", "d3")]
    # NULL keys never match: every delivery is kept
    assert len([r for r in rows(replayed) if r[0] is None]) == 3


def test_two_source_rows_for_one_stored_row_fail(spark):
    stored = spark.createDataFrame([(1, "a", "d1")], SCHEMA)
    source = spark.createDataFrame([(1, "x", "d2"), (1, "y", "d2")], SCHEMA)
    with pytest.raises(Exception, match="several source rows"):
        replay_upserts(stored, source, ["k"]).collect()


def test_audited_merge_keeps_created_and_sets_updated(spark):
    schema = "k INT, v STRING, created_date TIMESTAMP, updated_date TIMESTAMP"
    t0 = dt.datetime(2021, 3, 21, tzinfo=dt.timezone.utc)
    target = spark.createDataFrame([(1, "old", t0.replace(tzinfo=None), None)], schema)
    source = spark.createDataFrame([(1, "new", None, None), (2, "ins", None, None)], schema)
    t1 = dt.datetime(2021, 3, 22, tzinfo=dt.timezone.utc)
    out = {r["k"]: r for r in upsert_audited(target, source, ["k"], ["v"], t1).collect()}
    assert out[1]["v"] == "new" and out[1]["created_date"] == dt.datetime(2021, 3, 21)
    assert out[1]["updated_date"] == dt.datetime(2021, 3, 22)
    assert out[2]["created_date"] == dt.datetime(2021, 3, 22) and out[2]["updated_date"] is None


def test_update_and_delete_with_nulls(spark):
    df = spark.createDataFrame([(1, 25.0), (10, 1.0), (11, 0.0), (None, 0.0), (None, None)], "position INT, points DOUBLE")
    top = F.col("position") <= 10
    step1 = update_where(df, top, {"points": 11 - F.col("position")})
    assert rows(step1) == rows(spark.createDataFrame([(1, 10.0), (10, 1.0), (11, 0.0), (None, 0.0), (None, None)],
                                                     df.schema))
    step2 = update_where(step1, top, {"points": 21 - F.col("position")})
    step3 = delete_where(step2, F.col("position") > 10)
    step4 = delete_where(step3, F.col("points") == 0)
    assert rows(step4) == sorted([(1, 20.0), (10, 11.0), (None, None)], key=repr)


def test_insert_missing_keeps_target(spark):
    target = spark.createDataFrame([(1, "a", "d1"), (2, "b", "d1")], SCHEMA)
    source = spark.createDataFrame([(2, "b2", "d2"), (3, "c", "d2"), (3, "c", "d2"), (None, "n", "d2")], SCHEMA)
    out = rows(insert_missing(target, source, ["k"]))
    assert out == sorted([(1, "a", "d1"), (2, "b", "d1"), (3, "c", "d2"), (3, "c", "d2"), (None, "n", "d2")], key=repr)


def test_season_standings_rank_points_then_wins(spark):
    rr = spark.createDataFrame(
        [(2020, "A", "x", "T", 25.0, 1, "d1"), (2020, "B", "y", "T", 18.0, 2, "d1"),
         (2021, "A", "x", "T", 18.0, 2, "d1"), (2021, "B", "y", "T", 25.0, 1, "d2"),
         (2021, "C", None, "U", None, None, "d2"), (2021, "A", "x", "T", 25.0, 1, "d2")],
        "race_year INT, driver_name STRING, driver_nationality STRING, team STRING, points DOUBLE, position INT, "
        "file_date STRING",
    )
    touched = gold.driver_standings(rr.where(F.col("race_year") == 2021))
    assert rows(touched) == rows(gold.driver_standings(rr).where(F.col("race_year") == 2021))
    ranks = {r["driver_name"]: (r["total_points"], r["wins"], r["rank"]) for r in touched.collect()}
    assert ranks == {"A": (43.0, 1, 1), "B": (25.0, 1, 2), "C": (None, 0, 3)}


def test_repeated_matches_collapse_when_asked(spark):
    stored = spark.createDataFrame([(1, "a", "d1")], SCHEMA)
    source = spark.createDataFrame([(1, "b", "d2"), (1, "b", "d2"), (2, "c", "d2"), (2, "c", "d2")], SCHEMA)
    out = rows(replay_upserts(stored, source, ["k"], "file_date", duplicate_matches="equal"))
    # a stored key re-sent twice in one drop keeps one row; a new key's repeats are all inserted
    assert out == sorted([(1, "b", "d2"), (2, "c", "d2"), (2, "c", "d2")], key=repr)


def test_more_rows_are_brought_together_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(dedupe, "TASK_ROWS", 50)
    rows = spark.range(1000).select((F.col("id") % 100).alias("race"))
    parts = dedupe.bring_together(rows, "race").select("race", F.spark_partition_id().alias("part")).distinct().collect()
    assert len(parts) == 100 and max(r.part for r in parts) >= 15


def test_drops_are_upserted_in_one_pass(spark):
    """Rows that come together for the write need no other shuffle, and one window."""
    drops = spark.createDataFrame([(1, 1, "a", "d1"), (1, 1, "b", "d2"), (1, 2, "c", "d2")], "k INT, j INT, v STRING, file_date STRING")
    state = apply_drops(None, drops, ["k", "j"], "file_date", together="k")
    plan = state._jdf.queryExecution().executedPlan().toString()
    assert "ENSURE_REQUIREMENTS" not in plan and plan.count("- Window [") == 1
    assert rows(state) == [(1, 1, "b", "d2", "d1"), (1, 2, "c", "d2", "d2")]


def test_results_stay_spread_when_repeated_for_drops(spark):
    """The few seasons are sent to the results, not the results to the seasons."""
    columns = {"race_year": "2021", "driver_id": "id", "race_id": "id", "file_date": "IF(id % 2 = 0, 'd1', 'd2')"}
    joined = spark.range(100).selectExpr(*(f"{value} AS {name}" for name, value in columns.items()))
    drops = spark.createDataFrame([("d1", 1), ("d2", 2)], "file_date string, load int")
    states = gold.after_each_drop(joined, None, drops)
    assert {r.load: r["count"] for r in states.groupBy("load").count().collect()} == {1: 50, 2: 100}
    plan = states._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=broadcast)" in plan
