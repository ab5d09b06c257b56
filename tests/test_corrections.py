"""Withdrawing a faulty drop from a loaded warehouse."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitwall.plans import corrections, refresh
from pitwall.plans.refresh import Warehouse, apply_to, feed_drops
from pitwall.sources.readers import read_feed
from pitwall.sources.schemas import DIMENSIONS
from tests.helpers import assert_same_bag, duck, rows_of_spark

TIMES = ("created_date", "updated_date", "ingestion_date")


def _feed(spark, root, only_in=None):
    """The feed by drops; ``only_in`` is a drop that alone delivers one more race and one more driver's season."""

    def feed(name, drops):
        rows = read_feed(spark, root, name)
        if name == "races" and only_in:
            extra = rows.limit(1).withColumns({"raceId": F.lit(10**6).cast("long"), "year": F.lit(1900)})
            return rows.unionByName(extra)
        if name == "results" and only_in:
            rows = rows.unionByName(
                rows.where(F.col("file_date") == only_in).withColumn("raceId", F.lit(10**6).cast("long"))
                .dropDuplicates(["driverId"]).dropDuplicates(["resultId"])
            )
        return rows if name in DIMENSIONS else rows.where(F.col("file_date").isin(list(drops)))

    return feed


def _state(wh, keys):
    return {key: rows_of_spark(wh.read(key).drop(*TIMES)) for key in keys}


def test_withdrawn_drop_leaves_race_results_as_without_it(spark, small_feed):
    got = corrections.withdraw_drop_job(spark, small_feed)
    assert_same_bag(got.drop("race_date", "created_date"), duck(small_feed, corrections.WITHDRAW_DROP_SQL))


@pytest.mark.parametrize("position", [0, -1])
def test_every_table_is_as_if_the_drop_never_came(spark, small_feed, tmp_path, position):
    drops = feed_drops(spark, small_feed, ["results"])
    faulty = drops[position]
    feed = _feed(spark, small_feed, faulty)
    tables = [*DIMENSIONS, "results", *refresh.GOLD_TABLES, "reconcile_counts"]
    checked = ["results", *refresh.GOLD_TABLES]
    wh, clean = Warehouse(spark, str(tmp_path / "wh")), Warehouse(spark, str(tmp_path / "clean"))
    apply_to(wh, feed, drops, tables)
    apply_to(clean, feed, [d for d in drops if d != faulty], tables)
    loaded = _state(wh, checked)
    assert wh.read("driver_standings").where("race_year = 1900").count() > 0

    corrections.withdraw_drop(wh, feed, faulty)
    assert faulty not in wh.completed("results") | wh.completed("race_results") | wh.completed("reconcile_counts")
    assert _state(wh, checked) == _state(clean, checked)
    assert wh.read("reconcile_counts").where(F.col("file_date") == faulty).count() == 0

    loads = len(wh.loads())
    corrections.withdraw_drop(wh, feed, faulty)
    corrections.withdraw_drop(wh, feed, "1999-01-01")
    assert len(wh.loads()) == loads

    apply_to(wh, feed, [faulty], tables)
    assert _state(wh, checked) == loaded
