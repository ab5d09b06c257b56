"""Corrections of a loaded warehouse that no new drop brings.

A faulty drop is taken out again, or corrected dimensions reach the gold rows
that were built from the old ones.  Both write complete new rows for just the
races they concern, and become visible at once like any other load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.context import RunContext, new_run_dir, utc_now, validate_file_date
from pitwall.operators.upsert import apply_drops
from pitwall.plans import gold, silver
from pitwall.plans.jobs import RACE_RESULTS_SQL_BODY
from pitwall.plans.refresh import NO_DROP, STANDINGS, Feed, Load, Warehouse, apply_to, feed_drops
from pitwall.sources.readers import read_feed
from pitwall.sources.schemas import DIMENSIONS


def amend(wh: Warehouse, tables: dict[str, DataFrame], races: DataFrame, withdrawn: str | None = None) -> None:
    """Replace all rows of ``races`` in some tables and renew the standings of their seasons.

    ``tables`` gives the complete new rows of these races; a race without any
    is gone from the table.  Dimensions among them are replaced in full.
    """
    number = wh.begin([NO_DROP])
    numbers = range(number, number + 1)
    before, changed = wh.read("race_results"), list(tables)
    written = {key: wh.put(key, rows, numbers, None if key in DIMENSIONS else races) for key, rows in tables.items()}
    if "race_results" in written:
        after = written["race_results"].select(*before.columns)
        # A race that moved to another season changes both.
        seasons = wh.lake.stage(
            before.join(races, "race_id", "left_semi").unionByName(after).select("race_year").distinct()
        )
        kept = before.join(seasons, "race_year", "left_semi").join(races, "race_id", "left_anti")
        for key in STANDINGS:
            if wh.numbers(key):
                wh.put(key, STANDINGS[key](kept.unionByName(after)), numbers, seasons)
                changed.append(key)
    if withdrawn in wh.completed("reconcile_counts"):
        counts = wh.read("reconcile_counts")
        gone = counts.where(F.col("file_date") == withdrawn)
        wh.put("reconcile_counts", counts.limit(0), numbers, gone)
        changed.append("reconcile_counts")
    wh.commit(number, [NO_DROP], changed, withdrawn=withdrawn)
    wh.lake.clear_staging()


def withdraw_drop(
    wh: Warehouse, feed: Feed, drop: str, data_source: str = "", clock: dt.datetime | None = None
) -> None:
    """Take a results drop out of silver results and of every table built from it.

    The races that the drop delivered are loaded anew from the other drops, so
    ``feed`` must still have them all.  Rows that only this drop had are gone,
    and those it had corrected are as before.  Afterwards the drop counts as
    not loaded, and a mended version can be applied.  A drop that isn't loaded
    changes nothing.  In calculated_race_results the audit times of these races
    start again.
    """
    validate_file_date(drop)
    holding = [k for k in ("results", "race_results", "calculated_race_results") if drop in wh.completed(k)]
    if not holding:
        return
    races = wh.lake.stage(feed("results", [drop]).select(F.col("raceId").alias("race_id")).distinct())

    def others(name: str, drops: Sequence[str]) -> DataFrame:
        rows = feed(name, drops)
        return rows if name in DIMENSIONS else rows.join(races, rows["raceId"].eqNullSafe(races["race_id"]), "left_semi")

    tables = {}
    for key in holding:
        rest = Load(wh, others, sorted(wh.completed(key) - {drop}), [key], data_source, clock)
        if key == "results":
            spec = silver.FACTS[key]
            tables[key] = apply_drops(None, rest.results, spec.keys, "file_date", spec.duplicate_matches)
        elif key == "race_results":
            tables[key] = apply_drops(None, rest.joined, gold.RACE_RESULTS_KEYS, "file_date")
        else:
            tables[key] = gold.replay_calculated(rest.scored, rest.clock)
    amend(wh, tables, races, drop)


def refresh_dimensions(wh: Warehouse, feed: Feed, data_source: str = "", clock: dt.datetime | None = None) -> DataFrame:
    """Replace the stored dimensions and bring race_results and the standings up to date with them.

    Returns the rows of race_results that this added or updated.  Only their
    races and seasons are written; all other rows keep their files, and no row
    is removed.  calculated_race_results keeps names as of each row's first merge.
    """
    clock, keys = clock or utc_now(), list(gold.RACE_RESULTS_KEYS)
    ctx = RunContext(data_source=data_source, file_date=max(wh.completed("results")), clock=clock)
    dims = {key: wh.lake.stage(conform(feed(key, []), ctx)) for key, conform in silver.DIMENSION_CONFORM.items()}
    rebuilt = gold.rebuild_race_results(
        wh.read("results"), dims["races"], dims["circuits"], dims["drivers"], dims["constructors"], clock
    )
    stored = wh.stored("race_results").drop("load")
    values = F.struct(*(c for c in gold.RACE_RESULTS_COLUMNS if c not in (*keys, "created_date")))
    old = stored.select(*keys, values.alias("old"), F.col("first_date"))
    # Kept outside the staging area, as the caller reads it after this load.
    path = f"{new_run_dir(wh.spark, 'changed_results')}/rows"
    rebuilt.join(old, keys, "left").where(~values.eqNullSafe(F.col("old"))).select(
        *gold.RACE_RESULTS_COLUMNS, F.coalesce("first_date", "file_date").alias("first_date"),
        F.when(F.col("old").isNull(), "added").otherwise("updated").alias("change"),
    ).write.parquet(path)
    changed = wh.spark.read.parquet(path)
    races = wh.lake.stage(changed.select("race_id").distinct())
    same = stored.join(races, "race_id", "left_semi").join(changed.select(*keys), keys, "left_anti")
    amend(wh, {**dims, "race_results": same.unionByName(changed.drop("change"))}, races)
    return changed.drop("first_date")


def withdraw_drop_job(spark: SparkSession, feed_root: str, drop: str = "2021-03-28") -> DataFrame:
    """Gold race_results after every results drop was loaded and ``drop`` withdrawn again."""

    def feed(name: str, drops: Sequence[str]) -> DataFrame:
        rows = read_feed(spark, feed_root, name)
        return rows if name in DIMENSIONS else rows.where(F.col("file_date").isin(list(drops)))

    wh = Warehouse(spark, new_run_dir(spark, "withdraw_drop"))
    apply_to(wh, feed, feed_drops(spark, feed_root, ["results"]), ["results", "race_results", *STANDINGS])
    withdraw_drop(wh, feed, drop)
    return wh.read("race_results")


# Gold race_results as if the withdrawn drop had never come (race and run instants left out).
WITHDRAW_DROP_SQL = RACE_RESULTS_SQL_BODY.replace(
    "FROM results)", "FROM results WHERE file_date <> '2021-03-28')"
) + "SELECT * FROM gold"
