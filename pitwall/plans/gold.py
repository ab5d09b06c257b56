"""Gold (presentation) layer: denormalised results, standings and audited scoring.

Each table has a per-drop form (weekly refresh against stored tables) and a
replay form that builds the table as it stands after many drops in one pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.dedupe import dedupe_by_key
from pitwall.operators.standings import standings
from pitwall.operators.upsert import replay_upserts, upsert_audited

GOLD = "presentation"

RACE_RESULTS_KEYS = ("driver_id", "race_id")
CALCULATED_KEYS = ("driver_id", "race_id")

# Columns of gold race_results, in table order.
RACE_RESULTS_COLUMNS = (
    "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name", "driver_id",
    "driver_number", "driver_nationality", "team", "grid", "fastest_lap_time", "race_time", "points",
    "position", "file_date", "created_date",
)

# Columns of calculated_race_results, in table order; it is stored with the last drop (file_date) besides.
CALCULATED_COLUMNS = (
    "race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points", "calculated_points",
    "created_date", "updated_date",
)


def star_join(
    results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame, constructors: DataFrame,
    clock: dt.datetime,
) -> DataFrame:
    """Silver results joined to race, circuit, driver and team; rows lacking a partner drop out.

    Fact first, dimensions after, all inner equi-joins.  Dimension sides are
    projected to the columns used, so Spark broadcasts them when its size
    estimate is under the broadcast threshold and shuffles otherwise; no size
    is assumed here.  The fact is never broadcast.
    """
    race_dim = races.select(
        "race_id", "race_year", F.col("name").alias("race_name"), F.col("race_time_stamp").alias("race_date"),
        "circuit_id",
    )
    circuit_dim = circuits.select("circuit_id", F.col("location").alias("circuit_location"))
    driver_dim = drivers.select(
        "driver_id", F.col("name").alias("driver_name"), F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"),
    )
    team_dim = constructors.select("constructor_id", F.col("name").alias("team"))
    facts = results.select(
        "race_id", "driver_id", "constructor_id", "grid", "fastest_lap_time", F.col("time").alias("race_time"),
        "points", "position", "file_date",
    )
    joined = (
        facts.join(race_dim, "race_id")
        .join(circuit_dim, "circuit_id")
        .join(driver_dim, "driver_id")
        .join(team_dim, "constructor_id")
    )
    return joined.withColumn("created_date", F.lit(clock).cast("timestamp")).select(*RACE_RESULTS_COLUMNS)


def replay_race_results(
    staged_results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame, constructors: DataFrame,
    clock: dt.datetime, stored: DataFrame | None = None,
) -> DataFrame:
    """Gold race_results after upserting each drop's staged rows on (driver_id, race_id).

    ``staged_results`` are the silver rows each drop wrote, tagged with that
    drop's ``file_date``; drops apply in ascending order.
    """
    joined = star_join(staged_results, races, circuits, drivers, constructors, clock)
    return replay_upserts(stored, joined, RACE_RESULTS_KEYS, "file_date")


def rebuild_race_results(
    silver_results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame, constructors: DataFrame,
    clock: dt.datetime,
) -> DataFrame:
    """Gold race_results from every silver row with current dimensions, no per-drop filter.

    For a (driver_id, race_id) with several silver rows the latest
    ``file_date`` wins, then the lowest ``result_id`` (NULL last).
    """
    latest = dedupe_by_key(
        silver_results, ["driver_id", "race_id"],
        [F.col("file_date").desc_nulls_last(), F.col("result_id").asc_nulls_last()],
    )
    return star_join(latest, races, circuits, drivers, constructors, clock)


def after_each_drop(joined: DataFrame, stored: DataFrame | None, drops: DataFrame) -> DataFrame:
    """Rows of race_results in the seasons that each drop touched, as they stood right after it.

    ``joined`` has the rows of some drops, ``stored`` those from before in the
    same seasons, and ``drops`` the number (``load``) of every drop.  Each row
    is repeated for the drops after which it was in place: from its own drop on
    until the next one that replaced it.
    """
    rows = joined.withColumn("since", F.col("file_date"))
    if stored is not None:
        # What was stored before is there from the start, and hides rows of older drops for good.
        rows = rows.unionByName(stored.withColumn("since", F.lit("")))
    order = Window.partitionBy(*RACE_RESULTS_KEYS).orderBy("file_date", "since")
    rows = rows.withColumns({"until": F.lead("since").over(order)})
    touched = joined.select("race_year", "file_date").distinct().join(drops, "file_date").groupBy("race_year").agg(
        F.collect_list(F.struct("file_date", "load")).alias("touched")
    )
    in_place = lambda drop: (drop["file_date"] >= F.col("since")) & (
        F.col("until").isNull() | (drop["file_date"] < F.col("until"))
    )
    # There is one short row a season; joined the other way round, one task would repeat the rows of all.
    return rows.join(F.broadcast(touched), "race_year").select(
        *joined.columns, F.explode(F.transform(F.filter("touched", in_place), lambda drop: drop["load"])).alias("load")
    )


def driver_standings(race_results: DataFrame, *versions: str) -> DataFrame:
    """Points, wins and rank per season, driver name and nationality (namesakes merge).

    Columns in ``versions`` tell several states of race_results apart; each gets standings of its own.
    """
    return standings(race_results, ["race_year", *versions], ["driver_name", "driver_nationality"]).select(
        "race_year", "driver_name", "driver_nationality", "total_points", "wins", "rank", *versions
    )


def constructor_standings(race_results: DataFrame, *versions: str) -> DataFrame:
    """Points, wins and rank per season and team; ``versions`` as in :func:`driver_standings`."""
    return standings(race_results, ["race_year", *versions], ["team"]).select(
        "race_year", "team", "total_points", "wins", "rank", *versions
    )


def stage_calculated(
    staged_results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame
) -> DataFrame:
    """A drop's top-ten finishers scored ``11 - position``, joined to driver, team and race."""
    top = staged_results.where(F.col("position") <= 10).select(
        "race_id", "driver_id", "constructor_id", "position", "points", "file_date"
    )
    return (
        top.join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id")
        .join(constructors.select("constructor_id", F.col("name").alias("team_name")), "constructor_id")
        .join(races.select("race_id", "race_year"), "race_id")
        .select(
            F.col("race_year").cast("int"), "team_name", "driver_id", "driver_name", "race_id",
            F.col("position").cast("int"), F.col("points").cast("int").alias("points"),
            (F.lit(11) - F.col("position")).cast("int").alias("calculated_points"), "file_date",
        )
    )


def newest(staged: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The staged rows that no stored row of a later drop supersedes."""
    if stored is None:
        return staged
    later = stored.groupBy(*CALCULATED_KEYS).agg(F.max("file_date").alias("later"))
    return (
        staged.join(later, list(CALCULATED_KEYS), "left")
        .where(F.col("later").isNull() | (F.col("later") <= F.col("file_date"))).select(*staged.columns)
    )


def replay_calculated(staged: DataFrame, clock: dt.datetime, stored: DataFrame | None = None) -> DataFrame:
    """Audited merge of staged top-ten rows, drop after drop, on (driver_id, race_id).

    A match updates position, points, calculated_points, file_date and
    updated_date; an unmatched row is inserted with created_date and no
    updated_date.  Stored rows not staged stay as they are.
    """
    merged = upsert_audited(
        stored,
        staged.withColumn("created_date", F.lit(None).cast("timestamp")).withColumn(
            "updated_date", F.lit(None).cast("timestamp")
        ),
        CALCULATED_KEYS,
        ["position", "points", "calculated_points", "file_date"],
        clock,
        batch_col="file_date",
    )
    return merged.select(*CALCULATED_COLUMNS, "file_date")


def reconcile_counts(staged: DataFrame, drops: DataFrame, merged: DataFrame) -> DataFrame:
    """Per drop: its staged rows against the rows of the merged table that carry the staged keys.

    The merge never deletes a key and adds no copies to one it knows, so the
    merged table holds for each key what it held right after the drop.
    ``drops`` lists every drop date, so a drop that staged nothing still gets a row.
    """
    keys = list(CALCULATED_KEYS)
    stored = merged.groupBy(*keys).agg(F.count("*").alias("copies"))
    per_key = staged.groupBy("file_date", *keys).agg(F.count("*").alias("n")).join(stored, keys, "left")
    per_drop = per_key.groupBy("file_date").agg(F.sum("n").alias("staged_rows"), F.sum("copies").alias("stored_rows"))
    return drops.join(per_drop, "file_date", "left").select(
        "file_date",
        F.coalesce("staged_rows", F.lit(0)).cast("bigint").alias("staged_rows"),
        F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows"),
    ).withColumn("matched", F.col("staged_rows") == F.col("stored_rows"))
