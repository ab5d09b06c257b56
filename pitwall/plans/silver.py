"""Silver (processed) layer: conform raw drops and load them.

Dimensions are replaced in full by every drop.  Facts are upserted by key;
results are first deduplicated on race and driver within their drop.

:func:`replay_fact` applies any number of drops in one set-based pass and
gives the table as it stands after the last of them.  The weekly refresh
(:mod:`pitwall.plans.refresh`) uses the same specs against the stored
table, restricted to the races a drop touches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.context import RunContext
from pitwall.functions.columns import decimal_or_null, full_name, utc_start_timestamp
from pitwall.operators.conform import stamp_ingestion, stamp_lineage
from pitwall.operators.dedupe import dedupe_by_key
from pitwall.operators.upsert import replay_upserts

SILVER = "processed"

# --------------------------------------------------------------------------- dimensions


def conform_circuits(raw: DataFrame, ctx: RunContext) -> DataFrame:
    """Silver circuits: renamed ids and coordinates, no url, lineage and ingestion time."""
    df = raw.select(
        F.col("circuitId").alias("circuit_id"),
        F.col("circuitRef").alias("circuit_ref"),
        "name",
        "location",
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
        F.col("alt").alias("altitude"),
    )
    return stamp_ingestion(stamp_lineage(df, ctx.data_source, ctx.file_date), ctx.clock)


def conform_races(raw: DataFrame, ctx: RunContext) -> DataFrame:
    """Silver races: season, round and a UTC start timestamp (NULL when the time is bad)."""
    df = raw.select(
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        "round",
        F.col("circuitId").alias("circuit_id"),
        "name",
        utc_start_timestamp("date", "time").alias("race_time_stamp"),
    )
    return stamp_ingestion(stamp_lineage(df, ctx.data_source, ctx.file_date), ctx.clock)


def conform_constructors(raw: DataFrame, ctx: RunContext) -> DataFrame:
    """Silver constructor: renamed, without url."""
    df = raw.select(
        F.col("constructorId").alias("constructor_id"),
        F.col("constructorRef").alias("constructor_ref"),
        "name",
        "nationality",
    )
    return stamp_ingestion(stamp_lineage(df, ctx.data_source, ctx.file_date), ctx.clock)


def conform_drivers(raw: DataFrame, ctx: RunContext) -> DataFrame:
    """Silver drivers: the nested name collapsed to 'forename surname', without url."""
    df = raw.select(
        F.col("driverId").alias("driver_id"),
        F.col("driverRef").alias("driver_ref"),
        "number",
        "code",
        full_name("name.forename", "name.surname").alias("name"),
        "dob",
        "nationality",
    )
    return stamp_ingestion(stamp_lineage(df, ctx.data_source, ctx.file_date), ctx.clock)


DIMENSION_CONFORM: dict[str, Callable[[DataFrame, RunContext], DataFrame]] = {
    "circuits": conform_circuits,
    "races": conform_races,
    "constructors": conform_constructors,
    "drivers": conform_drivers,
}


# --------------------------------------------------------------------------- facts


def conform_results(raw: DataFrame, ctx: RunContext) -> DataFrame:
    """Silver results columns: snake case, typed speed, lineage and ingestion time."""
    df = raw.select(
        F.col("resultId").alias("result_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        "number",
        "grid",
        "position",
        F.col("positionText").alias("position_text"),
        F.col("positionOrder").alias("position_order"),
        "points",
        "time",
        "milliseconds",
        "rank",
        F.col("fastestLapTime").alias("fastest_lap_time"),
        decimal_or_null("fastestLapSpeed", "float").alias("fastest_lap_speed"),
        F.col("statusId").alias("status_id"),
        "file_date",
    )
    df = stamp_lineage(df, ctx.data_source)
    df = df.select(*[c for c in df.columns if c != "file_date"], "file_date")
    return stamp_ingestion(df, ctx.clock)


def dedupe_results(raw: DataFrame) -> DataFrame:
    """One row per (drop, race, driver): lowest resultId (NULL last), then smallest values."""
    return dedupe_by_key(raw, ["file_date", "raceId", "driverId"], [F.col("resultId").asc_nulls_last()])


def conform_pit_stops(raw: DataFrame, ctx: RunContext) -> DataFrame:
    """Silver pit stops; the stop number is kept as decimal text."""
    df = raw.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("stop").cast("string").alias("stop"),
        "lap",
        "time",
        "duration",
        "milliseconds",
        "file_date",
    )
    df = stamp_ingestion(df, ctx.clock)
    df = stamp_lineage(df, ctx.data_source)
    return df.select(*[c for c in df.columns if c != "file_date"], "file_date")


def conform_lap_times(raw: DataFrame, ctx: RunContext) -> DataFrame:
    """Silver lap times."""
    df = raw.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "lap",
        "position",
        "time",
        "milliseconds",
        "file_date",
    )
    df = stamp_ingestion(df, ctx.clock)
    df = stamp_lineage(df, ctx.data_source)
    return df.select(*[c for c in df.columns if c != "file_date"], "file_date")


def conform_qualifying(raw: DataFrame, ctx: RunContext) -> DataFrame:
    """Silver qualifying; session times stay text, as delivered."""
    df = raw.select(
        F.col("qualifyId").alias("qualify_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        "number",
        "position",
        "q1",
        "q2",
        "q3",
        "file_date",
    )
    df = stamp_ingestion(df, ctx.clock)
    df = stamp_lineage(df, ctx.data_source)
    return df.select(*[c for c in df.columns if c != "file_date"], "file_date")


@dataclass(frozen=True)
class FactSpec:
    """How one fact feed becomes its silver table."""

    name: str
    table: str
    keys: tuple[str, ...]
    conform: Callable[[DataFrame, RunContext], DataFrame]
    dedupe: Callable[[DataFrame], DataFrame] | None = None
    # Whether several rows of one drop for a stored key are an "error", or only if they are not "equal".
    duplicate_matches: str = "error"

    def stage(self, raw: DataFrame, ctx: RunContext) -> DataFrame:
        """Raw rows of one or more drops as staged silver rows (deduped within their drop)."""
        rows = self.dedupe(raw) if self.dedupe is not None else raw
        return self.conform(rows, ctx)


FACTS: dict[str, FactSpec] = {
    "results": FactSpec("results", "results", ("result_id", "race_id"), conform_results, dedupe_results),
    "pit_stops": FactSpec("pit_stops", "pit_stops", ("race_id", "driver_id", "stop"), conform_pit_stops),
    "lap_times": FactSpec("lap_times", "lap_times", ("race_id", "driver_id", "lap"), conform_lap_times),
    "qualifying": FactSpec(
        "qualifying", "qualifying", ("qualify_id", "race_id"), conform_qualifying, duplicate_matches="equal"
    ),
}


def replay_fact(spec: FactSpec, raw: DataFrame, ctx: RunContext, stored: DataFrame | None = None) -> DataFrame:
    """The silver table after applying every drop in ``raw`` in ascending ``file_date`` order."""
    return replay_upserts(stored, spec.stage(raw, ctx), spec.keys, "file_date", spec.duplicate_matches)
