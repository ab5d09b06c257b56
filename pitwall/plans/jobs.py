"""Runnable jobs over a feed folder: each takes ``(spark, feed_root)`` and returns a DataFrame.

The load and gold jobs write their tables under the session's shared folder
and return what is stored there.  A table that is upserted drop by drop is
first loaded with all drops but the last, in one pass, and then refreshed with
the last drop alone, as in a normal week.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.context import RunContext, new_run_dir, utc_now
from pitwall.operators.upsert import replay_upserts
from pitwall.plans import gold, silver
from pitwall.plans.refresh import Warehouse, as_of_date, feed_drops, refresh_drops
from pitwall.plans.replay import DEFAULT_DATA_SOURCE, Replay
from pitwall.sources.readers import read_feed
from pitwall.sources.tables import new_lake, write_external


def _store(spark: SparkSession, name: str, df: DataFrame, layer: str, table: str,
           partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Store ``df`` as the named table of a new warehouse and return the stored rows."""
    lake = new_lake(spark, new_run_dir(spark, name))
    lake.replace(df, layer, table, partition_by)
    return lake.read(layer, table)


# --------------------------------------------------------------------------- silver loads


def ingest_circuits(spark: SparkSession, feed_root: str) -> DataFrame:
    """Silver circuits, replaced in full from the circuits drop."""
    df = Replay(spark, feed_root).dimension("circuits")
    return _store(spark, "ingest_circuits", df, silver.SILVER, "circuits")


def load_races(spark: SparkSession, feed_root: str, table: str, location: str) -> DataFrame:
    """Replace the external table ``table`` at ``location`` with silver races, partitioned by season."""
    df = Replay(spark, feed_root).dimension("races")
    write_external(df, table, location, "race_year")
    return spark.table(table).select(*df.columns)


def ingest_races(spark: SparkSession, feed_root: str) -> DataFrame:
    """Silver races with a UTC start timestamp, in an external table of its own."""
    location = new_run_dir(spark, "ingest_races")
    return load_races(spark, feed_root, f"races_{location[-12:]}", f"{location}/races")


def ingest_constructors(spark: SparkSession, feed_root: str) -> DataFrame:
    """Silver constructor table, renamed and without url."""
    df = Replay(spark, feed_root).dimension("constructors")
    return _store(spark, "ingest_constructors", df, silver.SILVER, "constructor")


def ingest_drivers(spark: SparkSession, feed_root: str) -> DataFrame:
    """Silver drivers with the nested name collapsed to one full name."""
    df = Replay(spark, feed_root).dimension("drivers")
    return _store(spark, "ingest_drivers", df, silver.SILVER, "drivers")


def load_weekly(spark: SparkSession, feed_root: str, feed: str, *tables: str) -> Warehouse:
    """``tables`` of a new warehouse after all drops of ``feed`` but the last, and then the last one alone."""
    wh = Warehouse(spark, new_run_dir(spark, f"load_{tables[-1]}"))
    drops, clock = feed_drops(spark, feed_root, [feed]), utc_now()
    for part in (drops[:-1], drops[-1:]):
        refresh_drops(wh, feed_root, part, DEFAULT_DATA_SOURCE, clock, tables)
    return wh


def ingest_results(spark: SparkSession, feed_root: str) -> DataFrame:
    """Silver results after every drop: in-drop dedupe on race and driver, upsert on (result_id, race_id)."""
    return load_weekly(spark, feed_root, "results", "results").read("results")


def ingest_pit_stops(spark: SparkSession, feed_root: str) -> DataFrame:
    """Silver pit_stops after every drop, upserted on (race_id, driver_id, stop)."""
    return load_weekly(spark, feed_root, "pit_stops", "pit_stops").read("pit_stops")


def ingest_lap_times(spark: SparkSession, feed_root: str) -> DataFrame:
    """Silver lap_times after every drop, upserted on (race_id, driver_id, lap)."""
    return load_weekly(spark, feed_root, "lap_times", "lap_times").read("lap_times")


def ingest_qualifying(spark: SparkSession, feed_root: str) -> DataFrame:
    """Silver qualifying after every drop, upserted on (qualify_id, race_id)."""
    return load_weekly(spark, feed_root, "qualifying", "qualifying").read("qualifying")


def load_one_drop(spark: SparkSession, feed_root: str) -> DataFrame:
    """For each fact feed, load its last drop into the table of all earlier ones and report what changed."""
    wh, reports = Warehouse(spark, new_run_dir(spark, "load_one_drop")), []
    for name in silver.FACTS:
        drops = feed_drops(spark, feed_root, [name])
        refresh_drops(wh, feed_root, drops[:-1], "history", tables=[name])
        before = wh.read(name).count() if drops[:-1] else 0
        refresh_drops(wh, feed_root, drops[-1:], "update", tables=[name])
        after = wh.read(name)
        updated = after.where(F.col("data_source") == "update").count()
        rows, total = read_feed(spark, feed_root, name).where(F.col("file_date") == drops[-1]).count(), after.count()
        reports.append((name, drops[-1], rows, before, updated - (total - before), total - before, total))
    return spark.createDataFrame(
        reports, "dataset string, file_date string, drop_rows long, rows_before long, replaced long, inserted long, "
                 "rows_after long",
    )


def missed_drop_recovery(spark: SparkSession, feed_root: str) -> DataFrame:
    """Silver results when the first drop, with all earlier history, is loaded after all others."""
    wh = Warehouse(spark, new_run_dir(spark, "missed_drop"))
    drops = feed_drops(spark, feed_root, ["results"])
    for part in (drops[1:], drops[:1]):
        refresh_drops(
            wh, feed_root, part, DEFAULT_DATA_SOURCE,
            tables=["results", "race_results", "driver_standings", "constructor_standings"],
        )
    return wh.read("results")


# --------------------------------------------------------------------------- gold


def race_results(spark: SparkSession, feed_root: str) -> DataFrame:
    """Gold race_results after every drop, stored partitioned by season."""
    return load_weekly(spark, feed_root, "results", "race_results").read("race_results")


def driver_standings(spark: SparkSession, feed_root: str) -> DataFrame:
    """Gold driver standings: points, wins and rank per season and driver."""
    return load_weekly(spark, feed_root, "results", "race_results", "driver_standings").read("driver_standings")


def constructor_standings(spark: SparkSession, feed_root: str) -> DataFrame:
    """Gold constructor standings: points, wins and rank per season and team."""
    return load_weekly(spark, feed_root, "results", "race_results", "constructor_standings").read("constructor_standings")


def calculated_race_results(spark: SparkSession, feed_root: str) -> DataFrame:
    """Audited top-ten scoring table after every drop."""
    return load_weekly(spark, feed_root, "results", "calculated_race_results").read("calculated_race_results")


def reconcile_counts(spark: SparkSession, feed_root: str) -> DataFrame:
    """Per drop: staged rows of the audited merge against stored rows with the staged keys."""
    return load_weekly(spark, feed_root, "results", "calculated_race_results", "reconcile_counts").read("reconcile_counts")


def standings_as_of_drop(spark: SparkSession, feed_root: str, date: str = "2023-12-31") -> DataFrame:
    """Driver standings right after the last drop on or before ``date``, read when all later drops are in."""
    wh = load_weekly(spark, feed_root, "results", "race_results", "driver_standings")
    return as_of_date(wh, "driver_standings", date)


def standings_change(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Points and ranks of the same seasons on two dates side by side, with the places gained."""
    keys = ["race_year", "driver_name", "driver_nationality"]
    sides = [
        df.select(*keys, *(
            (F.col(column) if own == side else F.lit(None)).cast(kind).alias(f"{name}_{side}")
            for side in ("before", "after") for name, column, kind in (("points", "total_points", "double"), ("rank", "rank", "int"))
        ))
        for own, df in (("before", before), ("after", after)) if df is not None
    ]
    names = ["points_before", "points_after", "rank_before", "rank_after"]
    return reduce(DataFrame.unionByName, sides).groupBy(*keys).agg(*(F.max(n).alias(n) for n in names)).withColumn(
        "places_gained", F.col("rank_before") - F.col("rank_after")
    )


def standings_change_for_drop(spark: SparkSession, feed_root: str) -> DataFrame:
    """Refresh driver_standings alone for the latest results drop, and tell how points and ranks moved."""
    wh = Warehouse(spark, new_run_dir(spark, "standings_change"))
    drops = feed_drops(spark, feed_root, ["results"])
    for part, tables in (
        (drops[:-1], ["race_results", "driver_standings"]), (drops[-1:], ["race_results"]), (drops[-1:], ["driver_standings"])
    ):
        refresh_drops(wh, feed_root, part, DEFAULT_DATA_SOURCE, tables=tables)
    touched = wh.read("race_results").where(F.col("file_date") == drops[-1]).select("race_year").distinct()
    before = as_of_date(wh, "driver_standings", drops[-2]) if drops[:-1] else None
    return standings_change(before, wh.read("driver_standings")).join(touched, "race_year", "left_semi")


def rebuild_presentation(spark: SparkSession, feed_root: str) -> DataFrame:
    """Gold race_results rebuilt from all silver rows with current dimensions."""
    r = Replay(spark, feed_root)
    df = gold.rebuild_race_results(
        r.fact("results"), r.dimension("races"), r.dimension("circuits"), r.dimension("drivers"),
        r.dimension("constructors"), r.clock,
    )
    return _store(spark, "rebuild_presentation", df, gold.GOLD, "race_results", ("race_year",))


def drop_season_counts(spark: SparkSession, feed_root: str) -> DataFrame:
    """Gold race_results rows per drop, season and race, largest first."""
    rr = Replay(spark, feed_root).race_results()
    return (
        rr.groupBy("file_date", "race_year", "race_id").agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc())
    )


def replay_diff(before: DataFrame, after: DataFrame, ignore: tuple[str, ...] = ("ingestion_date",)) -> DataFrame:
    """Rows added and removed between two states of a table, compared as bags.

    ``EXCEPT ALL`` keeps repeats and treats NULLs as equal, so a row
    duplicated by the replay shows up once per extra copy.
    """
    cols = [c for c in before.columns if c not in ignore]
    b, a = before.select(*cols), after.select(*cols)
    added = a.exceptAll(b).withColumn("side", F.lit("added"))
    removed = b.exceptAll(a).withColumn("side", F.lit("removed"))
    return added.unionByName(removed)


def replay_latest_drop_diff(spark: SparkSession, feed_root: str) -> DataFrame:
    """Re-apply the latest results drop to the stored silver table and list what the replay changes.

    Only the races that the drop touches can change, so only those are read
    and compared.  Nothing is written back.
    """
    wh = Warehouse(spark, new_run_dir(spark, "replay_latest_drop_diff"))
    drops = feed_drops(spark, feed_root, ["results"])
    refresh_drops(wh, feed_root, drops, DEFAULT_DATA_SOURCE, tables=["results"])
    spec, ctx = silver.FACTS["results"], RunContext(data_source=DEFAULT_DATA_SOURCE)
    staged = spec.stage(read_feed(spark, feed_root, "results").where(F.col("file_date") == drops[-1]), ctx)
    stored = wh.touched("results", staged).select(*staged.columns)
    replayed = replay_upserts(stored, staged, spec.keys, None, spec.duplicate_matches)
    return replay_diff(stored, replayed).select("side", "result_id", "race_id", "driver_id", "file_date")


# --------------------------------------------------------------------------- reference SQL
# Independent DuckDB formulations over the raw feed tables, used by the tests.

# Each drop's results after the in-drop dedupe on race and driver.
STAGED_RESULTS_SQL = """
staged AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY file_date, raceId, driverId
      ORDER BY resultId NULLS LAST, constructorId NULLS LAST, number NULLS LAST, grid NULLS LAST,
               position NULLS LAST, positionText NULLS LAST, positionOrder NULLS LAST, points NULLS LAST,
               laps NULLS LAST, time NULLS LAST, milliseconds NULLS LAST, fastestLap NULLS LAST,
               rank NULLS LAST, fastestLapTime NULLS LAST, fastestLapSpeed NULLS LAST, statusId NULLS LAST) AS rn
    FROM results) WHERE rn = 1
)"""

# Silver results after all drops: per non-NULL key the row of its latest drop; NULL keys all kept.
SILVER_RESULTS_SQL = "WITH " + STAGED_RESULTS_SQL + """,
silver AS (
  SELECT * FROM staged
  WHERE resultId IS NULL OR raceId IS NULL
     OR file_date = (SELECT max(s2.file_date) FROM staged s2 WHERE s2.resultId = staged.resultId AND s2.raceId = staged.raceId)
)
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, number,
       grid, position, positionText AS position_text, positionOrder AS position_order, points, time, milliseconds,
       rank, fastestLapTime AS fastest_lap_time,
       CASE WHEN regexp_matches(trim(fastestLapSpeed), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
            THEN CAST(trim(fastestLapSpeed) AS FLOAT) END AS fastest_lap_speed,
       statusId AS status_id, file_date
FROM silver"""

# Gold race_results after all drops (without the run-instant column).
RACE_RESULTS_SQL_BODY = "WITH " + STAGED_RESULTS_SQL + """,
rr AS (
  SELECT s.raceId AS race_id, r.year AS race_year, r.name AS race_name, c.location AS circuit_location,
         struct_extract(d.name, 'forename') || ' ' || struct_extract(d.name, 'surname') AS driver_name,
         s.driverId AS driver_id, d.number AS driver_number, d.nationality AS driver_nationality, k.name AS team,
         s.grid, s.fastestLapTime AS fastest_lap_time, s.time AS race_time, s.points, s.position, s.file_date
  FROM staged s
  JOIN races r ON s.raceId = r.raceId
  JOIN circuits c ON r.circuitId = c.circuitId
  JOIN drivers d ON s.driverId = d.driverId
  JOIN constructors k ON s.constructorId = k.constructorId
),
gold AS (SELECT * FROM rr QUALIFY file_date = max(file_date) OVER (PARTITION BY driver_id, race_id))
"""

# Gold driver standings: totals per season, driver name and nationality, competition rank.
DRIVER_STANDINGS_SQL = RACE_RESULTS_SQL_BODY + """
SELECT race_year, driver_name, driver_nationality, sum(points) AS total_points,
       count(*) FILTER (WHERE position = 1) AS wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST,
                         count(*) FILTER (WHERE position = 1) DESC) AS INT) AS rank
FROM gold GROUP BY race_year, driver_name, driver_nationality"""

# Gold constructor standings: totals per season and team, competition rank.
CONSTRUCTOR_STANDINGS_SQL = RACE_RESULTS_SQL_BODY + """
SELECT race_year, team, sum(points) AS total_points,
       count(*) FILTER (WHERE position = 1) AS wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST,
                         count(*) FILTER (WHERE position = 1) DESC) AS INT) AS rank
FROM gold GROUP BY race_year, team"""

# Driver standings over the results of drops up to a date.
STANDINGS_AS_OF_SQL = DRIVER_STANDINGS_SQL.replace("FROM results)", "FROM results WHERE file_date <= '2023-12-31')")

# Driver standings without and with the latest drop, for the seasons that it touched.
STANDINGS_CHANGE_SQL = "WITH b AS (" + DRIVER_STANDINGS_SQL.replace(
    "FROM results)", "FROM results WHERE file_date < (SELECT max(file_date) FROM results))"
) + "), a AS (" + DRIVER_STANDINGS_SQL + """)
SELECT coalesce(a.race_year, b.race_year) AS race_year, coalesce(a.driver_name, b.driver_name) AS driver_name,
       coalesce(a.driver_nationality, b.driver_nationality) AS driver_nationality, b.total_points AS points_before, a.total_points AS points_after,
       b.rank AS rank_before, a.rank AS rank_after, b.rank - a.rank AS places_gained
FROM (SELECT *, coalesce(driver_name, '?') AS n, coalesce(driver_nationality, '?') AS c FROM a) a
FULL JOIN (SELECT *, coalesce(driver_name, '?') AS n, coalesce(driver_nationality, '?') AS c FROM b) b
  ON a.race_year = b.race_year AND a.n = b.n AND a.c = b.c
WHERE coalesce(a.race_year, b.race_year) IN (
  SELECT r.year FROM results s JOIN races r USING (raceId) JOIN drivers USING (driverId)
  WHERE s.file_date = (SELECT max(file_date) FROM results))"""

# Gold race_results rows per drop, season and race.
DROP_SEASON_COUNTS_SQL = RACE_RESULTS_SQL_BODY + """
SELECT file_date, race_year, race_id, count(*) AS rows FROM gold GROUP BY ALL ORDER BY rows DESC"""

# Per drop: rows staged for the audited merge against stored copies of their keys.
RECONCILE_COUNTS_SQL = "WITH " + STAGED_RESULTS_SQL + """,
cr AS (
  SELECT s.file_date, s.driverId AS driver_id, s.raceId AS race_id
  FROM staged s
  JOIN drivers d ON s.driverId = d.driverId
  JOIN constructors k ON s.constructorId = k.constructorId
  JOIN races r ON s.raceId = r.raceId
  WHERE s.position <= 10
),
per_key AS (SELECT file_date, driver_id, race_id, count(*) AS n FROM cr GROUP BY ALL),
first_n AS (SELECT driver_id, race_id, arg_min(n, file_date) AS copies FROM per_key GROUP BY ALL),
per_drop AS (
  SELECT p.file_date, sum(p.n) AS staged_rows, sum(f.copies) AS stored_rows
  FROM per_key p JOIN first_n f USING (driver_id, race_id) GROUP BY p.file_date
),
drops AS (SELECT DISTINCT file_date FROM results)
SELECT d.file_date, CAST(coalesce(staged_rows, 0) AS BIGINT) AS staged_rows,
       CAST(coalesce(stored_rows, 0) AS BIGINT) AS stored_rows,
       coalesce(staged_rows, 0) = coalesce(stored_rows, 0) AS matched
FROM drops d LEFT JOIN per_drop USING (file_date)"""

# Replaying the latest drop again re-inserts only its surviving rows with a NULL key.
REPLAY_LATEST_DROP_DIFF_SQL = "WITH " + STAGED_RESULTS_SQL + """
SELECT 'added' AS side, resultId AS result_id, raceId AS race_id, driverId AS driver_id, file_date
FROM staged
WHERE file_date = (SELECT max(file_date) FROM results) AND (resultId IS NULL OR raceId IS NULL)"""

# Silver dimensions as loaded from the first drop (lineage 'feed', '2021-03-21'; run instant left out).
SILVER_CIRCUITS_SQL = """
SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, lat AS latitude, lng AS longitude,
       alt AS altitude, 'feed' AS data_source, '2021-03-21' AS file_date FROM circuits"""

SILVER_RACES_SQL = """
SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name,
       CASE WHEN regexp_matches(time, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
            THEN date + CAST(time AS TIME) END AS race_time_stamp,
       'feed' AS data_source, '2021-03-21' AS file_date FROM races"""

SILVER_CONSTRUCTORS_SQL = """
SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality,
       'feed' AS data_source, '2021-03-21' AS file_date FROM constructors"""

SILVER_DRIVERS_SQL = """
SELECT driverId AS driver_id, driverRef AS driver_ref, number, code,
       struct_extract(name, 'forename') || ' ' || struct_extract(name, 'surname') AS name, dob, nationality,
       'feed' AS data_source, '2021-03-21' AS file_date FROM drivers"""


# Silver facts after all drops (run instant left out).
SILVER_PIT_STOPS_SQL = """
SELECT raceId AS race_id, driverId AS driver_id, CAST(stop AS VARCHAR) AS stop, lap, time, duration, milliseconds,
       'feed' AS data_source, file_date
FROM (SELECT *, max(file_date) OVER (PARTITION BY raceId, driverId, stop) AS m FROM pit_stops)
WHERE raceId IS NULL OR driverId IS NULL OR stop IS NULL OR file_date = m"""

SILVER_LAP_TIMES_SQL = """
SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, 'feed' AS data_source, file_date
FROM (SELECT *, max(file_date) OVER (PARTITION BY raceId, driverId, lap) AS m FROM lap_times)
WHERE raceId IS NULL OR driverId IS NULL OR lap IS NULL OR file_date = m"""

SILVER_QUALIFYING_SQL = """
WITH q AS (SELECT * FROM qualifying WHERE qualifyId IS NOT NULL AND raceId IS NOT NULL),
g AS (SELECT qualifyId, raceId, file_date, count(*) AS n FROM q GROUP BY ALL),
k AS (SELECT qualifyId, raceId, count(*) AS groups, max(file_date) AS last_fd, arg_min(n, file_date) AS m1
      FROM g GROUP BY ALL),
latest AS (
  SELECT q.*, k.groups, k.m1,
         row_number() OVER (PARTITION BY q.qualifyId, q.raceId, q.file_date
                            ORDER BY q.driverId NULLS LAST, q.constructorId NULLS LAST, q.number NULLS LAST,
                                     q.position NULLS LAST, q.q1 NULLS LAST, q.q2 NULLS LAST, q.q3 NULLS LAST) AS rn
  FROM q JOIN k USING (qualifyId, raceId) WHERE q.file_date = k.last_fd
),
rows_kept AS (
  SELECT * EXCLUDE (groups, m1, rn) FROM latest WHERE groups = 1
  UNION ALL
  SELECT * EXCLUDE (groups, m1, rn, copy) FROM (SELECT *, unnest(range(m1)) AS copy FROM latest WHERE groups > 1 AND rn = 1)
  UNION ALL
  SELECT * FROM qualifying WHERE qualifyId IS NULL OR raceId IS NULL
)
SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, number,
       position, q1, q2, q3, 'feed' AS data_source, file_date
FROM rows_kept"""

# Audited top-ten table after all drops (audit times left out), plus whether the key was ever updated.
CALCULATED_RACE_RESULTS_SQL = "WITH " + STAGED_RESULTS_SQL + """,
c AS (
  SELECT r.year AS race_year, k.name AS team_name, s.driverId AS driver_id,
         struct_extract(d.name, 'forename') || ' ' || struct_extract(d.name, 'surname') AS driver_name,
         s.raceId AS race_id, s.position, CAST(trunc(s.points) AS INT) AS points,
         CAST(11 - s.position AS INT) AS calculated_points, s.file_date
  FROM staged s JOIN drivers d ON s.driverId = d.driverId JOIN constructors k ON s.constructorId = k.constructorId
  JOIN races r ON s.raceId = r.raceId WHERE s.position <= 10
),
f AS (SELECT *, min(file_date) OVER (PARTITION BY driver_id, race_id) AS first_fd,
             max(file_date) OVER (PARTITION BY driver_id, race_id) AS last_fd FROM c)
SELECT a.race_year, a.team_name, a.driver_id, a.driver_name, a.race_id, b.position, b.points, b.calculated_points,
       a.first_fd < a.last_fd AS was_updated
FROM f a JOIN f b ON a.driver_id = b.driver_id AND a.race_id = b.race_id AND b.file_date = b.last_fd
WHERE a.file_date = a.first_fd"""

# Gold race_results rebuilt from every silver row: latest drop, then lowest result_id per driver and race.
REBUILD_PRESENTATION_SQL = "WITH " + STAGED_RESULTS_SQL + """,
silver AS (
  SELECT * FROM staged
  WHERE resultId IS NULL OR raceId IS NULL
     OR file_date = (SELECT max(s2.file_date) FROM staged s2 WHERE s2.resultId = staged.resultId AND s2.raceId = staged.raceId)
),
one AS (SELECT * FROM silver
        QUALIFY row_number() OVER (PARTITION BY driverId, raceId ORDER BY file_date DESC, resultId NULLS LAST) = 1)
SELECT s.raceId AS race_id, r.year AS race_year, r.name AS race_name, c.location AS circuit_location,
       struct_extract(d.name, 'forename') || ' ' || struct_extract(d.name, 'surname') AS driver_name,
       s.driverId AS driver_id, d.number AS driver_number, d.nationality AS driver_nationality, k.name AS team,
       s.grid, s.fastestLapTime AS fastest_lap_time, s.time AS race_time, s.points, s.position, s.file_date
FROM one s JOIN races r ON s.raceId = r.raceId JOIN circuits c ON r.circuitId = c.circuitId
JOIN drivers d ON s.driverId = d.driverId JOIN constructors k ON s.constructorId = k.constructorId"""
