"""The warehouse, its weekly refresh and the backfill.

A load applies one drop (the weekly job) or several (catch-up) to some tables.  Each table it changes
gets new folders that hold the complete rows of the units it touches: races for facts, seasons for
standings, everything for a dimension.  A small list says which units a load wrote, so the current rows
of a unit are those of its newest load, and all other races or seasons keep their files.

A load becomes visible with one small file, written last.  If it stops before, nothing has changed and
the next run starts it anew; the file also records the drops, so none is applied to a table twice.
Older loads stay readable: a table can be read as it stood after any drop.  Drops can come in any order
(see ``apply_drops``), and each table can be refreshed without the others.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.context import RunContext, new_run_dir, utc_now, validate_file_date
from pitwall.operators.upsert import apply_drops
from pitwall.plans import gold, silver
from pitwall.sources.readers import read_feed
from pitwall.sources.schemas import DIMENSIONS, FACTS, raw_schema
from pitwall.sources.tables import new_lake


Feed = Callable[[str, Sequence[str]], DataFrame]

#: What a load that no drop brought, such as a correction, is recorded under.
NO_DROP = ""

#: Up to so many units are sent to every task, so that the table they are looked up for need not be shuffled.
SENT_UNITS = 1_000_000


@dataclass(frozen=True)
class Table:
    """Where a table is stored, by which column a load replaces its rows (None: all of them), and its folders."""

    layer: str
    name: str
    unit: str | None = None
    partition_by: tuple[str, ...] = ()


SILVER_TABLES = {
    "circuits": Table(silver.SILVER, "circuits"),
    "races": Table(silver.SILVER, "races", partition_by=("race_year",)),
    "constructors": Table(silver.SILVER, "constructor"),
    "drivers": Table(silver.SILVER, "drivers"),
    **{name: Table(silver.SILVER, spec.table, "race_id") for name, spec in silver.FACTS.items()},
}
GOLD_TABLES = {
    "race_results": Table(gold.GOLD, "race_results", "race_id", ("race_year",)),
    "driver_standings": Table(gold.GOLD, "driver_standings", "race_year", ("race_year",)),
    "constructor_standings": Table(gold.GOLD, "constructor_standings", "race_year", ("race_year",)),
    "calculated_race_results": Table(gold.GOLD, "calculated_race_results", "race_id"),
}
STANDINGS = {"driver_standings": gold.driver_standings, "constructor_standings": gold.constructor_standings}
# In the order in which a load writes them: every table follows those it is built from.
TABLES = {**SILVER_TABLES, **GOLD_TABLES, "reconcile_counts": Table("logs", "reconcile_counts", "file_date")}

_GOLD_COLUMNS = {
    "race_results": list(gold.RACE_RESULTS_COLUMNS),
    "driver_standings": ["race_year", "driver_name", "driver_nationality", "total_points", "wins", "rank"],
    "constructor_standings": ["race_year", "team", "total_points", "wins", "rank"],
    "calculated_race_results": list(gold.CALCULATED_COLUMNS),
    "reconcile_counts": ["file_date", "staged_rows", "stored_rows", "matched"],
}


def column_order(spark: SparkSession, key: str) -> list[str]:
    """Column order of a warehouse table, derived from the conform step (no data is read)."""
    if key in _GOLD_COLUMNS:
        return _GOLD_COLUMNS[key]
    empty = spark.createDataFrame([], raw_schema(key))
    ctx = RunContext(data_source="", file_date="2000-01-01")
    if key in silver.FACTS:
        return silver.FACTS[key].conform(empty, ctx).columns
    return silver.DIMENSION_CONFORM[key](empty, ctx).columns


def _of_units(rows: DataFrame, units: DataFrame, columns: Sequence[str], how: str = "left_semi") -> DataFrame:
    """The rows whose ``columns`` occur in ``units``, NULL equal to NULL; with ``left_anti`` all others."""
    wanted = units.select(*(F.col(c).alias(f"wanted_{c}") for c in columns))
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"wanted_{c}")) for c in columns))
    return rows.join(wanted, same, how)


class Warehouse:
    """The stored tables under one root, and the record of the loads that wrote them."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.lake = spark, new_lake(spark, root)
        self.root = self.lake.root
        self._finished: dict[int, dict] = {}

    # ------------------------------------------------------------------ record of loads
    def _record(self, last: int, state: str) -> str:
        return f"{self.root}/_loads/{last:09d}.{state}"

    def _recorded(self) -> list[tuple[int, str]]:
        """Last number and state of every load that was ever begun, in order."""
        fs, path = self.lake._fs(f"{self.root}/_loads")
        names = [s.getPath().getName().split(".") for s in fs.listStatus(path)] if fs.exists(path) else []
        return sorted((int(name[0]), name[1]) for name in names if name[-1] in ("begun", "done"))

    def loads(self) -> list[dict]:
        """Every finished load: its first number, drops (each has the next number), tables and row counts."""
        for number, state in self._recorded():
            if state == "done" and number not in self._finished:
                self._finished[number] = json.loads(self.lake.read_text(self._record(number, state)))
        return [self._finished[number] for number in sorted(self._finished)]

    def begin(self, drops: Sequence[str]) -> int:
        """Reserve a number for each drop; those of a load that stops half-way are never used again."""
        first = 1 + max((n for n, _ in self._recorded()), default=0)
        self.lake.write_text(self._record(first + len(drops) - 1, "begun"), json.dumps({"drops": list(drops)}))
        return first

    def commit(
        self, first: int, drops: Sequence[str], tables: Sequence[str], rows: dict[str, int] | None = None,
        withdrawn: str | None = None,
    ) -> None:
        """Make a load visible in all its tables at once; ``withdrawn`` is a drop that it took out of them."""
        entry = {
            "first": first, "drops": list(drops), "tables": list(tables), "rows": rows or {}, "withdrawn": withdrawn,
        }
        self.lake.write_text(self._record(first + len(drops) - 1, "done"), json.dumps(entry))

    def numbers(self, key: str) -> dict[int, str]:
        """The loads that a table consists of: number and drop, in the order in which they were applied."""
        return {
            load["first"] + i: drop for load in self.loads() if key in load["tables"] for i, drop in enumerate(load["drops"])
        }

    def newest(self, key: str, until: int | None = None) -> int:
        """The number under which the last load, or the last up to ``until``, wrote a table that is replaced whole."""
        ends = {load["first"] + len(load["drops"]) - 1 for load in self.loads()}
        return max(n for n in ends & set(self.numbers(key)) if until is None or n <= until)

    def completed(self, key: str | None = None) -> set[str]:
        """The drops that are in a table, or in every table if none is given."""
        if key is None:
            return set.intersection(*map(self.completed, TABLES))
        done: set[str] = set()
        for load in self.loads():
            if key in load["tables"]:
                done = (done | set(load["drops"])) - {NO_DROP, load.get("withdrawn")}
        return done

    # ------------------------------------------------------------------ rows
    def _folder(self, key: str) -> str:
        return self.lake.path(TABLES[key].layer, TABLES[key].name)

    def _units(self, key: str, numbers: list[int]) -> DataFrame:
        """The newest of the given loads for each unit."""
        unit = TABLES[key].unit
        listed = self.lake.read("units", key).where(F.col("load").isin(numbers))
        return listed.groupBy(unit).agg(F.max("load").alias("load"))

    def replaced(self, key: str, numbers: Sequence[int]) -> DataFrame:
        """Each unit with those of the given loads whose rows a later one of them replaced.

        A weekly load touches few units, so these are far fewer than all units.
        """
        unit = TABLES[key].unit
        listed = self.lake.read("units", key).where(F.col("load").isin(list(numbers)))
        loads = listed.groupBy(unit).agg(F.array_sort(F.collect_set("load")).alias("loads")).where(F.size("loads") > 1)
        return loads.select(unit, F.explode(F.slice("loads", 1, F.size("loads") - 1)).alias("load"))

    def stored(self, key: str, until: int | None = None) -> DataFrame | None:
        """Current rows with all stored columns, or those right after load ``until``; None without a load."""
        numbers = [n for n in self.numbers(key) if until is None or n <= until]
        if not numbers:
            return None
        table, rows = TABLES[key], self.lake.read(TABLES[key].layer, TABLES[key].name)
        if table.unit is None:
            return rows.where(F.col("load") == self.newest(key, until))
        rows = rows.where(F.col("load").isin(numbers))
        if len(numbers) == 1:
            return rows
        replaced = self.replaced(key, numbers)
        if replaced.count() <= SENT_UNITS:
            replaced = F.broadcast(replaced)
        return _of_units(rows, replaced, [table.unit, "load"], "left_anti")

    def read(self, key: str, until: int | None = None) -> DataFrame | None:
        """A stored table with its columns in table order, or None if it was never written."""
        rows = self.stored(key, until)
        return None if rows is None else rows.select(*column_order(self.spark, key))

    def touched(self, key: str, changed: DataFrame) -> DataFrame | None:
        """The stored rows of the units that occur in ``changed``; only folders that hold some are opened."""
        numbers, unit = list(self.numbers(key)), TABLES[key].unit
        if not numbers:
            return None
        newest = _of_units(self._units(key, numbers), changed.select(unit).distinct(), [unit])
        found = newest.agg(
            F.collect_set("load").alias("loads"), F.min(unit).alias("low"), F.max(unit).alias("high"),
            F.count("*").alias("units"),
        ).first()
        if not found.loads:
            return None
        if found.units <= SENT_UNITS:
            newest = F.broadcast(newest)
        rows = self.lake.read(TABLES[key].layer, TABLES[key].name).where(F.col("load").isin(found.loads))
        # Rows are sorted by unit in their files, so the range skips most of them.
        rows = rows.where(F.col(unit).between(found.low, found.high) | F.col(unit).isNull())
        return _of_units(rows, newest, [unit, "load"]).drop("load")

    def put(
        self, key: str, rows: DataFrame, numbers: range, replaced: DataFrame | None = None, together: bool = False,
    ) -> DataFrame:
        """Write the complete rows of some units as part of a load that is not visible yet, and return them read back.

        ``numbers`` are those of the load's drops; rows that name none belong to the last.  Units in
        ``replaced`` lose their older rows even if they have no new ones.  ``together`` says that the
        rows of a unit are in one task already.
        """
        table = TABLES[key]
        # Each load has a folder; where there are many, however small, several tasks share them.
        writers = min(len(numbers), 64) if "load" in rows.columns else 1
        if "load" not in rows.columns:
            rows = rows.withColumn("load", F.lit(numbers[-1]))
        self._write(rows, table.layer, table.name, ("load", *table.partition_by), table.unit, writers, together)
        written = self.lake.read(table.layer, table.name).where(F.col("load").between(numbers[0], numbers[-1]))
        if table.unit is not None:
            units = written.select(table.unit, "load")
            if replaced is not None:
                units = units.union(replaced.select(table.unit, F.lit(numbers[-1])))
            self._write(units.distinct().withColumn("written", F.lit(numbers[-1])), "units", key, ("written",))
        return written.drop("load")

    def _write(
        self, rows: DataFrame, layer: str, name: str, partition_by: Sequence[str], unit: str | None = None,
        writers: int = 1, together: bool = False,
    ) -> None:
        if self.lake.stored_schema(layer, name) is None:
            self.lake._save_schema(rows, layer, name)
        order = list(dict.fromkeys([*partition_by, *([unit] if unit else [])]))
        if writers > 1:
            rows = rows.repartition(writers, "load").sortWithinPartitions(*order)
        elif order[1:]:
            rows = (rows if together else rows.hint("rebalance", order[1])).sortWithinPartitions(*order)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(
            self.lake.path(layer, name)
        )


# --------------------------------------------------------------------------- one load


class Load:
    """Applies some drops to some tables of a warehouse.

    ``feed`` gives the raw rows of a dataset for some drops; a dimension's are complete as of the last one.
    """

    def __init__(
        self, wh: Warehouse, feed: Feed, drops: Sequence[str], tables: Sequence[str],
        data_source: str = "", clock: dt.datetime | None = None,
    ) -> None:
        self.wh, self.feed, self.drops, self.tables = wh, feed, list(drops), list(tables)
        self.data_source, self.clock = data_source, clock or utc_now()
        self.written: dict[str, Future[DataFrame]] = {}

    def run(self, rows: dict[str, int] | None = None) -> None:
        """Write every table's new rows, then make them visible together."""
        first = self.wh.begin(self.drops)
        self.numbers = range(first, first + len(self.drops))
        # Small tables would leave most of a cluster idle, so several are written at a time.
        with ThreadPoolExecutor(max_workers=8) as pool:
            for key in TABLES:
                if key in self.tables:
                    self.written[key] = pool.submit(
                        self.wh.put, key, self._rows(key), self.numbers, together=key in FACTS
                    )
            for table in self.written.values():
                table.result()
        self.wh.commit(first, self.drops, self.tables, rows)
        self.wh.lake.clear_staging()

    def _rows(self, key: str) -> DataFrame:
        """The new rows of a table, complete for every unit that the drops touch."""
        if key in DIMENSIONS:
            return self._conformed(key)
        if key in FACTS:
            spec, rows = silver.FACTS[key], self.results if key == "results" else self._staged(key)
            before, unit = self.wh.touched(key, rows), TABLES[key].unit
            return apply_drops(before, rows, spec.keys, "file_date", spec.duplicate_matches, together=unit)
        if key == "race_results":
            return apply_drops(self.wh.touched(key, self.joined), self.joined, gold.RACE_RESULTS_KEYS, "file_date")
        if key in STANDINGS:
            return STANDINGS[key](self.seasons, "load")
        if key == "calculated_race_results":
            before = self.wh.touched(key, self.scored)
            return gold.replay_calculated(gold.newest(self.scored, before), self.clock, before)
        if "calculated_race_results" in self.written:
            merged = self.written["calculated_race_results"].result()
        else:
            merged = self.wh.touched("calculated_race_results", self.scored)
        drops = self.wh.spark.createDataFrame([(d,) for d in self.drops], "file_date string")
        return gold.reconcile_counts(self.scored, drops, merged)

    def _conformed(self, key: str) -> DataFrame:
        """A dimension as this load has written it, or as it would."""
        if key in self.written:
            return self.written[key].result()
        # Dimensions are replaced in full, and carry the latest drop that the table knows.
        latest = max({*self.drops, *self.wh.completed(key)})
        ctx = RunContext(data_source=self.data_source, file_date=latest, clock=self.clock)
        return silver.DIMENSION_CONFORM[key](self.feed(key, self.drops), ctx)

    def _staged(self, name: str) -> DataFrame:
        """The drops' rows of a fact feed as silver rows."""
        ctx = RunContext(data_source=self.data_source, clock=self.clock)
        return silver.FACTS[name].stage(self.feed(name, self.drops), ctx)

    @cached_property
    def results(self) -> DataFrame:
        """The drops' results, written once for all tables that are built from them."""
        return self.wh.lake.stage(self._staged("results"))

    @cached_property
    def joined(self) -> DataFrame:
        """The drops' results with race, circuit, driver and team."""
        return self.wh.lake.stage(gold.star_join(
            self.results, *map(self._conformed, ("races", "circuits", "drivers", "constructors")), self.clock
        ))

    @cached_property
    def seasons(self) -> DataFrame:
        """Rows of race_results in the touched seasons, as they stood after each drop that touched them (``load``)."""
        if "race_results" not in self.tables:
            # The drops are in race_results already.
            rows = self.wh.read("race_results")
            touched = rows.where(F.col("file_date").isin(self.drops)).select("race_year").distinct()
            return _of_units(rows, touched, ["race_year"]).withColumn("load", F.lit(self.numbers[-1]))
        years = [r.race_year for r in self.joined.select("race_year").distinct().collect()]
        before = self.wh.read("race_results")
        if before is not None:
            before = before.where(F.col("race_year").isin(years))
        numbered = self.wh.spark.createDataFrame(
            list(zip(self.drops, self.numbers)), "file_date string, load int"
        )
        return self.wh.lake.stage(gold.after_each_drop(self.joined, before, numbered))

    @cached_property
    def scored(self) -> DataFrame:
        """The drops' top-ten finishers with their points on the common scale."""
        return self.wh.lake.stage(
            gold.stage_calculated(self.results, *map(self._conformed, ("races", "drivers", "constructors")))
        )


def apply_to(
    wh: Warehouse, feed: Feed, drops: Sequence[str], tables: Sequence[str] = tuple(TABLES),
    data_source: str = "", clock: dt.datetime | None = None,
) -> None:
    """Apply to each of ``tables`` those of ``drops`` that it does not have yet."""
    for drop in drops:
        validate_file_date(drop)
    missing = {key: tuple(sorted({*drops} - wh.completed(key))) for key in tables}
    for todo in sorted({*missing.values()}):
        if todo:
            Load(wh, feed, todo, [key for key in tables if missing[key] == todo], data_source, clock).run()


def refresh_drops(
    wh: Warehouse, feed_root: str, drops: Sequence[str], data_source: str = "", clock: dt.datetime | None = None,
    tables: Sequence[str] = tuple(TABLES),
) -> None:
    """Apply drops of a feed folder to ``tables``; see :func:`apply_to`."""

    def feed(name: str, of: Sequence[str]) -> DataFrame:
        rows = read_feed(wh.spark, feed_root, name)
        return rows if name in DIMENSIONS else rows.where(F.col("file_date").isin(list(of)))

    apply_to(wh, feed, drops, tables, data_source, clock)


def weekly_refresh(
    spark: SparkSession, feed_root: str, warehouse_root: str, file_date: str, data_source: str = "",
    clock: dt.datetime | None = None,
) -> Warehouse:
    """Refresh the warehouse with one weekly drop, which may be older than drops applied before.

    Validates ``file_date`` before anything is read or written, loads the
    eight silver tables (dimensions replaced, facts upserted), refreshes the
    four presentation tables and records the staged-against-stored counts.  A
    drop that has been applied already changes nothing.
    """
    validate_file_date(file_date)
    wh = Warehouse(spark, warehouse_root)
    refresh_drops(wh, feed_root, [file_date], data_source, clock)
    return wh


def as_of_date(wh: Warehouse, key: str, date: str) -> DataFrame:
    """A table as it stood right after the last drop on or before ``date``; later corrections do not show."""
    validate_file_date(date)
    numbers = {drop: number for number, drop in wh.numbers(key).items() if NO_DROP < drop <= date}
    if not numbers:
        raise ValueError(f"{key} has no drop on or before {date}")
    return wh.read(key, until=numbers[max(numbers)])


def feed_drops(spark: SparkSession, feed_root: str, names: Sequence[str] = tuple(FACTS)) -> list[str]:
    """Distinct drop dates of the named fact feeds, ascending (the only collected list)."""
    dates = None
    for name in names:
        d = read_feed(spark, feed_root, name).select("file_date").distinct()
        dates = d if dates is None else dates.union(d)
    return sorted(r[0] for r in dates.distinct().collect() if r[0] is not None)


def backfill_drops(
    spark: SparkSession, feed_root: str, warehouse_root: str, chunk_size: int = 1, data_source: str = "",
    clock: dt.datetime | None = None, stop_after_chunks: int | None = None,
) -> Warehouse:
    """Apply every drop of the feed in date order, ``chunk_size`` drops per load, resuming after a stop.

    Completed drops are skipped; ``stop_after_chunks`` stops early (to
    exercise resumption).  Any chunk size gives the same final tables.
    """
    wh = Warehouse(spark, warehouse_root)
    done = wh.completed()
    todo = [d for d in feed_drops(spark, feed_root) if d not in done]
    for i, start in enumerate(range(0, len(todo), chunk_size)):
        if stop_after_chunks is not None and i >= stop_after_chunks:
            break
        refresh_drops(wh, feed_root, todo[start:start + chunk_size], data_source, clock)
    return wh


def table_counts(wh: Warehouse) -> DataFrame:
    """Row count of every silver and presentation table, counted in the stored tables."""
    rows = []
    for key in [*SILVER_TABLES, *GOLD_TABLES]:
        df = wh.read(key)
        rows.append((TABLES[key].name, 0 if df is None else df.count()))
    return wh.spark.createDataFrame(rows, "table_name STRING, rows BIGINT")


def progress(wh: Warehouse) -> DataFrame:
    """Rows of silver results and gold race_results right after each drop, counted in the stored tables.

    An upsert never removes a row and adds copies only for a new key, so a
    table held after a drop what that drop or an earlier one first delivered.
    """
    drops = wh.spark.createDataFrame([(d,) for d in sorted(wh.completed())], "file_date string")
    until = Window.orderBy("file_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for key in ("results", "race_results"):
        added = wh.stored(key).groupBy(F.col("first_date").alias("file_date")).agg(F.count("*").alias("added"))
        drops = drops.join(added, "file_date", "left").withColumn(
            f"{key}_rows", F.coalesce(F.sum("added").over(until), F.lit(0)).cast("bigint")
        ).drop("added")
    return drops


def weekly_refresh_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Every drop of the feed applied to a new warehouse, the last one as a weekly refresh; rows of each table."""
    root = new_run_dir(spark, "weekly_refresh")
    drops = feed_drops(spark, feed_root)
    refresh_drops(Warehouse(spark, root), feed_root, drops[:-1])
    return table_counts(weekly_refresh(spark, feed_root, root, drops[-1]))


def backfill_drops_job(spark: SparkSession, feed_root: str, chunk_size: int = 32) -> DataFrame:
    """Backfill every drop from empty tables, stopping once and resuming, then list per-drop counts."""
    root = new_run_dir(spark, "backfill_drops")
    backfill_drops(spark, feed_root, root, chunk_size=chunk_size, stop_after_chunks=1)
    wh = backfill_drops(spark, feed_root, root, chunk_size=chunk_size)
    return progress(wh)


# --------------------------------------------------------------------------- reference SQL
# Independent DuckDB formulations over the raw feed tables, used by the tests.


def _first_copies(rows: str, keys: list[str]) -> str:
    """SQL for the rows an upsert replay leaves: NULL-key rows, plus each key's first-drop copies."""
    k = ", ".join(keys)
    any_null = " OR ".join(f"{c} IS NULL" for c in keys)
    return f"""(
    SELECT (SELECT count(*) FROM {rows} WHERE {any_null})
         + coalesce((SELECT sum(n) FROM (
               SELECT {k}, file_date, count(*) AS n,
                      dense_rank() OVER (PARTITION BY {k} ORDER BY file_date) AS g
               FROM {rows} WHERE NOT ({any_null}) GROUP BY {k}, file_date) WHERE g = 1), 0))"""


_STAGED = """
staged AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY file_date, raceId, driverId
      ORDER BY resultId NULLS LAST, constructorId NULLS LAST, number NULLS LAST, grid NULLS LAST,
               position NULLS LAST, positionText NULLS LAST, positionOrder NULLS LAST, points NULLS LAST,
               laps NULLS LAST, time NULLS LAST, milliseconds NULLS LAST, fastestLap NULLS LAST,
               rank NULLS LAST, fastestLapTime NULLS LAST, fastestLapSpeed NULLS LAST, statusId NULLS LAST) AS rn
    FROM results) WHERE rn = 1
),
rr AS (
  SELECT s.driverId AS driver_id, s.raceId AS race_id, r.year AS race_year,
         struct_extract(d.name, 'forename') || ' ' || struct_extract(d.name, 'surname') AS driver_name,
         d.nationality AS driver_nationality, k.name AS team, s.file_date
  FROM staged s JOIN races r ON s.raceId = r.raceId JOIN circuits c ON r.circuitId = c.circuitId
  JOIN drivers d ON s.driverId = d.driverId JOIN constructors k ON s.constructorId = k.constructorId
),
gold AS (SELECT * FROM rr QUALIFY file_date = max(file_date) OVER (PARTITION BY driver_id, race_id)),
calc AS (
  SELECT s.driverId AS driver_id, s.raceId AS race_id, s.file_date
  FROM staged s JOIN drivers d ON s.driverId = d.driverId JOIN constructors k ON s.constructorId = k.constructorId
  JOIN races r ON s.raceId = r.raceId WHERE s.position <= 10
)"""

# Row count of every table after all drops.
WEEKLY_REFRESH_SQL = "WITH " + _STAGED + f"""
SELECT table_name, CAST(rows AS BIGINT) AS rows FROM (VALUES
  ('circuits', (SELECT count(*) FROM circuits)),
  ('races', (SELECT count(*) FROM races)),
  ('constructor', (SELECT count(*) FROM constructors)),
  ('drivers', (SELECT count(*) FROM drivers)),
  ('results', {_first_copies("staged", ["resultId", "raceId"])}),
  ('pit_stops', {_first_copies("pit_stops", ["raceId", "driverId", "stop"])}),
  ('lap_times', {_first_copies("lap_times", ["raceId", "driverId", "lap"])}),
  ('qualifying', {_first_copies("qualifying", ["qualifyId", "raceId"])}),
  ('race_results', {_first_copies("rr", ["driver_id", "race_id"])}),
  ('driver_standings', (SELECT count(*) FROM (SELECT DISTINCT race_year, driver_name, driver_nationality FROM gold))),
  ('constructor_standings', (SELECT count(*) FROM (SELECT DISTINCT race_year, team FROM gold))),
  ('calculated_race_results', {_first_copies("calc", ["driver_id", "race_id"])})
) AS t(table_name, rows)"""

# Silver results and gold race_results row counts right after each drop of any fact feed.
BACKFILL_DROPS_SQL = "WITH " + _STAGED + """,
drops AS (
  SELECT file_date FROM results UNION SELECT file_date FROM pit_stops
  UNION SELECT file_date FROM lap_times UNION SELECT file_date FROM qualifying
),
res_added AS (
  SELECT file_date, count(*) AS n FROM (
    SELECT file_date FROM staged WHERE resultId IS NULL OR raceId IS NULL
    UNION ALL
    SELECT file_date FROM (
      SELECT file_date, min(file_date) OVER (PARTITION BY resultId, raceId) AS f FROM staged
      WHERE resultId IS NOT NULL AND raceId IS NOT NULL) WHERE file_date = f
  ) GROUP BY file_date
),
rr_added AS (
  SELECT file_date, count(*) AS n FROM (
    SELECT file_date, min(file_date) OVER (PARTITION BY driver_id, race_id) AS f FROM rr
  ) WHERE file_date = f GROUP BY file_date
)
SELECT d.file_date,
       CAST(sum(coalesce(a.n, 0)) OVER (ORDER BY d.file_date) AS BIGINT) AS results_rows,
       CAST(sum(coalesce(b.n, 0)) OVER (ORDER BY d.file_date) AS BIGINT) AS race_results_rows
FROM drops d LEFT JOIN res_added a USING (file_date) LEFT JOIN rr_added b USING (file_date)
WHERE d.file_date IS NOT NULL"""
