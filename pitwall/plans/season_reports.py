"""Reports on qualifying sessions, pit stops, all-time rankings, streaks and the stored standings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.context import new_run_dir
from pitwall.plans.jobs import SILVER_RESULTS_SQL
from pitwall.plans.refresh import STANDINGS, Warehouse, feed_drops, refresh_drops
from pitwall.plans.replay import DEFAULT_DATA_SOURCE, Replay


def _of_latest_drop(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of each key that came with its latest drop."""
    latest = rows.groupBy(*keys).agg(F.max("file_date").alias("file_date"))
    return rows.join(latest, [*keys, "file_date"], "left_semi")


def qualifying_progression(spark: SparkSession, feed_root: str) -> DataFrame:
    """Per season and constructor: qualifying entries, and how many reached the second and third session."""
    r = Replay(spark, feed_root)
    held = lambda name: F.coalesce(F.trim(name) != "", F.lit(False))
    entries = _of_latest_drop(r.raw("qualifying"), ["qualifyId", "raceId"]).join(
        r.raw("races").select("raceId", F.col("year").alias("race_year")), "raceId"
    ).groupBy("race_year", "constructorId", "qualifyId", "raceId").agg(
        F.bool_or(held("q2") | held("q3")).alias("q2"), F.bool_or(held("q3")).alias("q3")
    )
    return entries.groupBy("race_year", F.col("constructorId").alias("constructor_id")).agg(
        F.count("*").alias("entries"), F.count_if("q2").alias("reached_q2"), F.count_if("q3").alias("reached_q3")
    )


def pit_stop_strategy(spark: SparkSession, feed_root: str) -> DataFrame:
    """Per race and number of stops: how many drivers made so many, and on which laps."""
    keys = ["raceId", "driverId", "stop"]
    rows = Replay(spark, feed_root).raw("pit_stops").where("driverId is not null")
    stops = _of_latest_drop(rows, keys).groupBy(*keys).agg(F.min("lap").alias("lap"))
    drivers = stops.groupBy("raceId", "driverId").agg(F.count("*").alias("stops"), F.collect_list("lap").alias("laps"))
    return drivers.groupBy(F.col("raceId").alias("race_id"), "stops").agg(
        F.count("*").alias("drivers"), F.sort_array(F.flatten(F.collect_list("laps"))).alias("stop_laps")
    )


def dominant_drivers_and_teams(spark: SparkSession, feed_root: str) -> DataFrame:
    """Drivers and teams ranked over all seasons by the points of the common scale."""
    scored = Replay(spark, feed_root).calculated_race_results()

    def ranked(kind: str, driver: Column, name: str, keys: list[str]) -> DataFrame:
        points = F.sum("calculated_points")
        totals = scored.groupBy(*keys).agg(
            F.count_distinct("race_id").alias("races"), F.count_if(F.col("position") == 1).alias("wins"),
            points.alias("calculated_points"), (points / F.count("*")).alias("mean_points"),
        )
        rank = F.rank().over(Window.orderBy(F.desc("calculated_points")))
        return totals.select(
            F.lit(kind).alias("kind"), driver.cast("long").alias("driver_id"), F.col(name).alias("name"),
            "races", "wins", "calculated_points", "mean_points", rank.alias("rank"),
        )

    return ranked("driver", F.col("driver_id"), "driver_name", ["driver_id", "driver_name"]).unionByName(
        ranked("team", F.lit(None), "team_name", ["team_name"])
    )


def _halved(place: Column, times: Column) -> Column:
    return F.call_function("shiftright", place.cast("int"), times)


def _blocks_between(first: Column, last: Column) -> Column:
    """The fewest blocks that cover the places from ``first`` to ``last``, each once.

    Block ``number`` of a ``level`` holds the 2**level places that give ``number`` when halved so often.
    """

    def of_level(k: Column) -> Column:
        size = F.call_function("shiftleft", F.lit(1), k)
        low, high = _halved(first + size - 1, k), _halved(last + 1, k)
        block = lambda used, number: F.when(
            (low < high) & (used % 2 == 1), F.struct(k.alias("level"), number.cast("int").alias("number"))
        )
        return F.array_compact(F.array(block(low, low), block(high, high - 1)))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.length(F.bin(last - first + 1))), of_level))


def _best_two(tied: DataFrame, of: str) -> DataFrame:
    """The highest ``total`` of each season and ``of``, the drivers who have it, and the next lower total."""
    place = F.row_number().over(Window.partitionBy("race_year", of).orderBy(F.desc("total"))).alias("standing")
    return tied.select("*", place).where("standing <= 2").groupBy("race_year", of).agg(
        F.max_by("drivers", "total").alias("drivers"), F.max("total").alias("first"),
        F.max(F.when(F.col("standing") == 2, F.col("total"))).alias("second"),
    )


def lead_history(rows: DataFrame) -> DataFrame:
    """Who leads each season after each of its races, by how much, and whether the lead changed.

    ``rows`` are results with ``race_year``, ``date`` and ``round`` of their race.  Drivers keep their
    totals in races that they miss; rows without a driver count for nobody.  A total is counted for
    whole blocks of the races for which it holds, not for each of them, so the work stays in proportion
    to the rows, and no task holds all drivers of a season.
    """
    season = Window.partitionBy("race_year")
    order = [F.col(c).asc_nulls_last() for c in ("date", "round", "race_id")]
    races = rows.select("race_year", "race_id", "date", "round").distinct().select(
        "race_year", "race_id", F.row_number().over(season.orderBy(*order)).alias("place"),
        F.count("*").over(season).alias("races"),
    )
    own = Window.partitionBy("race_year", "driver_id").orderBy("place")
    so_far = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Each total holds until the race before the driver's next one.
    until = F.coalesce(F.lead("place").over(own) - 1, F.col("races")).cast("int")
    totals = (
        rows.where("driver_id is not null").groupBy("race_year", "race_id", "driver_id")
        .agg(F.sum("points").alias("points"), F.count_if(F.col("position") == 1).alias("wins"))
        .join(races, ["race_year", "race_id"])
        .select(
            "race_year", "driver_id", "place", until.alias("until"),
            F.struct(F.sum("points").over(so_far).alias("points"), F.sum("wins").over(so_far).alias("wins")).alias("total"),
        )
        .select("race_year", "driver_id", "total", F.explode(_blocks_between(F.col("place"), F.col("until"))).alias("block"))
    )
    # Of each block the best total, who has it, and the next one; then the same of all blocks that a race is in.
    in_block = _best_two(totals.groupBy("race_year", "block", "total").agg(F.collect_list("driver_id").alias("drivers")), "block")
    nobody = F.array().cast("array<bigint>").alias("drivers")
    candidates = in_block.select("race_year", "block", F.inline(F.array(
        F.struct(F.col("first").alias("total"), "drivers"), F.struct(F.col("second").alias("total"), nobody),
    ))).where("total is not null")
    levels = F.sequence(F.lit(0), F.length(F.bin("races")))
    around = F.transform(levels, lambda k: F.struct(k.alias("level"), _halved(F.col("place"), k).alias("number")))
    tied = races.select("race_year", "place", F.explode(around).alias("block")).join(
        candidates, ["race_year", "block"]
    ).groupBy("race_year", "place", "total").agg(F.flatten(F.collect_list("drivers")).alias("drivers"))
    best = _best_two(tied, "place")
    leaders = F.sort_array(F.coalesce("drivers", F.array().cast("array<bigint>")))
    before = F.lag("leaders").over(season.orderBy("place"))
    return races.join(best, ["race_year", "place"], "left").withColumn("leaders", leaders).select(
        "race_id", "race_year", "leaders", F.col("first.points").alias("points"),
        (F.col("first.points") - F.col("second.points")).alias("margin"),
        F.coalesce(F.col("leaders") != before, F.lit(False)).alias("lead_changed"),
    )


def championship_lead_history(spark: SparkSession, feed_root: str) -> DataFrame:
    """Leaders of the drivers' championship after every race, from all drops."""
    r = Replay(spark, feed_root)
    races = r.races_raw_order().select("race_id", "race_year", "date", "round")
    return lead_history(r.fact("results").select("race_id", "driver_id", "points", "position").join(races, "race_id"))


def points_streaks(spark: SparkSession, feed_root: str) -> DataFrame:
    """Each driver's longest run of consecutive races in the points, the earliest of equally long ones."""
    r = Replay(spark, feed_root)
    races = r.races_raw_order().select("race_id", "date", "round")
    entered = r.fact("results").groupBy("driver_id", "race_id").agg(
        F.max(F.coalesce(F.col("points") > 0, F.lit(False))).alias("scored")
    ).join(races, "race_id")
    order = Window.partitionBy("driver_id").orderBy("date", "round", "race_id")
    # Scored races with the same number of unscored ones before them form a run.
    runs = entered.withColumns({
        "misses": F.count_if(~F.col("scored")).over(order), "place": F.row_number().over(order)
    }).where("scored").groupBy("driver_id", "misses").agg(
        F.count("*").alias("races"), F.min("place").alias("start"),
        F.min_by("race_id", "place").alias("first_race_id"), F.max_by("race_id", "place").alias("last_race_id"),
    )
    best = F.max(F.struct("races", (-F.col("start")).alias("early"), "first_race_id", "last_race_id"))
    return runs.groupBy("driver_id").agg(best.alias("best")).select(
        "driver_id", "best.races", "best.first_race_id", "best.last_race_id"
    )


def compare_standings(stored: DataFrame, recomputed: DataFrame, table: str) -> DataFrame:
    """Per season, rows on either side and those without an equal partner (points within 1e-9 relative).

    Rows that agree in all other columns, NULL equal to NULL, are paired in the order of their points.
    """
    others = [c for c in stored.columns if c != "total_points"]
    place = F.row_number().over(Window.partitionBy(*others, "side").orderBy("total_points")).alias("place")
    rows = stored.withColumn("side", F.lit(0)).unionByName(recomputed.withColumn("side", F.lit(1))).select("*", place)
    points = [F.max(F.when(F.col("side") == side, F.col("total_points"))) for side in (0, 1)]
    held = [F.count_if(F.col("side") == side) for side in (0, 1)]
    near = F.abs(points[0] - points[1]) <= 1e-9 * F.greatest(F.abs(points[0]), F.abs(points[1]))
    equal = (held[0] == held[1]) & F.coalesce(near, points[0].isNull() & points[1].isNull())
    pairs = rows.groupBy(*others, "place").agg(
        held[0].alias("stored"), held[1].alias("recomputed"), F.when(equal, 0).otherwise(F.count("*")).alias("differing")
    )
    return pairs.groupBy("race_year").agg(
        F.sum("stored").alias("stored_rows"), F.sum("recomputed").alias("recomputed_rows"),
        F.sum("differing").alias("differing_rows"),
    ).select(F.lit(table).alias("table_name"), "*", (F.col("differing_rows") == 0).alias("matched"))


def incremental_standings_check(spark: SparkSession, feed_root: str) -> DataFrame:
    """Whether the stored standings, refreshed with each drop, equal a full recompute from race_results."""
    wh, tables = Warehouse(spark, new_run_dir(spark, "standings_check")), ["race_results", *STANDINGS]
    drops = feed_drops(spark, feed_root, ["results"])
    # A load writes the standings after each of its drops; the latest ones are loaded alone besides.
    for part in (drops[:-3], *([d] for d in drops[-3:])):
        refresh_drops(wh, feed_root, part, DEFAULT_DATA_SOURCE, tables=tables)
    races = wh.read("race_results")
    return reduce(DataFrame.unionByName, (compare_standings(wh.read(k), f(races), k) for k, f in STANDINGS.items()))


QUALIFYING_PROGRESSION_SQL = """
WITH latest AS (
  SELECT q.*, r.year FROM qualifying q JOIN races r USING (raceId)
  WHERE q.file_date = (SELECT max(p.file_date) FROM qualifying p WHERE p.qualifyId = q.qualifyId AND p.raceId = q.raceId)
), entry AS (
  SELECT year, constructorId, qualifyId, raceId,
         bool_or(coalesce(trim(q3), '') <> '') AS third,
         bool_or(coalesce(trim(q2), '') <> '' OR coalesce(trim(q3), '') <> '') AS second
  FROM latest GROUP BY ALL
)
SELECT year AS race_year, constructorId AS constructor_id, count(*) AS entries,
       count(*) FILTER (WHERE second) AS reached_q2, count(*) FILTER (WHERE third) AS reached_q3
FROM entry GROUP BY ALL"""

CHAMPIONSHIP_LEAD_HISTORY_SQL = "WITH silver AS (" + SILVER_RESULTS_SQL + """),
entered AS (
  SELECT s.race_id, s.driver_id, s.points, s.position, r.year AS race_year,
         dense_rank() OVER (PARTITION BY r.year ORDER BY r.date, r.round, r.raceId) AS place
  FROM silver s JOIN races r ON r.raceId = s.race_id
), held AS (SELECT DISTINCT race_year, race_id, place FROM entered),
totals AS (
  SELECT h.race_year, h.race_id, h.place, e.driver_id, sum(e.points) AS points,
         count(*) FILTER (WHERE e.position = 1) AS wins
  FROM held h JOIN entered e ON e.race_year = h.race_year AND e.place <= h.place
  WHERE e.driver_id IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY race_id ORDER BY points DESC NULLS LAST, wins DESC) AS rank FROM totals
), led AS (
  SELECT race_id, race_year, place, list(driver_id ORDER BY driver_id) FILTER (WHERE rank = 1) AS leaders,
         max(points) FILTER (WHERE rank = 1) AS points, max(points) FILTER (WHERE rank > 1) AS next
  FROM ranked GROUP BY ALL
)
SELECT race_id, race_year, array_to_string(leaders, ',') AS leaders, points, points - next AS margin,
       coalesce(leaders <> lag(leaders) OVER (PARTITION BY race_year ORDER BY place), false) AS lead_changed
FROM led"""

POINTS_STREAKS_SQL = """
WITH staged AS (
  SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY file_date, raceId, driverId
    ORDER BY resultId NULLS LAST, points NULLS LAST) = 1
), silver AS (
  SELECT * FROM staged QUALIFY resultId IS NULL OR file_date = max(file_date) OVER (PARTITION BY resultId, raceId)
), entered AS (
  SELECT s.driverId, s.raceId, max(CASE WHEN s.points > 0 THEN 1 ELSE 0 END) AS scored, r.date, r.round
  FROM silver s JOIN races r ON r.raceId = s.raceId GROUP BY s.driverId, s.raceId, r.date, r.round
), numbered AS (
  SELECT *, row_number() OVER w AS place, row_number() OVER w
            - row_number() OVER (PARTITION BY driverId, scored ORDER BY date, round, raceId) AS run
  FROM entered WINDOW w AS (PARTITION BY driverId ORDER BY date, round, raceId)
), runs AS (
  SELECT driverId, count(*) AS races, min(place) AS start, arg_min(raceId, place) AS first_race_id,
         arg_max(raceId, place) AS last_race_id
  FROM numbered WHERE scored = 1 GROUP BY driverId, run
)
SELECT driverId AS driver_id, races, first_race_id, last_race_id FROM runs
QUALIFY row_number() OVER (PARTITION BY driverId ORDER BY races DESC, start) = 1"""

PIT_STOP_STRATEGY_SQL = """
WITH stops AS (
  SELECT raceId, driverId, stop, min(lap) AS lap FROM (
    SELECT * FROM pit_stops WHERE driverId IS NOT NULL
    QUALIFY file_date = max(file_date) OVER (PARTITION BY raceId, driverId, stop)) GROUP BY ALL
), counted AS (SELECT *, count(*) OVER (PARTITION BY raceId, driverId) AS stops FROM stops)
SELECT raceId AS race_id, stops, count(DISTINCT driverId) AS drivers, CAST(sum(lap) AS BIGINT) AS laps
FROM counted GROUP BY ALL"""
