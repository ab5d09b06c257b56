"""Reports over the loaded tables: race craft, lap times, pit stops, load checks.

Library functions take DataFrames (silver tables, or raw feeds for load
checks); the ``*_job`` functions at the bottom wire them to a feed folder.
Every report is a handful of aggregations and windows that Spark plans
itself; groups are keyed so that no single group can grow with the data
beyond one race, one driver-season or one drop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import is_decimal_text, is_podium, is_win, lap_time_ms, modern_points, only_digits
from pitwall.operators.dedupe import bring_together, duplicate_keys, latest_then_smallest
from pitwall.operators.standings import rank_in_season
from pitwall.plans.jobs import SILVER_QUALIFYING_SQL
from pitwall.plans.replay import Replay
from pitwall.sources.readers import read_feed

# --------------------------------------------------------------------------- results reports


def positions_gained(results: DataFrame) -> DataFrame:
    """Grid slot minus finishing position for classified results that started from the grid."""
    return results.where(F.col("position").isNotNull() & (F.col("grid") > 0)).select(
        "result_id", "race_id", "driver_id", "grid", "position",
        (F.col("grid") - F.col("position")).cast("int").alias("gained"),
    )


def qualifying_vs_race(qualifying: DataFrame, results: DataFrame) -> DataFrame:
    """Qualifying position against finishing order for the same race and driver."""
    q = qualifying.select("race_id", "driver_id", F.col("position").alias("quali_position"))
    r = results.select("race_id", "driver_id", F.col("position_order").alias("finish_order"))
    return q.join(r, ["race_id", "driver_id"]).select(
        "race_id", "driver_id", "quali_position", "finish_order",
        (F.col("quali_position") - F.col("finish_order")).cast("int").alias("delta"),
    )


def driver_career_summary(results_with_season: DataFrame) -> DataFrame:
    """Seasons, starts, wins, podiums, points and first/last season per driver."""
    return results_with_season.groupBy("driver_id").agg(
        F.countDistinct("race_year").alias("seasons"),
        F.count(F.lit(1)).alias("starts"),
        F.count_if(is_win("position")).alias("wins"),
        F.count_if(is_podium("position")).alias("podiums"),
        F.sum("points").alias("points"),
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"),
    )


def season_points_progression(results: DataFrame, races: DataFrame) -> DataFrame:
    """Running season points of each driver after every race entered.

    ``races`` needs race_id, race_year, date and round.  The running sum is a
    window per (season, driver) ordered by race; rows of the same race are
    peers, so they all count at that race.
    """
    df = results.select("race_id", "driver_id", "points").join(
        races.select("race_id", "race_year", "date", "round"), "race_id"
    )
    w = Window.partitionBy("race_year", "driver_id").orderBy("date", "round", "race_id").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.select("race_year", "race_id", "driver_id", F.sum("points").over(w).alias("points_to_date"))


def circuit_winners(results_with_circuit: DataFrame) -> DataFrame:
    """Race wins per driver at each circuit."""
    return (
        results_with_circuit.where(F.col("position") == 1)
        .groupBy("circuit_id", "driver_id")
        .agg(F.count(F.lit(1)).alias("wins"))
    )


def retirement_rate_by_constructor(results_with_season: DataFrame) -> DataFrame:
    """Share of entries retired ('R') per season and constructor."""
    return (
        results_with_season.groupBy("race_year", "constructor_id")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count_if(F.coalesce(F.col("position_text") == "R", F.lit(False))).alias("retirements"),
        )
        .withColumn("share", F.col("retirements") / F.col("entries"))
    )


def constructor_season_summary(results_with_season: DataFrame) -> DataFrame:
    """Drivers used, entries, wins, podiums, points and best finish per season and constructor."""
    return results_with_season.groupBy("race_year", "constructor_id").agg(
        F.countDistinct("driver_id").alias("drivers"),
        F.count(F.lit(1)).alias("entries"),
        F.count_if(is_win("position")).alias("wins"),
        F.count_if(is_podium("position")).alias("podiums"),
        F.sum("points").alias("points"),
        F.min("position").alias("best_position"),
    )


def grid_win_rate(results: DataFrame) -> DataFrame:
    """Starts, wins, podiums and win share per grid slot (0 = pit lane, NULL kept)."""
    return (
        results.groupBy("grid")
        .agg(
            F.count(F.lit(1)).alias("starts"),
            F.count_if(is_win("position")).alias("wins"),
            F.count_if(is_podium("position")).alias("podiums"),
        )
        .withColumn("win_share", F.col("wins") / F.col("starts"))
    )


def rescored_standings(results_with_season: DataFrame) -> DataFrame:
    """Season standings with every result scored by the modern points table."""
    totals = results_with_season.groupBy("race_year", "driver_id").agg(
        F.sum(modern_points("position")).cast("bigint").alias("points"),
        F.count_if(is_win("position")).alias("wins"),
    )
    return rank_in_season(totals, "race_year", "points", "wins")


def _best_entry_per_team(results_with_season: DataFrame) -> DataFrame:
    """Each driver once per race and constructor, with their lowest position_order."""
    return results_with_season.groupBy("race_year", "race_id", "constructor_id", "driver_id").agg(
        F.min("position_order").alias("order")
    )


def teammate_head_to_head(results_with_season: DataFrame) -> DataFrame:
    """Shared races and who finished ahead, for each teammate pair in a season.

    Teammates are found by an equi-join on (race, constructor); such a group
    holds one team's cars in one race, so the pairs per group are bounded by
    the team's entry count, not by the data size.
    """
    e = _best_entry_per_team(results_with_season)
    a = e.select("race_year", "race_id", "constructor_id", F.col("driver_id").alias("driver_a"),
                 F.col("order").alias("order_a"))
    b = e.select("race_id", "constructor_id", F.col("driver_id").alias("driver_b"), F.col("order").alias("order_b"))
    pairs = a.join(b, ["race_id", "constructor_id"]).where(F.col("driver_a") < F.col("driver_b"))
    return pairs.groupBy("race_year", "constructor_id", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("shared"),
        F.count_if(F.coalesce(F.col("order_a") < F.col("order_b"), F.lit(False))).alias("a_ahead"),
        F.count_if(F.coalesce(F.col("order_b") < F.col("order_a"), F.lit(False))).alias("b_ahead"),
    )


def approx_distinct_drivers_per_season(results_with_season: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct drivers per season (relative error ``rsd``)."""
    return results_with_season.groupBy("race_year").agg(
        F.approx_count_distinct("driver_id", rsd).cast("double").alias("approx_drivers")
    )


def counts_per_race(results: DataFrame) -> DataFrame:
    """Silver rows per race, largest first."""
    return results.groupBy("race_id").agg(F.count(F.lit(1)).alias("rows")).orderBy(F.col("rows").desc())


# --------------------------------------------------------------------------- lap and stop reports

LAP_KEYS = ["raceId", "driverId", "lap"]


def counted_laps(lap_times: DataFrame, *columns: str) -> DataFrame:
    """Each (race, driver, lap) once: from its latest drop, the smallest time (NULL last).

    Besides the time only ``columns`` are kept.  All laps of a driver in a race
    come together, so that later steps need not move them again.
    """
    rows = lap_times.select(*LAP_KEYS, *columns, "milliseconds", "file_date")
    return latest_then_smallest(bring_together(rows, "raceId", "driverId"), LAP_KEYS)


def lap_time_summary(lap_times: DataFrame) -> DataFrame:
    """Lap count, timed laps, best, mean and total time per race and driver."""
    laps = counted_laps(lap_times)
    return laps.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("laps"),
        F.count("milliseconds").alias("timed_laps"),
        F.min("milliseconds").alias("best_ms"),
        F.avg("milliseconds").alias("mean_ms"),
        F.sum("milliseconds").alias("total_ms"),
    )


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Stops and total, shortest and longest stop time per race and driver."""
    stops = latest_then_smallest(pit_stops.where(F.col("driverId").isNotNull()), ["raceId", "driverId", "stop"])
    return stops.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum("milliseconds").alias("total_ms"),
        F.min("milliseconds").alias("shortest_ms"),
        F.max("milliseconds").alias("longest_ms"),
    )


def fastest_lap_per_race(lap_times: DataFrame) -> DataFrame:
    """Fastest lap of every race; ties go to the lowest driver, then that driver's lowest lap.

    One aggregate: the minimum of (time, driver, lap) per race, combined
    partially before the shuffle.
    """
    laps = counted_laps(lap_times).where(F.col("milliseconds").isNotNull())
    best = laps.groupBy("raceId").agg(F.min(F.struct("milliseconds", "driverId", "lap")).alias("b"))
    return best.select(
        F.col("raceId").alias("race_id"), F.col("b.driverId").alias("driver_id"), F.col("b.lap").alias("lap"),
        F.col("b.milliseconds").alias("milliseconds"),
    )


def circuit_lap_record(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Fastest lap ever at each circuit; ties go to the earliest race, then the lowest driver.

    ``races`` needs race_id, race_year, circuit_id and date.
    """
    laps = counted_laps(lap_times).where(F.col("milliseconds").isNotNull())
    joined = laps.join(races.withColumnRenamed("race_id", "raceId"), "raceId")
    best = joined.groupBy("circuit_id").agg(
        F.min(F.struct("milliseconds", "date", "raceId", "driverId", "race_year")).alias("b")
    )
    return best.select(
        "circuit_id", F.col("b.milliseconds").alias("record_ms"), F.col("b.raceId").alias("race_id"),
        F.col("b.race_year").alias("race_year"), F.col("b.driverId").alias("driver_id"),
    )


def driver_lap_consistency(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Mean and sample spread of racing laps (lap 1 excluded) per season and driver."""
    laps = counted_laps(lap_times).where((F.col("lap") != 1) & F.col("milliseconds").isNotNull())
    joined = laps.join(races.select(F.col("race_id").alias("raceId"), "race_year"), "raceId")
    return joined.groupBy("race_year", F.col("driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("laps"),
        F.avg("milliseconds").alias("mean_ms"),
        F.stddev_samp("milliseconds").alias("stddev_ms"),
    )


def lap_position_changes(lap_times: DataFrame) -> DataFrame:
    """Places gained and lost lap by lap, per race and driver."""
    laps = counted_laps(lap_times, "position")
    w = Window.partitionBy("raceId", "driverId").orderBy("lap")
    prev_lap = F.lag("lap").over(w)
    prev_pos = F.lag("position").over(w)
    change = F.when(prev_lap == F.col("lap") - 1, prev_pos - F.col("position"))
    steps = laps.withColumn("change", change)
    return steps.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.coalesce(F.sum(F.when(F.col("change") > 0, F.col("change"))), F.lit(0)).cast("bigint").alias("places_gained"),
        F.coalesce(F.sum(F.when(F.col("change") < 0, -F.col("change"))), F.lit(0)).cast("bigint").alias("places_lost"),
    )


def approx_lap_time_quantiles(lap_times: DataFrame, races: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile lap time per circuit (rank error about 1/accuracy)."""
    laps = lap_times.where(F.col("milliseconds").isNotNull()).select("raceId", "milliseconds")
    joined = laps.join(races.select(F.col("race_id").alias("raceId"), "circuit_id"), "raceId")
    q = joined.groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.percentile_approx("milliseconds", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select(
        "circuit_id", "laps", F.col("q")[0].cast("double").alias("p50_ms"), F.col("q")[1].cast("double").alias("p90_ms")
    )


def qualifying_best_times(qualifying: DataFrame) -> DataFrame:
    """Session times in milliseconds, each entry's best time and its gap to pole."""
    order = [F.col("file_date").desc_nulls_last(), F.col("position").asc_nulls_last(), F.col("q1").asc_nulls_last()]
    from pitwall.operators.dedupe import dedupe_by_key

    q = dedupe_by_key(qualifying, ["qualifyId", "raceId"], order)
    q = q.select(
        F.col("qualifyId").alias("qualify_id"), F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
        lap_time_ms("q1").alias("q1_ms"), lap_time_ms("q2").alias("q2_ms"), lap_time_ms("q3").alias("q3_ms"),
    )
    q = q.withColumn("best_ms", F.least("q1_ms", "q2_ms", "q3_ms"))
    pole = F.min("best_ms").over(Window.partitionBy("race_id"))
    return q.withColumn("gap_ms", (F.col("best_ms") - pole).cast("int"))


# --------------------------------------------------------------------------- load checks


def duplicate_race_driver(results: DataFrame) -> DataFrame:
    """(drop, race, driver) pairs with more than one results row."""
    return duplicate_keys(results, ["file_date", "raceId", "driverId"]).select(
        "file_date", F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "rows"
    )


def late_corrections_report(results: DataFrame) -> DataFrame:
    """Results re-sent in later drops, with first and last arrival and points then."""
    per_drop = (
        results.where(F.col("resultId").isNotNull())
        .groupBy("resultId", "file_date")
        .agg(F.min("points").alias("p"))
    )
    agg = per_drop.groupBy("resultId").agg(
        F.count(F.lit(1)).alias("drops"),
        F.min("file_date").alias("first_file_date"),
        F.max("file_date").alias("last_file_date"),
        F.min_by("p", "file_date").alias("points_before"),
        F.max_by("p", "file_date").alias("points_after"),
    )
    return agg.where(F.col("drops") > 1).select(
        F.col("resultId").alias("result_id"), "drops", "first_file_date", "last_file_date", "points_before",
        "points_after",
    )


def late_lap_arrivals(lap_times: DataFrame) -> DataFrame:
    """Races whose laps came in more than one drop, with the count of late rows."""
    per_drop = lap_times.groupBy("raceId", "file_date").agg(F.count(F.lit(1)).alias("n"))
    agg = per_drop.groupBy("raceId").agg(
        F.count(F.lit(1)).alias("drops"),
        F.min("file_date").alias("first_file_date"),
        F.max("file_date").alias("last_file_date"),
        (F.sum("n") - F.min_by("n", "file_date")).alias("late_rows"),
    )
    return agg.where(F.col("drops") > 1).select(
        F.col("raceId").alias("race_id"), "first_file_date", "last_file_date", F.col("late_rows").cast("bigint")
    )


def orphan_facts(results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Results rows the star join would drop, flagged by the lookup that failed."""

    def keys(df: DataFrame, col: str, flag: str) -> DataFrame:
        return df.select(F.col(col).alias(f"__{col}")).distinct().withColumn(flag, F.lit(True))

    r = (
        results.join(keys(races, "raceId", "__has_race"), F.col("raceId") == F.col("__raceId"), "left")
        .join(keys(drivers, "driverId", "__has_driver"), F.col("driverId") == F.col("__driverId"), "left")
        .join(keys(constructors, "constructorId", "__has_team"), F.col("constructorId") == F.col("__constructorId"), "left")
    )
    out = r.select(
        F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"), "file_date",
        F.col("__has_race").isNull().alias("missing_race"),
        F.col("__has_driver").isNull().alias("missing_driver"),
        F.col("__has_team").isNull().alias("missing_constructor"),
    )
    return out.where(F.col("missing_race") | F.col("missing_driver") | F.col("missing_constructor"))


def results_quality_report(results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per drop: counts of each kind of dirty results row."""
    known = drivers.select(F.col("driverId").alias("__known")).distinct()
    flagged = results.join(known, F.col("driverId") == F.col("__known"), "left")
    base = flagged.groupBy("file_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("resultId").isNull()).alias("null_key"),
        F.count_if(F.coalesce(F.col("points") != F.floor("points"), F.lit(False))).alias("fractional_points"),
        F.count_if(F.coalesce(~only_digits("positionText"), F.lit(False))).alias("lettered_position"),
        F.count_if(F.col("__known").isNull()).alias("unknown_driver"),
        F.count_if(F.col("fastestLapSpeed").isNotNull() & ~F.coalesce(is_decimal_text("fastestLapSpeed"), F.lit(False))).alias("bad_speed"),
    )
    distinct_rows = results.groupBy(*results.columns).agg(F.lit(1).alias("_")).groupBy("file_date").agg(
        F.count(F.lit(1)).alias("distinct_rows")
    )
    distinct_pairs = results.groupBy("file_date", "raceId", "driverId").agg(F.lit(1).alias("_")).groupBy(
        "file_date"
    ).agg(F.count(F.lit(1)).alias("distinct_pairs"))
    out = base.join(distinct_rows, "file_date", "left").join(distinct_pairs, "file_date", "left")
    return out.select(
        "file_date", "rows", "null_key",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        (F.col("rows") - F.col("distinct_pairs")).alias("repeated_race_driver"),
        "fractional_points", "lettered_position", "unknown_driver", "bad_speed",
    )


def drop_change_summary(staged_results: DataFrame) -> DataFrame:
    """Per drop: staged rows, and how many the upsert inserted or used to replace stored rows.

    A staged row replaces a stored row when its (result_id, race_id) was
    delivered by an earlier drop; NULL keys never match.
    """
    keyed = F.col("result_id").isNotNull() & F.col("race_id").isNotNull()
    w = Window.partitionBy("result_id", "race_id")
    first_seen = F.when(keyed, F.min("file_date").over(w))
    tagged = staged_results.withColumn("__upd", F.coalesce(first_seen < F.col("file_date"), F.lit(False)))
    return tagged.groupBy("file_date").agg(
        F.count(F.lit(1)).alias("staged"),
        F.count_if(~F.col("__upd")).alias("inserted"),
        F.count_if(F.col("__upd")).alias("updated"),
    )


def filter_recent(df: DataFrame, today: str, days: int, date_col: str = "file_date") -> DataFrame:
    """Rows whose date text falls in the ``days`` days up to ``today`` (inclusive both ends)."""
    start = (dt.date.fromisoformat(today) - dt.timedelta(days=days)).isoformat()
    # Such dates sort as text too, and a range of text reaches the scan.
    return df.where(F.col(date_col).between(start, today) & F.try_to_date(F.col(date_col), "yyyy-MM-dd").isNotNull())


def preview_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, for inspection (no sort, so Spark stops after the first splits)."""
    return df.limit(n)


# --------------------------------------------------------------------------- jobs over a feed folder


def positions_gained_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Places gained from grid to finish, over silver results after all drops."""
    return positions_gained(Replay(spark, feed_root).fact("results"))


def qualifying_vs_race_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Qualifying position against finishing order, over silver tables after all drops."""
    r = Replay(spark, feed_root)
    return qualifying_vs_race(r.fact("qualifying"), r.fact("results"))


def driver_career_summary_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Career totals per driver."""
    r = Replay(spark, feed_root)
    return driver_career_summary(r.with_season(r.fact("results")))


def season_points_progression_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Running season points per driver after each race."""
    r = Replay(spark, feed_root)
    return season_points_progression(r.fact("results"), r.races_raw_order())


def circuit_winners_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Wins per driver at each circuit."""
    r = Replay(spark, feed_root)
    return circuit_winners(r.with_season(r.fact("results")))


def retirement_rate_by_constructor_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Retirement share per season and constructor."""
    r = Replay(spark, feed_root)
    return retirement_rate_by_constructor(r.with_season(r.fact("results")))


def constructor_season_summary_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Season summary per constructor."""
    r = Replay(spark, feed_root)
    return constructor_season_summary(r.with_season(r.fact("results")))


def grid_win_rate_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Win and podium rate per grid slot."""
    return grid_win_rate(Replay(spark, feed_root).fact("results"))


def rescored_standings_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Standings with the modern points table applied to every season."""
    r = Replay(spark, feed_root)
    return rescored_standings(r.with_season(r.fact("results")))


def teammate_head_to_head_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Teammate head-to-head records per season."""
    r = Replay(spark, feed_root)
    return teammate_head_to_head(r.with_season(r.fact("results")))


def approx_distinct_drivers_per_season_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Approximate distinct drivers per season."""
    r = Replay(spark, feed_root)
    return approx_distinct_drivers_per_season(r.with_season(r.fact("results")))


def counts_per_race_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Silver results rows per race, largest first."""
    return counts_per_race(Replay(spark, feed_root).fact("results"))


def lap_time_summary_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Lap summary per race and driver from the lap feed."""
    return lap_time_summary(read_feed(spark, feed_root, "lap_times"))


def pit_stop_summary_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Pit-stop summary per race and driver from the pit-stop feed."""
    return pit_stop_summary(read_feed(spark, feed_root, "pit_stops"))


def fastest_lap_per_race_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Fastest lap of every race."""
    return fastest_lap_per_race(read_feed(spark, feed_root, "lap_times"))


def circuit_lap_record_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Lap record of every circuit."""
    return circuit_lap_record(read_feed(spark, feed_root, "lap_times"), Replay(spark, feed_root).races_raw_order())


def driver_lap_consistency_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Lap-time consistency per season and driver."""
    return driver_lap_consistency(read_feed(spark, feed_root, "lap_times"), Replay(spark, feed_root).races_raw_order())


def lap_position_changes_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Places gained and lost on track per race and driver."""
    return lap_position_changes(read_feed(spark, feed_root, "lap_times"))


def approx_lap_time_quantiles_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Approximate lap-time median and 90th percentile per circuit."""
    return approx_lap_time_quantiles(read_feed(spark, feed_root, "lap_times"), Replay(spark, feed_root).races_raw_order())


def qualifying_best_times_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Best qualifying time and gap to pole per entry."""
    return qualifying_best_times(read_feed(spark, feed_root, "qualifying"))


def duplicate_keys_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Race and driver pairs delivered more than once within a results drop."""
    return duplicate_race_driver(read_feed(spark, feed_root, "results"))


def late_corrections_report_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Results re-sent in later drops."""
    return late_corrections_report(read_feed(spark, feed_root, "results"))


def late_lap_arrivals_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Races whose laps arrived over several drops."""
    return late_lap_arrivals(read_feed(spark, feed_root, "lap_times"))


def orphan_facts_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Results rows without a race, driver or constructor."""
    return orphan_facts(
        read_feed(spark, feed_root, "results"), read_feed(spark, feed_root, "races"),
        read_feed(spark, feed_root, "drivers"), read_feed(spark, feed_root, "constructors"),
    )


def results_quality_report_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Dirty-row counts per results drop."""
    return results_quality_report(read_feed(spark, feed_root, "results"), read_feed(spark, feed_root, "drivers"))


def drop_change_summary_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Inserted and replaced rows per results drop."""
    return drop_change_summary(Replay(spark, feed_root).staged_results)


# The reporting window used by the recent-deliveries check.
RECENT_TODAY = "2026-06-28"
RECENT_DAYS = 30


def filter_recent_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Qualifying rows delivered in the thirty days up to 2026-06-28."""
    return filter_recent(read_feed(spark, feed_root, "qualifying"), RECENT_TODAY, RECENT_DAYS)


def preview_rows_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Any ten lap rows."""
    return preview_rows(read_feed(spark, feed_root, "lap_times"), 10)


# --------------------------------------------------------------------------- reference SQL
# Independent DuckDB formulations over the raw feed tables, used by the tests.

# Silver results after all drops, as common table expressions ``staged`` and ``silver``.
SILVER_RESULTS_CTE = """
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
silver AS (
  SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
         grid, position, positionText AS position_text, positionOrder AS position_order, points, file_date
  FROM staged
  WHERE resultId IS NULL OR raceId IS NULL
     OR file_date = (SELECT max(s2.file_date) FROM staged s2 WHERE s2.resultId = staged.resultId AND s2.raceId = staged.raceId)
),
sr AS (
  SELECT silver.*, r.year AS race_year, r.circuitId AS circuit_id, r.date, r.round
  FROM silver JOIN races r ON silver.race_id = r.raceId
)"""

# Each (race, driver, lap) once: latest drop, then smallest time (NULL last).
COUNTED_LAPS_CTE = """
laps AS (
  SELECT * FROM lap_times
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap
                             ORDER BY file_date DESC, milliseconds NULLS LAST, position NULLS LAST, time NULLS LAST) = 1
)"""

POSITIONS_GAINED_SQL = "WITH " + SILVER_RESULTS_CTE + """
SELECT result_id, race_id, driver_id, grid, position, CAST(grid - position AS INT) AS gained
FROM silver WHERE position IS NOT NULL AND grid > 0"""

DRIVER_CAREER_SUMMARY_SQL = "WITH " + SILVER_RESULTS_CTE + """
SELECT driver_id, count(DISTINCT race_year) AS seasons, count(*) AS starts,
       count(*) FILTER (WHERE position = 1) AS wins, count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
       sum(points) AS points, min(race_year) AS first_season, max(race_year) AS last_season
FROM sr GROUP BY driver_id"""

SEASON_POINTS_PROGRESSION_SQL = "WITH " + SILVER_RESULTS_CTE + """
SELECT race_year, race_id, driver_id,
       sum(points) OVER (PARTITION BY race_year, driver_id ORDER BY date, round, race_id
                         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS points_to_date
FROM sr"""

CIRCUIT_WINNERS_SQL = "WITH " + SILVER_RESULTS_CTE + """
SELECT circuit_id, driver_id, count(*) AS wins FROM sr WHERE position = 1 GROUP BY ALL"""

RETIREMENT_RATE_BY_CONSTRUCTOR_SQL = "WITH " + SILVER_RESULTS_CTE + """
SELECT race_year, constructor_id, count(*) AS entries, count(*) FILTER (WHERE position_text = 'R') AS retirements,
       (count(*) FILTER (WHERE position_text = 'R')) / count(*) AS share
FROM sr GROUP BY ALL"""

CONSTRUCTOR_SEASON_SUMMARY_SQL = "WITH " + SILVER_RESULTS_CTE + """
SELECT race_year, constructor_id, count(DISTINCT driver_id) AS drivers, count(*) AS entries,
       count(*) FILTER (WHERE position = 1) AS wins, count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
       sum(points) AS points, min(position) AS best_position
FROM sr GROUP BY ALL"""

GRID_WIN_RATE_SQL = "WITH " + SILVER_RESULTS_CTE + """
SELECT grid, count(*) AS starts, count(*) FILTER (WHERE position = 1) AS wins,
       count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
       (count(*) FILTER (WHERE position = 1)) / count(*) AS win_share
FROM silver GROUP BY grid"""

RESCORED_STANDINGS_SQL = "WITH " + SILVER_RESULTS_CTE + """,
scored AS (
  SELECT race_year, driver_id, position,
         CASE position WHEN 1 THEN 25 WHEN 2 THEN 18 WHEN 3 THEN 15 WHEN 4 THEN 12 WHEN 5 THEN 10
                       WHEN 6 THEN 8 WHEN 7 THEN 6 WHEN 8 THEN 4 WHEN 9 THEN 2 WHEN 10 THEN 1 ELSE 0 END AS score
  FROM sr
),
t AS (SELECT race_year, driver_id, CAST(sum(score) AS BIGINT) AS points,
             count(*) FILTER (WHERE position = 1) AS wins FROM scored GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY points DESC, wins DESC) AS INT) AS rank FROM t"""

TEAMMATE_HEAD_TO_HEAD_SQL = "WITH " + SILVER_RESULTS_CTE + """,
e AS (SELECT race_year, race_id, constructor_id, driver_id, min(position_order) AS o FROM sr GROUP BY ALL)
SELECT a.race_year, a.constructor_id, a.driver_id AS driver_a, b.driver_id AS driver_b, count(*) AS shared,
       count(*) FILTER (WHERE a.o < b.o) AS a_ahead, count(*) FILTER (WHERE b.o < a.o) AS b_ahead
FROM e a JOIN e b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
GROUP BY ALL"""

COUNTS_PER_RACE_SQL = "WITH " + SILVER_RESULTS_CTE + """
SELECT race_id, count(*) AS rows FROM silver GROUP BY race_id ORDER BY rows DESC"""

LAP_TIME_SUMMARY_SQL = "WITH " + COUNTED_LAPS_CTE + """
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS laps, count(milliseconds) AS timed_laps,
       min(milliseconds) AS best_ms, avg(milliseconds) AS mean_ms, CAST(sum(milliseconds) AS BIGINT) AS total_ms
FROM laps GROUP BY ALL"""

PIT_STOP_SUMMARY_SQL = """
WITH s AS (
  SELECT * FROM pit_stops WHERE driverId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC, milliseconds) = 1
)
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS stops, CAST(sum(milliseconds) AS BIGINT) AS total_ms,
       min(milliseconds) AS shortest_ms, max(milliseconds) AS longest_ms
FROM s GROUP BY ALL"""

FASTEST_LAP_PER_RACE_SQL = "WITH " + COUNTED_LAPS_CTE + """
SELECT raceId AS race_id, arg_min(driverId, (milliseconds, driverId, lap)) AS driver_id,
       arg_min(lap, (milliseconds, driverId, lap)) AS lap, min(milliseconds) AS milliseconds
FROM laps WHERE milliseconds IS NOT NULL GROUP BY raceId"""

CIRCUIT_LAP_RECORD_SQL = "WITH " + COUNTED_LAPS_CTE + """,
j AS (SELECT l.*, r.circuitId, r.year, r.date FROM laps l JOIN races r USING (raceId) WHERE milliseconds IS NOT NULL)
SELECT circuitId AS circuit_id, min(milliseconds) AS record_ms,
       arg_min(raceId, (milliseconds, date, raceId, driverId)) AS race_id,
       arg_min(year, (milliseconds, date, raceId, driverId)) AS race_year,
       arg_min(driverId, (milliseconds, date, raceId, driverId)) AS driver_id
FROM j GROUP BY circuitId"""

DRIVER_LAP_CONSISTENCY_SQL = "WITH " + COUNTED_LAPS_CTE + """
SELECT r.year AS race_year, l.driverId AS driver_id, count(*) AS laps, avg(milliseconds) AS mean_ms,
       stddev_samp(milliseconds) AS stddev_ms
FROM laps l JOIN races r USING (raceId)
WHERE l.lap <> 1 AND l.milliseconds IS NOT NULL GROUP BY ALL"""

LAP_POSITION_CHANGES_SQL = "WITH " + COUNTED_LAPS_CTE + """,
c AS (
  SELECT a.raceId, a.driverId, b.position - a.position AS change
  FROM laps a LEFT JOIN laps b ON a.raceId = b.raceId AND a.driverId = b.driverId AND b.lap = a.lap - 1
)
SELECT raceId AS race_id, driverId AS driver_id,
       CAST(coalesce(sum(change) FILTER (WHERE change > 0), 0) AS BIGINT) AS places_gained,
       CAST(coalesce(sum(-change) FILTER (WHERE change < 0), 0) AS BIGINT) AS places_lost
FROM c GROUP BY ALL"""

QUALIFYING_BEST_TIMES_SQL = """
WITH q AS (
  SELECT * FROM qualifying
  QUALIFY row_number() OVER (PARTITION BY qualifyId, raceId
                             ORDER BY file_date DESC, position NULLS LAST, q1 NULLS LAST, driverId, q2, q3) = 1
),
p AS (
  SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id,
         CASE WHEN regexp_matches(trim(q1), '^[0-9]+:[0-5][0-9]\\.[0-9]{3}$') THEN
           CAST(split_part(trim(q1), ':', 1) AS INT) * 60000 + CAST(substr(split_part(trim(q1), ':', 2), 1, 2) AS INT) * 1000
           + CAST(substr(split_part(trim(q1), ':', 2), 4, 3) AS INT) END AS q1_ms,
         CASE WHEN regexp_matches(trim(q2), '^[0-9]+:[0-5][0-9]\\.[0-9]{3}$') THEN
           CAST(split_part(trim(q2), ':', 1) AS INT) * 60000 + CAST(substr(split_part(trim(q2), ':', 2), 1, 2) AS INT) * 1000
           + CAST(substr(split_part(trim(q2), ':', 2), 4, 3) AS INT) END AS q2_ms,
         CASE WHEN regexp_matches(trim(q3), '^[0-9]+:[0-5][0-9]\\.[0-9]{3}$') THEN
           CAST(split_part(trim(q3), ':', 1) AS INT) * 60000 + CAST(substr(split_part(trim(q3), ':', 2), 1, 2) AS INT) * 1000
           + CAST(substr(split_part(trim(q3), ':', 2), 4, 3) AS INT) END AS q3_ms
  FROM q
),
b AS (SELECT *, CASE WHEN coalesce(q1_ms, q2_ms, q3_ms) IS NOT NULL THEN least(coalesce(q1_ms, 2147483647),
      coalesce(q2_ms, 2147483647), coalesce(q3_ms, 2147483647)) END AS best_ms FROM p)
SELECT *, CAST(best_ms - min(best_ms) OVER (PARTITION BY race_id) AS INT) AS gap_ms FROM b"""

DUPLICATE_KEYS_SQL = """
SELECT file_date, raceId AS race_id, driverId AS driver_id, count(*) AS rows
FROM results GROUP BY ALL HAVING count(*) > 1"""

LATE_CORRECTIONS_REPORT_SQL = """
WITH d AS (SELECT resultId, file_date, min(points) AS p FROM results WHERE resultId IS NOT NULL GROUP BY ALL)
SELECT resultId AS result_id, count(*) AS drops, min(file_date) AS first_file_date, max(file_date) AS last_file_date,
       arg_min(p, file_date) AS points_before, arg_max(p, file_date) AS points_after
FROM d GROUP BY resultId HAVING count(*) > 1"""

LATE_LAP_ARRIVALS_SQL = """
WITH f AS (SELECT raceId, min(file_date) AS first_fd, max(file_date) AS last_fd, count(DISTINCT file_date) AS n
           FROM lap_times GROUP BY raceId)
SELECT f.raceId AS race_id, first_fd AS first_file_date, last_fd AS last_file_date,
       count(*) FILTER (WHERE l.file_date > f.first_fd) AS late_rows
FROM f JOIN lap_times l USING (raceId) WHERE n > 1 GROUP BY ALL"""

ORPHAN_FACTS_SQL = """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, file_date,
       raceId IS NULL OR raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL) AS missing_race,
       driverId IS NULL OR driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL) AS missing_driver,
       constructorId IS NULL OR constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL)
         AS missing_constructor
FROM results
WHERE raceId IS NULL OR raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)
   OR driverId IS NULL OR driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)
   OR constructorId IS NULL OR constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL)"""

RESULTS_QUALITY_REPORT_SQL = """
WITH b AS (
  SELECT file_date, count(*) AS rows, count(*) FILTER (WHERE resultId IS NULL) AS null_key,
         count(*) FILTER (WHERE points <> floor(points)) AS fractional_points,
         count(*) FILTER (WHERE NOT regexp_matches(positionText, '^[0-9]+$')) AS lettered_position,
         count(*) FILTER (WHERE driverId IS NULL OR driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL))
           AS unknown_driver,
         count(*) FILTER (WHERE fastestLapSpeed IS NOT NULL
                          AND NOT regexp_matches(trim(fastestLapSpeed), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')) AS bad_speed
  FROM results GROUP BY file_date
),
dr AS (SELECT file_date, count(*) AS n FROM (SELECT DISTINCT * FROM results) GROUP BY file_date),
dp AS (SELECT file_date, count(*) AS n FROM (SELECT DISTINCT file_date, raceId, driverId FROM results) GROUP BY file_date)
SELECT b.file_date, rows, null_key, rows - dr.n AS repeated_rows, rows - dp.n AS repeated_race_driver,
       fractional_points, lettered_position, unknown_driver, bad_speed
FROM b JOIN dr USING (file_date) JOIN dp USING (file_date)"""

DROP_CHANGE_SUMMARY_SQL = """
WITH """ + SILVER_RESULTS_CTE.split("silver AS")[0].rstrip().rstrip(",") + """,
t AS (
  SELECT file_date,
         resultId IS NOT NULL AND raceId IS NOT NULL AND EXISTS (
           SELECT 1 FROM staged s2 WHERE s2.resultId = staged.resultId AND s2.raceId = staged.raceId
                                     AND s2.file_date < staged.file_date) AS upd
  FROM staged
)
SELECT file_date, count(*) AS staged, count(*) FILTER (WHERE NOT upd) AS inserted,
       count(*) FILTER (WHERE upd) AS updated
FROM t GROUP BY file_date"""

FILTER_RECENT_SQL = """
SELECT * FROM qualifying
WHERE TRY_CAST(file_date AS DATE) BETWEEN DATE '2026-06-28' - INTERVAL 30 DAY AND DATE '2026-06-28'"""

# Qualifying position against finishing order, over both silver tables after all drops.
QUALIFYING_VS_RACE_SQL = "WITH " + SILVER_RESULTS_CTE + """,
sq AS (""" + SILVER_QUALIFYING_SQL.strip() + """)
SELECT q.race_id, q.driver_id, q.position AS quali_position,
       s.position_order AS finish_order, CAST(q.position - s.position_order AS INT) AS delta
FROM sq q JOIN silver s ON q.race_id = s.race_id AND q.driver_id = s.driver_id"""

# Exact distinct drivers per season, for checking the estimate.
EXACT_DISTINCT_DRIVERS_SQL = "WITH " + SILVER_RESULTS_CTE + """
SELECT race_year, count(DISTINCT driver_id) AS drivers FROM sr GROUP BY race_year"""

# Every timed lap with its circuit, for checking the quantile estimates by rank.
TIMED_LAPS_BY_CIRCUIT_SQL = """
SELECT r.circuitId AS circuit_id, l.milliseconds FROM lap_times l JOIN races r USING (raceId)
WHERE l.milliseconds IS NOT NULL"""
