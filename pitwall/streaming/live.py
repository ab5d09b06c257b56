"""Tables that follow the lap stream: the order of every race, the cost of pit stops, and laps in windows of time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.operators.dedupe import dedupe_by_key
from pitwall.sources.tables import Lake, new_lake

#: Races in a folder of the live tables.  One folder a race would mean a tiny file for each.
RACES_PER_BLOCK = 500


def with_block(df: DataFrame) -> DataFrame:
    """``df`` with ``race_block``, by which live tables are stored."""
    return df.withColumn("race_block", F.floor(F.col("race_id") / RACES_PER_BLOCK).cast("int"))


def replace_rows(lake: Lake, table: str, batch: DataFrame, keys: list[str]) -> None:
    """Replace the rows of a live table that have the batch's keys, rewriting only the blocks of races it touches.

    The batch is written once and then read from there: it may be the output
    of a stateful step, which must not run twice.  Doing it again changes nothing.
    """
    staged = lake.stage(with_block(batch))
    current = lake.read("live", table)
    if current is None:
        lake.write_staged(staged, "live", table, ("race_block",))
    else:
        touched = current.join(staged.select("race_block").distinct(), "race_block", "left_semi")
        kept = touched.join(staged.select(*keys), keys, "left_anti")
        lake.overwrite_partitions(kept.unionByName(staged), "live", table, ("race_block",))
    lake.clear_staging()


def update_order(lake: Lake, arrived: DataFrame) -> None:
    """Take new rows of the lap feed into the live laps, and renew the running order where they changed it.

    The laps of every race stay stored, one row each, so a correction counts
    however late it comes.  Doing it again changes nothing.
    """
    laps = lake.stage(with_block(arrived.select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap", "position", "milliseconds", "file_date"
    )))
    blocks = [r.race_block for r in laps.select("race_block").distinct().collect()]
    if not blocks:
        return
    known = lake.read_partitions("live", "laps", laps.schema, "race_block", blocks)
    # Of each lap the row from its latest drop counts, then the smallest time and position.
    newest = [F.col("file_date").desc_nulls_last(), F.asc_nulls_last("milliseconds"), F.asc_nulls_last("position")]
    rows = laps if known is None else laps.unionByName(known)
    counted = lake.stage(dedupe_by_key(rows, ["race_id", "driver_id", "lap"], newest))
    lake.write_staged(counted, "live", "laps", ("race_block",), dynamic=True)
    order = counted.groupBy("race_id", "driver_id", "race_block").agg(
        F.max("lap").alias("last_lap"), F.max_by("position", "lap").alias("position"),
        F.sum("milliseconds").alias("elapsed_ms"),
    )
    lake.write_staged(order, "live", "race_order", ("race_block",), dynamic=True)
    lake.clear_staging()


def live_race_order_stream(
    spark: SparkSession, laps: DataFrame, out_root: str, checkpoint: str
) -> StreamingQuery:
    """Maintain each driver's latest lap, position and elapsed time per race from a lap stream.

    What is known of each race and driver is kept in a table between
    micro-batches, so a restart goes on from there.
    """
    lake = new_lake(spark, out_root)
    return (
        laps.writeStream.foreachBatch(lambda batch, _: update_order(lake, batch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def update_stop_cost(lake: Lake, arrived: DataFrame) -> None:
    """Take new stops and laps into the live table of both, and renew the cost of stops in their races.

    Every stop and lap stays stored, one row each, so either may come first,
    however far ahead.  Doing it again changes nothing.
    """
    rows = lake.stage(with_block(arrived))
    blocks = [r.race_block for r in rows.select("race_block").distinct().collect()]
    if not blocks:
        return
    known = lake.read_partitions("live", "stops_and_laps", rows.schema, "race_block", blocks)
    newest = [F.col("file_date").desc_nulls_last(), *map(F.asc_nulls_last, ("milliseconds", "position", "lap"))]
    counted = lake.stage(dedupe_by_key(
        rows if known is None else rows.unionByName(known), ["race_id", "driver_id", "stop", "lap_key"], newest
    ))
    lake.write_staged(counted, "live", "stops_and_laps", ("race_block",), dynamic=True)
    entry = ["race_id", "driver_id"]
    laps = counted.where(F.col("stop").isNull())
    cost = counted.where(F.col("stop").isNotNull()).select("race_block", *entry, "stop", "lap")
    for name, step in (("position_before", 1), ("position_after", -1)):
        # Shifting the laps makes this an equality join.
        near = laps.select(*entry, (F.col("lap") + step).alias("lap"), F.col("position").alias(name))
        cost = cost.join(near, [*entry, "lap"], "left")
    cost = cost.withColumn("places_lost", F.col("position_after") - F.col("position_before"))
    lake.write_staged(lake.stage(cost), "live", "stop_cost", ("race_block",), dynamic=True)
    lake.clear_staging()


def stop_cost_stream(
    spark: SparkSession, pit_stops: DataFrame, laps: DataFrame, out_root: str, checkpoint: str
) -> StreamingQuery:
    """Maintain how many places each pit stop cost, from a stream of stops and one of laps.

    The position on the lap before a stop is compared with that on the lap
    after it.  Rows without a driver are left out.  One query reads both
    streams, so a restart goes on from the same place in each.
    """
    lake = new_lake(spark, out_root)
    entry = [F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")]
    nothing = F.lit(None).cast("int")
    # A lap is told apart by its number, a stop by its own: a correction may move it to another lap.
    both = pit_stops.select(
        *entry, F.col("stop").cast("int"), nothing.alias("lap_key"), F.col("lap").cast("int"),
        nothing.alias("position"), F.lit(None).cast("long").alias("milliseconds"), "file_date",
    ).unionByName(laps.select(
        *entry, nothing.alias("stop"), F.col("lap").cast("int").alias("lap_key"), F.col("lap").cast("int"),
        F.col("position").cast("int"), F.col("milliseconds").cast("long"), "file_date",
    )).where(F.col("driver_id").isNotNull())
    return (
        both.writeStream.foreachBatch(lambda batch, _: update_stop_cost(lake, batch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def windowed_lap_times(laps: DataFrame, races: DataFrame, window: str = "7 days",
                       allowed_lateness: str = "3 days") -> DataFrame:
    """Lap count and mean time per race in event-time windows of the race date.

    A lap's event time is its race's date.  Each lap counts once, however
    often it is delivered: the row of the first micro-batch that has it, with
    the smallest time in there.  Laps arriving after the watermark (the latest
    event time seen, minus ``allowed_lateness``) has passed their race are
    dropped, and so is what is kept of the race: one row with all its laps.
    """
    timed = laps.join(
        races.select(F.col("raceId"), F.col("date").cast("timestamp").alias("event_time")), "raceId"
    )
    # The current time is the same for a whole micro-batch, also if it runs again.
    timed = timed.withColumn("arrived", F.current_timestamp())
    own = F.struct("driverId", "lap", "arrived", F.col("milliseconds").isNull().alias("untimed"), "milliseconds")
    by_race = timed.withWatermark("event_time", allowed_lateness).groupBy("event_time", "raceId").agg(
        F.array_sort(F.collect_set(own)).alias("laps")
    )
    # Repeats of a lap are neighbours now, the one that counts first.
    keys = F.transform("laps", lambda lap: F.struct(lap.driverId, lap.lap))
    first = F.filter("laps", lambda lap, i: (i == 0) | ~F.get("keys", i - 1).eqNullSafe(F.get("keys", i)))
    times = F.filter(F.col("counted.milliseconds"), lambda ms: ms.isNotNull())
    total = F.aggregate(times, F.lit(0).cast("long"), lambda done, ms: done + ms)
    return (
        by_race.withColumn("keys", keys).withColumn("counted", first)
        .withColumns({"window": F.window("event_time", window), "times": times})
        .select(
            F.col("raceId").alias("race_id"), F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"), F.size("counted").cast("long").alias("laps"),
            F.when(F.size("times") > 0, total / F.size("times")).alias("mean_ms"),
        )
    )


def windowed_lap_times_stream(
    spark: SparkSession, laps: DataFrame, races: DataFrame, out_root: str, checkpoint: str,
    window: str = "7 days", allowed_lateness: str = "3 days",
) -> StreamingQuery:
    """Keep the table of :func:`windowed_lap_times` current, open windows included."""
    lake = new_lake(spark, out_root)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        replace_rows(lake, "lap_windows", batch, ["race_id", "window_start"])

    return (
        windowed_lap_times(laps, races, window, allowed_lateness)
        .writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )
