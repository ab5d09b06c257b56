"""Lap speed split into the driver's and the car's share.

A driver's typical lap in a race is the sum of what the race, the driver and
the car contribute.  All contributions are estimated together by least
squares with a penalty on those of drivers and cars, which also settles the
case of a car that only one driver ever drove.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.shipping import ship_by_value
from pitwall.plans.models import materialise
from pitwall.plans.replay import Replay
from pitwall.plans.reports import counted_laps
from pitwall.sources.readers import read_feed

ship_by_value(__name__)

PACE_SCHEMA = (
    "kind STRING, driver_id BIGINT, race_year INT, constructor_id BIGINT, observations BIGINT, pace_ms DOUBLE"
)
#: The fit ends when no contribution can be further from its exact value, in milliseconds.
ACCURACY_MS = 0.001


def typical_laps(lap_times: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """The median racing lap (lap 1 excluded) of each driver in each race, with the car they drove.

    The car is a constructor in a season, taken from the newest result of the
    driver and race; without a result there is no row.
    """
    laps = counted_laps(lap_times).where((F.col("lap") != 1) & F.col("milliseconds").isNotNull())
    medians = laps.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY milliseconds)").cast("double").alias("typical_ms")
    )
    cars = results.groupBy("race_id", "driver_id").agg(
        F.max_by("constructor_id", F.struct("file_date", -F.col("constructor_id"))).alias("constructor_id")
    )
    return medians.join(cars, ["race_id", "driver_id"]).join(races.select("race_id", "race_year"), "race_id")


def _numbered_members(laps: DataFrame) -> DataFrame:
    """Every driver and every car with its observations and a number of its own, from 0 without gaps."""
    nothing = {c: F.lit(None).cast(laps.schema[c].dataType).alias(c) for c in ("driver_id", "race_year", "constructor_id")}
    drivers = laps.groupBy("driver_id").agg(F.count("*").alias("observations")).select(
        F.lit("driver").alias("kind"), "driver_id", nothing["race_year"], nothing["constructor_id"], "observations"
    )
    cars = laps.groupBy("race_year", "constructor_id").agg(F.count("*").alias("observations")).select(
        F.lit("car").alias("kind"), nothing["driver_id"], "race_year", "constructor_id", "observations"
    )
    members = drivers.unionByName(cars)
    numbered = members.rdd.zipWithIndex().map(lambda row: (*row[0], row[1]))
    schema = "kind STRING, driver_id BIGINT, race_year INT, constructor_id BIGINT, observations BIGINT, member INT"
    # Written once, so that the numbers stay as they are.
    return materialise(laps.sparkSession, laps.sparkSession.createDataFrame(numbered, schema), "pace_members")


def _block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All observations of a task, which has whole races, as one row of packed arrays."""
    rows = pd.concat([pd.DataFrame({"race_id": [], "driver": [], "car": [], "typical_ms": []}), *batches])
    if len(rows):
        race = np.unique(rows["race_id"], return_inverse=True)[1]
        columns = {"race": race, "driver": rows["driver"], "car": rows["car"]}
        yield pd.DataFrame({
            **{name: [np.asarray(column, np.int32).tobytes()] for name, column in columns.items()},
            "typical_ms": [rows["typical_ms"].to_numpy(np.float64).tobytes()],
        })


def _less_race(block: Row, values: np.ndarray) -> np.ndarray:
    """The values of a block's observations, each less the mean of its race."""
    race = np.frombuffer(block.race, np.int32)
    return values - (np.bincount(race, values) / np.bincount(race))[race]


def _by_member(block: Row, values: np.ndarray, members: int) -> np.ndarray:
    """Sums of the values of a block's observations for each driver and car."""
    return sum(np.bincount(np.frombuffer(at, np.int32), values, members) for at in (block.driver, block.car))


def _shares(blocks: RDD, members: int) -> np.ndarray:
    """What each driver and car contributes, by conjugate gradients.

    The best contribution of a race is the mean of what drivers and cars leave
    over, so races drop out of the equations.  Those left are A x = b with no
    eigenvalue of A below 1 because of the penalty: x is no further from the
    solution than A x is from b.
    """
    def summed(values: Callable[[Row], np.ndarray]) -> np.ndarray:
        return blocks.map(lambda block: _by_member(block, values(block), members)).treeReduce(np.add)

    def applied(x: np.ndarray) -> np.ndarray:
        sent = blocks.context.broadcast(x)

        def of_block(block: Row) -> np.ndarray:
            driver, car = (np.frombuffer(at, np.int32) for at in (block.driver, block.car))
            return _less_race(block, sent.value[driver] + sent.value[car])

        try:
            return summed(of_block) + x
        finally:
            sent.destroy()

    left = summed(lambda block: _less_race(block, np.frombuffer(block.typical_ms)))
    # Members with many observations have steeper equations; this evens them out.
    scale = 1 / (1 + summed(lambda block: np.ones(len(block.race) // 4)))
    x, step, size = np.zeros(members), scale * left, left @ (scale * left)
    while np.linalg.norm(left) > ACCURACY_MS:
        change = applied(step)
        length = size / (step @ change)
        x, left = x + length * step, left - length * change
        size, before = left @ (scale * left), size
        step = scale * left + size / before * step
    return x


def driver_and_car_pace(laps: DataFrame) -> DataFrame:
    """Pace of every driver and every car: the mean lap plus their own contribution; lower is faster.

    ``laps`` comes from :func:`typical_laps` and is read several times.  Each
    step of the fit is one pass over them in memory; the driver holds one
    number for each driver and car.  Without laps there are no rows.
    """
    spark = laps.sparkSession
    total = laps.agg(F.count("*").alias("n"), F.avg("typical_ms").alias("mean")).first()
    if not total.n:
        return spark.createDataFrame([], PACE_SCHEMA)
    members = _numbered_members(laps)
    drivers = members.where("kind = 'driver'").select(F.col("driver_id").alias("id"), F.col("member").alias("driver"))
    cars = members.where("kind = 'car'").select(F.col("race_year").alias("year"), F.col("constructor_id").alias("team"), F.col("member").alias("car"))
    numbered = laps.join(drivers, F.col("driver_id").eqNullSafe(F.col("id"))).join(
        cars, F.col("race_year").eqNullSafe(F.col("year")) & F.col("constructor_id").eqNullSafe(F.col("team"))
    ).select("race_id", "driver", "car", "typical_ms")
    tasks = spark.sparkContext.defaultParallelism
    blocks = numbered.repartition(tasks, "race_id").mapInPandas(
        _block, "race BINARY, driver BINARY, car BINARY, typical_ms BINARY"
    ).rdd.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        shares = _shares(blocks, members.count())
    finally:
        blocks.unpersist()
    shares = spark.createDataFrame(pa.table({"member": np.arange(len(shares), dtype=np.int32), "share": shares}))
    return members.join(shares, "member").select(
        "kind", "driver_id", "race_year", "constructor_id", "observations", (F.col("share") + total.mean).alias("pace_ms")
    )


def driver_and_car_pace_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Pace of every driver and car over all seasons."""
    r = Replay(spark, feed_root)
    laps = typical_laps(read_feed(spark, feed_root, "lap_times"), r.fact("results"), r.races_raw_order())
    return driver_and_car_pace(materialise(spark, laps, "typical_laps"))
