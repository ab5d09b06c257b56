"""The running order after late corrections, and laps in windows of time."""

from __future__ import annotations

from pitwall.sources.tables import new_lake
from pitwall.streaming.live import update_order, windowed_lap_times_stream


def test_late_correction_keeps_all_laps(spark, tmp_path):
    """A lap is corrected a year later, and a missed drop comes even after that."""
    schema = "raceId long, driverId long, lap int, position int, milliseconds int, file_date string"
    lake = new_lake(spark, str(tmp_path))
    drops = [
        [(1, 1, 1, 1, 100, "2023-01-01"), (1, 1, 2, 1, 100, "2023-01-01"), (1, 1, 3, None, 100, "2023-01-01"), (900, 1, 1, 4, None, "2023-01-01")],
        [(1, 1, 2, 2, 90, "2024-01-07"), (1, 1, 2, 2, 95, "2024-01-07")],
        [(1, 1, 2, 3, 10, "2022-06-05"), (1, 1, 4, 5, 7, "2022-06-05")],
    ]
    states = [[(1, 3, None, 300), (900, 1, 4, None)], [(1, 3, None, 290), (900, 1, 4, None)], [(1, 4, 5, 297), (900, 1, 4, None)]]
    for drop, want in zip(drops, states):
        for _ in range(2):
            update_order(lake, spark.createDataFrame(drop, schema))
            found = lake.read("live", "race_order").select("race_id", "last_lap", "position", "elapsed_ms")
            assert sorted(map(tuple, found.collect())) == want


def test_windowed_laps_keep_one_row_a_race(spark, tmp_path):
    """Repeats count once, later laps of an open race are added, and those of a closed race dropped."""
    schema = "raceId long, driverId long, lap int, milliseconds int"
    races = spark.createDataFrame([(1, "2023-01-01"), (2, "2023-01-02"), (3, "2023-03-05")], "raceId long, date string")
    drops = [
        [(race, driver, lap, 100 * lap) for race in (1, 2) for driver in (1, 2) for lap in (1, 2, 3)]
        + [(1, 1, 3, 900), (1, 1, 3, None), (2, 9, 1, None)],
        [(1, 3, 1, 900), (1, 1, 1, 100), (1, 1, 2, 5), (3, 1, 1, None)],
        [(1, 4, 1, 900), (3, 1, 1, 5), (3, 1, 2, 70)],
    ]
    states = [[(1, 6, 200.0), (2, 7, 200.0)], [(1, 7, 300.0), (2, 7, 200.0), (3, 1, None)], [(1, 7, 300.0), (2, 7, 200.0), (3, 2, 70.0)]]
    for drop, want in zip(drops, states):
        spark.createDataFrame(drop, schema).write.mode("append").parquet(f"{tmp_path}/laps")
        laps = spark.readStream.schema(schema).parquet(f"{tmp_path}/laps")
        query = windowed_lap_times_stream(spark, laps, races, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        query.awaitTermination()
        kept = [sum(s["numRowsTotal"] for s in p["stateOperators"]) for p in query.recentProgress]
        assert max(kept) <= 3
        found = spark.read.parquet(f"{tmp_path}/out/live/lap_windows").select("race_id", "laps", "mean_ms")
        assert sorted(map(tuple, found.collect())) == want
