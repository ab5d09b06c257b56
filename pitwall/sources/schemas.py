"""Declared schemas of the raw feed tables.

Reading with a declared schema skips inference (a second pass over the data)
and binds columns by name, so undeclared columns such as ``circuits.country``
are never read.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Raw feed schemas, one DDL string per dataset, in feed column order.
RAW_DDL: dict[str, str] = {
    "circuits": (
        "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, "
        "lat DOUBLE, lng DOUBLE, alt INT, url STRING"
    ),
    "races": (
        "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, "
        "date DATE, time STRING, url STRING"
    ),
    "constructors": (
        "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING"
    ),
    "drivers": (
        "driverId BIGINT, driverRef STRING, number INT, code STRING, "
        "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING"
    ),
    "results": (
        "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
        "grid INT, position INT, positionText STRING, positionOrder INT, points DOUBLE, "
        "laps INT, time STRING, milliseconds INT, fastestLap INT, rank INT, "
        "fastestLapTime STRING, fastestLapSpeed STRING, statusId INT, file_date STRING"
    ),
    "pit_stops": (
        "raceId BIGINT, driverId BIGINT, stop INT, lap INT, time STRING, duration STRING, "
        "milliseconds INT, file_date STRING"
    ),
    "lap_times": (
        "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, "
        "milliseconds INT, file_date STRING"
    ),
    "qualifying": (
        "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
        "position INT, q1 STRING, q2 STRING, q3 STRING, file_date STRING"
    ),
}

DIMENSIONS = ("circuits", "races", "constructors", "drivers")
FACTS = ("results", "pit_stops", "lap_times", "qualifying")


def raw_schema(name: str) -> StructType:
    """The declared schema of raw dataset ``name``."""
    return StructType.fromDDL(RAW_DDL[name])
