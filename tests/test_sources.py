"""Raw readers and conform operators on small files the tests write, odd rows included."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from pitwall.context import RunContext
from pitwall.functions.columns import decimal_or_null, lap_time_ms, modern_points, utc_start_timestamp
from pitwall.plans import silver
from pitwall.sources import readers
from pitwall.sources.schemas import RAW_DDL


def test_csv_typed_binds_by_position(spark, tmp_path):
    path = tmp_path / "races.csv"
    path.write_text(
        "raceId,year,round,circuitId,name,date,time,url\n"
        "1,2021,1,4,Opening Race,2021-03-28,15:00:00,http://x\n"
        "2,2021,2,5,Second,2021-04-18,TBC,http://y\n"
        "3,2021,three,5,Bad round,2021-04-25,,http://z\n"
    )
    df = readers.scan_csv_typed(spark, str(path), RAW_DDL["races"])
    rows = {r["raceId"]: r for r in df.collect()}
    assert rows[1]["year"] == 2021 and rows[1]["date"] == dt.date(2021, 3, 28)
    assert rows[3]["round"] is None and rows[3]["name"] == "Bad round"


def test_csv_by_header_ignores_extra_column(spark, tmp_path):
    path = tmp_path / "circuits.csv"
    # made-up circuits for the test, with an undeclared column in the middle
    path.write_text(
        "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
        "1,albert_park,Albert Park,Melbourne,Australia,-37.84,144.97,10,http://a\n"
        "2,x,Nowhere,Somewhere,Land,not-a-number,1.5,\\N,http://b\n"
    )
    df = readers.scan_csv_by_header(spark, str(path), RAW_DDL["circuits"])
    assert "country" not in df.columns
    rows = {r["circuitId"]: r for r in df.collect()}
    assert rows[1]["lat"] == -37.84 and rows[1]["alt"] == 10
    assert rows[2]["lat"] is None and rows[2]["alt"] is None and rows[2]["location"] == "Somewhere"


def test_csv_folder_of_headerless_parts(spark, tmp_path):
    folder = tmp_path / "lap_times"
    folder.mkdir()
    (folder / "part1.csv").write_text("841,20,1,1,1:38.109,98109\n841,20,2,1,1:33.006,93006\n")
    (folder / "part2.csv").write_text("841,1,1,2,1:39.000,99000\n")
    schema = "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT"
    df = readers.scan_csv_folder(spark, str(folder), schema)
    assert df.count() == 3
    assert df.agg(F.sum("milliseconds")).first()[0] == 98109 + 93006 + 99000


def test_json_lines_nested_and_permissive(spark, tmp_path):
    path = tmp_path / "results.json"
    lines = [
        {"resultId": 1, "raceId": 10, "driverId": 1, "points": 25, "positionText": "1", "file_date": "2021-03-21"},
        {"resultId": 2, "raceId": 10, "driverId": 2, "points": "7", "positionText": "R", "file_date": "2021-03-21"},
        {"resultId": None, "raceId": 10, "driverId": 3, "points": 4.5, "file_date": "2021-03-21"},
    ]
    path.write_text("\n".join(json.dumps(x) for x in lines) + "\n{broken json line\n")
    df = readers.scan_json_lines(spark, str(path), RAW_DDL["results"])
    rows = df.collect()
    assert len(rows) == 4
    by_id = {r["driverId"]: r for r in rows if r["driverId"] is not None}
    assert by_id[1]["points"] == 25.0 and by_id[3]["points"] == 4.5 and by_id[3]["resultId"] is None
    assert by_id[2]["positionText"] == "R"
    assert sum(1 for r in rows if all(v is None for v in r)) == 1

    drivers = tmp_path / "drivers.json"
    # made-up drivers for the test
    drivers.write_text(json.dumps({"driverId": 7, "driverRef": "x", "name": {"forename": " Élan", "surname": None}}))
    d = readers.scan_json_lines(spark, str(drivers), RAW_DDL["drivers"]).first()
    assert d["name"]["forename"] == " Élan" and d["name"]["surname"] is None


def test_json_multiline_documents(spark, tmp_path):
    folder = tmp_path / "qualifying"
    folder.mkdir()
    for i in range(2):
        docs = [{"qualifyId": i * 10 + j, "raceId": 5, "driverId": j, "constructorId": 1, "position": j, "q1": "1:26.572"}
                for j in range(3)]
        (folder / f"q{i}.json").write_text(json.dumps(docs, indent=2))
    df = readers.scan_json_multiline(spark, str(folder), RAW_DDL["qualifying"])
    assert df.count() == 6
    assert df.where(F.col("qualifyId").isNull()).count() == 0


def test_conform_drivers_full_name_keeps_text(spark):
    raw = spark.createDataFrame(
        [(1, "a", None, None, (" Ana ", "Silva"), None, "Brazilian ", None), (2, "b", 44, "HAM", ("Lewis", None), None,
                                                                               None, None)],
        RAW_DDL["drivers"],
    )
    ctx = RunContext(data_source="api", file_date="2021-03-21", clock=dt.datetime(2021, 3, 21, tzinfo=dt.timezone.utc))
    out = {r["driver_id"]: r for r in silver.conform_drivers(raw, ctx).collect()}
    assert out[1]["name"] == " Ana  Silva" and out[1]["nationality"] == "Brazilian "
    assert out[2]["name"] is None
    assert out[1]["file_date"] == "2021-03-21" and out[1]["data_source"] == "api"


def test_column_functions(spark):
    df = spark.createDataFrame(
        [("2021-03-28", "15:00:00", " 201.5 ", "1:26.572", 1), ("2021-03-28", "25:00:00", "\\N", " 1:26.572 ", 11),
         ("2021-03-28", "14:60:00", "", "86.572", None), ("2021-03-28", "1400", "n/a", "", 10)],
        "d STRING, t STRING, speed STRING, q STRING, pos INT",
    ).withColumn("d", F.to_date("d"))
    rows = df.select(
        utc_start_timestamp("d", "t").alias("ts"), decimal_or_null("speed").alias("sp"), lap_time_ms("q").alias("ms"),
        modern_points("pos").alias("pts"), F.date_format(utc_start_timestamp("d", "t"), "HH:mm").alias("hm"),
    ).collect()
    assert rows[0]["ts"] is not None and [r["ts"] for r in rows[1:]] == [None, None, None]
    assert [r["sp"] for r in rows] == [201.5, None, None, None]
    assert [r["ms"] for r in rows] == [86572, 86572, None, None]
    assert [r["pts"] for r in rows] == [25, 0, 0, 1]
