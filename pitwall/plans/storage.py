"""Storage jobs: in-place row mutation, catalog tables, exports and partition listings.

The feed folder is the input; every job writes under a fresh folder below
the session's shared root and returns what it reads back from storage, so a
caller sees the stored state, not the plan that produced it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.context import new_run_dir
from pitwall.operators.upsert import delete_where, update_where
from pitwall.plans.replay import Replay
from pitwall.sources import tables
from pitwall.sources.readers import read_feed, scan_table_name, scan_table_path
from pitwall.sources.schemas import raw_schema
from pitwall.sources.tables import new_lake

# Results are stored by drop, so a mutation rewrites only the drops it touches.
RESULTS_PARTITION = ("file_date",)


def run_database(spark: SparkSession, name: str) -> str:
    """A catalog database for one run, located under the shared root (never the cwd)."""
    db = f"pitwall_{name}_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{new_run_dir(spark, name)}/catalog'")
    return db


def points_from_position(k: int) -> dict[str, Column]:
    """Assignment ``points = k - position``."""
    return {"points": F.lit(k) - F.col("position")}


def top_ten() -> Column:
    """Finishing position 1 to 10 (NULL position is unknown, so not matched)."""
    return F.col("position") <= 10


def update_points_where(spark: SparkSession, feed_root: str, k: int = 11) -> DataFrame:
    """Store the results feed, then rewrite points as ``k - position`` for top-ten rows in place."""
    lake = new_lake(spark, new_run_dir(spark, "update_points_where"))
    schema = raw_schema("results")
    lake.replace(read_feed(spark, feed_root, "results"), "raw", "results", RESULTS_PARTITION)
    lake.rewrite_where(
        "raw", "results", schema, RESULTS_PARTITION, top_ten(),
        lambda df: update_where(df, top_ten(), points_from_position(k)),
    )
    return lake.read("raw", "results", schema)


def delete_where_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Store the results feed, delete rows with position > 10, then rows with zero points, in place."""
    lake = new_lake(spark, new_run_dir(spark, "delete_where"))
    schema = raw_schema("results")
    lake.replace(read_feed(spark, feed_root, "results"), "raw", "results", RESULTS_PARTITION)
    for cond in (F.col("position") > 10, F.col("points") == 0):
        lake.rewrite_where("raw", "results", schema, RESULTS_PARTITION, cond, lambda df, c=cond: delete_where(df, c))
    return lake.read("raw", "results", schema)


def write_read_table(spark: SparkSession, feed_root: str) -> DataFrame:
    """Store silver circuits as a named Parquet table; read it back by name (and check by location)."""
    df = Replay(spark, feed_root).dimension("circuits")
    db = run_database(spark, "write_read_table")
    name = f"{db}.circuits"
    tables.write_full(df, name)
    by_name = scan_table_name(spark, name)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location").first()[1]
    by_path = scan_table_path(spark, location, by_name.schema)
    if by_name.exceptAll(by_path).union(by_path.exceptAll(by_name)).limit(1).count():
        raise AssertionError(f"{name} reads differently by name and by location {location}")
    return by_name


def write_partitioned_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Store results as a named table with one partition per constructorId; read back in declared order."""
    df = read_feed(spark, feed_root, "results")
    db = run_database(spark, "write_partitioned")
    name = f"{db}.results_by_constructor"
    tables.write_partitioned(df, name, "constructorId")
    return scan_table_name(spark, name).select(*df.columns)


def write_then_register_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Write races as files partitioned by year, then register the location as a table."""
    df = read_feed(spark, feed_root, "races")
    db = run_database(spark, "write_then_register")
    path = f"{new_run_dir(spark, 'write_then_register')}/races"
    return tables.write_then_register(spark, df, f"{db}.races", path, ["year"])


def export_parquet_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Export constructors to a new Parquet location and read the export back."""
    df = read_feed(spark, feed_root, "constructors")
    path = f"{new_run_dir(spark, 'export_parquet')}/constructors"
    tables.export_parquet(df, path)
    return scan_table_path(spark, path, df.schema)


def list_partitions_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Season partitions of silver races stored as an external table partitioned by race_year."""
    df = Replay(spark, feed_root).dimension("races")
    db = run_database(spark, "list_partitions")
    name = f"{db}.races"
    tables.write_external(df, name, f"{new_run_dir(spark, 'list_partitions')}/races", "race_year")
    parts = tables.list_partitions(spark, name)
    value = F.regexp_extract(F.col("partition"), r"^race_year=(.*)$", 1)
    return parts.select(
        F.when(value == "__HIVE_DEFAULT_PARTITION__", F.lit(None)).otherwise(value).cast("int").alias("race_year")
    )


# --------------------------------------------------------------------------- reference SQL
# Independent DuckDB formulations over the raw feed tables, used by the tests.

# Results with points rewritten as 11 - position for top-ten rows.
UPDATE_POINTS_WHERE_SQL = """
SELECT * REPLACE (CASE WHEN position <= 10 THEN CAST(11 - position AS DOUBLE) ELSE points END AS points)
FROM results"""

# Results without rows beyond tenth place or scoring zero; unknown conditions keep the row.
DELETE_WHERE_SQL = "SELECT * FROM results WHERE NOT coalesce(position > 10 OR points = 0, false)"

# Round trips return their input unchanged.
WRITE_PARTITIONED_SQL = "SELECT * FROM results"
WRITE_THEN_REGISTER_SQL = "SELECT * FROM races"
EXPORT_PARQUET_SQL = "SELECT * FROM constructors"

# Seasons present in the races feed.
LIST_PARTITIONS_SQL = "SELECT DISTINCT year AS race_year FROM races"
