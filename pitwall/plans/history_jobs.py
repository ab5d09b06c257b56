"""Jobs that put existing tables under version tracking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pitwall.context import new_run_dir, utc_now
from pitwall.operators.history import VersionedTable
from pitwall.sources.readers import read_feed


def adopt_parquet(
    spark: SparkSession, source_path: str, root: str, keys: list[str], clock: dt.datetime | None = None
) -> VersionedTable:
    """Make the Parquet table at ``source_path`` version 0 of a tracked table at ``root``.

    The rows are copied; the source files are left as they were.
    """
    source = spark.read.parquet(source_path)
    return VersionedTable.adopt(spark, root, keys, source, clock or utc_now())


def adopt_parquet_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Track the drivers feed as version 0 of a new versioned table and read that version."""
    source = read_feed(spark, feed_root, "drivers")
    root = f"{new_run_dir(spark, 'adopt_parquet')}/drivers"
    table = VersionedTable.adopt(spark, root, ["driverId"], source, utc_now())
    return table.version_as_of(0)
