"""Stamp lineage and load time on rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stamp_lineage(df: DataFrame, data_source: str, file_date: str | Column | None = None) -> DataFrame:
    """Add constant ``data_source`` and the drop's ``file_date``.

    ``file_date`` may be a column when many drops are processed in one pass; if
    it is None the input's own ``file_date`` column is kept.
    """
    out = df.withColumn("data_source", F.lit(data_source).cast("string"))
    if file_date is None:
        return out
    fd = file_date if isinstance(file_date, Column) else F.lit(file_date)
    return out.withColumn("file_date", fd.cast("string"))


def stamp_ingestion(df: DataFrame, clock: dt.datetime, name: str = "ingestion_date") -> DataFrame:
    """Add the run's instant as one literal timestamp for every row."""
    return df.withColumn(name, F.lit(clock).cast("timestamp"))
