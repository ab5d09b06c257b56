"""Keep the warehouse current from feeds read as streams.

Each feed is a folder that receives the Parquet files of weekly drops.  A
stream reads what has arrived since its last run, and every micro-batch
becomes a load like those of the batch refresh.  The warehouse records the
drops of its loads, so whatever checkpoint a stream starts from, a drop that
was applied is skipped, a load that was cut short is made anew, and every drop
takes effect exactly once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.plans.refresh import Load, Warehouse
from pitwall.sources.readers import read_feed
from pitwall.sources.schemas import raw_schema

def feed_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw feed ``name`` arriving as Parquet files in ``folder``, oldest file first."""
    reader = spark.readStream.schema(raw_schema(name))
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def apply_batch(
    wh: Warehouse, name: str, batch: DataFrame, data_source: str, clock: dt.datetime | None = None,
    dims_feed: str | None = None,
) -> None:
    """Upsert the drops in ``batch`` that are not in the warehouse yet into silver ``name``.

    With ``dims_feed`` (results only) gold race_results and the standings of
    the seasons touched are refreshed too.  More rows for an applied drop are
    an error, as its repeats could no longer be told from corrections.
    """
    rows = {r.file_date: r["count"] for r in batch.groupBy("file_date").count().collect()}
    known = {drop: n for load in wh.loads() if name in load["tables"] for drop, n in load["rows"].items()}
    # A drop that was withdrawn may come again in a corrected form.
    done = wh.completed(name)
    changed = [d for d, n in rows.items() if d in done and known.get(d, n) != n]
    if changed:
        raise ValueError(f"drops that were applied before came again with other rows: {sorted(changed)}")
    new = sorted(set(rows) - done)
    if not new:
        return

    def feed(dataset: str, drops: list[str]) -> DataFrame:
        if dataset == name:
            return batch.where(F.col("file_date").isin(drops))
        return read_feed(wh.spark, dims_feed, dataset)

    gold = [] if dims_feed is None else ["race_results", "driver_standings", "constructor_standings"]
    Load(wh, feed, new, [name, *gold], data_source, clock).run({d: rows[d] for d in new})


def upsert_stream(
    spark: SparkSession,
    source_folder: str,
    name: str,
    warehouse_root: str,
    checkpoint: str,
    data_source: str = "",
    dims_feed: str | None = None,
    clock: dt.datetime | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start a stream that upserts each arriving drop of fact ``name`` into the warehouse.

    Runs until the folder has no unread files (``availableNow``); starting it
    again with the same ``checkpoint`` resumes after the last committed batch.
    The files of one drop must arrive together and fit in one trigger.
    """
    wh = Warehouse(spark, warehouse_root)
    return (
        feed_stream(spark, source_folder, name, files_per_trigger)
        .writeStream.foreachBatch(
            lambda batch, _: apply_batch(wh, name, batch, data_source, clock, dims_feed)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_upsert_stream(spark: SparkSession, source_folder: str, name: str, warehouse_root: str, checkpoint: str,
                      **kwargs) -> Warehouse:
    """Run :func:`upsert_stream` until the folder is drained and return the warehouse."""
    q = upsert_stream(spark, source_folder, name, warehouse_root, checkpoint, **kwargs)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return Warehouse(spark, warehouse_root)
