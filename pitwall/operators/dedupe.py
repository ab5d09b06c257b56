"""Deduplication and duplicate reporting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Most rows, about, that :func:`bring_together` gives to one task, so that a task sorts them in memory.
TASK_ROWS = 1_000_000


def bring_together(df: DataFrame, *columns: str) -> DataFrame:
    """Rows with equal ``columns`` in one task each; the number of tasks grows with that of the rows.

    The rows are counted for it, which costs little for stored tables.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // TASK_ROWS))
    return df.repartition(tasks, *columns)


def total_order(df: DataFrame, first: Sequence[Column] = ()) -> list[Column]:
    """``first`` then every column of ``df`` ascending with NULLs last: a total order on rows."""
    return [*first, *[F.col(f"`{c}`").asc_nulls_last() for c in df.columns]]


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column] = ()) -> DataFrame:
    """One row per key: the first row by ``order``, then by every column (deterministic).

    A window keeps the survivor choice repeatable, so a recomputed partition
    after an executor loss picks the same row.
    """
    w = Window.partitionBy(*keys).orderBy(*total_order(df, order))
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def latest_then_smallest(
    df: DataFrame, keys: Sequence[str], batch_col: str = "file_date", value_col: str = "milliseconds"
) -> DataFrame:
    """One row per key: from its latest batch, the row with the smallest value (NULL last).

    Used to count each lap or stop once when it was delivered twice or
    re-sent in a later drop.
    """
    order = [F.col(batch_col).desc_nulls_last(), F.col(value_col).asc_nulls_last()]
    return dedupe_by_key(df, keys, order)


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "rows") -> DataFrame:
    """Keys occurring more than once, with their row count (``GROUP BY ... HAVING count > 1``)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)
