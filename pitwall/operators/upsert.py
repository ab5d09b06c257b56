"""Row mutation as DataFrame operators: keyed upsert, audited merge and friends.

Each function returns the table's next state; a sink stores it.  The merge
rules are those of SQL ``MERGE`` with an equality condition on ``keys``:

* a NULL key never matches, so such source rows are always inserted;
* a stored key matched by two rows of one batch is an error;
* unmatched source rows are all inserted, repeats included, and every stored
  copy of a matched key is updated;
* stored rows missing from the source are kept.

:func:`replay_upserts` applies any number of ordered batches in one pass.  The
result equals applying them one at a time, but costs a single shuffle on the
key instead of one read and rewrite of the table per batch.  Rows whose key
has a NULL bypass the shuffle entirely, so a NULL-heavy feed cannot create a
hot partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ORDER = "__merge_order"
_GROUP = "__merge_group"
_WRITTEN = "__merge_written"
_CLOCK = "__merge_clock"

DUPLICATE_MATCH = "merge: several source rows of one batch match the same stored row"


def _any_null(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def _tag(target: DataFrame | None, source: DataFrame, batch_col: str | None) -> DataFrame:
    """Union target and source with an order marker: stored rows sort before every batch."""
    if batch_col is None:
        src_order = F.lit("1")
    else:
        src_order = F.concat(F.lit("1"), F.coalesce(F.col(batch_col).cast("string"), F.lit("")))
    src = source.withColumn(_ORDER, src_order)
    if target is None:
        return src
    tgt = target.withColumn(_ORDER, F.lit("0"))
    return tgt.unionByName(src)


def _group_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: the batch ordinal of each row, the batch count, and a duplicate-match check."""
    w = Window.partitionBy(*keys)
    wo = Window.partitionBy(*keys).orderBy(_ORDER)
    staged = df.withColumn(_GROUP, F.dense_rank().over(wo))
    n_groups = F.max(_GROUP).over(w)
    n_rows = F.count(F.lit(1)).over(w)
    n_first = F.sum(F.when(F.col(_GROUP) == 1, 1).otherwise(0)).over(w)
    return staged.withColumns(
        {"__n_groups": n_groups, "__bad": (n_rows - n_first) > (n_groups - 1)}
    )


def _count_equal_matches_once(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Drop repeats of equal rows in each key's batches after its first one."""
    own = Window.partitionBy(*keys, _ORDER).orderBy(*[F.col(c).asc_nulls_last() for c in columns])
    first = F.min(_ORDER).over(Window.partitionBy(*keys))
    ranked = df.withColumns({"__first": first, "__row": F.row_number().over(own), "__value": F.rank().over(own)})
    return ranked.where((F.col(_ORDER) == F.col("__first")) | (F.col("__row") == F.col("__value"))).drop(
        "__first", "__row", "__value"
    )


def _merge(tagged: DataFrame, keys: list[str], columns: list[str], duplicate_matches: str) -> DataFrame:
    """One state from rows that know the batch that first delivered their key (order) and the one that wrote them.

    The first batch of a key decides how many copies it has, and the last one what they hold.  The order
    of the key's first batch is returned besides.  No key may have a NULL.
    """
    if duplicate_matches == "equal":
        tagged = _count_equal_matches_once(tagged, keys, columns)
    elif duplicate_matches != "error":
        raise ValueError(f"duplicate_matches must be 'error' or 'equal', got {duplicate_matches!r}")
    # Nearly every key has one row, so all that is asked of its rows is found in one pass over them.
    ordered = Window.partitionBy(*keys).orderBy(_ORDER)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    values = [c for c in columns if c not in keys]
    rows = tagged.withColumns({
        "__first": F.min(_ORDER).over(whole),
        "__last": F.max(_WRITTEN).over(whole),
        "__latest": F.max_by(F.struct(*values), F.col(_WRITTEN)).over(whole),
        "__before": F.lag(_ORDER).over(ordered),
    })
    is_first = F.col(_ORDER) == F.col("__first")
    twice = ~is_first & (F.col(_ORDER) == F.col("__before"))
    survivors = rows.where(F.when(twice, F.raise_error(F.lit(DUPLICATE_MATCH))).otherwise(is_first))
    replaced = F.col("__last") > F.col("__first")
    return survivors.select(*(
        F.when(replaced, F.col("__latest")[c]).otherwise(F.col(c)).alias(c) if c in values else c for c in columns
    ), _ORDER)


def replay_upserts(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    batch_col: str | None = None,
    duplicate_matches: str = "error",
) -> DataFrame:
    """Apply ``source`` batches, in ascending ``batch_col`` order, as update-all/insert-all merges.

    With ``batch_col=None`` the whole source is one batch.  ``target`` is the
    stored state (or None for no table).  Source and target must have the same
    columns; the output has the target's (or source's) column order.

    ``duplicate_matches`` says what happens when one batch holds several rows
    for a key that is already stored: ``"error"`` (the SQL ``MERGE`` rule)
    fails the job; ``"equal"`` counts equal rows once, and fails only if they
    differ.
    """
    columns = (target if target is not None else source).columns
    tagged = _tag(target, source, batch_col).withColumn(_WRITTEN, F.col(_ORDER))
    merged = _merge(tagged.where(~_any_null(keys)), list(keys), columns, duplicate_matches)
    return merged.select(*columns).unionByName(tagged.where(_any_null(keys)).select(*columns))


def apply_drops(
    stored: DataFrame | None, drops: DataFrame, keys: Sequence[str], batch_col: str, duplicate_matches: str = "error",
    first_col: str = "first_date", together: str | None = None,
) -> DataFrame:
    """Upsert dated ``drops`` into a stored table, in whatever order they come.

    Every row keeps the drop that last wrote it in ``batch_col``, and the one
    that first delivered its key in ``first_col``.  So a late drop decides how
    many copies a key has only if it is older than the first, and what they
    hold only if it is newer than the last: the table is the same as if all
    drops had come in date order.

    ``together`` names a key column whose equal values are to end up in one
    task, so that the table can be written by it without another shuffle.
    """
    columns = drops.columns
    rows = drops.withColumn(first_col, F.lit(None).cast("string"))
    if stored is not None:
        rows = rows.unionByName(stored.select(*rows.columns))
    keyed, null_keyed = rows.where(~_any_null(keys)), rows.where(_any_null(keys))
    if together is not None:
        keyed, null_keyed = keyed.repartition(together), null_keyed.hint("rebalance", together)
    written = F.coalesce(F.col(batch_col).cast("string"), F.lit(""))
    order = F.coalesce(F.col(first_col), written)
    merged = _merge(keyed.withColumns({_ORDER: order, _WRITTEN: written}), list(keys), columns, duplicate_matches)
    return merged.withColumnRenamed(_ORDER, first_col).unionByName(null_keyed.withColumn(first_col, order))


def upsert_all(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One merge: matched rows take every source column, unmatched rows are inserted."""
    return replay_upserts(target, source, keys, None)


def upsert_audited(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    set_columns: Sequence[str],
    clock: dt.datetime | str,
    created_col: str = "created_date",
    updated_col: str = "updated_date",
    batch_col: str | None = None,
    timestamp_type: str = "timestamp",
) -> DataFrame:
    """Merge that updates only ``set_columns`` and stamps audit times.

    A match sets ``set_columns`` from the source and ``updated_col`` to the
    batch's clock; other columns keep their stored values.  An unmatched row is
    inserted with ``created_col`` = clock and ``updated_col`` NULL.  ``clock``
    is one instant for every batch, or the name of a source column holding each
    batch's instant.  Several batches replay in ``batch_col`` order.
    """
    keys = list(keys)
    clock_col = F.col(clock) if isinstance(clock, str) else F.lit(clock)
    src = source.withColumn(_CLOCK, clock_col.cast(timestamp_type))
    src = src.withColumns(
        {created_col: F.col(_CLOCK), updated_col: F.lit(None).cast(timestamp_type)}
    )
    columns = [c for c in (target.columns if target is not None else src.columns) if c != _CLOCK]
    if target is not None:
        src = src.select(*columns, _CLOCK)
        tgt = target.withColumn(_CLOCK, F.lit(None).cast(timestamp_type))
    else:
        src = src.select(*columns, _CLOCK)
        tgt = None
    tagged = _tag(tgt, src, batch_col)
    null_keyed = tagged.where(_any_null(keys)).select(*columns)
    keyed = _group_stats(tagged.where(~_any_null(keys)), keys)
    w = Window.partitionBy(*keys)
    later = F.col("__n_groups") > 1
    updates: dict[str, Column] = {
        c: F.when(later, F.max_by(F.col(c), F.col(_GROUP)).over(w)).otherwise(F.col(c)) for c in set_columns
    }
    updates[updated_col] = F.when(later, F.max_by(F.col(_CLOCK), F.col(_GROUP)).over(w)).otherwise(
        F.col(updated_col)
    )
    survivors = (
        keyed.withColumns(updates)
        .where(F.when(F.col("__bad"), F.raise_error(F.lit(DUPLICATE_MATCH))).otherwise(F.col(_GROUP) == 1))
        .select(*columns)
    )
    return survivors.unionByName(null_keyed)


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert source rows whose key matches no target row; matched rows change nothing.

    NULL keys never match, so such source rows are always inserted.
    """
    keys = list(keys)
    missing = source.join(target.select(*keys), on=keys, how="left_anti")
    return target.unionByName(missing.select(*target.columns))


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """``UPDATE ... SET col = expr WHERE condition`` as one projection.

    Expressions see the old row.  Rows where the condition is false or NULL
    keep their values.
    """
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns(
        {c: F.when(hit, expr.cast(df.schema[c].dataType)).otherwise(F.col(c)) for c, expr in assignments.items()}
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """``DELETE ... WHERE condition``: rows where it is true go; NULL (unknown) rows stay."""
    return df.where(~F.coalesce(condition, F.lit(False)))
