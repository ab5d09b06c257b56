"""Versioned tables on plain Parquet: every write is a numbered, timestamped version.

A versioned table is two Parquet folders under one root:

* ``changes`` - append-only, partitioned by ``_version``.  A version's folder
  holds the rows it inserted or rewrote, and a tombstone (``_deleted``) per
  row it removed.  Unchanged rows are never copied.
* ``history`` - one row per version: number, time, operation and counts.  It
  is written last, so a version without its history row does not exist and
  its partial change folder is ignored.

The state at version ``v`` is, per key, the rows of the latest version at or
before ``v`` that touched the key, unless that version deleted it.  One
shuffle on the key computes it; :meth:`VersionedTable.purge` bounds the work
by folding old versions into one snapshot and deleting their files.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from pitwall.operators.upsert import upsert_audited

VERSION = "_version"
DELETED = "_deleted"

HISTORY_DDL = (
    "version BIGINT, written_at TIMESTAMP, operation STRING, inserted BIGINT, updated BIGINT, "
    "deleted BIGINT, rows BIGINT"
)
RETENTION_DDL = "min_readable BIGINT, purged_at TIMESTAMP"


class VersionError(ValueError):
    """A version or instant that cannot be read: unknown, purged or before the table existed."""


class VersionedTable:
    """A keyed Parquet table with a readable history of versions."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], schema: StructType) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self._staged: str | None = None

    # ------------------------------------------------------------------ paths and metadata
    @property
    def changes_path(self) -> str:
        return f"{self.root}/changes"

    @property
    def history_path(self) -> str:
        return f"{self.root}/history"

    @property
    def retention_path(self) -> str:
        return f"{self.root}/retention"

    def _snapshot_path(self, version: int) -> str:
        return f"{self.root}/snapshots/{version}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def _change_schema(self) -> StructType:
        s = StructType(list(self.schema.fields))
        return s.add(DELETED, BooleanType()).add(VERSION, LongType())

    def history(self) -> DataFrame:
        """One row per version: version, written_at, operation, inserted, updated, deleted, rows."""
        if not self._exists(self.history_path):
            return self.spark.createDataFrame([], HISTORY_DDL)
        return self.spark.read.schema(HISTORY_DDL).parquet(self.history_path)

    def latest_version(self) -> int | None:
        row = self.history().agg(F.max("version")).first()
        return None if row is None or row[0] is None else int(row[0])

    def min_readable(self) -> int:
        if not self._exists(self.retention_path):
            return 0
        row = self.spark.read.schema(RETENTION_DDL).parquet(self.retention_path).agg(F.max("min_readable")).first()
        return 0 if row[0] is None else int(row[0])

    # ------------------------------------------------------------------ creation
    @classmethod
    def create(
        cls, spark: SparkSession, root: str, keys: Sequence[str], schema: StructType | str, clock: dt.datetime
    ) -> VersionedTable:
        """An empty table: version 0, operation CREATE."""
        s = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        t = cls(spark, root, keys, s)
        if t.latest_version() is None:
            t._commit(spark.createDataFrame([], t._change_schema()), 0, "CREATE", clock, 0, 0, 0, 0)
        return t

    @classmethod
    def adopt(
        cls, spark: SparkSession, root: str, keys: Sequence[str], source: DataFrame, clock: dt.datetime
    ) -> VersionedTable:
        """Copy an untracked table into a new versioned table as version 0 (operation CONVERT).

        The source files are only read; the copy is the tracked table.
        """
        t = cls(spark, root, keys, source.schema)
        if t.latest_version() is not None:
            raise VersionError(f"{root} is already a versioned table")
        rows = source.withColumn(DELETED, F.lit(False)).withColumn(VERSION, F.lit(0).cast("bigint"))
        rows.write.mode("errorifexists").partitionBy(VERSION).parquet(t.changes_path)
        n = t.spark.read.schema(t._change_schema()).parquet(t.changes_path).count()
        t._write_history(0, "CONVERT", clock, n, 0, 0, n)
        return t

    # ------------------------------------------------------------------ reading
    def _check_readable(self, version: int) -> None:
        latest = self.latest_version()
        if latest is None or version < 0 or version > latest:
            raise VersionError(f"version {version} does not exist (latest is {latest})")
        if version < self.min_readable():
            raise VersionError(f"version {version} was purged (oldest readable is {self.min_readable()})")

    def _changes(self) -> DataFrame:
        """All changes that count: the snapshot that a purge left, if any, and what was written after it."""
        if not self._exists(self.changes_path):
            return self.spark.createDataFrame([], self._change_schema())
        changes = self.spark.read.schema(self._change_schema()).parquet(self.changes_path)
        oldest = self.min_readable()
        if not self._exists(self._snapshot_path(oldest)):
            return changes
        snapshot = self.spark.read.schema(self.schema).parquet(self._snapshot_path(oldest)).withColumns(
            {DELETED: F.lit(False), VERSION: F.lit(oldest).cast("bigint")}
        )
        return snapshot.unionByName(changes.where(F.col(VERSION) > F.lit(oldest)))

    def version_as_of(self, version: int) -> DataFrame:
        """The rows the table held right after ``version``; unknown or purged versions raise."""
        self._check_readable(version)
        upto = self._changes().where(F.col(VERSION) <= F.lit(version))
        w = Window.partitionBy(*self.keys)
        latest = upto.withColumn("__top", F.max(VERSION).over(w)).where(F.col(VERSION) == F.col("__top"))
        return latest.where(~F.col(DELETED)).select(*self.schema.fieldNames())

    def current(self) -> DataFrame:
        latest = self.latest_version()
        if latest is None:
            raise VersionError("table has no versions")
        return self.version_as_of(latest)

    def version_at(self, instant: dt.datetime) -> int:
        """The last version written at or before ``instant``."""
        row = self.history().where(F.col("written_at") <= F.lit(instant)).agg(F.max("version")).first()
        if row is None or row[0] is None:
            raise VersionError(f"no version was written at or before {instant}")
        return int(row[0])

    def timestamp_as_of(self, instant: dt.datetime) -> DataFrame:
        """The state of the last version written at or before ``instant``."""
        return self.version_as_of(self.version_at(instant))

    # ------------------------------------------------------------------ writing
    def _write_history(self, version: int, op: str, clock: dt.datetime, ins: int, upd: int, dele: int,
                       rows: int) -> None:
        row = [(version, clock, op, ins, upd, dele, rows)]
        self.spark.createDataFrame(row, HISTORY_DDL).coalesce(1).write.mode("append").parquet(self.history_path)

    def _commit(self, changes: DataFrame, version: int, op: str, clock: dt.datetime, ins: int, upd: int,
                dele: int, rows: int) -> None:
        """Write the version's change folder, then its history row."""
        folder = f"{self.changes_path}/{VERSION}={version}"
        fs, p = self._fs(folder)
        if fs.exists(p):
            fs.delete(p, True)
        changes.select(*self.schema.fieldNames(), DELETED).write.mode("errorifexists").parquet(folder)
        self._write_history(version, op, clock, ins, upd, dele, rows)
        if self._staged:
            fs, p = self._fs(self._staged)
            fs.delete(p, True)
            self._staged = None

    def _next(self) -> tuple[int, int]:
        latest = self.latest_version()
        if latest is None:
            raise VersionError("create the table first")
        rows = self.history().where(F.col("version") == latest).first()["rows"]
        return latest + 1, int(rows)

    def merge_audited(
        self,
        source: DataFrame,
        set_columns: Sequence[str],
        clock: dt.datetime | dt.date,
        created_col: str,
        updated_col: str,
        written_at: dt.datetime,
        audit_type: str = "date",
    ) -> int:
        """Audited merge of ``source`` on the keys as a new version (operation MERGE).

        Matches update ``set_columns`` and ``updated_col``; other rows are
        inserted with ``created_col``.  Only rows of the source's keys are
        read back from the table and rewritten.
        """
        version, rows = self._next()
        src_keys = source.select(*self.keys).dropna()
        scope = self.current().join(src_keys, self.keys, "left_semi")
        src = source
        for c in (created_col, updated_col):
            if c not in src.columns:
                src = src.withColumn(c, F.lit(None).cast(audit_type))
        src = src.select(*self.schema.fieldNames())
        merged = upsert_audited(scope, src, self.keys, set_columns, clock, created_col, updated_col,
                                timestamp_type=audit_type)
        staged = self._stage(merged.withColumn(DELETED, F.lit(False)))
        stored_keys = scope.select(*self.keys).distinct()
        matched = source.join(stored_keys, self.keys, "left_semi").count()
        total = source.count()
        inserted = total - matched
        self._commit(staged, version, "MERGE", written_at, inserted, matched, 0, rows + inserted)
        return version

    def delete_where(self, condition: Column, written_at: dt.datetime) -> int:
        """Delete rows where ``condition`` is true as a new version (operation DELETE)."""
        version, rows = self._next()
        gone = self._stage(self.current().where(F.coalesce(condition, F.lit(False))).withColumn(DELETED, F.lit(True)))
        n = gone.count()
        self._commit(gone, version, "DELETE", written_at, 0, 0, n, rows - n)
        return version

    def restore_rows(self, version: int, written_at: dt.datetime) -> int:
        """Insert the rows of ``version`` whose key is missing now (operation MERGE); current rows stay."""
        old = self.version_as_of(version)
        nxt, rows = self._next()
        missing = self._stage(old.join(self.current().select(*self.keys), self.keys, "left_anti")
                              .withColumn(DELETED, F.lit(False)))
        n = missing.count()
        self._commit(missing, nxt, "MERGE", written_at, n, 0, 0, rows + n)
        return nxt

    def _stage(self, df: DataFrame) -> DataFrame:
        """Materialise a change set (it may read the table being written) until the next commit."""
        self._staged = f"{self.root}/_staging/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(self._staged)
        return self.spark.read.schema(df.schema).parquet(self._staged)

    # ------------------------------------------------------------------ retention
    def purge(self, retain_hours: float = 168.0, now: dt.datetime | None = None) -> int:
        """Erase versions superseded before the retention horizon; returns the oldest readable version.

        The horizon is the latest version's time (or ``now``) minus
        ``retain_hours``.  The last version at or before it becomes a full
        snapshot; its changes and all earlier ones are deleted, so superseded
        values are gone from storage, and reading older versions raises.  A
        purge that was cut short is completed by the next one.
        """
        hist = self.history()
        latest_time = hist.agg(F.max("written_at")).first()[0]
        end = now or latest_time
        horizon = end - dt.timedelta(hours=retain_hours)
        try:
            keep = self.version_at(horizon)
        except VersionError:
            return self.min_readable()
        oldest = self.min_readable()
        if keep <= oldest:
            if self._exists(self._snapshot_path(oldest)):
                self._erase(oldest)
            return oldest
        # The snapshot counts from the moment its retention row exists; a stop before or after loses nothing.
        self.version_as_of(keep).write.mode("overwrite").parquet(self._snapshot_path(keep))
        self.spark.createDataFrame([(keep, end)], RETENTION_DDL).coalesce(1).write.mode("append").parquet(
            self.retention_path
        )
        self._erase(keep)
        return keep

    def _erase(self, oldest: int) -> None:
        """Delete what the snapshot of ``oldest`` replaces: its changes, all earlier ones and older snapshots."""
        for v in range(oldest + 1):
            for path in [f"{self.changes_path}/{VERSION}={v}", *([self._snapshot_path(v)] if v < oldest else [])]:
                fs, p = self._fs(path)
                if fs.exists(p):
                    fs.delete(p, True)

    def readable_versions(self) -> DataFrame:
        """Versions that can still be read, with the row count each one holds."""
        return self.history().where(F.col("version") >= F.lit(self.min_readable())).select("version", "rows")


def merge_daily_snapshots(
    table: VersionedTable,
    snapshots: DataFrame,
    day_col: str,
    clocks: dict[object, dt.datetime],
    set_columns: Sequence[str],
    created_col: str,
    updated_col: str,
) -> list[int]:
    """Merge each day's snapshot, in day order, as its own audited version.

    ``clocks`` gives each day's instant; the audit columns get its date.  The
    list of days is the only thing collected to the driver.
    """
    days = sorted(r[0] for r in snapshots.select(day_col).distinct().collect())
    versions = []
    for day in days:
        clock = clocks[day]
        rows = snapshots.where(F.col(day_col) == F.lit(day)).drop(day_col)
        versions.append(table.merge_audited(rows, set_columns, clock.date(), created_col, updated_col, clock))
    return versions
