"""Sinks and the layered table store.

Tables live under one root per layer (``raw``, ``processed`` = silver,
``presentation`` = gold).  Writes that replace data which the same job reads
are staged first, so a job never overwrites the files it is scanning, and a
failed job leaves the old state readable.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# --------------------------------------------------------------------------- sinks


def cluster_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Bring the rows of a partition together, in as few files as their size allows.

    Adaptive execution splits large partition values over several tasks and
    lets small ones share a task.
    """
    return df.hint("rebalance", *partition_by)


def write_full(df: DataFrame, table: str, path: str | None = None) -> None:
    """Replace a catalog table (managed, or external when ``path`` is given)."""
    w = df.write.mode("overwrite").format("parquet")
    if path is not None:
        w = w.option("path", path)
    w.saveAsTable(table)


def write_partitioned(df: DataFrame, table: str, column: str, path: str | None = None) -> None:
    """Replace a catalog table stored with one folder per value of ``column``.

    Rows are clustered by the partition column first, so each folder gets one
    file per writing task instead of one per input partition.
    """
    w = cluster_for_write(df, [column]).write.mode("overwrite").format("parquet").partitionBy(column)
    if path is not None:
        w = w.option("path", path)
    w.saveAsTable(table)


def write_external(df: DataFrame, table: str, path: str, column: str) -> None:
    """A partitioned table at the caller's location, registered under ``table``."""
    write_partitioned(df, table, column, path)


def write_then_register(
    spark: SparkSession, df: DataFrame, table: str, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write Parquet files at ``path``, then bind ``table`` to that location.

    Partition folders are found by listing the location once.
    """
    rows = cluster_for_write(df, partition_by) if partition_by else df
    rows.write.mode("overwrite").parquet(path, partitionBy=list(partition_by) or None)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    create_table(spark, table, columns, path, partition_by)
    if partition_by:
        spark.catalog.recoverPartitions(table)
    return spark.table(table).select(*df.columns)


def export_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new Parquet location; fail, changing nothing, if it exists."""
    df.write.mode("errorifexists").parquet(path)


def create_table(spark: SparkSession, table: str, ddl: str, location: str | None = None,
                 partition_by: Sequence[str] = ()) -> None:
    """An empty typed Parquet table, created only if missing."""
    loc = f" LOCATION '{location}'" if location else ""
    part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet{part}{loc}")


def insert_select(df: DataFrame, table: str) -> None:
    """Append rows to ``table`` binding columns by position (``INSERT INTO ... SELECT``)."""
    df.write.insertInto(table, overwrite=False)


def list_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Partition values of a catalog table (``SHOW PARTITIONS``)."""
    return spark.sql(f"SHOW PARTITIONS {table}")


# --------------------------------------------------------------------------- layered store


class Lake:
    """Path-addressed tables under one root: ``<root>/<layer>/<table>``.

    Every replacement is staged to ``<root>/_staging/<uuid>`` first and then
    copied into place from the staged files, which cuts the lineage back to
    the table being replaced.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._staged: list[str] = []

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def exists(self, layer: str, table: str) -> bool:
        fs, p = self._fs(self.path(layer, table))
        return bool(fs.exists(p))

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file atomically: to a hidden temporary name, then rename."""
        fs, final = self._fs(path)
        jvm = self.spark.sparkContext._jvm
        tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
        out = fs.create(tmp, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        # One step: readers see the old text or the new, never none.
        overwrite = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        tmp, final = fs.makeQualified(tmp), fs.makeQualified(final)
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(final.toUri(), fs.getConf()).rename(tmp, final, overwrite)

    def read_text(self, path: str) -> str | None:
        """A small text file's content, or None if it does not exist."""
        fs, p = self._fs(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        jvm = self.spark.sparkContext._jvm
        try:
            return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _schema_file(self, layer: str, table: str) -> str:
        return f"{self.path(layer, table)}/_table_schema.json"

    def _save_schema(self, df: DataFrame, layer: str, table: str) -> None:
        self.write_text(self._schema_file(layer, table), df.schema.json())

    def stored_schema(self, layer: str, table: str) -> StructType | None:
        """The schema the table was written with (partition columns keep their type)."""
        text = self.read_text(self._schema_file(layer, table))
        return None if text is None else StructType.fromJson(json.loads(text))

    def read(self, layer: str, table: str, schema: StructType | None = None) -> DataFrame | None:
        """The table's current state, or None if it was never written.

        Partition columns come back with their written (or the given) type
        and in the table's column order, never re-inferred from folder names.
        """
        if not self.exists(layer, table):
            return None
        if schema is None:
            schema = self.stored_schema(layer, table)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.path(layer, table))
        if schema is not None:
            df = df.select(*schema.fieldNames())
        return df

    def staging_path(self) -> str:
        """A new staging folder, removed by :meth:`clear_staging`."""
        self._staged.append(f"{self.root}/_staging/{uuid.uuid4().hex}")
        return self._staged[-1]

    def clear_staging(self) -> None:
        """Delete the staging folders that this object made; frames over them can no longer be read."""
        while self._staged:
            fs, p = self._fs(self._staged.pop())
            fs.delete(p, True)

    def stage(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` to a fresh staging folder and return it read back."""
        path = self.staging_path()
        w = df.write.mode("errorifexists").format("parquet")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.save(path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def replace(self, df: DataFrame, layer: str, table: str, partition_by: Sequence[str] = ()) -> None:
        """Replace the whole table.

        A table that does not exist yet cannot be among the inputs, so it is
        written directly; an existing one is staged first.
        """
        source = self.stage(df) if self.exists(layer, table) else df
        self._write(source, layer, table, partition_by, dynamic=False)

    def write_staged(
        self, staged: DataFrame, layer: str, table: str, partition_by: Sequence[str] = (), dynamic: bool = False
    ) -> None:
        """Write rows already materialised by :meth:`stage` as the table, or as its partitions if ``dynamic``."""
        self._write(staged, layer, table, partition_by, dynamic)

    def read_partitions(
        self, layer: str, table: str, schema: StructType, column: str, values: Sequence[object]
    ) -> DataFrame | None:
        """Only the listed partitions of a table, addressed by path (no listing of the whole table).

        Missing partitions are skipped; None if none of them exists.
        """
        base = self.path(layer, table)
        paths = []
        for v in values:
            text = "__HIVE_DEFAULT_PARTITION__" if v is None else v
            fs, p = self._fs(f"{base}/{column}={text}")
            if fs.exists(p):
                paths.append(f"{base}/{column}={text}")
        if not paths:
            return None
        return self.spark.read.option("basePath", base).schema(schema).parquet(*paths).select(*schema.fieldNames())

    def overwrite_partitions(self, df: DataFrame, layer: str, table: str, partition_by: Sequence[str]) -> None:
        """Replace only the partitions present in ``df``; create the table if missing.

        Uses the writer's dynamic partition overwrite on a path, which leaves
        every other partition untouched.
        """
        staged = self.stage(df)
        self._write(staged, layer, table, partition_by, dynamic=True)

    def drop_partitions(self, layer: str, table: str, column: str, values: Sequence[object]) -> None:
        """Delete the folders of partitions that an update emptied (the data is superseded)."""
        for v in values:
            text = "__HIVE_DEFAULT_PARTITION__" if v is None else v
            fs, p = self._fs(f"{self.path(layer, table)}/{column}={text}")
            if fs.exists(p):
                fs.delete(p, True)

    def rewrite_where(
        self, layer: str, table: str, schema: StructType, partition_by: Sequence[str], condition, change
    ) -> None:
        """Rewrite in place only the partitions holding rows where ``condition`` is true.

        ``change`` maps the rows of those partitions to their next state (an
        update or a delete).  Partition values are the only thing collected to
        the driver; partitions the change empties are removed.
        """
        current = self.read(layer, table, schema)
        if current is None:
            raise FileNotFoundError(self.path(layer, table))
        if not partition_by:
            self.replace(change(current), layer, table)
            return
        hit = F.coalesce(condition, F.lit(False))
        touched = current.where(hit).select(*partition_by).distinct()
        if touched.isEmpty():
            return
        # A NULL partition value is a partition like any other.
        named = touched.select(*(F.col(c).alias(f"touched_{c}") for c in partition_by))
        same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"touched_{c}")) for c in partition_by))
        scope = current.join(named, same, "left_semi")
        staged = self.stage(change(scope).select(*schema.fieldNames()))
        before = {tuple(r) for r in touched.collect()}
        after = {tuple(r) for r in staged.select(*partition_by).distinct().collect()}
        self._write(staged, layer, table, partition_by, dynamic=True)
        if len(partition_by) == 1:
            self.drop_partitions(layer, table, partition_by[0], [v[0] for v in before - after])

    def _write(self, df: DataFrame, layer: str, table: str, partition_by: Sequence[str], dynamic: bool) -> None:
        out = df
        if partition_by:
            out = cluster_for_write(out, partition_by)
        w = out.write.mode("overwrite").format("parquet")
        if partition_by:
            w = w.partitionBy(*partition_by)
        if dynamic:
            w = w.option("partitionOverwriteMode", "dynamic")
        w.save(self.path(layer, table))
        self._save_schema(df, layer, table)


def new_lake(spark: SparkSession, root: str) -> Lake:
    """A :class:`Lake` rooted at ``root`` (created on a local file system)."""
    if "://" not in root:
        os.makedirs(root, exist_ok=True)
    return Lake(spark, root)
