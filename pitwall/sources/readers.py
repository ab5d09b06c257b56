"""Scans: raw drops in CSV, JSON or Parquet, and stored tables by path or name.

Every reader takes a declared schema except :func:`scan_json_inferred`, which
exists for ad-hoc exploration.  Parse mode is Spark's ``PERMISSIVE`` default: a
value of the wrong type becomes NULL and the rest of the row survives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.context import validate_file_date
from pitwall.sources.schemas import raw_schema


#: Quoted CSV text can hold quotes (doubled), commas and line breaks.  Nothing between two commas is NULL and
#: ``""`` an empty text, which Spark tells apart only if NULL stands for a value that no text has.  A file is
#: read by one task, so large tables should come in several files.
QUOTED_TEXT = {"multiLine": True, "escape": '"', "nullValue": "\0\0"}


def _schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def scan_csv_typed(spark: SparkSession, path: str | list[str], schema: StructType | str) -> DataFrame:
    """CSV with a header row, typed by a declared schema (columns bind by position)."""
    return spark.read.schema(_schema(schema)).options(header=True, **QUOTED_TEXT).csv(path)


def scan_csv_untyped(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header row; every column is a string named by the header."""
    return spark.read.option("header", True).csv(path)


def scan_csv_by_header(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """CSV bound by header name, then each declared column ``try_cast`` to its type.

    Columns in the file but not in the schema are dropped; a declared column
    missing from the file is NULL.  A value that does not parse becomes NULL.
    """
    raw = scan_csv_untyped(spark, path)
    present = set(raw.columns)
    cols = []
    for f in _schema(schema).fields:
        if f.name in present:
            cols.append(F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(cols)


def scan_csv_folder(spark: SparkSession, folder: str | list[str], schema: StructType | str) -> DataFrame:
    """A folder, or several, of headerless CSV parts read as one table."""
    return spark.read.schema(_schema(schema)).options(header=False, **QUOTED_TEXT).csv(folder)


def scan_json_lines(spark: SparkSession, path: str | list[str], schema: StructType | str) -> DataFrame:
    """JSON lines, one object per line, bound by field name (nested structs allowed)."""
    return spark.read.schema(_schema(schema)).json(path)


def scan_json_multiline(spark: SparkSession, path: str | list[str], schema: StructType | str) -> DataFrame:
    """JSON documents spanning many lines (a file or a folder of files).

    A multi-line document cannot be split, so parallelism equals the file count.
    """
    return spark.read.schema(_schema(schema)).option("multiLine", True).json(path)


def scan_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with the schema inferred from all lines (costs an extra pass)."""
    return spark.read.option("samplingRatio", 1.0).json(path)


def scan_parquet(spark: SparkSession, root: str, name: str, schema: StructType | str | None = None) -> DataFrame:
    """Parquet ``<root>/<name>`` (a file or folder), with a declared schema if given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(_schema(schema))
    return reader.parquet(f"{root.rstrip('/')}/{name}")


def scan_table_path(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Current state of a stored table by its location."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(_schema(schema))
    return reader.parquet(path)


def scan_table_name(spark: SparkSession, name: str) -> DataFrame:
    """Current state of a catalog table by name."""
    return spark.table(name)


def drop_path(root: str, file_date: str, dataset: str) -> str:
    """Location of one dataset inside one dated drop: ``<root>/<file_date>/<dataset>``."""
    return f"{root.rstrip('/')}/{validate_file_date(file_date)}/{dataset}"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw feed table stored as Parquet, read with its declared schema."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    return spark.read.schema(raw_schema(name)).parquet(path)
