"""Run context: where a job may write, the run's clock and its parameters."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

_ISO_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def validate_file_date(file_date: str) -> str:
    """Return ``file_date`` if it is an ISO calendar date ``yyyy-MM-dd``; raise otherwise.

    A drop date is pasted into paths and compared as text, so it is checked
    before any read or write happens.
    """
    if not isinstance(file_date, str) or not _ISO_DATE.match(file_date):
        raise ValueError(f"file_date must be an ISO date yyyy-MM-dd, got {file_date!r}")
    dt.date.fromisoformat(file_date)
    return file_date


def utc_now() -> dt.datetime:
    """The current instant as a timezone-aware UTC datetime, truncated to milliseconds."""
    now = dt.datetime.now(dt.timezone.utc)
    return now.replace(microsecond=now.microsecond // 1000 * 1000)


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0) -> dt.datetime:
    """A fixed UTC instant, for injected clocks."""
    return dt.datetime(year, month, day, hour, minute, second, tzinfo=dt.timezone.utc)


def shared_root(spark: SparkSession) -> str:
    """The shared folder that jobs may write intermediate and output tables into.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir``).  Only a
    local-mode session without one gets a fresh temporary folder, which is also
    registered as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="pitwall-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared root for one run of a job."""
    path = f"{shared_root(spark)}/pitwall-runs/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


@dataclass
class RunContext:
    """Parameters shared by the jobs of one run.

    ``clock`` is the run's instant; every timestamp a run stamps is this one
    literal value, so recomputing a lost partition gives the same rows.
    """

    data_source: str = ""
    file_date: str | None = None
    clock: dt.datetime = field(default_factory=utc_now)

    def __post_init__(self) -> None:
        if self.file_date is not None:
            validate_file_date(self.file_date)
