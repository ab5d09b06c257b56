"""Versioned tables: a purge leaves no superseded value in any file, wherever it was stopped."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitwall.operators.history import VersionedTable, VersionError
from tests.helpers import rows_of_spark


def at(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)


def build(spark, root) -> VersionedTable:
    """Five versions; the names are made up."""
    ddl = "id BIGINT, name STRING, created DATE, updated DATE"
    table = VersionedTable.create(spark, str(root), ["id"], ddl, at(1))
    for day, rows in [(2, [(1, "secretname"), (2, "kept")]), (3, [(1, "newname"), (3, "gonename")])]:
        source = spark.createDataFrame(rows, "id BIGINT, name STRING")
        table.merge_audited(source, ["name"], at(day).date(), "created", "updated", at(day))
    table.delete_where(F.col("id") == 3, at(4))
    table.merge_audited(spark.createDataFrame([(4, "late")], "id BIGINT, name STRING"), ["name"], at(9).date(),
                        "created", "updated", at(9))
    return table


def stored_names(spark, root) -> set[str]:
    found = set()
    for path in root.rglob("*.parquet"):
        df = spark.read.parquet(str(path))
        found |= {r[0] for r in df.select("name").collect()} if "name" in df.columns else set()
    return found


@pytest.mark.parametrize("stopped", [False, True])
def test_purged_values_are_in_no_file(spark, tmp_path, monkeypatch, stopped):
    table = build(spark, tmp_path / "t")
    before = {v: rows_of_spark(table.version_as_of(v)) for v in (3, 4)}
    if stopped:
        with monkeypatch.context() as m:
            m.setattr(VersionedTable, "_erase", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
            with pytest.raises(RuntimeError):
                table.purge(retain_hours=48)
        # Deleted rows stay deleted although the old files are still there.
        assert rows_of_spark(table.version_as_of(3)) == before[3]
    assert table.purge(retain_hours=48) == 3
    assert {v: rows_of_spark(table.version_as_of(v)) for v in (3, 4)} == before
    assert stored_names(spark, tmp_path / "t") == {"newname", "kept", "late"}
    with pytest.raises(VersionError):
        table.version_as_of(2)
