"""Storage jobs: mutation laws, round trips and refusal to overwrite."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitwall.plans import storage
from pitwall.sources import tables
from pitwall.sources.readers import read_feed
from tests.helpers import assert_same_bag, duck, rows_of_spark


def test_update_points_where_matches_sql(spark, feed):
    assert_same_bag(storage.update_points_where(spark, feed), duck(feed, storage.UPDATE_POINTS_WHERE_SQL))


def test_update_points_where_is_idempotent(spark, small_feed):
    once = storage.update_points_where(spark, small_feed)
    assert rows_of_spark(once) == rows_of_spark(storage.update_points_where(spark, small_feed))


def test_delete_where_matches_law(spark, feed):
    assert_same_bag(storage.delete_where_job(spark, feed), duck(feed, storage.DELETE_WHERE_SQL))


def test_write_partitioned_round_trip(spark, feed):
    got = storage.write_partitioned_job(spark, feed)
    src = read_feed(spark, feed, "results")
    assert got.schema == src.schema
    assert rows_of_spark(got) == rows_of_spark(src)


def test_write_then_register_round_trip(spark, feed):
    got = storage.write_then_register_job(spark, feed)
    src = read_feed(spark, feed, "races")
    assert got.schema == src.schema
    assert rows_of_spark(got) == rows_of_spark(src)


def test_write_read_table(spark, feed):
    got = storage.write_read_table(spark, feed)
    assert got.columns[:3] == ["circuit_id", "circuit_ref", "name"]
    assert got.count() == read_feed(spark, feed, "circuits").count()


def test_export_refuses_existing_path(spark, feed, tmp_path):
    df = read_feed(spark, feed, "constructors")
    target = str(tmp_path / "out")
    tables.export_parquet(df, target)
    with pytest.raises(Exception):
        tables.export_parquet(df, target)
    assert rows_of_spark(spark.read.parquet(target)) == rows_of_spark(df)
    assert rows_of_spark(storage.export_parquet_job(spark, feed)) == rows_of_spark(df)


def test_list_partitions(spark, feed):
    got = sorted(r[0] for r in storage.list_partitions_job(spark, feed).collect())
    want = sorted(r[0] for r in read_feed(spark, feed, "races").select("year").distinct().collect())
    assert got == want


def test_rewrite_removes_emptied_partitions(spark, tmp_path):
    lake = tables.new_lake(spark, str(tmp_path / "lake"))
    df = spark.createDataFrame([(1, "a", 5), (1, "b", 0), (2, "c", 0)], "k INT, v STRING, p INT")
    lake.replace(df, "l", "t", ("k",))
    lake.rewrite_where("l", "t", df.schema, ("k",), F.col("p") == 0, lambda d: d.where(~(F.col("p") == 0)))
    assert sorted(tuple(r) for r in lake.read("l", "t", df.schema).collect()) == [(1, "a", 5)]
    assert not (tmp_path / "lake" / "l" / "t" / "k=2").exists()


def test_rewrite_keeps_other_rows_without_a_partition_value(spark, tmp_path):
    lake = tables.new_lake(spark, str(tmp_path / "lake"))
    df = spark.createDataFrame([(None, "a", 5), (None, "b", 0), (2, "c", 1)], "k INT, v STRING, p INT")
    lake.replace(df, "l", "t", ("k",))
    lake.rewrite_where("l", "t", df.schema, ("k",), F.col("p") == 0, lambda d: d.where(~(F.col("p") == 0)))
    assert rows_of_spark(lake.read("l", "t", df.schema)) == [(2, "c", 1), (None, "a", 5)]
