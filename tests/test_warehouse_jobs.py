"""Past states of the standings, their change by one drop, and the tables by name."""

from __future__ import annotations

import re

import pytest

from pitwall.plans import catalog, jobs
from pitwall.plans.refresh import (
    GOLD_TABLES, SILVER_TABLES, TABLES, Warehouse, apply_to, as_of_date, feed_drops, refresh_drops,
)
from pitwall.sources.schemas import raw_schema
from tests.helpers import assert_same_bag, duck, rows_of_spark


def test_standings_as_of_a_date(spark, feed, odd_feed):
    for root in (feed, odd_feed):
        assert_same_bag(jobs.standings_as_of_drop(spark, root), duck(root, jobs.STANDINGS_AS_OF_SQL))


def test_every_drop_of_one_load_stays_readable(spark, small_feed, tmp_path):
    """The states written by one load of many drops equal those of one load a drop."""
    drops, tables = feed_drops(spark, small_feed, ["results"])[:6], ["race_results", "driver_standings"]
    once, each = Warehouse(spark, str(tmp_path / "once")), Warehouse(spark, str(tmp_path / "each"))
    refresh_drops(once, small_feed, drops, tables=tables)
    for drop in drops:
        refresh_drops(each, small_feed, [drop], tables=tables)
        assert rows_of_spark(each.read("driver_standings")) == rows_of_spark(as_of_date(once, "driver_standings", drop))
    with pytest.raises(ValueError):
        as_of_date(once, "driver_standings", "2001-01-01")


def test_standings_change_for_drop(spark, feed):
    assert_same_bag(jobs.standings_change_for_drop(spark, feed), duck(feed, jobs.STANDINGS_CHANGE_SQL))


def test_one_table_is_refreshed_without_the_others(spark, small_feed, tmp_path):
    wh, drops = Warehouse(spark, str(tmp_path / "wh")), feed_drops(spark, small_feed, ["results"])
    refresh_drops(wh, small_feed, drops[:-1], tables=["race_results", "driver_standings"])
    refresh_drops(wh, small_feed, drops[-1:], tables=["race_results"])
    files = lambda: {str(p) for p in tmp_path.rglob("*.parquet")}
    before = files()
    refresh_drops(wh, small_feed, drops[-1:], tables=["driver_standings"])
    new = {re.search("/wh/([^=]+)/", name)[1] for name in files() - before}
    assert new == {"presentation/driver_standings", "units/driver_standings"}
    written = spark.read.parquet(f"{wh.root}/presentation/driver_standings/load={max(wh.numbers('driver_standings'))}")
    touched = wh.read("race_results").where(f"file_date = '{drops[-1]}'").select("race_year").distinct()
    assert rows_of_spark(written.select("race_year").distinct()) == rows_of_spark(touched)


def test_catalog_lists_every_column_by_name(spark, small_feed):
    listed = catalog.warehouse_catalog(spark, small_feed).collect()
    found = {(r.layer, r.table_name, r.column_name): r for r in listed}
    assert len(found) == len(listed)
    layers = {"processed": "silver", "presentation": "gold"}
    names = {(layers[TABLES[k].layer], TABLES[k].name) for k in [*SILVER_TABLES, *GOLD_TABLES]}
    assert {key[:2] for key in found} == names
    for schema, name in names:
        rows = spark.sql(f"SELECT * FROM {schema}.{name}")
        total = rows.count()
        for field in rows.schema.fields:
            r = found[schema, name, field.name]
            assert (r.data_type, r.rows) == (field.dataType.simpleString(), total)
            assert r.nulls == rows.where(f"`{field.name}` IS NULL").count()
    assert_same_bag(spark.table("gold.driver_standings"), duck(small_feed, jobs.DRIVER_STANDINGS_SQL))


def test_tables_are_read_without_moving_their_rows(spark, tmp_path):
    """Made-up laps of two races, one of which a second drop corrects."""
    laps = {"2021-03-21": [(1, 1, 1, 1, "1:30", 90), (2, 1, 1, 1, "1:31", 91)], "2021-03-28": [(2, 1, 1, 1, "1:32", 92)]}
    wh = Warehouse(spark, str(tmp_path / "wh"))

    def feed(name, drops):
        return spark.createDataFrame([(*lap, drop) for drop in drops for lap in laps[drop]], raw_schema(name))

    for drop in laps:
        apply_to(wh, feed, [drop], ["lap_times"])
    name = catalog.register(wh, {"processed": "read_silver", "presentation": "read_gold"})["lap_times"]
    for rows in (spark.table(name), wh.read("lap_times")):
        assert sorted((r.race_id, r.milliseconds) for r in rows.collect()) == [(1, 90), (2, 92)]
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
