"""Warehouse tables by name, for SQL users, and a list of their columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.context import new_run_dir
from pitwall.plans import gold, silver
from pitwall.plans.refresh import (
    GOLD_TABLES, SENT_UNITS, SILVER_TABLES, TABLES, Warehouse, column_order, feed_drops, refresh_drops,
)
from pitwall.plans.replay import DEFAULT_DATA_SOURCE
from pitwall.sources.tables import create_table

#: The schema in which the tables of each layer are found.
SCHEMAS = {silver.SILVER: "silver", gold.GOLD: "gold"}


def _register_files(wh: Warehouse, name: str, layer: str, table: str, partition_by: tuple[str, ...]) -> None:
    """Bind ``name`` to the files of a stored table, all loads included."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in wh.lake.stored_schema(layer, table).fields)
    wh.spark.sql(f"DROP TABLE IF EXISTS {name}")
    create_table(wh.spark, name, columns, wh.lake.path(layer, table), partition_by)
    wh.spark.catalog.recoverPartitions(name)


def register(wh: Warehouse, schemas: dict[str, str] = SCHEMAS) -> dict[str, str]:
    """Make every silver and gold table readable by name, and return the names by table.

    The files of all loads are a table of their own (``<name>_loads``); the
    name itself is a view of the current rows.  Names that exist are bound
    anew, which is also how they follow later loads.
    """
    spark, names = wh.spark, {}
    for schema in schemas.values():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema} LOCATION '{wh.root}/catalog/{schema}'")
    for key in [*SILVER_TABLES, *GOLD_TABLES]:
        table, numbers = TABLES[key], wh.numbers(key)
        if not numbers:
            continue
        name = names[key] = f"{schemas[table.layer]}.{table.name}"
        _register_files(wh, f"{name}_loads", table.layer, table.name, ("load", *table.partition_by))
        columns = ", ".join(f"`{c}`" for c in column_order(spark, key))
        if table.unit is None:
            current = f"WHERE load = {wh.newest(key)}"
        else:
            _register_files(wh, f"{name}_units", "units", key, ("written",))
            current = f"""LEFT ANTI JOIN (
                SELECT unit, explode(slice(loads, 1, size(loads) - 1)) AS older FROM (
                    SELECT {table.unit} AS unit, array_sort(collect_set(load)) AS loads FROM {name}_units
                    WHERE load IN ({', '.join(map(str, numbers))}) GROUP BY {table.unit}
                ) WHERE size(loads) > 1
            ) AS replaced ON {table.unit} <=> unit AND load = older"""
            if wh.replaced(key, numbers).count() <= SENT_UNITS:
                columns = f"/*+ BROADCAST(replaced) */ {columns}"
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM {name}_loads {current}")
    return names


def list_columns(spark: SparkSession, schema: str, table: str) -> DataFrame:
    """Every column of a named table with its type, the number of rows and that of NULLs, in one scan."""
    rows = spark.table(f"{schema}.{table}")
    counts = [F.count_if(F.col(f.name).isNull()).alias(f"nulls_{i}") for i, f in enumerate(rows.schema.fields)]
    listed = F.explode(F.array(*(
        F.struct(
            F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), "rows",
            F.col(f"nulls_{i}").alias("nulls"),
        ) for i, f in enumerate(rows.schema.fields)
    )))
    return rows.agg(F.count("*").alias("rows"), *counts).select(listed.alias("c")).select(
        F.lit(schema).alias("layer"), F.lit(table).alias("table_name"), "c.*"
    )


def warehouse_catalog(spark: SparkSession, feed_root: str) -> DataFrame:
    """All columns of a warehouse that every drop of the feed has been applied to, read by name."""
    wh, drops = Warehouse(spark, new_run_dir(spark, "warehouse_catalog")), feed_drops(spark, feed_root)
    for part in (drops[:-1], drops[-1:]):
        refresh_drops(wh, feed_root, part, DEFAULT_DATA_SOURCE)
    return reduce(DataFrame.unionByName, (list_columns(spark, *name.split(".")) for name in register(wh).values()))
