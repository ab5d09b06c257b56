"""The warehouse as it stands after every drop in a feed folder, built set-based.

A feed folder holds one Parquet file per raw dataset; fact rows carry the
``file_date`` of the drop that delivered them.  :class:`Replay` derives the
silver and gold tables that applying the drops one by one, in ascending
``file_date`` order, would leave - but with one shuffle per table instead of
one merge per drop.  Reports and checks read these frames, exactly as they
would read the stored tables.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.context import RunContext, utc_now
from pitwall.plans import gold, silver
from pitwall.sources.readers import read_feed

# Lineage values the catch-up run stamps when no other are given.
DEFAULT_DATA_SOURCE = "feed"
FIRST_DROP = "2021-03-21"


class Replay:
    """Silver and gold frames after all drops of the feed at ``feed_root``."""

    def __init__(
        self,
        spark: SparkSession,
        feed_root: str,
        data_source: str = DEFAULT_DATA_SOURCE,
        clock: dt.datetime | None = None,
        dimension_file_date: str = FIRST_DROP,
    ) -> None:
        self.spark = spark
        self.feed_root = feed_root
        self.clock = clock or utc_now()
        self.ctx = RunContext(data_source=data_source, file_date=None, clock=self.clock)
        self.dim_ctx = RunContext(data_source=data_source, file_date=dimension_file_date, clock=self.clock)

    def raw(self, name: str) -> DataFrame:
        """A raw feed table with its declared schema."""
        return read_feed(self.spark, self.feed_root, name)

    # ------------------------------------------------------------------ silver
    def dimension(self, name: str) -> DataFrame:
        """Silver dimension ``name`` (circuits, races, constructors, drivers)."""
        return silver.DIMENSION_CONFORM[name](self.raw(name), self.dim_ctx)

    @cached_property
    def staged_results(self) -> DataFrame:
        """Every drop's results after the in-drop dedupe, as conformed silver rows."""
        return silver.FACTS["results"].stage(self.raw("results"), self.ctx)

    def fact(self, name: str) -> DataFrame:
        """Silver fact table ``name`` after every drop."""
        spec = silver.FACTS[name]
        if name == "results":
            from pitwall.operators.upsert import replay_upserts

            return replay_upserts(None, self.staged_results, spec.keys, "file_date")
        return silver.replay_fact(spec, self.raw(name), self.ctx)

    @cached_property
    def drops(self) -> DataFrame:
        """Distinct ``file_date`` values of the results feed."""
        return self.raw("results").select("file_date").distinct()

    # ------------------------------------------------------------------ gold
    def race_results(self) -> DataFrame:
        """Gold race_results after every drop's upsert on (driver_id, race_id)."""
        return gold.replay_race_results(
            self.staged_results, self.dimension("races"), self.dimension("circuits"),
            self.dimension("drivers"), self.dimension("constructors"), self.clock,
        )

    def staged_calculated(self) -> DataFrame:
        """Top-ten rows each drop stages for the audited merge, with their drop date."""
        return gold.stage_calculated(
            self.staged_results, self.dimension("races"), self.dimension("drivers"), self.dimension("constructors")
        )

    def calculated_race_results(self) -> DataFrame:
        """Audited calculated_race_results after every drop."""
        return gold.replay_calculated(self.staged_calculated(), self.clock).select(*gold.CALCULATED_COLUMNS)

    def with_season(self, facts: DataFrame) -> DataFrame:
        """Facts inner-joined to silver races for ``race_year``, ``circuit_id`` and race order."""
        races = self.dimension("races").select("race_id", "race_year", "circuit_id", "round")
        return facts.join(races, "race_id")

    def races_raw_order(self) -> DataFrame:
        """Race id with season, circuit, date and round from the raw races feed."""
        return self.raw("races").select(
            F.col("raceId").alias("race_id"), F.col("year").alias("race_year"),
            F.col("circuitId").alias("circuit_id"), "date", "round",
        )
