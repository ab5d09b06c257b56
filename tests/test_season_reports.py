"""Season reports against SQL, and a standings check that notices an altered row."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitwall.plans import season_reports as reports
from tests.helpers import assert_same_bag, duck


def test_reports_match_sql(spark, feed):
    assert_same_bag(reports.qualifying_progression(spark, feed), duck(feed, reports.QUALIFYING_PROGRESSION_SQL))
    assert_same_bag(reports.points_streaks(spark, feed), duck(feed, reports.POINTS_STREAKS_SQL))
    stops = reports.pit_stop_strategy(spark, feed)
    assert stops.where(F.size("stop_laps") != F.col("stops") * F.col("drivers")).isEmpty()
    laps = F.aggregate("stop_laps", F.lit(0).cast("long"), lambda total, lap: total + lap)
    summed = stops.select("race_id", "stops", "drivers", laps.alias("laps"))
    assert_same_bag(summed, duck(feed, reports.PIT_STOP_STRATEGY_SQL))


def test_lead_history_matches_sql(spark, feed):
    rows = reports.championship_lead_history(spark, feed)
    assert_same_bag(
        rows.withColumn("leaders", F.array_join("leaders", ",")), duck(feed, reports.CHAMPIONSHIP_LEAD_HISTORY_SQL)
    )


def test_lead_history_with_ties_and_missed_races(spark):
    rows = spark.createDataFrame([
        (1, 7, 10.0, 1), (1, 8, 10.0, 2), (2, 8, 0.0, 1), (3, 9, 10.0, 1), (3, None, 99.0, 1), (4, 9, 5.0, 2),
    ], "race_id long, driver_id long, points double, position int").selectExpr(
        "*", "2020 AS race_year", "DATE'2020-01-01' AS date", "cast(race_id AS int) AS round"
    )
    found = {r.race_id: (r.leaders, r.points, r.margin, r.lead_changed) for r in reports.lead_history(rows).collect()}
    # Driver 7 leads on wins, 8 draws level, 9 joins both, then leads alone.
    assert found == {
        1: ([7], 10.0, 0.0, False), 2: ([7, 8], 10.0, None, True), 3: ([7, 8, 9], 10.0, None, True),
        4: ([9], 15.0, 5.0, True),
    }
    assert reports.lead_history(rows.limit(0)).isEmpty()


def test_few_blocks_cover_each_place_once(spark):
    spans = [(1, 1), (1, 1000), (2, 999), (7, 8), (8, 8), (512, 1023), (3, 700)]
    blocks = reports._blocks_between(F.col("first"), F.col("last")).alias("blocks")
    for r in spark.createDataFrame(spans, "first int, last int").select("*", blocks).collect():
        places = sorted(p for b in r.blocks for p in range(b.number << b.level, (b.number + 1) << b.level))
        assert places == list(range(r.first, r.last + 1)) and len(r.blocks) <= 18


def test_dominant_ranks_follow_points(spark, small_feed):
    rows = reports.dominant_drivers_and_teams(spark, small_feed).collect()
    for kind in ("driver", "team"):
        own = [r for r in rows if r.kind == kind]
        assert own and all(r.rank == 1 + sum(o.calculated_points > r.calculated_points for o in own) for r in own)


def test_standings_check_sees_stale_rows(spark):
    ddl = "race_year INT, team STRING, total_points DOUBLE, wins BIGINT, rank INT"
    good = spark.createDataFrame([(2020, "A", 10.0, 1, 1), (2021, "A", 5.0, 0, 1), (2021, None, None, 0, 2)], ddl)
    stale = good.withColumn("total_points", F.expr("if(race_year = 2020, 9D, total_points)"))
    rows = {r.race_year: r for r in reports.compare_standings(stale, good, "t").collect()}
    assert (rows[2020].differing_rows, rows[2020].matched) == (2, False)
    assert (rows[2021].stored_rows, rows[2021].differing_rows, rows[2021].matched) == (2, 0, True)
