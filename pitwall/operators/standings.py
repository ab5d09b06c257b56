"""Season standings: totals per group and a competition rank within the season."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import is_win


def _names(season: str | Sequence[str]) -> list[str]:
    return [season] if isinstance(season, str) else list(season)


def season_totals(
    df: DataFrame,
    season: str | Sequence[str],
    groups: Sequence[str],
    points: Column | str = "points",
    position: Column | str = "position",
    points_alias: str = "total_points",
) -> DataFrame:
    """Sum of points (NULL if all NULL) and count of wins per season and group.

    Spark aggregates partially before the shuffle, so a group holding a third
    of all rows still ships one partial row per input partition.
    """
    pts = F.col(points) if isinstance(points, str) else points
    return df.groupBy(*_names(season), *groups).agg(
        F.sum(pts).alias(points_alias),
        F.count_if(is_win(position)).alias("wins"),
    )


def rank_in_season(
    df: DataFrame, season: str | Sequence[str], points_col: str = "total_points", wins_col: str = "wins"
) -> DataFrame:
    """Competition rank within the season: points then wins, both descending, NULL points last.

    Ties share a rank and leave a gap.  The window runs after aggregation, so
    each season partition holds one row per group, not one per result.
    """
    w = Window.partitionBy(*_names(season)).orderBy(F.col(points_col).desc_nulls_last(), F.col(wins_col).desc_nulls_last())
    return df.withColumn("rank", F.rank().over(w).cast("int"))


def standings(
    df: DataFrame, season: str | Sequence[str], groups: Sequence[str], points: Column | str = "points",
    position: Column | str = "position",
) -> DataFrame:
    """Totals then rank, as one plan: aggregate, shuffle by season, rank."""
    return rank_in_season(season_totals(df, season, groups, points, position), season)
