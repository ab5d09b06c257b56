"""Ratings and models: pairwise Elo, podium probability, unusual pit stops.

Elo is a recurrence over time: a race's update needs every participant's
rating from before the race, and with one driver entering every race each
race depends on the previous one.  The ratings are therefore computed chunk
by chunk in race order.  A chunk is a range of race dates sized by a row
budget (boundaries come from approximate quantiles, so no global sort), its
entries go to one task together with the current ratings of just its
participants, and the chunk's new ratings are merged back into a
distributed ratings table that is checkpointed between chunks.  No task
ever holds more than one chunk, and the driver only holds the boundaries.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.context import new_run_dir
from pitwall.functions.columns import is_podium
from pitwall.functions.shipping import ship_by_value
from pitwall.plans.replay import Replay

ship_by_value(__name__)

# Elo parameters: starting rating, K factor and logistic scale.
ELO_START = 1500.0
ELO_K = 32.0
ELO_SCALE = 400.0

ELO_ENTRY_SCHEMA = "chunk INT, race_id BIGINT, date DATE, round INT, driver_id BIGINT, pos INT, rating DOUBLE"
ELO_OUT_SCHEMA = "driver_id BIGINT, rating DOUBLE, races BIGINT"


def race_entries(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each driver once per race with their lowest position_order, with the race's order keys."""
    r = races.select("race_id", "date", "round")
    return (
        results.join(r, "race_id")
        .groupBy("race_id", "date", "round", "driver_id")
        .agg(F.min("position_order").alias("pos"))
    )


def elo_update(pos: np.ndarray, rating: np.ndarray) -> np.ndarray:
    """Rating change of each driver in one race of ``n >= 2`` drivers.

    Each driver scores 1 against a rival finishing behind, 0.5 on a tie and
    0 ahead; the expected score uses the ratings from before the race.
    """
    n = len(pos)
    s = (pos[:, None] < pos[None, :]).astype(float) + 0.5 * (pos[:, None] == pos[None, :])
    e = 1.0 / (1.0 + np.power(10.0, (rating[None, :] - rating[:, None]) / ELO_SCALE))
    np.fill_diagonal(s, 0.0)
    np.fill_diagonal(e, 0.0)
    return ELO_K / (n - 1) * (s - e).sum(axis=1)


def _elo_chunk(pdf: pd.DataFrame) -> pd.DataFrame:
    """Run the races of one chunk in order; return new ratings and race counts of its drivers."""
    pdf = pdf.sort_values(["date", "round", "race_id"], kind="mergesort")
    ratings: dict[int, float] = {}
    races: dict[int, int] = {}
    for d, r in zip(pdf["driver_id"], pdf["rating"]):
        ratings[int(d)] = float(r)
        races.setdefault(int(d), 0)
    for _, race in pdf.groupby(["date", "round", "race_id"], sort=True):
        if len(race) < 2:
            continue
        ids = race["driver_id"].astype("int64").to_numpy()
        pos = race["pos"].astype("float64").fillna(math.inf).to_numpy()
        before = np.array([ratings[int(i)] for i in ids])
        delta = elo_update(pos, before)
        for i, dlt in zip(ids, delta):
            ratings[int(i)] += float(dlt)
            races[int(i)] += 1
    return pd.DataFrame(
        {"driver_id": list(ratings), "rating": list(ratings.values()), "races": [races[k] for k in ratings]}
    )


def elo_ratings(
    spark: SparkSession, entries: DataFrame, work_dir: str, rows_per_chunk: int = 2_000_000
) -> DataFrame:
    """Pairwise Elo ratings after every race, processed in date-ordered chunks."""
    total = entries.count()
    n_chunks = max(1, math.ceil(total / rows_per_chunk))
    day = F.unix_date("date")
    if n_chunks > 1:
        probs = [i / n_chunks for i in range(1, n_chunks)]
        cuts = sorted(set(entries.select(day.alias("d")).approxQuantile("d", probs, 0.001)))
    else:
        cuts = []
    chunk = F.lit(0)
    for i, c in enumerate(cuts):
        chunk = F.when(day > F.lit(c), F.lit(i + 1)).otherwise(chunk)
    tagged = entries.withColumn("chunk", chunk.cast("int"))
    ratings = spark.createDataFrame([], ELO_OUT_SCHEMA)
    for c in range(len(cuts) + 1):
        part = tagged.where(F.col("chunk") == c)
        with_rating = part.join(ratings.select("driver_id", "rating"), "driver_id", "left").select(
            "chunk", "race_id", "date", "round", "driver_id", "pos",
            F.coalesce("rating", F.lit(ELO_START)).alias("rating"),
        )
        updated = with_rating.groupBy("chunk").applyInPandas(_elo_chunk, ELO_OUT_SCHEMA)
        merged = (
            ratings.join(updated.select("driver_id", F.col("rating").alias("r2"), F.col("races").alias("n2")),
                         "driver_id", "full_outer")
            .select(
                "driver_id",
                F.coalesce("r2", "rating").alias("rating"),
                (F.coalesce("races", F.lit(0)) + F.coalesce("n2", F.lit(0))).cast("bigint").alias("races"),
            )
        )
        path = f"{work_dir}/ratings-{c:06d}"
        merged.write.mode("errorifexists").parquet(path)
        ratings = spark.read.schema(ELO_OUT_SCHEMA).parquet(path)
    return ratings


def driver_elo_ratings_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Elo rating and rated-race count of every driver with a result, over all seasons."""
    r = Replay(spark, feed_root)
    entries = materialise(spark, race_entries(r.fact("results"), r.races_raw_order()), "elo_entries")
    return elo_ratings(spark, entries, new_run_dir(spark, "driver_elo_ratings"))


# --------------------------------------------------------------------------- podium model

TRAIN_LAST_SEASON = 2020


def _prior_rate(df: DataFrame, key: str, prefix: str) -> DataFrame:
    """Podium share of ``key`` over all seasons before each season (NULL when it has none)."""
    per_season = df.groupBy(key, "race_year").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("podium") == 1).alias("p")
    )
    w = Window.partitionBy(key).orderBy("race_year").rowsBetween(Window.unboundedPreceding, -1)
    return per_season.select(
        key, "race_year",
        (F.sum("p").over(w) / F.sum("n").over(w)).alias(f"{prefix}_prior_rate"),
        F.coalesce(F.sum("n").over(w), F.lit(0)).alias(f"{prefix}_prior_n"),
    )


def podium_features(results: DataFrame, qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """One row per result with its label and features known before the race.

    Features: grid slot (pit lane as the back of the grid), qualifying
    position, and the constructor's and driver's podium shares in earlier
    seasons (smoothed toward the overall share).
    """
    q = qualifying.groupBy("race_id", "driver_id").agg(F.min("position").alias("quali_position"))
    base = (
        results.join(races.select("race_id", "race_year"), "race_id")
        .join(q, ["race_id", "driver_id"], "left")
        .withColumn("podium", is_podium("position").cast("int"))
    )
    df = base.join(_prior_rate(base, "constructor_id", "team"), ["constructor_id", "race_year"], "left").join(
        _prior_rate(base, "driver_id", "driver"), ["driver_id", "race_year"], "left"
    )
    prior = 0.3
    grid = F.when(F.col("grid") > 0, F.col("grid")).otherwise(F.lit(30)).cast("double")
    quali = F.coalesce(F.col("quali_position").cast("double"), grid)

    def smooth(prefix: str) -> F.Column:
        n = F.coalesce(F.col(f"{prefix}_prior_n"), F.lit(0)).cast("double")
        rate = F.coalesce(F.col(f"{prefix}_prior_rate"), F.lit(prior))
        return (rate * n + F.lit(prior) * 20.0) / (n + 20.0)

    return df.select(
        "result_id", "race_id", "driver_id", "race_year", "podium",
        grid.alias("grid_f"), F.log(grid).alias("log_grid"), quali.alias("quali_f"),
        smooth("team").alias("team_rate"), smooth("driver").alias("driver_rate"),
    )


FEATURES = ["grid_f", "log_grid", "quali_f", "team_rate", "driver_rate"]


def podium_probability(features: DataFrame, train_last_season: int = TRAIN_LAST_SEASON) -> DataFrame:
    """Fit logistic regression on seasons up to ``train_last_season``; score later seasons.

    Training runs in Spark MLlib (distributed L-BFGS); with an intercept the
    mean fitted probability equals the training podium share.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep").transform(features)
    train = assembled.where(F.col("race_year") <= train_last_season)
    model = LogisticRegression(labelCol="podium", featuresCol="features", maxIter=100, regParam=0.0).fit(train)
    scored = model.transform(assembled.where(F.col("race_year") > train_last_season))
    return scored.select(
        "result_id", "race_id", "driver_id", vector_to_array("probability")[1].alias("podium_probability")
    )


def materialise(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back (cuts the lineage).

    Used where several passes (a count, quantiles, optimiser iterations,
    scoring) would otherwise recompute the same joins and windows.
    """
    path = f"{new_run_dir(spark, name)}/data"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def podium_probability_model_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Podium probability of every result from 2021 on, learned from seasons up to 2020."""
    r = Replay(spark, feed_root)
    races = r.dimension("races")
    features = materialise(spark, podium_features(r.fact("results"), r.fact("qualifying"), races), "podium_features")
    return podium_probability(features)


# --------------------------------------------------------------------------- pit-stop anomalies

# Scale that makes the median absolute deviation estimate a standard deviation.
MAD_SCALE = 1.4826
ANOMALY_Z = 3.5


def pit_stop_anomalies(pit_stops: DataFrame, races: DataFrame, threshold: float = ANOMALY_Z) -> DataFrame:
    """Robust z-score of each stop's duration within its circuit and season.

    Median and median absolute deviation come from ``percentile_approx``,
    a mergeable sketch, so a circuit hosting most races is aggregated
    partially on every executor rather than in one task.  Stops with
    ``|z| > threshold`` are flagged; groups with no spread flag nothing.
    """
    stops = pit_stops.join(races.select("race_id", "circuit_id", "race_year"), "race_id").where(
        F.col("milliseconds").isNotNull()
    )
    keys = ["circuit_id", "race_year"]
    med = stops.groupBy(*keys).agg(F.percentile_approx("milliseconds", 0.5, 10000).alias("median_ms"))
    dev = stops.join(med, keys).withColumn("abs_dev", F.abs(F.col("milliseconds") - F.col("median_ms")))
    mad = dev.groupBy(*keys).agg(F.percentile_approx("abs_dev", 0.5, 10000).alias("mad_ms"))
    scored = dev.join(mad, keys).withColumn(
        "robust_z",
        F.when(F.col("mad_ms") > 0, (F.col("milliseconds") - F.col("median_ms")) / (F.lit(MAD_SCALE) * F.col("mad_ms"))),
    )
    return scored.select(
        "race_id", "driver_id", "stop", "lap", "milliseconds", "circuit_id", "race_year",
        F.col("median_ms").cast("double"), F.col("mad_ms").cast("double"), "robust_z",
        F.coalesce(F.abs("robust_z") > threshold, F.lit(False)).alias("is_anomaly"),
    )


def pit_stop_anomalies_job(spark: SparkSession, feed_root: str) -> DataFrame:
    """Every silver pit stop with its robust score and anomaly flag."""
    r = Replay(spark, feed_root)
    return pit_stop_anomalies(r.fact("pit_stops"), r.dimension("races"))
