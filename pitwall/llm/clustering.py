"""Centroid clustering with the threshold algorithm.

To find a vector's nearest centroid, the centroids are kept as one sorted list a dimension.  From the
vector's own value the lists are walked outwards in step, and every centroid met is measured in full.
Those not met yet are at least as far away as the frontiers of all lists together, so the walk ends when
that sum is above the best distance found.  Components are whole numbers, so sums do not depend on the
order in which tasks finish.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors that are assigned at once.
BATCH = 8192
_FAR = np.int64(1) << 31


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its squared distance."""
    n, (k, width) = len(vectors), centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    # A value behind either end of each list, further than any other.
    lists = np.pad(np.take_along_axis(centroids, order, axis=0), ((1, 1), (0, 0)), constant_values=((-_FAR, _FAR),))
    order = np.pad(order, 1)[:, 1:-1]
    high = np.stack([np.searchsorted(lists[:, j], vectors[:, j]) for j in range(width)], axis=1)
    low, across = high - 1, np.arange(width)
    best, distance = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max)
    met, open_ = np.zeros((n, k), bool), np.arange(n)
    for _ in range(k):
        own = vectors[open_]
        down, up = own - lists[low[open_], across], lists[high[open_], across] - own
        lower = down <= up
        step = np.where(lower, low[open_], high[open_])
        new = np.zeros((len(open_), k), bool)
        new[np.arange(len(open_))[:, None], order[step, across]] = True
        row, centroid = np.nonzero(new & ~met[open_])
        met[open_] |= new
        away = ((own[row] - centroids[centroid]) ** 2).sum(axis=1)
        # Of each vector the least distance, then the least number.
        first = np.lexsort((centroid, away, row))
        first = first[np.flatnonzero(np.diff(row[first], prepend=-1))]
        at, away, centroid = open_[row[first]], away[first], centroid[first]
        closer = (away < distance[at]) | ((away == distance[at]) & (centroid < best[at]))
        best[at[closer]], distance[at[closer]] = centroid[closer], away[closer]
        low[open_] -= lower
        high[open_] += ~lower
        # What is still ahead in each list is at least this far away.
        ahead = np.minimum(own - lists[low[open_], across], lists[high[open_], across] - own)
        open_ = open_[((ahead**2).sum(axis=1) <= distance[open_]) & ~met[open_].all(axis=1)]
        if not len(open_):
            break
    return best, distance


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.int64)


def _totals(vectors: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each cluster: the number of its vectors and the sum of their distances, and the sum of the vectors."""
    k, width = centroids.shape

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((k, width + 2), np.int64)
        for batch in batches:
            for start in range(0, len(batch), BATCH):
                own = _matrix(batch["vector"].iloc[start:start + BATCH])
                cluster, distance = nearest(own, centroids)
                np.add.at(total, cluster, np.column_stack([np.ones_like(distance), distance, own]))
        at, column = np.nonzero(total)
        yield pd.DataFrame({"cluster": at, "part": column, "total": total[at, column]})

    total = np.zeros((k, width + 2), np.int64)
    rows = vectors.select("vector").mapInPandas(add, "cluster int, part int, total long")
    for row in rows.groupBy("cluster", "part").agg(F.sum("total").alias("total")).collect():
        total[row.cluster, row.part] = row.total
    return total[:, :2], total[:, 2:]


def cluster(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024, seed: int = 3,
    key: str = "vec_id", vector: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Clusters of all vectors by Lloyd's iterations, and their final centroids.

    Vectors with ``width`` components, none NULL or not finite, are kept and each component becomes
    ``floor(scale * x)``, which must be below 2**27 in size.  The first centroids are the vectors whose
    ``seed:key`` has the least SHA-256; those without a key come last.  A cluster that loses all vectors
    keeps its centroid.  Returns ``key``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia``.  Fewer vectors than ``clusters`` make fewer clusters, and none an empty table.
    """
    value = lambda x: F.floor(scale * x.cast("double")).cast("long")
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    given = F.col(vector)
    kept = vectors.where((F.size(given) == width) & F.forall(given, sound)).select(
        F.col(key).alias("key"), F.transform(given, value).alias("vector")
    )
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = kept.orderBy(F.asc_nulls_last(chance), "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(len(first), width)
    for _ in range(rounds if len(first) else 0):
        counts, sums = _totals(kept, centroids)
        filled = counts[:, 0] > 0
        centroids = centroids.copy()
        centroids[filled] = sums[filled] // counts[filled, :1]
    inertia = _totals(kept, centroids)[0][:, 1] if len(first) else np.zeros(0, np.int64)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BATCH):
                part = batch.iloc[start:start + BATCH]
                own, distance = nearest(_matrix(part["vector"]), centroids)
                yield pd.DataFrame({
                    "key": part["key"].to_numpy(), "cluster": own, "distance": distance, "cluster_inertia": inertia[own],
                })

    kind = kept.schema["key"].dataType.simpleString()
    found = kept.mapInPandas(assign, f"key {kind}, cluster int, distance long, cluster_inertia long")
    return found.select(
        F.col("key").alias(key), "cluster", "distance", "cluster_inertia", F.lit(int(inertia.sum())).cast("long").alias("inertia")
    ), centroids


def cluster_embeddings(spark, feed_root: str) -> DataFrame:
    """Eight clusters of all embeddings, with a digest of each centroid."""
    found, centroids = cluster(spark.read.parquet(f"{feed_root}/embeddings.parquet"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return found.withColumn("centroid_sha256", F.get(F.array(*map(F.lit, digests)).cast("array<string>"), "cluster"))
