"""Near-duplicate groups by SimHash, linked through vantage-point trees.

A text's fingerprint takes each bit by majority over the hashes of its word shingles, so near copies
differ in few bits.  A vantage-point tree, grown on a bounded sample, cuts the space of fingerprints
into regions by their Hamming distance to vantage points.  By the triangle inequality a fingerprint
within ``max_bits`` of one inside a ball lies at most ``max_bits`` beyond its surface: those are
copied inwards, so every close pair meets in a region.  Each region grows its own tree to the end
and finds its pairs exactly.  Regions report one link a fingerprint, not all pairs; the links of all
regions are then joined to groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.components import components
from pitwall.llm.settle import settle

#: Fingerprints that the shared tree is grown on, at most; wanted in each of its regions; and
#: above which a region is dealt over several tasks.
SAMPLE, REGION, BLOCK = 65_536, 100_000, 400_000
#: Fingerprints compared with each other directly.
LEAF = 1024


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a whole text as an unsigned integer; 0 without a word.

    A-Z are lower-cased, words are split at ASCII white space, and each shingle, repeats included,
    votes with the XXH64 (seed 42) of its space-joined words.  Fewer words make one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    digest, shape = xxhash.xxh64_intdigest, b" ".join([b"%b"] * shingle_words)
    if len(words) < shingle_words:
        return digest(b" ".join(words), 42)
    votes, n = np.zeros(64, np.int64), len(words) - shingle_words + 1
    for start in range(0, n, 65_536):
        run = words[start:start + 65_536 + shingle_words - 1]
        hashes = np.array([digest(shape % w, 42) for w in zip(*(run[k:] for k in range(shingle_words)))], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the signed 64-bit pattern ``fp`` of every document's fingerprint."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(key).alias(key), of(F.col(text).cast("string")).alias("fp"))


def _bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def _split(points: np.ndarray, max_bits: int) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that halve the points with the thinnest shell to copy; None if none does."""
    best = None
    for vantage in points[:: max(1, len(points) // 8)][:8]:
        away = _bits(points, vantage)
        radius = int(np.median(away)) - 1
        inside, copied = np.count_nonzero(away <= radius), np.count_nonzero(away <= radius + max_bits)
        worst = max(copied, len(points) - inside) / len(points)
        if best is None or worst < best[0]:
            best = worst, vantage, radius
    return best[1:] if best and best[0] < 0.85 else None


class Tree:
    """A vantage-point tree that names the regions in which a fingerprint has to be compared."""

    def __init__(self, sample: np.ndarray, regions: int, max_bits: int) -> None:
        self.max_bits, self.nodes, self.regions = max_bits, [], 0
        size = max(64, len(sample) // max(1, regions))
        self.root = self._grow(sample, size)

    def _grow(self, points: np.ndarray, size: int) -> int:
        """Index of the node over ``points``; regions count down from -1."""
        cut = _split(points, self.max_bits) if len(points) > size else None
        if cut is None:
            self.regions += 1
            return -self.regions
        away = _bits(points, cut[0])
        inner = self._grow(points[away <= cut[1] + self.max_bits], size)
        outer = self._grow(points[away > cut[1]], size)
        self.nodes.append((*cut, inner, outer))
        return len(self.nodes) - 1

    def place(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``points``, and the region of each; one position can have several."""
        found, open_ = [], [(self.root, np.arange(len(points)))]
        while open_:
            node, at = open_.pop()
            if node < 0:
                found.append((at, np.full(len(at), -node)))
                continue
            vantage, radius, inner, outer = self.nodes[node]
            away = _bits(points[at], vantage)
            open_ += [(inner, at[away <= radius + self.max_bits]), (outer, at[away > radius])]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The lowest position that each of ``n`` can reach over the edges ``a``-``b``."""
    root = np.arange(n)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return root
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]


def _reach(points: np.ndarray, start: int, max_bits: int) -> np.ndarray:
    """Which points can be reached from one of them; each comparison is against those not yet reached."""
    reached = np.zeros(len(points), bool)
    reached[start] = True
    front, rest = points[start:start + 1], np.delete(np.arange(len(points)), start)
    while len(front) and len(rest):
        step = max(1, 2_000_000 // len(rest))
        near = (_bits(front[:step, None], points[rest][None, :]) <= max_bits).any(axis=0)
        reached[rest[near]] = True
        front, rest = np.concatenate([front[step:], points[rest[near]]]), rest[~near]
    return reached


def links(points: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join exactly the points connected by pairs at most ``max_bits`` apart.

    Returns positions ``a`` and ``b``.  Where no ball divides the points, they crowd around one
    another; then the group of the most crowded one is taken out whole, in nearly linear time.
    """
    ends, open_ = [], [np.arange(len(points))]
    while open_:
        at = open_.pop()
        own = points[at]
        if len(at) > LEAF:
            if cut := _split(own, max_bits):
                away = _bits(own, cut[0])
                open_ += [at[away <= cut[1] + max_bits], at[away > cut[1]]]
                continue
            tried = np.arange(0, len(at), max(1, len(at) // 32))
            crowd = [np.count_nonzero(_bits(own, own[i]) <= max_bits) for i in tried]
            if max(crowd) > len(at) // 100:
                reached = _reach(own, start := int(tried[int(np.argmax(crowd))]), max_bits)
                ends.append((at[reached], np.full(np.count_nonzero(reached), at[start])))
                open_.append(at[~reached])
                continue
        for i in range(0, len(at), step := max(1, 1_000_000 // max(1, len(at)))):
            a, b = np.nonzero(_bits(own[i:i + step, None], own[None, i:]) <= max_bits)
            a, b = a[a < b] + i, b[a < b] + i
            if len(a):
                root = _roots(len(at), a, b)
                moved = np.nonzero(root != np.arange(len(at)))[0]
                ends.append((at[moved], at[root[moved]]))
    if not ends:
        return np.empty(0, int), np.empty(0, int)
    root = _roots(len(points), *(np.concatenate(x) for x in zip(*ends)))
    moved = np.nonzero(root != np.arange(len(points)))[0]
    return moved, root[moved]


def close_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fp`` at most ``max_bits`` apart, directly or in steps."""
    total = distinct.count()
    share = min(1.0, SAMPLE / max(1, total))
    chosen = F.pmod(F.xxhash64("fp", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = distinct.where(chosen).orderBy("fp").limit(2 * SAMPLE).toPandas()["fp"].to_numpy(np.int64).view(np.uint64)
    sample = np.random.default_rng(0).permutation(sample)
    tree = Tree(sample, -(-total // REGION), max_bits)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fp = batch["fp"].to_numpy(np.int64)
            at, region = tree.place(fp.view(np.uint64))
            yield pd.DataFrame({"fp": fp[at], "region": region})

    placed = settle(distinct.mapInPandas(place, "fp long, region int"), "regions")
    # A crowded region is cut into parts, and each pair of parts meets in a task of its own.
    parts = placed.groupBy("region").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    pairs = placed.join(F.broadcast(parts), "region").select(
        "fp", "region",
        F.explode(F.transform(
            F.sequence(F.lit(0), F.col("parts") - 1),
            lambda other: F.struct(F.least(part, other).alias("i"), F.greatest(part, other).alias("j")),
        )).alias("pair"),
    ).select("fp", "region", "pair.i", "pair.j")

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        fp = rows["fp"].to_numpy(np.int64)
        a, b = links(fp.view(np.uint64), max_bits)
        return pd.DataFrame({"a": fp[a], "b": fp[b]})

    return pairs.groupBy("region", "i", "j").applyInPandas(link, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The near-duplicate group of every document.

    Returns ``key``, ``fingerprint`` (16 lower-case hex digits) and ``component_id``, the smallest
    key that can be reached over pairs of fingerprints at most ``max_bits`` apart, itself included.
    Texts without a word share fingerprint zero and are linked like any other.
    """
    prints = settle(fingerprints(docs, shingle_words, key, text), "fingerprints")
    first = prints.groupBy("fp").agg(F.min(key).alias("first"))
    first = settle(first, "distinct-fingerprints")
    lowest = components(close_links(first.select("fp"), max_bits))
    rooted = first.join(lowest, F.col("fp") == F.col("a"), "left").select(
        "fp", "first", F.coalesce("b", "fp").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    by_print = rooted.join(groups, "root").select("fp", "component_id")
    digits = F.lpad(F.lower(F.hex("fp")), 16, "0")
    return prints.join(by_print, "fp").select(key, digits.alias("fingerprint"), "component_id")


def group_documents(spark, feed_root: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most three differing bits."""
    return near_duplicates(spark.read.parquet(f"{feed_root}/documents.parquet"))
