"""Benchmark decontamination with suffix arrays over the training text.

Each run of documents gets a suffix array over its words.  Every suffix of every benchmark item is
looked up in it by binary search, which gives all places where the item's next ``window`` words
occur verbatim; from there matches are followed to their full length.  Documents keep their words in
place, so the words, items and longest match of each are known exactly.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.wordcodes import ALPHANUMERIC, Coder, runs

#: The benchmark is sent to every task whole; 20 million words are 160 MB.
MAX_BENCHMARK_WORDS = 20_000_000
FOUND = (
    "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, "
    "longest_match long, longest_start long"
)


@dataclass
class Suffixes:
    """Benchmark words, and the suffixes to look up: where each starts, how far it must match, its item."""

    codes: np.ndarray
    at: np.ndarray
    length: np.ndarray
    end: np.ndarray
    item: np.ndarray
    names: list[str]


def benchmark_suffixes(benchmark: DataFrame, window: int, item: str = "item_id", text: str = "text") -> Suffixes:
    """The suffixes of all items with ``window`` words or more to go; a shorter item is one suffix, whole."""
    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).cast("string").alias("text"))
    total = rows.agg(F.sum(F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")))).first()[0] or 0
    if total > MAX_BENCHMARK_WORDS:
        raise ValueError(f"the benchmark has {total} words; give it in parts of at most {MAX_BENCHMARK_WORDS}")
    found, coder = rows.toPandas(), Coder(ALPHANUMERIC)
    found["item"] = found["item"].fillna("null")
    names = sorted(set(found["item"]))
    number = {name: i for i, name in enumerate(names)}
    parts, base = [], 0
    for first, run in runs(found["text"]):
        words = coder.words(run)
        ends = np.cumsum(words.counts)
        for k, (end, count) in enumerate(zip(ends, words.counts)):
            starts = np.arange(end - count, max(end - count + min(count, 1), end - window + 1))
            of = number[found["item"].iloc[first + k]]
            parts.append((starts + base, np.full(len(starts), min(count, window)), np.full(len(starts), end + base),
                          np.full(len(starts), of), words.codes[end - count:end]))
        base += len(words.codes)
    at, length, end, of, codes = (np.concatenate(x) for x in zip(*parts)) if parts else (np.empty(0, np.int64),) * 5
    return Suffixes(codes.astype(np.uint64), at, length.astype(np.int64), end, of, names)


def _ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[:1]]) != 0)
    return ranks


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``words`` (small integers from 1) in the order of the ``depth`` words from there on."""
    padded = np.concatenate([words, np.zeros(2, np.int64)])
    if words.max() < 2**21:
        keys, known = (words << 42) | (padded[1:-1] << 21) | padded[2:], 3
    else:
        keys, known = words, 1
    while known < depth:
        ranks = _ranks(keys)
        after = np.zeros(len(ranks), np.int64)
        after[:len(ranks) - known] = ranks[known:] + 1
        keys, known = (ranks << 32) | after, 2 * known
    return np.argsort(keys)


def _bound(
    words: np.ndarray, order: np.ndarray, wanted: np.ndarray, at: np.ndarray, length: np.ndarray, upper: bool
) -> np.ndarray:
    """For each wanted suffix, how many suffixes in ``order`` come before its matches (``upper``: and in them)."""
    low, high = np.zeros(len(at), np.int64), np.full(len(at), len(order), np.int64)
    while (open_ := low < high).any():
        middle = (low + high) // 2
        start = order[np.minimum(middle, len(order) - 1)]
        sign, tied = np.zeros(len(at), np.int64), open_.copy()
        for k in range(int(length.max())):
            tied &= k < length
            i = np.flatnonzero(tied)
            if not len(i):
                break
            sign[i] = np.sign(words[start[i] + k] - wanted[at[i] + k])
            tied[i] = sign[i] == 0
        before = (sign < 0) | (upper & (sign == 0))
        low = np.where(open_ & before, middle + 1, low)
        high = np.where(open_ & ~before, middle, high)
    return low


def search(codes: np.ndarray, limits: np.ndarray, sought: Suffixes, window: int) -> tuple[np.ndarray, ...]:
    """Every place where a sought suffix matches: (position in ``codes``, suffix, full length in words).

    ``limits`` are the ends of the documents in ``codes``; no match crosses them.
    """
    known, words = np.unique(codes, return_inverse=True)
    # A stop after each document, and enough behind the last for a comparison to run on.
    shift = np.searchsorted(limits, np.arange(len(codes)), side="right")
    padded = np.zeros(len(codes) + len(limits) + window + 1, np.int64)
    padded[np.arange(len(codes)) + shift] = words + 1
    place = np.searchsorted(known, sought.codes)
    wanted = np.where(known[np.minimum(place, len(known) - 1)] == sought.codes, place + 1, -1)
    missing = np.concatenate([[0], np.cumsum(wanted < 0)])
    suffix = np.flatnonzero(missing[sought.at + sought.length] == missing[sought.at])
    none = np.empty(0, np.int64)
    if not len(suffix):
        return none, none, none
    order = suffix_array(padded, window)
    at, length = sought.at[suffix], sought.length[suffix]
    low, high = (_bound(padded, order, wanted, at, length, upper) for upper in (False, True))
    times = high - low
    suffix = np.repeat(suffix, times)
    found = order[np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)]
    length = sought.length[suffix].copy()
    open_ = np.flatnonzero(sought.at[suffix] + length < sought.end[suffix])
    while len(open_):
        same = padded[found[open_] + length[open_]] == wanted[sought.at[suffix[open_]] + length[open_]]
        open_ = open_[same]
        length[open_] += 1
        open_ = open_[sought.at[suffix[open_]] + length[open_] < sought.end[suffix[open_]]]
    return found - np.cumsum(padded == 0)[found], suffix, length


def contamination(benchmark: DataFrame, text: Column, window: int = 10, item: str = "item_id") -> Column:
    """Struct of what ``text`` shares with the benchmark; see ``matches`` for its fields."""
    sought = benchmark_suffixes(benchmark, window, item)
    # As plain values: workers may not have this module to look the class up in.
    shared = benchmark.sparkSession.sparkContext.broadcast(vars(sought))

    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.DataFrame:
        sought, coder, rows = Suffixes(**shared.value), Coder(ALPHANUMERIC), []
        for _, run in runs(texts):
            words = coder.words(run)
            ends = np.cumsum(words.counts)
            at = suffix = length = np.empty(0, np.int64)
            if len(words.codes) and len(sought.at):
                at, suffix, length = search(words.codes, ends, sought, window)
            cover = np.zeros(len(words.codes) + 1, np.int64)
            np.add.at(cover, at, 1)
            np.add.at(cover, at + sought.length[suffix], -1)
            hits = np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) > 0)])
            n_hit = hits[ends] - hits[ends - words.counts]
            of = np.searchsorted(ends, at, side="right")
            items: dict[int, np.ndarray] = {}
            pairs = np.unique(np.stack([of, sought.item[suffix]]), axis=1) if len(at) else np.empty((2, 0), np.int64)
            for doc in np.unique(pairs[0]):
                items[int(doc)] = pairs[1][pairs[0] == doc]
            best = np.lexsort((-at, length, of)) if len(at) else at
            longest = {int(of[i]): i for i in best}
            for k, count in enumerate(words.counts):
                own = items.get(k, ())
                digest = hashlib.sha256(",".join(sought.names[i] for i in own).encode()).hexdigest()
                i = longest.get(k)
                rows.append((count, n_hit[k], len(own), digest, n_hit[k] > 0, 0 if i is None else length[i],
                             None if i is None else at[i] - (ends[k] - count)))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in FOUND.split(", ")]).astype({"longest_start": "Int64"})

    return find(text.cast("string"))


def matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What every document shares with the benchmark items.

    Words are runs of lower-cased ASCII letters and digits and of all other characters beyond ASCII.
    Returns ``key``, ``n_words``, ``n_hit`` (words inside an occurrence of ``window`` consecutive item
    words, or of a whole shorter item), ``n_items`` and ``items_sha256`` (the items that occur, as
    sorted comma-joined text), ``contaminated`` (any word hit), and ``longest_match`` in words with
    ``longest_start``, its first word.  An item without an id is called ``null``; one without words
    never occurs.
    """
    return docs.select(F.col(key).alias(key), contamination(benchmark, F.col(text), window).alias("found")).select(
        key, "found.*"
    )


def match_documents(spark, feed_root: str) -> DataFrame:
    """What every document shares with the benchmark, by ten-word windows."""
    docs, benchmark = (spark.read.parquet(f"{feed_root}/{table}.parquet") for table in ("documents", "benchmark"))
    return matches(docs, benchmark)
