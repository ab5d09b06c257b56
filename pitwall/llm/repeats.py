"""Removal of passages that an earlier document has already, with Aho-Corasick automata.

Equal windows of words choose the same anchor, the few words in them with the least hash.  So texts are
cut into pieces at their anchors, and pieces with the same anchor meet in one shard, wherever they come
from.  A shard confirms which windows recur, compiles them into an automaton with one symbol a word, and
streams all its pieces through it.  That finds every occurrence, while the work stays in proportion to
the text.  A symbol is one byte, which different words share, so each window also carries a hash of its
words, and an occurrence counts only if that is equal too.  An anchor with very many pieces is dealt over several shards, each of which gets all of its
recurring windows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.settle import settle
from pitwall.llm.wordcodes import SPACED, Coder, Words, runs

#: Pieces in a shard, about, and pieces whose anchors are counted at once.
SHARD, TALLIED = 40_000, 4_000_000
_FACTOR, _LOW = np.uint64(0xD6E8FEB86659FD93), np.uint64(2**32 - 1)
_VALUES = np.random.default_rng(2).integers(1, 2**64, 256, np.uint64)
#: Bytes of the hash that tells windows with the same symbols apart.
CHECK = 4


def _fold(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` values from each position on."""
    n = max(0, len(values) - length + 1)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * _FACTOR + values[k:k + n]
    total = (total ^ (total >> np.uint64(32))) * _FACTOR
    return total ^ (total >> np.uint64(29))


def _symbols(codes: np.ndarray) -> np.ndarray:
    """A byte for each word; zero parts pieces."""
    return ((codes >> np.uint64(48)) % np.uint64(255) + np.uint64(1)).astype(np.uint8)


def cut(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pieces of a run of texts: first word, end, and anchor of each.

    Each window of a text lies in exactly one piece, with all neighbours that share its anchor.
    """
    if len(words.codes) < window:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),)
    anchors = _fold(words.codes, max(1, window // 3))
    # Ties are broken by place.
    least = (anchors & ~_LOW) | np.arange(len(anchors), dtype=np.uint64)
    width, span = 1, len(least) - (len(words.codes) - window)
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = (least & _LOW).astype(np.int64)
    text = words.text_of
    inside = text[:len(at)] == text[window - 1:]
    new = np.diff(at, prepend=-1) != 0
    first = np.flatnonzero(inside & (new | ~np.roll(inside, 1)))
    last = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True))
    return first, last + window, anchors[at[first]]


def _tally(window: int, least: int):
    """How many pieces the frequent anchors of a task have, and how many there are (anchor NULL)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder, found, size = Coder(SPACED), [], 0

        def frequent() -> pd.DataFrame:
            anchors, n = np.unique(np.concatenate([np.empty(0, np.int64), *found]), return_counts=True)
            return pd.DataFrame({"anchor": pd.array([*anchors[n >= least], None], "Int64"), "n": [*n[n >= least], n.sum()]})

        for batch in batches:
            for _, run in runs(batch["text"], lower=False):
                found.append(cut(coder.words(run), window)[2].view(np.int64))
                size += len(found[-1])
                if size > TALLIED:
                    yield frequent()
                    found, size = [], 0
        yield frequent()

    return count


def _pieces(window: int):
    """The pieces of each text: the symbols of its words, then the hashes of its windows."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = Coder(SPACED)
        for batch in batches:
            for row, run in runs(batch["text"], lower=False):
                words = coder.words(run)
                first, end, anchor = cut(words, window)
                text, data = words.text_of[first], _symbols(words.codes).tobytes()
                checks = _fold(words.codes, window).astype("<u8").view(np.uint8).reshape(-1, 8)[:, -CHECK:].tobytes()
                begin = np.cumsum(words.counts) - words.counts
                yield pd.DataFrame({
                    "anchor": anchor.view(np.int64), "doc": batch["doc"].to_numpy()[row + text],
                    "copy": batch["copy"].to_numpy()[row + text], "at": first - begin[text],
                    "symbols": [
                        data[a:b] + checks[CHECK * a:CHECK * (b - window + 1)] for a, b in zip(first.tolist(), end.tolist())
                    ],
                })

    return split


def _windows(pieces: pd.Series, window: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, bytes]:
    """The symbols of all pieces in one string, where each begins, and the start, piece and hash of every window."""
    lengths = (pieces.str.len().to_numpy(np.int64) + CHECK * (window - 1)) // (CHECK + 1)
    joined = b"\0".join([*(p[:n] for p, n in zip(pieces, lengths.tolist())), b""])
    checks = b"".join([p[n:] for p, n in zip(pieces, lengths.tolist())])
    ends = np.cumsum(lengths + 1)
    piece = np.repeat(np.arange(len(lengths)), lengths + 1)
    starts = np.flatnonzero(ends[piece] - 1 - np.arange(len(piece)) >= window)
    return joined, ends - lengths - 1, starts, piece[starts], checks


def _recurring(window: int):
    """Windows of pieces that several documents have: ``first`` and ``last`` document of those in a batch."""

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            joined, _, starts, piece, checks = _windows(batch["symbols"], window)
            rows = pd.DataFrame({
                "anchor": batch["anchor"].to_numpy()[piece], "doc": batch["doc"].to_numpy()[piece],
                "symbols": [joined[s:s + window] + checks[CHECK * i:CHECK * (i + 1)] for i, s in enumerate(starts.tolist())],
            })
            yield rows.groupby(["anchor", "symbols"], as_index=False).agg(first=("doc", "min"), last=("doc", "max"))

    return expand


def _locate(window: int):
    """Stretches of words in the pieces of a shard that an earlier document has too."""

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"doc": [], "copy": [], "start": [], "end": []}, dtype=np.int64)
        joined, begins, starts, piece, checks = _windows(rows["symbols"], window)
        docs = rows["doc"].to_numpy()
        exact = np.zeros((len(starts), 8), np.uint8)
        exact[:, -CHECK:] = np.frombuffer(checks, np.uint8).reshape(-1, CHECK)
        hashes = _fold(_VALUES[np.frombuffer(joined, np.uint8)], window)[starts] ^ exact.view("<u8")[:, 0]
        order = np.argsort(hashes)
        new = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0)
        # The earliest document with each window, and one window for each that a later document has too.
        owners = docs[piece[order]]
        earliest = np.minimum.reduceat(owners, new)
        first = order[new[earliest < np.maximum.reduceat(owners, new)]]
        if not len(first):
            return none
        source = np.empty_like(owners)
        source[order] = np.repeat(earliest, np.diff(new, append=len(order)))
        text, automaton = joined.decode("latin-1"), ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for start in starts[first].tolist():
            automaton.add_word(text[start:start + window], 1)
        automaton.make_automaton()
        start = np.array([end for end, _ in automaton.iter(text)], np.int64) - window + 1
        found = np.searchsorted(starts, start)
        of, at = piece[found], rows["at"].to_numpy(np.int64)
        repeated = (source[found] < docs[of]) & (at[of] >= 0)
        start, of = start[repeated], of[repeated]
        # Neighbouring windows make one stretch.
        new = np.diff(start, prepend=-2) != 1
        end = start[np.append(new[1:], True)[:len(start)]] + window
        start, of = start[new], of[new]
        return pd.DataFrame({
            "doc": docs[of], "copy": rows["copy"].to_numpy()[of],
            "start": at[of] + start - begins[of], "end": at[of] + end - begins[of],
        })

    return find


def repeated_stretches(texts: DataFrame, window: int) -> DataFrame:
    """Where ``texts`` (``doc``, ``copy``, ``text``) repeat an earlier one: ``doc``, ``copy``, ``start``, ``end`` in words."""
    # An anchor that no task finds this often cannot fill a shard twice over.
    tally = _tally(window, max(2, SHARD // max(1, texts.rdd.getNumPartitions())))
    large = settle(
        texts.select("text").mapInPandas(tally, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
        .where((F.col("n") > SHARD) | F.col("anchor").isNull()), "large-anchors",
    )
    total = large.where("anchor is null").first()
    shards = -(-(total.n if total else 0) // SHARD) + 1
    pieces = texts.mapInPandas(_pieces(window), "anchor long, doc long, copy int, at int, symbols binary")
    shard, columns = F.pmod("anchor", F.lit(shards)), ["doc", "copy", "at", "symbols"]
    large = large.where("anchor is not null").select("anchor", F.ceil(F.col("n") / SHARD).cast("int").alias("parts"))
    if large.isEmpty():
        rows = pieces.select(shard.alias("shard"), *columns)
    else:
        # The parts of a large anchor are shards of their own.
        part = F.coalesce(F.pmod(F.hash("doc", "copy"), "parts") + 1, F.lit(0))
        rows = pieces.join(large, "anchor", "left").select((shard + part * shards).alias("shard"), *columns)
        # A window that recurs anywhere goes to all parts as a piece without a place of its own.
        shared = pieces.join(large, "anchor").select("anchor", "doc", "symbols").mapInPandas(
            _recurring(window), "anchor long, symbols binary, first long, last long"
        ).groupBy("anchor", "symbols").agg(F.min("first").alias("doc"), F.max("last").alias("last")).where("doc < last")
        shared = shared.join(large, "anchor").select("*", F.explode(F.sequence(F.lit(1), "parts")).alias("part"))
        rows = rows.unionByName(shared.select(
            (shard + F.col("part") * shards).alias("shard"), "doc", F.lit(0).alias("copy"), F.lit(-1).alias("at"), "symbols"
        ))
    return rows.groupBy("shard").applyInPandas(_locate(window), "doc long, copy int, start int, end int")


def remove_repeats(docs: DataFrame, window: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text without the passages that a document with a smaller key has too.

    Words are runs of anything but ASCII white space.  A word goes if it lies in ``window`` consecutive
    words that also occur, in this order, in a document with a smaller integer ``key``; what counts is
    the input, not what is left of it.  Returns ``key``, ``n_words``, ``n_removed`` and ``kept``, the
    words left, joined by one space.  Documents without a key keep all words and take none from
    others.  Rows with the same key take none from each other.
    """
    # Tells texts with the same key apart, if there are any.
    repeats = docs.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1")
    data = F.col(text).cast("string").cast("binary")
    copy = F.lit(0) if repeats.isEmpty() else F.hash(F.col(text).cast("string"))
    texts = docs.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("doc"), copy.alias("copy"), data.alias("text")
    )
    stretches = repeated_stretches(texts, window).groupBy("doc", "copy").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("stretches")
    )

    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        return pd.Series([zlib.compress(text or b"", 1) for text in texts])

    @F.pandas_udf("struct<n_words:long,n_removed:long,kept:binary>")
    def strip(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own_starts, own_ends in zip(texts, starts, ends):
            words, kept, done = zlib.decompress(text).split(), [], 0
            if own_starts is not None:
                for start, end in zip(own_starts.tolist(), own_ends.tolist()):
                    kept += words[done:start]
                    done = max(done, end)
            kept += words[done:]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    # Whole texts meet their stretches, so they travel packed.
    rows = docs.select(F.col(key).alias(key), pack(data).alias("text"), copy.alias("own copy"))
    joined = rows.join(stretches, (F.col(key) == F.col("doc")) & (F.col("own copy") == F.col("copy")), "left")
    return joined.select(
        F.col(key), strip("text", F.col("stretches.start"), F.col("stretches.end")).alias("found")
    ).select(key, "found.n_words", "found.n_removed", F.col("found.kept").cast("string").alias("kept"))


def strip_documents(spark, feed_root: str) -> DataFrame:
    """Words left in every document once passages of 13 words from earlier ones are gone."""
    found = remove_repeats(spark.read.parquet(f"{feed_root}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
