"""Ranked lexical search with hashed max-sketches.

A document's sketch folds the impacts of all its terms into a fixed number of coordinates, of which each
keeps the highest.  Looking up the terms of many queries in many sketches is one product of matrices, and
gives no document less than its score.  Documents are then scored exactly in the order of these bounds,
until no bound reaches the least score still wanted.  Tasks do this for the texts they hold, whatever
their number, and the best of all tasks are ranked together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.settle import settle
from pitwall.llm.wordcodes import ALPHANUMERIC, Coder, Words, runs

#: Coordinates of a sketch, and terms of queries that are sent to a task at once.
WIDTH, QUERY_TERMS = 1024, 1_000_000
#: Rows of a term table that hold the number of documents and that of all terms.
_DOCUMENTS, _TERMS = -1, -2


@dataclass
class Queries:
    """Distinct terms of some queries, sorted by code, and the queries' own terms one after another."""

    codes: np.ndarray
    #: Where each query's terms start in ``terms``, and an end.
    starts: np.ndarray
    terms: np.ndarray

    @classmethod
    def read(cls, texts: list[str | None]) -> Queries:
        coder, own = Coder(ALPHANUMERIC), []
        for _, run in runs(texts):
            words = coder.words(run)
            own += [np.unique(part) for part in np.split(words.codes, np.cumsum(words.counts)[:-1])]
        codes, terms = np.unique(np.concatenate([np.empty(0, np.uint64), *own]), return_inverse=True)
        return cls(codes, np.cumsum([0, *map(len, own)]), terms)


def _occurrences(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, code and number of occurrences of every term of a run of texts, in this order."""
    text = words.text_of
    order = np.lexsort((words.codes, text))
    text, codes = text[order], words.codes[order]
    new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(codes, prepend=~codes[:1]) != 0))
    return text[new], codes[new], np.diff(np.append(new, len(text)))


def _find(codes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``codes`` are in the sorted ``known``, and where."""
    at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
    found = np.flatnonzero(known[at] == codes)
    return found, at[found]


def count_terms(texts: DataFrame, queries: Queries) -> dict[int, int]:
    """In how many texts each query term occurs, by its place; besides, how many texts and terms there are."""
    shared = texts.sparkSession.sparkContext.broadcast(queries.codes)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, coder = shared.value, Coder(ALPHANUMERIC)
        counts, documents, total = np.zeros(len(known), np.int64), 0, 0
        for batch in batches:
            for _, run in runs(batch["text"]):
                words = coder.words(run)
                documents, total = documents + np.count_nonzero(words.counts), total + len(words.codes)
                if len(words.codes):
                    counts += np.bincount(_find(_occurrences(words)[1], known)[1], minlength=len(known))
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"term": [_DOCUMENTS, _TERMS, *used], "n": [documents, total, *counts[used]]})

    rows = texts.select("text").mapInPandas(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {r.term: r.n for r in rows.collect()}


class Ranker:
    """The best documents so far for each query."""

    def __init__(self, queries: Queries, weights: np.ndarray, best: int) -> None:
        self.queries, self.weights, self.best = queries, weights, best
        n = len(queries.starts) - 1
        self.least = np.ones(n, np.int64)
        self.scores = np.zeros((n, best), np.int64)
        # Of each query, the weights that fall on each coordinate.
        self.folded = np.zeros((WIDTH, n))
        of = np.repeat(np.arange(n), np.diff(queries.starts))
        np.add.at(self.folded, (self._coordinate(queries.codes)[queries.terms], of), weights[queries.terms])

    @staticmethod
    def _coordinate(codes: np.ndarray) -> np.ndarray:
        return (codes >> np.uint64(40)).astype(np.int64) % WIDTH

    def rank(self, words: Words, documents: int, terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Texts of a run that may be among the best of all: query, text and score."""
        queries, n = self.queries, len(words.counts)
        text, codes, times = _occurrences(words)
        length = 10 + 90 * words.counts * documents // terms
        impact = 1_000_000_000 * times // (1000 * times + 8 * length[text])
        sketch = np.zeros((n, WIDTH))
        np.maximum.at(sketch, (text, self._coordinate(codes)), impact)
        # Whole numbers below 2**53, so the product is exact.
        bounds = (sketch @ self.folded).T
        order = np.argsort(-bounds, axis=1, kind="stable")
        found, place = _find(codes, queries.codes)
        keys, impact = text[found] * len(queries.codes) + place, impact[found]
        results, step, done = [], self.best, 0
        while done < n:
            chosen = order[:, done:done + step]
            query, column = np.nonzero(np.take_along_axis(bounds, chosen, axis=1) >= self.least[:, None])
            if not len(query):
                break
            texts = chosen[query, column]
            score = self._score(query, texts, keys, impact)
            good = score >= self.least[query]
            results.append((query[good], texts[good], score[good]))
            self._keep(query[good], score[good])
            done, step = done + step, 2 * step
        query, texts, score = (np.concatenate(x) for x in zip(*results)) if results else (np.empty(0, np.int64),) * 3
        good = score >= self.least[query]
        return query[good], texts[good], score[good]

    def _score(self, query: np.ndarray, texts: np.ndarray, keys: np.ndarray, impact: np.ndarray) -> np.ndarray:
        """The exact score of each pair of a query and a text."""
        starts = self.queries.starts
        lengths = starts[query + 1] - starts[query]
        pair = np.repeat(np.arange(len(query)), lengths)
        term = self.queries.terms[np.arange(len(pair)) - np.repeat(np.cumsum(lengths) - lengths - starts[query], lengths)]
        total = np.zeros(len(query), np.int64)
        if len(keys):
            at, place = _find(texts[pair] * len(self.queries.codes) + term, keys)
            np.add.at(total, pair[at], self.weights[term[at]] * impact[place])
        return total

    def _keep(self, query: np.ndarray, score: np.ndarray) -> None:
        """Raise the least score wanted of each query to that of its last place."""
        for q in np.unique(query):
            own = np.concatenate([self.scores[q], score[query == q]])
            self.scores[q] = np.sort(own)[-self.best:]
        self.least = np.maximum(1, self.scores.min(axis=1))


def _rank_part(docs: DataFrame, texts: list[str | None], numbers: list[int], best: int) -> DataFrame:
    """The ``best`` documents of every task for each query (``number``), and maybe more."""
    queries = Queries.read(texts)
    counts = count_terms(docs, queries) if len(queries.codes) else {}
    documents, terms = counts.get(_DOCUMENTS, 0), counts.get(_TERMS, 0)
    within = np.array([counts.get(i, 0) for i in range(len(queries.codes))], np.int64)
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * within + 1))).astype(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((vars(queries), weights, np.array(numbers, np.int64)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, weights, numbers = shared.value
        ranker, coder = Ranker(Queries(**own), weights, best), Coder(ALPHANUMERIC)
        for batch in batches:
            for first, run in runs(batch["text"]):
                words = coder.words(run)
                if len(words.codes) and len(weights):
                    query, text, score = ranker.rank(words, documents, terms)
                    doc = batch["doc"].iloc[first + text].to_numpy()
                    yield pd.DataFrame({"number": numbers[query], "doc": doc, "score": score})

    return docs.mapInPandas(search, f"number long, doc {docs.schema['doc'].dataType.simpleString()}, score long")


def search(
    docs: DataFrame, queries: DataFrame, best: int = 10, key: str = "doc_id", text: str = "text", query: str = "item_id"
) -> DataFrame:
    """The ``best`` documents for each query by a BM25-like score in whole numbers.

    ``queries`` has ``query`` and ``text``; rows with the same ``query``, NULL included, are one query.
    Terms are runs of ASCII letters, lower-cased, and digits and of all characters beyond ASCII.  Returns
    ``query``, ``rank`` from 1, ``key`` and ``score`` (above zero); equal scores are ranked by ascending
    key, NULL last.  A query without terms finds nothing.  Queries are taken in parts of a bounded size,
    each of which reads the documents once more.
    """
    asked = queries.groupBy(F.col(query).alias("query")).agg(
        F.concat_ws("\n", F.sort_array(F.collect_list(F.col(text).cast("string")))).alias("text")
    )
    asked = settle(asked.withColumn("number", F.monotonically_increasing_id()), "queries")
    # No text has more terms than half its bytes and one.
    terms = asked.agg(F.sum(F.octet_length("text") / 2 + 1)).first()[0] or 0
    count = int(terms // QUERY_TERMS) + 1
    texts = docs.select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text"))
    parts = []
    for part in range(count):
        own = asked.where(F.pmod(F.xxhash64("number"), F.lit(count)) == part).select("number", "text").collect()
        parts.append(_rank_part(texts, [r.text for r in own], [r.number for r in own], best))
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    ranked = reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(asked.select("number", "query"), "number").select(
        F.col("query").alias(query), "rank", F.col("doc").alias(key), "score"
    )


def search_benchmark(spark, feed_root: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    docs, benchmark = (spark.read.parquet(f"{feed_root}/{table}.parquet") for table in ("documents", "benchmark"))
    return search(docs, benchmark)
