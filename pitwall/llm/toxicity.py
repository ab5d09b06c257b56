"""Toxicity scores from a learned lexicon, matched with misspellings and weighed in context.

Words that mark toxic texts are learned from labelled documents.  Levenshtein automata over their trie
(see ``lexicon``) find them in other texts, misspelled ones included.  Each match is weighed by the
words around it: quotation marks on both sides tell a quotation, further matches close by tell abuse.
A logistic regression turns the sums into a probability.  The lexicon comes from one part of the
labelled documents and the regression from the other, which shows it how far each kind of match
can be trusted in texts that the lexicon has not seen.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.lexicon import Automaton
from pitwall.llm.settle import settle
from pitwall.llm.words import whole_text

#: Labelled documents learned from and terms learned, at most; words on each side that are context.
MAX_LABELLED, MAX_TERMS, CONTEXT = 20_000, 400, 6
#: Texts toxic by label that a term must be in, as a number and a share of all; its least log-odds.
LEAST_TEXTS, LEAST_SHARE, LEAST_WEIGHT = 3, 0.01, 2.5
_LETTERS = np.array([chr(i).isalnum() for i in range(0x3000)] + [True])
_QUOTES = np.zeros(0x3001, bool)
_QUOTES[[ord(c) for c in '"«»‘‚“”„‹›']] = True


@dataclass
class Detector:
    """Terms with their weights, and misspelled forms seen in labelled texts with weights of their own."""

    weights: dict[str, float]
    forms: dict[str, float] = field(default_factory=dict)
    automaton: Automaton | None = None

    def measure(self, texts: Sequence[str | None]) -> np.ndarray:
        """Per text: weight of exact, of misspelled and of quoted terms, and that of the densest context."""
        if self.automaton is None:
            self.automaton = Automaton(list(self.weights))
        sums, run, size, first = np.zeros((len(texts), 4)), [], 0, 0
        for i, text in enumerate([*texts, None]):
            run.append((text or "").lower())
            size += len(run[-1]) + 1
            if size > 500_000 or i == len(texts):
                self._measure(run, sums[first:first + len(run)])
                run, size, first = [], 0, i + 1
        return np.log1p(sums)

    def _measure(self, run: list[str], sums: np.ndarray) -> None:
        points = np.frombuffer("\n".join([*run, ""]).encode("utf-32-le", "replace"), np.uint32)
        kinds = np.minimum(points, 0x3000)
        edges = np.flatnonzero(np.diff(_LETTERS[kinds], prepend=False))
        starts, ends = edges[::2], edges[1::2]
        term, distance = self.automaton.match(points, starts, ends - starts)
        at = np.flatnonzero(term >= 0)
        if not len(at):
            return
        weight = np.array([self.weights[self.automaton.terms[t]] for t in term[at]])
        for k in np.flatnonzero(distance[at]):
            form = points[starts[at[k]]:ends[at[k]]].tobytes().decode("utf-32-le")
            weight[k] = self.forms.get(form, weight[k] * 0.7 ** distance[at[k]])
        limits = np.cumsum([len(text) + 1 for text in run])
        of = np.searchsorted(limits, starts[at], side="right")
        # The context of a match ends with its text.
        word_ends = np.searchsorted(starts, limits)
        low = np.maximum(at - CONTEXT, np.concatenate([[0], word_ends])[of])
        high = np.minimum(at + CONTEXT + 1, word_ends[of])
        quotes = np.concatenate([[0], np.cumsum(_QUOTES[kinds])])
        opened = quotes[starts[at]] > quotes[np.maximum(starts[low] - 1, np.concatenate([[0], limits])[of])]
        closed = quotes[np.minimum(ends[high - 1] + 1, limits[of])] > quotes[ends[at]]
        quoted = opened & closed
        total = np.concatenate([[0], np.cumsum(np.where(quoted, 0, weight))])
        near = total[np.searchsorted(at, high)] - total[np.searchsorted(at, low)]
        exact = distance[at] == 0
        for column, chosen in enumerate((exact & ~quoted, ~exact & ~quoted, quoted)):
            np.add.at(sums[:, column], of[chosen], weight[chosen])
        np.maximum.at(sums[:, 3], of, near)


def _odds(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    return np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))


def learn_detector(labelled: DataFrame) -> Detector:
    """Terms and misspelled forms from documents with ``text`` and ``toxic`` (1 or 0)."""
    n_toxic, n_clean = labelled.agg(
        F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)
    ).first()
    words = F.array_distinct(F.regexp_extract_all(F.lower(whole_text(F.col("text"))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    counts = settle(
        labelled.select("toxic", F.explode(words).alias("word")).groupBy("word").agg(
            F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean")
        ), "word-counts",
    )
    weight = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    least = max(LEAST_TEXTS, int(LEAST_SHARE * n_toxic))
    terms = (
        counts.where((F.col("toxic") >= least) & (weight >= LEAST_WEIGHT) & (F.length("word") > 2))
        .orderBy(F.desc(F.col("toxic") * weight), "word").limit(MAX_TERMS).select("word", weight.alias("weight")).collect()
    )
    detector = Detector({r.word: float(r.weight) for r in terms})

    def near(batches):
        automaton = Automaton(list(detector.weights))
        for batch in batches:
            points = np.frombuffer("".join(batch["word"]).encode("utf-32-le"), np.uint32)
            lengths = batch["word"].str.len().to_numpy(np.int64)
            _, distance = automaton.match(points, np.cumsum(lengths) - lengths, lengths)
            yield batch[distance > 0]

    # At most as many as the bounded sample has words close to one of the terms.
    seen = counts.mapInPandas(near, counts.schema).toPandas()
    odds = _odds(seen["toxic"].to_numpy(), seen["clean"].to_numpy(), n_toxic, n_clean)
    detector.forms = dict(zip(seen["word"], np.maximum(odds, 0.0).tolist()))
    return detector


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Coefficients, the last one constant, of a ridge logistic regression by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge, w = np.diag([penalty] * (x.shape[1] - 1) + [1e-3]), np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Column:
    """A column with the probability that a text is toxic, learned from labelled documents.

    ``labels`` has ``key`` and ``label`` (1 or 0; NULL is ignored, and the highest counts where a key
    repeats).  At most about ``MAX_LABELLED`` of them are learned from, chosen by a hash of the key.
    """
    truth = labels.groupBy(key).agg(F.max(label).alias("toxic")).where("toxic is not null")
    share = min(1.0, MAX_LABELLED / max(1, truth.count()))
    part = F.pmod(F.xxhash64(key, F.lit("toxic")), F.lit(1_000_000))
    truth = truth.where(part < int(1_000_000 * share)).select(F.col(key).alias("of"), "toxic", (part % 3 == 0).alias("fit"))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    labelled = settle(rows.join(F.broadcast(truth), F.col("key") == F.col("of")).select("text", "toxic", "fit"), "labelled")
    detector = learn_detector(labelled.where("not fit"))

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series(list(detector.measure(list(texts))))

    fit = labelled.where("fit").select("toxic", measure("text").alias("x")).toPandas()
    if len(fit):
        w = fit_logistic(np.stack(fit["x"]), fit["toxic"].to_numpy(float))
    else:
        w = np.array([1.0, 0.5, 0.1, 0.1, -2.0])

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = detector.measure(list(texts))
        return pd.Series(1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30))))

    return score(whole_text(F.col(text)))


def score_documents(spark, feed_root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the keys, by checksum, is held out from learning."""
    docs, labels = (spark.read.parquet(f"{feed_root}/{table}.parquet") for table in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    score = toxicity(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
