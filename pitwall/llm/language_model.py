"""A log-bilinear language model over an open vocabulary.

Words are counted over the whole training corpus.  The most frequent ones are classes of their own;
all others share classes by their first letters.  The model predicts the class of the next word from
the two before it: their context vectors are summed and multiplied with the target vectors.  It is
trained with noise-contrastive estimation in numpy, on every training text: each task starts from the
same parameters and runs over its own texts, and Spark averages the results by how often a task saw
each class.

Within a shared class, a second model of the same kind predicts the word.  Every word of the corpus
has a vector there, however many there are; it is multiplied with that of the ending of the word
before.  Given how often a word follows each ending, its vector depends on no other word's, so Spark
trains all of them in parallel.

With two context words the softmax's normaliser is a product of matrices: ``exp(A) @ exp(B).T`` holds
it for every pair of classes.  That of a shared class is summed over its words for each ending.  So all
probabilities sum to one exactly, at a few look-ups a token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.settle import settle
from pitwall.llm.wordcodes import SPACED, Coder, Words, runs

#: Words that are classes of their own, classes for all others, and the length of a vector.
HEADS, GROUPS, WIDTH = 768, 256, 16
CLASSES = HEADS + GROUPS
#: Words whose counts are sent to every task, at most; the counts of rarer ones are joined.
MAX_SENT = 200_000
BATCH, NOISE, RATE = 1024, 64, 0.2
#: Endings that the model of the words in a class tells apart, and the length of a vector in it.
ENDINGS, RANK = 8, 3
#: Noise words for each word seen, pull of the vectors towards zero, and steps of Newton's method.
WORD_NOISE, PULL, STEPS = 8.0, 2.0, 6
VECTOR = [f"v{i}" for i in range(RANK + 1)]
#: The code of the end of a text.
END = np.uint64(1)


def _groups(words: Words) -> np.ndarray:
    """The shared class, from 0, of each word: by its first two bytes."""
    second = np.where(words.ends - words.starts > 1, words.data[np.minimum(words.starts + 1, len(words.data) - 1)], 0)
    return (words.data[words.starts].astype(np.int64) * 31 + second * 7) % GROUPS


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes, groups and endings before, with an end after every text, and the number of tokens of each text.

    A word's ending is its last byte modulo ``ENDINGS``; before the first word there is ending 0.
    """
    at = np.cumsum(words.counts)
    endings = np.insert(words.data[words.ends - 1] % ENDINGS, at, 0)
    return np.insert(words.codes, at, END), np.insert(_groups(words), at, 0), np.roll(endings, 1), words.counts + 1


def count_words(texts: DataFrame, text: str = "text") -> DataFrame:
    """How often each word occurs (``code``, ``group``, ``n``), ends of texts included, and after each ending (``e0``...)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = Coder(SPACED)
        for batch in batches:
            parts = [_tokens(coder.words(run))[:3] for _, run in runs(batch["text"])]
            if parts:
                codes, groups, before = (np.concatenate(x) for x in zip(*parts))
                # One 64-bit number for both; different pairs share it as rarely as words share a code.
                pairs = codes + before.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
                _, first, n = np.unique(pairs, return_index=True, return_counts=True)
                yield pd.DataFrame(
                    {"code": codes[first].view(np.int64), "group": groups[first], "before": before[first], "n": n}
                )

    partial = texts.select(F.col(text).cast("string").alias("text")).mapInPandas(
        count, "code long, group int, before int, n long"
    )
    after = [F.sum(F.when(F.col("before") == e, F.col("n")).otherwise(0)).alias(f"e{e}") for e in range(ENDINGS)]
    return partial.groupBy("code").agg(F.first("group").alias("group"), F.sum("n").alias("n"), *after)


@dataclass
class Vocabulary:
    """Counts that every task needs: of the frequent words, sorted by code, and of the groups of all others."""

    codes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    group_sizes: np.ndarray
    class_counts: np.ndarray
    tokens: int
    distinct: int
    #: Words this frequent are all in ``codes``; the others are found by a join.
    least: int

    def look_up(self, codes: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The class, count and place in ``codes`` of each word.

        A word that is not among the frequent ones has a count of -1, and its place is behind the last.
        """
        if not len(self.codes):
            return HEADS + groups, np.full(len(codes), -1), np.zeros(len(codes), np.int64)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        known = self.codes[at] == codes
        classes = np.where(known & (self.classes[at] >= 0), self.classes[at], HEADS + groups)
        return classes, np.where(known, self.counts[at], -1), np.where(known, at, len(self.codes))


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    """Totals and frequent words of counted words."""
    # Few different counts exist, so they tell cheaply from which one on the words fit.
    tally = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toPandas()
    fits = tally[tally["words"].cumsum() <= MAX_SENT]
    least = int(fits["n"].min()) if len(fits) else np.iinfo(np.int64).max
    frequent = counts.where(F.col("n") >= least).select("code", "group", "n").toPandas()
    frequent = frequent.sort_values(["n", "code"], ascending=[False, True])
    classes = np.full(len(frequent), -1)
    classes[:HEADS] = np.arange(min(HEADS, len(frequent)))
    heads = frequent.iloc[:HEADS]
    group_counts, group_words = np.zeros(GROUPS), np.zeros(GROUPS)
    for row in counts.groupBy("group").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        group_counts[row.group], group_words[row.group] = row.n, row.words
    np.subtract.at(group_counts, heads["group"].to_numpy(int), heads["n"].to_numpy())
    np.subtract.at(group_words, heads["group"].to_numpy(int), 1)
    class_counts = np.concatenate([np.zeros(HEADS), group_counts]) + 1
    class_counts[:len(heads)] += heads["n"].to_numpy()
    codes = frequent["code"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(codes)
    return Vocabulary(
        codes[order], frequent["n"].to_numpy(np.int64)[order], classes[order], group_counts + group_words + 1,
        class_counts, int((tally["n"] * tally["words"]).sum()), int(tally["words"].sum()), least,
    )


def _contexts(classes: np.ndarray, lengths: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The classes one and two before each token; before a text there are ends."""
    first = np.cumsum(lengths) - lengths
    one, two = np.roll(classes, 1), np.roll(classes, 2)
    one[first] = two[first] = end
    two[np.minimum(first + 1, len(two) - 1)[lengths > 1]] = end
    return one, two


@dataclass
class Model:
    """Context vectors of the two places, and target vectors with their constants in a last column."""

    one: np.ndarray
    two: np.ndarray
    target: np.ndarray

    @classmethod
    def start(cls, class_counts: np.ndarray) -> Model:
        """Small random vectors, and constants by which each class has its frequency."""
        rng = np.random.default_rng(7)
        draw = lambda: rng.normal(0, 0.1, (CLASSES, WIDTH)).astype(np.float32)
        constant = np.log(class_counts / class_counts.sum()).astype(np.float32)
        return cls(draw(), draw(), np.column_stack([draw(), constant]))

    def train(self, classes: np.ndarray, one: np.ndarray, two: np.ndarray, noise: np.ndarray, state: dict) -> None:
        """One pass of noise-contrastive estimation over the tokens, in random order, with Adagrad steps."""
        rng, log_noise = state["rng"], np.log(noise * NOISE).astype(np.float32)
        for at in np.array_split(rng.permutation(len(classes)), -(-len(classes) // BATCH)):
            word, a, b = classes[at], one[at], two[at]
            drawn = np.searchsorted(state["steps"], rng.random(NOISE))
            hidden = np.column_stack([self.one[a] + self.two[b], np.ones(len(at), np.float32)])
            own, other = self.target[word], self.target[drawn]
            up = 1 / (1 + np.exp(np.einsum("ij,ij->i", hidden, own) - log_noise[word]))
            down = -1 / (1 + np.exp(log_noise[drawn] - hidden @ other.T))
            back = (up[:, None] * own + down @ other)[:, :WIDTH]
            to_target = _gather(word, up[:, None] * hidden)
            np.add.at(to_target, drawn, down.T @ hidden)
            for name, slope in (("one", _gather(a, back)), ("two", _gather(b, back)), ("target", to_target)):
                state[name] += slope * slope
                getattr(self, name)[:] += RATE * slope / np.sqrt(state[name] + 1e-6)

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of each target by either context, and the log of the normaliser of each pair of contexts."""
        a = self.one @ self.target[:, :WIDTH].T
        b = self.two @ self.target[:, :WIDTH].T + self.target[:, WIDTH]
        top_a, top_b = a.max(axis=1), b.max(axis=1)
        total = np.exp(a - top_a[:, None]) @ np.exp(b - top_b[:, None]).T
        return a, b, np.log(np.maximum(total, 1e-37)) + top_a[:, None] + top_b[None, :]


def _gather(at: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The sum of the rows for each class."""
    width = rows.shape[1]
    flat = (at[:, None] * width + np.arange(width)).ravel()
    return np.bincount(flat, rows.ravel(), CLASSES * width).reshape(CLASSES, width).astype(np.float32)


def train(texts: DataFrame, vocabulary: Vocabulary, text: str = "text") -> Model:
    """A model trained on all ``texts``."""
    # As plain values: workers may not have this module to look the classes up in.
    shared = texts.sparkSession.sparkContext.broadcast(vars(vocabulary))
    columns = [f"v{i}" for i in range(WIDTH + 1)]

    def run_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, coder = Vocabulary(**shared.value), Coder(SPACED)
        model, noise = Model.start(words.class_counts), words.class_counts / words.class_counts.sum()
        state = {"rng": np.random.default_rng(0), "steps": np.cumsum(noise)[:-1]}
        state |= {name: np.full_like(getattr(model, name), 1.0) for name in ("one", "two", "target")}
        seen = np.zeros((3, CLASSES))
        for batch in batches:
            for _, run in runs(batch["text"]):
                codes, groups, _, lengths = _tokens(coder.words(run))
                classes = words.look_up(codes, groups)[0]
                one, two = _contexts(classes, lengths, words.look_up(np.array([END]), np.array([0]))[0][0])
                model.train(classes, one, two, noise, state)
                seen += [np.bincount(x, minlength=CLASSES) for x in (one, two, classes)]
        if seen.any():
            for part, values in enumerate((model.one, model.two, model.target)):
                rows = pd.DataFrame(np.zeros((CLASSES, WIDTH + 1)), columns=columns)
                rows.iloc[:, :values.shape[1]] = values
                yield rows.assign(part=part, row=np.arange(CLASSES), weight=seen[part] + 1e-3)

    trained = texts.select(F.col(text).cast("string").alias("text")).mapInPandas(
        run_task, ", ".join(f"{c} double" for c in columns) + ", part int, row int, weight double"
    )
    means = [(F.sum(F.col(c) * F.col("weight")) / F.sum("weight")).alias(c) for c in columns]
    rows = trained.groupBy("part", "row").agg(*means).toPandas()
    model = Model.start(vocabulary.class_counts)
    for part, values in enumerate((model.one, model.two, model.target)):
        own = rows[rows["part"] == part]
        values[own["row"].to_numpy()] = own[columns[:values.shape[1]]].to_numpy(np.float32)
    return model


def ending_vectors(repeated: np.ndarray, together: np.ndarray) -> np.ndarray:
    """A constant and ``RANK`` coordinates of each ending; endings that the same words follow lie together.

    They are the main axes along which words differ from others of their class.  ``repeated`` holds, for
    the words seen more than once, how often each class (row) follows each ending, and ``together`` how
    often two occurrences of one word follow each pair of endings, weighted to the word's count.
    """
    sizes = np.maximum(repeated.sum(axis=1), 1)
    scale = np.sqrt(repeated.sum(axis=0) + 1)
    spread = (together - (repeated / sizes[:, None]).T @ repeated) / np.outer(scale, scale)
    axes = np.linalg.eigh(spread)[1][:, ::-1][:, :RANK]
    return np.column_stack([np.ones(ENDINGS), np.clip(axes * (np.sqrt((scale**2).sum()) / scale)[:, None], -3, 3)])


def fit_words(seen: np.ndarray, share: np.ndarray, totals: np.ndarray, endings: np.ndarray) -> np.ndarray:
    """Vectors of words by noise-contrastive estimation within their class.

    ``seen`` tells how often each word follows each ending, ``totals`` how often any word of its class
    does, and ``share`` is its part of the class, by which noise is drawn.  With the endings' vectors
    given, the expected noise is known and each word is a small convex problem of its own.
    """
    noise, width = WORD_NOISE * share[:, None] * totals, endings.shape[1]
    squares = (endings[:, :, None] * endings[:, None, :]).reshape(len(endings), -1)
    vectors = np.zeros((len(seen), width))
    for _ in range(STEPS):
        chance = 1 / (1 + WORD_NOISE * np.exp(-vectors @ endings.T))
        slope = (seen * (1 - chance) - noise * chance) @ endings - PULL * vectors
        bend = (((seen + noise) * chance * (1 - chance)) @ squares).reshape(-1, width, width) + PULL * np.eye(width)
        vectors += np.clip(np.linalg.solve(bend, slope[:, :, None])[:, :, 0], -1, 1)
    return vectors


def train_words(counts: DataFrame, vocabulary: Vocabulary) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Vectors of all words in shared classes, those of the endings, and the log of each class's normaliser by ending.

    A word's probability in its class is its smoothed frequency times the exponential of its vector's
    product with that of the ending before, over the normaliser.  Unseen words have a vector of zeros.
    """
    heads = vocabulary.codes[vocabulary.classes >= 0].view(np.int64).tolist()
    after = [f"e{e}" for e in range(ENDINGS)]
    rest = counts.where(~F.col("code").isin(heads))
    totals, repeated, sizes = np.zeros((GROUPS, ENDINGS)), np.zeros((GROUPS, ENDINGS)), vocabulary.group_sizes
    together, more = np.zeros((ENDINGS, ENDINGS)), F.col("n") > 1
    sums = [F.sum(e) for e in after] + [F.sum(F.when(more, F.col(e)).otherwise(0)) for e in after] + [
        F.sum(F.when(more, F.col(a) * (F.col(b) - int(a == b)) / (F.col("n") - 1)).otherwise(0)) for a in after for b in after
    ]
    for group, *values in rest.groupBy("group").agg(*sums).collect():
        totals[group], repeated[group] = values[:ENDINGS], values[ENDINGS:2 * ENDINGS]
        together += np.reshape(values[2 * ENDINGS:], together.shape)
    endings = ending_vectors(repeated, together)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            groups = batch["group"].to_numpy()
            share = (batch["n"].to_numpy() + 1) / sizes[groups]
            vectors = fit_words(batch[after].to_numpy(float), share, totals[groups], endings)
            found = pd.DataFrame(vectors.astype(np.float32), columns=VECTOR)
            yield pd.concat([batch[["code", "group", "n"]].reset_index(drop=True), found], axis=1)

    words = settle(rest.mapInPandas(
        fit, "code long, group int, n long, " + ", ".join(f"{v} float" for v in VECTOR)
    ), "word-vectors")
    weights = [
        F.sum((F.col("n") + 1) * F.exp(sum(F.col(v) * float(x) for v, x in zip(VECTOR, ending)))).alias(e)
        for e, ending in zip(after, endings)
    ]
    normaliser = np.ones((GROUPS, ENDINGS))
    for row in words.groupBy("group").agg(*weights).collect():
        normaliser[row.group] += [row[e] for e in after]
    return words, endings, np.log(normaliser / sizes[:, None])


def score(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The probability of every whole text, learned from the rows where ``training`` holds.

    A-Z are lower-cased; tokens are the words between ASCII white space and one end a text, so a NULL
    or empty text has one token.  Returns ``key``, ``n_tokens``, ``n_known`` (tokens that occur in the
    training texts), ``train_tokens``, ``base_score`` (the text's log10 probability if words were drawn
    independently, with one added to all counts) and ``score``, that of the model.
    """
    texts = docs.where(training).select(F.col(text).cast("string").alias("text"))
    counts = settle(count_words(texts), "word-counts")
    vocabulary = read_vocabulary(counts)
    vectors, endings, normaliser = train_words(counts, vocabulary)
    frequent = vectors.where(F.col("n") >= vocabulary.least).select("code", *VECTOR).toPandas()
    # What each ending adds to the log probability of a frequent word, and nothing for all others.
    tilts = np.zeros((len(vocabulary.codes) + 1, ENDINGS), np.float32)
    place = np.searchsorted(vocabulary.codes, frequent["code"].to_numpy(np.int64).view(np.uint64))
    for v, axis in zip(VECTOR, endings.T.astype(np.float32)):
        tilts[place] += np.outer(frequent[v].to_numpy(np.float32), axis)
    sent = docs.sparkSession.sparkContext.broadcast(
        (vars(vocabulary), vars(train(texts, vocabulary)), tilts, normaliser)
    )

    def run_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, model, (tilts, normaliser) = Vocabulary(**sent.value[0]), Model(**sent.value[1]), sent.value[2:]
        coder, (by_one, by_two, total) = Coder(SPACED), model.tables()
        end = words.look_up(np.array([END]), np.array([0]))[0][0]
        sizes = np.concatenate([np.zeros(HEADS), np.log10(words.group_sizes)])
        for batch in batches:
            for first, run in runs(batch["text"]):
                codes, groups, before, lengths = _tokens(coder.words(run))
                classes, n, place = words.look_up(codes, groups)
                one, two = _contexts(classes, lengths, end)
                chance = (by_one[one, classes] + by_two[two, classes] - total[one, two]) / np.log(10)
                smoothed = np.log10(np.maximum(n, 0) + 1.0)
                within = smoothed + (tilts[place, before] - normaliser[groups, before]) / np.log(10)
                own = chance - sizes[classes] + np.where(classes >= HEADS, within, 0)
                starts = np.cumsum(lengths) - lengths
                rare = np.flatnonzero(n < 0)
                cuts = np.searchsorted(rare, starts[1:])
                part = batch.iloc[first:first + len(run)]
                yield pd.DataFrame({
                    "key": part["key"].to_numpy(), "row": part["row"].to_numpy(), "n_tokens": lengths,
                    "known": np.add.reduceat(n > 0, starts, dtype=np.int64), "base": np.add.reduceat(smoothed, starts),
                    "model": np.add.reduceat(own, starts), "rare": np.split(codes.view(np.int64)[rare], cuts),
                    "before": np.split(before[rare].astype(np.int32), cuts),
                })

    kind = docs.select(key).schema[0].dataType.simpleString()
    row = F.monotonically_increasing_id().alias("row")
    rows = docs.select(F.col(key).alias("key"), row, F.col(text).cast("string").alias("text"))
    scored = settle(rows.mapInPandas(
        run_task, f"key {kind}, row long, n_tokens long, known long, base double, model double, rare array<long>, "
                  "before array<int>"
    ), "scores")
    # Rare words are looked up by a join; words of no training text find nothing and count as zero.
    rare = scored.select("row", F.inline(F.arrays_zip(F.col("rare").alias("code"), F.col("before").alias("before"))))
    rare = rare.join(vectors.where(F.col("n") < vocabulary.least), "code")
    tilt = sum(
        F.col(v) * F.element_at(F.array(*map(F.lit, axis.tolist())), F.col("before") + 1)
        for v, axis in zip(VECTOR, endings.T)
    )
    found = rare.groupBy(F.col("row").alias("of")).agg(
        F.sum(F.log10(F.col("n") + 1)).alias("more"), F.sum(tilt / math.log(10)).alias("tilt"), F.count("*").alias("found")
    )
    more, n = F.coalesce("more", F.lit(0.0)), vocabulary.tokens + vocabulary.distinct + 1
    return scored.join(found, F.col("row") == F.col("of"), "left").select(
        F.col("key").alias(key), "n_tokens", (F.col("known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * F.log10(F.lit(float(n)))).alias("base_score"),
        (F.col("model") + more + F.coalesce("tilt", F.lit(0.0))).alias("score"),
    )


def score_documents(spark, feed_root: str) -> DataFrame:
    """Log10 probability of every document; a seventh of the keys, by checksum, is held out from learning."""
    docs = spark.read.parquet(f"{feed_root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
