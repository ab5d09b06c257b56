"""Counts and base scores against direct sums, normalisation, and held-out accuracy."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import language_model as lm
from tests.llm.rows import ODD_TEXTS, documents


def corpus(n, seed=1):
    """Texts in two made-up languages whose words never mix, with a few words of their own each."""
    rng = random.Random(seed)
    words = [[f"{c}{i:02d}" for i in range(60)] for c in ("ba", "ku")]
    return [
        " ".join([rng.choice(words[i % 2]) for _ in range(60)] + [f"{'xy'[i % 2]}{rng.randrange(9999)}"] * 2)
        for i in range(n)
    ]


@pytest.mark.parametrize("sent", [lm.MAX_SENT, 100, 0])
def test_counts_and_base_scores_are_exact(spark, monkeypatch, sent):
    monkeypatch.setattr(lm, "MAX_SENT", sent)
    texts = corpus(120) + ODD_TEXTS + ["Only HERE once", "a\x0bb"]
    rows = lm.score(documents(spark, texts), F.col("doc_id") % 3 != 0).collect()
    tokens = [[w.decode() for w in (t or "").encode().lower().split()] + [None] for t in texts]
    counts = Counter(w for i, own in enumerate(tokens) if i % 3 for w in own)
    total = sum(counts.values())
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        want = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert r.base_score == pytest.approx(want, abs=1e-6)
        assert math.isfinite(r.score) and r.score < 0


def test_probabilities_sum_to_one(spark):
    texts = documents(spark, corpus(60))
    vocabulary = lm.read_vocabulary(lm.count_words(texts))
    one, two, total = lm.train(texts, vocabulary).tables()
    for a, b in [(0, 0), (3, 900), (1000, 5)]:
        assert np.exp(one[a] + two[b] - total[a, b]).sum() == pytest.approx(1, abs=1e-3)
    # Within a shared class: its words' counts plus one each, and one for all unseen words.
    rest = vocabulary.classes < 0
    assert vocabulary.group_sizes.sum() == pytest.approx((vocabulary.counts[rest] + 1).sum() + lm.GROUPS)


def test_probabilities_within_shared_classes_sum_to_one(spark):
    counts = lm.count_words(documents(spark, corpus(2000)))
    vocabulary = lm.read_vocabulary(counts)
    words, endings, normaliser = lm.train_words(counts, vocabulary)
    rows = words.toPandas()
    assert len(rows) == vocabulary.distinct - lm.HEADS
    groups = rows["group"].to_numpy()
    share = (rows["n"].to_numpy() + 1) / vocabulary.group_sizes[groups]
    chance = share[:, None] * np.exp(rows[lm.VECTOR].to_numpy() @ endings.T - normaliser[groups])
    unseen = np.exp(-normaliser) / vocabulary.group_sizes[:, None]
    for group in set(groups):
        assert chance[groups == group].sum(axis=0) + unseen[group] == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("sent", [lm.MAX_SENT, 900])
def test_rare_words_depend_on_the_word_before(spark, monkeypatch, sent):
    """Words of one shared class, of which half only follow ``left`` and half only ``rights``."""
    monkeypatch.setattr(lm, "MAX_SENT", sent)
    rng = random.Random(5)
    common = [f"{a}{b}{i}" for a in "bcdf" for b in "aeiou" for i in range(45)]
    pair = lambda side, own: f"{('left', 'rights')[side]} wa{2 * rng.randrange(300) + own}z"
    texts = []
    for _ in range(400):
        sides = [rng.randrange(2) for _ in range(40)]
        texts.append(" ".join(" ".join([*rng.choices(common, k=7), pair(side, side)]) for side in sides))
    asked = [" ".join(pair(side, side ^ wrong) for _ in range(100)) for side in (0, 1) for wrong in (0, 1)]
    rows = lm.score(documents(spark, texts + asked), F.col("doc_id") < 400).where("doc_id >= 400").collect()
    left, left_wrong, right, right_wrong = (r.score for r in sorted(rows, key=lambda r: r.doc_id))
    assert left - left_wrong > 30 and right - right_wrong > 30


def test_context_predicts_held_out_texts(spark):
    texts = corpus(6200)
    rows = lm.score(documents(spark, texts), F.col("doc_id") < 6000).where("doc_id >= 6000").collect()
    gain = [(r.score - r.base_score) / r.n_tokens for r in rows]
    # Knowing the language halves the choice: up to 0.3 in log10 for each word.
    assert min(gain) > 0.1 and sum(gain) / len(gain) > 0.2


def test_nothing_to_learn_from_and_empty_tables(spark):
    docs = documents(spark, ODD_TEXTS)
    rows = lm.score(docs, F.lit(False)).collect()
    assert len(rows) == len(ODD_TEXTS) and all(r.n_known == r.train_tokens == 0 and math.isfinite(r.score) for r in rows)
    assert lm.score(docs.limit(0), F.lit(True)).count() == 0
