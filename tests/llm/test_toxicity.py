"""Lexicon automata against edit distances by dynamic programming, and held-out accuracy."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pitwall.llm.lexicon import Automaton
from pitwall.llm.toxicity import Detector, toxicity
from tests.llm.rows import ODD_TEXTS, documents


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text("abcé", min_size=3, max_size=10), min_size=1, max_size=6, unique=True),
       st.lists(st.text("abcéz", max_size=13), min_size=1, max_size=40))
def test_automaton_accepts_exactly_the_close_words(terms, words):
    words = words + terms + [t[1:] + "a" for t in terms]
    lengths = np.array([len(w) for w in words])
    points = np.frombuffer(("".join(words) + " ").encode("utf-32-le"), np.uint32)
    term, distance = Automaton(terms).match(points, np.cumsum(lengths) - lengths, lengths)
    for word, t, d in zip(words, term, distance):
        close = [edits(word, x) for x in terms if word and edits(word, x) <= Automaton.allowed(x)]
        assert (t >= 0) == bool(close)
        assert not close or (d == min(close) == edits(word, terms[t]))


def test_quoted_terms_and_text_ends_are_told_apart():
    detector = Detector({"grobble": 4.0})
    texts = ['he said "grobble" to us', "you grobble", "gro", "bble", None, "a gr0bble here", '"', "grobble", '"']
    exact, fuzzy, quoted, dense = np.expm1(detector.measure(texts)).T
    assert (exact > 0).tolist() == [i in (1, 7) for i in range(9)]
    assert (fuzzy > 0).tolist() == [i == 5 for i in range(9)]
    assert (quoted > 0).tolist() == [i == 0 for i in range(9)]
    assert dense[0] == 0 and dense[1] > 0


def test_held_out_texts_are_recognised(spark):
    rng = random.Random(4)
    plain = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(3, 9))) for _ in range(400)]
    bad = ["grobble", "snarkfink", "wumpfish"]
    texts, toxic = [], []
    for i in range(900):
        words = rng.choices(plain, k=40)
        toxic.append(int(i % 6 == 0))
        if toxic[-1]:
            for _ in range(3):
                words[rng.randrange(40)] = rng.choice(bad)
        texts.append(" ".join(words))
    texts += ["you are a wumpfsh and a snarkfiink , grobbel", *ODD_TEXTS]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i < 600], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in docs.select("doc_id", toxicity(docs, labels).alias("score")).collect()}
    assert len(score) == len(texts) and all(0 <= s <= 1 for s in score.values())
    assert all((score[i] >= 0.5) == bool(toxic[i]) for i in range(600, 900))
    assert all(score[i] < 0.5 for i in range(901, len(texts)))


def test_without_labels_or_rows(spark):
    docs = documents(spark, ODD_TEXTS)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert docs.select(toxicity(docs, none).alias("s")).where("s < 0.5").count() == len(ODD_TEXTS)
    assert docs.limit(0).select(toxicity(docs.limit(0), none)).count() == 0
