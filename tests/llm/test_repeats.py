"""Removed passages against a direct search for every window."""

from __future__ import annotations

import random
import re

import pytest

from pitwall.llm import repeats
from pitwall.llm.repeats import remove_repeats
from tests.llm.rows import ODD_TEXTS, documents


def by_hand(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen, left = set(), []
    for own in words:
        windows = [tuple(own[i:i + window]) for i in range(len(own) - window + 1)]
        gone = {i + k for i, w in enumerate(windows) if w in seen for k in range(window)}
        seen.update(windows)
        left.append((len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    return left


def made_up_texts(seed, n):
    rng = random.Random(seed)
    passages = [" ".join(rng.choice("a b c A É 中 w1 w2 w3 w4 w5 w6".split()) for _ in range(rng.randrange(4, 40))) for _ in range(12)]
    texts = []
    for _ in range(n):
        parts = [rng.choice(passages) if rng.random() < 0.6 else f"own{rng.randrange(10**6)} words" for _ in range(rng.randrange(6))]
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    return texts + ODD_TEXTS + texts[:20] + ["x " * 40 + "end", "x\t" * 12]


@pytest.mark.parametrize("shard", [40_000, 5])
@pytest.mark.parametrize("window", [13, 4])
def test_equals_a_direct_search(spark, monkeypatch, shard, window):
    """With few pieces a shard, frequent anchors are dealt over several shards."""
    monkeypatch.setattr(repeats, "SHARD", shard)
    monkeypatch.setattr(repeats, "TALLIED", 30 * shard)
    texts = made_up_texts(window, 150 if shard > 5 else 50)
    rows = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(documents(spark, texts), window).collect()}
    assert [rows[i] for i in range(len(texts))] == by_hand(texts, window)


def test_texts_that_differ_in_one_word_share_nothing(spark):
    """Among this many words some look alike in any short code."""
    start, end = "a b c d e f", "g h i j k l"
    found = remove_repeats(documents(spark, [f"{start} word{i} {end}" for i in range(3000)]))
    assert found.where("n_removed > 0").count() == 0


def test_missing_and_repeated_keys(spark):
    text = " ".join(f"w{i}" for i in range(20))
    rows = [(None, text), (3, text), (3, text), (3, "a " + text), (7, text), (None, text), (9, None)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found) == [
        (0, 20, 0), (0, 20, 0), (3, 20, 0), (3, 20, 0), (3, 21, 0), (7, 20, 20), (9, 0, 0)
    ]


def test_empty_table(spark):
    assert remove_repeats(documents(spark, ["a"]).limit(0)).count() == 0
