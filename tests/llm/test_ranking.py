"""Ranked search against scores computed one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from pitwall.llm import ranking
from pitwall.llm.ranking import search
from tests.llm.rows import ODD_TEXTS, documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(texts, items, best):
    docs = [Counter(terms_of(t)) for t in texts]
    n_docs, total = sum(map(bool, docs)), sum(sum(d.values()) for d in docs)
    within, found = Counter(t for d in docs for t in d), {}
    asked = {}
    for name, text in items:
        asked.setdefault(name, set()).update(terms_of(text))
    for name, terms in asked.items():
        scores = []
        for i, d in enumerate(docs):
            m = 10 + 90 * sum(d.values()) * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * within[t] + 1))) * (10**9 * d[t] // (1000 * d[t] + 8 * m))
                for t in terms if d[t]
            )
            if score > 0:
                scores.append((-score, i))
        found[name] = [(rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:best], 1)]
    return {(name, *row) for name, rows in found.items() for row in rows}


@pytest.mark.parametrize("part", [1_000_000, 40])
def test_equals_scores_computed_one_by_one(spark, monkeypatch, part):
    """Queries that do not fit in one part are ranked in several."""
    monkeypatch.setattr(ranking, "QUERY_TERMS", part)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["É", "中文", "THE", "the", "x-y"]
    make = lambda n: " ".join(words[int(len(words) * rng.random() ** 2)] for _ in range(n))
    texts = [make(rng.randrange(80)) for _ in range(300)]
    texts += texts[:30] + ODD_TEXTS + ["long " * 50_000 + "w1 w2"]
    items = [(i, make(rng.randrange(1, 12))) for i in range(12)] + [(50, None), (51, "?!"), (52, "nowhere"), (None, "w3 É"), (1, "w9")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rows = search(documents(spark, texts).repartition(5), benchmark).collect()
    assert {tuple(r) for r in rows} == by_hand(texts, items, 10)
    assert len(rows) == len({(r.item_id, r["rank"]) for r in rows})


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    docs = documents(spark, ["a", None])
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0
    assert [tuple(r) for r in search(docs, items).collect()] == [(1, 1, 0, 287 * (10**9 // (1000 + 8 * 100)))]
