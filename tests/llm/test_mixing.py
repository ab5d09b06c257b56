"""Entropy balancing: targets, copies and agreement of reruns."""

from __future__ import annotations

import random

import pytest

from pitwall.llm.mixing import mix
from tests.llm.rows import ODD_TEXTS, documents


def shared_by_hand(sizes: dict, weights: list, share: float, cap: int) -> dict:
    """Deal by weight, cut at the cap and deal what is left over again, until nothing is."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left = dict.fromkeys(order, 0.0), share * sum(sizes.values())
    while left > 1e-6:
        open_ = [s for s in order if target[s] < cap * sizes[s] - 1e-9]
        total = sum(weight[s] for s in open_)
        dealt = {s: min(cap * sizes[s] - target[s], left * weight[s] / total) for s in open_}
        for s, words in dealt.items():
            target[s] += words
        left -= sum(dealt.values())
    return target


def test_sources_meet_their_targets(spark):
    rng = random.Random(3)
    texts = [" ".join(["w"] * int(rng.lognormvariate(4, 1))) for _ in range(600)]
    source = [rng.choice(["a"] * 6 + ["b", "c", "Z", None]) for _ in texts]
    docs = documents(spark, texts, source=source)
    rows = mix(docs, [3, 1, 2], 1.5).collect()
    assert len(rows) == len(texts)
    sizes: dict = {}
    for text, s in zip(texts, source):
        sizes[s] = sizes.get(s, 0) + len(text.split())
    want = shared_by_hand(sizes, [3, 1, 2], 1.5, 2)
    for s in sizes:
        own = [r for r in rows if source[r.doc_id] == s]
        assert {r.source_size for r in own} == {sizes[s]}
        assert all(r.target == pytest.approx(want[s]) for r in own)
        assert sum(r.taken for r in own) == pytest.approx(want[s], rel=0.02, abs=20)
    assert all(r.copies in (0, 1, 2) and r.taken == r.copies * r["size"] for r in rows)
    assert sorted(mix(docs.repartition(7), [3, 1, 2], 1.5).collect()) == sorted(rows)


def test_prior_rates_are_kept_in_order(spark):
    texts = ["word " * 10] * 400
    docs = documents(spark, texts, source=["a"] * 400).selectExpr("*", "if(doc_id % 2 = 0, 1.5D, 0.5D) as wish")
    rows = mix(docs, [1], 0.8, prior="wish").collect()
    even, odd = (sum(r.copies for r in rows if r.doc_id % 2 == k) / 200 for k in (0, 1))
    assert even + odd == pytest.approx(1.6, abs=0.02)
    # The odds of a copy keep their ratio of nine to one under the tilt.
    assert (even / (2 - even)) / (odd / (2 - odd)) == pytest.approx(9, rel=0.15)


def test_odd_texts_and_empty_tables(spark):
    docs = documents(spark, ODD_TEXTS, source=[None, "a", None, "b", "a", "a", "b", "b", "b"])
    rows = {r.doc_id: r for r in mix(docs, [3, 1, 2], 1.5).collect()}
    assert len(rows) == len(ODD_TEXTS)
    assert all(rows[i].taken == 0 for i in (0, 1, 2))
    assert mix(docs.limit(0), [1], 1.5).count() == 0
    assert all(r.taken == 0 for r in mix(docs.where("doc_id < 3"), [1], 1.5).collect())
