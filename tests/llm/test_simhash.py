"""Fingerprints and groups against direct computation over all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from pitwall.llm import simhash
from pitwall.llm.components import components
from pitwall.llm.simhash import fingerprint, links, near_duplicates
from tests.llm.rows import ODD_TEXTS, documents


def by_hand(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict, bits: int) -> dict:
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            for j, b in prints.items():
                if (a ^ b).bit_count() <= bits and root[j] > root[i]:
                    root[j], changed = root[i], True
    return root


def test_fingerprints_match_a_direct_vote():
    for text in [*ODD_TEXTS, "two words", "Ä b C d e f", "a\x1cb c d"]:
        assert fingerprint(text) == by_hand(text)


def test_groups_equal_all_pairs(spark):
    rng = random.Random(1)
    base = [" ".join(rng.choice("abcdefghij") * rng.randrange(1, 4) for _ in range(200)) for _ in range(12)]
    texts = list(ODD_TEXTS)
    for text in base:
        for _ in range(8):
            words = text.split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = "new"
            texts.append(" ".join(words))
    rows = near_duplicates(documents(spark, texts)).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    assert prints == {i: by_hand(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.component_id for r in rows} == groups(prints, 3)


def test_tree_links_equal_all_pairs(monkeypatch):
    monkeypatch.setattr(simhash, "LEAF", 32)
    rng = np.random.default_rng(2)
    far = rng.integers(0, 2**64, 500, np.uint64)
    flips = lambda n, most: np.array(
        [sum(1 << int(b) for b in rng.choice(64, rng.integers(1, most + 1), replace=False)) for _ in range(n)], np.uint64
    )
    points = np.unique(np.concatenate([far, far[:200] ^ flips(200, 5), far[0] ^ flips(400, 4)]))
    points = rng.permutation(points)
    a, b = links(points, 3)
    root = simhash._roots(len(points), a, b)
    near = np.bitwise_count(points[:, None] ^ points[None, :]) <= 3
    assert (root == simhash._roots(len(points), *np.nonzero(near))).all()
    # The shared tree brings every close pair together in some region.
    tree = simhash.Tree(far[:300], 8, 3)
    at, region = tree.place(points)
    placed = np.zeros((len(points), tree.regions + 1), bool)
    placed[at, region] = True
    assert tree.regions > 1
    assert all((placed[i] & placed[j]).any() for i, j in zip(*np.nonzero(near)))


def test_crowded_regions_are_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 20)
    texts = [f"{'word ' * 40}{i % 50}" for i in range(120)] + ["something else entirely here"]
    rows = near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == groups({r.doc_id: int(r.fingerprint, 16) for r in rows}, 3)


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (300, 300)]
    found = {r.a: r.b for r in components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}


def test_empty_table(spark):
    assert near_duplicates(documents(spark, ODD_TEXTS).limit(0)).count() == 0
