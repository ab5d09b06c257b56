"""Suffix-array matches against a direct search for every window."""

from __future__ import annotations

import hashlib
import random
import re

from pitwall.llm.decontamination import matches
from tests.llm.rows import ODD_TEXTS, documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for name, item in items:
        own = words_of(item)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == own[i:i + size]:
                    hit.update(range(at, at + size))
                    found.add(str(name))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


def test_matches_equal_a_direct_search(spark):
    rng = random.Random(5)
    letters = "a b c É ñ 7 the".split()
    make = lambda n: " ".join(rng.choice(letters) for _ in range(n))
    items = [(i, make(rng.choice([1, 2, 4, 9, 14]))) for i in range(25)] + [(30, None), (31, "?!"), (None, "c É ñ 7 c"), (2, make(6))]
    texts = [make(rng.randrange(60)).replace(" ", rng.choice([" ", ", ", "\n"])) for _ in range(120)]
    texts += ODD_TEXTS + [items[4][1].upper() + "x", items[5][1], items[6][1] + " " + items[7][1]]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    named = [("null" if i is None else i, t) for i, t in items]
    for window in (4, 10):
        rows = matches(documents(spark, texts), benchmark, window).collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == by_hand(texts[r.doc_id], named, window)
            assert r.contaminated == (r.n_hit > 0)


def test_longest_match_is_followed_beyond_the_window(spark):
    item = " ".join(f"w{i}" for i in range(30))
    text = "start here " + " ".join(f"W{i}" for i in range(5, 28)) + " end w1 w2"
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    row = matches(documents(spark, [text, "nothing"]), benchmark).orderBy("doc_id").collect()
    assert (row[0].n_hit, row[0].longest_match, row[0].longest_start) == (23, 23, 2)
    assert (row[1].n_hit, row[1].longest_match, row[1].longest_start) == (0, 0, None)


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert not any(r.contaminated for r in matches(documents(spark, ODD_TEXTS), benchmark).collect())
    assert matches(documents(spark, ODD_TEXTS).limit(0), benchmark).count() == 0
