"""Fixed formats against plain regular expressions, and discovery by context.

All identifiers and secrets in these texts are made up.
"""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from pitwall.llm.pii import KINDS, entities, find_personal_data
from tests.llm.rows import ODD_TEXTS, documents

FORMATS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
]


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def by_hand(text):
    keep = [
        lambda m: True, lambda m: all(int(p) <= 255 for p in m.split(".")),
        lambda m: 13 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d),
        lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15,
    ]
    return [(k, *m.span()) for k in range(4) for m in re.finditer(FORMATS[k], text) if keep[k](m[0])]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(
    ["a@b.c", "@", ".", "x", "-", "+1 ", "(988) ", "555", "-", "2485", " ", "4041894974608795", "42.144.35.254", "é", "256", "0", "a.b", "\n"]
), max_size=14).map("".join))
def test_entities_equal_the_plain_expressions(text):
    assert entities(text) == by_hand(text)


def test_long_runs_are_quick():
    assert entities("a" * 300_000 + " " + "1" * 300_000 + "@") == []


def test_contexts_reveal_unseen_identifiers(spark):
    long_key, short_key = "9f86d081884c7d659a2feaa0c55ad015", "5e884898da28047151"
    texts = [f"some words password={long_key[:-2]}{i:02d} go on" for i in range(12)]
    texts += [f"mail=kim{i}@example.com, page:chapter{i}a" for i in range(12)]
    texts += [f"then password={short_key} and Password= 'tr0ub4dor' or password=unknown", "call +1 (988) 555-2485", *ODD_TEXTS]
    rows = {r.doc_id: r for r in find_personal_data(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    said = lambda i: [(KINDS[s.kind], texts[i][s.start:s.end]) for s in rows[i].spans]
    assert said(0) == [("secret", long_key[:-2] + "00")]
    assert said(12) == [("email", "kim0@example.com")]
    assert said(24) == [("secret", short_key), ("secret", "tr0ub4dor")]
    assert said(25) == [("phone", "+1 (988) 555-2485")] and not any(rows[i].spans for i in range(26, len(texts)))
    assert all(set(r.entities) <= set(r.spans) for r in rows.values())


def test_words_around_entities_reveal_short_and_odd_values(spark):
    # All numbers, names and passwords are made up.
    texts = [f"wrote that passport 404189497460479{i} was lost" for i in range(10)]
    texts = [t for t in texts if entities(t)] + [f"her contact kim{i}@example.com then" for i in range(9)]
    texts += [f"the contact 10.0.0.{i} and password = '{i:02d}84898da28047151d0e56f8dc629277'" for i in range(9)]
    first = len(texts)
    texts += ["a contact C01X00T47 here", "one contact 123-45-6789", "password = correcthorse", "password=p@ss&w#rd!", "the horse here"]
    rows = {r.doc_id: r.spans for r in find_personal_data(documents(spark, texts)).collect()}
    found = [[texts[i][s.start:s.end] for s in rows[i]] for i in range(first, len(texts))]
    assert found == [["C01X00T47"], ["123-45-6789"], ["correcthorse"], ["p@ss&w#rd!"], []]


def test_repeated_keys_and_empty_tables(spark):
    docs = documents(spark, ["a@b.c", "nothing"]).selectExpr("1L as doc_id", "text")
    assert sorted(len(r.spans) for r in find_personal_data(docs).collect()) == [0, 1]
    assert find_personal_data(docs.limit(0)).count() == 0
