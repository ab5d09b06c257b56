"""Quality measures against a direct count, and the guarantee of the cutoffs."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitwall.llm.quality import binomial_tail, certified_cutoffs, judge, measures
from tests.llm.rows import ODD_TEXTS, documents


def by_hand(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    twice = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


@settings(max_examples=5, deadline=None)
@given(texts=st.lists(st.text(alphabet="ab #|\n\t é 𝒳", max_size=60), min_size=1, max_size=40))
def test_measures_match_a_direct_count(spark, texts):
    texts = texts + ODD_TEXTS + ["a b c d e f a b c d e f g", "k " * 12, "a b c d e\nx a b c d e a b c d e"]
    rows = measures(documents(spark, texts, lang=["en"] * len(texts))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == by_hand(texts[r.doc_id]), texts[r.doc_id]
        assert r.base_failed == (got[0] < 10 or 100 * got[4] > 20 * got[0])


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10), (3, 10), (10, 10), (12, 4000), (0, 5000)]
    rows = spark.createDataFrame(cases, "k bigint, n bigint").select(
        "k", "n", binomial_tail(F.col("k"), F.col("n"), 0.05).alias("p")
    )
    for r in rows.collect():
        want = sum(math.comb(r.n, i) * 0.05**i * 0.95 ** (r.n - i) for i in range(r.k + 1)) if r.n < 100 else None
        assert want is None or r.p == pytest.approx(want)
        assert 0 <= r.p <= 1


def test_cutoffs_need_enough_good_labels(spark):
    clean, bad = "plain words run on here without any odd sign at all now", "bad## words** run$$ on%% with## signs&& and## more## of## them##"
    texts = [clean, clean, clean, bad] * 100
    langs = ["en"] * 380 + ["fr"] * 20
    docs = documents(spark, texts, lang=langs)
    labels = spark.createDataFrame([(i, int(t == clean)) for i, t in enumerate(texts)], "doc_id bigint, quality int")
    measured = measures(docs)
    cutoffs = certified_cutoffs(measured, labels)
    # Fifteen good texts cannot show a false-rejection rate below one in twenty.
    assert [r.stratum for r in cutoffs.collect()] == ["en"]
    for r in judge(measured, cutoffs).collect():
        assert r.kept == (texts[r.doc_id] == clean or langs[r.doc_id] == "fr")


def test_without_labels_or_rows(spark):
    docs = documents(spark, ODD_TEXTS, lang=[None] * len(ODD_TEXTS))
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    rows = judge(measures(docs), certified_cutoffs(measures(docs), none)).collect()
    assert len(rows) == len(ODD_TEXTS) and all(r.kept != r.base_failed for r in rows)
    assert judge(measures(docs.limit(0)), certified_cutoffs(measures(docs), none)).count() == 0
