"""Prefix-target examples restore every conversation; all turns in them are made up."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from pitwall.llm.chat import END, conversations_of, format_examples, summarize

SCHEMA = "conv_id long, turn long, role string, text string, example string, line string"
PIECES = ["<|end|>", "<|start|>user<|message|>", "</s>", "<s>", "[INST]", "[/INST]", "\\", "<", "[", "|", "é", "\n", "hi "]


def table(spark, rows):
    return spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.tuples(
    st.sampled_from(["user", "assistant", "system", None, "<|end|>"]),
    st.none() | st.lists(st.sampled_from(PIECES), max_size=8).map("".join),
), min_size=1, max_size=6), min_size=1, max_size=30))
def test_conversations_are_restored(spark, conversations):
    rows = [(c, i, role, text) for c, turns in enumerate(conversations) for i, (role, text) in enumerate(turns)]
    examples = format_examples(table(spark, rows))
    back = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in conversations_of(examples).collect()}
    assert back == {c: [(r or "", t or "") for r, t in turns] for c, turns in enumerate(conversations)}
    for r in summarize(examples).collect():
        turns = conversations[r.conv_id]
        trained = "".join(t or "" for role, t in turns if role == "assistant")
        said = "".join(f"{role or ''}\n{t or ''}\n" for role, t in turns)
        assert (r.n_turns, r.loss_chars) == (len(turns), len(trained))
        assert r.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()


def test_each_reply_is_an_example_with_all_before_it(spark):
    said = [("system", "be kind"), ("user", "hi"), ("assistant", "hello"), ("user", "bye"), ("assistant", "so long"), ("user", "?")]
    rows = format_examples(table(spark, [(1, i, *s) for i, s in enumerate(said)])).orderBy("example").collect()
    assert [r.example for r in rows] == [3, 5, 6]
    assert [r.text[r.loss_start:r.loss_end] for r in rows] == ["hello", "so long", ""]
    assert rows[0].text == "".join(f"<|start|>{r}<|message|>{t}{END}" for r, t in said[:3])
    assert rows[1].text.startswith(rows[0].text) and [r.whole for r in rows] == [False, False, True]


def test_repeated_turns_nulls_and_empty_tables(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, "assistant", "first"), (1, 0, "assistant", None)]
    [row] = conversations_of(format_examples(table(spark, rows))).collect()
    assert [tuple(t) for t in row.turns] == [("assistant", "first"), ("assistant", ""), ("user", "a"), ("user", "a")]
    assert summarize(format_examples(table(spark, rows).limit(0))).count() == 0


def test_turns_without_a_conversation_id_are_summarized(spark):
    rows = [(None, 0, "user", "a"), (None, 1, "assistant", "bc"), (1, 0, "assistant", "d")]
    found = {r.conv_id: (r.n_turns, r.loss_chars) for r in summarize(format_examples(table(spark, rows))).collect()}
    assert found == {None: (2, 2), 1: (1, 1)}
