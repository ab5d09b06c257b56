"""Exact round trips of the coder, the piecewise tokenization and the written corpus."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitwall.llm import rans, token_output
from pitwall.llm.token_output import read_tokens, write_tokens
from pitwall.llm.tokenization import PieceEncoder
from tests.llm.rows import ODD_TEXTS, documents

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR has no byte_bpe_50k.json")


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(0, 60_000), min_size=1, max_size=5000), st.data())
def test_segments_round_trip(ids, data):
    ids = np.array(ids * data.draw(st.integers(1, 4)), np.uint32)
    ends = np.unique([data.draw(st.integers(1, len(ids))) for _ in range(3)] + [len(ids)])
    assert (rans.decode(rans.encode(ids, ends)) == ids).all()


def test_skewed_ids_cost_little_and_damage_is_noticed():
    ids = np.random.default_rng(0).choice([7, 8, 50_000], 300_000, p=[0.98, 0.01, 0.01]).astype(np.uint32)
    data = rans.encode(ids, np.array([100_000, 300_000]))
    # 0.16 bits of entropy, and two 64-bit states in every 1024 tokens of a lane.
    assert len(data) * 8 / len(ids) < 0.16 + 0.125 + 0.01
    assert (rans.decode(data) == ids).all()
    damaged = bytearray(data)
    damaged[-5] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        rans.decode(bytes(damaged))


@needs_tokenizer
@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=" \n\t ab1.,'sé中<|>", max_size=30), max_size=5))
def test_pieces_give_the_tokenizers_own_ids(texts):
    encoder = test_pieces_give_the_tokenizers_own_ids.__dict__.setdefault("encoder", PieceEncoder(open(FILE).read()))
    texts = [*texts, "it's  two  spaces", " a", "a ", "\n \n", "x<|endoftext|> y"]
    whole = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    for _ in range(2):
        assert [i.tolist() for i in encoder.encode(texts)] == whole


@needs_tokenizer
def test_corpus_is_read_back_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_output, "SEGMENT_TOKENS", 500)
    monkeypatch.setattr(token_output, "BLOCK_TOKENS", 100)
    texts = [t if t is None else f"{t} {i} words" * (i % 7) for i, t in enumerate(ODD_TEXTS * 20)]
    docs = documents(spark, texts).orderBy("text")
    docs = docs.union(docs.where("doc_id = 5"))
    write_tokens(docs, str(tmp_path / "out"), FILE, end_id=2)
    rows = sorted(read_tokens(spark, str(tmp_path / "out"), ids=True).collect(), key=lambda r: r.start)
    tokenizer, at = Tokenizer.from_file(FILE), 0
    assert [r.key for r in rows] == sorted([*range(len(texts)), 5])
    for r in rows:
        ids = [*tokenizer.encode(texts[r.key] or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, r.ids) == (at, len(ids), ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)


@needs_tokenizer
def test_empty_table(spark, tmp_path):
    write_tokens(documents(spark, ["a"]).limit(0), str(tmp_path / "out"), FILE, end_id=2)
    assert read_tokens(spark, str(tmp_path / "out")).count() == 0
