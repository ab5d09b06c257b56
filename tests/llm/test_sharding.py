"""Jump consistent hashing: balance, minimal movement, gapless slots."""

from __future__ import annotations

import zlib

from pitwall.llm.sharding import assign_shards, jump_shard, write_shards
from tests.llm.rows import ODD_TEXTS, documents


def test_an_added_shard_only_receives(spark):
    keys = spark.range(4000)
    counts = [1, 2, 5, 16, 17]
    rows = keys.select("id", *(jump_shard(keys.id, n).alias(f"s{n}") for n in counts)).collect()
    for fewer, more in zip(counts, counts[1:]):
        moved = [r for r in rows if r[f"s{fewer}"] != r[f"s{more}"]]
        assert all(r[f"s{more}"] >= fewer for r in moved)
        assert abs(len(moved) / len(rows) - (1 - fewer / more)) < 0.05
    assert {r.s16 for r in rows} == set(range(16))


def test_slots_are_gapless_and_sizes_exact(spark):
    docs = documents(spark, ODD_TEXTS * 30)
    rows = assign_shards(docs, 3).collect()
    assert len(rows) == len(ODD_TEXTS) * 30
    for shard in range(3):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    assert all((r["size"], r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id])) for r in rows)
    grown = {r.id: r.shard for r in docs.select(docs.doc_id.alias("id"), jump_shard(docs.doc_id, 4).alias("shard")).collect()}
    assert all(r.grown_shard == grown[r.doc_id] for r in rows)


def test_repeated_and_null_keys_and_empty_tables(spark):
    docs = documents(spark, ["a", "b"]).selectExpr("nullif(doc_id, 1) as doc_id", "text")
    rows = assign_shards(docs.union(docs), 4).collect()
    assert len(rows) == 4 and len({(r.shard, r.slot) for r in rows}) == 4
    assert assign_shards(docs.limit(0), 4).count() == 0


def test_written_shards_hold_every_document(spark, tmp_path):
    docs = documents(spark, ODD_TEXTS)
    write_shards(docs, str(tmp_path / "shards"), 4)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.count() == len(ODD_TEXTS)
    assert back.where(back["shard"] != jump_shard(back.doc_id, 4)).count() == 0
