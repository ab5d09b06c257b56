"""The reports over a folder of tables against plain Python; all texts are made up for the test."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import subprocess
import sys
import textwrap
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from pitwall.llm import (
    clustering, decontamination, language_model, mixing, pii, quality, ranking, repeats, sharding, simhash,
    token_output, toxicity,
)
from tests.llm import test_clustering, test_decontamination, test_pii, test_ranking, test_repeats
from tests.llm.rows import ODD_TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")
sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()
held_out = lambda i, parts: zlib.crc32(str(i).encode()) % parts


def made_up_texts():
    rng = random.Random(4)
    words = "the race was won by a driver from É nothing else matters here then now again".split()
    make = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts = [make(rng.randrange(5, 90)) for _ in range(70)]
    texts[3] += " call +1 (988) 555-2485 or kim@example.com, 10.0.0.1 and 10.0.0.2"
    texts[4] += " card 4041894974608795 | # $\n" + texts[5] + "\n" + texts[5]
    texts += [texts[6], texts[7] + " end", "start " + texts[8], texts[9].upper()]
    return texts + ODD_TEXTS


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root, texts = tmp_path_factory.mktemp("tables"), made_up_texts()
    n = len(texts)
    vectors = [[random.Random(i).gauss(i % 5, 1.0) for _ in range(64)] for i in range(50)]
    tables = {
        "documents": {"doc_id": list(range(n)), "text": texts, "lang": ["en"] * n, "source": [["a", "b", None][i % 3] for i in range(n)]},
        "benchmark": {"item_id": [1, 2, 3], "text": [texts[10], " ".join(texts[11].split()[2:13]), "won by"]},
        "labels": {"doc_id": list(range(n)), "quality": [i % 2 for i in range(n)], "toxic": [int(i % 7 == 0) for i in range(n)]},
        "embeddings": {"vec_id": list(range(50)), "embedding": vectors},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), root / f"{name}.parquet")
    return str(root), texts


def rows_of(df):
    return {r.doc_id: r for r in df.collect()}


def test_near_duplicates(spark, folder):
    root, texts = folder
    prints = []
    for text in texts:
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = WORD.findall(words)
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    groups = list(range(len(texts)))
    for _ in texts:
        groups = [min(groups[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    rows = rows_of(simhash.group_documents(spark, root))
    assert [(rows[i].fingerprint, rows[i].component_id) for i in range(len(texts))] == [
        (f"{p:016x}", g) for p, g in zip(prints, groups)
    ]


def test_mix(spark, folder):
    root, texts = folder
    rows, sizes = rows_of(mixing.mix_documents(spark, root)), [len(WORD.findall(t or "")) for t in texts]
    by_source = [sum(sizes[k::3]) for k in range(3)]
    targets, open_, left = [0.0] * 3, {0, 1, 2}, 1.5 * sum(sizes)
    weights = [3, 1, 2]
    while True:
        share = {k: left * weights[k] / sum(weights[j] for j in open_) for k in open_}
        full = {k for k in open_ if share[k] > 2 * by_source[k]}
        if not full:
            break
        for k in full:
            targets[k] = 2.0 * by_source[k]
        left, open_ = left - sum(targets[k] for k in full), open_ - full
    targets = [share.get(k, targets[k]) if k in open_ else targets[k] for k in range(3)]
    for i, size in enumerate(sizes):
        assert (rows[i]["size"], rows[i].source_size) == (size, by_source[i % 3])
        assert math.isclose(rows[i].target, targets[i % 3]) and 0 <= rows[i].taken <= 2 * size
    for k in range(3):
        assert abs(sum(rows[i].taken for i in range(k, len(texts), 3)) - targets[k]) <= max(sizes)


def test_token_output(spark, folder):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    root, texts = folder
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows, start = rows_of(token_output.tokenize_documents(spark, root)), 0
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        crc = zlib.crc32(b"".join(n.to_bytes(4, "little") for n in ids))
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), crc)
        start += len(ids)


def test_shards(spark, folder):
    root, texts = folder
    rows, slots = rows_of(sharding.shard_documents(spark, root)), {}
    for i, text in enumerate(texts):
        data, r = (text or "").encode(), rows[i]
        assert (r["size"], r.text_crc32, r.law) == (len(data) + 1, zlib.crc32(data), "key")
        assert 0 <= r.shard < 16 and r.grown_shard in (r.shard, 16)
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_quality(spark, folder):
    root, texts = folder
    rows = rows_of(quality.judge_documents(spark, root))
    for i, text in enumerate(texts):
        text, r = text or "", rows[i]
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)})
        failed = len(words) < 10 or 100 * repeated > 20 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed
        )
        assert not (failed and r.kept)


def test_benchmark_matches(spark, folder):
    root, texts = folder
    items = [(r["item_id"], r["text"]) for r in pq.read_table(f"{root}/benchmark.parquet").to_pylist()]
    for i, r in rows_of(decontamination.match_documents(spark, root)).items():
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == test_decontamination.by_hand(texts[i], items, 10)


def test_toxicity(spark, folder):
    root, texts = folder
    rows = rows_of(toxicity.score_documents(spark, root))
    assert len(rows) == len(texts)
    for i, r in rows.items():
        assert r.held_out == (held_out(i, 5) == 0) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)


def test_personal_data(spark, folder):
    root, texts = folder
    rows = rows_of(pii.scan_documents(spark, root))
    for i, text in enumerate(texts):
        found = test_pii.by_hand(text or "")
        counts = Counter(kind for kind, *_ in found)
        assert (rows[i].n_email, rows[i].n_ip, rows[i].n_card, rows[i].n_phone) == tuple(counts[k] for k in range(4))
        listed = [":".join(map(str, (pii.KINDS[k], *span))) for k, *span in found]
        assert rows[i].base_sha256 == sha256(",".join(listed))
        assert set(listed) <= set(rows[i].spans.split(",")) | {""}
    assert (rows[3].n_email, rows[3].n_ip, rows[3].n_card, rows[3].n_phone) == (1, 2, 0, 1)


def test_language_model(spark, folder):
    root, texts = folder
    tokens = [[*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for t in texts]
    counts = Counter(w for i, own in enumerate(tokens) if held_out(i, 7) != 2 for w in own)
    total = sum(counts.values())
    for i, r in rows_of(language_model.score_documents(spark, root)).items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[i])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held_out(i, 7) == 2, len(tokens[i]), total)
        assert r.n_known == sum(counts[w] > 0 for w in tokens[i]) and math.isclose(r.base_score, base, rel_tol=1e-9)
        assert r.score < 0


def test_search(spark, folder):
    root, texts = folder
    items = [(r["item_id"], r["text"]) for r in pq.read_table(f"{root}/benchmark.parquet").to_pylist()]
    rows = ranking.search_benchmark(spark, root).collect()
    assert sorted(map(tuple, rows)) == sorted(test_ranking.by_hand(texts, items, 10))


def test_repeated_passages(spark, folder):
    root, texts = folder
    rows = rows_of(repeats.strip_documents(spark, root))
    for i, (n, gone, kept) in enumerate(test_repeats.by_hand(texts, 13)):
        assert (rows[i].n_words, rows[i].n_removed, rows[i].kept_sha256) == (n, gone, sha256(kept))


def test_clusters(spark, folder):
    root, _ = folder
    vectors = [(r["vec_id"], r["embedding"]) for r in pq.read_table(f"{root}/embeddings.parquet").to_pylist()]
    want, centroids = test_clustering.by_hand(vectors, 8, 10, 64)
    digests = [sha256(",".join(map(str, c))) for c in centroids]
    found = clustering.cluster_embeddings(spark, root).collect()
    assert sorted(map(tuple, found)) == [(*row, digests[row[1]]) for row in want]


def test_workers_need_no_package(folder, tmp_path):
    """Only the driver can import the package here, as on a cluster where it is not installed."""
    root, _ = folder
    package = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(ranking.__file__))))
    script = tmp_path / "job.py"
    script.write_text(textwrap.dedent(f"""
        import sys
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config(
            "spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", {str(tmp_path)!r}).getOrCreate()
        sys.path.insert(0, {package!r})
        from pitwall.llm import clustering, decontamination, language_model, ranking, repeats
        for report in (decontamination.match_documents, language_model.score_documents, ranking.search_benchmark,
                       repeats.strip_documents, clustering.cluster_embeddings):
            print(report.__name__, len(report(spark, {root!r}).collect()))
    """))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, str(script)], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
