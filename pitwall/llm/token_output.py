"""Token ids of a corpus in compressed binary segments.

Documents are put in the order of their key by range partitioning and encoded where they lie.  A task
writes segments of whole documents: a row of Parquet with the keys, their token counts and the
entropy-coded ids (see ``rans``).  Segments can be read, checked and decoded in any order and in
parallel; where a document starts in the corpus follows from the counts alone.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark import TaskContext

from pitwall.llm import rans
from pitwall.llm.settle import run_folder
from pitwall.llm.tokenization import PieceEncoder, worker_state

#: Tokens after which a block and a segment end, at the next end of a document; texts encoded at once.
BLOCK_TOKENS, SEGMENT_TOKENS, TEXTS = 65_536, 4_000_000, 1_000


def _segments(batches: Iterator[pd.DataFrame], definition: str, end_id: int) -> Iterator[tuple]:
    """Keys, token counts and encoded ids of one segment after another."""
    encoder = worker_state(f"pieces {zlib.crc32(definition.encode())}", lambda: PieceEncoder(definition))
    end = np.array([end_id], np.uint32)
    keys, ids, size = [], [], 0

    def close() -> tuple:
        lengths = np.array([len(i) for i in ids[::2]], np.int64) + 1
        ends = np.cumsum(lengths)
        marks = np.searchsorted(ends, np.arange(BLOCK_TOKENS, ends[-1], BLOCK_TOKENS))
        return list(keys), lengths, rans.encode(np.concatenate(ids), np.unique(np.append(ends[marks], ends[-1])))

    for batch in batches:
        for first in range(0, len(batch), TEXTS):
            part = batch.iloc[first:first + TEXTS]
            for key, own in zip(part["key"], encoder.encode(list(part["text"]))):
                keys.append(key)
                ids += [own, end]
                size += len(own) + 1
                if size >= SEGMENT_TOKENS:
                    yield close()
                    keys, ids, size = [], [], 0
    if keys:
        yield close()


def write_tokens(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, in ascending order of ``key``.

    ``tokenizer`` is the file of a byte-level tokenizer of the tokenizers library; no special tokens
    are added.  A NULL text has only its end token.  NULL keys come first, and rows that repeat a key
    follow each other in the order of their texts.  ``folder`` must not exist.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        for segment, (keys, lengths, data) in enumerate(_segments(batches, definition.value, end_id)):
            yield pd.DataFrame({
                "part": [part], "segment": [segment], "tokens": [int(lengths.sum())],
                "keys": [[None if pd.isna(k) else int(k) for k in keys]], "lengths": [lengths], "data": [data],
            })

    (
        rows.repartitionByRange("key").sortWithinPartitions("key", "text")
        .mapInPandas(encode, "part int, segment int, tokens long, keys array<long>, lengths array<long>, data binary")
        .write.parquet(folder)
    )


def read_tokens(spark: SparkSession, folder: str, ids: bool = False) -> DataFrame:
    """One row a document from the files: ``key``, ``start`` (ids of all documents before it),
    ``n_tokens`` (with the end id), ``ids_crc32`` of its little-endian 32-bit ids, and on request the ``ids``.

    A damaged block raises an error.
    """
    segments = spark.read.parquet(folder)
    # Prefix sums in two steps: over the parts, of which there is one a task, and within each.
    parts = segments.groupBy("part").agg(F.sum("tokens").alias("total")).select(
        "part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before")
    )
    within = Window.partitionBy("part").orderBy("segment")
    starts = (
        segments.select("part", "segment", "tokens").join(parts, "part")
        .select("part", "segment", (F.col("before") + F.sum("tokens").over(within) - F.col("tokens")).alias("start"))
    )

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                lengths = np.asarray(row.lengths)
                ends = np.cumsum(lengths)
                own = np.split(rans.decode(row.data).astype("<u4"), ends[:-1])
                found = {
                    "key": pd.array(row.keys, "Int64"), "part": row.part, "segment": row.segment,
                    "offset": ends - lengths, "n_tokens": lengths, "ids_crc32": [zlib.crc32(i) for i in own],
                }
                yield pd.DataFrame(found | ({"ids": [i.astype(np.int64) for i in own]} if ids else {}))

    schema = "key long, part int, segment int, offset long, n_tokens long, ids_crc32 long"
    found = segments.drop("tokens").mapInPandas(decode, schema + (", ids array<long>" if ids else ""))
    return found.join(starts, ["part", "segment"]).select(
        "key", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32", *(["ids"] if ids else [])
    )


def tokenize_documents(spark: SparkSession, feed_root: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of all documents and describe each document from the files.

    ``tokenizers`` is the folder of public tokenizer files (default: the TOKENIZER_DIR variable).
    """
    return tokenize(spark.read.parquet(f"{feed_root}/documents.parquet"), tokenizers)


def tokenize(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of ``docs`` under the cluster's shared folder and read every document back."""
    spark = docs.sparkSession
    folder = f"{run_folder(spark, 'tokens')}/segments"
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(docs, folder, path, end_id=2)
    return read_tokens(spark, folder).withColumnRenamed("key", "doc_id")
