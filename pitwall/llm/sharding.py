"""Sharding by jump consistent hashing: stable keys to shards without a ring table.

A key starts in shard 0 and jumps upwards.  From shard ``b`` it jumps next when the shard count
reaches ``floor((b + 1) / u) + 1``, where ``u`` in (0, 1] is drawn by hashing the key with ``b``.
The shard is the last landing below the shard count.  The jumps do not depend on the count, so
appending a shard moves only the keys whose next jump lands exactly there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.words import whole_text

#: Parts that each shard's rows are numbered in, so that no task holds a whole shard.
SLOT_BUCKETS = 256


def jumps(key: Column, shards: int) -> Column:
    """Struct of the key's ``shard`` among ``shards`` and ``next_shard``, where it would jump next.

    NULL keys all share one shard.  The steps evaluated per row grow with ``shards``.
    """
    if shards < 1:
        raise ValueError(f"shards must be at least 1, got {shards}")
    count = F.lit(shards).cast("long")

    def step(at: Column, _: Column) -> Column:
        landed = at["next_shard"]
        draw = (F.shiftrightunsigned(F.xxhash64(key, landed), 11) + 1) / F.lit(float(2**53))
        jump = F.floor((landed + 1) / draw).cast("long")
        return F.when(landed >= count, at).otherwise(
            F.struct(landed.alias("shard"), jump.alias("next_shard"))
        )

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next_shard"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, step)


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards - 1``) of a key."""
    return jumps(key, shards)["shard"].cast("int")


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Shard, gapless slot and size of every document.

    Returns ``key``, ``size`` (UTF-8 bytes of the text plus one), ``text_crc32``, ``shard``,
    ``slot`` (0, 1, 2, ... within the shard, in the order of the key's hash) and
    ``grown_shard``, the shard with one more shard.  Rows that repeat a key share its shard and
    get slots of their own.
    """
    body = whole_text(F.col(text))
    rows = docs.select(
        F.col(key).alias("key"),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        jumps(F.col(key), shards).alias("jumps"),
        F.xxhash64(F.col(key), F.lit("slot")).alias("order"),
    ).select(
        "key", "size", "text_crc32", "order",
        F.col("jumps.shard").cast("int").alias("shard"),
        F.when(F.col("jumps.next_shard") == shards, F.lit(shards)).otherwise(F.col("jumps.shard")).cast("int")
        .alias("grown_shard"),
        F.shiftright("order", 64 - (SLOT_BUCKETS - 1).bit_length()).alias("bucket"),
    )
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "bucket").agg(F.count("*").alias("n")).select(
        "shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    in_bucket = Window.partitionBy("shard", "bucket").orderBy("order", "key", "text_crc32")
    # At most SLOT_BUCKETS offsets a shard, whatever the number of documents.
    return (
        rows.withColumn("place", F.row_number().over(in_bucket) - 1)
        .join(F.broadcast(offsets), ["shard", "bucket"])
        .select(
            F.col("key").alias(key), "size", "text_crc32", "shard",
            (F.col("offset") + F.col("place")).cast("long").alias("slot"), "grown_shard",
        )
    )


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id") -> None:
    """Write the documents as Parquet, one folder ``shard=N`` a shard, in files of moderate size.

    The folder must not exist.  An input column named ``shard`` is replaced by the computed one.
    """
    (
        docs.withColumn("shard", jump_shard(F.col(key), shards))
        .hint("rebalance", "shard")
        .write.partitionBy("shard").parquet(path)
    )


def shard_documents(spark, feed_root: str, shards: int = 16) -> DataFrame:
    """Every document's place among the shards, by the law that its key alone decides."""
    docs = spark.read.parquet(f"{feed_root}/documents.parquet")
    return assign_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
