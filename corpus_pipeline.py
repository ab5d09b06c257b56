"""From raw documents to token files: quality rules, near-duplicate removal, decontamination, mixing
and token output.

``run(spark, feed_root)`` applies the stages to the ``documents`` of a folder of Parquet tables.  Each
stage takes what its predecessor kept, written as Parquet and read again, and all but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.decontamination import contamination
from pitwall.llm.mixing import mix
from pitwall.llm.quality import certified_cutoffs, judge, measures
from pitwall.llm.settle import settle
from pitwall.llm.simhash import near_duplicates
from pitwall.llm.token_output import tokenize


def keep_good(spark: SparkSession, docs: DataFrame, feed_root: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs certified by language on the labels."""
    measured = settle(measures(docs), "quality")
    verdict = judge(measured, certified_cutoffs(measured, spark.read.parquet(f"{feed_root}/labels.parquet")))
    return docs.join(verdict.where(~F.col("kept")).select("doc_id").distinct(), "doc_id", "left_anti")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, feed_root: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates."""
    extra = near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti")


def keep_clean(spark: SparkSession, docs: DataFrame, feed_root: str) -> DataFrame:
    """Documents that share no ten-word passage with the benchmark."""
    benchmark = spark.read.parquet(f"{feed_root}/benchmark.parquet")
    return docs.where(~contamination(benchmark, F.col("text"))["contaminated"])


def repeat_to_targets(spark: SparkSession, docs: DataFrame, feed_root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: one and a half times all words, weights 3, 1, 2."""
    plan = mix(docs, weights=[3, 1, 2], share=1.5).where("copies > 0")
    # Named so that no column of the documents is hidden.
    plan = plan.groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies in the mix"))
    copy = F.explode(F.sequence(F.lit(1), F.col("copies in the mix"))).alias("copy in the mix")
    return docs.join(plan, "doc_id").select(*docs.columns, copy).drop("copy in the mix")


def write_ids(spark: SparkSession, docs: DataFrame, feed_root: str) -> DataFrame:
    """Token files of the mix, and where each document lies in them."""
    return tokenize(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", keep_clean),
    ("mixing to source targets", repeat_to_targets),
    ("token output", write_ids),
]


def run(spark: SparkSession, feed_root: str) -> DataFrame:
    """The last stage's result over the documents in ``feed_root``."""
    docs = spark.read.parquet(f"{feed_root}/documents.parquet")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, feed_root), name.replace(" ", "-"))
    return docs
