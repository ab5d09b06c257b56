"""Mixing sources to target token counts by entropy balancing.

Each document may be taken 0 to ``cap`` times.  Among all copy rates that give every source its
target, entropy balancing picks those that depart least, word for word, from the documents' prior
rates.  The convex dual of that problem has one multiplier a source; it tilts the prior odds
exponentially: ``rate = cap * odds * exp(m) / (1 + odds * exp(m))``.  The dual separates by source,
so Newton's method runs for all sources in parallel over their pre-aggregated sizes.

Rates become whole copies in cells of documents of similar size: a cell's number of copies is
rounded, and the words this adds or leaves out are carried to the next smaller cell, so that a
source misses its target by about the size of its smallest documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.settle import settle
from pitwall.llm.words import count_words

#: Size steps in a doubling, and parts of each source and size step, that documents are dealt over.
STEPS_PER_DOUBLING, PARTS = 8, 16
NEWTON_STEPS = 60


def shared_targets(sizes: DataFrame, weights: list[float], share: float, cap: float) -> DataFrame:
    """Targets of the sources: ``share`` of all sizes dealt by weight, none above ``cap`` times its source.

    ``sizes`` has one row a source (``source``, ``source_size``).  Weights repeat over the sources in
    code-point order, NULL last.  What a source cannot hold is dealt to the others by weight again,
    which ends at one common level: ``target = min(cap * source_size, level * weight)``.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    dealt = sizes.withColumn("weight", weight.cast("double")).withColumn("most", F.col("source_size") * float(cap))
    by_ratio = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    filled = F.coalesce(F.sum("most").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(every) * float(share) - filled) / open_weight
    return (
        dealt.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(every))
        .select(
            "source", "source_size",
            F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"),
        )
    )


def _rate(odds: Column, multiplier: Column, cap: int) -> Column:
    tilted = odds * F.exp(multiplier)
    return tilted / (tilted + 1) * float(cap)


def _multiplier(cells: Column, target: Column, cap: int) -> Column:
    """Newton's method on one source's dual: the multiplier at which its cells' words meet the target."""

    def newton(m: Column, _: Column) -> Column:
        zero = F.struct(F.lit(0.0).alias("words"), F.lit(0.0).alias("slope"))

        def add(acc: Column, cell: Column) -> Column:
            words = _rate(cell["odds"], m, cap) * cell["words"]
            return F.struct(
                (acc["words"] + words).alias("words"),
                (acc["slope"] + words * (1 - _rate(cell["odds"], m, cap) / float(cap))).alias("slope"),
            )

        def move(at: Column) -> Column:
            step = (target - at["words"]) / F.greatest(at["slope"], F.lit(1e-9))
            return F.greatest(F.lit(-40.0), F.least(F.lit(40.0), m + F.greatest(F.lit(-3.0), F.least(F.lit(3.0), step))))

        return F.aggregate(cells, zero, add, move)

    return F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), newton)


def _copies_by_cell(cells: Column, multiplier: Column, cap: int) -> Column:
    """Whole copies of every cell, large documents first, carrying the missed words onwards."""
    dealt = F.array().cast("array<struct<odds:double,step:int,part:int,n:bigint,copies:bigint>>")
    # The multiplier travels in the accumulator, so that it is solved once and not for every cell.
    start = F.struct(F.lit(0.0).alias("carry"), multiplier.alias("multiplier"), dealt.alias("cells"))

    def deal(acc: Column, cell: Column) -> Column:
        wanted = acc["carry"] + _rate(cell["odds"], acc["multiplier"], cap) * cell["words"]
        mean = cell["words"] / cell["n"]
        copies = F.greatest(F.lit(0), F.least(cell["n"] * cap, F.round(wanted / mean).cast("long"))).cast("long")
        row = F.struct(
            cell["odds"].alias("odds"), (-cell["down"]).cast("int").alias("step"), cell["part"].alias("part"),
            cell["n"].alias("n"), copies.alias("copies"),
        )
        return F.struct(
            (wanted - copies * mean).alias("carry"), acc["multiplier"].alias("multiplier"),
            F.concat(acc["cells"], F.array(row)).alias("cells"),
        )

    return F.aggregate(cells, start, deal, lambda acc: acc["cells"])


def mix(
    docs: DataFrame, weights: list[float], share: float, cap: int = 2,
    key: str = "doc_id", text: str = "text", source: str = "source", prior: str | None = None,
) -> DataFrame:
    """Number of copies that every document gets in a mix of the sources.

    ``prior`` may name a column of few distinct values above 0 and below ``cap``: the copies a
    document would get if there were no targets (1 without it or where it is NULL).  Returns
    ``key``, ``size`` (words), ``source_size``, ``target``, ``copies`` and ``taken`` (words times
    copies).  Texts without a word are not taken.  Rows that repeat a key are documents of their
    own.  Equal input gives equal copies in every run.
    """
    expected = F.coalesce(F.col(prior).cast("double"), F.lit(1.0)) if prior else F.lit(1.0)
    expected = F.greatest(F.lit(1e-6), F.least(expected, F.lit(cap - 1e-6)))
    rows = docs.select(
        F.col(key).alias("key"), F.col(source).cast("string").alias("source"), count_words(F.col(text)).alias("size"),
        (expected / (float(cap) - expected)).alias("odds"), F.xxhash64(F.col(key), F.lit("mix")).alias("order"),
    )
    # Sizes are needed for the targets, the cells and the copies, but each text is read once.
    rows = settle(rows, "sizes").select(
        "*",
        F.when(F.col("size") > 0, F.floor(F.log2(F.greatest("size", F.lit(1))) * STEPS_PER_DOUBLING)).otherwise(-1)
        .cast("int").alias("step"),
        F.pmod("order", F.lit(PARTS)).cast("int").alias("part"),
    )
    cells = rows.groupBy("source", "odds", "step", "part").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    targets = shared_targets(
        cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, cap
    )
    # A source has a bounded number of cells: its size steps times PARTS, for each prior rate.
    cell = F.struct((-F.col("step")).alias("down"), "odds", "part", "n", "words")
    by_source = cells.groupBy("source").agg(
        F.array_sort(F.collect_list(F.when(F.col("step") >= 0, cell))).alias("cells")
    )
    plan = (
        by_source.withColumnRenamed("source", "of")
        .join(targets, F.col("of").eqNullSafe(F.col("source")))
        .withColumn("multiplier", _multiplier(F.col("cells"), F.col("target"), cap))
        .withColumn("dealt", _copies_by_cell(F.col("cells"), F.col("multiplier"), cap))
        .withColumn("dealt", F.concat("dealt", F.expr(
            f"transform(sequence(0, {PARTS - 1}), p -> "
            "named_struct('odds', 0D, 'step', -1, 'part', p, 'n', 1L, 'copies', 0L))"
        )))
        .select("of", "source_size", "target", F.explode("dealt").alias("cell"))
        .select(
            "of", "source_size", "target",
            *(F.col(f"cell.{c}").alias(f"cell_{c}") for c in ("odds", "step", "part", "n", "copies")),
        )
    )
    # Texts without a word match the empty cells of their source.
    matched = rows.withColumn("odds", F.when(F.col("step") < 0, F.lit(0.0)).otherwise(F.col("odds"))).join(
        plan,
        F.col("source").eqNullSafe(F.col("of")) & (F.col("odds") == F.col("cell_odds"))
        & (F.col("step") == F.col("cell_step")) & (F.col("part") == F.col("cell_part")),
    )
    within = Window.partitionBy("source", "odds", "step", "part").orderBy("order", "key", "size")
    return (
        matched.withColumn("place", F.when(F.col("step") >= 0, F.row_number().over(within)).otherwise(0).cast("long"))
        .withColumn("copies", F.expr("place * cell_copies div cell_n - greatest(place - 1, 0) * cell_copies div cell_n"))
        .select(
            F.col("key").alias(key), "size", "source_size", "target", "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )


def mix_documents(spark, feed_root: str) -> DataFrame:
    """All documents mixed to one and a half times their words, with source weights 3, 1 and 2 in turn."""
    docs = spark.read.parquet(f"{feed_root}/documents.parquet")
    return mix(docs, weights=[3, 1, 2], share=1.5).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )
