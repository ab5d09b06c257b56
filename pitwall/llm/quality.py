"""Quality rules with risk-controlled cutoffs.

Rules measure how much of a text is symbols, stuttered words and repeated lines, each in units at
which a text is suspect; a text's badness is its worst rule.  For every stratum a labelled holdout
decides from which badness on texts are rejected.  A cutoff qualifies only if an exact binomial test
shows, at the confidence left after Bonferroni's correction for all strata and cutoffs tried, that
it rejects at most ``max_false`` of the stratum's good texts.  Among those that qualify the one that
separates the holdout best is used; a stratum with none rejects nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.settle import settle
from pitwall.llm.words import WORD, split_words, whole_text

#: One unit of badness: the share of symbols among word characters, of words equal to the one
#: before, and of lines equal to an earlier one, at which a text is suspect.
UNITS = {"symbols": 0.1, "stutter": 0.25, "dup_lines": 0.5}
CUTOFFS = (0.25, 0.5, 0.75, 1.0, 1.25, 1.5, 2.0, 3.0)
WINDOW_WORDS = 5


def _share(part: str, whole: str, rule: str) -> Column:
    return F.coalesce(F.col(part) / F.greatest(F.col(whole), F.lit(1)), F.lit(0.0)) / UNITS[rule]


def measures(docs: DataFrame, key: str = "doc_id", text: str = "text", stratum: str = "lang") -> DataFrame:
    """What the rules measure in every whole text.

    Returns ``key``, ``stratum``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines
    with a word that equal an earlier one), ``n_repeat_words`` (words in five-word windows that occur
    twice or more in the text), ``badness`` and ``base_failed``: under ten words, or over a fifth of
    them in repeated windows.
    """
    rows = docs.select(
        F.col(key).alias("key"), F.col(stratum).cast("string").alias("stratum"), whole_text(F.col(text)).alias("body")
    ).select(
        "key", "stratum", split_words(F.col("body")).alias("words"),
        F.regexp_count("body", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.filter(F.split("body", "\n", -1), lambda line: line.rlike(WORD)).alias("lines"),
    )
    last_start = F.size("words") - WINDOW_WORDS
    rows = rows.select(
        "key", "stratum", "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w, i: (i > 0) & (F.get("words", i - 1) == w))).alias("n_stutter"),
        F.when(last_start > 0, F.transform(
            F.sequence(F.lit(0), F.greatest(last_start, F.lit(0))),
            lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW_WORDS))),
        )).alias("windows"),
    )
    # Most texts repeat no window; only the others sort theirs.
    rows = rows.withColumn("by_hash", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("start")))),
    ))

    def repeated(window: Column, i: Column) -> Column:
        beside = [F.get("by_hash", i + step)["hash"] == window["hash"] for step in (-1, 1)]
        return F.coalesce(beside[0], F.lit(False)) | F.coalesce(beside[1], F.lit(False))

    starts = F.array_sort(F.transform(F.filter("by_hash", repeated), lambda w: w["start"]))
    none_yet = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def cover(acc: Column, start: Column) -> Column:
        end = start + WINDOW_WORDS
        return F.struct(end.alias("end"), (acc["n"] + end - F.greatest(acc["end"], start)).alias("n"))

    covered = F.aggregate(starts, none_yet, cover, lambda acc: acc["n"])
    rows = rows.select(
        F.col("key").alias(key), "stratum", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.greatest(
            _share("n_symbols", "word_chars", "symbols"), _share("n_stutter", "n_words", "stutter"),
            _share("n_dup_lines", "n_lines", "dup_lines"),
        ).alias("badness"),
    )
    n = F.col("n_words")
    return rows.withColumn("base_failed", (n < 10) | (100 * F.col("n_repeat_words") > 20 * n))


def binomial_tail(successes: Column, trials: Column, rate: float) -> Column:
    """P(X <= successes) for X ~ Binomial(trials, rate), summed term by term in logarithms."""
    none = trials * F.log1p(F.lit(-rate))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((trials - i + 1) / i) + F.log(F.lit(rate / (1 - rate)))
        return F.struct(term.alias("term"), (acc["sum"] + F.exp(term)).alias("sum"))

    steps = F.when(successes > 0, F.sequence(F.lit(1).cast("long"), F.greatest(successes, F.lit(1)).cast("long")))
    start = F.struct(none.alias("term"), F.exp(none).alias("sum"))
    return F.coalesce(F.aggregate(steps, start, add, lambda acc: F.least(acc["sum"], F.lit(1.0))), F.exp(none))


def certified_cutoffs(
    measured: DataFrame, labels: DataFrame, max_false: float = 0.05, confidence: float = 0.95,
    key: str = "doc_id", label: str = "quality",
) -> DataFrame:
    """The badness from which each stratum's texts are rejected (``stratum``, ``cutoff``).

    ``labels`` has ``key`` and ``label`` (1 good, 0 bad); the lowest label counts where a key
    repeats, and NULL labels are ignored.  Strata without a certified cutoff are absent.
    """
    truth = labels.groupBy(F.col(key).alias("of")).agg(F.min(label).alias("good")).where("good is not null")
    holdout = measured.where(~F.col("base_failed")).join(truth, F.col(key) == F.col("of"))
    good, bad = F.col("good") == 1, F.col("good") == 0
    counts = holdout.groupBy("stratum").agg(
        F.count_if(good).alias("n_good"), F.count_if(bad).alias("n_bad"),
        *(F.count_if(good & (F.col("badness") >= c)).alias(f"false_{i}") for i, c in enumerate(CUTOFFS)),
        *(F.count_if(bad & (F.col("badness") >= c)).alias(f"caught_{i}") for i, c in enumerate(CUTOFFS)),
    )
    tried = F.array(*(
        F.struct(F.lit(c).alias("cutoff"), F.col(f"false_{i}").alias("false"), F.col(f"caught_{i}").alias("caught"))
        for i, c in enumerate(CUTOFFS)
    ))
    tests = F.count("*").over(Window.partitionBy()) * len(CUTOFFS)
    # Above the expected number of false rejections no cutoff can pass, so the sum needn't go there.
    chance = F.when(
        F.col("test.false") <= F.col("n_good") * max_false, binomial_tail(F.col("test.false"), F.col("n_good"), max_false)
    ).otherwise(1.0)
    gain = F.col("test.caught") / F.greatest("n_bad", F.lit(1)) - F.col("test.false") / F.greatest("n_good", F.lit(1))
    return (
        counts.withColumn("tests", tests)
        .withColumn("test", F.explode(tried))
        .where((chance <= (1 - confidence) / F.col("tests")) & (F.col("test.caught") > 0))
        .groupBy("stratum")
        .agg(F.max(F.struct(gain.alias("gain"), F.col("test.cutoff").alias("cutoff"))).alias("best"))
        .select("stratum", F.col("best.cutoff").alias("cutoff"))
    )


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with ``kept``: neither failed at once nor as bad as its stratum's cutoff."""
    by = cutoffs.withColumnRenamed("stratum", "of")
    return measured.join(by, F.col("stratum").eqNullSafe(F.col("of")), "left").withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(F.col("badness") < F.col("cutoff"), F.lit(True))
    ).drop("of", "cutoff")


def judge_documents(spark, feed_root: str) -> DataFrame:
    """Measures and verdict for every document, with cutoffs certified by language on the quality labels."""
    measured = settle(measures(spark.read.parquet(f"{feed_root}/documents.parquet")), "quality")
    labels = spark.read.parquet(f"{feed_root}/labels.parquet")
    return judge(measured, certified_cutoffs(measured, labels)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "badness",
    )
