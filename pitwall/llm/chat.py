r"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are context, and only its
text is trained on.  A turn is written ``<|start|>role<|message|>text<|end|>``.  Strings with which a
text could forge a turn, in this template or in those that use ``<s>``, ``</s>``, ``[INST]`` and
``[/INST]``, get a backslash after their first character, and one more where they have some already,
so that the original text can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
TRAINED_ROLE = "assistant"
_CONTROL = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """The text without any control string; NULL becomes empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), rf"([<\[])(\\*){_CONTROL}", r"$1$2\\$3")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, rf"([<\[])(\\*)\\{_CONTROL}", "$1$2$3")


def format_examples(turns: DataFrame) -> DataFrame:
    """Training examples of conversations given as rows ``conv_id``, ``turn``, ``role``, ``text``.

    Turns are ordered by number, role and text, NULL first, so repeated rows and ties have a fixed
    place; a NULL role or text is empty.  Returns ``conv_id``, ``example`` (the number of turns in
    it), ``text``, ``loss_start`` and ``loss_end`` (code points, end exclusive) and ``whole``, true
    for the one example that holds the entire conversation.  Turns after the last assistant turn, or
    all if there is none, are kept in an example with an empty loss range.  An example is one row with
    its whole context, so a conversation costs memory and space for each of its assistant turns.
    """
    role, text = escape(F.col("role")), escape(F.col("text"))
    lines = turns.select(
        "conv_id", F.struct("turn", F.col("role").alias("by"), F.col("text").alias("said"),
                            F.concat(F.lit(START), role, F.lit(MESSAGE), text, F.lit(END)).alias("line"),
                            F.length(text).alias("chars")).alias("of"),
    ).groupBy("conv_id").agg(F.sort_array(F.collect_list("of")).alias("all"))
    lines = lines.select("conv_id", F.transform(
        "all", lambda t: F.struct(
            t["line"].alias("line"), t["chars"].alias("chars"),
            F.coalesce(t["by"] == TRAINED_ROLE, F.lit(False)).alias("trained"),
        )
    ).alias("lines"))
    count = F.size("lines")
    ends = F.filter(F.sequence(F.lit(1), count), lambda i: F.get("lines", i - 1)["trained"] | (i == count))
    last = F.get("lines", F.col("example") - 1)
    trained = F.when(last["trained"], last["chars"]).otherwise(0)
    shown = F.array_join(F.transform(F.slice("lines", F.lit(1), F.col("example")), lambda t: t["line"]), "")
    return (
        lines.withColumn("example", F.explode(ends))
        .select("conv_id", "example", shown.alias("text"), trained.alias("chars"), last["trained"].alias("trained"),
                (F.col("example") == count).alias("whole"))
        .withColumn("loss_end", F.length("text") - F.when(F.col("trained"), len(END)).otherwise(0))
        .select("conv_id", "example", "text", (F.col("loss_end") - F.col("chars")).alias("loss_start"), "loss_end", "whole")
    )


def conversations_of(examples: DataFrame) -> DataFrame:
    """The turns of each conversation (``conv_id``, ``turns`` of ``role`` and ``text``), restored from its whole example."""
    lines = F.slice(F.split("text", r"<\|end\|>", -1), F.lit(1), F.size(F.split("text", r"<\|end\|>", -1)) - 1)

    def turn(line: Column) -> Column:
        role = F.substring_index(line, MESSAGE, 1)
        return F.struct(
            unescape(F.substr(role, F.lit(len(START) + 1))).alias("role"),
            unescape(F.substr(line, F.length(role) + len(MESSAGE) + 1)).alias("text"),
        )

    return examples.where("whole").select("conv_id", F.transform(lines, turn).alias("turns"))


def summarize(examples: DataFrame) -> DataFrame:
    """Digests of what the examples of each conversation hold, to compare with its source.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, newline, text, newline of every turn),
    ``loss_chars`` and ``loss_sha256`` (all trained text in order, unescaped) and ``formatted_chars``.
    Turns without a ``conv_id`` are one conversation.
    """
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    turns = conversations_of(examples).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(said, ""), 256).alias("turns_sha256")
    )
    loss = unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    trained = examples.groupBy("conv_id").agg(
        F.array_join(F.transform(
            F.sort_array(F.collect_list(F.struct("example", loss.alias("loss")))), lambda e: e["loss"]
        ), "").alias("loss"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    return turns.join(trained.withColumnRenamed("conv_id", "of"), F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
