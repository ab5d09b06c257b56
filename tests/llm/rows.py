"""Small document tables for tests; all texts in them are made up."""

from __future__ import annotations

ODD_TEXTS = [None, "", "   ", "one", "a b c\n\na b c\n", "É ß ñ 中文 words", "x " * 3000, "same text here", "same text here"]


def documents(spark, texts, **columns):
    """One document a text, numbered from 0, with language and source columns that may be overridden."""
    rows = [
        (i, text, *(values[i] for values in columns.values()), "clash", "clash") for i, text in enumerate(texts)
    ]
    kinds = {"lang": "string", "source": "string"}
    given = ", ".join(f"{name} {kinds.get(name, 'bigint')}" for name in columns)
    schema = "doc_id bigint, text string, " + (given + ", " if given else "") + "size string, shard string"
    return spark.createDataFrame(rows, schema)
