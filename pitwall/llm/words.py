"""Column expressions over the words of a text: runs of anything but ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def whole_text(text: Column) -> Column:
    """The text, empty where it is NULL."""
    return F.coalesce(text.cast("string"), F.lit(""))


def count_words(text: Column) -> Column:
    """Number of words of the whole text (0 for NULL)."""
    return F.regexp_count(whole_text(text), F.lit(WORD)).cast("long")


def split_words(text: Column) -> Column:
    """The words of the whole text, in order."""
    return F.regexp_extract_all(whole_text(text), F.lit(WORD), F.lit(0))
