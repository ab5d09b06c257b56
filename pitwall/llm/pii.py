"""Personal data by fixed formats and by bootstrapped contextual extraction.

E-mail addresses, IP addresses, payment cards and phone numbers have formats of their own.  Other
identifiers, such as passwords, keys and account numbers, are known by where they stand.  A lexical
pattern is the word before or after a value, wherever in the text that is; the name before ``=`` or
``:`` is a word with its sign.  Entities of fixed format and keys that leave no doubt are the seeds.
Spark passes confidence back and forth over the graph of patterns and shapes (values generalised to
their characters): patterns gain it from the shapes they surround and lose it by every ordinary word,
shapes gain it from their patterns.  What stands in a confident pattern is then an identifier, however
short it is and whatever characters it has.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.settle import settle

KINDS = ("email", "ip", "card", "phone", "secret")
#: Passes over the graph; confidence and different values that a pattern needs.
ROUNDS, LEAST_CONFIDENCE, LEAST_MENTIONS = 3, 0.7, 3

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile("[0-9]")
# A match can only start where a run of digits starts, so none is tried within one.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Strings that are secrets whatever stands around them: long hexadecimal keys and cloud access keys.
_SEED = re.compile(r"(?<![\w-])(?:(?=[0-9]*[a-f])(?=[a-f]*[0-9])[0-9a-f]{32,}+|AKIA[0-9A-Z]{16})(?![\w-])")
#: A name, its sign, and a value in quotes or up to white space or the next name.
_ASSIGNED = re.compile(
    r"(?<![\w.-])([\w.-]++)[\"']? ?([=:])(?!//) ?"
    r"(?:\"([^\"\n]+)\"|'([^'\n]+)'|((?:(?![,;&][\"']?[\w.-]{1,40}[\"']?[=:])\S)+))"
)
_CLOSING = "\"'(){}[]<>,;.:"
_RUN = re.compile(r"\S+")
_OPENING = _CLOSING + "=!?|*#-"
#: Words that join a name to its value, as ``=`` does.
_JOINING = frozenset(("is", "was", "ist", "war", "est", "es"))
#: Words that stand for a value which is not there.
_ABSENT = frozenset(("unknown", "none", "null", "nil", "undefined", "missing", "empty", "n/a", "redacted", "hidden"))
_HEX = re.compile("(?=[0-9]*[a-f])[0-9a-f]{16,}")
_CHARACTERS = [("a", re.compile("[a-z]")), ("A", re.compile("[A-Z]")), ("0", _DIGIT)]


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(d - 9 if d > 9 else d for d in doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their ``@`` so that long runs without one cost nothing."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
            done = found.end()
        at = text.find("@", max(at + 1, done))


def entities(text: str) -> list[tuple[int, int, int]]:
    """Entities of fixed format as (place in ``KINDS``, start, end), leftmost and without overlap in a kind."""
    found = [(0, *span) for span in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part := p.lstrip("0")) < 4 and int(part or 0) < 256 for p in m[0].split(".")):
                found.append((1, *m.span()))
        for m in _CARD.finditer(text):
            if m.end() - m.start() > 12 and 13 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and _luhn(digits):
                found.append((2, *m.span()))
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


@dataclass
class Units:
    """The words, values and entities of a text in order."""

    text: str
    #: In lower case; a name has its sign, an entity is its kind.
    words: list[str]
    #: Of the units that are no plain word: ``entity``, ``seed``, ``name``, or ``value``.
    roles: dict[int, str]
    #: Stretches of plain words, and single units.
    parts: list[tuple[int, int, bool]]

    @cached_property
    def spans(self) -> list[tuple[int, int]]:
        found = []
        for start, end, plain in self.parts:
            if plain:
                for m in _RUN.finditer(self.text, start, end):
                    if word := m[0].lstrip(_OPENING).rstrip(_CLOSING):
                        first = m.end() - len(m[0].lstrip(_OPENING))
                        found.append((first, first + len(word)))
            else:
                found.append((start, end))
        return found


def units(text: str, known: list[tuple[int, int, int]]) -> Units:
    """``text`` in units, of which each entity in ``known`` is one."""
    fixed = [(start, 0, end, f"<{KINDS[kind]}>", "entity") for kind, start, end in known]
    if _DIGIT.search(text) or "AKIA" in text:
        fixed += [(m.start(), 1, m.end(), "<secret>", "seed") for m in _SEED.finditer(text)]
    if "=" in text or ":" in text:
        sure = sorted((start, end) for start, _, end, _, _ in fixed)
        for m in _ASSIGNED.finditer(text):
            fixed.append((m.start(1), 3, m.end(1), m[1][-40:].lower() + m[2], "name"))
            start, end = m.span(m.lastindex)
            if m.lastindex == 5:
                end = start + len(m[5].rstrip(_CLOSING))
            # An entity or a seed in the value is a unit by itself.
            at = bisect_left(sure, (end,))
            if start < end and not (at and max(b for _, b in sure[max(0, at - len(KINDS)):at]) > start):
                fixed.append((start, 2, end, text[start:end].lower(), "value"))
    found, done = Units(text, [], {}, []), 0
    words = found.words
    for start, _, end, word, role in [*sorted(fixed), (len(text), 0, len(text), "", "")]:
        if start < done:
            continue
        if done < start:
            plain = text[done:start].lower().split()
            words += filter(None, [w.lstrip(_OPENING).rstrip(_CLOSING) for w in plain])
            found.parts.append((done, start, True))
        if start < end:
            found.roles[len(words)] = role
            words.append(word)
            found.parts.append((start, end, False))
        done = end
    if not _JOINING.isdisjoint(words):
        for i in range(1, len(words)):
            if words[i] in _JOINING and i not in found.roles:
                words[i], found.roles[i] = f"{words[i - 1]} {words[i]}", "name"
    return found


def _shape(value: str) -> str:
    if _HEX.fullmatch(value):
        return "hexadecimal"
    kinds = [name for name, pattern in _CHARACTERS if pattern.search(value)]
    return "".join(kinds) + str(min(len(value), 40))


def _around(words: list[str], i: int) -> list[str]:
    """The patterns in which unit ``i`` stands."""
    return [">" + word for word in words[i - 1:i]] + ["<" + word for word in words[i + 1:i + 2]]


def _edges(texts: pd.Series) -> pd.DataFrame:
    """Values with the patterns around them, and how often each word occurs (``shape`` is empty)."""
    rows, counts = [], Counter()
    for text in texts:
        found = units(text or "", entities(text or ""))
        words, roles = found.words, found.roles
        counts.update(words)
        telling = {i for i, role in roles.items() if role in ("entity", "seed")}
        if _DIGIT.search(text or ""):
            telling |= {i for i, word in enumerate(words) if _DIGIT.search(word) and roles.get(i) != "name"}
        for i in telling:
            value, role = text[slice(*found.spans[i])], roles.get(i)
            shape, seed = "entity" if role == "entity" else _shape(value), int(role in ("entity", "seed"))
            for pattern in _around(words, i):
                # This place of the word has no ordinary word beside it.
                rows += [(pattern, shape, value, seed, 1), (pattern, "word", None, 0, -1)]
    rows += [(word, "", None, 0, n) for word, n in counts.items()]
    return pd.DataFrame(rows, columns=["pattern", "shape", "value", "seed", "n"])


def _confident(found: DataFrame) -> DataFrame:
    """Patterns (``pattern``) that the graph of all values gives enough confidence."""
    # A value counts once in a pattern, however many copies of its text there are.
    values = found.groupBy("pattern", "shape", F.xxhash64("value").alias("value")).agg(
        F.max("seed").alias("seed"), F.when(F.col("shape").isin("", "word"), F.sum("n")).otherwise(1).alias("n")
    )
    shaped = values.groupBy("pattern", "shape").agg(F.sum("n").alias("n"), F.sum("seed").alias("seeds"))
    # A word that occurs is a pattern for what follows it and for what it follows.
    both = F.array(F.concat(F.lit(">"), "pattern"), F.concat(F.lit("<"), "pattern"))
    shaped = shaped.select(
        F.explode(F.when(F.col("shape") == "", both).otherwise(F.array("pattern"))).alias("pattern"),
        F.when(F.col("shape") == "", "word").otherwise(F.col("shape")).alias("shape"), "n", "seeds",
    )
    telling = F.sum(F.when(F.col("shape") != "word", F.col("n")))
    edges = settle(
        shaped.groupBy("pattern").agg(F.collect_list(F.struct("shape", "n", "seeds")).alias("edges"), telling.alias("values"))
        .where(F.col("values") >= LEAST_MENTIONS).select("pattern", "values", F.explode("edges").alias("edge"))
        .select("pattern", "values", "edge.*"), "pattern-graph",
    )
    shapes = edges.groupBy("shape").agg((F.sum("seeds") / F.sum("n")).alias("seeded"))
    trust = shapes.select("shape", F.col("seeded").alias("trust"))
    for _ in range(ROUNDS):
        patterns = edges.join(trust, "shape").groupBy("pattern").agg(
            (F.sum(F.col("n") * F.col("trust")) / (F.sum("n") + 0.5)).alias("confidence")
        )
        patterns = settle(patterns, "patterns")
        trust = (
            edges.join(patterns, "pattern").groupBy("shape")
            .agg((F.sum(F.col("n") * F.col("confidence")) / (F.sum("n") + 0.5)).alias("passed"))
            .join(shapes, "shape").select("shape", F.greatest("seeded", "passed").alias("trust"))
        )
    return patterns.where(F.col("confidence") >= LEAST_CONFIDENCE).select("pattern")


def secrets(
    text: str, known: list[tuple[int, int, int]], before: frozenset[str], after: frozenset[str]
) -> list[tuple[int, int, int]]:
    """Seeds, and every value after a word in ``before`` or before one in ``after``, as (place in ``KINDS``, start, end)."""
    found = units(text, known)
    words, roles = found.words, found.roles
    claimed = {i for i, role in roles.items() if role == "seed"}
    if not before.isdisjoint(words):
        claimed |= {i for i, word in enumerate(words[:-1], 1) if word in before}
    if not after.isdisjoint(words):
        claimed |= {i for i, word in enumerate(words[1:]) if word in after}
    return [
        (KINDS.index("secret"), *found.spans[i]) for i in claimed
        if roles.get(i) not in ("entity", "name") and words[i] not in _ABSENT
    ]


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data in every whole text.

    Returns ``key``, ``entities`` (of fixed format) and ``spans`` (those and the discovered secrets),
    arrays of ``kind`` (its place in ``KINDS``), ``start`` and ``end`` (code points, end exclusive),
    sorted.  A NULL text has none; every row has its own result, also where keys repeat.
    """
    span = "array<struct<kind:int,start:int,end:int>>"
    texts = docs.select(F.col(text).cast("string").alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _edges(batch["text"])

    edges = texts.mapInPandas(count, "pattern string, shape string, value string, seed int, n long")
    # Each trusted pattern has several different identifiers, so they are far fewer than the texts.
    patterns = _confident(edges).toPandas()["pattern"]
    trusted = docs.sparkSession.sparkContext.broadcast([frozenset(p[1:] for p in patterns if p[0] == side) for side in "><"])

    @F.pandas_udf(f"struct<entities:{span},spans:{span}>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            known = entities(text or "")
            both = known, known + secrets(text or "", known, *trusted.value)
            rows.append([[dict(zip(("kind", "start", "end"), s)) for s in sorted(spans)] for spans in both])
        return pd.DataFrame(rows, columns=["entities", "spans"])

    return docs.select(F.col(key).alias(key), scan(F.col(text).cast("string")).alias("found")).select(key, "found.*")


def scan_documents(spark, feed_root: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{feed_root}/documents.parquet"))
    names = F.array(*map(F.lit, KINDS))
    # One parameter only: Spark would pass a second one the position.
    number = lambda kind: F.size(F.filter("entities", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )
    return found.select(
        "doc_id",
        *(number(kind).alias(f"n_{KINDS[kind]}") for kind in range(4)),
        F.sha2(listed("entities"), 256).alias("base_sha256"), listed("spans").alias("spans"),
    )
