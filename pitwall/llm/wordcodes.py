"""Words of many texts at once as arrays: where they start and end, and a 64-bit code for each.

Python objects for every word of a large corpus cost more than the work on them.  Here the UTF-8
bytes of a run of texts are one array; a word's code is a polynomial over its bytes modulo 2**64,
read off one running sum.  Equal words have equal codes everywhere; different ones share a code with
a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

#: Bytes of text handled at once; a longer text is handled alone.
RUN_BYTES = 500_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 2**64))
_VALUES = np.random.default_rng(1).integers(1, 2**64, 256, np.uint64)


def byte_class(kept: Sequence[tuple[int, int]]) -> np.ndarray:
    """Which byte values, given as inclusive ranges, belong to words."""
    table = np.zeros(256, bool)
    for low, high in kept:
        table[low:high + 1] = True
    return table


#: Anything but ASCII white space; digits, letters and whatever isn't ASCII.
SPACED = byte_class([(0, 8), (14, 31), (33, 255)])
ALPHANUMERIC = byte_class([(48, 57), (97, 122), (128, 255)])


@dataclass
class Words:
    """Words of a run of texts: their codes, byte ranges, and the number of words of each text."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray
    data: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        """The position of each word's text in the run."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def runs(texts: Sequence[str | bytes | None], limit: int = RUN_BYTES, lower: bool = True) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts, NULL as empty and A-Z lower-cased unless asked not to, with the position of the first."""
    run, size, first = [], 0, 0
    for i, text in enumerate(texts):
        data = text if isinstance(text, bytes) else (text or "").encode("utf-8", "replace")
        if lower:
            data = data.lower()
        if run and size + len(data) > limit:
            yield first, run
            run, size, first = [], 0, i
        run.append(data)
        size += len(data) + 1
    if run:
        yield first, run


class Coder:
    """Codes the words of runs of texts; keeps its tables of powers between them."""

    def __init__(self, kept: np.ndarray) -> None:
        self.kept, self.powers, self.inverses = kept, np.ones(1, np.uint64), np.ones(1, np.uint64)

    def words(self, run: list[bytes]) -> Words:
        data = np.frombuffer(b" ".join(run) + b" ", np.uint8)
        if len(self.powers) <= len(data):
            size = max(len(data) + 1, RUN_BYTES + RUN_BYTES // 8)
            for name, factor in (("powers", _FACTOR), ("inverses", _INVERSE)):
                table = np.full(size, factor)
                table[0] = 1
                setattr(self, name, np.multiply.accumulate(table))
        inside = self.kept[data]
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * self.powers[:len(data)], out=sums[1:])
        codes = (sums[ends] - sums[starts]) * self.inverses[starts]
        limits = np.cumsum([len(t) + 1 for t in run])
        return Words(codes, starts, ends, np.diff(np.searchsorted(starts, limits), prepend=0), data)
