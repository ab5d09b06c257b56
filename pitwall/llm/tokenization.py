"""Token ids of whole texts, with each distinct piece between spaces encoded once."""

from __future__ import annotations

import os
import sys
import types
from array import array
from collections.abc import Callable, Sequence
from typing import Any

import numpy as np
from tokenizers import Tokenizer

#: Pieces remembered at most, the first ones seen; further ones are encoded each time.
MAX_PIECES = 1_000_000


def worker_state(name: str, make: Callable[[], Any]) -> Any:
    """``make()``'s result, kept for later tasks of the same Python worker.

    Functions reach workers by value, with new globals for each task, so what is to outlive a task
    lives in a module of its own.
    """
    state = sys.modules.setdefault("pitwall_worker_state", types.ModuleType("pitwall_worker_state")).__dict__
    if name not in state:
        state[name] = make()
    return state[name]


class PieceEncoder:
    """Encodes texts exactly as a byte-level tokenizer does, but faster.

    Such a tokenizer never joins a space to what is before it, unless white space is on both sides.
    So a text can be cut before its spaces and the ids of the pieces joined.  A text with more white
    space around a space is encoded whole.
    """

    def __init__(self, definition: str) -> None:
        # A Spark task has one core; the library's own threads would only compete with other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; none for an empty one or NULL."""
        split = [(text or "").split(" ") for text in texts]
        found = [list(map(self.known.get, parts)) for parts in split]
        missing = [[k for k, d in enumerate(data) if d is None] for data in found]
        new = list({parts[k] for parts, at in zip(split, missing) for k in at})
        fresh = dict(zip(new, self._whole([" " + piece for piece in new])))
        odd = {piece for piece in new if not piece or piece[0].isspace() or piece[-1].isspace()}
        for i, (parts, data, at) in enumerate(zip(split, found, missing)):
            if odd and any(parts[k] in odd for k in at) and not _cuts_fit(parts):
                found[i] = None
                continue
            for k in at:
                data[k] = fresh[parts[k]]
        heads = self._whole([text if data is None else parts[0] for text, parts, data in zip(texts, split, found)])
        if len(self.known) < MAX_PIECES:
            self.known.update((piece, fresh[piece]) for piece in new if piece not in odd)
        return [
            np.frombuffer(head if data is None else b"".join([head, *data[1:]]), np.uint32)
            for head, data in zip(heads, found)
        ]


def _cuts_fit(parts: list[str]) -> bool:
    """Whether no space between two parts has white space on both sides."""
    return not any(
        (not a and i > 0 or a[-1:].isspace()) and (not b or b[0].isspace())
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
    )
