"""Static range asymmetric numeral systems over runs of token ids.

A segment of tokens has one frequency table, shared by all of its blocks.  A block's tokens are
dealt over lanes, each with a 64-bit state; the lanes' 32-bit words are interleaved in the order in
which a decoder asks for them.  Every ``SPAN`` steps a block has a checkpoint: the states of its lanes
and the place in its words.  Blocks, and the spans between checkpoints, decode independently; numpy
runs all of a segment's spans side by side.  Each block carries a CRC-32 of its bytes.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

#: Steps of a lane, and steps between checkpoints.
STEPS, SPAN = 1024, 512
_LOW = np.uint64(2**31)
_HEAD = "<4sIIIIQ"


def _table(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Frequencies of at least one each that sum to a power of two, and its exponent."""
    bits = max(20, int(len(counts)).bit_length() + 4)
    spare = 2**bits - len(counts)
    freq = 1 + counts.astype(np.uint64) * np.uint64(spare) // np.uint64(counts.sum())
    freq[np.argmax(counts)] += np.uint64(2**bits) - freq.sum()
    return freq, bits


def encode(ids: np.ndarray, block_ends: np.ndarray) -> bytes:
    """The bytes of a segment of token ids, with blocks that end at ``block_ends`` (ascending, the last at the end)."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts).astype(np.uint32)
    index = (np.cumsum(counts > 0) - 1).astype(np.int32)[ids]
    counts = counts[symbols]
    freq, bits = _table(counts)
    starts = np.cumsum(freq) - freq
    sizes = np.diff(block_ends, prepend=0)
    lanes = -(-sizes // STEPS)
    fill, grids = np.argmax(counts), []
    for end, size, width in zip(block_ends, sizes, lanes):
        grid = np.full(width * STEPS, fill, np.int32)
        grid[:size] = index[end - size:end]
        grids.append(grid.reshape(STEPS, width))
    grid = np.concatenate(grids, axis=1)
    state = np.full(grid.shape[1], _LOW)
    words, sent = np.empty(grid.shape, np.uint32), np.empty(grid.shape, bool)
    saved = np.empty((STEPS // SPAN, grid.shape[1]), np.uint64)
    shift, room = np.uint64(bits), np.uint64((2**31 >> bits) << 32)
    for step in range(STEPS - 1, -1, -1):
        f = freq[grid[step]]
        full = state >= room * f
        words[step], sent[step] = state.astype(np.uint32), full
        state = np.where(full, state >> np.uint64(32), state)
        whole = state // f
        state = (whole << shift) + (state - whole * f) + starts[grid[step]]
        if step % SPAN == 0:
            saved[step // SPAN] = state
    table = zlib.compress(np.diff(symbols, prepend=np.uint32(0)).tobytes() + freq.astype(np.uint32).tobytes())
    parts = [struct.pack(_HEAD, b"RANS", len(table), len(symbols), len(sizes), bits, len(ids)), table]
    left = 0
    for size, width in zip(sizes, lanes):
        own = slice(left, left + width)
        asked = sent[:, own].reshape(STEPS // SPAN, -1).sum(axis=1)
        body = saved[:, own].tobytes() + asked.astype(np.uint32).tobytes() + words[:, own][sent[:, own]].tobytes()
        parts += [struct.pack("<III", size, len(body), zlib.crc32(body)), body]
        left += width
    return b"".join(parts)


def decode(data: bytes) -> np.ndarray:
    """The token ids (unsigned 32-bit) of a segment; ``ValueError`` if a block's checksum is wrong."""
    name, length, n_symbols, n_blocks, bits, total = struct.unpack_from(_HEAD, data)
    if name != b"RANS":
        raise ValueError("not a segment of token ids")
    at = struct.calcsize(_HEAD)
    gaps, freq = np.frombuffer(zlib.decompress(data[at:at + length]), np.uint32).reshape(2, n_symbols)
    symbols, freq = np.cumsum(gaps, dtype=np.uint32), freq.astype(np.uint64)
    at += length
    spans, sizes, states, widths, first, words, known = STEPS // SPAN, [], [], [], [], [], 0
    for block in range(n_blocks):
        size, length, check = struct.unpack_from("<III", data, at)
        body = memoryview(data)[at + 12:at + 12 + length]
        if zlib.crc32(body) != check:
            raise ValueError(f"block {block} is damaged")
        width = -(-size // STEPS)
        states.append(np.frombuffer(body, np.uint64, spans * width))
        asked = np.frombuffer(body, np.uint32, spans, 8 * spans * width).astype(np.int64)
        words.append(np.frombuffer(body, np.uint32, -1, 8 * spans * width + 4 * spans))
        first += list(known + np.cumsum(asked) - asked)
        known += len(words[-1])
        widths += [width] * spans
        sizes.append(size)
        at += 12 + length
    if not total:
        return np.empty(0, np.uint32)
    # All spans of all blocks run together, each reading its own words.
    words, state, widths = np.concatenate([*words, np.zeros(1, np.uint32)]), np.concatenate(states), np.array(widths)
    left = np.cumsum(widths) - widths
    next_word = np.array(first, np.int64)
    slots = np.repeat(np.arange(n_symbols, dtype=np.int32), freq.astype(np.int64))
    starts, shift, mask = np.cumsum(freq) - freq, np.uint64(bits), np.uint64(2**bits - 1)
    out = np.empty((SPAN, len(state)), np.int32)
    for step in range(SPAN):
        slot = state & mask
        symbol = out[step] = slots[slot.astype(np.int64)]
        state = freq[symbol] * (state >> shift) + slot - starts[symbol]
        empty = state < _LOW
        order = np.cumsum(empty)
        before = order[left] - empty[left]
        read = np.repeat(next_word - before, widths) + order - 1
        state = np.where(empty, (state << np.uint64(32)) | words[np.where(empty, read, 0)], state)
        next_word += np.add.reduceat(empty, left, dtype=np.int64)
    ids, at = [], 0
    for size in sizes:
        width = -(-size // STEPS)
        grid = [out[:, at + k * width:at + (k + 1) * width].ravel() for k in range(spans)]
        ids.append(np.concatenate(grid)[:size])
        at += spans * width
    return symbols[np.concatenate(ids)]
