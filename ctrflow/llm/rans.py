"""Range asymmetric numeral systems over token ids: near-entropy coding with a shared frequency table.

A block holds its ids dealt over interleaved lanes, each with its own 64-bit state,
so that numpy codes one id per lane at a time.  Checkpoints keep the states at
regular steps; a reader can start at any of them.

Payload, little-endian: ids, lanes, steps between checkpoints and number of
checkpoints (uint32 each); per checkpoint the position in the word stream (uint32)
and the lane states (uint64 each); then the stream of 32-bit words.
"""

from __future__ import annotations

import struct

import numpy as np

SCALE_BITS = 20
LOW = np.uint64(1 << 31)
LANES = 512
CHECKPOINT_STEPS = 256


class FrequencyTable:
    """Frequencies of all ids, scaled to a sum of 2**20, at least 1 for each id that occurs."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        if len(ids) > 1 << (SCALE_BITS - 1):
            raise ValueError(f"more than {1 << (SCALE_BITS - 1)} distinct ids")
        order = np.argsort(ids)
        ids, counts = np.asarray(ids, np.int64)[order], np.asarray(counts, np.float64)[order]
        scaled = np.maximum(1, np.floor(counts * ((1 << SCALE_BITS) - len(ids)) / max(counts.sum(), 1))).astype(np.int64)
        if len(ids):
            scaled[np.argmax(scaled)] += (1 << SCALE_BITS) - scaled.sum()
        size = int(ids[-1]) + 1 if len(ids) else 1
        self.frequency, self.start = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
        self.frequency[ids] = scaled
        self.start[ids] = np.cumsum(scaled) - scaled
        self.id_of_slot = np.repeat(ids, scaled).astype(np.uint32)


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """The payload of one block; the ids must occur in the table."""
    n = len(ids)
    lanes = min(LANES, max(1, n // 16))
    frequency, start = table.frequency[ids], table.start[ids]
    limit = frequency << np.uint64(63 - SCALE_BITS)
    state = np.full(lanes, LOW, np.uint64)
    steps = -(-n // lanes)
    words: list[np.ndarray] = [np.empty(0, np.uint32)] * steps
    saved = {}
    for step in range(steps - 1, -1, -1):
        at = slice(step * lanes, min(n, (step + 1) * lanes))
        x, f = state[: at.stop - at.start], frequency[at]
        full = x >= limit[at]
        if full.any():
            words[step] = x[full].astype(np.uint32)
            x[full] >>= np.uint64(32)
        quotient = x // f
        x += quotient * (np.uint64(1 << SCALE_BITS) - f) + start[at]
        if step % CHECKPOINT_STEPS == 0:
            saved[step] = state.copy()
    position = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.uint32)
    head = struct.pack("<4I", n, lanes, CHECKPOINT_STEPS, len(saved))
    points = b"".join(position[step].tobytes() + saved[step].astype("<u8").tobytes() for step in sorted(saved))
    return head + points + b"".join(w.astype("<u4").tobytes() for w in words)


def decode_block(payload: bytes, table: FrequencyTable, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids ``first`` to ``last`` (exclusive) of a block, read from the nearest checkpoint on."""
    n, lanes, every, points = struct.unpack_from("<4I", payload)
    last = n if last is None else min(last, n)
    if first >= last:
        return np.empty(0, np.uint32)
    point = first // (lanes * every)
    at = 16 + point * (4 + 8 * lanes)
    read = int(np.frombuffer(payload, "<u4", 1, at)[0])
    state = np.frombuffer(payload, "<u8", lanes, at + 4).astype(np.uint64)
    stream = np.frombuffer(payload, "<u4", offset=16 + points * (4 + 8 * lanes)).astype(np.uint64)
    begin = point * every * lanes
    out = np.empty(last - begin + lanes, np.uint32)
    mask, filled = np.uint64((1 << SCALE_BITS) - 1), 0
    for step in range(begin, last, lanes):
        x = state[: min(lanes, n - step)]
        slot = x & mask
        ids = table.id_of_slot[slot]
        x >>= np.uint64(SCALE_BITS)
        x *= table.frequency[ids]
        x += slot - table.start[ids]
        low = x < LOW
        k = int(np.count_nonzero(low))
        if k:
            x[low] = (x[low] << np.uint64(32)) | stream[read: read + k]
            read += k
        out[filled: filled + len(x)] = ids
        filled += len(x)
    return out[first - begin: last - begin]
