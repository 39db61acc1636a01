"""Sets of word shingles as sorted 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: A-Z count as a-z; words are parted by the space and the bytes 9 to 13.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
CHUNK_BYTES = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """The finaliser of SplitMix64: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _odd_numbers(n: int, seed: int) -> np.ndarray:
    return mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


BYTE_VALUES = _odd_numbers(256, 1)
BYTE_VALUES[[9, 10, 11, 12, 13, 32]] = 0


def shingle_sets(texts: Sequence[bytes], width: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``width`` words.

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    first, size = 0, 0
    for last, text in enumerate(texts, 1):
        size += len(text) + 1
        if size >= CHUNK_BYTES or last == len(texts):
            yield from _chunk(texts[first:last], width)
            first, size = last, 0


def _chunk(texts: Sequence[bytes], width: int) -> Iterator[np.ndarray]:
    data = np.frombuffer((b" " + b" ".join(texts) + b" ").translate(LOWER), np.uint8)
    values = BYTE_VALUES[data]
    visible = values != 0
    starts = np.flatnonzero(visible[1:] & ~visible[:-1]) + 1
    edges = np.cumsum([1] + [len(t) + 1 for t in texts])  # where each text begins
    bounds = np.searchsorted(starts, edges)
    if len(starts):
        spans = np.diff(starts, append=len(data))
        weights = _odd_numbers(int(spans.max()), 2)
        place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
        words = mixed(np.add.reduceat(values[starts[0]:] * weights[place], starts - starts[0]))
        factors = _odd_numbers(width, 3)
        count = max(0, len(words) - width + 1)
        runs = np.zeros(count, np.uint64)
        for k in range(width):
            runs += words[k: k + count] * factors[k]
        runs = mixed(runs)
    for begin, end in zip(bounds[:-1], bounds[1:]):
        if end - begin >= width:
            yield np.unique(runs[begin: end - width + 1])
        elif end > begin:
            short = words[begin:end] * factors[: end - begin]
            yield mixed(np.array([short.sum(dtype=np.uint64) + np.uint64(end - begin)], np.uint64))
        else:
            yield np.empty(0, np.uint64)
