"""Words and word shingles of whole texts as 64-bit hashes, from Arrow columns.

A word is a run of characters other than ASCII white space.  Texts are read in
blocks straight from the Arrow buffers, and all words of a block are hashed at
once: a running polynomial hash of the bytes gives every word's hash as a
difference of two sums.  Two different words or shingles share a hash with a
probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_WORD_MIX = np.uint64(0xD1342543DE82EF95)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    found = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        found.append(np.multiply.accumulate(steps))
    return found[0], found[1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of about a quarter of a megabyte of texts at a time, and where each text begins and ends.

    A longer text is a block of its own; a null text is an empty one.
    """
    texts = texts.cast(pa.large_string())
    _, places, data = texts.buffers()
    ends = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else [0]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + _BLOCK_BYTES, "right")) - 1)
        yield data[ends[row] : ends[last]], ends[row : last + 1] - ends[row]
        row = last


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, A-Z in lower case, and the first word of each text.

    The second array has one entry more than there are texts.
    """
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    folded = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    word = ~((data == 32) | ((data >= 9) & (data <= 13)))
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    begins = word & first[:-1]
    begins[1:] |= word[1:] & ~word[:-1]
    stops = word & first[1:]
    stops[:-1] |= word[:-1] & ~word[1:]
    stops[-1] = word[-1]
    begins, stops = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    powers, inverses = _powers(max(_BLOCK_BYTES, 1 << int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((folded.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    hashes = mixed((sums[stops] - sums[begins]) * inverses[begins])
    return hashes, np.searchsorted(begins, bounds)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; a shorter text is one run, an empty one has none."""
    if not len(hashes):
        return hashes
    size = min(width, len(hashes))
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        total = total * _WORD_MIX + hashes[k : len(hashes) - size + 1 + k]
    return mixed(total)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, sorted."""
    for data, bounds in text_blocks(texts):
        hashes, firsts = word_hashes(data, bounds)
        for k in range(len(bounds) - 1):
            yield np.unique(shingles(hashes[firsts[k] : firsts[k + 1]], width))


def set_id(shingle_set: np.ndarray) -> int:
    """A 64-bit id of a set of shingles; two different sets of a billion share one with odds of 3 %."""
    return int((mixed(shingle_set + np.uint64(len(shingle_set))).sum(dtype=np.uint64)).astype(np.int64))
