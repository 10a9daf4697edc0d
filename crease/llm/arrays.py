"""Texts of Arrow batches as byte arrays, and their words as 64-bit hashes.

Words are the longest runs of bytes other than space and 0x09-0x0D, with A-Z lower-cased.
Everything works on whole texts; ``slices`` only bounds how many of them are in memory at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

WHITESPACE = np.zeros(256, bool)
WHITESPACE[[32, *range(9, 14)]] = True

NOT_ALPHANUMERIC = WHITESPACE.copy()
NOT_ALPHANUMERIC[[b for b in range(128) if not chr(b).isalnum()]] = True

_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def powers(count: int, base: int = _BASE) -> np.ndarray:
    """base**0 .. base**(count - 1), modulo 2**64."""
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def encoded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the n + 1 offsets of their borders; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    borders = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[borders[0]:borders[-1]], borders - borders[0]


def slices(borders: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes each, one text at least."""
    first, rows = 0, len(borders) - 1
    while first < rows:
        last = int(np.searchsorted(borders, borders[first] + size, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def word_hashes(data: np.ndarray, borders: np.ndarray,
                breaks: np.ndarray = WHITESPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word, and how many words precede each border."""
    if not len(data):
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(borders), np.int64)
    data = LOWER[data]
    inside = np.concatenate([[False], ~breaks[data], [False]])
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    split = borders[1:-1]
    split = split[(split > 0) & (split < len(data))]
    split = split[inside[split] & inside[split + 1]]
    begins[split] = True
    ends[split] = True
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends)
    if not len(starts):
        return np.empty(0, np.uint64), starts, stops, np.zeros(len(borders), np.int64)
    until_next = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, until_next)
    values = _BYTE_VALUES[data[starts[0]:]]
    values[breaks[data[starts[0]:]]] = 0
    values *= powers(int(until_next.max()))[place]
    hashes = mix(np.add.reduceat(values, starts - starts[0]))
    return hashes, starts, stops, np.searchsorted(starts, borders)


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text's ``size``-word shingles, sorted, and the borders between texts.

    ``counts`` holds the number of words before each text border. A text of fewer words has its
    whole word sequence as one shingle, a text without words none.
    """
    per_text = np.diff(counts)
    texts = len(per_text)
    short = np.minimum(per_text, size)
    made = np.where(per_text > 0, per_text - short + 1, 0)
    owner = np.repeat(np.arange(texts), made)
    first = np.arange(made.sum()) - np.repeat(np.cumsum(made) - made, made) + counts[:-1][owner]
    out = np.zeros(len(first), np.uint64)
    padded = np.append(words, np.uint64(0))
    for k in range(size):
        inside = k < short[owner]
        out = np.where(inside, out * np.uint64(_BASE) + padded[np.minimum(first + k, len(words))], out)
    out = mix(out + short[owner].astype(np.uint64))
    order = np.lexsort((out, owner))
    out, owner = out[order], owner[order]
    new = np.ones(len(out), bool)
    new[1:] = (out[1:] != out[:-1]) | (owner[1:] != owner[:-1])
    return out[new], np.searchsorted(owner[new], np.arange(texts + 1))
