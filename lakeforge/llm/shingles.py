"""Hashed word shingles of whole texts, computed on the UTF-8 bytes of many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_BYTES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
#: Letters, digits and every byte of a non-ASCII character belong to words; all else separates them.
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        tables = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = tables[0], tables[1]
    return _powers[0][:n], _powers[1][:n]


def word_shingles(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every run of ``width`` words in each text, repeats included, in text order.

    Words are lower-cased runs of letters, digits and non-ASCII characters. A text of one to
    ``width - 1`` words has one shingle that holds them all; a null or wordless text has none.
    """
    texts = pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    first = offsets[0]
    raw = np.frombuffer(data, np.uint8)[first:offsets[-1]] if data is not None else np.empty(0, np.uint8)
    offsets = offsets - first
    if not len(raw):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    inside = _IN_WORD[raw]
    before = np.concatenate(([False], inside[:-1]))
    before[offsets[:-1][offsets[:-1] < len(raw)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate((inside[1:], [False]))
    cut = offsets[1:] - 1
    after[cut[cut >= 0]] = False
    ends = np.flatnonzero(inside & ~after) + 1
    up, down = _power_tables(len(raw))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[raw] * up)))
    words = mix((sums[ends] - sums[starts]) * down[starts])

    limits = np.searchsorted(starts, offsets)
    counts = np.diff(limits)
    row = np.repeat(np.arange(len(counts)), counts)
    end = np.repeat(limits[1:], counts)
    at = np.arange(len(words))
    hashes = np.zeros(len(words), np.uint64)
    padded = np.concatenate((words, np.zeros(width, np.uint64)))
    for j in range(width):
        hashes = hashes * _U(_BASE) + np.where(at + j < end, padded[j:j + len(words)], _U(0))
    whole = (at + width <= end) | (at == np.repeat(limits[:-1], counts))
    return row[whole], mix(hashes[whole])


def shingle_counts(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, hash, count) of the distinct shingles of up to 65,536 texts, sorted by row and hash."""
    row, hashes = word_shingles(texts, width)
    keys = np.sort((row.astype(np.uint64) << _U(48)) | (hashes >> _U(16)))
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])))
    counts = np.diff(np.concatenate((first, [len(keys)])))
    keys = keys[first]
    return (keys >> _U(48)).astype(np.int64), keys & _U(2**48 - 1), counts
