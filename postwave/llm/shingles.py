"""Words and shingles of whole text columns as arrays of hashes, computed on the column's bytes at once."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 4
MOST_SHINGLE_WORDS = 16
# Text that is hashed in one go; a longer text is taken alone.
SLICE_BYTES = 4_000_000

_RANDOM = np.random.default_rng(20240229)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]  # A-Z count as a-z
_SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_BYTE_CODES[_SPACES] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACES = _RANDOM.integers(1, 2**63, MOST_SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """``texts`` in runs of about SLICE_BYTES, each with the index of its first row."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype("int64"))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, "right")))
        yield start, texts.slice(start, end - start)
        start = end


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of ``texts`` and the index where each text's words begin (one more than texts)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], "int64")[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, "uint64"), np.zeros(len(texts) + 1, "int64")
    bytes_ = np.frombuffer(data, "uint8")[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~_SPACES[bytes_]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < len(bytes_)]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, "uint64"), np.zeros(len(texts) + 1, "int64")
    # Bytes before the first word are spaces, whose code is 0 at any place.
    place = np.maximum(np.arange(len(bytes_)) - starts[np.maximum(np.cumsum(begins) - 1, 0)], 0)
    powers = np.cumprod(np.full(int(place.max()) + 1, _BASE, "uint64"))
    hashes = mixed(np.add.reduceat(_BYTE_CODES[bytes_] * powers[place], starts))
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For every text, the sorted distinct hashes of its shingles of ``size`` words.

    A text with fewer words has one for all of them; one without words, or null, has none.
    """
    for _, part in slices(texts):
        words, bounds = word_hashes(part)
        runs = np.zeros(max(0, len(words) - size + 1), "uint64")
        for k, place in enumerate(_PLACES[:size]):
            runs += words[k:k + len(runs)] * place
        runs = mixed(runs)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if end - start >= size:
                yield np.unique(runs[start:end - size + 1])
            elif end > start:
                yield mixed(np.sum(words[start:end] * _PLACES[:end - start], keepdims=True) + _BASE * np.array([end - start], "uint64"))
            else:
                yield runs[:0]


def set_key(hashes: np.ndarray) -> int:
    """A 64-bit key that equal sets share; never 0."""
    return int.from_bytes(blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True) or 1
