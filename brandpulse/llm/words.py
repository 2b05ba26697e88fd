"""Hashing words and word shingles of Arrow string batches with numpy.

Works on the bytes of many texts at once, so that tasks don't loop over words
in Python. Hashes have 64 bits and depend only on the words' bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
TOKEN_BITS = 47
BASE = np.uint64(0x9E3779B97F4A7C15)
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_BYTE = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = _BYTE.copy()
_LOWER[65:91] = _LOWER[97:123]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _base_powers(n: int) -> list[np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for i, base in enumerate((int(BASE), pow(int(BASE), -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 4096) -> Iterator[tuple[int, int]]:
    """Ranges of up to ``max_rows`` rows whose texts have about ``max_bytes`` together, one row at least."""
    offsets = text_bytes(texts)[1]
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(max(end, start + 1), start + max_rows, len(texts))
        yield start, end
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts and the offsets of each text in them; null has no bytes."""
    wide = pa.types.is_large_string(texts.type)
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start, end = (offsets[0], offsets[-1]) if len(offsets) else (0, 0)
    return data[start:end], offsets.astype(np.int64) - start


def hash_words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words between ASCII white space, and where each text's words start.

    The second array has one entry more than there are texts. ``lower`` takes A-Z as a-z.
    """
    data, offsets = text_bytes(texts)
    starts, ends = word_bounds(data, offsets)
    return hash_spans(data, starts, ends, lower), np.searchsorted(starts, offsets)


def word_bounds(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each word; ``between`` tells for each byte value if it parts words."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    space = between[data]
    first = ~space
    first[1:] &= space[:-1]
    inner = offsets[(offsets > 0) & (offsets < n)]
    first[inner] = ~space[inner]
    starts = np.flatnonzero(first)
    last = ~space
    last[:-1] &= space[1:]
    last[inner - 1] = ~space[inner - 1]
    return starts, np.flatnonzero(last) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A hash of the bytes from each start to its end."""
    n = len(data)
    powers, inverse = _base_powers(n + 1)
    sums = np.empty(n + 1, np.uint64)
    sums[0] = 0
    np.cumsum((_LOWER if lower else _BYTE)[data] * powers[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def runs(words: np.ndarray, starts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a text, and the index of each run's first word."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.full(count, n, np.uint64)
    for i in range(n):
        total = total * BASE + words[i : i + count]
    whole = np.ones(count, bool)
    for b in starts[1:-1]:
        whole[max(0, b - n + 1) : b] = False
    at = np.flatnonzero(whole)
    return mix(total[at]), at


def shingle_sets(texts: pa.Array, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``n`` words, and where each text's start.

    Hashes have ``TOKEN_BITS`` bits, and there may be up to 2**16 texts. A text with fewer
    words has one shingle of all its words, one without words has none.
    """
    words, starts = hash_words(texts)
    counts = np.diff(starts)
    hashes, at = runs(words, starts, n)
    owner = np.searchsorted(starts, at, "right") - 1
    found, owners = [hashes], [owner]
    for short in range(1, n):
        docs = np.flatnonzero(counts == short)
        if len(docs):
            total = np.full(len(docs), short, np.uint64)
            for i in range(short):
                total = total * BASE + words[starts[docs] + i]
            found.append(mix(total))
            owners.append(docs)
    owner = np.concatenate(owners).astype(np.uint64)
    placed = np.sort(owner << np.uint64(TOKEN_BITS) | np.concatenate(found) >> np.uint64(64 - TOKEN_BITS))
    new = np.ones(len(placed), bool)
    new[1:] = placed[1:] != placed[:-1]
    placed = placed[new]
    bounds = np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(TOKEN_BITS)
    return placed & np.uint64((1 << TOKEN_BITS) - 1), np.searchsorted(placed, bounds)


def text_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of the values of each text; 0 for a text without values."""
    sums = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
    return sums[starts[1:]] - sums[starts[:-1]]
