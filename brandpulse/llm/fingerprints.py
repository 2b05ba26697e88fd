"""Fingerprinting texts so that the likeness of two fingerprints follows their edit distance.

Order MinHash: every run of words gets the number of its occurrence, so that
repeated runs differ. Each of ``HASHES`` hash functions selects the two
smallest of a text's runs, and hashes the pair in the order in which the two
stand in the text. Unlike plain MinHash, moved passages so change the fingerprint.
In scripts without spaces, each character counts as a word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brandpulse.llm.decontamination import spaced_bounds
from brandpulse.llm.words import BASE, SPACES, hash_spans, mix, runs, slices, text_bytes

RUN_WORDS = 2
HASHES = 64
#: Hex digits of each hash in a fingerprint.
DIGITS = 4
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, HASHES, dtype=np.uint64) | np.uint64(1)
_POSITION = np.uint64((1 << 24) - 1)


def _numbered(tokens: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Tokens that also depend on how often they stood before in their text."""
    key = mix(tokens + owner.astype(np.uint64) * BASE)
    order = np.argsort(key, kind="stable")
    ranked = key[order]
    first = np.ones(len(key), bool)
    first[1:] = ranked[1:] != ranked[:-1]
    at = np.arange(len(key))
    times = np.empty(len(key), np.uint64)
    times[order] = at - np.maximum.accumulate(np.where(first, at, 0))
    return np.where(times > 0, mix(tokens + times), tokens)


def order_minhash(texts: pa.Array) -> np.ndarray:
    """A row of ``HASHES`` 16-bit numbers for each text; all are 0 for a text without words."""
    data, offsets = text_bytes(texts)
    firsts, ends = spaced_bounds(data, offsets, SPACES)
    words, starts = hash_spans(data, firsts, ends, lower=False), np.searchsorted(firsts, offsets)
    tokens, at = runs(words, starts, RUN_WORDS)
    # Texts of one word have that word as their only run.
    single = starts[:-1][np.diff(starts) == 1]
    tokens, at = np.concatenate([tokens, words[single]]), np.concatenate([at, single])
    order = np.argsort(at, kind="stable")
    tokens, at = tokens[order], at[order]
    result = np.zeros((len(texts), HASHES), ">u2")
    bounds = np.searchsorted(at, starts)
    filled = np.flatnonzero(np.diff(bounds))
    if not len(filled):
        return result
    begins = bounds[filled]
    tokens = _numbered(tokens, np.searchsorted(starts, at, "right"))
    places = np.arange(len(tokens), dtype=np.uint64)
    for i, factor in enumerate(_FACTORS):
        value = (tokens * factor) & ~_POSITION | places
        low = (np.minimum.reduceat(value, begins) & _POSITION).astype(np.int64)
        value[low] = ~np.uint64(0)
        second = np.minimum.reduceat(value, begins)
        second = np.where(second == ~np.uint64(0), low, (second & _POSITION).astype(np.int64))
        pair = tokens[np.minimum(low, second)] * BASE + tokens[np.maximum(low, second)]
        result[filled, i] = (mix(pair) >> np.uint64(48)) | np.uint64(1)
    return result


@F.arrow_udf(T.StringType())
def text_fingerprint(texts: pa.Array) -> pa.Array:
    """A text's fingerprint as ``HASHES`` groups of ``DIGITS`` hex digits.

    Equal texts have equal fingerprints. Null, empty and blank texts have zeros only.
    """
    found = []
    for start, end in slices(texts):
        found += [row.tobytes().hex() for row in order_minhash(texts.slice(start, end - start))]
    return pa.array(found, pa.string())


def fingerprint_likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes of two fingerprints, 0 to 1."""
    same = [
        (F.substring(a, i * DIGITS + 1, DIGITS) == F.substring(b, i * DIGITS + 1, DIGITS)).cast("int")
        for i in range(HASHES)
    ]
    return sum(same) / F.lit(float(HASHES))
