"""Fingerprints whose likeness follows the edits between two texts; all texts are invented."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from brandpulse.llm.fingerprints import order_minhash


def _likeness(a: str, b: str) -> float:
    first, second = order_minhash(pa.array([a, b]))
    return float(np.mean(first == second))


@pytest.mark.parametrize("space", [" ", ""])
def test_likeness_follows_edits(space):
    """Also in scripts without spaces, where characters count as words."""
    pick = random.Random(5)
    letters = [chr(0x4E00 + i) for i in range(2000)]
    text, other = (pick.choices(letters, k=400) for _ in range(2))
    slightly = text[:190] + other[:20] + text[210:]
    half = text[:200] + other[:200]
    text, other, slightly, half = map(space.join, (text, other, slightly, half))
    assert _likeness(text, text) == 1
    assert _likeness(text, slightly) > _likeness(text, half) > _likeness(text, other)
    assert _likeness(text, slightly) > 0.7 and _likeness(text, other) < 0.1


def test_moved_passages_change_the_fingerprint():
    words = [f"w{i}" for i in range(200)]
    moved = words[100:] + words[:100]
    assert 0.2 < _likeness(" ".join(words), " ".join(moved)) < 0.8


def test_neighbours_and_odd_texts():
    """A text's fingerprint is the same alone and beside others; texts without words have zeros."""
    texts = ["one", None, "", " \n", "a b a b a b", "日本", "one two", "one"]
    found = order_minhash(pa.array(texts))
    for text, row in zip(texts, found):
        assert (order_minhash(pa.array([text], pa.string()))[0] == row).all()
    assert not found[1:4].any() and found[[0, 4, 5, 6]].all()
    assert not len(order_minhash(pa.array([], pa.string())))
