"""The conversation trie against plain Python over small invented conversations."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from brandpulse.llm import prefix_trie


def _expected(rows, silent=()):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in turns.items()} | {c: () for c in silent}
    members = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for path, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs) - 1) * words
    found = []
    for path, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(path))
        parent = min(members[path[:-1]]) if path else -1
        sums = (len(convs), children[path], leaves[path], saved[path])
        found.append((min(convs), len(path), parent, *sums, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found)


def _found(trie):
    return sorted(tuple(-1 if v is None else v for v in r) for r in trie.collect())


@pytest.fixture
def small_batches(spark, monkeypatch):
    """Conversations that go on over several batches, and several shards."""
    monkeypatch.setattr(prefix_trie, "SHARD_PREFIXES", 50)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_nodes_match_plain_python(spark, small_batches):
    """Shared beginnings, equal conversations, null turns, roles and texts, a long conversation, and some without turns."""
    pick = random.Random(6)
    # Chat turns made up for this test.
    said = ["hello there", "", "what is  new", "fine\tthanks", None, "über uns"]
    rows = [(c, t, ["user", "bot", None][t % 3], pick.choice(said[:2] if t < 2 else said)) for c in range(60) for t in range(c % 7)]
    rows += [(c, t, "user", "same words again") for c in range(100, 130) for t in range(4)]
    rows += [(200, None, "user", "first"), (200, -5, "user", "second"), (201, 1, "user", "first"), (201, 2, "user", "second")]
    rows += [(300, t, "user", f"line {t % 5}") for t in range(200)]
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as depth", "2 as a")
    silent = [0, 500, 501]
    convs = table.select("conv_id").union(spark.createDataFrame([(c,) for c in [*silent, None]], "conv_id long"))
    assert _found(prefix_trie.prefix_trie(table, convs)) == _expected(rows, silent)


def test_no_conversation_gives_no_node(spark):
    rows = spark.createDataFrame([(None, 1, "user", "lost")], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(rows).isEmpty()
    assert prefix_trie.prefix_trie(rows.limit(0)).isEmpty()


def test_slots_are_minimal_and_checked():
    keys = np.random.default_rng(3).integers(0, 1 << 63, (5000, 2), dtype=np.uint64)
    table = prefix_trie.SlotTable(keys)
    assert sorted(table.slots(keys)) == list(range(5000))
    with pytest.raises(KeyError):
        table.slots(keys[:1] + np.uint64(1))
