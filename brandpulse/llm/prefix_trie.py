"""The trie of shared conversation beginnings: who shares them, and what a prefix cache saves.

A node is a distinct sequence of first turns, known by a 128-bit digest. Sums over
subtrees are made in shards of whole conversations: a shard numbers the digests of its
prefixes by a minimal perfect hash, puts the nodes' values into flat arrays by these
numbers and adds them to the parents from the deepest turns up. A node found in several
shards gets the sum of its parts, so that a beginning that most conversations share loads no single shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.llm.words import mix
from brandpulse.sources.sinks import materialize

#: Prefixes in a shard, on average.
SHARD_PREFIXES = 500_000
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_PREFIXES = "conv_id long, depth long, a long, b long, up_a long, up_b long, words long, last boolean"


class SlotTable:
    """A minimal perfect hash: gives each of the distinct keys a slot from 0 to their number less 1.

    Keys are rows of two 64-bit numbers. Level by level, keys that have a cell of a bit field for themselves
    stay there, the others go on to the next field; a slot is the number of taken cells before the key's.
    """

    def __init__(self, keys: np.ndarray):
        self.fields, self.before, placed = [], [0], []
        rest = keys
        while len(rest):
            size = 2 * len(rest)
            cell = self._cells(rest, len(self.fields), size)
            alone = np.bincount(cell, minlength=size) == 1
            self.fields.append(np.cumsum(alone) * alone)
            self.before.append(self.before[-1] + int(alone.sum()))
            placed.append(rest[alone[cell]])
            rest = rest[~alone[cell]]
        self.keys = np.zeros_like(keys)
        for level, found in enumerate(placed):
            self.keys[self._level_slots(found, level)[0]] = found

    @staticmethod
    def _cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = mix(np.array([level + 1], np.uint64) * _GOLDEN)
        return (mix(keys[:, 0] ^ mix(keys[:, 1] + seed)) % np.uint64(size)).astype(np.int64)

    def _level_slots(self, keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        rank = self.fields[level][self._cells(keys, level, len(self.fields[level]))]
        return self.before[level] + rank - 1, rank > 0

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of every key, checked against the key stored there; unknown keys raise an error."""
        found = np.full(len(keys), -1, np.int64)
        for level in range(len(self.fields)):
            open_ = np.flatnonzero(found < 0)
            slot, taken = self._level_slots(keys[open_], level)
            found[open_[taken]] = slot[taken]
        if (found < 0).any() or (self.keys[found] != keys).any():
            raise KeyError("a prefix is not in the table")
        return found


def _digest_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of all prefixes, from turns that come ordered by conversation and turn.

    A prefix's digest is the sum of its turns' hashes, each scrambled with its place. A conversation may
    go on in the next batch, so the sums and the place it reached are carried over, and the last row waits for its successor.
    """
    conv, depth, sums, waiting = None, 0, np.zeros(2, np.uint64), None
    for batch in batches:
        if not len(batch):
            continue
        ids = batch["conv_id"].to_numpy()
        first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        length = np.diff(np.append(first, len(ids)))
        carried = ids[0] == conv
        # The place of each row: 0 is the root, which comes as a row of its own.
        place = np.arange(len(ids)) - np.repeat(first, length)
        if carried:
            place[: length[0]] += depth + 1
        digests = []
        for lane, name in enumerate(("turn_a", "turn_b")):
            value = batch[name].to_numpy().view(np.uint64)
            value = mix(value + mix(place.astype(np.uint64) * _GOLDEN + np.uint64(lane)))
            value[place == 0] = lane + 1
            total = np.cumsum(value)
            start = np.repeat(total[first] - value[first], length)
            if carried:
                start[: length[0]] -= sums[lane]
            digests.append((total - start, total - start - value))
        at_root = place == 0
        columns = [ids, place, *[np.where(at_root & (k == 1), 0, d[k]).view(np.int64) for k in (0, 1) for d in digests]]
        rows = [*columns, batch["words"].to_numpy(), np.append(ids[1:] != ids[:-1], False)]
        if waiting is not None:
            waiting[-1][0] = not carried
            yield _prefix_rows(waiting)
        yield _prefix_rows([c[:-1] for c in rows])
        waiting = [c[-1:].copy() for c in rows]
        conv, depth, sums = ids[-1], int(place[-1]), np.array([d[0][-1] for d in digests], np.uint64)
    if waiting is not None:
        waiting[-1][0] = True
        yield _prefix_rows(waiting)


def _prefix_rows(columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in _PREFIXES.split(", ")])


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation and prefix, the empty one included: digest, the digest before its last turn, words of that turn."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.lit(1).alias("part"),
        F.col("turn").cast("long").alias("turn"),
        F.xxhash64(role, text).alias("turn_a"),
        F.xxhash64(F.lit(7), text, role).alias("turn_b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    ids = (turns if conversations is None else conversations).filter("conv_id is not null")
    roots = ids.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    zero = F.lit(0).cast("long")
    roots = roots.select("conv_id", F.lit(0), zero.alias("turn"), zero.alias("turn_a"), zero.alias("turn_b"), zero.alias("words"))
    ordered = rows.union(roots).repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "turn_a", "turn_b")
    return ordered.drop("part", "turn").mapInArrow(_digest_prefixes, _PREFIXES)


def _add_up_subtrees(rows: pa.Table) -> pa.Table:
    """Sums of ``leaves`` and ``saved`` over the subtrees of a shard's prefixes."""
    key, parent = (np.stack([rows[c].to_numpy().view(np.uint64) for c in names], axis=1) for names in (("a", "b"), ("up_a", "up_b")))
    depth = rows["depth"].to_numpy()
    order = np.lexsort((key[:, 1], key[:, 0]))
    new = np.ones(len(order), bool)
    new[1:] = (key[order[1:]] != key[order[:-1]]).any(axis=1)
    distinct = order[new]
    table = SlotTable(key[distinct])
    slot, count = table.slots(key), len(distinct)
    own = slot[distinct]
    up, depths = np.zeros(count, np.int64), np.zeros(count, np.int64)
    depths[own] = depth[distinct]
    inner = distinct[depth[distinct] > 0]
    up[slot[inner]] = table.slots(parent[inner])
    sums = {name: np.zeros(count, np.int64) for name in ("leaves", "saved")}
    for name, total in sums.items():
        np.add.at(total, slot, rows[name].to_numpy())
    by_depth = np.argsort(-depths, kind="stable")
    for level in np.split(by_depth, np.flatnonzero(np.diff(depths[by_depth])) + 1):
        if depths[level[0]]:
            for total in sums.values():
                np.add.at(total, up[level], total[level])
    a, b = np.ascontiguousarray(table.keys.T).view(np.int64)
    return pa.table({"a": a, "b": b, "n_leaves": sums["leaves"], "saved_tokens": sums["saved"]})


def _hash_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node, from rows ordered by node and id; holds one batch at a time."""
    node, state = None, None

    def row(key: tuple[int, int], digest: str) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"a": [key[0]], "b": [key[1]], "ends_sha256": [digest]})

    for batch in batches:
        a, b = batch["a"].to_numpy(), batch["b"].to_numpy()
        names = batch["conv_id"].cast(pa.string()).to_pylist()
        starts = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))) if len(a) else []
        done = []
        for start, end in zip(starts, [*starts[1:], len(a)]):
            key = (int(a[start]), int(b[start]))
            if key == node:
                state.update(b",")
            else:
                if node is not None:
                    done.append((*node, state.hexdigest()))
                node, state = key, hashlib.sha256()
            state.update(",".join(names[start:end]).encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["a", "b", "ends_sha256"])
    if node is not None:
        yield row(node, state.hexdigest())


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of all conversations, one row each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns follow ``turn``, null
    first, ties in a fixed order; null roles and texts are empty, and rows without ``conv_id`` are left out. Repeated rows are
    turns of their own. ``conversations`` may name conversations (``conv_id``) that have no turns. No conversation, no rows.

    A node gives its smallest member as ``conv_id``, its ``depth`` in turns, its parent's ``conv_id``, its numbers of members,
    children and childless nodes below (itself included), ``saved_tokens`` (for each node of its subtree, the words of the last turn times the
    members beyond the first) and ``ends_sha256`` over the ids of the conversations that end there.
    One conversation's turns are handled by one task at a time.
    """
    prefixes = materialize(conversation_prefixes(turns, conversations), "prefixes")
    nodes = prefixes.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        *[F.first(c).alias(c) for c in ("depth", "up_a", "up_b", "words")],
    )
    nodes = materialize(nodes, "trie-nodes")
    children = nodes.filter("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b"))
    parents = children.agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(parents, ["a", "b"], "left").fillna(0, ["n_children"])
    # Each node's values stand at the prefix of its smallest member, whose other prefixes are the node's ancestors.
    values = nodes.select(
        "a", "b", "conv_id", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved")
    )
    placed = prefixes.drop("words", "last").join(values, ["a", "b", "conv_id"], "left").fillna(0, ["leaves", "saved"])
    shards = max(1, -(-prefixes.count() // SHARD_PREFIXES))
    sums = (
        placed.groupBy(F.pmod(F.xxhash64("conv_id"), F.lit(shards)).alias("shard"))
        .applyInArrow(_add_up_subtrees, "a long, b long, n_leaves long, saved_tokens long")
        .groupBy("a", "b")
        .agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    )
    ends = prefixes.filter("last").select("a", "b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    ends = ends.mapInArrow(_hash_members, "a long, b long, ends_sha256 string")
    above = nodes.filter("n_children > 0").select(
        F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id")
    )
    return (
        nodes.join(sums, ["a", "b"])
        .join(ends, ["a", "b"], "left")
        .join(above, ["up_a", "up_b"], "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
