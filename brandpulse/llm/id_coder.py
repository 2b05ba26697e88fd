"""Compressing token ids with an adaptive context-mixing range coder.

Ids are cut into blocks of equal length. Each block starts with fresh models, so
it can be read without the others, and has a checksum. Up to ``LANES`` blocks are
coded side by side: numpy takes the n-th id of every one at once.

An id is predicted by the id that last followed the two ids before it (order 2)
and by what last followed the one before it (order 1); one symbol tells which of
them is right, if any. What both miss is written by order 0, as hexadecimal digits.
The chances of each symbol are mixed from two models, weighted by which of
them did better so far, and both adapt to what came.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

BLOCK_IDS = 1024
#: Blocks coded at once; each needs about 40 KB for its models.
LANES = 1024
SLOTS = 1024
#: All chances of a model add up to this.
WHOLE = 1 << 12
WHOLE_BITS = np.uint64(12)
#: Sixteenths of the way that a row moves when it is used for the first time, the second, and so on.
SPEEDS = np.array([7, 5, 4, 3, 3, 2, 2, 2, 2, 1], np.int16)
#: Rows of the models of digits: by the digits before, and by these after the last id.
DIGIT_ROWS = 509
AFTER_ROWS = 251
WORD = np.uint64(32)
LOW_WORD = np.uint64((1 << 32) - 1)


class Model:
    """For every block, rows of cumulated chances: for each symbol, that of all up to it."""

    def __init__(self, lanes: int, rows: int, symbols: int):
        upto = np.arange(1, symbols + 1)
        self.chances = np.tile((upto * WHOLE // symbols).astype(np.int16), (lanes * rows, 1))
        # Whole rows as single values, which numpy writes faster.
        self.packed = self.chances.view(f"V{2 * symbols}").ravel()
        self.seen = np.zeros(lanes * rows, np.int8)
        # What rows move to after each symbol; every other symbol keeps a small chance.
        after = upto > np.arange(symbols)[:, None]
        self.targets = np.where(after, WHOLE - (symbols - upto), upto).astype(np.int16)

    def adapt(self, at: np.ndarray, chances: np.ndarray, symbol: np.ndarray) -> None:
        """Move rows towards the symbols that came, the less the more often a row was used."""
        seen = self.seen.take(at)
        moved = self.targets.take(symbol, 0)
        moved -= chances
        moved *= SPEEDS.take(seen)[:, None]
        moved >>= 4
        moved += chances
        self.packed[at] = moved.view(self.packed.dtype).ravel()
        self.seen[at] = np.minimum(seen + 1, len(SPEEDS) - 1)


def _chance(upto: np.ndarray, row: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chance of all symbols before each row's ``symbol``, and its own."""
    at = row + symbol
    flat = upto.ravel()
    below = np.where(symbol > 0, flat.take(at - 1, mode="wrap"), 0)
    return below, flat.take(at) - below


class Coder:
    """The range coders and models of blocks that are coded side by side; ``coded`` is given for reading."""

    def __init__(self, lanes: int, digits: int, coded: np.ndarray | None = None):
        self.all = np.arange(lanes)
        self.digits = digits
        self.low = np.zeros(lanes, np.uint64)
        self.range = np.full(lanes, ~np.uint64(0))
        self.written: list[tuple[np.ndarray, np.ndarray]] = []
        self.coded = coded
        if coded is not None:
            self.value = coded[:, 0] << WORD | coded[:, 1]
            self.at = np.full(lanes, 2)
        self.follows = {order: np.zeros(lanes * SLOTS, np.int32) for order in (1, 2)}
        self.sure = {order: np.zeros(lanes * SLOTS, np.int8) for order in (1, 2)}
        self.by_trust, self.by_recent = Model(lanes, 64, 3), Model(lanes, 81, 3)
        self.by_digits, self.by_last = Model(lanes, DIGIT_ROWS, 16), Model(lanes, AFTER_ROWS, 16)
        self.weights = np.full((1 + digits, lanes), 64, np.int16)
        self.recent = np.zeros(lanes, np.int64)

    def _symbol(self, lanes, kind: int, first: tuple[Model, np.ndarray], second: tuple[Model, np.ndarray], symbol):
        """Write a symbol for each of the lanes, or read it if ``symbol`` is None."""
        (a, a_at), (b, b_at) = ((model, row * len(self.all) + lanes) for model, row in (first, second))
        a_chances, b_chances = a.chances.take(a_at, 0), b.chances.take(b_at, 0)
        weight = self.weights[kind].take(lanes)
        mixed = a_chances - b_chances
        mixed *= (weight >> 4)[:, None]
        mixed >>= 3
        mixed += b_chances
        low, part = self.low.take(lanes), self.range.take(lanes) >> WHOLE_BITS
        if symbol is None:
            value = ((self.value.take(lanes) - low) // part).astype(np.int16)
            symbol = (mixed > value[:, None]).argmax(1)
        row = np.arange(0, mixed.size, mixed.shape[1])
        below, own = _chance(mixed, row, symbol)
        low += part * below.astype(np.uint64)
        part *= own.astype(np.uint64)
        short = np.flatnonzero(part <= LOW_WORD)
        if len(short):
            where, start, rest = lanes[short], low[short], part[short]
            # A range that crosses a multiple of 2 ** 32 ends there, so that its upper word is settled.
            rest = np.minimum(rest, LOW_WORD - (start & LOW_WORD) + np.uint64(1))
            if self.coded is None:
                self.written.append((where, start >> WORD))
            else:
                self.value[where] = self.value[where] << WORD | self.coded[where, self.at[where]]
                self.at[where] += 1
            low[short], part[short] = start << WORD, rest << WORD
        self.low[lanes], self.range[lanes] = low, part
        better = _chance(a_chances, row, symbol)[1] > _chance(b_chances, row, symbol)[1]
        self.weights[kind][lanes] = np.minimum(np.maximum(weight + np.where(better, 4, -4), 16), 112)
        a.adapt(a_at, a_chances, symbol)
        b.adapt(b_at, b_chances, symbol)
        return symbol

    def step(self, before: np.ndarray, last: np.ndarray, ids: np.ndarray | None) -> np.ndarray:
        """Code one id of every block, after the ids ``before`` and ``last``."""
        lanes = self.all
        slots = {
            1: (last * 40503 >> 4 & SLOTS - 1) * len(lanes) + lanes,
            2: (last * 40503 + before * 60493 >> 5 & SLOTS - 1) * len(lanes) + lanes,
        }
        guess = {order: self.follows[order][slot] for order, slot in slots.items()}
        sure = {order: self.sure[order][slot] for order, slot in slots.items()}
        # 0: neither is right, 1: order 1 is, 2: order 2 is.
        right = None if ids is None else np.where(guess[2] == ids, 2, guess[1] == ids)
        trust = (self.by_trust, (sure[2] * 8 + sure[1]).astype(np.int64))
        right = self._symbol(lanes, 0, trust, (self.by_recent, self.recent), right)
        self.recent = self.recent % 27 * 3 + right
        result = np.where(right == 2, guess[2], guess[1]).astype(np.int64)
        missed = np.flatnonzero(right == 0)
        if len(missed):
            # The digits so far, after a leading 1.
            known, after = np.ones(len(missed), np.int64), last[missed] * 40503
            for k in range(self.digits):
                digit = None if ids is None else ids[missed] >> 4 * (self.digits - 1 - k) & 15
                by_digits, by_last = (self.by_digits, known % DIGIT_ROWS), (self.by_last, (after + known) % AFTER_ROWS)
                known = known << 4 | self._symbol(missed, 1 + k, by_digits, by_last, digit)
            result[missed] = known - (1 << 4 * self.digits)
        for order, slot in slots.items():
            self.sure[order][slot] = np.where(guess[order] == result, np.minimum(sure[order] + 1, 7), 0)
            self.follows[order][slot] = result
        return result

    def words(self) -> Iterator[np.ndarray]:
        """What was written for each block, as big-endian 32-bit words."""
        # Any number within the range ends a block; this one has a lower word of zeros, which isn't stored.
        self.written.append((self.all, self.low + LOW_WORD >> WORD))
        lanes, words = (np.concatenate(x) for x in zip(*self.written))
        order = np.argsort(lanes, kind="stable")
        yield from np.split(words[order].astype(">u4"), np.cumsum(np.bincount(lanes))[:-1])


def _checksum(ids: np.ndarray) -> bytes:
    return zlib.crc32(ids.astype("<u4").tobytes()).to_bytes(4, "big")


def encode_ids(ids: np.ndarray) -> list[bytes]:
    """Blocks of ``BLOCK_IDS`` ids from 0 to 2 ** 31 - 1, the last one padded with zeros.

    A block holds its checksum, the number of hexadecimal digits of its ids, and the coded ids.
    """
    if len(ids) and not 0 <= ids.min() <= ids.max() < 1 << 31:
        raise ValueError(f"ids from 0 to {(1 << 31) - 1} can be stored, not {ids.min()} to {ids.max()}")
    blocks = []
    for start in range(0, len(ids), LANES * BLOCK_IDS):
        part = ids[start : start + LANES * BLOCK_IDS]
        table = np.zeros((-(-len(part) // BLOCK_IDS), BLOCK_IDS), np.int64)
        table.ravel()[: len(part)] = part
        digits = max(1, -(-int(part.max()).bit_length() // 4))
        coder = Coder(len(table), digits)
        before = last = np.zeros(len(table), np.int64)
        for column in np.ascontiguousarray(table.T):
            before, last = last, coder.step(before, last, column)
        blocks += [_checksum(row) + bytes([digits]) + words.tobytes() for row, words in zip(table, coder.words())]
    return blocks


def _decode(blocks: list[bytes]) -> np.ndarray:
    """A row of ids for each of up to ``LANES`` blocks whose ids have equally many digits."""
    # Reading goes up to two words past a block's end.
    coded = np.zeros((len(blocks), max(map(len, blocks)) // 4 + 4), np.uint64)
    for row, block in zip(coded, blocks):
        words = np.frombuffer(block, ">u4", offset=5)
        row[: len(words)] = words
    coder = Coder(len(blocks), blocks[0][4], coded)
    table = np.zeros((BLOCK_IDS, len(blocks)), np.int64)
    before = last = np.zeros(len(blocks), np.int64)
    for i in range(BLOCK_IDS):
        before, last = last, coder.step(before, last, None)
        table[i] = last
    return table.T


def decode_ids(blocks: list[bytes], count: int) -> np.ndarray:
    """The first ``count`` ids of the blocks; raises ``ValueError`` if one is damaged."""
    result = np.zeros((len(blocks), BLOCK_IDS), np.int64)
    digits = np.array([b[4] for b in blocks], np.int64)
    for kind in np.unique(digits):
        places = np.flatnonzero(digits == kind)
        for start in range(0, len(places), LANES):
            part = places[start : start + LANES]
            try:
                result[part] = _decode([blocks[k] for k in part])
            except (IndexError, ValueError) as error:
                raise ValueError(f"one of the blocks {part[0]} to {part[-1]} is damaged") from error
    for k, block in enumerate(blocks):
        if _checksum(result[k]) != block[:4]:
            raise ValueError(f"block {k} is damaged")
    return result.ravel()[:count]
