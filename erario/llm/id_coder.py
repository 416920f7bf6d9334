"""Compresses token ids with an adaptive, context-mixing range coder.

Ids are coded in blocks. Three predictions are mixed for each id: the id that
last followed the two ids before it (order 2), the id that last followed the
one before it (order 1), and the frequencies of the whole segment (order 0).
Their weights follow from how often each was right so far in the block. A right
guess is coded in the guess's own part of the range, so a reader finds the part
before it looks up any frequency. Every block starts anew and has its own
checksum, so it can be read without others; this also lets many blocks be coded
in step, one array operation for all.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 1024
_ONE = 1 << 16  # sum of the weights, and of the order-0 frequencies
_SLOTS_1, _SLOTS_2 = 1 << 9, 1 << 10
_NARROW, _32 = np.uint64(1 << 32), np.uint64(32)
_END_WORDS = 2


def frequencies(ids: np.ndarray) -> np.ndarray:
    """Order-0 frequencies of ids below 2**16: at least 1 where an id occurs, and 2**16 in all."""
    counts = np.bincount(ids, minlength=_ONE)
    if len(counts) > _ONE:
        raise ValueError("ids must be below 65536")
    present = counts > 0
    table = present + counts * (_ONE - int(present.sum())) // max(1, len(ids))
    table[np.argmax(counts)] += _ONE - table.sum()
    return table.astype(np.uint32)


class _Order:
    """Per block: which id followed a context last, and how far to trust it."""

    def __init__(self, lanes: int, slots: int):
        self._base = np.arange(lanes) * slots
        self._mask = np.uint32(slots - 1)
        self._seen = np.zeros(lanes * slots, np.uint32)  # an id, and above it how often in a row it was right
        self._trust = np.tile(np.array([0.02, 0.3, 0.6, 0.85]) * _ONE, lanes).astype(np.int32)
        self._lane = np.arange(0, 4 * lanes, 4)

    def look(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The predicted ids and the weight of such predictions, from how many were right."""
        n = len(context)
        self._at = self._base[:n] + (context & self._mask)
        seen = self._seen.take(self._at)
        self._guess, self._streak = seen & 0xFFFF, seen >> 16
        self._kind = self._lane[:n] + self._streak
        self._share = self._trust.take(self._kind)
        return self._guess, (self._share * 15 >> 4).view(np.uint32)

    def right(self, ids: np.ndarray) -> np.ndarray:
        """Where the ids that do follow were predicted."""
        self._right = self._guess == ids
        return self._right

    def learn(self, ids: np.ndarray) -> None:
        """Take in the ids last given to ``right``."""
        self._trust[self._kind] = self._share + ((self._right * np.int32(_ONE - 512) + 256 - self._share) >> 4)
        self._seen[self._at] = ids + (self._right * np.minimum(self._streak + 1, 3) << 16)


class _Mixer:
    """The mixed prediction of the next id in each block, as parts of a range of 2**32."""

    def __init__(self, lanes: int, table: np.ndarray):
        self._first, self._second = _Order(lanes, _SLOTS_1), _Order(lanes, _SLOTS_2)
        self._last, self._older = np.zeros(lanes, np.uint32), np.zeros(lanes, np.uint32)
        self._table, self._below = table, np.cumsum(table, dtype=np.uint32) - table
        self._by_share = np.repeat(np.arange(_ONE, dtype=np.uint32), table)

    def predict(self, lanes: int) -> None:
        """Set the guesses and their parts for the first ``lanes`` blocks: order 2, order 1, then all ids."""
        context = self._last[:lanes] * np.uint32(40503)
        self._guess_1, weight_1 = self._first.look(context >> 4)
        self._guess_2, weight_2 = self._second.look((context + self._older[:lanes] * np.uint32(60493)) >> 4)
        weight_1 = (_ONE - weight_2) * weight_1 >> 16
        self._rest = _ONE - weight_1 - weight_2
        self._guessed = (weight_1 + weight_2) << 16
        # Equal guesses share one part.
        self._part_2 = np.where(self._guess_1 == self._guess_2, self._guessed, weight_2 << 16)

    def span(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids' parts start, and how large they are."""
        is_1, is_2 = self._first.right(ids), self._second.right(ids)
        start = np.where(is_1, self._part_2, self._guessed + self._rest * self._below.take(ids, mode="clip"))
        size = np.where(is_1, self._guessed - self._part_2, self._rest * self._table.take(ids, mode="clip"))
        return start * ~is_2, np.where(is_2, self._part_2, size)

    def find(self, value: np.ndarray) -> np.ndarray:
        """The ids whose parts hold the values."""
        ids = self._by_share.take((value - self._guessed) // self._rest, mode="clip")
        np.copyto(ids, self._guess_1, where=value < self._guessed)
        np.copyto(ids, self._guess_2, where=value < self._part_2)
        return ids

    def learn(self, ids: np.ndarray) -> None:
        """Take in the ids last given to ``span``."""
        self._first.learn(ids)
        self._second.learn(ids)
        self._older[:len(ids)] = self._last[:len(ids)]
        self._last[:len(ids)] = ids


def encode_blocks(ids: np.ndarray, table: np.ndarray) -> list[bytes]:
    """``ids`` in coded blocks, each after the CRC-32 of its ids."""
    lanes = -(-len(ids) // BLOCK_IDS)
    grid = np.zeros(lanes * BLOCK_IDS, np.uint32)
    grid[:len(ids)] = ids
    steps = np.ascontiguousarray(grid.reshape(lanes, BLOCK_IDS).T)
    mixer = _Mixer(lanes, table)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    # An id narrows the range by less than 32 bits, so it settles one word at most.
    out, used = np.zeros((lanes, BLOCK_IDS + _END_WORDS), np.uint32), np.zeros(lanes, np.int64)

    def shift(which: np.ndarray) -> None:
        out[which, used[which]] = low[which] >> _32
        used[which] += 1
        low[which] <<= _32
    tail = len(ids) - (lanes - 1) * BLOCK_IDS
    for step in range(BLOCK_IDS if lanes > 1 else tail):
        n = lanes if step < tail else lanes - 1
        mixer.predict(n)
        start, size = mixer.span(steps[step, :n])
        unit = width[:n] >> _32
        moved = unit * start
        low[:n] += moved
        carry = np.flatnonzero(low[:n] < moved)
        place = used[carry] - 1
        while len(carry):  # into the words before, as far as they are full
            out[carry, place] += 1
            full = out[carry, place] == 0
            carry, place = carry[full], place[full] - 1
        width[:n] = unit * size
        narrow = np.flatnonzero(width[:n] < _NARROW)
        shift(narrow)
        width[narrow] <<= _32
        mixer.learn(steps[step, :n])
    for _ in range(_END_WORDS):
        shift(np.arange(lanes))
    plain = ids.astype("<u4")
    return [zlib.crc32(plain[i * BLOCK_IDS:(i + 1) * BLOCK_IDS]).to_bytes(4, "little")
            + out[i, :used[i]].astype("<u4").tobytes() for i in range(lanes)]


def decode_blocks(blocks: list[bytes], count: int, table: np.ndarray) -> np.ndarray:
    """The ``count`` ids of consecutive blocks; a block that fails its checksum is an error."""
    lanes = len(blocks)
    mixer = _Mixer(lanes, table)
    sizes = np.array([len(block) // 4 - 1 for block in blocks])
    words = np.frombuffer(b"".join(block[4:] for block in blocks), "<u4")
    at = np.cumsum(sizes) - sizes
    code, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)  # how far into the range, and its width

    def shift(which: np.ndarray) -> None:
        code[which] = code[which] << _32 | words.take(at[which], mode="clip")  # damaged blocks may end early
        at[which] += 1
    for _ in range(_END_WORDS):
        shift(np.arange(lanes))
    steps = np.zeros((BLOCK_IDS, lanes), np.uint32)
    tail = count - (lanes - 1) * BLOCK_IDS
    for step in range(BLOCK_IDS if lanes > 1 else tail):
        n = lanes if step < tail else lanes - 1
        mixer.predict(n)
        unit = width[:n] >> _32
        ids = mixer.find(np.minimum(code[:n] // unit, _NARROW - np.uint64(1)).astype(np.uint32))
        start, size = mixer.span(ids)
        code[:n] -= unit * start
        width[:n] = unit * size
        narrow = np.flatnonzero(width[:n] < _NARROW)
        shift(narrow)
        width[narrow] <<= _32
        mixer.learn(ids)
        steps[step, :n] = ids
    ids = np.ascontiguousarray(steps.T).reshape(-1)[:count].astype("<u4")
    for i, block in enumerate(blocks):
        if zlib.crc32(ids[i * BLOCK_IDS:(i + 1) * BLOCK_IDS]) != int.from_bytes(block[:4], "little"):
            raise ValueError(f"block {i} of {lanes} is damaged")
    return ids
