"""Adaptive range coding of token ids, many blocks at a time.

A block's ids are predicted by what followed the last two ids, by what followed
the last one, and by how common ids are so far. Counts gathered under two
contexts, the confidence of the predictions and their recent success, are added
to mix the predictions into one distribution, which drives a range coder. Every
block starts from an empty model and can be decoded alone.

The blocks of a batch advance in step, one id each, so every operation works on
an array with one entry per block.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 4096
BATCH_BLOCKS = 1024

_SLOTS = 1024  # predictions kept per block and order
_TOP = 256  # groups of ids whose frequency is followed
_TOTAL_BITS = 12  # their frequencies add up to a power of two
_REFRESH = 128  # ids between updates of these frequencies
_HALF = np.uint64(32)
_LOW = np.uint64(0xFFFFFFFF)
# Three counts, one per outcome, are kept in one number, 20 bits each.
_COUNT_BITS = 20
_ONE = 1 << (_COUNT_BITS * np.arange(3, dtype=np.int64))
_COUNT = (1 << _COUNT_BITS) - 1


class _Model:
    """What the blocks have learned so far; encoder and decoder run the same one.

    Tables of all blocks lie end to end, and ``base`` says where each begins.
    """

    def __init__(self, blocks: int, id_bits: int):
        self.rest_bits = max(0, id_bits - 8)
        self.base = np.arange(blocks)
        # Per order and context: the id that came last, and in its two lowest
        # bits how often in a row it was right.
        self.cells = np.full((2, blocks * _SLOTS), -4, np.int64)
        self.by_trust = np.full(blocks * 16, _ONE.sum())
        self.by_past = np.full(blocks * 16, _ONE.sum())
        self.past = np.zeros(blocks, np.int64)
        self.last, self.before = np.zeros(blocks, np.int64), np.zeros(blocks, np.int64)
        self.seen = np.zeros(blocks * _TOP, np.int64)
        self._refresh()

    def _refresh(self) -> None:
        seen = self.seen.reshape(-1, _TOP)
        share = 1 + seen * ((1 << _TOTAL_BITS) - _TOP) // (seen.sum(axis=1, keepdims=True) + 1)
        share[:, 0] += (1 << _TOTAL_BITS) - share.sum(axis=1)
        self.begin = (np.cumsum(share, axis=1) - share).ravel()
        self.share = share.ravel()
        self.group_at = None

    def find(self, values: np.ndarray) -> np.ndarray:
        """The group, counted through all blocks, whose range holds each block's value."""
        if self.group_at is None:
            self.group_at = np.repeat(np.arange(len(self.share), dtype=np.int32), self.share)
        return self.group_at.take((self.base[: len(values)] << _TOTAL_BITS) + values).astype(np.int64)

    def predict(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids guessed from the last two and from the last one, and where their shares of 2**16 end."""
        last, base = self.last[:n], self.base[:n]
        self.slots = (
            base * _SLOTS + ((last * 0x9E37 + self.before[:n] * 0x79B1 >> 3) & (_SLOTS - 1)),
            base * _SLOTS + (last * 0x9E37 & (_SLOTS - 1)),
        )
        self.found = two, one = self.cells[0].take(self.slots[0]), self.cells[1].take(self.slots[1])
        self.at = base * 16 + (two & 3) * 4 + (one & 3), base * 16 + self.past[:n]
        self.counts = a, b = self.by_trust.take(self.at[0]), self.by_past.take(self.at[1])
        both = a + b
        second, third = both >> _COUNT_BITS & _COUNT, both >> 2 * _COUNT_BITS
        first = both & _COUNT
        unit = ((1 << 16) - 3) // (first + second + third)
        return two >> 2, one >> 2, 1 + first * unit, 2 + (first + second) * unit

    def learn(self, step: int, ids: np.ndarray, outcome: np.ndarray) -> None:
        n = len(ids)
        one = _ONE.take(outcome)
        self.by_trust[self.at[0]] = self.counts[0] + 2 * one
        self.by_past[self.at[1]] = self.counts[1] + one
        self.past[:n] = (self.past[:n] * 4 + outcome) & 15
        for cells, slot, found in zip(self.cells, self.slots, self.found):
            cells[slot] = ids * 4 + (found >> 2 == ids) * np.minimum((found & 3) + 1, 3)
        self.seen[self.base[:n] * _TOP + (ids >> self.rest_bits)] += 1
        self.before[:n] = self.last[:n]
        self.last[:n] = ids
        if step % _REFRESH == _REFRESH - 1:
            self._refresh()


class _Interval:
    """The range coder's interval of each block: 64 bits, moved on by 32 at a time."""

    def __init__(self, blocks: int):
        self.low, self.width = np.zeros(blocks, np.uint64), np.full(blocks, np.iinfo(np.uint64).max)

    def narrow(self, start: np.ndarray, size: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Keep ``size`` of 2**bits parts from ``start``; returns the blocks whose upper half is decided, and it."""
        n = len(start)
        unit = self.width[:n] >> np.uint64(bits)
        low, width = self.low[:n], self.width[:n]
        low += unit * start.astype(np.uint64)
        np.multiply(unit, size.astype(np.uint64), out=width)
        # An interval that is narrow but not decided is cut at the next boundary.
        moved = np.flatnonzero((width <= _LOW) | ((low ^ (low + width)) <= _LOW))
        at, room = low[moved], width[moved]
        cut = (at ^ (at + room)) > _LOW
        low[moved] = at << _HALF
        width[moved] = np.where(cut, (~at << _HALF) | _LOW, room << _HALF)
        return moved, at >> _HALF


def encode(ids: np.ndarray, id_bits: int) -> list[bytes]:
    """The coded blocks of ``ids``, each ``BLOCK_IDS`` long but the last; a CRC-32 ends each."""
    out: list[bytes] = []
    for start in range(0, len(ids), BLOCK_IDS * BATCH_BLOCKS):
        out += _encode(ids[start : start + BLOCK_IDS * BATCH_BLOCKS].astype(np.int64), id_bits)
    return out


def _encode(ids: np.ndarray, id_bits: int) -> list[bytes]:
    blocks = -(-len(ids) // BLOCK_IDS)
    sizes = np.minimum(BLOCK_IDS, len(ids) - np.arange(blocks) * BLOCK_IDS)
    model, interval = _Model(blocks, id_bits), _Interval(blocks)
    words = np.zeros((blocks, 2 * BLOCK_IDS + 2), "<u4")
    filled = np.zeros(blocks, np.int64)

    def write(moved: np.ndarray, halves: np.ndarray) -> None:
        words[moved, filled[moved]] = halves
        filled[moved] += 1

    rest_bits = model.rest_bits
    bits = _TOTAL_BITS + rest_bits
    for step in range(int(sizes[0])):
        n = blocks if step < sizes[-1] else blocks - 1
        now = ids[step::BLOCK_IDS][:n]
        two, one, first, second = model.predict(n)
        outcome = np.where(now == two, 0, np.where(now == one, 1, 2))
        begin = np.where(outcome == 0, 0, np.where(outcome == 1, first, second))
        write(*interval.narrow(begin, np.where(outcome == 0, first, np.where(outcome == 1, second, 1 << 16)) - begin, 16))
        # An id that was not guessed: its group by frequency, then its place there.
        group = model.base[:n] * _TOP + (now >> rest_bits)
        share, new = model.share.take(group), outcome == 2
        begin = (model.begin.take(group) << rest_bits) + (now & ((1 << rest_bits) - 1)) * share
        write(*interval.narrow(begin * new, np.where(new, share, 1 << bits), bits))
        model.learn(step, now, outcome)
    ends = np.stack([interval.low >> _HALF, interval.low & _LOW], axis=1).astype("<u4")
    raw = ids.astype("<u4")
    return [
        words[b, : filled[b]].tobytes()
        + ends[b].tobytes()
        + zlib.crc32(raw[b * BLOCK_IDS : (b + 1) * BLOCK_IDS].tobytes()).to_bytes(4, "little")
        for b in range(blocks)
    ]


def decode(coded: list[bytes], length: int, id_bits: int) -> np.ndarray:
    """The ``length`` ids behind ``coded``. Raises ValueError if a block fails its checksum."""
    out = [np.zeros(0, "<u4")]
    for start in range(0, len(coded), BATCH_BLOCKS):
        here = min(length - start * BLOCK_IDS, BATCH_BLOCKS * BLOCK_IDS)
        out.append(_decode(coded[start : start + BATCH_BLOCKS], here, id_bits))
    return np.concatenate(out)


def _decode(coded: list[bytes], length: int, id_bits: int) -> np.ndarray:
    blocks = len(coded)
    sizes = np.minimum(BLOCK_IDS, length - np.arange(blocks) * BLOCK_IDS)
    model = _Model(blocks, id_bits)
    words = np.zeros((blocks, max(map(len, coded)) // 4 + 2), np.uint64)
    for b, data in enumerate(coded):
        words[b, : len(data) // 4 - 1] = np.frombuffer(data[:-4], "<u4")
    code = words[:, 0] << _HALF | words[:, 1]
    read = np.full(blocks, 2)
    interval = _Interval(blocks)
    out = np.zeros((blocks, BLOCK_IDS), np.int64)

    def value(n: int, bits: int) -> np.ndarray:
        parts = (code[:n] - interval.low[:n]) // (interval.width[:n] >> np.uint64(bits))
        return np.minimum(parts, np.uint64((1 << bits) - 1)).astype(np.int64)

    def follow(moved: np.ndarray, _: np.ndarray) -> None:
        code[moved] = code[moved] << _HALF | words[moved, np.minimum(read[moved], words.shape[1] - 1)]
        read[moved] += 1

    rest_bits = model.rest_bits
    bits = _TOTAL_BITS + rest_bits
    for step in range(int(sizes[0])):
        n = blocks if step < sizes[-1] else blocks - 1
        two, one, first, second = model.predict(n)
        at = value(n, 16)
        outcome = (at >= first).astype(np.int64) + (at >= second)
        begin = np.where(outcome == 0, 0, np.where(outcome == 1, first, second))
        follow(*interval.narrow(begin, np.where(outcome == 0, first, np.where(outcome == 1, second, 1 << 16)) - begin, 16))
        at, new = value(n, bits), outcome == 2
        group = model.find(at >> rest_bits)
        share, begin = model.share.take(group), model.begin.take(group) << rest_bits
        rest = (at - begin) // share
        follow(*interval.narrow((begin + rest * share) * new, np.where(new, share, 1 << bits), bits))
        now = np.where(new, (group % _TOP << rest_bits) + rest, np.where(outcome == 0, two, one))
        out[:n, step] = now
        model.learn(step, now, outcome)
    ids = out.reshape(-1)[:length].astype("<u4")
    for b, data in enumerate(coded):
        if zlib.crc32(ids[b * BLOCK_IDS : (b + 1) * BLOCK_IDS].tobytes()) != int.from_bytes(data[-4:], "little"):
            raise ValueError(f"block {b} fails its checksum")
    return ids
