"""Adaptive range coder for token ids, run over many blocks side by side.

Every block starts from nothing but the id frequencies of its segment, so each
can be decoded alone.  Three predictions are mixed for every id: order 0 is the
frequency table; order 1 and order 2 each name the id that last followed the
same one or two ids in this block.  A prediction weighs as much as ones that had
been right as often in a row turned out to be right lately.  The mixture is a
distribution over all ids, and the range coder narrows its interval by it.

Numpy works on one id of every block at a time.
"""

from __future__ import annotations

import numpy as np

WEIGHT_BITS = 8          # the weights of the three predictions add up to 256
SLOT_BITS = 9            # contexts remembered per block and order
U32 = np.uint64(32)
LOW32 = np.uint64(0xFFFFFFFF)


class Frequencies:
    """Order-0 frequencies of the ids in a segment, scaled to a power of two."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        self.ids = ids
        self.bits = max(16, int(len(ids) - 1).bit_length() + 2)
        share = counts / counts.sum() * ((1 << self.bits) - len(ids))
        self.size = share.astype(np.int64) + 1
        self.size[np.argmax(self.size)] += (1 << self.bits) - self.size.sum()
        self.start = np.concatenate([[0], np.cumsum(self.size)])
        self.at = np.repeat(np.arange(len(ids)), self.size)


class _Mixer:
    """Predictions and their weights for a row of blocks; ids are ranks in the frequency table.

    A context's entry is the id that followed it last, times four, plus how
    often in a row (up to three) that id had been right.
    """

    def __init__(self, freq: Frequencies, blocks: int):
        self.bits = freq.bits
        self.start, self.size, self.at = (x.astype(np.int32) for x in (freq.start, freq.size, freq.at))
        self.row = np.arange(blocks, dtype=np.int32) << SLOT_BITS
        self.seen = [np.zeros(blocks << SLOT_BITS, np.int32) for _ in range(2)]
        self.lane = np.arange(blocks, dtype=np.int32) * 4
        self.trust = [np.full(4 * blocks, 8 << 8, np.int32) for _ in range(2)]
        self.last = self.before = np.zeros(blocks, np.uint32)

    def predict(self, n: int) -> None:
        """Look up what orders 1 and 2 expect in the first ``n`` blocks."""
        last, before = self.last[:n] * np.uint32(0x9E3779B1), self.before[:n] * np.uint32(0x85EBCA6B)
        keep = np.uint32(32 - SLOT_BITS)
        self.slot = [self.row[:n] + (h >> keep).view(np.int32) for h in (last, last ^ (before >> np.uint32(5)) ^ before)]
        entry = [seen.take(slot) for seen, slot in zip(self.seen, self.slot, strict=True)]
        self.guess = [e >> 2 for e in entry]
        self.streak = [e & 3 for e in entry]
        self.state = [self.lane[:n] + s for s in self.streak]
        self.trusted = [trust.take(state) for trust, state in zip(self.trust, self.state, strict=True)]
        self.weight = [t >> 8 for t in self.trusted]
        self.rest = (1 << WEIGHT_BITS) - self.weight[0] - self.weight[1]

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each id starts in the mixed distribution, and how wide it is."""
        start, size = self.rest * self.start.take(ids), self.rest * self.size.take(ids)
        for guess, weight in zip(self.guess, self.weight, strict=True):
            wide = weight << self.bits
            start += wide * (guess < ids)
            size += wide * (guess == ids)
        return start, size

    def find(self, value: np.ndarray) -> np.ndarray:
        """The id whose interval holds each value.

        Taking the part of each prediction that lies below a value away from it
        leaves its place in the frequency table.
        """
        place, exact = value, []
        for k in (0, 1):
            guess, other = self.guess[k], self.guess[1 - k]
            start, size = self.start.take(guess), self.size.take(guess)
            wide = self.weight[k] << self.bits
            low = self.rest * start + (self.weight[1 - k] << self.bits) * (other < guess)
            high = low + self.rest * size + wide + (self.weight[1 - k] << self.bits) * (other == guess)
            place = place - wide * (value >= high)
            exact.append((value >= low) & (value < high))
        found = self.at.take(place // self.rest, mode="clip")
        return np.where(exact[0], self.guess[0], np.where(exact[1], self.guess[1], found))

    def learn(self, ids: np.ndarray) -> None:
        for k in (0, 1):
            right = self.guess[k] == ids
            self.trust[k][self.state[k]] = self.trusted[k] + (((1 << 8) + right * (119 << 8) - self.trusted[k]) >> 4)
            self.seen[k][self.slot[k]] = (ids << 2) + right * np.minimum(self.streak[k] + 1, 3)
        self.before, self.last = self.last, ids.view(np.uint32)


def encode(ids: np.ndarray, freq: Frequencies, block: int) -> list[bytes]:
    """One code per ``block`` ids (the last may hold fewer); ``ids`` are ranks in ``freq``."""
    count = -(-len(ids) // block)
    grid = np.zeros((block, count), np.int32)
    grid.T.flat[: len(ids)] = ids
    low, width = np.zeros(count, np.uint64), np.full(count, 0xFFFFFFFFFFFFFFFF, np.uint64)
    out, used = np.zeros((count, block + 4), np.uint32), np.zeros(count, np.int64)
    mixer, total = _Mixer(freq, count), np.uint64(freq.bits + WEIGHT_BITS)
    for step in range(min(block, len(ids))):
        n = count if step < len(ids) - (count - 1) * block else count - 1
        mixer.predict(n)
        start, size = mixer.interval(grid[step, :n])
        unit = width[:n] >> total
        low[:n] += unit * start.astype(np.uint64)
        width[:n] = unit * size.astype(np.uint64)
        _emit(low, width, np.flatnonzero(width[:n] <= LOW32), out, used)
        mixer.learn(grid[step, :n])
    for _ in range(2):
        out[np.arange(count), used] = low >> U32
        low <<= U32
        used += 1
    return [out[i, : used[i]].tobytes() for i in range(count)]


def _emit(low, width, at, out, used) -> None:
    """Write the upper half of ``low`` where the interval has become narrow."""
    _settle(low, width, at)
    out[at, used[at]] = low[at] >> U32
    used[at] += 1
    low[at] <<= U32
    width[at] <<= U32


def _settle(low, width, at) -> None:
    """Cut an interval that crosses a change of the upper half, so that it can be written."""
    split = (low[at] ^ (low[at] + width[at] - np.uint64(1))) > LOW32
    cut = at[split]
    width[cut] = (LOW32 - (low[cut] & LOW32)) + np.uint64(1)


def decode(codes: list[bytes], length: int, freq: Frequencies, block: int) -> np.ndarray:
    """The ids that :func:`encode` was given, ``length`` in all."""
    count = len(codes)
    read = np.zeros((count, max(map(len, codes)) // 4 + 2), np.uint64)
    for i, code in enumerate(codes):
        read[i, : len(code) // 4] = np.frombuffer(code, np.uint32)
    code, used = (read[:, 0] << U32) | read[:, 1], np.full(count, 2)
    low, width = np.zeros(count, np.uint64), np.full(count, 0xFFFFFFFFFFFFFFFF, np.uint64)
    grid = np.zeros((block, count), np.int32)
    mixer, total = _Mixer(freq, count), np.uint64(freq.bits + WEIGHT_BITS)
    most = np.uint64((1 << int(total)) - 1)
    for step in range(min(block, length)):
        n = count if step < length - (count - 1) * block else count - 1
        mixer.predict(n)
        unit = width[:n] >> total
        ids = mixer.find(np.minimum((code[:n] - low[:n]) // unit, most).astype(np.int32))
        grid[step, :n] = ids
        start, size = mixer.interval(ids)
        low[:n] += unit * start.astype(np.uint64)
        width[:n] = unit * size.astype(np.uint64)
        at = np.flatnonzero(width[:n] <= LOW32)
        _settle(low, width, at)
        code[at] = (code[at] << U32) | read[at, used[at]]
        used[at] += 1
        low[at] <<= U32
        width[at] <<= U32
        mixer.learn(ids)
    return grid.T.ravel()[:length]
