"""Hashes of byte windows for whole blocks of text at once.

A prefix sum of per-byte random values times powers of an odd number gives the
hash of any span in constant time, so a block costs a few numpy passes however
many windows are asked for. Two independent ``SpanHash`` lanes make a 128-bit key.
"""

from __future__ import annotations

import numpy as np

WORD = 1 << 64
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def byte_values(lane: int) -> np.ndarray:
    """One random 64-bit value for each byte, the same on every machine."""
    return np.random.Generator(np.random.PCG64(1000 + lane)).integers(0, WORD, 256, dtype=np.uint64)


_VALUES = (byte_values(0), byte_values(1))


def _powers(lane: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the lane's multiplier and of its inverse, grown as needed."""
    have = _POWERS.get(lane)
    if have is None or len(have[0]) < size:
        room = 1 << max(16, int(size - 1).bit_length())
        base = _MULTIPLIERS[lane]
        tables = []
        for factor in (base, pow(base, -1, WORD)):
            steps = np.full(room, factor, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        have = _POWERS[lane] = (tables[0], tables[1])
    return have


class SpanHash:
    """Constant-time hashes of spans of one block of bytes."""

    def __init__(self, data: np.ndarray, lane: int = 0):
        up, self._down = _powers(lane, len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[lane][data] * up[: len(data)], out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))

    def every(self, width: int) -> np.ndarray:
        """The hash of the ``width`` bytes from each position on."""
        count = len(self._sums) - width
        if count <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mix((self._sums[width:] - self._sums[:count]) * self._down[:count])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of the high bits over all bits (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(29)
    return values


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours, by doubling the span covered."""
    if len(values) < width:
        return values[:0]
    covered = 1
    while covered * 2 <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    rest = width - covered
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def blocks(lengths: np.ndarray, size: int):
    """Cut a row of texts into runs ``(first, last)`` of about ``size`` bytes; a long text is a run of its own."""
    first, total = 0, 0
    for i, n in enumerate(lengths):
        if total and total + n > size:
            yield first, i
            first, total = i, 0
        total += int(n)
    if first < len(lengths):
        yield first, len(lengths)
