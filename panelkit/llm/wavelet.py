"""A wavelet matrix: a sequence of token ids as bit-planes that can be searched without unpacking."""

from __future__ import annotations

import numpy as np

_HEADER = np.dtype([("length", "<u8"), ("planes", "<u4"), ("step", "<u4")])
#: Bits between stored rank counts.
STEP = 4096
_ONES = np.array([bin(i).count("1") for i in range(256)], dtype=np.uint8)


class WaveletMatrix:
    """Token access, counting and occurrence lookup over packed bit-planes.

    Each plane holds one bit of every id, highest first, with the ids stably regrouped
    by that bit for the next plane. Stored counts of ones before every ``STEP`` bits
    make a rank a lookup plus a count within one step.
    """

    def __init__(self, length: int, planes: np.ndarray, counts: np.ndarray):
        self.length, self.planes, self.counts = length, planes, counts

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        width = max(int(ids.max()).bit_length(), 1) if len(ids) else 1
        ids = ids.astype(np.uint16 if width <= 16 else np.uint32)
        planes, counts = [], []
        for level in range(width - 1, -1, -1):
            bits = (ids >> level) & 1 == 1
            planes.append(np.packbits(bits))
            ones = _ONES[planes[-1]]
            sums = np.add.reduceat(ones, np.arange(0, len(ones), STEP // 8), dtype=np.uint32) if len(bits) else []
            counts.append(np.concatenate(([0], np.cumsum(sums))).astype(np.uint32))
            # Positions are several times faster than masks where bits follow no pattern.
            ids = np.concatenate((ids.take(np.flatnonzero(~bits)), ids.take(np.flatnonzero(bits))))
        return cls(int(len(ids)), np.array(planes), np.array(counts))

    def to_bytes(self) -> bytes:
        header = np.array([(self.length, len(self.planes), STEP)], dtype=_HEADER)
        return header.tobytes() + self.counts.astype("<u4").tobytes() + self.planes.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        length, width, step = (int(x) for x in np.frombuffer(data, _HEADER, 1)[0])
        if step != STEP:
            raise ValueError(f"counts stand {step} bits apart, not {STEP}")
        marks, at = -(-length // STEP) + 1, _HEADER.itemsize
        counts = np.frombuffer(data, "<u4", width * marks, at).reshape(width, marks)
        planes = np.frombuffer(data, np.uint8, -1, at + counts.nbytes).reshape(width, -1)
        return cls(length, planes, counts)

    def _ones(self, level: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        mark = end // STEP
        total = int(self.counts[level][mark]) + int(_ONES[self.planes[level][mark * STEP // 8:end // 8]].sum())
        return total + (int(_ONES[self.planes[level][end // 8] >> (8 - end % 8)]) if end % 8 else 0)

    def _bit(self, level: int, at: int) -> int:
        return int(self.planes[level][at // 8] >> (7 - at % 8)) & 1

    def access(self, at: int) -> int:
        """The id at a position."""
        if not 0 <= at < self.length:
            raise IndexError(at)
        value = 0
        for level in range(len(self.planes)):
            bit, ones = self._bit(level, at), self._ones(level, at)
            at = self.length - int(self.counts[level][-1]) + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` lie after the last plane."""
        first = 0
        if token < 0 or token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            ones = self._ones(level, first), self._ones(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                zeros = self.length - int(self.counts[level][-1])
                first, end = zeros + ones[0], zeros + ones[1]
            else:
                first, end = first - ones[0], end - ones[1]
        return first, end

    def rank(self, token: int, end: int | None = None) -> int:
        """How often the token occurs before ``end`` (by default in the whole sequence)."""
        first, last = self._range(token, self.length if end is None else min(max(end, 0), self.length))
        return last - first

    def select(self, token: int, k: int) -> int:
        """Position of the token's occurrence number ``k``, from 0."""
        first, last = self._range(token, self.length)
        if not 0 <= k < last - first:
            raise IndexError(k)
        at = first + k
        for level in range(len(self.planes) - 1, -1, -1):
            zeros = self.length - int(self.counts[level][-1])
            bit, nth = (1, at - zeros) if at >= zeros else (0, at)
            low, high = 0, self.length  # smallest prefix with more than nth such bits
            while low < high:
                middle = (low + high) // 2
                ones = self._ones(level, middle + 1)
                if (ones if bit else middle + 1 - ones) > nth:
                    high = middle
                else:
                    low = middle + 1
            at = low
        return at

    def ids(self) -> np.ndarray:
        """The whole sequence, rebuilt from the last plane up."""
        width = len(self.planes)
        values = np.zeros(self.length, dtype=np.uint16 if width <= 16 else np.uint32)
        for level in range(width - 1, -1, -1):
            bits = np.unpackbits(self.planes[level], count=self.length).view(bool)
            zeros = self.length - int(self.counts[level][-1])
            above = np.empty_like(values)
            above[np.flatnonzero(~bits)] = values[:zeros]
            above[np.flatnonzero(bits)] = values[zeros:] | values.dtype.type(1 << (width - 1 - level))
            values = above
        return values
