"""Wavelet matrix: a token sequence as bit planes that answer access, count and occurrence queries."""

from __future__ import annotations

import numpy as np

#: A rank directory entry stands before every so many bytes of a plane.
STEP = 64
_ONES = np.bitwise_count(np.arange(256, dtype=np.uint8))


class WaveletMatrix:
    """Plane `k` holds bit `bits - 1 - k` of all tokens, after they were stably sorted by the bits of the planes before.

    `planes` are packed bits, `ranks` the number of ones before every 64 bytes, `zeros` the number of zeros of a plane.
    """

    def __init__(self, size: int, planes: list[bytes], ranks: list[bytes], zeros: list[int]):
        self.size, self.zeros = size, zeros
        self.planes = [np.frombuffer(plane, np.uint8) for plane in planes]
        self.ranks = [np.frombuffer(rank, np.uint32) for rank in ranks]

    @staticmethod
    def build(tokens: np.ndarray, bits: int) -> WaveletMatrix:
        planes, ranks, zeros = [], [], []
        for shift in reversed(range(bits)):
            ones = ((tokens >> shift) & 1).astype(bool)
            plane = np.packbits(ones)
            counts = np.add.reduceat(_ONES[plane], np.arange(0, len(plane), STEP), dtype=np.uint32) if len(plane) else []
            planes.append(plane.tobytes())
            ranks.append(np.concatenate(([0], np.cumsum(counts))).astype(np.uint32).tobytes())
            tokens = np.concatenate((np.compress(~ones, tokens), np.compress(ones, tokens)))
            zeros.append(int(len(ones) - np.count_nonzero(ones)))
        return WaveletMatrix(len(tokens), planes, ranks, zeros)

    def _rank(self, plane: int, at: int) -> int:
        """The ones among the first `at` bits of a plane."""
        byte = at >> 3
        count = int(self.ranks[plane][byte // STEP]) + int(_ONES[self.planes[plane][byte // STEP * STEP : byte]].sum())
        return count + (int(_ONES[self.planes[plane][byte] >> (8 - (at & 7))]) if at & 7 else 0)

    def _select(self, plane: int, bit: int, nth: int) -> int:
        """The position of the `nth` bit (from 0) of a plane that equals `bit`."""
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            ones = self._rank(plane, middle + 1)
            if (ones if bit else middle + 1 - ones) <= nth:
                low = middle + 1
            else:
                high = middle
        return low

    def access(self, at: int) -> int:
        """The token at a position."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        token = 0
        for k, zeros in enumerate(self.zeros):
            bit = int(self.planes[k][at >> 3]) >> (7 - (at & 7)) & 1
            token = token << 1 | bit
            at = zeros + self._rank(k, at) if bit else at - self._rank(k, at)
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where a token's occurrences before `end` lie in the order of the last plane."""
        start = 0
        for k, zeros in enumerate(self.zeros):
            ones = self._rank(k, start), self._rank(k, end)
            bit = token >> (len(self.zeros) - 1 - k) & 1
            start, end = (zeros + ones[0], zeros + ones[1]) if bit else (start - ones[0], end - ones[1])
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often a token occurs before `end` (default: anywhere)."""
        if token >> len(self.zeros):
            return 0
        start, end = self._range(token, self.size if end is None else end)
        return end - start

    def locate(self, token: int, nth: int) -> int:
        """The position of the `nth` occurrence (from 0) of a token."""
        if not 0 <= nth < self.count(token):
            raise IndexError(nth)
        at = self._range(token, self.size)[0] + nth
        for k in reversed(range(len(self.zeros))):
            bit = token >> (len(self.zeros) - 1 - k) & 1
            at = self._select(k, bit, at - self.zeros[k] * bit)
        return at

    def tokens(self) -> np.ndarray:
        """The whole sequence."""
        tokens = np.zeros(self.size, np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for k in reversed(range(len(self.zeros))):
            ones = np.unpackbits(self.planes[k], count=self.size).view(bool)
            before = np.empty_like(tokens)  # the order before ones were moved behind zeros
            before[~ones] = tokens[: self.zeros[k]]
            before[ones] = tokens[self.zeros[k] :] | tokens.dtype.type(1 << (len(self.zeros) - 1 - k))
            tokens = before
        return tokens
