"""Hashes of words and of runs of words, for a whole text at a time.

A text's code points are added up with rising powers of an odd base, modulo 2**64. The
difference of two such sums, divided by a power, is the hash of what lies between, wherever
it stands in the text. Words are hashed so from code points, and runs of words from words.
"""

from __future__ import annotations

import numpy as np

_BASES = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
_MIX = np.uint64(0xD6E8FEB86659FD93)


def mixed(values: np.ndarray) -> np.ndarray:
    """Hashes whose bits all depend on all bits of the values."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(32))


class _Powers:
    """Powers of an odd number and of its inverse, as many as were needed so far."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if count > len(self.up):
            size = max(count, 2 * len(self.up))
            self.up, self.down = (np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)])
                                  for base in (self.base, self.inverse))
        return self.up[:count], self.down[:count]


_OF_CODES, _OF_WORDS = map(_Powers, _BASES)


def _sums(values: np.ndarray, powers: _Powers) -> np.ndarray:
    return np.r_[np.uint64(0), np.cumsum(values * powers.upto(len(values))[0], dtype=np.uint64)]


class Words:
    """The words of a text: where they stand, in code points, and the hashes of any runs of them."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        space = np.ones(len(codes) + 2, bool)
        space[1:-1] = (codes == 32) | ((codes >= 9) & (codes <= 13))
        edges = np.flatnonzero(space[1:] != space[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        sums = _sums(codes.astype(np.uint64) + np.uint64(1), _OF_CODES)
        down = _OF_CODES.upto(len(codes) + 1)[1]
        words = mixed((sums[self.ends] - sums[self.starts]) * down[self.starts])
        self._sums = _sums(words, _OF_WORDS)
        #: The number of the line that each word stands in.
        self.lines = np.cumsum(codes == 10)[self.starts] if len(self.starts) else np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self.starts)

    def runs(self, first: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        """Hashes of the runs of ``size`` words that begin with the ``first`` ones."""
        down = _OF_WORDS.upto(len(self) + 1)[1]
        return mixed((self._sums[first + size] - self._sums[first]) * down[first])
