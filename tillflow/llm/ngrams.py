"""Hashed character n-grams of whole texts, computed in array operations within a task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Characters handled at a time. A longer text is read piece by piece, so the memory of a task
# does not grow with its longest text.
PIECE_CHARS = 1 << 20


def pieces(text: str, overlap: int, size: int = PIECE_CHARS) -> Iterator[tuple[str, int]]:
    """``text`` in pieces that share ``overlap`` characters, each with its count of new ones."""
    for start in range(0, len(text), size):
        yield text[start : start + size + overlap], min(size, len(text) - start)


@dataclass(frozen=True)
class CharNgrams:
    """Character n-grams of several lengths, each hashed into one of ``2 ** bits`` buckets."""

    lengths: tuple[int, ...]
    bits: int

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    def _ids(self, piece: str, new: int) -> np.ndarray:
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        hashed, found = codes, []
        for n in range(1, max(self.lengths) + 1):
            if n > 1:
                hashed = hashed[:-1] * np.uint32(0x01000193) + codes[n - 1 :]
            if n > len(codes):
                break
            if n in self.lengths:
                mixed = (hashed[:new] ^ np.uint32(n)) * np.uint32(0x9E3779B1)
                mixed ^= mixed >> np.uint32(15)
                found.append((mixed * np.uint32(0x85EBCA77)) >> np.uint32(32 - self.bits))
        return np.concatenate(found) if found else codes[:0]

    def counts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The buckets that ``text`` uses, ascending, and how many of its n-grams fall in each."""
        total = np.zeros(self.buckets, dtype=np.int64)
        for piece, new in pieces(text, max(self.lengths) - 1):
            total += np.bincount(self._ids(piece, new), minlength=self.buckets)
        used = np.flatnonzero(total)
        return used, total[used]

    def present(self, text: str, seen: np.ndarray) -> np.ndarray:
        """The buckets that ``text`` uses, ascending.

        ``seen`` is a boolean array over all buckets that callers keep between texts; it is
        all false before and after the call.
        """
        for piece, new in pieces(text, max(self.lengths) - 1):
            seen[self._ids(piece, new)] = True
        used = np.flatnonzero(seen)
        seen[used] = False
        return used
