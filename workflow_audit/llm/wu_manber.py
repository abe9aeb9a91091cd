"""Wu-Manber multi-pattern matching over sequences of word IDs."""

from __future__ import annotations

import numpy as np

from workflow_audit.llm.ragged import Ragged
from workflow_audit.llm.words import mix64

_BLOCK_SIZE = 2
# The scan is vectorized: each chunk of this many words gets a cursor, and all cursors advance in lockstep.
_WORDS_PER_CURSOR = 256


class WuManber:
    """Matcher for the fixed-length patterns ``symbols[start : start + length]``.

    Attributes:
        sources: For each distinct pattern, the indexes of all entries in ``starts`` that have that pattern.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, length: int):
        self._symbols = symbols
        self.length = length
        self._block = min(_BLOCK_SIZE, length)
        self._slot_bits = int(np.clip(len(starts).bit_length() + 4, 16, 24))

        # Build the shift table. Blocks closer to the end of a pattern are written last, so the smallest shift is kept.
        self._shifts = np.full(
            2**self._slot_bits, length - self._block + 1, np.min_scalar_type(length)
        )
        for end in range(self._block, length + 1):
            self._shifts[self._slots(symbols, starts + end)] = length - end

        keys = self._bucket_keys(symbols, starts)
        order = np.argsort(keys, kind="stable")
        is_new_pattern = np.append(
            True, ~self._equal(symbols, starts[order[1:]], starts[order[:-1]])
        )
        self._keys = keys[order[is_new_pattern]]
        self._starts = starts[order[is_new_pattern]].astype(np.int32)
        self.sources = Ragged(
            order.astype(np.int32),
            np.append(np.flatnonzero(is_new_pattern), len(order)),
        )

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and ``sources`` index of every match, including overlapping matches."""
        starts = self._unshifted_ends(text) - self.length
        keys = self._bucket_keys(text, starts)
        low = np.searchsorted(self._keys, keys)
        high = np.searchsorted(self._keys, keys, "right")
        candidates = Ragged.ranges(low, high - low)
        starts = starts[candidates.owners]
        pattern_ids = candidates.values
        is_match = self._equal(text, starts, self._starts[pattern_ids])
        return starts[is_match], pattern_ids[is_match]

    def _unshifted_ends(self, text: np.ndarray) -> np.ndarray:
        """Scan the text using the shift table and return candidate end offsets, where the shift is zero."""
        cursors = np.arange(self.length, len(text) + 1, _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, len(text) + 1)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(text, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_ends)

    def _slots(self, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _hash_windows(text, ends - self._block, self._block) >> (
            64 - self._slot_bits
        )

    def _bucket_keys(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build sort keys where the suffix hash selects the bucket and the prefix hash orders patterns within it."""
        suffix = self._slots(text, starts + self.length)
        prefix = _hash_windows(text, starts, max(self.length - 1, 1))
        return suffix << (64 - self._slot_bits) | prefix >> self._slot_bits

    def _equal(
        self, text: np.ndarray, starts: np.ndarray, pattern_starts: np.ndarray
    ) -> np.ndarray:
        is_equal = np.ones(len(starts), bool)
        for offset in range(self.length):
            is_equal &= text[starts + offset] == self._symbols[pattern_starts + offset]
        return is_equal


def _hash_windows(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.ones(len(starts), np.uint64)
    for offset in range(length):
        hashes = mix64(hashes + text[starts + offset].astype(np.uint64))
    return hashes
