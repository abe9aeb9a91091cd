"""Static range asymmetric numeral systems (rANS) coding (Duda, 2013) with interleaved states (Giesen, 2014).

Token ids are split into equal-length blocks that share a frequency table but are otherwise independent. Within a
block, id ``i`` is assigned to state ``i % LANES``, and all states write 32-bit words to one stream. The final encoder
states form the block's checkpoint, which allows it to be decoded independently. Coding is vectorized across blocks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from workflow_audit.llm.ragged import Ragged, prefix_sums

LANES = 32

# Renormalization keeps states between this lower bound and 2**63.
_MIN_STATE = 2**31


@dataclass(frozen=True)
class FrequencyTable:
    """Observed token ids in ascending order, with positive frequencies that sum to a power of two."""

    ids: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Normalize counts: reserve one slot per observed id, then allocate at least 15x as many proportionally."""
        ids = np.flatnonzero(counts)
        remaining_slots = 2 ** max(len(ids).bit_length() + 4, 12) - len(ids)
        boundaries = prefix_sums(counts[ids]) * remaining_slots // counts.sum()
        return cls(ids.astype(np.uint32), (np.diff(boundaries) + 1).astype(np.uint32))

    def encode(self, blocks: np.ndarray) -> tuple[np.ndarray, Ragged]:
        """Encode each row of ids into a checkpoint and a word stream. Row length must be a multiple of ``LANES``."""
        ids_by_step = blocks.reshape(len(blocks), -1, LANES)
        states = np.full((len(blocks), LANES), _MIN_STATE, np.int64)
        words = np.empty(ids_by_step.shape, np.uint32)
        emit_mask = np.empty(ids_by_step.shape, bool)
        for step in reversed(range(ids_by_step.shape[1])):
            entries = self._entry_of_id[ids_by_step[:, step]]
            frequencies = self._wide_frequencies[entries]
            needs_renorm = states >> (63 - self._precision) >= frequencies
            words[:, step], emit_mask[:, step] = states, needs_renorm
            quotients, remainders = np.divmod(
                states >> (32 * needs_renorm), frequencies
            )
            states = (
                (quotients << self._precision) + remainders + self._first_slots[entries]
            )
        return states, Ragged.of_lengths(words[emit_mask], emit_mask.sum(axis=(1, 2)))

    def decode(
        self, states: np.ndarray, words: Ragged, block_length: int
    ) -> np.ndarray:
        """Decode blocks into rows of ids. Corrupt input silently yields wrong ids, so callers must verify them."""
        entries = np.empty((len(states), block_length // LANES, LANES), np.int32)
        stream = np.append(words.values, 0).astype(np.int64)
        last_read = words.bounds[:-1, None] - 1
        for step in range(entries.shape[1]):
            slots = states & (2**self._precision - 1)
            entries[:, step] = decoded = self._entry_of_slot[slots]
            states = (
                self._wide_frequencies[decoded] * (states >> self._precision)
                + slots
                - self._first_slots[decoded]
            )
            needs_renorm = states < _MIN_STATE
            positions = last_read + needs_renorm.cumsum(axis=1)
            states = np.where(
                needs_renorm, states << 32 | stream.take(positions, mode="clip"), states
            )
            last_read = positions[:, -1:]
        return self.ids[entries].reshape(len(states), block_length)

    @cached_property
    def _wide_frequencies(self) -> np.ndarray:
        return self.frequencies.astype(np.int64)

    @cached_property
    def _first_slots(self) -> np.ndarray:
        return prefix_sums(self._wide_frequencies)

    @cached_property
    def _precision(self) -> int:
        return int(self._first_slots[-1]).bit_length() - 1

    @cached_property
    def _entry_of_id(self) -> np.ndarray:
        return np.searchsorted(self.ids, np.arange(self.ids[-1] + 1))

    @cached_property
    def _entry_of_slot(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.ids), dtype=np.int32), self.frequencies)
