"""MinHash LSH banding for shingle sets and for sliding windows over a text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from workflow_audit.llm.ragged import Ragged
from workflow_audit.llm.words import mix64


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two sets collide if all ``rows`` MinHashes match in at least one of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, similarity: float, recall: float, max_hashes: int = 64) -> Banding:
        """Return the banding with the fewest false positives that achieves ``recall`` at the given ``similarity``."""
        candidates = [
            cls(bands, rows)
            for rows in range(1, max_hashes + 1)
            for bands in range(1, max_hashes // rows + 1)
        ]
        feasible = [
            banding
            for banding in candidates
            if banding.collision_chance(similarity) >= recall
        ]
        if not feasible:
            raise ValueError(
                f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {similarity}."
            )
        below_threshold = np.linspace(0, similarity, 100)
        return min(
            feasible,
            key=lambda banding: banding.collision_chance(below_threshold).sum(),
        )

    def collision_chance(self, similarity):
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, sets: Ragged) -> Ragged:
        """Return one LSH key per band for each set of hashes. The sets must be non-empty."""
        shingles = sets.values.astype(np.uint32)
        seeds = mix64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        ).reshape(self.bands, self.rows)
        keys = np.tile(seeds[:, 0], (len(sets), 1))
        for (band, _), seed in np.ndenumerate(seeds):
            multiplier, offset = divmod(int(seed), 2**32)
            permuted = shingles * (multiplier | 1) + offset
            keys[:, band] = mix64(
                keys[:, band] + np.minimum.reduceat(permuted, sets.bounds[:-1])
            )
        return Ragged.of_lengths(keys.ravel(), np.full(len(sets), self.bands))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each window of ``width`` consecutive values, computed by repeatedly doubling the window."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
