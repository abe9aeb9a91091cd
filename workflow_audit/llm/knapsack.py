"""Bounded knapsack solver that chooses how many documents of each length to select to meet a total length budget."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Budget reserved for dynamic programming: the initial size, and the default limit when no exact fit is found.
FIRST_RESERVE, MAX_RESERVE = 2**10, 2**22


def allocate_budget(
    lengths: np.ndarray,
    counts: np.ndarray,
    budget: float,
    seed: int = 0,
    max_reserve: float = MAX_RESERVE,
) -> np.ndarray:
    """Return how many items of each positive length to select, up to its count, for a total close to the budget.

    All but a reserve is allocated proportionally, which preserves the length distribution. A bounded knapsack fills
    the remainder. The reserve grows until the fit is exact, so the result is optimal for budgets up to
    ``max_reserve``, which may be infinite. Memory usage is proportional to the reserve plus the maximum length,
    regardless of the counts.
    """
    gcd = np.gcd.reduce(lengths)
    lengths, budget = lengths // gcd, budget / gcd
    order = np.random.default_rng(seed % 2**64).permutation(len(lengths))
    reserve = FIRST_RESERVE
    while True:
        allocation = _allocate_proportionally(
            lengths, counts, max(int(budget) - reserve, 0)
        )
        allocation[order] += _solve_subset_sum(
            lengths[order], (counts - allocation)[order], budget - allocation @ lengths
        )
        if abs(allocation @ lengths - budget) <= 0.5 or reserve >= min(
            budget, max_reserve
        ):
            return allocation
        reserve *= 8


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Select the same fraction of each length, longest first, carrying the rounding remainder forward."""
    fraction = budget / (lengths @ counts)
    carry = 0.0
    allocation = np.zeros_like(counts)
    for index in np.argsort(-lengths):
        carry += fraction * counts[index] * lengths[index]
        allocation[index] = min(counts[index], max(carry, 0) // lengths[index])
        carry -= allocation[index] * lengths[index]
    return allocation


def _solve_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: float
) -> np.ndarray:
    """Solve bounded subset sum for the total closest to the budget, breaking ties toward the smaller total."""
    target = max(int(np.ceil(budget - 0.5)), 0)
    table_size = target + min(target, lengths.max()) + 2
    reachable = np.arange(table_size) == 0
    backpointers = np.zeros(table_size, np.int32)
    chunks = []
    for index, count in _binary_split_counts(
        np.minimum(counts, (table_size - 1) // lengths)
    ):
        if reachable[target]:
            break
        weight = count * lengths[index]
        new_totals = weight + np.flatnonzero(reachable[:-weight] & ~reachable[weight:])
        reachable[new_totals], backpointers[new_totals] = True, len(chunks)
        chunks.append((index, count))

    totals = np.flatnonzero(reachable)
    allocation = np.zeros_like(counts)
    total = totals[np.argmin(np.abs(totals - budget))]
    while total:
        index, count = chunks[backpointers[total]]
        allocation[index] += count
        total -= count * lengths[index]
    return allocation


def _binary_split_counts(counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split each count into chunks of 1, 2, 4, ... plus a remainder, so any smaller count is a sum of chunks."""
    for index, remaining in enumerate(counts.tolist()):
        chunk_size = 1
        while remaining > 0:
            yield index, min(chunk_size, remaining)
            remaining = remaining - chunk_size
            chunk_size = chunk_size * 2
