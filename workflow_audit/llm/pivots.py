"""Pivot permutation indexing, and search of a single posting list by Spearman footrule distance."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from workflow_audit.llm.ragged import Ragged

_MAX_CHUNK_ELEMENTS = 2**18


@dataclass(frozen=True)
class Pivots:
    """Pivot directions relative to the ``centre`` of the vectors.

    A vector is represented by its ``prefix_length`` nearest pivots, and added to the posting lists of the first
    ``posted_in``. Subtracting the centre shifts all of a query's inner products by the same amount, and separates
    vectors that point in a similar direction.
    """

    centre: np.ndarray
    directions: np.ndarray
    prefix_length: int
    posted_in: int

    @classmethod
    def spread_over(
        cls, sample: Ragged, count: int, prefix_length: int, posted_in: int
    ) -> Pivots:
        """Farthest-first traversal, so that a dense cluster does not get many pivots that all say the same."""
        if not len(sample):
            return cls(np.zeros(1), np.ones((1, 1)), 1, 1)
        vectors = to_dense_matrix(sample, np.bincount(sample.lengths).argmax())
        centre = np.median(vectors, axis=0)
        candidates = _normalize_rows(vectors - centre)
        selected = []
        max_similarity = np.full(len(vectors), -np.inf)
        for _ in range(min(count, len(candidates))):
            selected.append(max_similarity.argmin())
            max_similarity = np.maximum(
                max_similarity, candidates @ candidates[selected[-1]]
            )
            max_similarity[selected[-1]] = np.inf
        prefix_length = min(prefix_length, len(selected) // 4 + 1)
        return cls(
            centre, candidates[selected], prefix_length, min(posted_in, prefix_length)
        )

    def __len__(self) -> int:
        return len(self.directions)

    def prefixes(self, vectors: Ragged) -> np.ndarray:
        """Return the permutation prefix of each indexed vector: its nearest pivots, closest first."""
        return self._orders(
            to_dense_matrix(vectors, len(self.centre)) - self.centre, self.prefix_length
        )

    def permutations(self, queries: Ragged) -> np.ndarray:
        """Return all pivots for each query, sorted by descending inner product."""
        return self._orders(to_dense_matrix(queries, len(self.centre)), len(self))

    def promise(
        self, queries: Ragged, vectors: Ragged, prefixes: np.ndarray, pivot: int
    ) -> np.ndarray:
        """Return a footrule-based score for each query and each vector in a pivot's posting list. Higher is better.

        A vector that also appears in one of the query's earlier posting lists gets ``-inf``, so no pair is scored twice.
        """
        ranks = np.empty((len(self), len(queries)), np.int16)
        np.put_along_axis(
            ranks.T,
            self.permutations(queries),
            np.arange(len(self), dtype=np.int16),
            axis=1,
        )
        footrule = np.zeros((len(vectors), len(queries)), np.int32)
        for position in range(self.prefix_length):
            footrule += np.abs(ranks[prefixes[:, position]] - np.int16(position))
        # Permutations capture only direction, so scale by the norm. Vectors of equal norm keep their footrule order.
        baseline_footrule = self.prefix_length * (len(self) - self.prefix_length) / 2
        norms = _row_norms(to_dense_matrix(vectors, len(self.centre)) - self.centre)
        in_earlier_list = (
            ranks[prefixes[:, : self.posted_in]].min(axis=1) < ranks[pivot]
        )
        return np.where(
            in_earlier_list,
            -np.inf,
            np.nan_to_num(norms[:, None] * (baseline_footrule - footrule)),
        ).T

    def _orders(self, matrix: np.ndarray, length: int) -> np.ndarray:
        chunks = np.array_split(
            _normalize_rows(matrix), len(matrix) * len(self) // _MAX_CHUNK_ELEMENTS + 1
        )
        similarities = (
            (chunk @ self.directions.T).astype(np.float32) for chunk in chunks
        )
        return np.vstack(
            [
                np.argsort(-similarity, axis=1)[:, :length].astype(np.int16)
                for similarity in similarities
            ]
        )


def rerank_candidates(
    approx_scores: np.ndarray,
    queries: np.ndarray,
    vectors: np.ndarray,
    min_scores: np.ndarray,
    k: int,
    initial_batch_size: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, vector indices and exact scores for each query's top ``k``, including ties.

    Results below the query's entry in ``min_scores`` are dropped. Candidates are scored in descending order of
    ``approx_scores``, starting with ``initial_batch_size`` and doubling the total until a batch adds nothing to the top
    ``k``, so there is no fixed limit on the number of candidates.
    """
    order = np.argsort(-approx_scores, axis=1)
    scores = np.full(approx_scores.shape, np.nan)
    is_candidate = np.take_along_axis(approx_scores, order, axis=1) > -np.inf
    active_queries = np.arange(len(queries))
    thresholds = min_scores.copy()
    n_scored = 0
    while len(active_queries) and n_scored < len(vectors):
        batch = slice(n_scored, max(2 * n_scored, initial_batch_size))
        query_indices, positions = np.nonzero(is_candidate[active_queries, batch])
        query_indices = active_queries[query_indices]
        positions = n_scored + positions
        scores[query_indices, positions] = _rowwise_dot(
            queries, query_indices, vectors, order[query_indices, positions]
        )
        n_scored = min(batch.stop, len(vectors))
        if n_scored >= k:
            kth_best = -np.partition(-scores[active_queries, :n_scored], k - 1, axis=1)[
                :, k - 1
            ]
            thresholds[active_queries] = np.fmax(thresholds[active_queries], kth_best)
        active_queries = active_queries[
            (scores[active_queries, batch] >= thresholds[active_queries, None]).any(
                axis=1
            )
        ]
    query_indices, positions = np.nonzero(scores >= thresholds[:, None])
    return (
        query_indices,
        order[query_indices, positions],
        scores[query_indices, positions],
    )


def to_dense_matrix(vectors: Ragged, dimension: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, truncating or zero-padding them to ``dimension``."""
    if (vectors.lengths == dimension).all():
        return vectors.values.reshape(len(vectors), dimension).astype(float)
    column_indices = Ragged.ranges(0, vectors.lengths).values
    in_bounds = column_indices < dimension
    matrix = np.zeros((len(vectors), dimension))
    matrix[vectors.owners[in_bounds], column_indices[in_bounds]] = vectors.values[
        in_bounds
    ]
    return matrix


def _rowwise_dot(
    queries: np.ndarray,
    query_indices: np.ndarray,
    vectors: np.ndarray,
    vector_indices: np.ndarray,
) -> np.ndarray:
    """Compute the dot product of each query-vector pair.

    Avoids matrix multiplication, whose rounding may depend on row position, because identical vectors must tie.
    """
    chunks = np.array_split(
        np.arange(len(query_indices)),
        len(query_indices) * vectors.shape[1] // _MAX_CHUNK_ELEMENTS + 1,
    )
    return np.concatenate(
        [
            (queries[query_indices[chunk]] * vectors[vector_indices[chunk]]).sum(axis=1)
            for chunk in chunks
        ]
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(_row_norms(matrix), np.finfo(float).tiny)[:, None]


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    """Compute the L2 norm of each row, scaling first to avoid overflow when squaring."""
    scale = np.maximum(np.abs(matrix).max(axis=1), np.finfo(float).tiny)
    return scale * np.linalg.norm(matrix / scale[:, None], axis=1)
